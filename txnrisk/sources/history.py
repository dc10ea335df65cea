"""Raw history export to canonical Bronze transactions.

The export uses its own column names (``trans_num``, ``trans_date_trans_time``,
``first``, ``last``) and carries two extra columns (a line number and epoch
seconds). Columns are always selected by name, never by position, so an export
with reordered or extra columns reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txnrisk.schemas import RAW_RENAMES, TRANSACTION_SCHEMA

_CANONICAL_TO_RAW = {v: k for k, v in RAW_RENAMES.items()}


def _null_nan(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def canonicalize(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Rename and type a raw history frame into the 21 canonical columns.

    Text passes through as stored (no trimming, recasing or date parsing); a NaN
    amount becomes null; ``city_pop`` and ``is_fraud`` become 32-bit integers.
    One output row per input row. ``carry`` names raw columns kept after the
    canonical ones.
    """
    cols = []
    for field in TRANSACTION_SCHEMA.fields:
        source = _CANONICAL_TO_RAW.get(field.name, field.name)
        col = F.col(f"`{source}`")
        if isinstance(field.dataType, StringType):
            col = col.cast("string")
        else:
            col = col.try_cast(field.dataType)
        if field.name == "amt":
            col = _null_nan(col)
        cols.append(col.alias(field.name))
    return raw.select(*cols, *[F.col(f"`{c}`") for c in (carry or [])])


def read_raw_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw history export stored as Parquet."""
    return spark.read.parquet(path)


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a headed CSV export as text columns, optionally only some of them, selected by name.

    Multi-line quoted values (long streets) are supported. Numbers stay text here;
    :func:`canonicalize` types them by name.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    if columns:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


# Marker written for null values, so empty text and null stay distinct in CSV.
CSV_NULL = "\\N"


def write_clean_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV copy without an index column.

    Values are written as stored: no trimming of leading or trailing spaces,
    quotes around values holding line breaks, and nulls as ``\\N`` so they stay
    apart from empty text.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a canonical CSV written by :func:`write_clean_csv` back into the canonical schema."""
    return (
        spark.read.schema(TRANSACTION_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("enforceSchema", False)
        .csv(path)
    )
