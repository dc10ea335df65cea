"""Personal-data protection: card hashing and line masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import MASK_TOKEN

# A run of characters other than the line feed: one non-empty line.
_LINE = "[^\n]+"


def card_hash(cc_num: Column) -> Column:
    """Lower-case hex SHA-256 of the card number's UTF-8 text; null stays null."""
    return F.sha2(cc_num.cast("string"), 256)


def mask_lines(text: Column, token: str = MASK_TOKEN) -> Column:
    """Replace every non-empty line with the mask token; empty text and null stay as they are.

    Single-line values (nearly all) are decided without running the regular
    expression; only text containing a line feed is masked line by line.
    """
    return (
        F.when(text.isNull() | (text == F.lit("")), text)
        .when(text.contains("\n"), F.regexp_replace(text, _LINE, token))
        .otherwise(F.lit(token))
    )


def has_clear_line(text: Column, token: str = MASK_TOKEN) -> Column:
    """True when some line is neither empty nor exactly the mask token."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.exists(lines, lambda line: (line != F.lit("")) & (line != F.lit(token)))
