"""Age bands derived from the date of birth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import AGE_BAND_OLDEST, AGE_BANDS


def age_years(dob_text: Column, as_of: str | date | None = None) -> Column:
    """Whole years from a ``yyyy-MM-dd`` birth date to ``as_of`` (today when None), in 365.25-day years.

    Unreadable dates give null.
    """
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    dob = F.try_to_date(dob_text, "yyyy-MM-dd")
    return (F.datediff(ref, dob) / F.lit(365.25)).cast("int")


def age_band(dob_text: Column, as_of: str | date | None = None) -> Column:
    """Age band label; a null or unreadable birth date falls into the oldest band."""
    age = age_years(dob_text, as_of)
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age < upper, label) if expr is None else expr.when(age < upper, label)
    return expr.otherwise(AGE_BAND_OLDEST)
