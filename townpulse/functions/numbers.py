"""Rates and rounding shared by every report.

Count ratios are rounded half up in integer arithmetic, so 23 of 160 shows
14.38 whatever the engine's floating-point rounding would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from townpulse.functions.text import col_


def pct_half_up(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 rounded half up to 2 decimals, as a double; 0 when den is 0."""
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    scaled = F.floor((n * 20000 + d) / (d * 2))
    return F.when(d == 0, F.lit(0.0)).otherwise(scaled.cast("double") / 100.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a fraction; 0 when den is 0 or null."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(n / d)


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Decimal half-up rounding of a double, returned as a double."""
    return F.round(col_(c).cast("decimal(38,12)"), digits).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; unknown counts as false. Always a bigint."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
