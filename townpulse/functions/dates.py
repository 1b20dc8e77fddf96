"""Date parsing and age arithmetic for survey answers.

Field teams type dates as ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``dd/MM/yyyy``.
Spark's parser is strict, so impossible dates such as ``1999-02-29`` and
unpadded ones such as ``2026-1-5`` become null rather than being rolled over.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from townpulse.functions.text import col_

# Accepted date layouts, tried in this order: (layout, separator, its place; negative places count from the end).
DATE_FORMATS = (("yyyy-MM-dd", "-", -3), ("yyyy/MM/dd", "/", -3), ("dd/MM/yyyy", "/", 3))

# The reporting date used when a job is not given one.
DEFAULT_AS_OF = "2026-06-30"


def as_of_date(as_of: str | _dt.date | None = None) -> Column:
    return F.lit(str(as_of or DEFAULT_AS_OF)).cast("date")


def parse_date(c: str | Column) -> Column:
    """First layout that forms a real calendar date, else null.

    A failed parse costs many times a successful one, so a layout is tried only
    where its separator is in place.
    """
    c = col_(c)
    return F.coalesce(*[F.when(F.substring(c, at, 1) == mark, F.try_to_date(c, layout)) for layout, mark, at in DATE_FORMATS])


def age_years(birth: str | Column, as_of: str | _dt.date | None = None) -> Column:
    """Completed calendar years: year difference, less one before the birthday."""
    b = col_(birth)
    a = as_of_date(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_months_method(birth: str | Column, as_of: str | _dt.date | None = None) -> Column:
    """Whole twelve-month periods: floor(months between / 12).

    Two month-end dates count whole months, so someone born on 29 February is
    a full year older on 28 February by this method than by calendar years.
    """
    return F.floor(F.months_between(as_of_date(as_of), col_(birth)) / 12).cast("int")
