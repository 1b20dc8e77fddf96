"""Row-level security for dashboards.

A user is granted townships by the access list. A row with level ``ALL``
grants every township; ``TOWNSHIP`` rows grant their own code. Emails,
levels and codes are compared ignoring case and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townpulse.functions.text import strip


def granted_townships(access: DataFrame, user_email: str) -> DataFrame:
    """(township_code, all_access) rows granted to ``user_email``."""
    me = access.filter(F.lower(strip("user_email")) == user_email.strip().lower())
    level = F.upper(strip("access_level"))
    return me.select(
        F.upper(strip("township_code")).alias("township_code"),
        (level == "ALL").alias("all_access"),
        (level == "TOWNSHIP").alias("township_access"),
    )


def restrict_to_user(facts: DataFrame, access: DataFrame, user_email: str, code_col: str = "township_code") -> DataFrame:
    """Rows of ``facts`` whose township the user may see; an unknown user sees nothing.

    The access list is a small fixed table, so the user's grants are read on
    the driver and become a plain filter that Spark pushes down to the scan.
    """
    grants = granted_townships(access, user_email).collect()
    if any(g["all_access"] for g in grants):
        return facts
    codes = sorted({g["township_code"] for g in grants if g["township_access"] and g["township_code"]})
    return facts.filter(F.col(code_col).isin(*codes)) if codes else facts.limit(0)
