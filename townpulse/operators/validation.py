"""Warehouse validation of job-seeker submissions.

Six rules, checked in a fixed order; every failed rule adds its code to the
row's error list. The list is built with one array expression, so validation is a single narrow projection over the scan plus a
broadcast lookup of the township list (a fixed, nine-row table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townpulse.functions.crypto import national_id_valid
from townpulse.functions.dates import age_years, parse_date
from townpulse.functions.numbers import count_if, pct_half_up
from townpulse.functions.text import (
    flag_two_valued,
    is_decimal_text,
    strict_integer,
    strip,
    township_code,
)
from townpulse.sources.sinks import settled
from townpulse.sources.tables import REQUIRED_SEEKER_COLUMNS

# Error codes, in the order the rules run.
ERROR_CODES = (
    "CONSENT_REQUIRED",
    "AGE_RANGE_VALID",
    "TOWNSHIP_VALID",
    "SA_ID_LUHN_VALID",
    "NQF_LEVEL_VALID",
    "GPS_IN_GAUTENG",
)

# Ages a respondent may have on the reporting date, inclusive.
MIN_AGE, MAX_AGE = 14, 80
# The province's bounding box in WGS84 degrees, inclusive.
LAT_RANGE = (-27.5, -25.0)
LON_RANGE = (27.0, 29.5)

# Order in which rows were delivered: later rows win in "latest" logic.
SEQ_COLUMNS = ("received_at", "load_batch_id", "file_row")

# What names a submission; rows that share it are copies.
SUBMISSION_KEY = ["load_batch_id", "file_row"]
# Tables of so many rows are shuffled whole to find copies, which also deals them evenly.
SMALL_ROWS = 1_000_000
# Repeated keys that are broadcast at most (some 50 bytes each).
MOST_REPEATED = 4_000_000


def require_columns(df: DataFrame, required=REQUIRED_SEEKER_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def distinct_submissions(df: DataFrame, small: int = SMALL_ROWS, most: int = MOST_REPEATED) -> DataFrame:
    """One row per (load_batch_id, file_row): files delivered twice count once.

    Rows are wide, so of a large table only those are shuffled whole whose key
    repeats; the repeated keys are found first. Other tables are shuffled whole:
    those of up to ``small`` rows, those with over ``most`` repeated keys, and
    those read from anything but Parquet, where finding the keys would parse
    every column once more.
    """
    files = df.inputFiles()
    if not files or not all(f.endswith(".parquet") for f in files) or df.count() <= small:
        return df.dropDuplicates(SUBMISSION_KEY)
    key = F.xxhash64(*SUBMISSION_KEY)
    repeated = settled(df.groupBy(key.alias("_repeated")).count().filter("count > 1").select("_repeated"), "repeated_keys")
    if repeated.count() > most:
        return df.dropDuplicates(SUBMISSION_KEY)
    match = lambda how: df.join(F.broadcast(repeated), key == F.col("_repeated"), how)
    return match("left_anti").unionByName(match("left_semi").dropDuplicates(SUBMISSION_KEY))


def with_listed_township(df: DataFrame, township_codes: DataFrame, code_col: str = "township_code") -> DataFrame:
    """Adds ``township_listed``: whether ``code_col`` is a code of the township list.

    The list is a fixed reference table of a handful of rows, so it is broadcast.
    """
    listed = F.broadcast(
        township_codes.select(F.col("township_code").alias("_listed_code")).distinct()
        .withColumn("_listed", F.lit(True))
    )
    return (
        df.join(listed, F.col(code_col) == F.col("_listed_code"), "left")
        .withColumn("township_listed", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_listed_code", "_listed")
    )


def validate_surveys(df: DataFrame, township_codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Adds ``validation_errors`` (array of codes, in rule order) and ``validation_status``."""
    require_columns(df)
    lat = strip("gps_latitude")
    lon = strip("gps_longitude")
    lat_d = lat.try_cast("double")
    lon_d = lon.try_cast("double")
    age = age_years(parse_date("date_of_birth"), as_of)
    nqf = strict_integer("nqf_level")
    has_gps_cols = "gps_latitude" in df.columns and "gps_longitude" in df.columns
    checked = with_listed_township(df.withColumn("_code", township_code("township")), township_codes, "_code")

    consent_fail = ~flag_two_valued("consent_given")
    age_fail = F.coalesce(~age.between(MIN_AGE, MAX_AGE), F.lit(True))
    township_fail = ~F.col("township_listed")
    id_fail = ~national_id_valid("id_number")
    if "nqf_level" in df.columns:
        nqf_fail = F.col("nqf_level").isNotNull() & ~F.coalesce(nqf.between(1, 10), F.lit(False))
    else:
        nqf_fail = F.lit(False)
    if has_gps_cols:
        gps_fail = (
            F.col("gps_latitude").isNotNull()
            & F.col("gps_longitude").isNotNull()
            & (
                ~is_decimal_text("gps_latitude")
                | ~is_decimal_text("gps_longitude")
                | ~F.coalesce(lat_d.between(*LAT_RANGE), F.lit(False))
                | ~F.coalesce(lon_d.between(*LON_RANGE), F.lit(False))
            )
        )
    else:
        gps_fail = F.lit(False)

    rules = [consent_fail, age_fail, township_fail, id_fail, nqf_fail, gps_fail]
    found = F.array(*[F.when(fail, F.lit(code)) for fail, code in zip(rules, ERROR_CODES)])
    # Unlike array_compact, this is compiled together with the rules.
    errors = F.array_except(found, F.array(F.lit(None).cast("string")))
    return (
        checked.withColumn("validation_errors", errors)
        .withColumn(
            "validation_status",
            F.when(F.size("validation_errors") == 0, F.lit("VALID")).otherwise(F.lit("REJECTED")),
        )
        .drop("_code", "township_listed")
    )


def split_accepted(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted (VALID) and rejected rows as two tables over one validated frame."""
    return (
        validated.filter(F.col("validation_status") == "VALID"),
        validated.filter(F.col("validation_status") == "REJECTED"),
    )


def accepted_submissions(raw: DataFrame, township_codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Distinct submissions that pass every warehouse rule."""
    validated = validate_surveys(distinct_submissions(raw), township_codes, as_of)
    return validated.filter(F.col("validation_status") == "VALID")


def national_id_screen(df: DataFrame) -> DataFrame:
    return df.select(
        "load_batch_id", "file_row", "id_number", national_id_valid("id_number").alias("id_valid")
    )


def quality_report(validated: DataFrame) -> DataFrame:
    """(metric, value) rows: counts and rates, then error counts per code that occurs.

    Two small aggregates over the validated rows: one for the totals, one for
    the exploded error codes (map-side combined, at most six keys).
    """
    totals = validated.agg(
        F.count(F.lit(1)).alias("received"),
        count_if(F.col("validation_status") == "VALID").alias("accepted"),
    ).select(
        F.col("received"),
        F.coalesce(F.col("accepted"), F.lit(0)).alias("accepted"),
    ).withColumn("rejected", F.col("received") - F.col("accepted"))
    def metric(order: int, name: str, value):
        return F.struct(F.lit(order).alias("ord"), F.lit(name).alias("metric"), value.cast("double").alias("value"))

    head = totals.select(
        F.explode(
            F.array(
                metric(0, "records_received", F.col("received")),
                metric(1, "records_accepted", F.col("accepted")),
                metric(2, "records_rejected", F.col("rejected")),
                metric(3, "acceptance_rate_pct", pct_half_up("accepted", "received")),
                metric(4, "rejection_rate_pct", pct_half_up("rejected", "received")),
            )
        ).alias("m")
    ).select("m.ord", "m.metric", "m.value")
    # Error rows follow the totals, sorted by code.
    errors = (
        validated.select(F.explode("validation_errors").alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit(10).alias("ord"), F.concat(F.lit("error_"), F.col("code")).alias("metric"), "value")
    )
    return head.unionByName(errors).orderBy("ord", "metric").select("metric", "value")
