"""The audited star schema: dimensions, facts, staging and the person change log.

Design
------
* Every accepted submission is typed once (``typed_submissions``); facts and
  dimensions are projections and aggregates of that frame.
* Delivery order ``seq`` = (received_at, load_batch_id, file_row) decides
  first and last values. Dimension merges are written as *union the current
  dimension with the new rows, then aggregate per key* (``min_by``/``max_by``
  over structs). That makes a batch-by-batch load equal a single load and
  keeps hot keys (one placeholder ID on a tenth of all rows) map-side
  combined instead of collected into one task.
* Surrogate keys are hashes of natural keys, so reloading gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townpulse.functions.crypto import encrypt_text, hmac_sha256_hex
from townpulse.functions.dates import as_of_date, parse_date
from townpulse.functions.text import (
    decimal_value,
    flag_two_valued,
    integer_part,
    strip,
    strip_or_null,
    township_code,
)
from townpulse.operators.validation import SEQ_COLUMNS
from townpulse.sources.sinks import settled
from townpulse.sources.tables import SEEKER_COLUMNS

CONSENT_VERSION = "v1.0"

# Columns of the person dimension overwritten by every later submission (type 1).
PERSON_ATTRIBUTES = (
    "gender_code", "date_of_birth", "nationality", "south_african_citizen",
    "highest_qualification", "education_level_code", "field_of_study", "nqf_level",
    "employment_status_code", "location_key", "mobile_number_hash", "email_hash",
    "whatsapp_number_hash", "consent_given", "consent_date",
)

# Identifier columns replaced by keyed hashes before anything is staged.
IDENTIFIER_COLUMNS = ("id_number", "mobile_number", "email", "whatsapp_number")
NAME_COLUMNS = ("first_name", "last_name")

DEFAULT_SCORE = 90.0

#: Rows of one person that a single task may put in order.
HOT_ROWS = 100_000


def seq_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SEQ_COLUMNS])


def location_key(t: Column, w: Column, s: Column) -> Column:
    """64-bit surrogate of the (township, ward, suburb) natural key; nulls distinguished."""
    return F.xxhash64(F.to_json(F.struct(t.alias("t"), w.alias("w"), s.alias("s"))))


def typed_columns(as_of: str | None = None, hmac_secret: str | None = None, aes_key: str | bytes | None = None) -> list[Column]:
    """A submission's typed columns, all but its municipality.

    Identifier hashes and encrypted names are added only when their secret is
    given; analytic jobs that never read them skip that work.
    """
    t = township_code("township")
    w = strip_or_null("ward_number")
    s = strip_or_null("suburb")
    cols: list[Column] = [
        F.concat_ws("-", F.col("load_batch_id").cast("string"), F.col("file_row").cast("string")).alias("submission_key"),
        strip("id_number").alias("person_key"),
        t.alias("township_code"), w.alias("ward_number"), s.alias("suburb"),
        location_key(t, w, s).alias("location_key"),
        decimal_value("gps_latitude", "decimal(10,7)").alias("latitude"),
        decimal_value("gps_longitude", "decimal(10,7)").alias("longitude"),
        F.coalesce(parse_date("survey_date"), as_of_date(as_of)).alias("survey_date"),
        F.col("gender").alias("gender_code"),
        parse_date("date_of_birth").alias("date_of_birth"),
        "nationality",
        flag_two_valued("south_african_citizen").alias("south_african_citizen"),
        "highest_qualification", "education_level_code", "field_of_study",
        integer_part("nqf_level").alias("nqf_level"),
        F.col("employment_status").alias("employment_status_code"),
        flag_two_valued("consent_given").alias("consent_given"),
        parse_date("consent_date").alias("consent_date"),
        flag_two_valued("currently_employed").alias("currently_employed"),
        integer_part("months_unemployed").alias("months_unemployed"),
        flag_two_valued("seeking_work").alias("seeking_work"),
        F.upper(strip("preferred_sector")).alias("preferred_sector"),
        F.col("household_income_band").alias("income_band"),
        strip("digital_literacy_level").alias("digital_literacy_level"),
        flag_two_valued("has_smartphone").alias("has_smartphone"),
        flag_two_valued("has_internet_access").alias("has_internet_access"),
        strip("transport_mode").alias("transport_mode"),
        flag_two_valued("willing_to_relocate").alias("willing_to_relocate"),
        flag_two_valued("training_interest").alias("training_interest"),
        strip("preferred_training_area").alias("preferred_training_area"),
        strip("surveyor_name").alias("surveyor_name"),
        strip("source_channel").alias("source_channel"),
        F.lit(DEFAULT_SCORE).cast("decimal(5,2)").alias("completeness_score"),
        F.lit(DEFAULT_SCORE).cast("decimal(5,2)").alias("quality_score"),
        *[F.col(c) for c in SEQ_COLUMNS],
        "source_file",
    ]
    if hmac_secret is not None:
        cols += [
            hmac_sha256_hex("id_number", hmac_secret).alias("id_number_hash"),
            hmac_sha256_hex("mobile_number", hmac_secret).alias("mobile_number_hash"),
            hmac_sha256_hex("email", hmac_secret).alias("email_hash"),
            hmac_sha256_hex("whatsapp_number", hmac_secret).alias("whatsapp_number_hash"),
        ]
    else:
        cols += [F.lit(None).cast("string").alias(c) for c in ("id_number_hash", "mobile_number_hash", "email_hash", "whatsapp_number_hash")]
    if aes_key is not None:
        cols += [
            encrypt_text("first_name", aes_key).alias("first_name_encrypted"),
            encrypt_text("last_name", aes_key).alias("last_name_encrypted"),
        ]
    else:
        cols += [F.lit(None).cast("binary").alias(c) for c in ("first_name_encrypted", "last_name_encrypted")]
    return cols


def with_municipality(typed: DataFrame, township_codes: DataFrame) -> DataFrame:
    """Adds the listed name, municipality and province of a submission's township."""
    munis = township_codes.select(F.col("township_code").alias("_tc"), "township_name", "municipality", "province")
    return typed.join(munis, typed.township_code == munis._tc, "left").drop("_tc")


def typed_submissions(
    accepted: DataFrame,
    township_codes: DataFrame,
    as_of: str | None = None,
    hmac_secret: str | None = None,
    aes_key: str | bytes | None = None,
) -> DataFrame:
    """One typed row per accepted submission, carrying everything the star needs."""
    return with_municipality(accepted.select(*typed_columns(as_of, hmac_secret, aes_key)), township_codes)


# -- location dimension -------------------------------------------------------

LOCATION_COLUMNS = ("location_key", "township_code", "ward_number", "suburb", "municipality", "latitude", "longitude")


def location_candidates(subs: DataFrame) -> DataFrame:
    """Each submission as a candidate location row, with its delivery order."""
    return subs.select(*LOCATION_COLUMNS, seq_struct().alias("first_seq"))


def merge_locations(current: DataFrame | None, subs: DataFrame) -> DataFrame:
    """Get-or-create per natural key; the first row's coordinates stay, even if null."""
    rows = location_candidates(subs)
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    return combined_locations(rows)


def combined_locations(rows: DataFrame) -> DataFrame:
    """One location per natural key from candidates, or from what several loads made of theirs."""
    merged = rows.groupBy("township_code", "ward_number", "suburb").agg(
        F.min_by(F.struct("location_key", "municipality", "latitude", "longitude"), F.col("first_seq")).alias("_v"),
        F.min("first_seq").alias("first_seq"),
    )
    return merged.select(
        "_v.location_key", "township_code", "ward_number", "suburb", "_v.municipality",
        "_v.latitude", "_v.longitude", "first_seq",
    )


# -- person dimension ---------------------------------------------------------

def person_candidates(subs: DataFrame) -> DataFrame:
    """Each submission as a one-row person state: its own attributes, first and last."""
    attrs = F.struct(*[F.col(c) for c in PERSON_ATTRIBUTES], "township_code")
    seq = seq_struct()
    return subs.select(
        "person_key",
        attrs.alias("last_attrs"),
        seq.alias("last_seq"),
        F.struct("id_number_hash", "first_name_encrypted", "last_name_encrypted", F.col("load_batch_id").alias("first_seen_batch")).alias("first_attrs"),
        seq.alias("first_seq"),
        F.lit(1).cast("long").alias("accepted_rows"),
        F.lit(1).cast("long").alias("logged_rows"),
    )


def merge_persons(current: DataFrame | None, subs: DataFrame) -> DataFrame:
    """Type-1 merge: last row wins for the attributes (nulls included), first row for keys and names."""
    rows = person_candidates(subs)
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    return combined_persons(rows)


def combined_persons(rows: DataFrame) -> DataFrame:
    """One state per person from candidates, or from what several loads made of theirs."""
    return rows.groupBy("person_key").agg(
        F.max_by("last_attrs", "last_seq").alias("last_attrs"),
        F.max("last_seq").alias("last_seq"),
        F.min_by("first_attrs", "first_seq").alias("first_attrs"),
        F.min("first_seq").alias("first_seq"),
        F.sum("accepted_rows").alias("accepted_rows"),
        F.sum("logged_rows").alias("logged_rows"),
    )


def person_dimension(state: DataFrame) -> DataFrame:
    """Flat person dimension from the merge state; people whose rows were all erased are left out."""
    return state.filter("accepted_rows > 0").select(
        "person_key",
        "first_attrs.id_number_hash",
        "first_attrs.first_name_encrypted",
        "first_attrs.last_name_encrypted",
        *[F.col(f"last_attrs.{c}").alias(c) for c in PERSON_ATTRIBUTES],
        F.col("last_attrs.township_code").alias("township_code"),
        F.lit(CONSENT_VERSION).alias("consent_version"),
        "first_attrs.first_seen_batch",
        (F.col("accepted_rows") - 1).alias("update_count"),
        F.col("last_seq.received_at").alias("updated_at"),
    )


# -- facts ---------------------------------------------------------------------

EMPLOYMENT_FACT_COLUMNS = (
    "submission_key", "person_key", "township_code", "survey_date", "currently_employed",
    "months_unemployed", "seeking_work", "preferred_sector", "income_band",
)
SURVEY_FACT_COLUMNS = (
    "submission_key", "person_key", "survey_date", "digital_literacy_level", "has_smartphone",
    "has_internet_access", "transport_mode", "willing_to_relocate", "training_interest",
    "preferred_training_area", "surveyor_name", "source_channel", "completeness_score", "quality_score",
)


def employment_facts(subs: DataFrame) -> DataFrame:
    return subs.select(*EMPLOYMENT_FACT_COLUMNS, "location_key", "load_batch_id")


def survey_facts(subs: DataFrame) -> DataFrame:
    return subs.select(*SURVEY_FACT_COLUMNS, "township_code", "location_key", "load_batch_id")


def new_facts(facts: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Facts whose submission is not yet loaded: replaying a batch adds nothing."""
    if existing is None:
        return facts
    return facts.join(existing.select("submission_key"), "submission_key", "left_anti")


# -- change log ------------------------------------------------------------------

def ordered_lag_and_rank(df: DataFrame, key: str, order_cols: list[str], value_col: str, partitions: int | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Adds ``_rank`` (1, 2, ... per key in order) and ``_prev`` (the previous row's value).

    A window has all rows of a key in one task, so keys of more than ``hot_rows``
    rows are ranked in runs. All other rows are shuffled once. Rows without a key are left out.
    """
    rows = settled(df.filter(F.col(key).isNotNull()), "ordered_rows", "zstd")
    hot = settled(rows.groupBy(key).count().filter(F.col("count") > hot_rows).select(key), "hot_keys")
    by_key = Window.partitionBy(key).orderBy(*order_cols)
    ranked = lambda few: few.withColumn("_rank", F.row_number().over(by_key)).withColumn("_prev", F.lag(value_col).over(by_key))
    if hot.isEmpty():
        return ranked(rows)
    # More rows than that share each hot key, so these are few.
    hot = F.broadcast(hot)
    runs = _ranked_in_runs(rows.join(hot, key, "left_semi"), key, order_cols, value_col, partitions)
    return ranked(rows.join(hot, key, "left_anti")).unionByName(runs)


def _ranked_in_runs(df: DataFrame, key: str, order_cols: list[str], value_col: str, partitions: int | None = None) -> DataFrame:
    """The same two columns for keys with very many rows.

    Rows are range-partitioned on (key, order): a hot key spreads over several
    partitions, each a contiguous run of its sequence.
    Ranks and lags are taken within (key, partition), then each run is shifted
    by the row counts and last value of the runs before it, which are one row
    per (key, partition) and so bounded by the number of partitions.
    """
    from townpulse.settings import ensure_checkpoint_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Checkpointed so that both uses below see the same partition of every row.
    ranged = df.repartitionByRange(n, key, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    w_local = Window.partitionBy(key, "_part").orderBy(*order_cols)
    local = ranged.withColumn("_local_rank", F.row_number().over(w_local)).withColumn(
        "_local_prev", F.lag(value_col).over(w_local)
    )
    runs = local.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_run_rows"),
        F.max_by(value_col, F.struct(*[F.col(c) for c in order_cols])).alias("_run_last"),
    )
    w_runs = Window.partitionBy(key).orderBy("_part")
    runs = runs.select(
        key, "_part",
        F.coalesce(F.sum("_run_rows").over(w_runs.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_run_last").over(w_runs).alias("_prev_run_last"),
    )
    return (
        local.join(runs, [key, "_part"], "inner")
        .withColumn("_rank", F.col("_offset") + F.col("_local_rank"))
        .withColumn("_prev", F.coalesce(F.col("_local_prev"), F.col("_prev_run_last")))
        .drop("_part", "_local_rank", "_local_prev", "_offset", "_prev_run_last")
    )


def attributes_json(prefix: str = "") -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PERSON_ATTRIBUTES]), {"ignoreNullFields": "false"})


def person_change_log(subs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One INSERT or UPDATE entry per accepted submission, with old and new attributes.

    Every later submission of a person logs an UPDATE, even when no attribute
    changes or the rows share a batch. ``current`` is the person merge state
    before this load, so batch-by-batch logging continues each person's sequence.
    """
    order = list(SEQ_COLUMNS)
    rows = subs.select(
        "person_key", *order,
        attributes_json().alias("new_values"),
    )
    ranked = ordered_lag_and_rank(rows, "person_key", order, "new_values")
    if current is not None:
        before = current.select(
            "person_key",
            F.col("logged_rows").alias("_before_rows"),
            F.when(F.col("accepted_rows") > 0, attributes_json("last_attrs.")).alias("_before_values"),
        )
        ranked = ranked.join(before, "person_key", "left")
    else:
        ranked = ranked.withColumn("_before_rows", F.lit(None).cast("long")).withColumn(
            "_before_values", F.lit(None).cast("string")
        )
    change_seq = F.coalesce(F.col("_before_rows"), F.lit(0)) + F.col("_rank")
    old = F.coalesce(F.col("_prev"), F.col("_before_values"))
    return ranked.select(
        "person_key",
        change_seq.cast("long").alias("change_seq"),
        # A person who was erased and answers again is inserted anew.
        F.when(old.isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        "load_batch_id", "file_row",
        old.alias("old_values"),
        "new_values",
        F.col("received_at").alias("changed_at"),
    )


# -- staging ---------------------------------------------------------------------

def staging_payloads(validated: DataFrame, hmac_secret: str | None, *more: Column) -> DataFrame:
    """Every received row as one JSON payload, identifiers hashed and names left out.

    Nulls are written as JSON null so parsing the payload gives the row back.
    ``more`` columns are derived from the same row.
    """
    fields = []
    for c in SEEKER_COLUMNS:
        if c in NAME_COLUMNS:
            continue
        if c in IDENTIFIER_COLUMNS:
            fields.append(hmac_sha256_hex(c, hmac_secret).alias(c))
        else:
            fields.append(F.col(c).cast("string").alias(c))
    base = F.regexp_extract(F.col("source_file"), r"([^/\\]+)$", 1)
    return validated.select(
        "load_batch_id", "file_row",
        F.coalesce(F.when(base != "", base), F.lit("unknown")).alias("source_file_name"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"),
        "validation_status",
        F.to_json(F.col("validation_errors")).alias("error_list"),
        *more,
    )


# -- reference lists and calendar ------------------------------------------------

def seed_reference(existing: DataFrame, seed: DataFrame, key: str) -> DataFrame:
    """Existing rows unchanged, plus seed rows whose key is not present yet."""
    missing = seed.join(existing.select(key), key, "left_anti").dropDuplicates([key])
    return existing.unionByName(missing.select(*existing.columns))


def date_dimension(*facts: DataFrame) -> DataFrame:
    """One row per calendar day between the earliest and latest fact survey date."""
    dates = None
    for f in facts:
        d = f.select("survey_date")
        dates = d if dates is None else dates.unionByName(d)
    bounds = dates.agg(F.min("survey_date").alias("lo"), F.max("survey_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        (((F.dayofweek("full_date") + 5) % 7) + 1).alias("weekday"),
    )
