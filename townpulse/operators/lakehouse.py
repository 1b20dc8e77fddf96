"""Bronze, silver and gold layers of the job-seeker lakehouse.

* Bronze keeps every delivered row as text with lineage, partitioned by load date.
* Silver is one cleaned, typed, masked row per hashed national ID: the latest
  delivery wins. "Latest" is an aggregate (``max_by`` over a struct of the
  delivery order), not a window, so a placeholder ID shared by a large share
  of all rows is reduced map-side instead of landing in one task.
* Gold tables are small per-township aggregates of valid silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townpulse.functions.dates import age_years, parse_date
from townpulse.functions.numbers import count_if, pct_half_up, ratio
from townpulse.functions.text import (
    first_char_mask,
    flag_three_valued,
    flag_yes_only,
    decimal_value,
    integer_part,
    strict_integer,
    strip,
    strip_or_null,
    township_code,
)
from townpulse.operators.validation import SEQ_COLUMNS, distinct_submissions, with_listed_township
from townpulse.sources.tables import LINEAGE_COLUMNS, SEEKER_COLUMNS

# Ages counted as youth, inclusive.
YOUTH_AGES = (15, 34)

# Yes/no columns the silver layer types, suffixed ``_bool``.
SILVER_FLAG_COLUMNS = (
    "consent_given", "south_african_citizen", "currently_employed", "seeking_work",
    "has_smartphone", "has_internet_access", "willing_to_relocate", "training_interest",
    "grant_recipient", "disability_status",
)

# Names of the three sorted gold views.
VIEW_UNEMPLOYMENT = "vw_executive_unemployment_summary"
VIEW_TRAINING = "vw_training_demand_summary"
VIEW_DIGITAL = "vw_digital_access_summary"


def delivery_order() -> F.Column:
    return F.struct(*[F.col(c) for c in SEQ_COLUMNS])


def latest_by(df: DataFrame, key: str | F.Column, key_name: str, order: F.Column | None = None) -> DataFrame:
    """The last row per key in delivery order, as an aggregate with map-side combine."""
    order = delivery_order() if order is None else order
    cols = [c for c in df.columns if c != key_name]
    return (
        df.groupBy(key.alias(key_name) if isinstance(key, F.Column) else F.col(key))
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select(key_name, "_row.*")
    )


def latest_per_hash(rows: DataFrame, order: F.Column | None = None) -> DataFrame:
    """The last row per hashed national ID. Hashes are shuffled as bytes, which are half as long as their text."""
    hashes = [c for c in rows.columns if c.endswith("_hash")]
    latest = latest_by(rows.withColumns({c: F.unhex(c) for c in hashes}), "id_number_hash", "id_number_hash", order)
    return latest.withColumns({c: F.lower(F.hex(c)) for c in hashes})


# -- bronze -----------------------------------------------------------------

def bronze_rows(raw: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """Every delivered row as text, with its source file, ingestion time and load date."""
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at else F.col("received_at")
    cols = [F.col(c).cast("string").alias(c) for c in SEEKER_COLUMNS]
    return raw.select(
        *cols,
        *[F.col(c) for c in LINEAGE_COLUMNS],
        ts.alias("_ingestion_timestamp"),
        F.col("source_file").alias("_source_file"),
        F.to_date(ts).alias("_bronze_load_date"),
    )


# -- silver -----------------------------------------------------------------

def silver_rows(raw: DataFrame, township_codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Typed, masked rows before deduplication, with the silver validation status.

    Raw names, the national ID, phone numbers, email and surveyor name are
    dropped; identifiers survive only as SHA-256 hashes.
    """
    birth = parse_date("date_of_birth")
    typed = distinct_submissions(raw).select(
        F.sha2(F.lower(strip("id_number")), 256).alias("id_number_hash"),
        strip("respondent_id").alias("respondent_id"),
        township_code("township").alias("township"),
        strip_or_null("ward_number").alias("ward_number"),
        strip_or_null("suburb").alias("suburb"),
        F.initcap(strip("gender")).alias("gender"),
        birth.alias("date_of_birth_date"),
        age_years(birth, as_of).alias("age"),
        parse_date("survey_date").alias("survey_date_date"),
        parse_date("consent_date").alias("consent_date_date"),
        strict_integer("nqf_level").alias("nqf_level_int"),
        strict_integer("months_unemployed").alias("months_unemployed_int"),
        strip("gps_latitude").try_cast("double").alias("gps_latitude_decimal"),
        strip("gps_longitude").try_cast("double").alias("gps_longitude_decimal"),
        *[flag_three_valued(c, stripped=False).alias(f"{c}_bool") for c in SILVER_FLAG_COLUMNS],
        first_char_mask("first_name").alias("first_name_masked"),
        first_char_mask("last_name").alias("last_name_masked"),
        F.sha2(F.lower(strip("mobile_number")), 256).alias("mobile_number_hash"),
        F.sha2(F.lower(strip("email")), 256).alias("email_hash"),
        F.sha2(F.lower(strip("whatsapp_number")), 256).alias("whatsapp_number_hash"),
        "nationality", "highest_qualification", "education_level_code", "field_of_study",
        "digital_literacy_level", "employment_status", "previous_sector", "preferred_sector",
        "preferred_job_type", "transport_mode", "preferred_training_area",
        "household_size", "household_income_band", "disability_type", "available_start_date",
        "source_channel",
        # Raw answers whose gold definitions use their own yes-word test.
        F.col("has_smartphone").alias("has_smartphone_text"),
        F.col("has_internet_access").alias("has_internet_access_text"),
        F.col("training_interest").alias("training_interest_text"),
        *[F.col(c) for c in LINEAGE_COLUMNS],
    )
    listed = with_listed_township(typed, township_codes, "township")
    rejected = (
        (F.col("consent_given_bool") == F.lit(False))
        | ~F.col("age").between(14, 80)
        | (F.col("township").isNotNull() & ~F.col("township_listed"))
        | ~F.col("nqf_level_int").between(1, 10)
    )
    return listed.withColumn(
        "silver_status", F.when(F.coalesce(rejected, F.lit(False)), F.lit("REJECTED")).otherwise(F.lit("VALID"))
    ).drop("township_listed")


# Silver columns the gold tables read.
GOLD_INPUT_COLUMNS = (
    "id_number_hash", "township", "silver_status", "currently_employed_bool", "months_unemployed_int", "age",
    "preferred_training_area", "training_interest_text", "has_smartphone_text", "has_internet_access_text",
    *LINEAGE_COLUMNS,
)


def silver_table(raw: DataFrame, township_codes: DataFrame, as_of: str | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The silver table: latest row per hashed national ID (null hashes form one group).

    ``columns`` narrows the rows before the latest-row aggregate, so jobs that
    need a few fields neither compute nor shuffle the rest.
    """
    rows = silver_rows(raw, township_codes, as_of)
    if columns is not None:
        rows = rows.select(*columns)
    return latest_per_hash(rows)


SILVER_SNAPSHOT_COLUMNS = (
    "id_number_hash", "respondent_id", "township", "gender", "age", "consent_given_bool",
    "currently_employed_bool", "first_name_masked", "silver_status",
)


def silver_snapshot(silver: DataFrame) -> DataFrame:
    return silver.select(*SILVER_SNAPSHOT_COLUMNS)


#: The published silver table in template order: form columns with the suffix of their type, text as delivered without one.
STRICT_SILVER_COLUMNS = (
    "respondent_id", "consent_given_bool", "consent_date_date", "first_name_masked", "last_name_masked", "id_number_hash",
    "date_of_birth_date", "age", "gender", "nationality", "south_african_citizen_bool", "mobile_number_hash", "email_hash",
    "whatsapp_number_hash", "township", "ward_number", "suburb", "gps_latitude_decimal", "gps_longitude_decimal",
    "highest_qualification", "education_level_code", "field_of_study", "nqf_level_int", "digital_literacy_level",
    "currently_employed_bool", "employment_status", "months_unemployed_int", "seeking_work_bool", "previous_job_title",
    "previous_sector", "preferred_sector", "preferred_job_type", "has_smartphone_bool", "has_internet_access_bool",
    "transport_mode", "willing_to_relocate_bool", "training_interest_bool", "preferred_training_area", "household_size",
    "household_income_band", "grant_recipient_bool", "disability_status_bool", "disability_type", "available_start_date",
    "survey_date_date", "source_channel", "validation_status", "_ingestion_timestamp", "_source_file",
)
#: How a suffix types a form column.
SUFFIXES = {
    "_bool": lambda c: flag_three_valued(c, stripped=False), "_date": parse_date, "_int": integer_part, "_decimal": decimal_value,
    "_masked": first_char_mask, "_hash": lambda c: F.sha2(F.lower(strip(c)), 256),
}


def strict_silver(raw: DataFrame, township_codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Latest row per hashed national ID in all published columns, rejected rows included.

    A row is VALID only if consent, age and township are there and right; a missing
    NQF level passes. Raw names, identifiers and the surveyor's name are left out.
    """
    own = {
        "respondent_id": strip("respondent_id"), "township": township_code("township"), "gender": F.initcap(strip("gender")),
        "age": age_years(parse_date("date_of_birth"), as_of), "available_start_date": F.col("available_start_date"), "_ingestion_timestamp": F.col("received_at"), "_source_file": F.col("source_file"),
    }

    def typed(name: str) -> F.Column:
        suffix = next((x for x in SUFFIXES if name.endswith(x)), None)
        return own[name] if name in own else SUFFIXES[suffix](name.removesuffix(suffix)) if suffix else F.col(name)

    columns = [typed(c).alias(c) for c in STRICT_SILVER_COLUMNS if c != "validation_status"]
    latest = latest_per_hash(distinct_submissions(raw).select(*columns, *[F.col(c).alias(f"_{c}") for c in SEQ_COLUMNS]), F.struct(*[f"_{c}" for c in SEQ_COLUMNS]))
    known = F.coalesce("consent_given_bool", F.lit(False)) & F.coalesce(F.col("age").between(14, 80), F.lit(False)) & F.col("township_listed")
    valid = known & F.coalesce(F.col("nqf_level_int").between(1, 10), F.lit(True))
    status = F.when(valid, F.lit("VALID")).otherwise(F.lit("REJECTED"))
    return with_listed_township(latest, township_codes, "township").withColumn("validation_status", status).select(*STRICT_SILVER_COLUMNS)


def latest_per_person(raw: DataFrame) -> DataFrame:
    """Latest delivered row per stripped national ID; null and empty IDs form one group."""
    person = strip_or_null("id_number")
    rows = distinct_submissions(raw).select(
        person.alias("person_id"), "respondent_id", "load_batch_id", "file_row", "received_at"
    )
    return latest_by(rows, "person_id", "person_id")


# -- gold -------------------------------------------------------------------

def valid_silver(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("silver_status") == "VALID")


def gold_unemployment(silver: DataFrame) -> DataFrame:
    rows = valid_silver(silver)
    return rows.groupBy("township").agg(
        F.count(F.lit(1)).alias("total_job_seekers"),
        count_if(F.col("currently_employed_bool") == F.lit(False)).alias("unemployed_count"),
        count_if(F.col("currently_employed_bool") == F.lit(True)).alias("employed_count"),
        F.avg("months_unemployed_int").alias("avg_months_unemployed"),
        count_if(F.col("age").between(*YOUTH_AGES)).alias("youth_count"),
    ).withColumn("unemployment_rate_pct", pct_half_up("unemployed_count", "total_job_seekers"))


def gold_training_demand(silver: DataFrame) -> DataFrame:
    rows = valid_silver(silver).withColumn("preferred_training_area", strip("preferred_training_area"))
    return rows.groupBy("township", "preferred_training_area").agg(
        F.count(F.lit(1)).alias("demand_count"),
        count_if(flag_yes_only("training_interest_text")).alias("interested_count"),
    ).withColumn("training_interest_rate_pct", pct_half_up("interested_count", "demand_count"))


def gold_digital_access(silver: DataFrame) -> DataFrame:
    rows = valid_silver(silver)
    return rows.groupBy("township").agg(
        F.count(F.lit(1)).alias("total_job_seekers"),
        count_if(flag_yes_only("has_smartphone_text")).alias("smartphone_users"),
        count_if(flag_yes_only("has_internet_access_text")).alias("internet_users"),
    ).select(
        "township", "total_job_seekers", "smartphone_users", "internet_users",
        pct_half_up("smartphone_users", "total_job_seekers").alias("smartphone_access_pct"),
        pct_half_up("internet_users", "total_job_seekers").alias("internet_access_pct"),
    )


def gold_summary_views(unemployment: DataFrame, training: DataFrame, digital: DataFrame) -> DataFrame:
    """The three gold tables, sorted for dashboards and tagged by view name.

    Gold tables hold one row per township (or township and training area), so
    ranking them in a window touches a few hundred rows at most.
    """
    u = unemployment.select(
        F.lit(VIEW_UNEMPLOYMENT).alias("view_name"), "township",
        F.lit(None).cast("string").alias("preferred_training_area"),
        F.col("unemployment_rate_pct").alias("metric_value"), F.lit(True).alias("_desc"),
    )
    t = training.select(
        F.lit(VIEW_TRAINING).alias("view_name"), "township", "preferred_training_area",
        F.col("demand_count").cast("double").alias("metric_value"), F.lit(True).alias("_desc"),
    )
    d = digital.select(
        F.lit(VIEW_DIGITAL).alias("view_name"), "township",
        F.lit(None).cast("string").alias("preferred_training_area"),
        F.col("internet_access_pct").alias("metric_value"), F.lit(False).alias("_desc"),
    )
    rows = u.unionByName(t).unionByName(d).withColumn(
        "_sort", F.when(F.col("_desc"), -F.col("metric_value")).otherwise(F.col("metric_value"))
    )
    w = Window.partitionBy("view_name").orderBy(
        F.col("_sort").asc_nulls_last(), F.col("township").asc_nulls_last(),
        F.col("preferred_training_area").asc_nulls_last(),
    )
    return rows.select(
        "view_name", F.row_number().over(w).alias("rank_in_view"), "township",
        "preferred_training_area", "metric_value",
    )


def gold_employment_totals(unemployment: DataFrame) -> DataFrame:
    totals = unemployment.agg(
        F.coalesce(F.sum("total_job_seekers"), F.lit(0)).cast("long").alias("total_job_seekers"),
        F.coalesce(F.sum("employed_count"), F.lit(0)).cast("long").alias("total_employed"),
        F.coalesce(F.sum("unemployed_count"), F.lit(0)).cast("long").alias("total_unemployed"),
        F.coalesce(F.sum("youth_count"), F.lit(0)).cast("long").alias("total_youth"),
        F.avg("avg_months_unemployed").alias("avg_months_unemployed"),
    )
    return totals.select(
        "total_job_seekers", "total_employed", "total_unemployed", "total_youth",
        ratio("total_unemployed", "total_job_seekers").alias("unemployment_rate"),
        "avg_months_unemployed",
    )


def gold_training_totals(training: DataFrame) -> DataFrame:
    totals = training.agg(
        F.coalesce(F.sum("demand_count"), F.lit(0)).cast("long").alias("total_demand"),
        F.coalesce(F.sum("interested_count"), F.lit(0)).cast("long").alias("total_interested"),
    )
    return totals.withColumn("interest_rate", ratio("total_interested", "total_demand"))


def gold_digital_totals(digital: DataFrame) -> DataFrame:
    totals = digital.agg(
        F.coalesce(F.sum("total_job_seekers"), F.lit(0)).cast("long").alias("total_job_seekers"),
        F.coalesce(F.sum("smartphone_users"), F.lit(0)).cast("long").alias("smartphone_users"),
        F.coalesce(F.sum("internet_users"), F.lit(0)).cast("long").alias("internet_users"),
    )
    return totals.select(
        "*",
        ratio("smartphone_users", "total_job_seekers").alias("smartphone_rate"),
        ratio("internet_users", "total_job_seekers").alias("internet_rate"),
    )


def highest_risk_township(unemployment: DataFrame) -> DataFrame:
    """Top unemployment rate and every township sharing it, sorted and joined with ', '."""
    rows = unemployment.filter(F.col("township").isNotNull())
    per_rate = rows.groupBy("unemployment_rate_pct").agg(
        F.array_join(F.sort_array(F.collect_list("township")), ", ").alias("townships")
    )
    return per_rate.agg(
        F.max_by("townships", "unemployment_rate_pct").alias("townships"),
        F.max("unemployment_rate_pct").alias("top_rate"),
    )
