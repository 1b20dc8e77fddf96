"""Runnable warehouse jobs: typing, protection, dimensions, facts, audits and the daily load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse import settings
from townpulse.functions.crypto import decrypt_text, encrypt_text, hmac_sha256_hex, require_aes_key, require_secret
from townpulse.functions.dates import parse_date
from townpulse.functions.numbers import pct_half_up, count_if
from townpulse.functions.text import first_char_mask, flag_two_valued, integer_part, strip_or_null, township_code
from townpulse.operators import audits as au
from townpulse.operators import validation as v
from townpulse.operators import warehouse as wh
from townpulse.plans.warehouse_load import EMPLOYMENT, erase_withdrawn, load_warehouse, read_warehouse
from townpulse.sources import tables
from townpulse.sources.sinks import settled
from townpulse.sources.survey_files import read_deliveries


@dataclass
class Star:
    """The warehouse as one load of all delivered rows builds it (not yet written)."""

    submissions: DataFrame
    locations: DataFrame
    person_state: DataFrame
    persons: DataFrame
    employment: DataFrame
    surveys: DataFrame


def build_star(spark: SparkSession, tables_dir: str, protect: bool = False, materialize: bool = False, joined: bool = False) -> Star:
    """Accepted submissions typed into dimensions and facts.

    With ``protect`` the identifier hashes and encrypted names are computed
    (and their secrets required); analytic jobs leave them out. Jobs that
    read the star in many branches pass ``materialize`` so the typed
    submissions are checkpointed to the shared folder once instead of being
    re-derived from the raw rows in every branch. Jobs that join facts with
    people pass ``joined``: the people are written first, so that Spark can split
    the one ID that a tenth of all rows share.
    """
    as_of = settings.as_of(spark)
    tc = tables.townships(spark, tables_dir)
    accepted = v.accepted_submissions(tables.seekers(spark, tables_dir), tc, as_of)
    hmac = aes = None
    if protect:
        hmac = require_secret(settings.hmac_secret(spark), "hashing secret").decode()
        aes = require_aes_key(settings.aes_key(spark))
    subs = wh.typed_submissions(accepted, tc, as_of, hmac, aes)
    if materialize:
        settings.ensure_checkpoint_dir(spark)
        subs = subs.checkpoint(eager=True)
    state = wh.merge_persons(None, subs)
    persons = wh.person_dimension(state)
    if joined:
        persons = settled(persons, "people")
    return Star(
        submissions=subs,
        locations=wh.merge_locations(None, subs),
        person_state=state,
        persons=persons,
        employment=wh.employment_facts(subs),
        surveys=wh.survey_facts(subs),
    )


# -- row-level typing and protection ----------------------------------------------

def warehouse_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse typing of every delivered row: two-valued flags, dates, codes, integers."""
    raw = tables.seekers(spark, tables_dir)
    return raw.select(
        "respondent_id",
        flag_two_valued("consent_given").alias("consent_given"),
        flag_two_valued("currently_employed").alias("currently_employed"),
        parse_date("date_of_birth").alias("date_of_birth"),
        parse_date("survey_date").alias("survey_date"),
        township_code("township").alias("township"),
        strip_or_null("ward_number").alias("ward_number"),
        strip_or_null("suburb").alias("suburb"),
        integer_part("nqf_level").alias("nqf_level"),
        integer_part("months_unemployed").alias("months_unemployed"),
        "load_batch_id", "file_row",
    )


def identifier_pseudonymisation(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Keyed hashes of national ID, mobile, email and WhatsApp for every delivered row."""
    key = settings.hmac_secret(spark, secret)
    raw = tables.seekers(spark, tables_dir)
    return raw.select(
        "load_batch_id", "file_row",
        *[hmac_sha256_hex(c, key).alias(f"{c}_hash") for c in ("id_number", "mobile_number", "email", "whatsapp_number")],
    )


def name_encryption(spark: SparkSession, tables_dir: str, key: str | bytes | None = None) -> DataFrame:
    """AES-GCM ciphertext of first and last names for every delivered row."""
    k = settings.aes_key(spark, key)
    raw = tables.seekers(spark, tables_dir)
    return raw.select(
        "load_batch_id", "file_row",
        encrypt_text("first_name", k).alias("first_name_encrypted"),
        encrypt_text("last_name", k).alias("last_name_encrypted"),
    )


def decrypt_names(df: DataFrame, key: str | bytes) -> DataFrame:
    """Plain names back from ``name_encryption`` output, for key holders."""
    return df.select(
        "load_batch_id", "file_row",
        decrypt_text("first_name_encrypted", key).alias("first_name"),
        decrypt_text("last_name_encrypted", key).alias("last_name"),
    )


def name_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names: first character and three stars."""
    raw = tables.seekers(spark, tables_dir)
    return raw.select(
        "load_batch_id", "file_row",
        first_char_mask("first_name").alias("first_name_masked"),
        first_char_mask("last_name").alias("last_name_masked"),
    )


def staging_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct received row as a JSON payload with status and errors."""
    secret = require_secret(settings.hmac_secret(spark), "hashing secret").decode()
    validated = v.validate_surveys(
        v.distinct_submissions(tables.seekers(spark, tables_dir)), tables.townships(spark, tables_dir), settings.as_of(spark)
    )
    return wh.staging_payloads(validated, secret)


# -- dimensions and facts -----------------------------------------------------------

def location_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One location per township, ward and suburb, first coordinates kept."""
    star = build_star(spark, tables_dir)
    return star.locations.select("township_code", "ward_number", "suburb", "municipality", "latitude", "longitude")


def person_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person, latest attributes winning."""
    p = build_star(spark, tables_dir).persons
    return p.select(
        "person_key", F.col("gender_code").alias("gender"), "date_of_birth", "highest_qualification", "nqf_level",
        F.col("employment_status_code").alias("employment_status"), "township_code", "first_seen_batch",
        "update_count", "consent_version",
    )


def employment_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One employment fact per accepted submission."""
    return build_star(spark, tables_dir).employment.select(*wh.EMPLOYMENT_FACT_COLUMNS)


def survey_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One survey fact per accepted submission."""
    return build_star(spark, tables_dir).surveys.select(*wh.SURVEY_FACT_COLUMNS)


def person_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT and UPDATE entries of the person dimension with old and new attributes."""
    star = build_star(spark, tables_dir, protect=True)
    log = wh.person_change_log(star.submissions)
    return log.select("person_key", "change_seq", "operation", "load_batch_id", "file_row", "old_values", "new_values")


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar covering every fact survey date."""
    star = build_star(spark, tables_dir)
    return wh.date_dimension(star.employment, star.surveys)


def reference_seed(existing: DataFrame, seed: DataFrame) -> DataFrame:
    """Insert seed township codes that are not yet present."""
    return wh.seed_reference(existing, seed, "township_code")


def unemployment_by_township(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and unemployment rate per listed township name."""
    star = build_star(spark, tables_dir)
    names = F.broadcast(tables.townships(spark, tables_dir).select("township_code", "township_name"))
    counted = star.employment.join(names, "township_code", "inner").groupBy("township_name").agg(
        F.count(F.lit(1)).alias("total_people"),
        count_if(F.col("currently_employed") == F.lit(False)).alias("unemployed_count"),
    )
    return counted.withColumn("unemployment_rate", pct_half_up("unemployed_count", "total_people"))


# -- audits ---------------------------------------------------------------------------

def audit_consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose latest consent is false."""
    return au.audit_consent(build_star(spark, tables_dir).persons)


def audit_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with a missing birth date or an age outside 14 to 80."""
    return au.audit_age(build_star(spark, tables_dir).persons, settings.as_of(spark))


def audit_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People without a location and locations without a point."""
    star = build_star(spark, tables_dir)
    return au.audit_unlocated(star.persons, star.locations)


def audit_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment facts whose person is missing."""
    star = build_star(spark, tables_dir, joined=True)
    return au.audit_orphan_facts(star.employment, star.persons)


def audit_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed ID hashes found on more than one accepted row."""
    secret = require_secret(settings.hmac_secret(spark), "hashing secret").decode()
    accepted = v.accepted_submissions(
        tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark)
    )
    return au.audit_duplicate_ids(accepted.select(hmac_sha256_hex("id_number", secret).alias("id_number_hash")))


def _warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    star = build_star(spark, tables_dir, materialize=True)
    distinct = v.distinct_submissions(tables.seekers(spark, tables_dir))
    return {
        "township_codes": tables.townships(spark, tables_dir),
        "dim_location": star.locations,
        "dim_person": star.persons,
        "fact_employment_status": star.employment,
        "fact_job_seeker_survey": star.surveys,
        "staging_job_seekers": distinct.select("load_batch_id", "file_row"),
        "person_audit_log": star.submissions.select("submission_key"),
        "etl_run_log": distinct.select("load_batch_id").distinct(),
    }


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the warehouse tables after loading every delivered batch."""
    return au.table_row_counts(_warehouse_tables(spark, tables_dir))


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the warehouse's declared value constraints."""
    star = build_star(spark, tables_dir)
    return au.check_constraints(star.persons, star.employment, star.surveys, settings.as_of(spark))


def key_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key, unique and foreign-key violations."""
    star = build_star(spark, tables_dir, protect=True, materialize=True, joined=True)
    return au.check_keys(star.locations, star.persons, star.employment, star.surveys)


def scheduled_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One violation count per audit check, with pass/fail."""
    star = build_star(spark, tables_dir, protect=True, materialize=True)
    as_of = settings.as_of(spark)
    counts = [
        au.audit_consent(star.persons).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("consent_false").alias("check_name"), "violations"),
        au.audit_age(star.persons, as_of).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("age_out_of_range").alias("check_name"), "violations"),
    ]
    unlocated = au.audit_unlocated(star.persons, star.locations)
    for issue in ("person_without_location", "location_without_point"):
        counts.append(unlocated.filter(F.col("issue") == issue).agg(F.count(F.lit(1)).alias("violations")).select(F.lit(issue).alias("check_name"), "violations"))
    counts.append(au.audit_orphan_facts(star.employment, star.persons).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("orphan_employment_facts").alias("check_name"), "violations"))
    counts.append(au.audit_duplicate_ids(star.submissions.select("id_number_hash")).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("duplicate_id_hashes").alias("check_name"), "violations"))
    counts.append(au.check_constraints(star.persons, star.employment, star.surveys, as_of).select(
        F.col("constraint_name").alias("check_name"), "violations"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("check_name", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed"))


# -- the daily load ----------------------------------------------------------------------

def _load(spark: SparkSession, raw: DataFrame, township_codes: DataFrame, warehouse_dir: str, **how) -> DataFrame:
    return load_warehouse(
        spark, raw, township_codes, warehouse_dir, settings.hmac_secret(spark), settings.aes_key(spark), settings.as_of(spark), **how
    )


def survey_files_to_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validate, protect and load every delivered batch; one ledger row per batch."""
    target = warehouse_dir or settings.run_dir(spark, "warehouse")
    return _load(spark, tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), target)


def checked_warehouse_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the batches whose accepted rows keep every value constraint; the others fail and stay invisible."""
    target = warehouse_dir or settings.run_dir(spark, "warehouse")
    columns = ("load_batch_id", "records_received", "records_loaded", "records_rejected", "violating_rows", "failed_constraints", "status")
    return _load(spark, tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), target, checked=True, report=columns)


def consent_withdrawal_erasure(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every delivered batch, then erase what people submitted before they refused consent."""
    target = warehouse_dir or settings.run_dir(spark, "warehouse")
    survey_files_to_warehouse(spark, tables_dir, target)
    return erase_withdrawn(spark, target, tables.townships(spark, tables_dir))


def load_delivery_folder(spark: SparkSession, folder: str, township_codes: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load the CSV files and workbooks of a folder into the star; one row per file, with its facts that readers see."""
    columns = ("load_batch_id", "records_received", "records_loaded", "records_rejected", "status")
    loaded = _load(spark, read_deliveries(spark, folder), township_codes, warehouse_dir, report=columns)
    facts = read_warehouse(spark, warehouse_dir)[EMPLOYMENT]
    if facts is None:
        return loaded.select(*columns[:-1], F.lit(0).cast("long").alias("facts_visible"), "status")
    visible = facts.groupBy("load_batch_id").agg(F.count("*").alias("facts_visible"))
    return loaded.join(visible, "load_batch_id", "left").select(*columns[:-1], F.coalesce("facts_visible", F.lit(0)).alias("facts_visible"), "status")
