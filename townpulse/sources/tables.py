"""Reading the platform's tables.

Every table is one Parquet dataset under a folder the caller names; the
library never assumes where that folder is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 46 columns of the job-seeker form, in template order.
SEEKER_COLUMNS = (
    "respondent_id", "consent_given", "consent_date", "first_name", "last_name", "id_number",
    "date_of_birth", "gender", "nationality", "south_african_citizen", "mobile_number", "email",
    "whatsapp_number", "township", "ward_number", "suburb", "gps_latitude", "gps_longitude",
    "highest_qualification", "education_level_code", "field_of_study", "nqf_level",
    "digital_literacy_level", "currently_employed", "employment_status", "months_unemployed",
    "seeking_work", "previous_job_title", "previous_sector", "preferred_sector",
    "preferred_job_type", "has_smartphone", "has_internet_access", "transport_mode",
    "willing_to_relocate", "training_interest", "preferred_training_area", "household_size",
    "household_income_band", "grant_recipient", "disability_status", "disability_type",
    "available_start_date", "survey_date", "surveyor_name", "source_channel",
)

# Columns a job-seeker file must carry before any row can be validated.
REQUIRED_SEEKER_COLUMNS = (
    "respondent_id", "consent_given", "first_name", "last_name", "id_number",
    "date_of_birth", "gender", "township", "survey_date",
)

# Lineage columns added to every delivered row.
LINEAGE_COLUMNS = ("source_file", "file_row", "load_batch_id", "received_at")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def seekers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seeker_submissions")


def townships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "township_codes")


def service_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_centres")
