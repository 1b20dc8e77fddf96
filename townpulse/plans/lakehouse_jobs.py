"""Runnable lakehouse jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. They read the
delivered tables, run the operators and return the result as a DataFrame
(lazily; nothing is collected to the driver).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse import settings
from townpulse.operators import lakehouse as lh
from townpulse.operators import validation as v
from townpulse.sources import tables
from townpulse.sources.sinks import bronze_append, export_csv, publish_table, read_exported_csv


def _silver(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = lh.GOLD_INPUT_COLUMNS) -> DataFrame:
    return lh.silver_table(
        tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark), columns
    )


def survey_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its failed warehouse rules and VALID/REJECTED status."""
    validated = v.validate_surveys(
        tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark)
    )
    return validated.select("load_batch_id", "file_row", "respondent_id", "validation_errors", "validation_status")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, accepted and rejected counts, rates, and rows per error code."""
    validated = v.validate_surveys(
        tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark)
    )
    return v.quality_report(validated)


def national_id_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with whether its national ID is well formed."""
    return v.national_id_screen(tables.seekers(spark, tables_dir))


def silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest cleaned, masked row per hashed national ID with its silver status."""
    cols = tuple(dict.fromkeys((*lh.SILVER_SNAPSHOT_COLUMNS, *lh.LINEAGE_COLUMNS)))
    silver = lh.silver_snapshot(_silver(spark, tables_dir, cols))
    return publish_table(silver, "silver_job_seekers", os.path.join(settings.run_dir(spark, "silver"), "job_seekers"))


def silver_strict_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the full silver table under strict validation."""
    silver = lh.strict_silver(tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark))
    return publish_table(silver, "silver_job_seekers_strict", out_dir or settings.run_dir(spark, "silver_strict"))


def latest_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered submission per national ID."""
    return lh.latest_per_person(tables.seekers(spark, tables_dir))


def gold_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-township counts and unemployment rate from valid silver rows."""
    return lh.gold_unemployment(_silver(spark, tables_dir))


def gold_training_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township and training area: demand, interest and interest rate."""
    return lh.gold_training_demand(_silver(spark, tables_dir))


def gold_digital_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-township smartphone and internet access."""
    return lh.gold_digital_access(_silver(spark, tables_dir))


def gold_summary_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gold tables ranked for dashboards."""
    silver = _silver(spark, tables_dir)
    return lh.gold_summary_views(
        lh.gold_unemployment(silver), lh.gold_training_demand(silver), lh.gold_digital_access(silver)
    )


def gold_employment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-area employment totals from the unemployment gold table."""
    return lh.gold_employment_totals(gold_unemployment(spark, tables_dir))


def gold_training_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-area training demand and interest."""
    return lh.gold_training_totals(gold_training_demand(spark, tables_dir))


def gold_digital_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-area smartphone and internet users and their shares."""
    return lh.gold_digital_totals(gold_digital_access(spark, tables_dir))


def highest_risk_township(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Township(s) with the highest unemployment rate, ties listed together."""
    return lh.highest_risk_township(gold_unemployment(spark, tables_dir))


def age_by_two_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age on the reporting date by calendar years and by twelve-month periods."""
    from townpulse.functions.dates import age_months_method, age_years, parse_date

    as_of = settings.as_of(spark)
    rows = v.distinct_submissions(tables.seekers(spark, tables_dir))
    birth = parse_date("date_of_birth")
    return rows.select(
        "load_batch_id", "file_row", birth.alias("birth_date"),
        age_years(birth, as_of).alias("age_years"), age_months_method(birth, as_of).alias("age_months_method"),
    )


def _written_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if fs.exists(p) else None


def bronze_append_new(spark: SparkSession, raw: DataFrame, bronze_path: str, loaded_at: str | None = None) -> None:
    """Append delivered rows to bronze unless their (batch, row) is already there, so reruns add nothing."""
    rows = lh.bronze_rows(raw, loaded_at)
    existing = _written_parquet(spark, bronze_path)
    if existing is not None:
        rows = rows.join(existing.select("load_batch_id", "file_row").distinct(), ["load_batch_id", "file_row"], "left_anti")
    bronze_append(rows, bronze_path)


def bronze_to_gold_refresh(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Append raw rows to bronze, rebuild silver and publish the gold tables and views.

    Returns the unemployment gold table as published.
    """
    lake = lake_dir or settings.run_dir(spark, "lakehouse")
    bronze_path = os.path.join(lake, "bronze", "job_seekers")
    bronze_append_new(spark, tables.seekers(spark, tables_dir), bronze_path)
    bronze = spark.read.parquet(bronze_path)
    silver = publish_table(
        lh.silver_table(bronze, tables.townships(spark, tables_dir), settings.as_of(spark)),
        "silver_job_seekers", os.path.join(lake, "silver", "job_seekers"),
    )
    gold = {
        "gold_unemployment_by_township": lh.gold_unemployment(silver),
        "gold_skills_training_demand": lh.gold_training_demand(silver),
        "gold_digital_access": lh.gold_digital_access(silver),
    }
    published = {name: publish_table(df, name, os.path.join(lake, "gold", name)) for name, df in gold.items()}
    views = lh.gold_summary_views(*published.values())
    for view in (lh.VIEW_UNEMPLOYMENT, lh.VIEW_TRAINING, lh.VIEW_DIGITAL):
        views.filter(F.col("view_name") == view).createOrReplaceTempView(view)
    for name, df in published.items():
        export_csv(df, os.path.join(lake, "export", name), single_file=True)
    return published["gold_unemployment_by_township"]


def gold_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headed CSV exports of the gold tables, accepted and rejected rows and the quality report."""
    target = out_dir or settings.run_dir(spark, "exports")
    silver = _silver(spark, tables_dir)
    validated = v.validate_surveys(tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark))
    rows = validated.select(
        "load_batch_id", "file_row", "respondent_id",
        F.array_join("validation_errors", ";").alias("validation_errors"), "validation_status",
    )
    accepted, rejected = v.split_accepted(rows)
    exports = {
        "gold_unemployment": (lh.gold_unemployment(silver), True),
        "gold_training_demand": (lh.gold_training_demand(silver), True),
        "gold_digital_access": (lh.gold_digital_access(silver), True),
        "accepted_rows": (accepted, False),
        "rejected_rows": (rejected, False),
        "quality_report": (v.quality_report(validated), True),
    }
    counts = []
    for name, (df, single) in exports.items():
        path = os.path.join(target, name)
        export_csv(df, path, single_file=single)
        back = read_exported_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("export_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Days after the survey date from which a delivered row counts as late.
LATE_AFTER_DAYS = 15


def late_delivery_report(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered file: rows, rows arriving late after their survey date, and the longest delay.

    Helps chase field teams whose files arrive weeks after the interviews.
    Rows whose survey date does not parse are counted but never late.
    """
    from townpulse.functions.dates import parse_date
    from townpulse.functions.numbers import ratio

    rows = v.distinct_submissions(tables.seekers(spark, tables_dir))
    delay = F.datediff(F.to_date("received_at"), parse_date("survey_date"))
    per_file = rows.groupBy("source_file", "load_batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(delay >= late_after_days, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
    return per_file.withColumn("late_share", ratio("late_rows", "rows"))
