"""Runnable measure and dashboard jobs over the warehouse star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse import settings
from townpulse.operators import dashboards as db
from townpulse.operators import measures as ms
from townpulse.operators import validation as v
from townpulse.operators import warehouse as wh
from townpulse.plans.lakehouse_jobs import gold_digital_totals
from townpulse.plans.warehouse_jobs import build_star
from townpulse.sources import tables


def _by_township(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, tables_dir)
    return ms.all_measures(star.submissions, star.persons, ["township_code"], settings.as_of(spark))


def population_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: job seekers (people), survey responses and employment records."""
    return _by_township(spark, tables_dir).select("township_code", *ms.POPULATION)


def employment_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: employed, unemployed and work-seeking people and their rates."""
    return _by_township(spark, tables_dir).select("township_code", *ms.EMPLOYMENT)


def duration_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: mean months unemployed and long-term unemployed people."""
    return _by_township(spark, tables_dir).select("township_code", *ms.DURATION)


def youth_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: youth job seekers, youth unemployed and their rate."""
    return _by_township(spark, tables_dir).select("township_code", *ms.YOUTH)


def education_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: mean NQF level and people with matric or higher."""
    return _by_township(spark, tables_dir).select("township_code", *ms.EDUCATION)


def readiness_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: smartphone, training-interest and relocation people and rates."""
    return _by_township(spark, tables_dir).select("township_code", *ms.READINESS)


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per township: mean scores and low-quality surveys."""
    return _by_township(spark, tables_dir).select("township_code", *ms.QUALITY)


def township_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of townships by unemployment rate."""
    return ms.township_rank(_by_township(spark, tables_dir))


def kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of the unemployment rate and quality score per township."""
    return ms.kpi_labels(_by_township(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures over the whole star, plus internet access from gold."""
    star = build_star(spark, tables_dir)
    cols = [
        "total_job_seekers", "total_survey_responses", "unemployed_count", "unemployment_rate",
        "long_term_unemployed", "youth_unemployment_rate", "matric_or_higher_rate", "smartphone_rate", "avg_quality_score",
    ]
    m = ms.all_measures(star.submissions, star.persons, [], settings.as_of(spark)).select(*cols)
    internet = gold_digital_totals(spark, tables_dir).select(F.col("internet_rate").alias("internet_access_rate"))
    # Two single-row results side by side: stack them and keep each column's one value.
    both = m.unionByName(internet, allowMissingColumns=True)
    return both.agg(
        *[F.max(c).alias(c) for c in cols], F.coalesce(F.max("internet_access_rate"), F.lit(0.0)).alias("internet_access_rate")
    )


def slice_measures(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Headline measures under optional dashboard filters (none: the whole star)."""
    star = build_star(spark, tables_dir, joined=True)
    return ms.slice_measures(star.submissions, star.persons, settings.as_of(spark), **filters)


def township_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Township table with a recomputed total row."""
    star = build_star(spark, tables_dir, materialize=True)
    return db.township_matrix(star.submissions, star.persons, settings.as_of(spark))


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share by employment status, transport mode and source channel."""
    accepted = v.accepted_submissions(tables.seekers(spark, tables_dir), tables.townships(spark, tables_dir), settings.as_of(spark))
    return db.category_shares(accepted)


def ward_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployed people by township and ward."""
    return db.ward_breakdown(build_star(spark, tables_dir).submissions)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment facts by months unemployed and by duration band."""
    return db.duration_histogram(build_star(spark, tables_dir).submissions)


def person_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-identifying detail per employment fact."""
    star = build_star(spark, tables_dir, joined=True)
    return db.person_detail(star.submissions, star.persons, settings.as_of(spark))


def profile_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down of people by township, ward, gender, qualification and status."""
    star = build_star(spark, tables_dir, joined=True)
    return db.profile_matrix(star.submissions, star.persons, settings.as_of(spark))


def training_interest_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interested people by training area, and by township and sector."""
    return db.training_interest_breakdown(build_star(spark, tables_dir).submissions)


def qualification_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People by township and highest qualification."""
    star = build_star(spark, tables_dir, joined=True)
    return db.qualification_mix(star.submissions, star.persons, settings.as_of(spark))


def sector_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployed people by township and preferred sector."""
    return db.sector_matrix(build_star(spark, tables_dir).submissions)


def literacy_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People by township and digital literacy, with shares."""
    return db.literacy_mix(build_star(spark, tables_dir).submissions)


def readiness_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Township readiness rates and device use by literacy level."""
    star = build_star(spark, tables_dir, materialize=True)
    return db.readiness_matrix(star.submissions, star.persons, settings.as_of(spark))


def quality_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quality score by township and by surveyor."""
    return db.quality_breakdown(build_star(spark, tables_dir).submissions)


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses, loaded records and quality per calendar day."""
    star = build_star(spark, tables_dir)
    calendar = wh.date_dimension(star.employment, star.surveys)
    return db.daily_trend(calendar, star.submissions)


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected rows per delivered file."""
    validated = v.validate_surveys(
        v.distinct_submissions(tables.seekers(spark, tables_dir)), tables.townships(spark, tables_dir), settings.as_of(spark)
    )
    return db.source_file_quality(validated)


def low_quality_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveys scoring below 70."""
    return db.low_quality_records(build_star(spark, tables_dir).submissions)


def row_level_access(spark: SparkSession, tables_dir: str, user_email: str | None = None) -> DataFrame:
    """Employment facts in the townships granted to one dashboard user."""
    from townpulse.operators.privacy import restrict_to_user

    user = user_email or spark.conf.get("townpulse.dashboard.user", None)
    if not user:
        raise ValueError("A dashboard user email is required (argument or townpulse.dashboard.user).")
    star = build_star(spark, tables_dir)
    access = tables.read_table(spark, tables_dir, "dashboard_access")
    facts = star.employment.select("submission_key", "person_key", "township_code", "survey_date")
    return restrict_to_user(facts, access, user)
