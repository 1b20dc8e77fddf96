"""Data audits over the star: listings of suspect rows and per-check violation counts.

Each count is a single aggregate (or an anti join for foreign keys); results
are unioned into small tables, so a full audit is a handful of scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townpulse.functions.dates import age_years, as_of_date
from townpulse.functions.numbers import count_if


def audit_consent(persons: DataFrame) -> DataFrame:
    return persons.filter(F.col("consent_given") == F.lit(False)).select("person_key", "consent_given")


def audit_age(persons: DataFrame, as_of: str | None = None) -> DataFrame:
    age = age_years("date_of_birth", as_of)
    return persons.select("person_key", "date_of_birth", age.alias("age")).filter(
        F.col("date_of_birth").isNull() | ~F.col("age").between(14, 80)
    )


def audit_unlocated(persons: DataFrame, locations: DataFrame) -> DataFrame:
    people = persons.filter(F.col("location_key").isNull()).select(
        F.lit("person_without_location").alias("issue"), F.col("person_key").alias("record_key")
    )
    places = locations.filter(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        F.lit("location_without_point").alias("issue"),
        F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("township_code", "ward_number", "suburb")]).alias("record_key"),
    )
    return people.unionByName(places)


def audit_orphan_facts(facts: DataFrame, persons: DataFrame) -> DataFrame:
    return facts.join(persons.select("person_key"), "person_key", "left_anti").select("submission_key", "person_key")


def audit_duplicate_ids(hashed: DataFrame) -> DataFrame:
    return (
        hashed.filter(F.col("id_number_hash").isNotNull())
        .groupBy("id_number_hash")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("table_name"), "record_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _violations(df: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    """One pass over ``df`` counting rows where each predicate is false (unknown passes)."""
    agg = df.agg(*[count_if(~pred).alias(name) for name, pred in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations")) for n in checks]))
    return agg.select(stacked.alias("c")).select("c.name", "c.violations")


def person_constraints(as_of: str | None = None) -> dict[str, F.Column]:
    return {
        "person_nqf_range": F.col("nqf_level").between(1, 10),
        "person_consent_date": ~F.col("consent_given") | F.col("consent_date").isNotNull(),
        "person_birth_not_future": F.col("date_of_birth") <= as_of_date(as_of),
    }


def employment_constraints() -> dict[str, F.Column]:
    return {"fact_months_non_negative": F.col("months_unemployed") >= 0}


def survey_constraints() -> dict[str, F.Column]:
    return {
        "survey_completeness_range": F.col("completeness_score").between(0, 100),
        "survey_quality_range": F.col("quality_score").between(0, 100),
    }


def broken_constraints(as_of: str | None = None) -> F.Column:
    """Names of the constraints that one typed submission breaks, alphabetical."""
    every = {**person_constraints(as_of), **employment_constraints(), **survey_constraints()}
    return F.array_compact(F.array(*[F.when(~every[name], F.lit(name)) for name in sorted(every)]))


def check_constraints(persons: DataFrame, employment: DataFrame, surveys: DataFrame, as_of: str | None = None) -> DataFrame:
    p = _violations(persons, person_constraints(as_of))
    e = _violations(employment, employment_constraints())
    s = _violations(surveys, survey_constraints())
    return p.unionByName(e).unionByName(s).withColumnRenamed("name", "constraint_name")


def programme_constraints() -> dict[str, F.Column]:
    completion = F.when(F.col("enrolled_count") != 0, F.col("completed_count") * 100.0 / F.col("enrolled_count"))
    placement = F.when(F.col("completed_count") != 0, F.col("placed_count") * 100.0 / F.col("completed_count"))
    return {
        "completed_le_enrolled": F.col("completed_count") <= F.col("enrolled_count"),
        "placed_le_completed": F.col("placed_count") <= F.col("completed_count"),
        "completion_rate_range": completion.between(0, 100),
        "placement_rate_range": placement.between(0, 100),
    }


def check_programme_counts(programmes: DataFrame, vacancies: DataFrame) -> DataFrame:
    v = _violations(vacancies, {"open_vacancies_non_negative": F.col("open_vacancies") >= 0})
    p = _violations(programmes, programme_constraints())
    return v.unionByName(p).withColumnRenamed("name", "check_name")


def _key_rows(df: DataFrame, table: str, column: str, key: F.Column, pk: bool) -> DataFrame:
    keyed = df.select(key.alias("_k"))
    counts = keyed.filter(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
    dup = counts.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("pk_duplicate" if pk else "unique_duplicate").alias("check_name"),
        F.lit(column).alias("column_name"), "violations",
    )
    if not pk:
        return dup
    nulls = keyed.agg(count_if(F.col("_k").isNull()).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("pk_null").alias("check_name"), F.lit(column).alias("column_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    return nulls.unionByName(dup)


def _fk_rows(df: DataFrame, table: str, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    children = df.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
    missing = children.join(parent.select(F.col(parent_col).alias("_k")).distinct(), "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("fk_missing").alias("check_name"), F.lit(column).alias("column_name"), "violations"
    )


def check_keys(locations: DataFrame, persons: DataFrame, employment: DataFrame, surveys: DataFrame) -> DataFrame:
    natural = F.to_json(F.struct("township_code", "ward_number", "suburb"), {"ignoreNullFields": "false"})
    parts = [
        _key_rows(locations, "dim_location", "location_key", F.col("location_key"), True),
        _key_rows(persons, "dim_person", "person_key", F.col("person_key"), True),
        _key_rows(employment, "fact_employment_status", "submission_key", F.col("submission_key"), True),
        _key_rows(surveys, "fact_job_seeker_survey", "submission_key", F.col("submission_key"), True),
        _key_rows(persons, "dim_person", "id_number_hash", F.col("id_number_hash"), False),
        _key_rows(locations, "dim_location", "township_code|ward_number|suburb", natural, False),
        _fk_rows(employment, "fact_employment_status", "person_key", persons, "person_key"),
        _fk_rows(employment, "fact_employment_status", "location_key", locations, "location_key"),
        _fk_rows(surveys, "fact_job_seeker_survey", "person_key", persons, "person_key"),
        _fk_rows(surveys, "fact_job_seeker_survey", "location_key", locations, "location_key"),
    ]
    return reduce(DataFrame.unionByName, parts)
