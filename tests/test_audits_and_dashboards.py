"""Audits and dashboard tables on small made-up rows, with expected values worked out by hand."""

import datetime as dt

import pytest

from townpulse.operators import audits, lakehouse

D = dt.date.fromisoformat
PERSONS = "person_key string, consent_given boolean, consent_date date, date_of_birth date, location_key string, gender_code string, highest_qualification string, nqf_level int, id_number_hash string"
FACTS = (
    "submission_key string, person_key string, location_key string, township_code string, ward_number string, currently_employed boolean, "
    "months_unemployed int, seeking_work boolean, has_smartphone boolean, has_internet_access boolean, training_interest boolean, willing_to_relocate boolean, "
    "preferred_training_area string, preferred_sector string, digital_literacy_level string, survey_date date, surveyor_name string, source_channel string, "
    "completeness_score double, quality_score double"
)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def persons(spark):
    return spark.createDataFrame([
        ("A", True, D("2026-01-01"), D("2000-06-01"), "L1", "F", "Matric", 4, "h1"),
        ("B", False, None, D("2012-06-02"), None, "M", "Diploma", 6, "h2"),
        ("C", True, None, None, "L2", "F", None, 11, "h2"),
        ("D", None, None, D("1940-01-01"), "L1", None, "Matric", None, None),
        ("D", None, None, D("2030-01-01"), "L1", None, "Matric", 1, None),
    ], PERSONS)


@pytest.fixture(scope="module")
def facts(spark):
    day = D("2026-03-01")
    return spark.createDataFrame([
        ("s1", "A", "L1", "SOWETO", "1", False, 3, True, True, True, True, False, "welding", "RETAIL", "Basic", day, "Q", "web", 90.0, 80.0),
        ("s2", "A", "L1", "SOWETO", "1", False, 30, True, False, False, True, False, "welding", "RETAIL", "Basic", D("2026-03-03"), "Q", "web", 90.0, 60.0),
        ("s3", "B", "L9", "SOWETO", "2", False, -1, False, False, True, None, True, "coding", "mining", "Basic", day, "R", "web", 101.0, None),
        ("s4", "C", "L2", "TEMBISA", None, True, None, None, True, None, False, None, None, None, None, day, None, "web", None, 70.0),
        ("s4", "X", None, "SOWETO", "1", True, 5, False, True, False, True, False, "coding", None, "Good", day, "R", "app", 50.0, 100.0),
    ], FACTS)


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([
        ("L1", "SOWETO", "1", None, -26.2, 27.8), ("L2", "TEMBISA", None, "Ext 1", None, 28.2), ("L3", "SOWETO", "1", None, -26.2, 27.8),
    ], "location_key string, township_code string, ward_number string, suburb string, latitude double, longitude double")


def test_audits_list_the_suspect_rows(persons, facts, places):
    assert rows_of(audits.audit_consent(persons), "person_key") == [("B",)]
    # 14 on the day after, unknown, too old and not yet born; A is 26.
    assert rows_of(audits.audit_age(persons, "2026-06-01"), "person_key") == [("B",), ("C",), ("D",), ("D",)]
    assert rows_of(audits.audit_unlocated(persons, places), "issue", "record_key") == [
        ("location_without_point", "TEMBISA||Ext 1"), ("person_without_location", "B"),
    ]
    assert rows_of(audits.audit_orphan_facts(facts, persons), "submission_key", "person_key") == [("s4", "X")]
    assert rows_of(audits.audit_duplicate_ids(persons), "id_number_hash", "duplicate_count") == [("h2", 2)]
    assert rows_of(audits.table_row_counts({"people": persons, "none": facts.limit(0)}), "table_name", "record_count") == [("none", 0), ("people", 5)]


def test_constraints_pass_unknown_values(persons, facts):
    found = dict(rows_of(audits.check_constraints(persons, facts, facts, "2026-06-01"), "constraint_name", "violations"))
    assert found == {
        "person_nqf_range": 1, "person_consent_date": 1, "person_birth_not_future": 1, "fact_months_non_negative": 1,
        "survey_completeness_range": 1, "survey_quality_range": 0,
    }


def test_programme_counts(spark):
    programmes = spark.createDataFrame([(10, 5, 5), (10, 12, 3), (0, 0, 1), (None, 3, 4)], "enrolled_count int, completed_count int, placed_count int")
    vacancies = spark.createDataFrame([(1,), (-1,), (None,)], "open_vacancies int")
    assert dict(rows_of(audits.check_programme_counts(programmes, vacancies), "check_name", "violations")) == {
        "open_vacancies_non_negative": 1, "completed_le_enrolled": 1, "placed_le_completed": 2, "completion_rate_range": 1, "placement_rate_range": 1,
    }


def test_key_checks_count_nulls_duplicates_and_missing_parents(persons, facts, places):
    found = {tuple(r[:3]): r[3] for r in audits.check_keys(places, persons, facts, facts).collect()}
    wrong = {k: n for k, n in found.items() if n}
    assert wrong == {
        ("dim_person", "pk_duplicate", "person_key"): 2,
        ("dim_person", "unique_duplicate", "id_number_hash"): 2,
        ("dim_location", "unique_duplicate", "township_code|ward_number|suburb"): 2,
        ("fact_employment_status", "pk_duplicate", "submission_key"): 2,
        ("fact_job_seeker_survey", "pk_duplicate", "submission_key"): 2,
        ("fact_employment_status", "fk_missing", "person_key"): 1,
        ("fact_job_seeker_survey", "fk_missing", "person_key"): 1,
        ("fact_employment_status", "fk_missing", "location_key"): 1,
        ("fact_job_seeker_survey", "fk_missing", "location_key"): 1,
    }


def test_gold_totals(spark):
    unemployment = spark.createDataFrame([(10, 6, 4, 3, 2.0), (10, 9, 1, 2, None)], "total_job_seekers long, employed_count long, unemployed_count long, youth_count long, avg_months_unemployed double")
    assert [tuple(r) for r in lakehouse.gold_employment_totals(unemployment).collect()] == [(20, 15, 5, 5, 0.25, 2.0)]
    assert [tuple(r) for r in lakehouse.gold_employment_totals(unemployment.limit(0)).collect()] == [(0, 0, 0, 0, 0.0, None)]
    training = spark.createDataFrame([(8, 2), (2, 2)], "demand_count long, interested_count long")
    assert [tuple(r) for r in lakehouse.gold_training_totals(training).collect()] == [(10, 4, 0.4)]
    digital = spark.createDataFrame([(8, 2, 4)], "total_job_seekers long, smartphone_users long, internet_users long")
    assert [tuple(r) for r in lakehouse.gold_digital_totals(digital).collect()] == [(8, 2, 4, 0.25, 0.5)]
