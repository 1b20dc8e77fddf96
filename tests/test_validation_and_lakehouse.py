import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import INVALID_ID, seeker_rows, townships
from townpulse.operators import lakehouse as lh
from townpulse.operators import validation as v
from townpulse.plans import lakehouse_jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "townpulse", "plans", "sql")


def duck(sf_dir: str, sql_name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("seeker_submissions", "township_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, f"{sql_name}.sql")) as fh:
        return con.execute(fh.read()).df()


def test_valid_row_is_accepted(spark):
    out = v.validate_surveys(seeker_rows(spark, [{}]), townships(spark), "2026-06-30").first()
    assert out["validation_status"] == "VALID" and out["validation_errors"] == []


def test_each_rule_and_its_order(spark):
    rows = seeker_rows(spark, [
        {"consent_given": "false"},
        {"township": "UNKNOWN"},
        {"consent_given": None, "date_of_birth": "2015-01-01", "id_number": INVALID_ID, "nqf_level": "4.0", "gps_latitude": "-30.0"},
        {"date_of_birth": "1945-06-30"},  # 81 on the reporting date
        {"date_of_birth": "2012-06-30"},  # exactly 14
        {"gps_longitude": None, "gps_latitude": "n/a"},  # one coordinate missing passes
        {"nqf_level": "x"},
        {"township": "  soweto\t"},
        {"township": "Orange Farm"},
    ])
    got = [r["validation_errors"] for r in v.validate_surveys(rows, townships(spark), "2026-06-30").orderBy("file_row").collect()]
    assert got[0] == ["CONSENT_REQUIRED"]
    assert got[1] == ["TOWNSHIP_VALID"]
    assert got[2] == ["CONSENT_REQUIRED", "AGE_RANGE_VALID", "SA_ID_LUHN_VALID", "NQF_LEVEL_VALID", "GPS_IN_GAUTENG"]
    assert got[3] == ["AGE_RANGE_VALID"]
    assert got[4] == [] and got[5] == [] and got[7] == []
    assert got[6] == ["NQF_LEVEL_VALID"]
    assert got[8] == ["TOWNSHIP_VALID"]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="Missing required columns"):
        v.validate_surveys(seeker_rows(spark, [{}]).drop("first_name"), townships(spark))


def test_accepted_plus_rejected_is_received(spark, sf001):
    validated = v.validate_surveys(spark.read.parquet(f"{sf001}/seeker_submissions.parquet"), spark.read.parquet(f"{sf001}/township_codes.parquet"))
    acc, rej = v.split_accepted(validated)
    assert acc.count() + rej.count() == validated.count()
    report = {r["metric"]: r["value"] for r in v.quality_report(validated).collect()}
    assert report["records_received"] == validated.count()
    assert report["records_accepted"] + report["records_rejected"] == report["records_received"]


def test_silver_keeps_latest_and_null_ids_collapse(spark):
    rows = seeker_rows(spark, [
        {"respondent_id": "A", "received_at": "2026-03-01 08:00:00"},
        {"respondent_id": "B", "received_at": "2026-03-05 08:00:00", "currently_employed": "yes"},
        {"respondent_id": "C", "id_number": None},
        {"respondent_id": "D", "id_number": None},
    ])
    silver = lh.silver_table(rows, townships(spark), "2026-06-30")
    got = {r["respondent_id"]: r for r in silver.collect()}
    assert set(got) == {"B", "D"}
    assert got["B"]["currently_employed_bool"] is True


def test_repeated_delivery_counts_once(spark):
    rows = seeker_rows(spark, [{}, {}])
    doubled = rows.unionByName(rows)
    assert v.distinct_submissions(doubled).count() == 2


def test_summary_views_rank_and_ties(spark):
    u = spark.createDataFrame([("A", 50.0), ("B", 50.0), ("C", 70.0)], "township string, unemployment_rate_pct double")
    t = spark.createDataFrame([("A", None, 5), ("A", "x", 5)], "township string, preferred_training_area string, demand_count long")
    d = spark.createDataFrame([("A", 10.0)], "township string, internet_access_pct double")
    out = lh.gold_summary_views(u, t, d).filter(F.col("view_name") == lh.VIEW_UNEMPLOYMENT).orderBy("rank_in_view").collect()
    assert [r["township"] for r in out] == ["C", "A", "B"]
    tr = lh.gold_summary_views(u, t, d).filter(F.col("view_name") == lh.VIEW_TRAINING).orderBy("rank_in_view").collect()
    assert [r["preferred_training_area"] for r in tr] == ["x", None]


def test_highest_risk_lists_ties(spark):
    g = spark.createDataFrame([("B", 60.0), ("A", 60.0), (None, 90.0), ("C", 10.0)], "township string, unemployment_rate_pct double")
    row = lh.highest_risk_township(g).first()
    assert (row["townships"], row["top_rate"]) == ("A, B", 60.0)
    empty = lh.highest_risk_township(g.limit(0)).first()
    assert empty["townships"] is None and empty["top_rate"] is None


def test_late_delivery_report(spark, sf001):
    out = lakehouse_jobs.late_delivery_report(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/seeker_submissions.parquet").dropDuplicates(["load_batch_id", "file_row"])
    assert out.agg(F.sum("rows")).first()[0] == raw.count()
    pdf = raw.select("received_at", "survey_date").toPandas()
    dates = pd.to_datetime(pdf["survey_date"], format="%Y-%m-%d", errors="coerce")
    late = ((pd.to_datetime(pdf["received_at"]).dt.normalize().dt.tz_localize(None) - dates).dt.days >= 15).sum()
    got = out.agg(F.sum("late_rows")).first()[0]
    # Other accepted layouts (yyyy/MM/dd, dd/MM/yyyy) can only add late rows.
    assert got >= late


def test_gold_digital_access_matches_sql(spark, sf01):
    want = duck(sf01, "gold_digital_access").sort_values("township", na_position="first").reset_index(drop=True)
    got = lakehouse_jobs.gold_digital_access(spark, sf01).toPandas().sort_values("township", na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_category_shares_matches_sql(spark, sf01):
    from townpulse.plans import analytics_jobs

    want = duck(sf01, "category_shares")
    got = analytics_jobs.category_shares(spark, sf01).toPandas()

    def rows(df):
        return sorted((r.dimension, r.value or "", r.rows, round(r.share, 12)) for r in df.itertuples(index=False))

    assert rows(got) == rows(want)


def test_latest_per_person_matches_sql(spark, sf01):
    want = duck(sf01, "latest_per_person")
    got = lakehouse_jobs.latest_per_person(spark, sf01).toPandas()

    def rows(df):
        return sorted((r.person_id or "", r.respondent_id, int(r.load_batch_id), int(r.file_row)) for r in df.itertuples(index=False))

    assert rows(got) == rows(want)


def test_national_id_screen_matches_sql(spark, sf01):
    want = duck(sf01, "national_id_screen")
    got = lakehouse_jobs.national_id_screen(spark, sf01).toPandas()

    def rows(df):
        return sorted((int(r.load_batch_id), int(r.file_row), r.id_number or "", bool(r.id_valid)) for r in df.itertuples(index=False))

    assert rows(got) == rows(want)


def test_only_rows_with_a_repeated_key_are_shuffled_whole(spark, tmp_path):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d"), (None, 1, "d"), (None, None, "e"), (2, None, "f"), (2, None, "f")]
    spark.createDataFrame(rows, "load_batch_id long, file_row int, answer string").write.parquet(str(tmp_path / "rows.parquet"))
    table = spark.read.parquet(str(tmp_path / "rows.parquet"))
    expected = sorted(set(rows), key=str)
    split = v.distinct_submissions(table, small=0)
    assert sorted(map(tuple, split.collect()), key=str) == expected
    assert split.filter("answer in ('a', 'c', 'e')").count() == 3
    assert "LeftAnti" in split._jdf.queryExecution().toString()
    # Too many repeated keys to broadcast, and a small table.
    for other in (v.distinct_submissions(table, small=0, most=2), v.distinct_submissions(table)):
        assert sorted(map(tuple, other.collect()), key=str) == expected


def test_latest_row_per_hash_keeps_hashes_as_text(spark):
    first, second = "0a" * 32, "f0" * 32
    rows = spark.createDataFrame(
        [(first, second, 1), (first, None, 2), (None, first, 3), (None, second, 4)], "id_number_hash string, email_hash string, file_row int"
    )
    assert set(map(tuple, lh.latest_per_hash(rows, F.col("file_row")).collect())) == {(first, None, 2), (None, second, 4)}
