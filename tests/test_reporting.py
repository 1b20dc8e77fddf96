"""Reporting views, reviewed scores and the published jobs, against SQL and hand-worked rows. Values are made up."""

import collections
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from helpers import seeker_rows, townships


def plain(value):
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(value)
    if value is None or value is pd.NaT or value is pd.NA or isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None)
    return str(value) if isinstance(value, str) else round(float(value), 9)


def rows(frame, columns):
    return collections.Counter(tuple(map(plain, r)) for r in frame[columns].astype(object).itertuples(index=False))


def deliver(spark, folder):
    """Two people, one answering twice from another place, and a shared place."""
    one = seeker_rows(spark, [{"suburb": None, "nationality": "A"}, {"id_number": "9001015009086", "suburb": "East"}], batch=5, received="2026-03-01 08:00:00")
    two = seeker_rows(spark, [{"suburb": "East", "nationality": None, "gps_latitude": "-26.5"}, {"consent_given": "no"}], batch=3, received="2026-03-02 08:00:00")
    one.unionByName(two).unionByName(one).write.parquet(os.path.join(folder, "seeker_submissions.parquet"))
    townships(spark).write.parquet(os.path.join(folder, "township_codes.parquet"))


def test_exported_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from townpulse.sources.sinks import export_csv, read_exported_csv

    made_up = [(1, "", None), (2, None, ""), (3, ' a, "b"\nc ', "N")]
    df = spark.createDataFrame(made_up, "n int, a string, b string")
    export_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_exported_csv(spark, str(tmp_path / "out"), df.schema).collect())) == made_up


def test_strict_silver_keeps_one_typed_row_per_person(spark):
    from townpulse.operators.lakehouse import STRICT_SILVER_COLUMNS, strict_silver

    ids = ["8001015009087", "9001015009086", "5001015009080", "7001015009080", None]
    changes = [{"suburb": " East ", "nqf_level": "4.0", "months_unemployed": "-3.5", "previous_job_title": " Cook", "gender": "FEMALE"},
               {"consent_given": "maybe"}, {"township": None}, {"nqf_level": "11"}, {"nqf_level": "x", "date_of_birth": None}]
    early = seeker_rows(spark, [{"id_number": i, "suburb": "early"} for i in ids], batch=1, received="2026-03-01 08:00:00")
    late = seeker_rows(spark, [{"id_number": i and f" {i} ", **c} for i, c in zip(ids, changes)], batch=2, received="2026-03-02 08:00:00")
    found = strict_silver(late.unionByName(early).unionByName(late), townships(spark))
    assert tuple(found.columns) == STRICT_SILVER_COLUMNS and len(found.columns) == 49
    rows = found.collect()
    assert len(rows) == 5 and sorted(r.validation_status for r in rows) == ["REJECTED"] * 4 + ["VALID"]
    [good] = [r for r in rows if r.validation_status == "VALID"]
    assert (good.suburb, good.nqf_level_int, good.months_unemployed_int, good.previous_job_title, good.gender) == (" East ", 4, -3, " Cook", "Female")
    assert (good.first_name_masked, good.gps_latitude_decimal, str(good.survey_date_date), good.has_internet_access_bool) == ("T***", -26.25, "2026-03-01", False)
    assert not [v for r in rows for v in r if str(v).strip() in {*map(str, ids[:4]), "Person", "Made Up"}]
