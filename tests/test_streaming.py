import os
import tempfile

from helpers import seeker_rows, townships
from townpulse.streaming import ingest


def test_ingest_restart_equals_single_run(spark):
    b1 = seeker_rows(spark, [{}, {}], batch=1, received="2026-03-01 08:00:00")
    b2 = seeker_rows(spark, [{}, {"township": "TEMBISA"}, {}], batch=2, received="2026-03-02 08:00:00")
    schema = b1.schema
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    b1.coalesce(1).write.parquet(os.path.join(landing, "d1"))
    ingest.ingest_to_bronze(spark, os.path.join(landing, "d1"), os.path.join(root, "bronze"), os.path.join(root, "cp"), schema)
    first = {r["load_batch_id"]: r["rows_ingested"] for r in ingest.bronze_batch_counts(spark, os.path.join(root, "bronze")).collect()}
    assert first == {1: 2}
    # Restart on the same source after more files arrive: earlier files are not read again.
    b1.unionByName(b2).coalesce(1).write.mode("append").parquet(os.path.join(landing, "d1"))
    ingest.ingest_to_bronze(spark, os.path.join(landing, "d1"), os.path.join(root, "bronze"), os.path.join(root, "cp"), schema)
    again = {r["load_batch_id"]: r["rows_ingested"] for r in ingest.bronze_batch_counts(spark, os.path.join(root, "bronze")).collect()}
    assert again == {1: 2, 2: 3}


def test_new_checkpoint_over_old_bronze_keeps_new_rows(spark):
    old = seeker_rows(spark, [{}, {}], batch=1, received="2026-03-01 08:00:00")
    new = seeker_rows(spark, [{}, {}, {}], batch=2, received="2026-03-02 08:00:00")
    root = tempfile.mkdtemp(prefix="stream-")
    for name, rows in (("first", old), ("second", old.unionByName(new))):
        landing = os.path.join(root, name)
        rows.coalesce(1).write.parquet(landing)
        ingest.ingest_to_bronze(spark, landing, os.path.join(root, "bronze"), os.path.join(root, f"checkpoint-{name}"), old.schema)
    found = {r["load_batch_id"]: r["rows_ingested"] for r in ingest.bronze_batch_counts(spark, os.path.join(root, "bronze")).collect()}
    assert found == {1: 2, 2: 3}


def test_township_kpis_stream(spark):
    b1 = seeker_rows(spark, [{}, {"currently_employed": "yes"}], batch=1, received="2026-03-01 08:00:00")
    b2 = seeker_rows(spark, [{"township": "TEMBISA"}, {"consent_given": "no"}], batch=2, received="2026-03-02 08:00:00")
    root = tempfile.mkdtemp(prefix="kpi-")
    landing = os.path.join(root, "landing")
    b1.coalesce(1).write.parquet(landing)
    ingest.run_township_kpis(spark, landing, townships(spark), os.path.join(root, "out"), os.path.join(root, "cp"), b1.schema, "2026-06-30")
    b1.unionByName(b2).coalesce(1).write.mode("append").parquet(landing)  # batch 1 delivered twice
    ingest.run_township_kpis(spark, landing, townships(spark), os.path.join(root, "out"), os.path.join(root, "cp"), b1.schema, "2026-06-30")
    got = {r["township_code"]: (r["accepted_rows"], r["unemployed_rows"]) for r in spark.read.parquet(os.path.join(root, "out")).collect()}
    assert got == {"SOWETO": (2, 1), "TEMBISA": (1, 1)}


def test_kpis_count_late_and_repeated_rows_right(spark, tmp_path):
    """Made-up deliveries: one far behind the newest, and one repeated months after it first came."""
    landing = str(tmp_path / "landing")
    first = seeker_rows(spark, [{}, {}], batch=1, received="2026-01-05 08:00:00")
    newest = seeker_rows(spark, [{}], batch=2, received="2026-06-20 08:00:00")
    late = seeker_rows(spark, [{"currently_employed": "yes"}], batch=3, received="2026-02-01 08:00:00")
    for rows in (first, newest, late.unionByName(first)):
        rows.coalesce(1).write.mode("append").parquet(landing)
        ingest.run_township_kpis(spark, landing, townships(spark), str(tmp_path / "out"), str(tmp_path / "cp"), first.schema, "2026-06-30")
    row = spark.read.parquet(str(tmp_path / "out")).first()
    assert (row.township_code, row.accepted_rows, row.unemployed_rows, str(row.last_received_at)) == ("SOWETO", 4, 3, "2026-06-20 08:00:00")
