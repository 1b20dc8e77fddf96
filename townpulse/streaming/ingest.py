"""Structured Streaming over a landing folder of delivered job-seeker files.

* ``ingest_to_bronze``: each new file is read once and its rows appended to
  bronze exactly once. The file source's checkpoint remembers which files
  were taken; ``foreachBatch`` anti-joins each micro-batch with the stored
  (load_batch_id, file_row), so a replayed or re-delivered batch adds nothing,
  and a new checkpoint over an old bronze folder loses nothing.
* ``township_kpi_stream``: running per-township counts of accepted rows. A row
  counts once, however late it or its repetition arrives: the keys seen so far
  are kept with the aggregates as the stream's state, on the executors' disks and
  in the checkpoint, so a step costs no more than its own rows and a restart
  resumes exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.functions.text import flag_two_valued, township_code
from townpulse.operators import lakehouse as lh
from townpulse.operators import validation as v

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def landing_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    # Files count as new by name, however old their modification time is.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def ingest_to_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file not yet ingested, then stop (``availableNow``)."""
    rows_path = os.path.join(bronze_dir, "rows")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = lh.bronze_rows(v.distinct_submissions(batch))
        if _exists(session, rows_path):
            seen = session.read.parquet(rows_path).select("load_batch_id", "file_row")
            new = new.join(seen, ["load_batch_id", "file_row"], "left_anti")
        new.write.mode("append").partitionBy("_bronze_load_date").parquet(rows_path)

    query = (
        landing_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def bronze_batch_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows that reached bronze per delivered batch, with the batch's arrival time."""
    rows = spark.read.parquet(os.path.join(bronze_dir, "rows"))
    return rows.groupBy("load_batch_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows_ingested")
    )


def township_kpi_stream(stream: DataFrame, township_codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Running accepted and unemployed rows and latest arrival per township code."""
    distinct = stream.dropDuplicates(["load_batch_id", "file_row"])
    validated = v.validate_surveys(distinct, township_codes, as_of).filter(F.col("validation_status") == "VALID")
    return validated.groupBy(township_code("township").alias("township_code")).agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        F.sum((~flag_two_valued("currently_employed")).cast("long")).alias("unemployed_rows"),
        F.max("received_at").alias("last_received_at"),
    )


def run_township_kpis(
    spark: SparkSession,
    landing_dir: str,
    township_codes: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    as_of: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Update the KPI table with every file not yet processed, then stop.

    Each micro-batch receives the full (small) per-township table in complete
    mode and overwrites the published copy; the aggregation state itself is
    in the checkpoint.
    """
    kpis = township_kpi_stream(landing_stream(spark, landing_dir, schema, max_files_per_trigger), township_codes, as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    # State on disk rather than in memory; a session that names a store keeps its own.
    chosen = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, chosen or ON_DISK)
    try:
        query = (
            kpis.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE)
