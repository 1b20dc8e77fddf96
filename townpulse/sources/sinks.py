"""Writers: published tables, bronze appends, CSV and JSON exports.

Aggregated outputs (gold tables, reports) are small, so they may be written as
one headed CSV file; row-level exports stay partitioned so no single task
writes the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from townpulse.settings import run_dir

#: Stands for null in exported CSV files, as many databases write it; empty text stays empty.
NULL = "\\N"


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the data and schema at ``path``, register ``name`` over it and read it back."""
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def settled(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    A lost executor then doesn't repeat it, and a join reads it through an exchange
    of its own, so that Spark can split a hot key.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bronze_append(df: DataFrame, path: str, partition_col: str = "_bronze_load_date") -> None:
    """Append raw rows partitioned by load date."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Headed CSV whose values survive a read back: commas, quotes and line breaks, and empty text beside null.

    ``single_file`` coalesces to one task and is meant for aggregates only.
    Exports of whole tables can be compressed, which readers notice by the suffix.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", NULL)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", NULL)
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row; used for metric and fairness reports."""
    df.coalesce(1).write.mode("overwrite").json(path)
