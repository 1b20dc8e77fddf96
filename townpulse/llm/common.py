"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.settings import run_dir

WHITE_SPACE = "[ \\t-\\r]+"
#: Rows up to which a stored side table (some dozens of bytes a row) is broadcast.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The written table cuts the lineage, survives lost executors, and gives
    later joins true sizes and exchanges of their own, which adaptive
    execution can split where a key is hot.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows; a larger one is shuffled."""
    return F.broadcast(table) if table.count() <= most else table


def words(text: Column | str) -> Column:
    """The words of a text: runs of anything but space, tab and line breaks (null: none)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
