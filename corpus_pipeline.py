"""Prepares a document corpus for training: rules, line and near deduplication, mixing, packing.

``run`` applies the stages in order. Each takes the documents its predecessor
left and returns those that go on, in the same columns; the last returns the
packed sequences. Every stage's result is written to the shared folder and read
back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from townpulse.llm.common import documents, stored
from townpulse.llm.line_dedup import without_repeated_lines
from townpulse.llm.mixing import mixed
from townpulse.llm.near_duplicates import one_of_each
from townpulse.llm.packing import pack
from townpulse.llm.quality_rules import keep_good


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("near_dedup", near_copies),
    ("source_mix", mix),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of the whole ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
