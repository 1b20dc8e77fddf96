"""Line deduplication: lines that repeat an earlier line, or differ from one in a few characters.

Equal lines are found by their hash. The others go through an edit-distance join:
a line is split into one segment more than the edits allowed, so two similar
lines have at least one segment in common. Each line lists its own segments and
probes those of lines up to as many characters shorter, only at the offsets that
an alignment within the limit can have. Lines that meet are compared by banded
edit distance.

The first line by (doc_id, place in the text) stays. Lines of fewer than
MIN_CHARS characters, blank ones included, are never removed. Null texts have no
lines. Repeated rows are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents, sized, stored

MAX_EDITS = 2
MIN_CHARS = 20
PLACE = ["doc_id", "text_key", "at"]


def split_lines(docs: DataFrame, *more: str) -> DataFrame:
    """Lines that may be removed: doc_id, text_key, at (line number from 0), line, key."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), *more, F.split("text", "\n").alias("lines"))
    lines = keyed.select("doc_id", "text_key", *more, F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\r"))).filter(F.length("line") >= MIN_CHARS)
    return lines.withColumn("key", F.xxhash64("line"))


def segment_key(length: Column, i: int, shift: int, parts: int) -> Column:
    """Key of segment ``i`` of a line of ``length`` characters, read from ``line`` at ``shift`` characters further on."""
    size, longer = F.floor(length / parts).cast("int"), (length % parts).cast("int")
    short = F.lit(parts) - longer
    start = size * i + F.greatest(F.lit(0), F.lit(i) - short) + shift
    size = size + F.when(short <= i, 1).otherwise(0)
    inside = (start >= 0) & (start + size <= F.length("line"))
    return F.when(inside, F.xxhash64(length, F.lit(i), F.substring("line", start + 1, size)))


def similar_pairs(lines: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """Pairs (a, b) of keys of distinct lines that share a segment at a fitting place."""
    parts, length = most + 1, F.length("line")
    own = [F.struct(segment_key(length, i, 0, parts).alias("segment")) for i in range(parts)]
    probes = [
        F.struct(segment_key(length - less, i, shift, parts).alias("segment"), F.lit(less).alias("less"))
        for less in range(most + 1)
        for i in range(parts)
        # The edits left of a segment and those right of it, at most i and most - i, bound its shift.
        for shift in range(max(-i, less - (most - i)), min(i, less + most - i) + 1)
    ]
    listed = lines.select(F.col("key").alias("a"), F.inline(F.array(*own)))
    probing = lines.select(F.col("key").alias("b"), F.inline(F.array(*probes))).filter("segment is not null")
    met = listed.join(probing, "segment").filter((F.col("a") != F.col("b")) & ((F.col("less") > 0) | (F.col("a") < F.col("b"))))
    return met.select("a", "b").distinct()


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Add ``gone``, the numbers of a document's removed lines, to the rows of ``docs``."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(sized(removed), ["doc_id", "text_key"], "left").drop("text_key")


def repeated_lines(docs: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """Lines to remove: doc_id, text_key, gone (line numbers), n_equal, n_similar."""
    places = stored(split_lines(docs).select(*PLACE, "key"), "lines")
    first = places.groupBy("key").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).filter("n > 1")
    equal = places.join(stored(first, "first_lines"), "key").filter(F.struct(*PLACE) != F.col("first")).select(*PLACE).distinct()
    equal = stored(equal.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone")), "equal_lines")

    fresh = split_lines(without(docs, equal), "gone").filter(~F.coalesce(F.array_contains("gone", F.col("at")), F.lit(False)))
    pairs = stored(similar_pairs(fresh, most), "line_pairs")
    wanted = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "compared_keys")
    texts = stored(fresh.join(sized(wanted), "key").select("key", "line", F.struct(*PLACE).alias("place")), "compared_lines")
    side = lambda c: texts.select(F.col("key").alias(c), F.col("line").alias(f"line_{c}"), F.col("place").alias(f"place_{c}"))
    close = pairs.join(side("a"), "a").join(side("b"), "b").filter(F.levenshtein("line_a", "line_b", most) >= 0)
    similar = close.select(F.inline(F.array(F.greatest("place_a", "place_b")))).distinct()

    both = equal.select("doc_id", "text_key", F.explode("gone").alias("at"), F.lit(1).alias("equal")).union(similar.select(*PLACE, F.lit(0)))
    return both.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list("at")).alias("gone"), F.sum("equal").alias("n_equal"), F.sum(1 - F.col("equal")).alias("n_similar")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without repeated lines; a text of which nothing stays goes whole."""
    removed = stored(repeated_lines(docs).select("doc_id", "text_key", "gone"), "removed_lines")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    cleaned = without(docs, removed).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.filter("gone is null or text rlike '[^ \\\\t-\\\\r]'").select(*docs.columns)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, exactly or nearly."""
    docs = documents(spark, tables_dir)
    removed = stored(repeated_lines(docs), "removed_lines")
    n_lines = F.size(F.split(F.col("text"), "\n")).cast("long")
    zero = F.lit(0).cast("long")
    return without(docs.select("doc_id", "text"), removed).select(
        "doc_id",
        F.when(F.col("text").isNull(), zero).otherwise(n_lines).alias("n_lines"),
        F.coalesce("n_equal", zero).alias("n_equal"),
        F.coalesce("n_similar", zero).alias("n_similar"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"),
    )
