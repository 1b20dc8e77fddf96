"""Quality rules: plain text statistics and cross-document line frequency.

Sites repeat navigation, notices and slogans on many pages. Per source, this
counts in how many different texts each normalised line stands, takes out the
lines above the limit, and rejects documents that lose most of their words.
Copies of one text count once, so a widely copied document isn't taken for
boilerplate. Edited copies do count, but where most texts with a line hold little
else than such lines, the line comes from a copied document: it then stays in the
earliest text, and with it one document of the group. A rejected document also
fails when it is very short or mostly repeats itself.

Null texts have no words and fail. Null sources form a source of their own.
Repeated rows each get the same verdict. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townpulse.llm.common import documents, sized, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate in more different texts of its source than this many and this share.
MIN_TEXTS, MAX_SHARE = 20, 0.01
#: Share of its words that a document must keep.
MIN_LEFT = 0.3


def repeated_windows(windows: Column) -> Column:
    """Sorted positions of the windows that occur at least twice.

    ``windows`` holds (hash, position) sorted by hash, so equal windows are neighbours.
    """
    twice = F.filter(
        windows,
        lambda x, i: F.coalesce(F.get(windows, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False)),
    )
    return F.array_sort(F.transform(twice, lambda x: x["i"]))


def line_key(line: Column) -> Column:
    """Hash of a line in lower case with single spaces and digits levelled."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"), "[ \\t-\\r]+", " "))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, source, text_key, the counts, and (hash, words) of each line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    d = docs.select("doc_id", "source", text.alias("text")).withColumn("w", words("text"))
    d = d.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0))
    d = d.withColumn(
        "windows",
        F.when(
            F.size("w") >= 3,
            F.array_sort(
                F.transform(
                    F.sequence(F.lit(0), F.greatest(F.size("w") - 3, F.lit(0))),
                    lambda i: F.struct(
                        F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i")
                    ),
                )
            ),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    d = d.withColumn("at", repeated_windows(F.col("windows")))
    return d.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_key"),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Each repeated window adds the words up to the next one, three at most.
        F.aggregate(
            F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("h"), F.size(words(x)).alias("n"))).alias("lines"),
    )


def frequent_lines(stats: DataFrame) -> DataFrame:
    """(source, h) of the lines that stand in too many different texts of their source."""
    texts = stats.select("source", "text_key", F.explode("lines.h").alias("h")).distinct()
    limits = stats.groupBy("source").agg((F.count_distinct("text_key") * MAX_SHARE).alias("share"))
    counts = texts.groupBy("source", "h").agg(F.count("*").alias("n")).filter(F.col("n") > MIN_TEXTS)
    return counts.alias("c").join(limits.alias("l"), F.col("c.source").eqNullSafe(F.col("l.source"))).filter("n > share").select("c.source", "h")


def with_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Join ``rows`` with what ``lines`` has on their source and line hash ``h``."""
    lines = sized(lines).withColumnsRenamed({"source": "of", "h": "of_h"})
    return rows.join(lines, (F.col("h") == F.col("of_h")) & F.col("source").eqNullSafe(F.col("of"))).drop("of", "of_h")


def line_keepers(found: DataFrame) -> DataFrame:
    """(source, h, keeper) of each frequent line; ``keeper`` is the text that it stays in, null if it goes everywhere.

    ``found`` has a row for each place of a frequent line in a document.
    """
    text = Window.partitionBy("source", "text_key")
    enough = lambda gone: F.col("n_words") - F.sum(gone).over(text) >= MIN_LEFT * F.col("n_words")
    places = found.groupBy("source", "text_key", "at", "h", "n", "n_words", "base_failed").agg(F.min("doc_id").alias("doc_id"))
    places = stored(places.withColumn("has_more", enough(F.col("n"))), "line_places")
    texts = F.count_distinct("text_key")
    spread = places.groupBy("source", "h").agg((2 * F.count_distinct(F.when(F.col("has_more"), F.col("text_key"))) > texts).alias("goes"))
    # A text that fails anyway can't keep a line for the others.
    marked = with_lines(places, stored(spread, "line_spread"))
    marked = marked.withColumn("passes", ~F.col("base_failed") & enough(F.when(F.col("goes"), F.col("n")).otherwise(0)))
    first = F.min(F.when(~F.col("goes") & F.col("passes"), F.struct("doc_id", "text_key")))
    return marked.groupBy("source", "h").agg(first["text_key"].alias("keeper"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per document: doc_id, the counts, base_failed, kept, boilerplate.

    ``boilerplate`` holds the hashes of the document's lines that are to go.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", base_failed), "text_statistics")
    places = stats.select("doc_id", "text_key", "source", "n_words", "base_failed", F.posexplode("lines").alias("at", "line"))
    places = places.select("*", "line.h", "line.n").drop("line")
    found = stored(with_lines(places, stored(frequent_lines(stats), "frequent_lines")), "found_lines")
    removed = (
        with_lines(found, stored(line_keepers(found), "line_keepers"))
        .filter(~F.col("text_key").eqNullSafe(F.col("keeper")))
        .select("doc_id", "text_key", "at", "h", "n")
        .distinct()
        .groupBy("doc_id", "text_key")
        .agg(F.sum("n").alias("n_removed"), F.collect_set("h").alias("boilerplate"))
    )
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    return (
        stats.drop("lines", "source")
        .join(removed, ["doc_id", "text_key"], "left")
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_words")))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``."""
    verdict = stored(quality_rules(docs).filter("kept").select("doc_id", "text_key", "boilerplate").dropDuplicates(["doc_id", "text_key"]), "kept_documents")
    gone = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    text = F.when(
        F.size(gone) > 0, F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(gone, line_key(x))), "\n")
    ).otherwise(F.col("text"))
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = keyed.join(sized(verdict), ["doc_id", "text_key"]).withColumn("text", text)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules(documents(spark, tables_dir)).select("doc_id", *columns, F.coalesce("n_removed", F.lit(0)).alias("n_boilerplate_words"))
