"""Document fingerprints by I-Match.

Terms that stand in almost every document say nothing about a text, and the
rarest change with every typing error. A fingerprint therefore keeps the terms
whose document frequency lies in a band (the lexicon), sorts them, and hashes
those that fall into each of several random subsets of the lexicon. Copies agree
in all hashes, edited copies in many, other texts in hardly any.

Null texts are empty. Texts without a lexicon term are hashed whole. Repeated
rows give one row. Extra columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townpulse.llm.common import ascii_lower, documents, sized, stored, words

#: Shares of all documents that a lexicon term stands in. The lower one bounds the lexicon: it has at most
#: (distinct terms of a document on average) / MIN_SHARE terms, however many documents there are.
MIN_SHARE, MAX_SHARE = 0.001, 0.01
#: The lexicon is dealt at random into so many subsets; a text has few terms in each, so an edit leaves some hashes as they were.
SUBSETS = 32


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case words."""
    return F.array_distinct(F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> DataFrame:
    """Terms in the chosen band of document frequencies, in at least two documents.

    The term 0 is added; every text has it, so those without another lexicon term stay in the join.
    """
    n = docs.count()
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = found.filter((F.col("n") >= max(2, MIN_SHARE * n)) & (F.col("n") <= max(2, MAX_SHARE * n)))
    return stored(band.select("term").union(docs.sparkSession.range(1)), "lexicon")


def subset_hashes(own: Column) -> Column:
    """Hash of the sorted terms in each random subset, 0 where a subset has none."""
    def one(k: Column) -> Column:
        chosen = F.filter(own, lambda term: F.pmod(term, F.lit(SUBSETS)) == k)
        return F.when(F.size(chosen) > 0, F.hash(chosen)).otherwise(0)

    return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one)


def fingerprints(texts: DataFrame, keys: list[str], band: DataFrame) -> DataFrame:
    """``hashes`` of each text of (keys, text), given the stored lexicon."""
    marked = F.array_append(terms(F.col("text")), F.lit(0).cast("long"))
    exploded = texts.select(*keys, F.hash("text").alias("whole"), marked.alias("terms")).select(*keys, "whole", F.explode("terms").alias("term"))
    own = exploded.join(sized(band), "term").groupBy(*keys, "whole").agg(F.array_remove(F.sort_array(F.collect_set("term")), 0).alias("own"))
    hashes = F.when(F.size("own") > 0, subset_hashes(F.col("own"))).otherwise(F.array_repeat("whole", SUBSETS))
    return own.select(*keys, hashes.alias("hashes"))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the subsets that have terms of either text."""
    both = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    used = F.size(F.filter(both, lambda x: (x["a"] != 0) | (x["b"] != 0)))
    same = F.size(F.filter(both, lambda x: (x["a"] == x["b"]) & (x["a"] != 0)))
    return F.when(used > 0, same / used).otherwise(1.0)


def following(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id): the next document by doc_id; the first follows the last.

    Ids are dealt into ranges. Inside a range a window finds the next id; the
    last of a range is followed by the first of the next range that has any.
    """
    ids = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars")).distinct()
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "id_ranges")
    starts = ranged.groupBy("range").agg(F.min("doc_id").alias("start"))
    order = Window.orderBy("range")  # one row for each range
    first = F.min("start").over(Window.partitionBy())
    starts = starts.select("range", F.coalesce(F.lead("start").over(order), first).alias("after"))
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(F.broadcast(starts), "range").select("doc_id", "n_chars", F.coalesce("within", "after").alias("next_id"))


def half_replaced(docs: DataFrame, order: DataFrame) -> DataFrame:
    """(doc_id, text, edited): the second half of each text is replaced by the start of the next one."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = order.select(F.col("doc_id").alias("for_id"), "next_id", half.alias("half"))
    starts = texts.join(sized(wanted), F.col("doc_id") == F.col("next_id")).select("for_id", F.substring("text", F.lit(1), F.col("half")).alias("start"))
    own = F.length("text") - F.floor(F.length("text") / 2)
    edited = F.concat(F.substring("text", F.lit(1), own.cast("int")), F.col("start"))
    return texts.join(starts, F.col("doc_id") == F.col("for_id")).select("doc_id", "text", edited.alias("edited"))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how alike it is to that of a half-replaced text and of the next document."""
    docs = documents(spark, tables_dir)
    band, order = lexicon(docs), stored(following(docs), "following")
    pairs = half_replaced(docs, order)
    versions = F.array(
        F.struct(F.lit(False).alias("changed"), F.lit("").alias("edited_sha256"), F.col("text").alias("text")),
        F.struct(F.lit(True).alias("changed"), F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("text")),
    )
    found = fingerprints(pairs.select("doc_id", F.inline(versions)), ["doc_id", "changed", "edited_sha256"], band)
    both = found.groupBy("doc_id").agg(
        F.max("edited_sha256").alias("edited_sha256"),
        F.first(F.when(~F.col("changed"), F.col("hashes")), ignorenulls=True).alias("own"),
        F.first(F.when(F.col("changed"), F.col("hashes")), ignorenulls=True).alias("edited"),
    )
    both = stored(both, "fingerprints")
    after = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    text = lambda c: F.array_join(F.transform(F.col(c), lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
    return both.join(order, "doc_id").join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
