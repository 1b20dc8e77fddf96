"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function maps a document's distinct shingles to numbers; its sketch is
the k smallest. Of two documents with a similarity of 0.8, any run of r values
in the merged order is common to both with probability 0.8 to the power r, so
among 48 retained values they share a run of three with a chance of a miss below
one in ten million. The inverted lists are keyed by such runs rather than by
single values: documents that only share a passage rarely meet. Short documents
are keyed by runs of two over their whole set, which finds every link.

Documents with equal sets count as one class. Classes first meet one
class of each list. Where the members of a list aren't connected by then, a
prefix filter over their full sets finds the pairs that may still be similar.
The sketch of the union estimates each pair's similarity, and pairs that may
reach the limit are checked on their full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import ascii_lower, documents, sized, stored, words
from townpulse.llm.components import components

SHINGLE = 5
PERCENT = 80
SKETCH = 48
#: Sets up to SHORT are listed by pairs of values, sets from LONG on by triples; the overlap covers pairs across the bound.
SHORT, LONG = 15, 13
#: Estimates may be this much too low: four deviations of a similarity of 0.8 over the sketch.
SLACK = 4 * (0.8 * 0.2 / SKETCH) ** 0.5


def shingles(text: Column, size: int) -> tuple[Column, Column]:
    """Words of a text, and from a column w of them the sorted hashes of the distinct shingles; with fewer words, of all words as one."""
    w = words(ascii_lower(F.coalesce(text, F.lit(""))))
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(size)]),
    )
    return w, F.when(F.size("w") > 0, F.array_sort(F.array_distinct(grams))).otherwise(F.array().cast("array<bigint>"))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) with the sorted hashes of each document's distinct shingles."""
    w, grams = shingles(F.col("text"), size)
    return docs.select("doc_id", w.alias("w")).select("doc_id", grams.alias("shingles"))


def runs(sketch: Column, length: int) -> Column:
    """Hashes of the runs of ``length`` neighbours in a sketch."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(sketch) - length, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(length), *[F.get(sketch, i + k) for k in range(length)]))


def listed(classes: DataFrame) -> DataFrame:
    """Inverted lists: (key, id, n) for each run of retained values."""
    none = F.array().cast("array<bigint>")
    n = F.col("n")
    keys = F.concat(
        F.when((n >= 4) & (n <= SHORT), runs(F.col("sketch"), 2)).otherwise(none),
        F.when(n >= LONG, runs(F.col("sketch"), 3)).otherwise(none),
    )
    return classes.select(F.explode(keys).alias("key"), "id", "n")


def similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    side = lambda c: classes.select(F.col("id").alias(c), F.col("sketch").alias(f"s{c}"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("u", "sa"), "sb"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("u", union)
    likely = stored(near.filter(common >= (PERCENT / 100 - SLACK) * F.size("u")).select("a", "b"), "likely_pairs")

    wanted = stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "compared")
    full = stored(shingle_sets(docs.join(sized(wanted), "doc_id"), size).dropDuplicates(["doc_id"]), "compared_sets")
    side = lambda c: full.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"s{c}"))
    shared = F.size(F.array_intersect("sa", "sb"))
    checked = likely.join(side("a"), "a").join(side("b"), "b")
    enough = 100 * F.col("shared") >= PERCENT * (F.size("sa") + F.size("sb") - F.col("shared"))
    return stored(checked.withColumn("shared", shared).filter(enough).select("a", "b"), "similar_pairs")


def candidate_sizes(a: str, b: str) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def promising(labelled: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Pairs (a, b) of classes (id, component) in different components whose full sets may be similar enough.

    Each set is ordered from the rarest shingle to the most frequent. Where two
    sets first agree, what is left of the shorter rest bounds their overlap.
    Copies with many shingles of their own thus meet nobody.
    """
    texts = docs.join(sized(labelled.select(F.col("id").alias("doc_id"))), "doc_id")
    sets = shingle_sets(texts, size).dropDuplicates(["doc_id"])
    grams = stored(sets.select(F.col("doc_id").alias("id"), F.explode("shingles").alias("gram")), "grams")
    often = stored(grams.groupBy("gram").agg(F.count("*").alias("times")).filter("times > 1"), "gram_counts")
    shared = grams.join(often, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("shared"))
    sizes = grams.groupBy("id").agg(F.count("*").alias("n"))
    # Shingles of a single set come first and match nothing: they only move the others back.
    own = F.col("n") - F.size("shared")
    ranked = sizes.join(shared, "id").join(labelled, "id").select("id", "component", "n", own.alias("own"), F.posexplode("shared").alias("at", "of"))
    ranked = ranked.select("id", "component", "n", (F.col("own") + F.col("at")).alias("at"), F.col("of.gram").alias("gram"))
    start = stored(ranked.filter(100 * (F.col("n") - F.col("at")) >= PERCENT * F.col("n")), "rare_grams")
    a, b = start.toDF("a", "ca", "na", "ata", "gram"), start.toDF("b", "cb", "nb", "atb", "gram")
    overlap = F.least(F.col("na") - F.col("ata"), F.col("nb") - F.col("atb"))
    enough = (100 + PERCENT) * overlap >= PERCENT * (F.col("na") + F.col("nb"))
    met = a.join(b, (a["gram"] == b["gram"]) & (F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & enough)
    return met.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Groups of near duplicates: doc_id, n_shingles, class_id, component_id, kept.

    ``class_id`` is the smallest doc_id with the same set, ``component_id`` the
    smallest that can be reached over links, and ``kept`` marks that one
    document of each group. Documents without words, null texts included, are
    linked with nothing. Repeated rows get the same result. Extra columns don't
    matter.
    """
    sets = shingle_sets(docs, size)
    sketches = stored(
        sets.select("doc_id", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("set_key"), F.slice("shingles", 1, SKETCH).alias("sketch")),
        "sketches",
    )
    filled = sketches.filter("n > 0")
    classes = stored(filled.groupBy("set_key", "n").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    lists = stored(listed(classes), "lists")
    often = stored(lists.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "list_sizes")
    lists = stored(lists.join(often, "key"), "shared_lists")

    # The head of a list is its member that meets the most others: of a group of edited copies, one close to the original.
    known = stored(lists.groupBy("id").agg(F.sum("members").alias("met")), "times_met")
    first = stored(lists.join(known, "id").groupBy("key").agg(F.max(F.struct("met", "id", "n")).alias("first")), "list_heads")
    met = lists.join(first, "key").filter((F.col("id") != F.col("first.id")) & candidate_sizes("n", "first.n"))
    pairs = met.select(F.least("first.id", "id").alias("a"), F.greatest("first.id", "id").alias("b")).distinct()
    links = similar(stored(pairs, "head_pairs"), classes, docs, size)

    # Lists whose members are not connected by now: these members are compared with each other.
    label = components(links).withColumnRenamed("node", "id")
    labelled = stored(lists.join(label, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), "labelled_lists")
    apart = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsettled = stored(labelled.join(stored(apart.select("key"), "open_lists"), "key").select("id", "component").distinct(), "unsettled")
    rest = stored(promising(unsettled, docs, size), "other_pairs")
    more = similar(rest, classes, docs, size)

    groups = components(links.union(more))
    found = sketches.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "set_key", "n")
    named = found.join(classes.select("set_key", "n", F.col("id").alias("class_id")), ["set_key", "n"], "left")
    return named.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("component", "class_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays."""
    gone = stored(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "near_duplicates")
    return docs.join(sized(gone), "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates(documents(spark, tables_dir), size=4)
