"""A manifest that proves for each document which dataset it belongs to.

The documents of a source are the leaves of a Merkle tree, and the roots of the
sources are the leaves of another. Every node is labelled with the interval of
leaf ranks it covers. A level's intervals have one width, so a node finds its
parent by an equality join on tree and bucket, in which the parent's interval
contains its own. Siblings are what is left of the parent's interval.

Trees grow from the leaves up, one grouping for each level, and proofs are handed
from the roots down, so each level costs a third of the one below it and no task
holds more than three nodes of a family.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents, stored

#: Nodes that make up a parent.
FAMILY = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(**changed: Column) -> Column:
    """Digest of a document's fields, of which some may be replaced; lengths keep neighbouring fields apart."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its path."""
    return F.aggregate(path, start, lambda below, level: digest(level["left"], below, level["right"]))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``lo``, a row's rank in its tree by ``order``, and ``n``, the tree's rows.

    Rows are sorted over many tasks, so one large tree spreads over them; what
    each task holds of a tree is counted to find the ranks.
    """
    by = ["tree", *order]
    placed = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "sorted_leaves")
    task = F.shiftright("at", 33)
    runs = placed.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.expr("sum(rows) over (partition by tree order by task) - rows - first")
    runs = stored(runs.select("tree", "task", before.alias("shift"), F.expr("sum(rows) over (partition by tree)").alias("n")), "leaf_runs")
    return placed.withColumn("task", task).join(runs, ["tree", "task"]).withColumn("lo", F.col("at") + F.col("shift")).drop("at", "shift", "task")


def grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Parents by level from leaves (tree, n, lo, node), and the root (tree, node) of each tree."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select("tree", "n", "lo", (F.col("lo") + 1).alias("hi"), "node")
    levels, tops, width = [], [nodes.filter("n = 1")], 1
    while width < most:
        child = F.struct("lo", "hi", "node")
        families = nodes.filter(F.col("n") > width).groupBy("tree", "n", F.expr(f"lo div {width * FAMILY}").alias("bucket"))
        parents = families.agg(F.array_sort(F.collect_list(child)).alias("children"))
        ends = [F.array_min("children.lo").alias("lo"), F.array_max("children.hi").alias("hi")]
        levels.append(stored(parents.select("tree", "n", *ends, digest(F.array_join("children.node", "")).alias("node"), "children"), "tree_level"))
        width *= FAMILY
        nodes = levels[-1].drop("children")
        tops.append(nodes.filter((F.col("n") <= width) & (F.col("n") > width // FAMILY)))
    return levels, reduce(DataFrame.union, tops).select("tree", "node")


def proven(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Leaves with the path of siblings to their root, and what ``roots`` (tree, path, above) knows of it."""
    up = None
    for level in range(len(levels), -1, -1):
        width = FAMILY**level
        nodes = levels[level - 1] if level else leaves.withColumn("hi", F.col("lo") + 1)
        found = nodes.filter(F.col("n") <= width).join(roots, "tree")
        if up is not None:
            bucket = F.expr(f"lo div {width * FAMILY}")
            parents = up.select("tree", bucket.alias("bucket"), F.struct("lo", "hi", "children", "path").alias("parent"), "above")
            inside = (F.col("parent.lo") <= F.col("lo")) & (F.col("hi") <= F.col("parent.hi"))
            held = nodes.filter(F.col("n") > width).withColumn("bucket", bucket).join(parents, ["tree", "bucket"]).filter(inside)
            side = lambda keep: F.array_join(F.transform(F.filter("parent.children", keep), lambda c: c["node"]), "")
            siblings = F.struct(side(lambda c: c["hi"] <= F.col("lo")).alias("left"), side(lambda c: c["lo"] >= F.col("hi")).alias("right"))
            held = held.withColumn("path", F.concat(F.array(siblings), "parent.path")).drop("bucket", "parent")
            found = found.unionByName(held)
        up = found
    return up.drop("hi")


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for documents (doc_id, source, leaf): adds path, subroot (of the source) and root.

    ``path`` lists, level by level up to the root, the digests left and right of
    the document's own node; ``folded`` recomputes the root from it. Sources come
    in byte order, null first; leaves by doc_id, null first, and rows with one
    doc_id by their digest. Repeated rows are leaves of their own. An empty table
    has an empty manifest. Further columns are carried along, whatever their names.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = stored(leaves.select(key.alias("tree"), "doc_id", F.col("leaf").alias("node"), F.struct(*leaves.columns).alias("row")), "leaves")
    placed = stored(ranked(rows, ["doc_id", "node"]), "ranked_leaves")
    levels, subroots = grown(placed)

    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_key"), "node")
    sources = stored(ranked(sources, ["source_key"]), "ranked_sources")
    upper, root = grown(sources)
    paths = proven(sources, upper, root.select("tree", F.array().cast(PATH).alias("path"), F.struct(F.col("node").alias("root")).alias("above")))
    known = paths.select(F.col("source_key").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), "above.root").alias("above"))
    return proven(placed, levels, stored(known, "source_paths")).select("row.*", "path", "above.subroot", "above.root")


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents still lead to the root after half of them lost their line breaks."""
    docs = documents(spark, tables_dir)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    now = F.when(chosen & F.contains("text", F.lit("\n")), leaf(text=F.translate("text", "\n", "")))
    proofs = manifest(docs.select("doc_id", "source", leaf().alias("leaf"), now.alias("now")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    checked = proofs.withColumn("folded_root", folded(F.coalesce("now", "leaf"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
