"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. The rates stay as close
to one as the token targets of the sources allow (least relative entropy), which
makes them exponentials of the document's size, tilted by one multiplier per
source and stopped at the copy limit. The multipliers solve a convex dual; each
Newton step is one aggregation over the (source, size) counts. Rates then become
whole copies.

A source's target is its share by weight of all words. It stops at ``most``
times the source's own words; what is over goes to the others by weight. Null
texts have size 0 and are taken once, for no words. A null source is a source of
its own, ordered last. Repeated rows are documents of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townpulse.llm.common import documents, sized, stored, words

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents that are ranked together when a cell's copies are dealt out.
CELL_ROWS = 50_000


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source; ``weights`` repeat over the sources by code point, null last."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), order
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def balanced_rates(counts: DataFrame, targets: dict[str | None, float], totals: dict[str | None, tuple], most: float) -> DataFrame:
    """Add ``rate`` to the (source, size, n) counts so that each source's words meet its target."""
    spark = counts.sparkSession
    rows = lambda tilt: spark.createDataFrame([(s, float(totals[s][0] / totals[s][1]), t) for s, t in tilt.items()], "of string, mean double, tilt double")

    def rated(tilt):
        slope = F.col("size") / F.col("mean")
        joined = counts.join(F.broadcast(rows(tilt)), F.col("source").eqNullSafe(F.col("of")))
        return joined.withColumn("slope", slope).withColumn("rate", F.exp(F.least(F.col("tilt") * slope, F.lit(math.log(most)))))

    # Sources without words, or whose target is the limit itself, need no search.
    tilt = {s: 0.0 if not totals[s][0] else math.inf for s in targets}
    search = {s: [-math.inf, math.inf] for s, t in targets.items() if 0 < t < most * totals[s][0] * (1 - 1e-9)}
    tilt |= dict.fromkeys(search, 0.0)
    while search:
        taken = F.col("n") * F.col("size") * F.col("rate")
        free = F.when(F.col("rate") < most, taken * F.col("slope")).otherwise(0.0)
        found = rated({s: tilt[s] for s in search}).groupBy("source").agg(F.sum(taken), F.sum(free)).collect()
        for s, words_taken, gradient in found:
            over = words_taken - targets[s]
            low, high = bounds = search[s]
            if abs(over) <= max(0.5, 1e-5 * targets[s]) or high - low < 1e-12:
                del search[s]
                continue
            bounds[over > 0] = tilt[s]
            low, high = bounds
            step = tilt[s] - over / gradient if gradient > 0 else math.nan
            if not low < step < high:
                step = (low + high) / 2 if math.isfinite(high - low) else 2 * tilt[s] + (1 if over < 0 else -1)
            tilt[s] = step
    return rated(tilt).withColumn("rate", F.least(F.col("rate"), F.lit(float(most)))).select("source", "size", "n", "rate")


def whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """Copies for each (source, size, part) cell of ``n`` documents.

    Rounding each cell leaves a source some words off its target. Going from the
    largest sizes to the smallest, single copies are added or taken away until
    what is missing is less than half a document of the smallest size.
    """
    first = F.round(F.col("n") * F.col("rate")).cast("long")
    cells = cells.withColumn("copies", F.least(first, F.col("n") * most))
    cell = F.struct("size", "part", "n", "copies")
    per_source = cells.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("words"), F.sort_array(F.collect_list(cell), asc=False).alias("cells")
    )

    def settle(state, c):
        wanted = F.round(state["missing"] / c["size"]).cast("long")
        more = F.greatest(F.least(wanted, c["n"] * most - c["copies"]), -c["copies"])
        change = F.struct(c["size"].alias("size"), c["part"].alias("part"), more.alias("more"))
        return F.struct(
            (state["missing"] - more * c["size"]).alias("missing"),
            F.when(more != 0, F.array_append(state["changes"], change)).otherwise(state["changes"]).alias("changes"),
        )

    start = F.struct(
        (F.col("target") - F.col("words")).alias("missing"),
        F.array().cast("array<struct<size:bigint,part:bigint,more:bigint>>").alias("changes"),
    )
    changes = per_source.select("source", F.inline(F.aggregate("cells", start, settle)["changes"]))
    both = cells.select("source", "size", "part", "n", "copies").unionByName(
        changes.select("source", "size", "part", F.lit(0).cast("long").alias("n"), F.col("more").alias("copies"))
    )
    return both.groupBy("source", "size", "part").agg(F.sum("n").alias("n"), F.sum("copies").alias("cell_copies"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Copies per document: doc_id, source, size, source_size, target, copies, taken."""
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), F.size(words("text")).cast("long").alias("size")), "sizes")
    counts = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "size_counts")
    totals = {r[0]: (r[1], r[2]) for r in counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")), F.sum("n")).collect()}
    targets = source_targets({s: t[0] for s, t in totals.items()}, weights, most)
    rates = stored(balanced_rates(counts, targets, totals, most), "rates").withColumnRenamed("source", "of").withColumnRenamed("size", "of_size")
    goals = F.broadcast(spark.createDataFrame([(s, int(totals[s][0]), float(t)) for s, t in targets.items()], "goal_of string, source_size long, target double"))

    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / CELL_ROWS)).alias("part")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
    dealt = stored(sizes.join(sized(rates), same).select("doc_id", "source", "size", "rate", part), "dealt")
    cells = dealt.filter("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n"), F.first("rate").alias("rate"))
    cells = cells.join(goals, F.col("source").eqNullSafe(F.col("goal_of")))
    copies = stored(whole_copies(cells, most), "copies").select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("part").alias("of_part"), "n", "cell_copies")

    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    each = F.floor(F.col("cell_copies") / F.col("n")) + F.when(F.col("rank") <= F.col("cell_copies") % F.col("n"), 1).otherwise(0)
    return (
        dealt.withColumn("rank", rank)
        .join(sized(copies), F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part")), "left")
        .join(goals, F.col("source").eqNullSafe(F.col("goal_of")))
        .withColumn("copies", F.coalesce(each, F.lit(1)).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = stored(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")), "document_copies")
    repeated = docs.join(sized(copies.filter("_copies > 0")), "doc_id")
    return repeated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")
