"""Repeated passages across documents, by hashing lines and their sentences.

A text is split into units: lines, and the sentences of longer lines, so that a
passage is found wherever it was pasted. Long units also give some short windows
of their words, for passages that hold no whole sentence. Units are normalised
(case, white space) and hashed, and the digests are grouped over the whole
corpus. The earliest unit by (doc_id, offset) stays. Later ones are extended word
by word for as long as both places read the same, and removed where the repeats
in a row make up a passage of MIN_WORDS words; a common short line on its own
stays. Offsets refer to the original text.

Null and empty texts have no units. Repeated rows are one document. Extra
columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townpulse.llm.common import documents, sized, stored

MIN_WORDS = 30
#: Two units that share LONG words in a row share a window of WINDOW words that both choose.
LONG, WINDOW = 25, 8
#: Characters that are compared at first on either side of a repeat, and the growth of that where they are all equal.
REACH, GROWTH = 64, 8
UNIT = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)|\n|$)")
WORD = re.compile(r"\S+")
UNITS = "doc_id long, start int, stop int, word int, word_stop int, digest long"


def chosen_windows(digests: list[int]) -> list[int]:
    """Places of the smallest digest among each LONG - WINDOW + 1 in a row, the last one of equals."""
    size, found, at = LONG - WINDOW + 1, [], -1
    for end in range(size, len(digests) + 1):
        if at < end - size:
            at = min(range(end - size, end), key=lambda i: (digests[i], -i))
        elif digests[end - 1] <= digests[at]:
            at = end - 1
        # Words that go round in circles need one window only.
        if not found or digests[found[-1]] != digests[at]:
            found.append(at)
    return found


def text_units(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Units of (doc_id, text): offsets in code points, numbers of the words, digest of the normalised text."""
    from xxhash import xxh3_64_intdigest

    for batch in texts:
        for k in range(0, len(batch), 500):
            rows = []
            for doc_id, text in zip(batch["doc_id"][k : k + 500], batch["text"][k : k + 500]):
                at = 0
                for m in UNIT.finditer(text):
                    words = m[0].lower().split()
                    if not words:
                        continue
                    rows.append((doc_id, m.start(), m.end(), at, at + len(words), xxh3_64_intdigest(" ".join(words))))
                    if len(words) >= LONG:
                        places = [w.span() for w in WORD.finditer(text, m.start(), m.end())]
                        digests = [xxh3_64_intdigest(" ".join(words[i : i + WINDOW])) for i in range(len(words) - WINDOW + 1)]
                        for i in chosen_windows(digests):
                            start = places[i - 1][1] if i else m.start()
                            rows.append((doc_id, start, places[i + WINDOW - 1][1], at + i, at + i + WINDOW, digests[i]))
                    at += len(words)
            columns = list(zip(*rows)) or [()] * 6
            kinds = ("i8", "i4", "i4", "i4", "i4", "u8")
            arrays = [np.array(c, dtype=t) for c, t in zip(columns, kinds)]
            arrays[5] = arrays[5].view("i8")
            yield pd.DataFrame(dict(zip([c.split()[0] for c in UNITS.split(", ")], arrays)))


def numbered_spans(spans: DataFrame) -> DataFrame:
    """Give ``spans`` of words of one document that overlap or touch the same number ``span``."""
    order = Window.partitionBy("doc_id").orderBy("word", "word_stop")
    reached = F.max("word_stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.when(F.col("word") <= reached, 0).otherwise(1))
    return spans.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


EDGES = "doc_id long, kept_id long, before boolean, edge int, origin int, at int, kept_at int, room int, words int, open boolean"


def neighbours(text: str, before: bool, reach: int) -> tuple[list[re.Match], bool]:
    """The whole words of the characters beside a place, nearest first, and whether the text may go on after them."""
    found, cut = list(WORD.finditer(text)), len(text) == reach
    if before:
        found.reverse()
    if cut and found and (found[-1].start() == 0 if before else found[-1].end() == reach):
        found.pop()
    return found, cut


def grown(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """Move edges over the words that the texts ``own`` and ``other`` beside them have in common."""
    for batch in batches:
        moved = []
        for own, other, before, at, kept_at, room in zip(*(batch[c] for c in ("own", "other", "before", "at", "kept_at", "room"))):
            (mine, on), (theirs, other_on) = neighbours(own, before, reach), neighbours(other, before, reach)
            n, most = 0, min(len(mine), len(theirs), room)
            while n < most and mine[n][0].lower() == theirs[n][0].lower():
                n += 1
            is_open = n == most < room and (on or n < len(mine)) and (other_on or n < len(theirs))
            if n and before:
                # White space before a passage goes with it.
                at -= len(own) - len(own[: mine[n - 1].start()].rstrip())
                kept_at -= len(other) - len(other[: theirs[n - 1].start()].rstrip())
            elif n:
                at, kept_at = at + mine[n - 1].end(), kept_at + theirs[n - 1].end()
            moved.append((at, kept_at, n, is_open))
        at, kept_at, n, is_open = (np.array(c) for c in (zip(*moved) if moved else [()] * 4))
        batch = batch.assign(at=at, kept_at=kept_at, room=batch["room"] - n, words=batch["words"] + n, open=is_open.astype(bool))
        yield batch[[c.split()[0] for c in EDGES.split(", ")]]


def extensions(texts: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """Spans of words beside ``edges`` that read the same beside the kept place."""
    reach, found = REACH, []
    while True:
        places = edges.select("doc_id", "at", "before").union(edges.select("kept_id", "kept_at", "before")).distinct()
        places = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "before")).alias("places")), f"places_{reach}")
        beside = texts.join(sized(places, 50_000), "doc_id").select("doc_id", "text", F.explode("places").alias("p"))
        start = F.when(F.col("p.before"), F.greatest(F.col("p.at") - reach, F.lit(0))).otherwise(F.col("p.at"))
        size = F.when(F.col("p.before"), F.least(F.col("p.at"), F.lit(reach))).otherwise(reach)
        beside = beside.select("doc_id", "p.at", "p.before", F.substring("text", start + 1, size).alias("text"))
        beside = stored(beside.dropDuplicates(["doc_id", "at", "before"]), f"beside_{reach}")
        both = edges.join(beside.withColumnRenamed("text", "own"), ["doc_id", "at", "before"])
        both = both.join(beside.toDF("kept_id", "kept_at", "before", "other"), ["kept_id", "kept_at", "before"])
        edges = stored(both.mapInPandas(lambda batches, reach=reach: grown(batches, reach), EDGES), f"edges_{reach}")
        first = F.when(F.col("before"), F.col("edge") - F.col("words")).otherwise(F.col("edge"))
        found.append(edges.filter("words > 0 and not open").select(
            "doc_id", F.least("origin", "at").alias("start"), F.greatest("origin", "at").alias("stop"), first.alias("word"), (first + F.col("words")).alias("word_stop"), "kept_id",
        ))
        edges = edges.filter("open")
        if edges.isEmpty():
            return found
        reach *= GROWTH


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: doc_id, start, stop (offsets in the text), n_words, kept_doc_id (where the first words stay)."""
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long"), "text")
    units = stored(texts.mapInPandas(text_units, UNITS), "units")
    place = F.struct("doc_id", "start", "stop", "word_stop")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = units.join(stored(first, "first_units"), "digest").filter(place != F.col("first")).drop("digest", "n").distinct()
    # Within one document a repeat doesn't grow into the place that stays.
    room = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest(F.col("word") - F.col("first.word_stop"), F.lit(0))).otherwise(2**31 - 1)
    repeats = numbered_spans(repeats.withColumn("room", room.cast("int")).withColumn("kept_id", F.col("first.doc_id")))
    # In each span, the outermost repeats of every kept document are extended.
    parts = stored(repeats.groupBy("doc_id", "span", "kept_id").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("word").alias("word"), F.max("word_stop").alias("word_stop"),
        F.min(F.struct("word", "start", F.col("first.start").alias("kept_at"), "room")).alias("left"),
        F.max(F.struct("word_stop", "stop", F.col("first.stop").alias("kept_at"), "room")).alias("right"),
    ), "repeated_parts")
    edge = lambda side, word, at: F.struct(
        F.lit(side == "left").alias("before"), F.col(f"{side}.{word}").alias("edge"), F.col(f"{side}.{at}").alias("origin"), F.col(f"{side}.{at}").alias("at"),
        F.col(f"{side}.kept_at").alias("kept_at"), F.col(f"{side}.room").alias("room"), F.lit(0).alias("words"), F.lit(True).alias("open"),
    )
    edges = parts.select("doc_id", "kept_id", F.explode(F.array(edge("left", "word", "start"), edge("right", "word_stop", "stop"))).alias("e")).select("doc_id", "kept_id", "e.*")
    # Parts of one span need not touch each other, so the whole span goes in as well.
    spans = parts.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("word").alias("word"), F.max("word_stop").alias("word_stop"), F.min_by("kept_id", F.struct("word", "kept_id")).alias("kept_id")
    ).drop("span")
    for more in extensions(texts, edges):
        spans = spans.union(more)
    passages = numbered_spans(spans).groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), (F.max("word_stop") - F.min("word")).cast("long").alias("n_words"), F.min_by("kept_id", F.struct("word", "kept_id")).alias("kept_doc_id")
    )
    return passages.filter(F.col("n_words") >= min_words).drop("span")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their repeated passages cut out."""
    cuts = repeated_passages(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    keep = F.transform("cuts", lambda c, i: F.substring("text", F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0)) + 1, c["start"] - F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0))))
    rest = F.substring("text", F.element_at("cuts", -1)["stop"] + 1, F.length("text"))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(keep, ""), rest))
    return docs.join(stored(cuts, "cuts"), "doc_id", "left").withColumn("text", text).select(*docs.columns)


def passage_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat an earlier one of another place in the corpus, with their offsets."""
    return repeated_passages(documents(spark, tables_dir))
