"""Removal of repeated byte strings, found with suffix arrays.

Every byte covered by a string of LENGTH bytes that also starts elsewhere goes.
Suffix arrays need their text at hand, so likely repeats are brought together
first: each string of LENGTH bytes holds an anchor, the run of GRAM bytes with
the smallest hash, and equal strings hold equal anchors. Surroundings that occur
twice as a whole are known by their digests. Where an anchor has different ones,
these are gathered, bucket by bucket, cut to what each may share with others, and
each bucket gets a suffix array. There, equal strings are neighbours.

The suffix array is built by grouping. Suffixes start in groups by their first
byte. From the highest group down, each member hands its group to the previous
suffix in a lower one, which splits the groups until each stands for a Lyndon
prefix. One pass over the result then puts each group in order.

Null texts are empty. Repeated rows are one document. Extra columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townpulse.llm.common import documents, sized, stored

LENGTH, GRAM = 200, 128
#: Bytes that a string of LENGTH bytes has besides its anchor.
MARGIN = LENGTH - GRAM
#: Distinct surroundings that share a suffix array, on average.
BUCKET = 1000


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in order, the empty one first."""
    symbols = [*(c + 1 for c in text), 0]
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, last = [0] * n, [0] * n, {}  # where a suffix stands, its group's first place, each group's last place
    for at, s in enumerate(order):
        place[s] = at
        group[s] = at if not at or symbols[order[at - 1]] != symbols[s] else group[order[at - 1]]
        last[group[s]] = at
    lower = [-1] * n
    stop = n - 1
    while stop >= 0:
        own = group[order[stop]]
        if own == stop:
            # Most groups hold one suffix, which moves at most one other to the end of its group.
            s = order[own]
            p = s - 1
            while p >= 0 and group[p] >= own:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                old = group[p]
                end, from_ = last[old], place[p]
                other = order[end]
                order[end], order[from_], place[p], place[other] = p, other, end, from_
                if end != old:
                    last[old], last[end], group[p] = end - 1, end, end
            stop -= 1
            continue
        followers: dict[int, int] = defaultdict(int)
        for s in sorted(order[own : stop + 1]):
            p = s - 1
            while p >= 0 and group[p] >= own:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                followers[p] += 1
        # More copies of this group behind a suffix put it higher in its own group.
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for p, times in followers.items():
            moved[-times, group[p]].append(p)
        for (_, old), members in sorted(moved.items()):
            end = last[old]
            first = end - len(members) + 1
            for at, s in zip(range(end, first - 1, -1), members):
                other, from_ = order[at], place[s]
                order[at], order[from_], place[s], place[other] = s, other, at, from_
            if first != old:
                last[old], last[first] = first - 1, end
                for s in members:
                    group[s] = first
        stop = own - 1
    result, free, placed = [-1] * n, {}, bytearray(n)
    result[0], placed[n - 1] = n - 1, 1
    for at in range(n):
        s = result[at] - 1
        while s >= 0 and not placed[s]:
            to = free.get(group[s], group[s])
            result[to], free[group[s]], placed[s] = s, to + 1, 1
            s = lower[s]
    return result


def sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the grams that are smallest in some string of LENGTH bytes."""
    if len(text) < LENGTH:
        return np.empty(0, "i8"), np.empty(0, "i8")
    with np.errstate(over="ignore"):
        h, factor, step = np.frombuffer(text, "u1").astype("u8") + np.uint64(1), np.uint64(0x9E3779B97F4A7C15), 1
        while step < GRAM:
            h, factor, step = h[:-step] * factor + h[step:], factor * factor, 2 * step
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    width = LENGTH - GRAM + 1
    least = np.pad(sliding(h, width, np.minimum), width - 1)
    at = np.flatnonzero(sliding(least, width, np.maximum) == h)
    return at, h[at].view("i8")


def all_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each anchor, a digest of all strings of LENGTH bytes that hold it, and how many bytes these reach from its start."""
    for batch in batches:
        for k in range(0, len(batch), 1000):
            part = batch.iloc[k : k + 1000]
            found = [anchors(t) for t in part["text"]]
            around = [
                xxhash.xxh3_64_intdigest(text[max(0, a - MARGIN) : a + LENGTH], min(a, MARGIN))
                for text, (at, _) in zip(part["text"], found)
                for a in at.tolist()
            ]
            yield pd.DataFrame({
                "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(a) for a, _ in found]),
                "at": np.concatenate([a for a, _ in found]), "key": np.concatenate([h for _, h in found]),
                "digest": np.array(around, "u8").view("i8"),
                "after": np.concatenate([np.minimum(len(t) - a, LENGTH) for t, (a, _) in zip(part["text"], found)]),
            })


def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The surroundings of the wanted anchors of each text."""
    for batch in batches:
        for k in range(0, len(batch), 500):
            rows = [
                (doc_id, a, key, digest, whole, text[max(0, a - MARGIN) : a + LENGTH])
                for doc_id, text, *wanted in batch.iloc[k : k + 500][["doc_id", "text", "ats", "keys", "digests", "wholes"]].itertuples(index=False)
                for a, key, digest, whole in zip(*(w.tolist() for w in wanted))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "key", "digest", "whole", "piece"])


def shared_lengths(strings: list[bytes]) -> list[int]:
    """How many first bytes each string has in common with some other one."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    numbers = [int.from_bytes(s.ljust(MARGIN, b"\0"), "big") for s in strings]
    most = [0] * len(strings)
    for a, b in zip(order, order[1:]):
        same = min(MARGIN - ((numbers[a] ^ numbers[b]).bit_length() + 7) // 8, len(strings[a]), len(strings[b]))
        most[a], most[b] = max(most[a], same), max(most[b], same)
    return most


def shared_cores(bucket: pd.DataFrame) -> dict[tuple[int, int, bytes], list[tuple[int, int]]]:
    """What each fragment may share with others of its anchor, once for all that share the same: its row and start there."""
    cores = defaultdict(list)
    pieces, at = bucket["piece"].tolist(), np.minimum(bucket["at"], MARGIN).tolist()
    for key, rows in bucket.groupby("key").indices.items():
        before = shared_lengths([pieces[i][: at[i]][::-1] for i in rows])
        after = shared_lengths([pieces[i][at[i] + GRAM :] for i in rows])
        for i, left, right in zip(rows.tolist(), before, after):
            if left + right >= MARGIN:
                cores[key, left, pieces[i][at[i] - left : at[i] + GRAM + right]].append((i, at[i] - left))
    return cores


def neighbours(bucket: pd.DataFrame, pieces: list[bytes], of_row: list[tuple[int, int]]) -> list[set[int]]:
    """Per piece, the offsets of its strings of LENGTH bytes that occur elsewhere in ``pieces``.

    ``of_row`` has the row of ``bucket`` that a piece comes from, and its start there.
    """
    text = b"\0".join(pieces)
    starts = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    order = np.array(suffix_array(text))
    of = np.searchsorted(starts, order, "right") - 1
    fits = order + LENGTH < starts[np.minimum(of + 1, len(starts) - 1)]
    order, of = order[fits], of[fits]
    row, start = np.array(of_row, "i8").reshape(-1, 2).T
    at = bucket["at"].to_numpy()[row]
    # The same place of a document, seen from two anchors, is no repeat.
    doc, place = bucket["doc_id"].to_numpy()[row][of], (at - np.minimum(at, MARGIN) + start - starts[:-1][: len(row)])[of] + order
    hit = [set() for _ in pieces]
    for i in np.flatnonzero((doc[1:] != doc[:-1]) | (place[1:] != place[:-1])).tolist():
        a, b = int(order[i]), int(order[i + 1])
        if text[a : a + LENGTH] == text[b : b + LENGTH]:
            hit[of[i]].add(a - int(starts[of[i]])), hit[of[i + 1]].add(b - int(starts[of[i + 1]]))
    return hit


def repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated bytes around each anchor of a bucket: key, digest, and offsets from the anchor (first, stop)."""
    bucket = bucket.drop_duplicates(["key", "digest"], ignore_index=True)  # repeated rows
    cores = shared_cores(bucket)
    whole = bucket["whole"].tolist()
    # What several share is repeated; only the others need the suffix array, and what they may meet there.
    unsettled = {key for (key, _, _), members in cores.items() if len(members) == 1 and not whole[members[0][0]]}
    searched = {core: members for core, members in cores.items() if core[0] in unsettled}
    hit = neighbours(bucket, [core for _, _, core in searched], [members[0] for members in searched.values()])
    rows, keys, digests, at = [], bucket["key"].tolist(), bucket["digest"].tolist(), bucket["at"].tolist()
    hits = dict(zip(searched, hit))
    for core, members in cores.items():
        found = np.arange(len(core[2]) - LENGTH + 1) if len(members) > 1 else np.array(sorted(hits.get(core, ())), dtype="i8")
        if len(found):
            breaks = np.flatnonzero(np.diff(found) > LENGTH)
            runs = list(zip(found[[0, *(breaks + 1)]].tolist(), found[[*breaks, -1]].tolist()))
            for i, begin in members:
                shift = begin - min(at[i], MARGIN)
                rows += [(keys[i], digests[i], shift + a, shift + b + LENGTH) for a, b in runs if not whole[i]]
    return pd.DataFrame(rows, columns=["key", "digest", "first", "stop"])


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): sorted maximal runs (first, stop) of repeated bytes, as offsets in the UTF-8 text."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = stored(texts.mapInPandas(all_anchors, "doc_id long, at long, key long, digest long, after long"), "anchors")
    place = F.struct("doc_id", "at")
    often = found.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"), (F.min("digest") < F.max("digest")).alias("mixed"))
    often = stored(often.filter("low < high").select("key", "mixed"), "repeated_anchors")
    near = stored(found.join(often, "key"), "shared_anchors")

    same = ["key", "digest"]
    kinds = near.groupBy(*same).agg(F.min(place).alias("of"), (F.min(place) < F.max(place)).alias("whole"), F.first("mixed").alias("mixed"), F.first("after").alias("after"))
    kinds = stored(kinds, "fragment_kinds")
    # Where an anchor has several surroundings, suffix arrays find what these share.
    several = kinds.filter("mixed")
    lists = [F.collect_list(c).alias(f"{c}s") for c in ("at", *same, "whole")]
    wanted = several.select("of.doc_id", "of.at", *same, "whole").groupBy("doc_id").agg(*lists)
    cut = texts.join(sized(stored(wanted, "wanted_anchors")), "doc_id").mapInPandas(
        fragments, "doc_id long, at long, key long, digest long, whole boolean, piece binary"
    )
    buckets = max(1, several.count() // BUCKET)
    chosen = cut.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    runs = chosen.groupBy("bucket").applyInPandas(repeats, "key long, digest long, first long, stop long")
    # Surroundings that occur twice as a whole are repeated from end to end.
    ends = kinds.filter("whole").select(*same, -F.least("of.at", F.lit(MARGIN)), "after")
    placed = near.join(stored(runs.union(ends), "repeats"), same)
    placed = placed.select("doc_id", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("stop")).alias("stop")).distinct()

    # Overlapping and touching runs become one.
    before = Window.partitionBy("doc_id").orderBy("first", "stop").rowsBetween(Window.unboundedPreceding, -1)
    to_here = Window.partitionBy("doc_id").orderBy("first", "stop")
    opens = F.when(F.col("first") <= F.max("stop").over(before), 0).otherwise(1)
    spans = placed.withColumn("opens", opens).withColumn("span", F.sum("opens").over(to_here)).groupBy("doc_id", "span").agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, spans (removed runs of bytes), rest (the bytes that stay)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    none = F.array().cast("array<struct<first:bigint,stop:bigint>>")
    d = texts.join(sized(stored(repeated_bytes(docs), "spans")), "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    begin = lambda i: F.coalesce(F.get("spans", i - 1)["stop"], F.lit(0))
    part = lambda a, b: F.substring("text", (a + 1).cast("int"), (b - a).cast("int"))
    last = F.coalesce(F.try_element_at("spans", F.lit(-1))["stop"], F.lit(0))
    kept = F.concat(F.transform("spans", lambda s, i: part(begin(i), s["first"])), F.array(part(last, F.length("text").cast("long"))))
    rest = F.aggregate(kept, F.lit("").cast("binary"), lambda a, b: F.concat(a, b))
    return d.select("doc_id", F.length("text").cast("long").alias("n_bytes"), "spans", rest.alias("rest"))


def substring_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )
