"""Aligning two tokenizers: which tokens of one end where tokens of the other end.

Documents are encoded by a byte-level tokenizer (A) and a piece tokenizer (B).
Where a token of each ends at the same byte, both are linked. How often an id
pair is linked in the whole corpus takes external counting: each task writes its
pair-document records in sorted runs, split by B id into radix parts. Runs of a
part are then merged ``FAN_IN`` at a time, B id by B id, until one is left; that
one knows every pair's count and each B id's best pair. In a last pass over the
runs every document gets back what the counts say of its links.

A run holds a pair once, however frequent it is, so frequent ids don't fill a
task. What a merge holds is bounded by the runs it takes and the two vocabularies.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents
from townpulse.settings import run_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins anything across a single space, so texts are encoded unit by unit.
UNITS = re.compile(r"(?<=\S) (?=\S)")
#: Units up to this many characters are remembered, and so many of them.
UNIT_CHARS, MEMORY = 64, 400_000
#: Parts that the B ids are dealt to, links of a run, and runs merged at once.
RADIX, RUN_LINKS, FAN_IN = 16, 1 << 20, 64
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
#: pairs: B id and A id in one number; documents, links: of each pair; members, times: rows of each pair in turn, with their links.
RUN = "part int, first long, pairs binary, documents binary, links binary, members binary, times binary"
COUNTS = "part int, pairs binary, links binary"
#: Characters of groups that are handed on at once.
BATCH_CHARS = 1 << 24
NO_TOKENS = (0, 0, 0, "", b"")


def names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


class Aligner:
    """Both tokenizers, and the alignment of units seen before."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = {rank: token for token, rank in table.items()}
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.known: dict[str, tuple | None] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, unit: str) -> tuple | None:
        """(A tokens, B tokens, groups, their text, linked pairs) of a space and a unit, or None if a tokenizer changes its bytes."""
        text = f" {unit}"
        a, b = self.a.encode_ordinary(text), self.b.encode(unit)
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            return None
        groups, pairs = [], []
        i = j = a_end = b_end = 0
        while i < len(a):
            a_from, b_from = i, j
            while i == a_from or a_end != b_end:
                if a_end <= b_end:
                    a_end += len(a_bytes[i])
                    i += 1
                else:
                    b_end += len(b_bytes[j])
                    j += 1
            groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
            pairs.append(b[j - 1] << 32 | a[i - 1])
        return len(a), len(b), len(pairs), ";".join(groups), np.array(pairs, dtype=np.int64).tobytes()

    def unit(self, unit: str) -> tuple | None:
        if len(unit) > UNIT_CHARS:
            return self.align(unit)
        if unit not in self.known:
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[unit] = self.align(unit)
        return self.known[unit]

    def document(self, text: str | None) -> tuple:
        """Like ``align`` for a whole text; nothing if the text is missing or a tokenizer changes its bytes."""
        units = [self.unit(u) for u in UNITS.split(text)] if text else [None]
        if None in units:
            return NO_TOKENS
        a, b, groups, texts, pairs = zip(*units)
        return sum(a), sum(b), sum(groups), ";".join(texts), b"".join(pairs)


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """One for each worker, as both tokenizers take a while to load."""
    return Aligner(ranks, pieces)


def starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def sorted_runs(pairs: list[bytes], first: int) -> Iterator[tuple]:
    """The run of each radix part for the linked pairs of neighbouring rows."""
    codes = np.concatenate([np.frombuffer(p, dtype=np.int64) for p in pairs])
    rows = np.repeat(np.arange(len(pairs), dtype=np.int32), [len(p) // 8 for p in pairs])
    parts = (codes >> 32) % RADIX
    for part in range(RADIX):
        mine = np.flatnonzero(parts == part)
        if not len(mine):
            continue
        mine = mine[np.argsort(codes[mine], kind="stable")]
        code, row = codes[mine], rows[mine]
        record = np.union1d(starts(code), starts(row))
        times = np.diff(np.append(record, len(code)))
        pair = starts(code[record])
        sizes, links = np.diff(np.append(pair, len(record))), np.add.reduceat(times, pair)
        arrays = code[record][pair], sizes.astype(np.int32), links, row[record], times.astype(np.int32)
        yield part, first, *[a.tobytes() for a in arrays]


def record_batch(part: str, rows: Iterable[tuple]) -> pa.RecordBatch:
    """Rows of one half of the columns; the other half is null."""
    rows = list(rows)
    mine = dict(zip(names(part), zip(*rows)))
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [c.split() for c in f"{ALIGNED}, {RUN}".split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(mine.get(name, [None] * len(rows)), types[kind]) for name, kind in fields], [name for name, _ in fields])


def align(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned documents, and among them the runs of their linked pairs.

    A document's row has its number (``row``), doc_id, token, group and link
    counts, and ``groups``: A ids and B ids between common ends, as in
    ``5,7|9;8|3,4``. A run's row has the columns of RUN instead. Texts that are
    null or empty, or whose bytes a tokenizer changes, have no tokens. The
    tokenizers' files are read from ``tokenizer_dir``, by default TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, pieces)
        row = first = TaskContext.get().partitionId() << 33
        rows, waiting, size, chars = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                n_a, n_b, n_groups, groups, pairs = both.document(text)
                rows.append((row, doc_id, n_a, n_b, n_groups, len(pairs) // 8, groups))
                waiting.append(pairs)
                row, size, chars = row + 1, size + len(pairs) // 8, chars + len(groups)
                if chars >= BATCH_CHARS:
                    yield record_batch(ALIGNED, rows)
                    rows, chars = [], 0
                if size >= RUN_LINKS:
                    yield record_batch(RUN, sorted_runs(waiting, first))
                    waiting, size, first = [], 0, row
        yield record_batch(ALIGNED, rows)
        if size:
            yield record_batch(RUN, sorted_runs(waiting, first))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(aligned, f"{ALIGNED}, {RUN}")


def by_side(pairs: bytes, links: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A run's pairs and counts, one B id after another."""
    codes, counts = np.frombuffer(pairs, dtype=np.int64), np.frombuffer(links, dtype=np.int64)
    at = starts(codes >> 32)
    for a, b in zip(at.tolist(), [*at[1:].tolist(), len(codes)]):
        yield int(codes[a]) >> 32, codes[a:b], counts[a:b]


def merge(runs: pd.DataFrame) -> pd.DataFrame:
    """One run of counts from several of the same part; the heap holds each run's next B id."""
    merged = heapq.merge(*[by_side(p, n) for p, n in zip(runs["pairs"], runs["links"])], key=itemgetter(0))
    pairs, links = [], []
    for _, same in groupby(merged, key=itemgetter(0)):
        _, codes, counts = zip(*same)
        code, at = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.zeros(len(code), dtype=np.int64)
        np.add.at(total, at, np.concatenate(counts))
        pairs.append(code)
        links.append(total)
    return pd.DataFrame({"part": [runs["part"].iloc[0]], "pairs": [np.concatenate(pairs).tobytes()], "links": [np.concatenate(links).tobytes()]})


def spilled(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, packed by zstd: runs are mostly small and repeated numbers."""
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(runs: DataFrame, groups: int) -> DataFrame:
    """Deals the runs of each part to groups that are merged at once."""
    return runs.withColumn("deal", F.pmod(F.xxhash64("pairs", "links"), F.lit(groups)).cast("int"))


def pair_counts(runs: DataFrame) -> DataFrame:
    """One row for each radix part with the corpus-wide links of all its pairs."""
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    counts = runs.select("part", "pairs", "links")
    while most > 1:
        groups = -(-most // FAN_IN)
        counts = spilled(dealt(counts, groups).groupBy("part", "deal").applyInPandas(merge, COUNTS), "merged_runs")
        most = groups
    return counts


def token_pairs(counts: DataFrame) -> DataFrame:
    """The merged counts as a table: b_id, a_id, links, best (no other A id is linked to the B id more often)."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, links in zip(batch["pairs"], batch["links"]):
                code, count = np.frombuffer(pairs, dtype=np.int64), np.frombuffer(links, dtype=np.int64)
                yield pd.DataFrame({"b_id": code >> 32, "a_id": code & 0xFFFFFFFF, "links": count, "best": best(code, count)})

    return counts.select("pairs", "links").mapInPandas(listed, "b_id long, a_id long, links long, best boolean")


def best(code: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which pairs have their B id's highest count."""
    at = starts(code >> 32)
    return count == np.repeat(np.maximum.reduceat(count, at), np.diff(np.append(at, len(code))))


def contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum): a document's links that are their B id's best, and the counts of all its links."""
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-most // FAN_IN))

    def returned(mine: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        code, count = np.frombuffer(total["pairs"].iloc[0], dtype=np.int64), np.frombuffer(total["links"].iloc[0], dtype=np.int64)
        top = best(code, count)
        out = []
        for run in mine.itertuples():
            at = np.searchsorted(code, np.frombuffer(run.pairs, dtype=np.int64))
            at = np.repeat(at, np.frombuffer(run.documents, dtype=np.int32))
            row, times = np.frombuffer(run.members, dtype=np.int32), np.frombuffer(run.times, dtype=np.int32).astype(np.int64)
            sums = np.zeros((2, int(row.max()) + 1), dtype=np.int64)
            np.add.at(sums[0], row, times * top[at])
            np.add.at(sums[1], row, times * count[at])
            held = np.flatnonzero(sums[1])
            out.append(pd.DataFrame({"row": run.first + held, "n_best": sums[0][held], "count_sum": sums[1][held]}))
        return pd.concat(out) if out else pd.DataFrame({"row": [], "n_best": [], "count_sum": []}, dtype="int64")

    everywhere = counts.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sides = dealt(runs, groups).groupBy("part", "deal").cogroup(everywhere.groupBy("part", "deal"))
    back = sides.applyInPandas(returned, "row long, n_best long, count_sum long")
    return back.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts of ``align``, n_best, count_sum and a digest of the groups.

    Texts without tokens have zeros and an empty digest. Repeated rows count each
    time; a null doc_id stays. Extra columns don't matter.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    both = spilled(align(docs, tokenizer_dir).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    runs = both.filter("part is not null").select(*names(RUN))
    found = contributions(runs, pair_counts(runs))
    rows = both.filter("part is null").join(found, "row", "left")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def alignment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two tokenizers align on every document."""
    return aligned_documents(documents(spark, tables_dir))
