"""Packing documents into training sequences of one length, in order.

The documents of an input partition form one stream of token ids. Window cuts
are chosen by dynamic programming: a window costs its padding plus a penalty if
its end truncates a document, small at a sentence end, larger inside a sentence.
The best start for each end lies in a sliding range of positions, so a monotone
queue finds it in constant time, and packing takes one pass over the cuts.

Null texts are empty documents, which hold only the end id. Repeated rows are
packed as documents of their own. Extra columns don't matter.
"""

from __future__ import annotations

import base64
import json
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents

SEQUENCE = 2048
END_ID = 1
#: Padding, in tokens, that a cut at a sentence end or elsewhere in a document is worth avoiding.
SENTENCE_CUT, OTHER_CUT = 8, 64
#: Inside longer stretches without a sentence end, cuts may fall at every so many tokens.
STRIDE = 64
#: Tokens of a stream that are cut at once; the last window is carried into the next run.
RUN = 1 << 19
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=1)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...]):
    """The byte-level tokenizer of a rank file with its added tokens, and which of its ids end a sentence."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    ends = np.zeros(max([*table.values(), *dict(added).values(), END_ID]) + 1, dtype=bool)
    ends[[rank for token, rank in table.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=dict(added)), ends


def window_cuts(at: np.ndarray, penalty: np.ndarray, most: int = SEQUENCE) -> list[int]:
    """Indexes into ``at`` where the windows end, at the least padding plus penalties.

    ``at`` holds ascending positions at which the stream may be cut, no two
    further apart than ``most``; it starts with 0 and ends with the stream.
    """
    position, cost = at.tolist(), penalty.tolist()
    # value: the least cost of all windows up to a cut, plus its position; so a window's length needn't be subtracted.
    from_, value = [0] * len(position), [0] * len(position)
    queue: deque[int] = deque([0])
    for j in range(1, len(position)):
        end = position[j]
        while position[queue[0]] < end - most:
            queue.popleft()
        from_[j] = i = queue[0]
        total = value[j] = value[i] + cost[j] + most
        while queue and value[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(j)
        j = from_[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream may be cut, and the penalty of each."""
    sentence = np.flatnonzero(ends[ids]) + 1
    known = np.unique(np.concatenate([[0], sentence, doc_ends]))
    gaps = np.diff(known)
    wide = gaps > STRIDE
    more = [np.arange(a + STRIDE, a + g, STRIDE) for a, g in zip(known[:-1][wide], gaps[wide])]
    at = np.unique(np.concatenate([known, *more]))
    penalty = np.full(len(at), OTHER_CUT)
    penalty[np.searchsorted(at, sentence)] = SENTENCE_CUT
    penalty[np.searchsorted(at, doc_ends)] = 0
    return at, penalty


class Stream:
    """The documents of one partition that aren't in a finished sequence yet."""

    def __init__(self, ends: np.ndarray, first_sequence: int):
        self.ends, self.sequence = ends, first_sequence
        self.docs: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, tokens before, tokens in all, ids
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        """Pieces of the finished sequences; but for the last run, the last window stays in the stream."""
        ids = np.concatenate([d[3] for d in self.docs])
        bounds = np.concatenate([[0], np.cumsum([len(d[3]) for d in self.docs])])
        at, penalty = possible_cuts(ids, bounds[1:], self.ends)
        cuts = at[window_cuts(at, penalty)]
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        edges = np.unique(np.concatenate([bounds[bounds < done], cuts]))
        edges = edges if done else edges[:0]
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            k, window = int(np.searchsorted(bounds, a, "right")) - 1, int(np.searchsorted(cuts, a, "right"))
            doc_id, before, tokens, _ = self.docs[k]
            began = int(cuts[window - 1]) if window else 0
            rows.append((doc_id, before + a - int(bounds[k]), b - a, tokens, self.sequence + window, a - began, ids[a:b].tobytes()))
        k = int(np.searchsorted(bounds, done, "right")) - 1
        rest = self.docs[k:]
        if rest:
            doc_id, before, tokens, own = rest[0]
            skip = done - int(bounds[k])
            rest[0] = (doc_id, before + skip, tokens, own[skip:])
        self.docs, self.size, self.sequence = rest, len(ids) - done, self.sequence + len(cuts)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents and their places in the sequences.

    One row per piece: doc_id, start and length of the piece in its document's
    ids, doc_tokens, sequence_id, offset in the sequence, and ids (little-endian
    unsigned 32-bit). Sequences follow the order of the table. The tokenizer's
    rank file and added tokens are read from ``tokenizer_dir``, by default
    TOKENIZER_DIR. A text that spells out an added token gets its single id.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        added = tuple((token["content"], token["id"]) for token in json.load(f)["added_tokens"])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, ends = encoder(ranks, added)
        stream = Stream(ends, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                stream.add(doc_id, np.array([*encoding.encode(text, allowed_special="all"), END_ID], dtype="<u4"))
                if stream.size >= RUN:
                    yield stream.pack(last=False)
        if stream.size:
            yield stream.pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(packed, PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
