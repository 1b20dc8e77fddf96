"""Near-duplicate documents by 64-bit fingerprints that differ in at most two bits.

Two such fingerprints differ in at most two of their eight bytes, so at least
six bytes match place by place. That is the count filter: an inverted index
lists every fingerprint under each choice of six places and the bytes that
stand there, and whoever is alone in all its lists has no neighbour. The others
are verified. Pairs are never written out, as a large group of edited copies has
too many: two fingerprints are at most two bits apart exactly if one value lies
at most one bit from both. Each fingerprint is therefore sent to the values one
bit away, and whoever meets at a value (65 at most) is linked to its smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents, stored
from townpulse.llm.components import components

SHINGLE = 3
SEED = 42
#: Bytes that may differ between linked fingerprints: one for each differing bit.
DIFFERENT = 2
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def signed(value: int) -> int:
    """A 64-bit pattern as Spark's long."""
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The bits that are set in over half of the hashes of a text's shingles (without words: 0)."""
    import xxhash

    # Bytes, since their methods know only A-Z and the six ASCII white spaces.
    words = (text or "").encode().lower().split()
    grams = max(len(words) - size + 1, min(len(words), 1))
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, grams, CHUNK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), SEED) for i in range(start, min(start + CHUNK, grams))]
        counts += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > grams).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(fingerprint=np.array([fingerprint(t, size) for t in batch["text"]], dtype=np.int64))

    # Ids go through Python as text, because pandas turns whole numbers with nulls among them into floats.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return named.mapInPandas(printed, "doc_id string, fingerprint long").withColumn("doc_id", F.col("doc_id").cast("long"))


def flipped(value: Column, free: Column) -> Column:
    """A value and those that differ from it in one of the free bits."""
    bits = F.array(*[F.lit(signed(1 << k)) for k in range(64)])
    return F.transform(F.concat(F.array(F.lit(0).cast("long")), F.filter(bits, lambda b: b.bitwiseAND(free) != 0)), lambda b: value.bitwiseXOR(b))


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints at most two bits apart that connect all such pairs."""
    free = [sum(0xFF << 8 * place for place in places) for places in combinations(range(8), DIFFERENT)]
    postings = F.array(*[F.struct(F.lit(signed(f)).alias("free"), F.col("fingerprint").bitwiseAND(signed(~f & (1 << 64) - 1)).alias("bytes")) for f in free])
    index = prints.select("fingerprint", F.explode(postings).alias("posting")).select("fingerprint", "posting.*")
    # Members of a list agree in six bytes, so there are 65,536 at most.
    shared = index.groupBy("free", "bytes").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    met = shared.select("free", F.explode("members").alias("fingerprint")).groupBy("fingerprint").agg(F.bit_or("free").alias("free"))
    near = met.select("fingerprint", F.explode(flipped(F.col("fingerprint"), F.col("free"))).alias("value"))
    meetings = near.groupBy("value").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    pairs = meetings.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return pairs.filter("a != b and bit_count(a ^ b) <= 2").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Groups of documents with close fingerprints: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included. Texts without words, null texts among them, have
    fingerprint 0 and are linked like any other. Repeated rows get the same
    result. A null doc_id stays and never names a group. Extra columns don't
    matter.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint_classes")
    groups = components(links(classes)).withColumnRenamed("node", "fingerprint")
    grouped = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(grouped.join(named, "component").select("fingerprint", "component_id"), "fingerprint_groups")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and group of every document."""
    return near_duplicates(documents(spark, tables_dir)).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
