"""Near-duplicate documents by SimHash fingerprints, joined where two small balls meet.

Two fingerprints that differ in at most ``2 h`` bits have a value between them that differs from
either in at most ``h`` bits.  So each distinct fingerprint emits all values within ``h`` bits of
itself, and near-duplicates meet on a common value: an equality join instead of a comparison of
all pairs.  A value attracts no more fingerprints than its own ball holds, so no group is hot,
and copies share one fingerprint and are expanded only at the end.

Documents without words (null and empty texts too) have fingerprint zero and count as copies of
each other.  Null ids never name a group.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from riverflow.llm import shared
from riverflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
ROW = "simhash_row"
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit is the majority among the hashes of all word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[width:])), "<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.stack([np.bincount(columns[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column function: the SimHash of each text."""
    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())
    return hashed(text)


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits, as signed numbers."""
    masks = (sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits, an even number.

    All fingerprints around one value are within the distance of each other, so linking each to
    the next larger one keeps them connected without listing all pairs.
    """
    if max_distance % 2:
        raise ValueError("the bit distance must be even")
    masks = F.array(*[F.lit(m) for m in ball(max_distance // 2)])
    met = distinct.select("fingerprint", F.explode(masks).alias("mask")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    before = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    return met.select(F.col("fingerprint").alias("a"), before.alias("b")) \
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component, component_id)`` of every row, and its columns ``keep``.

    ``component`` is the smallest fingerprint of the group, ``component_id`` its smallest ``doc_id``.
    """
    marked = shared.stored(docs.select("doc_id", *keep, fingerprint("text", shingle_words).alias("fingerprint")),
                           "simhash")
    copies = shared.stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = connected_components(close_fingerprints(copies.select("fingerprint"), max_distance))
    member = copies.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = shared.stored(member.join(smallest, "component").select("fingerprint", "component", "component_id"),
                           "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component", "component_id", *keep)


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, null ids last.

    Rows are named by a hash of id and text, so that the texts move once, to the rows that stay.
    """
    named = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = shared.stored(near_duplicates(named, keep=(ROW,)).groupBy("component").agg(first.alias(ROW)).select(ROW),
                         "simhash-kept")
    return named.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(shared.documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
