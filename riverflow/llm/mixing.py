"""Order of a corpus in which every source keeps its target weight in every prefix.

Weights are whole numbers of parts; a period has as many slots as there are parts, and each slot takes
one block of rows of one source.  With ``w`` of ``p`` parts, the i-th block of a source (from 0) is
released at slot ``i * p / w``, rounded down, and due by ``(i + 1) * p / w``, rounded up.  Each slot
takes the released block that is due first.  All blocks are then in time, so at any point of the order
a source is less than one block away from its weight, for as long as no source has run out.  At the
end of a period all are exact, and the next one is the same: no error adds up, at any length.

The slots of one period are a small table, which the numbered rows join by source and turn.  Numbers
come from counts per small hash bucket, not from one sort per source.  No document is dropped or
repeated; places of a source that has run out stay empty.

A null source counts as the source ``''``.  Rows that are equal get places of their own.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.llm import shared

# Most slots of a period, and so most sources.
MAX_PARTS = 1_000_000
# Weights that are not given are rounded to this part of all, up to one part at least.
DEFAULT_PART = Fraction(1, 10_000)
BUCKET_ROWS = 1000
MAX_BUCKETS = 100_000
# Target weights flatten the size of the sources by this power: small ones are heard more.
FLATTEN = 0.5


def whole_parts(weights: dict[str, float | Fraction]) -> dict[str, int]:
    """The weights as whole numbers in the same ratio; decimals and simple fractions stay exact."""
    exact = {s: w if isinstance(w, Fraction) else Fraction(str(w)).limit_denominator(MAX_PARTS) for s, w in weights.items()}
    if min(exact.values()) <= 0:
        raise ValueError("every source needs a weight above 0")
    scale = Fraction(math.lcm(*[w.denominator for w in exact.values()]), 1)
    parts = {s: int(w * scale) for s, w in exact.items()}
    shared_factor = math.gcd(*parts.values())
    parts = {s: n // shared_factor for s, n in parts.items()}
    if sum(parts.values()) > MAX_PARTS:
        raise ValueError(f"the weights need more than {MAX_PARTS} parts in all: give rounder ones")
    return parts


def period(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """``(source, turn, slot)`` for one period: of the released blocks, the one that is due first takes the slot."""
    slots = sum(parts.values())
    released, later = [], [(0, s, 0) for s in sorted(parts)]
    order = []
    for slot in range(slots):
        while later and later[0][0] <= slot:
            _, s, turn = heapq.heappop(later)
            heapq.heappush(released, (-(-(turn + 1) * slots // parts[s]), s, turn))
        _, s, turn = heapq.heappop(released)
        order.append((s, turn, slot))
        if turn + 1 < parts[s]:
            heapq.heappush(later, ((turn + 1) * slots // parts[s], s, turn + 1))
    return order


def mix(docs: DataFrame, weights: dict[str, float] | None = None, order: str = "mix_position",
        block_rows: int = 1) -> DataFrame:
    """The rows of ``docs`` with their place ``order`` in the mixture; an old column of that name is replaced.

    ``weights`` gives the target weight of each source.  Sources that it leaves out, or all
    sources if it is None, weigh their number of documents to the power ``FLATTEN``, relative
    to the total of these powers.  ``block_rows`` rows of a source stay together.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source"), F.lit(""))
    buckets = max(1, min(docs.count() // BUCKET_ROWS, MAX_BUCKETS))
    dice = F.xxhash64("doc_id", F.lit("mix"))
    bucket = F.pmod(dice, F.lit(buckets))

    counts = shared.stored(docs.groupBy(source.alias("s"), bucket.alias("bucket")).count(), "mix-counts")
    sizes = {r["s"]: r["n"] for r in counts.groupBy("s").agg(F.sum("count").alias("n")).limit(MAX_PARTS + 1).collect()}
    if not sizes:
        return docs.withColumn(order, F.lit(None).cast("long"))
    total = sum(n ** FLATTEN for n in sizes.values())
    parts = whole_parts({s: (weights or {}).get(s) or max(1, round(n ** FLATTEN / total / DEFAULT_PART)) * DEFAULT_PART
                         for s, n in sizes.items()})
    slots = spark.createDataFrame(pd.DataFrame(period(parts), columns=["s", "turn", "slot"]))
    own_parts = spark.createDataFrame(list(parts.items()), "s string, parts long")

    by_source = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("s", "bucket", F.coalesce(F.sum("count").over(by_source), F.lit(0)).alias("before")) \
        .join(own_parts, "s")
    number, block = F.col("number") + F.col("before"), F.col("block")
    kept = [docs[c] for c in docs.columns if c.lower() != order.lower()]
    # Rows that share an id are told apart by their content, so a task that runs again numbers them alike.
    content = F.xxhash64(*[c.cast("string") if "map<" in docs.select(c).schema[0].dataType.simpleString() else c
                           for c in kept])
    return docs.select(F.struct(*kept).alias("row"), source.alias("s"), bucket.alias("bucket"), dice.alias("dice"),
                       content.alias("content")) \
        .withColumn("number", F.row_number().over(Window.partitionBy("s", "bucket").orderBy("dice", "content")) - 1) \
        .join(before, ["s", "bucket"]) \
        .select("row", "s", "parts", (number % block_rows).alias("rest"), F.floor(number / block_rows).alias("block")) \
        .withColumn("turn", block % F.col("parts")).join(slots, ["s", "turn"]) \
        .select("row.*", ((F.floor(block / F.col("parts")) * sum(parts.values()) + F.col("slot")) * block_rows
                          + F.col("rest")).alias(order))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` laid out in the order of the mixture, across partitions and within them."""
    return mix(docs, weights).repartitionByRange("mix_position").sortWithinPartitions("mix_position")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture of all sources."""
    return mix(shared.documents(spark, folder).select("doc_id", "source"))
