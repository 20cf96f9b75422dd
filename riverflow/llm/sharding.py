"""Shards of a corpus by weighted hash draws down a tree of regions, racks and shards.

At each node every branch draws a number from the hash of the key and its own name, scaled by its
weight, and the key follows the least draw.  Changing one weight changes one draw, so keys move only
into the branch that grew or out of the one that shrank.

A rack has a fixed number of places, and its weight counts all of them, also the free ones.  A key that
reaches a free place draws again from the top.  A new shard takes a free place: just the keys whose
first place in use is the new one move, all of them into the new shard, and every other key stays.
Only more places, racks or regions change the weights above, and then only keys of those parts move.

Shards hold equal numbers of keys on average; a null key is a key like any other.  Rows of a shard are
numbered from 0 in the order of their keys' hashes.  The counts for this are kept per range of hashes,
so no task holds a whole shard.  Rows that are equal throughout get numbers of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.llm import shared

SHARDS = 40
# Bytes that a row needs beside its text.
ROW_BYTES = 16
ROWS_A_RANGE = 50_000
# A place that no shard has taken yet.
FREE = -1


@dataclass(frozen=True)
class ShardTree:
    """The shard in each place of each rack of each region; ``FREE`` places wait for new shards.

    A key draws about ``places / shards`` times, so keep well below nine tenths of the places free.
    """

    regions: tuple[tuple[tuple[int, ...], ...], ...]
    draws: int = 64

    @property
    def shards(self) -> list[int]:
        return [s for region in self.regions for rack in region for s in rack if s != FREE]

    def shard(self, key: Column) -> Column:
        """Shard of a key: the first place in use among its draws, else the least draw of all shards."""
        racks = [rack for region in self.regions for rack in region]
        places = F.array(*[F.array(*map(F.lit, rack)) for rack in racks])
        first_rack = [sum(map(len, self.regions[:r])) for r in range(len(self.regions))]

        def descend(turn: Column) -> Column:
            def in_region(region: Column) -> Column:
                rack = F.lit(None)
                for r, (first, own) in enumerate(zip(first_rack, self.regions)):
                    draws = {first + i: weighted_draw(len(places), key, turn, F.lit(r), F.lit(i)) for i, places in enumerate(own)}
                    rack = F.when(region == r, least_draw(draws)).otherwise(rack)
                return bound(F.get(places, rack), in_rack)

            def in_rack(taken: Column) -> Column:
                return F.get(taken, F.pmod(F.xxhash64(key, turn, F.lit("place")), F.size(taken)).cast("int"))

            sizes = [sum(map(len, region)) for region in self.regions]
            return bound(least_draw({r: weighted_draw(size, key, turn, F.lit(r)) for r, size in enumerate(sizes)}), in_region)

        tried = F.aggregate(F.sequence(F.lit(0), F.lit(self.draws - 1)), F.lit(FREE),
                            lambda found, turn: F.when(found != FREE, found).otherwise(descend(turn)))
        anywhere = least_draw({s: F.xxhash64(key, F.lit(s), F.lit("shard")) for s in self.shards})
        return bound(tried, lambda found: F.when(found != FREE, found).otherwise(anywhere))


def even_tree(shards: int, regions: int = 4, racks: int = 4, places: int = 4) -> ShardTree:
    """A tree of equal racks that take the shards 0, 1, 2 ... in turn."""
    if not 0 < shards <= regions * racks * places:
        raise ValueError("there must be shards, and a place for each")
    def taken(region: int, rack: int) -> tuple[int, ...]:
        first = rack * regions + region
        return tuple(s if s < shards else FREE for s in range(first, regions * racks * places, regions * racks))
    return ShardTree(tuple(tuple(taken(r, i) for i in range(racks)) for r in range(regions)))


def weighted_draw(weight: int, *names: Column) -> Column:
    """Exponential draw from a hash: the least of several belongs to each branch in proportion to its weight."""
    even = (F.shiftrightunsigned(F.xxhash64(*names), 11) + 1) / F.lit(float(1 << 53))
    return -F.log(even) / F.lit(float(weight))


def least_draw(draws: dict[int, Column]) -> Column:
    return F.array_min(F.array(*[F.struct(draw.alias("draw"), F.lit(n).alias("branch")) for n, draw in draws.items()]))["branch"]


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``shard`` and ``slot``, the row's number in its shard; old columns of these names are replaced."""
    ranges = max(1, docs.count() // (len(tree.shards) * ROWS_A_RANGE))
    kept = [docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")]
    order = F.xxhash64(docs[key], F.lit("slot"))
    # The hash in 2^31 steps from the least up, cut into ranges of equal width.
    part = F.floor((F.shiftright(order, 33) + (1 << 30)) * ranges / (1 << 31))
    placed = docs.select(F.struct(*kept).alias("row"), tree.shard(docs[key]).alias("shard"), part.alias("part"), order.alias("order"))
    counts = placed.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # Rows that share a key are told apart by their content, so a task that runs again numbers them alike.
    content = F.xxhash64(F.to_json("row"))
    within = Window.partitionBy("shard", "part").orderBy("order", "content")
    return placed.withColumn("content", content).withColumn("number", F.row_number().over(within) - 1) \
        .join(before, ["shard", "part"]).select("row.*", "shard", (F.col("number") + F.col("before")).alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str, key: str = "doc_id", rows_a_file: int = 1_000_000) -> None:
    """Write ``docs`` as one folder of Parquet files for each shard."""
    docs.withColumn("shard", tree.shard(docs[key])).write.option("maxRecordsPerFile", rows_a_file) \
        .partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, and the shard that it would have if there were one more."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = shared.documents(spark, folder).select(
        "doc_id", (F.length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return in_shards(docs, even_tree(SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        even_tree(SHARDS + 1).shard(F.col("doc_id")).alias("grown_shard"))
