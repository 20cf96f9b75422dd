"""Removal of every byte inside a passage of ``LENGTH`` bytes that also starts anywhere else.

The index is a sparse suffix array.  Of all k-grams in a window of ``LENGTH`` bytes, the one with the
smallest hash stands for the window, so equal windows are always represented by equal k-grams, and
about one suffix in a hundred is indexed.  Suffixes are ordered by the hash of their first ``GRAM``
bytes; suffixes that start alike are neighbours.

The index is a family of levels.  ``add_batch`` scans a new batch of texts once and stores its
suffixes as a level; levels of similar size are merged, so a suffix is rewritten only a
logarithmic number of times.  A level also keeps the texts of its batches, so a later batch can be
compared with them when it comes alone.  ``remove_repeats`` then scans all levels in hash order for
suffixes that start alike, and decides exactly:

1. Windows whose first-stage k-gram occurs once are unique.
2. Runs of windows whose whole text occurs twice are repeats.
3. Only at the edges of repeats single windows are hashed and counted.

Null texts are empty.  Rows that repeat both id and text are repeats of each other.  Windows
never cross the end of a text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.llm import shared
from riverflow.session import scratch_path

LENGTH = 400
GRAM = 160
# Window starts handled at a time: bounds the memory for a very long text.
PIECE = 1 << 20
# Levels whose sizes differ by less than this factor are merged.
GROWTH = 2

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_CODES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("gram", "run", "low", "high")]))
RUNS_ARROW = pa.struct([(n, pa.int64()) for n in ("gram", "run", "low", "high")])
WINDOWS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("window", "start")]))
WINDOWS_ARROW = pa.struct([("window", pa.int64()), ("start", pa.int64())])
REST = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                     T.StructField("kept_sha256", T.StringType())])


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2^64, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            steps = np.full(max(n, 2 * len(self.up)), BASE, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


POWERS = Powers()


class Hashes:
    """Hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = POWERS.to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start] * MIX
        return (h ^ (h >> np.uint64(32))) * MIX


def lowest_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def window_runs(text: str | None, length: int = LENGTH, gram: int = GRAM) -> list[dict]:
    """Runs of windows that share a representing k-gram: hashes of the k-gram and of the whole run's text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found = []
    for offset in range(0, len(data) - length + 1, PIECE):
        hashes = Hashes(data[offset:offset + PIECE + length - 1])
        n = len(hashes.sums) - 1
        grams = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1))
        place = np.uint64(2 * PIECE - 1)
        keys = grams & ~place | np.arange(len(grams), dtype=np.uint64)
        best = (lowest_in_window(keys, length - gram + 1) & place).astype(np.int64)
        low = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        high = np.concatenate([low[1:], [len(best)]]) - 1
        run = hashes.of(low, high + length) ^ (best[low] - low).astype(np.uint64) * MIX
        columns = (grams[best[low]].view(np.int64), run.view(np.int64), low + offset, high + offset)
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def _lists(parts: list[np.ndarray], kind: pa.StructType) -> pa.Array:
    """A list column of structs from one matrix per row."""
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate([np.zeros((0, kind.num_fields), np.int64), *parts])
    values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T],
                                        [kind.field(i).name for i in range(kind.num_fields)])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def runs(text: Column | str, length: int, gram: int) -> Column:
    @F.arrow_udf(RUNS)
    def found(texts: pa.Array) -> pa.Array:
        return _lists([window_runs(t, length, gram) for t in texts.to_pylist()], RUNS_ARROW)
    return found(text)


def windows(text: Column | str, ranges: Column | str, length: int) -> Column:
    """Column function: hash and start of every window within the given ranges of starts."""
    @F.arrow_udf(WINDOWS)
    def found(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = []
        for text, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            part = [np.zeros((0, 2), np.int64)]
            for s in spans:
                hashes = Hashes(data[s["low"]:s["high"] + length])
                n = s["high"] - s["low"] + 1
                part.append(np.stack([hashes.of(slice(0, n), slice(length, length + n)).view(np.int64),
                                      np.arange(s["low"], s["high"] + 1)], axis=1))
            parts.append(np.concatenate(part))
        return _lists(parts, WINDOWS_ARROW)
    return found(text, ranges)


def cut(text: str, starts: list[dict], length: int = LENGTH) -> dict:
    """Remove all windows that start in the given ranges; count and digest what is left."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [s["low"] for s in starts], 1)
    np.add.at(change, [s["high"] + length for s in starts], -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return {"n_removed": int(gone.sum()), "n_spans": spans,
            "kept_sha256": hashlib.sha256(data[~gone].tobytes()).hexdigest()}


def row_key() -> Column:
    """Names a row by its id and text, so rows that share an id keep apart."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def add_batch(docs: DataFrame, levels: list[tuple[str, int]], length: int = LENGTH,
              gram: int = GRAM, keep_texts: bool = True) -> list[tuple[str, int]]:
    """Index a new batch of ``(doc_id, text)``; returns the levels, paths with their sizes, after merging.

    ``keep_texts=False`` saves the room for the texts.  It is right only if every later call of
    ``remove_repeats`` gets this batch among its ``docs``.

    Merged levels are written anew and the old ones are left in place, so a failed run loses
    nothing and readers of the old levels are not disturbed.
    """
    spark = docs.sparkSession

    def write(level: DataFrame) -> tuple[str, int]:
        path = scratch_path(spark, "suffix-level")
        level.write.parquet(path)
        return path, spark.read.parquet(path).count()

    found = docs.select(row_key().alias("key"), F.explode(runs("text", length, gram)).alias("r"))
    level = found.select("key", "r.*", F.lit(None).cast("string").alias("text"))
    if keep_texts:
        # The key stands in for the k-gram, so that merging spreads the texts evenly.
        none = F.lit(None).cast("long")
        level = level.union(docs.where("text is not null").select(
            row_key().alias("key"), row_key(), none, none, none, "text"))
    levels = [*levels, write(level)]
    while len(levels) > 1 and levels[-2][1] < GROWTH * levels[-1][1]:
        (a, _), (b, _) = levels[-2:]
        levels = levels[:-2] + [write(spark.read.parquet(a, b).repartitionByRange("gram").sortWithinPartitions("gram"))]
    return levels


def remove_repeats(docs: DataFrame, levels: list[tuple[str, int]], length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` of every row of ``docs``, all indexed in ``levels``.

    ``docs`` may be the newest batch alone; it is compared with all texts of the levels.
    """
    spark = docs.sparkSession
    indexed = spark.read.parquet(*[path for path, _ in levels])
    entries = indexed.where("text is null").drop("text")
    alike = shared.stored(entries.groupBy("gram").count().where("count > 1").select("gram"), "alike-grams")
    near = shared.stored(entries.join(alike, "gram", "left_semi"), "alike-runs")

    # One row per distinct run; where a k-gram has several, their single windows must be compared.
    distinct = shared.stored(near.groupBy("gram", "run").agg(F.count("*").alias("n"),
                                                             F.min(F.struct("key", "low", "high")).alias("first")),
                             "distinct-runs")
    several = distinct.groupBy("gram").count().where("count > 1").select("gram")
    compared = distinct.join(several, "gram", "left_semi").select("first.*", (F.col("n") == 1).alias("open"))
    whole = near.join(distinct.where("n > 1").select("gram", "run"), ["gram", "run"], "left_semi")

    keys = near.select("key").distinct()
    texts = shared.stored(docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
                          .union(indexed.where("text is not null").select("key", "text"))
                          .join(keys, "key", "left_semi").dropDuplicates(["key"]), "alike-texts")
    ranges = compared.groupBy("key").agg(
        F.collect_list(F.when(F.col("open"), F.struct("low", "high"))).alias("open"),
        F.collect_list(F.when(~F.col("open"), F.struct("low", "high"))).alias("known"))
    hashed = texts.join(ranges, "key")
    # Hashed twice rather than stored: the windows take more room than the texts they come from.
    single = hashed.select("key", F.lit(True).alias("open"), F.explode(windows("text", "open", length)).alias("w")) \
        .union(hashed.select("key", F.lit(False), F.explode(windows("text", "known", length)))) \
        .select("key", "open", "w.*")
    again = single.groupBy("window").count().where("count > 1").select("window")
    edges = single.where("open").join(again, "window", "left_semi")

    starts = whole.select("key", "low", "high").union(edges.select("key", "start", "start")) \
        .groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("starts"))

    @F.arrow_udf(REST)
    def rest(texts: pa.Array, starts: pa.Array) -> pa.Array:
        found = [cut(t, s, length) for t, s in zip(texts.to_pylist(), starts.to_pylist())]
        return pa.array(found, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                          ("kept_sha256", pa.string())]))

    removed = shared.stored(texts.join(starts, "key").select("key", rest("text", "starts").alias("rest"))
                            .select("key", "rest.*"), "removed-passages")
    text = F.coalesce("text", F.lit(""))
    return docs.select(row_key().alias("key"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text, 256).alias("full_sha256")).join(removed, "key", "left") \
        .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                F.coalesce("kept_sha256", "full_sha256").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document before and after removing repeated passages, and a digest of the rest."""
    docs = shared.documents(spark, folder).select("doc_id", "text")
    return remove_repeats(docs, add_batch(docs, [], keep_texts=False))
