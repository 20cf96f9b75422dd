"""Benchmark passages inside training documents, found although some words were replaced.

A passage counts if at least ``MIN_SHARE`` of at least ``MIN_WORDS`` words agree, place by place.

A seed is a short pattern of word positions; the positions it leaves out may differ.  The
``SEEDS`` together hit every passage that counts, wherever its replaced words are.  Hashes of all
seeds at all positions of the benchmark texts are joined with those of the documents.  Around each
hit the two texts are compared word by word, so a hit alone is no finding.

The benchmark is a stated query set.  It is read in blocks of a fixed number of words; each block
is sent to all tasks, which join it with whole documents in place, so documents are never shuffled.
The driver keeps the hashes of all blocks, some 60 bytes a word, until the documents are searched.

Words are runs of letters, digits and underscores in lower case; in scripts that put no spaces between
words, each character counts as one.  Benchmark items shorter than
``MIN_WORDS`` count over their whole length, also with replaced words; those of ``SHORTEST_ITEM`` words
only word for word.  Shorter ones can't be told from ordinary text and match nothing, nor do null texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from riverflow.llm import shared
from riverflow.sources.tables import read_table

SEEDS = ("111111", "11101011", "101100111", "1100010111")
# Runs of words that seed the items of fewer than MIN_WORDS words.
RUNS = ("111", "1111", "11111")
MIN_WORDS = 12
SHORTEST_ITEM = 5
MIN_SHARE = 0.8
# At least MIN_SHARE of the words agree where the agreeing ones are this many times the others.
AGREEING_PER_OTHER = round(MIN_SHARE / (1 - MIN_SHARE))
BLOCK_WORDS = 500_000
FILTER_BITS = 22

# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
MATCH = [("item_id", T.LongType(), pa.int64()), ("item_word", T.IntegerType(), pa.int32()),
         ("doc_word", T.IntegerType(), pa.int32()), ("words", T.IntegerType(), pa.int32()),
         ("agreeing", T.IntegerType(), pa.int32())]
MATCHES = T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind, _ in MATCH]))
MATCHES_ARROW = pa.list_(pa.struct([(name, kind) for name, _, kind in MATCH]))


def word_hashes(text: str) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in WORD.findall(text.lower())], np.uint64)


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the seed's words at every position where the whole seed fits."""
    n = len(words) - len(seed) + 1
    mixed = np.zeros(max(0, n), np.uint64)
    for i, used in enumerate(seed):
        if used == "1" and n > 0:
            mixed = (mixed ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    return mixed


def seed_places(words: int, seed: str) -> np.ndarray:
    """Positions in an item of so many words whose ``seed`` is looked up in the documents.

    A short item is cut into one run more than it may have replaced words, so one run is always whole.
    """
    if words >= MIN_WORDS:
        return np.arange(words - len(seed) + 1) if seed in SEEDS else np.array([], int)
    if words < SHORTEST_ITEM:
        return np.array([], int)
    replaced = words // (AGREEING_PER_OTHER + 1) if words > SHORTEST_ITEM else 0
    runs = np.array_split(np.arange(words), replaced + 1)
    return np.array([run[0] for run in runs if seed == "1" * len(run)], int)


def longest_passage(agree: np.ndarray, least: int) -> tuple[int, int] | None:
    """Start and end of the longest stretch of at least ``least`` words of which ``MIN_SHARE`` agree.

    Differing words at its ends are left out as far as ``least`` allows.
    """
    total = np.concatenate([[0], np.cumsum(np.where(agree, 1, -AGREEING_PER_OTHER))])
    # The first start from which the sum up to each end is not negative.
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int(np.argmax(np.arange(len(total)) - starts))
    start = int(starts[end])
    if end - start < max(1, least):
        return None
    same = start + np.flatnonzero(agree[start:end])
    start = min(int(same[0]), end - least)
    return start, max(int(same[-1]) + 1, start + least)


@dataclass
class BenchmarkBlock:
    """Word hashes of some benchmark items, one after the other, and their seed hashes in order."""

    ids: list = field(default_factory=list)
    texts: list = field(default_factory=list)

    def __post_init__(self):
        words = [word_hashes(t) for t in self.texts]
        self.texts = []
        self.starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(int)
        self.words = np.concatenate([np.array([], np.uint64), *words])
        self.seeds = []
        for seed in (*SEEDS, *RUNS):
            places = [seed_places(len(w), seed) for w in words]
            hashes = np.concatenate([np.array([], np.uint64), *[seed_hashes(w, seed)[p] for w, p in zip(words, places) if len(p)]])
            at = np.concatenate([np.array([], int), *[s + p for s, p in zip(self.starts, places)]])
            if not len(at):
                continue
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((seed, hashes[order], at[order], present))

    def hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Items and their alignment (document position of the item's first word) with a common seed."""
        found = set()
        for seed, hashes, at, present in self.seeds:
            mine = seed_hashes(words, seed)
            places = np.flatnonzero(present[mine >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(hashes, mine[places], "left")
            last = np.searchsorted(hashes, mine[places], "right")
            for place, a, b in zip(places[last > first], first[last > first], last[last > first]):
                items = np.searchsorted(self.starts, at[a:b], "right") - 1
                found.update(zip(items.tolist(), (place - at[a:b] + self.starts[items]).tolist()))
        return found

    def matches(self, text: str | None) -> list[dict]:
        """Verified passages of one text, per benchmark item the one with the most agreeing words."""
        words = word_hashes(text or "")
        best: dict[int, dict] = {}
        for item, shift in sorted(self.hits(words)):
            passage = self.words[self.starts[item]:self.starts[item + 1]]
            low, high = max(0, -shift), min(len(passage), len(words) - shift)
            agree = passage[low:high] == words[low + shift:high + shift]
            stretch = longest_passage(agree, min(MIN_WORDS, len(passage)))
            if not stretch:
                continue
            start, end = stretch
            agreeing = int(agree[start:end].sum())
            if agreeing > best.get(item, {"agreeing": 0})["agreeing"]:
                best[item] = {"item_id": self.ids[item], "item_word": low + start, "doc_word": low + start + shift,
                              "words": end - start, "agreeing": agreeing}
        return list(best.values())

    def find(self, text: Column | str) -> Column:
        """Column function: the benchmark passages of this block in each text."""
        @F.arrow_udf(MATCHES)
        def found(texts: pa.Array) -> pa.Array:
            return pa.array([self.matches(t) for t in texts.to_pylist()], MATCHES_ARROW)
        return found(text)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
    """Read ``(item_id, text)`` in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, size = [], [], 0
    for row in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += row["text"].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield BenchmarkBlock(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains, with the place and agreement."""
    parts = [docs.select("doc_id", F.explode(block.find("text")).alias("leak")).select("doc_id", "leak.*")
             for block in benchmark_blocks(benchmark)]
    if not parts:
        parts = [docs.select("doc_id", F.explode(F.lit(None).cast(MATCHES)).alias("leak")).select("doc_id", "leak.*")]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark passage, unchanged."""
    for block in benchmark_blocks(benchmark):
        docs = docs.where(F.size(block.find("text")) == 0)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_leaks(shared.documents(spark, folder), read_table(spark, folder, "benchmark"))
