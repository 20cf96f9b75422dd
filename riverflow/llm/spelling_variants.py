"""Groups of spelling variants: words one edit apart, tied to the far commoner one.

One edit hardly changes how often each letter occurs in a word: replacing a letter moves two counts by
one, adding or leaving out a letter moves one.  So the words near a word lie in a small box around its
letter counts, and a k-d tree over these counts finds them.  There is a tree for each word length,
grown from a bounded sample; its leaves are the cells in which Spark groups the words.  Each word lies
in one cell and is looked for in all cells within reach, among words of its own length and of one
letter more.  Within a cell a finer tree does the same, and the order of the letters decides.

The sample only shapes the cells.  Every word is counted, stored and searched.  Null texts hold no
words; repeated documents count as often as they occur.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import shared

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_LENGTH, MIN_COUNT = 6, 5
# The commoner word must be this many times as frequent.
RATIO = 5
# One run in so many loses a letter, to measure how many slips the search finds.
SLIP_EVERY = 199
# Code points share this many columns, which can only bring words closer together.
COLUMNS = 32
SAMPLE, CELL_WORDS, LEAF_WORDS = 50_000, 4000, 40
COUNTED_IN_TASK = 500_000
# Elements of a distance table that a task holds at once.
TABLE = 1 << 22


def word_counts(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``(word, n)``: distinct letter runs of ``docs(doc_id, text)`` with A to Z in lower case, of ``MIN_LENGTH`` letters.

    With ``slip_every``, a checksum of document and word picks one run in so many, which loses one letter.
    """
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(LETTER_RUN.findall(text or "")).items():
                    if len(word) < MIN_LENGTH:
                        continue
                    word = word.lower() if word.isascii() else word.translate(LOWER_ASCII)
                    if slip_every:
                        check = zlib.crc32(word.encode(), start)
                        if check % slip_every == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1:]
                    counts[word] += n
            if len(counts) > COUNTED_IN_TASK:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                                 names=["word", "n"])
                counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])
    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") >= MIN_LENGTH) \
        .groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(points), COLUMNS), np.int32)
    np.add.at(counts, (np.arange(len(points))[:, None], points % COLUMNS), 1)
    return counts


class LetterTree:
    """K-d tree over letter counts.  A node is a column, a count that divides it, and two branches, or a leaf's number."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        self.leaves = 0
        self.root = self._grow(counts, leaf_size)

    def _grow(self, counts: np.ndarray, leaf_size: float):
        if len(counts) > leaf_size:
            middle = np.median(counts, axis=0).astype(np.int32)
            cuts = np.stack([middle - 1, middle])
            below = np.stack([(counts <= cut).mean(axis=0) for cut in cuts])
            if ((below > 0) & (below < 1)).any():
                row, column = np.unravel_index(np.argmin(np.abs(below - 0.5)), below.shape)
                cut = int(cuts[row, column])
                low = counts[:, column] <= cut
                return int(column), cut, self._grow(counts[low], leaf_size), self._grow(counts[~low], leaf_size)
        self.leaves += 1
        return self.leaves - 1

    def within(self, counts: np.ndarray, reach: int):
        """Each leaf with the rows of ``counts`` whose distance to its box is at most ``reach``."""
        far = np.iinfo(np.int32).max // 2
        stack = [(self.root, np.arange(len(counts)), np.zeros(len(counts), np.int32), {})]
        while stack:
            node, rows, distance, box = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            column, cut, low, high = node
            here = counts[rows, column]
            least, most = box.get(column, (-far, far))
            before = np.maximum(0, np.maximum(least - here, here - most))
            for branch, (a, b) in ((low, (least, cut)), (high, (cut + 1, most))):
                now = distance - before + np.maximum(0, np.maximum(a - here, here - b))
                kept = now <= reach
                stack.append((branch, rows[kept], now[kept], box | {column: (a, b)}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters ``a`` turn into ``b`` by one replaced letter or, where ``b`` is one longer, one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_rows(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``asked`` and ``words`` (letters; the words may be one letter longer) that are one edit apart."""
    reach = 2 if asked.shape[1] == words.shape[1] else 1
    counts, asked_counts = letter_counts(words), letter_counts(asked)
    tree = LetterTree(counts, LEAF_WORDS)
    members = dict(tree.within(counts, 0))
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in tree.within(asked_counts, reach):
        inside = members[leaf]
        step = max(1, TABLE // (COLUMNS * len(inside)))
        for part in np.split(rows, range(step, len(rows), step)):
            a, b = np.nonzero(np.abs(asked_counts[part][:, None] - counts[inside]).sum(axis=2) <= reach)
            a, b = part[a], inside[b]
            right = one_edit(asked[a], words[b])
            found.append(np.stack([a[right], b[right]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each of the distinct ``words(word, n)`` all words that are one edit away."""
    total = words.count()
    sample: dict[int, list[str]] = {}
    for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect():
        sample.setdefault(len(r["word"]), []).append(r["word"])
    share = min(1.0, SAMPLE / max(1, total))
    trees = {size: LetterTree(letter_counts(letters(some)), CELL_WORDS * share) for size, some in sample.items()}
    one_cell = LetterTree(np.zeros((0, COLUMNS)), 1)

    def to_cells(batches):
        for batch in batches:
            word, n = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            size = np.array([len(w) for w in word])
            for length in np.unique(size):
                here = np.flatnonzero(size == length)
                counts = letter_counts(letters(word[here].tolist()))
                # Stored words, words asked among their own length, words asked among those of one letter more.
                for role, longer, reach in (("stored", 0, 0), ("equal", 0, 2), ("longer", 1, 1)):
                    of_length = int(length) + longer
                    for leaf, rows in trees.get(of_length, one_cell).within(counts, reach):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), of_length << 32 | leaf)), pa.array([role] * len(rows)),
                             pa.array(word[here[rows]], pa.string()), pa.array(n[here[rows]])], names=["cell", "role", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        role, word, n = (cell[c].to_numpy() for c in ("role", "word", "n"))
        stored = np.flatnonzero(role == "stored")
        pairs = [np.zeros((2, 0), np.int64)]
        for asked_as in ("equal", "longer"):
            asked = np.flatnonzero(role == asked_as)
            if len(asked) and len(stored):
                a, b = near_rows(letters(word[asked].tolist()), letters(word[stored].tolist()))
                pairs.append(np.stack([asked[a], stored[b]]))
                if asked_as == "longer":
                    pairs.append(np.stack([stored[b], asked[a]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"word": pa.array(word[a], pa.string()), "near": pa.array(word[b], pa.string()), "near_n": pa.array(n[b], pa.int64())})

    cells = words.select("word", "n").mapInArrow(to_cells, "cell long, role string, word string, n long")
    return cells.groupBy("cell").applyInArrow(search, "word string, near string, near_n long")


def variant_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``words(word, n)`` with the near word that each is a variant of, and the word at the end of this chain.

    ``form`` is the commonest near word (ties: the first in code-point order) if it is at least ``ratio`` times
    as frequent; ``root`` follows the forms to the last one.
    """
    words = shared.stored(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    is_form = -F.col("top.n") >= ratio * F.col("n")
    found = shared.stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.n")).alias("form_n")), "word-forms")
    # Each pass doubles the steps that a link covers.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = shared.stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, with one slip planted in every ``SLIP_EVERY`` words."""
    words = word_counts(shared.documents(spark, folder), SLIP_EVERY)
    return variant_groups(words.where(F.col("n") >= MIN_COUNT))
