"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often.

Both tokenizers cut the same bytes.  Where two tokens end at the same byte, a group ends.  Most groups
are one token on each side, and these two tokens have the same bytes, so a vocabulary-length map from
the first tokenizer to the second names the partner.  Such groups are counted in one vector per
chunk of documents.  Only the other groups give pairs of tokens, which Spark counts by key.

Neither tokenizer joins text across a single space between two words, so texts are cut there, and
each task encodes a word only once.  A chunk is some megabytes of text.  Pairs are counted per chunk
before they are shuffled, and each chunk gets back the counts of its own pairs only, so no task
holds all pairs and a frequent pair is no hot key.

Texts that are null or empty, or that a tokenizer changes (so that its tokens do not spell the text), have no
tokens: zeros and an empty digest.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import shared

CHUNK_CHARS = 4_000_000
# Words whose tokens a task remembers, and their characters.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 30_000_000
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (f"kind string, chunk long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
           "same array<long>, same_n array<long>, pairs array<long>, pairs_n array<long>")


def byte_level_tokens(tokenizer) -> list[bytes]:
    """Bytes of each entry of a byte-level vocabulary.

    Such vocabularies write printable Latin-1 characters as themselves and the other bytes, in order,
    as the characters from U+0100.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        if all(c in byte_of for c in token):
            tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """Bytes of each piece of a SentencePiece model."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(names)]


class Tokenizers:
    """Two tokenizers, the map between their equal tokens, and the aligned words seen so far."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        if any(t.rstrip(b" ").find(b" ", 1) > 0 for t in self.b_bytes):
            raise ValueError("a piece holds a space after other characters, so words cannot be encoded apart")
        # Several pieces can have the same bytes; the map names the one that is no single-byte fallback.
        by_bytes = {t: i for i, t in enumerate(self.b_bytes) if not self.b.is_byte(i)}
        self.same = [by_bytes.get(t, -1) for t in self.a_bytes]
        self.forget()

    def forget(self) -> None:
        self.words, self.chars = {}, 0
        self.texts: list[str | None] = []           # groups as text; None: the tokens do not spell the word
        self.numbers = array("q")                   # COUNTS of each word
        self.ones, self.ones_end = array("q"), array("q", [0])
        self.pairs, self.pairs_end = array("q"), array("q", [0])

    def numbers_of(self, words: list[str]) -> np.ndarray:
        """Place of each word among the remembered ones; new words are encoded and aligned."""
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        for word, a, b in zip(new, self.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False),
                              self.b.encode(new, num_threads=1)):
            self.words[word] = len(self.texts)
            self.chars += len(word)
            self.align(" " + word, a.ids, b)
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def align(self, text: str, a: list[int], b: list[int]) -> None:
        a_bytes, b_bytes, size = self.a_bytes, self.b_bytes, len(self.b_bytes)
        raw = text.encode()
        groups, ones, pairs = [], [], []
        if b"".join([a_bytes[i] for i in a]) == raw == b"".join([b_bytes[i] for i in b]):
            i = j = first_i = first_j = 0
            end_a, end_b = len(a_bytes[a[0]]), len(b_bytes[b[0]])
            links = [a[0] * size + b[0]]
            while True:
                if end_a == end_b:
                    if len(links) == 1 and self.same[a[i]] == b[j]:
                        ones += links
                        groups.append(f"{a[i]}|{b[j]}")
                    else:
                        pairs += links
                        groups.append(f"{','.join(map(str, a[first_i:i + 1]))}|{','.join(map(str, b[first_j:j + 1]))}")
                    if end_a == len(raw):
                        break
                    i, j = i + 1, j + 1
                    first_i, first_j, links = i, j, []
                    end_a += len(a_bytes[a[i]])
                    end_b += len(b_bytes[b[j]])
                elif end_a < end_b:
                    i += 1
                    end_a += len(a_bytes[a[i]])
                else:
                    j += 1
                    end_b += len(b_bytes[b[j]])
                links.append(a[i] * size + b[j])
        self.texts.append(";".join(groups) if groups else None)
        self.numbers.extend((len(a), len(b), len(groups), len(ones) + len(pairs)))
        self.ones.extend(ones)
        self.ones_end.append(len(self.ones))
        self.pairs.extend(pairs)
        self.pairs_end.append(len(self.pairs))

    def chunk(self, number: int, ids: list, texts: list[str | None]) -> dict[str, list]:
        """One row per document with its groups and links, and one with the link counts of the chunk."""
        if len(self.words) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.forget()
        cut = [SINGLE_SPACE.split(t) if t else [] for t in texts]
        words = self.numbers_of(list(chain.from_iterable(cut)))
        per_doc = np.array([len(c) for c in cut])
        ends = np.cumsum(per_doc)
        digests = []
        for i, (start, end) in enumerate(zip((ends - per_doc).tolist(), ends.tolist())):
            groups = [self.texts[w] for w in words[start:end].tolist()]
            if not groups or None in groups:
                words[start:end] = -1
                digests.append("")
            else:
                digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest())
        doc = np.repeat(np.arange(len(cut)), per_doc)[words >= 0]
        words = words[words >= 0]
        totals = np.zeros((len(cut), len(COUNTS)), np.int64)
        np.add.at(totals, doc, np.array(self.numbers).reshape(-1, len(COUNTS))[words])
        same, same_n, same_all = counted_links(doc, words, self.ones, self.ones_end, len(cut))
        pairs, pairs_n, pairs_all = counted_links(doc, words, self.pairs, self.pairs_end, len(cut))
        rows = {"kind": ["document"] * len(cut) + ["chunk"], "chunk": [number] * (len(cut) + 1), "doc_id": ids + [None],
                "groups_sha256": digests + [None]}
        rows |= {c: totals[:, i].tolist() + [None] for i, c in enumerate(COUNTS)}
        return rows | {"same": same + [same_all[0]], "same_n": same_n + [same_all[1]],
                       "pairs": pairs + [pairs_all[0]], "pairs_n": pairs_n + [pairs_all[1]]}


def counted_links(doc: np.ndarray, words: np.ndarray, links: array, ends: array, docs: int) -> tuple:
    """Distinct links of each document and of all, each with its count."""
    links, ends = np.array(links, np.int64), np.array(ends, np.int64)
    starts, sizes = ends[words], ends[words + 1] - ends[words]
    before = np.cumsum(sizes) - sizes
    found = links[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
    distinct, code = np.unique(found, return_inverse=True)
    keys, n = np.unique(np.repeat(doc, sizes) * max(1, len(distinct)) + code, return_counts=True)
    cuts = np.searchsorted(keys, np.arange(1, docs) * max(1, len(distinct)))
    per_doc = distinct[keys % max(1, len(distinct))] if len(keys) else distinct
    return np.split(per_doc, cuts), np.split(n, cuts), (distinct, np.bincount(code, minlength=len(distinct)))


def aligned(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Rows ``ALIGNED`` of the texts: kind ``document`` for each document, kind ``chunk`` for the counts of a chunk."""
    columns = [c.split()[0] for c in ALIGNED.split(", ")]

    def align_batches(batches):
        both, number = Tokenizers(byte_level_json, piece_model), TaskContext.get().partitionId() << 32
        types = {c: pa.string() if c in ("kind", "groups_sha256") else
                 pa.list_(pa.int64()) if c in columns[-4:] else pa.int64() for c in columns}
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            end = 0
            while end < len(ids):
                start, chars = end, 0
                while end < len(ids) and (end == start or chars + len(texts[end] or "") <= CHUNK_CHARS):
                    chars += len(texts[end] or "")
                    end += 1
                rows = both.chunk(number, ids[start:end], texts[start:end])
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array(rows[c], types[c]) for c in columns], names=columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align_batches, ALIGNED)


def link_counts(chunks: DataFrame, pieces: int) -> DataFrame:
    """``(link, n, best, same)``: count of each pair of tokens in the corpus, and if its second token has no commoner one.

    A link is the first token's id times ``pieces`` plus the second one's; ``same``: the pair is one of equal tokens.
    """
    def each(links: str, same: bool) -> DataFrame:
        return chunks.select(F.explode(F.arrays_zip(F.col(links).alias("link"), F.col(f"{links}_n").alias("n"))).alias("x")) \
            .select("x.link", "x.n", F.lit(same).alias("same"))
    totals = each("same", True).union(each("pairs", False)).groupBy("link").agg(F.sum("n").alias("n"), F.max("same").alias("same"))
    totals = shared.stored(totals, "token-links").withColumn("b", F.col("link") % pieces)
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"), "same")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Groups and links of each document of ``docs(doc_id, text)``, rated by the link counts of the corpus.

    ``n_links`` pairs of tokens overlap; ``n_best`` of them are the commonest pair of their second token;
    ``count_sum`` adds up how often each link's pair occurs in the corpus.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        byte_level_json, piece_model = a.read(), b.read()
    both = Tokenizers(byte_level_json, piece_model)
    rows = shared.stored(aligned(docs, byte_level_json, piece_model), "token-groups")
    chunks = rows.where("kind = 'chunk'")
    counts = shared.stored(link_counts(chunks, len(both.b_bytes)), "token-link-counts")

    # At most one entry for each token of the first vocabulary.
    same_n, same_best = np.zeros(len(both.a_bytes), np.int64), np.zeros(len(both.a_bytes), bool)
    for r in counts.where("same").collect():
        same_n[r["link"] // len(both.b_bytes)], same_best[r["link"] // len(both.b_bytes)] = r["n"], r["best"]
    pieces = len(both.b_bytes)

    def rate(of_docs: pa.Table, of_pairs: pa.Table) -> pa.Table:
        order = np.argsort(of_pairs["link"].to_numpy())
        link, n, best = (of_pairs[c].to_numpy()[order] for c in ("link", "n", "best"))
        sums, bests = np.zeros(len(of_docs), np.int64), np.zeros(len(of_docs), np.int64)
        for links, times, look_up in (("same", "same_n", lambda x: (same_n[x // pieces], same_best[x // pieces])),
                                      ("pairs", "pairs_n", lambda x: (n[np.searchsorted(link, x)], best[np.searchsorted(link, x)]))):
            column = of_docs[links].combine_chunks()
            doc = np.repeat(np.arange(len(of_docs)), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            if len(doc):
                count, is_best = look_up(column.flatten().to_numpy())
                often = of_docs[times].combine_chunks().flatten().to_numpy()
                np.add.at(sums, doc, often * count)
                np.add.at(bests, doc, often * is_best)
        return of_docs.select(["doc_id", *COUNTS]).append_column("n_best", pa.array(bests)) \
            .append_column("count_sum", pa.array(sums)).append_column("groups_sha256", of_docs["groups_sha256"])

    of_pairs = chunks.select(F.col("chunk").alias("of_chunk"), F.explode("pairs").alias("link")).join(counts.drop("same"), "link")
    of_docs = rows.where("kind = 'document'").drop("kind")
    return of_docs.groupBy("chunk").cogroup(of_pairs.groupBy("of_chunk")).applyInArrow(
        rate, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups of every document under a byte-level and a SentencePiece vocabulary.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; the environment
    variable TOKENIZER_DIR names it otherwise.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(shared.documents(spark, folder), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
