"""Shards, token alignment and spelling variants against brute force on small tables that the tests build."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riverflow.llm import sharding, spelling_variants, token_alignment

# Invented texts: several scripts, line ends, runs of spaces, special tokens as plain text, a changed space.
TEXTS = [None, "", " ", "Hello world, hello  river.", "Der Gewässerpegel fällt\nund steigt. ", " two  spaces\t\nhere", "水位が上がる 川",
         "<|endoftext|> and <s> stay text", "a▁b is changed", "x" * 3000 + " end", "don't 12345 naïve café €5", "Hello world, hello  river."]
DOCS = "doc_id long, text string, shard string, n long, word string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "old", i, "x") for i, t in enumerate(texts)], DOCS)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    columns = [sharding.even_tree(n).shard(keys["id"]).alias(f"n{n}") for n in (1, 11, 12, 40, 41, 64)]
    found = keys.select(*columns).toPandas()
    assert (found["n1"] == 0).all()
    for before, after in ((11, 12), (40, 41)):
        moved = found[found[f"n{before}"] != found[f"n{after}"]]
        assert set(moved[f"n{after}"]) == {before} and abs(len(moved) * after / 20_000 - 1) < 0.2
    sizes = found["n40"].value_counts()
    assert len(sizes) == 40 and sizes.min() > 380 and sizes.max() < 620


def test_more_places_move_rows_only_into_their_region(spark):
    tree = sharding.even_tree(16, regions=2, racks=2, places=4)
    grown = sharding.ShardTree((tree.regions[0], (*tree.regions[1], (16, 17, 18, 19))))
    keys = spark.range(20_000)
    found = keys.select(tree.shard(keys["id"]).alias("old"), grown.shard(keys["id"]).alias("new")).toPandas()
    moved = found[found["old"] != found["new"]]
    assert 0.2 < len(moved) / 20_000 < 0.33
    assert set(moved["new"]) <= {s for rack in grown.regions[1] for s in rack}
    with pytest.raises(ValueError, match="place"):
        sharding.even_tree(65)


def test_slots_have_no_gaps_and_rows_are_written_to_their_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_A_RANGE", 50)
    docs = docs_of(spark, ["a", None, "a"] * 300).unionByName(docs_of(spark, ["a", "b"])).repartition(5)
    docs = docs.unionByName(spark.createDataFrame([(None, "q", None, None, None)] * 3, DOCS))
    found = sharding.in_shards(docs, sharding.even_tree(3)).toPandas()
    assert len(found) == 905 and list(found.columns) == ["doc_id", "text", "n", "word", "shard", "slot"]
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    sharding.write_shards(docs.drop("shard"), sharding.even_tree(3), f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count().collect()
    assert {tuple(r) for r in written} == set(found.groupby("shard").size().items())
    assert sharding.in_shards(docs.limit(0), sharding.even_tree(3)).count() == 0


def brute_alignment(texts, both):
    """Every document's numbers from plain loops over the byte ranges of its tokens."""
    def spans(ids, names):
        ends = np.cumsum([len(names[i]) for i in ids]).tolist()
        return list(zip([0, *ends], ends, ids))
    rows, counts = [], Counter()
    for text in texts:
        a = both.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        spelled = [b"".join(names[i] for i in ids) for ids, names in ((a, both.a_bytes), (b, both.b_bytes))]
        if not text or spelled != [f" {text}".encode()] * 2:
            rows.append((0, 0, 0, [], ""))
            continue
        a, b = spans(a, both.a_bytes), spans(b, both.b_bytes)
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [tuple(",".join(str(x) for s, e, x in side if start <= s and e <= end) for side in (a, b))
                  for start, end in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(i, a, b, groups, len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, (a, b, groups, links, digest) in enumerate(rows)]


def test_alignment_equals_brute_force(spark, monkeypatch):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        both = token_alignment.Tokenizers(a.read(), b.read())
    expected = brute_alignment(TEXTS, both)
    assert [r[1] > 0 for r in expected] == [bool(t) and "▁" not in t for t in TEXTS]
    docs = docs_of(spark, TEXTS).repartition(3)
    assert sorted(map(tuple, token_alignment.align_tokens(docs, *files).collect())) == expected
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
    # Small chunks and a short memory give the same rows.
    numbers = both.chunk(0, list(range(12)), TEXTS)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 3)
    alone = [both.chunk(i, [i], [t]) for i, t in enumerate(TEXTS)]
    assert [r["groups_sha256"][0] for r in alone] == numbers["groups_sha256"][:12]


def brute_variants(counts):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    rows, forms = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        rows[word], forms[word] = (form, n, len(around), counts.get(form)), form
    def root(word):
        while forms[word]:
            word = forms[word]
        return word
    return sorted((w, form or "", root(w), n, near, form_n or 0) for w, (form, n, near, form_n) in rows.items())


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    words = {"".join(draw.choice("aeinrst") for _ in range(draw.randint(6, 9))) for _ in range(120)}
    # Slips of made-up words, also of slips, so that chains of forms arise.
    for _ in range(3):
        for word in list(words):
            at = draw.randrange(len(word))
            words |= {word[:at] + draw.choice("áeiñx") + word[at + draw.randint(0, 1):], word[:at] + "s" + word[at:]}
    counts = {w: 5 ** draw.randint(0, 5) for w in words if len(w) >= 6} | {"z" * 900: 5, "z" * 901: 25}
    monkeypatch.setattr(spelling_variants, "SAMPLE", 600)
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", 60)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 5)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.variant_groups(table).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found) == brute_variants(counts)
    assert spelling_variants.variant_groups(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Station STATION Élan-vital Éclairs x1station", "levels " * 5000 + "gauges", "ÀÉÎÕÜß éclairs"]
    found = dict(map(tuple, spelling_variants.word_counts(docs_of(spark, texts)).collect()))
    assert found == {"station": 3, "Éclairs": 1, "éclairs": 1, "levels": 5000, "gauges": 1, "ÀÉÎÕÜß": 1}
    slips = dict(map(tuple, spelling_variants.word_counts(docs_of(spark, ["stations"] * 600), 7).collect()))
    expected = Counter()
    for i in range(600):
        check = zlib.crc32(f"{i}:stations".encode())
        expected["stations" if check % 7 else "stations"[:check % 8] + "stations"[check % 8 + 1:]] += 1
    assert slips == expected
