"""The reports over a whole corpus folder against plain passes, with odd rows and with empty tables.

All texts, addresses and credentials are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from riverflow.llm import (decontamination, language_id, mixing, personal_data, quality, repeated_passages, secret_scan,
                           sharding, simhash_dedup, spelling_variants, top_k)
from tests.llm.test_spans import plain_spans

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string"
WORDS = {"en": "the river rises when snow melts and falls again in dry weeks".split(),
         "de": "der Fluss steigt wenn Schnee schmilzt und sinkt wieder in trockenen Wochen".split(),
         "ru": "река поднимается когда тает снег и снова падает в сухие недели".split()}
SECRETS = {
    "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
              r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
REPORTS = [quality.document_quality, personal_data.document_personal_data, decontamination.leaked_documents,
           secret_scan.document_secrets, repeated_passages.documents_without_repeats, language_id.document_languages,
           mixing.document_mixture, simhash_dedup.document_groups, top_k.embedding_neighbours, sharding.document_shards,
           spelling_variants.document_spellings]


def corpus():
    draw = random.Random(11)
    rows = []
    for i in range(240):
        lang = draw.choice(list(WORDS))
        words = [draw.choice(WORDS[lang]) for _ in range(draw.randint(30, 90))]
        if i % 3 == 0:
            words[5:5] = ["a.b@c.de,", "10.0.0.7", "4111 1111 1111 1111", "password = 'Abc123xyz'", "AKIA" + "Q7" * 8, "0badc0de" * 3]
        rows.append((i, " ".join(words), lang, f"s{i % 4}"))
    rows += [(1000, None, None, None), (1001, "", "en", "s1"), (1002, "12 34 !?", "de", None), rows[3], rows[3],
             (1003, "long " * 300_000 + "a.b@c.de", "en", "s0"), (1004, rows[6][1] + " end", "en", "s0")]
    return [(*row, 0, 0.5, "old") for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, rows = str(tmp_path_factory.mktemp("corpus")), corpus()
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(size=8)], "x") for i in range(400)] + [(1000, None, "x"), (1050, [1.0, None], "x")]
    tables = {"documents": (rows, DOCS), "embeddings": (vectors, "vec_id long, embedding array<float>, score string"),
              "labels": ([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int"),
              "benchmark": ([(1, rows[7][1]), (2, None)], "item_id long, text string")}
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(f"{path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return path


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_give_empty_reports(spark, folder, report):
    assert report(spark, f"{folder}/empty").count() == 0


def by_document(df):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in corpus())
    return {r["doc_id"]: r for r in rows}


def check(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_report(spark, folder):
    for i, r in by_document(quality.document_quality(spark, folder)).items():
        assert r["held_out"] == (check(i, 5) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
        assert i >= 240 or r["predicted"] == (i % 3 > 0)


def test_language_report(spark, folder):
    found = by_document(language_id.document_languages(spark, folder))
    assert all(r["held_out"] == (check(i, 3) == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert {found[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    told = [found[row[0]]["lang_pred"] == row[2] for row in corpus()[:240] if check(row[0], 3) == 1]
    assert np.mean(told) > 0.95


def plain_secrets(text):
    for kind, pattern in SECRETS.items():
        for m in re.finditer(pattern, text):
            if len(m.group(m.lastindex or 0)) >= SHORTEST[kind]:
                yield kind, m.start(), m.end()


@pytest.mark.parametrize("report, spans, kinds", [
    (personal_data.document_personal_data, plain_spans, ["email", "ip", "card", "phone"]),
    (secret_scan.document_secrets, plain_secrets, ["assign", "access", "hex"])], ids=["personal_data", "secrets"])
def test_span_reports(spark, folder, report, spans, kinds):
    found = by_document(report(spark, folder))
    for i, text, *_ in corpus():
        base = sorted(spans(text or ""), key=lambda s: (s[1], kinds.index(s[0])))
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in base) for kind in kinds]
        assert set(listed) <= set(found[i]["spans"].split(","))


def plain_fingerprint(text):
    table = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64)
    return f"{sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes)):016x}"


def test_group_report(spark, folder):
    found = by_document(simhash_dedup.document_groups(spark, folder))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: plain_fingerprint(text) for i, text, *_ in corpus()}
    assert found[1000]["component_id"] == found[1001]["component_id"] == 1000


def test_shard_report(spark, folder):
    rows, texts = sharding.document_shards(spark, folder).collect(), {r[0]: (r[1] or "").encode() for r in corpus()}
    assert len(rows) == len(corpus())
    for r in rows:
        assert (r["size"], r["text_crc32"], r["law"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]), "key")
        assert 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40)
    slots = sorted((r["shard"], r["slot"]) for r in rows)
    assert all(slot == (before[1] + 1 if before[0] == shard else 0) for before, (shard, slot) in zip([(-1, 0), *slots], slots))


def test_neighbour_report(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r["vec_id"] < 400]
    vectors = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in rows}
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(tuple(r)[:4] for r in top_k.embedding_neighbours(spark, folder).collect()) == expected


def test_repeat_and_leak_reports(spark, folder):
    found, texts = {r["doc_id"]: r for r in repeated_passages.documents_without_repeats(spark, folder).collect()}, {r[0]: r[1] or "" for r in corpus()}
    assert all(r["n_bytes"] == len(texts[i].encode()) for i, r in found.items())
    # "long long ..." repeats itself throughout, up to its end, which occurs once.
    assert found[1003]["n_removed"] == len("long ") * 300_000 and found[1003]["n_spans"] == 1
    assert found[1003]["kept_sha256"] == hashlib.sha256(b"a.b@c.de").hexdigest()
    assert found[3]["n_removed"] in (0, found[3]["n_bytes"]) and (found[3]["n_removed"] > 0) == (found[3]["n_bytes"] >= 400)
    assert 7 in {r["doc_id"] for r in decontamination.leaked_documents(spark, folder).collect()}


def test_mixture_report_keeps_every_row(spark, folder):
    by_document(mixing.document_mixture(spark, folder))
