"""Quality and language models on small corpora that the tests invent."""

import random

from riverflow.llm import language_id, quality

WORDS = {
    "en": "the and of river water with this that from house because through which",
    "de": "der die und das nicht wasser mit haus weil durch welche über für",
    "fr": "le la les et eau avec cette maison parce que pour dans être",
    "es": "el los las y agua con esta casa porque para dentro año señor",
}


def prose(draw, language="en", n=60):
    return " ".join(draw.choice(WORDS[language].split()) for _ in range(n)) + "."


def test_quality_separates_prose_from_noise(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw) if i % 3 else " ".join(draw.choice("#$%&|") * 5 for _ in range(60)), int(i % 3 > 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = docs.select("doc_id", quality.text_statistics("text").alias("stats"))
    model = quality.fit_documents(stats, docs.select("doc_id", "quality"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "é" * 200_000, 0)], docs.schema)
    scored = docs.union(odd).select("doc_id", "quality", model.score(quality.text_statistics("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    assert all((r["s"] >= 0.5) == (r["quality"] == 1) for r in scored if r["doc_id"] >= 0)
    assert scored[-3]["s"] == scored[-2]["s"]


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    stats = docs.select("doc_id", quality.text_statistics("text").alias("stats"))
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    model = quality.fit_documents(stats, labels)
    assert stats.select(model.score("stats").alias("s")).first()["s"] == 0.5


def test_isotonic_pools_violations():
    x, y = quality.isotonic([0, 1, 2, 3], [0.0, 0.8, 0.4, 1.0], [1, 1, 3, 1])
    assert list(x) == [0, 1.75, 3] and list(y) == [0, 0.5, 1]


def test_language_by_family_then_language(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, lang), lang) for i in range(400) for lang in [list(WORDS)[i % 4]]]
    model = language_id.fit(spark.createDataFrame(rows + [(-1, "x", None), (-2, None, "en")],
                                                  "doc_id long, text string, lang string"))
    for lang in WORDS:
        assert model.predict(prose(draw, lang))[0] == lang
    assert model.predict(None) == model.predict("") == model.predict("12 ½² !?") == ("und", 0.0)


def test_language_with_one_or_no_class(spark):
    one = spark.createDataFrame([(1, "hello there", "en")], "doc_id long, text string, lang string")
    assert language_id.fit(one).predict("hello") == ("en", 1.0)
    none = language_id.fit(one.where("doc_id > 1"))
    assert [tuple(r["f"]) for r in one.select(none.language("text").alias("f")).collect()] == [("und", 0.0)]
