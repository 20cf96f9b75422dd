"""Language of a text, decided in two steps: the language family first, then the language within it.

Both steps use one-versus-one linear support vector machines on hashed letter groups of the
whole text.  Telling Spanish from French needs other letter groups than telling either from
German, so every pair of classes has weights of its own.  Each pair is trained as its own Spark
group on at most about ``SAMPLE_PER_LANGUAGE`` texts per language, a stated bound; prediction
reads every text once and shuffles nothing.

A text that is null or has no letter is ``und`` with score 0, and so is every text if no language
was learned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.llm import shared

BUCKETS = 2048
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
FOLDS = 3
HELD_OUT_FOLD = 1
PIECE = 1 << 20

# Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "ne", "pa", "gu", "ur"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "semitic": ("ar", "he", "mt", "am"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def letter_groups(text: str) -> np.ndarray:
    """Hashed counts of all groups of two and three bytes, square-rooted, as a unit vector."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), PIECE):
        b = data[start:start + PIECE + 2].astype(np.uint32)
        pairs = b[:-1] * np.uint32(256) + b[1:]
        triples = pairs[:-1] * np.uint32(256) + b[2:]
        for codes in (pairs, triples):
            counts += np.bincount(codes * np.uint32(2654435761) >> np.uint32(21), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / max(1e-9, np.linalg.norm(counts))


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by accelerated gradient steps.

    ``y`` is 1 or -1.  Both classes weigh the same.  The rows of ``x`` are unit vectors, which
    bounds the curvature and so gives the step size.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (2 + penalty)
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w


class LanguageModel:
    """Weights of each pair of classes: families at the top, languages within each family."""

    def __init__(self, languages: list[str], weights: dict[tuple[str, str], np.ndarray]):
        self.members: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.members.setdefault(family(language), []).append(language)
        self.weights = weights

    @staticmethod
    def _decide(x: np.ndarray, classes: list[str], weights: dict) -> tuple[str, float]:
        """The class with the largest summed margin over all its pairs, and a confidence."""
        if len(classes) == 1:
            return classes[0], 1.0
        total = dict.fromkeys(classes, 0.0)
        for a, b in combinations(classes, 2):
            margin = float(np.clip(x @ weights[a, b], -1, 1))
            total[a] += margin
            total[b] -= margin
        best = max(classes, key=total.get)
        return best, 0.5 + 0.5 * max(0.0, total[best]) / (len(classes) - 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.members or not next(filter(str.isalpha, text), None):
            return UNDETERMINED, 0.0
        x = letter_groups(text)
        top, sure = self._decide(x, sorted(self.members), self.weights)
        language, within = self._decide(x, self.members[top], self.weights)
        return language, sure * within

    def language(self, text: Column | str) -> Column:
        """Column function: struct of ``lang_pred`` and ``score`` for each text."""
        kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

        @F.arrow_udf(kind)
        def predicted(texts: pa.Array) -> pa.Array:
            found = [self.predict(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])
        return predicted(text)


def family(language: str) -> str:
    return "family:" + FAMILY_OF.get(language, language)


def pairs_of_classes(languages: list[str]) -> list[tuple[str, str, str, int]]:
    """Training plan: for each pair of classes, which languages are on which side (1 or -1)."""
    members = LanguageModel(languages, {}).members
    plan = [(a, b, language, side) for a, b in combinations(sorted(members), 2)
            for side, name in ((1, a), (-1, b)) for language in members[name]]
    for inside in members.values():
        plan += [(a, b, language, side) for a, b in combinations(inside, 2) for side, language in ((1, a), (-1, b))]
    return plan


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on rows ``(doc_id, text, lang)``; rows without a language or a letter teach nothing."""
    spark = labelled.sparkSession
    usable = labelled.where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    plan = pairs_of_classes(list(counts))
    if not plan:
        return LanguageModel(list(counts), {})
    # The share of each language that gives about the stated number of texts, drawn by a hash of the id.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def groups(texts: pa.Array) -> pa.Array:
        return pa.array([letter_groups(t) for t in texts.to_pylist()], pa.list_(pa.float32()))

    sample = usable.where(drawn & F.col("text").rlike(r"\p{L}")).select("lang", groups("text").alias("x"))

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        w = train_svm(np.stack(rows["x"]).astype(float), rows["side"].to_numpy(float))
        return pd.DataFrame({"a": [rows["a"].iloc[0]], "b": [rows["b"].iloc[0]], "w": [w]})

    sides = spark.createDataFrame(plan, "a string, b string, lang string, side int")
    trained = sample.join(F.broadcast(sides), "lang").groupBy("a", "b") \
        .applyInPandas(train, "a string, b string, w array<double>").collect()
    weights = {(a, b): np.zeros(BUCKETS) for a, b, _, _ in plan}
    weights |= {(r["a"], r["b"]): np.array(r["w"]) for r in trained}
    return LanguageModel(list(counts), weights)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was kept out of training."""
    docs = shared.documents(spark, folder).select("doc_id", "text", "lang")
    held_out = shared.fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.language("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
