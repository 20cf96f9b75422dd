"""Quality classifier on document statistics: random Fourier features, ridge scores, isotonic calibration.

Each whole text is reduced once to ``STATISTICS`` numbers.  Random cosines of the standardised
numbers approximate a Gaussian kernel, so a linear ridge fit on them acts as a kernel machine.
Its normal equations are sums over rows: every partition adds up its own, a tree of tasks adds
the partitions, and the driver solves one small system whatever the corpus size.  Labelled rows
of one fold are kept out of the fit and turn its scores into probabilities.

Nulls and empty texts have the statistics of an empty text and get its score.  Without any
labelled row every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.llm import shared
from riverflow.sources.tables import read_table

STATISTICS = 20
COSINES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-4
REJECT_BELOW = 0.3
FOLDS = 5
HELD_OUT_FOLD = 0
CALIBRATION_FOLD = 1
# Raw ridge scores are binned this finely between -0.5 and 1.5 for the calibration.
CALIBRATION_BINS = 400

FLOATS = T.ArrayType(T.FloatType())
SYMBOLS = np.frombuffer(b"#$%&*!|<>{}[]\\^~=+_@/", np.uint8)
SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


def statistics(text: str | None) -> list[float]:
    """Size, character classes, repetition and line shape of one text."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    words = text.split()
    common = Counter(words)
    n_words = max(1, len(words))
    lines = text.split("\n")
    top = [n for _, n in common.most_common(3)] + [0, 0, 0]
    return [
        np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)),
        size / n_words / 10,
        np.log1p(max(map(len, common), default=0)),
        counts[97:123].sum() / size, counts[65:91].sum() / size, counts[48:58].sum() / size,
        counts[128:].sum() / size, counts[SYMBOLS].sum() / size, counts[ord("|")] / size,
        counts[SENTENCE_ENDS].sum() / n_words, counts[ord(",")] / n_words,
        len(common) / n_words, top[0] / n_words, sum(top[:3]) / n_words,
        len(set(lines)) / len(lines), np.log1p(size / len(lines)),
        sum(map(str.isupper, common)) / max(1, len(common)),
        sum(map(str.isalpha, common)) / max(1, len(common)),
    ]


@F.arrow_udf(FLOATS)
def text_statistics(texts: pa.Array) -> pa.Array:
    """Column function: the statistics of each text."""
    return pa.array([statistics(t) for t in texts.to_pylist()], type=pa.list_(pa.float32()))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), STATISTICS)


@dataclass
class QualityModel:
    """A fitted classifier; ``mean`` and ``scale`` standardise, ``knots`` and ``levels`` calibrate."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def cosines(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of the statistics and a constant."""
        draw = np.random.default_rng(0)
        directions = draw.normal(size=(STATISTICS, COSINES)) / KERNEL_WIDTH
        shifts = draw.uniform(0, 2 * np.pi, COSINES)
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ directions + shifts) * np.sqrt(2 / COSINES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.cosines(x) @ self.weights

    def score(self, stats: Column | str) -> Column:
        """Column function: calibrated probability that a document is of good quality."""
        @F.arrow_udf(T.DoubleType())
        def scored(rows: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.raw(_matrix(rows)), self.knots, self.levels))
        return scored(stats)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing fit of ``y`` over sorted ``x``: centre and level of each pool.

    Scores between two pools are interpolated later, so that few documents share a score.
    """
    pools: list[list[float]] = []
    for xi, yi, wi in zip(x, y, weight):
        pools.append([xi * wi, yi * wi, wi])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    wx, wy, w = np.array(pools).T
    return wx / w, wy / w


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows ``(stats, fold, quality)``; the calibration fold only calibrates."""
    moments = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(COSINES + 1),
                            np.array([0.0]), np.array([0.5]))
    mean, scale = np.array(moments, float).reshape(2, STATISTICS)
    model = QualityModel(mean, np.maximum(scale, 1e-3), np.zeros(COSINES + 1), np.array([0.0]), np.array([0.5]))

    def partition_sums(batches):
        sums = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            z = model.cosines(_matrix(batch.column("stats")))
            y = batch.column("quality").to_numpy(zero_copy_only=False)
            sums += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    fitting = labelled.where(F.col("fold") != CALIBRATION_FOLD).select("stats", "quality")
    sums = fitting.mapInArrow(partition_sums, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"])) \
        .treeAggregate(np.zeros((COSINES + 1) * (COSINES + 2)), np.add, np.add).reshape(COSINES + 1, COSINES + 2)
    gram, target = sums[:, :-1], sums[:, -1]
    rows = max(1.0, gram[-1, -1])
    model.weights = np.linalg.solve(gram + RIDGE * rows * np.eye(COSINES + 1), target)

    @F.arrow_udf(T.DoubleType())
    def raw_score(rows: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.raw(_matrix(rows)), -0.5, 1.5))

    bins = labelled.where(F.col("fold") == CALIBRATION_FOLD) \
        .select(F.round(raw_score("stats") * (CALIBRATION_BINS // 2)).alias("bin"), "quality") \
        .groupBy("bin").agg(F.avg("quality"), F.count("*")).orderBy("bin").collect()
    if bins:
        x, y, weight = np.array(bins, float).T
        model.knots, model.levels = isotonic(x / (CALIBRATION_BINS // 2), y, weight)
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def fit_documents(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out fold; ``stats`` has ``doc_id`` and ``stats``."""
    labels = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double"))
    labelled = stats.select("doc_id", "stats", shared.fold("doc_id", FOLDS).alias("fold")) \
        .where(F.col("fold") != HELD_OUT_FOLD).join(labels, "doc_id").select("stats", "fold", "quality")
    return fit(shared.stored(labelled, "quality-training"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was kept out of training."""
    stats = shared.stored(
        shared.documents(spark, folder).select("doc_id", text_statistics("text").alias("stats")), "quality-stats")
    model = fit_documents(stats, read_table(spark, folder, "labels"))
    return stats.select("doc_id", (shared.fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                        model.score("stats").alias("score")) \
        .withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
