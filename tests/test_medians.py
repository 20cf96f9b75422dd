"""Exact medians by counting against numpy, on groups that differ in size, ties and order."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riverflow.operators.medians import exact_median


def test_medians_equal_numpy(spark):
    draw = np.random.default_rng(5)
    groups = {
        "one": [3.5], "two": [1.0, 2.0], "odd": [5.0, -1.0, 2.0], "same": [0.25] * 999,
        "halves": [0.0] * 5000 + [1.0] * 5000, "steps": np.round(draw.normal(size=30_000), 1),
        "even": draw.normal(size=60_000), "uneven": draw.exponential(size=60_001) ** 5, "sorted": np.arange(40_000.0),
    } | {f"small{n}": draw.normal(size=n) for n in range(3, 40)}
    rows = pd.concat([pd.DataFrame({"k": k, "v": v}) for k, v in groups.items()])
    missing = pd.DataFrame({"k": ["none", "odd"], "v": [None, None]})
    df = spark.createDataFrame(pd.concat([rows, missing.astype({"v": float})])).replace(float("nan"), None).repartition(7)
    found = {r["k"]: r for r in exact_median(df, "k", F.col("v"), F.max("v").alias("top")).collect()}
    assert {k: r["median"] for k, r in found.items()} == {k: np.median(v) for k, v in groups.items()}
    assert all(found[k]["n"] == len(v) and found[k]["top"] == max(v) for k, v in groups.items())
