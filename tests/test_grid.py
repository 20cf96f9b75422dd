"""Regular grids against a plain count of steps."""

import datetime

from pyspark.sql import functions as F

from riverflow.operators import grid


def test_bins_between_in_pieces(spark):
    start = datetime.datetime(2020, 2, 28, 23, 0)
    rows = [("a", 7, 25_001), ("b", 10, 10_000), ("c", 60, 10_001), ("d", 1440, 1)]
    bounds = spark.createDataFrame(
        [(k, step, start, start + datetime.timedelta(minutes=step * (n - 1))) for k, step, n in rows],
        "key string, step int, _lo timestamp_ntz, _hi timestamp_ntz")
    found = grid.bins_between(bounds, ["key", "step"], F.col("step")).groupBy("key", "step").agg(
        F.count("*"), F.count_distinct("time"), F.min("time"), F.max("time")).collect()
    assert {tuple(r) for r in found} == \
        {(k, step, n, n, start, start + datetime.timedelta(minutes=step * (n - 1))) for k, step, n in rows}


def test_gaps_are_filled_from_one_reading_of_the_rows(spark):
    at = lambda minute: datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=minute)
    rows = [("a", at(1), 1.0), ("a", at(9), 3.0), ("a", at(35), None), ("b", at(50), 5.0)]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, v double")
    out = grid.resample_with_gaps(df, ["key"], ["v"], 10, extra_aggs=[F.count(F.lit(1)).alias("n")])
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == [
        ("a", at(0), 2.0, 2), ("a", at(10), None, None), ("a", at(20), None, None), ("a", at(30), None, 1), ("b", at(50), 5.0, 1)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
