"""Exact medians of groups of any size.

A quantile sketch encloses the median of each group in a narrow range; a second aggregate counts the
values in that range one by one and all others together.  Both aggregates combine before the shuffle,
so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the sketch: one in this many rows.
ACCURACY = 5000
# The range reaches this many times that error to both sides of the median.
MARGIN = 4


def exact_median(df: DataFrame, key: str, value: Column, *more: Column) -> DataFrame:
    """``(key, n, median, *more)`` per group; null values don't count, groups without a value are absent.

    The median of an even number of values is the mean of the middle two.  ``more`` are further
    aggregates over the rows that have a value.
    """
    rows = df.withColumn("_v", value).where("_v is not null")
    sides = [0.5 - MARGIN / ACCURACY, 0.5 + MARGIN / ACCURACY]
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n"),
                                   F.percentile_approx("_v", sides, ACCURACY).alias("_range"), *more)
    v, low, high = F.col("_v"), F.col("_range")[0], F.col("_range")[1]
    # -1 below the range, 1 above it; these two keep their value next to the range.
    side = F.when(v < low, -1).when(v > high, 1).otherwise(0)
    counted = rows.select(key, "_v").join(groups.select(key, "_range"), key) \
        .groupBy(key, side.alias("_side"), F.when(side == 0, v).alias("_inside")) \
        .agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    by_value = Window.partitionBy(key).orderBy("_side", "_inside")
    last = F.sum("_count").over(by_value.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_count").over(Window.partitionBy(key))
    # Ranks of the middle two, which are the same where the number is odd.
    lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    edge = F.when(F.col("_side") < 0, F.col("_max")).otherwise(F.col("_min"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col(rank) <= F.col("_last")) & (F.col(rank) > F.col("_last") - F.col("_count")), edge))
    medians = counted.select(key, "_side", "_count", "_min", "_max", last.alias("_last"), lower.alias("_lower"),
                             upper.alias("_upper")) \
        .groupBy(key).agg(((at("_lower") + at("_upper")) / 2).alias("median"))
    return groups.drop("_range").join(medians, key)
