"""Maintenance planning: stretches of time in which a station has no usable water level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.functions.timefmt import add_hours
from riverflow.plans import tx


def runs_without(series: DataFrame, value: str, heard: str, min_hours: int) -> DataFrame:
    """Runs of more than ``min_hours`` hours without ``value`` in hourly series of stations.

    Hours that have no row count as hours without a value.  ``hours_silent`` are the hours
    of the run in which no reading came in (``heard`` is zero or there is no row).
    A run is what lies between two hours with a value, so only rows that exist are sorted.
    """
    in_time = Window.partitionBy("station_id").orderBy("time")
    rows = series.select("station_id", "time", F.col(value).isNotNull().alias("present"),
                         (F.col(heard) > 0).alias("heard"))
    rows = rows.withColumn("run", F.count_if("present").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("station_id", "run").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.bool_or("present").alias("after_value"),
        F.count_if(F.col("heard") & ~F.col("present")).alias("n_heard"))
    next_value = F.lead("first").over(Window.partitionBy("station_id").orderBy("run"))
    runs = runs.select("station_id", "n_heard",
                       F.when(F.col("after_value"), add_hours(F.col("first"), F.lit(1))).otherwise(F.col("first")).alias("gap_start"),
                       F.coalesce(add_hours(next_value, F.lit(-1)), F.col("last")).alias("gap_end"))
    hours = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end")) + 1
    return runs.select("station_id", "gap_start", "gap_end", hours.alias("hours"),
                       (hours - F.col("n_heard")).alias("hours_silent")).filter(F.col("hours") > min_hours)


def level_gaps(spark: SparkSession, folder: str, min_hours: int = 24) -> DataFrame:
    """Per station, the runs of more than ``min_hours`` hours without a combined water level.

    ``hours_silent`` tells a silent station from a failing sensor.  Readings are counted
    while the level series is built, so the raw lines are parsed once.
    """
    level3 = tx.level3_full(spark, folder, count_as="n_readings", variables=tx.DISCHARGE_INPUTS)
    return runs_without(level3, "h_wtr_comb", "n_readings", min_hours)
