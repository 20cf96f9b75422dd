"""Per-segment bin means and their priority combine: the core of level 1.

A segment is one file under one setup period.  Readings are fanned out to every
requested step, so one aggregate produces all steps from a single read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.timefmt import floor_minutes
from riverflow.operators.combine import priority_combine
from riverflow.operators.grid import rows_and_empty_bins
from riverflow.operators.setup import corrected_readings, to_utc

STEPS = {10: "10min", 60: "60min", 1440: "1440min"}


def step_tags(steps: list[int]) -> Column:
    """One (resolution, step) tag per requested step, to fan readings out to every step."""
    return F.array(*[F.struct(F.lit(STEPS.get(s, f"{s}min")).alias("resolution"), F.lit(s).alias("step"))
                     for s in steps])


def segment_levels(rs: DataFrame, files: DataFrame, steps: list[int], variables: list[str],
                   corrected: bool = True, legacy_mode2: bool = False, count_as: str | None = None,
                   keep_empty: bool = True) -> DataFrame:
    """Level 1 at every step in ``steps`` from one read of the readings.

    Every variable takes the value of the segment with the lowest (priority, valid_from)
    that has one, from the rows of :func:`segment_rows`.  Result keys: (resolution, station_id, time).

    ``count_as`` names a column for the number of readings of all segments in the bin;
    ``keep_empty=False`` leaves out bins without any reading.
    """
    rows = segment_rows(rs, files, steps, variables, corrected, legacy_mode2, count_as, keep_empty)
    totals = [F.sum(count_as).alias(count_as)] if count_as else []
    return priority_combine(rows, ["resolution", "station_id", "time"], variables, F.col("rank"), totals)


def segment_rows(rs: DataFrame, files: DataFrame, steps: list[int], variables: list[str],
                 corrected: bool = True, legacy_mode2: bool = False, count_as: str | None = None,
                 keep_empty: bool = True) -> DataFrame:
    """Bin means of each segment, that is (station, file, setup period), at every step.

    Each reading is tagged with its bin at every step, so one aggregate yields the means of
    all steps; each segment's empty bins between its first and last bin are kept as NULL rows.
    ``rank`` orders the segments of a station, the preferred one first.
    """
    d = corrected_readings(rs, legacy_mode2) if corrected else rs
    d = to_utc(d).join(F.broadcast(file_order(files)), "file_id") \
        .withColumn("rank", F.col("file_order") + F.col("period"))
    if len(steps) > 1:
        d = d.select("*", F.explode(step_tags(steps)).alias("_tag"))
        d = d.withColumns({"resolution": F.col("_tag.resolution"), "step": F.col("_tag.step")})
    else:
        d = d.withColumns({"resolution": F.lit(STEPS.get(steps[0], f"{steps[0]}min")), "step": F.lit(steps[0])})
    bin_start = F.coalesce(*[F.when(F.col("step") == s, floor_minutes(F.col("time"), s)) for s in steps])
    keys = ["resolution", "step", "station_id", "file_id", "setup_id", "rank"]
    means = [F.avg(v).alias(v) for v in variables] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    d = d.select(*keys, bin_start.alias("time"), *variables)
    if not keep_empty:
        return d.groupBy(*keys, "time").agg(*means).drop("step")
    rows = rows_and_empty_bins(d, keys, F.col("step"), means).drop("step")
    return rows.fillna(0, [count_as]) if count_as else rows


def file_order(files: DataFrame) -> DataFrame:
    """Priority number of each file, ready to be followed by the number of the setup period in one BIGINT.

    A single integer keeps the combine a hash aggregate; a struct would make Spark sort every bin.
    """
    priority = F.coalesce(F.col("priority").cast("long"), F.lit(-1 << 31))
    return files.select("file_id", F.shiftleft(priority, 31).alias("file_order"))
