"""Fixed time bins: means per bin and complete regular grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.timefmt import floor_minutes

# Bins that one array holds while a grid is built.
GRID_PIECE = 10_000


def bin_means(df: DataFrame, keys: list[str], values: list[str], step_minutes: int,
              time_col: str = "time", extra_aggs: list | None = None) -> DataFrame:
    """Mean of each value per (keys, bin start); NULLs skipped, repeated readings each count.

    Plans as a partial aggregate before the shuffle and a final one after it.
    """
    b = floor_minutes(F.col(time_col), step_minutes).alias(time_col)
    aggs = [F.avg(v).alias(v) for v in values] + list(extra_aggs or [])
    return df.groupBy(*keys, b).agg(*aggs)


def _span(step_minutes: Column, bins: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), step_minutes * F.lit(bins))


def bins_between(bounds: DataFrame, keys: list[str], step_minutes: Column, time_col: str = "time") -> DataFrame:
    """Every bin from ``_lo`` to ``_hi`` of each row, one row per bin.

    Built in pieces, so that a mistyped year in one file does not need a huge array.
    """
    pieces = bounds.select("*", F.explode(F.sequence("_lo", "_hi", _span(step_minutes, GRID_PIECE))).alias("_from"))
    last = F.least(F.col("_hi"), F.col("_from") + _span(step_minutes, GRID_PIECE - 1))
    return pieces.select(*keys, F.explode(F.sequence("_from", last, _span(step_minutes, 1))).alias(time_col))


def rows_and_empty_bins(df: DataFrame, keys: list[str], step_minutes: Column, aggs: list[Column],
                        time_col: str = "time") -> DataFrame:
    """``aggs`` per keys and bin, and besides a row of NULLs for every bin from the first to the last of the keys.

    ``time_col`` holds the start of the bin of each row.  Bins and their range come from one aggregate: taken from
    the finished bins, the range would have the rows read and parsed a second time.
    """
    c = F.col
    whole = F.explode(F.array(F.lit(False), F.lit(True))).alias("_whole")
    found = df.select("*", whole).groupBy(*keys, "_whole", F.when(~c("_whole"), c(time_col)).alias("_bin")).agg(
        *aggs, F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    values = [v for v in found.columns if v not in (*keys, "_whole", "_bin", "_lo", "_hi")]
    found = found.select(*keys, "_whole", "_bin", "_lo", "_hi", *[F.when(~c("_whole"), c(v)).alias(v) for v in values])
    # Ranges are built in pieces, so that a mistyped year in one file does not need a huge array.
    pieces = F.when(c("_whole"), F.sequence("_lo", "_hi", _span(step_minutes, GRID_PIECE))).otherwise(F.array("_bin"))
    found = found.select("*", F.explode(pieces).alias("_from"))
    last = F.least(c("_hi"), c("_from") + _span(step_minutes, GRID_PIECE - 1))
    bins = F.when(c("_whole"), F.sequence("_from", last, _span(step_minutes, 1))).otherwise(F.array("_from"))
    return found.select(*keys, F.explode(bins).alias(time_col), *values)


def with_gaps(df: DataFrame, keys: list[str], step_minutes: Column, aggs: list[Column],
              time_col: str = "time") -> DataFrame:
    """``aggs`` per keys and bin, one row for every bin between a key's first and last; NULL in empty ones."""
    rows = rows_and_empty_bins(df, keys, step_minutes, aggs, time_col)
    values = [v for v in rows.columns if v not in (*keys, time_col)]
    return rows.groupBy(*keys, time_col).agg(*[F.max(v).alias(v) for v in values])


def resample_with_gaps(df: DataFrame, keys: list[str], values: list[str], step_minutes: int,
                       time_col: str = "time", extra_aggs: list | None = None) -> DataFrame:
    """Bin means where every empty bin between a key's first and last bin is a NULL row."""
    binned = df.withColumn(time_col, floor_minutes(F.col(time_col), step_minutes))
    return with_gaps(binned, keys, F.lit(step_minutes), [*[F.avg(v).alias(v) for v in values], *(extra_aggs or [])], time_col)
