"""Blanking values: manual flag intervals and stuck sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.operators.blocked import DEFAULT_BLOCK, previous_value, running_sum


def flag_lists(flags: DataFrame, key: str = "station_id") -> tuple[DataFrame, DataFrame]:
    """Flag intervals as two small lookup tables, neither gathering all flags of a station.

    * open-ended flags: per station, the earliest start of each variable, as one list
      (at most one entry per variable name, since later starts add nothing);
    * closed flags: per station and calendar month, the flags whose interval touches that
      month, so a reading tests only the flags of its own month.
    Flags whose start is after their end match nothing and are left out.
    """
    c = F.col
    open_ = (flags.filter(c("t1").isNull()).groupBy(key, "variable").agg(F.min("t0").alias("t0"))
             .groupBy(key).agg(F.collect_list(F.struct("variable", "t0")).alias("_open")))
    closed = flags.filter(c("t1").isNotNull() & (c("t0") <= c("t1")))
    closed = closed.select(key, "variable", "t0", "t1",
                           F.explode(F.sequence(F.trunc("t0", "month"), F.trunc("t1", "month"),
                                                F.make_ym_interval(F.lit(0), F.lit(1)))).alias("_month"))
    closed = closed.groupBy(key, "_month").agg(F.collect_list(F.struct("variable", "t0", "t1")).alias("_closed"))
    return open_, closed


def flagged_variables(df: DataFrame, flags: DataFrame, key: str = "station_id",
                      time_col: str = "time") -> DataFrame:
    """Adds ``_flagged``: the distinct variable names flagged at each row's time
    (``t0 <= time <= t1``, no ``t1``: open-ended).  One row out per row in.

    Both lookup tables are joined by key and planned from the size of the flag table.
    """
    t = F.col(time_col)
    open_, closed = flag_lists(flags, key)
    j = df.withColumn("_month", F.trunc(t, "month")).join(open_, key, "left")
    j = j.join(closed, [key, "_month"], "left")
    none = F.array().cast("array<string>")
    from_open = F.transform(F.filter("_open", lambda f: f["t0"] <= t), lambda f: f["variable"])
    from_closed = F.transform(F.filter("_closed", lambda f: (f["t0"] <= t) & (t <= f["t1"])),
                              lambda f: f["variable"])
    flagged = F.array_distinct(F.concat(F.coalesce(from_open, none), F.coalesce(from_closed, none)))
    return j.withColumn("_flagged", flagged).drop("_open", "_closed", "_month")


def mask_intervals(df: DataFrame, flags: DataFrame, variables: list[str], key: str = "station_id",
                   time_col: str = "time", replacement=None) -> DataFrame:
    """Set a variable to ``replacement`` (NULL) where a flag of the same station names it
    exactly and ``t0 <= time <= t1`` (no ``t1``: open-ended).  One row out per row in.

    Each row first gets the names of the variables flagged at its time; each variable
    is then a cheap ``array_contains`` test, so overlapping flags never add rows.
    """
    j = flagged_variables(df, flags, key, time_col)
    cols = {}
    for v in variables:
        if v not in df.columns:
            continue
        hit = F.coalesce(F.array_contains(F.col("_flagged"), F.lit(v)), F.lit(False))
        cols[v] = F.when(hit, F.lit(replacement).cast(df.schema[v].dataType)).otherwise(F.col(v))
    return j.withColumns(cols).drop("_flagged")


def stuck_runs(df: DataFrame, keys: list[str], order: str, value: str, threshold: int = 5,
               out: str | None = None, replacement=None) -> DataFrame:
    """Runs of equal consecutive non-NULL values: adds ``run_len`` and the masked value.

    A NULL never equals a neighbour, so it ends a run and has run length 1.  Values
    in runs of ``threshold`` or more rows become ``replacement`` (NULL).
    """
    out = out or f"{value}_m"
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.col(value)
    prev = F.lag(v, 1).over(w)
    new_run = F.when(v.isNull() | prev.isNull() | (v != prev), 1).otherwise(0)
    d = df.withColumn("_new", new_run)
    d = d.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("run_len", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_run")).cast("long"))
    d = d.withColumn(out, F.when(v.isNotNull() & (F.col("run_len") >= threshold),
                                 F.lit(replacement).cast("double")).otherwise(v))
    return d.drop("_new", "_run")


def stuck_runs_blocked(df: DataFrame, keys: list[str], pos: str, value: str, threshold: int = 5,
                       out: str | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The result of :func:`stuck_runs` for sequences too long for one task.

    Run numbers come from blockwise scans over the numeric position ``pos``, run lengths from
    an aggregate, so neither a long file nor a long run has to fit into one task.
    """
    v = F.col(value)
    d = previous_value(df, keys, pos, value, "_prev", block)
    d = d.withColumn("_new", F.when(v.isNull() | F.col("_prev").isNull() | (v != F.col("_prev")), 1).otherwise(0))
    d = running_sum(d, keys, pos, "_new", "_run", block)
    lengths = d.groupBy(*keys, "_run").agg(F.count(F.lit(1)).cast("long").alias("run_len"))
    masked = F.when(v.isNull() | (F.col("run_len") < threshold), v)
    return d.join(lengths, [*keys, "_run"]).withColumn(out or f"{value}_m", masked).drop("_prev", "_new", "_run")
