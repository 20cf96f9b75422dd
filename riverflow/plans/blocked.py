"""Row-ordered series steps for very long single-station series, split over many tasks.

The plain steps use one window per station, so one task holds a station's whole
series.  Here rows are numbered exactly (blockwise running count), cut into row
blocks with a look-back halo, and every step runs per block; values that depend on
rows far away (interpolation across long gaps, long stuck runs) are carried over a
small one-row-per-block table.  Results equal the plain steps row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.functions.timefmt import season_of
from riverflow.operators.blocked import row_blocks, running_sum, running_sums, with_halo, with_row_blocks
from riverflow.operators.series import interpolate_linear, rain_per_step, rolling_mean_full
from riverflow.operators.masks import stuck_runs
from riverflow.plans import tx
from riverflow.session import kept
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags

DAY_US = 86_400_000_000
KEYS = ["station_id"]


def _secs(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1e6)


def interpolated(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """:func:`interpolate_linear` over the row blocks of ``df``: neighbours inside the block, else from the
    nearest block that has a value."""
    c, blocks = F.col, [*keys, "_rb"]
    point = F.when(c(value).isNotNull(), F.struct(c("time").alias("t"), c(value).alias("v")))
    back = Window.partitionBy(*blocks).orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    forward = Window.partitionBy(*blocks).orderBy(c("_rn").desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = df.select("*", F.last(point, ignorenulls=True).over(back).alias("_prev_in"),
                  F.last(point, ignorenulls=True).over(forward).alias("_next_in"))
    place = F.when(point.isNotNull(), c("_rn"))
    ends = df.groupBy(*blocks).agg(F.min_by(point, place).alias("_first"), F.max_by(point, place).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(c("_rb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*blocks, F.last("_last", ignorenulls=True).over(before).alias("_prev_out"),
                       F.last("_first", ignorenulls=True).over(after).alias("_next_out"))
    last, following = F.coalesce("_prev_in", "_prev_out"), F.coalesce("_next_in", "_next_out")
    share = (_secs(c("time")) - _secs(last["t"])) / (_secs(following["t"]) - _secs(last["t"]))
    return d.join(ends, blocks, "left") \
        .withColumn(out, F.coalesce(c(value), last["v"] + (following["v"] - last["v"]) * share)) \
        .drop("_prev_in", "_next_in", "_prev_out", "_next_out")


def blocked_steps(df: DataFrame, keys: list[str], rows: int = 4096, n: int = S.ROLLING_ROWS,
                  threshold: int = 5, time_block_days: int = 30) -> DataFrame:
    """Rolling mean, interpolation and rain of ``t_air``/``precip_cum`` and stuck-run mask of
    ``p_wtr_1`` per series, blockwise.  Columns: keys, time, t_roll, t_interp, rain, p_wtr_1_m."""
    c = F.col
    d = df.withColumn("_us", F.unix_micros(c("time").cast("timestamp")))
    b = with_row_blocks(d, keys, "_us", rows, n - 1, time_block_days * DAY_US)
    bk = [*keys, "_rb"]
    w = Window.partitionBy(*bk).orderBy("_rn")
    roll = w.rowsBetween(-(n - 1), 0)
    prev_p = F.lag("p_wtr_1", 1).over(w)
    b = b.select("*",
                 F.when(F.count("t_air").over(roll) == n, F.avg("t_air").over(roll)).alias("t_roll"),
                 rain_per_step(c("precip_cum"), c("t_air"), bk, time_col="_rn").alias("rain"),
                 F.when(c("p_wtr_1").isNull() | prev_p.isNull() | (c("p_wtr_1") != prev_p), 1)
                  .otherwise(0).alias("_new"))
    # The first row of a series has no predecessor, whatever block it falls in.
    first = c("_rn") == 1
    b = b.withColumns({"rain": F.when(first, F.lit(None)).otherwise(c("rain")),
                       "_new": F.when(first, F.lit(1)).otherwise(c("_new"))})
    own = b.filter(~c("_halo")).drop("_halo")

    own = interpolated(own, keys, "t_air", "t_interp")

    # Stuck runs: run ids by an exact blockwise running count of run starts.
    own = running_sum(own, keys, "_rn", "_new", "_run", rows)
    lengths = own.groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_len"))
    own = own.join(lengths, [*keys, "_run"])
    own = own.withColumn("p_wtr_1_m", F.when(c("p_wtr_1").isNotNull() & (c("_len") >= threshold), F.lit(None))
                         .otherwise(c("p_wtr_1")).cast("double"))
    return own.select(*keys, "time", "t_roll", "t_interp", "rain", "p_wtr_1_m")


def plain_steps(df: DataFrame, keys: list[str], n: int = S.ROLLING_ROWS, threshold: int = 5) -> DataFrame:
    """The same four steps with one window per series (the reference result)."""
    c = F.col
    d = df.select("*", rolling_mean_full(c("t_air"), keys, n).alias("t_roll"),
                  interpolate_linear(c("t_air"), keys).alias("t_interp"),
                  rain_per_step(c("precip_cum"), c("t_air"), keys).alias("rain"))
    d = stuck_runs(d, keys, "time", "p_wtr_1", threshold)
    return d.select(*keys, "time", "t_roll", "t_interp", "rain", "p_wtr_1_m")


def long_series_steps(spark: SparkSession, folder: str, station_id: str = "gauge_main",
                      step: int = 10, rows: int = 4096) -> DataFrame:
    """Blockwise window steps on the busiest station's 10-minute level 1."""
    l1 = tx.tx_level1_table(spark, folder, step, ["t_air", "precip_cum", "p_wtr_1"]).filter(F.col("station_id") == station_id)
    return blocked_steps(l1.select("station_id", "time", "t_air", "precip_cum", "p_wtr_1"), ["station_id"], rows)


def level2_in_blocks(l1: DataFrame, flags: DataFrame, stations: DataFrame, rows: int = 4096,
                     time_block_days: int = 30) -> DataFrame:
    """:func:`tx.level2_from_level1` with every station's series split into blocks of ``rows`` rows.

    Keeps the row number as ``_rn``.
    """
    c, within = F.col, [*KEYS, "_rb"]
    d = tx.station_values(l1, flags, stations).withColumn("_us", F.unix_micros(c("time").cast("timestamp")))
    d = interpolated(row_blocks(d, KEYS, "_us", rows, time_block_days * DAY_US), KEYS, "t_air_comb", "t_air_interp")
    d = with_halo(d, rows, S.ROLLING_ROWS - 1)
    d = d.withColumn("t_air_smooth", rolling_mean_full(c("t_air_interp"), within, time_col="_rn"))
    if "precip_cum" in l1.columns:
        d = d.withColumn("rain_amount", rain_per_step(c("precip_cum"), c("t_air"), within, time_col="_rn"))
    return d.filter(~c("_halo")).withColumn("t_air_pos", hydro.positive_part(c("t_air_smooth"))).drop("_us", "_rb", "_halo")


def level3_in_blocks(l1: DataFrame, flags: DataFrame, stations: DataFrame, files: DataFrame, rows: int = 4096) -> DataFrame:
    """:func:`tx.level3_from_level2` with every station's series split; season sums are carried from block to block.

    ``l1`` is read several times, so it should be stored.
    """
    c = F.col
    d = tx.discharges(level2_in_blocks(l1, flags, stations, rows), files)
    d = d.withColumns({"_season": season_of(c("time")), "_ext": F.coalesce("q_wtr_ext", F.lit(0.0)),
                       "_unc": F.coalesce("q_wtr_ext_unc", F.lit(0.0))})
    d = running_sums(kept(d, "level3-blocks"), [*KEYS, "_season"], "_rn", {"_sum_ext": "_ext", "_sum_unc": "_unc"}, rows)
    modelled = F.coalesce(c("temp_model"), F.lit(False))
    return d.withColumns({
        "q_wtr_ext_cum": F.when(modelled, hydro.month_between(c("time"), 5, 10, hydro.to_km3(c("_sum_ext")))),
        "q_wtr_ext_cum_unc": F.when(modelled, hydro.month_between(c("time"), 5, 9, hydro.to_km3(c("_sum_unc")))),
    }).drop("_rn", "_season", "_ext", "_unc", "_sum_ext", "_sum_unc")


def long_series_level3(spark: SparkSession, folder: str, step: int = 60, rows: int = 4096) -> DataFrame:
    """Level 3 of every station where no task holds a station's whole series; equals :func:`tx.tx_level3_table`."""
    l1 = kept(tx.tx_level1_table(spark, folder, step, tx.DISCHARGE_INPUTS), "level1-blocks")
    return level3_in_blocks(l1, parse_flags(T.quality_flags(spark, folder)), T.stations(spark, folder),
                            T.logger_files(spark, folder), rows).select(*tx.LEVEL3_COLUMNS)
