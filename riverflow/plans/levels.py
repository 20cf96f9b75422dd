"""Queries on level 1, 2 and 3 series: windows, quality control, fits, totals and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.operators.combine import coalesce_sensors
from riverflow.operators.masks import flagged_variables, mask_intervals
from riverflow.operators.medians import exact_median
from riverflow.operators.series import (interpolate_linear, rain_per_step, rolling_mean_full,
                                        season_cumsum)
from riverflow.functions.timefmt import season_of
from riverflow.plans import tx
from riverflow.session import kept
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags
from riverflow.sources.met import drop_skip_columns, met_series

KEYS = ["station_id"]


# ---- weather sites and flags -----------------------------------------------------------------

def met_table_without_skip(spark: SparkSession, folder: str) -> DataFrame:
    """The weather-site export with its ``skip`` columns dropped, rows untouched."""
    return drop_skip_columns(T.met_hourly(spark, folder))


def met_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-site air temperature and wind as a time-indexed series per site."""
    return met_series(T.met_hourly(spark, folder))


def met_positive_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-site air temperature clipped at zero from below."""
    m = met_series(T.met_hourly(spark, folder))
    return m.select("site_id", "time", hydro.positive_part(F.col("t_air_dmi")).alias("t_pos"))


def flag_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Usable manual flag intervals, typed and de-duplicated."""
    return parse_flags(T.quality_flags(spark, folder))


MASK_COLUMNS = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_wtr_1", "t_air", "precip_cum", "batt_v"]


def masked_level1(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Level 1 with manual flag intervals blanked."""
    l1 = tx.tx_level1_table(spark, folder, step)
    out = mask_intervals(l1, flag_intervals(spark, folder), tx.LEVEL1_VARIABLES)
    return out.select("station_id", "time", *MASK_COLUMNS)


def flag_coverage_table(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Per station and flagged variable: distinct flags, level-1 hours they blank, and whether
    the variable exists at all (flags on unknown names match nothing)."""
    flags = flag_intervals(spark, folder)
    # At most one row per variable of level 1; lines are not parsed for variables without a flag.
    named = flags.filter(F.col("variable").isin(*tx.LEVEL1_VARIABLES)).select("variable").distinct().collect()
    variables = sorted(r["variable"] for r in named) or ["t_air"]
    j = flagged_variables(tx.tx_level1_table(spark, folder, step, variables), flags)
    values = F.create_map(*[x for v in variables for x in (F.lit(v), F.col(v))])
    hits = j.select("station_id", F.explode("_flagged").alias("variable"), values.alias("_vals"))
    blanked = (hits.filter(F.element_at("_vals", F.col("variable")).isNotNull())
                   .groupBy("station_id", "variable").agg(F.count(F.lit(1)).alias("hours_blanked")))
    per_flag = flags.groupBy("station_id", "variable").agg(F.count(F.lit(1)).alias("n_flags"))
    out = per_flag.join(blanked, ["station_id", "variable"], "left")
    return out.select("station_id", "variable", F.col("n_flags").cast("long"),
                      F.coalesce(F.col("hours_blanked"), F.lit(0)).cast("long").alias("hours_blanked"),
                      (~F.col("variable").isin(*tx.LEVEL1_VARIABLES)).alias("unmatched"))


# ---- level 1 windows and formulas ------------------------------------------------------------

def combined_sensor_level(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Water level from the first present sensor in the station's order, and which one."""
    l1 = tx.tx_level1_table(spark, folder, step, ["h_wtr_1", "h_wtr_2", "h_wtr_3"])
    l1 = l1.join(tx.station_has_third_sensor(T.logger_files(spark, folder)), "station_id", "left")
    c = F.col
    h, src = coalesce_sensors(F.coalesce(c("has_p3"), F.lit(False)), c("h_wtr_1"), c("h_wtr_2"), c("h_wtr_3"))
    return l1.select("station_id", "time", h.alias("h_comb"), src.alias("source"))


def corrected_levels(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Station linear corrections applied to sensor 2 and 3 levels and to air temperature."""
    l1 = tx.tx_level1_table(spark, folder, step, ["h_wtr_2", "h_wtr_3", "t_air"])
    st = T.stations(spark, folder).select("station_id", "lvl_a_2", "lvl_b_2", "lvl_a_3", "lvl_b_3",
                                          "air_a", "air_b")
    c = F.col
    j = l1.join(st, "station_id", "left")
    return j.select("station_id", "time",
                    hydro.linear_correct(c("h_wtr_2"), c("lvl_a_2"), c("lvl_b_2")).alias("h_wtr_2_c"),
                    hydro.linear_correct(c("h_wtr_3"), c("lvl_a_3"), c("lvl_b_3")).alias("h_wtr_3_c"),
                    hydro.linear_correct(c("t_air"), c("air_a"), c("air_b")).alias("t_air_c"))


def interpolated_air(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Air temperature with interior gaps filled linearly in time."""
    l1 = tx.tx_level1_table(spark, folder, step, ["t_air"])
    return l1.select("station_id", "time", interpolate_linear(F.col("t_air"), KEYS).alias("t_interp"))


def rolling_air(spark: SparkSession, folder: str, step: int = 60, n: int = S.ROLLING_ROWS) -> DataFrame:
    """Trailing n-row mean of air temperature, only where all n rows have a value."""
    l1 = tx.tx_level1_table(spark, folder, step, ["t_air"])
    return l1.select("station_id", "time", rolling_mean_full(F.col("t_air"), KEYS, n).alias("t_roll"))


def rain_of_stations(spark: SparkSession, folder: str, reset: str) -> DataFrame:
    """Hourly rain of every station, with the given rule for hours in which the gauge was reset."""
    rain = rain_per_step(F.col("precip_cum"), F.col("t_air"), KEYS, reset)
    return tx.tx_level1_table(spark, folder, variables=["precip_cum", "t_air"]).select("station_id", "time", rain.alias("rain"))


def rain_use_current(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per hour; after a gauge reset the new total is the hour's rain."""
    return rain_of_stations(spark, folder, "use_current")


def rain_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per hour; a gauge reset counts as no rain."""
    return rain_of_stations(spark, folder, "zero")


def rain_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per hour; the hour of a gauge reset is missing."""
    return rain_of_stations(spark, folder, "nan")


def rain_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per hour for a counter that wraps at 1000 mm."""
    return rain_of_stations(spark, folder, "rollover")


# ---- level 2 / 3 ---------------------------------------------------------------------------

def modelled_discharge(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Discharge modelled from the smoothed positive air temperature (spring and autumn)."""
    l2 = tx.tx_level2_table(spark, folder, step)
    m = hydro.temperature_discharge(F.col("t_air_pos"), F.col("time"))
    return l2.select("station_id", "time", m["q_spring"].alias("q_spring"), m["q_autumn"].alias("q_autumn"),
                     m["q_mod_all"].alias("q_mod_all"))


def season_totals(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Per temperature-model station and season: final seasonal volume, its uncertainty, and
    the melt-month hours that were measured or modelled."""
    l3 = tx.level3_full(spark, folder, step, variables=tx.DISCHARGE_INPUTS).filter(F.col("temp_model"))
    c = F.col
    melt = F.month("time").between(5, 10)
    g = l3.groupBy("station_id", season_of(c("time")).alias("season")).agg(
        F.max_by(c("q_wtr_ext_cum"), F.when(c("q_wtr_ext_cum").isNotNull(), c("time"))).alias("volume_km3"),
        F.max_by(c("q_wtr_ext_cum_unc"), F.when(c("q_wtr_ext_cum_unc").isNotNull(), c("time"))).alias("volume_unc_km3"),
        F.count(F.when(melt & c("q_wtr_comb").isNotNull(), 1)).cast("long").alias("hours_measured"),
        F.count(F.when(melt & c("q_wtr_ext").isNotNull() & c("q_wtr_comb").isNull(), 1)).cast("long").alias("hours_modelled"),
        F.count(F.when(melt, 1)).alias("_melt_rows"))
    return g.filter(c("_melt_rows") > 0).drop("_melt_rows").withColumn("season", c("season").cast("int"))


def monthly_level_completeness(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Share of the hours of each month that have a combined water level, per station."""
    l3 = tx.tx_level3_table(spark, folder, step)
    month = F.trunc(F.to_date("time"), "month")
    g = l3.groupBy("station_id", month.alias("month")).agg(
        F.count(F.when(F.col("h_wtr_comb").isNotNull(), 1)).cast("long").alias("hours_with_level"))
    hours = (F.dayofmonth(F.last_day("month")) * 24).cast("long")
    return g.select("station_id", "month", hours.alias("hours_in_month"), "hours_with_level",
                    (F.col("hours_with_level") / hours).alias("completeness"))


def level_quantiles(spark: SparkSession, folder: str, step: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of combined level per station and month.

    Uses Spark's mergeable quantile sketch (rank error about n / accuracy), so no group
    is ever gathered in one place.
    """
    l3 = tx.tx_level3_table(spark, folder, step).filter(F.col("h_wtr_comb").isNotNull())
    month = F.trunc(F.to_date("time"), "month")
    g = l3.groupBy("station_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("h_wtr_comb", [0.05, 0.5, 0.95], accuracy).alias("_q"))
    return g.select("station_id", "month", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


# ---- sensor agreement ------------------------------------------------------------------------

def _pair(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Both levels and their difference d, stored because the centre of d takes several passes."""
    l1 = tx.tx_level1_table(spark, folder, step, ["h_wtr_1", "h_wtr_2", "t_air"])
    return kept(l1.select("station_id", "time", "h_wtr_1", "h_wtr_2", "t_air",
                          (F.col("h_wtr_1") - F.col("h_wtr_2")).alias("d")), "sensor-pairs")


def _centre(pair: DataFrame, exact: bool = True, accuracy: int = 20000) -> DataFrame:
    """Per station: median of d and the median absolute deviation from it, plus mean and std."""
    d, more = F.col("d"), (F.avg("d").alias("mean"), F.stddev_pop("d").alias("std"))

    def median(rows: DataFrame, value: Column, *more: Column) -> DataFrame:
        if exact:
            return exact_median(rows, "station_id", value, *more)
        return rows.where(value.isNotNull()).groupBy("station_id").agg(
            F.count(value).cast("long").alias("n"), F.percentile_approx(value, 0.5, accuracy).alias("median"), *more)
    first = median(pair, d, *more)
    apart = pair.select("station_id", "d").join(first.select("station_id", "median"), "station_id") \
        .select("station_id", F.abs(d - F.col("median")).alias("apart"))
    return first.join(median(apart, F.col("apart")).select("station_id", F.col("median").alias("mad")), "station_id")


def sensor_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: count, mean, median, population std and MAD of the sensor 1 - 2 difference."""
    c = _centre(_pair(spark, folder))
    return c.select("station_id", "n", "mean", "median", "std", "mad",
                    (F.lit(1.4826) * F.col("mad")).alias("sigma_mad"))


def _keep(pair: DataFrame, centre: DataFrame, sigma, n_sigma: float = 2.0, freezing: float = 0.0) -> DataFrame:
    j = pair.join(centre, "station_id", "left")
    keep = ((F.abs(F.col("d") - F.col("median")) <= F.lit(n_sigma) * sigma) & (F.col("t_air") >= freezing))
    return j.withColumn("keep", F.coalesce(keep, F.lit(False)))


def sensor_pair_mad(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    """Hours where sensors 1 and 2 agree within two robust sigmas and air is not freezing;
    other hours keep their row with both levels blanked."""
    pair = _pair(spark, folder)
    j = _keep(pair, _centre(pair, exact), F.lit(1.4826) * F.col("mad"))
    k = F.col("keep")
    return j.select("station_id", "time", "d", "keep", F.when(k, F.col("h_wtr_1")).alias("h_wtr_1"),
                    F.when(k, F.col("h_wtr_2")).alias("h_wtr_2"))


def sensor_pair_mad_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor agreement test with sketched medians, for very long series."""
    return sensor_pair_mad(spark, folder, exact=False).select("station_id", "time", "d", "keep")


def sensor_pair_std(spark: SparkSession, folder: str) -> DataFrame:
    """Hours within two population standard deviations of the median difference; others dropped."""
    pair = _pair(spark, folder)
    j = _keep(pair, _centre(pair), F.col("std"))
    return j.filter("keep").select("station_id", "time", "d", "h_wtr_1", "h_wtr_2")


# ---- fits --------------------------------------------------------------------------------------

def sensor_correction_fit(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Least-squares line mapping sensor 2 and 3 levels onto sensor 1, per station."""
    l1 = tx.tx_level1_table(spark, folder, step, ["h_wtr_1", "h_wtr_2", "h_wtr_3"])
    parts = []
    for k in (2, 3):
        x, y = F.col(f"h_wtr_{k}"), F.col("h_wtr_1")
        g = (l1.filter(x.isNotNull() & y.isNotNull())
               .groupBy("station_id").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                          F.regr_slope(y, x).alias("a"), F.regr_intercept(y, x).alias("b"),
                                          F.var_pop(x).alias("_vx")))
        ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
        parts.append(g.select("station_id", F.lit(k).alias("sensor"), "n",
                              F.when(ok, F.col("a")).alias("a"), F.when(ok, F.col("b")).alias("b")))
    return parts[0].unionByName(parts[1])


def temperature_model_fit(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Spring and autumn coefficients c of q = c * t ** 3.4 refitted by least squares."""
    l3 = tx.level3_full(spark, folder, step, variables=tx.DISCHARGE_INPUTS).filter(F.col("temp_model"))
    c = F.col
    rows = l3.filter(c("q_wtr_comb").isNotNull() & c("t_air_pos").isNotNull() & (c("t_air_pos") > 0))
    x = F.pow(c("t_air_pos"), F.lit(S.TEMP_EXPONENT))
    half = F.when(F.month("time") <= 6, F.lit("spring")).otherwise(F.lit("autumn"))
    g = rows.groupBy("station_id", half.alias("half")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum(c("q_wtr_comb") * x).alias("_xy"), F.sum(x * x).alias("_xx"))
    return g.select("station_id", "half", "n", (c("_xy") / c("_xx")).alias("c"))


# ---- older two-sensor variant ------------------------------------------------------------------

def two_sensor_level3(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Older two-sensor chain: upper sensor (2) preferred over lower (1), discharge, and for
    temperature-model stations a direct air-temperature model and seasonal volume."""
    l1 = tx.tx_level1_table(spark, folder, step, ["h_wtr_1", "h_wtr_2", "t_air"])
    st = T.stations(spark, folder).select("station_id", "temp_model")
    c = F.col
    d = l1.join(st, "station_id", "left")
    model = F.coalesce(c("temp_model"), F.lit(False))
    h = F.coalesce(c("h_wtr_2"), c("h_wtr_1"))
    q = hydro.rating_curve(h)
    q_mod = hydro.temperature_discharge(hydro.positive_part(c("t_air")), c("time"))["q_mod_all"]
    d = d.select("station_id", "time", h.alias("h_wtr_comb"), q.alias("q_wtr_comb"),
                 F.when(model, F.coalesce(q, q_mod)).alias("q_wtr_ext"), model.alias("_model"))
    cum = season_cumsum(c("q_wtr_ext"), F.lit(None).cast("double"), KEYS)["cum"]
    return d.select("station_id", "time", "h_wtr_comb", "q_wtr_comb", "q_wtr_ext",
                    F.when(c("_model"), cum).alias("q_wtr_ext_cum"))
