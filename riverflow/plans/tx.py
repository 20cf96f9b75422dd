"""The transmission chain: raw lines -> level 1 -> level 2 -> level 3, for all stations at once.

Shuffles of the whole chain: (1) the bin means per (station, file, setup period, bin),
(2) the priority combine per (station, time), (3) one sort for all row-ordered
windows per station (the seasonal sums reuse that partitioning).  Small per-file and
per-station tables (settings, setup, station coefficients, flags) are joined by key
and broadcast by adaptive execution once their real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.operators.combine import coalesce_sensors, priority_combine
from riverflow.operators.segments import segment_levels
from riverflow.operators.masks import mask_intervals
from riverflow.operators.series import (interpolate_linear, rain_per_step, rolling_mean_full,
                                        season_cumsum)
from riverflow.operators.setup import attach_setup, corrected_readings, sensor_heights, to_utc
from riverflow.sinks.files import write_partitioned_parquet
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags
from riverflow.sources.logger import ingest_readings

LEVEL1_VARIABLES = [
    "p_wtr_1", "p_wtr_2", "p_wtr_3", "p_wtr_1_cor", "p_wtr_2_cor", "p_wtr_3_cor",
    "h_wtr_1", "h_wtr_2", "h_wtr_3", "t_wtr_1", "t_wtr_2", "t_air", "t_air_baro",
    "p_air_baro", "p_air_baro_cor", "precip_cum", "batt_v",
]
# What the discharge of level 3 takes from level 1.
DISCHARGE_INPUTS = ["h_wtr_1", "h_wtr_2", "h_wtr_3", "t_air"]
LEVEL2_COLUMNS = [
    "station_id", "time", "h_wtr_1", "h_wtr_2", "h_wtr_3", "t_air", "precip_cum", "rain_amount",
    "t_air_comb", "t_air_interp", "t_air_smooth", "t_air_pos", "batt_v",
]
LEVEL3_COLUMNS = [
    "station_id", "time", "h_wtr_comb", "q_wtr_1", "q_wtr_2", "q_wtr_3", "q_wtr_comb",
    "q_wtr_comb_unc", "q_wtr_mod_all", "q_wtr_ext", "q_wtr_ext_unc", "q_wtr_ext_cum",
    "q_wtr_ext_cum_unc",
]
STEPS = {10: "10min", 60: "60min", 1440: "1440min"}


def measured_variables(variables: list[str]) -> list[str]:
    """The variables that have to be parsed for these ones of level 1."""
    return sorted({v.removesuffix("_cor").replace("h_wtr_", "p_wtr_") for v in variables})


def readings_with_setup(lines: DataFrame, files: DataFrame, setup: DataFrame,
                        variables: list[str] = LEVEL1_VARIABLES) -> DataFrame:
    """L0 readings joined to the setup valid at their file-local time, with all that ``variables`` of level 1 come from."""
    return attach_setup(ingest_readings(lines, files, measured_variables(variables)), sensor_heights(setup))


def level1(lines: DataFrame, files: DataFrame, setup: DataFrame, step: int = 60,
           legacy_mode2: bool = False, count_as: str | None = None,
           variables: list[str] = LEVEL1_VARIABLES) -> DataFrame:
    """Corrected, gridded, priority-combined level-1 series (one row per station and time).

    ``count_as`` adds the number of readings of all files in the bin under that name.  The rows are the same whatever
    ``variables`` are asked for; a line is only parsed for these.
    """
    rs = readings_with_setup(lines, files, setup, variables)
    return segment_levels(rs, files, [step], variables, True, legacy_mode2, count_as).drop("resolution")


def level1_steps(lines: DataFrame, files: DataFrame, setup: DataFrame, steps: list[int],
                 variables: list[str] = LEVEL1_VARIABLES) -> DataFrame:
    """Level 1 at several steps, keyed by (resolution, station_id, time), from one parse."""
    rs = readings_with_setup(lines, files, setup, variables)
    return segment_levels(rs, files, steps, variables)


def station_has_third_sensor(files: DataFrame) -> DataFrame:
    """Per station: does any of its files carry a third pressure sensor?"""
    lists3 = (F.array_contains(F.col("columns"), "p_wtr_3")
              | F.coalesce(F.array_contains(F.col("columns_new"), "p_wtr_3"), F.lit(False)))
    return files.groupBy("station_id").agg(F.bool_or(lists3).alias("has_p3"))


def station_values(l1: DataFrame, flags: DataFrame, stations: DataFrame) -> DataFrame:
    """Level 1 with flags and the station's linear corrections applied, and ``t_air_comb`` for the temperature model."""
    c = F.col
    st = stations.select("station_id", "temp_model", "lvl_a_2", "lvl_b_2", "lvl_a_3", "lvl_b_3", "air_a", "air_b")
    d = mask_intervals(l1, flags, LEVEL1_VARIABLES).join(st, "station_id", "left")
    return d.withColumns({
        "h_wtr_2": hydro.linear_correct(c("h_wtr_2"), c("lvl_a_2"), c("lvl_b_2")),
        "h_wtr_3": hydro.linear_correct(c("h_wtr_3"), c("lvl_a_3"), c("lvl_b_3")),
        "t_air_comb": F.when(F.coalesce(c("temp_model"), F.lit(False)),
                             hydro.linear_correct(c("t_air"), c("air_a"), c("air_b"))),
    }).drop("lvl_a_2", "lvl_b_2", "lvl_a_3", "lvl_b_3", "air_a", "air_b")


def smoothed_air(d: DataFrame, keys: list[str]) -> DataFrame:
    """``t_air_comb`` with its gaps filled, smoothed, and without values below zero."""
    d = d.withColumn("t_air_interp", interpolate_linear(F.col("t_air_comb"), keys))
    d = d.withColumn("t_air_smooth", rolling_mean_full(F.col("t_air_interp"), keys))
    return d.withColumn("t_air_pos", hydro.positive_part(F.col("t_air_smooth")))


def level2_from_level1(l1: DataFrame, flags: DataFrame, stations: DataFrame,
                       keys: list[str] | None = None) -> DataFrame:
    """Flags, rain per step (if level 1 has the gauge), linear level corrections and the smoothed positive air temperature.

    ``keys`` identify one series (``station_id``, plus ``resolution`` for several steps).
    """
    keys = keys or ["station_id"]
    d = station_values(l1, flags, stations)
    if "precip_cum" in l1.columns:
        d = d.withColumn("rain_amount", rain_per_step(F.col("precip_cum"), F.col("t_air"), keys))
    return smoothed_air(d, keys)


def discharges(l2: DataFrame, files: DataFrame) -> DataFrame:
    """Discharge per sensor and combined, the temperature model as fallback, and their uncertainty."""
    c = F.col
    d = l2.join(station_has_third_sensor(files), "station_id", "left")
    has3 = F.coalesce(c("has_p3"), F.lit(False))
    model = F.coalesce(c("temp_model"), F.lit(False))
    q = {n: hydro.rating_curve(c(f"h_wtr_{n}")) for n in S.SENSORS}
    h_comb, _ = coalesce_sensors(has3, c("h_wtr_1"), c("h_wtr_2"), c("h_wtr_3"))
    q_comb, _ = coalesce_sensors(has3, q[1], q[2], q[3])
    d = d.select("*", *[q[n].alias(f"q_wtr_{n}") for n in S.SENSORS], h_comb.alias("h_wtr_comb"),
                 q_comb.alias("q_wtr_comb"),
                 F.when(model, hydro.temperature_discharge(c("t_air_pos"), c("time"))["q_mod_all"])
                  .alias("q_wtr_mod_all"))
    d = d.select("*", hydro.measured_uncertainty(c("q_wtr_comb")).alias("q_wtr_comb_unc"),
                 F.when(model, F.coalesce(c("q_wtr_comb"), c("q_wtr_mod_all"))).alias("q_wtr_ext"))
    return d.select("*", F.when(model, hydro.extended_uncertainty(c("q_wtr_comb_unc"), c("q_wtr_ext")))
                          .alias("q_wtr_ext_unc")).drop("has_p3")


def level3_from_level2(l2: DataFrame, files: DataFrame, step_seconds: float = 3600.0,
                       keys: list[str] | None = None) -> DataFrame:
    """Discharge per sensor and combined, uncertainty, model fallback and seasonal volume."""
    c = F.col
    d = discharges(l2, files)
    model = F.coalesce(c("temp_model"), F.lit(False))
    cum = season_cumsum(c("q_wtr_ext"), c("q_wtr_ext_unc"), keys or ["station_id"], step_seconds=step_seconds)
    return d.select("*", F.when(model, cum["cum"]).alias("q_wtr_ext_cum"),
                    F.when(model, cum["cum_unc"]).alias("q_wtr_ext_cum_unc"))


def level3_full(spark: SparkSession, folder: str, step: int = 60, count_as: str | None = None,
                variables: list[str] = LEVEL1_VARIABLES) -> DataFrame:
    """All columns of levels 2 and 3 and ``variables`` of level 1 for every station at ``step`` minutes."""
    lines, files = T.logger_lines(spark, folder), T.logger_files(spark, folder)
    l1 = level1(lines, files, T.sensor_setup(spark, folder), step, count_as=count_as, variables=variables)
    l2 = level2_from_level1(l1, parse_flags(T.quality_flags(spark, folder)), T.stations(spark, folder))
    return level3_from_level2(l2, files)


# ---- jobs taking (spark, folder) -------------------------------------------------------------

def tx_level1_table(spark: SparkSession, folder: str, step: int = 60,
                    variables: list[str] = LEVEL1_VARIABLES) -> DataFrame:
    """Level-1 series per station at ``step`` minutes from every logger and transmission file."""
    return level1(T.logger_lines(spark, folder), T.logger_files(spark, folder),
                  T.sensor_setup(spark, folder), step, variables=variables)


def tx_level2_table(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Level-2 series: flags applied, rain per step, corrected levels, smoothed air temperature."""
    l1 = tx_level1_table(spark, folder, step, [*DISCHARGE_INPUTS, "precip_cum", "batt_v"])
    l2 = level2_from_level1(l1, parse_flags(T.quality_flags(spark, folder)), T.stations(spark, folder))
    return l2.select(*LEVEL2_COLUMNS)


def tx_level3_table(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Level-3 product: discharge, uncertainty, model fallback and seasonal volume per station."""
    return level3_full(spark, folder, step, variables=DISCHARGE_INPUTS).select(*LEVEL3_COLUMNS)


def write_level1(spark: SparkSession, folder: str, out_dir: str, step: int = 60) -> str:
    """Level-1 table partitioned by station and step; a rerun replaces the partitions it writes."""
    path = f"{out_dir}/level1"
    write_partitioned_parquet(tx_level1_table(spark, folder, step).withColumn("step", F.lit(step)), path,
                              ["station_id", "step"])
    return path


def write_level3(spark: SparkSession, folder: str, out_dir: str, step: int = 60) -> str:
    """Level-3 table partitioned by station; a rerun replaces the partitions it writes."""
    path = f"{out_dir}/level3"
    write_partitioned_parquet(tx_level3_table(spark, folder, step), path, ["station_id"])
    return path
