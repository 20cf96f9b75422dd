"""The raw-download chain: logger files with a barometer and external air temperature.

Unlike the transmission chain, level is computed after the hourly mean, from the
difference of water and air pressure (barometer compensation), and air temperature
comes from the barometer logger or, failing that, from the station's weather site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.operators.masks import mask_intervals
from riverflow.operators.segments import segment_levels
from riverflow.operators.series import interpolate_linear, rolling_mean_full, season_cumsum
from riverflow.operators.setup import attach_setup, sensor_heights
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags
from riverflow.sources.logger import ingest_readings
from riverflow.sources.met import met_series

RAW_FORMATS = ("csv", "mon")
RAW_COLUMNS = ["station_id", "time", "h_wtr_comb", "t_air_comb", "t_air_pos", "q_wtr_comb", "q_wtr_ext",
               "q_wtr_ext_cum"]
MEASURED = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_wtr_1", "t_wtr_2", "t_air", "t_air_baro", "p_air_baro", "precip_cum", "batt_v"]


def raw_level1(spark: SparkSession, folder: str, step: int = 60, variables: list[str] = MEASURED) -> DataFrame:
    """Hourly raw level 1: offset pressures, logged levels and sensor heights combined by priority,
    then barometer-compensated level per sensor.  ``variables`` are the measured ones to keep besides."""
    files = T.logger_files(spark, folder).filter(F.lower("file_format").isin(*RAW_FORMATS))
    parsed = sorted({*variables, "p_air_baro", *[f"p_wtr_{n}" for n in S.SENSORS]})
    r = attach_setup(ingest_readings(T.logger_lines(spark, folder), files, parsed),
                     sensor_heights(T.sensor_setup(spark, folder)))
    c = F.col
    per_reading = {"p_air_baro_cor": hydro.offset_pressure(c("p_air_baro"), c("p_offset_a"))}
    for n in S.SENSORS:
        mode = c(f"pls_m_{n}")
        p_cor = hydro.offset_pressure(c(f"p_wtr_{n}"), c(f"p_offset_{n}"))
        p_cor = F.when(mode == S.MODE_PRESSURE, p_cor if n == 1 else hydro.drop_erroneous(p_cor))
        per_reading[f"p_wtr_{n}_cor"] = p_cor
        per_reading[f"h_dvr_{n}"] = hydro.height_with_pressure(p_cor, c(f"h_dvr_{n}"))
        per_reading[f"h_log_{n}"] = (F.when(mode == S.MODE_CENTIMETER, hydro.centimetre_to_metre(c(f"p_wtr_{n}")))
                                      .when(mode == S.MODE_METER, c(f"p_wtr_{n}")))
    r = r.withColumns(per_reading)
    variables = ([*variables, "p_air_baro_cor"]
                 + [f"p_wtr_{n}_cor" for n in S.SENSORS] + [f"h_log_{n}" for n in S.SENSORS]
                 + [f"h_dvr_{n}" for n in S.SENSORS])
    l1 = segment_levels(r, files, [step], variables, corrected=False).drop("resolution")
    levels = {}
    for n in S.SENSORS:
        _, h = hydro.level_baro(c(f"p_wtr_{n}_cor"), c("p_air_baro_cor"), c(f"h_dvr_{n}"))
        levels[f"h_wtr_{n}"] = F.coalesce(h, c(f"h_log_{n}"))
    return l1.withColumns(levels)


def raw_level3_full(spark: SparkSession, folder: str, step: int = 60, variables: list[str] = MEASURED) -> DataFrame:
    keys = ["station_id"]
    c = F.col
    l1 = raw_level1(spark, folder, step, variables)
    l1 = mask_intervals(l1, parse_flags(T.quality_flags(spark, folder)),
                        [v for v in l1.columns if v not in ("station_id", "time")])
    st = T.stations(spark, folder).select("station_id", "temp_model", "met_site_id")
    met = met_series(T.met_hourly(spark, folder)).select(
        F.col("site_id").alias("met_site_id"), "time", "t_air_dmi")
    d = l1.join(st, "station_id", "left").join(met, ["met_site_id", "time"], "left")
    model = F.coalesce(c("temp_model"), F.lit(False))
    d = d.withColumn("t_air_comb", F.coalesce(c("t_air_baro"), c("t_air_dmi")))
    d = d.withColumn("t_air_interp", F.when(model, interpolate_linear(c("t_air_comb"), keys)))
    d = d.withColumn("t_air_smooth", rolling_mean_full(c("t_air_interp"), keys))
    d = d.withColumn("t_air_pos", hydro.positive_part(c("t_air_smooth")))
    q_mod = hydro.temperature_discharge(c("t_air_pos"), c("time"))["q_mod_all"]
    d = d.withColumn("h_wtr_comb", F.coalesce(c("h_wtr_1"), c("h_wtr_2"), c("h_wtr_3")))
    d = d.withColumn("q_wtr_comb", hydro.rating_curve(c("h_wtr_comb")))
    d = d.select("*", F.when(model, F.coalesce(c("q_wtr_comb"), q_mod)).alias("q_wtr_ext"),
                 hydro.measured_uncertainty(c("q_wtr_comb")).alias("q_wtr_comb_unc"))
    d = d.withColumn("q_wtr_ext_unc", F.when(model, hydro.extended_uncertainty(c("q_wtr_comb_unc"), c("q_wtr_ext"))))
    cum = season_cumsum(c("q_wtr_ext"), c("q_wtr_ext_unc"), keys)
    return d.select("*", F.when(model, cum["cum"]).alias("q_wtr_ext_cum"),
                    F.when(model, cum["cum_unc"]).alias("q_wtr_ext_cum_unc"))


def raw_level3(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Raw-chain level 3 per station and hour: combined level, air temperature, discharge and
    seasonal volume."""
    return raw_level3_full(spark, folder, step, ["t_air_baro"]).select(*RAW_COLUMNS)


def write_raw_level3(spark: SparkSession, folder: str, out_dir: str, step: int = 60) -> str:
    from riverflow.sinks.files import write_partitioned_parquet
    path = f"{out_dir}/raw_level3"
    write_partitioned_parquet(raw_level3(spark, folder, step), path, ["station_id"])
    return path
