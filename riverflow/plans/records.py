"""Records that users of the discharge ask for: the final series, its floods, and how far the temperature model holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.functions.timefmt import season_of
from riverflow.operators.series import season_cumsum
from riverflow.plans import raw, tx
from riverflow.sinks.files import write_partitioned_parquet
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags

KEYS = ["station_id"]


# ---- final discharge -------------------------------------------------------------------------

def final_series(downloaded: DataFrame, transmitted: DataFrame, stations: DataFrame) -> DataFrame:
    """Level and discharge of each hour from the downloaded data, else from the transmissions.

    Both values of an hour come from one source.  Stations with a temperature model also get a
    discharge for the other hours, its uncertainty and the season sums.
    """
    c = F.col
    r = downloaded.select(*KEYS, "time", c("h_wtr_comb").alias("h_raw"), c("q_wtr_comb").alias("q_raw"), c("q_wtr_ext").alias("ext_raw"))
    x = transmitted.select(*KEYS, "time", c("h_wtr_comb").alias("h_tx"), c("q_wtr_comb").alias("q_tx"), "q_wtr_mod_all")
    source = F.when(c("h_raw").isNotNull(), "raw").when(c("h_tx").isNotNull(), "tx")
    d = r.join(x, [*KEYS, "time"], "full").join(stations.select("station_id", "temp_model"), "station_id", "left")
    d = d.select("*", source.alias("source"), F.coalesce("temp_model", F.lit(False)).alias("modelled"),
                 F.when(source == "raw", c("q_raw")).when(source == "tx", c("q_tx")).alias("q_wtr_comb"))
    d = d.withColumn("q_wtr_ext", F.when(c("modelled"), F.coalesce("q_wtr_comb", "ext_raw", "q_wtr_mod_all")))
    unc = hydro.extended_uncertainty(hydro.measured_uncertainty(c("q_wtr_comb")), c("q_wtr_ext"))
    d = d.withColumn("q_wtr_ext_unc", F.when(c("modelled"), unc))
    cum = season_cumsum(c("q_wtr_ext"), c("q_wtr_ext_unc"), KEYS)
    return d.select(*KEYS, "time", "source", F.coalesce("h_raw", "h_tx").alias("h_wtr_comb"), (c("h_raw") - c("h_tx")).alias("h_diff"),
                    "q_wtr_comb", "q_wtr_ext", "q_wtr_ext_unc", F.when(c("modelled"), cum["cum"]).alias("q_wtr_ext_cum"),
                    F.when(c("modelled"), cum["cum_unc"]).alias("q_wtr_ext_cum_unc"))


def final_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Final discharge record of every station: downloads, then transmissions, then the temperature model."""
    files, stations = T.logger_files(spark, folder), T.stations(spark, folder)
    sent = files.filter(F.lower("file_format") == "tx")
    l1 = tx.level1(T.logger_lines(spark, folder), sent, T.sensor_setup(spark, folder), variables=tx.DISCHARGE_INPUTS)
    l3 = tx.level3_from_level2(tx.level2_from_level1(l1, parse_flags(T.quality_flags(spark, folder)), stations), sent)
    return final_series(raw.raw_level3(spark, folder), l3, stations)


def write_final_discharge(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Final discharge partitioned by station; a rerun replaces the partitions it writes."""
    path = f"{out_dir}/final_discharge"
    write_partitioned_parquet(final_discharge(spark, folder), path, KEYS)
    return path


# ---- floods ----------------------------------------------------------------------------------

def high_spells(series: DataFrame, share: int = 95, pause_hours: int = 24) -> DataFrame:
    """Events of high discharge in hourly ``series(station_id, time, q)`` without nulls.

    High is above the smallest discharge that at least ``share`` percent of a station's hours do not
    exceed.  High hours at most ``pause_hours`` apart belong to one event, with all that lies between.
    """
    c = F.col
    values = series.groupBy(*KEYS, "q").count()
    up_to = Window.partitionBy(*KEYS).orderBy("q")
    limits = values.select(*KEYS, "q", F.sum("count").over(up_to).alias("n"), F.sum("count").over(Window.partitionBy(*KEYS)).alias("all")) \
        .filter(c("n") * 100 >= c("all") * share).groupBy(*KEYS).agg(F.min("q").alias("limit"))
    high_at = F.when(c("q") > c("limit"), c("time"))
    before = Window.partitionBy(*KEYS).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(*KEYS).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    # A reversed growing frame is linear; one that reaches to the end is not.
    onward = Window.partitionBy(*KEYS).orderBy(c("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    pause = F.make_dt_interval(F.lit(0), F.lit(pause_hours))
    d = series.join(limits, KEYS).withColumns({
        "high": high_at, "last": F.last(high_at, True).over(before), "next": F.last(high_at, True).over(onward)})
    starts = c("high").isNotNull() & (c("last").isNull() | (c("high") - c("last") > pause))
    d = d.withColumn("event", F.sum(starts.cast("int")).over(until)) \
        .filter(c("high").isNotNull() | (c("next") - c("last") <= pause))
    hours = (F.unix_seconds(c("t1").cast("timestamp")) - F.unix_seconds(c("t0").cast("timestamp"))) / 3600 + 1
    return d.groupBy(*KEYS, "event").agg(
        F.min("time").alias("t0"), F.max("time").alias("t1"), F.min(F.struct((-c("q")).alias("q"), "time")).alias("peak"),
        F.count("high").alias("high_hours"), F.count("q").alias("n"), F.sum("q").alias("total")) \
        .select(*KEYS, "t0", "t1", c("peak.time").alias("peak_time"), (-c("peak.q")).alias("peak_q"), "high_hours",
                (hours - c("n")).cast("long").alias("missing_hours"), hydro.to_km3(c("total")).alias("volume_km3"))


def flood_events(spark: SparkSession, folder: str) -> DataFrame:
    """Floods of every station with start, end, peak and volume."""
    q = F.round("q_wtr_comb", 6)
    return high_spells(tx.tx_level3_table(spark, folder).select("station_id", "time", q.alias("q")).filter("q IS NOT NULL"))


# ---- temperature model -----------------------------------------------------------------------

def held_out_seasons(rows: DataFrame) -> DataFrame:
    """Error of the temperature model per station and season, with coefficients fitted on the other seasons.

    ``rows(station_id, time, q, t)`` hold measured discharge and positive air temperature.
    """
    c = F.col
    half = F.when(F.month("time") <= 6, "spring").otherwise("autumn")
    default = F.when(c("half") == "spring", S.SPRING_COEF).otherwise(S.AUTUMN_COEF)
    d = rows.select(*KEYS, season_of(c("time")).cast("int").alias("season"), half.alias("half"), "q",
                    F.pow(c("t"), F.lit(S.TEMP_EXPONENT)).alias("x"))
    sums = d.groupBy(*KEYS, "half", "season").agg(F.sum(c("q") * c("x")).alias("qx"), F.sum(c("x") * c("x")).alias("xx"))
    # Summed over the other seasons themselves: the season's own discharge is never part of it.
    others = sums.select(*KEYS, "half", c("season").alias("other"), "qx", "xx")
    fitted = sums.select(*KEYS, "half", "season").join(others, [*KEYS, "half"]).filter("other <> season") \
        .groupBy(*KEYS, "half", "season").agg((F.sum("qx") / F.sum("xx")).alias("fitted"))
    d = d.join(fitted, [*KEYS, "half", "season"], "left")
    d = d.select(*KEYS, "season", "q", (F.coalesce("fitted", default) * c("x")).alias("p"), (default * c("x")).alias("p0"))
    error, error0 = c("p") - c("q"), c("p0") - c("q")
    return d.groupBy(*KEYS, "season").agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(error0 * error0)).alias("rmse_default"),
        F.avg((F.abs(error) <= F.lit(S.MODELLED_UNC) * c("p")).cast("double")).alias("within_unc"))


def temperature_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the temperature model predicts the discharge of seasons that it was not fitted on."""
    l3 = tx.level3_full(spark, folder, variables=tx.DISCHARGE_INPUTS).filter("temp_model AND q_wtr_comb IS NOT NULL AND t_air_pos > 0")
    return held_out_seasons(l3.select(*KEYS, "time", F.col("q_wtr_comb").alias("q"), F.col("t_air_pos").alias("t")))
