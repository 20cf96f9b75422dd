"""How far values issued in near-real time change once late data are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.functions.timefmt import add_hours, floor_minutes
from riverflow.operators.arrivals import with_arrival
from riverflow.operators.segments import segment_levels
from riverflow.operators.setup import corrected_readings
from riverflow.plans import tx
from riverflow.plans.readings import ensure_columns
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags

LEVELS = ["h_wtr_1", "h_wtr_2", "h_wtr_3"]


def realtime_revision(spark: SparkSession, folder: str, delay_hours: int = 48) -> DataFrame:
    """Level and discharge per station and hour, as first issued and as final.

    The first issue knows only the readings received up to ``delay_hours`` after the end of
    their hour.  Both come from one parse: each reading carries its levels twice, the second
    time only if it was received in time, and both sets go through the same chain.
    """
    files = T.logger_files(spark, folder)
    rs = corrected_readings(tx.readings_with_setup(T.logger_lines(spark, folder), files, T.sensor_setup(spark, folder), LEVELS))
    rs = with_arrival(rs, T.read_table(spark, folder, "line_arrivals"))
    hour = floor_minutes(add_hours(F.col("time"), F.col("utc_offset")), 60)
    in_time = F.col("received_at") <= add_hours(hour, F.lit(1 + delay_hours))
    rs = rs.withColumns({f"first_{h}": F.when(in_time, F.col(h)) for h in LEVELS})
    both = segment_levels(rs, files, [60], LEVELS + [f"first_{h}" for h in LEVELS], corrected=False, keep_empty=False)
    issues = F.array(F.struct(F.lit("first").alias("issue"), *[F.col(f"first_{h}").alias(h) for h in LEVELS]),
                     F.struct(F.lit("final").alias("issue"), *LEVELS))
    series = ensure_columns(both.select("station_id", "time", F.inline(issues)), tx.LEVEL1_VARIABLES)
    keys = ["station_id", "issue"]
    l2 = tx.level2_from_level1(series, parse_flags(T.quality_flags(spark, folder)), T.stations(spark, folder), keys)
    l3 = tx.level3_from_level2(l2, files, keys=keys)
    found = l3.groupBy("station_id", "time").agg(*[
        F.max(F.when(F.col("issue") == issue, F.col(v))).alias(f"{v[0]}_{issue}")
        for v in ("h_wtr_comb", "q_wtr_comb") for issue in ("first", "final")])
    found = found.filter(F.col("h_first").isNotNull() | F.col("h_final").isNotNull())
    diff = {v: F.round(F.col(f"{v}_final") - F.col(f"{v}_first"), 6).alias(f"{v}_diff") for v in "hq"}
    return found.select("station_id", "time", "h_first", "h_final", diff["h"], "q_first", "q_final", diff["q"])
