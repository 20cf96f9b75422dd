"""Hourly exports of external weather sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_skip_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose lower-cased name contains ``skip``; order of the rest kept."""
    return df.drop(*[c for c in df.columns if "skip" in c.lower()])


def met_series(raw: DataFrame) -> DataFrame:
    """One row per site and hour: calendar parts to a time, impossible dates dropped,
    exact repeats counted once, and several differing rows at one time averaged."""
    d = drop_skip_columns(raw).distinct()
    t = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                 F.lit(0), F.lit(0))
    d = d.select("site_id", t.alias("time"), "t_air_dmi", "wind_speed").filter(F.col("time").isNotNull())
    return d.groupBy("site_id", "time").agg(F.avg("t_air_dmi").alias("t_air_dmi"),
                                            F.avg("wind_speed").alias("wind_speed"))
