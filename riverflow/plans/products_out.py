"""Deliverables of the transmission chain: report table, publishable product, CSV, all steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.functions.timefmt import calendar_columns
from riverflow.plans import tx
from riverflow.session import scratch_path
from riverflow.sinks.files import (write_partitioned_parquet, write_station_csv, write_tab_text,
                                   with_descriptions)
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags

CSV_COLUMNS = ["station_id", "time", "h_wtr_comb", "q_wtr_comb", "q_wtr_ext", "q_wtr_ext_cum"]


def report_headings(report_cols: list[tuple[str, str, str | None]], available: list[str]) -> list[tuple[str, str]]:
    """(column, heading) in report order: heading = output name before its first '_', then
    ' ' and the unit when there is one; a repeated heading keeps its first column."""
    out, seen = [], set()
    for pipeline_name, output_name, units in report_cols:
        if pipeline_name not in available:
            continue
        heading = (output_name.split("_")[0] + (" " + units if units is not None else "")).strip()
        if heading in seen:
            continue
        seen.add(heading)
        out.append((pipeline_name, heading))
    return out


def with_calendar(l3: DataFrame) -> DataFrame:
    """Level 3 with all level 1-2 columns and the calendar columns, as reports need it."""
    return l3.select("*", *[e.alias(k) for k, e in calendar_columns(F.col("time")).items()])


def _report_columns(spark: SparkSession, folder: str) -> list[tuple[str, str, str | None]]:
    # A fixed table of a few dozen headings, read in stored order.
    rows = T.report_columns(spark, folder).coalesce(1).collect()
    return [(r["pipeline_name"], r["output_name"], r["units"]) for r in rows]


def report_long(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Report values in long form: one row per station, time and heading; two decimals
    (halves to even) and -9999 for missing."""
    src = with_calendar(tx.level3_full(spark, folder, step))
    heads = report_headings(_report_columns(spark, folder), src.columns)
    pairs = F.array(*[F.struct(F.lit(h).alias("heading"), F.col(c).cast("double").alias("value"))
                      for c, h in heads])
    long = src.select("station_id", "time", F.explode(pairs).alias("_p"))
    return long.select("station_id", "time", F.col("_p.heading").alias("heading"),
                       F.coalesce(F.bround(F.col("_p.value"), 2), F.lit(-9999.0)).alias("value"))


def write_report(l3: DataFrame, folder: str, out_dir: str) -> str:
    """Wide tab-separated report per station from full level 3, headings in report order."""
    src = with_calendar(l3)
    heads = report_headings(_report_columns(l3.sparkSession, folder), src.columns)
    wide = src.select("station_id", "time", *[F.coalesce(F.bround(F.col(c).cast("double"), 2),
                                                         F.lit(-9999.0)).alias(h) for c, h in heads])
    path = f"{out_dir}/report"
    write_tab_text(wide, path)
    return path


def publishable(l3: DataFrame, folder: str) -> DataFrame:
    """Level-3 variables flagged exactly 'yes' for the station, as 32-bit floats with long name,
    unit and time in seconds since 1970."""
    variables = [c for c in tx.LEVEL3_COLUMNS if c not in ("station_id", "time")]
    long = l3.unpivot(["station_id", "time"], variables, "var_name", "value")
    meta = (T.variable_meta(l3.sparkSession, folder).filter(F.col("flag") == "yes")
            .select("station_id", "var_name", "var_long", "units").distinct())
    j = long.join(meta, ["station_id", "var_name"])
    time_s = (F.unix_micros(F.col("time").cast("timestamp")) / F.lit(1e6)).cast("double")
    return j.select("station_id", time_s.alias("time_s"), "var_name", F.col("value").cast("float").alias("value"),
                    F.col("var_long").alias("long_name"), "units")


def publish_long(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Publishable values of every station, one row per time and variable."""
    return publishable(tx.tx_level3_table(spark, folder, step), folder)


def write_publish(l3: DataFrame, folder: str, out_dir: str) -> str:
    """Publish table as Parquet by station and year, columns described."""
    df = publishable(l3, folder)
    df = df.withColumn("year", F.year(F.timestamp_seconds(F.col("time_s"))))
    df = with_descriptions(df, {
        "time_s": "seconds since 1970-01-01 00:00:00 UTC",
        "var_name": "variable name", "value": "value in the stated units",
        "long_name": "long variable name", "units": "units of value"})
    path = f"{out_dir}/publish"
    write_partitioned_parquet(df, path, ["station_id", "year"])
    return path


def level3_csv_rows(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """The level-3 columns written to the per-station CSV product."""
    return tx.tx_level3_table(spark, folder, step).select(*CSV_COLUMNS)


def write_level3_csv(spark: SparkSession, folder: str, out_dir: str, step: int = 60) -> str:
    path = f"{out_dir}/level3_csv"
    write_station_csv(level3_csv_rows(spark, folder, step), path)
    return path


ALL_STEPS = [10, 60, 1440]
ALL_STEPS_COLUMNS = ["station_id", "resolution", "time", "h_wtr_comb", "q_wtr_comb", "q_wtr_ext", "q_wtr_ext_cum"]


def level3_all_steps_full(spark: SparkSession, folder: str, steps: list[int] | None = None,
                          variables: list[str] = tx.LEVEL1_VARIABLES) -> DataFrame:
    """Levels 1-3 at every step from one parse of the raw lines; windows keep the 240-row
    length and the seasonal sums the 3600 s factor at every step."""
    steps = steps or ALL_STEPS
    lines, files = T.logger_lines(spark, folder), T.logger_files(spark, folder)
    l1 = tx.level1_steps(lines, files, T.sensor_setup(spark, folder), steps, variables)
    keys = ["station_id", "resolution"]
    l2 = tx.level2_from_level1(l1, parse_flags(T.quality_flags(spark, folder)), T.stations(spark, folder), keys)
    return tx.level3_from_level2(l2, files, keys=keys)


def level3_all_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Level 3 at 10-minute, hourly and daily steps, one row per station, resolution and time."""
    return level3_all_steps_full(spark, folder, variables=tx.DISCHARGE_INPUTS).select(*ALL_STEPS_COLUMNS)


def write_all_steps(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Level-3 table by station and resolution, plus report text and publish table (hourly).

    The raw lines are parsed once: all three products are written from one stored result.
    """
    stored = scratch_path(spark, "level3-all-steps")
    level3_all_steps_full(spark, folder).write.parquet(stored)
    full = spark.read.parquet(stored)
    level3 = f"{out_dir}/level3"
    write_partitioned_parquet(full.select(*ALL_STEPS_COLUMNS), level3, ["station_id", "resolution"])
    hourly = full.filter(F.col("resolution") == tx.STEPS[60]).drop("resolution")
    return {"level3": level3, "report": write_report(hourly, folder, out_dir),
            "publish": write_publish(hourly, folder, out_dir)}
