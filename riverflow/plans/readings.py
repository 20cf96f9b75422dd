"""Queries on parsed readings (level 0) and their first corrections.

All jobs start from the raw ``logger_lines`` of a data folder and the per-file read
settings; readings keep their file and line number so every result can be traced
back to a physical line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.functions.timefmt import floor_minutes
from riverflow.operators.blocked import running_max_before
from riverflow.operators.combine import priority_combine
from riverflow.operators.grid import bin_means, resample_with_gaps, with_gaps
from riverflow.operators.masks import stuck_runs_blocked
from riverflow.operators.segments import segment_levels
from riverflow.operators.setup import attach_setup, corrected_readings, sensor_heights, to_utc
from riverflow.operators.setup import sensor_levels as levels_of_sensors
from riverflow.sources import tables as T
from riverflow.sources.logger import (dual_layout_readings, field_numbers, flexible_readings,
                                      ingest_readings, line_outcome_counts, quarantined_lines)
from riverflow.sources.text_files import lines_of_text_files

LINE_KEYS = ["file_id", "line_no"]


def _inputs(spark: SparkSession, folder: str):
    return T.logger_lines(spark, folder), T.logger_files(spark, folder)


def readings(spark: SparkSession, folder: str, variables: list[str] | None = None) -> DataFrame:
    """Typed level-0 readings of every file: one row per parsed data line."""
    lines, files = _inputs(spark, folder)
    return ingest_readings(lines, files, variables)


def readings_with_setup(spark: SparkSession, folder: str, variables: list[str] | None = None) -> DataFrame:
    """Readings joined to the setup row valid at their file-local time (with sensor heights)."""
    return attach_setup(readings(spark, folder, variables), sensor_heights(T.sensor_setup(spark, folder)))


def readings_utc(spark: SparkSession, folder: str, variables: list[str] | None = None) -> DataFrame:
    """Readings with their time moved to UTC by the setup's offset."""
    return to_utc(readings_with_setup(spark, folder, variables))


# ---- parsing -------------------------------------------------------------------------------

def ingest_logger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Level-0 readings of every logger and transmission file (rejected lines kept apart)."""
    return readings(spark, folder).select("station_id", "file_id", "line_no", "time", *S.READING_VARIABLES)


def store_level0(lines: DataFrame, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Write level-0 readings partitioned by station and the quarantined lines beside them.

    Both writes replace their target, so a rerun after a stop yields the same tables
    without duplicates.
    """
    targets = {"readings": f"{out_dir}/level0", "quarantine": f"{out_dir}/quarantine"}
    ingest_readings(lines, files).write.mode("overwrite").partitionBy("station_id").parquet(targets["readings"])
    quarantined_lines(lines, files).write.mode("overwrite").parquet(targets["quarantine"])
    return targets


def write_level0(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Level-0 readings and quarantined lines of the raw-line table."""
    return store_level0(*_inputs(spark, folder), out_dir)


def import_text_files(spark: SparkSession, text_folder: str, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Level-0 readings and quarantined lines of the text files in ``text_folder``."""
    return store_level0(lines_of_text_files(spark, text_folder, files), files, out_dir)


def flexible_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of files read with the white-space layout (date and clock as two fields)."""
    lines, files = _inputs(spark, folder)
    return flexible_readings(lines, files).select("station_id", "file_id", "line_no", "time",
                                                  "p_wtr_2", "t_wtr_2")


def dual_layout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of files whose layout gained a field at a setup change, layout chosen per line."""
    lines, files = _inputs(spark, folder)
    return dual_layout_readings(lines, files)


def field_number_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every value field of every parsed line: its raw text and the number read from it."""
    lines, files = _inputs(spark, folder)
    return field_numbers(lines, files)


def line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, physical lines by outcome: header, comment, blank, capped, rejected, data."""
    lines, files = _inputs(spark, folder)
    return line_outcome_counts(lines, files).select(
        "file_id", "n_header", "n_comment", "n_blank", "n_capped", "n_rejected", "n_data")


def ensure_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Add every absent variable of ``names`` as an all-NULL DOUBLE column."""
    missing = {n: F.lit(None).cast("double") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


FULL_SET = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_wtr_1", "t_wtr_2", "t_air"]


def readings_full_set(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of all files with the full variable set; variables that a file lacks are NULL."""
    lines, files = _inputs(spark, folder)
    return ensure_columns(ingest_readings(lines, files, FULL_SET), FULL_SET).select("file_id", "line_no", *FULL_SET)


def null_sentinel_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure readings with exact zeros (logger faults) set to NULL."""
    r = readings(spark, folder)
    cols = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "p_air_baro"]
    return r.select(*LINE_KEYS, *[hydro.offset_pressure(F.col(c), F.lit(0.0)).alias(c) for c in cols])


# ---- setup ---------------------------------------------------------------------------------

def utc_times(spark: SparkSession, folder: str) -> DataFrame:
    """File-local reading time and the same time in UTC (readings outside every setup period dropped)."""
    r = readings_with_setup(spark, folder)
    return to_utc(r, out="time_utc").select(*LINE_KEYS, "time", "time_utc")


def setup_of_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The setup row each reading takes, by its file-local time."""
    return readings_with_setup(spark, folder).select(*LINE_KEYS, "time", "setup_id")


def sensor_height_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor heights above the datum per setup row."""
    return sensor_heights(T.sensor_setup(spark, folder)).select("setup_id", "h_dvr_1", "h_dvr_2", "h_dvr_3")


def offset_pressures(spark: SparkSession, folder: str) -> DataFrame:
    """Pressures with their sensor offsets added; zero readings and missing offsets give NULL."""
    r = readings_with_setup(spark, folder)
    c = F.col
    cols = [hydro.offset_pressure(c(f"p_wtr_{n}"), c(f"p_offset_{n}")).alias(f"p_wtr_{n}_cor") for n in S.SENSORS]
    return r.select(*LINE_KEYS, *cols,
                    hydro.offset_pressure(c("p_air_baro"), c("p_offset_a")).alias("p_air_baro_cor"))


def current_pressures(spark: SparkSession, folder: str) -> DataFrame:
    """Loop-current sensors converted to pressure; other sensors' readings unchanged."""
    r = readings_with_setup(spark, folder)
    c = F.col
    cols = [F.when(c(f"pls_m_{n}") == S.MODE_CURRENT,
                   hydro.current_to_pressure(c(f"p_wtr_{n}"), c(f"current_offset_{n}")))
             .otherwise(c(f"p_wtr_{n}")).alias(f"p_{n}") for n in S.SENSORS]
    return r.select(*LINE_KEYS, *cols)


def sensor_levels(spark: SparkSession, folder: str, legacy_mode2: bool = False) -> DataFrame:
    """Pressure, corrected pressure and water level of each sensor by its own mode."""
    names = [f"p_wtr_{n}" for n in S.SENSORS] + [f"p_wtr_{n}_cor" for n in S.SENSORS] + \
            [f"h_wtr_{n}" for n in S.SENSORS]
    return levels_of_sensors(readings_with_setup(spark, folder), legacy_mode2).select(*LINE_KEYS, *names)


def gauge_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Level of pressure-mode sensors from offset pressure and sensor height, no barometer."""
    r = readings_with_setup(spark, folder)
    c = F.col
    cols = []
    for n in S.SENSORS:
        p_cor = hydro.offset_pressure(c(f"p_wtr_{n}"), c(f"p_offset_{n}"))
        cols.append(F.when(c(f"pls_m_{n}") == S.MODE_PRESSURE,
                           hydro.level_gauge(p_cor, c(f"h_dvr_{n}"))).alias(f"h_{n}"))
    return r.select(*LINE_KEYS, *cols)


# ---- per-file sequences ----------------------------------------------------------------------

def stuck_sensor(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    """Runs of identical consecutive ``p_wtr_1`` readings per file; long runs blanked."""
    r = readings(spark, folder, ["p_wtr_1"])
    out = stuck_runs_blocked(r, ["file_id"], "line_no", "p_wtr_1", threshold)
    return out.select(*LINE_KEYS, "run_len", "p_wtr_1_m")


def repeated_and_late(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: readings at a time already seen on an earlier line, and readings older than
    the newest time on any earlier line (late re-sends), with the largest lag in minutes."""
    r = readings(spark, folder, ["p_wtr_1"]).select("file_id", "line_no", "time")
    r = r.withColumn("_us", F.unix_micros(F.col("time").cast("timestamp")))
    r = running_max_before(r, ["file_id"], "line_no", "_us", "_prev_max")
    late = F.col("_us") < F.col("_prev_max")
    lag_min = F.floor((F.col("_prev_max") - F.col("_us")) / F.lit(60_000_000))
    per_file = r.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("time").alias("_n_times"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, lag_min)), F.lit(0)).cast("long").alias("max_lag_minutes"))
    return per_file.select("file_id", F.col("n_rows").cast("long"),
                           (F.col("n_rows") - F.col("_n_times")).cast("long").alias("n_dup_times"),
                           F.col("n_late").cast("long"), "max_lag_minutes")


def battery_summary(spark: SparkSession, folder: str, limit: float = S.BATTERY_LIMIT) -> DataFrame:
    """Per station: battery readings, those below the limit, and the lowest voltage."""
    r = readings(spark, folder, ["batt_v"]).filter(F.col("batt_v").isNotNull())
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_batt"),
        F.count(F.when(F.col("batt_v") < limit, 1)).cast("long").alias("n_low"),
        F.min("batt_v").alias("min_batt_v"))


def last_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: UTC time of the newest battery reading and its value (NULL if none)."""
    r = readings_utc(spark, folder, ["batt_v"]).filter(F.col("batt_v").isNotNull())
    last = r.groupBy("station_id").agg(F.max(F.struct("time", "batt_v")).alias("_m"))
    stations = T.logger_files(spark, folder).select("station_id").distinct()
    return stations.join(last, "station_id", "left").select(
        "station_id", F.col("_m.time").alias("last_time"), F.col("_m.batt_v").alias("last_value"))


def file_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files of one station whose UTC time ranges overlap (touching ends count).

    An overlap starts where the later-starting file of the pair starts, a moment the
    other file's range covers.  So each file is matched, by station and its start
    day only, against the days covered by the other files' ranges: every
    overlapping pair is found exactly once and no station ever forms all its pairs.
    ``file_a`` is the file with the lower priority number and wins the overlap.
    """
    r = readings_utc(spark, folder, ["batt_v"])
    ranges = r.groupBy("station_id", "file_id").agg(F.min("time").alias("t0"), F.max("time").alias("t1"))
    ranges = ranges.join(T.logger_files(spark, folder).select("file_id", "priority"), "file_id")
    covered = ranges.select("*", F.explode(F.sequence(F.to_date("t0"), F.to_date("t1"))).alias("_day"))
    starting = ranges.withColumn("_day", F.to_date("t0"))

    def side(df, p):
        return df.select(*[F.col(c).alias(f"{p}_{c}") for c in df.columns])

    def pairs(later, earlier, later_is_a):
        a, b = ("l", "e") if later_is_a else ("e", "l")
        j = side(later, "l").join(side(earlier, "e"), (F.col("l_station_id") == F.col("e_station_id"))
                                  & (F.col("l__day") == F.col("e__day")))
        # Ties in start time go to the branch where the later file is file_b.
        starts_later = (F.col("l_t0") > F.col("e_t0")) if later_is_a else (F.col("l_t0") >= F.col("e_t0"))
        j = j.filter(starts_later & (F.col("l_t0") <= F.col("e_t1"))
                     & (F.col(f"{a}_priority") < F.col(f"{b}_priority")))
        return j.select(F.col("l_station_id").alias("station_id"), F.col(f"{a}_file_id").alias("file_a"),
                        F.col(f"{b}_file_id").alias("file_b"), F.col(f"{a}_t0").alias("a_t0"),
                        F.col(f"{a}_t1").alias("a_t1"), F.col(f"{b}_t0").alias("b_t0"), F.col(f"{b}_t1").alias("b_t1"))

    found = pairs(starting, covered, True).unionByName(pairs(starting, covered, False))
    secs = (F.unix_micros(F.least("a_t1", "b_t1").cast("timestamp"))
            - F.unix_micros(F.greatest("a_t0", "b_t0").cast("timestamp"))) / F.lit(3.6e9)
    return found.select("station_id", "file_a", "file_b", secs.alias("overlap_hours"),
                        F.col("file_a").alias("winner"))


# ---- bins and grids ------------------------------------------------------------------------

BIN_VARIABLES = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_air", "precip_cum", "batt_v"]


def file_bin_means(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Mean per file and time bin of UTC readings; empty bins between a file's first and
    last bin are NULL rows."""
    r = readings_utc(spark, folder, BIN_VARIABLES)
    out = resample_with_gaps(r, ["station_id", "file_id"], BIN_VARIABLES, step)
    return out.select("station_id", "file_id", "time", *BIN_VARIABLES)


def file_grid(spark: SparkSession, folder: str, step: int = 10) -> DataFrame:
    """Every bin of each file from its first to its last, with whether the bin holds a reading."""
    r = readings_utc(spark, folder, ["batt_v"])
    grid = resample_with_gaps(r, ["file_id"], [], step, extra_aggs=[F.count(F.lit(1)).alias("n")])
    return grid.select("file_id", "time", F.col("n").isNotNull().alias("has_data"))


MANY_VARIABLES = ["p_wtr_1", "t_air", "batt_v"]


def file_bin_means_many(spark: SparkSession, folder: str, steps: tuple[int, ...] = (10, 60, 1440)) -> DataFrame:
    """Bin means at several steps from a single read: each reading is tagged with its bin at
    every step and one aggregate computes all steps (daily means are means of readings)."""
    r = readings_utc(spark, folder, MANY_VARIABLES)
    tags = F.array(*[F.struct(F.lit(f"{s}min").alias("resolution"), F.lit(s).alias("step"),
                              floor_minutes(F.col("time"), s).alias("bin")) for s in steps])
    r = r.select("station_id", "file_id", *MANY_VARIABLES, F.explode(tags).alias("_tag"))
    keys = ["resolution", "step", "station_id", "file_id"]
    r = r.select(F.col("_tag.resolution").alias("resolution"), F.col("_tag.step").alias("step"), "station_id", "file_id",
                 F.col("_tag.bin").alias("time"), *MANY_VARIABLES)
    out = with_gaps(r, keys, F.col("step"), [F.avg(v).alias(v) for v in MANY_VARIABLES])
    return out.select("resolution", "station_id", "file_id", "time", *MANY_VARIABLES)


def combined_hourly(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Hourly means per file folded into one series per station by file priority."""
    r = readings_utc(spark, folder, BIN_VARIABLES)
    means = bin_means(r, ["station_id", "file_id"], BIN_VARIABLES, step)
    means = means.join(T.logger_files(spark, folder).select("file_id", "priority"), "file_id")
    out = priority_combine(means, ["station_id", "time"], BIN_VARIABLES, F.col("priority"))
    return out.select("station_id", "time", *BIN_VARIABLES)


UNCORRECTED_VARIABLES = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_air", "p_air_baro", "precip_cum", "batt_v"]


def segment_combine(rs: DataFrame, files: DataFrame, step: int, variables: list[str]) -> DataFrame:
    """Uncorrected per-segment bin means combined by (priority, valid_from) at one step."""
    return segment_levels(rs, files, [step], variables, corrected=False).drop("resolution")


def level1_uncorrected(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Level 1 without corrections: parsed numbers, UTC shift, grid and priority combine only."""
    rs = readings_with_setup(spark, folder, UNCORRECTED_VARIABLES)
    out = segment_combine(rs, T.logger_files(spark, folder), step, UNCORRECTED_VARIABLES)
    return out.select("station_id", "time", *UNCORRECTED_VARIABLES)


def barometric_level(spark: SparkSession, folder: str, step: int = 60) -> DataFrame:
    """Level of sensor 1 compensated by the barometer, from hourly means of offset pressures.

    The difference must exceed 5 hPa; the level is computed after the hourly mean.
    """
    rs = readings_with_setup(spark, folder, ["p_wtr_1", "p_air_baro"])
    c = F.col
    rs = rs.withColumns({
        "p_wtr_1_cor": hydro.offset_pressure(c("p_wtr_1"), c("p_offset_1")),
        "p_air_baro_cor": hydro.offset_pressure(c("p_air_baro"), c("p_offset_a")),
    })
    rs = rs.withColumn("h_dvr_1", hydro.height_with_pressure(c("p_wtr_1_cor"), c("h_dvr_1")))
    out = segment_combine(rs, T.logger_files(spark, folder), step, ["p_wtr_1_cor", "p_air_baro_cor", "h_dvr_1"])
    out = out.filter(c("p_wtr_1_cor").isNotNull() & c("p_air_baro_cor").isNotNull())
    d, h = hydro.level_baro(c("p_wtr_1_cor"), c("p_air_baro_cor"), c("h_dvr_1"))
    return out.select("station_id", "time", d.alias("d"), h.alias("h_wtr_1"))


def station_battery_health(spark: SparkSession, folder: str, limit: float = S.BATTERY_LIMIT) -> DataFrame:
    """Per station from 10-minute uncorrected level 1: last battery time and voltage, and the
    share of steps below the limit."""
    l1 = level1_uncorrected(spark, folder, 10).filter(F.col("batt_v").isNotNull())
    agg = l1.groupBy("station_id").agg(
        F.max(F.struct("time", "batt_v")).alias("_m"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count(F.when(F.col("batt_v") < limit, 1)).alias("n_low"))
    stations = T.logger_files(spark, folder).select("station_id").distinct()
    j = stations.join(agg, "station_id", "left")
    n = F.coalesce(F.col("n_steps"), F.lit(0)).cast("long")
    low = F.coalesce(F.col("n_low"), F.lit(0)).cast("long")
    return j.select("station_id", F.col("_m.time").alias("last_time"), F.col("_m.batt_v").alias("last_batt_v"),
                    n.alias("n_steps"), low.alias("n_low"),
                    F.when(n > 0, low / n).alias("low_share"))


# ---- reference SQL (DuckDB dialect), stated independently of the Spark plans ----------------

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _value_sql(v: str) -> str:
    raw = f"trim(fields[list_position(cols, '{v}')], {_WS})"
    return (f"CASE WHEN list_position(cols, '{v}') IS NOT NULL AND regexp_full_match({raw}, {_NUM}) "
            f"AND NOT list_contains(nd_text, {raw}) "
            f"AND NOT coalesce(list_contains(nd_num, TRY_CAST({raw} AS DOUBLE)), false) "
            f"THEN TRY_CAST({raw} AS DOUBLE) END AS {v}")


LINE_CLASSES_SQL = f"""
WITH f AS (
  SELECT file_id, lower(file_format) AS fmt, skiprows, columns, columns_new,
         last_good_data_line - skiprows AS cap,
         list_transform(nodata, lambda x: trim(x, {_WS})) AS nd_text,
         list_filter(list_transform(nodata, lambda x: CASE WHEN regexp_full_match(trim(x, {_WS}), {_NUM})
                                                     THEN TRY_CAST(trim(x, {_WS}) AS DOUBLE) END),
                     lambda x: x IS NOT NULL) AS nd_num
  FROM logger_files),
k AS (
  SELECT l.station_id, l.file_id, l.line_no, l.line, f.* EXCLUDE (file_id),
         split_part(l.line, '#', 1) AS content,
         CASE WHEN l.line_no <= f.skiprows THEN 'header'
              WHEN trim(split_part(l.line, '#', 1), {_WS}) = '' AND contains(l.line, '#') THEN 'comment'
              WHEN trim(split_part(l.line, '#', 1), {_WS}) = '' THEN 'blank'
              ELSE 'data' END AS kind0
  FROM logger_lines l JOIN f USING (file_id)),
o AS (
  SELECT *, sum(CASE WHEN kind0 = 'data' THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
  FROM k),
s AS (
  SELECT *, CASE WHEN kind0 = 'data' AND cap IS NOT NULL AND ord > cap THEN 'capped' ELSE kind0 END AS kind1,
         string_split(content, CASE fmt WHEN 'tx' THEN ',' WHEN 'csv' THEN ';' ELSE '       ' END) AS fields
  FROM o),
c AS (
  SELECT *, CASE WHEN columns_new IS NOT NULL AND len(fields) = len(columns_new) THEN columns_new
                 WHEN len(fields) <= len(columns) THEN columns END AS cols,
         CASE WHEN columns_new IS NOT NULL AND len(fields) = len(columns_new) THEN 'new'
              WHEN len(fields) <= len(columns) THEN 'old' END AS layout
  FROM s),
t AS (
  SELECT *, coalesce(
      try_strptime(trim(fields[1], {_WS}), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim(fields[1], {_WS}), '%Y-%m-%dT%H:%M:%S'),
      CASE WHEN regexp_full_match(trim(fields[1], {_WS}), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]')
           THEN try_strptime(left(trim(fields[1], {_WS}), 19), '%Y/%m/%d %H:%M:%S') END) AS time
  FROM c)
SELECT *, CASE WHEN kind1 <> 'data' THEN kind1 WHEN cols IS NULL OR time IS NULL THEN 'rejected'
               ELSE 'data' END AS kind
FROM t
"""

LEVEL0_SQL = ("WITH lc AS (" + LINE_CLASSES_SQL + ")\nSELECT station_id, file_id, line_no, time, "
              + ", ".join(_value_sql(v) for v in S.READING_VARIABLES) + " FROM lc WHERE kind = 'data'")

LINE_OUTCOMES_SQL = ("WITH lc AS (" + LINE_CLASSES_SQL + ")\nSELECT file_id, "
                     + ", ".join(f"count(*) FILTER (WHERE kind = '{k}') AS n_{k}"
                                 for k in ["header", "comment", "blank", "capped", "rejected", "data"])
                     + " FROM lc GROUP BY file_id")

_SETUP_JOIN = """
  JOIN (SELECT *,
          dh_bolt_1 - dh_diver_1 - dh_0 AS h_dvr_1,
          CASE WHEN dh_bolt_2 IS NULL AND dh_diver_2 IS NULL THEN dh_bolt_3 - dh_diver_3 - dh_0
               ELSE dh_bolt_2 - dh_diver_2 - dh_0 END AS h_dvr_2,
          dh_bolt_3 - dh_diver_3 - dh_0 AS h_dvr_3
        FROM sensor_setup) s
    ON s.file_id = r.file_id AND (s.valid_from IS NULL OR s.valid_from <= r.time)
   AND (s.valid_to IS NULL OR r.time < s.valid_to)"""

NULL_SENTINELS_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT file_id, line_no, "
                      + ", ".join(f"CASE WHEN {c} <> 0 THEN {c} END AS {c}"
                                  for c in ["p_wtr_1", "p_wtr_2", "p_wtr_3", "p_air_baro"]) + " FROM r")

SETUP_OF_READINGS_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT r.file_id, r.line_no, r.time, s.setup_id FROM r"
                         + _SETUP_JOIN)

UTC_TIMES_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT r.file_id, r.line_no, r.time, "
                 "r.time + to_hours(s.utc_offset) AS time_utc FROM r" + _SETUP_JOIN)

OFFSET_PRESSURES_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT r.file_id, r.line_no, "
                        + ", ".join(f"CASE WHEN r.p_wtr_{n} <> 0 THEN r.p_wtr_{n} + s.p_offset_{n} END AS p_wtr_{n}_cor"
                                    for n in S.SENSORS)
                        + ", CASE WHEN r.p_air_baro <> 0 THEN r.p_air_baro + s.p_offset_a END AS p_air_baro_cor FROM r"
                        + _SETUP_JOIN)

CURRENT_PRESSURES_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT r.file_id, r.line_no, "
                         + ", ".join(f"CASE WHEN s.pls_m_{n} = 'current' THEN 125 * (r.p_wtr_{n} - s.current_offset_{n}) - 500 "
                                     f"ELSE r.p_wtr_{n} END AS p_{n}" for n in S.SENSORS) + " FROM r" + _SETUP_JOIN)

GAUGE_LEVELS_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT r.file_id, r.line_no, "
                    + ", ".join(f"CASE WHEN s.pls_m_{n} = 'pressure' AND r.p_wtr_{n} <> 0 "
                                f"THEN s.h_dvr_{n} + (r.p_wtr_{n} + s.p_offset_{n}) / 98.2 END AS h_{n}"
                                for n in S.SENSORS) + " FROM r" + _SETUP_JOIN)


def _mode_level_sql(n: int) -> str:
    p = f"CASE WHEN s.pls_m_{n} = 'current' THEN 125 * (r.p_wtr_{n} - s.current_offset_{n}) - 500 ELSE r.p_wtr_{n} END"
    cor = (f"CASE WHEN s.pls_m_{n} IN ('current', 'pressure') AND ({p}) <> 0 AND ({p}) + s.p_offset_{n} <> 1450.0 "
           f"THEN ({p}) + s.p_offset_{n} END")
    h = (f"CASE WHEN s.pls_m_{n} IN ('current', 'pressure') THEN s.h_dvr_{n} + ({cor}) / 98.2 "
         f"WHEN s.pls_m_{n} = 'centimeter' THEN r.p_wtr_{n} / 100 WHEN s.pls_m_{n} = 'meter' THEN r.p_wtr_{n} END")
    if n == 1:
        h = f"CASE WHEN s.h_offset_1 IS NOT NULL THEN ({h}) + s.h_offset_1 ELSE ({h}) END"
    return f"{p} AS p_wtr_{n}, {cor} AS p_wtr_{n}_cor, {h} AS h_wtr_{n}"


SENSOR_LEVELS_SQL = ("WITH r AS (" + LEVEL0_SQL + "),\nm AS (SELECT r.file_id, r.line_no, "
                     + ", ".join(_mode_level_sql(n) for n in S.SENSORS) + " FROM r" + _SETUP_JOIN + ")\n"
                     "SELECT file_id, line_no, p_wtr_1, p_wtr_2, p_wtr_3, p_wtr_1_cor, p_wtr_2_cor, p_wtr_3_cor, "
                     "h_wtr_1, h_wtr_2, h_wtr_3 FROM m")

BATTERY_SUMMARY_SQL = ("WITH r AS (" + LEVEL0_SQL + ")\nSELECT station_id, count(*) AS n_batt, "
                       "count(*) FILTER (WHERE batt_v < 11.5) AS n_low, min(batt_v) AS min_batt_v "
                       "FROM r WHERE batt_v IS NOT NULL GROUP BY station_id")

REPEATED_AND_LATE_SQL = ("WITH r AS (" + LEVEL0_SQL + "),\n"
                         "w AS (SELECT file_id, line_no, time, max(time) OVER (PARTITION BY file_id ORDER BY line_no "
                         "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)\n"
                         "SELECT file_id, count(*) AS n_rows, count(*) - count(DISTINCT time) AS n_dup_times, "
                         "count(*) FILTER (WHERE time < prev_max) AS n_late, "
                         "coalesce(max(floor(epoch(prev_max - time) / 60)) FILTER (WHERE time < prev_max), 0)::BIGINT "
                         "AS max_lag_minutes FROM w GROUP BY file_id")

STUCK_SENSOR_SQL = ("WITH r AS (" + LEVEL0_SQL + "),\n"
                    "g AS (SELECT file_id, line_no, p_wtr_1, CASE WHEN p_wtr_1 IS NOT NULL AND "
                    "lag(p_wtr_1) OVER (PARTITION BY file_id ORDER BY line_no) = p_wtr_1 THEN 0 ELSE 1 END AS brk FROM r),\n"
                    "i AS (SELECT *, sum(brk) OVER (PARTITION BY file_id ORDER BY line_no "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM g),\n"
                    "n AS (SELECT *, count(*) OVER (PARTITION BY file_id, island) AS run_len FROM i)\n"
                    "SELECT file_id, line_no, run_len, CASE WHEN p_wtr_1 IS NOT NULL AND run_len >= 5 THEN NULL "
                    "ELSE p_wtr_1 END AS p_wtr_1_m FROM n")

SENSOR_HEIGHTS_SQL = """
SELECT setup_id, dh_bolt_1 - dh_diver_1 - dh_0 AS h_dvr_1,
       CASE WHEN dh_bolt_2 IS NULL AND dh_diver_2 IS NULL THEN dh_bolt_3 - dh_diver_3 - dh_0
            ELSE dh_bolt_2 - dh_diver_2 - dh_0 END AS h_dvr_2,
       dh_bolt_3 - dh_diver_3 - dh_0 AS h_dvr_3
FROM sensor_setup
"""

_UTC_READINGS = ("WITH r AS (" + LEVEL0_SQL + "),\nu AS (SELECT r.* EXCLUDE (time), r.time + to_hours(s.utc_offset) AS time, "
                 "s.setup_id, s.valid_from FROM r" + _SETUP_JOIN + ")")

FILE_BIN_MEANS_SQL = (_UTC_READINGS + ",\nm AS (SELECT station_id, file_id, time_bucket(INTERVAL 60 MINUTE, time) AS time, "
                      + ", ".join(f"avg({v}) AS {v}" for v in BIN_VARIABLES) + " FROM u GROUP BY ALL),\n"
                      "b AS (SELECT station_id, file_id, min(time) AS lo, max(time) AS hi FROM m GROUP BY 1, 2),\n"
                      "g AS (SELECT station_id, file_id, unnest(generate_series(lo, hi, INTERVAL 60 MINUTE)) AS time FROM b)\n"
                      "SELECT g.station_id, g.file_id, g.time, " + ", ".join(f"m.{v}" for v in BIN_VARIABLES)
                      + " FROM g LEFT JOIN m USING (file_id, time)")

COMBINED_HOURLY_SQL = (_UTC_READINGS + ",\nm AS (SELECT u.station_id, u.file_id, f.priority, "
                       "time_bucket(INTERVAL 60 MINUTE, time) AS time, "
                       + ", ".join(f"avg({v}) AS {v}" for v in BIN_VARIABLES)
                       + " FROM u JOIN logger_files f USING (file_id) GROUP BY ALL)\n"
                       "SELECT station_id, time, "
                       + ", ".join(f"arg_min({v}, priority) FILTER (WHERE {v} IS NOT NULL) AS {v}" for v in BIN_VARIABLES)
                       + " FROM m GROUP BY station_id, time")

LAST_BATTERY_SQL = (_UTC_READINGS + ",\nb AS (SELECT station_id, max(time) AS last_time FROM u WHERE batt_v IS NOT NULL GROUP BY 1)\n"
                    "SELECT s.station_id, b.last_time, (SELECT max(batt_v) FROM u WHERE u.station_id = s.station_id "
                    "AND u.time = b.last_time) AS last_value "
                    "FROM (SELECT DISTINCT station_id FROM logger_files) s LEFT JOIN b USING (station_id)")

FILE_OVERLAPS_SQL = ("WITH u AS (" + UTC_TIMES_SQL + "),\n"
                     "g AS (SELECT f.station_id, u.file_id, f.priority, min(u.time_utc) AS t0, max(u.time_utc) AS t1\n"
                     "      FROM u JOIN logger_files f USING (file_id) GROUP BY 1, 2, 3)\n"
                     "SELECT a.station_id, a.file_id AS file_a, b.file_id AS file_b,\n"
                     "       epoch(least(a.t1, b.t1) - greatest(a.t0, b.t0)) / 3600.0 AS overlap_hours, a.file_id AS winner\n"
                     "FROM g a JOIN g b ON a.station_id = b.station_id AND a.priority < b.priority\n"
                     " AND a.t0 <= b.t1 AND b.t0 <= a.t1")
