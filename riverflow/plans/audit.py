"""Check of all file settings before a run: faults that would silently lose data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.operators.setup import sensor_heights
from riverflow.sources import tables as T

MODES = (S.MODE_PRESSURE, S.MODE_CURRENT, S.MODE_CENTIMETER, S.MODE_METER)


def _fault(name: str, sensor: int | None, found: Column) -> Column:
    return F.when(found, F.struct(F.lit(name).alias("fault"), F.lit(sensor).cast("int").alias("sensor")))


def _file_faults(lines: DataFrame, files: DataFrame, setup: DataFrame) -> DataFrame:
    arrived = lines.select("file_id").distinct()
    no_time = F.coalesce(F.get("columns", 0) != "time", F.lit(True))
    parts = {"unlisted": arrived.join(files, "file_id", "left_anti"),
             "no_lines": files.join(arrived, "file_id", "left_anti"),
             "no_setup": files.join(setup, "file_id", "left_anti"),
             "no_time": files.filter(no_time)}
    found = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("fault"), "file_id", F.lit(None).cast("bigint").alias("setup_id"),
                           F.lit(None).cast("int").alias("sensor"))
        found = part if found is None else found.unionByName(part)
    return found


def _overlaps(setup: DataFrame) -> DataFrame:
    """Periods that share a moment with another period of their file; missing bounds are open."""
    other = setup.select("file_id", F.col("setup_id").alias("other"), F.col("valid_from").alias("since"),
                         F.col("valid_to").alias("until"))
    begin, end = F.greatest("valid_from", "since"), F.least("valid_to", "until")
    return setup.join(other, "file_id").filter((F.col("setup_id") != F.col("other")) & F.coalesce(begin < end, F.lit(True))) \
        .select(F.lit("overlap").alias("fault"), "file_id", "setup_id", F.lit(None).cast("int").alias("sensor"))


def _sensor_faults(files: DataFrame, setup: DataFrame) -> DataFrame:
    names = F.concat("columns", F.coalesce("columns_new", F.array().cast("array<string>")))
    rows = sensor_heights(setup).join(files.select("file_id", names.alias("names")), "file_id")
    faults = [_fault("no_offset", 0, F.array_contains("names", "p_air_baro") & F.col("p_offset_a").isNull())]
    for n in S.SENSORS:
        used, mode = F.array_contains("names", f"p_wtr_{n}"), F.col(f"pls_m_{n}")
        no_offset = F.col(f"p_offset_{n}").isNull() | ((mode == S.MODE_CURRENT) & F.col(f"current_offset_{n}").isNull())
        by_pressure = used & mode.isin(S.MODE_PRESSURE, S.MODE_CURRENT)
        faults += [_fault("bad_mode", n, used & ~F.coalesce(mode.isin(*MODES), F.lit(False))),
                   _fault("no_height", n, by_pressure & F.col(f"h_dvr_{n}").isNull()),
                   _fault("no_offset", n, by_pressure & no_offset)]
    return rows.select("file_id", "setup_id", F.explode(F.array_compact(F.array(*faults))).alias("f")) \
        .select("f.fault", "file_id", "setup_id", "f.sensor")


def setup_faults(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """One row per distinct fault ``(fault, file_id, setup_id, sensor)``; ``fail`` stops the run if there is any."""
    files, setup = T.logger_files(spark, folder), T.sensor_setup(spark, folder)
    found = _file_faults(T.read_table(spark, folder, "logger_lines"), files, setup) \
        .unionByName(_overlaps(setup)).unionByName(_sensor_faults(files, setup)).distinct()
    if fail and not found.isEmpty():
        raise ValueError(f"faulty settings, first: {found.first().asDict()}")
    return found
