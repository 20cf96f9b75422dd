"""Streaming jobs over the raw-line table of a data folder, run until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverflow.session import scratch_path
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags
from riverflow.plans.incremental import Inputs
from riverflow.streaming import live, season
from riverflow.streaming.ingest import (closed_and_open_hours, run_hourly_stream, run_status_stream,
                                        station_status)


def stream_hourly(spark: SparkSession, folder: str, lag_hours: int = 48) -> DataFrame:
    """Hourly means per station and file from the line stream (closed hours, then the rest
    once the input has ended)."""
    state = scratch_path(spark, "hourly-stream")
    run_hourly_stream(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder), T.sensor_setup(spark, folder), state,
                      lag_hours, max_files_per_trigger=None)
    return closed_and_open_hours(spark, state)


def stream_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: newest battery reading and number of data lines, from the line stream."""
    state = scratch_path(spark, "status-stream")
    files = T.logger_files(spark, folder)
    run_status_stream(spark, T.read_table(spark, folder, "logger_lines"), files, T.sensor_setup(spark, folder), state,
                      max_files_per_trigger=None)
    return station_status(spark, state, files)


def stream_live_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Level and discharge per station and hour, kept current by the line stream."""
    state = scratch_path(spark, "live-discharge")
    live.run_live_discharge(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder),
                            T.sensor_setup(spark, folder), parse_flags(T.quality_flags(spark, folder)),
                            T.stations(spark, folder), state, max_files_per_trigger=None)
    return live.live_discharge(spark, state)


def stream_late_lines(spark: SparkSession, folder: str, lag_hours: float = 48) -> DataFrame:
    """Per file, the lines that a stream ignores because they arrive more than ``lag_hours`` late."""
    state = scratch_path(spark, "late-lines")
    live.run_late_lines(spark, T.logger_lines(spark, folder), T.logger_files(spark, folder),
                        T.sensor_setup(spark, folder), T.read_table(spark, folder, "line_arrivals"), state, lag_hours,
                        max_files_per_trigger=None)
    return live.late_files(spark, state)


def stream_season_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled and extended discharge and the running season volume, kept current by the line stream."""
    state = scratch_path(spark, "season-volume")
    season.run_season_volume(spark, T.read_table(spark, folder, "logger_lines"), Inputs.of_folder(spark, folder), state,
                             max_files_per_trigger=None)
    return season.season_volume(spark, state)
