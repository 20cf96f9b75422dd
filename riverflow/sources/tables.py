"""Access to the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs wrote to ``path``; empty if there was none yet.

    The stated schema keeps partition columns in their type and lets a folder without rows be read.
    """
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def logger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines, the largest table.

    A table stored as one Parquet row group scans as one task.  For such a table set
    ``spark.riverflow.scanPartitions`` to deal its lines out to that many tasks; it is
    unset by default, since it shuffles the table.
    """
    lines = read_table(spark, folder, "logger_lines")
    partitions = spark.conf.get("spark.riverflow.scanPartitions", None)
    return lines.repartition(int(partitions)) if partitions else lines


def logger_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logger_files")


def sensor_setup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_setup")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def met_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "met_hourly")


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_flags")


def published_series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_series")


def variable_meta(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "variable_meta")


def report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_columns")
