"""Per-file configuration as key/value pairs, with global defaults merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.sources import tables as T

REQUIRED_KEYS = ["columns", "station_id", "format", "skiprows"]
# How a file is read that does not say so itself.  Columns and sensor constants have no common value.
READING_DEFAULTS = {"format": "tx", "skiprows": "0", "nodata": '["NAN"]', "utc_offset": "0"}


def sections_from_tables(files: DataFrame, setup: DataFrame) -> DataFrame:
    """Per-file settings as (file_id, key, value) text pairs; a key with no value is absent."""
    f = files.select("file_id", F.to_json("columns").alias("columns"), "station_id",
                     F.col("file_format").alias("format"), F.col("skiprows").cast("string").alias("skiprows"),
                     F.to_json("nodata").alias("nodata"),
                     F.col("last_good_data_line").cast("string").alias("last_good_data_line"))
    keys = [c for c in f.columns if c != "file_id"]
    a = f.unpivot(["file_id"], keys, "key", "value")
    s_keys = [c for c in setup.columns if c not in ("file_id", "setup_id", "valid_from", "valid_to")]
    first_period = Window.partitionBy("file_id").orderBy(F.col("valid_from").asc_nulls_first())
    s = (setup.withColumn("_r", F.row_number().over(first_period)).filter("_r = 1")
              .select("file_id", *[F.col(k).cast("string").alias(k) for k in s_keys]))
    b = s.unpivot(["file_id"], s_keys, "key", "value")
    return a.unionByName(b).filter(F.col("value").isNotNull())


def effective_setup(sections: DataFrame, globals_: dict[str, str], file_ids: DataFrame) -> DataFrame:
    """Section values win; a global key fills every file that lacks it.

    ``globals_`` is the global section (one value per configuration key).  Returns
    (file_id, key, value, source) with source 'section' or 'global'.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in sorted(globals_.items())])
    inherited = file_ids.select("file_id", F.explode(pairs).alias("_g")).select(
        "file_id", "_g.key", "_g.value")
    both = (sections.withColumn("source", F.lit("section")).withColumn("_p", F.lit(0))
            .unionByName(inherited.withColumn("source", F.lit("global")).withColumn("_p", F.lit(1))))
    return (both.groupBy("file_id", "key")
                .agg(F.min_by(F.struct("value", "source"), "_p").alias("_w"))
                .select("file_id", "key", F.col("_w.value").alias("value"), F.col("_w.source").alias("source")))


def missing_required(effective: DataFrame, file_ids: DataFrame) -> DataFrame:
    """(file_id, key) for every required key a file still lacks after the merge."""
    need = file_ids.select("file_id", F.explode(F.array(*[F.lit(k) for k in REQUIRED_KEYS])).alias("key"))
    return need.join(effective.select("file_id", "key"), ["file_id", "key"], "left_anti")


def effective_setup_table(spark: SparkSession, folder: str, global_section: dict[str, str] | None = None) -> DataFrame:
    """Effective per-file settings: file values where set, else those of ``global_section``
    (``READING_DEFAULTS`` unless given)."""
    files, setup = T.logger_files(spark, folder), T.sensor_setup(spark, folder)
    sections = sections_from_tables(files, setup)
    return effective_setup(sections, READING_DEFAULTS if global_section is None else global_section, files.select("file_id"))
