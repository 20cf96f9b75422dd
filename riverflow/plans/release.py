"""The next product release: built from the current level 3 and compared with the last published one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.plans import tx
from riverflow.session import scratch_path
from riverflow.sinks.files import write_partitioned_parquet
from riverflow.sources import tables as T

KEYS = ["station_id", "time"]
NEXT_RELEASE = "2026.1"


def _with_values(release: DataFrame) -> DataFrame:
    return release.filter(F.col("h_wtr_comb").isNotNull() | F.col("q_wtr_ext").isNotNull())


def release_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Level and discharge of every station and hour; measured discharge where there is no extended one."""
    level3 = tx.tx_level3_table(spark, folder)
    return _with_values(level3.select(*KEYS, "h_wtr_comb", F.coalesce("q_wtr_ext", "q_wtr_comb").alias("q_wtr_ext")))


def last_release(published: DataFrame, name: str) -> DataFrame:
    """Rows of the release with the greatest name, ``name`` itself excluded."""
    others = published.filter(F.col("release") != name)
    newest = others.agg(F.max("release").alias("release"))
    return _with_values(others.join(F.broadcast(newest), "release").drop("release"))  # newest is one row


def changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Every station and hour of either release with both values and whether it was added, removed or kept."""
    sides = [d.select(*KEYS, F.col("h_wtr_comb").alias(f"h_{side}"), F.col("q_wtr_ext").alias(f"q_{side}"),
                      F.lit(True).alias(f"in_{side}")) for side, d in (("new", new), ("old", old))]
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").otherwise("kept")
    return sides[0].join(sides[1], KEYS, "full").select(*KEYS, "h_new", "h_old", "q_new", "q_old", change.alias("change"))


def release_changes(spark: SparkSession, folder: str, name: str = NEXT_RELEASE) -> DataFrame:
    """What release ``name``, built from the current level 3, changes against the last published release."""
    return changes(release_rows(spark, folder), last_release(T.published_series(spark, folder), name))


def publish(rows: DataFrame, path: str, name: str) -> None:
    """Write ``rows`` as release ``name`` of the table at ``path``; other releases stay as they are.

    Nothing is written if a station and time repeats.  A rerun replaces the release.
    """
    repeated = rows.groupBy(*KEYS).count().filter("count > 1")
    if not repeated.isEmpty():
        raise ValueError(f"release {name} repeats a station and time, first: {repeated.first().asDict()}")
    write_partitioned_parquet(rows.withColumn("release", F.lit(name)), path, ["release"])


def write_release(spark: SparkSession, folder: str, out_dir: str, name: str = NEXT_RELEASE) -> DataFrame:
    """Publish release ``name`` under ``out_dir`` and count the added, removed and kept hours per station."""
    stored = scratch_path(spark, "release")
    release_rows(spark, folder).write.parquet(stored)
    rows = spark.read.parquet(stored)
    publish(rows, f"{out_dir}/published_series", name)
    found = changes(rows, last_release(T.published_series(spark, folder), name))
    return found.groupBy("station_id").agg(*[F.count_if(F.col("change") == kind).alias(kind)
                                             for kind in ("added", "removed", "kept")])
