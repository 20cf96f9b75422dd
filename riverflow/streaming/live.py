"""Streams whose result depends neither on the order of the arriving rows nor on their split into batches.

Every batch writes its own partition of the state tables under its batch id and then brings
the results it touches up to date from all batches so far.  A result row is stored again
under the new batch id, and the newest one counts; a batch delivered again after a stop
overwrites its own partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.functions.timefmt import add_hours, floor_minutes
from riverflow.operators.arrivals import with_arrival
from riverflow.operators.blocked import DEFAULT_BLOCK, running_max_before
from riverflow.operators.segments import segment_levels
from riverflow.operators.setup import attach_setup, corrected_readings, sensor_heights, to_utc
from riverflow.plans import tx
from riverflow.plans.readings import ensure_columns
from riverflow.sinks.files import write_partitioned_parquet
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags
from riverflow.sources.logger import (beyond_limit, classify_lines, ingest_readings, last_kept_of_pieces,
                                      readings_from_classified)
from riverflow.streaming.ingest import table_stream

LEVELS = ["h_wtr_1", "h_wtr_2", "h_wtr_3"]
HOUR_KEYS = ["station_id", "month", "hour"]
DISCHARGE = ["h_wtr_comb", "q_wtr_comb", "q_wtr_comb_unc"]
ARRIVED_LINE = ("station_id string, file_id string, line_no bigint, time timestamp_ntz, hour timestamp_ntz, setup_id bigint, "
                "period int, utc_offset int, month date, " + ", ".join(f"{h} double" for h in LEVELS))
# Data lines of one batch in one block of line numbers, for files of which only the first data lines count.
COUNTED = "station_id string, file_id string, block bigint, n bigint, line_nos array<bigint>, hours array<timestamp_ntz>"
LIMIT = "file_id string, cut_line bigint"
LIVE_HOUR = "station_id string, month date, hour timestamp_ntz, n_lines bigint, " + ", ".join(f"{v} double" for v in DISCHARGE)
PIECE = "file_id string, first_line bigint, last_line bigint, received_at timestamp_ntz"
LATE_LINE = "station_id string, file_id string, line_no bigint, time timestamp_ntz, lag_hours double"
FILE_SUMMARY = ("station_id string, file_id string, n_lines bigint, n_late bigint, n_lost bigint, "
                "first_late timestamp_ntz, last_late timestamp_ntz, max_lag_hours double")


def _append(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    write_partitioned_parquet(df.withColumn("batch", F.lit(batch_id).cast("long")), path, ["batch", *(partition_by or [])])


def _until(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of all batches up to ``batch_id``, with their ``batch``."""
    return T.read_written(spark, path, f"{schema}, batch bigint").filter(F.col("batch") <= batch_id)


def _drain(stream: DataFrame, state_dir: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- live discharge --------------------------------------------------------------------------

def run_live_discharge(spark: SparkSession, lines: DataFrame, files: DataFrame, setup: DataFrame, flags: DataFrame,
                       stations: DataFrame, state_dir: str, max_files_per_trigger: int | None = 1) -> None:
    """Keep level and discharge of every station and hour current while lines arrive.

    A new line revises its hour however late it comes.  In a file of which only the first
    data lines count, a line that arrives late can push later lines out, so the hours of
    the lines beyond the limit are revised too.  Data lines are counted once, per file and
    block of line numbers, and the last line that counts is stored per file, so a batch only
    looks at the limits of its own files.  Arrived lines are stored by month, so a batch reads
    the months that it touches.
    """
    heights = sensor_heights(setup)
    unlimited = files.withColumn("last_good_data_line", F.lit(None).cast("long"))
    caps = files.filter("last_good_data_line IS NOT NULL") \
        .select("file_id", (F.col("last_good_data_line") - F.col("skiprows")).cast("long").alias("data_cap"))
    arrived, hours, counted, cuts = [f"{state_dir}/{name}" for name in ("lines", "hours", "counted", "limits")]

    def limits(batch_id: int) -> DataFrame:
        """The cap of every file that has one and, once reached, its last line that counts, as of a batch."""
        newest = _until(spark, cuts, LIMIT, batch_id).groupBy("file_id").agg(F.max_by("cut_line", "batch").alias("cut_line"))
        return caps.join(newest, "file_id", "left")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        levels = corrected_readings(attach_setup(readings_from_classified(classify_lines(batch, unlimited)), heights))
        hour = floor_minutes(add_hours(F.col("time"), F.col("utc_offset")), 60)
        parsed = levels.select("station_id", "file_id", "line_no", "time", hour.alias("hour"), "setup_id", "period",
                               "utc_offset", F.trunc(hour, "month").alias("month"), *LEVELS)
        _append(parsed, arrived, batch_id, ["month"])
        known = _until(spark, arrived, ARRIVED_LINE, batch_id)
        new = known.filter(F.col("batch") == batch_id)
        # Data lines that give no reading still count towards the limit of their file.
        lines_of_capped = classify_lines(batch.join(caps, "file_id", "left_semi"), unlimited) \
            .filter(F.col("kind").isin("data", "rejected")).select("station_id", "file_id", "line_no") \
            .join(new.select("file_id", "line_no", "hour"), ["file_id", "line_no"], "left")
        block = F.floor(F.col("line_no") / DEFAULT_BLOCK).alias("block")
        _append(lines_of_capped.groupBy("station_id", "file_id", block).agg(
            F.count("line_no").alias("n"), F.collect_list("line_no").alias("line_nos"),
            F.collect_set("hour").alias("hours")), counted, batch_id)

        pieces = _until(spark, counted, COUNTED, batch_id)
        of_batch = pieces.join(pieces.filter(F.col("batch") == batch_id).select("file_id").distinct(), "file_id", "left_semi")
        _append(last_kept_of_pieces(of_batch.select("file_id", "block", "n", "line_nos"), caps), cuts, batch_id)
        now, before = limits(batch_id), limits(batch_id - 1).select("file_id", F.col("cut_line").alias("cut_before"))
        moved = now.join(before, "file_id").filter(~F.col("cut_line").eqNullSafe(F.col("cut_before")))
        # Blocks from the new limit up to the earlier one; some of their hours may turn out unchanged.
        pushed_out = of_batch.join(moved, "file_id") \
            .filter((F.col("block") >= F.floor(F.col("cut_line") / DEFAULT_BLOCK))
                    & F.coalesce(F.col("block") <= F.floor(F.col("cut_before") / DEFAULT_BLOCK), F.lit(True))) \
            .select("station_id", F.explode("hours").alias("hour")).withColumn("month", F.trunc("hour", "month"))

        touched = new.select(*HOUR_KEYS).unionByName(pushed_out.select(*HOUR_KEYS)).distinct()
        beyond = beyond_limit(F.col("data_cap"), F.col("line_no"), F.col("cut_line"))
        of_hours = known.join(touched, HOUR_KEYS, "left_semi")
        valid = of_hours.join(now, "file_id", "left").filter(~beyond)
        l1 = segment_levels(valid, files, [60], LEVELS, corrected=False, count_as="n_lines", keep_empty=False)
        l2 = tx.level2_from_level1(ensure_columns(l1.drop("resolution"), tx.LEVEL1_VARIABLES), flags, stations)
        l3 = tx.level3_from_level2(l2, files).withColumnRenamed("time", "hour").withColumn("month", F.trunc("hour", "month"))
        # Hours left without a reading are stored empty, which takes their earlier value back.
        _append(touched.join(l3.select(*HOUR_KEYS, "n_lines", *DISCHARGE), HOUR_KEYS, "left"), hours, batch_id)

    _drain(table_stream(spark, lines, max_files_per_trigger), state_dir, on_batch)


def live_discharge(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest level and discharge of every station and hour that has a level."""
    stored = T.read_written(spark, f"{state_dir}/hours", f"{LIVE_HOUR}, batch bigint")
    newest = stored.groupBy(*HOUR_KEYS).agg(F.max_by(F.struct(*DISCHARGE, "n_lines"), "batch").alias("now"))
    return newest.filter("now.h_wtr_comb IS NOT NULL").select("station_id", F.col("hour").alias("time"), "now.*")


# ---- late lines ------------------------------------------------------------------------------

def lines_with_lag(readings: DataFrame, pieces: DataFrame) -> DataFrame:
    """Readings that arrived, with ``lag_hours``: how far they lie behind the newest time that their
    station had sent before (NULL for the first ones)."""
    arrived = with_arrival(readings, pieces).filter(F.col("received_at").isNotNull())
    receipts = arrived.groupBy("station_id", "received_at").agg(F.max("time").alias("newest"))
    receipts = receipts.withColumn("at", F.unix_seconds(F.col("received_at").cast("timestamp")))
    receipts = running_max_before(receipts, ["station_id"], "at", "newest", "before", block=30 * 86400)
    lag = (F.unix_micros(F.col("before").cast("timestamp")) - F.unix_micros(F.col("time").cast("timestamp"))) / F.lit(3.6e9)
    return (arrived.join(receipts.select("station_id", "received_at", "before"), ["station_id", "received_at"])
            .select("station_id", "file_id", "line_no", "time", lag.alias("lag_hours")))


def late_line_summary(lagging: DataFrame, lag_hours: float) -> DataFrame:
    """Per file with late lines: how many, how many of them bring a time not had otherwise, and the largest lag."""
    late = F.coalesce(F.col("lag_hours") > lag_hours, F.lit(False))
    times = lagging.groupBy("station_id", "file_id", "time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"), F.max("lag_hours").alias("lag"))
    is_late = F.col("late") > 0
    return times.groupBy("station_id", "file_id").agg(
        F.sum("n").alias("n_lines"), F.sum("late").alias("n_late"),
        F.sum(F.when(F.col("late") == F.col("n"), F.col("late")).otherwise(0)).alias("n_lost"),
        F.min(F.when(is_late, F.col("time"))).alias("first_late"), F.max(F.when(is_late, F.col("time"))).alias("last_late"),
        F.max("lag").alias("max_lag_hours")).filter("n_late > 0")


def run_late_lines(spark: SparkSession, lines: DataFrame, files: DataFrame, setup: DataFrame, arrivals: DataFrame,
                   state_dir: str, lag_hours: float = 48, max_files_per_trigger: int | None = 1) -> None:
    """Audit the lines that arrive more than ``lag_hours`` behind their station, as pieces of files come in.

    The files are parsed once, into a table by station; each batch of pieces then reads only
    the stations that it touches.
    """
    readings, pieces = f"{state_dir}/readings", f"{state_dir}/pieces"
    utc = to_utc(attach_setup(ingest_readings(lines, files, []), sensor_heights(setup)))
    write_partitioned_parquet(utc.select("station_id", "file_id", "line_no", "time"), readings, ["station_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _append(batch.select("file_id", "first_line", "last_line", "received_at"), pieces, batch_id)
        known = _until(spark, pieces, PIECE, batch_id)
        touched = files.join(known.filter(F.col("batch") == batch_id), "file_id", "left_semi").select("station_id").distinct()
        stored = T.read_written(spark, readings, "station_id string, file_id string, line_no bigint, time timestamp_ntz")
        _append(touched, f"{state_dir}/touched", batch_id)
        lagging = lines_with_lag(stored.join(touched, "station_id", "left_semi"), known.drop("batch")).persist()
        _append(lagging.filter(F.col("lag_hours") > lag_hours), f"{state_dir}/late_lines", batch_id)
        _append(late_line_summary(lagging, lag_hours), f"{state_dir}/late_files", batch_id)
        lagging.unpersist()

    _drain(table_stream(spark, arrivals, max_files_per_trigger), state_dir, on_batch)


def _newest_of_station(spark: SparkSession, state_dir: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` from the last batch that touched their station."""
    newest = T.read_written(spark, f"{state_dir}/touched", "station_id string, batch bigint") \
        .groupBy("station_id").agg(F.max("batch").alias("batch"))
    return T.read_written(spark, f"{state_dir}/{table}", f"{schema}, batch bigint") \
        .join(newest, ["station_id", "batch"]).drop("batch")


def late_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every late line with its lag."""
    return _newest_of_station(spark, state_dir, "late_lines", LATE_LINE)


def late_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary of every file with late lines."""
    return _newest_of_station(spark, state_dir, "late_files", FILE_SUMMARY)
