"""Streaming ingest of raw lines: hourly means appended as hours close, and station status.

Lines are read with ``readStream`` and handled per micro-batch (``foreachBatch``).
Per-batch state is kept as small versioned tables under the stream's state folder,
each written under the batch id, so a batch replayed after a restart overwrites its
own output and reads the state of the batches before it: no loss, no duplicates.

* data lines per file so far: the data-line cap of a file still holds when its
  lines arrive over several batches (lines of a file arrive in line order);
* newest UTC time per station: a reading more than ``lag_hours`` older than the
  newest time of its station is late and ignored, and an hour is closed (final) once
  the station's newest time is ``lag_hours`` past its end.  A per-station mark is
  used because stations report from different periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.functions.timefmt import floor_minutes
from riverflow.operators.setup import attach_setup, sensor_heights, to_utc
from riverflow.sinks.files import write_partitioned_parquet
from riverflow.sources import tables as T
from riverflow.sources.logger import classify_lines, readings_from_classified

HOURLY_VARIABLES = ["p_wtr_1", "t_air", "batt_v"]
HOURLY_COLUMNS = ["station_id", "file_id", "time", *HOURLY_VARIABLES, "n"]
BATCH_BYTES = 1 << 30
MARK_SCHEMA = "station_id string, newest timestamp_ntz"
READING_SCHEMA = "station_id string, file_id string, time timestamp_ntz, " + \
    ", ".join(f"{v} double" for v in HOURLY_VARIABLES)


def _latest(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """State written by the newest batch before ``batch_id`` (empty if none)."""
    d = T.read_written(spark, path, f"{schema}, batch bigint")
    last = d.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return d.filter(F.col("batch") == last).drop("batch")


def _put(df: DataFrame, path: str, batch_id: int) -> None:
    write_partitioned_parquet(df.withColumn("batch", F.lit(batch_id).cast("long")), path, ["batch"])


class LineStream:
    """Parses a stream of raw lines batch by batch into UTC readings with per-station lateness."""

    def __init__(self, spark: SparkSession, files: DataFrame, setup: DataFrame, state_dir: str,
                 lag_hours: int = 48):
        self.spark, self.files, self.setup = spark, files, sensor_heights(setup)
        self.state_dir, self.lag = state_dir, F.make_dt_interval(F.lit(0), F.lit(lag_hours))

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def classify(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Outcome of each line of the batch, the data-line cap continuing over earlier
        batches; records the files' data-line counts for this batch id."""
        counts = _latest(self.spark, self.path("data_lines"), batch_id, "file_id string, n_before bigint")
        classified = classify_lines(batch, self.files, data_lines_before=counts)
        parsed = classified.filter(F.col("kind").isin("data", "rejected", "capped"))
        new_counts = (parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
                      .join(counts, "file_id", "full")
                      .select("file_id", (F.coalesce("_n", F.lit(0)) + F.coalesce("n_before", F.lit(0))).alias("n_before")))
        _put(new_counts, self.path("data_lines"), batch_id)
        return classified

    def utc_readings(self, classified: DataFrame) -> DataFrame:
        return to_utc(attach_setup(readings_from_classified(classified), self.setup))

    def fresh_readings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """UTC readings of the batch that are not late by the station marks before it."""
        readings = self.utc_readings(self.classify(batch, batch_id))
        marks = _latest(self.spark, self.path("marks"), batch_id, MARK_SCHEMA)
        on_time = F.col("newest").isNull() | (F.col("time") >= F.col("newest") - self.lag)
        return (readings.select("station_id", "file_id", "time", *HOURLY_VARIABLES)
                .join(marks, "station_id", "left").filter(on_time).drop("newest"))

    def close_hours(self, fresh: DataFrame, batch_id: int) -> None:
        """Append the means of the hours that this batch closes; keep only readings of open hours."""
        marks = _latest(self.spark, self.path("marks"), batch_id, MARK_SCHEMA)
        newest = fresh.groupBy("station_id").agg(F.max("time").alias("newest")).unionByName(marks)
        _put(newest.groupBy("station_id").agg(F.max("newest").alias("newest")), self.path("marks"), batch_id)

        waiting = _latest(self.spark, self.path("open"), batch_id, READING_SCHEMA).unionByName(fresh)
        marked = waiting.join(_latest(self.spark, self.path("marks"), batch_id + 1, MARK_SCHEMA), "station_id")
        hour_end = floor_minutes(F.col("time"), 60) + F.make_dt_interval(F.lit(0), F.lit(1))
        closed = hour_end <= F.col("newest") - self.lag
        _put(hourly_means(marked.filter(closed)), self.path("hourly"), batch_id)
        _put(marked.filter(~closed).drop("newest"), self.path("open"), batch_id)


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean per station, file and UTC hour, with the number of readings."""
    return readings.groupBy("station_id", "file_id", floor_minutes(F.col("time"), 60).alias("time")).agg(
        *[F.avg(v).alias(v) for v in HOURLY_VARIABLES], F.count(F.lit(1)).alias("n"))


def table_stream(spark: SparkSession, table: DataFrame, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The stored table ``table`` as a stream of its Parquet files, those of later arrivals too.

    ``max_files_per_trigger=None`` makes batches of up to ``BATCH_BYTES`` of stored data instead.  A batch costs many
    seconds however small it is, so a backlog of many files must not take a batch for each.
    """
    first = table.inputFiles()[0]
    folder, name = first.rsplit("/", 1)
    most = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(table.schema).option(*most)
    if not folder.endswith(".parquet"):  # the table is a single file among those of other tables
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def run_hourly_stream(spark: SparkSession, lines: DataFrame, files: DataFrame, setup: DataFrame,
                      state_dir: str, lag_hours: int = 48, max_files_per_trigger: int | None = 1) -> None:
    """Run the line stream until the input is drained, appending closed hours per batch."""
    ls = LineStream(spark, files, setup, state_dir, lag_hours)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = ls.fresh_readings(batch, batch_id).persist()
        ls.close_hours(fresh, batch_id)
        fresh.unpersist()

    stream = table_stream(spark, lines, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def closed_and_open_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    """Hours appended so far plus, once the input has ended, the hours still open."""
    closed = T.read_written(spark, f"{state_dir}/hourly", f"{READING_SCHEMA}, n bigint")
    still_open = _latest(spark, f"{state_dir}/open", 1 << 62, READING_SCHEMA)
    return closed.unionByName(hourly_means(still_open)).select(*HOURLY_COLUMNS)


def run_status_stream(spark: SparkSession, lines: DataFrame, files: DataFrame, setup: DataFrame,
                      state_dir: str, max_files_per_trigger: int | None = 1) -> None:
    """Keep a per-station status table: newest battery reading (UTC) and data lines seen."""
    ls = LineStream(spark, files, setup, state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = ls.classify(batch, batch_id)
        seen = (classified.filter(F.col("kind") == "data").groupBy("station_id")
                .agg(F.count(F.lit(1)).alias("_n")))
        batt = (ls.utc_readings(classified).filter(F.col("batt_v").isNotNull())
                .groupBy("station_id").agg(F.max(F.struct("time", "batt_v")).alias("_last")))
        prev = _latest(spark, ls.path("status"), batch_id,
                       "station_id string, last struct<time: timestamp_ntz, batt_v: double>, n_lines bigint")
        now = (seen.join(batt, "station_id", "full").join(prev, "station_id", "full")
               .select("station_id",
                       F.when(F.col("_last").isNull(), F.col("last")).when(F.col("last").isNull(), F.col("_last"))
                        .otherwise(F.greatest("_last", "last")).alias("last"),
                       (F.coalesce("_n", F.lit(0)) + F.coalesce("n_lines", F.lit(0))).alias("n_lines")))
        _put(now, ls.path("status"), batch_id)

    q = (table_stream(spark, lines, max_files_per_trigger).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def station_status(spark: SparkSession, state_dir: str, files: DataFrame) -> DataFrame:
    """The newest status of every station of the file table (NULLs when nothing seen)."""
    latest = _latest(spark, f"{state_dir}/status", 1 << 62,
                     "station_id string, last struct<time: timestamp_ntz, batt_v: double>, n_lines bigint")
    stations = files.select("station_id").distinct()
    return stations.join(latest, "station_id", "left").select(
        "station_id", F.col("last.time").alias("last_time"), F.col("last.batt_v").alias("last_value"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
