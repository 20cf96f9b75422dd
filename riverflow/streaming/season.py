"""Season volumes of the stations with a temperature model, kept current while lines arrive.

A late line can change much more than its own hour: gaps around it, the smoothed air temperature of
the ten days after it and the rest of the season's sum.  Each batch stores its lines and marks the
files that they belong to as changed.  The refresh of the stored level 3 then reads these files again,
as far as they have arrived, and goes on from the first hour that differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.plans import incremental
from riverflow.sources import tables as T
from riverflow.streaming.ingest import table_stream
from riverflow.streaming.live import _append, _drain, _until

LINE = "station_id string, file_id string, line_no bigint, line string"
VOLUME = ["station_id", "time", "q_wtr_comb", "q_wtr_mod_all", "q_wtr_ext", "q_wtr_ext_cum", "q_wtr_ext_cum_unc"]


def run_season_volume(spark: SparkSession, lines: DataFrame, inputs: incremental.Inputs, state_dir: str,
                      max_files_per_trigger: int | None = 1) -> None:
    """Read the stored table ``lines`` as a stream and refresh the volumes under ``state_dir`` after each batch.

    The other tables of ``inputs`` are settings; the result depends neither on the order of the
    lines nor on the batches.  A batch that comes again overwrites its own lines and changes nothing.
    """
    modelled = inputs.stations.filter("temp_model")
    files = inputs.files.join(modelled, "station_id", "left_semi")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.select("station_id", "file_id", "line_no", "line").join(files, "file_id", "left_semi")
        _append(own, f"{state_dir}/lines", batch_id, ["station_id"])
        arrived = _until(spark, f"{state_dir}/lines", LINE, batch_id)
        _append(arrived.filter(F.col("batch") == batch_id).select("file_id").distinct(), f"{state_dir}/pieces", batch_id)
        last = _until(spark, f"{state_dir}/pieces", "file_id string", batch_id).groupBy("file_id").agg(F.max("batch").alias("batch"))
        # A file's last batch is part of its settings, so a file with new lines counts as changed.
        incremental.refresh(spark, state_dir, inputs._replace(lines=arrived.drop("batch"), files=files.join(last, "file_id", "left"),
                                                              stations=modelled))

    _drain(table_stream(spark, lines, max_files_per_trigger), state_dir, on_batch)


def season_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored discharges and season volumes, one row per station and hour."""
    return incremental.Store(spark, state_dir).level3().select(*VOLUME)
