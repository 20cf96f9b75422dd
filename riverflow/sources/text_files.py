"""Logger and transmission text files of a folder as rows of lines with their physical line number.

Files are ISO-8859-1.  A line ends at a line feed, with or without a carriage return before it.
Files of any size are read in splits: every line is stored once with its split and its place in
it, and the line number follows from the small table of lines per split.  Spark passes over
files whose name starts with an underscore or a dot.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.session import scratch_path

ENCODING = "ISO-8859-1"


def percent_decoded(text: Column) -> Column:
    """Text with its ``%XX`` codes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def relative_path(folder: str) -> Column:
    """Path of the file below ``folder``, as in ``station/kind/name.ext``: the default file id."""
    root = urlparse(folder).path.rstrip("/")
    path = F.regexp_replace(percent_decoded(F.col("_metadata.file_path")), "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    return F.substring(path, len(root) + 2, 1 << 30)


def stored_lines(spark: SparkSession, folder: str, file_id: Column | None = None) -> DataFrame:
    """Lines of all files under ``folder``: (file_id, line_no, line), stored in the checkpoint folder.

    The line numbers need the splits of one and the same read, so the lines are written
    before they are numbered; only the narrow place columns are read twice.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    line = F.regexp_replace(F.decode(F.col("value").cast("binary"), ENCODING), "\r\\z", "")
    path = scratch_path(spark, "text-lines")
    raw.select((relative_path(folder) if file_id is None else file_id).alias("file_id"),
               F.col("_metadata.file_block_start").alias("split"),
               F.monotonically_increasing_id().alias("place"), line.alias("line")).write.parquet(path)
    lines = spark.read.parquet(path)
    splits = lines.groupBy("file_id", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_id", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["file_id", "split"]).select("file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def lines_of_text_files(spark: SparkSession, folder: str, files: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Rows like those of the table ``logger_lines`` for every text file that has settings in ``files``."""
    return stored_lines(spark, folder, file_id).join(files.select("file_id", "station_id"), "file_id")


def missing_files(spark: SparkSession, folder: str, files: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Settings whose text file is not in ``folder`` or is empty; only file names are read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    found = found.select((relative_path(folder) if file_id is None else file_id).alias("file_id"))
    return files.join(found, "file_id", "left_anti").select("station_id", "file_id")
