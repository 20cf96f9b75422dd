"""When readings reached the data centre, from the pieces in which their files were received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_PER_BLOCK = 64


def with_arrival(readings: DataFrame, pieces: DataFrame) -> DataFrame:
    """Adds ``received_at``: the earliest receipt of a piece that holds the line, NULL if none does.

    Pieces are cut at blocks of line numbers and joined by file and block, so a line meets only
    the pieces near it.  Per block one list remains, with at most one entry for every pair of
    first and last line inside the block however often a piece was sent.
    """
    size = F.lit(LINES_PER_BLOCK)
    start = F.col("block") * size
    cut = pieces.filter(F.col("first_line") <= F.col("last_line")).select(
        "file_id", "first_line", "last_line", "received_at",
        F.explode(F.sequence(F.floor(F.col("first_line") / size), F.floor(F.col("last_line") / size))).alias("block"))
    cut = cut.groupBy("file_id", "block", F.greatest("first_line", start).alias("first_line"),
                      F.least("last_line", start + size - 1).alias("last_line")).agg(F.min("received_at").alias("received_at"))
    near = cut.groupBy("file_id", "block").agg(
        F.collect_list(F.struct("first_line", "last_line", "received_at")).alias("pieces"))
    holding = F.filter("pieces", lambda p: F.col("line_no").between(p["first_line"], p["last_line"]))
    return (readings.withColumn("block", F.floor(F.col("line_no") / size)).join(near, ["file_id", "block"], "left")
            .withColumn("received_at", F.array_min(F.transform(holding, lambda p: p["received_at"])))
            .drop("block", "pieces"))
