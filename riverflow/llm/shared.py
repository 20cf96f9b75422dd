"""Small pieces that several corpus operators use: tables between steps, folds, span lists."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.session import scratch_path
from riverflow.sources.tables import read_table

# Found spans of a text: kind, code points from start to end (end exclusive), confidence.
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("score", pa.float64())]))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    the planner knows the stored size when it joins the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key as text, modulo ``folds`` (null key: fold 0)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their given order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_report(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Report of rows ``(doc_id, found)``: a count per base kind, a digest of the base spans, all spans."""
    base = F.filter("found", lambda s: s["kind"].isin(*base_kinds))
    return found.select(
        "doc_id",
        *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"))
