"""Combining overlapping sources and sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def priority_combine(df: DataFrame, keys: list[str], values: list[str], rank: Column,
                     totals: list[Column] | None = None) -> DataFrame:
    """Per keys and variable, the non-NULL value of the row with the smallest ``rank``.

    All sources go through one shuffle (a single aggregate) instead of a chain of
    outer joins.  Rows whose values are all NULL still produce their key.
    ``totals`` are further aggregates over all rows of a key.
    """
    d = df.withColumn("_rank", rank)
    aggs = [F.expr(f"min_by(`{v}`, _rank) FILTER (WHERE `{v}` IS NOT NULL)").alias(v) for v in values]
    return d.groupBy(*keys).agg(*aggs, *(totals or []))


def combine_first(a: DataFrame, b: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Full outer match on keys; per variable a's value where not NULL, else b's."""
    aa = a.select(*keys, *[F.col(v).alias(f"_a_{v}") for v in values])
    bb = b.select(*keys, *[F.col(v).alias(f"_b_{v}") for v in values])
    j = aa.join(bb, keys, "full")
    return j.select(*keys, *[F.coalesce(f"_a_{v}", f"_b_{v}").alias(v) for v in values])


def merge_override(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer match on keys; a variable present in both tables is taken whole from ``a``
    (no per-row filling from ``b``); variables only in ``b`` come from ``b``."""
    a_vars = [c for c in a.columns if c not in keys]
    b_only = [c for c in b.columns if c not in keys and c not in a_vars]
    aa = a.select(*keys, *a_vars)
    bb = b.select(*keys, *b_only)
    return aa.join(bb, keys, "full")


def coalesce_sensors(has_third: Column, h1: Column, h2: Column, h3: Column) -> tuple[Column, Column]:
    """First present sensor: 3, 2, 1 where the station has a third sensor, else 1, 2.
    Returns (value, number of the sensor used)."""
    with3 = (F.coalesce(h3, h2, h1),
             F.when(h3.isNotNull(), 3).when(h2.isNotNull(), 2).when(h1.isNotNull(), 1))
    without = (F.coalesce(h1, h2), F.when(h1.isNotNull(), 1).when(h2.isNotNull(), 2))
    value = F.when(has_third, with3[0]).otherwise(without[0])
    source = F.when(has_third, with3[1]).otherwise(without[1])
    return value, source.cast("int")
