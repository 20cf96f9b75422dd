"""Exact ordered scans (running sums, running maxima, previous row) without one task per key.

A window ``partitionBy(key).orderBy(pos)`` puts every row of a key into one task.  A
single file or station can hold a large share of all rows, so these helpers cut
the ordered sequence into blocks of ``block`` positions, scan inside each block
with a window on ``(key, block)``, and carry the block totals over with a second
scan on the small one-row-per-block table.  Results equal the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _block(pos: Column, block: int) -> Column:
    return F.floor(pos / F.lit(block)).cast("long")


def running_sum(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same keys with position <= this row's.

    ``pos`` must be numeric and unique within the keys.
    """
    return running_sums(df, keys, pos, {out: value}, block)


def running_sums(df: DataFrame, keys: list[str], pos: str, values: dict[str, str],
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """:func:`running_sum` of several columns at once; ``values`` maps each new column to the one it sums."""
    d = df.withColumn("_blk", _block(F.col(pos), block))
    totals = d.groupBy(*keys, "_blk").agg(*[F.sum(v).alias(f"_sum_{out}") for out, v in values.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in values])
    inside = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"_in_{out}": F.sum(v).over(inside) for out, v in values.items()})
    return (d.join(offsets, [*keys, "_blk"])
             .withColumns({out: F.col(f"_off_{out}") + F.col(f"_in_{out}") for out in values})
             .drop("_blk", *[f"_{part}_{out}" for out in values for part in ("off", "in")]))


def running_max_before(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same keys with a smaller position (NULL if none)."""
    d = df.withColumn("_blk", _block(F.col(pos), block))
    maxima = d.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(*keys, "_blk", F.max("_bmax").over(before).alias("_off"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(inside))
    return (d.join(offsets, [*keys, "_blk"])
             .withColumn(out, F.greatest(F.col("_off"), F.col("_in")))
             .drop("_blk", "_off", "_in"))


def previous_value(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = ``value`` of the row before this one by position (NULL on the first row)."""
    d = df.withColumn("_blk", _block(F.col(pos), block))
    last = d.groupBy(*keys, "_blk").agg(F.max_by(F.struct(F.col(value).alias("v")), pos).alias("_last"))
    carried = last.select(*keys, "_blk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_carried"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(pos)
    d = d.withColumns({"_in": F.lag(value).over(inside), "_at": F.row_number().over(inside)})
    return (d.join(carried, [*keys, "_blk"])
             .withColumn(out, F.when(F.col("_at") == 1, F.col("_carried.v")).otherwise(F.col("_in")))
             .drop("_blk", "_carried", "_in", "_at"))


def row_index(df: DataFrame, keys: list[str], pos: str, out: str = "_rn",
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """1-based row number within keys by ``pos`` (unique within keys), computed blockwise."""
    return running_sum(df.withColumn("_one", F.lit(1)), keys, pos, "_one", out, block).drop("_one")


def with_row_blocks(df: DataFrame, keys: list[str], pos: str, rows: int, halo: int,
                    time_block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number rows within keys by ``pos`` and cut them into blocks of ``rows`` rows.

    Adds ``_rn`` (1-based row number), ``_rb`` (row block) and ``_halo`` (see :func:`with_halo`).
    """
    return with_halo(row_blocks(df, keys, pos, rows, time_block), rows, halo)


def row_blocks(df: DataFrame, keys: list[str], pos: str, rows: int, time_block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number rows within keys by ``pos`` (``_rn``, from 1) and cut them into blocks of ``rows`` rows (``_rb``)."""
    return row_index(df, keys, pos, "_rn", time_block).withColumn("_rb", _block(F.col("_rn") - 1, rows))


def with_halo(df: DataFrame, rows: int, halo: int) -> DataFrame:
    """Repeat the last ``halo`` rows of every row block in the next block, with ``_halo`` true.

    A window looking back up to ``halo`` rows then sees exactly the rows the plain
    window would, while each task holds at most ``rows + halo`` rows.
    """
    if halo >= rows:
        raise ValueError("block must hold more rows than the look-back")
    tail = (F.col("_rn") - 1) % F.lit(rows) >= F.lit(rows - halo)
    places = F.when(tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return df.select("*", F.explode(places).alias("_halo")).withColumn("_rb", F.col("_rb") + F.col("_halo").cast("long"))
