"""Level offsets that make the overlapping files of a station agree.

After a logger is moved or replaced, its levels differ from those of the other files by a constant.  Where
files overlap in time, the constants follow from the levels themselves: they are the offsets with the least
squared difference over all hours and all pairs of series.  A series is one file under one setup period.

The offsets depend only on the number of hours that each two series share, and on how far each series lies from
the others in sum.  Both are added up per stretch of ``BLOCK_DAYS`` days, as one matrix product, so no pairs of readings are
formed, and the equations of a station are solved from one row per series and stretch.  They take one task and a
square matrix of the series that hang together, hundreds for a station read for decades.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.operators.segments import segment_rows
from riverflow.plans import tx
from riverflow.schema import SENSORS
from riverflow.sources import tables as T

LEVELS = [f"h_wtr_{n}" for n in SENSORS]
OFFSETS = ("station_id string, file_id string, setup_id bigint, sensor int, anchor_id bigint, shared_hours bigint, "
           "level_offset double")
SHARED = "station_id string, sensor int, setup_id bigint, others array<bigint>, hours array<int>, shared bigint, gap double"
BLOCK_DAYS = 90
ORDER = ["priority", "since", "setup_id"]


def series_levels(lines: DataFrame, files: DataFrame, setup: DataFrame) -> DataFrame:
    """``(station_id, sensor, setup_id, time, level)``: hourly mean levels of each series, before files are combined."""
    rows = segment_rows(tx.readings_with_setup(lines, files, setup, LEVELS), files, [60], LEVELS, keep_empty=False)
    each = F.array(*[F.struct(F.lit(n).alias("sensor"), F.col(f"h_wtr_{n}").alias("level")) for n in SENSORS])
    return rows.select("station_id", "setup_id", "time", F.explode(each).alias("x")) \
        .select("station_id", "x.sensor", "setup_id", "time", "x.level").filter("level IS NOT NULL")


def shared_hours(levels: pd.DataFrame) -> pd.DataFrame:
    """Per series of one station, sensor and stretch of time: the series with values in the same hours, itself included,
    and the number of these hours; the hours shared with any other; and the sum of the others' levels less its own."""
    ids, at = np.unique(levels["setup_id"], return_inverse=True)
    times, hour = np.unique(levels["time"], return_inverse=True)
    level, present = levels["level"].to_numpy(), np.zeros((len(times), len(ids)))
    present[hour, at] = 1
    together, count = present.T @ present, np.bincount(hour)[hour]
    gap = np.bincount(hour, level)[hour] - count * level
    return pd.DataFrame({
        "station_id": levels["station_id"].iloc[0], "sensor": levels["sensor"].iloc[0], "setup_id": ids,
        "others": [ids[row > 0] for row in together], "hours": [row[row > 0].astype("int32") for row in together],
        "shared": np.bincount(at, count > 1).astype(int), "gap": np.bincount(at, gap)})


def shared_levels(levels: DataFrame) -> DataFrame:
    """:func:`shared_hours` of every station, sensor and stretch: one row per series and stretch, however many hours it shares."""
    stretch = F.floor(F.unix_seconds(F.col("time").cast("timestamp")) / (BLOCK_DAYS * 86400))
    return levels.groupBy("station_id", "sensor", stretch.alias("stretch")).applyInPandas(shared_hours, SHARED)


def linked(sets: Iterable[Iterable[Hashable]]) -> list[set]:
    """The groups of members that ``sets`` tie together, directly or through others."""
    groups: list[set] = []
    for members in map(set, sets):
        apart = [g for g in groups if g.isdisjoint(members)]
        groups = [*apart, members.union(*(g for g in groups if not g.isdisjoint(members)))]
    return groups


def station_offsets(shared: pd.DataFrame) -> pd.DataFrame:
    """Offsets of all series of one station and sensor from its :func:`shared_hours` and the columns of ``ORDER``."""
    series = shared.sort_values(ORDER, na_position="first").drop_duplicates("setup_id").set_index("setup_id")
    totals = shared.groupby("setup_id")[["shared", "gap"]].sum()
    found = []
    for group in linked(shared["others"]):
        ids = [i for i in series.index if i in group]
        place = pd.Series(range(len(ids)), ids)
        weights = np.zeros((len(ids), len(ids)))
        rows = shared[shared["setup_id"].isin(group)]
        for setup_id, others, hours in zip(rows["setup_id"], rows["others"], rows["hours"]):
            weights[place[setup_id], place[others]] -= hours
        weights -= np.diag(weights.sum(axis=1))
        # The first series is the anchor: its offset is 0 and its equation follows from the others.
        offsets = [0.0, *np.linalg.solve(weights[1:, 1:], totals["gap"][ids[1:]])]
        found.append(pd.DataFrame({"setup_id": ids, "anchor_id": ids[0], "shared_hours": totals["shared"][ids].to_numpy(),
                                   "level_offset": offsets}))
    both = pd.concat(found).join(series[["station_id", "file_id", "sensor"]], "setup_id")
    return both[["station_id", "file_id", "setup_id", "sensor", "anchor_id", "shared_hours", "level_offset"]]


def level_offsets(levels: DataFrame, files: DataFrame, setup: DataFrame) -> DataFrame:
    """One row per series of ``levels``: its offset to the preferred series of its group, which has offset 0.

    The preferred series is the one with the smallest file priority, then with the earliest setup period.
    A series that overlaps no other is a group of its own.
    """
    order = setup.join(files.select("file_id", "priority"), "file_id") \
        .select("setup_id", "file_id", "priority", F.unix_micros(F.col("valid_from").cast("timestamp")).alias("since"))
    return shared_levels(levels).join(order, "setup_id").groupBy("station_id", "sensor").applyInPandas(station_offsets, OFFSETS)


def file_level_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Level offset of every file and setup period, per sensor."""
    files, setup = T.logger_files(spark, folder), T.sensor_setup(spark, folder)
    return level_offsets(series_levels(T.logger_lines(spark, folder), files, setup), files, setup)
