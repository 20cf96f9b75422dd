"""Level offsets of overlapping files against least squares over every pair and hour."""

import datetime
from itertools import combinations

import numpy as np
import pytest

from riverflow.plans import alignment
from riverflow.sources import tables as T
from tests.tables import FILES, LINES, SETUP, START, file_row, setup_row, write

LEVELS = "station_id string, sensor int, setup_id bigint, time timestamp_ntz, level double"


def brute_offsets(levels, order):
    """``{(sensor, setup_id): (anchor, shared hours, offset)}`` of one station, from one equation per pair and hour."""
    found = {}
    for sensor in {r[1] for r in levels}:
        series = {}
        for _, n, setup_id, time, level in levels:
            if n == sensor:
                series.setdefault(setup_id, {})[time] = level
        left = sorted(series, key=order.index)
        while left:
            group, size = {left[0]}, 0
            while size < len(group):
                size = len(group)
                group |= {a for a in left if any(series[a].keys() & series[b].keys() for b in group)}
            ids = [i for i in left if i in group]
            rows, right = [np.eye(len(ids))[0]], [0.0]
            for a, b in combinations(range(len(ids)), 2):
                for time in series[ids[a]].keys() & series[ids[b]].keys():
                    rows.append(np.eye(len(ids))[a] - np.eye(len(ids))[b])
                    right.append(series[ids[b]][time] - series[ids[a]][time])
            offsets = np.linalg.lstsq(np.array(rows), np.array(right), rcond=None)[0]
            for i, offset in zip(ids, offsets):
                others = set().union(*(series[j].keys() for j in ids if j != i))
                found[sensor, i] = (ids[0], len(series[i].keys() & others), pytest.approx(offset, abs=1e-9))
            left = [i for i in left if i not in group]
    return found


def test_offsets_equal_least_squares_over_all_pairs(spark):
    draw = np.random.default_rng(4)
    # Made-up series of 30 hours each; some overlap several others, some none, and hours are missing.
    starts = {5: 0, 3: 10, 9: 25, 1: 27, 7: 200, 2: 300, 8: 310, 4: 329}
    levels = [("s", n, i, START + datetime.timedelta(hours=start + h), float(i + draw.normal()))
              for n in (1, 3) for i, start in starts.items() for h in range(30) if draw.random() < 0.7 or h == 29]
    files = [file_row(f"f{i}", ["p_wtr_1"], i % 3) for i in starts]
    setup = [setup_row(i, f"f{i}", None if i in (9, 4) else START + datetime.timedelta(days=i % 2)) for i in starts]
    order = sorted(starts, key=lambda i: (i % 3, i not in (9, 4), i % 2, i))
    found = alignment.level_offsets(spark.createDataFrame(levels, LEVELS).repartition(5), spark.createDataFrame(files, FILES),
                                    spark.createDataFrame(setup, SETUP)).collect()
    assert {(r["sensor"], r["setup_id"]): (r["anchor_id"], r["shared_hours"], r["level_offset"]) for r in found} == brute_offsets(levels, order)
    assert all((r["station_id"], r["file_id"]) == ("s", f"f{r['setup_id']}") for r in found)


def test_hours_of_many_overlapping_series_are_summed_before_a_station_is_solved(spark):
    # Made-up series over half a year; other series miss in every hour.
    levels = [("s", 1, i, START + datetime.timedelta(hours=h), float(i)) for h in range(0, 4400, 11) for i in range(9) if h % (i + 2)]
    shared = alignment.shared_levels(spark.createDataFrame(levels, LEVELS))
    assert shared.count() <= 9 * (2 + 4400 // (24 * alignment.BLOCK_DAYS))
    files = spark.createDataFrame([file_row(f"f{i}", ["p_wtr_1"], i) for i in range(9)], FILES)
    setup = spark.createDataFrame([setup_row(i, f"f{i}") for i in range(9)], SETUP)
    found = alignment.level_offsets(spark.createDataFrame(levels, LEVELS), files, setup).collect()
    assert {r["setup_id"]: r["level_offset"] for r in found} == {i: pytest.approx(-i) for i in range(9)}


def test_moved_sensor_is_found_from_raw_lines(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up pressures: the second file reads 98.2 hPa more, which is one metre of water.
    lines = [(f, "s", i + 1, f"{START + datetime.timedelta(hours=i + late)},{500 + i + late + more}")
             for f, late, more in (("old", 0, 0), ("new", 10, 98.2), ("later", 90, 0)) for i in range(20)]
    write(spark, lines, LINES, folder, "logger_lines")
    write(spark, [file_row(f, ["p_wtr_1"], n) for n, f in enumerate(("old", "new", "later"))], FILES, folder, "logger_files")
    write(spark, [setup_row(n, f, bolt=1.0) for n, f in enumerate(("old", "new", "later"))], SETUP, folder, "sensor_setup")
    found = sorted(map(tuple, alignment.file_level_offsets(spark, folder).collect()), key=lambda r: r[2])
    assert found == [("s", "old", 0, 1, 0, 10, 0.0), ("s", "new", 1, 1, 0, 10, pytest.approx(-1.0)), ("s", "later", 2, 1, 2, 0, 0.0)]
    none = alignment.series_levels(T.logger_lines(spark, folder).limit(0), T.logger_files(spark, folder), T.sensor_setup(spark, folder))
    assert alignment.level_offsets(none, T.logger_files(spark, folder), T.sensor_setup(spark, folder)).count() == 0
