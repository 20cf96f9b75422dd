"""Outages, releases, near-real-time values, their streams, and text files.  All lines are made up for the tests."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from riverflow.operators.arrivals import LINES_PER_BLOCK, with_arrival
from riverflow.plans import outages, readings, release, revision, tx
from riverflow.sources.logger import last_kept_of_pieces
from riverflow.sources import tables as T
from riverflow.sources import text_files
from riverflow.sources.flags import parse_flags
from riverflow.streaming import live
from tests.tables import FILES, LINES, PIECES, SETUP, START, STATIONS, file_row, setup_row, write

FLAGS = "station_id string, variable string, t0 string, t1 string"


def at(hours):
    return START + datetime.timedelta(hours=hours)


def test_runs_without_a_level(spark):
    level = {"a": {0: None, 1: None, 2: 1.0, 3: 1.0, 6: 1.0, 7: None, 8: None, 9: None}, "never": {0: None, 5: None}}
    rows = [(s, at(h), v, 0 if h == 8 else 1) for s, series in level.items() for h, v in series.items()]
    series = spark.createDataFrame(rows, "station_id string, time timestamp_ntz, h double, n long")
    found = outages.runs_without(series, "h", "n", 1).orderBy("station_id", "gap_start").collect()
    assert [tuple(r) for r in found] == [("a", at(0), at(1), 2, 0), ("a", at(4), at(5), 2, 2),
                                         ("a", at(7), at(9), 3, 1), ("never", at(0), at(5), 6, 4)]
    assert outages.runs_without(series, "h", "n", 2).count() == 2, "a run must be longer than the limit"


RELEASE = "station_id string, time timestamp_ntz, h_wtr_comb double, q_wtr_ext double"


def test_release_is_compared_with_the_last_other_one(spark):
    published = spark.createDataFrame([("2024.1", "s", at(0), 9.0, 9.0), ("2025.1", "s", at(0), 1.0, None),
                                       ("2025.1", "gone", at(0), 2.0, 2.0), ("2025.1", "s", at(1), None, None),
                                       ("2026.1", "s", at(0), 7.0, 7.0)], "release string, " + RELEASE)
    new = spark.createDataFrame([("s", at(0), 3.0, 4.0), ("s", at(1), 5.0, None)], RELEASE)
    found = release.changes(new, release.last_release(published, "2026.1")).collect()
    assert sorted(map(tuple, found)) == [("gone", at(0), None, 2.0, None, 2.0, "removed"),
                                         ("s", at(0), 3.0, 1.0, 4.0, None, "kept"), ("s", at(1), 5.0, None, None, None, "added")]


def test_publishing_replaces_only_its_release(spark, tmp_path):
    path = str(tmp_path / "published_series")
    rows = spark.createDataFrame([("s", at(0), 1.0, 1.0), ("s", at(1), 1.0, 1.0)], RELEASE)
    release.publish(rows, path, "2025.1")
    for _ in range(2):
        release.publish(rows.limit(1), path, "2026.1")
    stored = spark.read.schema(RELEASE + ", release string").parquet(path)
    assert sorted(r["release"] for r in stored.collect()) == ["2025.1", "2025.1", "2026.1"]
    with pytest.raises(ValueError):
        release.publish(rows.unionByName(rows), path, "2026.1")
    assert stored.count() == 3


def test_arrival_is_the_first_receipt_of_the_line(spark):
    rng, last = random.Random(5), 3 * LINES_PER_BLOCK
    pieces = []
    for i in range(60):
        first = rng.randint(1, last)
        pieces.append((i, "f", first, first + rng.choice([0, 1, 5, last]), at(rng.randint(0, 99))))
    pieces.append((99, "other", 1, last, at(0)))
    lines = spark.createDataFrame([("f", n) for n in range(last + 2)] + [("none", 1)], "file_id string, line_no long")
    found = {(r["file_id"], r["line_no"]): r["received_at"]
             for r in with_arrival(lines, spark.createDataFrame(pieces, PIECES)).collect()}
    expected = {("f", n): min((p[4] for p in pieces if p[1] == "f" and p[2] <= n <= p[3]), default=None)
                for n in range(last + 2)}
    assert found == expected | {("none", 1): None}


def network(spark, folder):
    """One station with a preferred file, of which only 30 data lines count, and a spare one.  Returns the lines."""
    write(spark, [file_row("best", ["p_wtr_1"], 1, cap=30), file_row("spare", ["p_wtr_1"], 2)], FILES, folder, "logger_files")
    write(spark, [setup_row(1, "best", bolt=0.0), setup_row(2, "spare", bolt=0.0)], SETUP, folder, "sensor_setup")
    write(spark, [("s", "p_wtr_1", "", "")], FLAGS, folder, "quality_flags")
    write(spark, [("s", False, *[None] * 6)], STATIONS, folder, "stations")
    lines = [(f, "s", i + 1, "garbage" if i % 11 == 7 else f"{START + datetime.timedelta(minutes=20 * i)},{base + i}")
             for f, base in (("best", 100), ("spare", 500)) for i in range(40)]
    return lines


def test_first_issue_knows_only_what_had_arrived(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, network(spark, folder), LINES, folder, "logger_lines")
    write(spark, [(1, "spare", 1, 40, at(14)), (2, "best", 1, 3, at(49)), (3, "best", 4, 6, at(51))], PIECES, folder, "line_arrivals")
    found = {r["time"]: r for r in revision.realtime_revision(spark, folder).collect()}
    final = {r["time"]: r["h_wtr_comb"] for r in tx.tx_level3_table(spark, folder).collect() if r["h_wtr_comb"] is not None}
    assert {t: r["h_final"] for t, r in found.items()} == pytest.approx(final)
    assert found[at(0)]["h_first"] == pytest.approx(final[at(0)]), "received exactly at the limit"
    assert found[at(1)]["h_first"] == pytest.approx(504 / 98.2), "the preferred file came too late"
    assert found[at(1)]["h_diff"] == round(-400 / 98.2, 6)
    assert found[at(12)]["h_first"] == pytest.approx(final[at(12)]), "beyond the data lines that count, the spare file is used"


@pytest.mark.parametrize("seed", [1, 2])
def test_live_discharge_in_any_order_with_a_repeated_batch(spark, tmp_path, seed):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    lines = network(spark, folder)
    random.Random(seed).shuffle(lines)

    def run():
        live.run_live_discharge(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder),
                                T.sensor_setup(spark, folder), parse_flags(T.quality_flags(spark, folder)),
                                T.stations(spark, folder), state)
        return sorted(map(tuple, live.live_discharge(spark, state).collect()))

    for part in (lines[:30], lines[30:55], lines[55:]):
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/logger_lines.parquet")
        found = run()
    columns = ["station_id", "time", *live.DISCHARGE, "n_lines"]
    full = tx.level3_full(spark, folder, count_as="n_lines").filter("h_wtr_comb IS NOT NULL").select(columns).collect()
    assert found == [(*r[:2], *[pytest.approx(v) for v in r[2:]]) for r in sorted(map(tuple, full))]
    for name in ("2", ".2.crc"):  # as if the run had stopped before it noted its last batch as done
        os.remove(f"{state}/checkpoint/commits/{name}")
    assert run() == found


def test_late_lines_do_not_depend_on_batches(spark, tmp_path):
    folder = str(tmp_path)
    lines = network(spark, folder)
    lines.append(("spare", "s", 41, f"{at(100)},1"))
    lines.append(("spare", "s", 42, f"{at(2)},1"))
    write(spark, lines, LINES, folder, "logger_lines")
    pieces = [(1, "best", 1, 9, at(5)), (2, "spare", 41, 41, at(101)), (3, "spare", 1, 20, at(102)), (4, "spare", 42, 42, at(1)),
              (5, "best", 10, 20, at(101))]
    expected = {}
    for parts in ([pieces], [pieces[3:], pieces[:1], pieces[1:3]]):
        name = f"arrivals{len(parts)}"
        for part in parts:
            spark.createDataFrame(part, PIECES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        state = str(tmp_path / f"state{len(parts)}")
        live.run_late_lines(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder),
                            T.sensor_setup(spark, folder), T.read_table(spark, folder, name), state)
        expected[len(parts)] = [tuple(r) for r in live.late_files(spark, state).collect()]
        assert live.late_lines(spark, state).count() == 18
    # 18 readings of lines 1 to 20 came after hour 100; line 42 had brought the time of line 7 before.
    assert expected[1] == expected[3] == [("s", "spare", 20, 18, 17, at(0), at(19 / 3), 100.0)]


def test_text_files_of_any_split_size(spark, tmp_path):
    folder, out = tmp_path / "files", str(tmp_path / "out")
    (folder / "å b+c" / "tx").mkdir(parents=True)
    name = "å b+c/tx/50%41.txt"
    text = ["tid °C"] + [f"{START + datetime.timedelta(minutes=i)},{i}" for i in range(300)]
    text[5] += "# 1\x85 2\r 3\x0b 4"
    (folder / name).write_bytes("\r\n".join(text).encode("iso-8859-1"))
    (folder / "unlisted.txt").write_bytes(b"x\n\ny\n")
    row = list(file_row(name, ["batt_v"], 1))
    row[3] = 1
    files = spark.createDataFrame([tuple(row), file_row("lost.txt", ["batt_v"], 2)], FILES)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = text_files.stored_lines(spark, str(folder)).collect()
        paths = readings.import_text_files(spark, str(folder), files, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["line"]) for r in lines if r["file_id"] == name) == list(enumerate(text, 1))
    assert sorted((r["line_no"], r["line"]) for r in lines if r["file_id"] == "unlisted.txt") == [(1, "x"), (2, ""), (3, "y")]
    stored = spark.read.parquet(paths["readings"])
    assert sorted((r["line_no"], r["batt_v"]) for r in stored.collect()) == [(i + 2, float(i)) for i in range(300)]
    assert [r["file_id"] for r in text_files.missing_files(spark, str(folder), files).collect()] == ["lost.txt"]


def test_last_line_that_counts_of_files_in_pieces(spark):
    draw, block, files, pieces = random.Random(3), 10, {}, []
    for f in range(40):
        numbers = sorted(draw.sample(range(1, 200), draw.randint(1, 60)))
        files[str(f)] = (draw.choice([-1, 0, 1, 5, 10, 30, 60, len(numbers)]), numbers)
        parts = {}
        for n in numbers:
            parts.setdefault((n // block, draw.randint(1, 3)), []).append(n)
        pieces += [(str(f), b, len(some), some[::-1]) for (b, _), some in parts.items()]
    caps = spark.createDataFrame([(f, cap) for f, (cap, _) in files.items()] + [("none", 3)], "file_id string, data_cap long")
    found = last_kept_of_pieces(spark.createDataFrame(pieces, "file_id string, block long, n long, line_nos array<long>"), caps)
    assert {r["file_id"]: r["cut_line"] for r in found.collect()} == {
        f: numbers[cap - 1] for f, (cap, numbers) in files.items() if 1 <= cap <= len(numbers)}
