"""Streams over several files, barometer heights, rain rules, products and plans, on tables the tests build.

All logger lines are made up for the tests.
"""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from riverflow.operators.masks import stuck_runs, stuck_runs_blocked
from riverflow.operators.series import rain_per_step
from riverflow.plans import audit, config, products_out, readings, tx
from riverflow.sources import tables as T
from riverflow.streaming import ingest
from tests.tables import FILES, SETUP, START, file_row, setup_row, write


def test_height_comes_from_the_file_that_supplied_the_pressure(spark, tmp_path):
    folder, switch = str(tmp_path), START + datetime.timedelta(hours=2)
    write(spark, [file_row("baro", ["p_air_baro"], 1), file_row("water", ["p_wtr_1"], 2),
                  file_row("spare", ["p_wtr_1"], 3)], FILES, folder, "logger_files")
    write(spark, [setup_row(1, "baro", bolt=99.0), setup_row(2, "water", until=switch, bolt=10.0),
                  setup_row(3, "water", since=switch, bolt=20.0),
                  setup_row(4, "spare", bolt=50.0)], SETUP, folder, "sensor_setup")
    lines = []
    for h in range(4):
        at = START + datetime.timedelta(hours=h)
        lines += [("baro", "s", h + 1, f"{at},1000"), ("water", "s", h + 1, f"{at},{1098.2 if h else 1004}"),
                  ("spare", "s", h + 1, f"{at},1500")]
    write(spark, lines, "file_id string, station_id string, line_no bigint, line string", folder, "logger_lines")
    found = [r["h_wtr_1"] for r in readings.barometric_level(spark, folder).orderBy("time").collect()]
    assert found == [None, pytest.approx(11.0), pytest.approx(21.0), pytest.approx(21.0)]


@pytest.mark.parametrize("rule", ["use_current", "zero", "nan", "rollover"])
def test_rain_rules_equal_a_plain_loop(spark, rule):
    totals = [None, 998.0, 999.5, 2.0, 1.95, 1.0, None, 3.0, 3.0, 5.5, 0.5]
    air = [1.0, 1.0, 0.0, 2.0, 2.0, 3.0, 1.0, 1.0, 1.0, -0.1, None]
    expected = []
    for i, total in enumerate(totals):
        before = totals[i - 1] if i else None
        if total is None or before is None or air[i] is None or air[i] < 0:
            expected.append(None)
            continue
        rain = total - before
        if rain < -0.1:
            rain = {"use_current": total, "zero": 0.0, "nan": None, "rollover": 1000 - before + total}[rule]
        expected.append(None if rain is None else max(rain, 0.0))
    rows = [(i, t, a) for i, (t, a) in enumerate(zip(totals, air))]
    df = spark.createDataFrame(rows, "time int, total double, air double").withColumn("k", F.lit(1))
    got = df.select("time", rain_per_step(F.col("total"), F.col("air"), ["k"], rule).alias("r")).orderBy("time").collect()
    assert [r["r"] for r in got] == [None if e is None else pytest.approx(e) for e in expected]


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_stuck_runs_do_not_depend_on_the_block_size(spark, block):
    values = [1.0, 1.0, 1.0, 1.0, 1.0, None, None, 2.0, 2.0, 3.0] + [4.0] * 12 + [None, 4.0, 5.0, 5.0, 5.0, 5.0]
    rows = [(f, 10 * i + 3, v) for f in ("a", "b") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_id string, line_no long, p double")
    columns = ["file_id", "line_no", "run_len", "p_m"]
    plain = stuck_runs(df, ["file_id"], "line_no", "p").select(columns)
    blocked = stuck_runs_blocked(df, ["file_id"], "line_no", "p", block=block).select(columns)
    assert sorted(map(str, blocked.collect())) == sorted(map(str, plain.collect()))


def stream_tables(spark, folder, hours):
    """Three part files of one station; the last one brings a reading that is days late."""
    write(spark, [file_row("f", ["t_air", "batt_v"], 1, cap=None)], FILES, folder, "logger_files")
    write(spark, [setup_row(1, "f")], SETUP, folder, "sensor_setup")
    stamps = [START + datetime.timedelta(minutes=30 * i) for i in range(2 * hours)]
    lines = [("f", "s", i + 1, f"{t},{i},12.{i % 10}") for i, t in enumerate(stamps)]
    cut = len(lines) // 3
    parts = [lines[:cut], lines[cut:2 * cut], lines[2 * cut:] + [("f", "s", len(lines) + 1, f"{START},999,9")]]
    return parts, "file_id string, station_id string, line_no bigint, line string"


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/logger_lines.parquet")


def test_stream_over_part_files_with_restart_and_late_line(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    parts, schema = stream_tables(spark, folder, 240)
    for part in parts:  # each run is a restart that finds one more file
        append(spark, part, schema, folder)
        ingest.run_hourly_stream(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder),
                                 T.sensor_setup(spark, folder), state)
    found = {r["time"]: (r["t_air"], r["n"]) for r in ingest.closed_and_open_hours(spark, state).collect()}
    assert found == {START + datetime.timedelta(hours=h): (2 * h + 0.5, 2) for h in range(240)}
    waiting = ingest._latest(spark, f"{state}/open", 1 << 62, ingest.READING_SCHEMA).count()
    assert waiting == 2 * 49, "only readings of open hours are kept"


def test_backlog_of_small_files_is_one_batch(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    parts, schema = stream_tables(spark, folder, 12)
    for part in parts:
        append(spark, part, schema, folder)
    files = T.logger_files(spark, folder)
    ingest.run_status_stream(spark, T.read_table(spark, folder, "logger_lines"), files, T.sensor_setup(spark, folder), state,
                             max_files_per_trigger=None)
    assert [tuple(r) for r in ingest.station_status(spark, state, files).collect()] == \
        [("s", START + datetime.timedelta(minutes=30 * 23), 12.3, 25)]
    assert {name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()} == {"0"}


def test_stream_before_any_hour_closes(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    parts, schema = stream_tables(spark, folder, 6)
    append(spark, parts[0], schema, folder)
    ingest.run_hourly_stream(spark, T.read_table(spark, folder, "logger_lines"), T.logger_files(spark, folder),
                             T.sensor_setup(spark, folder), state)
    assert ingest.closed_and_open_hours(spark, state).count() == 2


def test_building_plans_reads_no_lines(spark, sf001):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plans", "building plans only")
    try:
        files = T.logger_files(spark, sf001)
        before = len(jobs.getJobIdsForGroup("plans"))
        tx.level1(T.logger_lines(spark, sf001), files, T.sensor_setup(spark, sf001))
        started = len(jobs.getJobIdsForGroup("plans")) - before
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started <= 2, "only the two Parquet schemas are read"


def test_products_of_one_parse_and_rerun(spark, sf001, tmp_path):
    paths = products_out.write_all_steps(spark, sf001, str(tmp_path))
    counts = {k: spark.read.parquet(v).count() for k, v in paths.items() if k != "report"}
    again = products_out.write_all_steps(spark, sf001, str(tmp_path))
    assert {k: spark.read.parquet(v).count() for k, v in again.items() if k != "report"} == counts
    assert counts["level3"] == products_out.level3_all_steps(spark, sf001).count()
    published = {r["var_name"] for r in spark.read.parquet(paths["publish"]).select("var_name").distinct().collect()}
    assert published and published <= set(tx.LEVEL3_COLUMNS)
    station = sorted(p for p in os.listdir(paths["report"]) if p.startswith("station_id="))[0]
    text = [p for p in os.listdir(f"{paths['report']}/{station}") if p.endswith(".csv")]
    header = open(f"{paths['report']}/{station}/{text[0]}", encoding="utf-8").readline().rstrip("\n").split("\t")
    rows = T.report_columns(spark, sf001).collect()
    full = products_out.with_calendar(tx.level3_full(spark, sf001)).columns
    heads = products_out.report_headings([(r[0], r[1], r[2]) for r in rows], full)
    assert header == ["time", *[h for _, h in heads]]


def test_level_tables_replace_their_partitions(spark, sf001, tmp_path):
    for _ in range(2):
        path = tx.write_level1(spark, sf001, str(tmp_path))
    assert spark.read.parquet(path).count() == tx.tx_level1_table(spark, sf001).count()
    assert spark.read.parquet(tx.write_level3(spark, sf001, str(tmp_path))).count() == tx.tx_level3_table(spark, sf001).count()


def test_own_settings_win_over_the_global_section(spark, sf001):
    found = config.effective_setup_table(spark, sf001, {"skiprows": "77", "operator": "north"})
    files = {r["file_id"]: str(r["skiprows"]) for r in T.logger_files(spark, sf001).collect()}
    assert {r["file_id"]: r["value"] for r in found.filter("key = 'skiprows'").collect()} == files
    assert {(r["value"], r["source"]) for r in found.filter("key = 'operator'").collect()} == {("north", "global")}


def test_setup_audit_lists_each_fault_once(spark, tmp_path):
    folder, switch = str(tmp_path), START + datetime.timedelta(days=1)
    no_names = ("empty", "s", "tx", 0, [], None, None, [], None, 9)
    write(spark, [file_row("good", ["p_wtr_1"], 1), file_row("bad", ["p_wtr_1", "p_wtr_2"], 2), no_names],
          FILES, folder, "logger_files")
    write(spark, [setup_row(1, "good", until=switch, bolt=1.0), setup_row(2, "good", since=switch, bolt=1.0),
                  setup_row(3, "bad"), setup_row(4, "bad", since=switch, bolt=1.0)], SETUP, folder, "sensor_setup")
    write(spark, [("good", "s", 1, "x"), ("bad", "s", 1, "x"), ("stray", "s", 1, "x")],
          "file_id string, station_id string, line_no bigint, line string", folder, "logger_lines")
    assert sorted(map(str, (tuple(r) for r in audit.setup_faults(spark, folder).collect()))) == sorted(map(str, [
        ("unlisted", "stray", None, None), ("no_lines", "empty", None, None), ("no_setup", "empty", None, None),
        ("no_time", "empty", None, None), ("overlap", "bad", 3, None), ("overlap", "bad", 4, None),
        ("no_height", "bad", 3, 1), ("bad_mode", "bad", 3, 2), ("bad_mode", "bad", 4, 2)]))
    with pytest.raises(ValueError):
        audit.setup_faults(spark, folder, fail=True)
