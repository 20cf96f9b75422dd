"""Line parsing on hand-built files, checked against a plain-Python reading of the same rules.

The files below are made up for the test: headers, comments, blank lines, no-data codes,
suffixed and padded numbers, a changed layout, bad times, too many fields and a cap on
the number of data lines.
"""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from riverflow.functions.timefmt import parse_line_time, parse_time
from riverflow.plans.readings import readings_full_set
from riverflow.plans.tx import tx_level1_table
from riverflow.schema import READING_VARIABLES
from riverflow.sources.logger import classify_lines, data_line_cutoffs, ingest_readings, line_outcome_counts, read_plan

FILES_SCHEMA = ("file_id string, station_id string, file_format string, skiprows int, columns array<string>, "
                "columns_new array<string>, new_setup timestamp_ntz, nodata array<string>, "
                "last_good_data_line bigint, priority int")
LINES_SCHEMA = "file_id string, station_id string, line_no bigint, line string"

SEPARATORS = {"tx": ",", "csv": ";", "mon": "       "}
WS = " \t\r\n\f\v"
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d %H:%M:%S.0"]

FILES = [
    # file_id, station, format, skiprows, columns, columns_new, nodata, last_good_data_line
    ("a/tx/one.txt", "a", "tx", 2, ["time", "p_wtr_1", "t_air", "SKIP_3", "batt_v"], None, ["-9999", "NAN"], None),
    ("a/tx/two.txt", "a", "tx", 1, ["time", "p_wtr_1", "batt_v"], ["time", "p_wtr_1", "batt_v", "t_air"],
     ["-9999"], 9),
    ("b/csv/three.csv", "b", "csv", 3, ["time", "p_wtr_2", "precip_cum", "skip_x"], None, ["-99.9", ""], 7),
    ("b/mon/four.mon", "b", "mon", 0, ["time", "p_wtr_1", "t_wtr_1"], None, ["-9999"], None),
    ("c/tx/five.txt", "c", "tx", 1, ["time", "p_wtr_1"], None, ["-9999"], 1),
]

LINES = {
    "a/tx/one.txt": [
        "Station a, logger export °C",
        "time,p,t,skip,batt",
        "2024-01-01 00:00:00,1000.5,1.5,x,12.5",
        "2024-01-01 00:10:00, 1001.0 ,-9999.0,x,NAN",
        "# maintenance visit",
        "   ",
        "",
        "2024-01-01T00:20:00,1.5d,nan,x,11.0 # after data",
        "2024-01-01 00:30:00,ERR,2.0",
        "2024-01-01 00:40:00,1,2,3,4,5",
        "2024-13-01 00:50:00,1,2,3,4",
        "2024-01-01 00:50:00,1e3,-.5,,+7",
        "2024-01-01 00:50:00,1e3,-.5,,+7",
        "2024-01-01 00:00:00,1000.5,1.5,x,12.5",
    ],
    "a/tx/two.txt": [
        "header",
        "2024-02-01 00:00:00,10,12.0",
        "2024-02-01 00:10:00,11,12.1,3.5",
        "#",
        "2024-02-01 00:20:00,-9999,12.2,4.5",
        "2024-02-01 00:30:00,13",
        "2024-02-01 00:40:00,14,12.4,5.5",
        "2024-02-01 00:50:00,15,12.5,6.5,9",
        "2024-02-01 01:00:00,16,12.6",
        "2024-02-01 01:10:00,17,12.7",
        "2024-02-01 01:20:00,18,12.8",
        "2024-02-01 01:30:00,19,12.9",
        "2024-02-01 01:40:00,20,13.0",
    ],
    "b/csv/three.csv": [
        "h1", "h2", "h3",
        "2024-03-01 00:00:00;0.5;100",
        "2024-03-01 01:00:00;-99.9;101;z",
        "",
        "2024-03-01 02:00:00; ;-99.90",
        "garbage line",
        "2024-03-01 03:00:00;0.7;103",
        "2024-03-01 04:00:00;0.8;104",
    ],
    "b/mon/four.mon": [
        "2024/04/01 00:00:00.0       1.0       2.0",
        "2024/04/01 00:10:00.0       1.1       -9999",
        "2024/04/01 00:20:00.0       1.2",
    ],
    "c/tx/five.txt": [
        "time,p",
        "2024-05-01 00:00:00,1.0",
        "2024-05-01 00:10:00,2.0",
    ],
}


def brute_force(files, lines):
    """Outcome of every line and the readings, by the rules read literally."""
    outcomes, readings = {}, []
    for file_id, station, fmt, skip, cols, cols_new, nodata, last_good in files:
        cap = None if last_good is None else last_good - skip
        n_data = 0
        for no, line in enumerate(lines[file_id], start=1):
            content = line.split("#", 1)[0]
            if no <= skip:
                kind = "header"
            elif content.strip(WS) == "":
                kind = "comment" if "#" in line else "blank"
            else:
                n_data += 1
                kind = "capped" if cap is not None and n_data > cap else "data"
            if kind == "data":
                fields = content.split(SEPARATORS[fmt])
                layout = None
                if cols_new is not None and len(fields) == len(cols_new):
                    layout = cols_new
                elif len(fields) <= len(cols):
                    layout = cols
                time = None
                if layout is not None:
                    for f in FORMATS:
                        try:
                            time = datetime.datetime.strptime(fields[0].strip(WS), f)
                            break
                        except ValueError:
                            pass
                if layout is None or time is None:
                    kind = "rejected"
                else:
                    row = {"station_id": station, "file_id": file_id, "line_no": no, "time": time}
                    for v in READING_VARIABLES:
                        row[v] = None
                        if v in layout and layout.index(v) < len(fields):
                            text = fields[layout.index(v)].strip(WS)
                            value = float(text) if NUMBER.match(text) else None
                            codes = [c.strip(WS) for c in nodata]
                            numeric_codes = [float(c) for c in codes if NUMBER.match(c)]
                            if text in codes or (value is not None and value in numeric_codes):
                                value = None
                            row[v] = value
                    readings.append(row)
            outcomes.setdefault(file_id, []).append(kind)
    return outcomes, readings


@pytest.fixture(scope="module")
def tables(spark):
    files = spark.createDataFrame(
        [(f, s, fmt, skip, cols, new, None, nodata, last, i) for i, (f, s, fmt, skip, cols, new, nodata, last)
         in enumerate(FILES)], FILES_SCHEMA)
    lines = spark.createDataFrame(
        [(f, f.split("/")[0], i, text) for f, rows in LINES.items() for i, text in enumerate(rows, start=1)],
        LINES_SCHEMA)
    return lines, files


@pytest.mark.parametrize("block", [1, 2, 3, 5, 1 << 16])
def test_line_outcomes_match_rules(tables, block):
    lines, files = tables
    expected, _ = brute_force(FILES, LINES)
    got = {r["file_id"]: r for r in line_outcome_counts(lines, files, block).collect()}
    for file_id, kinds in expected.items():
        for kind in ["header", "comment", "blank", "capped", "rejected", "data"]:
            assert got[file_id][f"n_{kind}"] == kinds.count(kind), (file_id, kind, block)


def test_readings_match_rules(tables):
    lines, files = tables
    _, expected = brute_force(FILES, LINES)
    got = ingest_readings(lines, files, block=3).orderBy("file_id", "line_no").collect()
    expected = sorted(expected, key=lambda r: (r["file_id"], r["line_no"]))
    assert [(r["file_id"], r["line_no"]) for r in got] == [(r["file_id"], r["line_no"]) for r in expected]
    for g, e in zip(got, expected):
        assert g["time"] == e["time"], (g, e)
        for v in READING_VARIABLES:
            assert g[v] == e[v], (v, g, e)


def test_cutoff_is_line_of_last_kept_data_line(tables, spark):
    lines, files = tables
    for block in (1, 2, 4, 1 << 16):
        cut = {r["file_id"]: r["cut_line"] for r in data_line_cutoffs(lines, read_plan(files), block).collect()}
        # two.txt keeps 8 data lines (lines 2, 3 and 5 to 10); three.csv keeps 4 (lines 4, 5, 7, 8);
        # five.txt keeps none, which needs no cut-off line.
        assert cut == {"a/tx/two.txt": 10, "b/csv/three.csv": 8}, block


def test_cap_continues_over_pieces(tables, spark):
    lines, files = tables
    first = lines.filter(F.col("line_no") <= 6)
    rest = lines.filter(F.col("line_no") > 6)
    before = (classify_lines(first, files).filter(F.col("kind").isin("data", "rejected", "capped"))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_before")))
    pieces = (classify_lines(first, files).select("file_id", "line_no", "kind")
              .unionByName(classify_lines(rest, files, data_lines_before=before).select("file_id", "line_no", "kind")))
    whole = classify_lines(lines, files).select("file_id", "line_no", "kind")
    assert pieces.exceptAll(whole).count() == 0 and whole.exceptAll(pieces).count() == 0


def test_readings_unique_per_line(spark, sf001):
    from riverflow.plans.readings import ingest_logger_files
    r = ingest_logger_files(spark, sf001)
    assert r.count() == r.select("file_id", "line_no").distinct().count()


def test_times_with_part_seconds_are_rejected(spark):
    texts = ["2024/05/01 10:20:30.0", "2024/05/01 10:20:30.5", "2024/05/01 10:20:30.00", "2024/05/01 10:20:30", "2024-05-01T10:20:30"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t")).alias("t")).collect()
    at = datetime.datetime(2024, 5, 1, 10, 20, 30)
    assert [r["t"] for r in found] == [at, None, None, None, at]


def test_lines_are_not_gathered_by_file(spark, tables, tmp_path):
    """Stored settings and cut-off lines are sent to the lines, which are neither sorted nor dealt out by file."""
    for name, table in zip(("lines", "files"), tables):
        table.write.parquet(f"{tmp_path}/{name}")
    lines, files = spark.read.parquet(f"{tmp_path}/lines"), spark.read.parquet(f"{tmp_path}/files")
    plan = ingest_readings(lines, files)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_usual_times_are_read_as_by_their_layouts(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 00:00:00", "2024-01-01T00:10:00", "2024/01/01 00:10:00.0", "2024/01/01 00:10:00",
             "2024-01-01 24:00:00", "2024-1-1 00:00:00", " 2024-01-01 00:00:00 ", "2024-01-01 00:00:60", "2024-01-01", "0000-01-01 00:00:00",
             "2024-01-01 00:10:00.0", "2024/01/01T00:10:00.0", "2024-01-01 00:10:00\n", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", parse_line_time(F.col("t")).cast("string").alias("a"), parse_time(F.col("t")).cast("string").alias("b")).collect()
    assert [r.a for r in found] == [r.b for r in found]
    assert [r.a is None for r in found] == [False, True, False, False, True, True, True, False, True, True, False, True, True, False, True]


@pytest.mark.parametrize("job", [readings_full_set, tx_level1_table])
def test_lines_are_read_in_compiled_code_and_where_they_lie(spark, sf001, job):
    """Settings go to the lines, not the lines of a file to one task, and no step is too long or unfit to be compiled."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = job(spark, sf001)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        code = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "codegen")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    steps = [line for line in plan.splitlines() if "Generate inline" in line]
    assert steps and all("*(" in line.split("Generate")[0] for line in steps)
    assert "SortMergeJoin" not in plan
    assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8000
