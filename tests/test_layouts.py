"""Files with a split time field and files whose layout changed, on lines made up for the tests."""

import datetime

from riverflow.sources.logger import dual_layout_readings, flexible_readings
from tests.tables import FILES, LINES, START, file_row


def settings(file_id, fmt, columns, new=None, skip=0):
    row = list(file_row(file_id, columns, 1))
    row[2], row[3], row[5], row[7] = fmt, skip, new, ["-9999"]
    return tuple(row)


def numbered(file_id, lines):
    return [(file_id, "s", i, line) for i, line in enumerate(lines, 1)]


def test_split_time_layout(spark):
    files = spark.createDataFrame([settings("m", "mon", ["p_wtr_2", "t_wtr_2"], skip=1), settings("c", "csv", ["p_wtr_2", "skip_1", "t_wtr_2"]),
                                   settings("plain", "tx", ["p_wtr_2"])], FILES)
    lines = numbered("m", ["head", "# note", " 2024/05/01 00:00:00.0       5.5       1.5  ", "2024/05/01 01:00:00.0 -9999.0",
                           "2024/05/01 02:00:00.0   7 8 9 # end", "2024/13/01 00:00:00.0 1 2", ""])
    lines += numbered("c", ["2024/05/01\t03:00:00.0  1  2  x", "2024-05-01 04:00:00;1"])
    lines += numbered("plain", ["2024-05-01 00:00:00,1", "2024/05/01 00:00:00.0 1"])
    found = flexible_readings(spark.createDataFrame(lines, LINES), files).drop("station_id").collect()
    hour = [START + datetime.timedelta(hours=h) for h in range(4)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("m", 3, hour[0], 5.5, 1.5), ("m", 4, hour[1], None, None), ("m", 5, hour[2], 7.0, 8.0), ("c", 1, hour[3], 1.0, None)]))


def test_layout_follows_the_number_of_fields(spark):
    new = ["time", "p_wtr_1", "batt_v", "skip_x", "t_air"]
    files = spark.createDataFrame([settings("d", "tx", ["p_wtr_1", "t_air"], new), settings("same", "tx", ["t_air"])], FILES)
    lines = numbered("d", [f"{START},1,2", f"{START},1", f"{START},1,12.5,7,3", f"{START},1,2,3", f"{START},1,2,3,4,5", "later,1,2"])
    found = dual_layout_readings(spark.createDataFrame(lines + numbered("same", [f"{START},1"]), LINES), files).collect()
    assert sorted((r["line_no"], r["layout"], r["p_wtr_1"], r["t_air"], r["batt_v"]) for r in found) == [
        (1, "old", 1.0, 2.0, None), (2, "old", 1.0, None, None), (3, "new", 1.0, 3.0, 12.5)]
