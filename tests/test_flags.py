"""Manual flag intervals, parsed and applied, on hand-built rows checked by a plain loop.

The flag rows are made up for the test: an open-ended interval, a blank and an impossible
start, a variable with other case and with surrounding spaces, an unknown variable,
overlapping intervals and a repeated row.
"""

import datetime

from riverflow.operators.masks import mask_intervals
from riverflow.sources.flags import parse_flags

RAW = [
    ("s1", "p_wtr_1", "01-01-2024 02:00", "01-01-2024 04:00"),
    ("s1", "p_wtr_1", "01-01-2024 02:00", "01-01-2024 04:00"),
    ("s1", "  t_air ", "01-01-2024 06:00", ""),
    ("s1", "P_WTR_1", "01-01-2024 00:00", "01-01-2024 09:00"),
    ("s1", "p_wtr_1", "01-01-2024 03:00", "01-01-2024 05:00"),
    ("s1", "batt_v", "", "01-01-2024 09:00"),
    ("s1", "batt_v", "31-02-2024 00:00", "01-03-2024 00:00"),
    ("s1", "no_such_var", "01-01-2024 00:00", ""),
    ("s2", "t_air", "01-01-2024 01:00", "not a date"),
]


def parse(text):
    try:
        return datetime.datetime.strptime(text, "%d-%m-%Y %H:%M")
    except ValueError:
        return None


def test_flags_parse_and_mask_like_a_loop(spark):
    raw = spark.createDataFrame(RAW, "station_id string, variable string, t0 string, t1 string")
    flags = parse_flags(raw)
    want_flags = {(s, v.strip(), parse(a), parse(b)) for s, v, a, b in RAW if parse(a) is not None}
    assert {tuple(r) for r in flags.collect()} == want_flags
    assert flags.count() == len(want_flags)

    start = datetime.datetime(2024, 1, 1)
    rows = [(s, start + datetime.timedelta(hours=h), float(h), float(h) + 0.5, 12.0)
            for s in ("s1", "s2") for h in range(10)]
    df = spark.createDataFrame(rows, "station_id string, time timestamp_ntz, p_wtr_1 double, t_air double, batt_v double")
    got = {(r["station_id"], r["time"]): (r["p_wtr_1"], r["t_air"], r["batt_v"])
           for r in mask_intervals(df, flags, ["p_wtr_1", "t_air", "batt_v"]).collect()}
    assert len(got) == len(rows)
    for s, t, p, ta, b in rows:
        def hit(var):
            return any(fs == s and fv == var and t0 <= t and (t1 is None or t <= t1)
                       for fs, fv, t0, t1 in want_flags)
        want = (None if hit("p_wtr_1") else p, None if hit("t_air") else ta, None if hit("batt_v") else b)
        assert got[(s, t)] == want, (s, t, got[(s, t)], want)
