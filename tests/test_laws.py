"""Jobs without a SQL statement of their result, checked by laws and brute force.

* blockwise long-series steps equal the plain one-window-per-series steps;
* the window steps equal a plain-Python loop over a hand-built series;
* the streamed hourly means equal the batch means of the same lines;
* the sensor agreement test equals a pandas computation of median and MAD;
* seasonal totals and monthly completeness equal pandas passes over the level-3 table.
"""

import datetime
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverflow.operators.series import interpolate_linear, rain_per_step, rolling_mean_full
from riverflow.plans import blocked, readings, streams, tx
from riverflow.sources import tables as T
from riverflow.session import kept
from riverflow.sources.flags import parse_flags
from riverflow.sources.logger import classify_lines, readings_from_classified
from riverflow.operators.setup import attach_setup, sensor_heights, to_utc
from riverflow.streaming.ingest import hourly_means

SERIES_SCHEMA = "station_id string, time timestamp_ntz, t_air double, precip_cum double, p_wtr_1 double"


def built_series():
    """Two made-up hourly series: gaps at the start, inside (longer than a block) and at the end,
    gauge resets and a counter wrap, and stuck runs that cross block borders."""
    rows = []
    start = datetime.datetime(2024, 4, 28)
    for station, n in (("s1", 70), ("s2", 23)):
        total = 0.0
        for i in range(n):
            t = start + datetime.timedelta(hours=i)
            temp = None if i < 3 or 20 <= i < 31 or i >= n - 2 or i % 13 == 0 else (i % 7) - 2.5
            total = 0.0 if i in (15, 40) else total + (i % 4) * 0.5
            p = 5.0 if 8 <= i < 14 or 27 <= i < 33 else (None if i % 11 == 0 else float(i))
            rows.append((station, t, temp, total, p))
    return rows


def as_rows(df, cols):
    return {(r["station_id"], r["time"]): tuple(r[c] for c in cols) for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("rows", [4, 7, 64])
def test_blocked_steps_equal_plain_steps(spark, rows):
    df = spark.createDataFrame(built_series(), SERIES_SCHEMA)
    cols = ["t_roll", "t_interp", "rain", "p_wtr_1_m"]
    got = as_rows(blocked.blocked_steps(df, ["station_id"], rows=rows, n=3, threshold=4, time_block_days=1), cols)
    want = as_rows(blocked.plain_steps(df, ["station_id"], n=3, threshold=4), cols)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if not all(close(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad, bad[:3]


def test_level3_in_blocks_equals_whole_series(spark, sf001):
    l1 = kept(tx.tx_level1_table(spark, sf001), "laws-level1")
    flags, stations, files = parse_flags(T.quality_flags(spark, sf001)), T.stations(spark, sf001), T.logger_files(spark, sf001)
    plain = tx.level3_from_level2(tx.level2_from_level1(l1, flags, stations), files)
    cols = [c for c in plain.columns if c not in ("station_id", "time")]
    got, want = (df.select("station_id", "time", *cols).toPandas().set_index(["station_id", "time"]).sort_index()
                 for df in (blocked.level3_in_blocks(l1, flags, stations, files, rows=250), plain))
    assert want["q_wtr_ext_cum"].notna().any() and want.groupby("station_id").size().max() > 500
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-9)
    assert blocked.level3_in_blocks(l1.limit(0), flags, stations, files).count() == 0


def test_window_steps_match_python_loop(spark):
    data = built_series()
    df = spark.createDataFrame(data, SERIES_SCHEMA)
    keys = ["station_id"]
    out = df.select("station_id", "time",
                    rolling_mean_full(F.col("t_air"), keys, 3).alias("roll"),
                    interpolate_linear(F.col("t_air"), keys).alias("interp"),
                    rain_per_step(F.col("precip_cum"), F.col("t_air"), keys).alias("rain"))
    got = as_rows(out, ["roll", "interp", "rain"])
    for station in ("s1", "s2"):
        s = [r for r in data if r[0] == station]
        temps = [r[2] for r in s]
        known = [i for i, v in enumerate(temps) if v is not None]
        for i, (_, t, temp, total, _) in enumerate(s):
            window = temps[max(0, i - 2): i + 1]
            roll = sum(window) / 3 if len(window) == 3 and None not in window else None
            if temp is not None:
                interp = temp
            else:
                before = [j for j in known if j < i]
                after = [j for j in known if j > i]
                interp = None
                if before and after:
                    j, k = before[-1], after[0]
                    interp = temps[j] + (temps[k] - temps[j]) * (i - j) / (k - j)
            rain = None
            if i > 0:
                inc = total - s[i - 1][3]
                if inc < -0.1:
                    inc = total
                inc = max(inc, 0.0)
                rain = inc if temp is not None and temp >= 0 else None
            want = (roll, interp, rain)
            assert all(close(a, b) for a, b in zip(got[(station, t)], want)), (station, t, got[(station, t)], want)


def test_streamed_hourly_means_equal_batch_means(spark, sf001):
    files = T.logger_files(spark, sf001)
    classified = classify_lines(T.logger_lines(spark, sf001), files)
    readings = to_utc(attach_setup(readings_from_classified(classified), sensor_heights(T.sensor_setup(spark, sf001))))
    want_df = hourly_means(readings.select("station_id", "file_id", "time", "p_wtr_1", "t_air", "batt_v"))
    got_df = streams.stream_hourly(spark, sf001)
    cols = ["p_wtr_1", "t_air", "batt_v", "n"]
    key = lambda r: (r["station_id"], r["file_id"], r["time"])
    got = {key(r): tuple(r[c] for c in cols) for r in got_df.collect()}
    want = {key(r): tuple(r[c] for c in cols) for r in want_df.collect()}
    assert got.keys() == want.keys()
    assert all(all(close(a, b) for a, b in zip(got[k], want[k])) for k in want)


def test_sensor_agreement_matches_pandas(spark, sf01):
    from riverflow.plans import levels
    l1 = tx.tx_level1_table(spark, sf01).select("station_id", "time", "h_wtr_1", "h_wtr_2", "t_air").toPandas()
    l1["d"] = l1["h_wtr_1"] - l1["h_wtr_2"]
    want = {}
    for station, g in l1.groupby("station_id"):
        d = g["d"].dropna()
        m = d.median() if len(d) else None
        mad = (d - m).abs().median() if len(d) else None
        for row in g.itertuples():
            ok = (m is not None and not math.isnan(row.d) and not math.isnan(row.t_air)
                  and abs(row.d - m) <= 2 * 1.4826 * mad and row.t_air >= 0)
            want[(station, row.time.to_pydatetime())] = ok
    got = {(r["station_id"], r["time"]): r["keep"] for r in levels.sensor_pair_mad(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert sum(want.values()) > 0
    bad = [k for k in want if bool(got[k]) != want[k]]
    assert not bad, bad[:3]


def test_season_totals_match_pandas(spark, sf01):
    from riverflow.plans import levels
    model = {r["station_id"] for r in T.stations(spark, sf01).filter("temp_model").collect()}
    l3 = tx.tx_level3_table(spark, sf01).toPandas()
    l3 = l3[l3["station_id"].isin(model)]
    l3["season"] = l3["time"].dt.year + (l3["time"].dt.month >= 5).astype(int)
    want = {}
    for (station, season), g in l3.sort_values("time").groupby(["station_id", "season"]):
        melt = g[g["time"].dt.month.between(5, 10)]
        if melt.empty:
            continue
        cum, unc = g["q_wtr_ext_cum"].dropna(), g["q_wtr_ext_cum_unc"].dropna()
        want[(station, season)] = (
            cum.iloc[-1] if len(cum) else None, unc.iloc[-1] if len(unc) else None,
            int(melt["q_wtr_comb"].notna().sum()),
            int((melt["q_wtr_ext"].notna() & melt["q_wtr_comb"].isna()).sum()))
    cols = ["volume_km3", "volume_unc_km3", "hours_measured", "hours_modelled"]
    got = {(r["station_id"], r["season"]): tuple(r[c] for c in cols)
           for r in levels.season_totals(spark, sf01).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_monthly_completeness_matches_pandas(spark, sf01):
    import calendar
    from riverflow.plans import levels
    l3 = tx.tx_level3_table(spark, sf01).select("station_id", "time", "h_wtr_comb").toPandas()
    l3["month"] = l3["time"].dt.to_period("M").dt.to_timestamp()
    want = {}
    for (station, month), g in l3.groupby(["station_id", "month"]):
        hours = calendar.monthrange(month.year, month.month)[1] * 24
        n = int(g["h_wtr_comb"].notna().sum())
        want[(station, month.date())] = (hours, n, n / hours)
    got = {(r["station_id"], r["month"]): (r["hours_in_month"], r["hours_with_level"], r["completeness"])
           for r in levels.monthly_level_completeness(spark, sf01).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])
