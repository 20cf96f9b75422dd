"""Final discharge, floods, held-out seasons and flag proposals against plain passes over the series."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverflow.plans import raw, records, tx
from riverflow.sources import tables as T
from tests.tables import  START, write

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module")
def level3(spark, sf01):
    return tx.level3_full(spark, sf01).toPandas()


def compare(found, expected, keys):
    found, expected = (d.set_index(keys).sort_index() for d in (found, pd.DataFrame(expected)))
    pd.testing.assert_frame_equal(found, expected[found.columns], check_dtype=False, rtol=1e-7, atol=1e-9)


def test_floods_equal_a_plain_pass(spark, sf01, level3):
    expected = []
    for station, s in level3.assign(q=level3.q_wtr_comb.round(6)).dropna(subset="q").groupby("station_id"):
        s = s.set_index("time").q.sort_index()
        limit = np.sort(s)[-(-len(s) * 95 // 100) - 1]
        high = s[s > limit]
        for _, event in high.groupby((high.index.to_series().diff() > 24 * HOUR).cumsum()):
            inside = s[event.index[0]:event.index[-1]]
            expected.append({"station_id": station, "t0": event.index[0], "t1": event.index[-1], "peak_time": event.idxmax(),
                             "peak_q": event.max(), "high_hours": len(event), "volume_km3": inside.sum() * 3600e-9,
                             "missing_hours": (event.index[-1] - event.index[0]) // HOUR + 1 - len(inside)})
    compare(records.flood_events(spark, sf01).toPandas(), expected, ["station_id", "t0"])


def test_held_out_seasons_equal_a_plain_pass(spark, sf01, level3):
    d = level3[level3.temp_model.eq(True) & level3.q_wtr_comb.notna() & (level3.t_air_pos > 0)].copy()
    d["season"], d["x"] = d.time.dt.year + (d.time.dt.month > 4), d.t_air_pos ** 3.4
    d["default"] = np.where(d.time.dt.month <= 6, 0.17, 0.31)
    expected = []
    for (station, season), s in d.groupby(["station_id", "season"]):
        c = s.default.copy()
        for value in (0.17, 0.31):
            o = d[(d.station_id == station) & (d.season != season) & (d.default == value)]
            if len(o):
                c[s.default == value] = (o.q_wtr_comb * o.x).sum() / (o.x ** 2).sum()
        error, error0 = c * s.x - s.q_wtr_comb, s.default * s.x - s.q_wtr_comb
        expected.append({"station_id": station, "season": season, "n": len(s), "bias": error.mean(), "rmse": (error ** 2).mean() ** 0.5,
                         "rmse_default": (error0 ** 2).mean() ** 0.5, "within_unc": (error.abs() <= 0.7 * c * s.x).mean()})
    assert len(expected) > 1
    compare(records.temperature_model_validation(spark, sf01).toPandas(), expected, ["station_id", "season"])


def test_final_series_takes_both_values_from_one_source(spark):
    at = [START + datetime.timedelta(hours=h) for h in range(5)]
    series = "station_id string, time timestamp_ntz, h_wtr_comb double, q_wtr_comb double, "
    downloaded = [("s", at[0], 1.0, 10.0, 10.0), ("s", at[1], -1.0, None, None), ("s", at[2], None, None, 4.0)]
    sent = [("s", at[0], 0.5, 9.0, 1.0), ("s", at[1], 2.0, 20.0, 3.0), ("s", at[3], 3.0, 30.0, 5.0), ("s", at[4], None, None, 6.0),
            ("other", at[0], 1.0, 7.0, None)]
    found = records.final_series(spark.createDataFrame(downloaded, series + "q_wtr_ext double"),
                                 spark.createDataFrame(sent, series + "q_wtr_mod_all double"),
                                 spark.createDataFrame([("s", True)], "station_id string, temp_model boolean")).orderBy("station_id", "time").collect()
    assert [(r["source"], r["h_wtr_comb"], r["h_diff"], r["q_wtr_comb"], r["q_wtr_ext"]) for r in found] == [
        ("tx", 1.0, None, 7.0, None), ("raw", 1.0, 0.5, 10.0, 10.0), ("raw", -1.0, -3.0, None, 3.0), (None, None, None, None, 4.0),
        ("tx", 3.0, None, 30.0, 30.0), (None, None, None, None, 6.0)]
    assert found[5]["q_wtr_ext_cum"] == pytest.approx(53 * 3600e-9)
    assert found[5]["q_wtr_ext_cum_unc"] == pytest.approx((0.15 * 40 + 0.7 * 13) * 3600e-9) and found[0]["q_wtr_ext_cum"] is None


def test_raw_discharge_is_that_of_the_combined_level(spark, sf01, monkeypatch):
    levels = [(-0.2, 1.0, None), (None, 1.0, 2.0), (None, None, None)]
    rows = [("s", START + datetime.timedelta(hours=i), *h, None) for i, h in enumerate(levels)]
    l1 = spark.createDataFrame(rows, "station_id string, time timestamp_ntz, h_wtr_1 double, h_wtr_2 double, h_wtr_3 double, t_air_baro double")
    monkeypatch.setattr(raw, "raw_level1", lambda *_: l1)
    found = raw.raw_level3(spark, sf01).orderBy("time").collect()
    assert [(r["h_wtr_comb"], r["q_wtr_comb"]) for r in found] == [(-0.2, None), (1.0, pytest.approx(7.50536)), (None, None)]
