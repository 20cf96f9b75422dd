"""Queries on one level-1 series per station against plain pandas passes, and the files that products are written to."""

import glob

import numpy as np
import pandas as pd
import pytest

from riverflow.plans import levels, readings, tx
from riverflow.sources import tables as T
from riverflow.sources.flags import parse_flags


@pytest.fixture(scope="module")
def level1(spark, sf01):
    return tx.tx_level1_table(spark, sf01).toPandas().sort_values(["station_id", "time"], ignore_index=True)


def compare(found, expected, keys):
    found, expected = (d.set_index(keys).sort_index() for d in (found.toPandas(), pd.DataFrame(expected)))
    pd.testing.assert_frame_equal(found, expected[found.columns], check_dtype=False, check_index_type=False, rtol=1e-7, atol=1e-9)


def test_older_chain_prefers_the_upper_sensor(spark, sf01, level1):
    d = level1[["station_id", "time"]].copy()
    d["h_wtr_comb"] = level1.h_wtr_2.fillna(level1.h_wtr_1)
    d["q_wtr_comb"] = 7.50536 * d.h_wtr_comb.where(d.h_wtr_comb >= 0) ** 2.34002
    model = level1.station_id.isin(T.stations(spark, sf01).filter("temp_model").toPandas().station_id)
    modelled = np.where(d.time.dt.month <= 6, 0.17, 0.31) * level1.t_air.clip(lower=0) ** 3.4
    d["q_wtr_ext"] = d.q_wtr_comb.fillna(modelled).where(model)
    season = d.time.dt.year + (d.time.dt.month > 4)
    total = d.q_wtr_ext.fillna(0).groupby([d.station_id, season]).cumsum() * 3600e-9
    d["q_wtr_ext_cum"] = total.where(model & d.time.dt.month.between(5, 10))
    compare(levels.two_sensor_level3(spark, sf01), d, ["station_id", "time"])


def test_sensor_lines_equal_a_least_squares_fit(spark, sf01, level1):
    expected = []
    for station, s in level1.groupby("station_id"):
        for k in (2, 3):
            both = s[["h_wtr_1", f"h_wtr_{k}"]].dropna()
            if len(both):
                y, x = both.to_numpy().T
                a, b = np.polyfit(x, y, 1) if len(both) > 1 and x.min() < x.max() else (np.nan, np.nan)
                expected.append({"station_id": station, "sensor": k, "n": len(both), "a": a, "b": b})
    compare(levels.sensor_correction_fit(spark, sf01), expected, ["station_id", "sensor"])


def test_hours_outside_two_deviations_are_dropped(spark, sf01, level1):
    d = level1[["station_id", "time", "h_wtr_1", "h_wtr_2"]].assign(d=level1.h_wtr_1 - level1.h_wtr_2)
    of_station = d.groupby("station_id").d
    near = (d.d - of_station.transform("median")).abs() <= 2 * of_station.transform("std", ddof=0)
    compare(levels.sensor_pair_std(spark, sf01), d[near & (level1.t_air >= 0)], ["station_id", "time"])


def test_flag_coverage_counts_blanked_hours(spark, sf01, level1):
    flags, expected = parse_flags(T.quality_flags(spark, sf01)).toPandas(), []
    for (station, variable), some in flags.groupby(["station_id", "variable"]):
        known = variable in tx.LEVEL1_VARIABLES
        s = level1[level1.station_id == station]
        hit = np.zeros(len(s), bool)
        for f in some.itertuples():
            hit |= ((s.time >= f.t0) & ~(s.time > f.t1)).to_numpy()
        expected.append({"station_id": station, "variable": variable, "n_flags": len(some), "unmatched": not known,
                         "hours_blanked": int((hit & s[variable].notna()).sum()) if known else 0})
    compare(levels.flag_coverage_table(spark, sf01), expected, ["station_id", "variable"])


def test_battery_health_comes_from_uncorrected_steps(spark, sf01):
    steps, expected = readings.level1_uncorrected(spark, sf01, 10).toPandas().dropna(subset="batt_v").sort_values("time"), []
    for station in T.logger_files(spark, sf01).toPandas().station_id.unique():
        s = steps[steps.station_id == station]
        last = s.iloc[-1] if len(s) else None
        expected.append({"station_id": station, "last_time": last.time if len(s) else pd.NaT, "last_batt_v": last.batt_v if len(s) else np.nan,
                         "n_steps": len(s), "n_low": (s.batt_v < 11.5).sum(), "low_share": (s.batt_v < 11.5).mean() if len(s) else np.nan})
    compare(readings.station_battery_health(spark, sf01), expected, ["station_id"])
