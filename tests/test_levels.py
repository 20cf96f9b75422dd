"""Levels 1 to 3 against the same rules applied with pandas to the parsed readings."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverflow.plans import levels, outages, products_out, readings, records, tx
from riverflow.sources import tables as T

SENSORS = (1, 2, 3)


def corrected(parsed, setup):
    """Readings in UTC with pressures and levels by the settings of their period."""
    d = parsed.merge(setup, on="file_id")
    d = d[~(d.valid_from > d.time) & ~(d.valid_to <= d.time)].copy()
    d["time"] += pd.to_timedelta(d.utc_offset, unit="h")
    borrowed = d.dh_bolt_2.isna() & d.dh_diver_2.isna()
    for part in ("bolt", "diver"):
        d[f"dh_{part}_2"] = d[f"dh_{part}_2"].where(~borrowed, d[f"dh_{part}_3"])
    for n in SENSORS:
        mode, raw = d[f"pls_m_{n}"], d[f"p_wtr_{n}"]
        p = raw.where(mode != "current", 125 * (raw - d[f"current_offset_{n}"]) - 500)
        cor = (p.where(p != 0) + d[f"p_offset_{n}"]).where(mode.isin(["current", "pressure"]))
        cor = cor.where(cor != 1450.0)
        height = d[f"dh_bolt_{n}"] - d[f"dh_diver_{n}"] - d.dh_0
        level = (height + cor / 98.2).where(mode != "centimeter", raw / 100).where(mode != "meter", raw)
        d[f"p_wtr_{n}"], d[f"p_wtr_{n}_cor"], d[f"h_wtr_{n}"] = p, cor, level
    d["h_wtr_1"] += d.h_offset_1.fillna(0)
    d["p_air_baro_cor"] = d.p_air_baro.where(d.p_air_baro != 0) + d.p_offset_a
    return d


def hourly(d, files):
    """Hourly means per file and period, gaps kept, then per variable the first file that has a value."""
    means = d.assign(time=d.time.dt.floor("h")).groupby(["station_id", "file_id", "setup_id", "time"])[tx.LEVEL1_VARIABLES].mean()
    parts = []
    for (station, file_id, setup_id), part in means.groupby(level=[0, 1, 2]):
        part = part.droplevel([0, 1, 2])
        part = part.reindex(pd.date_range(part.index.min(), part.index.max(), freq="h", name="time")).reset_index()
        parts.append(part.assign(station_id=station, file_id=file_id, setup_id=setup_id))
    rows = pd.concat(parts).merge(files[["file_id", "priority"]], on="file_id")
    rows = rows.merge(d[["setup_id", "valid_from"]].drop_duplicates(), on="setup_id")
    rows = rows.sort_values(["priority", "valid_from"], na_position="first")
    return rows.groupby(["station_id", "time"])[tx.LEVEL1_VARIABLES].first().reset_index()


def masked(l1, flags):
    for f in flags.drop_duplicates().itertuples():
        since = pd.to_datetime(f.t0, format="%d-%m-%Y %H:%M", errors="coerce")
        until = pd.to_datetime(f.t1, format="%d-%m-%Y %H:%M", errors="coerce")
        name = f.variable.strip()
        if name in tx.LEVEL1_VARIABLES and not pd.isna(since):
            l1.loc[(l1.station_id == f.station_id) & (l1.time >= since) & ~(l1.time > until), name] = np.nan
    return l1


def derived(s, station, third):
    """Levels 2 and 3 of one station, rows in time order."""
    s = s.copy()
    rain = s.precip_cum.diff()
    rain = rain.where(~(rain < -0.1), s.precip_cum).clip(lower=0)
    s["rain_amount"] = rain.where(s.t_air >= 0)
    for n in (2, 3):
        a, b = station[f"lvl_a_{n}"], station[f"lvl_b_{n}"]
        if not (pd.isna(a) or pd.isna(b)):
            s[f"h_wtr_{n}"] = a * s[f"h_wtr_{n}"] + b
    order = (3, 2, 1) if third else (1, 2)
    for n in SENSORS:
        s[f"q_wtr_{n}"] = 7.50536 * s[f"h_wtr_{n}"].where(s[f"h_wtr_{n}"] >= 0) ** 2.34002
    for v in "hq":
        s[f"{v}_wtr_comb"] = s[[f"{v}_wtr_{n}" for n in order]].bfill(axis=1).iloc[:, 0]
    s["q_wtr_comb_unc"] = 0.15 * s.q_wtr_comb
    if not station.temp_model:
        return s
    known = not (pd.isna(station.air_a) or pd.isna(station.air_b))
    s["t_air_comb"] = station.air_a * s.t_air + station.air_b if known else s.t_air
    s["t_air_interp"] = s.set_index("time").t_air_comb.interpolate("time", limit_area="inside").values
    s["t_air_smooth"] = s.t_air_interp.rolling(240).mean()
    s["t_air_pos"] = s.t_air_smooth.clip(lower=0)
    month = s.time.dt.month
    s["q_wtr_mod_all"] = np.where(month <= 6, 0.17, 0.31) * s.t_air_pos ** 3.4
    s["q_wtr_ext"] = s.q_wtr_comb.fillna(s.q_wtr_mod_all)
    s["q_wtr_ext_unc"] = s.q_wtr_comb_unc.fillna(0.7 * s.q_wtr_ext)
    season = s.time.dt.year + (month > 4)
    for v, last in (("q_wtr_ext", 10), ("q_wtr_ext_unc", 9)):
        total = s[v].fillna(0).groupby(season).cumsum() * 3600e-9
        s[v.replace("ext", "ext_cum")] = total.where(month.between(5, last))
    return s


def test_levels_equal_a_pandas_pass(spark, sf01):
    files, setup, stations, flags = (t(spark, sf01).toPandas() for t in (T.logger_files, T.sensor_setup, T.stations, T.quality_flags))
    l1 = masked(hourly(corrected(readings.readings(spark, sf01).toPandas(), setup), files), flags)
    lists3 = [any("p_wtr_3" in (names if names is not None else []) for names in pair) for pair in zip(files["columns"], files.columns_new)]
    third = set(files.station_id[lists3])
    stations = stations.set_index("station_id")
    expected = pd.concat([derived(s, stations.loc[name], name in third) for name, s in l1.groupby("station_id")])
    found = tx.level3_full(spark, sf01).toPandas()
    columns = sorted({*tx.LEVEL1_VARIABLES, *tx.LEVEL2_COLUMNS, *tx.LEVEL3_COLUMNS} - {"station_id", "time"})
    expected, found = (d.set_index(["station_id", "time"]).sort_index().reindex(columns=columns).astype(float)
                       for d in (expected, found))
    pd.testing.assert_frame_equal(found, expected, rtol=1e-6, atol=1e-7)


@pytest.mark.parametrize("job, parsed", [
    (records.flood_events, "p_wtr_1 p_wtr_2 p_wtr_3 t_air"),
    (records.final_discharge, "p_air_baro p_wtr_1 p_wtr_2 p_wtr_3 t_air t_air_baro"),
    (outages.level_gaps, "p_wtr_1 p_wtr_2 p_wtr_3 t_air"),
    (products_out.level3_all_steps, "p_wtr_1 p_wtr_2 p_wtr_3 t_air"),
    (levels.season_totals, "p_wtr_1 p_wtr_2 p_wtr_3 t_air"),
    (levels.level_quantiles, "p_wtr_1 p_wtr_2 p_wtr_3 t_air"),
    (levels.sensor_correction_fit, "p_wtr_1 p_wtr_2 p_wtr_3"),
    (levels.rolling_air, "t_air"),
])
def test_lines_are_parsed_for_the_variables_in_use(spark, sf001, job, parsed):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(set(re.findall(r"_o_(\w+)#", plan))) == parsed.split()


def test_level1_has_the_same_rows_for_some_variables(spark, sf001):
    some = ["h_wtr_2", "p_air_baro_cor", "t_air"]
    found, full = tx.tx_level1_table(spark, sf001, variables=some), tx.tx_level1_table(spark, sf001)
    assert found.columns == ["station_id", "time", *some]
    rounded = lambda df: df.select("station_id", "time", *[F.round(v, 9).alias(v) for v in some])
    assert rounded(found).exceptAll(rounded(full)).isEmpty() and rounded(full).exceptAll(rounded(found)).isEmpty()
