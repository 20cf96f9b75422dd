"""Sensor settings: attach the valid setup period to readings and convert readings to level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.functions.timefmt import add_hours


def sensor_heights(setup: DataFrame) -> DataFrame:
    """Adds ``h_dvr_1..3``: bolt - diver - datum; sensor 2 borrows sensor 3's constants
    when it has neither its own bolt nor its own diver height."""
    c = F.col
    own2 = c("dh_bolt_2").isNotNull() | c("dh_diver_2").isNotNull()
    return setup.withColumns({
        "h_dvr_1": hydro.sensor_height(c("dh_bolt_1"), c("dh_diver_1"), c("dh_0")),
        "h_dvr_2": F.when(own2, hydro.sensor_height(c("dh_bolt_2"), c("dh_diver_2"), c("dh_0")))
                    .otherwise(hydro.sensor_height(c("dh_bolt_3"), c("dh_diver_3"), c("dh_0"))),
        "h_dvr_3": hydro.sensor_height(c("dh_bolt_3"), c("dh_diver_3"), c("dh_0")),
    })


def attach_setup(readings: DataFrame, setup: DataFrame, time_col: str = "time") -> DataFrame:
    """Join each reading to the setup row of its file whose half-open period
    ``[valid_from, valid_to)`` holds its file-local time (NULL bounds are open).

    The equality on ``file_id`` keeps this a hash join with the period test as a
    residual.  The setup, a few short rows per file, goes to the readings: the other
    way round, all readings of a file would meet in one task.
    Readings that fall in no period are dropped; periods never overlap.
    ``period`` numbers a file's periods in order of their start, an open start first.
    """
    by_start = Window.partitionBy("file_id").orderBy(F.col("valid_from").asc_nulls_first())
    s = setup.withColumn("period", F.dense_rank().over(by_start)).withColumnRenamed("file_id", "_setup_file")
    t = F.col(time_col)
    cond = ((F.col("file_id") == F.col("_setup_file"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return readings.join(F.broadcast(s), cond, "inner").drop("_setup_file")


def to_utc(df: DataFrame, time_col: str = "time", out: str = "time") -> DataFrame:
    """File-local time plus the setup's whole-hour ``utc_offset``."""
    return df.withColumn(out, add_hours(F.col(time_col), F.col("utc_offset")))


def sensor_levels(with_setup: DataFrame, legacy_mode2: bool = False, offset_sensors: tuple[int, ...] = (1,)) -> DataFrame:
    """Pressure, corrected pressure and level of each sensor by its own mode.

    current    -> pressure = 125 * (mA - offset) - 500, then as pressure
    pressure   -> p_cor = p + offset (0 and a corrected 1450.0 are faults), h = h_dvr + p_cor / 98.2
    centimeter -> h = reading / 100;  meter -> h = reading
    ``h_offset_n`` is added for the sensors in ``offset_sensors`` (sensor 1 by default).
    ``legacy_mode2`` makes sensor 2 test sensor 1's mode for the current conversion.

    Each step is a column of its own: nested into one formula, every step would be computed several times, and the
    compiled code of a reading would outgrow what the JVM optimizes.  Sensors whose readings were not parsed are left out.
    """
    c = F.col
    sensors = [n for n in S.SENSORS if f"p_wtr_{n}" in with_setup.columns]
    is_pressure = {n: c(f"pls_m_{n}").isin(S.MODE_CURRENT, S.MODE_PRESSURE) for n in sensors}

    def pressure(n: int) -> Column:
        conv_mode = c("pls_m_1") if (legacy_mode2 and n == 2) else c(f"pls_m_{n}")
        return F.when(conv_mode == S.MODE_CURRENT, hydro.current_to_pressure(c(f"_raw_{n}"), c(f"current_offset_{n}"))) \
            .otherwise(c(f"_raw_{n}"))

    def level(n: int) -> Column:
        return (F.when(is_pressure[n], hydro.level_gauge(c(f"p_wtr_{n}_cor"), c(f"h_dvr_{n}")))
                 .when(c(f"pls_m_{n}") == S.MODE_CENTIMETER, hydro.centimetre_to_metre(c(f"_raw_{n}")))
                 .when(c(f"pls_m_{n}") == S.MODE_METER, c(f"_raw_{n}")))

    d = with_setup.withColumns({f"_raw_{n}": c(f"p_wtr_{n}") for n in sensors})
    d = d.withColumns({f"p_wtr_{n}": pressure(n) for n in sensors})
    d = d.withColumns({f"p_wtr_{n}_cor": F.when(is_pressure[n], hydro.offset_pressure(c(f"p_wtr_{n}"), c(f"p_offset_{n}")))
                       for n in sensors})
    d = d.withColumns({f"p_wtr_{n}_cor": hydro.drop_erroneous(c(f"p_wtr_{n}_cor")) for n in sensors})
    d = d.withColumns({f"h_wtr_{n}": level(n) for n in sensors})
    with_offset = {f"h_wtr_{n}": F.when(c(f"h_offset_{n}").isNotNull(), c(f"h_wtr_{n}") + c(f"h_offset_{n}"))
                   .otherwise(c(f"h_wtr_{n}")) for n in offset_sensors if n in sensors}
    return d.withColumns(with_offset).drop(*[f"_raw_{n}" for n in sensors])


def corrected_readings(with_setup: DataFrame, legacy_mode2: bool = False) -> DataFrame:
    """Level-1 corrections of single readings: sensor modes, offsets, levels, barometer offset.

    Expects readings joined to :func:`sensor_heights` of the setup.  ``time`` is
    left file-local; shift with :func:`to_utc`.
    """
    d = sensor_levels(with_setup, legacy_mode2)
    if "p_air_baro" not in d.columns:
        return d
    return d.withColumn("p_air_baro_cor", hydro.offset_pressure(F.col("p_air_baro"), F.col("p_offset_a")))
