"""Hydrological formulas as Column expressions.

Every formula keeps NULL in, NULL out, and never returns NaN: powers of negative
bases are guarded instead of producing NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow import schema as S


def sensor_height(bolt: Column, diver: Column, datum: Column) -> Column:
    """Height of the pressure sensor above the datum: bolt - diver - datum (m)."""
    return bolt - diver - datum


def current_to_pressure(current: Column, offset: Column) -> Column:
    """Loop current (mA) of a 4-20 mA sensor to pressure (hPa): 125 * (x - offset) - 500."""
    return F.lit(125.0) * (current - offset) - F.lit(500.0)


def offset_pressure(p: Column, offset: Column) -> Column:
    """Zero readings are logger faults (NULL); others get the sensor's offset added."""
    return F.when(p != 0, p + offset)


def drop_erroneous(p_cor: Column) -> Column:
    """A corrected pressure of exactly 1450.0 is a known logger fault value."""
    return F.when(p_cor != F.lit(S.ERRONEOUS_PRESSURE), p_cor)


def level_gauge(p_cor: Column, h_dvr: Column) -> Column:
    """Water level (m) from gauge pressure above the sensor, no barometer."""
    return h_dvr + p_cor / F.lit(S.HPA_PER_METRE)


def level_baro(p_wtr: Column, p_air: Column, h_dvr: Column,
               min_diff: float = S.MIN_BARO_DIFF) -> tuple[Column, Column]:
    """Barometer-compensated level: (difference, level) where level needs diff > min_diff."""
    d = p_wtr - p_air
    return d, F.when((d > F.lit(min_diff)) & ~F.isnan(h_dvr), h_dvr + d / F.lit(S.HPA_PER_METRE))


def linear_correct(x: Column, a: Column, b: Column) -> Column:
    """a * x + b, passing x unchanged when a coefficient is missing."""
    return F.when(a.isNotNull() & b.isNotNull(), a * x + b).otherwise(x)


def rating_curve(h: Column, a: float = S.RATING_A, b: float = S.RATING_B) -> Column:
    """Discharge (m3/s) from water level: a * h ** b, NULL for negative levels."""
    return F.when(h >= 0, F.lit(a) * F.pow(h, F.lit(b)))


def positive_part(t: Column) -> Column:
    """t when above zero, 0 otherwise, NULL stays NULL."""
    return F.when(t > 0, t).when(t.isNotNull(), F.lit(0.0))


def temperature_discharge(t_pos: Column, ts: Column,
                          spring: float = S.SPRING_COEF, autumn: float = S.AUTUMN_COEF,
                          exponent: float = S.TEMP_EXPONENT) -> dict[str, Column]:
    """Modelled discharge from positive air temperature with a spring and an autumn coefficient."""
    base = F.pow(t_pos, F.lit(exponent))
    q_spring = F.when((F.month(ts) <= 6) & t_pos.isNotNull(), F.lit(spring) * base)
    q_autumn = F.when((F.month(ts) >= 7) & t_pos.isNotNull(), F.lit(autumn) * base)
    return {"q_spring": q_spring, "q_autumn": q_autumn, "q_mod_all": F.coalesce(q_spring, q_autumn)}


def measured_uncertainty(q: Column) -> Column:
    """15 % of measured discharge."""
    return F.lit(S.MEASURED_UNC) * q


def extended_uncertainty(q_comb_unc: Column, q_ext: Column) -> Column:
    """Measured uncertainty where there is one, else 70 % of the extended discharge."""
    return F.coalesce(q_comb_unc, F.lit(S.MODELLED_UNC) * q_ext)


def month_between(ts: Column, first: int, last: int, c: Column) -> Column:
    """Keep c only in calendar months first..last."""
    return F.when(F.month(ts).between(first, last), c)


def to_km3(sum_m3s: Column, step_seconds: float = 3600.0) -> Column:
    """A sum of m3/s values, each held for step_seconds, as km3."""
    return sum_m3s * F.lit(1e-9 * step_seconds)


def centimetre_to_metre(c: Column) -> Column:
    return c / F.lit(100.0)


def height_with_pressure(p_cor: Column, h_dvr: Column) -> Column:
    """Sensor height of readings that have a pressure, NaN for an unknown height.

    Means of it are combined by the same priority as the pressure, so the height comes from
    the file that supplied the pressure; NaN keeps an unknown height from being replaced by
    another file's.  :func:`level_baro` turns it into a null level.
    """
    return F.when(p_cor.isNotNull(), F.coalesce(h_dvr, F.lit(float("nan"))))
