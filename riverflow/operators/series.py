"""Row-ordered series steps per station: rolling mean, interpolation, rain, seasonal sums.

All steps order by time inside ``partitionBy(keys)``; when several run on the same
keys they share one shuffle and one sort.  Frames are row frames, stated
explicitly (the default with ``orderBy`` would be a range frame).
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from riverflow import schema as S
from riverflow.functions import hydro
from riverflow.functions.timefmt import season_of


def ordered(keys: list[str], time_col: str = "time"):
    return Window.partitionBy(*keys).orderBy(time_col)


def rolling_mean_full(c: Column, keys: list[str], n: int = S.ROLLING_ROWS,
                      time_col: str = "time") -> Column:
    """Mean over this row and the n-1 before it, NULL unless all n rows have a value."""
    w = ordered(keys, time_col).rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def _secs(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1e6)


def interpolate_linear(c: Column, keys: list[str], time_col: str = "time") -> Column:
    """Fill interior NULLs linearly in elapsed time between the neighbouring values;
    NULLs before the first and after the last value stay NULL."""
    t = F.col(time_col)
    point = F.when(c.isNotNull(), F.struct(t.alias("t"), c.alias("v")))
    back = ordered(keys, time_col).rowsBetween(Window.unboundedPreceding, 0)
    # A frame reaching to the end is re-evaluated per row; a reversed growing frame is linear.
    fwd = (Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
           .rowsBetween(Window.unboundedPreceding, 0))
    prev = F.last(point, ignorenulls=True).over(back)
    nxt = F.last(point, ignorenulls=True).over(fwd)
    frac = (_secs(t) - _secs(prev["t"])) / (_secs(nxt["t"]) - _secs(prev["t"]))
    return F.when(c.isNotNull(), c).otherwise(prev["v"] + (nxt["v"] - prev["v"]) * frac)


def rain_per_step(gauge: Column, t_air: Column, keys: list[str], reset: str = "use_current",
                  time_col: str = "time") -> Column:
    """Rain of each row, from a gauge that adds up: its increase since the row before, never below 0.

    A fall of more than ``PRECIP_TOLERANCE`` is a reset.  Its row then has the gauge's new value
    (``reset="use_current"``), no rain (``"zero"``), NULL (``"nan"``), or what a counter shows that
    went on from 0 at ``PRECIP_ROLLOVER`` (``"rollover"``).  Only rows with an air temperature of
    0 or more have rain; the others are NULL.
    """
    increase = gauge - F.lag(gauge).over(ordered(keys, time_col))
    after_reset = {"use_current": gauge, "zero": F.lit(0.0), "nan": F.lit(None).cast("double"),
                   "rollover": increase + S.PRECIP_ROLLOVER}[reset]
    rain = F.when(increase < -S.PRECIP_TOLERANCE, after_reset).otherwise(increase)
    return F.when(t_air >= 0, F.when(rain < 0, 0.0).otherwise(rain))


def season_running_sum(c: Column, keys: list[str], time_col: str = "time") -> Column:
    """Running sum per hydrological season in time order; NULL counts as 0, so a NULL row
    carries the running sum."""
    t = F.col(time_col)
    w = (Window.partitionBy(*keys, season_of(t)).orderBy(time_col)
         .rowsBetween(Window.unboundedPreceding, 0))
    return F.sum(F.coalesce(c, F.lit(0.0))).over(w)


def season_cumsum(q: Column, q_unc: Column, keys: list[str], time_col: str = "time",
                  step_seconds: float = 3600.0) -> dict[str, Column]:
    """Seasonal cumulative volume (km3) kept in May-October, its uncertainty in May-September.

    ``step_seconds`` is the time each value stands for; it stays 3600 at every step by default.
    """
    t = F.col(time_col)
    cum = hydro.to_km3(season_running_sum(q, keys, time_col), step_seconds)
    cum_unc = hydro.to_km3(season_running_sum(q_unc, keys, time_col), step_seconds)
    return {"cum": hydro.month_between(t, 5, 10, cum), "cum_unc": hydro.month_between(t, 5, 9, cum_unc)}
