"""Queries over published level-3 releases: combination, comparison, units and seasonal volume.

Release ``2025.1`` is the newer product (A) and ``2024.1`` the older one (B) unless
the caller passes other labels.  Each job reads ``published_series`` from a data
folder; the ``*_SQL`` constants state the same results in plain SQL over tables of
the same names, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.functions import hydro
from riverflow.functions.timefmt import calendar_columns, season_of
from riverflow.operators.combine import combine_first, merge_override
from riverflow.operators.series import season_running_sum
from riverflow.sources import tables as T

NEW, OLD = "2025.1", "2024.1"
KEYS = ["station_id", "time"]
VALUES = ["h_wtr_comb", "q_wtr_ext"]


def release(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.col("release") == label).drop("release")


def combine_releases(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD) -> DataFrame:
    """Per station and hour, each variable from release ``a`` where present, else from ``b``."""
    p = T.published_series(spark, folder)
    return combine_first(release(p, a), release(p, b), KEYS, VALUES)


COMBINE_RELEASES_SQL = """
SELECT coalesce(a.station_id, b.station_id) AS station_id, coalesce(a.time, b.time) AS time,
       coalesce(a.h_wtr_comb, b.h_wtr_comb) AS h_wtr_comb, coalesce(a.q_wtr_ext, b.q_wtr_ext) AS q_wtr_ext
FROM (SELECT * FROM published_series WHERE release = '2025.1') a
FULL OUTER JOIN (SELECT * FROM published_series WHERE release = '2024.1') b
  ON a.station_id = b.station_id AND a.time = b.time
"""


def override_releases(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD) -> DataFrame:
    """Outer merge: level taken whole from ``a`` (never filled from ``b``), discharge from ``b``."""
    p = T.published_series(spark, folder)
    out = merge_override(release(p, a).select(*KEYS, "h_wtr_comb"),
                         release(p, b).select(*KEYS, "h_wtr_comb", "q_wtr_ext"), KEYS)
    return out.select(*KEYS, "h_wtr_comb", "q_wtr_ext")


OVERRIDE_RELEASES_SQL = """
SELECT coalesce(a.station_id, b.station_id) AS station_id, coalesce(a.time, b.time) AS time,
       a.h_wtr_comb AS h_wtr_comb, b.q_wtr_ext AS q_wtr_ext
FROM (SELECT * FROM published_series WHERE release = '2025.1') a
FULL OUTER JOIN (SELECT * FROM published_series WHERE release = '2024.1') b
  ON a.station_id = b.station_id AND a.time = b.time
"""


def discharge_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge from the rating curve of the level, else the published extended discharge."""
    p = T.published_series(spark, folder)
    q_rating = hydro.rating_curve(F.col("h_wtr_comb"))
    return p.select("release", *KEYS, F.coalesce(q_rating, F.col("q_wtr_ext")).alias("q"),
                    (q_rating.isNull() & F.col("q_wtr_ext").isNotNull()).alias("filled"))


DISCHARGE_WITH_FALLBACK_SQL = """
SELECT release, station_id, time,
       coalesce(CASE WHEN h_wtr_comb >= 0 THEN 7.50536 * pow(h_wtr_comb, 2.34002) END, q_wtr_ext) AS q,
       (CASE WHEN h_wtr_comb >= 0 THEN 1 END) IS NULL AND q_wtr_ext IS NOT NULL AS filled
FROM published_series
"""


def _ceil_hour(ts: Column) -> Column:
    trunc = F.date_trunc("hour", ts).cast("timestamp_ntz")
    return F.when(trunc == ts, trunc).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))


def aligned_releases(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD) -> DataFrame:
    """Both releases on one hourly grid over the range both cover, per station.

    The grid comes from per-station first/last times (a one-row-per-station
    aggregate); both releases are matched to it with exact-time outer joins.
    """
    p = T.published_series(spark, folder)
    ra, rb = release(p, a), release(p, b)
    span_a = ra.groupBy("station_id").agg(F.min("time").alias("a0"), F.max("time").alias("a1"))
    span_b = rb.groupBy("station_id").agg(F.min("time").alias("b0"), F.max("time").alias("b1"))
    spans = span_a.join(span_b, "station_id").select(
        "station_id", _ceil_hour(F.greatest("a0", "b0")).alias("t0"), F.least("a1", "b1").alias("t1"))
    grid = spans.filter(F.col("t0") <= F.col("t1")).select(
        "station_id", F.explode(F.sequence("t0", "t1", F.expr("INTERVAL 1 HOUR"))).alias("time"))
    out = (grid.join(ra.select(*KEYS, F.col("h_wtr_comb").alias("h_a"), F.col("q_wtr_ext").alias("q_a")),
                     KEYS, "left")
               .join(rb.select(*KEYS, F.col("h_wtr_comb").alias("h_b"), F.col("q_wtr_ext").alias("q_b")),
                     KEYS, "left"))
    return out.select(*KEYS, "h_a", "q_a", "h_b", "q_b")


ALIGNED_RELEASES_SQL = """
WITH a AS (SELECT * FROM published_series WHERE release = '2025.1'),
     b AS (SELECT * FROM published_series WHERE release = '2024.1'),
     span AS (
       SELECT x.station_id, greatest(x.t0, y.t0) AS t0, least(x.t1, y.t1) AS t1
       FROM (SELECT station_id, min(time) t0, max(time) t1 FROM a GROUP BY 1) x
       JOIN (SELECT station_id, min(time) t0, max(time) t1 FROM b GROUP BY 1) y USING (station_id)),
     grid AS (
       SELECT station_id, unnest(generate_series(
         CASE WHEN date_trunc('hour', t0) = t0 THEN t0 ELSE date_trunc('hour', t0) + INTERVAL 1 HOUR END,
         t1, INTERVAL 1 HOUR)) AS time
       FROM span WHERE t0 <= t1)
SELECT g.station_id, g.time, a.h_wtr_comb AS h_a, a.q_wtr_ext AS q_a, b.h_wtr_comb AS h_b, b.q_wtr_ext AS q_b
FROM grid g
LEFT JOIN a ON a.station_id = g.station_id AND a.time = g.time
LEFT JOIN b ON b.station_id = g.station_id AND b.time = g.time
"""


def release_difference(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD) -> DataFrame:
    """A minus B for level and discharge on the (station, time) rows both releases have."""
    p = T.published_series(spark, folder)
    j = release(p, a).alias("a").join(release(p, b).alias("b"), KEYS)
    return j.select(*KEYS, (F.col("a.h_wtr_comb") - F.col("b.h_wtr_comb")).alias("diff_h"),
                    (F.col("a.q_wtr_ext") - F.col("b.q_wtr_ext")).alias("diff_q"))


RELEASE_DIFFERENCE_SQL = """
SELECT a.station_id, a.time, a.h_wtr_comb - b.h_wtr_comb AS diff_h, a.q_wtr_ext - b.q_wtr_ext AS diff_q
FROM (SELECT * FROM published_series WHERE release = '2025.1') a
JOIN (SELECT * FROM published_series WHERE release = '2024.1') b
  ON a.station_id = b.station_id AND a.time = b.time
"""


def release_rating_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge from published level by the rating curve (NULL for negative or missing level)."""
    p = T.published_series(spark, folder)
    return p.select("release", *KEYS, hydro.rating_curve(F.col("h_wtr_comb")).alias("q"))


RELEASE_RATING_CURVE_SQL = """
SELECT release, station_id, time, CASE WHEN h_wtr_comb >= 0 THEN 7.50536 * pow(h_wtr_comb, 2.34002) END AS q
FROM published_series
"""


def release_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """15 % of rating-curve discharge, else 70 % of the extended (fallback) discharge."""
    p = T.published_series(spark, folder)
    q_comb = hydro.rating_curve(F.col("h_wtr_comb"))
    q_ext = F.coalesce(q_comb, F.col("q_wtr_ext"))
    unc = hydro.measured_uncertainty(q_comb)
    return p.select("release", *KEYS, unc.alias("q_comb_unc"),
                    hydro.extended_uncertainty(unc, q_ext).alias("q_ext_unc"))


RELEASE_UNCERTAINTY_SQL = """
WITH q AS (SELECT release, station_id, time,
                  CASE WHEN h_wtr_comb >= 0 THEN 7.50536 * pow(h_wtr_comb, 2.34002) END AS q_comb, q_wtr_ext
           FROM published_series)
SELECT release, station_id, time, 0.15 * q_comb AS q_comb_unc,
       coalesce(0.15 * q_comb, 0.7 * coalesce(q_comb, q_wtr_ext)) AS q_ext_unc
FROM q
"""


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every product time, as used in reports."""
    p = T.published_series(spark, folder)
    cal = calendar_columns(F.col("time"))
    return p.select("release", *KEYS, *[e.alias(k) for k, e in cal.items()])


RELEASE_CALENDAR_SQL = """
SELECT release, station_id, time, year(time)::INT AS year, month(time)::INT AS month, day(time)::INT AS day,
       hour(time)::INT AS hour, dayofyear(time)::INT AS day_of_year,
       (time::DATE - DATE '2000-01-01')::INT AS days_since_2000
FROM published_series
"""


def in_period(ts: Column, start: str, end: str) -> Column:
    """start <= ts < end + 1 day: both end dates included to the end of the last day."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def release_period(spark: SparkSession, folder: str, start: str = "2024-05-01",
                   end: str = "2024-09-30") -> DataFrame:
    """Product rows inside a date slice, both end dates included."""
    p = T.published_series(spark, folder)
    return p.filter(in_period(F.col("time"), start, end)).select("release", *KEYS, *VALUES)


RELEASE_PERIOD_SQL = """
SELECT release, station_id, time, h_wtr_comb, q_wtr_ext FROM published_series
WHERE time >= TIMESTAMP '2024-05-01' AND time < TIMESTAMP '2024-10-01'
"""


def adjust_in_period(c: Column, ts: Column, start: str, end: str, delta: float) -> Column:
    """Add ``delta`` to ``c`` inside the slice; rows outside are unchanged."""
    return F.when(in_period(ts, start, end), c + F.lit(delta)).otherwise(c)


def release_level_adjusted(spark: SparkSession, folder: str, start: str = "2024-05-01",
                           end: str = "2024-09-30", delta: float = 0.05) -> DataFrame:
    """Published level with a constant added inside a date slice (a datum correction)."""
    p = T.published_series(spark, folder)
    return p.select("release", *KEYS,
                    adjust_in_period(F.col("h_wtr_comb"), F.col("time"), start, end, delta).alias("h_adj"))


RELEASE_LEVEL_ADJUSTED_SQL = """
SELECT release, station_id, time,
       CASE WHEN time >= TIMESTAMP '2024-05-01' AND time < TIMESTAMP '2024-10-01'
            THEN h_wtr_comb + 0.05 ELSE h_wtr_comb END AS h_adj
FROM published_series
"""


def release_month_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Extended discharge kept in May-October and, for its uncertainty, in May-September."""
    p = T.published_series(spark, folder)
    q, t = F.col("q_wtr_ext"), F.col("time")
    return p.select("release", *KEYS, hydro.month_between(t, 5, 10, q).alias("q_may_oct"),
                    hydro.month_between(t, 5, 9, q).alias("q_may_sep"))


RELEASE_MONTH_MASK_SQL = """
SELECT release, station_id, time,
       CASE WHEN month(time) BETWEEN 5 AND 10 THEN q_wtr_ext END AS q_may_oct,
       CASE WHEN month(time) BETWEEN 5 AND 9 THEN q_wtr_ext END AS q_may_sep
FROM published_series
"""


def release_units(spark: SparkSession, folder: str) -> DataFrame:
    """Level in centimetres and one hour of discharge as a volume in km3."""
    p = T.published_series(spark, folder)
    return p.select("release", *KEYS, (F.col("h_wtr_comb") * F.lit(100.0)).alias("h_cm"),
                    hydro.to_km3(F.col("q_wtr_ext")).alias("q_km3"))


RELEASE_UNITS_SQL = """
SELECT release, station_id, time, h_wtr_comb * 100 AS h_cm, q_wtr_ext * 1e-9 * 3600 AS q_km3
FROM published_series
"""


def release_season_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running seasonal discharge volume from 1 May (km3), masked to the melt months."""
    p = T.published_series(spark, folder)
    keys = ["release", "station_id"]
    q, t = F.col("q_wtr_ext"), F.col("time")
    cum = hydro.to_km3(season_running_sum(q, keys))
    cum_unc = hydro.to_km3(season_running_sum(F.lit(0.7) * q, keys))
    return p.select("release", *KEYS, season_of(t).alias("season"),
                    hydro.month_between(t, 5, 10, cum).alias("q_cum"),
                    hydro.month_between(t, 5, 9, cum_unc).alias("q_cum_unc"))


RELEASE_SEASON_VOLUME_SQL = """
WITH s AS (
  SELECT release, station_id, time,
         CASE WHEN month(time) <= 4 THEN year(time) ELSE year(time) + 1 END AS season, q_wtr_ext
  FROM published_series)
SELECT release, station_id, time, season::INT AS season,
       CASE WHEN month(time) BETWEEN 5 AND 10 THEN
         (SELECT sum(coalesce(x.q_wtr_ext, 0)) FROM s x WHERE x.release = s.release AND x.station_id = s.station_id
            AND x.season = s.season AND x.time <= s.time) * 1e-9 * 3600 END AS q_cum,
       CASE WHEN month(time) BETWEEN 5 AND 9 THEN
         (SELECT sum(coalesce(0.7 * x.q_wtr_ext, 0)) FROM s x WHERE x.release = s.release AND x.station_id = s.station_id
            AND x.season = s.season AND x.time <= s.time) * 1e-9 * 3600 END AS q_cum_unc
FROM s
"""


def discharge_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which each release has at least one discharge value, with the hours that day."""
    p = T.published_series(spark, folder).filter(F.col("q_wtr_ext").isNotNull())
    return (p.groupBy("release", "station_id", F.to_date("time").alias("day"))
             .agg(F.count(F.lit(1)).cast("long").alias("n_hours")))


DISCHARGE_DAYS_SQL = """
SELECT release, station_id, time::DATE AS day, count(*) AS n_hours
FROM published_series WHERE q_wtr_ext IS NOT NULL GROUP BY ALL
"""


def equal_width_histogram(values: DataFrame, key: str, value: str, bins: int = 100) -> DataFrame:
    """Equal-width counts per key from min to max, the last bin closed on the right.

    All ``bins`` bins appear (empty ones with count 0); when min = max the range is
    widened by 0.5 on each side.  Only a one-row-per-key range table meets the values.
    """
    v = values.select(key, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    rng = v.groupBy(key).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    rng = rng.select(key,
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    counts = v.join(rng, key).groupBy(key, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = rng.select(key, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = all_bins.join(counts, [key, "bin"], "left")
    return out.select(key, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def difference_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """100-bin histogram of the discharge difference between the two releases, per station."""
    return equal_width_histogram(release_difference(spark, folder), "station_id", "diff_q", bins)


DIFFERENCE_HISTOGRAM_SQL = """
WITH d AS (
  SELECT a.station_id, a.q_wtr_ext - b.q_wtr_ext AS v
  FROM (SELECT * FROM published_series WHERE release = '2025.1') a
  JOIN (SELECT * FROM published_series WHERE release = '2024.1') b
    ON a.station_id = b.station_id AND a.time = b.time
  WHERE a.q_wtr_ext IS NOT NULL AND b.q_wtr_ext IS NOT NULL),
r AS (
  SELECT station_id,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM d GROUP BY 1),
c AS (
  SELECT d.station_id, least(floor((v - lo) / ((hi - lo) / 100)), 99)::INT AS bin, count(*) AS n
  FROM d JOIN r USING (station_id) GROUP BY ALL),
g AS (SELECT station_id, lo, hi, unnest(range(0, 100))::INT AS bin FROM r)
SELECT g.station_id, g.bin, lo + bin * ((hi - lo) / 100) AS lower, lo + (bin + 1) * ((hi - lo) / 100) AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (station_id, bin)
"""


def compare_releases(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD,
                     offsets: list[tuple[str, str, float]] | None = None) -> DataFrame:
    """Both releases on their common hourly range with level and discharge differences.

    ``offsets`` are (start, end, delta) corrections added to release ``a``'s level
    inside date slices before differencing (none by default).
    """
    al = aligned_releases(spark, folder, a, b)
    h_a = F.col("h_a")
    for start, end, delta in offsets or []:
        h_a = adjust_in_period(h_a, F.col("time"), start, end, delta)
    al = al.withColumn("h_a", h_a)
    return al.select(*KEYS, "h_a", "h_b", (F.col("h_a") - F.col("h_b")).alias("diff_h"), "q_a", "q_b",
                     (F.col("q_a") - F.col("q_b")).alias("diff_q"))


def compare_releases_report(spark: SparkSession, folder: str, a: str = NEW, b: str = OLD,
                            bins: int = 100) -> dict[str, DataFrame]:
    """The three comparison products: aligned differences, difference histogram, availability days."""
    aligned = compare_releases(spark, folder, a, b)
    return {
        "aligned": aligned,
        "histogram": equal_width_histogram(aligned, "station_id", "diff_q", bins),
        "availability": discharge_days(spark, folder).filter(F.col("release").isin(a, b)),
    }


COMPARE_RELEASES_SQL = """
WITH al AS (""" + ALIGNED_RELEASES_SQL + """)
SELECT station_id, time, h_a, h_b, h_a - h_b AS diff_h, q_a, q_b, q_a - q_b AS diff_q FROM al
"""


def read_release(spark: SparkSession, folder: str, label: str = NEW,
                 station_id: str = "gauge_main") -> DataFrame:
    """One release of one station as a typed hourly series (time, level, discharge)."""
    p = T.published_series(spark, folder)
    return (p.filter((F.col("release") == label) & (F.col("station_id") == station_id))
             .select("time", *VALUES))


READ_RELEASE_SQL = """
SELECT time, h_wtr_comb, q_wtr_ext FROM published_series
WHERE release = '2025.1' AND station_id = 'gauge_main'
"""
