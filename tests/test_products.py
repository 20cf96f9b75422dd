"""Release queries against their reference SQL on the same tables."""

import pytest

from riverflow.plans import products as P
from tests.helpers import assert_same, duck

CASES = [
    (P.combine_releases, P.COMBINE_RELEASES_SQL),
    (P.override_releases, P.OVERRIDE_RELEASES_SQL),
    (P.discharge_with_fallback, P.DISCHARGE_WITH_FALLBACK_SQL),
    (P.aligned_releases, P.ALIGNED_RELEASES_SQL),
    (P.release_difference, P.RELEASE_DIFFERENCE_SQL),
    (P.release_rating_curve, P.RELEASE_RATING_CURVE_SQL),
    (P.release_uncertainty, P.RELEASE_UNCERTAINTY_SQL),
    (P.release_calendar, P.RELEASE_CALENDAR_SQL),
    (P.release_period, P.RELEASE_PERIOD_SQL),
    (P.release_level_adjusted, P.RELEASE_LEVEL_ADJUSTED_SQL),
    (P.release_month_mask, P.RELEASE_MONTH_MASK_SQL),
    (P.release_units, P.RELEASE_UNITS_SQL),
    (P.release_season_volume, P.RELEASE_SEASON_VOLUME_SQL),
    (P.discharge_days, P.DISCHARGE_DAYS_SQL),
    (P.difference_histogram, P.DIFFERENCE_HISTOGRAM_SQL),
    (P.compare_releases, P.COMPARE_RELEASES_SQL),
    (P.read_release, P.READ_RELEASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_release_query_matches_sql(spark, sf1, job, sql):
    assert_same(job(spark, sf1), duck(sf1, sql))


def test_releases_overlap_somewhere(spark, sf1):
    assert P.release_difference(spark, sf1).count() > 0


def test_combine_laws(spark, sf1):
    p = P.T.published_series(spark, sf1)
    a = P.release(p, P.NEW)
    same = P.combine_first(a, a, P.KEYS, P.VALUES)
    assert same.exceptAll(a.select(*P.KEYS, *P.VALUES)).count() == 0
    both = P.combine_releases(spark, sf1).alias("c").join(a.alias("a"), P.KEYS)
    assert both.filter("a.h_wtr_comb IS NOT NULL AND c.h_wtr_comb <> a.h_wtr_comb").count() == 0
