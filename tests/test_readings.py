"""Parsed readings and their first corrections against reference SQL on the same tables."""

import pytest

from riverflow.plans import readings as R
from tests.helpers import assert_same, duck

CASES = [
    (R.ingest_logger_files, R.LEVEL0_SQL),
    (R.line_outcomes, R.LINE_OUTCOMES_SQL),
    (R.null_sentinel_readings, R.NULL_SENTINELS_SQL),
    (R.setup_of_readings, R.SETUP_OF_READINGS_SQL),
    (R.utc_times, R.UTC_TIMES_SQL),
    (R.offset_pressures, R.OFFSET_PRESSURES_SQL),
    (R.current_pressures, R.CURRENT_PRESSURES_SQL),
    (R.gauge_levels, R.GAUGE_LEVELS_SQL),
    (R.sensor_levels, R.SENSOR_LEVELS_SQL),
    (R.battery_summary, R.BATTERY_SUMMARY_SQL),
    (R.repeated_and_late, R.REPEATED_AND_LATE_SQL),
    (R.stuck_sensor, R.STUCK_SENSOR_SQL),
    (R.sensor_height_table, R.SENSOR_HEIGHTS_SQL),
    (R.file_bin_means, R.FILE_BIN_MEANS_SQL),
    (R.combined_hourly, R.COMBINED_HOURLY_SQL),
    (R.last_battery, R.LAST_BATTERY_SQL),
]


def test_file_overlaps_match_sql(spark, sf1):
    got = R.file_overlaps(spark, sf1)
    assert got.count() > 0
    assert_same(got, duck(sf1, R.FILE_OVERLAPS_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reading_query_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01, sql))
