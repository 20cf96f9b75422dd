"""riverflow: river-gauge and weather-station time series on Spark.

Raw logger and transmission text lines are parsed into typed readings (level 0),
corrected with per-file sensor settings and put on a regular time grid (level 1),
cleaned and smoothed (level 2), and turned into discharge and seasonal volume
(level 3).  Every step is a DataFrame transformation keyed by ``station_id`` so
one plan serves all stations at once.
"""

__version__ = "0.1.0"
