"""Manual quality-flag intervals as typed in flag files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.timefmt import parse_time

FLAG_TIME_FORMAT = "dd-MM-yyyy HH:mm"


def parse_flags(raw: DataFrame) -> DataFrame:
    """Typed, distinct flag intervals ``(station_id, variable, t0, t1)``.

    ``t0`` must parse or the row is dropped; an empty or unparsable ``t1`` is NULL and
    means open-ended.  Variable names lose surrounding white space but keep their case.
    """
    d = raw.select(
        "station_id",
        F.regexp_replace("variable", r"^\s+|\s+$", "").alias("variable"),
        parse_time(F.col("t0"), [FLAG_TIME_FORMAT]).alias("t0"),
        parse_time(F.col("t1"), [FLAG_TIME_FORMAT]).alias("t1"),
    )
    return d.filter(F.col("t0").isNotNull()).distinct()
