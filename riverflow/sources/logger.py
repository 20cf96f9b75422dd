"""Level 0: parse raw logger and transmission lines into typed readings.

Input is one row per physical line (``file_id, station_id, line_no, line``) and
one row of read settings per file.  Each line gets an outcome:

* ``header``   within the file's first ``skiprows`` lines
* ``comment``  nothing left after cutting the line at its first ``#``
* ``blank``    empty or white space
* ``capped``   a data line beyond ``last_good_data_line - skiprows`` data lines
* ``rejected`` a data line with too many fields or a time that does not parse
* ``data``     parsed into a reading

Lines never need their whole file in one task: the data-line cap becomes one
cut-off line number per capped file, found from block counts (see
:func:`data_line_cutoffs`), so only files that have a cap pay for it and the raw
lines are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.numbers import to_number
from riverflow.functions.timefmt import parse_line_time, parse_time
from riverflow.operators.blocked import DEFAULT_BLOCK
from riverflow.schema import FORMAT_SEPARATORS, READING_VARIABLES, TIME_FORMATS

FILE_SETTINGS = ["file_id", "file_format", "skiprows", "columns", "columns_new", "nodata",
                 "last_good_data_line"]
WS = " \t\r\n\f\u000b"
NOT_BLANK = r"[^ \t\r\n\f\x0B]"


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(WS))


def read_plan(files: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Per file: how to read its lines, precomputed once on the small settings table.

    Field positions of every variable in the old and new layout, the separator, the
    data-line cap, and the no-data codes as numbers (so ``-9999.0`` matches the code
    ``-9999`` the way a numeric reader treats it; a code that is no number needs no
    test, since its text gives no value anyway).
    """
    variables = READING_VARIABLES if variables is None else variables
    c = F.col
    cols = {
        "sep": F.lower(c("file_format")),
        "n_old": F.size("columns"),
        "n_new": F.when(c("columns_new").isNotNull(), F.size("columns_new")),
        "data_cap": (c("last_good_data_line") - c("skiprows")).cast("long"),
        "nodata_num": F.filter(F.transform("nodata", lambda x: to_number(x)), lambda x: x.isNotNull()),
    }
    for v in variables:
        cols[f"_o_{v}"] = F.array_position("columns", F.lit(v)).cast("int")
        cols[f"_n_{v}"] = F.coalesce(F.array_position("columns_new", F.lit(v)), F.lit(0)).cast("int")
    return files.select("file_id", "skiprows", "columns", "columns_new", "nodata",
                        F.col("last_good_data_line"), F.col("file_format"), *[e.alias(k) for k, e in cols.items()])


def _split_fields(content: Column, fmt: Column) -> Column:
    expr = None
    for name, sep in FORMAT_SEPARATORS.items():
        branch = F.split(content, sep)
        expr = F.when(fmt == name, branch) if expr is None else expr.when(fmt == name, branch)
    return expr


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is evaluated exactly once per row.

    A filter on a derived column is normally pushed below the projection that
    defines it, with the definition copied into the filter; for a chain of
    parse steps (split, then layout, then time) that evaluates the chain again
    for every reference.  Columns produced by a one-row ``inline`` generator are
    opaque to that rewrite, so later filters test the computed values.
    """
    packed = F.struct(*[e.alias(k) for k, e in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def line_kind(line: Column, line_no: Column, skiprows: Column) -> tuple[Column, Column]:
    """(content, kind before the cap): content is the line cut at its first ``#``."""
    # Most lines need neither the cut nor the pattern: they have no ``#`` and start with a visible character.
    content = F.when(line.contains("#"), F.substring_index(line, "#", 1)).otherwise(line)
    empty = ~((content >= "!") | content.rlike(NOT_BLANK))
    kind = (F.when(line_no <= skiprows, F.lit("header"))
             .when(empty & line.contains("#"), F.lit("comment"))
             .when(empty, F.lit("blank"))
             .otherwise(F.lit("data")))
    return content, kind


def data_line_cutoffs(lines: DataFrame, plan: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per file with a data-line cap: ``cut_line``, the line number of its last kept data line.

    One pass gathers, per block of ``block`` line numbers, how many data lines there are
    and which; the counts are summed in order on the one-row-per-block table, and the
    block in which the cap falls gives the line.  Files with fewer data lines than
    their cap get no row (nothing is capped); a cap of zero or less caps all.
    """
    c = F.col
    capped_files = plan.filter(c("data_cap").isNotNull()).select("file_id", "skiprows", "data_cap")
    d = lines.select("file_id", "line_no", "line").join(F.broadcast(capped_files), "file_id")
    _, kind = line_kind(c("line"), c("line_no"), c("skiprows"))
    d = d.filter(kind == "data").select("file_id", "line_no", "data_cap",
                                         F.floor(c("line_no") / F.lit(block)).cast("long").alias("_blk"))
    return _last_kept_line(d)


def _last_kept_line(d: DataFrame) -> DataFrame:
    """``cut_line`` per file from its data lines (file_id, line_no, data_cap, _blk)."""
    c = F.col
    blocks = d.groupBy("file_id", "_blk").agg(F.collect_list("line_no").alias("_lines"), F.max("data_cap").alias("_cap"))
    earlier = Window.partitionBy("file_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_left", c("_cap") - F.coalesce(F.sum(F.size("_lines")).over(earlier), F.lit(0)))
    return (blocks.filter((c("_left") >= 1) & (c("_left") <= F.size("_lines")))
            .select("file_id", F.element_at(F.array_sort("_lines"), c("_left").cast("int")).alias("cut_line")))


def last_kept_of_pieces(pieces: DataFrame, caps: DataFrame) -> DataFrame:
    """``cut_line`` per file whose data lines arrived in pieces ``(file_id, block, n, line_nos)``.

    Only the counts are summed over all blocks; line numbers are read of the block where the cap falls.
    ``caps`` holds ``(file_id, data_cap)``; files with fewer data lines than their cap get no row.
    """
    c = F.col
    counts = pieces.groupBy("file_id", "block").agg(F.sum("n").alias("n")).join(caps, "file_id")
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    at = counts.withColumn("left", c("data_cap") - F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .filter((c("left") >= 1) & (c("left") <= c("n"))).select("file_id", "block", c("left").cast("int").alias("left"))
    return pieces.drop("n").join(at, ["file_id", "block"]).groupBy("file_id", "left") \
        .agg(F.array_sort(F.flatten(F.collect_list("line_nos"))).alias("all")) \
        .select("file_id", F.element_at("all", c("left")).alias("cut_line"))


def beyond_limit(data_cap: Column, line_no: Column, cut_line: Column) -> Column:
    """Does a data line lie after the last one that its file's settings accept?"""
    return data_cap.isNotNull() & ((data_cap <= 0) | F.coalesce(line_no > cut_line, F.lit(False)))


def classify_lines(lines: DataFrame, files: DataFrame, block: int = DEFAULT_BLOCK,
                   variables: list[str] | None = None,
                   data_lines_before: DataFrame | None = None) -> DataFrame:
    """Every physical line with its outcome, fields, layout and parsed time.

    Adds ``kind`` (see module doc), ``reason`` (for rejected lines), ``content``
    (line cut at ``#``), ``fields`` (ARRAY<STRING>), ``layout`` ('old' / 'new'),
    ``time`` (file-local TIMESTAMP_NTZ) and the file's read plan columns.
    ``data_lines_before`` (file_id, n_before) gives, for lines that arrive in
    pieces, how many data lines of each file came before these lines; the cap
    then counts those too.
    """
    c = F.col
    plan = read_plan(files, variables)
    if data_lines_before is not None:
        plan = (plan.join(data_lines_before.select("file_id", "n_before"), "file_id", "left")
                .withColumn("data_cap", c("data_cap") - F.coalesce(c("n_before"), F.lit(0)))
                .drop("n_before"))
    # One short row per file.  Its size is not known before it runs, and joined without the hint it would bring all
    # lines of a file into one task, to be sorted there.
    per_file = plan.join(F.broadcast(data_line_cutoffs(lines, plan, block)), "file_id", "left")
    d = lines.join(F.broadcast(per_file), "file_id")
    content, kind0 = line_kind(c("line"), c("line_no"), c("skiprows"))
    beyond = beyond_limit(c("data_cap"), c("line_no"), c("cut_line"))
    d = d.select("*", content.alias("content"),
                 F.when((kind0 == "data") & beyond, F.lit("capped")).otherwise(kind0).alias("_kind0")).drop("cut_line")
    fields = F.when(c("_kind0") == "data", _split_fields(c("content"), c("sep")))
    d = d.select("*", fields.alias("fields"))
    n = F.size("fields")
    layout = (F.when(c("fields").isNull(), F.lit(None))
               .when(c("n_new").isNotNull() & (n == c("n_new")), F.lit("new"))
               .when(n <= c("n_old"), F.lit("old")))
    d = evaluate_once(d, {"layout": layout,
                          "time": F.when(layout.isNotNull(), parse_line_time(c("fields")[0]))})
    reason = (F.when(c("fields").isNull(), F.lit(None))
               .when(c("layout").isNull(), F.lit("field_count"))
               .when(c("time").isNull(), F.lit("time")))
    d = d.select("*", reason.alias("reason"))
    return d.select("*", F.when(c("reason").isNotNull(), F.lit("rejected"))
                         .otherwise(c("_kind0")).alias("kind")).drop("_kind0")


def with_values(df: DataFrame, fields: str, position: Callable[[str], Column], variables: list[str],
                others: list[str]) -> DataFrame:
    """``others`` and one DOUBLE per variable, from the ``fields`` at its 1-based ``position``.

    No-data codes and non-numbers are NULL, and so is a variable that the layout lacks (position 0) or whose line is
    short.  Plain expressions in two steps keep the work on a line in compiled code: functions over arrays are not
    compiled, and neither is a step that grows too long, for which the JVM has a limit.
    """
    numbers = {v: to_number(F.get(fields, position(v) - 1)) for v in variables}
    d = evaluate_once(df, {f"_{v}": x for v, x in numbers.items()})
    d = d.select(*others, "nodata_num", *[f"_{v}" for v in variables])
    is_code = lambda x: F.coalesce(F.array_contains("nodata_num", x), F.lit(False))
    return evaluate_once(d, {v: F.when(~is_code(F.col(f"_{v}")), F.col(f"_{v}")) for v in variables}) \
        .select(*others, *variables)


def line_values(parsed: DataFrame, variables: list[str], others: list[str]) -> DataFrame:
    """:func:`with_values` for lines of :func:`classify_lines` of the kind ``data``, each read by its own layout."""
    position = lambda v: F.when(F.col("layout") == "new", F.col(f"_n_{v}")).otherwise(F.col(f"_o_{v}"))
    return with_values(parsed, "fields", position, variables, others)


def readings_from_classified(classified: DataFrame,
                             variables: list[str] | None = None) -> DataFrame:
    """Typed L0 readings of parsed lines: one row per data line, one DOUBLE per variable."""
    variables = READING_VARIABLES if variables is None else variables
    return line_values(classified.filter(F.col("kind") == "data"), variables, ["station_id", "file_id", "line_no", "time"])


def ingest_readings(lines: DataFrame, files: DataFrame, variables: list[str] | None = None,
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """L0 readings of every file (columns: station_id, file_id, line_no, time, variables).

    Variables a file's layout lacks are NULL, ``skip`` columns never appear, and
    repeated lines stay as separate readings.
    """
    variables = READING_VARIABLES if variables is None else variables
    return readings_from_classified(classify_lines(lines, files, block, variables), variables)


def quarantined_lines(lines: DataFrame, files: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Data lines that could not be parsed, with the reason (``field_count`` or ``time``)."""
    return (classify_lines(lines, files, block)
            .filter(F.col("kind") == "rejected")
            .select("station_id", "file_id", "line_no", "line", "reason"))


def line_outcome_counts(lines: DataFrame, files: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per file, the number of physical lines of each outcome; counts add up to the line count."""
    c = classify_lines(lines, files, block)
    kinds = ["header", "comment", "blank", "capped", "rejected", "data"]
    aggs = [F.count(F.when(F.col("kind") == k, 1)).cast("long").alias(f"n_{k}") for k in kinds]
    return c.groupBy("file_id").agg(*aggs)


def field_numbers(lines: DataFrame, files: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Long form of every parsed line's value fields: raw text and its number (no no-data codes)."""
    c = classify_lines(lines, files, block).filter(F.col("kind") == "data")
    c = c.withColumn("layout_cols", F.when(F.col("layout") == "new", F.col("columns_new"))
                     .otherwise(F.col("columns")))
    c = c.select("file_id", "line_no", "fields", "layout_cols",
                 F.sequence(F.lit(2), F.least(F.size("fields"), F.size("layout_cols"))).alias("pos"))
    c = c.filter(F.size("fields") >= 2)
    e = c.select("file_id", "line_no", "fields", "layout_cols", F.explode("pos").alias("pos"))
    e = e.select("file_id", "line_no",
                 F.element_at("layout_cols", F.col("pos")).alias("variable"),
                 F.element_at("fields", F.col("pos")).alias("raw"))
    e = e.filter(~F.lower(F.col("variable")).contains("skip"))
    return e.select("file_id", "line_no", "variable", "raw", to_number(F.col("raw")).alias("value"))


def dual_layout_readings(lines: DataFrame, files: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Readings of files whose layout changed (``columns_new`` set), with the layout each line used."""
    dual = files.filter(F.col("columns_new").isNotNull())
    c = classify_lines(lines, dual, block).filter(F.col("kind") == "data")
    variables = ["p_wtr_1", "p_wtr_2", "p_wtr_3", "t_wtr_1", "t_air", "precip_cum", "batt_v",
                 "p_air_int"]
    return line_values(c, variables, ["file_id", "line_no", "time", "layout"])


FLEX_DATE = TIME_FORMATS[-1]


def flexible_readings(lines: DataFrame, files: DataFrame, variables: list[str] | None = None,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """Fallback layout: white-space separated with the time split into a date and a clock field.

    Applies to ``mon`` files and to every file whose first data line has no time
    that the normal layouts parse.  Fields after the two time fields take
    ``columns[1:]`` in order; missing ones are NULL and extra ones ignored.
    """
    variables = variables or ["p_wtr_2", "t_wtr_2"]
    c = classify_lines(lines, files, block)
    data_like = c.filter(F.col("kind").isin("data", "rejected"))
    first = (data_like.groupBy("file_id")
             .agg(F.min_by(F.col("time").isNotNull(), F.col("line_no")).alias("first_ok")))
    chosen = (files.join(first, "file_id", "left")
              .filter((F.lower(F.col("file_format")) == "mon") | ~F.coalesce(F.col("first_ok"), F.lit(True)))
              .select("file_id"))
    rows = data_like.join(chosen, "file_id", "left_semi")
    parts = F.split(_trim(F.col("content")), r"\s+")
    rows = rows.withColumn("parts", parts)
    rows = rows.withColumn("time", parse_time(F.concat_ws(" ", F.get("parts", 0), F.get("parts", 1)),
                                              [FLEX_DATE]))
    rows = rows.filter(F.col("time").isNotNull())
    # field k (0-based, k >= 2) carries columns[k - 1]
    flex_cols = F.concat(F.array(F.lit("_d"), F.lit("_t")), F.slice(F.col("columns"), F.lit(2), F.greatest(F.size("columns") - 1, F.lit(0))))
    position = lambda v: F.array_position(flex_cols, F.lit(v)).cast("int")
    return with_values(rows, "parts", position, variables, ["station_id", "file_id", "line_no", "time"])
