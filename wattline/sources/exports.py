"""Meter export files: positional fields, parsing, rejection reasons, deduplication.

Exports are ``;``-separated text without quoting, one header line, the start
date, start time and kWh value at positions 3, 4 and 9.  Landed lines arrive
as rows ``(file_name, line_no, line)``; every step below is a column expression,
an aggregate or a join over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import DMY_PREFIX_PATTERN, drop_one_trailing_cr, field, parse_decimal, parse_dmy_hms, strip
from .catalog import K, landed_files, resolve_export_files, series_catalog

DATE_FIELD, TIME_FIELD, VALUE_FIELD = 3, 4, 9


def resolved_files(sites: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog series with their resolved export file (all series, found or not)."""
    return resolve_export_files(series_catalog(sites), landed_files(lines))


def read_load_curves(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Raw fields 3, 4 and 9 of every line of each series' resolved file.

    Line 1 and lines empty once one trailing CR is removed are skipped; nothing is
    trimmed, so repeated headers and junk lines appear as rows (NULL fields when
    the line is short).
    """
    picked = resolved.where(F.col("found")).select(*K, "file_name")
    text = drop_one_trailing_cr(F.col("line"))
    body = lines.where(F.col("line_no") > 1)
    body = body.select("file_name", "line_no", "line", text.alias("text"))
    body = body.where(F.col("text") != "")
    text = F.col("text")
    return body.join(picked, "file_name").select(
        *K,
        "file_name",
        "line_no",
        field(text, DATE_FIELD, ";").alias("date_raw"),
        field(text, TIME_FIELD, ";").alias("time_raw"),
        field(text, VALUE_FIELD, ";").alias("value_raw"),
        "line",
    )


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Adds stripped fields, the parsed timestamp and kWh, and the rejection reason.

    ``reason`` is NULL for a valid line, else the first of ``not_data`` (the date
    does not start like dd.dd.dddd), ``bad_time`` (not a real date-time) and
    ``bad_value`` (missing or not a finite number).

    The parsed values come out of a one-row generator: a later filter on them
    then stays above the generator instead of being pushed down (and repeated)
    into the scan, so each line is parsed once.
    """
    st = raw.select(
        "*",
        strip(F.col("date_raw")).alias("d"),
        strip(F.col("time_raw")).alias("t"),
        F.translate(strip(F.col("value_raw")), ",", ".").alias("v"),
    )
    values = F.struct(parse_dmy_hms(F.col("d"), F.col("t")).alias("ts"), parse_decimal(F.col("v")).alias("kwh"))
    p = st.select("*", F.inline(F.array(values)))
    d = F.col("d")
    reason = (
        F.when(d.isNull() | ~d.rlike(DMY_PREFIX_PATTERN), F.lit("not_data"))
        .when(F.col("t").isNull() | F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("kwh").isNull(), F.lit("bad_value"))
    )
    return p.withColumn("reason", reason).drop("d", "t", "v")


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid lines as timestamped kWh readings; repeated timestamps are kept."""
    return (
        parsed_lines(raw)
        .where(F.col("ts").isNotNull() & F.col("kwh").isNotNull())
        .select(*K, "file_name", "line_no", "ts", "kwh")
    )


def quarantine_bad_lines(raw: DataFrame) -> DataFrame:
    """Rejected lines of the resolved files, with the reason and the raw text."""
    return (
        parsed_lines(raw)
        .where(F.col("reason").isNotNull())
        .select(*K, "file_name", "line_no", "reason", "line")
    )


def _valid() -> F.Column:
    return F.col("ts").isNotNull() & F.col("kwh").isNotNull()


def dedupe_readings(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One reading per series and timestamp: the valid line with the smallest line number.

    The second pass of the repeated autumn hour and blocks re-sent later in a file
    are dropped whatever their values.  ``lines`` are parsed lines, valid or not:
    validity is folded into the aggregate (a filter on its output cannot be
    pushed back under the parse), so each line is parsed exactly once.  A hash
    aggregate with map-side combine, spread over (series, timestamp).  Lines already placed
    by series and the columns ``by``, which follow from ``ts`` or the series, stay where
    they are and keep these columns.
    """
    return first_lines(lines, (*K, *by, "ts")).drop("line_no")


def first_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``kwh`` and ``line_no`` of the first valid line of each key."""
    ok = _valid()
    line_no = F.when(ok, F.col("line_no"))
    g = lines.groupBy(*keys).agg(F.min_by(F.when(ok, F.col("kwh")), line_no).alias("kwh"), F.min(line_no).alias("line_no"))
    return g.where(F.col("line_no").isNotNull())


def ingest_summary(deduped: DataFrame) -> DataFrame:
    """Per ingested series: readings held, first and last month as ``yyyy-MM``."""
    return deduped.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        F.date_format(F.min("ts"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("ts"), "yyyy-MM").alias("last_month"),
    )


def export_duplicate_report(lines: DataFrame) -> DataFrame:
    """Per series: valid lines, distinct timestamps, repeated and conflicting timestamps.

    ``lines`` are parsed lines; invalid ones are ignored inside the aggregates.
    """
    ok = _valid()
    kwh = F.when(ok, F.col("kwh"))
    per_ts = lines.groupBy(*K, "ts").agg(
        F.count_if(ok).alias("n"), (F.min(kwh) != F.max(kwh)).alias("conflict")
    ).where(F.col("n") > 0)
    return per_ts.groupBy(*K).agg(
        F.sum("n").cast("bigint").alias("valid_lines"),
        F.count(F.lit(1)).alias("distinct_ts"),
        F.count_if(F.col("n") > 1).alias("repeated_ts"),
        F.count_if((F.col("n") > 1) & F.col("conflict")).alias("conflicting_ts"),
    ).withColumn("dropped_lines", F.col("valid_lines") - F.col("distinct_ts"))


def export_readings(sites: DataFrame, lines: DataFrame) -> DataFrame:
    """The whole ingestion chain: resolved files → valid lines → one reading per slot."""
    return dedupe_readings(parsed_lines(read_load_curves(lines, resolved_files(sites, lines))))
