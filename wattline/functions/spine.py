"""Spines: generated lists of expected periods, built per key with generators.

A spine row set is derived from already aggregated bounds (one row per key), so
building it never re-reads the raw data and never joins two unbounded tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_sequence(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def months_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str, name: str = "month") -> DataFrame:
    """One row per key and month from ``first`` to ``last`` (dates of month starts)."""
    return bounds.select(*keys, F.explode(month_sequence(F.col(first), F.col(last))).alias(name))


def range_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str, name: str) -> DataFrame:
    """One row per key and integer from ``first`` to ``last``, both included."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(first), F.col(last))).alias(name))


def fill_span(sums: DataFrame, keys: Sequence[str], period: str, value: str, step, fill=None) -> DataFrame:
    """Every period from each key's first to its last, with the value where present.

    One aggregate per key gathers its periods into a map (bounded by the
    calendar: one entry per month or year of the span) and the spine is generated
    from it, so filling needs neither a join back to the sums nor a second pass
    over the input.  Absent periods get ``fill`` (NULL when ``fill`` is None).
    ``step`` is ``None`` for integer periods, else a step such as one month.
    """
    per_key = sums.groupBy(*keys).agg(
        F.min(period).alias("_first"),
        F.max(period).alias("_last"),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(value)))).alias("_values"),
    )
    seq = F.sequence("_first", "_last") if step is None else F.sequence("_first", "_last", step)
    spine = per_key.select(*keys, "_values", F.explode(seq).alias(period))
    v = F.element_at(F.col("_values"), F.col(period))
    return spine.select(*keys, period, (v if fill is None else F.coalesce(v, F.lit(fill))).alias(value))
