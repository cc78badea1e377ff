"""Global row numbers, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize


def numbered(rows: DataFrame, number: str, *order: str | Column) -> DataFrame:
    """Adds ``number``, the place of each row in the given order, from 0; a column of that name is replaced.

    Rows are dealt out by ranges of the order and sorted inside each range; running sums over the
    sizes of the ranges, one row each, give a range its first number.  Rows that tie are told apart
    by where they were read, so a crowd of equal ones is dealt out too.  The result is stored, so it
    can be used many times.
    """
    keys = [(F.col(c) if isinstance(c, str) else c).alias(f"key{i}") for i, c in enumerate(order)]
    told_apart = rows.select(F.struct(*rows.drop(number).columns).alias("row"), *keys, F.monotonically_increasing_id().alias("read"))
    names = told_apart.columns[1:]
    laid_out = told_apart.repartitionByRange(*names).sortWithinPartitions(*names)
    # The upper bits of this id are the partition, the lower 33 the place in it.
    stored = materialize(laid_out.select("row", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))  # one row per partition
    place = F.col("first") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(first), part == F.col("part")).select("row.*", place.alias(number))
