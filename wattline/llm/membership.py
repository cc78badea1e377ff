"""A set of keys as a bit table of fixed size, to sort out rows before a shuffle.

The table never has more than ``SLOTS`` rows, however many keys it holds, so it can
always be broadcast.  A row whose bit is clear is certainly not in the set; a row
whose bit is set may be, and is looked up exactly.  More keys only mean more lookups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import materialize

# Rows of 64 bits each: 16 million bits, a few MB.
SLOTS = 1 << 18


def _slot(key: Column) -> Column:
    return key.bitwiseAND(F.lit(SLOTS - 1))


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 20).bitwiseAND(F.lit(63)).cast("int"))


def bit_table(keys: DataFrame, key: Column) -> DataFrame:
    """The set of ``key`` values, a long each, as rows of 64 bits."""
    return keys.select(_slot(key).alias("_slot"), _bit(key).alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))


def may_hold(rows: DataFrame, key: Column, table: DataFrame, flag: str) -> DataFrame:
    """Adds whether ``key`` may be in the set; false means that it isn't."""
    bits = F.broadcast(table.select(F.col("_slot").alias("_at"), "_bits"))
    found = rows.join(bits, _slot(key) == F.col("_at"), "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return found.withColumn(flag, hit).drop("_at", "_bits")


def with_row_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Adds ``key``, a struct that no two rows share and that sorts by ``order`` first.

    Rows read from Parquet are named by their file and their place in it, which costs nothing and is
    the same in every scan.  Other rows are numbered and stored.
    """
    try:
        named = rows.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        named = materialize(rows.select("*", F.lit(0).cast("long").alias("_file"), F.monotonically_increasing_id().alias("_at")))
    parts = [c.alias(f"order{i}") for i, c in enumerate(order)]
    return named.withColumn(key, F.struct(*parts, F.col("_file").alias("file"), F.col("_at").alias("at"))).drop("_file", "_at")


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``rows`` less those whose ``key`` is in ``gone``; only rows that may go are shuffled."""
    hashed = F.xxhash64(F.col(key))
    flagged = may_hold(rows, hashed, bit_table(gone, hashed), "_may_go")
    stay = flagged.where(~F.col("_may_go")).drop("_may_go")
    rest = flagged.where("_may_go").drop("_may_go")
    return stay.unionByName(rest.join(gone.select(F.col(key).alias("_gone")).distinct(), F.col(key) == F.col("_gone"), "left_anti"))
