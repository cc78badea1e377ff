"""Rows dealt into shards by a reproducible shuffle that can be computed both ways.

A Feistel network permutes the numbers from 0 to the next power of four; numbers that land
beyond the last row go through it again until they don't (cycle walking), which leaves a
permutation of exactly the row numbers.  The permuted number says the shard (its remainder)
and the slot there (its quotient), so shards differ by one row at most, no row needs to know
of another, and ``row_at`` finds the row of any slot without a look at the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.ordering import numbered

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """64 well-mixed bits of each number and a key (the finishing step of SplitMix64)."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, seed: int, back: bool = False) -> np.ndarray:
    """Where a permutation of 0 to ``total`` - 1 takes each number; with ``back``, where it came from."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = [int(_mixed(np.array([seed % (1 << 64)], "u8"), (k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))[0]) for k in range(ROUNDS)]
    out = numbers.astype("u8")
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ (_mixed(left, key) & low), left
            else:
                left, right = right, left ^ (_mixed(right, key) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype("i8")


def row_at(shard: int, slot: int, total: int, shards: int, seed: int = 0) -> int:
    """The number of the row in a slot of a shard, of ``total`` rows in ``shards`` shards."""
    return int(permuted(np.array([slot * shards + shard]), total, seed, back=True)[0])


def deal(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Adds ``row_number``, ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Row numbers follow the columns ``order``, nulls first, so the same rows are dealt alike however
    they are spread over files.  Rows that tie there take neighbouring numbers; those equal in every
    column can't be told apart.  Columns of the names added are replaced.  A table with fewer rows
    than shards leaves shards empty; an empty table gives no rows.
    """
    counted = numbered(rows.drop("row_number", "shard", "slot"), "row_number", *order)
    total = counted.count()

    @F.arrow_udf("long")
    def shuffled(number: pa.Array) -> pa.Array:
        return pa.array(permuted(number.to_numpy(), total, seed))

    place = counted.withColumn("_place", shuffled("row_number"))
    return place.select("*", (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).alias("slot")).drop("_place")


def write(dealt: DataFrame, path: str) -> None:
    """Stores what ``deal`` returned as one folder per shard, its files in order of the slots."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
