"""Sums over all subtrees of a forest, by parallel tree contraction.

Each round of joins takes away all leaves (rake), whose sums go to their parents, and some of
the nodes with one child left (compress), whose child moves up and remembers what it skipped.
No two neighbours go at once: a node goes if its hash is less than those of its parent and of
its child.  So both wide trees and long chains vanish in rounds that grow with the logarithm
of the nodes.  Then the nodes skipped get their sums back, last round first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import materialize, shared_root


def subtree_sums(tree: DataFrame, node: str, parent: str, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of the columns ``values``, its sum over the node and all below it.

    ``tree`` has a row per node; the ``parent`` of a root is null, and null values count as 0.  An
    empty table gives no rows.  No task sees all children of a node: their sums are added up where
    they lie first.
    """
    own, skipped = [f"_own{i}" for i in range(len(values))], [f"_skipped{i}" for i in range(len(values))]
    kids = tree.where(F.col(parent).isNotNull()).groupBy(F.col(parent).alias("_of")).agg(F.count("*").alias("_kids"))
    start = tree.select(F.col(node).alias("_id"), F.col(parent).alias("_up"), *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(o) for v, o in zip(values, own, strict=True)])
    nothing = F.when(F.lit(False), F.col("_id"))
    alive = materialize(start.join(kids, F.col("_id") == F.col("_of"), "left").select("_id", "_up", *own, *[F.lit(0).cast("long").alias(s) for s in skipped], F.coalesce("_kids", F.lit(0)).alias("_kids"), nothing.alias("_gone"), *[F.lit(0).cast("long").alias(f"_gone{o}") for o in own]))
    leaf = (F.col("_kids") == 0) & F.col("_up").isNotNull()
    spark, path = tree.sparkSession, f"{shared_root(tree.sparkSession)}/subtree_sums/{uuid.uuid4().hex}"
    parts: list[str] = []

    def store(sums: DataFrame) -> None:
        parts.append(f"{path}/{len(parts)}")
        sums.select("_id", *own).write.parquet(parts[-1])

    skips = []
    while True:
        below_roots, gone = alive.agg(F.count_if(F.col("_up").isNotNull()), F.count("_gone")).first()
        if gone:
            skips.append(alive.where("_gone IS NOT NULL").select(F.col("_gone").alias("_id"), F.col("_id").alias("_below"), *[f"_gone{o}" for o in own]))
        store(alive.where(leaf if below_roots else F.lit(True)))
        if not below_roots:
            break
        alive = _round(alive, leaf, own, skipped)

    stored = alive.select("_id", *own).schema
    for skip in reversed(skips):
        below = spark.read.schema(stored).parquet(*parts).select(F.col("_id").alias("_below"), *own)
        store(skip.join(below, "_below").select("_id", *[(F.col(f"_gone{o}") + F.col(o)).alias(o) for o in own]))
    return spark.read.schema(stored).parquet(*parts).select(F.col("_id").alias(node), *[F.col(o).alias(v) for v, o in zip(values, own, strict=True)])


def _round(alive: DataFrame, leaf: Column, own: list[str], skipped: list[str]) -> DataFrame:
    """The nodes that remain; those whose parent was skipped say which and what it holds without them.

    Nodes send each other rows that are added up by receiver: two shuffles and no join.
    """
    pairs = list(zip(own, skipped, strict=True))
    none, zero = F.when(F.lit(False), F.col("_id")), F.lit(0).cast("long")

    # Rake.  What a leaf hands up is its own sum and those of the nodes skipped above it.
    stays = F.struct(F.col("_id").alias("to"), F.col("_up").alias("up"), *own, *skipped, zero.alias("left"), none.alias("only"))
    handed = [F.when(leaf, F.col(o) + F.col(s)).otherwise(zero).alias(o) for o, s in pairs]
    left, only = F.when(leaf, zero).otherwise(1).alias("left"), F.when(~leaf, F.col("_id")).alias("only")
    to_parent = F.struct(F.col("_up").alias("to"), none.alias("up"), *handed, *[zero.alias(s) for s in skipped], left, only)
    sent = F.when(leaf, F.array(to_parent)).when(F.col("_up").isNull(), F.array(stays)).otherwise(F.array(stays, to_parent))
    sums = [F.sum(c).alias(c) for c in (*own, *skipped, "left")]
    raked = alive.select(F.inline(sent)).groupBy("to").agg(F.max("up").alias("up"), *sums, F.min("only").alias("only"))

    # Compress.  A node that goes sends all it has to its only child.
    goes = F.col("up").isNotNull() & (F.col("left") == 1) & (F.xxhash64("to") < F.xxhash64("up")) & (F.xxhash64("to") < F.xxhash64("only"))
    goes = F.coalesce(goes, F.lit(False))
    ids = [F.when(goes, F.col("only")).otherwise(F.col("to")).alias("_id"), F.when(~goes, F.col("up")).alias("_up"), F.when(goes, F.col("up")).alias("above"), F.when(goes, F.col("to")).alias("_gone")]
    kept = [F.when(goes, zero).otherwise(F.col(c)).alias(c) for c in (*own, *skipped, "left")]
    given = [F.when(goes, F.col(c)).otherwise(zero).alias(f"{c}_given") for c in (*own, *skipped)]
    sums = [F.sum(c).alias(c) for c in (*own, *skipped, "left", *[f"{c}_given" for c in (*own, *skipped)])]
    met = raked.select(*ids, *kept, *given).groupBy("_id").agg(*[F.max(c).alias(c) for c in ("_up", "above", "_gone")], *sums)
    passed = [(F.col(s) + F.col(f"{o}_given") + F.col(f"{s}_given")).alias(s) for o, s in pairs]
    without_child = [(F.col(f"{o}_given") + F.col(s)).alias(f"_gone{o}") for o, s in pairs]
    return materialize(met.select("_id", F.coalesce("above", "_up").alias("_up"), *own, *passed, F.col("left").alias("_kids"), "_gone", *without_child))
