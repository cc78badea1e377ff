"""What conversations share from their first turn on, as a tree of their openings.

A node is a distinct sequence of first turns.  It is known by the exclusive or of 128-bit hashes
of its turns, each with its place, which running windows give for every turn of every
conversation at once.  Sums over subtrees come from parallel tree contraction
(:mod:`wattline.llm.contraction`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.contraction import subtree_sums
from wattline.llm.ordering import numbered
from wattline.session import materialize

# Turns of one conversation that one window holds; running values of longer ones are put together.
BLOCK = 1024


def number_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``depth`` (the turn's place in its conversation, from 1), ``role`` and ``text``.

    Turns go by number, null first; equal numbers by role and by the first characters of the text.
    Null roles and texts become empty, repeated rows are turns of their own, and rows without a
    conversation id form one conversation.  The result is stored, so it can be used many times.
    """
    words = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("_turn"), *words)
    placed = numbered(rows, "_n", "conv_id", "_turn", F.substring("role", 1, 32), F.substring("text", 1, 32), F.xxhash64("role", "text"))
    first = placed.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_n").alias("_first"))
    found = placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")))
    return materialize(found.select("conv_id", (F.col("_n") - F.col("_first") + 1).alias("depth"), "role", "text"))


def _node(first: Column, second: Column) -> Column:
    return F.struct(first.alias("a"), second.alias("b"))


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation and each number of first turns: ``conv_id``, ``depth``, ``node``, ``parent``, ``chars``.

    ``turns`` is as :func:`number_turns` returns it.  ``node`` names the sequence of the first ``depth``
    turns, ``parent`` the one without the last of them, which has ``chars`` characters.  All start from a
    root without turns; ``conversations`` (``conv_id``) may name some that have none at all.
    """
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    rows = turns.select("conv_id", "depth", *hashes, F.char_length("text").alias("chars"), F.floor((F.col("depth") - 1) / BLOCK).alias("block"))
    running = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.bit_xor(f"h{i}").over(running).alias(f"x{i}") for i in (1, 2)])
    # Only conversations of several blocks have rows here, one per block.
    edges = rows.where(F.col("depth") % BLOCK == 0).select(F.col("conv_id").alias("_conv"), (F.col("block") + 1).alias("_block"), "x1", "x2")
    so_far = Window.partitionBy("_conv").orderBy("_block")
    before = edges.select("_conv", "_block", *[F.bit_xor(f"x{i}").over(so_far).alias(f"b{i}") for i in (1, 2)])
    whole = rows.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
    x = [F.col(f"x{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0))) for i in (1, 2)]
    nodes = whole.select("conv_id", "depth", _node(*x).alias("node"), _node(*[v.bitwiseXOR(F.col(f"h{i}")) for i, v in enumerate(x, 1)]).alias("parent"), "chars")
    members = turns.where("depth = 1").select("conv_id") if conversations is None else conversations.select("conv_id").distinct()
    zero = F.lit(0).cast("long")
    roots = members.select("conv_id", zero.alias("depth"), _node(zero, zero).alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).alias("chars"))
    return nodes.unionByName(roots)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all openings, and which conversations end at which node.

    The arguments are those of :func:`openings`.  The tree has a row per node: ``node``, ``depth``,
    ``conv_id`` (the smallest of a conversation that begins so), ``parent_conv_id`` (that of the node
    above; null for the root), ``n_convs``, ``n_children``, and over the node and all below it
    ``n_leaves`` (nodes without children) and ``saved_tokens`` (characters of the node's last turn for
    every conversation but one, which a shared cache would not compute again).  The second table has a
    row per conversation: ``node``, ``conv_id``.

    Equal conversations end at one node, empty turns are turns, and no conversations give no rows.
    """
    found = materialize(openings(turns, conversations))
    nodes = found.groupBy("node", "parent", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_of")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, F.col("node") == F.col("_of"), "left").drop("_of").fillna(0, "n_children")
    tree = materialize(counted.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")))
    sums = subtree_sums(tree, "node", "parent", ["n_leaves", "saved_tokens"])
    above = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = tree.drop("n_leaves", "saved_tokens").join(sums, "node").join(above, "parent", "left")
    ends = found.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    return whole.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, over the ids of the conversations that end there, in order, with commas between.

    A task reads the ids one after the other, so a node where many end needs no more memory.
    """
    rows = ends.where("conv_id IS NOT NULL").select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for lo, hi in zip([0, *cuts], [*cuts, len(a)], strict=True):
                if lo == hi:
                    continue
                listed = ",".join(map(str, ids[lo:hi].tolist())).encode()
                if now == (a[lo], b[lo]):
                    digest.update(b"," + listed)
                    continue
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (a[lo], b[lo]), hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "ends_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([now[0]]), pa.array([now[1]]), pa.array([digest.hexdigest()])], ["a", "b", "ends_sha256"])

    return rows.mapInArrow(run, "a long, b long, ends_sha256 string").select(_node(F.col("a"), F.col("b")).alias("node"), "ends_sha256")
