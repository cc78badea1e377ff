"""Groups of equal texts, found by progressive refinement.

Documents are compared by length, then by a hash of their beginning, and only those
that still share a group have their whole text hashed.  After each level the keys
found more than once are kept as a bit table of fixed size that the next scan tests,
so texts themselves are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.membership import bit_table, may_hold
from wattline.session import materialize

HEAD_CHARS = 128


def plain(text: Column) -> Column:
    """The text with A-Z in lower case; other letters stay, null is empty."""
    t = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(t) == F.char_length(t)
    return F.when(ascii_only, F.lower(t)).otherwise(F.translate(t, string.ascii_uppercase, string.ascii_lowercase))


def _repeated(rows: DataFrame, key: Column) -> DataFrame:
    counted = rows.select(key.alias("_key")).groupBy("_key").count().where("count > 1")
    return bit_table(counted, F.col("_key"))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and the columns ``carry``.

    Texts are equal when identical after lower-casing A-Z.  Of each group the largest id stays;
    ``group_size`` counts the group's rows.  A null text equals an empty one.  Repeated rows count
    each, and those with the id that stays are all kept, as an id names one document; null ids stay
    only where a group has no other.  An empty table gives no rows.
    """
    body = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"), *carry)
    length = F.xxhash64(F.octet_length(body))
    head = F.xxhash64(F.octet_length(body), plain(F.substring(body, 1, HEAD_CHARS)))

    same_length = may_hold(rows, length, _repeated(rows, length), "_same_length")
    same_head = _repeated(same_length.where("_same_length"), head)
    tested = may_hold(rows, head, same_head, "_same_head")
    # A text that is certainly alone gets a key of its own, so that such rows are dealt out evenly.
    key = F.when(F.col("_same_head"), F.sha2(plain(body), 256)).otherwise(F.uuid())
    keyed = materialize(tested.select("_id", key.alias("_key"), *carry))

    groups = keyed.groupBy("_key").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = keyed.join(groups, "_key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return found.select(F.col("_id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("_id").eqNullSafe(keep).alias("kept"), *carry)
