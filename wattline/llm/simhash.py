"""Near copies by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, cut into two halves.  If two fingerprints differ in at most
two bits, one half differs in at most one.  Each distinct fingerprint is therefore
indexed under both halves, whole and with each single bit left out; fingerprints that
meet under a key are verified by counting the bits they differ in.

A key that very many fingerprints share is not compared pair by pair.  Its fingerprints
are grouped under every value at a distance of one bit instead: two of them differ in at
most two bits exactly if they share such a value, so one link to each group's smallest
member connects the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected
from wattline.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints under one key that are compared pair by pair.
CROWD = 64

_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1).astype("i8")
_ONE = np.uint64(1)
_WORD = np.uint64(0xFFFFFFFF)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles as an unsigned number, 0 if it has no word."""
    parts = (text or "").encode().lower().split()  # ASCII letters and white space only
    if not parts:
        return 0
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts), SEED)]
    else:
        joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
        ends = np.cumsum(np.fromiter(map(len, parts), "i8", len(parts)) + 1)
        starts = np.concatenate(([0], ends[:-words])).tolist()
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist(), strict=True)]
    octets = np.array(hashes, ">u8").view("u1").reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py()) for t in b.column(1)), "u8", b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view("i8"))], [id_col, "bits"])

    rows = docs.select(id_col, text)
    return rows.mapInArrow(run, rows.select(id_col).schema.add("bits", "long"))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under its halves, whole and with one bit left out."""
    for b in batches:
        bits = b.column(0).to_numpy(zero_copy_only=False).view("u8")
        for side in range(2):
            half = bits >> np.uint64(32) if side else bits & _WORD
            for gap in range(33):  # 32: no bit is left out
                part = half if gap == 32 else half & ~(_ONE << np.uint64(gap))
                key = np.uint64((side << 6 | gap) << 32) | part
                yield pa.RecordBatch.from_arrays([pa.array(key.view("i8")), b.column(0)], ["key", "bits"])


def _close(key: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within a key that differ in few enough bits; a pair counts under one key for each half only."""
    a, b = (members[i] for i in np.triu_indices(len(members), 1))
    differ = a ^ b
    side, gap = key >> 38, key >> 32 & 63
    half = differ >> np.uint64(32) if side else differ & _WORD
    here = half == (np.uint64(0) if gap == 32 else _ONE << np.uint64(gap))
    here &= np.bitwise_count(differ) <= MAX_BITS
    return a[here], b[here]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows sorted by key; members of a crowded key come out linked to themselves."""

    def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

    last, held, crowded = None, np.empty(0, "u8"), False
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, bits = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False).view("u8")
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
        more = np.diff(cuts) > 1
        more[[0, -1]] = True  # the first group may go on from the last batch, the last one into the next
        found = []
        for i in np.flatnonzero(more):
            key, members = int(keys[cuts[i]]), bits[cuts[i] : cuts[i + 1]]
            if key != last:
                if not crowded and len(held) > 1:
                    found.append(_close(last, held))
                last, held, crowded = key, members, False
            else:
                held = np.concatenate((held, members))
            if crowded or len(held) > CROWD:
                found.append((held, held))
                held, crowded = held[:0], True
        if found:
            yield out(*(np.concatenate(x) for x in zip(*found, strict=True)))
    if not crowded and len(held) > 1:
        yield out(*_close(last, held))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``bits`` differing in at most two bits."""
    one_each = prints.select("bits").distinct()
    keyed = one_each.mapInArrow(_keys, "key long, bits long")
    met = materialize(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_meet, "a long, b long"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    crowd = met.where("a = b").select("a").distinct().select("a", F.explode(flips).alias("flip"))
    around = crowd.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    first = around.groupBy("value").agg(F.min("a").alias("b"))
    return met.where("a <> b").unionByName(around.join(first, "value").where("a <> b").select("a", "b"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most two bits.
    Null and wordless texts have fingerprint zero and link like any other.  Repeated rows stay, ties
    have one component, null ids take part but are never a ``component_id`` unless alone; an empty
    table gives no rows.
    """
    prints = materialize(fingerprints(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_id", "_text"))
    firsts = prints.groupBy("bits").agg(F.min("_id").alias("first_id"))
    roots = materialize(connected(near_links(prints)))
    rooted = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    best = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    parts = rooted.join(best, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(parts, "bits").select(F.col("_id").alias(id_col), digits.alias("fingerprint"), "component_id")
