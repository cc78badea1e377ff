"""Documents concatenated and cut into training sequences of fixed length.

The first pass encodes every document and adds up the tokens of each partition; the
running sums of those totals give each partition, and so each document, its place in the
whole.  The second pass cuts documents where sequences end.  Only the last sequence is
not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.word_ranks import RankEncoder, word_ranks
from wattline.llm.worker_memory import keep
from wattline.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
# Bytes of token ids after which a batch of pieces is handed on.
BATCH_BYTES = 8 << 20


def _encoded(docs: DataFrame, source: str, end_id: int) -> DataFrame:
    """``_id``, its compressed ``ids``, their number, the partition, and the tokens before it there."""
    shared = docs.sparkSession.sparkContext.broadcast((source, word_ranks(source)))  # one vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, before = keep(("ranks", source), lambda: RankEncoder(*shared.value)), TaskContext.get().partitionId(), 0
        end, pack = end_id.to_bytes(4, "little"), zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            counts, packed = [], []
            for t in b.column(1):
                ids = enc.encode(t.as_py() or "") + end
                counts.append(len(ids) // 4)
                # The bytes of equal weight side by side compress better.
                packed.append(pack(np.frombuffer(ids, "u1").reshape(-1, 4).T.tobytes()))
            n = np.array(counts, "i8")
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary()), pa.array(n), pa.array(np.full(len(n), part, "i4")), pa.array(starts)], ["_id", "ids", "n", "part", "before"])

    return docs.mapInArrow(run, docs.select("_id").schema.add("ids", "binary").add("n", "long").add("part", "integer").add("before", "long"))


def pack(docs: DataFrame, source: str, id_col: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents: ``id_col``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``start`` is the piece's first token within its document, ``offset`` within its sequence; ``ids``
    has little-endian unsigned 32-bit integers.  Every document ends with ``end_id``, so a null or
    empty text gives one token.  Repeated rows are packed each; an empty table gives no rows.
    ``source`` is the content of a tokenizer file.
    """
    rows = materialize(_encoded(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), source, end_id))
    totals = rows.groupBy("part").agg(F.sum("n").alias("total"))  # one row per partition
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("base"))
    placed = rows.join(F.broadcast(bases), "part").select("_id", "ids", "n", (F.col("base") + F.col("before")).alias("at"))
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            rows, pieces, numbers, size = [], [], [], 0

            def out() -> pa.RecordBatch:
                columns = [pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)]
                return pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows)), *columns, pa.array(pieces, pa.binary())], names)

            for i, (packed, n, at) in enumerate(zip(b.column(1), b.column(2).to_pylist(), b.column(3).to_pylist(), strict=True)):
                ids = np.frombuffer(unpack(packed.as_py()), "u1").reshape(4, -1).T.tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size_here = min(length - offset, n - start)
                    rows.append(i)
                    numbers.append((start, size_here, n, sequence, offset))
                    pieces.append(ids[4 * start : 4 * (start + size_here)])
                    start += size_here
                    size += 4 * size_here
                    if size > BATCH_BYTES:
                        yield out()
                        rows, pieces, numbers, size = [], [], [], 0
            if rows:
                yield out()

    schema = rows.select(F.col("_id").alias(id_col)).schema
    for name in names[1:-1]:
        schema = schema.add(name, "long")
    return placed.mapInArrow(cut, schema.add("ids", "binary"))
