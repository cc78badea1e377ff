r"""Conversations as token sequences for training, with a mask of the tokens to learn.

A turn reads ``### role: text </turn>``.  Role and text are encoded on their own and put
between reserved ids, so no text can spell a mark.  The same strings inside a role or text
get a backslash before them, which reading takes away again.  Running sums of the parts'
lengths say which tokens belong to texts of the role to learn.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.byte_level import ByteEncoder

HEAD, BODY, END = "### ", ": ", " </turn>\n"
LEARN = "assistant"
_CONTROLS = re.compile(r"(###|</turn>)")
_ESCAPED = re.compile(r"\\(###|</turn>)")


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Contents of a file of byte-level ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(2)
def _encoding(source: bytes) -> ByteEncoder:
    return ByteEncoder("turns", {base64.b64decode(a): int(b) for a, b in map(bytes.split, source.splitlines())})


def escape(text: str) -> str:
    return _CONTROLS.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _turn(enc: ByteEncoder, role: str, text: str, learn: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn and, for each, whether it is to be learnt."""
    head, body, end = range(enc.size, enc.size + 3)
    parts = [[head], enc.encode(escape(role)), [body], enc.encode(escape(text)), [end]]
    ends = np.cumsum([len(p) for p in parts])
    steps = np.zeros(ends[-1] + 1, "i1")
    if role == learn:
        steps[ends[2]] += 1
        steps[ends[3]] -= 1
    return np.fromiter((i for p in parts for i in p), "<u4", ends[-1]), np.cumsum(steps[:-1], dtype="i1")


def format_turns(turns: DataFrame, source: bytes, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = LEARN) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``first_token``, ``formatted``, ``token_ids``, ``loss_mask``.

    A conversation is its rows by ``position``; ``first_token`` counts the tokens of the turns before.
    ``token_ids`` has little-endian unsigned 32-bit integers, ``loss_mask`` a byte of 0 or 1 for each.
    Turns go by number, equal numbers by role and text, null numbers first.  Null roles and texts are
    empty, repeated rows are turns of their own, rows without a conversation id form one conversation,
    and an empty table gives no rows.  ``source`` is the content of a rank file.
    """
    shared = turns.sparkSession.sparkContext.broadcast(source)
    order = [F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text")]
    rows = turns.select(F.col(conv_id).alias("conv_id"), *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = _encoding(shared.value)
        for b in batches:
            done = []
            for r, t in zip(b.column(2).to_pylist(), b.column(3).to_pylist(), strict=True):
                ids, mask = _turn(enc, r, t, learn)
                done.append((f"{HEAD}{escape(r)}{BODY}{escape(t)}{END}", ids.tobytes(), mask.tobytes(), len(ids)))
            formatted, ids, masks, n = zip(*done, strict=True) if done else ([],) * 4
            new = [pa.array(formatted, pa.string()), pa.array(ids, pa.binary()), pa.array(masks, pa.binary()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], [*b.schema.names, "formatted", "token_ids", "loss_mask", "_n"])

    schema = rows.select("*").schema.add("formatted", "string").add("token_ids", "binary").add("loss_mask", "binary").add("_n", "long")
    coded = rows.mapInArrow(run, schema)
    ordered = Window.partitionBy("conv_id").orderBy("_turn", "_role", "_text")
    before = F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return coded.select("conv_id", F.row_number().over(ordered).alias("position"), F.coalesce(before, F.lit(0)).alias("first_token"), "formatted", "token_ids", "loss_mask")


def read_turn(enc: ByteEncoder, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str]:
    """Role, text, and text under the mask, as the ids of a turn spell them."""
    first = enc.size
    body = int(np.flatnonzero(ids == first + 1)[0])
    role, text, learnt = (unescape(enc.decode(x[x < first].tolist())) for x in (ids[:body], ids[body:], ids[mask != 0]))
    return role, text, learnt


def digests(formatted: DataFrame, source: bytes) -> DataFrame:
    """What each conversation of :func:`format_turns` says when read back from its tokens.

    ``conv_id``, ``n_turns``, ``turns_sha256`` over role and text of each turn, each followed by a line
    feed, ``loss_chars`` and ``loss_sha256`` of the text under the mask, and ``formatted_chars``.
    Conversations are read turn by turn in order, so a long one needs no more memory than a short one.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(source)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = _encoding(shared.value)
        now: list | None = None

        def closed(rows: list[list], kind: pa.DataType) -> pa.RecordBatch:
            ids, n, turns, chars, loss, size = zip(*rows, strict=True)
            columns = [pa.array(ids, kind), pa.array(n, pa.int64()), pa.array([x.hexdigest() for x in turns]), pa.array(chars, pa.int64()), pa.array([x.hexdigest() for x in loss]), pa.array(size, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names)

        kind = None
        for b in batches:
            kind, done = b.column(0).type, []
            for conv, chars, ids, mask in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), b.column(3), b.column(4), strict=True):
                if now is None or conv != now[0]:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learnt = read_turn(enc, np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(mask.as_py(), "i1"))
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += chars
            if done:
                yield closed(done, kind)
        if now:
            yield closed([now], kind)

    rows = formatted.select("conv_id", "position", F.char_length("formatted").alias("chars"), "token_ids", "loss_mask")
    schema = rows.select("conv_id").schema.add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, schema)
