"""Tokens of two tokenizers aligned by the bytes they cover, and how often their ids meet.

Both token sequences of a text spell the same bytes, so each is a rising list of ends.  Where
both have an end, a group closes.  Most groups have one token on each side: there the two
lists are equal at some shift between their indexes, and stretches of ever doubling length
are compared whole to jump over them.  Where they differ, the side that lags advances until
both ends agree, which closes an irregular group and sets the new shift.

Tokens are linked where their bytes overlap.  For every pair of ids the corpus knows how many
texts link them, which says how the vocabularies translate.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from wattline.llm.bpe import byte_symbols, tokenizer_file
from wattline.llm.byte_level import ByteEncoder
from wattline.llm.piece_ranks import PieceEncoder
from wattline.llm.worker_memory import keep
from wattline.session import shared_root

# Pairs of ids that are handed to every task; 24 bytes each.  The others are joined.
FREQUENT_PAIRS = 1 << 20
ROWS_AT_ONCE = 64
# Groups of a stretch that are compared one by one before whole lengths are.
SHORT = 8


def piece_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Contents of a SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Tokenizers:
    """A byte-level vocabulary and a SentencePiece model, with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        value = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(value[c] for c in token): i for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.bytes = ByteEncoder("bytes", ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._piece_encoder = PieceEncoder(pieces)
        self.byte_strings = [b""] * self.bytes.size
        for token, i in ranks.items():
            self.byte_strings[i] = token
        names = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.piece_strings = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        self.byte_sizes, self.piece_sizes = (np.array([len(t) for t in s]) for s in (self.byte_strings, self.piece_strings))
        self._spelt = np.array([*self.piece_strings, None], object)  # looked up for all tokens of a text at once
        self.numbers = np.array([*map(str, range(max(self.bytes.size, len(names)))), None], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text; none where either doesn't spell exactly that."""
        none = np.empty(0, "i8")
        if not text:
            return none, none
        whole = f" {text}"
        a, b = np.array(self.bytes.encode(whole), "i8"), self._piece_encoder.encode(text)
        spelt = whole.encode()
        # Tokens of the byte-level vocabulary are pieces of the text as it is, so they are whole if their sizes add up.
        if self.byte_sizes[a].sum() != len(spelt) or b"".join(self._spelt[b].tolist()) != spelt:
            return none, none
        return a, b


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Groups of two rising lists of ends with the same last end, and all pairs of overlapping tokens.

    Groups come as stretches ``(i, j, n)``: from token i of a and j of b on, ``n`` groups of one token
    each, or, where ``n`` is 0, one group up to the next stretch.  The two arrays that follow have the
    indexes in a and in b of each overlapping pair.
    """
    stretches, size = [], len(a)
    x, y = [*a, -1], [*b, -2]  # ends that never agree stop each search
    i = j = 0
    while i < size:
        end, other = x[i], y[j]
        if end == other:
            n = 1
            while n < SHORT and x[i + n] == y[j + n]:
                n += 1
            if n == SHORT:
                step = n
                while i + n + step <= size and x[i + n : i + n + step] == y[j + n : j + n + step]:
                    n += step
                    step *= 2
                while step := step // 2:
                    if x[i + n : i + n + step] == y[j + n : j + n + step]:
                        n += step
                n = min(n, size - i)
            stretches.append((i, j, n))
            i, j = i + n, j + n
        else:
            stretches.append((i, j, 0))
            while end != other:
                if end < other:
                    i += 1
                    end = x[i]
                else:
                    j += 1
                    other = y[j]
            i, j = i + 1, j + 1
    # Two tokens overlap in the bytes before each end of either.
    ends = np.array(a, "i8"), np.array(b, "i8")
    cuts = np.union1d(*ends)
    return stretches, np.searchsorted(ends[0], cuts), np.searchsorted(ends[1], cuts)


def _links(tok: Tokenizers, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
    """Numbers of tokens and groups, the groups spelt out, and the distinct pairs of linked ids with their uses."""
    a, b = tok.encode(text)
    stretches, left, right = align(np.cumsum(tok.byte_sizes[a]).tolist(), np.cumsum(tok.piece_sizes[b]).tolist())
    said_a, said_b, groups = tok.numbers[a].tolist(), tok.numbers[b].tolist(), []
    for (i, j, n), (i2, j2, _) in zip(stretches, [*stretches[1:], (len(a), len(b), 0)], strict=False):
        if n == 1:
            groups.append(f"{said_a[i]}|{said_b[j]}")
        elif n:
            groups += map("|".join, zip(said_a[i:i2], said_b[j:j2], strict=True))
        else:
            groups.append(f"{','.join(said_a[i:i2])}|{','.join(said_b[j:j2])}")
    pairs, uses = np.unique(a[left] << 32 | b[right], return_counts=True)
    return len(a), len(b), len(groups), ";".join(groups), pairs, uses


def aligned(docs: DataFrame, byte_level: str | None = None, pieces: bytes | None = None, text: str = "text") -> DataFrame:
    """Adds ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``uses`` to each row.

    ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``; ``pairs`` has each pair of linked
    ids once, as ``a << 32 | b``, and ``uses`` how many links it has in the text.  A null or empty text,
    and one that either tokenizer doesn't spell byte by byte after a space, has no tokens.
    The arguments are the contents of a byte-level tokenizer file and of a SentencePiece model.
    """
    names = ["n_a", "n_b", "n_groups", "groups", "pairs", "uses"]
    kept = docs.drop(*names)
    files = (byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or piece_file())
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = keep(("tokenizers", hash(shared.value)), lambda: Tokenizers(*shared.value))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                b = whole.slice(start, ROWS_AT_ONCE)
                *numbers, groups, pairs, uses = zip(*(_links(tok, t.as_py() or "") for t in b.column(text)), strict=True)
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(kind))) for x, kind in ((pairs, "i8"), (uses, "i4"))]
                yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups, pa.string()), *lists], [*b.schema.names, *names])

    schema = docs.select(kept.columns).schema
    for name in names[:3]:
        schema = schema.add(name, "long")
    return kept.mapInArrow(run, schema.add("groups", "string").add("pairs", ArrayType(LongType())).add("uses", ArrayType(IntegerType())))


def pair_counts(alignments: DataFrame) -> DataFrame:
    """``pair``, ``n_texts`` that link it, and ``best``: whether no pair of the same first id has more."""
    counts = alignments.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_texts"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("_a")).agg(F.max("n_texts").alias("_most"))  # one row per id of the vocabulary
    return counts.join(most, first == F.col("_a")).select("pair", "n_texts", (F.col("n_texts") == F.col("_most")).alias("best"))


def _frequent_from(counts: DataFrame) -> int:
    """The least power of two such that at most FREQUENT_PAIRS pairs are in that many texts."""
    sizes = {r.size: r.n for r in counts.groupBy(F.length(F.bin("n_texts")).alias("size")).agg(F.count("*").alias("n")).collect()}
    size, n = max(sizes, default=0), 0
    while size and n + sizes.get(size, 0) <= FREQUENT_PAIRS:
        n += sizes.get(size, 0)
        size -= 1
    return 1 << size


def score(alignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How well known the links of each text are, and the table of pairs (:func:`pair_counts`).

    The first has the rows of ``alignments``, which :func:`aligned` made, with ``n_links``, ``n_best``
    (links whose pair is the best of its first id) and ``count_sum`` (the texts that link the pair,
    summed over links) in place of the pairs.  Columns of these names are replaced, repeated rows count
    each, and an empty table gives no rows.

    Pairs found in many texts, a bounded number, go to every task; the many others, each found in few
    texts, are joined.
    """
    spark, names = alignments.sparkSession, ["n_links", "n_best", "count_sum"]
    path = f"{shared_root(spark)}/alignments/{uuid.uuid4().hex}"
    found = alignments.drop(*names).withColumn("_row", F.monotonically_increasing_id())
    found.write.parquet(f"{path}/texts")
    found = spark.read.schema(found.schema).parquet(f"{path}/texts")
    counts = pair_counts(found)
    counts.write.parquet(f"{path}/pairs")
    counts = spark.read.schema(counts.schema).parquet(f"{path}/pairs")

    least = _frequent_from(counts)
    links = found.select("_row", F.explode(F.arrays_zip("pairs", "uses")).alias("x")).select("_row", F.col("x.pairs").alias("link"), "x.uses")
    frequent, rare = F.broadcast(counts.where(F.col("n_texts") >= least)), counts.where(F.col("n_texts") < least)
    met = F.col("link") == F.col("pair")
    sums = [F.sum("uses"), F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)), F.sum(F.col("uses") * F.col("n_texts"))]
    parts = [x.groupBy("_row").agg(*[s.alias(n) for s, n in zip(sums, names, strict=True)]) for x in (links.join(frequent, met), links.join(frequent, met, "left_anti").join(rare, met))]
    totals = parts[0].unionByName(parts[1]).groupBy("_row").agg(*[F.sum(n).alias(n) for n in names])
    scored = found.drop("pairs", "uses").join(totals, "_row", "left").drop("_row")
    return scored.fillna(0, names), counts
