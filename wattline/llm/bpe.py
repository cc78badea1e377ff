"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Merging keeps a priority queue of merge ranks over a doubly linked list of
symbols: the best pair is popped, joined in place, and the two pairs that the
join makes are pushed; entries whose symbols have changed since are skipped.
Decoding joins the vocabulary strings of the ids.

White space never lies inside a token, so a text is encoded piece by piece
between white space, and the ids of pieces seen before come from a memo of
bounded size.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.worker_memory import keep

# Rows that are encoded or decoded before they are handed on.
ROWS_AT_ONCE = 256
# Pieces and words that one worker remembers at least.
MEMO_SIZE = 250_000
GONE = -1

# White space as Unicode defines it; str.split() also takes \x1c-\x1f.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(f"[{SPACE}]+")
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(1)
def _classes() -> tuple[str, str]:
    """Regular-expression ranges of all letters and of all numbers."""
    kinds = (unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    ranges: dict[str, list[str]] = {"L": [], "N": []}
    at = 0
    for kind, run in groupby(kinds):
        n = sum(1 for _ in run)
        if kind in ranges:
            ranges[kind].append(f"{re.escape(chr(at))}-{re.escape(chr(at + n - 1))}")
        at += n
    return "".join(ranges["L"]), "".join(ranges["N"])


@lru_cache(1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def merge(symbols: list[int], ranks: dict[int, int], made: list[int]) -> list[int]:
    """Joins neighbouring symbols, lowest rank first and leftmost among equals, until no pair has a rank.

    ``ranks`` has the rank of a pair under ``left << 32 | right``, ``made`` the symbol each rank makes.
    """
    n = len(symbols)
    rank = ranks.get
    queue = [r * n + i for i in range(n - 1) if (r := rank(symbols[i] << 32 | symbols[i + 1])) is not None]
    if not queue:
        return symbols
    heapq.heapify(queue)
    symbols, before, after = [*symbols, GONE], list(range(-1, n)), list(range(1, n + 2))
    while queue:
        r, i = divmod(heapq.heappop(queue), n)
        j = after[i]
        if symbols[i] == GONE or j >= n or rank(symbols[i] << 32 | symbols[j]) != r:
            continue  # stale: one of the two has been joined since
        symbols[i], symbols[j] = made[r], GONE
        after[i] = k = after[j]
        before[k] = i
        if k < n and (r := rank(symbols[i] << 32 | symbols[k])) is not None:
            heapq.heappush(queue, r * n + i)
        if (h := before[i]) >= 0 and (r := rank(symbols[h] << 32 | symbols[i])) is not None:
            heapq.heappush(queue, r * n + h)
    return [s for s in symbols if s != GONE]


class Memo(dict):
    """A dictionary that remembers about ``size`` to twice ``size`` of the keys used last."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def find(self, key):
        """For keys not in the newer half: their value in the older half, which moves up, or None."""
        if (value := self.older.get(key)) is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value

    def forget(self) -> None:
        self.clear()
        self.older = {}


class WordEncoder(Memo):
    """Encoder of a lower-casing vocabulary with word ends, from its tokenizer file.

    As a dictionary it maps each piece between white space, and each word in one,
    to its ids, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, source: str):
        super().__init__(MEMO_SIZE)
        spec = json.loads(source)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        self.inner = [vocab[c] for c in byte_symbols()]
        self.final = [vocab[c + suffix] for c in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        self.marks = re.compile("|".join(map(re.escape, self.special)))
        letters, numbers = _classes()
        self.words = re.compile(f"{_CONTRACTIONS}|[{letters}]+|[{numbers}]|[^{SPACE}{letters}{numbers}]+")

    def _word(self, word: str) -> bytes:
        ids = self.get(word) or self.find(word)
        if ids is None:
            *head, last = word.encode()
            symbols = [*map(self.inner.__getitem__, head), self.final[last]]
            ids = np.array(merge(symbols, self.ranks, self.made), "<u4").tobytes()
            if len(word) <= 64:
                self.keep(word, ids)
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        if ids is None:
            # Letter by letter: a final sigma is not treated apart.
            plain = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            ids = b"".join(map(self._word, self.words.findall(plain)))
            if len(piece) <= 64:
                self.keep(piece, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens in it give their ids."""
        if "<|" in text and self.marks.search(text):
            parts, at = [], 0
            for m in self.marks.finditer(text):
                parts += [self._plain(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")]
                at = m.end()
            return b"".join([*parts, self._plain(text[at:])])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        pieces = _SPACES.split(text) if _NOT_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, word ends and byte symbols included, with a space between."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder(source: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return keep(source, lambda: WordEncoder(source))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for start in range(0, b.num_rows, ROWS_AT_ONCE):
            yield b.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, source: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Adds the token ids of each whole text, as binary of little-endian unsigned 32-bit integers.

    ``source`` is the content of a tokenizer file (:func:`tokenizer_file`).  A null text has no ids
    (empty binary); a column named ``ids`` is replaced; all other columns and repeated rows stay.
    With ``decoded``, a column of that name gets the text that the ids spell, as from :func:`decode`,
    without a second pass.
    """
    kept = docs.drop(ids, *([decoded] if decoded else []))
    shared = docs.sparkSession.sparkContext.broadcast(source)  # one vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for b in _slices(batches):
            done = [enc.encode(t.as_py() or "") for t in b.column(text)]
            added = {ids: pa.array(done, pa.binary())}
            if decoded:
                added[decoded] = pa.array(map(enc.decode, done), pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, *added.values()], [*b.schema.names, *added])

    schema = docs.select(kept.columns).schema.add(ids, "binary")
    return kept.mapInArrow(run, schema.add(decoded, "string") if decoded else schema)


def decode(encoded: DataFrame, source: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that the ids of each row spell in vocabulary strings; null ids give an empty text."""
    kept = encoded.drop(text)
    shared = encoded.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        enc.forget()  # a worker that encoded before needs no memo to decode
        for b in _slices(batches):
            done = pa.array((enc.decode(x.as_py() or b"") for x in b.column(ids)), pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, done], [*b.schema.names, text])

    return kept.mapInArrow(run, encoded.drop(text).schema.add(text, "string"))
