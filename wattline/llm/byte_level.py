"""Byte-level encoding with a public vocabulary of ranks, safe for texts of any kind.

``tiktoken`` runs out of stack on very long runs of white space.  Such a run is a token
sequence of its own, up to its last character, so it is cut out and encoded apart; the ids
are the same.
"""

from __future__ import annotations

import re

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs from this length on are cut out.  Unicode's white space only: \s here also has \x1c-\x1f.
_LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class ByteEncoder:
    """Encodes text to ids, and ids to the bytes they stand for."""

    def __init__(self, name: str, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = self._encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; strings of special tokens in it are ordinary text."""
        if len(text) < 10_000 or not _LONG_RUN.search(text):
            return self._encoding.encode_ordinary(text)
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            # The last character goes with what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self._encoding.encode_ordinary(text[at:])

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)
