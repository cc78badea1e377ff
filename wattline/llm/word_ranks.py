"""Fast encoding with a lower-casing vocabulary of pieces and word ends.

``tiktoken`` joins neighbours whose joined bytes have the lowest rank, whatever pair they are, while
the vocabulary file lists pairs.  Both give the same ids once tokens that their own text never
encodes to are left out: while a token grows, nothing beyond its ends takes part, so its last
two parts are the same in every word, and they are the pair that the file lists.  The end of a
word is a space, which no word contains.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import tiktoken

from wattline.llm.bpe import _CONTRACTIONS, SPACE, WordEncoder, _classes, merge

END = b" "
# tiktoken takes quadratic time on a word; longer ones go through the priority queue.
LONG_WORD = 400


def _splitter() -> re.Pattern[str]:
    """Words of a lower-case text as its first group; white space after a word goes with the match.

    Runs of ASCII letters or signs that end at another ASCII character come first: they need no
    search through the ranges of all letters and numbers.
    """
    letters, numbers = _classes()
    plain = r"[a-z]+(?![a-z\x80-\U0010ffff])|[0-9]|[!-/:-@\[-`{-~]+(?=[\t-\r a-z0-9]|\Z)"
    return re.compile(f"({_CONTRACTIONS}|{plain}|[{letters}]+|[{numbers}]|[^{SPACE}{letters}{numbers}]+)[\t-\r ]*+")


def word_ranks(source: str) -> dict[bytes, int]:
    """Ids of the tokens that occur, by their bytes, from the content of a tokenizer file."""
    words = WordEncoder(source)
    if words.made != sorted(words.made) or len(set(words.made)) != len(words.made) or max(words.final) > min(words.made):
        raise ValueError("the ids of this vocabulary are not in the order of its merges")
    # The symbols that each joined token starts from.
    parts = {s: [s] for s in (*words.inner, *words.final)}
    ranks = {bytes([b]): i for b, i in enumerate(words.inner)} | {bytes([b]) + END: i for b, i in enumerate(words.final)}
    spelled = {i: s for s, i in ranks.items()}
    for pair, rank in words.ranks.items():
        left, right, made = pair >> 32, pair & 0xFFFFFFFF, words.made[rank]
        parts[made], spelled[made] = parts[left] + parts[right], spelled[left] + spelled[right]
        if merge(parts[made], words.ranks, words.made) == [made]:
            ranks[spelled[made]] = made
    return ranks


class RankEncoder:
    """Encodes texts to the same ids as :class:`wattline.llm.bpe.WordEncoder`, without a memo."""

    def __init__(self, source: str, ranks: dict[bytes, int]):
        self._words = WordEncoder(source)
        self._encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._split = _splitter()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; strings of special tokens give their ids."""
        if "<|" not in text:
            return self._plain(text)
        parts, at = [], 0
        for m in self._words.marks.finditer(text):
            parts += [self._plain(text[at : m.start()]), self._words.special[m[0]].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*parts, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        # Letter by letter: a final sigma is not treated apart.
        plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = self._split.findall(plain.lstrip("\t\n\v\f\r "))
        if not words:
            return b""
        if max(map(len, words)) > LONG_WORD:
            return b"".join(self._words._word(w) if len(w) > LONG_WORD else self._ids(w + " ") for w in words)
        words.append("")
        return self._ids(" ".join(words))

    def _ids(self, spaced: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(spaced), "<u4").tobytes()
