"""Fast encoding with a SentencePiece model that joins pairs (BPE).

The model joins the neighbours whose joined piece has the highest score, and ``tiktoken`` those
with the lowest rank, so ranks in the order of scores give the same ids.  Characters are
whole from the start there, and here they are joined from their bytes before anything else.
Spaces begin a piece or stand alone, so that words are encoded apart.  Texts with characters
of several bytes that the model lacks, with runs of spaces, or with very long words go through the model.
"""

from __future__ import annotations

import re

import numpy as np
import sentencepiece
import tiktoken
from sentencepiece import sentencepiece_model_pb2

from wattline.llm.word_ranks import LONG_WORD

BPE, PLAIN, BYTE = 2, 1, 6  # kinds of models and of pieces
SPACE = "▁"


class PieceEncoder:
    """Encodes texts to the same ids as a SentencePiece model, given by its contents."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._encoding = None
        known = sentencepiece_model_pb2.ModelProto.FromString(model)
        text, kind = known.normalizer_spec, known.trainer_spec
        as_it_is = text.add_dummy_prefix and text.escape_whitespaces and not text.remove_extra_whitespaces and not text.precompiled_charsmap
        if kind.model_type != BPE or not kind.byte_fallback or not as_it_is or kind.treat_whitespace_as_suffix or any(p.type == 4 for p in known.pieces):
            return
        listed = [(i, p.piece, p.score) for i, p in enumerate(known.pieces) if p.type == PLAIN]
        chars = {p: i for i, p, _ in listed if len(p) == 1}
        joined = sorted((-score, i, p) for i, p, score in listed if len(p) > 1 and p.strip(SPACE))
        if SPACE not in chars or any(SPACE in p[1:] for _, _, p in joined) or len({s for s, _, _ in joined}) < len(joined):
            return
        # A piece that its own text isn't encoded to never occurs; \x01 keeps the first space away from it.
        before = len(self._model.encode("\x01"))
        joined = [(i, p) for _, i, p in joined if self._model.encode(p[1:] if p[0] == SPACE else f"\x01{p}")[0 if p[0] == SPACE else before :] == [i]]
        spelt = {c.replace(SPACE, " ").encode(): i for c, i in chars.items()}
        parts = {c[:n] for c in spelt for n in range(2, len(c))}
        order = [bytes([b]) for b in range(256)] + sorted(parts, key=len) + [c for c in spelt if len(c) > 1]
        alone = {bytes([int(p.piece[3:5], 16)]): i for i, p in enumerate(known.pieces) if p.type == BYTE}
        ids = [spelt.get(c, alone.get(c, -1)) for c in order] + [i for i, _ in joined]
        order += [p.replace(SPACE, " ").encode() for _, p in joined]
        self._ids = np.array(ids, "i8")
        self._encoding = tiktoken.Encoding("pieces", pat_str=" ?[^ ]+| ", mergeable_ranks={p: rank for rank, p in enumerate(order)}, special_tokens={})
        usual = re.escape("".join(c for c in chars if c != SPACE and not c.isascii()))
        self._other = re.compile(f"  |[^\\x00-\\x7f{usual}]")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text after a space."""
        if self._encoding is None or text[:1] in ("", " ") or self._other.search(text) or max(map(len, text.split(" "))) > LONG_WORD:
            return np.array(self._model.encode(text, num_threads=1), "i8")
        return self._ids[self._encoding.encode_ordinary(f" {text}")]
