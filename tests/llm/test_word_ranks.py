"""The fast encoder gives the ids of the tokenizer library, for words of any kind."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattline.llm import bpe, word_ranks


@pytest.fixture(scope="module")
def encoders():
    source = bpe.tokenizer_file()
    library = Tokenizer.from_str(source)
    library.no_padding()
    library.no_truncation()
    return word_ranks.RankEncoder(source, word_ranks.word_ranks(source)), library


def same(encoders, texts):
    own, library = encoders
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_odd_texts(encoders):
    same(encoders, ["", " ", "　x　", "don't 'LL' s", "a1b22", "!!é!!a", "abcé", "<|endoftext|>it<|startoftext|>s <| x", "ΟΔΟΣ ΣΣ", "é\x1cx\x85y", "aaaaa" * 300 + " b"])


def test_random_texts(encoders):
    pick = random.Random(5)
    signs = [chr(c) for c in (*range(0, 591), *range(0x300, 0x400), 0x3000, 0x1F600)]
    same(encoders, ("".join(pick.choices(signs, k=pick.randint(0, 60))) for _ in range(3000)))
    same(encoders, ("".join(pick.choices("abcdeghinorstu'", k=pick.randint(1, 60))) for _ in range(10000)))


def test_a_million_spaces_and_a_long_word(encoders):
    own, _ = encoders
    assert own.encode(" " * 1_000_000 + "a" + " " * 1_000_000) == own.encode("a")
    assert len(own.encode("xy" * 100_000)) > 0
