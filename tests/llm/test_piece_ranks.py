"""Ids from ranks against those of the SentencePiece model itself; all texts are made up for the tests."""

import random

from wattline.llm.alignment import piece_file
from wattline.llm.piece_ranks import PieceEncoder

PARTS = ["the ", "ing", "Straße", "é", " ", "\n", "\t", "\x00", "\x01", "日本語", "🙂", "▁", "<0x41>", "</s>", "123", "don't", "tokenization "]


def test_ranks_give_the_ids_of_the_model():
    encoder, rng = PieceEncoder(piece_file()), random.Random(4)
    texts = ["", " ", "a ", " a", "a  b", "x" * 1000, *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(3000))]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder._model.encode(text)


def test_usual_texts_need_no_search_by_the_model():
    encoder = PieceEncoder(piece_file())
    text = "Usual words, some naïve ones too,\nin two lines."
    expected = encoder._model.encode(text)
    encoder._model = None
    assert encoder.encode(text).tolist() == expected
