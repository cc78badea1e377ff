"""Aligned tokens against a plain search for common ends; all texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattline.llm import alignment
from wattline.llm.bpe import tokenizer_file

SCHEMA = "doc_id long, text string, n_a string, n_links string, pair string"


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers(tokenizer_file("byte_bpe_50k.json"), alignment.piece_file())


def test_stretches_and_links_of_random_ends():
    rng = random.Random(1)
    for _ in range(300):
        last = rng.randint(1, 60)
        same = [e for e in range(1, last) if rng.random() < 0.7]
        a, b = (sorted({last, *same, *(e for e in range(1, last) if rng.random() < p)}) for p in (0.1, rng.choice([0, 0.2])))
        stretches, left, right = alignment.align(a, b)
        groups = sum(max(n, 1) for _, _, n in stretches)
        assert groups == len(set(a) & set(b))
        starts = [0, *a], [0, *b]
        overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        assert sorted(zip(left, right, strict=True)) == overlaps


def test_scores_of_texts(spark, tokenizers):
    rng = random.Random(2)
    words = ["the", "Straße", "tokenization", "été", "  ", "\n\n", "12345", "日本語", "🙂", "<|endoftext|>", "<0x41>", "</s>", "don't"]
    texts = [None, "", "▁ stands for a space in pieces", " ", "ﬁ", "a　b", "same words", "same words", *(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(20)), "ab " * 20_000]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)

    links, groups = {}, {}
    for i, text in enumerate(texts):
        a, b = tokenizers.encode(text or "")
        ends = [np.cumsum([0, *(len(s[t]) for t in ids)]) for s, ids in ((tokenizers.byte_strings, a), (tokenizers.piece_strings, b))]
        both = sorted({*ends[0].tolist()} & {*ends[1].tolist()})
        spans = zip(both, both[1:], strict=False)
        places = [[[str(t) for t in ids[np.searchsorted(e, lo) : np.searchsorted(e, hi)]] for ids, e in zip((a, b), ends, strict=True)] for lo, hi in spans]
        groups[i] = ";".join("|".join(map(",".join, p)) for p in places)
        met = [(t, np.searchsorted(ends[1], ends[0][k], "right") - 1, np.searchsorted(ends[1], ends[0][k + 1])) for k, t in enumerate(a)]
        links[i] = [(t, b[j]) for t, lo, hi in met for j in range(lo, hi)]
    counts = Counter(p for found in links.values() for p in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)

    scored, pairs = alignment.score(alignment.aligned(docs))
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(texts) and sum(not g for g in groups.values()) >= 3
    for i, pairs_here in links.items():
        r = found[i]
        assert r.groups == groups[i]
        assert (r.n_links, r.n_best, r.count_sum) == (len(pairs_here), sum(counts[p] == most[p[0]] for p in pairs_here), sum(counts[p] for p in pairs_here))
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.n_texts for r in pairs.collect()} == counts


def test_rare_pairs_are_joined_with_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"one two {i} three", "x", "y", "z") for i in range(30)], SCHEMA)
    found = alignment.aligned(docs)
    results = []
    for most in (1 << 20, 3, 0):
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", most)
        results.append(sorted(map(tuple, alignment.score(found)[0].collect())))
    assert results[0] == results[1] == results[2]


def test_very_long_runs_of_white_space(tokenizers):
    """A run that the encoder alone can't take has the ids that shorter ones suggest."""
    for gap, after in ((" " * 1_000_000, "a"), (" \n" * 600_000, ""), ("\n" * 1_000_000, "!")):
        short = tokenizers.bytes.encode(f"b{gap[:9_000]}{after}")
        long = tokenizers.bytes.encode(f"b{gap}{after}")
        assert tokenizers.bytes.decode(long) == f"b{gap}{after}"
        assert long[:100] == short[:100] and long[-1:] == short[-1:]


def test_no_texts(spark):
    scored, pairs = alignment.score(alignment.aligned(spark.createDataFrame([], SCHEMA)))
    assert scored.count() == pairs.count() == 0
