"""Quality rules: simple text statistics, and the perplexity of an n-gram model in a band for each language.

The model gives the probability of a word's characters, each from the characters before it
in the word.  Spark counts the n-grams of every document and estimates a modified Kneser-Ney
model from the counts, a table with a row for each n-gram that grows with the corpus.  The most
frequent n-grams are broadcast, so that most words are scored where their text is read; the
others are looked up by a join.  A document is rejected where its perplexity lies outside the
band that its language's documents span.

Perplexity is that of a word with letters or digits.  Symbols have a probability like other
characters but make no word, so marks strewn over a text raise its perplexity even where the
corpus has many of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wattline.llm.worker_memory import release
from wattline.session import materialize

ORDER = 4
# N-grams that every task holds; any others are joined.  Results don't depend on it.
FREQUENT = 1 << 20
# The band reaches this many times as far from the median as the quartile below it, in logarithms,
# which is taken as LEAST_SPREAD at least.  For even spread, seven times is three quartile distances below
# the lower quartile: prose stays, texts made of the commonest words alone don't.
LOWER_REACH, UPPER_REACH, LEAST_SPREAD = 7.0, 16.0, 0.17
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
# Distinct words that a task counts at a time, those it hashes at a time, and those whose scores it remembers.
WORDS_AT_ONCE, WORDS_HASHED, WORDS_KNOWN = 200_000, 25_000, 800_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPOKEN = re.compile(r"[^\W_]")
# Hashes of the last characters of an n-gram, and of those but the last one, by their number.
_GRAMS, _CONTEXTS = ([f"{name}{n}" for n in range(1, ORDER + 1)] for name in ("gram", "context"))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = h[:-2] * _MIX + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:] * np.uint64(0x165667B19E3779F9)
    if len(np.unique(windows)) == len(windows):
        return 0
    found = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(found)
    covered = np.zeros(len(words), bool)
    for i, w in enumerate(found):
        if times[w] > 1:
            covered[i : i + 3] = True
    return int(covered.sum())


def statistics(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines and repeated words of a text, whose words are given."""
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words)


def _hashes(lang: str, words: list[str], spans: list[tuple[int, int]]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each character of the words, and each word's end, a hash for every span, and the word's number.

    A span ``(first, last)`` has the characters from ``first`` to ``last`` before the one in question.
    """
    pad = "\0" * (ORDER - 1)
    line = pad + pad.join(w + "\1" for w in words)
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4").astype("u8")
    sizes = np.fromiter(map(len, words), "i8", len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(owner)) + (ORDER - 1) * (owner + 1)
    seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))

    def hashed(first: int, last: int) -> np.ndarray:
        h = np.full(len(at), seed ^ np.uint64(first - last + 1))
        for k in range(first, last - 1, -1):
            h = (h ^ codes[at - k]) * _MIX
            h ^= h >> np.uint64(29)
        return (h * _MIX).view("i8")

    return [hashed(*span) for span in spans], owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams of all texts, with the hashes of their shorter ends and of all contexts."""
    release()
    seen: dict[str, Counter] = {}
    spans = [(n - 1, last) for last in (0, 1) for n in range(1, ORDER + 1)]

    def out() -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            names, counts = list(words), np.fromiter(words.values(), "i8", len(words))
            for k in range(0, len(names), WORDS_HASHED):
                hashes, owner = _hashes(lang, [w.decode().lower() for w in names[k : k + WORDS_HASHED]], spans)
                _, first, group = np.unique(hashes[ORDER - 1], return_index=True, return_inverse=True)
                total = np.bincount(group, counts[k : k + WORDS_HASHED][owner]).astype("i8")
                yield pa.RecordBatch.from_arrays([*(pa.array(h[first]) for h in hashes), pa.array(total)], [*_GRAMS, *_CONTEXTS, "times"])
        seen.clear()

    for b in batches:
        for lang, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
            seen.setdefault(lang, Counter()).update((text.as_py() or "").encode().split())
            if sum(map(len, seen.values())) > WORDS_AT_ONCE:
                yield from out()
    yield from out()


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``gram``, ``times`` and ``log_p`` of every n-gram of ``ORDER`` characters in all documents' words.

    Estimates are interpolated and modified Kneser-Ney: shorter n-grams count how many different
    characters come before them.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("")), F.col(text))
    counts = rows.mapInArrow(_count, ", ".join(f"{c} long" for c in (*_GRAMS, *_CONTEXTS, "times")))
    levels = []
    for n in range(ORDER, 0, -1):
        times = F.count("*") if levels else F.sum("times")
        rest = [F.min(c).alias(c) for c in (*_GRAMS[: n - 1], *_CONTEXTS[:n])]
        counts = materialize(counts.groupBy(_GRAMS[n - 1]).agg(times.alias("times"), *rest))
        levels.append(counts)
    known = None
    for n, level in enumerate(reversed(levels), 1):
        gram, context, times = _GRAMS[n - 1], _CONTEXTS[n - 1], F.col("times")
        size, ones, twos, threes, fours = level.agg(F.count("*"), *(F.count_if(times == k) for k in range(1, 5))).first()
        y = ones / max(1, ones + 2 * twos)
        cut = [min(max(k - (k + 1) * y * b / max(1, a), 0.1), k - 0.1) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
        found = [F.count_if(times == 1), F.count_if(times == 2), F.count_if(times > 2)]
        left = sum((F.lit(c) * k for c, k in zip(cut, found, strict=True)), F.lit(0.0))
        totals = level.groupBy(context).agg(F.sum("times").alias("total"), (left / F.sum("times")).alias("left"))
        level = level.join(totals, context)
        if known is None:
            level = level.withColumn("lower", F.lit(1 / max(2, size)))
        else:
            level = level.join(known, _GRAMS[n - 2])
        off = F.when(times == 1, cut[0]).when(times == 2, cut[1]).otherwise(cut[2])
        p = (times - off) / F.col("total") + F.col("left") * F.col("lower")
        known = level.select(gram, p.alias("lower")) if n < ORDER else level.select(F.col(gram).alias("gram"), "times", F.log(p).alias("log_p"))
    return materialize(known)


def measure(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``id_col``, ``lang``, the statistics of each text, and ``log_perplexity`` per word, null without words.

    The model must have been trained on these documents, alone or among others.
    """
    frequent = model.orderBy(F.desc("times"), "gram").limit(FREQUENT).select("gram", "log_p").toArrow().sort_by("gram")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("gram", "log_p")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        grams, values = shared.value
        # Scores of words by language, words without letters and digits, and n-grams of words that have to be joined.
        known: dict[str, dict[bytes, float]] = {}
        marks: set[bytes] = set()
        rare: dict[tuple[str, bytes], list[int]] = {}

        def learn(lang: str, words: list[bytes]) -> None:
            plain = [w.decode() for w in words]
            marks.update(w for w, p in zip(words, plain, strict=True) if not _SPOKEN.search(p))
            (hashes,), owner = _hashes(lang, [p.lower() for p in plain], [(ORDER - 1, 0)])
            at = np.searchsorted(grams, hashes).clip(max=len(grams) - 1)
            held = grams[at] == hashes
            known[lang].update(zip(words, np.bincount(owner, np.where(held, values[at], 0.0), len(words)).tolist(), strict=True))
            for i in np.flatnonzero(~held):
                rare.setdefault((lang, words[owner[i]]), []).append(int(hashes[i]))

        for b in batches:
            rows = []
            for lang, text in zip(b.column(1).to_pylist(), b.column(2), strict=True):
                text = text.as_py() or ""
                words = text.encode().split()
                if sum(map(len, known.values())) > WORDS_KNOWN:
                    known.clear()
                    marks.clear()
                    rare.clear()
                own = known.setdefault(lang, {})
                if new := [w for w in set(words) if w not in own]:
                    learn(lang, new)
                spoken = len(words) - sum(map(marks.__contains__, words))
                others = [g for w in words for g in rare.get((lang, w), ())] if rare else []
                rows.append((*statistics(text, words), spoken, sum(map(own.__getitem__, words)), others))
            *counts, scores, others = zip(*rows, strict=True) if rows else ([],) * 8
            arrays = [*(pa.array(c, pa.int64()) for c in counts), pa.array(scores, pa.float64()), pa.array(others, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *arrays], [id_col, "lang", *names, "_spoken", "_score", "_rare"])

    rows = docs.select(F.col(id_col), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.col(text))
    schema = rows.select(id_col, "lang").schema
    for name in (*names, "_spoken"):
        schema = schema.add(name, "long")
    scored = rows.mapInArrow(run, schema.add("_score", "double").add("_rare", ArrayType(LongType())))
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    joined = scored.select("_row", F.explode("_rare").alias("gram")).join(model, "gram").groupBy("_row").agg(F.sum("log_p").alias("_more"))
    total = F.col("_score") + F.coalesce("_more", F.lit(0.0))
    per_word = F.when(F.col("_spoken") > 0, -total / F.col("_spoken"))
    return scored.drop("_rare").join(joined, "_row", "left").select(id_col, "lang", *names, per_word.alias("log_perplexity"))


def judge(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per input row: the columns of :func:`measure`, the ``lower`` and ``upper`` band, ``base_failed`` and ``kept``.

    A text fails the base rules with under 50 words, or with over half its words in repeated windows
    of three.  ``kept`` is false for those and for texts whose perplexity lies outside their language's
    band.  Null texts are empty and fail; a null language is one of its own; repeated rows stay and count
    each; an empty table gives no rows.
    """
    scored = materialize(measure(docs, train(docs, text, lang), id_col, text, lang))
    quarter, middle = (F.percentile_approx("log_perplexity", q, 10_000) for q in (0.25, 0.5))
    bands = scored.groupBy("lang").agg(middle.alias("middle"), F.greatest(middle - quarter, F.lit(LEAST_SPREAD)).alias("spread"))
    bands = bands.select("lang", (F.col("middle") - LOWER_REACH * F.col("spread")).alias("lower"), (F.col("middle") + UPPER_REACH * F.col("spread")).alias("upper"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))
    return scored.join(bands, "lang", "left").withColumn("base_failed", failed).withColumn("kept", ~failed & inside)
