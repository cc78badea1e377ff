"""Removal of long byte strings that occur more than once, from sorted suffixes.

Suffixes are sorted where a text has an anchor: the position with the smallest hash of eight
bytes within ``WINDOW``.  Equal stretches of text have equal anchors, so a repeated string is
seen from the same anchors everywhere.  Only anchors whose following bytes occur again are
sorted.

The sort is a distributed merge sort that knows common prefixes.  Tasks sort runs of strings
and hand them on front-coded: each string says how many bytes it shares with the one before
and carries only the rest.  Runs are combined in a loser tree whose nodes remember the bytes
that a string shares with the last winner, so known prefixes are never compared again.
Neighbours in the result tell how far the longest match of each string reaches.

Three kinds of strings are sorted: what follows an anchor (how far matches reach to the
right), and what comes before it, read backwards, among anchors followed by the same
``least`` bytes, or by the same core (how far they reach to the left).  Each reaches only as far
as no other anchor serves, and a digest stands for the core.  That settles nearly all of every
long match.  Where a shorter one may remain, digests of the strings of ``least`` bytes themselves
are sorted, taken at the same distance from every anchor around
which all but ``STEP`` of these bytes are the same: first those at both ends of where the match
may begin, which together cover all between them, and the others only where one of the two occurs once.

Of equal texts, which repeat as a whole, one alone is sorted, for the sake of other texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.membership import bit_table, may_hold
from wattline.session import materialize

LEAST_BYTES = 400
WINDOW = 192
GRAM = 8
# Bytes of strings that a task sorts at a time, and of texts that it looks for anchors in.
RUN_BYTES, TEXT_BYTES = 32 << 20, 4 << 20
DIGEST = 16
PARTS_A_TASK = 4
# Positions whose strings are merged in one part, where there are few.
PART_MARKS = 4000
# Distances from an anchor that are looked up together, by the bytes that all their strings share.
STEP = 16
RIGHT, BEFORE_LEAST, BEFORE_CORE, WHOLE = b"RLCW"

KEY = ["k1", "k2"]
_RUN = "part int, shared binary, sizes binary, rest binary, copies binary, kinds binary, k1s binary, k2s binary, ats binary"
_FOUND = "k1 long, k2 long, at long, kind int, reach int"


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions with the smallest hash of the ``GRAM`` bytes there within some ``WINDOW`` positions, the first among equals.

    With each comes the first position from which the ``WINDOW`` positions have it.
    """
    n = len(data) - GRAM + 1
    if n < 1:
        return np.empty(0, "i8"), np.empty(0, "i8")
    grams = np.empty(n, "u8")
    for k in range(min(GRAM, n)):
        part = data[k : k + (len(data) - k) // GRAM * GRAM].view("<u8")
        grams[k::GRAM] = part[: len(grams[k::GRAM])]
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xC2B2AE3D27D4EB4F)
    least = grams >> np.uint64(26) << np.uint64(26) | np.arange(n, dtype="u8")  # TEXT_BYTES and any one text in 26 bits
    width = 1
    while width < WINDOW and len(least) > 1:
        step = min(width, WINDOW - width, len(least) - 1)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64((1 << 26) - 1)).astype("i8")
    new = np.concatenate(([True], np.diff(at) != 0))
    return at[new], np.flatnonzero(new)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of a text, its anchors and where they are first seen from; long texts come in parts that overlap."""
    for i, t in enumerate(texts):
        for start in range(0, max(1, len(t) - WINDOW - GRAM), TEXT_BYTES):
            part = np.frombuffer(t, "u1", min(len(t) - start, TEXT_BYTES + WINDOW + GRAM), start)
            at, since = anchors(part)
            yield i, at + start, since + start


def _reaches(text: bytes) -> dict[int, tuple[int, int]]:
    """For each anchor of a text, where it is first seen from and the anchor after it.

    A string is looked for at the anchor seen from its start.  So an anchor's matches matter only as far back
    as it is seen from, and only where they begin before the next anchor; equal strings agree on both.
    """
    ats, since = (np.concatenate(x) for x in zip(*((at, since) for _, at, since in _chunks([text])), strict=True))
    ats, first = np.unique(ats, return_index=True)
    ats = ats.tolist()
    return dict(zip(ats, zip(since[first].tolist(), [*ats[1:], ats[-1] + WINDOW], strict=True), strict=True))


def _cores(least: int):
    """Anchors of all texts, with a hash of the core: the bytes after one that every match of ``least`` bytes from there shares.

    ``known`` is not 0 where the core occurs again in the same batch: -1 for the first anchor with it, which
    meets those of other batches, and a positive number for the others, by which they can be spread.
    """
    core = least - WINDOW + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for b in batches:
            texts = [(t.as_py() or "").encode() for t in b.column(2)]
            owner, ats, cores = [], [], []
            for i, at, _ in _chunks(texts):
                t = texts[i]
                at = at[at + core <= len(t)].tolist() if len(t) >= least else []
                owner += [i] * len(at)
                ats += at
                cores += [digest(t[a : a + core]) for a in at]
            keys = [b.column(k).take(pa.array(owner, pa.int64())) for k in range(2)]
            core_of = np.array(cores, "u8").view("i8")
            _, first, number, times = np.unique(core_of, return_index=True, return_inverse=True, return_counts=True)
            known = np.arange(1, len(core_of) + 1, dtype="i4")
            known[first] = -1
            known[times[number] == 1] = 0
            yield pa.RecordBatch.from_arrays([*keys, pa.array(ats, pa.int64()), pa.array(core_of), pa.array(known)], [*KEY, "at", "core", "known"])

    return run


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their core, those that share it with another anchor, here or as ``known`` says."""
    held: pa.RecordBatch | None = None

    first_known = False
    for b in batches:
        if not b.num_rows:
            continue
        joins = held is not None and held.column(3)[held.num_rows - 1] == b.column(3)[0]
        if held is not None:
            yield _shared(held, first_known, joins)
        held, first_known = b, joins
    if held is not None:
        yield _shared(held, first_known, False)


def _shared(b: pa.RecordBatch, first: bool, last: bool) -> pa.RecordBatch:
    c = b.column(3).to_numpy(zero_copy_only=False)
    equal = c[1:] == c[:-1]
    known = b.column(4).to_numpy(zero_copy_only=False) != 0
    return b.filter(pa.array(np.concatenate(([first], equal)) | np.concatenate((equal, [last])) | known)).select([*KEY, "at", "core"])


def common(a: bytes, b: bytes, known: int) -> int:
    """Bytes that two strings share from their start, ``known`` of which are known."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            n = min(len(x), len(y))
            return known + n - ((int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])).bit_length() + 7) // 8
        known += 64
    return end


class LoserTree:
    """Merges sorted runs of ``(shared, string, owners)``, ``shared`` being the bytes in common with the string before.

    Gives the same for all runs together.  Each run's next string has, in ``shared``, the bytes it has
    in common with the last winner, and only bytes beyond those are compared.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, object]]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.shared = [0] * len(runs)
        self.losers = [0] * len(runs)

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers what it shares with the winner."""
        x, y = self.heads[a], self.heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        shared = self.shared
        p, q = shared[a], shared[b]
        if p != q:  # who shares more with the last winner comes next, and the other shares as little with it
            return (a, b) if p > q else (b, a)
        n = common(x[1], y[1], p)
        winner, loser = (a, b) if x[1][n:] <= y[1][n:] else (b, a)
        shared[loser] = n
        return winner, loser

    def _first(self, node: int) -> int:
        size = len(self.runs)
        if node >= size:
            return node - size
        winner, self.losers[node] = self._play(self._first(2 * node), self._first(2 * node + 1))
        return winner

    def __iter__(self) -> Iterator[tuple[int, bytes, object]]:
        size, heads, shared, losers, play = len(self.runs), self.heads, self.shared, self.losers, self._play
        if not size:
            return
        run = self._first(1) if size > 1 else 0
        while (head := heads[run]) is not None:
            yield shared[run], head[1], head[2]
            heads[run] = after = next(self.runs[run], None)
            shared[run] = after[0] if after else 0
            node = (run + size) >> 1
            while node:
                run, losers[node] = play(run, losers[node])
                node >>= 1


def _runs(rows: list[tuple], parts: int) -> pa.RecordBatch:
    """One front-coded run for each part from ``(string, part, kind, k1, k2, at)``; equal strings are sent once."""
    rows.sort()
    by_part: dict[int, list] = {}
    for string, own in groupby(rows, key=lambda r: r[0]):
        own = list(own)
        run = by_part.setdefault(own[0][1] % parts, [b"", [], [], [], [], []])
        n = common(run[0], string, 0)
        run[0] = string
        for x, v in zip(run[1:], (n, len(string) - n, string[n:], len(own), own), strict=True):
            x.append(v)
    out = []
    for part, (_, shared, sizes, rest, copies, owners) in by_part.items():
        _, _, kinds, k1s, k2s, ats = zip(*(o for own in owners for o in own), strict=True)
        ints = [np.array(v, t).tobytes() for v, t in ((shared, "u2"), (sizes, "u2"), (copies, "u4"), (kinds, "u1"), (k1s, "i8"), (k2s, "i8"), (ats, "i8"))]
        out.append((part, ints[0], ints[1], zstandard.compress(b"".join(rest)), *ints[2:]))
    part, *blobs = zip(*out, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in blobs)], [c.split()[0] for c in _RUN.split(", ")])


def _read(row: tuple) -> Iterator[tuple[int, bytes, tuple]]:
    shared, sizes, rest, copies, kinds, *owners = row
    copies = np.frombuffer(copies, "u4").tolist()
    k1s, k2s, ats = (np.frombuffer(x, "i8").tolist() for x in owners)
    string, rest, at, own = b"", zstandard.decompress(rest), 0, 0
    for p, n, c in zip(np.frombuffer(shared, "u2").tolist(), np.frombuffer(sizes, "u2").tolist(), copies, strict=True):
        string = string[:p] + rest[at : at + n]
        yield p, string, [(k1s[i], k2s[i], ats[i], kinds[i]) for i in range(own, own + c)]
        at, own = at + n, own + c


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of each part and gives every string the longest prefix it shares with another."""

    def rows() -> Iterator[tuple]:
        for b in batches:
            for i in range(b.num_rows):  # only the runs of one part are held outside the batch
                yield tuple(c[i].as_py() for c in b.columns)

    for _, runs in groupby(rows(), key=lambda r: r[0]):
        out, last, before = [], None, 0
        for shared, string, own in LoserTree([_read(r[1:]) for r in runs]):
            if last:
                reach = max(before, shared) if len(last[1]) == 1 else last[0]
                out += [(*o, reach) for o in last[1]]
            last, before = (len(string), own), shared
            if len(out) > 200_000:
                yield _found(out)
                out = []
        out += [(*o, before if len(last[1]) == 1 else last[0]) for o in last[1]]
        yield _found(out)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    k1, k2, at, kind, reach = zip(*rows, strict=True)
    long, short = pa.int64(), pa.int32()
    return pa.RecordBatch.from_arrays([pa.array(k1, long), pa.array(k2, long), pa.array(at, long), pa.array(kind, short), pa.array(reach, short)], ["k1", "k2", "at", "kind", "reach"])


def _strings(least: int, kind: int):
    """The strings to sort for a text's anchors, or for its starts of whole strings; the part depends on bytes they must share."""
    core, digest = least - WINDOW + 1, xxhash.xxh3_128_digest

    def strings(t: bytes, marks: list[int]) -> Iterator[tuple[bytes, int, int, int]]:
        if kind == WHOLE:
            for at in marks:
                own = digest(t[at : at + least])
                yield own, int.from_bytes(own[:6]), WHOLE, at
            return
        reaches = _reaches(t)
        for at in marks:
            since, after = reaches[at]
            own, left = digest(t[at : at + core]), t[since:at][::-1]
            part = int.from_bytes(own[:6])
            yield b"R" + own + t[at + core : after + least], part, RIGHT, at
            yield b"C" + own + left, part, BEFORE_CORE, at
            if at + least <= len(t):
                own = digest(t[at : at + least])
                yield b"L" + own + left, int.from_bytes(own[:6]), BEFORE_LEAST, at

    return strings


def matches(marked: DataFrame, kind: int, least: int, n_marks: int) -> DataFrame:
    """For each of the ``n_marks`` positions ``marks`` in ``_text``, the longest prefix that its strings share with those of another position."""
    # A task merges its parts one after the other, so smaller ones need less memory.
    parts = min(PARTS_A_TASK * int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_marks // PART_MARKS + 8)
    strings = _strings(least, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for k1, k2, text, marks in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3), strict=True):
                for string, part, kind, at in strings(text.as_py().encode(), marks.as_py()):
                    held.append((string, part, kind, k1, k2, at))
                    size += len(string) + 200
                    if size > RUN_BYTES:
                        yield _runs(held, parts)
                        held, size = [], 0
        if held:
            yield _runs(held, parts)

    sorted_runs = marked.select(*KEY, "_text", "marks").mapInArrow(run, _RUN)
    return sorted_runs.repartition("part").sortWithinPartitions("part").mapInArrow(_merge, _FOUND)


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def settle(ats: list[int], kinds: list[int], reaches: list[int], least: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of a text that certainly repeat, and where a string of ``least`` bytes may: an anchor, and the start's largest and least distance before it.

    The third list has the anchors around which such a string can lie at all, with the bytes that match to the left and to the right.
    """
    spans, right, left = [], {}, {}
    for at, kind, reach in zip(ats, kinds, reaches, strict=True):
        if kind == RIGHT:
            right[at] = least - WINDOW + reach - DIGEST if reach > DIGEST else 0
            if right[at] >= least:
                spans.append((at, at + right[at]))
        elif reach > DIGEST:  # the bytes behind the digest are the same, so it is another anchor's match
            if kind == BEFORE_CORE:
                left[at] = reach - 1 - DIGEST
            else:
                spans.append((at - (reach - 1 - DIGEST), at + least))
    spans, opened = union(spans), []
    begins = [a for a, _ in spans]
    for at, reach in left.items():
        p, last = at - reach, min(at, at + right[at] - least)
        while p <= last:
            k = bisect_right(begins, p)
            if k and p + least <= spans[k - 1][1]:  # settled up to where the span ends
                p = spans[k - 1][1] - least + 1
                continue
            stop = min(last + 1, begins[k]) if k < len(begins) else last + 1
            opened.append((at, at - p, at - stop + 1))
            p = stop
    return spans, opened, [(at, reach, right[at]) for at, reach in left.items() if reach + right[at] >= least]


_SPANS, _OPENED = "array<struct<start:bigint,end:bigint>>", "array<struct<at:bigint,far:bigint,near:bigint>>"
_REACHES = "array<struct<at:bigint,left:bigint,right:bigint>>"


def _settled(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nested(rows: list[list[tuple]], *names: str) -> pa.Array:
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
            return pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], kind)

        for b in batches:
            done = [settle(*row, least) for row in zip(*(b.column(k).to_pylist() for k in range(2, 5)), strict=True)]
            spans, opened, reaches = zip(*done, strict=True) if done else ([],) * 3
            columns = [nested(spans, "start", "end"), nested(opened, "at", "far", "near"), nested(reaches, "at", "left", "right")]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *columns], [*KEY, "spans", "opened", "reaches"])

    return run


def _surroundings(least: int):
    """For each anchor of a text and each ``STEP`` distances at which a match may begin, a hash of what strings from there share."""
    size, digest = least - STEP + 1, xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 64):
                part = b.slice(start, 64)
                owner, rows = [], []
                for i, (text, reaches) in enumerate(zip(part.column(2), part.column(3).to_pylist(), strict=True)):
                    t = text.as_py().encode()
                    for r in reaches:
                        at, left, right = r["at"], r["left"], r["right"]
                        for q in range(max(0, least - right) // STEP, left // STEP + 1):
                            owner.append(i)
                            rows.append((at, left, right, q, digest(t[at - q * STEP : at - q * STEP + size])))
                keys = [part.column(k).take(pa.array(owner, pa.int64())) for k in range(2)]
                *numbers, near = zip(*rows, strict=True) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(x, pa.int64()) for x in numbers), pa.array(np.array(near, "u8").view("i8"))], [*KEY, "at", "left", "right", "q", "near"])

    return run


def _having(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows with their columns of ``table``, by key; only rows that may be in it are shuffled."""
    k1 = F.col("k1")
    return may_hold(rows, k1, bit_table(table, k1), "_may").where("_may").drop("_may").join(table, KEY)


def _equal_texts(texts: DataFrame) -> DataFrame:
    """Of rows with ``t1`` and ``t2``, hashes of their text, those whose text occurs again; ``first`` marks one of each group."""
    same = ["t1", "t2"]
    groups = texts.groupBy(*same).agg(F.min(F.struct(*KEY)).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return texts.join(groups, same).select(*KEY, "size", (F.struct(*KEY) == F.col("_first")).alias("first")).distinct()


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = LEAST_BYTES) -> DataFrame:
    """Adds ``spans``, the byte ranges of each text covered by strings of ``least`` bytes that occur elsewhere too.

    Texts are bytes in UTF-8; a string may recur in the same text and overlap itself, and never runs over
    the end of a text.  Returns ``id_col``, ``text`` and ``spans`` (``start``, ``end``; empty if nothing
    repeats) for every input row.  Null texts are empty, repeated rows are copies of each other, and an
    empty table gives no rows.  ``least`` must be over ``WINDOW``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = F.col(id_col)

    def hashed(seed: str) -> Column:
        return F.xxhash64(F.lit(seed), body)

    def keyed(seed: str) -> Column:
        return F.xxhash64(hashed(seed), own)

    rows = docs.select(keyed("a").alias("k1"), keyed("b").alias("k2"), body.alias("_text"), own.alias("_id"))
    long_enough = rows.select(*KEY, "_text").where(F.octet_length("_text") >= least)
    size = F.octet_length(body).cast("long")
    equal = materialize(_equal_texts(docs.where(size >= least).select(keyed("a").alias("k1"), keyed("b").alias("k2"), hashed("a").alias("t1"), hashed("b").alias("t2"), size.alias("size"))))
    cores = long_enough.mapInArrow(_cores(least), "k1 long, k2 long, at long, core long, known int")
    dealt = cores.repartition(F.col("core"), F.greatest("known", F.lit(0))).sortWithinPartitions("core")
    again = dealt.mapInArrow(_twice, "k1 long, k2 long, at long, core long")
    again = materialize(again.join(equal.where("NOT first"), KEY, "left_anti"))
    marks = again.groupBy(*KEY).agg(F.collect_set("at").alias("marks"))

    found = matches(_having(long_enough, marks), RIGHT, least, again.count())
    listed = [F.collect_list(c).alias(c) for c in ("at", "kind", "reach")]
    settled = materialize(found.groupBy(*KEY).agg(*listed).mapInArrow(_settled(least), f"k1 long, k2 long, spans {_SPANS}, opened {_OPENED}, reaches {_REACHES}"))
    ranges = materialize(settled.select(*KEY, F.inline("opened")))
    # Anchors with a core around which someone asks, and of these the surroundings that occur again.
    cores_asked = ranges.join(again, [*KEY, "at"]).select("core").distinct()
    reaches = settled.select(*KEY, F.inline("reaches")).join(again, [*KEY, "at"]).join(cores_asked, "core", "left_semi")
    reaches = materialize(reaches.groupBy(*KEY).agg(F.collect_list(F.struct("at", "left", "right")).alias("reaches")))
    near = materialize(_having(long_enough, reaches).select(*KEY, "_text", "reaches").mapInArrow(_surroundings(least), "k1 long, k2 long, at long, left long, right long, q long, near long"))
    around = materialize(near.join(near.groupBy("near").count().where("count > 1"), "near", "left_semi"))

    def whole(asked: DataFrame) -> DataFrame:
        """Starts of repeated strings of ``least`` bytes among those ``before`` the anchors asked for and their equals.

        An anchor has an equal string at that distance only if its own matches reach that far on both sides.
        """
        step = F.call_function("shiftleft", F.lit(1), (F.col("before") % STEP).cast("int"))
        asked = asked.groupBy(*KEY, "at", F.floor(F.col("before") / STEP).alias("q")).agg(F.bit_or(step).alias("steps"))
        distances = asked.join(around, [*KEY, "at", "q"]).groupBy("near", "q").agg(F.bit_or("steps").alias("steps"))
        first = F.greatest(F.col("q") * STEP, least - F.col("right"))
        last = F.least(F.col("q") * STEP + STEP - 1, F.col("left"))
        reached = around.join(distances, ["near", "q"]).where(first <= last)
        wanted = F.filter(F.sequence(first, last), lambda d: F.getbit("steps", (d % STEP).cast("int")) == 1)
        starts = reached.select(*KEY, F.transform(wanted, lambda d: F.col("at") - d).alias("starts")).where(F.size("starts") > 0)
        marked = materialize(starts.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("marks")))
        n_marks = marked.agg(F.sum(F.size("marks"))).first()[0] or 0
        found = matches(_having(long_enough, marked), WHOLE, least, n_marks).where(F.col("reach") == DIGEST)
        return materialize(found.select(*KEY, F.col("at").alias("start")).distinct())

    ends = whole(ranges.select(*KEY, "at", F.explode(F.array("far", "near")).alias("before")))
    inner = ranges.where("far - near > 1")
    for end in ("far", "near"):
        inner = inner.withColumn("start", F.col("at") - F.col(end)).join(ends.withColumn(f"has_{end}", F.lit(True)), [*KEY, "start"], "left").drop("start")
    unsure = inner.where("has_far IS NULL OR has_near IS NULL")
    others = whole(unsure.select(*KEY, "at", F.explode(F.sequence(F.col("near") + 1, F.col("far") - 1)).alias("before")))
    short = ends.unionByName(others)
    shorter = short.groupBy(*KEY).agg(F.collect_set(F.struct("start", (F.col("start") + least).alias("end"))).alias("more"))
    both = settled.select(*KEY, "spans").join(shorter, KEY, "left")
    joined = F.concat("spans", F.coalesce("more", F.array().cast(_SPANS)))
    parts = both.select(*KEY, joined.alias("spans")).where(F.size("spans") > 0).join(equal, KEY, "left_anti")
    wholes = equal.select(*KEY, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).cast(_SPANS).alias("spans"))
    known = materialize(parts.unionByName(wholes))

    k1 = F.col("k1")
    flagged = may_hold(rows, k1, bit_table(known, k1), "_may")
    alone = flagged.where(~F.col("_may")).withColumn("spans", F.array().cast(_SPANS))
    rest = flagged.where("_may").join(known, KEY, "left").withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))
    names = [F.col("_id").alias(id_col), F.col("_text").alias(text), "spans"]
    return alone.select(*names).unionByName(rest.select(*names))


def remove(found: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Cuts the spans of :func:`repeated_spans` out: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the other bytes."""
    rows = found.select(id_col, text, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for t, spans in zip(b.column(1), b.column(2), strict=True):
                t = t.as_py().encode()
                cuts = union([(s["start"], s["end"]) for s in spans.as_py()])
                ends = [0, *(e for _, e in cuts)]
                kept = b"".join(t[a:z] for a, z in zip(ends, [*(a for a, _ in cuts), len(t)], strict=True))
                out.append((len(t), len(t) - len(kept), len(cuts), kept))
            *counts, kept = zip(*out, strict=True) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = rows.select(id_col).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(run, schema.add("kept", "binary"))
