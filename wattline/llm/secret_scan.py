"""Credentials in texts, by known patterns and by how little a compressor knows of a string.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Beyond these, a string of key characters that closely follows a word such as ``secret`` or
``auth`` is measured by the bytes it adds when the text around it is compressed, with a
dictionary of common identifiers to draw on.  Names and repeated strings add little; a string
that hardly compresses is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

KINDS = ("assign", "access", "hex")
NOVEL = "novel"
MASK = "[secret]"
SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long"))
# Characters around a candidate that it is compressed with, and before it that may name a credential.
CONTEXT_CHARS, NAME_CHARS = 256, 48
# Bytes that a string adds to the compressed text, for each of its own.
NOVELTY = 0.7

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Names may go on, as in SECRET_KEY and passwordProd; "secretary" and "author" are other words.
_NAMES = re.compile(
    r"(?:(?:secret(?!ar[iy])|token|passw(?:or)?d|pwd|passphrase|credential|bearer|authorization|signature"
    r"|(?:api|access|private|encryption|secret|signing|auth).?key)\w{0,32}|auth(?:_\w{0,32}|(?-i:[A-Z])\w{0,32})?)\b",
    re.IGNORECASE | re.ASCII,
)
_NAME_WORDS = ("secret", "token", "passw", "pwd", "passphrase", "credential", "bearer", "auth", "key", "signature")
_KEY_CHAR, _RUN, LEAST_CHARS = re.compile(r"[A-Za-z0-9+/_=-]"), re.compile(r"[A-Za-z0-9+/_=-]+"), 16
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
# Common identifiers and phrases of code and configuration files, most useful last.
IDENTIFIERS = """
true false null none undefined return import export default const function class public static private void string integer
boolean localhost example username email address database host port timeout version description development production
environment configuration settings options request response header content-type application/json authorization basic bearer
client_id client_secret access_token refresh_token session_id user_id account_id private_key public_key encryption_key
secret_key api_key api_token auth_token password_hash password_reset credentials certificate signature fingerprint checksum
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000000000000000000000000000 xxxxxxxxxxxxxxxxxxxxxxxx
your_api_key_here your-secret-token change_me placeholder https://www.example.com/
"""


@lru_cache(1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_dict_id=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a string adds to the text around it, for each byte of its own.

    Other copies of the string are blanked first, as they would make it look known.
    """
    copy = text[start:end].strip("=")
    reach, blank = CONTEXT_CHARS + len(copy), "\n" * len(copy)  # a copy that the context would cut is found whole
    before = text[max(0, start - reach) : start].replace(copy, blank)[-CONTEXT_CHARS:].encode()
    after = text[end : end + reach].replace(copy, blank)[:CONTEXT_CHARS].encode()
    own, size = text[start:end].encode(), _compressor().compress
    return (len(size(before + after + b"\n" + own)) - len(size(before + after + b"\n"))) / len(own)


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each credential in code points, by start, then in the order of KINDS and NOVEL."""
    lower, found = text.lower(), []
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(w in lower for w in _NAME_WORDS):
        known = sorted(found, key=lambda s: s[1])
        reach = -1
        for name in _NAMES.finditer(text):
            # Each string that begins soon after a name, once.
            at = max(name.end(), reach)
            while (start := _KEY_CHAR.search(text, at, name.end() + NAME_CHARS + 1)) and (m := _RUN.match(text, start.start())):
                at = m.end()
                if len(m[0]) < LEAST_CHARS:
                    continue
                reach = m.end()
                if _DIGIT.search(m[0]) and _LETTER.search(m[0]) and not any(a < m.end() and m.start() < b for _, a, b in known) and novelty(text, *m.span()) >= NOVELTY:
                    found.append((NOVEL, *m.span()))
    order = {k: i for i, k in enumerate((*KINDS, NOVEL))}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    Null and empty texts have no spans; repeated rows stay; an empty table gives no rows.
    """
    rows = docs.select(id_col, text)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, span)], [id_col, "spans"])

    return rows.mapInArrow(run, rows.select(id_col).schema.add("spans", SPANS))


def masked(text: str) -> str:
    """The text with a mark in place of each credential."""
    parts, at = [], 0
    for _, start, end in find(text):
        if end > at:
            parts += [text[at:start], MASK] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns as they are, with credentials masked in the text; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.schema.get_field_index(text)
            done = pa.array([None if (t := x.as_py()) is None else masked(t) for x in b.column(at)], pa.string())
            yield b.set_column(at, b.schema.field(at), done)

    return docs.mapInArrow(run, docs.schema)
