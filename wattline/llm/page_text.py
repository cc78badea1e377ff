"""Main text of web pages, by rules over their blocks in two passes.

A page is cut into blocks at its block-level tags.  Regions that never hold main text
(menus, footers, adverts, forms, reader comments and the like) are decided by their tag,
role, class or id.  The first pass decides the other blocks by length, share of stop words
and share of linked text; short blocks stay open.  In the second pass an open block takes
the label of the nearest decided blocks around it.

Stop words are known for four languages.  Where a page has hardly any of them it is in another
language, and length and links alone decide.  A class or id never makes a side region of one that
holds most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_CHARS, SHORT_CHARS = 200, 70
STOP_SHARE, LINK_SHARE = 0.3, 0.33
# Share of stop words in a page's unlinked text under which its language is taken for another one.
KNOWN_SHARE = 0.1

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all also an and are as at be been but by can for from had has have he her his i if in into is it its more no not
    of on one or our she so than that the their there they this to was we were what when which who will with would you
    aber als am auf aus bei das dem den der des die durch ein eine einem einen einer es für hat im ist mit nach nicht noch oder
    sich sie sind über um und von vor war wie wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour qui que sa se
    ses son sont sur un une vous
    al como con del el ella en era es esta este fue ha las lo los más muy no o para pero por que se sin su sus una y ya""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr
    ul""".split()
)
# Tags whose end may be left out, and void ones: neither opens a region.
LOOSE_TAGS = frozenset("br hr p li dt dd td th tr option tbody thead tfoot html body".split())
SIDE_TAGS = frozenset("nav footer aside form menu dialog fieldset head title button select".split())
MAIN_TAGS = frozenset("article main".split())
# Whole names, or compound ones that end so, such as site-footer; has-sidebar only tells of another region.
SIDE_NAMES = re.compile(
    r"(?<!\S)(?!(?:has|no|with|without|is|hide|show)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|subscribe|newsletter|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|masthead|(?:site|page|top)-?header|header|"
    r"comments?|commentlist|disqus|replies|respond|related|share|sharing|social|login|search|copyright)(?:[_-]?\d+)?(?!\S)",
    re.IGNORECASE,
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A tag that isn't closed ends where the next one begins, so no tag is searched twice.
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)(?:>|(?=<)|\Z)"
    r"|<[/!?a-z][^<>]*(?:>|(?=<)|\Z)"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Block:
    __slots__ = ("linked", "main", "named", "parts", "side")

    def __init__(self, side: bool, main: bool, named: int = 0):
        self.parts: list[str] = []
        self.linked, self.side, self.main, self.named = 0, side, main, named


def blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """Text of each block, its linked characters, and whether it lies in a side or a main region."""
    found, now, regions, link = [], Block(False, False), [], False
    side = main = 0
    # The innermost region around that is a side region by its name only, and those around each.
    named, around, opened = 0, [0], Counter()
    for m in _TOKEN.finditer(page):
        if m[5]:
            now.parts.append(m[5])
            now.linked += len(m[5].strip()) if link else 0
            continue
        if not m[3]:
            if m[1]:
                now.parts.append(" ")
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            link = not closing
        if tag not in BLOCK_TAGS:
            continue
        if not closing and tag not in LOOSE_TAGS and not m[4].endswith("/"):
            names = " ".join(x or y or z for x, y, z in _NAMES.findall(m[4]))
            # The heading of an article may stand in a header of its own.
            is_side = tag in SIDE_TAGS or (tag == "header" and not main)
            is_named = not is_side and tag != "header" and bool(names and SIDE_NAMES.search(names))
            is_main = tag in MAIN_TAGS
            regions.append((tag, is_side, is_main, named))
            opened[tag] += 1
            side, main = side + is_side, main + is_main
            if is_named:
                around.append(named)
                named = len(around) - 1
        elif closing and opened[tag]:
            while True:
                name, was_side, was_main, named = regions.pop()
                opened[name] -= 1
                side, main = side - was_side, main - was_main
                if name == tag:
                    break
        found.append(now)
        now = Block(side > 0, main > 0, named)
    found.append(now)
    out, held, whole = [], [0] * len(around), 0
    for b in found:
        raw = "".join(b.parts)
        text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        if text:
            out.append((text, b))
            if not b.side:
                whole += len(text)
                held[b.named] += len(text)
    for k in range(len(held) - 1, 0, -1):  # inner regions come later
        held[around[k]] += held[k] if around[k] else 0
    # A region holds no more than those around it, so the innermost one decides.
    marked = [(text, b, b.named > 0 and 2 * held[b.named] <= whole) for text, b in out]
    return [(text, b.linked, b.side or aside, b.main and not aside) for text, b, aside in marked]


def stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def decide(text: str, linked: int, side: bool, main: bool, known: bool = True) -> bool | None:
    """Whether a block is main text; None where that depends on its neighbours.

    ``known`` says whether the page is in a language whose stop words are known.
    """
    if side:
        return False
    share = linked / len(text)
    if main:
        return True if share <= LINK_SHARE else None
    if share > LINK_SHARE:
        return False
    if len(text) < SHORT_CHARS:
        return None
    stops, words = stop_words(text)
    if not known or stops >= STOP_SHARE * words:
        return True if len(text) >= LONG_CHARS else None
    return False


def main_text(page: str | None) -> str:
    """Main text of a page, its blocks joined by a space; empty if there is none."""
    found = blocks(page or "")
    if any(main and not side for _, _, side, main in found):
        found = [b if b[3] else (b[0], b[1], True, False) for b in found]  # the page names its main part
    known = True
    if not any(main for _, _, _, main in found):
        counts = [stop_words(text) for text, linked, side, _ in found if not side and linked <= LINK_SHARE * len(text)]
        known = sum(n for n, _ in counts) >= KNOWN_SHARE * sum(n for _, n in counts)
    labels = [decide(*b, known) for b in found]
    before, after, last = [], [], None
    for x in labels:
        before.append(last)
        last = x if x is not None else last
    last = None
    for x in reversed(labels):
        after.append(last)
        last = x if x is not None else last
    kept = []
    for (text, _, _, main), label, a, b in zip(found, labels, before, reversed(after), strict=True):
        if label is None:
            label = bool(a or b) if main else bool(a and b) or (a is None and bool(b)) or (b is None and bool(a))
        if label:
            kept.append(text)
    return " ".join(kept)


def extract(pages: DataFrame, page_html: str = "html", text: str = "text") -> DataFrame:
    """Adds each page's main text and leaves out the markup; all other columns and repeated rows stay.

    Null and empty pages, and pages without main text, get an empty text; a column named ``text`` is
    replaced.  An empty table gives no rows.
    """
    rest = [c for c in pages.columns if c not in (page_html, text)]
    rows = pages.select(*rest, F.col(page_html).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = pa.array([main_text(x.as_py()) for x in b.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], done], b.schema.names)

    return rows.mapInArrow(run, rows.schema)
