"""Extract the main text of web pages.

Pages are read as a stream of text blocks. Blocks in parts that are never article
text (menus, forms, scripts and so on) go. What a host repeats across its pages
is boilerplate too: outside the parts that pages mark as their article, the runs of
words of all pages of a host are compared, and blocks go that consist of runs which
several pages with different texts hold.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.llm.fingerprints import slices
from indicata.operators.lookup import bounded_broadcast
from indicata.session import checkpoint_root

MIN_PAGES = 3
RUN_WORDS = 8

_SKIPPED = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|$)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>")
_ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
_LAYOUT = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
# Inside an article, only names made of layout words alone tell that a part is none of
# it. Outside, one such word is enough, but for the heading of an article to come.
_BOILERPLATE = re.compile(rf"(?<!\S)(?:site[_-]+)?{_LAYOUT}(?:[_-]+{_LAYOUT})*(?!\S)", re.I)
_OUTSIDE = re.compile(rf"(?<![^\s_-])(?<!entry[_-])(?<!post[_-])(?<!article[_-]){_LAYOUT}(?![^\s_-])", re.I)
_OTHER_ARTICLES = re.compile(r"(?<!\S)(?:comments?|related|replies|reply)(?![^\s_-])", re.I)
_DROPPED = set("nav footer aside form button select dialog menu head".split())
_CONTROLS = set("nav button select menu head".split())
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class _Part:
    """A part of a page that looks like none of its article, and what it holds."""

    def __init__(self, outer: _Part | None, control: bool, others: bool):
        self.outer, self.control, self.others = outer, control, others
        self.main = self.article = self.dropped = False
        self.chars = self.marked_chars = 0


def _decide(parts: list[_Part], chars: int, marked_chars: int) -> None:
    """Drop the parts, but none that wraps the article: one with a main element,
    with an article that is no comment or teaser, or, where no article is marked
    outside it, with most of the text."""
    for part in reversed(parts):
        if part.outer:
            part.outer.main |= part.main
            part.outer.article |= part.article and not part.others
            part.outer.chars += part.chars
            part.outer.marked_chars += part.marked_chars
    for part in parts:
        most = not part.control and 2 * part.chars > chars and part.marked_chars == marked_chars
        wraps = part.main or (part.article and not part.others) or most
        part.dropped = not wraps or bool(part.outer and part.outer.dropped)


def text_blocks(page: str) -> list[tuple[str, bool]]:
    """(text, whether it stands in an article) of each block in page order."""
    page = _SKIPPED.sub(" ", page)
    blocks: list[tuple[str, bool, _Part | None]] = []
    pieces: list[str] = []
    parts: list[_Part] = []
    outer: list[tuple[str, _Part | None, bool]] = []  # open tags: name, part, in article
    part, article = None, False
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, article, part))
            if part:
                part.chars += len(text)
                part.marked_chars += len(text) * article
        pieces.clear()

    for tag in _TAG.finditer(page):
        pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        if tag[1]:
            for k in range(len(outer) - 1, -1, -1):
                if outer[k][0] == name:
                    del outer[k:]
                    break
            now = outer[-1][1:] if outer else (None, False)
            if now[0] is not part:
                close()
            part, article = now
        elif name not in _VOID and not tag[3].endswith("/"):
            attributes = _ATTRIBUTE.findall(tag[3])
            named = " ".join(value.strip("\"'") for key, value in attributes if key.lower() in ("class", "id", "role"))
            layout = _BOILERPLATE if article else _OUTSIDE
            heading = name == "header" and not article
            if name in _DROPPED or heading or (name not in ("html", "body") and layout.search(named)):
                close()
                part = _Part(part, name in _CONTROLS, name == "aside" or bool(_OTHER_ARTICLES.search(named)))
                parts.append(part)
            if name in ("article", "main"):
                article = True
                if part:
                    part.main |= name == "main"
                    part.article |= name == "article"
            outer.append((name, part, article))
    pieces.append(page[at:])
    close()
    _decide(parts, sum(len(text) for text, *_ in blocks), sum(len(text) for text, marked, _ in blocks if marked))
    return [(text, marked) for text, marked, part in blocks if not (part and part.dropped)]


def word_runs(blocks: list[tuple[str, bool]]) -> tuple[list[int], list[int]]:
    """The name of every run of RUN_WORDS words outside articles, across blocks,
    and the block of each word."""
    words, places = [], []
    for k, (text, marked) in enumerate(blocks):
        if not marked:
            words += text.split()
            places += [k] * (len(words) - len(places))
    runs = (" ".join(words[k : k + RUN_WORDS]).encode("utf-8", "replace") for k in range(len(words) - RUN_WORDS + 1))
    return [int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "big", signed=True) for run in runs], places


def without_shared_runs(blocks: list[tuple[str, bool]], shared: Collection[int]) -> list[str]:
    """The texts of the blocks but those wholly covered by shared runs. If that is
    most of a page's text, it is an article which the host publishes several times,
    and stays."""
    runs, places = word_runs(blocks) if shared else ([], [])
    unique = [0] * len(blocks)
    covered_to = 0
    for k, place in enumerate(places):
        if k < len(runs) and runs[k] in shared:
            covered_to = k + RUN_WORDS
        unique[place] += k >= covered_to
    gone = {place for place in places if not unique[place]}
    if 2 * sum(len(blocks[k][0]) for k in gone) > sum(len(text) for text, _ in blocks):
        gone = set()
    return [text for k, (text, _) in enumerate(blocks) if k not in gone]


def main_text(pages: DataFrame, keep: list[str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The columns ``keep`` as struct ``row`` and ``text``, blocks joined by a
    space. A null or empty page has an empty text; pages without a url count as
    one host; repeated rows are extracted each. An empty table gives no rows.

    Pages of a host with equal html count once, so copies of a page never make its
    text boilerplate. What a page shares is joined back to it alone.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(pages[f"`{url_col}`"], "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    source = pages[f"`{html_col}`"]
    rows = pages.select(
        F.struct(*[pages[f"`{c}`"] for c in keep]).alias("row"), host.alias("host"), F.xxhash64(source).alias("page"), source.alias("html")
    )

    def find_runs(batches):
        for batch in slices(batches, "html"):
            found = [list(set(word_runs(text_blocks(page))[0])) if page else [] for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("page"), pa.array(found, pa.list_(pa.int64()))], ["host", "page", "runs"]
            )

    held = rows.select("host", "page", "html").mapInArrow(find_runs, "host string, page long, runs array<long>")
    held = held.select("host", "page", F.explode("runs").alias("run")).distinct().checkpoint()
    often = held.groupBy("host", "run").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= MIN_PAGES)
    shared = held.join(bounded_broadcast(often.select("host", "run"), materialize=True), ["host", "run"])
    shared = shared.groupBy("host", "page").agg(F.collect_list("run").alias("shared"))

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = []
            for page, runs in zip(batch.column("html").to_pylist(), batch.column("shared").to_pylist()):
                texts.append(" ".join(without_shared_runs(text_blocks(page), set(runs or ()))) if page else "")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    joined = rows.join(bounded_broadcast(shared, materialize=True), ["host", "page"], "left").select("row", "html", "shared")
    return joined.mapInArrow(extract, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
