"""Main text of web pages.

A page is read as blocks of text. Its furniture is what it shares with its
neighbour: every page is paired with the nearest urls of its host, their lines
are aligned by a longest common subsequence, and shared lines are deleted.
Markup then corrects this: a page that marks its article (``article`` or
``main``) keeps the lines in it, shared or not, and no others.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.shared import copied_if_small, written
from stayledger.llm.urls import url_host, url_path

# Text in a layout zone counts as furniture, but an article may start there.
# So may a heading in the header of an article.
ARTICLE, OPEN, LAYOUT, HEADER, FURNITURE = "article", "open", "layout", "header", "furniture"

# Elements without text of their own for a reader.
_SILENT = "script|style|noscript|template|svg|iframe|textarea|select|object|canvas|video|audio|title"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE)
# What a match that is over looks like; anything else runs on to the page's end.
_ENDED = re.compile(rf"""-->\Z|\A<!--.*-->|</(?:{_SILENT})\s*>\Z|\A<(?!!--|(?:{_SILENT})\b)""", re.DOTALL | re.IGNORECASE)
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section "
                    "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE_TAGS = frozenset("aside button dialog footer head header menu nav".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of a class or id that name page furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())
# Those whose elements are comments, adverts or dialogs as a whole; an element named by another one may hold the article.
_CLOSED_WORDS = frozenset("ad ads advert advertisement adverts comment comments disqus modal popup promo related replies reply sponsor sponsored".split())
# Names such as has-sidebar or comments-enabled tell what an element has or how it is, not what it is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|is|no|with|without)[-_]\S+|\S+[-_](?:active|allowed|closed|disabled|enabled|free|hidden|less|off|on|open|required|visible))(?!\S)")
_ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)


def _zone(tag: str, attributes: str, outer: str) -> str:
    """Where the text of an element belongs, given that of its parent."""
    if outer == HEADER and tag in _HEADINGS:
        return ARTICLE
    if outer == ARTICLE and tag == "header":
        return HEADER
    if outer == FURNITURE or tag in _FURNITURE_TAGS:
        return FURNITURE
    main = tag in ("article", "main")
    if attributes.strip():
        named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
        main |= named.get("role") in ("article", "main")
        words = set(re.split(r"[^a-z0-9]+", _STATE.sub("", f"{named.get('class', '')} {named.get('id', '')}")))
        bad = words & _FURNITURE_WORDS if tag not in ("body", "html") else set()
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", named.get("style", ""))
        if bad & _CLOSED_WORDS or hidden or named.get("role") in _FURNITURE_ROLES - {"form"}:
            return FURNITURE
        if (bad or named.get("role") == "form") and not main:
            return LAYOUT
    if main:
        return ARTICLE
    return LAYOUT if tag == "form" else outer


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """(zone, text) of each block, in page order. References are decoded and
    white space inside a block becomes one space. Unclosed elements end with
    their parent; a null or empty page has no blocks."""
    page = page or ""
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, str]] = []
    zone = OPEN

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((zone, text))
            parts.clear()

    at = 0
    last = page.rfind(">") + 1  # no tag ends behind it, so none is looked for there
    for m in _MARKUP.finditer(page, 0, last):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        if at == last and not _ENDED.search(m[0]):
            at = len(page)  # a comment or script without an end
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if tag == "br":
            parts.append(" ")
        if tag in _BLOCKS:
            end_block()
        if closing:
            if any(t == tag for t, _ in stack):
                while True:
                    ended, outer = stack.pop()
                    if outer != zone:
                        end_block()
                        zone = outer
                    if ended == tag:
                        break
            continue
        if tag in _VOID:
            continue
        if tag == "body":
            stack, zone = [], OPEN
        elif tag in _BLOCKS and any(t == "p" for t, _ in stack):  # a paragraph ends where the next block starts
            while True:
                ended, zone = stack.pop()
                if ended == "p":
                    break
        inner = _zone(tag, attributes, zone)
        if inner != zone or tag in _BLOCKS:
            if inner != zone:
                end_block()
            stack.append((tag, zone))
            zone = inner
    parts.append(page[at:])
    end_block()
    return blocks


def _shared_lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Lengths of the longest common subsequences of ``a`` with the first 0,
    1, ... lines of ``b``, kept as one bit a line."""
    places: dict = defaultdict(int)
    for j, line in enumerate(b):
        places[line] |= 1 << j
    every = (1 << len(b)) - 1
    bits = every
    for line in a:
        hit = bits & places.get(line, 0)
        bits = (bits + hit | bits - hit) & every
    steps = np.unpackbits(np.frombuffer((bits ^ every).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.r_[0, np.cumsum(steps, dtype=np.int64)]


def common_lines(a: Sequence, b: Sequence, start: int = 0) -> list[int]:
    """Positions in ``a``, counted from ``start``, of a longest common
    subsequence with ``b``. Halves of ``a`` are solved with the parts of ``b``
    that fit them best, so memory grows with the lines only."""
    size = min(len(a), len(b))
    head = next((i for i in range(size) if a[i] != b[i]), size)
    tail = next((i for i in range(size - head) if a[-1 - i] != b[-1 - i]), size - head)
    ends = [*range(start, start + head)], [*range(start + len(a) - tail, start + len(a))]
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if len(a) < 2 or not b:
        return ends[0] + ([start + head] if a and a[0] in b else []) + ends[1]
    half = len(a) // 2
    cut = int((_shared_lengths(a[:half], b) + _shared_lengths(a[:half - 1:-1], b[::-1])[::-1]).argmax())
    return ends[0] + common_lines(a[:half], b[:cut], start + head) + common_lines(a[half:], b[cut:], start + head + half) + ends[1]


def _line_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def page_lines(pages: DataFrame) -> DataFrame:
    """(page_id, lines, marked) of every page: a hash of each of its lines
    outside marked furniture, and the places of those in a marked article."""
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("lines", T.ArrayType(T.LongType())),
                           T.StructField("marked", T.ArrayType(T.IntegerType()))])

    def run(batches):
        for batch in batches:
            lines, marked = [], []
            for page in batch.column(1):
                blocks = [(z, t) for z, t in page_blocks(page.as_py()) if z in (ARTICLE, OPEN)]
                lines.append([_line_hash(t) for _, t in blocks])
                marked.append([i for i, (z, _) in enumerate(blocks) if z == ARTICLE])
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(lines, pa.list_(pa.int64())), pa.array(marked, pa.list_(pa.int32()))],
                                  names=schema.names)

    return pages.select("page_id", "html").mapInArrow(run, schema)


def shared_lines(lines: DataFrame) -> DataFrame:
    """(page_id, shared): places of the lines that a page of ``lines``
    (page_id, host, path, lines, marked) shares with the page before or after
    it in the url order of its host, but for those in its marked article. A
    neighbour that holds all of a page's lines is a copy and says nothing about
    furniture. Pages without such lines have no row."""
    order = ["host", "path", "page_id"]
    placed = written(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "page-order")
    # One row a partition: the first number of each.
    parts = sorted((r["part"], r["n"], r["low"]) for r in placed.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("low")).collect())
    if not parts:
        return lines.select("page_id", F.lit(None).cast("array<int>").alias("shared")).limit(0)
    starts, total = [], 0
    for part, n, low in parts:
        starts.append((part, total - low))
        total += n
    numbered = (placed.join(F.broadcast(lines.sparkSession.createDataFrame(starts, "part int, start long")), "part")
                .select("page_id", "host", "lines", "marked", (F.col("row") + F.col("start")).alias("place")))
    other = numbered.select(F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"), "host", F.col("lines").alias("other"))
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("shared", T.ArrayType(T.IntegerType()))])

    def run(batches):
        for batch in batches:
            a, b = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            shared = [common_lines(x, y) for x, y in zip(a, b, strict=True)]
            shared = [s if len(s) < len(x) else [] for s, x in zip(shared, a, strict=True)]
            shared = [sorted(set(s).difference(m)) for s, m in zip(shared, batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(shared, pa.list_(pa.int32()))], names=schema.names)

    pairs = numbered.join(other, ["place", "host"]).select("page_id", "lines", "other", "marked").mapInArrow(run, schema)
    return pairs.where(F.size("shared") > 0).groupBy("page_id").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line ends. A page without text gives an empty one.
    Rows that repeat a page_id get a row each; other columns are ignored.
    """
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    lines = written(page_lines(pages), "page-lines").dropDuplicates(["page_id"])
    furniture = written(shared_lines(lines.join(keyed.dropDuplicates(["page_id"]), "page_id")), "page-furniture")
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            texts = []
            for page, shared in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                drop = set(shared or ())
                blocks = [(z, t) for z, t in page_blocks(page.as_py()) if z in (ARTICLE, OPEN)]
                kept = [(z, t) for i, (z, t) in enumerate(blocks) if z == ARTICLE or i not in drop]
                marked = any(z == ARTICLE for z, _ in kept)
                texts.append("\n".join(t for z, t in kept if z == ARTICLE or not marked))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=schema.names)

    return (pages.select("page_id", "url", "html").join(copied_if_small(furniture, 50, "shared", 4), "page_id", "left")
            .select("page_id", "url", "html", "shared").mapInArrow(run, schema))
