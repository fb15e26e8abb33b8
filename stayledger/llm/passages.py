"""Removal of passages that an earlier document already has.

A window is a run of ``window`` consecutive words. Equal windows hold the same
lowest-hashed gram, their anchor, so passages are dealt to shards by anchor
and equal windows always meet. Each shard builds a compressed index over its
passages and searches it for every window, which tells the smallest document
that the window occurs in. Passages that many documents share are indexed
once, for the smallest of those documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.bpe import free_encoder
from stayledger.llm.fmindex import FMIndex, ranks
from stayledger.llm.shared import copied_if_small, written
from stayledger.llm.words import mixed, run_hashes, word_hashes

# Different passages in one shard's index, about.
SHARD_PASSAGES = 5_000
# An anchor with more different passages than this is dealt anew by the ends of each window.
HOT_PASSAGES = 2_000
# Windows that are searched for at once.
SEARCHED_AT_ONCE = 1 << 15

_ODD = 0x9E3779B97F4A7C15
PASSAGE = "anchor long, content long, doc_id long, start int, windows int"


def gram_size(window: int) -> int:
    """Words in a gram: the largest divisor of the window up to 10, so that
    whole grams tile it."""
    return next(n for n in range(min(10, window), 0, -1) if window % n == 0)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_ODD, -1, 1 << 64)
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, x, np.uint64)]) for x in (_ODD, inverse))
    return up, down


def _content(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of words[start:end] for each pair of places."""
    up, down = _powers(max(10, len(words).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(mixed(words) * up[:len(words)])]
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _window_anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` consecutive grams."""
    low, size = grams, 1
    while size * 2 <= span:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    return np.minimum(low[:len(low) - (span - size)], low[span - size:]) if span > size else low


def passages_of(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, content, start, windows) of a document's passages: runs of
    windows with the same anchor."""
    if len(words) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    gram = gram_size(window)
    anchors = _window_anchors(run_hashes(words, gram), window - gram + 1)
    start = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    windows = np.diff(np.r_[start, len(anchors)])
    return anchors[start], _content(words, start, start + windows + window - 1), start, windows


def _rows(names: list[str], columns: list[list[np.ndarray]], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(c).astype(t.to_pandas_dtype()) if c else [], t) for c, t in zip(columns, types, strict=True)], names=names)


_PASSAGE_NAMES = ["anchor", "content", "doc_id", "start", "windows"]
_PASSAGE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]


def _hashed(texts: pa.Array) -> Iterator[np.ndarray]:
    return word_hashes(x.as_py() for x in texts)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def all_passages(docs: DataFrame, window: int) -> DataFrame:
    def run(batches):
        free_encoder()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in _PASSAGE_NAMES]
            for doc_id, words in zip(batch.column(0).to_pylist(), _hashed(batch.column(1)), strict=True):
                anchor, content, start, windows = passages_of(words, window)
                for column, values in zip(columns, (_signed(anchor), _signed(content), np.full(len(start), doc_id), start, windows), strict=True):
                    column.append(values)
            yield _rows(_PASSAGE_NAMES, columns, _PASSAGE_TYPES)

    return docs.select("doc_id", "text").mapInArrow(run, PASSAGE)


def _with_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with the list of wanted passages of each document."""
    listed = written(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("passages")), "wanted-passages")
    return docs.join(copied_if_small(listed, 50, "passages", 40), "doc_id").select("doc_id", "text", "passages")


def _single_windows(docs: DataFrame, hot: DataFrame, window: int) -> DataFrame:
    """Every window of the ``hot`` passages as a passage of its own, with an
    anchor made from its first and last gram."""
    gram = gram_size(window)

    def run(batches):
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in _PASSAGE_NAMES]
            for doc_id, words, passages in zip(batch.column(0).to_pylist(), _hashed(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                grams = run_hashes(words, gram)
                start = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in passages])
                anchor = mixed(grams[start] * np.uint64(3) + grams[start + window - gram])
                values = (_signed(anchor), _signed(_content(words, start, start + window)), np.full(len(start), doc_id), start, np.ones(len(start), int))
                for column, v in zip(columns, values, strict=True):
                    column.append(v)
            yield _rows(_PASSAGE_NAMES, columns, _PASSAGE_TYPES)

    return _with_words(docs, hot).mapInArrow(run, PASSAGE)


def _repeated(passages: DataFrame) -> DataFrame:
    """The passages whose anchor occurs in several documents."""
    ends = passages.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return passages.join(ends.where("low < high").select("anchor"), "anchor")


def search_shard(anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray, words: list[np.ndarray], window: int):
    """(passage, offset, windows, first_doc): for runs of windows of each
    passage, the smallest document of the shard that holds them."""
    gram = gram_size(window)
    steps = window // gram
    sizes = np.array([len(w) - gram + 1 for w in words])  # grams in each passage
    ids = ranks(np.concatenate([run_hashes(w, gram) for w in words]))
    ids += 1
    passage = np.repeat(np.arange(len(words), dtype=ids.dtype), sizes)
    place = np.arange(len(ids), dtype=ids.dtype) - np.repeat((np.cumsum(sizes) - sizes).astype(ids.dtype), sizes)
    index, owners = _index(ids, passage, place, doc_id, gram, steps)

    query = np.flatnonzero(place + window - gram < sizes[passage])
    of, offset = passage[query], place[query]
    del passage, place
    low, high = np.empty(len(query), ids.dtype), np.empty(len(query), ids.dtype)
    for at in range(0, len(query), SEARCHED_AT_ONCE):
        part = slice(at, at + SEARCHED_AT_ONCE)
        low[part], high[part] = index.search(ids[query[part, None] + np.arange(steps) * gram])
    # Equal windows have equal ranges, others lie apart.
    ends = np.zeros(len(owners), ids.dtype)
    ends[low] = high
    ranges = np.flatnonzero(ends)
    smallest = np.zeros(len(owners), np.int64)
    smallest[ranges] = np.minimum.reduceat(owners, np.stack([ranges, ends[ranges]], 1).ravel())[::2]
    first = smallest[low]
    new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (first[1:] != first[:-1])])
    return of[new], offset[new], np.diff(np.r_[new, len(query)]), first[new]


def _index(ids: np.ndarray, passage: np.ndarray, place: np.ndarray, doc_id: np.ndarray, gram: int, steps: int) -> tuple[FMIndex, np.ndarray]:
    """An index over the grams of all passages, and the document of each of
    its suffixes, with one more place at the end."""
    # Grams that follow each other without overlap stand side by side; a 0 ends each such row.
    row = passage.astype(np.int64) * gram + place % gram
    order = np.argsort(row, kind="stable")
    at = np.arange(len(ids)) + np.r_[0, np.cumsum(np.diff(row[order]) != 0)]
    del row
    text = np.zeros(at[-1] + 2, ids.dtype)
    text[at] = ids[order]
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[at] = doc_id[passage[order]]
    del order, at
    index = FMIndex(text, int(ids.max()) + 1, steps)
    return index, np.r_[owner[index.suffixes], np.iinfo(np.int64).max]


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, spans): the word ranges [start, end) of ``docs`` (doc_id, text)
    that are covered by windows which also occur in a document with a smaller
    doc_id. Documents without such ranges are missing."""
    passages = written(all_passages(docs, window), "passages")
    members = written(_repeated(passages), "repeated-passages")
    hot = members.groupBy("anchor").agg(F.count_distinct("content").alias("n")).where(F.col("n") > HOT_PASSAGES).select("anchor")
    hot = written(hot, "hot-anchors")
    if hot.limit(1).count():
        few = copied_if_small(hot, 8)
        single = written(_single_windows(docs, members.join(few, "anchor"), window), "single-windows")
        members = written(members.join(few, "anchor", "left_anti").unionByName(_repeated(single)), "repeated-passages")

    # Of equal passages the smallest document's is indexed.
    distinct = written(members.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("p"))
                       .select("anchor", "content", "p.*"), "distinct-passages")
    shards = distinct.count() // SHARD_PASSAGES + 1
    names = ["shard", "anchor", "content", "doc_id", "words"]

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, words, wanted in zip(batch.column(0).to_pylist(), _hashed(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                rows += [(p["anchor"] % shards, p["anchor"], p["content"], doc_id, words[p["start"]:p["start"] + p["windows"] + window - 1].tobytes()) for p in wanted]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=names)

    def search(group: pa.Table) -> pa.Table:
        anchor, content, doc_id = (group.column(c).to_numpy() for c in ("anchor", "content", "doc_id"))
        words = [np.frombuffer(w.as_buffer(), np.uint64) for w in group.column("words")]
        of, offset, windows, first = search_shard(anchor, content, doc_id, words, window)
        return pa.table({"anchor": anchor[of], "content": content[of], "offset": offset.astype(np.int32), "found": windows.astype(np.int32), "first_doc": first})

    cuts = _with_words(docs, distinct).mapInArrow(cut, "shard int, anchor long, content long, doc_id long, words binary")
    found = written(cuts.groupBy("shard").applyInArrow(search, "anchor long, content long, offset int, found int, first_doc long"), "first-documents")
    spans = (members.join(found, ["anchor", "content"]).where("first_doc < doc_id")
             .select("doc_id", F.struct((F.col("start") + F.col("offset")).alias("start"),
                                        (F.col("start") + F.col("offset") + F.col("found") + window - 1).alias("end")).alias("span")))
    return spans.groupBy("doc_id").agg(F.array_distinct(F.collect_list("span")).alias("spans"))


def covered(n_words: int, spans) -> np.ndarray:
    """Whether each word lies in one of the spans."""
    edges = np.zeros(n_words + 1, np.int64)
    for span in spans if spans is not None else ():
        edges[span["start"]] += 1
        edges[span["end"]] -= 1
    return np.cumsum(edges)[:-1] > 0


_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def without_spans(text: str | None, spans) -> str | None:
    """The text without the words in ``spans`` and the white space after them."""
    if text is None or spans is None or not len(spans):
        return text
    data = text.encode(errors="surrogatepass")
    words = list(_WORD.finditer(data))
    gone = covered(len(words), spans)
    kept = [m[0] for m, out in zip(words, gone, strict=True) if not out]
    return (data[:words[0].start()] + b"".join(kept)).decode(errors="surrogatepass")


def with_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the ``spans`` of ``repeated_spans``, null where none.
    Null and short texts have none. Rows that repeat a doc_id are one document
    and keep their text. A column named ``spans`` is replaced."""
    spans = written(repeated_spans(docs.select("doc_id", "text"), window), "spans")
    return docs.drop("spans").join(copied_if_small(spans, 50, "spans", 20), "doc_id", "left")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with their text freed of the words that ``repeated_spans`` names."""
    marked = with_spans(docs, window)
    schema = docs.drop("spans").schema
    place = schema.names.index("text")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # so that a part of the texts is copied at once
                part = batch.slice(start, 500)
                spans = part.column(len(schema)).to_pylist()
                columns = part.columns[:-1]
                if any(spans):
                    texts = [without_spans(t.as_py(), s) for t, s in zip(columns[place], spans, strict=True)]
                    columns[place] = pa.array(texts, columns[place].type)
                yield pa.record_batch(columns, names=schema.names)

    return marked.select(*schema.names, "spans").mapInArrow(run, schema)
