"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Sorted by their start, tokens of the two
form a group as long as one starts before the furthest end so far; where a
start reaches that end, both tokenizers have a boundary. Inside a group, the
tokens whose bytes overlap are linked.

Documents are aligned in chunks of many texts. A chunk sends each pair of ids
once with its number of links, the numbers are summed over the corpus, and the
sums come back to the chunk, so no table of all pairs is ever held by a task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.bpe import byte_symbols, pa_schema
from stayledger.llm.shared import written

# Characters of a chunk.
CHUNK_CHARS = 2_000_000
# How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """Tokens of a byte-level vocabulary (the JSON content of its file). A
    special token's string inside a text is plain text."""

    def __init__(self, content: str):
        import tiktoken

        spec = json.loads(content)
        byte = {s: i for i, s in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bytes]]:
        """The ids of a space and each text, and the bytes they stand for."""
        for text in texts:
            ids = self._encoding.encode_ordinary(" " + text)
            yield np.array(ids, np.int64), self._encoding.decode_bytes(ids)


class Pieces:
    """Tokens of a piece model (the content of its file) that puts a space
    before each text itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        names = [self._model.id_to_piece(i) for i in range(self.size)]
        self._bytes = [bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array([len(b) for b in self._bytes], np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bytes]]:
        for ids in self._model.encode(texts, num_threads=1):
            yield np.array(ids, np.int64), b"".join(map(self._bytes.__getitem__, ids))


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, from 0: those that overlap, directly or
    through others, share one."""
    order = np.argsort(starts, kind="stable")
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(starts), np.int64)
    group[order] = np.cumsum(np.r_[False, starts[order][1:] >= reach[:-1]])
    return group


def overlapping(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that share a byte; each side is in order and its
    intervals don't overlap."""
    first = np.searchsorted(ends_b, starts_a, side="right")
    count = np.searchsorted(starts_b, ends_a, side="left") - first
    a = np.repeat(np.arange(len(starts_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


@dataclass(frozen=True)
class Aligned:
    """One text's ids on both sides, with the group of each."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray

    def groups(self) -> list[dict[str, list[int]]]:
        n = int(self.group_a[-1]) + 1 if len(self.a) else 0
        cut = [np.split(ids, np.searchsorted(group, np.arange(1, n))) if n else [] for ids, group in ((self.a, self.group_a), (self.b, self.group_b))]
        return [{"a": x.tolist(), "b": y.tolist()} for x, y in zip(*cut, strict=True)]


_NONE = np.zeros(0, np.int64)


def align(texts: list[str | None], a, b) -> tuple[list[Aligned], np.ndarray, np.ndarray, np.ndarray]:
    """(alignments, text, a id, b id): of each text, and of each link whose
    tokens end at the same byte. Texts that a tokenizer doesn't give back
    byte for byte, and null or empty ones, have no tokens."""
    some = [i for i, t in enumerate(texts) if t]
    kept, ids_a, ids_b = [], [], []
    for i, (x, bytes_x), (y, bytes_y) in zip(some, a.encode([texts[i] for i in some]), b.encode([texts[i] for i in some]), strict=True):
        if bytes_x == bytes_y == b" " + texts[i].encode():
            kept.append(i)
            ids_a.append(x)
            ids_b.append(y)
    out = [Aligned(_NONE, _NONE, _NONE, _NONE)] * len(texts)
    if not kept:
        return out, _NONE, _NONE, _NONE
    # All texts lie behind each other, as if they were one.
    flat_a, flat_b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(a.lengths[flat_a]), np.cumsum(b.lengths[flat_b])
    starts_a, starts_b = ends_a - a.lengths[flat_a], ends_b - b.lengths[flat_b]
    group = coalesced(np.r_[starts_a, starts_b], np.r_[ends_a, ends_b])
    group_a, group_b = group[:len(flat_a)], group[len(flat_a):]
    last_a, last_b = (np.cumsum([len(x) for x in ids]) for ids in (ids_a, ids_b))
    for i, x, y, end_a, end_b in zip(kept, ids_a, ids_b, last_a.tolist(), last_b.tolist(), strict=True):
        first = group_a[end_a - len(x)]
        out[i] = Aligned(x, y, group_a[end_a - len(x):end_a] - first, group_b[end_b - len(y):end_b] - first)
    x, y = overlapping(starts_a, ends_a, starts_b, ends_b)
    together = ends_a[x] == ends_b[y]
    x, y = x[together], y[together]
    return out, np.array(kept)[np.searchsorted(last_a, x, side="right")], flat_a[x], flat_b[y]


GROUPS = T.StructType([T.StructField("groups", T.ArrayType(T.StructType([T.StructField(s, T.ArrayType(T.IntegerType())) for s in "ab"])))])


def align_documents(docs: DataFrame, make_a: Callable, make_b: Callable, text: str = "text", key: str = "doc_id",
                    extra: T.StructType = GROUPS, describe: Callable[[Aligned], tuple] = lambda x: (x.groups(),)) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, then what
    ``describe`` makes of each alignment).

    Links join tokens that end at the same byte. A pair of ids counts as often
    as it is linked in all of ``docs``; ``n_best`` links have the highest count
    of their b id, ties included, and ``count_sum`` adds the counts of a
    document's links. Null and empty texts have zeros, repeated rows a row each.
    ``make_a`` and ``make_b`` build the tokenizers inside a task.
    """
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("key", docs.schema[key].dataType),
        *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")), T.StructField("links", T.BinaryType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType())), *extra])
    target = pa_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = make_a(), make_b()
        chunk = TaskContext.get().partitionId() << 32
        for keys, texts in _chunks(batches):
            found, of, x, y = align(texts, a, b)
            pairs, place, times = np.unique(x << 32 | y, return_inverse=True, return_counts=True)
            links = place.astype("<i4")
            ends = np.searchsorted(of, np.arange(len(texts) + 1)).tolist()
            rows = [(chunk, k, len(f.a), len(f.b), int(f.group_a[-1]) + 1 if len(f.a) else 0, end - start, links[start:end].tobytes(), None, None, *describe(f))
                    for k, f, start, end in zip(keys, found, ends, ends[1:], strict=False)]
            rows.append((chunk, None, None, None, None, None, None, pairs, times, *(None for _ in extra)))
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), target, strict=True)], schema=target)
            chunk += 1

    rows = written(docs.select(docs[key], docs[text]).mapInArrow(run, schema), "aligned")
    sent = rows.where("pairs is not null").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), "p.times")
    counts = written(sent.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    top = counts.groupBy((F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))).alias("b")).agg(F.max("count").alias("top"))
    judged = written(counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))).join(top, "b").select("pair", "count", (F.col("count") == F.col("top")).alias("best")), "judged-pairs")
    back = sent.join(judged, "pair").select(F.col("chunk").alias("home"), "pair", "count", "best")

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = T.StructType([docs.schema[key], *(T.StructField(n, T.LongType()) for n in names), *extra])
    columns = ["key", *names[:4], *extra.names]

    def sum_up(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right.column("pair").to_numpy())  # links name a pair by its place in this order
        count, best = (right.column(c).to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = []
        for links in left.column("links"):
            at = np.frombuffer(links.as_buffer(), "<i4")
            sums.append((int(best[at].sum()), int(count[at].sum())) if len(at) else (0, 0))
        own = {c: left.column(c) for c in columns}
        own["n_best"], own["count_sum"] = (pa.array(c, pa.int64()) for c in zip(*sums, strict=True)) if sums else (pa.array([], pa.int64()),) * 2
        return pa.table([own[c] for c in ["key", *names, *extra.names]], names=result.names)

    return rows.where("pairs is null").select("chunk", "links", *columns).groupBy("chunk").cogroup(back.groupBy("home")).applyInArrow(sum_up, result)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    keys, texts, size = [], [], 0
    for batch in batches:
        for k, text in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(k.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > CHUNK_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts
