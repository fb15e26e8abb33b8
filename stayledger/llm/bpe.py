"""Byte-pair encoding and decoding with word ends.

The vocabulary file is the JSON of a public tokenizer: NFC and lower case,
text cut into words by a pattern, bytes shown as printable characters, and
``</w>`` on the last symbol of a word. Ids equal those of the tokenizers
library for such a file.

New words of many documents are merged together. Their symbols lie in one
flat array; each round looks all neighbouring pairs up by binary search in
the sorted pair keys, finds the lowest rank of every word and merges those
pairs at once. Texts repeat their words, so the ids of a word are kept in a
bounded cache and most words never reach the merge rounds.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes of each half of the cache of pieces of text between spaces with their ids, and characters of the longest piece in it.
CACHED_BYTES, CACHED_CHARS = 120_000_000, 64
# Bytes that a cached piece takes beside its characters: two objects and its place.
PIECE_BYTES = 190
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1_000_000

_NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: the byte's own
    Latin-1 character where it is printable, else the next one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordPairEncoder:
    """Encodes and decodes texts with one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(r"\n|" + split["pattern"]["Regex"])
        symbols = byte_symbols()
        missing = -1
        self._inner = np.array([vocab.get(s, missing) for s in symbols], np.int64)
        self._last = np.array([vocab.get(s + self._end, missing) for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._made = keys[order], order.astype(np.int64), made[order]
        self.tokens = {i: t for t, i in (vocab | self.specials).items()}
        # When the cache is full, it becomes the older half; what comes again moves back.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._known_bytes = 0
        #: Bytes of each half of the cache.
        self.cached_bytes = CACHED_BYTES

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in their order, and the word each id is of.
        All words are merged in common rounds."""
        flat = np.frombuffer("\n".join(words).encode(), np.uint8)
        gap = flat == 10  # no word holds a line end
        word = np.cumsum(gap)[~gap]
        flat = flat[~gap]
        ids = np.where(np.r_[word[1:] != word[:-1], True], self._last[flat], self._inner[flat]) if len(flat) else self._inner[flat]
        known = ids >= 0
        ids, word = ids[known], word[known]
        done: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], ids[:0])]
        # Of each symbol and the next one: place of the pair in the keys, and its rank.
        at, ranks = np.zeros(len(ids), np.int64), np.full(len(ids), _NO_PAIR)
        changed = np.arange(len(ids) - 1)
        while len(ids):
            keys = ids[changed] << 32 | ids[changed + 1]
            found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            fits = (self._keys[found] == keys) & (word[changed] == word[changed + 1])
            at[changed], ranks[changed] = found, np.where(fits, self._ranks[found], _NO_PAIR)
            ranks[-1] = _NO_PAIR
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(ids)]))
            still = lowest != _NO_PAIR
            if not still.all():  # finished words leave the array
                done.append((word[~still], ids[~still]))
            hit = np.flatnonzero(still & (ranks == lowest))
            if len(hit):
                # In a run of one repeated symbol, pairs overlap; every second one merges, from the left.
                run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
                hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
                ids[hit] = self._made[at[hit]]
                still[hit + 1] = False
            new = np.zeros(len(ids), bool)
            new[hit] = True
            ids, word, at, ranks, new = ids[still], word[still], at[still], ranks[still], new[still]
            new[:-1] |= new[1:]
            changed = np.flatnonzero(new[:-1])
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def _words_of(self, text: str) -> list[str]:
        # Characters are lowered one by one, so a sigma keeps its inner form at a word's end.
        return self._words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _ids_of(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of ``pieces``, which hold no line end."""
        words = self._words_of("\n".join(pieces))
        is_end = np.fromiter(map("\n".__eq__, words), bool, len(words))
        piece_of_word = np.cumsum(is_end)[~is_end]
        ids, word = self.merge_words([w for w in words if w != "\n"])
        counts = np.bincount(piece_of_word[word], minlength=len(pieces)) if len(word) else np.zeros(len(pieces), int)
        ends = [0, *(np.cumsum(counts) * 4).tolist()]
        data = ids.astype("<u4").tobytes()
        return dict(zip(pieces, map(data.__getitem__, map(slice, ends, ends[1:])), strict=True))

    def _ids_with_special(self, piece: str) -> bytes:
        """A piece that may hold special tokens, which stand for themselves."""
        parts = [p for p in self._special.split(piece) if p]
        plain = [p for p in parts if p not in self.specials]
        known = self._ids_of(plain) if plain else {}
        return b"".join(np.uint32(self.specials[p]).tobytes() if p in self.specials else known[p] for p in parts)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            # No word holds a space or line end; other white space stays inside its piece.
            group.append((text or "").replace("\n", " ").split(" "))
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if self._known_bytes > self.cached_bytes:
            self._older, self._known, self._known_bytes = self._known, {}, 0
        new = set(chain.from_iterable(group)).difference(self._known)
        found = {piece: self._older[piece] for piece in new if piece in self._older}
        new.difference_update(found)
        joined = "\n".join(new)
        special = [p for p in new if any(s in p for s in self.specials)] if any(s in joined for s in self.specials) else []
        new.difference_update(special)
        if new:
            found |= self._ids_of(list(new))
        found |= {p: self._ids_with_special(p) for p in special}
        self._known.update(found)
        self._known_bytes += len(found) * PIECE_BYTES + 2 * sum(map(len, found)) + sum(map(len, found.values()))
        of = self._known.__getitem__
        for parts in group:
            yield np.frombuffer(b"".join(map(of, parts)), "<u4")
        for piece in [p for p in found if len(p) > CACHED_CHARS]:  # they hardly come again
            self._known_bytes -= PIECE_BYTES + 2 * len(piece) + len(self._known.pop(piece))

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by one space, word ends and special tokens included:
        what a vocabulary without a decoder gives."""
        return " ".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, WordPairEncoder] = {}


def encoder(content: str) -> WordPairEncoder:
    """One encoder per worker process and vocabulary, with its cache."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = WordPairEncoder(content)
    return _encoders[content]


def free_encoder() -> None:
    """Give up this worker process's encoder and its cache. Workers outlive
    the job that they encoded for; tasks that need much memory call this first."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def read_vocabulary(path: str) -> str:
    """The file's content, read where the job is planned; tasks get it with
    their code, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def map_tokens(df: DataFrame, vocabulary: str, text: str, keep: list[str], schema: T.StructType, rows,
               cached_bytes: int | None = None) -> DataFrame:
    """Apply ``rows(encoder, ids, kept values)``, which yields output tuples,
    to every row's ids. Batches are read one at a time, so a task holds one
    batch of texts whatever the table's size. A smaller cache than usual
    (``cached_bytes`` a half) takes more time and gives the same ids."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    target = pa_schema(schema)

    def run(batches):
        pa.default_memory_pool().release_unused()
        enc = encoder(shared.value)
        enc.cached_bytes = cached_bytes or CACHED_BYTES
        for batch in batches:
            texts = batch.column(0).to_pylist()
            kept = list(zip(*(batch.column(i + 1).to_pylist() for i in range(len(keep))), strict=True))
            out = [r for ids, k in zip(enc.encode(texts), kept, strict=True) for r in rows(enc, ids, k)]
            columns = list(zip(*out, strict=True)) or [()] * len(target)
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, target, strict=True)], schema=target)

    return df.select(df[text].alias("_text"), *(df[k] for k in keep)).mapInArrow(run, schema)


def pa_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ids) of every row. Repeated rows give repeated results; a null or
    empty text gives an empty list; other columns of ``df`` are ignored."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return map_tokens(df, vocabulary, text, [key], schema, lambda enc, ids, k: [(k[0], ids)])


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """(key, text) of every row's ids; null ids give an empty text."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("text", T.StringType())])
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    target = pa_schema(schema)

    def run(batches):
        enc = encoder(shared.value)
        for batch in batches:
            texts = [enc.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], schema=target)

    return df.select(df[key], df[ids]).mapInArrow(run, schema)
