"""Token alignment against a brute-force version over token bytes."""

import os
from collections import Counter

import pytest

from stayledger.llm import alignment, bpe


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), pieces


TEXTS = [None, "", " ", "a", "Tokenization of unbelievable words, e.g. 12345 and naïve café.", "two  spaces\n\nand lines\t", "東京タワー🗼 ünïcödé", "<|endoftext|> is text",
         "x" * 3000, "the same words and the same words", "the same words and the same words", "▁ a mark that looks like a space"]


def brute_force(rows, levels, pieces):
    """Groups end at bytes where tokens of both sides end."""
    links, out = [], {}
    for i, text in rows:
        (a, bytes_a), (b, bytes_b) = (next(iter(side.encode([text or ""]))) for side in (levels, pieces))
        groups, mine = [], []
        if text and bytes_a == bytes_b == b" " + text.encode():
            ends_a, ends_b = ([sum(int(side.lengths[t]) for t in ids[:n + 1]) for n in range(len(ids))] for side, ids in ((levels, a), (pieces, b)))
            last = 0
            for end in sorted({*ends_a} & {*ends_b}):
                groups.append({"a": [int(t) for t, e in zip(a, ends_a, strict=True) if last < e <= end], "b": [int(t) for t, e in zip(b, ends_b, strict=True) if last < e <= end]})
                last = end
            mine = [(int(x), int(y)) for x, e in zip(a, ends_a, strict=True) for y, f in zip(b, ends_b, strict=True) if e == f]
        links += mine
        out[i] = groups, mine
    count = Counter(links)
    top = {}
    for (_, y), n in count.items():
        top[y] = max(n, top.get(y, 0))
    return {i: (sum(len(g["a"]) for g in groups), sum(len(g["b"]) for g in groups), len(groups), len(mine),
                sum(count[p] == top[p[1]] for p in mine), sum(count[p] for p in mine), groups) for i, (groups, mine) in out.items()}


def test_same_as_brute_force(spark, sides, monkeypatch):
    levels, pieces = sides
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 40)
    rows = list(enumerate(TEXTS))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, chunk int, key string").repartition(3)
    got = alignment.align_documents(df, lambda: alignment.ByteLevel(levels), lambda: alignment.Pieces(pieces))
    want = brute_force(rows, alignment.ByteLevel(levels), alignment.Pieces(pieces))
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, [g.asDict() for g in r.groups]) for r in got.collect()}
    assert found == want
    assert want[4][2] > 10 and want[11][0] == 0


def test_ids_equal_the_library(sides):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(sides[0])
    library.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert [ids.tolist() for ids, _ in alignment.ByteLevel(sides[0]).encode(texts)] == [library.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_no_rows(spark, sides):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(df, lambda: alignment.ByteLevel(sides[0]), lambda: alignment.Pieces(sides[1])).count() == 0
