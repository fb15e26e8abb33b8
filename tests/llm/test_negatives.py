"""Hard negatives against a brute-force version, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from stayledger.llm import negatives


def brute_force(rows, is_anchor, positives, count, low, high, scale):
    usable = [(i, lab, [math.floor(scale * x) for x in v]) for i, v, lab in rows
              if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, lab, v in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, other, w in usable if i != a and len(w) == len(v))
        for p, pid, _ in [s for s in scored if s[2] == lab][:positives]:
            hard = [s for s in scored if s[2] != lab and low * -p <= 100 * -s[0] <= high * -p][:count]
            out.update((a, pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1))
    return out


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        lab = rng.randrange(4)
        # Coarse values make many ties.
        rows.append((i, [round(c + rng.gauss(0, 0.7), 1) for c in centres[lab if rng.random() < 0.7 else rng.randrange(4)]], lab))
    rows += [(300, None, 1), (305, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (310, [float("nan")] * 6, 2), (315, [1.0] * 6, None),
             (320, [float("inf")] + [0.0] * 5, 2), (325, [1.0, 2.0], 1), (330, [1.0, 1.0], 2), (335, [2.0, 2.0], 1), (340, [], 1), (345, [0.0] * 6, 0)]
    data = [(i, v, lab, "x", "y", 1) for i, v, lab in [*rows, *rows[:20]]]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, id string, block string, part int").repartition(3)
    got = negatives.mine(df, F.col("vec_id") % 5 == 0, scale=10)
    exact = [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v], lab) for i, v, lab in rows]
    want = brute_force(exact, lambda i: i % 5 == 0, 5, 3, 50, 95, 10)
    assert len(want) > 300
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_bounds_spare_scores():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 8)) * 100
    anchors = np.floor(centres.repeat(20, 0) + rng.standard_normal((100, 8)))
    rows = np.floor(centres.repeat(200, 0) + rng.standard_normal((1000, 8)))
    best = [[negatives.Best(3, 40_000, np.inf)] for _ in anchors]
    taken = negatives.search(anchors, rows, np.arange(1000), np.ones((100, 1000), bool), best)
    assert taken < 50_000
    scores = anchors @ rows.T
    for i, (b,) in enumerate(best):
        order = np.lexsort((np.arange(1000), -scores[i]))[:3]
        assert b.ids.tolist() == [j for j in order if scores[i, j] >= 40_000]


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine(df, F.col("vec_id") % 50 == 0).count() == 0
