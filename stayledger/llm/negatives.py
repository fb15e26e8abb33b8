"""Hard negatives: rows of another label that score nearly as high against an
anchor as its own positives do.

Anchors are joined by a spanning tree of their shortest distances. A row's
score at an anchor's parent, plus and minus the length of the edge times the
row's own length, bounds its score at the anchor. Only rows whose bounds meet
the anchor's window of wanted scores are scored again, and the window narrows
as better rows are found. Bounds pass down the tree, so a row far outside all
windows of a branch is scored once.

Anchors and rows are dealt into blocks of a fixed size, and each pair of
blocks is a task's work. A task gives a few rows an anchor, whatever it read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.shared import copied_if_small, written

# Anchors and rows of a task, and rows whose bounds are held at once.
ANCHORS, ROWS, CHUNK = 2048, 8192, 1024
# Longest vector, squared, whose inner products doubles hold exactly.
LONGEST = 1 << 53


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(point, parent, distance) of a shortest spanning tree, parents first;
    the first point has no parent (-1)."""
    squares = (points * points).sum(1)
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    waiting = np.ones(len(points), bool)
    at = 0
    for _ in range(len(points)):
        yield at, int(parent[at]), float(np.sqrt(max(0.0, near[at]))) if parent[at] >= 0 else 0.0
        waiting[at] = False
        apart = squares + squares[at] - 2 * (points @ points[at])
        closer = waiting & (apart < near)
        near[closer], parent[closer] = apart[closer], at
        at = int(np.where(waiting, near, np.inf).argmin())


class Best:
    """The best few (score, id) in a window of scores; ties by smaller id."""

    def __init__(self, size: int, low: float, high: float):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:  # equal scores may still win by their id
            self.low = self.scores[-1]


def search(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, may: np.ndarray, best: list[list[Best]]) -> int:
    """Fill ``best``, the windows of each anchor, from ``rows``; ``may[i, j]``
    says whether row j counts for anchor i. Returns how many scores were taken."""
    tree = list(spanning_tree(anchors))
    taken = 0
    for start in range(0, len(rows), CHUNK):
        x, own, allowed = rows[start:start + CHUNK], ids[start:start + CHUNK], may[:, start:start + CHUNK]
        length = np.sqrt((x * x).sum(1))
        low, high = (np.empty((len(anchors), len(x))) for _ in range(2))
        for i, parent, edge in tree:
            if parent < 0:
                low[i] = high[i] = x @ anchors[i]
                near = np.flatnonzero(allowed[i])
            else:
                slack = edge * length * (1 + 1e-9) + 1e-3
                np.subtract(low[parent], slack, out=low[i])
                np.add(high[parent], slack, out=high[i])
                if not best[i]:
                    continue
                near = np.flatnonzero(allowed[i] & (high[i] >= min(b.low for b in best[i])) & (low[i] <= max(b.high for b in best[i])))
                low[i, near] = high[i, near] = x[near] @ anchors[i]
            taken += len(near)
            for b in best[i]:
                b.add(low[i, near], own[near])
    return taken


def _matrix(group: pa.Table, order: np.ndarray) -> np.ndarray:
    flat = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(group.num_rows, -1)[order].astype(float) if group.num_rows else np.zeros((0, 0))


def _column(group: pa.Table, name: str, order: np.ndarray) -> np.ndarray:
    return group.column(name).to_numpy()[order]


def _searched(anchors: DataFrame, rows: DataFrame, same: bool, size: int, low: int, high: int) -> DataFrame:
    """(anchor, wanted, id, score): the best rows of every pair of blocks.
    ``wanted`` is the positive score that the window belongs to, 0 for
    positives themselves."""
    keys = ["dim", "block", "part"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            first, second = (np.argsort(t.column("id").to_numpy(), kind="stable") for t in (left, right))
            own, ids = _column(left, "id", first), _column(right, "id", second)
            may = _column(left, "label", first)[:, None] == _column(right, "label", second)[None, :]
            may = may & (own[:, None] != ids[None, :]) if same else ~may
            if same:
                best = [[Best(size, -np.inf, np.inf)] for _ in own]
                wanted = [[0]] * len(own)
            else:
                wanted = [left.column("wanted")[int(i)].as_py() for i in first]
                # A window ends at whole scores, so no rounding moves its edges.
                best = [[Best(size, -(-low * p // 100), high * p // 100) for p in scores] for scores in wanted]
            search(_matrix(left, first), _matrix(right, second), ids, may, best)
            out = [(int(a), w, int(i), int(s)) for a, ws, bs in zip(own, wanted, best, strict=True)
                   for w, b in zip(ws, bs, strict=True) for i, s in zip(b.ids, b.scores, strict=True)]
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor", "wanted", "id", "score"), columns, strict=True)})

    found = (anchors.groupBy(keys).cogroup(rows.groupBy(keys)).applyInArrow(run, "anchor long, wanted long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def mine(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down, so scores are
    whole numbers and don't depend on the order of a sum. For each row that
    meets ``anchor``, its positives are the ``positives`` other rows of its
    label with the highest scores; for each of them come the ``negatives``
    highest rows of other labels from ``low`` to ``high`` hundredths of its
    score. Ties go to the smaller key.

    Rows without label or vector, or with a component that is null or not
    finite, take no part, nor do vectors too long for exact scores (about 90
    million after scaling). Vectors of different length don't meet. Of rows
    that repeat a key, the smallest by label and vector counts. An empty table
    gives an empty result.
    """
    exact = df[vector].cast("array<double>")
    fine = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(LONGEST)))
    whole = F.transform(exact, lambda x: F.floor(x * scale).cast("double"))
    usable = (df.where(df[key].isNotNull() & df[label].isNotNull() & F.coalesce(fine, F.lit(False)))
              .select(df[key].cast("long").alias("id"), df[label].cast("long").alias("label"), whole.alias("v"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
              .where(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x) <= LONGEST))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "v", "is_anchor")).alias("r")).select("id", "r.*")
    rows = written(one.withColumn("dim", F.size("v")), "whole-vectors")
    total, chosen = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    parts, blocks = max(1, -(-total // ROWS)), max(1, -(-chosen // ANCHORS))
    dealt = rows.select("id", "label", "v", "dim", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    every = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    anchors = rows.where("is_anchor").select("id", "label", "v", "dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    anchors = written(anchors, "anchors").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    liked = written(_searched(anchors, every, True, positives, 0, 0)
                    .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = liked.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("wanted"))
    hard = _searched(anchors.join(copied_if_small(written(wanted, "windows"), 16 + 8 * positives), "id"), every, False, negatives, low, high)
    hard = hard.select(F.col("anchor").alias("anchor_id"), F.col("wanted").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
                       F.col("score").alias("negative_score"))
    return liked.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
