"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many random directions and listed under the few
on which it lies farthest out. Lists are sorted; around each vector a window
on the list catches those that project close to it. Two vectors become a
candidate when their windows collide on enough directions: the count that
still finds the wanted share of pairs at the limit itself, measured on random
pairs. Candidates are verified by their cosine in double precision.

The number of directions grows with the square root of the number of vectors,
so the lists grow as slowly.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.shared import written
from stayledger.operators.components import component_labels

LISTED = 8  # directions that a vector is listed under
RECALL = 0.97  # wanted share of the pairs at the limit
TILE = 4096  # rows of a list that are compared at once
PAIRS = 1 << 18  # candidate pairs held at once


@functools.cache
def directions(dim: int, number: int) -> np.ndarray:
    return np.random.default_rng(dim).standard_normal((dim, number)).astype(np.float32)


def window(limit: float, dim: int) -> float:
    """Two deviations of the gap between the projections of unit vectors whose cosine is ``limit``."""
    return 2 * math.sqrt(2 * (1 - limit))


def outermost(unit: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The directions (their sign in the lowest bit), ascending, on which each
    vector lies farthest out, and its projections there."""
    values = unit.astype(np.float32) @ directions(unit.shape[1], number)
    top = np.sort(np.argpartition(-np.abs(values), min(LISTED, number) - 1, axis=1)[:, :LISTED], axis=1)
    at = np.take_along_axis(values, top, 1)
    return (top * 2 + (at < 0)).astype(np.int32), np.abs(at)


@functools.cache
def needed_collisions(dim: int, number: int, limit: float) -> int:
    """The largest count that ``RECALL`` of random pairs at ``limit`` reach."""
    if dim == 1:
        return 1
    rng = np.random.default_rng(0)
    a, b = (rng.standard_normal((4000, dim)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = limit * a + math.sqrt(1 - limit * limit) * b / np.linalg.norm(b, axis=1, keepdims=True)
    (da, va), (db, vb) = outermost(a, number), outermost(b, number)
    hits = ((da[:, :, None] == db[:, None, :]) & (np.abs(va[:, :, None] - vb[:, None, :]) <= window(limit, dim))).sum((1, 2))
    return max(1, int(np.quantile(hits, 1 - RECALL, method="lower")))


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``a`` - ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_of_tile(ids: np.ndarray, unit: np.ndarray, weight: np.ndarray, side: np.ndarray, inner: bool,
                   dirs: np.ndarray, values: np.ndarray, here: int, width: float, needed: int, limit: float):
    """(links of each row, its root): pairs whose first collision is on direction ``here``."""
    own = values[dirs == here]
    order = np.argsort(own, kind="stable")
    ids, unit, weight, side, dirs, values, own = (x[order] for x in (ids, unit, weight, side, dirs, values, own))
    n = len(ids)
    columns, where = np.unique(dirs, return_inverse=True)
    where = where.reshape(dirs.shape)
    placed = np.full((n, len(columns)), np.inf, np.float32)
    np.put_along_axis(placed, where, values, 1)
    last = np.searchsorted(own, own + np.float32(width), side="right")
    counts = last - np.arange(n) - 1
    links, found = np.zeros(n, np.int64), []
    start = 0
    ends = np.cumsum(counts)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS)))
        size = counts[start:stop]
        a = np.repeat(np.arange(start, stop), size)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size)
        if not inner:
            a, b = (x[side[a] != side[b]] for x in (a, b))
        hit = np.abs(placed[b[:, None], where[a]] - values[a]) <= width
        good = (hit.sum(1) >= needed) & (dirs[a, hit.argmax(1)] == here)
        a, b = a[good], b[good]
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= limit
        a, b = a[close], b[close]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        found.append((a, b))
        start = stop
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return ids, links, ids[smallest_reached(n, a, b)]


def link_vectors(df: DataFrame, limit: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``df``.

    Vectors link when their cosine is at least ``limit``; equal vectors always
    do. Vectors of different length never link, nor do those that are null,
    empty or zero or hold nulls or values that aren't finite. Rows that repeat
    a key with its vector count each and share a component.
    """
    spark = df.sparkSession
    kept = df.select(df[key].alias("id"), df[vector].cast("array<double>").alias("v"))
    fine = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = written(kept.withColumn("v", F.when(fine, F.col("v"))), "vectors")
    usable = rows.where("v is not null")
    # Equal vectors are compared once and stand for all their rows.
    distinct = written(usable.groupBy("v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    number = 1 << max(6, round(math.log2(4 * math.sqrt(distinct.count() + 1))))

    schema = "rep long, weight long, unit array<double>, dim int, dirs array<int>, vals array<float>"

    def project(batches):
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                x = flat[starts[rows][:, None] + np.arange(dim)]
                x = x / np.abs(x).max(1, keepdims=True)  # so that no square overflows
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                dirs, vals = outermost(x, number)
                yield pa.record_batch([batch.column(1).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), pa.array(list(x), pa.list_(pa.float64())),
                                       pa.array(np.full(len(rows), dim, np.int32)), pa.array(list(dirs), pa.list_(pa.int32())),
                                       pa.array(list(vals), pa.list_(pa.float32()))], names=["rep", "weight", "unit", "dim", "dirs", "vals"])

    listed = written(distinct.select("v", "rep", "weight").mapInArrow(project, schema), "projected").withColumn("here", F.explode("dirs"))
    # A long list is cut into blocks, and each pair of blocks is compared in a task of its own.
    blocks = listed.groupBy("dim", "here").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    tiles = (listed.join(F.broadcast(blocks), ["dim", "here"]).withColumn("block", block)  # one row a direction
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: group.column(name).combine_chunks()
        first = {k: group.column(k)[0].as_py() for k in ("dim", "here", "low", "high")}
        n, dim = group.num_rows, first["dim"]
        matrix = lambda name: column(name).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        ids, links, roots = _links_of_tile(
            column("rep").to_numpy(), matrix("unit"), column("weight").to_numpy(), column("block").to_numpy(), first["low"] == first["high"],
            matrix("dirs"), matrix("vals"), first["here"], window(limit, dim), needed_collisions(dim, number, limit), limit)
        some = links > 0
        return pa.table({"rep": ids[some], "links": links[some], "root": roots[some]})

    found = written(tiles.select("dim", "here", "low", "high", "rep", "weight", "block", "unit", "dirs", "vals")
                    .groupBy("dim", "here", "low", "high").applyInArrow(compare, "rep long, links long, root long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    edges = found.select("rep", "root").union(found.select(F.col("root").alias("rep"), "root"))
    labels = component_labels(edges, "rep", "root").withColumnRenamed("label", "component")
    by_vector = written(distinct.join(counts, "rep", "left").join(labels, "rep", "left")
                        .select("v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")), "vector-classes")
    result = rows.join(by_vector, "v", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
