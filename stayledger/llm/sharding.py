"""Shuffled shards of equal row counts, computable from a row's number.

Every row gets a number; a Feistel permutation of those numbers is the
shuffle. The number's place p in it gives the shard (p modulo the shard
count) and the slot (p divided by it), so shard sizes differ by one at most
and a row can be found again without any table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.ranks import numbered
from stayledger.llm.shared import written

ROUNDS = 4
# Steps a number may walk before it lands below the row count. The domain
# exceeds the row count by less than its square root, so even a second step is rare.
WALK = 64


def permuted(x: Column, n: int, seed: int = 0) -> Column:
    """The place of number ``x`` (0 to ``n`` - 1) in a shuffle of ``n`` numbers."""
    left = max(1, math.isqrt(max(n - 1, 0)) + 1)
    right = max(1, -(-n // left))

    def mixed(part: Column, key: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(part, key, F.lit(seed)), F.lit(size))

    def one_round(s: Column, key: Column) -> Column:
        a = F.pmod(s["a"] + mixed(s["b"], key, left), F.lit(left))
        # The right half sees the new left half, which keeps the step reversible.
        return F.transform(F.array(a), lambda v: F.struct(
            v.alias("a"), F.pmod(s["b"] + mixed(v, -key, right), F.lit(right)).alias("b")))[0]

    def shuffled(v: Column) -> Column:
        start = F.struct(F.floor(v / right).cast("long").alias("a"), F.pmod(v, F.lit(right)).cast("long").alias("b"))
        keys = F.array(*(F.lit(k).cast("long") for k in range(1, ROUNDS + 1)))
        return F.aggregate(keys, start, one_round, lambda s: s["a"] * right + s["b"])

    x = x.cast("long")
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), shuffled(x), lambda v, _: F.when(v < n, v).otherwise(shuffled(v)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("a row number left the permutation")).cast("long"))


def shard_rows(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    ``order`` holds the columns that tell rows apart; rows equal in all of
    them get places of their own, in any order. Columns named ``shard`` and
    ``slot`` are replaced.
    """
    rows = written(df.drop("shard", "slot", "_row"), "shard-rows")
    n = rows.count()
    place = numbered(rows, order, "_row").withColumn("_place", permuted(F.col("_row"), n, seed))
    return (place.withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_row", "_place"))
