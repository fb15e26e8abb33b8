"""Gapless numbers from 0 for rows, overall or within groups.

A window over a whole group would put a hot group into one task. Rows are
dealt into hashed buckets instead; the small table of bucket sizes gives each
bucket its first number, and a row adds its place inside its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.shared import copied_if_small, written


def numbered(df: DataFrame, order: list[str], out: str, group: list[str] | None = None, buckets: int = 4096) -> DataFrame:
    """``df``, a written table, with ``out`` from 0 within each ``group``.

    The numbers depend only on the values of ``order`` and the bucket count.
    Rows equal in all of ``order`` take neighbouring numbers in any order.
    """
    group = group or []
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(sizes.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")), "bucket-offsets")
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (dealt.withColumn("_place", place)
            .join(copied_if_small(firsts, 8 * (len(group) + 2)), [*group, "_bucket"])
            .withColumn(out, F.col("_first") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_first"))
