"""Generated keys: dense, increasing ids in the order of a unique column.

A global ``row_number`` would put every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable. Instead rows
are cut into buckets of consecutive order values; the small table of bucket
sizes gets running offsets, which are broadcast (at most ``max_buckets``
rows), and each row adds its rank inside its bucket (a bucket holds at most
``width`` rows because the order column is unique).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 4096


def assign_ids(df: DataFrame, order: str, base, out: str,
               max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``out`` = ``base`` + rank of the row by the unique column ``order``.

    ``base`` is an int or a one-row Column-free value (the high-water mark).
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds.lo is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    width = max(1, -(-(bounds.hi - bounds.lo + 1) // max_buckets))
    bucketed = df.withColumn("_bucket", F.floor((F.col(order) - F.lit(bounds.lo)) / F.lit(width)).cast("bigint"))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most max_buckets rows: an unpartitioned running sum is cheap here.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(order)
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.lit(base) + F.col("_offset") + F.row_number().over(in_bucket)).cast("bigint"))
            .drop("_bucket", "_offset"))


def high_water_mark(df: DataFrame, key: str) -> int:
    """Largest existing id (0 for an empty table)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
