"""Tables that a live job keeps current by writing only the rows that change.

Each delivery (micro-batch) writes its rows to a partition of its own, and the
latest row of a key counts. A delivery that runs again after a stop overwrites
its own partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = -1  # the delivery of the rows that a table starts with


def write_rows(rows: DataFrame, out: str, name: str, delivery: int) -> DataFrame:
    """Write a delivery's rows and read them back. Rows with a true ``gone``
    column end their key."""
    path = f"{out}/{name}/delivery={delivery}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def delivered(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """All rows that deliveries wrote, with their ``delivery``; None before the first."""
    try:
        return spark.read.parquet(f"{out}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_rows(spark: SparkSession, out: str, name: str, key: str) -> DataFrame:
    """The latest row of each ``key`` that has not ended."""
    rows = delivered(spark, out, name)
    if rows is None:
        raise LookupError(f"nothing was delivered to {name} under {out}")
    columns = [c for c in rows.columns if c not in ("delivery", "gone")]
    gone = F.col("gone") if "gone" in rows.columns else F.lit(False)
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns, gone.alias("gone")), "delivery").alias("r"))
    return latest.where("not r.gone").select(*(f"r.{c}" for c in columns))
