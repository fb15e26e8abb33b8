"""Helpers that the corpus operators share: written intermediate tables and
joins that spare a large table its shuffle when the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.session import run_folder, shuffles_freed

# A side of a join is copied to every executor up to this many bytes, counted
# on its written rows; a larger one is joined by a shuffle.
MAX_COPIED_BYTES = 32 << 20
# Rows that a Python worker gets at once: the setting, and its value while a table is written.
ROWS_AT_ONCE, WRITTEN_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: it is
    computed once, and a lost executor's part is read again. Meanwhile Python
    workers get few rows at once, since a row may hold a long text. What was
    shuffled for it is freed at once."""
    conf = df.sparkSession.conf
    path = run_folder(df.sparkSession, f"corpus/{name}")
    rows = int(conf.get(ROWS_AT_ONCE))
    conf.set(ROWS_AT_ONCE, str(min(rows, WRITTEN_AT_ONCE) if rows > 0 else WRITTEN_AT_ONCE))
    try:
        with shuffles_freed(df.sparkSession):
            df.write.parquet(path)
    finally:
        conf.set(ROWS_AT_ONCE, str(rows))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copied_if_small(df: DataFrame, row_bytes: int, lists: str | None = None, item_bytes: int = 0) -> DataFrame:
    """``df``, a written table, marked for broadcast when its rows stay within
    ``MAX_COPIED_BYTES``: each takes ``row_bytes``, and ``item_bytes`` more for
    every item of its column ``lists``."""
    rows = MAX_COPIED_BYTES // row_bytes
    if df.limit(rows + 1).count() > rows:
        return df
    size = df.agg(F.sum(F.lit(row_bytes) + F.coalesce(F.size(lists), F.lit(0)) * item_bytes)).first()[0] if lists else 0
    return F.broadcast(df) if (size or 0) <= MAX_COPIED_BYTES else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer: those whose
    hashed keys are lowest. The same keys are taken in every run."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.xxhash64(key) < F.lit(int(rows / total * 2.0 ** 64) - (1 << 63)))
