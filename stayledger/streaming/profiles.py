"""Live merge of the profile log into the guest and staff tables.

Ids of new guests and staff follow the order of all requests, and a request
may be delivered behind later ones. Each micro-batch is therefore added to a
landed log, and the operator of the batch job is applied to the whole log;
only rows that differ from the current tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.profiles import apply_profile_changes
from stayledger.sources.tables import load_tables
from stayledger.streaming.changes import BASE, current_rows, delivered, write_rows
from stayledger.streaming.desk import deduplicated
from stayledger.streaming.sources import log_stream, run_available

LIVE_TABLES = {"outcomes": "seq", "guest": "guest_id", "staff": "staff_id"}


def _write_differences(spark: SparkSession, rows: DataFrame, out: str, name: str, delivery: int) -> None:
    """Write the rows that are new or changed, and those whose key is gone."""
    key = LIVE_TABLES[name]
    known = delivered(spark, out, name)
    if known is not None and known.where(F.col("delivery") < delivery).limit(1).count():
        old = current_rows(spark, out, name, key)
        ended = old.join(rows.select(key), key, "left_anti").withColumn("gone", F.lit(True))
        rows = rows.exceptAll(old).withColumn("gone", F.lit(False)).unionByName(ended)
    else:
        rows = rows.withColumn("gone", F.lit(False))
    # Read in full before the delivery's own partition is replaced.
    write_rows(rows.checkpoint(), out, name, delivery)


def stream_profile_changes(spark: SparkSession, snapshot: str, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> str:
    """Merge each micro-batch of profile requests into the guest and staff
    tables under ``out``. Requests take effect in seq order, whatever the
    order in which their files arrive. :func:`live_table` reads the tables."""
    stream = deduplicated(log_stream(spark, "profile_change", source, max_files_per_trigger))

    def apply_batch(batch: DataFrame, n: int) -> None:
        t = load_tables(spark, snapshot, logs=False)
        if n == 0:
            for name in ("guest", "staff"):
                write_rows(getattr(t, name).withColumn("gone", F.lit(False)), out, name, BASE)
        write_rows(batch, out, "requests", n)
        result = apply_profile_changes(t, delivered(spark, out, "requests").drop("delivery").checkpoint())
        for name in LIVE_TABLES:
            _write_differences(spark, getattr(result, name), out, name, n)

    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return out


def live_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of a live profile job (one of ``LIVE_TABLES``) after its latest micro-batch."""
    return current_rows(spark, out, name, LIVE_TABLES[name])
