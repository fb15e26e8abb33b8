"""Nightly snapshot ingest: declared-schema load, validation and quarantine.

The job reads the six stay tables, refuses any file whose columns or types
differ from the declared schema, drops exact repeated rows, and splits the
distinct rows into a clean snapshot and a quarantine. A row is quarantined
when the audit reports a rule other than a reference (``fk_``) rule for its
key. Room types are lower-cased in the clean room and rate-card tables.
Output goes to a new folder; reruns on the same input produce the same
snapshot and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.expressions import key_text, type_key
from stayledger.operators.constraints import audit
from stayledger.sources.schemas import KEYS, SCHEMAS, STAY_TABLES
from stayledger.sources.tables import Tables, table_path, write_table

COUNT_SCHEMA = ("table_name string, rows_read bigint, distinct_rows bigint, "
                "rows_quarantined bigint, rows_written bigint")


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and fail unless its columns and types are the declared ones."""
    df = spark.read.parquet(table_path(root, name))
    want = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def _row_key(name: str):
    k = F.col(KEYS[name])
    return type_key(k) if name == "room_type" else key_text(k)


def nightly_snapshot_ingest(spark: SparkSession, root: str, out: str, violations: DataFrame | None = None) -> DataFrame:
    """Validate the tables under ``root`` and write a clean snapshot under
    ``out`` (``clean/``, ``quarantine/``, ``counts``); returns the counts.
    ``violations`` spares the audit where it was already made."""
    raw = Tables(**{n: read_declared(spark, root, n) for n in STAY_TABLES})
    violations = (audit(raw) if violations is None else violations).where(~F.col("rule").startswith("fk_"))
    # Rules per (table, key); room-type keys compare ignoring case.
    keyed = violations.select(
        "table_name",
        F.when(F.col("table_name") == "room_type", F.lower("key")).otherwise(F.col("key")).alias("_key"),
        "rule")
    rules = keyed.groupBy("table_name", "_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    rules = rules.checkpoint()
    counts = []
    for name in STAY_TABLES:
        df = getattr(raw, name)
        distinct = df.distinct().withColumn("_key", _row_key(name))
        table_rules = rules.where(F.col("table_name") == name).select("_key", "rules")
        marked = distinct.join(table_rules, distinct["_key"].eqNullSafe(table_rules["_key"]), "left") \
            .drop(table_rules["_key"]).drop("_key")
        marked = marked.checkpoint()
        clean = marked.where(F.col("rules").isNull()).drop("rules")
        if name in ("room", "room_type"):
            clean = clean.withColumn("room_type", F.lower("room_type"))
        write_table(clean.select(*SCHEMAS[name].fieldNames()), table_path(f"{out}/clean", name))
        write_table(marked.where(F.col("rules").isNotNull()), table_path(f"{out}/quarantine", name))
        stats = marked.agg(F.count(F.lit(1)).alias("d"),
                           F.count(F.col("rules")).alias("q")).first()
        counts.append((name, df.count(), stats.d, stats.q, stats.d - stats.q))
    result = spark.createDataFrame(counts, COUNT_SCHEMA)
    write_table(result, f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")
