"""Exact deduplication of texts as a stream with state on disk.

Digests of the normalised texts arrive as a stream. A state store on disk
keeps one entry for each digest for ever: the digest, the id of the document
that stays, by which its text is found again, and the number of documents
seen. Later deliveries meet the entries of earlier ones. Where a digest was
hit more than once, the whole texts are compared with the text that stays, so
two texts that merely share a digest are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.shared import copied_if_small, written
from stayledger.session import run_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else every partition's store reserves megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Each partition's store has a buffer of its own outside the heap.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
}


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _first(rank: Column, doc_id: Column) -> Column:
    return F.min(F.struct((-rank).alias("rank"), doc_id.alias("keep_id"))).alias("first")


def fold_digests(arrivals: DataFrame, checkpoint: str, out: str) -> None:
    """Take all that a stream of (doc_id, digest, n_points) holds into the
    state at ``checkpoint``. Each delivery writes the entries that it changed
    under ``out``; a repeated delivery overwrites its own."""
    spark = arrivals.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        entries = arrivals.groupBy("digest").agg(_first(F.col("n_points"), F.col("doc_id")), F.count(F.lit(1)).alias("group_size"))
        query = (entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{out}/delivery={n}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def latest_entries(df: DataFrame) -> DataFrame:
    """Of each digest the entry of the last delivery that changed it."""
    last = df.groupBy("digest").agg(F.max_by(F.struct("first", "group_size"), "delivery").alias("e"))
    return last.select("digest", F.col("e.first.keep_id").alias("keep_id"), F.col("e.group_size").alias("group_size"))


def deduplicate(docs: DataFrame, text: str = "text", key: str = "doc_id", digest=sha256, kept: str | None = None,
                earlier: DataFrame | None = None) -> DataFrame:
    """(key, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal when they are the same without ASCII white space. The row
    with the most code points stays, among those the smallest key. Rows that
    repeat a key count each and all carry that key's verdict. An empty table
    gives an empty result; other columns are ignored.

    To go on with a corpus that grows, name a shared folder as ``kept`` in each
    call, and give the documents of all calls before as ``earlier``. Only the
    new ``docs`` are read and folded into the state; of earlier ones, only texts
    equal to others are looked up. The result then covers all documents so far.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    folder = kept or run_folder(spark, "corpus/seen")
    new = texts.select("doc_id", digest(without_space(F.col("text"))).alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("n_points"))
    new.write.mode("append").parquet(f"{folder}/digests")
    rows = spark.read.schema(new.schema).parquet(f"{folder}/digests")
    if earlier is not None:
        texts = texts.unionByName(earlier.select(earlier[key].alias("doc_id"), earlier[text].alias("text")))
    if rows.limit(1).count():
        fold_digests(spark.readStream.schema(rows.schema).parquet(f"{folder}/digests"), f"{folder}/state", f"{folder}/entries")
        entries = latest_entries(spark.read.schema(
            "digest string, first struct<rank:int,keep_id:bigint>, group_size bigint, delivery int").parquet(f"{folder}/entries"))
    else:
        entries = rows.groupBy("digest").agg(_first(F.col("n_points"), F.col("doc_id")), F.count(F.lit(1)).alias("group_size")).select("digest", "first.keep_id", "group_size")
    entries = written(entries, "entries")
    found = rows.join(copied_if_small(entries, 100), "digest")

    # Compare whole texts wherever a digest was hit more than once.
    hits = written(found.where("group_size > 1").select("doc_id", "keep_id", "digest").distinct(), "hits")
    stay = written(hits.select(F.col("keep_id").alias("doc_id"), "digest").distinct(), "stay")

    def whole(of: DataFrame) -> DataFrame:
        with_text = texts.join(copied_if_small(of, 100), "doc_id").withColumn("whole", without_space(F.col("text"))).drop("text")
        return with_text.where(digest(F.col("whole")) == F.col("digest"))  # another row may have the same key

    others = whole(stay).select("digest", F.col("whole").alias("other"))
    mixed = written(whole(hits.where("doc_id <> keep_id")).join(others, "digest")
                    .where("whole <> other").select("digest").distinct(), "mixed")
    if mixed.limit(1).count():
        apart = whole(rows.join(mixed, "digest", "left_semi"))
        groups = apart.groupBy("digest", "whole").agg(_first(F.col("n_points"), F.col("doc_id")), F.count(F.lit(1)).alias("group_size"))
        regrouped = apart.join(groups, ["digest", "whole"]).select("digest", "doc_id", "n_points", "first.keep_id", "group_size")
        found = found.join(mixed, "digest", "left_anti").unionByName(regrouped)
    return found.select(F.col("doc_id").alias(key), "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one that
    ``deduplicate`` keeps, and of rows that repeat it whole or in key and text
    any one."""
    verdicts = written(deduplicate(docs, text, key), "verdicts")
    own = docs.withColumn("_digest", sha256(without_space(docs[text])))
    named = verdicts.withColumnRenamed("digest", "_digest").select(key, "_digest", "kept")
    gone = written(named.where("not kept").select(key, "_digest").distinct(), "dropped-copies")
    twice = written(named.where("kept").groupBy(key, "_digest").count().where("count > 1").select(key, "_digest"), "repeated-rows")
    rest = own.join(copied_if_small(gone, 100), [key, "_digest"], "left_anti")
    if twice.limit(1).count():
        one = rest.join(twice, [key, "_digest"], "left_semi").dropDuplicates([key, "_digest"])
        rest = rest.join(twice, [key, "_digest"], "left_anti").unionByName(one)
    return rest.select(docs.columns)
