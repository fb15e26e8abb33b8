"""The corpus operators applied to the tables of a folder.

Every job takes a session and the folder that holds ``<table>.parquet`` and
returns one row per document, page or vector, with digests of what its
operator made, so that two runs or two corpora can be compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm import alignment, bpe, exact, negatives, packing, pages, passages, quality, sharding, similar, toxicity, urls, vectors
from stayledger.llm.shared import table, written
from stayledger.llm.words import split_words

SEQUENCE_TOKENS = 2048
SHARDS = 24
ALLOWED_SITES = ("org/", "com/fr/")
BLOCKED_SITES = ("example.org/es/", "example.org/en/1", "com/de/")


def word_vocabulary() -> str:
    """The word-end vocabulary of the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def rows(enc, ids, kept):
        ids = ids.tolist()
        yield (kept[0], len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(enc.decode(ids).encode()).hexdigest())

    return bpe.map_tokens(table(spark, root, "documents"), word_vocabulary(), "text", ["doc_id"], schema, rows)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return exact.deduplicate(table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, ALLOWED_SITES, BLOCKED_SITES).drop("url")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a model of the labelled ones that
    are not held out."""
    features = written(quality.feature_rows(table(spark, root, "documents")), "features")
    model = quality.fit_labels(features.where(~held_out(F.col("doc_id"))), table(spark, root, "labels"))
    return quality.score_rows(features, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    pieces = packing.token_pieces(table(spark, root, "documents"), word_vocabulary(), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                  F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.shard_rows(rows, SHARDS, ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return pages.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and survivor of every embedding at a cosine of 0.9."""
    return vectors.link_vectors(table(spark, root, "embeddings"), 0.9)


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar.link_documents(table(spark, root, "documents"), n=3, percent=90)


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them lie in passages of 50 words
    that an earlier document has, and a digest of the others."""

    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = split_words(text.as_py())
                gone = passages.covered(len(words), spans)
                kept = list(compress(words, ~gone)) if spans else words
                rows.append((len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()))
            yield pa.record_batch([batch.column(0), *(pa.array(c) for c in zip(*rows, strict=True))], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = passages.with_spans(table(spark, root, "documents").select("doc_id", "text"), 50)
    return docs.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. A seventh of the labels is
    moved on by one, so that near vectors of another label exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def _groups_digest() -> Callable[[alignment.Aligned], tuple[str]]:
    strings: list[str] = []

    def digest(found: alignment.Aligned) -> tuple[str]:
        if not len(found.a):
            return ("",)
        if not strings:  # each id with what follows it: the next id, the other side or the next group
            strings.extend(f"{i}{mark}" for i in range(1 << 16) for mark in ",|;")
        ids, side = np.r_[found.a, found.b], np.r_[found.group_a * 2, found.group_b * 2 + 1]
        order = np.argsort(side, kind="stable")
        ids, side = ids[order], side[order]
        mark = np.r_[np.where(side[1:] == side[:-1], 0, 1 + side[:-1] % 2), 0]
        return (sha256("".join(map(strings.__getitem__, (ids * 3 + mark).tolist()))[:-1].encode()).hexdigest(),)

    return digest


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document: numbers of
    tokens, groups and links, and a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = spark.sparkContext.broadcast(f.read())
    levels = spark.sparkContext.broadcast(bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")))
    return alignment.align_documents(
        table(spark, root, "documents"), lambda: alignment.ByteLevel(levels.value), lambda: alignment.Pieces(pieces.value),
        extra=T.StructType([T.StructField("groups_sha256", T.StringType())]), describe=_groups_digest())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document from a model of the labelled ones, a
    quarter of all documents held out."""
    docs, apart = table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn(docs, table(spark, root, "labels").where(~apart))
    return toxicity.score_texts(docs, model).select("doc_id", apart.alias("held_out"), "score", "predicted")
