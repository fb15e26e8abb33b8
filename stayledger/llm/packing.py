"""Packing of documents into training sequences of a fixed length.

Only the histogram of lengths is planned: best fit, longest first, over
counts. A sequence shape that occurs many times is planned once, so the plan
depends on the number of different lengths, not of documents. Each document
then takes the planned slot that its rank among documents of its length names.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.bpe import map_tokens
from stayledger.llm.ranks import numbered
from stayledger.llm.shared import MAX_COPIED_BYTES, written

PLAN = T.StructType([T.StructField(c, T.LongType()) for c in ("_length", "_from", "_to", "_sequence", "_each", "_offset")])


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, rank after the last, first sequence, pieces
    each sequence takes, offset of the first piece in it)."""
    rows = []
    room: list[int] = []  # different free spaces, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, number of them)
    made = 0

    def keep(free: int, first: int, number: int) -> None:
        if number and free:
            if free not in open_at:
                insort(room, free)
                open_at[free] = []
            open_at[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(room, length)
            if i < len(room):
                free = room[i]
                first, number = open_at[free].pop()
                if not open_at[free]:
                    del open_at[free], room[i]
            else:
                free, first, number = capacity, made, -(-left // (capacity // length))
                made += number
            each = free // length
            taken = min(left, each * number)
            full, rest = divmod(taken, each)
            rows.append((length, rank, rank + taken, first, each, capacity - free))
            keep(free - each * length, first, full)
            if rest:
                keep(free - rest * length, first + full, 1)
            used = full + bool(rest)
            keep(free, first + used, number - used)
            rank, left = rank + taken, left - taken
    return rows


def token_pieces(df: DataFrame, vocabulary: str, capacity: int, end_id: int, text: str = "text", key: str = "doc_id",
                 cached_bytes: int | None = None) -> DataFrame:
    """(key, piece, start, length, ids_crc32): each document's ids and an end
    id, cut into pieces only where they exceed ``capacity``. A null or empty
    text is one piece that holds the end id. ``cached_bytes`` is that of
    ``map_tokens``."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])

    def rows(_, ids, kept):
        ids = np.append(ids, np.uint32(end_id)).astype("<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            yield (kept[0], piece, start, len(part), zlib.crc32(part.tobytes()))

    return map_tokens(df, vocabulary, text, [key], schema, rows, cached_bytes)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``length`` lies between
    1 and ``capacity``; ``order`` tells pieces apart. Equal rows take slots of
    their own."""
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    plan_rows = plan_best_fit(counts, capacity)
    # An Arrow table reaches Spark without Python workers, which would stay beside those in use.
    columns = list(zip(*plan_rows, strict=True)) or [()] * len(PLAN)
    plan = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], names=PLAN.names), PLAN)
    if len(plan_rows) * 48 <= MAX_COPIED_BYTES:
        plan = F.broadcast(plan)
    ranked = numbered(pieces, order, "_rank", ["length"], buckets=64)
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    place = F.col("_rank") - F.col("_from")
    return (ranked.join(plan, fits)
            .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each")).cast("long"))
            .withColumn("offset", F.col("_offset") + F.pmod(place, F.col("_each")) * F.col("length"))
            .drop("_rank", *PLAN.names))
