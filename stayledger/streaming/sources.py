"""Streaming sources and helpers shared by the live desk and profile jobs.

Logs arrive as Parquet files in a folder (or in sub-folders of it, one per
delivery); every job reads them with the
declared schema, so no file is sampled for inference. Jobs run with the
``availableNow`` trigger: they take everything present, in as many
micro-batches as ``max_files_per_trigger`` asks for, and stop; rerunning with
the same checkpoint continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayledger.sources.schemas import SCHEMAS


def stream_files(path: str) -> str:
    """A stream source path for a folder of Parquet files or a single file.

    The file source wants a folder or a glob; turning the last character of
    the name into a one-letter class (``x.parquet`` -> ``x.parque[t]``) makes
    a glob that matches exactly ``path`` and works for both.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def log_stream(spark: SparkSession, name: str, source: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_files(source))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
