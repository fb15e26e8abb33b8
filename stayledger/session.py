"""Session construction and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whether Spark deletes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Input rows for each part that a shuffle is dealt into, and the most that one task reads of shuffled data and of files.
PART_ROWS = 500_000
SHUFFLE_PARTS = "spark.sql.shuffle.partitions"
PART_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "32m"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stayledger") -> SparkSession:
    """A session tuned for the library: AQE with skew-join splitting and
    partition coalescing, no web UI, UTC session time zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder;
    a cluster session without it is an error, since a machine-local path
    would not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        folder = tempfile.mkdtemp(prefix="stayledger-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/stayledger/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to
    collect garbage, so a job of many steps keeps those of all its steps.
    Meant for writes whose result is read back.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


@contextmanager
def small_parts(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run the queries inside, over ``rows`` input rows, in parts of bounded size.

    Grouping millions of short keys takes a task many times the memory of
    their shuffled bytes. Adaptive execution joins such parts until there is
    about one a core, so that what a task holds would grow with the input.
    """
    wanted = PART_BYTES | {SHUFFLE_PARTS: str(max(int(spark.conf.get(SHUFFLE_PARTS)), rows // PART_ROWS + 1))}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
