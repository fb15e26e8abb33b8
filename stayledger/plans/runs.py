"""Idempotent job runs over immutable snapshots.

A job's result is fixed by the job's name, its code and its input files, each
known by name, size and time of change. Each run writes into its own
attempt folder and, as its very last step, records that folder in a commit
marker. A rerun finds the marker and returns the committed outputs instead
of applying its requests again; a run stopped part way left no marker, so
the rerun starts a fresh attempt beside the abandoned one.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stayledger.session import shared_folder


@functools.cache
def code_digest() -> str:
    """Digest of the library's source, so a changed job never reuses the
    committed outputs of an older version."""
    h = hashlib.sha256()
    for path in sorted(pathlib.Path(__file__).resolve().parents[1].rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def input_files(spark: SparkSession, root: str) -> str:
    """Name, size and time of change of every file under ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while listed.hasNext():
        f = listed.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def job_folder(spark: SparkSession, job: str, root: str, files: str = "") -> str:
    """The folder of a job over ``root``; with ``files``, of its runs over
    exactly that input."""
    digest = hashlib.sha256(f"{code_digest()}|{root.rstrip('/')}|{files}".encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/stayledger/{job}/{digest}"


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    try:
        row = spark.read.text(f"{base}/_committed").first()
    except AnalysisException:
        return None
    return row[0] if row else None


def run_once(spark: SparkSession, job: str, root: str, body: Callable[[str], None]) -> str:
    """Run ``body(attempt_folder)`` unless a committed run exists; return the
    committed attempt folder."""
    base = job_folder(spark, job, root, input_files(spark, root))
    done = committed_attempt(spark, base)
    if done:
        return done
    attempt = f"{base}/attempt-{uuid.uuid4().hex}"
    body(attempt)
    try:
        (spark.createDataFrame([(attempt,)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{base}/_committed"))
    except AnalysisException:
        # Another run committed first; its outputs are equal, so use them.
        return committed_attempt(spark, base) or attempt
    return attempt
