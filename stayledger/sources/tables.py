"""Scans, bulk loads and snapshot writes of the stay tables.

A table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Writes never touch the input: every change produces a new snapshot folder.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.joins import broadcast_if, fits
from stayledger.session import run_folder, shuffles_freed
from stayledger.sources.schemas import KEYS, SCHEMAS

# Repeated keys above this many are matched by shuffle instead of broadcast.
MAX_REPEATED_KEYS = 2_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filter
    pushdown reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_values(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Bulk-load literal rows (tuples in declared column order) into a table."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Persist a snapshot to a new folder; ``append`` adds pure inserts."""
    df.write.mode(mode).parquet(path)
    return path


@dataclass(frozen=True)
class Tables:
    """The six stay tables and, when present, the two request logs."""

    room_type: DataFrame
    room: DataFrame
    guest: DataFrame
    staff: DataFrame
    booking: DataFrame
    room_service: DataFrame
    desk_command: DataFrame | None = None
    profile_change: DataFrame | None = None
    raw_booking: DataFrame | None = None

    def with_(self, **changes) -> "Tables":
        if "booking" in changes and "raw_booking" not in changes:
            changes["raw_booking"] = None
        return replace(self, **changes)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)
                if not f.name.startswith("raw_") and getattr(self, f.name) is not None]

    def booking_where(self, condition) -> DataFrame:
        """Bookings meeting a row condition, repeated rows once.

        Repeats are whole copies, so filtering before de-duplication gives
        the same rows; done in that order, a selective condition (open stays,
        say) reaches the Parquet scan and only matching rows are shuffled.
        """
        if self.raw_booking is not None:
            return self.raw_booking.where(condition).dropDuplicates([KEYS["booking"]])
        return self.booking.where(condition)

    def deduplicated(self) -> "Tables":
        """Drop exact repeated rows.

        The fact tables and logs repeat rows only as whole copies of one key,
        so de-duplicating on the key is exact and leaves the frame hash
        partitioned on that key for the joins that follow. The dimensions
        hold each key once and are passed through.
        """
        out = {"raw_booking": self.booking}
        for name in ("booking", "room_service", "desk_command", "profile_change"):
            df = getattr(self, name)
            out[name] = None if df is None else df.dropDuplicates([KEYS[name]])
        return replace(self, **out)


def load_tables(spark: SparkSession, root: str, deduplicate: bool = True,
                logs: bool = True) -> Tables:
    """Read every table found under ``root`` with its declared schema."""
    names = ["room_type", "room", "guest", "staff", "booking", "room_service"]
    frames = {n: scan_table(spark, root, n) for n in names}
    if logs:
        frames["desk_command"] = scan_table(spark, root, "desk_command")
        frames["profile_change"] = scan_table(spark, root, "profile_change")
    tables = Tables(**frames)
    return tables.deduplicated() if deduplicate else tables


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """``df`` with each ``key`` once, where rows of one key are whole copies.

    Keys are counted first, so that only they are shuffled: rows whose key
    stands once pass through, and only the others are grouped.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'repeated_keys')}/{key}"
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    with shuffles_freed(spark):
        repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    repeated = broadcast_if(repeated, fits(repeated, MAX_REPEATED_KEYS))
    copies = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return (df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
            .unionByName(copies.dropDuplicates([key])))


def load_unique(spark: SparkSession, root: str, logs: bool = True) -> Tables:
    """:func:`load_tables` for jobs that use whole tables several times: keys
    are counted once, and no later use groups a whole table by key again."""
    raw = load_tables(spark, root, deduplicate=False, logs=logs)
    names = ("booking", "room_service", "desk_command") if logs else ("booking", "room_service")
    return replace(raw.deduplicated(), **{n: without_copies(getattr(raw, n), KEYS[n]) for n in names})


def write_tables(tables: Tables, root: str, names: list[str] | None = None) -> str:
    """Write the named tables (default: all present) as a snapshot under ``root``."""
    for name in names or tables.names():
        write_table(getattr(tables, name), table_path(root, name))
    return root
