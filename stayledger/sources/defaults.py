"""Loading files that omit columns, filling declared defaults.

Only an omitted column takes its default; a file that has the column keeps
its values, explicit NULLs included. Each file is read on its own so one load
can mix files with and without the column.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.expressions import stamp_time
from stayledger.sources.schemas import SCHEMAS

# Declared column defaults of the stay tables; a check-in time defaults to now.
DEFAULTS = {
    "staff": {"position": "Unallocated"},
    "room": {"room_status": False},
    "booking": {"misc_charges": Decimal("0.00"), "check_in": "now"},
}


def _default(name: str, column: str):
    value = DEFAULTS.get(name, {}).get(column)
    if name == "booking" and column == "check_in":
        return stamp_time(F.lit(None))
    return F.lit(value)


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add the declared columns ``df`` lacks: the default where one is
    declared, else NULL; then order and type the columns as declared."""
    out = df
    for field in SCHEMAS[name].fields:
        if field.name not in df.columns:
            out = out.withColumn(field.name, _default(name, field.name).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def load_with_defaults(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read Parquet files of table ``name``, filling defaults file by file."""
    frames = [apply_defaults(spark.read.parquet(p), name) for p in paths]
    return reduce(DataFrame.unionByName, frames)
