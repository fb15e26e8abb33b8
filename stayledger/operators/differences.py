"""What differs between two snapshots of a table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(row_key, change, changed_columns, row) for every key whose row is new
    (``insert``), gone (``delete``) or different (``update``).

    Both tables hold each key once. ``changed_columns`` names the columns that
    differ in an update, in ascending order; NULL equals NULL. ``row`` is the
    new row, NULL for deleted ones.
    """
    old = before.select(F.col(key).alias("row_key"), F.struct(*after.columns).alias("old"))
    new = after.select(F.col(key).alias("row_key"), F.struct(*after.columns).alias("row"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in sorted(after.columns))))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete")
              .when(F.size(differing) > 0, "update"))
    return (old.join(new, "row_key", "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select("row_key", "change", F.when(F.col("change") == "update", differing).alias("changed_columns"), "row"))
