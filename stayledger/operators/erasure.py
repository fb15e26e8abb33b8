"""Erasing the personal details of guests who left long ago."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.expressions import ntz
from stayledger.operators.ids import assign_ids
from stayledger.sources.tables import Tables

# Stand-in phone numbers are the free ones from here on, so that they have ten
# digits and nobody shares one.
FIRST_PHONE = 1_000_000_000


def _stand_in_phones(erased: DataFrame, kept: DataFrame) -> DataFrame:
    """(guest_id, phone) with a number of its own for each erased guest, which
    no kept guest has."""
    taken = kept.where(F.col("phone") >= FIRST_PHONE).select("phone").distinct()
    wanted = erased.count()
    numbers = erased.sparkSession.range(FIRST_PHONE, FIRST_PHONE + wanted + taken.count()).withColumnRenamed("id", "phone")
    free = assign_ids(numbers.join(taken, "phone", "left_anti"), "phone", 0, "_place").where(F.col("_place") <= wanted)
    return assign_ids(erased.select("guest_id"), "guest_id", 0, "_place").join(free, "_place").select("guest_id", "phone")


def erase_old_guests(t: Tables, as_of: datetime.datetime, keep_days: int) -> DataFrame:
    """The guest table with ``erased``, true for guests whose details are gone.

    Erased are guests with at least one stay, none of them open, who last
    checked out more than ``keep_days`` times 24 hours before ``as_of``. They keep
    their id, so stays and bills still count. Their stand-ins pass all audits
    and share no contact with anyone.
    """
    cutoff = ntz(as_of - datetime.timedelta(days=keep_days))
    old = (t.raw_booking if t.raw_booking is not None else t.booking).where(F.col("guest_id").isNotNull())
    old = old.groupBy("guest_id").agg(F.count_if(F.col("check_out").isNull()).alias("open"), F.max("check_out").alias("last"))
    old = old.where((F.col("open") == 0) & (F.col("last") < cutoff)).select("guest_id")
    erased = t.guest.join(old, "guest_id", "left_semi").select("guest_id").checkpoint()
    kept = t.guest.join(erased, "guest_id", "left_anti")
    blank = _stand_in_phones(erased, kept).select(
        "guest_id", F.concat(F.lit("guest-"), F.col("guest_id"), F.lit("@erased.invalid")).alias("email"), F.lit("Erased").alias("fname"),
        F.lit(None).cast("string").alias("minit"), F.lit("Guest").alias("lname"), "phone", F.lit("o").alias("gender"),
        F.lit(None).cast("date").alias("bdate"), F.lit("Erased").alias("address"), F.lit(True).alias("erased"))
    return kept.withColumn("erased", F.lit(False)).unionByName(blank)
