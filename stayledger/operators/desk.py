"""Batches of one kind of desk command, applied in seq order.

Check-outs, cancels, services and charges of a single kind interact only
through the booking they name, so each batch is a set of joins plus, where
order matters, a window partitioned by booking id:

* check-out: the first check-out of an open booking wins;
* cancel: the first cancel of a booking without services wins;
* service: guards are independent of each other, ids go in seq order;
* misc: a running sum per booking, NULL once any part is NULL.

A batch of check-ins couples rooms through booking ids and goes through the
replay fold (:mod:`stayledger.operators.replay`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import round_whole
from stayledger.operators.constraints import WIDTHS
from stayledger.operators.ids import assign_ids, high_water_mark
from stayledger.operators.quality import open_rooms
from stayledger.operators.replay import (
    BOOKING_HAS_SERVICES,
    BOOKING_NOT_FOUND,
    BOOKING_NOT_OPEN,
    INVALID_VALUE,
    MONEY_LIMIT,
    OK,
    STAFF_NOT_ACTIVE,
)
from stayledger.operators.reports import BILL_COLUMNS, billing
from stayledger.sources.schemas import MONEY
from stayledger.sources.tables import Tables


@dataclass(frozen=True)
class BatchResult:
    outcomes: DataFrame
    tables: Tables


def _first_per_booking(cmds: DataFrame) -> DataFrame:
    """Mark the first command (by seq) naming each booking."""
    w = Window.partitionBy("booking_id").orderBy("seq")
    return cmds.withColumn("_first", F.row_number().over(w) == 1)


def check_out_batch(t: Tables, cmds: DataFrame) -> BatchResult:
    """Close open stays at the command's time, free rooms, and bill them."""
    state = t.booking.select("booking_id", F.col("check_out").isNull().alias("_open"))
    checked = _first_per_booking(cmds.select("seq", "booking_id", "ts")).join(state, "booking_id", "left")
    ok = F.coalesce(F.col("_open"), F.lit(False)) & F.col("_first") & F.col("booking_id").isNotNull()
    checked = checked.withColumn("status", F.when(ok, F.lit(OK)).otherwise(F.lit(BOOKING_NOT_OPEN)))
    closing = checked.where(F.col("status") == OK).select("booking_id", F.col("ts").alias("_out"))
    booking = (t.booking.join(closing, "booking_id", "left")
               .withColumn("check_out", F.coalesce("check_out", "_out")).drop("_out"))
    freed = (t.booking.join(closing, "booking_id", "left_semi")
             .where(F.col("room_num").isNotNull()).select("room_num").distinct())
    new_tables = t.with_(booking=booking)
    still_open = open_rooms(new_tables)
    touched = freed.join(still_open, "room_num", "left").select(
        "room_num", F.coalesce("has_open", F.lit(False)).alias("_new"))
    room = (t.room.join(touched, "room_num", "left")
            .select("room_num", "room_type", F.coalesce("_new", "room_status").alias("room_status")))
    new_tables = new_tables.with_(room=room)
    # Bill only the stays closed here: restrict both facts before aggregating.
    closed_ids = closing.select("booking_id")
    bills = billing(new_tables.with_(
        booking=booking.join(closed_ids, "booking_id", "left_semi"),
        room_service=t.room_service.join(closed_ids, "booking_id", "left_semi")))
    outcomes = (checked.join(bills, "booking_id", "left")
                .select("seq", "booking_id", "status",
                        *[F.when(F.col("status") == OK, F.col(c)).alias(c) for c in BILL_COLUMNS[1:]]))
    return BatchResult(outcomes, new_tables)


def cancel_bookings(t: Tables, cmds: DataFrame) -> BatchResult:
    """Delete stays that have no services; free the room of an open one."""
    services = t.room_service.where(F.col("booking_id").isNotNull()).select("booking_id").distinct() \
        .withColumn("_svc", F.lit(True))
    state = t.booking.select("booking_id", "room_num", F.col("check_out").isNull().alias("_open"))
    checked = (_first_per_booking(cmds.select("seq", "booking_id"))
               .join(state, "booking_id", "left").join(services, "booking_id", "left"))
    status = (F.when(F.col("_open").isNull(), F.lit(BOOKING_NOT_FOUND))
              .when(F.col("_svc").isNotNull(), F.lit(BOOKING_HAS_SERVICES))
              .when(F.col("_first"), F.lit(OK))
              .otherwise(F.lit(BOOKING_NOT_FOUND)))
    checked = checked.withColumn("status", status)
    gone = checked.where(F.col("status") == OK)
    booking = t.booking.join(gone.select("booking_id"), "booking_id", "left_anti")
    freed = (gone.where(F.col("_open") & F.col("room_num").isNotNull())
             .select("room_num").distinct().withColumn("_freed", F.lit(True)))
    room = (t.room.join(freed, "room_num", "left")
            .select("room_num", "room_type",
                    F.when(F.col("_freed").isNotNull(), F.lit(False))
                    .otherwise(F.col("room_status")).alias("room_status")))
    return BatchResult(checked.select("seq", "booking_id", "status"), t.with_(booking=booking, room=room))


def provide_services(t: Tables, cmds: DataFrame) -> BatchResult:
    """Record services given by active staff, with new ids in seq order."""
    staff = t.staff.select("staff_id", F.col("position").isNotNull().alias("_active"))
    known = t.booking.select("booking_id", F.lit(True).alias("_known"))
    checked = (cmds.select("seq", "staff_id", "booking_id", "description", "amount")
               .join(staff, "staff_id", "left").join(known, "booking_id", "left"))
    status = (F.when(~F.coalesce("_active", F.lit(False)), F.lit(STAFF_NOT_ACTIVE))
              .when(F.col("description").isNull() | (F.length("description") > WIDTHS["description"]),
                    F.lit(INVALID_VALUE))
              .when(F.col("booking_id").isNotNull() & F.col("_known").isNull(), F.lit(BOOKING_NOT_FOUND))
              .otherwise(F.lit(OK)))
    checked = checked.withColumn("status", status).checkpoint()
    accepted = assign_ids(checked.where(F.col("status") == OK), "seq",
                          high_water_mark(t.room_service, "service_id"), "service_id")
    accepted = accepted.withColumn("service_cost", round_whole("amount")).checkpoint()
    room_service = t.room_service.unionByName(
        accepted.select("service_id", "description", "staff_id", "booking_id", "service_cost"))
    outcomes = (checked.join(accepted.select("seq", "service_id", "service_cost"), "seq", "left")
                .select("seq", "booking_id", "status", "service_id", "service_cost"))
    return BatchResult(outcomes, t.with_(room_service=room_service))


class ChargeOverflow(ArithmeticError):
    """A miscellaneous-charge total left the decimal(10,2) range."""


def add_misc_charges(t: Tables, cmds: DataFrame) -> BatchResult:
    """Add amounts to open stays; a NULL part makes the total NULL for good.

    If any running total leaves decimal(10,2) the whole batch fails.
    """
    state = t.booking.select("booking_id", "misc_charges", F.col("check_out").isNull().alias("_open"))
    checked = cmds.select("seq", "booking_id", "amount").join(state, "booking_id", "left")
    ok = F.coalesce(F.col("_open"), F.lit(False))
    checked = checked.withColumn("status", F.when(ok, F.lit(OK)).otherwise(F.lit(BOOKING_NOT_OPEN)))
    running = Window.partitionBy("booking_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    accepted = checked.where(F.col("status") == OK)
    accepted = accepted.select(
        "seq", "booking_id",
        F.when((F.count(F.lit(1)).over(running) == F.count("amount").over(running))
               & F.col("misc_charges").isNotNull(),
               F.col("misc_charges").cast("decimal(22,2)") + F.sum("amount").over(running)).alias("_after"),
        F.row_number().over(Window.partitionBy("booking_id").orderBy(F.desc("seq"))).alias("_rank"))
    accepted = accepted.checkpoint()
    limit = F.lit(MONEY_LIMIT).cast("decimal(22,2)")
    if accepted.where(F.abs("_after") > limit).limit(1).count():
        raise ChargeOverflow("a miscellaneous charge total leaves decimal(10,2); batch not applied")
    accepted = accepted.withColumn("misc_after", F.col("_after").cast(MONEY))
    last = accepted.where(F.col("_rank") == 1).select("booking_id", F.col("misc_after").alias("_last"))
    touched = last.withColumn("_t", F.lit(True))
    booking = (t.booking.join(touched, "booking_id", "left")
               .withColumn("misc_charges", F.when(F.col("_t").isNotNull(), F.col("_last"))
                           .otherwise(F.col("misc_charges")))
               .drop("_last", "_t"))
    outcomes = (checked.join(accepted.select("seq", "misc_after"), "seq", "left")
                .select("seq", "booking_id", "status", "misc_after"))
    return BatchResult(outcomes, t.with_(booking=booking))
