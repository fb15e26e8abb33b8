"""What a replayed desk log leaves to settle: services recorded after
check-out, the close of every business day, and guests turned away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import coalesce_zero, round_whole
from stayledger.functions.running import sum_before, with_blocks
from stayledger.operators.replay import OK, ROOM_NOT_EMPTY
from stayledger.operators.reports import billing, priced_rooms
from stayledger.sources.tables import Tables


def late_service_charges(after: Tables, commands: DataFrame, events: DataFrame) -> DataFrame:
    """Stays that got services after check-out, with what the guest was billed
    before them and what the bill says now.

    ``after`` holds the tables after the replay of ``commands`` that gave
    ``events``. Only the stays found are billed again.
    """
    late = (events.where("late").join(commands.select("seq", "booking_id", round_whole("amount").alias("cost")), "seq")
            .groupBy("booking_id").agg(F.count(F.lit(1)).alias("late_services"), coalesce_zero(F.sum("cost")).alias("late_amount"),
                                       F.min_by("billed_total", "seq").alias("billed_total")))
    late = late.checkpoint()
    stays = after.booking.join(late.select("booking_id"), "booking_id", "left_semi")
    services = after.room_service.join(late.select("booking_id"), "booking_id", "left_semi")
    bills = billing(after.with_(booking=stays, room_service=services)).select("booking_id", F.col("total_charges").alias("current_total"))
    return (stays.join(late, "booking_id").join(bills, "booking_id", "left")
            .select("booking_id", "guest_id", "check_out", "late_services", "late_amount", "billed_total", "current_total"))


def daily_close(before: Tables, commands: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """One row per date from the first command's to the last one's: accepted
    commands by kind, rejected ones, revenue billed at check-out, and rooms
    with an open stay at the end of the day.

    Stays that open and end are summed by room and day. A room counts on the
    days on which its number of open stays leaves or reaches zero, so the
    number of occupied rooms is a running sum over days.
    """
    day = F.to_date("ts").alias("business_date")
    log = commands.select("seq", day)

    def accepted(op: str):
        return F.count_if((F.col("op") == op) & (F.col("status") == OK))

    counts = (outcomes.join(log, "seq").groupBy("business_date")
              .agg(accepted("check_in").alias("check_ins"), accepted("check_out").alias("check_outs"), accepted("cancel").alias("cancellations"),
                   accepted("service").alias("services"), accepted("misc").alias("misc_additions"),
                   F.count_if(F.col("status") != OK).alias("rejected"), F.sum("total_charges").alias("billed")))
    days = (log.agg(F.min("business_date").alias("low"), F.max("business_date").alias("high"))
            .select(F.explode(F.sequence("low", "high")).alias("business_date"), "low"))

    # Stays that were open before the log come first in their room (no date).
    opened = (before.booking_where(F.col("check_out").isNull() & F.col("room_num").isNotNull())
              .groupBy("room_num").agg(F.count(F.lit(1)).alias("change")).withColumn("business_date", F.lit(None).cast("date")))
    moved = (events.where("open_change is not null").join(log, "seq").groupBy("room_num", "business_date").agg(F.sum("open_change").alias("change")))
    stays = opened.unionByName(moved).join(before.room.select("room_num"), "room_num", "left_semi")
    open_stays = F.sum("change").over(Window.partitionBy("room_num").orderBy("business_date"))
    turned = stays.withColumn("now", open_stays).select(
        "business_date", ((F.col("now") > 0).cast("int") - (F.col("now") - F.col("change") > 0).cast("int")).alias("turned"))
    turned = turned.groupBy("business_date").agg(F.sum("turned").alias("turned"))
    # One row per date from here on.
    rooms = (days.join(turned, (turned.business_date == days.business_date) | (turned.business_date.isNull() & (days.business_date == days.low)), "left")
             .groupBy(days.business_date).agg(F.sum("turned").alias("turned"))
             .withColumn("occupied_rooms", F.coalesce(F.sum("turned").over(Window.orderBy("business_date")), F.lit(0))))
    numbers = ["check_ins", "check_outs", "cancellations", "services", "misc_additions", "rejected"]
    return (rooms.join(counts, "business_date", "left")
            .select("business_date", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers),
                    coalesce_zero("billed").alias("billed"), F.col("occupied_rooms").cast("bigint").alias("occupied_rooms")))


def turned_away(before: Tables, commands: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Check-ins refused because the room was taken, each with the number of
    rooms on the rate card that stood empty just then, in all and of the
    refused room's type.

    Rooms that were empty before the log count as one change ahead of it.
    Changes and refusals are then summed together in the order of the log.
    """
    refused = (outcomes.where((F.col("op") == "check_in") & (F.col("status") == ROOM_NOT_EMPTY)).select("seq")
               .join(commands.select("seq", "ts", "room_num", "guest_id"), "seq"))
    rooms = priced_rooms(before).select("room_num", "rate_type", "room_status")
    refused = refused.join(rooms.drop("room_status"), "room_num", "left").withColumn("change", F.lit(0).cast("bigint"))
    start = (commands.agg(F.min("seq")).first()[0] or 0) - 1
    empty = (rooms.where(~F.col("room_status")).groupBy("rate_type").agg(F.count(F.lit(1)).alias("change"))
             .withColumn("seq", F.lit(start).cast("bigint")))
    moved = (events.where("empty_change <> 0").join(rooms, "room_num")
             .select("seq", "rate_type", F.col("empty_change").cast("bigint").alias("change")))
    log = with_blocks(refused.unionByName(empty, True).unionByName(moved, True).checkpoint(), "seq")
    counted = sum_before(sum_before(log, [], "seq", "change", "empty_rooms"), ["rate_type"], "seq", "change", "empty_same_type")
    return (counted.where(F.col("ts").isNotNull())
            .select("seq", "ts", "room_num", "guest_id", F.col("rate_type").alias("room_type"), "empty_rooms", "empty_same_type"))
