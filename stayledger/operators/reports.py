"""Reservation lists, bills, room lists and revenue reports.

Every function takes a :class:`~stayledger.sources.tables.Tables` bundle of
de-duplicated tables and returns a lazy DataFrame. The rate card, and any
aggregate keyed by its entries, is broadcast once a bounded count has shown
the card to be small; above that bound it is joined by shuffle. The room
table grows with the data and is left to adaptive execution, which
broadcasts it only when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import (
    billed_days,
    coalesce_zero,
    money,
    type_key,
)
from stayledger.functions.joins import broadcast_if, fits
from stayledger.sources.tables import Tables

BILL_COLUMNS = ["booking_id", "room_charges", "room_service_charges",
                "misc_charges", "total_charges"]


def small_rate_card(t: Tables) -> bool:
    """Whether the rate card is small enough to broadcast, and with it any
    aggregate that has one row per card entry."""
    return fits(t.room_type)


def rate_card(t: Tables) -> DataFrame:
    """The rate card keyed by lower-cased type name, broadcast when small."""
    return broadcast_if(t.room_type.select(
        type_key("room_type").alias("type_key"),
        F.col("room_type").alias("rate_type"),
        "daily_cost",
    ), small_rate_card(t))


def priced_rooms(t: Tables) -> DataFrame:
    """Rooms whose type is on the rate card, with the card's name and rate."""
    return (t.room.withColumn("type_key", type_key("room_type"))
            .join(rate_card(t), "type_key", "inner")
            .drop("type_key"))


def service_totals(t: Tables) -> DataFrame:
    """Service cost per booking (NULL costs skipped) and the number of
    service rows naming it. Aggregated before any join, so the shuffle
    carries one partial row per booking and map task."""
    return (t.room_service.where(F.col("booking_id").isNotNull())
            .groupBy("booking_id")
            .agg(F.sum("service_cost").alias("service_sum"),
                 F.count(F.lit(1)).alias("service_rows")))


def billing_detail(t: Tables) -> DataFrame:
    """Bills with the booking's guest, room, rate-card type and times."""
    rooms = priced_rooms(t).select("room_num", "rate_type", "daily_cost")
    stays = t.booking.join(rooms, "room_num", "inner")
    days = billed_days("check_in", "check_out")
    room_charges = money(days * F.col("daily_cost"))
    service = coalesce_zero("service_sum")
    return (stays.join(service_totals(t), "booking_id", "left")
            .select(
                "booking_id", "guest_id", "room_num", "rate_type",
                "check_in", "check_out",
                days.alias("billed_days"),
                room_charges.alias("room_charges"),
                service.alias("room_service_charges"),
                "misc_charges",
                money(room_charges + service + F.col("misc_charges")).alias("total_charges"),
            ))


def billing(t: Tables) -> DataFrame:
    """Per-booking bill: room, room-service, miscellaneous and total charges.

    Room charges are (whole elapsed days + 1) x the current daily rate and
    NULL while the stay is open; a NULL part makes the total NULL.
    """
    return billing_detail(t).select(*BILL_COLUMNS)


def rate_periods(rates: DataFrame) -> DataFrame:
    """(type_key, rate, valid_from, valid_to): when each rate was in force,
    ``valid_to`` excluded and NULL for the current one. Of several rates from
    one moment on, the one entered last (highest ``rate_id``) counts."""
    per_start = (rates.groupBy(type_key("room_type").alias("type_key"), "valid_from")
                 .agg(F.max_by("daily_cost", "rate_id").alias("rate")))
    following = F.lead("valid_from").over(Window.partitionBy("type_key").orderBy("valid_from"))
    return per_start.withColumn("valid_to", following)


def billing_at_past_rates(t: Tables, rates: DataFrame) -> DataFrame:
    """Bills at the daily rate in force at check-out, so that a new rate
    leaves past stays as they were billed.

    Open stays, and stays that ended before their type's first rate, have no
    daily cost, room charges or total.
    """
    periods = broadcast_if(rate_periods(rates), fits(rates))
    bills = billing_detail(t).withColumn("type_key", type_key("rate_type"))
    in_force = ((bills.type_key == periods.type_key) & (F.col("check_out") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("check_out") < F.col("valid_to"))))
    room_charges = money(F.col("billed_days") * F.col("rate"))
    return (bills.join(periods, in_force, "left")
            .select("booking_id", F.col("rate").alias("daily_cost"), room_charges.alias("room_charges"),
                    "room_service_charges", "misc_charges",
                    money(room_charges + F.col("room_service_charges") + F.col("misc_charges")).alias("total_charges")))


def reservation(t: Tables) -> DataFrame:
    """One row per stay whose guest, room and room type all exist."""
    rooms = priced_rooms(t).select("room_num", "room_type")
    guests = t.guest.select("guest_id", "fname", "minit", "lname")
    return (t.booking.join(guests, "guest_id", "inner")
            .join(rooms, "room_num", "inner")
            .select("booking_id", "fname", "minit", "lname", "room_num", "room_type",
                    F.col("check_in").alias("check_in_time"),
                    F.col("check_out").alias("check_out_time")))


def room_list(t: Tables, occupied: bool) -> DataFrame:
    """Rooms stored as occupied (or empty), dearest first."""
    rooms = t.room.where(F.col("room_status") == F.lit(occupied))
    return (rooms.withColumn("type_key", type_key("room_type"))
            .join(rate_card(t), "type_key", "inner")
            .orderBy(F.desc("daily_cost"), F.col("type_key"), F.col("room_num"))
            .select("room_num", "room_type", "daily_cost"))


def empty_rooms(t: Tables) -> DataFrame:
    return room_list(t, occupied=False)


def occupied_rooms(t: Tables) -> DataFrame:
    return room_list(t, occupied=True)


def counted_revenue(t: Tables) -> DataFrame:
    """Closed bills with no NULL part whose booking names an existing guest."""
    bills = billing_detail(t).where(F.col("total_charges").isNotNull())
    return bills.join(t.guest.select("guest_id"), "guest_id", "left_semi")


def revenue_by_type(t: Tables) -> DataFrame:
    """Revenue from closed stays for every rate-card type, 0.00 where none."""
    sums = (counted_revenue(t).groupBy("rate_type")
            .agg(F.sum("total_charges").alias("revenue")))
    return (t.room_type.select(F.col("room_type").alias("rate_type"))
            .join(broadcast_if(sums, small_rate_card(t)), "rate_type", "left")
            .select(F.col("rate_type").alias("room_type"),
                    coalesce_zero("revenue").alias("revenue")))


def pivot_column(type_name: str) -> str:
    return "revenue_from_" + type_name.replace(" ", "_")


def revenue_pivot(t: Tables) -> DataFrame:
    """The revenue of every rate-card type as one row, one column per type."""
    names = [r.room_type for r in t.room_type.select("room_type").collect()]
    per_type = revenue_by_type(t)
    return per_type.agg(*[
        coalesce_zero(F.sum(F.when(F.col("room_type") == F.lit(n), F.col("revenue"))))
        .alias(pivot_column(n)) for n in names
    ])


def name_views(t: Tables) -> None:
    """Make the reports readable in SQL as ``Reservation``, ``Billing``,
    ``EmptyRoomList`` and ``OccupiedRoomList``, in any letter case, for the
    rest of the session."""
    for name, report in (("Reservation", reservation), ("Billing", billing),
                         ("EmptyRoomList", empty_rooms), ("OccupiedRoomList", occupied_rooms)):
        report(t).createOrReplaceTempView(name)


# Every listed room with its stays and what they brought, from the named views.
# Stays are summed by room before the join, so a busy room sends one row a task.
ROOM_SHEET = """
WITH listed AS (
  SELECT room_num, room_type, daily_cost, false AS occupied FROM EmptyRoomList
  UNION ALL
  SELECT room_num, room_type, daily_cost, true AS occupied FROM OccupiedRoomList
), per_room AS (
  SELECT r.room_num, count(*) AS stays, count_if(r.check_out_time IS NULL) AS open_stays,
         sum(b.total_charges) AS revenue
  FROM Reservation r LEFT JOIN Billing b ON b.booking_id = r.booking_id
  GROUP BY r.room_num
)
SELECT room_num, room_type, daily_cost, occupied,
       coalesce(stays, 0) AS stays, coalesce(open_stays, 0) AS open_stays,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM listed LEFT JOIN per_room USING (room_num)
"""


def room_sheet(spark: SparkSession, t: Tables) -> DataFrame:
    """All rooms of the two room lists with number of stays and revenue."""
    name_views(t)
    return spark.sql(ROOM_SHEET)


REVENUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION revenue_from_type(rtype STRING)
RETURNS DECIMAL(18,2)
RETURN (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2))
        FROM stayledger_revenue_by_type
        WHERE lower(room_type) = lower(rtype))
"""


def register_revenue_function(spark: SparkSession, t: Tables) -> None:
    """Register ``revenue_from_type(name)`` as a SQL function over the current
    tables: a type's revenue matched ignoring case, 0.00 for unknown or NULL."""
    revenue_by_type(t).createOrReplaceTempView("stayledger_revenue_by_type")
    spark.sql(REVENUE_FUNCTION)


def revenue_from_type(spark: SparkSession, t: Tables, names: list) -> DataFrame:
    """Revenue of each requested type name, computed through the SQL function."""
    register_revenue_function(spark, t)
    requested = spark.createDataFrame([(n,) for n in names], "requested_type string")
    requested.createOrReplaceTempView("stayledger_requested_types")
    return spark.sql(
        "SELECT requested_type, revenue_from_type(requested_type) AS revenue "
        "FROM stayledger_requested_types")


def billed_days_report(t: Tables) -> DataFrame:
    """Days each stay is billed for, whatever its room or guest."""
    return t.booking.select("booking_id", billed_days("check_in", "check_out").alias("billed_days"))


def in_house_guests(t: Tables) -> DataFrame:
    """Open stays with guest name and the charges run up so far."""
    guests = t.guest.select("guest_id", "fname", "lname")
    return (t.booking_where(F.col("check_out").isNull())
            .join(service_totals(t), "booking_id", "left")
            .join(guests, "guest_id", "left")
            .select("booking_id", "room_num", "guest_id", "check_in", "fname", "lname",
                    coalesce_zero("service_sum").alias("room_service_charges"),
                    "misc_charges"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views,
# written the plain way: join first, then group.

BILLING_SQL = """
WITH b AS (SELECT DISTINCT * FROM booking), s AS (SELECT DISTINCT * FROM room_service)
SELECT b.booking_id,
       CAST((date_sub('day', b.check_in, b.check_out) + 1) * t.daily_cost AS DECIMAL(18,2)) AS room_charges,
       CAST(coalesce(sum(s.service_cost), 0) AS DECIMAL(18,2)) AS room_service_charges,
       b.misc_charges,
       CAST((date_sub('day', b.check_in, b.check_out) + 1) * t.daily_cost
            + coalesce(sum(s.service_cost), 0) + b.misc_charges AS DECIMAL(18,2)) AS total_charges
FROM b JOIN room r ON r.room_num = b.room_num
       JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
       LEFT JOIN s ON s.booking_id = b.booking_id
GROUP BY b.booking_id, b.check_in, b.check_out, t.daily_cost, b.misc_charges
"""

RESERVATION_SQL = """
SELECT b.booking_id, g.fname, g.minit, g.lname, b.room_num, r.room_type,
       b.check_in AS check_in_time, b.check_out AS check_out_time
FROM (SELECT DISTINCT * FROM booking) b
JOIN guest g ON g.guest_id = b.guest_id
JOIN room r ON r.room_num = b.room_num
JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
"""

EMPTY_ROOMS_SQL = """
SELECT r.room_num, r.room_type, t.daily_cost
FROM room r JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
WHERE r.room_status = false
"""

OCCUPIED_ROOMS_SQL = """
SELECT r.room_num, r.room_type, t.daily_cost
FROM room r JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
WHERE r.room_status = true
"""

REVENUE_BY_TYPE_SQL = """
WITH bill AS (""" + BILLING_SQL + """),
counted AS (
  SELECT t.room_type, bill.total_charges
  FROM bill JOIN (SELECT DISTINCT * FROM booking) b USING (booking_id)
  JOIN guest g ON g.guest_id = b.guest_id
  JOIN room r ON r.room_num = b.room_num
  JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
  WHERE bill.total_charges IS NOT NULL)
SELECT t.room_type, CAST(coalesce(sum(c.total_charges), 0) AS DECIMAL(18,2)) AS revenue
FROM room_type t LEFT JOIN counted c ON c.room_type = t.room_type
GROUP BY t.room_type
"""

BILLED_DAYS_SQL = """
SELECT booking_id, date_sub('day', check_in, check_out) + 1 AS billed_days
FROM (SELECT DISTINCT * FROM booking)
"""

IN_HOUSE_GUESTS_SQL = """
SELECT b.booking_id, b.room_num, b.guest_id, b.check_in, g.fname, g.lname,
       CAST(coalesce((SELECT sum(s.service_cost) FROM (SELECT DISTINCT * FROM room_service) s
                      WHERE s.booking_id = b.booking_id), 0) AS DECIMAL(18,2)) AS room_service_charges,
       b.misc_charges
FROM (SELECT DISTINCT * FROM booking) b LEFT JOIN guest g ON g.guest_id = b.guest_id
WHERE b.check_out IS NULL
"""

BILLING_AT_PAST_RATES_SQL = """
WITH b AS (SELECT DISTINCT * FROM booking),
s AS (SELECT booking_id, sum(service_cost) AS cost FROM (SELECT DISTINCT * FROM room_service) GROUP BY booking_id),
priced AS (
  SELECT b.booking_id, date_sub('day', b.check_in, b.check_out) + 1 AS days, b.misc_charges,
         CAST(coalesce(s.cost, 0) AS DECIMAL(18,2)) AS service,
         (SELECT h.daily_cost FROM rate_history h
          WHERE lower(h.room_type) = lower(r.room_type) AND h.valid_from <= b.check_out
          ORDER BY h.valid_from DESC, h.rate_id DESC LIMIT 1) AS daily_cost
  FROM b JOIN room r ON r.room_num = b.room_num
  JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
  LEFT JOIN s ON s.booking_id = b.booking_id
)
SELECT booking_id, daily_cost, CAST(days * daily_cost AS DECIMAL(18,2)) AS room_charges,
       service AS room_service_charges, misc_charges,
       CAST(days * daily_cost + service + misc_charges AS DECIMAL(18,2)) AS total_charges
FROM priced
"""

ROOM_SHEET_SQL = """
WITH b AS (SELECT DISTINCT * FROM booking),
s AS (SELECT booking_id, sum(service_cost) AS cost FROM (SELECT DISTINCT * FROM room_service) GROUP BY booking_id),
stays AS (
  SELECT b.room_num, b.booking_id, b.check_out,
         (date_sub('day', b.check_in, b.check_out) + 1) * t.daily_cost + coalesce(s.cost, 0) + b.misc_charges AS total
  FROM b JOIN guest g ON g.guest_id = b.guest_id JOIN room r ON r.room_num = b.room_num
  JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
  LEFT JOIN s ON s.booking_id = b.booking_id
)
SELECT r.room_num, r.room_type, t.daily_cost, r.room_status AS occupied, count(x.booking_id) AS stays,
       count(*) FILTER (WHERE x.booking_id IS NOT NULL AND x.check_out IS NULL) AS open_stays,
       CAST(coalesce(sum(x.total), 0) AS DECIMAL(18,2)) AS revenue
FROM room r JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
LEFT JOIN stays x ON x.room_num = r.room_num
WHERE r.room_status IS NOT NULL
GROUP BY r.room_num, r.room_type, t.daily_cost, r.room_status
"""
