"""Occupancy, revenue trends, guest and staff analytics.

All of it is expressed with joins, aggregates and windows over the stay
tables. Facts are aggregated before they meet a dimension, and windows are
only partitioned by a key (room type) or run over already-aggregated rows
(months, a top-100 list).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import (
    billed_days,
    coalesce_zero,
    elapsed_days,
    elapsed_seconds,
    month_start,
    ntz,
)
from stayledger.functions.joins import broadcast_if
from stayledger.operators.replay import OK
from stayledger.operators.reports import billing_detail, counted_revenue, priced_rooms, small_rate_card
from stayledger.sources.schemas import TOTAL
from stayledger.sources.tables import Tables

DEFAULT_AS_OF = datetime.datetime(2026, 1, 1)


def _ts(value: datetime.datetime):
    return ntz(value)


def staff_service_workload(t: Tables) -> DataFrame:
    """Services given and service revenue per staff member, with employment.

    Services are summed per staff id before the join, so the in-room dining
    account's tenth of all rows is combined map-side.
    """
    per_staff = (t.room_service.where(F.col("staff_id").isNotNull())
                 .groupBy("staff_id")
                 .agg(F.count(F.lit(1)).alias("services"),
                      F.sum("service_cost").alias("service_revenue")))
    return (t.staff.select("staff_id", "position")
            .join(per_staff, "staff_id", "left")
            .select("staff_id", "position",
                    F.col("position").isNotNull().alias("active"),
                    F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
                    coalesce_zero("service_revenue").alias("service_revenue")))


def normalized_description(c: str = "description"):
    """Description with outer white space removed and lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def top_service_descriptions(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent kinds of room service."""
    groups = (t.room_service.groupBy(normalized_description().alias("description"))
              .agg(F.count(F.lit(1)).alias("services"),
                   F.sum("service_cost").alias("total_cost")))
    return (groups.orderBy(F.desc("services"), F.col("description"))
            .limit(k)
            .select("description", "services", coalesce_zero("total_cost").alias("total_cost")))


def service_mix_by_position(t: Tables) -> DataFrame:
    """Service counts and revenue per staff position and kind of service.

    Positions are compared ignoring case and outer spaces, as descriptions
    are. ``staff_status`` says whether the service was given by a current
    member (``active``), a former one (position NULL, ``former``) or a staff
    id the staff table does not hold (``unknown``, NULL ids included).
    Services are first summed per staff id and description, so a hot staff
    account is combined map-side before the staff join, and the second
    aggregate runs over those partial rows only.
    """
    per_staff = (t.room_service
                 .groupBy("staff_id", normalized_description().alias("description"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("service_cost").alias("cost")))
    staff = t.staff.select("staff_id", normalized_description("position").alias("position"),
                           F.lit(True).alias("known"))
    status = (F.when(F.col("known").isNull(), F.lit("unknown"))
              .when(F.col("position").isNull(), F.lit("former"))
              .otherwise(F.lit("active")))
    return (per_staff.join(staff, "staff_id", "left")
            .groupBy(status.alias("staff_status"), "position", "description")
            .agg(F.sum("n").cast("bigint").alias("services"),
                 F.countDistinct("staff_id").alias("staff_members"),
                 coalesce_zero(F.sum("cost")).alias("service_revenue")))


def cancellation_rate_by_type(t: Tables, log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accepted check-ins per rate-card type and the share later cancelled.

    ``outcomes`` is the replay's outcome table for the desk ``log``. A
    check-in counts when it was accepted; it counts as cancelled when the next
    accepted check-in or cancel of its booking id is a cancel, so an id that is
    used again isn't charged with an older cancel. Cancels of stays that were
    already in the snapshot are left out, since their check-in is not in the
    log. Every rate-card type gets a row; its rate is NULL without check-ins.
    """
    accepted = F.col("status") == F.lit(OK)
    following = F.lead("op").over(Window.partitionBy("booking_id").orderBy("seq"))
    opened = (outcomes.where(F.col("op").isin("check_in", "cancel") & accepted)
              .withColumn("cancelled", F.when(following == "cancel", 1)).where(F.col("op") == "check_in")
              .select("seq", "cancelled").join(log.select("seq", "room_num"), "seq"))
    per_type = (opened.join(priced_rooms(t).select("room_num", "rate_type"), "room_num")
                .groupBy("rate_type")
                .agg(F.count(F.lit(1)).alias("n"), F.count("cancelled").alias("c")))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    c = F.coalesce("c", F.lit(0)).cast("bigint")
    return (t.room_type.select(F.col("room_type").alias("rate_type"))
            .join(broadcast_if(per_type, small_rate_card(t)), "rate_type", "left")
            .select(F.col("rate_type").alias("room_type"), n.alias("check_ins"), c.alias("cancelled"),
                    F.when(n > 0, c / n).alias("cancellation_rate")))


def daily_arrivals_departures(t: Tables) -> DataFrame:
    """Check-ins and check-outs per calendar day, in one pass and one shuffle."""
    moves = t.booking.select(F.explode(F.array(
        F.struct(F.to_date("check_in").alias("stay_date"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(F.to_date("check_out").alias("stay_date"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )).alias("m")).select("m.*").where(F.col("stay_date").isNotNull())
    return (moves.groupBy("stay_date")
            .agg(F.sum("a").cast("bigint").alias("arrivals"),
                 F.sum("d").cast("bigint").alias("departures")))


def repeat_guests(t: Tables) -> DataFrame:
    """Guests with two or more stays; aggregated first, then matched to guests."""
    per_guest = (t.booking.where(F.col("guest_id").isNotNull())
                 .groupBy("guest_id")
                 .agg(F.count(F.lit(1)).alias("bookings"),
                      F.min("check_in").alias("first_check_in"),
                      F.max("check_in").alias("last_check_in"),
                      F.count(F.when(F.col("check_out").isNull(), 1)).alias("open_bookings"))
                 .where(F.col("bookings") >= 2))
    return per_guest.join(t.guest.select("guest_id"), "guest_id", "left_semi").select(
        "guest_id", "bookings", "first_check_in", "last_check_in", "open_bookings")


def guest_stay_history(t: Tables) -> DataFrame:
    """Each guest's stays as one list ordered by check-in, then booking id."""
    stays = (t.booking.where(F.col("guest_id").isNotNull())
             .join(t.guest.select("guest_id"), "guest_id", "left_semi"))
    ordered = F.array_sort(F.collect_list(F.struct("check_in", "booking_id", "room_num", "check_out")))
    return (stays.groupBy("guest_id").agg(ordered.alias("s"))
            .select("guest_id", F.transform("s", lambda x: F.struct(
                x["booking_id"].alias("booking_id"), x["room_num"].alias("room_num"),
                x["check_in"].alias("check_in"), x["check_out"].alias("check_out"))).alias("stays")))


def length_of_stay_by_type(t: Tables) -> DataFrame:
    """Closed stays per rate-card type with their mean and longest length."""
    closed = t.booking.where(F.col("check_out").isNotNull() & (F.col("check_out") >= F.col("check_in")))
    rooms = priced_rooms(t).select("room_num", "rate_type")
    return (closed.join(rooms, "room_num", "inner")
            .select("rate_type", billed_days("check_in", "check_out").alias("days"),
                    (elapsed_seconds("check_in", "check_out") / F.lit(3600.0)).alias("hours"))
            .groupBy("rate_type")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.avg("days").alias("avg_billed_days"),
                 F.avg("hours").alias("avg_hours"),
                 F.max("days").alias("max_billed_days"))
            .withColumnRenamed("rate_type", "room_type"))


def monthly_revenue_trend(t: Tables) -> DataFrame:
    """Revenue per month of check-out, every month in range, with a running total."""
    monthly = (counted_revenue(t)
               .groupBy(month_start("check_out").alias("month"))
               .agg(F.sum("total_charges").alias("revenue")))
    # One row per calendar month with revenue, so the unpartitioned windows are
    # small. Each month also stands for the empty ones up to the next.
    following = F.lead("month").over(Window.orderBy("month"))
    filled = (monthly.withColumn("until", F.coalesce(F.add_months(following, -1), "month"))
              .withColumn("each", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
              .select(F.col("each").alias("month"), coalesce_zero(F.when(F.col("each") == F.col("month"), F.col("revenue"))).alias("revenue")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(TOTAL))


def top_guests_by_spend(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` guests who brought the most revenue from closed stays."""
    per_guest = (counted_revenue(t).groupBy("guest_id")
                 .agg(F.count(F.lit(1)).alias("stays"),
                      F.sum("total_charges").alias("revenue")))
    top = per_guest.orderBy(F.desc("revenue"), F.col("guest_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("revenue"), F.col("guest_id"))).cast("int"))
    return (ranked.join(t.guest.select("guest_id", "fname", "lname"), "guest_id", "left")
            .select("rank", "guest_id", "fname", "lname", "stays",
                    F.col("revenue").cast(TOTAL).alias("revenue")))


def room_revenue_rank(t: Tables) -> DataFrame:
    """Revenue per room and its rank among rooms of the same rate-card type."""
    per_room = (counted_revenue(t).groupBy("rate_type", "room_num")
                .agg(F.sum("total_charges").cast(TOTAL).alias("revenue")))
    by_type = Window.partitionBy("rate_type").orderBy(F.desc("revenue"))
    return per_room.select(F.col("rate_type").alias("room_type"), "room_num", "revenue",
                           F.rank().over(by_type).cast("int").alias("rank_in_type"))


def revenue_components_by_type(t: Tables) -> DataFrame:
    """Each rate-card type's revenue split into room, service and misc parts."""
    parts = (counted_revenue(t).groupBy("rate_type")
             .agg(F.sum("room_charges").alias("r"),
                  F.sum("room_service_charges").alias("s"),
                  F.sum("misc_charges").alias("m")))
    out = (t.room_type.select(F.col("room_type").alias("rate_type"))
           .join(broadcast_if(parts, small_rate_card(t)), "rate_type", "left")
           .select(F.col("rate_type").alias("room_type"),
                   coalesce_zero("r").alias("room_revenue"),
                   coalesce_zero("s").alias("service_revenue"),
                   coalesce_zero("m").alias("misc_revenue")))
    revenue = (F.col("room_revenue") + F.col("service_revenue") + F.col("misc_revenue")).cast(TOTAL)
    return (out.withColumn("revenue", revenue)
            .withColumn("service_share",
                        F.when(F.col("revenue") != 0,
                               F.col("service_revenue").cast("double") / F.col("revenue").cast("double"))))


def overstay_alerts(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF,
                    limit_days: int = 7) -> DataFrame:
    """Open stays that have lasted longer than ``limit_days`` at ``as_of``."""
    cutoff = as_of - datetime.timedelta(days=limit_days)
    open_long = t.booking_where(F.col("check_out").isNull() & (F.col("check_in") < _ts(cutoff)))
    return (open_long.join(t.guest.select("guest_id", "fname", "lname"), "guest_id", "left")
            .select("booking_id", "room_num", "guest_id", "check_in", "fname", "lname",
                    elapsed_days("check_in", _ts(as_of)).alias("days_in_house")))


def adr_revpar_by_month(t: Tables) -> DataFrame:
    """Average daily rate and revenue per available room by check-out month."""
    rooms = t.room.count()
    monthly = (billing_detail(t).where(F.col("room_charges").isNotNull())
               .groupBy(month_start("check_out").alias("month"))
               .agg(F.sum("room_charges").cast(TOTAL).alias("room_revenue"),
                    F.sum("billed_days").cast("bigint").alias("billed_days")))
    days_in_month = F.dayofmonth(F.last_day("month"))
    return monthly.select(
        "month", "room_revenue", "billed_days",
        F.when(F.col("billed_days") != 0,
               F.col("room_revenue").cast("double") / F.col("billed_days")).alias("adr"),
        (F.col("room_revenue").cast("double") / (F.lit(rooms) * days_in_month)).alias("revpar"),
    )


def approx_bill_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of closed bill totals per rate-card type.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy) and merges partial sketches, so no group is sorted.
    """
    closed = billing_detail(t).where(F.col("total_charges").isNotNull())
    q = F.percentile_approx("total_charges", [0.5, 0.9, 0.99], accuracy)
    return (closed.groupBy("rate_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(F.col("rate_type").alias("room_type"), "n",
                    F.col("q")[0].cast(TOTAL).alias("p50"),
                    F.col("q")[1].cast(TOTAL).alias("p90"),
                    F.col("q")[2].cast(TOTAL).alias("p99")))


def approx_distinct_guests_by_month(t: Tables, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct guests checking in per month (HyperLogLog++)."""
    return (t.booking.groupBy(month_start("check_in").alias("month"))
            .agg(F.approx_count_distinct("guest_id", rsd).cast("bigint").alias("distinct_guests")))


def stay_spans(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stays as [check_in, end) with open stays ending at ``as_of``; empty or
    reversed spans dropped."""
    end = F.coalesce(F.col("check_out"), _ts(as_of))
    return (t.booking.select("booking_id", "room_num", "check_in", end.alias("stay_end"))
            .where(F.col("stay_end") > F.col("check_in")))


def occupied_room_days(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (room_num, stay_date) pairs a stay of an existing room touches
    before ``as_of``: one row per room and day, spread over all partitions."""
    last_day = F.least(F.to_date(F.col("stay_end") - F.expr("INTERVAL 1 MICROSECOND")),
                       F.date_sub(F.lit(as_of.date()), 1))
    spans = (stay_spans(t, as_of).where(F.col("room_num").isNotNull())
             .join(t.room.select("room_num"), "room_num", "left_semi")
             .where(F.to_date("check_in") <= last_day))
    return (spans.select("room_num", F.explode(F.sequence(F.to_date("check_in"), last_day)).alias("stay_date"))
            .dropDuplicates(["room_num", "stay_date"]))


def _date_range(t: Tables, as_of: datetime.datetime) -> DataFrame:
    """One row per date from the earliest counted check-in to the day before ``as_of``."""
    first = (stay_spans(t, as_of).where(F.col("room_num").isNotNull())
             .join(t.room.select("room_num"), "room_num", "left_semi")
             .agg(F.min(F.to_date("check_in")).alias("lo")))
    return first.select(F.explode(F.sequence("lo", F.date_sub(F.lit(as_of.date()), 1))).alias("stay_date"))


def occupancy_by_day(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Occupied rooms and occupancy rate for every day of the stay history."""
    rooms = t.room.count()
    per_day = occupied_room_days(t, as_of).groupBy("stay_date").agg(
        F.count(F.lit(1)).alias("occupied_rooms"))
    return (_date_range(t, as_of).join(per_day, "stay_date", "left")
            .select("stay_date",
                    F.coalesce("occupied_rooms", F.lit(0)).cast("bigint").alias("occupied_rooms"),
                    (F.coalesce("occupied_rooms", F.lit(0)) / F.lit(float(rooms))).alias("occupancy_rate")))


def occupancy_by_type_month(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly occupied and available room-days and occupancy per rate-card type."""
    rooms = priced_rooms(t).select("room_num", "rate_type")
    occupied = (occupied_room_days(t, as_of).join(rooms, "room_num", "inner")
                .groupBy(F.trunc("stay_date", "month").alias("month"), "rate_type")
                .agg(F.count(F.lit(1)).alias("occupied_room_days")))
    # Room counts per rate-card type: at most one row per card entry.
    type_rooms = rooms.groupBy("rate_type").agg(F.count(F.lit(1)).alias("n_rooms")).collect()
    per_type = F.array(*[F.struct(F.lit(r.rate_type).alias("rate_type"),
                                  F.lit(r.n_rooms).alias("n_rooms")) for r in type_rooms])
    month_days = (_date_range(t, as_of).groupBy(F.trunc("stay_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("days")))
    if not type_rooms:
        return month_days.select("month", F.lit(None).cast("string").alias("room_type"),
                                 F.lit(0).cast("bigint").alias("occupied_room_days"),
                                 F.lit(0).cast("bigint").alias("available_room_days"),
                                 F.lit(None).cast("double").alias("occupancy_rate")).limit(0)
    grid = month_days.select("month", "days", F.explode(per_type).alias("t")).select(
        "month", "days", "t.rate_type", "t.n_rooms")
    return (grid.join(occupied, ["month", "rate_type"], "left")
            .select("month", F.col("rate_type").alias("room_type"),
                    F.coalesce("occupied_room_days", F.lit(0)).cast("bigint").alias("occupied_room_days"),
                    (F.col("n_rooms") * F.col("days")).cast("bigint").alias("available_room_days"))
            .withColumn("occupancy_rate",
                        F.col("occupied_room_days") / F.col("available_room_days")))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_BILL = """
WITH b AS (SELECT DISTINCT * FROM booking), s AS (SELECT DISTINCT * FROM room_service),
bill AS (
  SELECT b.booking_id, b.guest_id, b.room_num, t.room_type AS rate_type, b.check_in, b.check_out,
         date_sub('day', b.check_in, b.check_out) + 1 AS billed_days,
         (date_sub('day', b.check_in, b.check_out) + 1) * t.daily_cost AS room_charges,
         coalesce(sum(s.service_cost), 0) AS room_service_charges, b.misc_charges,
         (date_sub('day', b.check_in, b.check_out) + 1) * t.daily_cost
           + coalesce(sum(s.service_cost), 0) + b.misc_charges AS total_charges
  FROM b JOIN room r ON r.room_num = b.room_num
         JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
         LEFT JOIN s ON s.booking_id = b.booking_id
  GROUP BY b.booking_id, b.guest_id, b.room_num, t.room_type, b.check_in, b.check_out,
           t.daily_cost, b.misc_charges),
counted AS (SELECT * FROM bill WHERE total_charges IS NOT NULL
            AND guest_id IN (SELECT guest_id FROM guest))
"""

STAFF_SERVICE_WORKLOAD_SQL = """
SELECT st.staff_id, st.position, st.position IS NOT NULL AS active,
       count(s.service_id) AS services,
       CAST(coalesce(sum(s.service_cost), 0) AS DECIMAL(18,2)) AS service_revenue
FROM staff st LEFT JOIN (SELECT DISTINCT * FROM room_service) s ON s.staff_id = st.staff_id
GROUP BY st.staff_id, st.position
"""

TOP_SERVICE_DESCRIPTIONS_SQL = """
SELECT lower(regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS description,
       count(*) AS services, CAST(coalesce(sum(service_cost), 0) AS DECIMAL(18,2)) AS total_cost
FROM (SELECT DISTINCT * FROM room_service)
GROUP BY 1 ORDER BY services DESC, description LIMIT 10
"""

SERVICE_MIX_BY_POSITION_SQL = """
WITH s AS (SELECT DISTINCT * FROM room_service),
st AS (SELECT staff_id, lower(regexp_replace(position, '^\\s+|\\s+$', '', 'g')) AS position FROM staff)
SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM staff x WHERE x.staff_id = s.staff_id) THEN 'unknown'
            WHEN st.position IS NULL THEN 'former' ELSE 'active' END AS staff_status,
       st.position,
       lower(regexp_replace(s.description, '^\\s+|\\s+$', '', 'g')) AS description,
       count(*) AS services, count(DISTINCT s.staff_id) AS staff_members,
       CAST(coalesce(sum(s.service_cost), 0) AS DECIMAL(18,2)) AS service_revenue
FROM s LEFT JOIN st ON st.staff_id = s.staff_id
GROUP BY 1, 2, 3
"""

DAILY_ARRIVALS_DEPARTURES_SQL = """
WITH b AS (SELECT DISTINCT * FROM booking),
d AS (SELECT CAST(check_in AS DATE) AS stay_date FROM b
      UNION SELECT CAST(check_out AS DATE) FROM b WHERE check_out IS NOT NULL)
SELECT d.stay_date,
       (SELECT count(*) FROM b WHERE CAST(b.check_in AS DATE) = d.stay_date) AS arrivals,
       (SELECT count(*) FROM b WHERE CAST(b.check_out AS DATE) = d.stay_date) AS departures
FROM d
"""

REPEAT_GUESTS_SQL = """
SELECT b.guest_id, count(*) AS bookings, min(check_in) AS first_check_in, max(check_in) AS last_check_in,
       count(*) FILTER (WHERE check_out IS NULL) AS open_bookings
FROM (SELECT DISTINCT * FROM booking) b JOIN guest g ON g.guest_id = b.guest_id
GROUP BY b.guest_id HAVING count(*) >= 2
"""

GUEST_STAY_HISTORY_SQL = """
SELECT b.guest_id,
       list({'booking_id': booking_id, 'room_num': room_num, 'check_in': check_in, 'check_out': check_out}
            ORDER BY check_in, booking_id) AS stays
FROM (SELECT DISTINCT * FROM booking) b JOIN guest g ON g.guest_id = b.guest_id
GROUP BY b.guest_id
"""

LENGTH_OF_STAY_BY_TYPE_SQL = """
SELECT t.room_type, count(*) AS stays,
       avg(date_sub('day', check_in, check_out) + 1) AS avg_billed_days,
       avg(date_sub('second', check_in, check_out) / 3600.0) AS avg_hours,
       max(date_sub('day', check_in, check_out) + 1) AS max_billed_days
FROM (SELECT DISTINCT * FROM booking) b JOIN room r ON r.room_num = b.room_num
JOIN room_type t ON lower(t.room_type) = lower(r.room_type)
WHERE check_out IS NOT NULL AND check_out >= check_in
GROUP BY t.room_type
"""

MONTHLY_REVENUE_TREND_SQL = _BILL + """,
m AS (SELECT CAST(date_trunc('month', check_out) AS DATE) AS month, sum(total_charges) AS revenue
      FROM counted GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT months.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(coalesce(m.revenue, 0)) OVER (ORDER BY months.month) AS DECIMAL(18,2)) AS cumulative_revenue
FROM months LEFT JOIN m USING (month)
"""

TOP_GUESTS_BY_SPEND_SQL = _BILL + """
SELECT CAST(row_number() OVER (ORDER BY sum(c.total_charges) DESC, c.guest_id) AS INTEGER) AS rank,
       c.guest_id, g.fname, g.lname, count(*) AS stays, CAST(sum(c.total_charges) AS DECIMAL(18,2)) AS revenue
FROM counted c JOIN guest g USING (guest_id)
GROUP BY c.guest_id, g.fname, g.lname
ORDER BY revenue DESC, guest_id LIMIT 100
"""

ROOM_REVENUE_RANK_SQL = _BILL + """
SELECT rate_type AS room_type, room_num, CAST(sum(total_charges) AS DECIMAL(18,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY rate_type ORDER BY sum(total_charges) DESC) AS INTEGER) AS rank_in_type
FROM counted GROUP BY rate_type, room_num
"""

REVENUE_COMPONENTS_BY_TYPE_SQL = _BILL + """
SELECT t.room_type,
       CAST(coalesce(sum(c.room_charges), 0) AS DECIMAL(18,2)) AS room_revenue,
       CAST(coalesce(sum(c.room_service_charges), 0) AS DECIMAL(18,2)) AS service_revenue,
       CAST(coalesce(sum(c.misc_charges), 0) AS DECIMAL(18,2)) AS misc_revenue,
       CAST(coalesce(sum(c.total_charges), 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN coalesce(sum(c.total_charges), 0) = 0 THEN NULL
            ELSE CAST(sum(c.room_service_charges) AS DOUBLE) / CAST(sum(c.total_charges) AS DOUBLE) END AS service_share
FROM room_type t LEFT JOIN counted c ON c.rate_type = t.room_type
GROUP BY t.room_type
"""

OVERSTAY_ALERTS_SQL = """
SELECT b.booking_id, b.room_num, b.guest_id, b.check_in, g.fname, g.lname,
       date_sub('day', b.check_in, TIMESTAMP '2026-01-01 00:00:00') AS days_in_house
FROM (SELECT DISTINCT * FROM booking) b LEFT JOIN guest g ON g.guest_id = b.guest_id
WHERE b.check_out IS NULL AND b.check_in < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
"""

ADR_REVPAR_BY_MONTH_SQL = _BILL + """
SELECT CAST(date_trunc('month', check_out) AS DATE) AS month,
       CAST(sum(room_charges) AS DECIMAL(18,2)) AS room_revenue,
       sum(billed_days) AS billed_days,
       CASE WHEN sum(billed_days) = 0 THEN NULL
            ELSE CAST(sum(room_charges) AS DOUBLE) / sum(billed_days) END AS adr,
       CAST(sum(room_charges) AS DOUBLE)
         / ((SELECT count(*) FROM room) * day(last_day(min(check_out)))) AS revpar
FROM bill WHERE room_charges IS NOT NULL GROUP BY 1
"""

_OCCUPIED = """
WITH s AS (
  SELECT b.room_num, b.check_in, coalesce(b.check_out, TIMESTAMP '2026-01-01 00:00:00') AS stay_end
  FROM (SELECT DISTINCT * FROM booking) b
  WHERE b.room_num IN (SELECT room_num FROM room)
    AND coalesce(b.check_out, TIMESTAMP '2026-01-01 00:00:00') > b.check_in),
days AS (SELECT CAST(unnest(generate_series(CAST(min(check_in) AS DATE), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d FROM s),
occ AS (SELECT DISTINCT days.d, s.room_num FROM days JOIN s
        ON s.check_in < days.d + INTERVAL 1 DAY AND s.stay_end > days.d)
"""

OCCUPANCY_BY_DAY_SQL = _OCCUPIED + """
SELECT days.d AS stay_date, count(occ.room_num) AS occupied_rooms,
       count(occ.room_num) / (SELECT count(*) FROM room) AS occupancy_rate
FROM days LEFT JOIN occ ON occ.d = days.d GROUP BY days.d
"""

OCCUPANCY_BY_TYPE_MONTH_SQL = _OCCUPIED + """,
rt AS (SELECT r.room_num, t.room_type FROM room r JOIN room_type t ON lower(t.room_type) = lower(r.room_type)),
md AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_days FROM days GROUP BY 1),
tr AS (SELECT room_type, count(*) AS n_rooms FROM rt GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', occ.d) AS DATE) AS month, rt.room_type, count(*) AS occupied
      FROM occ JOIN rt USING (room_num) GROUP BY 1, 2)
SELECT md.month, tr.room_type, coalesce(o.occupied, 0) AS occupied_room_days,
       tr.n_rooms * md.n_days AS available_room_days,
       coalesce(o.occupied, 0) / (tr.n_rooms * md.n_days) AS occupancy_rate
FROM md CROSS JOIN tr LEFT JOIN o ON o.month = md.month AND o.room_type = tr.room_type
"""
