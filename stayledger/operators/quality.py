"""Room status and stay consistency checks.

Room status is derived from open stays: a room is occupied when at least one
booking naming it has no check-out. The stored trigger of the original
schema did the inverse; :func:`refresh_room_status` offers that literal
behaviour behind ``as_written=True``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.expressions import elapsed_seconds, ntz
from stayledger.operators.analytics import DEFAULT_AS_OF, stay_spans
from stayledger.sources.tables import Tables


def open_rooms(t: Tables) -> DataFrame:
    """Distinct room numbers holding an open stay (one shuffle on room_num)."""
    return (t.booking_where(F.col("check_out").isNull() & F.col("room_num").isNotNull())
            .select("room_num").distinct().withColumn("has_open", F.lit(True)))


def derived_status(t: Tables) -> DataFrame:
    """Every room with its stored status and the status its open stays imply."""
    return (t.room.join(open_rooms(t), "room_num", "left")
            .withColumn("derived_status", F.coalesce("has_open", F.lit(False)))
            .drop("has_open"))


def refresh_room_status(t: Tables, as_written: bool = False) -> DataFrame:
    """Recompute every room's status from open stays.

    With ``as_written`` the result is the stored trigger's literal outcome:
    rooms with an open stay are marked empty and all others occupied.
    """
    d = derived_status(t)
    status = ~F.col("derived_status") if as_written else F.col("derived_status")
    return d.select("room_num", "room_type", status.alias("room_status"))


def room_status_drift(t: Tables) -> DataFrame:
    """Rooms whose stored flag is NULL or disagrees with their open stays."""
    d = derived_status(t)
    return (d.where(F.col("room_status").isNull() | (F.col("room_status") != F.col("derived_status")))
            .select("room_num", F.col("room_status").alias("stored_status"), "derived_status"))


def double_booked_rooms(t: Tables) -> DataFrame:
    """Rooms holding two or more open stays at once."""
    return (t.booking_where(F.col("check_out").isNull() & F.col("room_num").isNotNull())
            .groupBy("room_num")
            .agg(F.count(F.lit(1)).alias("open_bookings"),
                 F.min("check_in").alias("first_check_in"),
                 F.array_sort(F.collect_list("booking_id")).alias("booking_ids"))
            .where(F.col("open_bookings") >= 2))


def misc_charge_anomalies(t: Tables) -> DataFrame:
    """Stays whose miscellaneous charges are NULL or negative."""
    m = F.col("misc_charges")
    return (t.booking_where(m.isNull() | (m < 0))
            .select("booking_id", "misc_charges",
                    F.col("check_out").isNull().alias("is_open"),
                    F.when(m.isNull(), F.lit("null")).otherwise(F.lit("negative")).alias("issue")))


def overlapping_stays(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF,
                      bucket_days: int = 7) -> DataFrame:
    """Pairs of stays in one room whose [check_in, end) spans overlap.

    A bucketed range join: every stay is listed once per ``bucket_days``
    window of time it touches, and pairs are joined on (room, bucket). A pair
    is kept only in the bucket where its overlap begins, so it appears once.
    Candidates are bounded by the stays present in a room during one bucket,
    never by all stays of a room.
    """
    width = bucket_days * 86400
    origin = ntz(datetime.datetime(2000, 1, 1))

    def bucket(c):
        return F.floor(elapsed_seconds(origin, c) / F.lit(width)).cast("bigint")

    spans = stay_spans(t, as_of).where(F.col("room_num").isNotNull())
    listed = spans.select(
        "booking_id", "room_num", "check_in", "stay_end",
        F.explode(F.sequence(bucket(F.col("check_in")),
                             bucket(F.col("stay_end") - F.expr("INTERVAL 1 MICROSECOND")))).alias("bucket"))
    a = listed.alias("a")
    b = listed.alias("b")
    start = F.greatest(F.col("a.check_in"), F.col("b.check_in"))
    end = F.least(F.col("a.stay_end"), F.col("b.stay_end"))
    pairs = a.join(b, (F.col("a.room_num") == F.col("b.room_num"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.booking_id") < F.col("b.booking_id")), "inner")
    return (pairs.where((start < end) & (bucket(start) == F.col("a.bucket")))
            .select(F.col("a.room_num").alias("room_num"),
                    F.col("a.booking_id").alias("booking_a"),
                    F.col("b.booking_id").alias("booking_b"),
                    elapsed_seconds(start, end).alias("overlap_seconds")))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_OPEN = "(SELECT DISTINCT room_num FROM booking WHERE check_out IS NULL AND room_num IS NOT NULL)"

REFRESH_ROOM_STATUS_SQL = f"""
SELECT r.room_num, r.room_type, o.room_num IS NOT NULL AS room_status
FROM room r LEFT JOIN {_OPEN} o ON o.room_num = r.room_num
"""

REFRESH_ROOM_STATUS_AS_WRITTEN_SQL = f"""
SELECT r.room_num, r.room_type, o.room_num IS NULL AS room_status
FROM room r LEFT JOIN {_OPEN} o ON o.room_num = r.room_num
"""

ROOM_STATUS_DRIFT_SQL = f"""
SELECT r.room_num, r.room_status AS stored_status, o.room_num IS NOT NULL AS derived_status
FROM room r LEFT JOIN {_OPEN} o ON o.room_num = r.room_num
WHERE r.room_status IS DISTINCT FROM (o.room_num IS NOT NULL)
"""

DOUBLE_BOOKED_ROOMS_SQL = """
SELECT room_num, count(*) AS open_bookings, min(check_in) AS first_check_in,
       list(booking_id ORDER BY booking_id) AS booking_ids
FROM (SELECT DISTINCT * FROM booking) WHERE check_out IS NULL AND room_num IS NOT NULL
GROUP BY room_num HAVING count(*) >= 2
"""

MISC_CHARGE_ANOMALIES_SQL = """
SELECT booking_id, misc_charges, check_out IS NULL AS is_open,
       CASE WHEN misc_charges IS NULL THEN 'null' ELSE 'negative' END AS issue
FROM (SELECT DISTINCT * FROM booking) WHERE misc_charges IS NULL OR misc_charges < 0
"""

OVERLAPPING_STAYS_SQL = """
WITH s AS (SELECT booking_id, room_num, check_in,
                  coalesce(check_out, TIMESTAMP '2026-01-01 00:00:00') AS stay_end
           FROM (SELECT DISTINCT * FROM booking)
           WHERE room_num IS NOT NULL AND coalesce(check_out, TIMESTAMP '2026-01-01 00:00:00') > check_in)
SELECT a.room_num, a.booking_id AS booking_a, b.booking_id AS booking_b,
       date_sub('second', greatest(a.check_in, b.check_in), least(a.stay_end, b.stay_end)) AS overlap_seconds
FROM s a JOIN s b ON a.room_num = b.room_num AND a.booking_id < b.booking_id
 AND a.check_in < b.stay_end AND b.check_in < a.stay_end
"""
