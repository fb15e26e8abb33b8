"""Live jobs over the front-desk command stream.

Every job takes each ``seq`` once, whatever the order in which its files
arrive: the seqs seen stay in the state store, without a time limit, since a
limit would also drop late commands that were never seen. Only the hourly
windows have a watermark, which closes them. Rows without a ``seq`` are
heartbeats: they move event time forward (closing windows) but are never
counted.

``stream_desk_commands`` applies the log in the order in which the desk
received it, by the same replay as the batch job. Commands may be delivered in
any order, so each micro-batch is added to a landed log first; then the rooms
that it touches, with all rooms and stays linked to them, are replayed from
the snapshot, and their rows replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import elapsed_seconds, event_time, wall_clock
from stayledger.operators.replay import LATE, replay
from stayledger.operators.reports import billing
from stayledger.sources.tables import Tables, load_unique
from stayledger.streaming.changes import BASE, current_rows, delivered, write_rows
from stayledger.streaming.sources import log_stream, run_available

DESK_COLUMNS = ["seq", "ts", "received_at", "op", "room_num", "guest_id", "booking_id",
                "staff_id", "description", "amount"]


def deduplicated(stream: DataFrame) -> DataFrame:
    """Commands once per seq; heartbeats (NULL seq) are dropped."""
    return stream.where(F.col("seq").isNotNull()).dropDuplicates(["seq"])


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    query = (df.writeStream.format("parquet").outputMode(mode)
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)


def stream_clean_commands(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> str:
    """Land the raw command stream as a clean table with each seq once.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so a restart neither repeats nor loses a seq.
    """
    stream = log_stream(spark, "desk_command", source, max_files_per_trigger)
    _start(deduplicated(stream).select(*DESK_COLUMNS), sink, checkpoint)
    return sink


def stream_late_commands(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         limit_minutes: int = 10,
                         max_files_per_trigger: int | None = None) -> str:
    """Report commands that arrived more than ``limit_minutes`` after issue."""
    stream = deduplicated(log_stream(spark, "desk_command", source, max_files_per_trigger))
    late = (stream.where(F.col("received_at") > F.col("ts") + F.make_dt_interval(mins=F.lit(limit_minutes)))
            .select("seq", "op", "ts", "received_at",
                    elapsed_seconds("ts", "received_at").alias("delay_seconds")))
    _start(late, sink, checkpoint)
    return sink


def stream_hourly_desk_activity(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                lateness: str = "24 hours",
                                max_files_per_trigger: int | None = None, heartbeats: str | None = None) -> str:
    """Commands per clock hour of issue time and operation.

    Event time is ``ts`` with a ``lateness`` watermark: a command arriving up
    to that long after issue is still counted, and each hour's row is
    appended once, when the watermark passes the end of the hour. Heartbeats
    may come in the log itself or in files of a folder of their own,
    ``heartbeats``. They are ignored after the aggregate only, since the
    optimizer may push a filter below the watermark.
    """
    stream = log_stream(spark, "desk_command", source, max_files_per_trigger)
    if heartbeats:
        stream = stream.unionByName(log_stream(spark, "desk_command", heartbeats))
    stream = stream.withColumn("_event", event_time("ts")).withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["seq"])
    counts = (stream.groupBy(F.window("_event", "1 hour"), "op")
              .agg(F.count("seq").alias("commands"))
              .where(F.col("commands") > 0)
              .select(wall_clock("window.start").alias("window_start"), "op", "commands"))
    _start(counts, sink, checkpoint)
    return sink


def stream_service_totals_by_staff(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                   max_files_per_trigger: int | None = None) -> str:
    """Running count and amount of service commands per staff member.

    Totals live in the state store; every micro-batch writes the rows it
    changed.
    :func:`current_service_totals` reads the latest total per staff id. The
    aggregate is partial per task, so the hot staff id costs one row per
    task in the shuffle.
    """
    stream = deduplicated(log_stream(spark, "desk_command", source, max_files_per_trigger))
    totals = (stream.where((F.col("op") == "service") & F.col("staff_id").isNotNull())
              .groupBy("staff_id")
              .agg(F.count(F.lit(1)).alias("commands"),
                   F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).alias("amount_total")))

    query = (totals.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_rows(batch, sink, "totals", n) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return sink


def current_service_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest running totals per staff id written by the totals stream."""
    if delivered(spark, sink, "totals") is None:
        return spark.createDataFrame([], "staff_id long, commands long, amount_total decimal(20,2)")
    return current_rows(spark, sink, "totals", "staff_id").withColumn("amount_total", F.col("amount_total").cast("decimal(20,2)"))


# Live replay ---------------------------------------------------------------

LIVE_TABLES = {"outcomes": "seq", "booking": "booking_id", "room": "room_num", "billing": "booking_id"}


def late_commands(commands: DataFrame) -> DataFrame:
    """``commands`` with the status LATE where a higher ``seq`` for the same
    room was received earlier; all commands of a room must be there."""
    # Commands without a room are never late; each is a window of its own.
    alone = F.when(F.col("room_num").isNull(), F.col("seq"))
    before = Window.partitionBy("room_num", alone).orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return commands.withColumn("status", F.when(F.col("seq") < F.max("seq").over(before), F.lit(LATE)))


def linked_to(t: Tables, log: DataFrame, delivery: int) -> tuple[DataFrame, DataFrame]:
    """(rooms, bookings) that the commands of a delivery touch, directly or
    through the rooms of stays and the stays of rooms named in the log."""
    named = log.where("booking_id is not null").select("booking_id").distinct()
    links = log.select("room_num", "booking_id").union(t.booking.join(named, "booking_id", "left_semi").select("room_num", "booking_id")).distinct().checkpoint()
    if not log.where(F.col("delivery") != delivery).limit(1).count():  # a first delivery touches all that its log links
        return tuple(links.where(F.col(c).isNotNull()).select(c).distinct() for c in ("room_num", "booking_id"))
    new = log.where(F.col("delivery") == delivery)
    found = {c: new.where(F.col(c).isNotNull()).select(c).distinct() for c in ("room_num", "booking_id")}
    size = -1
    while True:
        near = [links.join(found[c], c, "left_semi").select("room_num", "booking_id") for c in found]
        near = near[0].union(near[1]).distinct().checkpoint()
        found = {c: near.where(F.col(c).isNotNull()).select(c).distinct() for c in found}
        before, size = size, near.count()
        if size == before:
            return found["room_num"], found["booking_id"]


def stream_desk_commands(spark: SparkSession, snapshot: str, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> str:
    """Apply the desk stream in arrival order (received_at, then seq),
    whatever the order in which its files come.

    ``snapshot`` holds the starting stay tables. After each micro-batch,
    :func:`live_table` gives the outcome of every command taken so far and the
    booking, room and billing tables as they stand. A micro-batch replays and
    writes only the rooms it touches and what is linked to them.
    """
    stream = deduplicated(log_stream(spark, "desk_command", source, max_files_per_trigger)).select(*DESK_COLUMNS)

    t = load_unique(spark, snapshot, logs=False)

    def apply_batch(batch: DataFrame, n: int) -> None:
        if n == 0:
            for name, rows in (("booking", t.booking), ("room", t.room), ("billing", billing(t))):
                write_rows(rows.withColumn("gone", F.lit(False)), out, name, BASE)
        write_rows(batch, out, "commands", n)
        log = delivered(spark, out, "commands")
        rooms, bookings = linked_to(t, log, n)
        touched = (log.join(rooms.withColumn("_room", F.lit(True)), "room_num", "left")
                   .join(bookings.withColumn("_stay", F.lit(True)), "booking_id", "left")
                   .where(F.col("_room") | F.col("_stay") | (F.col("delivery") == n)))
        result = replay(t, late_commands(touched.select(*DESK_COLUMNS)).checkpoint(), arrival="received_at")
        write_rows(result.outcomes.select("seq", "op", "booking_id", "status"), out, "outcomes", n)
        write_rows(result.room.join(rooms, "room_num", "left_semi").withColumn("gone", F.lit(False)), out, "room", n)
        # A stay that is no longer there ends the row that an earlier delivery wrote.
        stays = write_rows(bookings.join(result.booking, "booking_id", "left").withColumn("gone", F.col("check_in").isNull())
                           .select(*t.booking.columns, "gone"), out, "booking", n)
        services = result.room_service.join(bookings, "booking_id", "left_semi")
        bills = billing(t.with_(booking=stays.where("not gone").drop("gone"), room_service=services))
        write_rows(bookings.join(bills, "booking_id", "left").withColumn("gone", F.col("room_service_charges").isNull()), out, "billing", n)

    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return out


def live_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of a live desk job (one of ``LIVE_TABLES``) after its latest micro-batch."""
    return current_rows(spark, out, name, LIVE_TABLES[name])
