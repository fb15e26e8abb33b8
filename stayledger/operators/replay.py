"""Replay of the front-desk command log against a snapshot.

A log mixes check-ins, check-outs, cancels, services and miscellaneous
charges; each command must see the state left by all earlier ones (a
check-out frees a room for a later check-in, a service blocks a later
cancel). The work is split so that only the inherently sequential part runs
in Python:

1. **Guards that need no state** run as joins: unknown rooms, inactive
   staff, bad descriptions, unknown guests, and commands naming a booking
   that neither the snapshot nor any check-in of the log knows.
2. **Routing.** Every remaining command belongs to a *component*: the rooms
   and room-less bookings linked by shared booking ids (a booking lives in
   one room unless a log re-uses its id after a cancel). Components come
   from label propagation over the (booking, room) edges; in practice every
   room is its own component. Commands of different components never
   interact.
3. **Fold.** Commands and the state rows of the bookings and rooms they touch
   are hash-partitioned by component and sorted by (component, seq). A
   ``mapInArrow`` pass walks each partition in that order, keeping the state
   of one component at a time, and emits an outcome per command plus the
   final state of every touched booking and room. Memory per task is bounded
   by the state of one component's touched bookings, never by the log.
4. **Ids and snapshots.** Accepted services take ids in seq order
   (:func:`~stayledger.operators.ids.assign_ids`); new booking, room and
   service tables are joins of the old ones with the touched rows.

Room status follows the documented meaning: occupied while the room has an
open stay.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stayledger.operators.components import component_labels
from stayledger.operators.constraints import WIDTHS
from stayledger.operators.ids import assign_ids, high_water_mark
from stayledger.operators.reports import priced_rooms, service_totals
from stayledger.functions.expressions import round_whole
from stayledger.sources.schemas import MONEY, SCHEMAS, TOTAL
from stayledger.sources.tables import Tables

OK = "OK"
ROOM_NOT_FOUND = "ROOM_NOT_FOUND"
ROOM_NOT_EMPTY = "ROOM_NOT_EMPTY"
ROOM_STATUS_UNKNOWN = "ROOM_STATUS_UNKNOWN"
GUEST_NOT_FOUND = "GUEST_NOT_FOUND"
INVALID_VALUE = "INVALID_VALUE"
BOOKING_NOT_OPEN = "BOOKING_NOT_OPEN"
BOOKING_NOT_FOUND = "BOOKING_NOT_FOUND"
BOOKING_HAS_SERVICES = "BOOKING_HAS_SERVICES"
STAFF_NOT_ACTIVE = "STAFF_NOT_ACTIVE"
UNKNOWN_OP = "UNKNOWN_OP"
LATE = "LATE"

OPS = ["check_in", "check_out", "cancel", "service", "misc"]
MONEY_LIMIT = Decimal("99999999.99")
CENT = Decimal("0.01")

# Row kinds of the fold input, in the order they are sorted within a component.
ROOM_ROW, BOOKING_ROW, COMMAND_ROW = 0, 1, 2

FOLD_INPUT = StructType([
    StructField("grp_kind", IntegerType()),
    StructField("grp_id", LongType()),
    StructField("row_kind", IntegerType()),
    StructField("arrival", TimestampNTZType()),
    StructField("seq", LongType()),
    StructField("op", StringType()),
    StructField("room_num", LongType()),
    StructField("guest_id", LongType()),
    StructField("booking_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("amount", MONEY),
    StructField("guest_ok", BooleanType()),
    StructField("room_status", BooleanType()),
    StructField("rate", MONEY),
    StructField("open_untouched", LongType()),
    StructField("check_in", TimestampNTZType()),
    StructField("check_out", TimestampNTZType()),
    StructField("misc_charges", MONEY),
    StructField("service_sum", TOTAL),
    StructField("has_services", BooleanType()),
])

FOLD_OUTPUT = StructType([
    StructField("rec", StringType()),
    StructField("seq", LongType()),
    StructField("op", StringType()),
    StructField("status", StringType()),
    StructField("total_charges", TOTAL),
    StructField("misc_after", MONEY),
    StructField("booking_id", LongType()),
    StructField("room_num", LongType()),
    StructField("guest_id", LongType()),
    StructField("check_in", TimestampNTZType()),
    StructField("check_out", TimestampNTZType()),
    StructField("misc_charges", MONEY),
    StructField("deleted", BooleanType()),
    StructField("room_status", BooleanType()),
    StructField("open_change", IntegerType()),
    StructField("empty_change", IntegerType()),
    StructField("late", BooleanType()),
    StructField("billed_total", TOTAL),
])

OUTCOME_COLUMNS = ["seq", "op", "booking_id", "status", "service_id", "total_charges"]


def whole_days(start: datetime.datetime, end: datetime.datetime) -> int:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    us = (end - start) // datetime.timedelta(microseconds=1)
    days = abs(us) // 86_400_000_000
    return days if us >= 0 else -days


def _bill_total(b: dict, ts: datetime.datetime):
    if b["rate"] is None or b["misc"] is None:
        return None
    room = (Decimal(whole_days(b["check_in"], ts) + 1) * b["rate"]).quantize(CENT)
    return (room + b["svc"] + b["misc"]).quantize(CENT)


def _set_status(room: dict, occupied: bool) -> int:
    """Set a room's status; return the change in the number of empty rooms."""
    was, room["status"] = room["status"], occupied
    return (occupied is False) - (was is False)


def _apply(r: dict, rooms: dict, books: dict) -> dict:
    """Apply one command to one component's state; return its outcome row."""
    op, bid = r["op"], r["booking_id"]
    out = {"rec": "O", "seq": r["seq"], "op": op, "booking_id": bid, "status": OK}
    b = books.get(bid) if bid is not None else None
    if b is not None and b["deleted"]:
        b = None
    if op == "check_in":
        room = rooms[r["room_num"]]
        if room["status"] is True:
            out["status"] = ROOM_NOT_EMPTY
        elif room["status"] is None:
            out["status"] = ROOM_STATUS_UNKNOWN
        elif not r["guest_ok"]:
            out["status"] = GUEST_NOT_FOUND
        elif bid is None or b is not None:
            out["status"] = INVALID_VALUE
        else:
            books[bid] = {"room": r["room_num"], "guest": r["guest_id"], "check_in": r["ts"],
                          "check_out": None, "misc": Decimal("0.00"), "svc": r["service_sum"] or Decimal("0.00"),
                          "has_svc": bool(r["has_services"]), "rate": room["rate"], "deleted": False}
            room["status"] = True
            room["open"] += 1
            out |= {"room_num": r["room_num"], "open_change": 1, "empty_change": -1}
    elif op == "check_out":
        if b is None or b["check_out"] is not None:
            out["status"] = BOOKING_NOT_OPEN
        else:
            b["check_out"] = r["ts"]
            out |= {"room_num": b["room"], "open_change": -1}
            room = rooms.get(b["room"])
            if room is not None:
                room["open"] -= 1
                out["empty_change"] = _set_status(room, room["open"] > 0)
            out["total_charges"] = _bill_total(b, r["ts"])
    elif op == "cancel":
        if b is None:
            out["status"] = BOOKING_NOT_FOUND
        elif b["has_svc"]:
            out["status"] = BOOKING_HAS_SERVICES
        else:
            b["deleted"] = True
            if b["check_out"] is None:
                out |= {"room_num": b["room"], "open_change": -1}
            room = rooms.get(b["room"])
            if b["check_out"] is None and room is not None:
                room["open"] -= 1
                out["empty_change"] = _set_status(room, False)
    elif op == "service":
        if b is None:
            out["status"] = BOOKING_NOT_FOUND
        else:
            if b["check_out"] is not None:
                out |= {"late": True, "billed_total": _bill_total(b, b["check_out"])}
            b["has_svc"] = True
            if r["amount"] is not None:
                b["svc"] = b["svc"] + r["amount"]
    elif op == "misc":
        if b is None or b["check_out"] is not None:
            out["status"] = BOOKING_NOT_OPEN
        else:
            if b["misc"] is not None and r["amount"] is not None:
                b["misc"] = b["misc"] + r["amount"]
                if abs(b["misc"]) > MONEY_LIMIT:
                    raise ArithmeticError(f"misc charges of booking {bid} leave decimal(10,2)")
            else:
                b["misc"] = None
            out["misc_after"] = b["misc"]
    else:
        out["status"] = UNKNOWN_OP
    return out


def _final_rows(rooms: dict, books: dict) -> list[dict]:
    rows = [{"rec": "B", "booking_id": k, "room_num": b["room"], "guest_id": b["guest"],
             "check_in": b["check_in"], "check_out": b["check_out"], "misc_charges": b["misc"],
             "deleted": b["deleted"]} for k, b in books.items()]
    rows += [{"rec": "R", "room_num": k, "room_status": r["status"]} for k, r in rooms.items()]
    return rows


def _values(column: pa.Array) -> list:
    """The values of a column as Python objects; only known ones are converted."""
    known = column.drop_null() if column.null_count else column
    plain = pa.types.is_integer(column.type) or pa.types.is_timestamp(column.type)
    values = known.to_numpy(zero_copy_only=False).tolist() if plain else known.to_pylist()
    if not column.null_count:
        return values
    following = iter(values)
    return [next(following) if valid else None for valid in column.is_valid().to_numpy(zero_copy_only=False).tolist()]


def fold_partitions(batches):
    """Walk one partition sorted by (component, row kind, arrival, seq)."""
    out_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in FOLD_OUTPUT.fields])
    current, rooms, books, out = None, {}, {}, []
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_values, batch.columns)):
            r = dict(zip(names, values))
            g = (r["grp_kind"], r["grp_id"])
            if g != current:
                if current is not None:
                    out.extend(_final_rows(rooms, books))
                current, rooms, books = g, {}, {}
            kind = r["row_kind"]
            if kind == ROOM_ROW:
                rooms[r["room_num"]] = {"status": r["room_status"], "rate": r["rate"],
                                        "open": r["open_untouched"] or 0}
            elif kind == BOOKING_ROW:
                books[r["booking_id"]] = {
                    "room": r["room_num"], "guest": r["guest_id"], "check_in": r["check_in"],
                    "check_out": r["check_out"], "misc": r["misc_charges"],
                    "svc": r["service_sum"] if r["service_sum"] is not None else Decimal("0.00"),
                    "has_svc": bool(r["has_services"]), "rate": r["rate"], "deleted": False}
                if r["check_out"] is None and r["room_num"] in rooms:
                    rooms[r["room_num"]]["open"] += 1
            else:
                out.append(_apply(r, rooms, books))
        if len(out) >= 8192:
            yield pa.RecordBatch.from_pylist(out, schema=out_schema)
            out = []
    if current is not None:
        out.extend(_final_rows(rooms, books))
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=out_schema)


def _arrow_type(t):
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, BooleanType):
        return pa.bool_()
    if isinstance(t, DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, TimestampNTZType):
        return pa.timestamp("us")
    raise TypeError(t)


@dataclass(frozen=True)
class ReplayResult:
    """Outcome per command and the new stay tables.

    ``events`` tells what accepted commands did to a stay: (seq, room_num,
    open_change, empty_change, late, billed_total). ``open_change`` is +1 where a
    stay opened in the room and -1 where an open one ended; ``empty_change`` is +1
    where the room's status became empty and -1 where it ceased to be; ``late`` marks services of a
    closed stay, and ``billed_total`` is the stay's bill just before them.
    """

    outcomes: DataFrame
    booking: DataFrame
    room: DataFrame
    room_service: DataFrame
    misc_after: DataFrame
    events: DataFrame


def room_node(c: str):
    """Component node of a room; room-less bookings use kind 1 and their id."""
    return F.struct(F.lit(0).alias("kind"), F.col(c).alias("id"))


def _settle(df: DataFrame, status) -> DataFrame:
    return df.select("seq", "op", "booking_id", status.alias("status"), F.lit(None).cast(TOTAL).alias("total_charges"))


def replay(t: Tables, commands: DataFrame, arrival: str | None = None,
           partitions: int | None = None) -> ReplayResult:
    """Apply ``commands`` (each seq once) to the snapshot ``t`` in seq order,
    or in (``arrival``, seq) order when an arrival column is named.

    Commands whose ``status`` column is already set (for example ``LATE``)
    pass through unchanged and change nothing.
    """
    spark = commands.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "status" not in commands.columns:
        commands = commands.withColumn("status", F.lit(None).cast("string"))
    preset = commands.where(F.col("status").isNotNull())
    cmds = commands.where(F.col("status").isNull()).drop("status")
    arrival_col = F.col(arrival) if arrival else F.lit(None).cast("timestamp_ntz")
    cmds = cmds.withColumn("arrival", arrival_col)

    rooms = (t.room.join(priced_rooms(t).select("room_num", F.col("daily_cost").alias("rate")),
                         "room_num", "left")
             .select("room_num", "room_status", "rate"))
    guests = t.guest.select("guest_id", F.lit(True).alias("_guest"))
    staff = t.staff.select("staff_id", F.col("position").isNotNull().alias("_active"))

    is_in = F.col("op") == "check_in"
    checkins = (cmds.where(is_in)
                .join(rooms.select("room_num", F.lit(True).alias("_room")), "room_num", "left")
                .join(guests, "guest_id", "left")
                .withColumn("guest_ok", F.col("guest_id").isNull() | F.col("_guest").isNotNull()))
    services = (cmds.where(F.col("op") == "service")
                .join(staff, "staff_id", "left")
                .withColumn("_desc_ok", F.col("description").isNotNull()
                            & (F.length("description") <= WIDTHS["description"])))
    others = cmds.where(F.col("op").isin("check_out", "cancel", "misc"))
    unknown = cmds.where(~F.col("op").isin(OPS) | F.col("op").isNull())

    # Bookings the log touches: the snapshot rows it names and the ids check-ins open.
    named = cmds.where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
    stays = t.booking.join(named.withColumn("_named", F.lit(True)), "booking_id", "left").checkpoint()
    touched = stays.where("_named").select(*t.booking.columns)
    snap_edges = touched.select(
        "booking_id",
        F.when(F.col("room_num").isNotNull(), room_node("room_num"))
        .otherwise(F.struct(F.lit(1).alias("kind"), F.col("booking_id").alias("id"))).alias("node"))
    in_edges = (checkins.where(F.col("_room") & F.col("booking_id").isNotNull())
                .select("booking_id", room_node("room_num").alias("node")))
    edges = snap_edges.unionByName(in_edges)
    labels = component_labels(edges, "node", "booking_id")
    booking_group = (edges.join(labels, "node").select("booking_id", F.col("label").alias("grp"))
                     .dropDuplicates(["booking_id"]))
    booking_group = booking_group.checkpoint()
    node_group = labels.select(F.col("node").alias("_n"), F.col("label").alias("grp"))

    # Guards that need no state.
    settled = [
        _settle(checkins.where(F.col("_room").isNull()), F.lit(ROOM_NOT_FOUND)),
        _settle(services.where(~F.coalesce("_active", F.lit(False))), F.lit(STAFF_NOT_ACTIVE)),
        _settle(services.where(F.col("_active") & ~F.col("_desc_ok")), F.lit(INVALID_VALUE)),
        _settle(unknown, F.lit(UNKNOWN_OP)),
    ]
    svc_ok = services.where(F.col("_active") & F.col("_desc_ok"))
    settled.append(_settle(svc_ok.where(F.col("booking_id").isNull()), F.lit(OK)))
    routed_svc = svc_ok.where(F.col("booking_id").isNotNull()).join(booking_group, "booking_id", "left")
    routed_oth = others.join(booking_group, "booking_id", "left")
    settled.append(_settle(routed_svc.where(F.col("grp").isNull()), F.lit(BOOKING_NOT_FOUND)))
    settled.append(_settle(routed_oth.where(F.col("grp").isNull()),
                           F.when(F.col("op") == "cancel", F.lit(BOOKING_NOT_FOUND))
                           .otherwise(F.lit(BOOKING_NOT_OPEN))))

    # Service rows may name a booking before it exists; its stay takes them over.
    totals = service_totals(t.with_(room_service=t.room_service.join(named, "booking_id", "left_semi")))
    totals = totals.select("booking_id", F.col("service_sum").cast(TOTAL).alias("service_sum"),
                           F.col("service_rows").isNotNull().alias("has_services")).checkpoint()
    routed_in = (checkins.where(F.col("_room").isNotNull()).join(totals, "booking_id", "left")
                 .withColumn("_n", room_node("room_num"))
                 .join(node_group, "_n", "left")
                 .withColumn("grp", F.coalesce("grp", "_n")).drop("_n"))

    def command_rows(df, amount, guest_ok):
        if "service_sum" not in df.columns:
            df = df.withColumns({"service_sum": F.lit(None).cast(TOTAL), "has_services": F.lit(None).cast("boolean")})
        return df.select(
            "service_sum", "has_services",
            F.col("grp.kind").alias("grp_kind"), F.col("grp.id").alias("grp_id"),
            F.lit(COMMAND_ROW).alias("row_kind"), "arrival", "seq", "op", "room_num", "guest_id",
            "booking_id", "ts", amount.cast(MONEY).alias("amount"), guest_ok.alias("guest_ok"))

    command_part = reduce(DataFrame.unionByName, [
        command_rows(routed_in, F.lit(None), F.col("guest_ok")),
        command_rows(routed_svc.where(F.col("grp").isNotNull()), round_whole("amount"), F.lit(None)),
        command_rows(routed_oth.where(F.col("grp").isNotNull()), F.col("amount"), F.lit(None)),
    ])

    # State rows: every room that is a node of a component, and every touched booking.
    open_untouched = (t.booking_where(F.col("check_out").isNull() & F.col("room_num").isNotNull())
                      .join(named, "booking_id", "left_anti")
                      .groupBy("room_num").agg(F.count(F.lit(1)).alias("open_untouched")))
    room_nodes = node_group.where(F.col("_n.kind") == 0).select(F.col("_n.id").alias("room_num"), "grp")
    in_rooms = routed_in.select("room_num", "grp")
    room_part = (room_nodes.unionByName(in_rooms).dropDuplicates(["room_num"])
                 .join(rooms, "room_num", "inner")
                 .join(open_untouched, "room_num", "left")
                 .select(F.col("grp.kind").alias("grp_kind"), F.col("grp.id").alias("grp_id"),
                         F.lit(ROOM_ROW).alias("row_kind"), "room_num", "room_status", "rate",
                         "open_untouched"))
    booking_part = (touched.join(booking_group, "booking_id")
                    .join(totals, "booking_id", "left")
                    .join(rooms.select("room_num", "rate"), "room_num", "left")
                    .select(F.col("grp.kind").alias("grp_kind"), F.col("grp.id").alias("grp_id"),
                            F.lit(BOOKING_ROW).alias("row_kind"), "booking_id", "room_num", "guest_id",
                            "check_in", "check_out", "misc_charges",
                            "service_sum", "has_services", "rate"))
    fold_input = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                        [room_part, booking_part, command_part])
    fold_input = fold_input.select(*[F.col(f.name).cast(f.dataType) for f in FOLD_INPUT.fields])
    folded = (fold_input.repartition(partitions, "grp_kind", "grp_id")
              .sortWithinPartitions("grp_kind", "grp_id", "row_kind", "arrival", "seq")
              .mapInArrow(fold_partitions, FOLD_OUTPUT))
    folded = folded.checkpoint()

    # Saved once: the new service ids need them twice.
    outcomes = reduce(DataFrame.unionByName, settled + [
        folded.where(F.col("rec") == "O").select("seq", "op", "booking_id", "status", "total_charges")]).checkpoint()

    # Accepted services take ids in seq order.
    served = F.col("op").eqNullSafe("service") & F.col("status").eqNullSafe(OK)
    accepted = (outcomes.where(served).select("seq")
                .join(cmds.where(F.col("op") == "service").select("seq", "op", "description", "staff_id", "booking_id", "amount"), "seq"))
    accepted = assign_ids(accepted, "seq", high_water_mark(t.room_service, "service_id"), "service_id")
    accepted = accepted.checkpoint()
    new_services = accepted.select("service_id", "description", "staff_id", "booking_id",
                                   round_whole("amount").alias("service_cost"))
    room_service = t.room_service.unionByName(new_services)

    unserved = outcomes.where(~served).unionByName(_settle(preset, F.col("status")))
    outcomes = (unserved.unionByName(accepted.withColumn("status", F.lit(OK)).select("seq", "op", "booking_id", "status", "service_id"), True)
                .select(*OUTCOME_COLUMNS))

    finals = folded.where(F.col("rec") == "B").select(*SCHEMAS["booking"].fieldNames(), "deleted")
    # Every touched stay has a final row.
    booking = (stays.where(F.col("_named").isNull()).select(*t.booking.columns)
               .unionByName(finals.where(~F.col("deleted")).drop("deleted")))
    room_final = folded.where(F.col("rec") == "R").select("room_num", F.col("room_status").alias("_new"))
    room = t.room.join(room_final, "room_num", "left").select(
        "room_num", "room_type", F.coalesce("_new", "room_status").alias("room_status"))
    misc_after = folded.where(F.col("rec") == "O").select("seq", "misc_after")
    events = (folded.where((F.col("rec") == "O") & (F.col("open_change").isNotNull() | F.col("late")))
              .select("seq", "room_num", "open_change", "empty_change", "late", "billed_total"))
    return ReplayResult(outcomes, booking, room, room_service, misc_after, events)
