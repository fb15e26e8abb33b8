"""Declared schemas of the stay tables and the two request logs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)

_PERSON = [
    StructField("email", StringType()),
    StructField("fname", StringType()),
    StructField("minit", StringType()),
    StructField("lname", StringType()),
    StructField("phone", LongType()),
    StructField("gender", StringType()),
    StructField("bdate", DateType()),
    StructField("address", StringType()),
]

PERSON_COLUMNS = [f.name for f in _PERSON]

ROOM_TYPE = StructType([
    StructField("room_type", StringType()),
    StructField("daily_cost", MONEY),
    StructField("room_capacity", IntegerType()),
])

ROOM = StructType([
    StructField("room_num", LongType()),
    StructField("room_type", StringType()),
    StructField("room_status", BooleanType()),
])

GUEST = StructType([StructField("guest_id", LongType())] + _PERSON)

STAFF = StructType([StructField("staff_id", LongType())] + _PERSON
                   + [StructField("position", StringType())])

BOOKING = StructType([
    StructField("booking_id", LongType()),
    StructField("room_num", LongType()),
    StructField("guest_id", LongType()),
    StructField("check_in", TimestampNTZType()),
    StructField("check_out", TimestampNTZType()),
    StructField("misc_charges", MONEY),
])

ROOM_SERVICE = StructType([
    StructField("service_id", LongType()),
    StructField("description", StringType()),
    StructField("staff_id", LongType()),
    StructField("booking_id", LongType()),
    StructField("service_cost", MONEY),
])

DESK_COMMAND = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("op", StringType()),
    StructField("room_num", LongType()),
    StructField("guest_id", LongType()),
    StructField("booking_id", LongType()),
    StructField("staff_id", LongType()),
    StructField("description", StringType()),
    StructField("amount", MONEY),
])

PROFILE_CHANGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("action", StringType()),
        StructField("guest_id", LongType()),
        StructField("staff_id", LongType()),
    ]
    + _PERSON
    + [StructField("position", StringType())]
)

RATE_HISTORY = StructType([
    StructField("rate_id", LongType()),
    StructField("room_type", StringType()),
    StructField("daily_cost", MONEY),
    StructField("valid_from", TimestampNTZType()),
])

SCHEMAS = {
    "room_type": ROOM_TYPE,
    "room": ROOM,
    "guest": GUEST,
    "staff": STAFF,
    "booking": BOOKING,
    "room_service": ROOM_SERVICE,
    "desk_command": DESK_COMMAND,
    "profile_change": PROFILE_CHANGE,
    "rate_history": RATE_HISTORY,
}

# The key of each table; the two logs are keyed by their issue order.
KEYS = {
    "room_type": "room_type",
    "room": "room_num",
    "guest": "guest_id",
    "staff": "staff_id",
    "booking": "booking_id",
    "room_service": "service_id",
    "desk_command": "seq",
    "profile_change": "seq",
    "rate_history": "rate_id",
}

STAY_TABLES = ["room_type", "room", "guest", "staff", "booking", "room_service"]
