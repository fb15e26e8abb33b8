"""Declared constraints of the stay tables, checked as data-quality jobs.

Plain Parquet tables enforce no NOT NULL, CHECK, key or reference
constraints, so each one is a job that lists its violations as
``(table_name, key, rule)`` rows. The write operators reuse the same
predicates to reject bad requests.

Each single check packs a table's per-row predicates into one array of failed
rule names and explodes it. The audit takes all row checks of a table and its
key counts from one scan and one grouping by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import digit_length, key_text, type_key
from stayledger.functions.joins import broadcast_if, fits
from stayledger.session import run_folder, shuffles_freed
from stayledger.sources.schemas import KEYS, STAY_TABLES
from stayledger.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "key", "rule"]

# Required (NOT NULL) columns other than the keys.
REQUIRED = {
    "guest": ["email", "fname", "lname", "phone", "gender", "address"],
    "staff": ["email", "fname", "lname", "phone", "gender", "address"],
    "room_type": ["daily_cost"],
    "booking": ["check_in"],
    "room_service": ["description"],
}

# Maximum string lengths, in characters.
WIDTHS = {
    "email": 50, "fname": 50, "lname": 50, "minit": 1, "gender": 1,
    "address": 255, "description": 255, "position": 30, "room_type": 20,
}

ID_COLUMNS = ["guest_id", "staff_id", "booking_id", "service_id"]
MONEY_COLUMNS = ["daily_cost", "misc_charges", "service_cost"]
MONEY_LIMIT = "99999999.99"

PHONE_DIGITS = 10
ROOM_DIGITS = 4

# Child column -> (parent table, parent key); NULL references pass.
REFERENCES = [
    ("room", "room_type", "room_type", "room_type"),
    ("booking", "guest_id", "guest", "guest_id"),
    ("booking", "room_num", "room", "room_num"),
    ("room_service", "staff_id", "staff", "staff_id"),
    ("room_service", "booking_id", "booking", "booking_id"),
]


def _frame(t: Tables, name: str) -> DataFrame:
    return getattr(t, name)


def _rules(df: DataFrame, name: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Explode the failed rules of each row into violation rows."""
    if not checks:
        return None
    failed = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks])
    return (df.select(key_text(KEYS[name]).alias("key"), F.explode(failed).alias("rule"))
            .where(F.col("rule").isNotNull())
            .select(F.lit(name).alias("table_name"), "key", "rule"))


def _union(frames: list[DataFrame]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, frames)


def not_null_predicates(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNull()) for c in columns]


def rule_predicates(name: str, room_digits: int = ROOM_DIGITS) -> list[tuple[str, Column]]:
    """CHECK rules; a NULL value passes (the predicate is not true)."""
    if name in ("guest", "staff"):
        return [("phone_length", digit_length("phone") != PHONE_DIGITS)]
    if name == "room":
        return [("room_num_length", digit_length("room_num") != room_digits)]
    if name == "room_type":
        return [("daily_cost_positive", F.col("daily_cost") <= 0)]
    return []


def domain_predicates(columns: list[str]) -> list[tuple[str, Column]]:
    """Column domains: string widths, unsigned ids and the money range."""
    checks = []
    for c in columns:
        if c in WIDTHS:
            checks.append((f"{c}_domain", F.length(c) > WIDTHS[c]))
        elif c in ID_COLUMNS:
            checks.append((f"{c}_domain", F.col(c) < 0))
        elif c in MONEY_COLUMNS:
            limit = F.lit(MONEY_LIMIT).cast("decimal(12,2)")
            checks.append((f"{c}_domain", (F.col(c) > limit) | (F.col(c) < -limit)))
    return checks


def check_not_null(t: Tables) -> DataFrame:
    """Rows whose required columns are NULL; NULL keys are left to the key check."""
    parts = [_rules(_frame(t, n).where(F.col(KEYS[n]).isNotNull()), n, not_null_predicates(REQUIRED[n]))
             for n in STAY_TABLES if n in REQUIRED]
    return _union(parts).distinct()


def check_rules(t: Tables, room_digits: int = ROOM_DIGITS) -> DataFrame:
    """Ten-digit phones, L-digit room numbers and positive daily rates."""
    parts = [_rules(_frame(t, n), n, rule_predicates(n, room_digits))
             for n in ("guest", "staff", "room", "room_type")]
    return _union(parts).distinct()


def check_domains(t: Tables) -> DataFrame:
    """Values outside their declared column domains."""
    parts = [_rules(_frame(t, n), n, domain_predicates(_frame(t, n).columns)) for n in STAY_TABLES]
    return _union(parts).distinct()


def _key_for_pk(name: str) -> Column:
    k = F.col(KEYS[name])
    return type_key(k) if name == "room_type" else key_text(k)


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values held by two or more rows, and NULL keys (one row per table)."""
    parts = []
    for n in STAY_TABLES:
        counts = (_frame(t, n).groupBy(_key_for_pk(n).alias("key"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(counts.where(F.col("key").isNull() | (F.col("row_count") > 1)).select(
            F.lit(n).alias("table_name"), "key",
            F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("rule"),
            "row_count"))
    return _union(parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose references name no existing parent row.

    The different references are matched first, so that neither a parent named
    by very many rows nor the rows themselves are shuffled; the few that are
    missing then pick their rows.
    """
    spark = t.booking.sparkSession
    folder = run_folder(spark, "missing_parents")
    parts = []
    for child, column, parent, parent_key in REFERENCES:
        c = _frame(t, child)
        if column == "room_type":
            ref, parent_ref = type_key(column), type_key(parent_key)
        else:
            ref, parent_ref = F.col(column), F.col(parent_key)
        refs = c.where(F.col(column).isNotNull()).select(ref.alias("_ref")).distinct()
        missing = refs.join(_frame(t, parent).select(parent_ref.alias("_ref")), "_ref", "left_anti")
        path = f"{folder}/{child}-{column}"
        with shuffles_freed(spark):
            missing.write.parquet(path)
        missing = spark.read.schema(missing.schema).parquet(path)
        dangling = (c.select(F.col(KEYS[child]).alias("_key"), F.col(column).alias("_value"), ref.alias("_ref"))
                    .join(broadcast_if(missing, fits(missing)), "_ref"))
        parts.append(dangling.select(F.lit(child).alias("table_name"), key_text("_key").alias("key"),
                                     F.lit(f"fk_{column}").alias("rule"), key_text("_value").alias("value")))
    return _union(parts).distinct()


def check_delete_restrict(t: Tables, keys: DataFrame) -> DataFrame:
    """Booking deletions that referencing service rows would block.

    ``keys`` holds the booking ids to delete in a ``booking_id`` column.
    """
    wanted = (keys.where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
              .join(t.booking.select("booking_id"), "booking_id", "left_semi"))
    services = (t.room_service.where(F.col("booking_id").isNotNull())
                .groupBy("booking_id").agg(F.count(F.lit(1)).alias("service_rows")))
    return wanted.join(services, "booking_id", "inner")


def cancel_keys(t: Tables) -> DataFrame:
    """Booking ids named by cancel commands in the desk log."""
    return t.desk_command.where(F.col("op") == "cancel").select("booking_id")


def _row_and_key_violations(df: DataFrame, name: str, room_digits: int) -> DataFrame:
    """Everything wrong with a table's rows and keys, from one scan.

    A row's failed rules are bits of a number; the rows of a key are counted
    and their bits combined before the shuffle.
    """
    key = F.col(KEYS[name])
    checks = [(rule, failed & key.isNotNull()) for rule, failed in not_null_predicates(REQUIRED.get(name, []))]
    checks += rule_predicates(name, room_digits) + domain_predicates(df.columns)
    bits = reduce(lambda a, b: a + b, (F.when(failed, F.lit(1 << n)).otherwise(F.lit(0)) for n, (_, failed) in enumerate(checks)))
    keys = df.groupBy(key.alias("_key")).agg(F.bit_or(bits).alias("_failed"), F.count(F.lit(1)).alias("_rows"))
    if name == "room_type":  # names that differ only in case are one key
        keys = keys.withColumn("_rows", F.sum("_rows").over(Window.partitionBy(type_key("_key"))))
    failed = [F.when(F.col("_failed").bitwiseAND(F.lit(1 << n)) != 0, F.struct(key_text("_key").alias("key"), F.lit(rule).alias("rule")))
              for n, (rule, _) in enumerate(checks)]
    of_key = F.when(F.col("_key").isNull(), "null_key").when(F.col("_rows") > 1, "duplicate_key")
    same = type_key("_key") if name == "room_type" else key_text("_key")
    failed.append(F.when(of_key.isNotNull(), F.struct(same.alias("key"), of_key.alias("rule"))))
    return (keys.where((F.col("_failed") != 0) | of_key.isNotNull())
            .select(F.explode(F.array_compact(F.array(*failed))).alias("found"))
            .select(F.lit(name).alias("table_name"), "found.key", "found.rule"))


def audit(t: Tables, room_digits: int = ROOM_DIGITS) -> DataFrame:
    """All violations of all stay tables, each (table_name, key, rule) once."""
    rows = [_row_and_key_violations(_frame(t, n), n, room_digits) for n in STAY_TABLES]
    return _union([*rows, check_foreign_keys(t).select(*VIOLATION_COLUMNS)]).distinct()


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'guest' AS table_name, CAST(guest_id AS VARCHAR) AS key, unnest(list_filter([
    CASE WHEN email IS NULL THEN 'email_not_null' END, CASE WHEN fname IS NULL THEN 'fname_not_null' END,
    CASE WHEN lname IS NULL THEN 'lname_not_null' END, CASE WHEN phone IS NULL THEN 'phone_not_null' END,
    CASE WHEN gender IS NULL THEN 'gender_not_null' END, CASE WHEN address IS NULL THEN 'address_not_null' END],
    lambda x: x IS NOT NULL)) AS rule FROM guest WHERE guest_id IS NOT NULL
  UNION ALL
  SELECT 'staff', CAST(staff_id AS VARCHAR), unnest(list_filter([
    CASE WHEN email IS NULL THEN 'email_not_null' END, CASE WHEN fname IS NULL THEN 'fname_not_null' END,
    CASE WHEN lname IS NULL THEN 'lname_not_null' END, CASE WHEN phone IS NULL THEN 'phone_not_null' END,
    CASE WHEN gender IS NULL THEN 'gender_not_null' END, CASE WHEN address IS NULL THEN 'address_not_null' END],
    lambda x: x IS NOT NULL)) FROM staff WHERE staff_id IS NOT NULL
  UNION ALL
  SELECT 'room_type', room_type, 'daily_cost_not_null' FROM room_type WHERE daily_cost IS NULL AND room_type IS NOT NULL
  UNION ALL
  SELECT 'booking', CAST(booking_id AS VARCHAR), 'check_in_not_null' FROM booking WHERE check_in IS NULL AND booking_id IS NOT NULL
  UNION ALL
  SELECT 'room_service', CAST(service_id AS VARCHAR), 'description_not_null' FROM room_service
  WHERE description IS NULL AND service_id IS NOT NULL)
"""

CHECK_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'guest' AS table_name, CAST(guest_id AS VARCHAR) AS key, 'phone_length' AS rule FROM guest
  WHERE length(CAST(phone AS VARCHAR)) <> 10
  UNION ALL SELECT 'staff', CAST(staff_id AS VARCHAR), 'phone_length' FROM staff
  WHERE length(CAST(phone AS VARCHAR)) <> 10
  UNION ALL SELECT 'room', CAST(room_num AS VARCHAR), 'room_num_length' FROM room
  WHERE length(CAST(room_num AS VARCHAR)) <> 4
  UNION ALL SELECT 'room_type', room_type, 'daily_cost_positive' FROM room_type WHERE daily_cost <= 0)
"""

CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'guest' AS table_name, CAST(guest_id AS VARCHAR) AS key, unnest(list_filter([
    CASE WHEN length(email) > 50 THEN 'email_domain' END, CASE WHEN length(fname) > 50 THEN 'fname_domain' END,
    CASE WHEN length(lname) > 50 THEN 'lname_domain' END, CASE WHEN length(minit) > 1 THEN 'minit_domain' END,
    CASE WHEN length(gender) > 1 THEN 'gender_domain' END, CASE WHEN length(address) > 255 THEN 'address_domain' END,
    CASE WHEN guest_id < 0 THEN 'guest_id_domain' END], lambda x: x IS NOT NULL)) AS rule FROM guest
  UNION ALL
  SELECT 'staff', CAST(staff_id AS VARCHAR), unnest(list_filter([
    CASE WHEN length(email) > 50 THEN 'email_domain' END, CASE WHEN length(fname) > 50 THEN 'fname_domain' END,
    CASE WHEN length(lname) > 50 THEN 'lname_domain' END, CASE WHEN length(minit) > 1 THEN 'minit_domain' END,
    CASE WHEN length(gender) > 1 THEN 'gender_domain' END, CASE WHEN length(address) > 255 THEN 'address_domain' END,
    CASE WHEN length(position) > 30 THEN 'position_domain' END,
    CASE WHEN staff_id < 0 THEN 'staff_id_domain' END], lambda x: x IS NOT NULL)) FROM staff
  UNION ALL
  SELECT 'room_type', room_type, unnest(list_filter([
    CASE WHEN length(room_type) > 20 THEN 'room_type_domain' END,
    CASE WHEN abs(daily_cost) > 99999999.99 THEN 'daily_cost_domain' END], lambda x: x IS NOT NULL)) FROM room_type
  UNION ALL
  SELECT 'room', CAST(room_num AS VARCHAR), 'room_type_domain' FROM room WHERE length(room_type) > 20
  UNION ALL
  SELECT 'booking', CAST(booking_id AS VARCHAR), unnest(list_filter([
    CASE WHEN booking_id < 0 THEN 'booking_id_domain' END, CASE WHEN guest_id < 0 THEN 'guest_id_domain' END,
    CASE WHEN abs(misc_charges) > 99999999.99 THEN 'misc_charges_domain' END], lambda x: x IS NOT NULL)) FROM booking
  UNION ALL
  SELECT 'room_service', CAST(service_id AS VARCHAR), unnest(list_filter([
    CASE WHEN service_id < 0 THEN 'service_id_domain' END, CASE WHEN staff_id < 0 THEN 'staff_id_domain' END,
    CASE WHEN booking_id < 0 THEN 'booking_id_domain' END,
    CASE WHEN length(description) > 255 THEN 'description_domain' END,
    CASE WHEN abs(service_cost) > 99999999.99 THEN 'service_cost_domain' END], lambda x: x IS NOT NULL)) FROM room_service)
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT table_name, key, CASE WHEN key IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, row_count
FROM (
  SELECT 'room_type' AS table_name, lower(room_type) AS key, count(*) AS row_count FROM room_type GROUP BY 2
  UNION ALL SELECT 'room', CAST(room_num AS VARCHAR), count(*) FROM room GROUP BY 2
  UNION ALL SELECT 'guest', CAST(guest_id AS VARCHAR), count(*) FROM guest GROUP BY 2
  UNION ALL SELECT 'staff', CAST(staff_id AS VARCHAR), count(*) FROM staff GROUP BY 2
  UNION ALL SELECT 'booking', CAST(booking_id AS VARCHAR), count(*) FROM booking GROUP BY 2
  UNION ALL SELECT 'room_service', CAST(service_id AS VARCHAR), count(*) FROM room_service GROUP BY 2)
WHERE key IS NULL OR row_count > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'room' AS table_name, CAST(room_num AS VARCHAR) AS key, 'fk_room_type' AS rule, room_type AS value
  FROM room WHERE room_type IS NOT NULL AND lower(room_type) NOT IN (SELECT lower(room_type) FROM room_type
                                                                     WHERE room_type IS NOT NULL)
  UNION ALL SELECT 'booking', CAST(booking_id AS VARCHAR), 'fk_guest_id', CAST(guest_id AS VARCHAR) FROM booking
  WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guest WHERE guest_id IS NOT NULL)
  UNION ALL SELECT 'booking', CAST(booking_id AS VARCHAR), 'fk_room_num', CAST(room_num AS VARCHAR) FROM booking
  WHERE room_num IS NOT NULL AND room_num NOT IN (SELECT room_num FROM room WHERE room_num IS NOT NULL)
  UNION ALL SELECT 'room_service', CAST(service_id AS VARCHAR), 'fk_staff_id', CAST(staff_id AS VARCHAR)
  FROM room_service WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
  UNION ALL SELECT 'room_service', CAST(service_id AS VARCHAR), 'fk_booking_id', CAST(booking_id AS VARCHAR)
  FROM room_service WHERE booking_id IS NOT NULL
   AND booking_id NOT IN (SELECT booking_id FROM booking WHERE booking_id IS NOT NULL))
"""

CHECK_DELETE_RESTRICT_SQL = """
SELECT k.booking_id, count(DISTINCT s.service_id) AS service_rows
FROM (SELECT DISTINCT booking_id FROM desk_command WHERE op = 'cancel' AND booking_id IS NOT NULL) k
JOIN (SELECT DISTINCT * FROM room_service) s ON s.booking_id = k.booking_id
WHERE k.booking_id IN (SELECT booking_id FROM booking)
GROUP BY k.booking_id
"""

AUDIT_SQL = ("SELECT DISTINCT * FROM ((" + CHECK_NOT_NULL_SQL + ") UNION ALL (" + CHECK_RULES_SQL
             + ") UNION ALL (" + CHECK_DOMAINS_SQL + ") UNION ALL (SELECT table_name, key, rule FROM ("
             + CHECK_PRIMARY_KEYS_SQL + ")) UNION ALL (SELECT table_name, key, rule FROM ("
             + CHECK_FOREIGN_KEYS_SQL + ")))")
