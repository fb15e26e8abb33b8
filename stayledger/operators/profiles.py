"""Guest and staff profile requests: inserts and partial updates.

Applying a profile log one request at a time in ``seq`` order is expressed
without a sequential loop:

* An insert's validity depends only on its own values, so the accepted
  inserts are known up front and take ids above the table's high-water mark
  in ``seq`` order.
* A patch is valid or not on its own values; it then needs its target to
  exist at that moment: in the snapshot, or inserted by an earlier accepted
  insert of the same log.
* The new value of each field is the one from the accepted patch with the
  highest ``seq`` that supplies it (``max_by`` over the non-NULL values),
  else the old value. NULL never overwrites.

Patches to one hot guest are combined map-side, since ``max_by`` is a
partial aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.expressions import digit_length
from stayledger.operators.constraints import PHONE_DIGITS, WIDTHS
from stayledger.operators.ids import assign_ids, high_water_mark
from stayledger.sources.schemas import PERSON_COLUMNS, SCHEMAS
from stayledger.sources.tables import Tables

OK = "OK"
INVALID_VALUE = "INVALID_VALUE"
KEY_NOT_FOUND = "KEY_NOT_FOUND"

REQUIRED_PERSON = ["email", "fname", "lname", "phone", "gender", "address"]
KINDS = {"guest": PERSON_COLUMNS, "staff": PERSON_COLUMNS + ["position"]}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def breaks_rules(fields: list[str], require: bool) -> Column:
    """True when a supplied value breaks the phone or width rules, or, with
    ``require``, when a required value is missing."""
    conds = [digit_length("phone") != PHONE_DIGITS]
    conds += [F.length(c) > WIDTHS[c] for c in fields if c in WIDTHS]
    if require:
        conds += [F.col(c).isNull() for c in REQUIRED_PERSON]
    return _any(conds)


@dataclass(frozen=True)
class ProfileResult:
    guest: DataFrame
    staff: DataFrame
    outcomes: DataFrame


def _apply_kind(table: DataFrame, requests: DataFrame, kind: str):
    """New table and outcomes of one table's inserts and patches."""
    key = f"{kind}_id"
    fields = KINDS[kind]
    inserts = requests.where(F.col("action") == f"insert_{kind}")
    inserts = inserts.withColumn("_ok", ~breaks_rules(fields, require=True))
    accepted = assign_ids(inserts.where("_ok").select("seq", *fields), "seq",
                          high_water_mark(table, key), "_new_id")
    accepted = accepted.checkpoint()
    insert_out = (inserts.join(accepted.select("seq", "_new_id"), "seq", "left")
                  .select("seq", "action",
                          F.when(F.col("_ok"), F.lit(OK)).otherwise(F.lit(INVALID_VALUE)).alias("status"),
                          F.col("_new_id").alias(key)))

    patches = requests.where(F.col("action") == f"patch_{kind}")
    existing = table.select(F.col(key).alias("_target")).distinct().withColumn("_in_table", F.lit(True))
    inserted = accepted.select(F.col("_new_id").alias("_target"), F.col("seq").alias("_ins_seq"))
    checked = (patches.withColumn("_target", F.col(key))
               .join(existing, "_target", "left")
               .join(inserted, "_target", "left"))
    found = F.col("_target").isNotNull() & (
        F.coalesce("_in_table", F.lit(False)) | F.coalesce(F.col("_ins_seq") < F.col("seq"), F.lit(False)))
    status = (F.when(breaks_rules(fields, require=False), F.lit(INVALID_VALUE))
              .when(~found, F.lit(KEY_NOT_FOUND))
              .otherwise(F.lit(OK)))
    checked = checked.withColumn("status", status)
    patch_out = checked.select("seq", "action", "status", F.col(key).alias("_given"))

    latest = (checked.where(F.col("status") == OK).groupBy(F.col(key).alias(key))
              .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_p_{c}")
                     for c in fields]))
    base = table.unionByName(accepted.select(F.col("_new_id").alias(key), *fields),
                             allowMissingColumns=True)
    new_table = (base.join(latest, key, "left")
                 .select(key, *[F.coalesce(f"_p_{c}", c).alias(c) for c in fields]))
    return new_table.select(*SCHEMAS[kind].fieldNames()), insert_out, patch_out


def apply_profile_changes(t: Tables, requests: DataFrame) -> ProfileResult:
    """Apply a profile log (actions insert_/patch_ guest/staff) in seq order.

    ``requests`` must hold each ``seq`` once. Outcomes carry the id inserted
    or patched for accepted requests of each table, else NULL.
    """
    g_table, g_ins, g_pat = _apply_kind(t.guest, requests, "guest")
    s_table, s_ins, s_pat = _apply_kind(t.staff, requests, "staff")
    null_id = F.lit(None).cast("bigint")

    def shape(df, kind, id_col):
        ident = F.when(F.col("status") == OK, F.col(id_col))
        return df.select("seq", "action", "status",
                         (ident if kind == "guest" else null_id).alias("guest_id"),
                         (ident if kind == "staff" else null_id).alias("staff_id"))

    known = [f"{a}_{k}" for a in ("insert", "patch") for k in ("guest", "staff")]
    other = requests.where(~F.col("action").isin(known) | F.col("action").isNull()).select(
        "seq", "action", F.lit(INVALID_VALUE).alias("status"),
        null_id.alias("guest_id"), null_id.alias("staff_id"))
    outcomes = reduce(DataFrame.unionByName, [
        shape(g_ins, "guest", "guest_id"), shape(g_pat, "guest", "_given"),
        shape(s_ins, "staff", "staff_id"), shape(s_pat, "staff", "_given"), other])
    return ProfileResult(g_table, s_table, outcomes)


def insert_outcomes(result: ProfileResult, kind: str) -> DataFrame:
    key = f"{kind}_id"
    return result.outcomes.where(F.col("action") == f"insert_{kind}").select("seq", "status", key)


def patch_outcomes(requests: DataFrame, result: ProfileResult, kind: str) -> DataFrame:
    key = f"{kind}_id"
    given = requests.where(F.col("action") == f"patch_{kind}").select("seq", key)
    return (result.outcomes.where(F.col("action") == f"patch_{kind}").select("seq", "status")
            .join(given, "seq").select("seq", key, "status"))
