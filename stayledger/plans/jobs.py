"""Runnable jobs: each reads the tables under ``root`` and returns its result.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs whose
result is a new table write it as a snapshot into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return it read back
from there, which also cuts the lineage.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import (
    analytics,
    closing,
    constraints,
    desk,
    differences,
    erasure,
    forecast,
    history,
    identity,
    profiles,
    quality,
    replay,
    reports,
)
from stayledger.plans import ingest, runs
from stayledger.session import run_folder, small_parts
from stayledger.sources import dump
from stayledger.sources.schemas import KEYS, STAY_TABLES
from stayledger.sources.tables import load_tables, load_unique, scan_table, table_path, write_table
from stayledger.streaming import desk as live
from stayledger.streaming import profiles as live_profiles


def _tables(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _persist(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = table_path(run_folder(spark, job), name)
    write_table(df, path)
    return spark.read.parquet(path)


def billing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-booking bill, written as the billing table."""
    return _persist(spark, reports.billing(_tables(spark, root)), "billing_report", "billing")


def rate_card_history_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per-booking bill at the daily rate in force at check-out."""
    return reports.billing_at_past_rates(_tables(spark, root), scan_table(spark, root, "rate_history"))


def front_desk_views_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """A sheet of all rooms from the four views, which stay readable by name."""
    return reports.room_sheet(spark, _tables(spark, root))


def merge_duplicate_guests(spark: SparkSession, root: str) -> DataFrame:
    """Write guest and booking tables in which each person has one record.
    Returns the new guests with the records merged and their stays."""
    t = _tables(spark, root)
    clusters = _persist(spark, identity.guest_clusters(t), "merge_duplicate_guests", "clusters")
    merged = _persist(spark, identity.merge_guests(t.guest, clusters), "merge_duplicate_guests", "merged")
    folder = run_folder(spark, "merge_duplicate_guests")
    write_table(merged.select(t.guest.columns), table_path(folder, "guest"))
    write_table(identity.repoint_stays(t.booking, clusters), table_path(folder, "booking"))
    stays = scan_table(spark, folder, "booking").groupBy("guest_id").agg(F.count(F.lit(1)).alias("bookings"))
    return (merged.join(stays, "guest_id", "left")
            .select(*t.guest.columns, "merged_records", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")))


def reservation_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.reservation(_tables(spark, root))


def empty_room_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.empty_rooms(_tables(spark, root))


def occupied_room_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.occupied_rooms(_tables(spark, root))


def revenue_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_type(_tables(spark, root))


def revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_pivot(_tables(spark, root))


DEFAULT_REQUESTED_TYPES = ["double", "TWIN", "attic", "Junior Suite"]


def revenue_from_type(spark: SparkSession, root: str,
                      names: list | None = None) -> DataFrame:
    return reports.revenue_from_type(spark, _tables(spark, root),
                                     names if names is not None else DEFAULT_REQUESTED_TYPES)


def billed_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.billed_days_report(_tables(spark, root))


def in_house_guests(spark: SparkSession, root: str) -> DataFrame:
    return reports.in_house_guests(_tables(spark, root))


def staff_service_workload(spark: SparkSession, root: str) -> DataFrame:
    return analytics.staff_service_workload(_tables(spark, root))


def top_service_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_service_descriptions(_tables(spark, root))


def daily_arrivals_departures(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_arrivals_departures(_tables(spark, root))


def repeat_guests(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_guests(_tables(spark, root))


def guest_stay_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.guest_stay_history(_tables(spark, root))


def length_of_stay_by_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.length_of_stay_by_type(_tables(spark, root))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue_trend(_tables(spark, root))


def top_guests_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_guests_by_spend(_tables(spark, root))


def room_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.room_revenue_rank(_tables(spark, root))


def revenue_components_by_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_components_by_type(_tables(spark, root))


def overstay_alerts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overstay_alerts(_tables(spark, root))


def adr_revpar_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.adr_revpar_by_month(_tables(spark, root))


def approx_bill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_bill_quantiles(_tables(spark, root))


def approx_distinct_guests_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_guests_by_month(_tables(spark, root))


def occupancy_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.occupancy_by_day(_tables(spark, root))


def occupancy_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.occupancy_by_type_month(_tables(spark, root))


def refresh_room_status(spark: SparkSession, root: str) -> DataFrame:
    """Room status from open stays, written as a new room snapshot."""
    return _persist(spark, quality.refresh_room_status(_tables(spark, root)),
                    "refresh_room_status", "room")


def refresh_room_status_as_written(spark: SparkSession, root: str) -> DataFrame:
    return quality.refresh_room_status(_tables(spark, root), as_written=True)


def room_status_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.room_status_drift(_tables(spark, root))


def double_booked_rooms(spark: SparkSession, root: str) -> DataFrame:
    return quality.double_booked_rooms(_tables(spark, root))


def misc_charge_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.misc_charge_anomalies(_tables(spark, root))


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_stays(_tables(spark, root))


def guest_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.guest_identity_clusters(_tables(spark, root))


def guest_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return identity.guest_lifetime_value(_tables(spark, root))


def service_mix_by_position(spark: SparkSession, root: str) -> DataFrame:
    return analytics.service_mix_by_position(_tables(spark, root))


def _raw_tables(spark: SparkSession, root: str):
    return load_tables(spark, root, deduplicate=False)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_not_null(_raw_tables(spark, root))


def check_rules(spark: SparkSession, root: str, room_digits: int = constraints.ROOM_DIGITS) -> DataFrame:
    return constraints.check_rules(_raw_tables(spark, root), room_digits)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_domains(_raw_tables(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_primary_keys(_raw_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_foreign_keys(_raw_tables(spark, root))


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return constraints.check_delete_restrict(t, constraints.cancel_keys(t))


def _stay_rows(spark: SparkSession, root: str) -> int:
    return sum(scan_table(spark, root, name).count() for name in STAY_TABLES)


def audit_hotel_tables(spark: SparkSession, root: str) -> DataFrame:
    """The violation report, written with the quarantined rows kept apart."""
    out = run_folder(spark, "audit_hotel_tables")
    with small_parts(spark, _stay_rows(spark, root)):
        report = constraints.audit(_raw_tables(spark, root))
        write_table(report, f"{out}/violations")
        violations = spark.read.parquet(f"{out}/violations")
        ingest.nightly_snapshot_ingest(spark, root, f"{out}/split", violations)
    return violations


def load_sql_dump(spark: SparkSession, path: str) -> DataFrame:
    """Load the stay tables from the insert statements of the files at ``path``
    into a new snapshot; returns its rows as text."""
    return dump.rows_as_text(spark, dump.load_dump(spark, path, run_folder(spark, "load_sql_dump")))


def nightly_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    with small_parts(spark, _stay_rows(spark, root)):
        return ingest.nightly_snapshot_ingest(spark, root, run_folder(spark, "nightly_snapshot_ingest"))


def _profile_job(spark: SparkSession, root: str, job: str, actions: list[str] | None,
                 outcomes, tables: tuple[str, ...]) -> DataFrame:
    def body(out: str) -> None:
        t = _tables(spark, root)
        requests = t.profile_change
        if actions:
            requests = requests.where(F.col("action").isin(actions))
        requests = requests.checkpoint()
        result = profiles.apply_profile_changes(t, requests)
        for name in tables:
            write_table(getattr(result, name), table_path(out, name))
        write_table(outcomes(requests, result), f"{out}/outcomes")

    return spark.read.parquet(f"{runs.run_once(spark, job, root, body)}/outcomes")


def insert_guests(spark: SparkSession, root: str) -> DataFrame:
    """Validate guest inserts and append the valid ones with new ids."""
    return _profile_job(spark, root, "insert_guests", ["insert_guest"],
                        lambda r, res: profiles.insert_outcomes(res, "guest"), ("guest",))


def insert_staff(spark: SparkSession, root: str) -> DataFrame:
    return _profile_job(spark, root, "insert_staff", ["insert_staff"],
                        lambda r, res: profiles.insert_outcomes(res, "staff"), ("staff",))


def patch_guests(spark: SparkSession, root: str) -> DataFrame:
    return _profile_job(spark, root, "patch_guests", ["patch_guest"],
                        lambda r, res: profiles.patch_outcomes(r, res, "guest"), ("guest",))


def patch_staff(spark: SparkSession, root: str) -> DataFrame:
    return _profile_job(spark, root, "patch_staff", ["patch_staff"],
                        lambda r, res: profiles.patch_outcomes(r, res, "staff"), ("staff",))


def apply_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """The whole profile log in seq order: new guest and staff tables and an
    outcome per request."""
    return _profile_job(spark, root, "apply_profile_changes", None,
                        lambda r, res: res.outcomes, ("guest", "staff"))


def guest_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each guest's details, written as the history table."""
    t, outcomes = _tables(spark, root), apply_profile_changes(spark, root)
    return _persist(spark, history.guest_versions(t.guest, t.profile_change, outcomes), "guest_profile_history", "guest_history")


def erase_old_guest_data(spark: SparkSession, root: str, as_of: datetime.datetime = analytics.DEFAULT_AS_OF,
                         keep_days: int = 730) -> DataFrame:
    """Write a guest table without the details of guests who left long ago."""
    guests = _persist(spark, erasure.erase_old_guests(_tables(spark, root), as_of, keep_days), "erase_old_guest_data", "marked_guest")
    write_table(guests.drop("erased"), table_path(run_folder(spark, "erase_old_guest_data"), "guest"))
    return guests


def _desk_log(t, ops: list[str] | None):
    log = t.desk_command
    return log.where(F.col("op").isin(ops)) if ops else log


def apply_desk_commands(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole desk log in seq order; writes new booking, room and
    room_service snapshots and the outcome table."""
    def body(out: str) -> None:
        t = load_unique(spark, root)
        result = replay.replay(t, _desk_log(t, None).checkpoint())
        write_table(result.outcomes, f"{out}/outcomes")
        write_table(result.events, f"{out}/events")
        for name in ("booking", "room", "room_service"):
            write_table(getattr(result, name), table_path(out, name))

    return spark.read.parquet(f"{runs.run_once(spark, 'apply_desk_commands', root, body)}/outcomes")


def command_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replayed desk commands counted by operation and outcome."""
    return (apply_desk_commands(spark, root).groupBy("op", "status")
            .agg(F.countDistinct("seq").alias("commands")))


def late_service_charges(spark: SparkSession, root: str) -> DataFrame:
    """Stays with services recorded after check-out, and what is still owed."""
    apply_desk_commands(spark, root)
    written = {n: job_output(spark, "apply_desk_commands", root, n) for n in ("booking", "room", "room_service", "events")}
    events = written.pop("events")
    t = _tables(spark, root)
    return closing.late_service_charges(t.with_(**written), t.desk_command, events)


def daily_close_report(spark: SparkSession, root: str) -> DataFrame:
    """Commands, revenue billed and occupied rooms of every business day."""
    t, outcomes = _tables(spark, root), apply_desk_commands(spark, root)
    return closing.daily_close(t, t.desk_command, outcomes, job_output(spark, "apply_desk_commands", root, "events"))


def turned_away_check_ins(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins refused for a taken room, and how many rooms stood empty then."""
    t, outcomes = _tables(spark, root), apply_desk_commands(spark, root)
    return closing.turned_away(t, t.desk_command, outcomes, job_output(spark, "apply_desk_commands", root, "events"))


def stay_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """List the rows that the desk log changes in the stay tables. For each
    table, ``rows/`` gets the new and changed rows and ``deleted/`` the keys of
    deleted ones, for bringing other copies up to date."""
    apply_desk_commands(spark, root)
    t, out, listed = _tables(spark, root), run_folder(spark, "stay_table_changes"), []
    for name in ("booking", "room", "room_service"):
        after = job_output(spark, "apply_desk_commands", root, name)
        write_table(differences.row_changes(getattr(t, name), after, KEYS[name]), table_path(f"{out}/changes", name))
        changes = spark.read.parquet(table_path(f"{out}/changes", name))
        write_table(changes.where("change <> 'delete'").select("row.*"), table_path(f"{out}/rows", name))
        write_table(changes.where("change = 'delete'").select(F.col("row_key").alias(KEYS[name])), table_path(f"{out}/deleted", name))
        listed.append(changes.select(F.lit(name).alias("table_name"), "row_key", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, listed)


def cancellation_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of the desk log's accepted check-ins per rate-card type that an
    accepted cancel later removed, from the replay's outcomes."""
    t = _tables(spark, root)
    return analytics.cancellation_rate_by_type(t, t.desk_command, apply_desk_commands(spark, root))


def _desk_batch(spark: SparkSession, root: str, job: str, op: str, apply, tables: tuple[str, ...]):
    def body(out: str) -> None:
        t = _tables(spark, root)
        result = apply(t, _desk_log(t, [op]).checkpoint())
        write_table(result.outcomes, f"{out}/outcomes")
        for name in tables:
            write_table(getattr(result.tables, name), table_path(out, name))

    return spark.read.parquet(f"{runs.run_once(spark, job, root, body)}/outcomes")


def check_out_batch(spark: SparkSession, root: str) -> DataFrame:
    """Close open stays, free rooms and return each bill."""
    return _desk_batch(spark, root, "check_out_batch", "check_out", desk.check_out_batch,
                       ("booking", "room"))


def cancel_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _desk_batch(spark, root, "cancel_bookings", "cancel", desk.cancel_bookings, ("booking", "room"))


def provide_services(spark: SparkSession, root: str) -> DataFrame:
    return _desk_batch(spark, root, "provide_services", "service", desk.provide_services, ("room_service",))


def add_misc_charges(spark: SparkSession, root: str) -> DataFrame:
    return _desk_batch(spark, root, "add_misc_charges", "misc", desk.add_misc_charges, ("booking",))


def check_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """Open stays in empty rooms, one check-in command at a time in seq order."""
    def body(out: str) -> None:
        t = _tables(spark, root)
        log = _desk_log(t, ["check_in"]).checkpoint()
        result = replay.replay(t, log)
        outcomes = (result.outcomes.join(log.select("seq", "room_num"), "seq")
                    .select("seq", "room_num", "booking_id", "status"))
        write_table(outcomes, f"{out}/outcomes")
        for name in ("booking", "room"):
            write_table(getattr(result, name), table_path(out, name))

    return spark.read.parquet(f"{runs.run_once(spark, 'check_in_batch', root, body)}/outcomes")


def job_output(spark: SparkSession, job: str, root: str, name: str) -> DataFrame:
    """A table written by the committed run of ``job`` over ``root``
    (``outcomes``, ``events`` or a snapshot table name)."""
    attempt = runs.committed_attempt(spark, runs.job_folder(spark, job, root, runs.input_files(spark, root)))
    if attempt is None:
        raise LookupError(f"{job} has no committed run over {root}")
    path = f"{attempt}/{name}" if name in ("outcomes", "events") else table_path(attempt, name)
    return spark.read.parquet(path)


def _stream_folder(spark: SparkSession, job: str, root: str) -> str:
    """A fixed folder per job and input, so that a rerun resumes from the
    checkpoint instead of starting over."""
    return runs.job_folder(spark, job, root)


def stream_clean_commands(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, "stream_clean_commands", root)
    live.stream_clean_commands(spark, table_path(root, "desk_command"), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_late_commands(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, "stream_late_commands", root)
    live.stream_late_commands(spark, table_path(root, "desk_command"), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_service_totals_by_staff(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, "stream_service_totals_by_staff", root)
    live.stream_service_totals_by_staff(spark, table_path(root, "desk_command"), f"{base}/sink",
                                        f"{base}/checkpoint")
    return live.current_service_totals(spark, f"{base}/sink")


def _live_desk(spark: SparkSession, root: str, job: str) -> str:
    base = _stream_folder(spark, job, root)
    return live.stream_desk_commands(spark, root, table_path(root, "desk_command"), f"{base}/out", f"{base}/checkpoint")


def stream_desk_commands(spark: SparkSession, root: str) -> DataFrame:
    """The desk log applied in arrival order as a stream over the snapshot."""
    return live.live_table(spark, _live_desk(spark, root, "stream_desk_commands"), "outcomes")


def stream_billing(spark: SparkSession, root: str) -> DataFrame:
    """The bill of every stay, kept current while desk commands arrive."""
    return live.live_table(spark, _live_desk(spark, root, "stream_billing"), "billing")


def stream_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, "stream_profile_changes", root)
    out = live_profiles.stream_profile_changes(spark, root, table_path(root, "profile_change"), f"{base}/out", f"{base}/checkpoint")
    return live_profiles.live_table(spark, out, "outcomes")


def occupancy_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.occupancy_forecast(_tables(spark, root))


def stay_length_prediction(spark: SparkSession, root: str) -> DataFrame:
    return forecast.stay_length_prediction(_tables(spark, root))
