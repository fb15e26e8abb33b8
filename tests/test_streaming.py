import datetime
import pathlib
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayledger.session import run_folder
from stayledger.sources.schemas import DESK_COMMAND
from stayledger.sources.tables import scan_table, write_table
from stayledger.streaming import desk as live
from stayledger.streaming import profiles as live_profiles
from tests.compare import _norm, duck
from tests.model import _days, profile_model, stream_model


def _split_log(spark, root, name, order, parts):
    """Write the log as ``parts`` files in arrival order under a new folder."""
    folder = run_folder(spark, f"test_{name}_source")
    log = scan_table(spark, root, name)
    ranked = log.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        write_table(ranked.where(F.col("_part") == p).drop("_part"), f"{folder}/part-{p:03d}")
    return folder


@pytest.fixture(scope="module")
def split_desk(spark, sf001):
    return _split_log(spark, sf001, "desk_command", ["received_at", "seq"], 6)


def test_clean_commands_once_per_seq(spark, sf001, split_desk):
    out = run_folder(spark, "test_clean")
    live.stream_clean_commands(spark, split_desk, f"{out}/sink", f"{out}/ck", max_files_per_trigger=2)
    got = spark.read.parquet(f"{out}/sink")
    want = duck(sf001, "SELECT DISTINCT * FROM desk_command")
    assert got.count() == len(want) == got.select("seq").distinct().count()
    # A rerun with the same checkpoint writes nothing more.
    live.stream_clean_commands(spark, split_desk, f"{out}/sink", f"{out}/ck", max_files_per_trigger=2)
    assert spark.read.parquet(f"{out}/sink").count() == len(want)


def test_late_commands(spark, sf001, split_desk):
    out = run_folder(spark, "test_late")
    live.stream_late_commands(spark, split_desk, f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    got = {tuple(_norm(x) for x in r) for r in spark.read.parquet(f"{out}/sink").collect()}
    want = {tuple(_norm(x) for x in r) for r in duck(sf001, """
        SELECT DISTINCT seq, op, ts, received_at, date_sub('second', ts, received_at)
        FROM desk_command WHERE received_at > ts + INTERVAL 10 MINUTE""")}
    assert got == want


def test_service_totals(spark, sf001, split_desk):
    out = run_folder(spark, "test_totals")
    live.stream_service_totals_by_staff(spark, split_desk, f"{out}/sink", f"{out}/ck", max_files_per_trigger=2)
    got = {tuple(_norm(x) for x in r) for r in live.current_service_totals(spark, f"{out}/sink").collect()}
    want = {tuple(_norm(x) for x in r) for r in duck(sf001, """
        SELECT staff_id, count(*), coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM desk_command)
        WHERE op = 'service' AND staff_id IS NOT NULL GROUP BY staff_id""")}
    assert got == want


def test_hourly_activity_emits_every_closed_window(spark, sf001):
    source = _split_log(spark, sf001, "desk_command", ["received_at", "seq"], 6)
    # Made-up heartbeat row for the test: no seq, times past the lateness bound.
    tick = datetime.datetime(2026, 3, 10)
    write_table(spark.createDataFrame([(None, tick, tick) + (None,) * 7], DESK_COMMAND), f"{source}/part-999")
    out = run_folder(spark, "test_hourly")
    live.stream_hourly_desk_activity(spark, source, f"{out}/sink", f"{out}/ck", max_files_per_trigger=2)
    got = [tuple(_norm(x) for x in r) for r in spark.read.parquet(f"{out}/sink").collect()]
    want = {tuple(_norm(x) for x in r) for r in duck(sf001, """
        SELECT date_trunc('hour', ts), op, count(DISTINCT seq) FROM desk_command GROUP BY 1, 2""")}
    assert len(got) == len(set(got)) and set(got) == want


def _bills(desk):
    """The bill of every stay of the model whose room has a rate."""
    bills = {}
    for i, b in desk.bookings.items():
        room = desk.rooms.get(b["room_num"])
        if room is None or (room["room_type"] or "").lower() not in desk.rate:
            continue
        services = sum((c for c in desk.svc_by_booking.get(i, []) if c is not None), Decimal("0.00"))
        days = None if b["check_out"] is None else _days(b["check_in"], b["check_out"]) + 1
        bills[i] = (None if days is None else days * desk.rate[room["room_type"].lower()], services, b["misc_charges"], desk.bill_total(i))
    return bills


def _live_bills(spark, out):
    rows = live.live_table(spark, f"{out}/out", "billing").collect()
    bills = {r.booking_id: (r.room_charges, r.room_service_charges, r.misc_charges, r.total_charges) for r in rows}
    assert len(bills) == len(rows)
    return bills


def _stream_outcomes(spark, sf001, source, parts_per_batch):
    out = run_folder(spark, "test_live_desk")
    live.stream_desk_commands(spark, sf001, source, f"{out}/out", f"{out}/ck", max_files_per_trigger=parts_per_batch)
    return {r.seq: (r.op, r.booking_id, r.status) for r in live.live_table(spark, f"{out}/out", "outcomes").collect()}, out


def test_live_desk_matches_arrival_order_model(spark, sf001, split_desk):
    model, desk = stream_model(sf001)
    want = {s: (o["op"], o["booking_id"], o["status"]) for s, o in model.items()}
    got, out = _stream_outcomes(spark, sf001, split_desk, 2)
    assert got == want
    room = {r.room_num: r.room_status for r in live.live_table(spark, f"{out}/out", "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}
    assert _live_bills(spark, out) == _bills(desk)


def test_live_desk_survives_restart(spark, sf001, split_desk):
    model, _ = stream_model(sf001)
    want = {s: (o["op"], o["booking_id"], o["status"]) for s, o in model.items()}
    source = run_folder(spark, "test_restart_source")
    files = sorted(f.name for f in pathlib.Path(split_desk).iterdir())
    out = run_folder(spark, "test_restart")
    for step in (files[:3], files[3:]):
        for name in step:
            spark.read.parquet(f"{split_desk}/{name}").write.parquet(f"{source}/{name}")
        live.stream_desk_commands(spark, sf001, source, f"{out}/out", f"{out}/ck", max_files_per_trigger=1)
    got = {r.seq: (r.op, r.booking_id, r.status) for r in live.live_table(spark, f"{out}/out", "outcomes").collect()}
    assert got == want


def test_live_profiles_match_batch_model(spark, sf001):
    source = _split_log(spark, sf001, "profile_change", ["seq"], 4)
    out = run_folder(spark, "test_live_profiles")
    live_profiles.stream_profile_changes(spark, sf001, source, f"{out}/out", f"{out}/ck", max_files_per_trigger=1)
    model, tables = profile_model(sf001)
    got = {r.seq: (r.action, r.status, r.guest_id, r.staff_id) for r in live_profiles.live_table(spark, f"{out}/out", "outcomes").collect()}
    assert got == {s: (o["action"], o["status"], o["guest_id"], o["staff_id"]) for s, o in model.items()}
    staff = {r.staff_id: r.position for r in live_profiles.live_table(spark, f"{out}/out", "staff").collect()}
    assert staff == {k: v["position"] for k, v in tables["staff"].items()}


def test_no_command_is_lost_when_the_newest_file_comes_first(spark, sf001):
    log = scan_table(spark, sf001, "desk_command")
    source, out = (run_folder(spark, f"test_reversed_{x}") for x in ("source", "out"))
    ranked = log.withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("received_at"), "seq")))
    for part in (1, 2, 3):  # one delivery each, the stream resumed in between
        write_table(ranked.where(F.col("_part") == part).drop("_part"), f"{source}/part-{part}")
        live.stream_clean_commands(spark, source, f"{out}/clean", f"{out}/clean-ck")
        live.stream_late_commands(spark, source, f"{out}/late", f"{out}/late-ck")
        live.stream_service_totals_by_staff(spark, source, f"{out}/totals", f"{out}/totals-ck")
    distinct = log.dropDuplicates(["seq"])
    assert spark.read.parquet(f"{out}/clean").count() == distinct.count()
    late = distinct.where(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 10 MINUTES"))
    assert spark.read.parquet(f"{out}/late").count() == late.count()
    services = distinct.where("op = 'service' and staff_id is not null")
    assert live.current_service_totals(spark, f"{out}/totals").agg(F.sum("commands")).first()[0] == services.count()


def _newest_first(spark, root, name, order, run):
    """Deliver the log in three files, newest first, and resume ``run`` after each."""
    source = run_folder(spark, f"test_{name}_newest_first")
    ranked = scan_table(spark, root, name).withColumn("_part", F.ntile(3).over(Window.orderBy(*order)))
    for part in (3, 2, 1):
        write_table(ranked.where(F.col("_part") == part).drop("_part"), f"{source}/part-{part}")
        run(source)


def test_live_desk_goes_back_for_commands_delivered_late(spark, sf001):
    out = run_folder(spark, "test_live_desk_back")
    _newest_first(spark, sf001, "desk_command", ["received_at", "seq"],
                  lambda source: live.stream_desk_commands(spark, sf001, source, f"{out}/out", f"{out}/ck"))
    model, desk = stream_model(sf001)
    rows = live.live_table(spark, f"{out}/out", "outcomes").collect()
    assert len(rows) == len(model)
    assert {r.seq: (r.op, r.booking_id, r.status) for r in rows} == {
        s: (o["op"], o["booking_id"], o["status"]) for s, o in model.items()}
    room = {r.room_num: r.room_status for r in live.live_table(spark, f"{out}/out", "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}
    assert _live_bills(spark, out) == _bills(desk)


def test_live_profiles_go_back_for_requests_delivered_late(spark, sf001):
    out = run_folder(spark, "test_live_profiles_back")
    _newest_first(spark, sf001, "profile_change", ["seq"],
                  lambda source: live_profiles.stream_profile_changes(spark, sf001, source, f"{out}/out", f"{out}/ck"))
    model, tables = profile_model(sf001)
    rows = live_profiles.live_table(spark, f"{out}/out", "outcomes").collect()
    assert len(rows) == len(model)
    assert {r.seq: (r.action, r.status, r.guest_id, r.staff_id) for r in rows} == {
        s: (o["action"], o["status"], o["guest_id"], o["staff_id"]) for s, o in model.items()}
    staff = {r.staff_id: r.position for r in live_profiles.live_table(spark, f"{out}/out", "staff").collect()}
    assert staff == {k: v["position"] for k, v in tables["staff"].items()}
