import pytest

from stayledger.plans import jobs
from tests.model import replay_model
from tests.compare import _norm

SCALES = ["sf001", "odd"]


def _by_seq(df, cols):
    return {r.seq: tuple(_norm(getattr(r, c)) for c in cols) for r in df.collect()}


def _want(model, cols):
    return {s: tuple(_norm(o.get(c)) for c in cols) for s, o in model.items()}


def _diff(got, want):
    assert set(got) == set(want)
    bad = [(s, got[s], want[s]) for s in sorted(want) if got[s] != want[s]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_replay_matches_sequential_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, desk = replay_model(root)
    cols = ["op", "booking_id", "status", "service_id", "total_charges"]
    _diff(_by_seq(jobs.apply_desk_commands(spark, root), cols), _want(model, cols))
    booking = {r.booking_id: tuple(_norm(x) for x in r) for r in
               jobs.job_output(spark, "apply_desk_commands", root, "booking").collect()}
    assert booking == {k: tuple(_norm(b[c]) for c in ["booking_id", "room_num", "guest_id", "check_in",
                                                       "check_out", "misc_charges"])
                       for k, b in desk.bookings.items()}
    room = {r.room_num: r.room_status for r in jobs.job_output(spark, "apply_desk_commands", root, "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}
    services = jobs.job_output(spark, "apply_desk_commands", root, "room_service")
    got = {r.service_id: tuple(_norm(x) for x in r) for r in services.collect()}
    assert got == {k: tuple(_norm(s[c]) for c in ["service_id", "description", "staff_id", "booking_id",
                                                   "service_cost"]) for k, s in desk.services.items()}


def test_outcome_summary_counts_every_command(spark, sf001):
    model, _ = replay_model(sf001)
    got = {(r.op, r.status): r.commands for r in jobs.command_outcome_summary(spark, sf001).collect()}
    want = {}
    for o in model.values():
        want[(o["op"], o["status"])] = want.get((o["op"], o["status"]), 0) + 1
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_check_in_batch(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, desk = replay_model(root, ["check_in"])
    cols = ["room_num", "booking_id", "status"]
    _diff(_by_seq(jobs.check_in_batch(spark, root), cols), _want(model, cols))
    room = {r.room_num: r.room_status for r in jobs.job_output(spark, "check_in_batch", root, "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_check_out_batch(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, desk = replay_model(root, ["check_out"])
    got = _by_seq(jobs.check_out_batch(spark, root), ["booking_id", "status", "total_charges"])
    _diff(got, _want(model, ["booking_id", "status", "total_charges"]))
    room = {r.room_num: r.room_status for r in jobs.job_output(spark, "check_out_batch", root, "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_cancel_bookings(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, desk = replay_model(root, ["cancel"])
    _diff(_by_seq(jobs.cancel_bookings(spark, root), ["booking_id", "status"]),
          _want(model, ["booking_id", "status"]))
    kept = {r.booking_id for r in jobs.job_output(spark, "cancel_bookings", root, "booking").collect()}
    assert kept == set(desk.bookings)
    room = {r.room_num: r.room_status for r in jobs.job_output(spark, "cancel_bookings", root, "room").collect()}
    assert room == {k: r["room_status"] for k, r in desk.rooms.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_provide_services(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, _ = replay_model(root, ["service"])
    cols = ["booking_id", "status", "service_id", "service_cost"]
    _diff(_by_seq(jobs.provide_services(spark, root), cols), _want(model, cols))


@pytest.mark.parametrize("scale", SCALES)
def test_add_misc_charges(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, desk = replay_model(root, ["misc"])
    cols = ["booking_id", "status", "misc_after"]
    _diff(_by_seq(jobs.add_misc_charges(spark, root), cols), _want(model, cols))
    misc = {r.booking_id: r.misc_charges for r in jobs.job_output(spark, "add_misc_charges", root, "booking").collect()}
    assert misc == {k: b["misc_charges"] for k, b in desk.bookings.items()}
