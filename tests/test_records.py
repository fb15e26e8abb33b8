"""Guests turned away, changed rows, guest versions and erased guests, each
against a walk over plain Python rows."""

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from stayledger.operators import constraints, identity, reports
from stayledger.operators.differences import row_changes
from stayledger.operators.erasure import erase_old_guests
from stayledger.plans import jobs
from stayledger.sources.schemas import KEYS
from stayledger.sources.tables import load_tables, load_values
from stayledger.session import shared_folder
from tests.model import PERSON, Desk, _rows, desk_log, profile_model, replay_model

SCALES = pytest.mark.parametrize("scale", ["sf001", "odd"])


@SCALES
def test_turned_away_check_ins(spark, request, scale):
    root = request.getfixturevalue(scale)
    desk, want = Desk(root), {}
    names = {r["room_type"].lower(): r["room_type"] for r in _rows(root, "SELECT * FROM room_type")}
    for c in desk_log(root):
        counts = None
        if c["op"] == "check_in" and c["room_num"] in desk.rooms and desk.rooms[c["room_num"]]["room_status"]:
            kinds = [(r["room_type"] or "").lower() for r in desk.rooms.values() if r["room_status"] is False]
            kinds = [k for k in kinds if k in names]
            own = (desk.rooms[c["room_num"]]["room_type"] or "").lower()
            counts = (names.get(own), len(kinds), kinds.count(own) if own in names else None)
        if desk.apply(c)["status"] == "ROOM_NOT_EMPTY":
            want[c["seq"]] = (c["ts"], c["room_num"], c["guest_id"], *counts)
    got = jobs.turned_away_check_ins(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want) > 0


@SCALES
def test_stay_table_changes(spark, request, scale):
    root = request.getfixturevalue(scale)
    before, (_, after) = Desk(root), replay_model(root)
    want = {}
    for name, old, new in [("booking", before.bookings, after.bookings), ("room", before.rooms, after.rooms),
                           ("room_service", before.services, after.services)]:
        for key in old.keys() | new.keys():
            a, b = old.get(key), new.get(key)
            if a != b:
                kind = "insert" if a is None else "delete" if b is None else "update"
                want[name, key] = (kind, sorted(c for c in a if a[c] != b[c]) if kind == "update" else None)
    earlier = set(glob.glob(f"{shared_folder(spark)}/stayledger/stay_table_changes/*"))
    got = jobs.stay_table_changes(spark, root).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want) > 0

    # The written rows bring the stored tables to the new state.
    out, = set(glob.glob(f"{shared_folder(spark)}/stayledger/stay_table_changes/*")) - earlier
    for name, new in [("booking", after.bookings), ("room", after.rooms), ("room_service", after.services)]:
        copy = {r[KEYS[name]]: r.asDict() for r in getattr(load_tables(spark, root), name).collect()}
        copy |= {r[KEYS[name]]: r.asDict() for r in spark.read.parquet(f"{out}/rows/{name}.parquet").collect()}
        for r in spark.read.parquet(f"{out}/deleted/{name}.parquet").collect():
            del copy[r[0]]
        assert copy == new


def test_row_changes_tell_null_from_values(spark):
    old = load_values(spark, "room", [(1, "twin", None), (2, "twin", True), (3, None, None), (4, "x", True)])
    new = load_values(spark, "room", [(1, "twin", False), (2, None, False), (3, None, None), (5, None, None)])
    got = {r.row_key: (r.change, r.changed_columns) for r in row_changes(old, new, "room_num").collect()}
    assert got == {1: ("update", ["room_status"]), 2: ("update", ["room_status", "room_type"]), 4: ("delete", None), 5: ("insert", None)}


@SCALES
def test_guest_profile_history(spark, request, scale):
    root = request.getfixturevalue(scale)
    outcomes, tables = profile_model(root)
    held = {r["guest_id"]: [([r[c] for c in PERSON], None)] for r in _rows(root, "SELECT * FROM guest")}
    for r in _rows(root, "SELECT DISTINCT * FROM profile_change ORDER BY seq"):
        guest = outcomes[r["seq"]]["guest_id"]
        if guest is None:
            continue
        if r["action"] == "insert_guest":
            held[guest] = [([r[c] for c in PERSON], r["ts"])]
            continue
        last = held[guest][-1][0]
        now = [old if r[c] is None else r[c] for c, old in zip(PERSON, last)]
        if now != last:
            held[guest].append((now, r["ts"]))
    want = {(guest, n + 1): (*values, start, versions[n + 1][1] if n + 1 < len(versions) else None)
            for guest, versions in held.items() for n, (values, start) in enumerate(versions)}
    df = jobs.guest_profile_history(spark, root)
    got = df.collect()
    assert df.columns == ["guest_id", "version", *PERSON, "valid_from", "valid_to"]
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    assert {g: v[-1][0] for g, v in held.items()} == {g: [r[c] for c in PERSON] for g, r in tables["guest"].items()}


@SCALES
def test_erase_old_guest_data(spark, request, scale):
    root = request.getfixturevalue(scale)
    cutoff = datetime.datetime(2026, 1, 1) - datetime.timedelta(days=730)
    stays = {}
    for b in _rows(root, "SELECT * FROM booking WHERE guest_id IS NOT NULL"):
        stays.setdefault(b["guest_id"], []).append(b["check_out"])
    before = {r["guest_id"]: r for r in _rows(root, "SELECT * FROM guest")}
    old = {g for g in before if g in stays and all(end is not None and end < cutoff for end in stays[g])}
    df = jobs.erase_old_guest_data(spark, root)
    got = {r.guest_id: r.asDict() for r in df.collect()}
    assert got.keys() == before.keys() and df.count() == len(before)
    assert {g for g, r in got.items() if r["erased"]} == old and old
    assert all(got[g] == before[g] | {"erased": False} for g in before.keys() - old)
    assert all(got[g]["minit"] is None and got[g]["bdate"] is None for g in old)

    t = load_tables(spark, root)
    after = t.with_(guest=df.drop("erased"))
    broken = constraints.audit(after).where("table_name = 'guest'").select(F.col("key").cast("long")).collect()
    assert not old & {r[0] for r in broken}
    assert not old & {r.guest_id for r in identity.guest_identity_clusters(after).collect()}
    assert sorted(reports.revenue_by_type(after).collect()) == sorted(reports.revenue_by_type(t).collect())


def test_stand_in_phones_avoid_those_of_kept_guests(spark, tiny):
    person = ("a@b.test", "A", None, "B", None, "f", None, "C")
    guests = [(n, *person[:4], phone, *person[5:]) for n, phone in [(1, 5551234567), (2, 1000000000), (3, 1000000002), (4, 5551234568)]]
    long_ago = datetime.datetime(2020, 1, 1)
    stays = [(1, 1001, 1, long_ago, long_ago, None), (2, 1001, 4, long_ago, long_ago, None), (3, 1001, 2, long_ago, None, None)]
    t = load_tables(spark, tiny).with_(guest=load_values(spark, "guest", guests), booking=load_values(spark, "booking", stays))
    got = {r.guest_id: (r.phone, r.erased) for r in erase_old_guests(t, datetime.datetime(2026, 1, 1), 730).collect()}
    assert got == {1: (1000000001, True), 2: (1000000000, False), 3: (1000000002, False), 4: (1000000003, True)}
