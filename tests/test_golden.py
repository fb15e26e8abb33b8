"""One day at a small hotel, worked out by hand, and cases it doesn't reach.

The hotel, its guests and its staff are made up for the test.
"""

import datetime
from decimal import Decimal

import pytest

from stayledger.operators import analytics, desk, profiles, quality, replay, reports
from stayledger.sources.tables import Tables, load_values

D = Decimal
START = datetime.datetime(2026, 1, 5, 9, 0, 0)


def _ts(minute):
    return START + datetime.timedelta(minutes=minute)


def _person(key, fname, lname, gender, place, *more):
    """A guest or staff row; phones and emails follow from the key and name."""
    return (key, f"{fname.lower()}@{lname.lower()}.test", fname, None, lname, 7_300_000_000 + key, gender, None, place, *more)


def _seed(spark):
    types = [("attic", D("48.00"), 1), ("garden", D("91.50"), 2), ("tower", D("160.00"), None)]
    rooms = {"attic": (3101, 3102, 3107), "garden": (4020, 4021, 4025, 4026), "tower": (6500, 6600)}
    guests = [_person(101, "Mira", "Okafor", "f", "Quay 3"), _person(104, "Jonas", "Lindqvist", "m", "Mill Street 8"),
              _person(109, "Tomoko", "Arai", "F", None), _person(112, "Petra", "Novak", "o", "Hill End"),
              _person(115, "Idris", "Haddad", "M", "Old Port 21"), _person(120, "Lena", "Frost", "f", "Station Square 1")]
    staff = [_person(1, "Bo", "Carver", "m", "Yard 1", "COOK"), _person(2, "Ines", "Duarte", "f", "Yard 2", "florist"),
             _person(4, "Otto", "Reis", "m", "Yard 4", "Valet")]
    return Tables(room_type=load_values(spark, "room_type", types),
                  room=load_values(spark, "room", [(n, kind, False) for kind, numbers in rooms.items() for n in numbers]),
                  guest=load_values(spark, "guest", guests), staff=load_values(spark, "staff", staff),
                  booking=load_values(spark, "booking", []), room_service=load_values(spark, "room_service", []))


def _commands(spark, rows):
    """rows: (op, room_num, guest_id, booking_id, staff_id, description, amount)."""
    data = [(i + 1, _ts(i), _ts(i), op, room, guest, bid, staff, desc, None if amt is None else D(amt))
            for i, (op, room, guest, bid, staff, desc, amt) in enumerate(rows)]
    return load_values(spark, "desk_command", data)


# Six stays arrive, one is cancelled, three leave.
ARRIVALS = {501: (6500, 104), 502: (4021, 101), 503: (3107, 112), 504: (4020, 109), 505: (3101, 115), 506: (6600, 120)}


def _day_log():
    rows = [("check_in", room, guest, stay, None, None, None) for stay, (room, guest) in ARRIVALS.items()]
    rows.append(("cancel", None, None, 505, None, None, None))
    rows += [("service", None, None, stay, staff, what, cost) for stay, staff, what, cost in (
        (501, 2, "Roses", "25"), (504, 4, "Parking", "18"), (501, 1, "Dinner", "62.40"), (503, 4, "Bicycle", "12"), (504, 4, "Parking", "18"))]
    rows += [("misc", None, None, 502, None, None, "7.25"), ("misc", None, None, 501, None, None, "-10")]
    rows += [("check_out", None, None, stay, None, None, None) for stay in (504, 501, 502)]
    return rows


@pytest.fixture(scope="module")
def day(spark):
    t = _seed(spark)
    result = replay.replay(t, _commands(spark, _day_log()))
    after = t.with_(booking=result.booking.checkpoint(), room=result.room.checkpoint(),
                    room_service=result.room_service.checkpoint())
    return t, result, after


def test_every_command_succeeds(day):
    _, result, _ = day
    assert {r.status for r in result.outcomes.collect()} == {"OK"}


def test_day_bills(day):
    _, _, after = day
    got = {r.booking_id: tuple(r)[1:] for r in reports.billing(after).collect()}
    assert got == {
        501: (D("160.00"), D("87.00"), D("-10.00"), D("237.00")),
        502: (D("91.50"), D("0.00"), D("7.25"), D("98.75")),
        503: (None, D("12.00"), D("0.00"), None),
        504: (D("91.50"), D("36.00"), D("0.00"), D("127.50")),
        506: (None, D("0.00"), D("0.00"), None),
    }


def test_day_revenue(day):
    _, _, after = day
    got = {r.room_type: r.revenue for r in reports.revenue_by_type(after).collect()}
    assert got == {"attic": D("0.00"), "garden": D("226.25"), "tower": D("237.00")}


def test_day_room_lists(day):
    _, _, after = day
    assert [r.room_num for r in reports.occupied_rooms(after).collect()] == [6600, 3107]
    assert [r.room_num for r in reports.empty_rooms(after).collect()] == [6500, 4020, 4021, 4025, 4026, 3101, 3102]
    literal = quality.refresh_room_status(after, as_written=True).where("room_status").collect()
    assert {r.room_num for r in literal} == {3101, 3102, 4020, 4021, 4025, 4026, 6500}


def test_rooms_listed_in_order_after_check_ins(spark):
    t = _seed(spark)
    result = replay.replay(t, _commands(spark, _day_log()[:6]))
    rooms = [r.room_num for r in reports.occupied_rooms(t.with_(room=result.room)).collect()]
    # Dearest first, then type name, then room number.
    assert rooms == [6500, 6600, 4020, 4021, 3101, 3107]


def test_day_patches(spark):
    t = _seed(spark)
    born = datetime.date(1988, 11, 30)
    requests = spark.createDataFrame([
        (1, _ts(1), "patch_guest", 109, None, "t.arai@post.test", None, None, None, None, None, None, None, None),
        (2, _ts(2), "patch_staff", None, 4, None, "Otmar", None, None, None, None, None, None, None),
        (3, _ts(3), "patch_guest", 115, None, None, None, "R", None, None, None, born, None, None),
        (4, _ts(4), "patch_staff", None, 1, "bo@kitchen.test", None, None, None, None, "o", None, None, None),
    ], profiles.SCHEMAS["profile_change"])
    result = profiles.apply_profile_changes(t, requests)
    assert {r.status for r in result.outcomes.collect()} == {"OK"}
    g = {r.guest_id: r for r in result.guest.collect()}
    assert (g[109].email, g[109].lname, g[109].address) == ("t.arai@post.test", "Arai", None)
    assert (g[115].minit, g[115].bdate, g[115].fname) == ("R", born, "Idris")
    s = {r.staff_id: r for r in result.staff.collect()}
    assert (s[4].fname, s[4].position) == ("Otmar", "Valet")
    assert (s[1].email, s[1].gender, s[1].position) == ("bo@kitchen.test", "o", "COOK")


# Edge cases -------------------------------------------------------------------

def _one_stay(spark, check_in, check_out):
    t = _seed(spark)
    stay = load_values(spark, "booking", [(1, 4020, 101, check_in, check_out, D("0.00"))])
    return t.with_(booking=stay)


@pytest.mark.parametrize("hours,charge", [(0, "91.50"), (2, "91.50"), (23 + 59 / 60 + 59 / 3600, "91.50"),
                                          (24, "183.00"), (49, "274.50"), (-25, "0.00")])
def test_billed_days_count_whole_periods(spark, hours, charge):
    start = datetime.datetime(2026, 1, 5, 23, 0, 0)
    t = _one_stay(spark, start, start + datetime.timedelta(hours=hours))
    assert reports.billing(t).first().room_charges == D(charge)


def test_null_guest_is_billed_but_earns_nothing(spark):
    t = _seed(spark)
    t = t.with_(booking=load_values(spark, "booking", [(1, 4020, None, START, _ts(5), D("0.00"))]))
    assert reports.billing(t).count() == 1
    assert reports.reservation(t).count() == 0
    assert {r.revenue for r in reports.revenue_by_type(t).collect()} == {D("0.00")}


def test_room_with_null_type_is_in_no_report(spark):
    t = _seed(spark)
    t = t.with_(room=t.room.union(load_values(spark, "room", [(9001, None, False)])),
                booking=load_values(spark, "booking", [(1, 9001, 101, START, _ts(5), D("0.00"))]))
    assert reports.billing(t).count() == reports.reservation(t).count() == 0
    assert 9001 not in [r.room_num for r in reports.empty_rooms(t).collect()]


def test_desk_guards(day, spark):
    _, _, after = day
    rows = [
        ("cancel", None, None, 503, None, None, None),        # has services
        ("cancel", None, None, 502, None, None, None),        # closed, no services: deleted
        ("cancel", None, None, 99, None, None, None),         # unknown
        ("service", None, None, 504, 1, "Soup", "190.50"),    # closed booking: allowed, rounds up
        ("service", None, None, 504, 99, "Soup", "10"),       # unknown staff
        ("service", None, None, 99, 1, "Soup", "10"),         # unknown booking
        ("service", None, None, 504, 1, None, "10"),          # no description
        ("check_out", None, None, 503, None, None, None),
        ("check_out", None, None, 503, None, None, None),     # already closed
        ("misc", None, None, 501, None, None, "5"),           # closed
        ("check_in", 9999, 101, 611, None, None, None),       # no such room
        ("check_in", 4025, 999, 611, None, None, None),       # unknown guest, room stays free
        ("check_in", 4025, 101, 611, None, None, None),
        ("check_in", 4025, 104, 612, None, None, None),       # now occupied
        ("check_in", 4026, 104, 501, None, None, None),       # id already used
    ]
    out = {r.seq: r for r in replay.replay(after, _commands(spark, rows)).outcomes.collect()}
    assert [out[i].status for i in range(1, len(rows) + 1)] == [
        "BOOKING_HAS_SERVICES", "OK", "BOOKING_NOT_FOUND", "OK", "STAFF_NOT_ACTIVE", "BOOKING_NOT_FOUND",
        "INVALID_VALUE", "OK", "BOOKING_NOT_OPEN", "BOOKING_NOT_OPEN", "ROOM_NOT_FOUND", "GUEST_NOT_FOUND",
        "OK", "ROOM_NOT_EMPTY", "INVALID_VALUE"]


def test_rounding_and_null_charges(day, spark):
    _, _, after = day
    svc = desk.provide_services(after, _commands(spark, [
        ("service", None, None, 504, 1, "Soup", "190.50"), ("service", None, None, 504, 1, "Soup", "-2.50"),
        ("service", None, None, None, 1, "Soup", None)]))
    costs = {r.seq: (r.status, r.service_cost) for r in svc.outcomes.collect()}
    assert costs == {1: ("OK", D("191.00")), 2: ("OK", D("-3.00")), 3: ("OK", None)}
    misc = desk.add_misc_charges(after, _commands(spark, [
        ("misc", None, None, 506, None, None, "100"), ("misc", None, None, 506, None, None, None),
        ("misc", None, None, 506, None, None, "5")]))
    assert [r.misc_after for r in misc.outcomes.orderBy("seq").collect()] == [D("100.00"), None, None]


def test_misc_overflow_fails_the_batch(day, spark):
    _, _, after = day
    cmds = _commands(spark, [("misc", None, None, 506, None, None, "99999999.99"),
                             ("misc", None, None, 506, None, None, "1")])
    with pytest.raises(desk.ChargeOverflow):
        desk.add_misc_charges(after, cmds)


def test_profile_guards(spark):
    t = _seed(spark)
    schema = profiles.SCHEMAS["profile_change"]
    long_name = "x" * 51
    requests = spark.createDataFrame([
        (1, _ts(1), "insert_guest", None, None, "a@example.test", "A", None, "B", 123456789, "m", None, "Addr", None),
        (2, _ts(2), "insert_guest", None, None, None, "A", None, "B", 5550000100, "m", None, "Addr", None),
        (3, _ts(3), "insert_guest", None, None, "a@example.test", long_name, None, "B", 5550000100, "m", None, "Addr", None),
        (4, _ts(4), "insert_guest", None, None, "a@example.test", "A", None, "B", 5550000100, "m", None, "Addr", None),
        (5, _ts(5), "patch_guest", 101, None, None, None, None, "L1", None, None, None, None, None),
        (6, _ts(6), "patch_guest", 101, None, None, None, None, "L2", None, None, None, None, None),
        (7, _ts(7), "patch_guest", 101, None, None, None, None, None, None, None, None, None, None),
        (8, _ts(8), "patch_guest", 101, None, None, "Good", None, None, 12, None, None, None, None),
        (9, _ts(9), "patch_guest", 999, None, None, "Good", None, None, None, None, None, None, None),
        (10, _ts(10), "patch_guest", 121, None, None, "New", None, None, None, None, None, None, None),
    ], schema)
    result = profiles.apply_profile_changes(t, requests)
    out = {r.seq: (r.status, r.guest_id) for r in result.outcomes.collect()}
    assert out == {1: ("INVALID_VALUE", None), 2: ("INVALID_VALUE", None), 3: ("INVALID_VALUE", None),
                   4: ("OK", 121), 5: ("OK", 101), 6: ("OK", 101), 7: ("OK", 101), 8: ("INVALID_VALUE", None),
                   9: ("KEY_NOT_FOUND", None), 10: ("OK", 121)}
    g = {r.guest_id: r for r in result.guest.collect()}
    assert (g[101].lname, g[101].fname) == ("L2", "Mira")
    assert g[121].fname == "New"


def test_a_room_freed_by_check_out_takes_a_new_guest(day, spark):
    _, _, after = day
    rows = [("check_in", 3107, 101, 620, None, None, None), ("check_out", None, None, 503, None, None, None),
            ("check_in", 3107, 101, 621, None, None, None)]
    out = [r.status for r in replay.replay(after, _commands(spark, rows)).outcomes.orderBy("seq").collect()]
    assert out == ["ROOM_NOT_EMPTY", "OK", "OK"]


def test_overstay_and_occupancy(day):
    _, _, after = day
    as_of = datetime.datetime(2026, 1, 20)
    alerts = {r.booking_id: r.days_in_house for r in analytics.overstay_alerts(after, as_of, 7).collect()}
    assert alerts == {503: 14, 506: 14}
    day = {r.stay_date: r.occupied_rooms for r in analytics.occupancy_by_day(after, as_of).collect()}
    assert day[datetime.date(2026, 1, 5)] == 5 and day[datetime.date(2026, 1, 19)] == 2


def test_day_cancellation_rate(spark, day):
    t, result, _ = day
    log = _commands(spark, _day_log())
    got = {r.room_type: tuple(r)[1:] for r in analytics.cancellation_rate_by_type(t, log, result.outcomes).collect()}
    assert got == {"attic": (2, 1, 0.5), "garden": (2, 0, 0.0), "tower": (2, 0, 0.0)}


def test_cancellation_rate_ignores_rejected_commands(spark):
    t = _seed(spark)
    log = _commands(spark, [
        ("check_in", 6500, 101, 1, None, None, None),
        ("check_in", 6500, 104, 5, None, None, None),  # room already taken
        ("check_in", 4020, 999, 6, None, None, None),  # no such guest
        ("cancel", None, None, 77, None, None, None),  # no such booking
        ("check_in", 3101, 109, 2, None, None, None),
        ("cancel", None, None, 2, None, None, None),
        ("cancel", None, None, 2, None, None, None),  # already cancelled
    ])
    outcomes = replay.replay(t, log).outcomes
    got = {r.room_type: tuple(r)[1:] for r in analytics.cancellation_rate_by_type(t, log, outcomes).collect()}
    assert got == {"tower": (1, 0, 0.0), "attic": (1, 1, 1.0), "garden": (0, 0, None)}


def test_a_reused_id_is_not_charged_with_an_older_cancel(spark):
    t = _seed(spark)
    log = _commands(spark, [("check_in", 3101, 101, 7, None, None, None), ("cancel", None, None, 7, None, None, None),
                            ("check_in", 6500, 104, 7, None, None, None)])
    got = {r.room_type: tuple(r)[1:] for r in analytics.cancellation_rate_by_type(t, log, replay.replay(t, log).outcomes).collect()}
    assert got["attic"] == (1, 1, 1.0) and got["tower"] == (1, 0, 0.0)


def test_services_that_name_a_new_stay_belong_to_it(spark):
    t = _seed(spark)
    t = t.with_(room_service=load_values(spark, "room_service", [(1, "Flowers", 1, 7, D("40"))]))
    log = _commands(spark, [("check_in", 3101, 101, 7, None, None, None), ("cancel", None, None, 7, None, None, None),
                            ("check_out", None, None, 7, None, None, None)])
    out = {r.seq: r for r in replay.replay(t, log).outcomes.collect()}
    assert [out[i].status for i in (1, 2, 3)] == ["OK", "BOOKING_HAS_SERVICES", "OK"]
    assert out[3].total_charges == D("88.00")
