"""Late services and the daily close against the sequential model."""

import datetime
from decimal import Decimal

import pytest

from stayledger.plans import jobs
from tests.model import Desk, desk_log

ZERO = Decimal("0.00")


def _model(root):
    """(late services by stay, rows by date) from one walk over the log."""
    desk, late, days = Desk(root), {}, {}
    log = desk_log(root)
    at = 0
    first, last = log[0]["ts"].date(), log[-1]["ts"].date()
    for day in (first + datetime.timedelta(n) for n in range((last - first).days + 1)):
        row = dict.fromkeys(["check_in", "check_out", "cancel", "service", "misc", "rejected"], 0) | {"billed": ZERO}
        while at < len(log) and log[at]["ts"].date() == day:
            c = log[at]
            at += 1
            stay = desk.bookings.get(c["booking_id"])
            closed = c["op"] == "service" and stay is not None and stay["check_out"] is not None
            billed = desk.bill_total(c["booking_id"]) if closed else None
            out = desk.apply(c)
            row[c["op"] if out["status"] == "OK" else "rejected"] += 1
            row["billed"] += out["total_charges"] or ZERO
            if closed and out["status"] == "OK":
                found = late.setdefault(c["booking_id"], [0, ZERO, billed])
                found[0] += 1
                found[1] += out["service_cost"] or ZERO
        held = sum(bool(desk.open_by_room.get(r)) for r in desk.rooms)
        days[day] = (*row.values(), held)
    rows = {i: (desk.bookings[i]["guest_id"], desk.bookings[i]["check_out"], *found, desk.bill_total(i)) for i, found in late.items()}
    return rows, days


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_same_as_the_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    late, days = _model(root)
    got = jobs.late_service_charges(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == late and len(got) == len(late) > 0
    got = jobs.daily_close_report(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == days and len(got) == len(days)
