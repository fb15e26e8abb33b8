"""Random desk logs: the distributed replay equals the sequential model, and
splitting a log into two batches applied one after the other changes nothing.

The logs are made up for the test, with odd rows on purpose: NULL and
unknown rooms, bookings and staff, NULL amounts and descriptions, and
check-ins that re-use a booking id (also after its cancel).
"""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stayledger.operators import replay
from stayledger.sources.tables import load_values
from tests.compare import _norm
from tests.model import Desk
from tests.test_golden import _seed

START = datetime.datetime(2026, 2, 1, 8, 0, 0)
ROOMS = [1001, 1002, 1003, 2005, 9999, None]
BOOKINGS = [1, 2, 3, 4, 5, None]
STAFF = [1, 2, 5, 12, None]

command = st.tuples(
    st.sampled_from(["check_in", "check_in", "check_out", "cancel", "service", "misc"]),
    st.sampled_from(ROOMS),
    st.sampled_from([1, 2, 3, 42, None]),
    st.sampled_from(BOOKINGS),
    st.sampled_from(STAFF),
    st.sampled_from(["Cleaning", "  food ", None, "x" * 256]),
    st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 4)),
    st.integers(1, 3000),
)


def _log(rows):
    out, minute = [], 0
    for i, (op, room, guest, bid, staff, desc, amount, gap) in enumerate(rows):
        minute += gap
        ts = START + datetime.timedelta(minutes=minute)
        out.append((i + 1, ts, ts, op, room, guest, bid, staff, desc,
                    None if amount is None else amount.quantize(Decimal("0.01"))))
    return out


def _model(tables_rows, log):
    desk = Desk(data=tables_rows)
    cols = ["seq", "ts", "received_at", "op", "room_num", "guest_id", "booking_id", "staff_id",
            "description", "amount"]
    return {r[0]: (r[3], r[6], desk.apply(dict(zip(cols, r)))) for r in log}, desk


def _rows(df):
    return [r.asDict() for r in df.collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(command, min_size=5, max_size=30))
def test_random_logs_match_model_and_split(spark, rows):
    t = _seed(spark)
    log = _log(rows)
    seed_rows = {n: _rows(getattr(t, n)) for n in ["room_type", "room", "guest", "staff", "booking", "room_service"]}
    want, desk = _model(seed_rows, log)

    full = replay.replay(t, load_values(spark, "desk_command", log))
    got = {r.seq: (r.op, r.booking_id, r.status, _norm(r.service_id), _norm(r.total_charges))
           for r in full.outcomes.collect()}
    assert got == {s: (op, bid, o["status"], o["service_id"], _norm(o["total_charges"]))
                   for s, (op, bid, o) in want.items()}
    assert {r.room_num: r.room_status for r in full.room.collect()} == \
        {k: r["room_status"] for k, r in desk.rooms.items()}

    half = len(log) // 2
    first = replay.replay(t, load_values(spark, "desk_command", log[:half]))
    mid = t.with_(booking=first.booking.checkpoint(), room=first.room.checkpoint(),
                  room_service=first.room_service.checkpoint())
    second = replay.replay(mid, load_values(spark, "desk_command", log[half:]))
    split = {r.seq: (r.status, r.service_id, _norm(r.total_charges))
             for r in first.outcomes.union(second.outcomes).collect()}
    assert split == {s: (v[2], v[3], v[4]) for s, v in got.items()}
    assert sorted(tuple(r) for r in second.booking.collect()) == sorted(tuple(r) for r in full.booking.collect())
