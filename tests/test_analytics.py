import decimal
import math

import duckdb
import pytest

from stayledger.operators import analytics, quality
from stayledger.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.staff_service_workload, analytics.STAFF_SERVICE_WORKLOAD_SQL),
    (jobs.service_mix_by_position, analytics.SERVICE_MIX_BY_POSITION_SQL),
    (jobs.top_service_descriptions, analytics.TOP_SERVICE_DESCRIPTIONS_SQL),
    (jobs.daily_arrivals_departures, analytics.DAILY_ARRIVALS_DEPARTURES_SQL),
    (jobs.repeat_guests, analytics.REPEAT_GUESTS_SQL),
    (jobs.guest_stay_history, analytics.GUEST_STAY_HISTORY_SQL),
    (jobs.length_of_stay_by_type, analytics.LENGTH_OF_STAY_BY_TYPE_SQL),
    (jobs.monthly_revenue_trend, analytics.MONTHLY_REVENUE_TREND_SQL),
    (jobs.top_guests_by_spend, analytics.TOP_GUESTS_BY_SPEND_SQL),
    (jobs.room_revenue_rank, analytics.ROOM_REVENUE_RANK_SQL),
    (jobs.revenue_components_by_type, analytics.REVENUE_COMPONENTS_BY_TYPE_SQL),
    (jobs.overstay_alerts, analytics.OVERSTAY_ALERTS_SQL),
    (jobs.adr_revpar_by_month, analytics.ADR_REVPAR_BY_MONTH_SQL),
    (jobs.occupancy_by_day, analytics.OCCUPANCY_BY_DAY_SQL),
    (jobs.occupancy_by_type_month, analytics.OCCUPANCY_BY_TYPE_MONTH_SQL),
    (jobs.refresh_room_status, quality.REFRESH_ROOM_STATUS_SQL),
    (jobs.refresh_room_status_as_written, quality.REFRESH_ROOM_STATUS_AS_WRITTEN_SQL),
    (jobs.room_status_drift, quality.ROOM_STATUS_DRIFT_SQL),
    (jobs.double_booked_rooms, quality.DOUBLE_BOOKED_ROOMS_SQL),
    (jobs.misc_charge_anomalies, quality.MISC_CHARGE_ANOMALIES_SQL),
    (jobs.overlapping_stays, quality.OVERLAPPING_STAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_bill_quantiles_within_rank_error(spark, sf001):
    got = {r.room_type: r for r in jobs.approx_bill_quantiles(spark, sf001).collect()}
    totals = duck(sf001, analytics._BILL + "SELECT rate_type, total_charges FROM bill WHERE total_charges IS NOT NULL")
    by_type = {}
    for rate_type, total in totals:
        by_type.setdefault(rate_type, []).append(total)
    assert set(got) == set(by_type)
    for rate_type, values in by_type.items():
        values.sort()
        n = len(values)
        row = got[rate_type]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (rate_type, q, v)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_distinct_guests_within_five_percent(spark, sf001):
    got = {r.month: r.distinct_guests for r in jobs.approx_distinct_guests_by_month(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT CAST(date_trunc('month', check_in) AS DATE), count(DISTINCT guest_id) "
                             "FROM booking GROUP BY 1"))
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def _cluster_of(root):
    """Guest id -> smallest guest id of its group, by sequential union-find."""
    rows = duck(root, "SELECT guest_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), phone FROM guest")
    parent = {g: g for g, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for g, email, phone in rows:
        for key in ((("e", email),) if email is not None else ()) + ((("p", phone),) if phone is not None else ()):
            if key in first:
                a, b = find(g), find(first[key])
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = g
    return {g: find(g) for g, _, _ in rows}


def _clusters_by_union_find(root):
    groups = {}
    for g, c in _cluster_of(root).items():
        groups.setdefault(c, []).append(g)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for g in members:
                out.add((g, min(members), len(members)))
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {tuple(r) for r in jobs.guest_identity_clusters(spark, root).collect()}
    assert got == _clusters_by_union_find(root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lifetime_value_matches_brute_force(spark, request, scale):
    root = request.getfixturevalue(scale)
    cluster = _cluster_of(root)
    want = {}
    for g, c in cluster.items():
        w = want.setdefault(c, {"records": 0, "stays": 0, "open": 0, "billed": 0,
                                "revenue": decimal.Decimal("0.00"), "first": None, "last": None})
        w["records"] += 1
    for g, check_in, check_out in duck(root, "SELECT guest_id, check_in, check_out "
                                             "FROM (SELECT DISTINCT * FROM booking)"):
        if g not in cluster:
            continue
        w = want[cluster[g]]
        w["stays"] += 1
        w["open"] += check_out is None
        w["first"] = check_in if w["first"] is None else min(w["first"], check_in)
        w["last"] = check_in if w["last"] is None else max(w["last"], check_in)
    for g, total in duck(root, analytics._BILL + "SELECT guest_id, total_charges FROM counted"):
        want[cluster[g]]["billed"] += 1
        want[cluster[g]]["revenue"] += total
    got = {r.cluster_id: r for r in jobs.guest_lifetime_value(spark, root).collect()}
    assert set(got) == set(want)
    for c, w in want.items():
        r = got[c]
        assert (r.guest_records, r.stays, r.open_stays, r.billed_stays) == (
            w["records"], w["stays"], w["open"], w["billed"]), c
        assert r.revenue == w["revenue"].quantize(decimal.Decimal("0.01")), c
        assert (r.first_check_in, r.last_check_in) == (w["first"], w["last"]), c


def test_cancellation_rate_matches_brute_force(spark, odd):
    from stayledger.operators import replay
    from stayledger.sources.tables import load_tables

    t = load_tables(spark, odd)
    outcomes = replay.replay(t, t.desk_command).outcomes.collect()
    room_of = {r.seq: r.room_num for r in t.desk_command.select("seq", "room_num").collect()}
    card = {r.room_type.lower(): r.room_type for r in t.room_type.collect()}
    type_of = {r.room_num: card.get((r.room_type or "").lower())
               for r in t.room.collect() if r.room_type is not None}
    moves = {}
    for o in sorted(outcomes, key=lambda o: o.seq):
        if o.op in ("check_in", "cancel") and o.status == "OK":
            moves.setdefault(o.booking_id, []).append(o)
    cancelled = {a.seq for m in moves.values() for a, b in zip(m, m[1:]) if b.op == "cancel"}
    want = {name: [0, 0] for name in card.values()}
    for o in outcomes:
        if o.op == "check_in" and o.status == "OK":
            name = type_of.get(room_of[o.seq])
            if name is not None:
                want[name][0] += 1
                want[name][1] += o.seq in cancelled
    got = {r.room_type: r for r in analytics.cancellation_rate_by_type(
        t, t.desk_command, replay.replay(t, t.desk_command).outcomes).collect()}
    assert set(got) == set(want)
    for name, (n, c) in want.items():
        r = got[name]
        assert (r.check_ins, r.cancelled) == (n, c), name
        assert r.cancellation_rate == (c / n if n else None), name
