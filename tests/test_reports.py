import pytest

from stayledger.operators import reports
from stayledger.plans import jobs
from stayledger.sources.tables import scan_table
from tests.compare import assert_same, rows

CASES = [
    (jobs.billing_report, reports.BILLING_SQL),
    (jobs.reservation_report, reports.RESERVATION_SQL),
    (jobs.empty_room_list, reports.EMPTY_ROOMS_SQL),
    (jobs.occupied_room_list, reports.OCCUPIED_ROOMS_SQL),
    (jobs.revenue_by_room_type, reports.REVENUE_BY_TYPE_SQL),
    (jobs.billed_days, reports.BILLED_DAYS_SQL),
    (jobs.in_house_guests, reports.IN_HOUSE_GUESTS_SQL),
    (jobs.rate_card_history_billing, reports.BILLING_AT_PAST_RATES_SQL),
    (jobs.front_desk_views_in_sql, reports.ROOM_SHEET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_room_lists_are_sorted_dearest_first(spark, sf001):
    got = [tuple(r) for r in jobs.empty_room_list(spark, sf001).collect()]
    keys = [(-float(c), t.lower(), n) for n, t, c in got]
    assert keys == sorted(keys)


def test_revenue_pivot_equals_per_type(spark, sf001):
    per_type = {r.room_type: r.revenue for r in jobs.revenue_by_room_type(spark, sf001).collect()}
    pivot = jobs.revenue_pivot(spark, sf001).collect()
    assert len(pivot) == 1
    assert pivot[0].asDict() == {reports.pivot_column(k): v for k, v in per_type.items()}


def test_revenue_from_type_ignores_case(spark, sf001):
    per_type = {r.room_type.lower(): r.revenue for r in jobs.revenue_by_room_type(spark, sf001).collect()}
    got = {r.requested_type: r.revenue for r in
           jobs.revenue_from_type(spark, sf001, ["DOUBLE", "attic", None, "junior suite", "junior  suite"]).collect()}
    assert got["DOUBLE"] == per_type["double"]
    assert got["junior suite"] == per_type["junior suite"]
    assert got["attic"] == 0 and got[None] == 0 and got["junior  suite"] == 0


def test_views_are_read_by_name_in_any_case(spark, sf001):
    jobs.front_desk_views_in_sql(spark, sf001)
    rows = spark.sql("SELECT count(*) AS n FROM billing JOIN RESERVATION USING (booking_id)").first().n
    assert rows == jobs.reservation_report(spark, sf001).count()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_merged_guests(spark, request, scale):
    root = request.getfixturevalue(scale)
    old = {r.guest_id: r.asDict() for r in scan_table(spark, root, "guest").collect()}
    group = {r.guest_id: r.cluster_id for r in jobs.guest_identity_clusters(spark, root).collect()}
    stays = {(r.booking_id, r.guest_id) for r in scan_table(spark, root, "booking").collect()}
    expected = {}
    for guest_id in sorted(old):
        record = expected.setdefault(group.get(guest_id, guest_id), {**old[guest_id], "merged_records": 0, "bookings": 0})
        record.update({c: v for c, v in old[guest_id].items() if record[c] is None})
        record["merged_records"] += 1
    for _, guest_id in stays:
        if guest_id in old:
            expected[group.get(guest_id, guest_id)]["bookings"] += 1
    assert {r.guest_id: r.asDict() for r in jobs.merge_duplicate_guests(spark, root).collect()} == expected
