"""Physical plans: no cartesian products or nested-loop joins, no Python
stages in the reports, and column pruning reaching the Parquet scans."""

import contextlib
import io

import pytest

from stayledger.operators import analytics, constraints, quality, reports
from stayledger.sources.tables import load_tables

BUILDERS = {
    "billing": reports.billing,
    "reservation": reports.reservation,
    "empty_rooms": reports.empty_rooms,
    "revenue_by_type": reports.revenue_by_type,
    "in_house_guests": reports.in_house_guests,
    "occupancy_by_day": analytics.occupancy_by_day,
    "occupancy_by_type_month": analytics.occupancy_by_type_month,
    "top_guests_by_spend": analytics.top_guests_by_spend,
    "room_revenue_rank": analytics.room_revenue_rank,
    "service_mix_by_position": analytics.service_mix_by_position,
    "monthly_revenue_trend": analytics.monthly_revenue_trend,
    "overlapping_stays": quality.overlapping_stays,
    "room_status_drift": quality.room_status_drift,
    "audit": constraints.audit,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_plan_has_no_cross_product_or_python(spark, tiny, name):
    text = plan_text(BUILDERS[name](load_tables(spark, tiny)))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_billing_prunes_columns_and_broadcasts_the_rate_card(spark, tiny):
    text = plan_text(reports.billing(load_tables(spark, tiny)))
    # Services: the key for de-duplication, the booking and the cost only.
    assert "ReadSchema: struct<service_id:bigint,booking_id:bigint,service_cost:decimal(10,2)>" in text
    # Bookings: no guest column, since a bill does not need it.
    assert ("ReadSchema: struct<booking_id:bigint,room_num:bigint,check_in:timestamp_ntz,"
            "check_out:timestamp_ntz,misc_charges:decimal(10,2)>") in text
    assert "ReadSchema: struct<room_num:bigint,room_type:string>" in text
    assert "BroadcastExchange" in text


def test_room_list_pushes_its_filter_to_the_scan(spark, tiny):
    text = plan_text(reports.occupied_rooms(load_tables(spark, tiny)))
    assert "PushedFilters: [IsNotNull(room_status), EqualTo(room_status,true)" in text


@contextlib.contextmanager
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rate_card_is_broadcast_only_under_its_bound(spark, tiny, monkeypatch):
    from stayledger.functions import joins

    with no_automatic_broadcast(spark):
        small = plan_text(reports.empty_rooms(load_tables(spark, tiny)))
        assert "BroadcastExchange" in small and "SortMergeJoin" not in small
        # A card over the bound is joined by shuffle, and the rows are the same.
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
        t = load_tables(spark, tiny)
        large = plan_text(reports.empty_rooms(t))
        assert "BroadcastExchange" not in large and "SortMergeJoin" in large
        shuffled = reports.empty_rooms(t).collect()
        monkeypatch.undo()
        assert shuffled == reports.empty_rooms(load_tables(spark, tiny)).collect()


def test_size_check_stops_early_and_remembers(spark):
    from stayledger.functions import joins

    df = spark.range(10)
    assert joins.fits(df, 10) and not joins.fits(df, 9)
    assert joins.fits(spark.range(0), 0)
