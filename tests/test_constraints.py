import pytest
from pyspark.sql import functions as F

from stayledger import session
from stayledger.operators import constraints
from stayledger.plans import ingest, jobs
from stayledger.session import run_folder
from stayledger.sources.defaults import load_with_defaults
from stayledger.sources.tables import Tables, load_tables, load_values, scan_table, write_table
from tests.compare import assert_same, duck

CASES = [
    (jobs.check_not_null, constraints.CHECK_NOT_NULL_SQL),
    (jobs.check_rules, constraints.CHECK_RULES_SQL),
    (jobs.check_domains, constraints.CHECK_DOMAINS_SQL),
    (jobs.check_primary_keys, constraints.CHECK_PRIMARY_KEYS_SQL),
    (jobs.check_foreign_keys, constraints.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_delete_restrict, constraints.CHECK_DELETE_RESTRICT_SQL),
    (jobs.audit_hotel_tables, constraints.AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_checks_match_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_room_length_parameter_counts_sign(spark):
    # Made-up rooms for the test: 999, 1000, 10000 and -123.
    rooms = load_values(spark, "room", [(999, "x", False), (1000, "x", False), (10000, "x", False), (-123, "x", False)])
    t = Tables(room_type=load_values(spark, "room_type", []), room=rooms,
               guest=load_values(spark, "guest", []), staff=load_values(spark, "staff", []),
               booking=load_values(spark, "booking", []), room_service=load_values(spark, "room_service", []))
    got = sorted(r.key for r in constraints.check_rules(t).collect())
    assert got == ["10000", "999"]


def test_ingest_counts_and_quarantine(spark, odd):
    out = run_folder(spark, "test_ingest")
    counts = {r.table_name: r for r in ingest.nightly_snapshot_ingest(spark, odd, out).collect()}
    violations = duck(odd, "SELECT table_name, key, rule FROM (" + constraints.AUDIT_SQL + ") WHERE rule NOT LIKE 'fk_%'")
    for name, r in counts.items():
        n_read = duck(odd, f"SELECT count(*) FROM {name}")[0][0]
        n_distinct = duck(odd, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})")[0][0]
        assert (r.rows_read, r.distinct_rows) == (n_read, n_distinct)
        assert r.rows_written == r.distinct_rows - r.rows_quarantined
        clean = spark.read.parquet(f"{out}/clean/{name}.parquet")
        assert clean.count() == r.rows_written
    bad_keys = {k for t, k, _ in violations if t == "booking"}
    clean_keys = {str(r.booking_id) for r in spark.read.parquet(f"{out}/clean/booking.parquet").collect()}
    assert not (bad_keys & clean_keys)
    types = [r.room_type for r in spark.read.parquet(f"{out}/clean/room.parquet").collect() if r.room_type]
    assert all(t == t.lower() for t in types)


def test_ingest_rejects_schema_mismatch(spark, tiny):
    folder = run_folder(spark, "test_mismatch")
    for name in ["room_type", "room", "guest", "staff", "booking", "room_service"]:
        df = scan_table(spark, tiny, name)
        if name == "room":
            df = df.withColumn("room_num", F.col("room_num").cast("int"))
        write_table(df, f"{folder}/{name}.parquet")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.nightly_snapshot_ingest(spark, folder, run_folder(spark, "test_mismatch_out"))


def test_defaults_fill_only_omitted_columns(spark, tiny):
    folder = run_folder(spark, "test_defaults")
    staff = scan_table(spark, tiny, "staff")
    write_table(staff.drop("position"), f"{folder}/without")
    write_table(staff.withColumn("position", F.lit(None).cast("string")), f"{folder}/with_null")
    got = load_with_defaults(spark, [f"{folder}/without", f"{folder}/with_null"], "staff")
    positions = [r.position for r in got.collect()]
    n = staff.count()
    assert positions.count("Unallocated") == n and positions.count(None) == n


def test_audit_scans_each_table_once_for_its_rows_and_keys(spark, sf001):
    own = constraints.audit(load_tables(spark, sf001, deduplicate=False)).where("rule not like 'fk_%'")
    plan = own._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[-1]
    assert plan.count("FileScan parquet") == 6


def test_reference_check_shuffles_only_the_references(spark):
    # Made-up stays for the test: fifty in room 1, and three that name missing guests.
    stays = [(n, 1, 5 if n < 2 else None, None, None, None) for n in range(50)] + [(90, None, 7, None, None, None), (91, None, None, None, None, None)]
    booking = spark.createDataFrame(stays, "booking_id long, room_num long, guest_id long, check_in timestamp_ntz, check_out timestamp_ntz, misc_charges decimal(10,2)")
    t = Tables(room_type=load_values(spark, "room_type", []), room=load_values(spark, "room", [(1, None, False)]),
               guest=load_values(spark, "guest", []), staff=load_values(spark, "staff", []), booking=booking,
               room_service=load_values(spark, "room_service", []))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = constraints.check_foreign_keys(t)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.key, r.rule, r.value) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("0", "fk_guest_id", "5"), ("1", "fk_guest_id", "5"), ("90", "fk_guest_id", "7")]
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [jobs.audit_hotel_tables, jobs.nightly_snapshot_ingest])
def test_larger_tables_are_audited_in_more_parts(spark, tiny, monkeypatch, job):
    parts, audit = [], constraints.audit

    def watched(t):
        parts.append(int(spark.conf.get(session.SHUFFLE_PARTS)))
        return audit(t)

    before = {name: spark.conf.get(name) for name in (session.SHUFFLE_PARTS, *session.PART_BYTES)}
    rows = jobs._stay_rows(spark, tiny)
    monkeypatch.setattr(session, "PART_ROWS", rows // 20)
    monkeypatch.setattr(constraints, "audit", watched)
    monkeypatch.setattr(ingest, "audit", watched)
    job(spark, tiny)
    assert parts and min(parts) >= 20
    assert {name: spark.conf.get(name) for name in before} == before
