"""Requests from text files. All records are made up for the test."""

import datetime
import json

from stayledger.operators.profiles import apply_profile_changes
from stayledger.session import run_folder
from stayledger.sources.requests import import_requests
from stayledger.sources.tables import load_tables, scan_table

FULL = {"seq": "1", "ts": "2026-01-02 03:04:05.000006", "action": "insert_guest", "email": "a@b.test", "fname": ' Ann "A", ', "minit": "",
        "lname": "O\r\nHara\t", "phone": "5550001111", "gender": "F", "bdate": "1990-02-28", "address": "1, \\ Road\n"}


def test_fields_get_their_types_or_are_set_aside(spark, tiny):
    records = [FULL, FULL, FULL | {"seq": "2", "bdate": "1990-02-30"}, FULL | {"seq": "3", "phone": "555 000", "ts": "today"},
               FULL | {"seq": "x4"}, FULL | {"seq": "5", "bdate": "1990"}, FULL | {"seq": "6", "bdate": None, "phone": ""}]
    lines = [*map(json.dumps, records), "", "no record at all", '{"seq": "7", "fname": "cut of']
    folder = run_folder(spark, "test_requests")
    spark.createDataFrame([(line,) for line in lines], "value string").repartition(2).write.text(f"{folder}/in")
    rows = import_requests(spark, f"{folder}/in", f"{folder}/out").collect()
    assert len(rows) == 8
    by_seq = {r.seq: r for r in rows}
    one = by_seq[1]
    assert (one.ts, one.fname, one.minit, one.lname, one.phone, one.bdate, one.address, one.position, one.status) == (
        datetime.datetime(2026, 1, 2, 3, 4, 5, 6), FULL["fname"], "", FULL["lname"], 5550001111, datetime.date(1990, 2, 28), FULL["address"], None, "OK")
    assert {s: (by_seq[s].bdate, by_seq[s].phone, by_seq[s].status) for s in (2, 3, 5, 6)} == {
        2: (None, 5550001111, "INVALID_VALUE"), 3: (datetime.date(1990, 2, 28), None, "INVALID_VALUE"),
        5: (None, 5550001111, "INVALID_VALUE"), 6: (None, None, "INVALID_VALUE")}
    apart = {r.original for r in spark.read.parquet(f"{folder}/out/rejected").collect()}
    assert apart == {*lines[2:7], *lines[8:]}
    # What was readable is a log that the profile jobs take.
    log = scan_table(spark, f"{folder}/out", "profile_change")
    assert [(r.seq, r.status) for r in apply_profile_changes(load_tables(spark, tiny), log).outcomes.collect()] == [(1, "OK")]
