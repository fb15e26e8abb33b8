import pytest

from stayledger.plans import jobs
from tests.compare import _norm
from tests.model import PERSON, profile_model

SCALES = ["sf001", "odd"]


def _table(df, key, fields):
    return {getattr(r, key): tuple(_norm(getattr(r, f)) for f in fields) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_profile_log_matches_sequential_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    model, tables = profile_model(root)
    got = {r.seq: (r.action, r.status, r.guest_id, r.staff_id)
           for r in jobs.apply_profile_changes(spark, root).collect()}
    want = {s: (o["action"], o["status"], o["guest_id"], o["staff_id"]) for s, o in model.items()}
    assert got == want
    guest = jobs.job_output(spark, "apply_profile_changes", root, "guest")
    assert _table(guest, "guest_id", PERSON) == {k: tuple(_norm(v[f]) for f in PERSON)
                                                 for k, v in tables["guest"].items()}
    fields = PERSON + ["position"]
    staff = jobs.job_output(spark, "apply_profile_changes", root, "staff")
    assert _table(staff, "staff_id", fields) == {k: tuple(_norm(v[f]) for f in fields)
                                                 for k, v in tables["staff"].items()}


@pytest.mark.parametrize("kind", ["guest", "staff"])
@pytest.mark.parametrize("scale", SCALES)
def test_single_action_batches(spark, request, scale, kind):
    root = request.getfixturevalue(scale)
    key = f"{kind}_id"
    inserts, _ = profile_model(root, [f"insert_{kind}"])
    job = jobs.insert_guests if kind == "guest" else jobs.insert_staff
    got = {r.seq: (r.status, getattr(r, key)) for r in job(spark, root).collect()}
    assert got == {s: (o["status"], o[key]) for s, o in inserts.items()}
    patches, tables = profile_model(root, [f"patch_{kind}"])
    job = jobs.patch_guests if kind == "guest" else jobs.patch_staff
    got = {r.seq: (getattr(r, key), r.status) for r in job(spark, root).collect()}
    assert got == {s: (o["given"], o["status"]) for s, o in patches.items()}
    name = "patch_guests" if kind == "guest" else "patch_staff"
    fields = PERSON + (["position"] if kind == "staff" else [])
    table = jobs.job_output(spark, name, root, kind)
    assert _table(table, key, fields) == {k: tuple(_norm(v[f]) for f in fields) for k, v in tables[kind].items()}
