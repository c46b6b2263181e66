"""Users' own data against plain loops over the tables, and masked copies against their originals."""

import json
import os
from collections import defaultdict

import pytest

from tasklane.operators import quality
from tasklane.operators.ingest import check_api_bodies
from tasklane.operators.masking import MASKED
from tasklane.operators.user_records import user_records
from tasklane.plans import exports
from tasklane.schemas import ALL_SCHEMAS
from tasklane.sources.snapshot import latest_snapshot, read_input, read_snapshot, read_tables

from conftest import data_root, normalize


def records_by_user(t, accepted):
    found = defaultdict(set)
    requests, orders, forms = defaultdict(set), defaultdict(set), defaultdict(set)
    for name, columns in (("users", ["id"]), ("tasks", ["user_id", "worker_id"]), ("task_requests", ["task_worker_id"]),
                          ("fcm_tokens", ["user_id"]), ("access_log", ["user_id"]), ("action_log", ["actor_id", "worker_id"]),
                          ("task_forms", ["actor_id"]), ("api_bodies", ["actor_id"])):
        for r in t[name]:
            for c in columns:
                found[r[c], name].add(r[0])
                if name == "task_requests":
                    requests[r["id"]].add(r[c])
                if name == "task_forms":
                    forms[r["form_id"]].add(r[c])
    for r in t["payment_details"]:
        for user in {r["task_owner_id"]} | requests[r["task_request_id"]]:
            found[user, "payment_details"].add(r["id"])
            orders[r["razorpay_order_id"]].add(user)
    for r in t["payment_callbacks"]:
        for user in orders[r["razorpay_order_id"]] if r["razorpay_order_id"] is not None else ():
            found[user, "payment_callbacks"].add(r["callback_id"])
    for r in t["uploads"]:
        for user in forms[r["form_id"]]:
            found[user, "uploads"].add(r["form_id"])
    emails = defaultdict(set)
    for r in t["users"]:
        emails[r["email"]].add(r["id"])
    for body_id, fields in accepted:
        values = json.loads(fields)
        for user in emails[values.get("email")] | {values.get("user_id")}:
            found[user, "api_bodies"].add(body_id)
    known = {r["id"] for r in t["users"]}
    return {(user, name, tuple(sorted(ids))) for (user, name), ids in found.items() if user in known}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_record_reaches_its_users(spark, scratch_dir, scale):
    root = data_root(scale)
    frames = {name: read_input(spark, root, name) for name in ALL_SCHEMAS}
    accepted = check_api_bodies(frames["api_bodies"]).where("accepted").select("body_id", "fields").collect()
    want = records_by_user({name: df.collect() for name, df in frames.items()}, accepted)
    out = exports.export_user_data(spark, root, scratch_dir)
    assert {(r["user_id"], r["table_name"], tuple(r["ids"])) for r in out.collect()} == want
    folder = next(f for f in os.listdir(scratch_dir) if f.endswith("-json"))
    documents = [json.loads(r["value"]) for r in spark.read.text(os.path.join(scratch_dir, folder)).collect()]
    first = {name: df.columns[0] for name, df in frames.items()}
    assert {(d["user_id"], name, tuple(sorted({r[first[name]] for r in rows})))
            for d in documents for name, rows in d["data"].items()} == want
    assert all(set(r) == set(frames[name].columns) for d in documents[:50] for name, rows in d["data"].items() for r in rows)


def test_records_that_share_an_id_stay_apart(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in ALL_SCHEMAS.items()}
    users = spark.createDataFrame([{"id": 1, "email": "a@b.c"}, {"id": 2, "email": "d@e.f"}], ALL_SCHEMAS["users"])
    log = spark.createDataFrame([{"event_id": 7, "user_id": user} for user in (1, 2, 3, None)], ALL_SCHEMAS["access_log"])
    found = user_records(tables | {"users": users, "access_log": log}, check_api_bodies(tables["api_bodies"]))
    logged = found.where("table_name = 'access_log'").collect()
    assert {(r["user_id"], *r["ids"], *(x["user_id"] for x in json.loads(r["records"]))) for r in logged} == {(1, 7, 1), (2, 7, 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_masked_copy_behaves_like_the_original(spark, scratch_dir, scale):
    root = data_root(scale)
    key = os.path.join(scratch_dir, "key.txt")
    with open(key, "w") as f:
        f.write("made-up key of this test\n")
    target = os.path.join(scratch_dir, "copies")
    users = exports.masked_snapshot(spark, root, key, target)
    before, after = read_tables(spark, root), read_snapshot(spark, latest_snapshot(spark, target))
    assert users.count() == before.users.count()
    for name, old in before.items():
        kept = [c for c in old.columns if c not in MASKED.get(name, [])]
        new = getattr(after, name)
        assert old.select(kept).exceptAll(new.select(kept)).isEmpty() and new.count() == old.count()
        for column in MASKED.get(name, []):
            pairs = defaultdict(set)
            olds, news = ({r["id"]: r[column] for r in df.select("id", column).collect()} for df in (old, new))
            values = [(value, news[i]) for i, value in olds.items()]
            if column in ("images", "files"):
                assert all((o is None) == (n is None) and len(o or "") == len(n or "") for o, n in values)
                values = [pair for o, n in values for pair in zip(o or (), n or ())]
            plain = {v.strip().lower() for v, _ in values if v is not None}
            for o, n in values:
                if o in (None, "") or (column, o) == ("avatar", "default"):
                    assert n == o
                else:
                    assert n.strip().lower() not in plain
                    pairs[o].add(n)
            assert all(len(n) == 1 for n in pairs.values()) and len(set().union(*pairs.values())) == len(pairs)

    def failures(t):
        return [sorted(normalize(r) for r in df.collect()) for df in (
            quality.validate_rows(t), quality.unique_violations(t).drop("value"), quality.orphan_rows(t))]

    assert failures(before) == failures(after)
    again = exports.masked_snapshot(spark, root, key, target)
    assert again.exceptAll(users).isEmpty()
    with open(key, "w") as f:
        f.write("another made-up key\n")
    other = exports.masked_snapshot(spark, root, key, target)
    assert other.select("email").where("email != ''").intersect(users.select("email")).isEmpty()
