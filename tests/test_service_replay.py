"""The replay of all writes against a plain one that keeps the tables in memory and takes one input at a time."""

import datetime as dt
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tasklane.operators import ingest
from tasklane.operators.numbering import free_ids, number_rows
from tasklane.operators.service_replay import LOGGED, replay_service_writes, service_history
from tasklane import schemas
from tasklane.plans import writes
from tasklane.schemas import BODY_KEYS
from tasklane.sources.snapshot import Tables, latest_snapshot, read_input, read_snapshot, read_tables

from conftest import data_root

PLACES = {"api_bodies": 0, "task_forms": 1, "action_log": 2}


def rows(df):
    return [r.asDict() for r in df.collect()]


class Service:
    """The six tables by id, with the rules of every write."""

    def __init__(self, t: Tables):
        self.t = {name: {r["id"]: r for r in rows(df)} for name, df in t.items()}
        self.fresh = 10**15

    def add(self, table, **values):
        self.fresh += 1
        self.t[table][self.fresh] = {"id": self.fresh, **values}
        return "applied"

    def drop(self, table, doomed):
        gone = [i for i, r in self.t[table].items() if doomed(r)]
        for i in gone:
            del self.t[table][i]
        return set(gone)

    def drop_requests(self, doomed, owners=()):
        requests = self.drop("task_requests", doomed)
        payments = self.drop("payment_details", lambda p: p["task_request_id"] in requests or p["task_owner_id"] in owners)
        for task in self.t["tasks"].values():
            if payments and task["payment_id"] in payments:
                task["payment_id"] = None
        return requests

    def drop_users(self, users, colleges=()):
        tasks = self.drop("tasks", lambda t: t["user_id"] in users or t["college_id"] in colleges)
        self.drop_requests(lambda r: r["task_id"] in tasks or r["task_worker_id"] in users, users)
        self.drop("fcm_tokens", lambda k: k["user_id"] in users)
        return "applied"

    def taken(self, table, own, **values):
        return any(r["id"] != own and any(r[k] == v for k, v in values.items()) for r in self.t[table].values())

    def bad(self, row, *texts):
        address = row.get("email", row.get("domain"))
        return (any(not row[k] or len(row[k]) > 255 for k in texts) or not re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", address)
                or len(row.get("mobile") or "") > 15 or len(row.get("avatar") or "") > 512)

    def register(self, b):
        b["mobile"] = b["mobile"] or ""
        if not b["accepted"] or self.bad(b, "name", "email", "dept"):
            return "invalid"
        if self.taken("users", None, email=b["email"], mobile=b["mobile"]):
            return "duplicate"
        if b["college_id"] not in self.t["colleges"]:
            return "missing_parent"
        return self.add("users", **{k: b[k] for k in BODY_KEYS["register"]}, avatar="default", tasks_completed=0, earned=0,
                        rating=0.0, created_at=b["ts"], version=1)

    def user_patch(self, b):
        old = self.t["users"].get(b["actor_id"])
        if not b["accepted"]:
            return "invalid"
        if old is None:
            return "unauthorized"
        new = {k: old[k] if b[k] is None else b[k] for k in BODY_KEYS["user_patch"]}
        if self.bad(new, "name", "email", "dept"):
            return "invalid"
        if b["expected_version"] not in (None, old["version"]):
            return "edit_conflict"
        if self.taken("users", old["id"], email=new["email"], mobile=new["mobile"]):
            return "duplicate"
        if new["college_id"] not in self.t["colleges"]:
            return "missing_parent"
        old.update(new, version=old["version"] + 1)
        return "applied"

    def college_create(self, b):
        if b["actor_id"] not in self.t["users"]:
            return "unauthorized"
        if not b["accepted"] or self.bad(b, "name", "domain"):
            return "invalid"
        if self.taken("colleges", None, name=b["name"], domain=b["domain"]):
            return "duplicate"
        return self.add("colleges", name=b["name"], domain=b["domain"], version=1)

    def college_patch(self, b):
        old = self.t["colleges"].get(b["target_id"])
        if b["actor_id"] not in self.t["users"]:
            return "unauthorized"
        if not b["accepted"]:
            return "invalid"
        if old is None:
            return "not_found"
        new = {k: old[k] if b[k] is None else b[k] for k in BODY_KEYS["college_patch"]}
        if self.bad(new, "name", "domain"):
            return "invalid"
        if b["expected_version"] not in (None, old["version"]):
            return "edit_conflict"
        if self.taken("colleges", old["id"], **new):
            return "duplicate"
        old.update(new, version=old["version"] + 1)
        return "applied"

    def device_token(self, b):
        if not b["accepted"] or not b["token"] or len(b["token"]) > 512:
            return "invalid"
        if b["user_id"] not in self.t["users"]:
            return "missing_parent"
        return self.add("fcm_tokens", user_id=b["user_id"], token=b["token"], created_at=b["ts"])

    def device_token_delete(self, b):
        if not b["accepted"]:
            return "invalid"
        pair = (b["user_id"], b["token"])
        return "applied" if None not in pair and self.drop("fcm_tokens", lambda k: (k["user_id"], k["token"]) == pair) else "noop"

    def order(self, b):
        if not b["accepted"] or not b["amount"] or not b["task_id"] or not b["task_request_id"]:
            return "invalid"
        if b["actor_id"] not in self.t["users"]:
            return "unauthorized"
        request = self.t["task_requests"].get(b["task_request_id"])
        task = request and self.t["tasks"].get(request["task_id"])
        if task is None or request["status"] != "pending":
            return "not_found"
        if (task["id"], task["user_id"], task["price"]) != (b["task_id"], b["actor_id"], b["amount"]):
            return "unauthorized"
        if any(p["task_request_id"] == request["id"] for p in self.t["payment_details"].values()):
            return "duplicate"
        return self.add("payment_details", task_request_id=request["id"], task_owner_id=b["actor_id"], amount=b["amount"],
                        razorpay_payment_id=None, razorpay_order_id=b["gateway_order_id"], razorpay_signature=None,
                        status="pending", created_at=b["ts"], updated_at=b["ts"], version=1)

    def post(self, form, files):
        actor = self.t["users"].get(form["actor_id"])
        if actor is None:
            return "unauthorized"
        if not form["valid"]:
            return "invalid"
        paths = {key: [re.sub(r"_\d+_", f"_{actor['college_id']}_", p, count=1) for p in files.get((form["form_id"], key), [])]
                 for key in ("images", "files")}
        kept = ("title", "description", "category", "price", "status", "expiry")
        return self.add("tasks", user_id=actor["id"], worker_id=None, college_id=actor["college_id"], **{k: form[k] for k in kept},
                        created_at=form["ts"], updated_at=form["ts"], **paths, scope="college", payment_id=None, version=1)

    def command(self, c):
        action, actor, worker = c["action"], c["actor_id"], c["worker_id"]
        task = self.t["tasks"].get(c["task_id"])
        if actor not in self.t["users"] or action == "withdraw" and actor != worker:
            return "unauthorized"
        if action == "delete_user":
            del self.t["users"][actor]
            return self.drop_users({actor})
        if action == "delete_college":
            if self.t["colleges"].pop(c["college_id"], None) is None:
                return "not_found"
            return self.drop_users(self.drop("users", lambda u: u["college_id"] == c["college_id"]), {c["college_id"]})
        requests = [r for r in self.t["task_requests"].values() if r["task_id"] == c["task_id"]]
        pair = [r for r in requests if r["task_worker_id"] == worker]
        pending = [r for r in pair if r["status"] == "pending"]
        if action == "submit":
            if c["task_id"] is None or worker is None:
                return "invalid"
            if task is None or worker not in self.t["users"]:
                return "missing_parent"
            if any(r["status"] == "approved" for r in requests):
                return "already_assigned"
            return "noop" if pair else self.add("task_requests", task_id=task["id"], task_worker_id=worker, status="pending",
                                                version=1, created_at=c["ts"])
        if action == "withdraw":
            return "applied" if self.drop_requests(lambda r: r in pending) else "noop"
        if task is None:
            return "not_found"
        if actor != task["user_id"]:
            return "unauthorized"
        if action == "delete_task":
            del self.t["tasks"][task["id"]]
            self.drop_requests(lambda r: r["task_id"] == task["id"])
            return "applied"
        if action == "approve" and not pending:
            return "not_found"
        if action == "approve" and c["expected_version"] not in (None, task["version"]):
            return "edit_conflict"
        for r in pending:
            r.update(status={"approve": "approved", "reject": "rejected"}[action], version=r["version"] + 1)
        if action == "approve":
            task.update(worker_id=worker, status="assigned", version=task["version"] + 1, updated_at=c["ts"])
            self.drop_requests(lambda r: r["task_id"] == task["id"] and r["status"] != "approved" and r["task_worker_id"] != worker)
        return "applied" if pending else "noop"


def plain(value):
    return tuple(map(str, value)) if isinstance(value, list) else str(value)


def compare(t, bodies, forms, uploads, log):
    """Replay both ways and return how many inputs had each outcome."""
    checked = ingest.check_api_bodies(bodies)
    inputs = [("api_bodies", b["body_id"], b["ts"], b) for e in BODY_KEYS if e != "login" for b in rows(ingest.endpoint_bodies(checked, e))]
    inputs += [("task_forms", f["form_id"], f["ts"], f) for f in rows(ingest.parse_task_forms(forms))]
    inputs += [("action_log", c["seq"], c["ts"], c) for c in rows(log.where(F.col("action").isin(LOGGED)))]
    files = {(m["form_id"], m["key"]): m["paths"]
             for m in rows(ingest.attachment_manifest(uploads, ingest.form_posters(forms, t.users)))}
    service, want = Service(t), {}
    for source, number, _, row in sorted(inputs, key=lambda i: (i[2], PLACES[i[0]], i[1])):
        step = {"api_bodies": lambda: getattr(service, row["endpoint"])(row), "task_forms": lambda: service.post(row, files),
                "action_log": lambda: service.command(row)}[source]
        want[source, number] = step()

    result = replay_service_writes(t, checked, forms, uploads, log)
    got = {(r["source"], r["input_id"]): r["outcome"] for r in result.outcomes.collect()}
    wrong = {k: (want.get(k), got.get(k)) for k in want.keys() | got.keys() if want.get(k) != got.get(k)}
    assert not wrong, list(wrong.items())[:10]
    for name, df in result.tables.items():
        known = {r["id"] for r in rows(getattr(t, name).select("id"))}
        shape = lambda r: tuple(plain("new" if k == "id" and v not in known else v) for k, v in sorted(r.items()))
        left, right = sorted(map(shape, rows(df))), sorted(map(shape, service.t[name].values()))
        assert left == right, (name, [x for x in left if x not in right][:3], [x for x in right if x not in left][:3])
        new = [r["id"] for r in rows(df.select("id")) if r["id"] not in known]
        assert len(new) == len(set(new)) and min(new, default=1) > max(known, default=0) * bool(new)
    return Counter(want.values())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_one_input_at_a_time(spark, scale):
    root = data_root(scale)
    compare(read_tables(spark, root), *(read_input(spark, root, name) for name in ("api_bodies", "task_forms", "uploads", "action_log")))


def crowded(spark, seed):
    """A few colleges, users and tasks, and many made-up inputs that compete for them."""
    pick = random.Random(seed)
    start = dt.datetime(2026, 7, 1)
    table = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.ALL_SCHEMAS[name].fields) for r in rows], schemas.ALL_SCHEMAS[name])
    user = lambda i: dict(id=i, college_id=i % 4, name=f"U{i}", email=f"{i}@m.ex", mobile=f"{i}", avatar="default", dept="cs",
                          tasks_completed=0, earned=0, rating=0.0, created_at=start, version=1)
    task = lambda i: dict(id=i, user_id=i % 12, college_id=i % 4, title="T", category="Fashion", price=5, status="open", created_at=start,
                          updated_at=start, images=[], files=[], scope="college", payment_id=i if i < 6 else None, version=1)
    asked = [dict(id=i, task_id=i % 10, task_worker_id=i % 12, status=pick.choice(["pending", "pending", "rejected"]), version=1,
                  created_at=start) for i in range(30)]
    paid = [dict(id=i, task_request_id=i, task_owner_id=i % 12, amount=5, razorpay_order_id=f"o{i}", status="pending", created_at=start,
                 updated_at=start, version=1) for i in range(8)]
    t = Tables(table("colleges", [dict(id=i, name=f"n{i}", domain=f"d{i}@c.ex", version=1) for i in range(4)]),
               table("users", map(user, range(12))), table("tasks", map(task, range(10))), table("task_requests", asked),
               table("payment_details", paid), table("fcm_tokens", [dict(id=i, user_id=i % 5, token=f"t{i % 2}", created_at=start) for i in range(9)]))
    some = lambda n: pick.choice([None, *range(n + 1)])
    value = {"college_id": lambda: pick.randrange(5), "name": lambda: f"n{pick.randrange(8)}", "email": lambda: f"{pick.randrange(18)}@m.ex",
             "mobile": lambda: f"{pick.randrange(18)}", "dept": lambda: "cs", "avatar": lambda: "a", "amount": lambda: pick.choice([5, 5, 6]),
             "task_id": lambda: pick.randrange(10), "task_request_id": lambda: pick.randrange(32), "user_id": lambda: pick.randrange(6),
             "token": lambda: f"t{pick.randrange(2)}", "domain": lambda: f"d{pick.randrange(8)}@c.ex"}
    bodies, log, forms, uploads = [], [], [], []
    for n in range(260):
        at = start + dt.timedelta(minutes=pick.randrange(200))
        endpoint = pick.choice([e for e in BODY_KEYS if e != "login"])
        keys = [k for k in BODY_KEYS[endpoint] if not endpoint.endswith("_patch") or pick.random() < 0.4]
        body = {k: value[k]() for k in keys}
        if endpoint == "order":
            body["task_id"] = body["task_request_id"] % 10
        actor = body["task_id"] if endpoint == "order" else some(12)
        bodies.append(dict(body_id=n, ts=at, endpoint=endpoint, actor_id=actor, target_id=some(4), expected_version=pick.choice([None] * 4 + [1, 2]),
                           gateway_order_id=f"g{n}", body=json.dumps(body)))
    for n in range(160):
        at = start + dt.timedelta(minutes=pick.randrange(200))
        action = pick.choice(["submit", "withdraw", "approve", "reject"] * 12 + ["delete_task"] * 4 + ["delete_user", "delete_college", "checkout"])
        number = some(9)
        worker = some(12)
        actor = {"approve": number, "reject": number, "delete_task": number, "withdraw": worker}.get(action, some(12))
        log.append(dict(seq=n, ts=at, actor_id=actor, action=action, task_id=number, worker_id=worker, college_id=some(4),
                        expected_version=pick.choice([None, None, 1, 2])))
    for n in range(30):
        fields = {"title": "T", "category": "Fashion", "price": "7", "status": "open", "expiry": "2026-08-01"}
        forms.append(dict(form_id=n, ts=start + dt.timedelta(minutes=pick.randrange(200)), actor_id=some(12), fields=list(fields.items())))
        uploads.append(dict(form_id=n, key=pick.choice(["images", "files"]), pos=0, filename="a.png", size_bytes=1))
    return t, table("api_bodies", bodies), table("task_forms", forms), table("uploads", uploads), table("action_log", log)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_inputs_that_compete(spark, seed):
    outcomes = compare(*crowded(spark, seed))
    assert {"applied", "duplicate", "edit_conflict", "missing_parent", "not_found", "noop", "unauthorized"} <= set(outcomes)


def test_starts_from_a_published_snapshot(spark, scratch_dir):
    root = data_root("odd")
    first = writes.replay_service_writes(spark, root, target_root=scratch_dir)
    assert first.columns == ["source", "input_id", "outcome"] and first.where("outcome is null").isEmpty()
    again = writes.replay_service_writes(spark, root, target_root=scratch_dir, tables_root=latest_snapshot(spark, scratch_dir))
    assert again.count() == first.count() and read_snapshot(spark, latest_snapshot(spark, scratch_dir)).users.count()


def test_one_replay_has_the_tables_of_any_time(spark):
    root = data_root("sf0.001")
    t = read_tables(spark, root)
    bodies, forms, log = ingest.check_api_bodies(read_input(spark, root, "api_bodies")), *(
        read_input(spark, root, name) for name in ("task_forms", "action_log"))
    uploads = read_input(spark, root, "uploads")
    history = service_history(t, bodies, forms, uploads, log)
    noon = F.lit("2026-07-04 12:00:00").cast("timestamp")
    seq = history.order.where(F.col("ts") < noon).agg(F.max("seq")).first()[0]
    early = replay_service_writes(t, *(df.where(F.col("ts") < noon) for df in (bodies, forms)), uploads, log.where(F.col("ts") < noon))
    for name, df in history.tables_at(seq).items():
        known = {r["id"] for r in rows(getattr(t, name).select("id"))}
        shape = lambda r: tuple(plain("new" if k == "id" and v not in known else v) for k, v in sorted(r.items()))
        assert sorted(map(shape, rows(df))) == sorted(map(shape, rows(getattr(early.tables, name)))), name


def test_new_ids_avoid_named_ones(spark):
    numbers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    for named in ((), (11, 25), (12, 24, 33, 2**63 - 1)):
        first = free_ids(numbers(3, 10), numbers(*named), 9)
        assert first >= 10 and not {first + n for n in range(1, 10)} & set(named)


def test_rows_are_numbered_in_order(spark):
    df = number_rows(spark.range(500).repartition(7), "n", F.desc(F.col("id") % 3), F.asc("id"))
    order = sorted(range(500), key=lambda i: (-(i % 3), i))
    assert {r["id"]: r["n"] for r in df.collect()} == {i: n + 1 for n, i in enumerate(order)}
