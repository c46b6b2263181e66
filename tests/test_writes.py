"""Write jobs against plain sequential replays of their rules.

Each replay walks the commands one by one in order, in plain Python, and
keeps the state the rules refer to.  The Spark jobs must give the same
outcome for every command and the same written tables.
"""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tasklane.operators import entities, ingest, workflow
from tasklane.sources.snapshot import read_input, read_tables

from conftest import data_root

SCALES = ["sf0.01", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def commands(spark, root, action):
    return read_input(spark, root, "action_log").where(F.col("action") == action)


def bodies(spark, root, endpoint):
    checked = ingest.check_api_bodies(read_input(spark, root, "api_bodies"))
    return ingest.endpoint_bodies(checked, endpoint)


class Snapshot:
    def __init__(self, t):
        self.colleges = rows(t.colleges)
        self.users = rows(t.users)
        self.tasks = rows(t.tasks)
        self.requests = rows(t.task_requests)
        self.payments = rows(t.payment_details)
        self.tokens = rows(t.fcm_tokens)
        self.user_ids = {u["id"] for u in self.users}
        self.college_ids = {c["id"] for c in self.colleges}
        self.task = {}
        for x in self.tasks:
            self.task.setdefault(x["id"], x)
        self.pending = defaultdict(list)
        for r in self.requests:
            if r["status"] == "pending":
                self.pending[(r["task_id"], r["task_worker_id"])].append(r)


def outcome_map(df, key="seq"):
    return {r[key]: r["outcome"] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_submit(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    pairs = {(r["task_id"], r["task_worker_id"]) for r in s.requests}
    assigned = {r["task_id"] for r in s.requests if r["status"] == "approved"}
    want, applied = {}, set()
    for c in sorted(rows(commands(spark, root, "submit")), key=lambda c: c["seq"]):
        pair = (c["task_id"], c["worker_id"])
        if c["actor_id"] not in s.user_ids:
            o = "unauthorized"
        elif None in pair:
            o = "invalid"
        elif pair[0] not in s.task or pair[1] not in s.user_ids:
            o = "missing_parent"
        elif pair[0] in assigned:
            o = "already_assigned"
        elif pair in pairs or pair in applied:
            o = "noop"
        else:
            o = "applied"
            applied.add(pair)
        want[c["seq"]] = o
    result = workflow.submit_requests(t, commands(spark, root, "submit"))
    assert outcome_map(result.outcomes) == want
    new = rows(result.tables.task_requests)
    assert len(new) == len(s.requests) + sum(o == "applied" for o in want.values())
    assert len({r["id"] for r in new}) == len(new) or scale == "odd"


@pytest.mark.parametrize("scale", SCALES)
def test_withdraw_and_reject(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    want, done = {}, set()
    for c in sorted(rows(commands(spark, root, "withdraw")), key=lambda c: c["seq"]):
        pair = (c["task_id"], c["worker_id"])
        if c["actor_id"] not in s.user_ids or c["actor_id"] != c["worker_id"]:
            want[c["seq"]] = "unauthorized"
        elif pair not in s.pending or pair in done:
            want[c["seq"]] = "noop"
        else:
            want[c["seq"]] = "applied"
            done.add(pair)
    result = workflow.withdraw_requests(t, commands(spark, root, "withdraw"))
    assert outcome_map(result.outcomes) == want
    gone = {r["id"] for p in done for r in s.pending[p]}
    assert {r["id"] for r in rows(result.tables.task_requests)} == {r["id"] for r in s.requests} - gone
    left = {p["id"] for p in s.payments if p["task_request_id"] not in gone}
    assert {p["id"] for p in rows(result.tables.payment_details)} == left

    want, done = {}, set()
    for c in sorted(rows(commands(spark, root, "reject")), key=lambda c: c["seq"]):
        pair = (c["task_id"], c["worker_id"])
        task = s.task.get(c["task_id"])
        if c["actor_id"] not in s.user_ids:
            want[c["seq"]] = "unauthorized"
        elif task is None:
            want[c["seq"]] = "not_found"
        elif c["actor_id"] != task["user_id"]:
            want[c["seq"]] = "unauthorized"
        elif pair not in s.pending or pair in done:
            want[c["seq"]] = "noop"
        else:
            want[c["seq"]] = "applied"
            done.add(pair)
    result = workflow.reject_requests(t, commands(spark, root, "reject"))
    assert outcome_map(result.outcomes) == want
    rejected = {r["id"] for p in done for r in s.pending[p]}
    after = {r["id"]: r for r in rows(result.tables.task_requests)}
    before = {r["id"]: r for r in s.requests}
    for rid in rejected:
        assert after[rid]["status"] == "rejected" and after[rid]["version"] == before[rid]["version"] + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approve(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    want, won = {}, {}
    for c in sorted(rows(commands(spark, root, "approve")), key=lambda c: c["seq"]):
        task = s.task.get(c["task_id"])
        pair = (c["task_id"], c["worker_id"])
        if c["actor_id"] not in s.user_ids:
            o = "unauthorized"
        elif task is None:
            o = "not_found"
        elif c["actor_id"] != task["user_id"]:
            o = "unauthorized"
        elif pair not in s.pending:
            o = "not_found"
        elif (c["expected_version"] is not None and c["expected_version"] != task["version"]) \
                or c["task_id"] in won:
            o = "edit_conflict"
        else:
            o = "applied"
            won[c["task_id"]] = c
        want[c["seq"]] = o
    result = workflow.approve_requests(t, commands(spark, root, "approve"))
    got = {r["seq"]: r for r in rows(result.outcomes)}
    assert {k: v["outcome"] for k, v in got.items()} == want
    deleted = set()
    for task_id, c in won.items():
        others = [r for r in s.requests if r["task_id"] == task_id and r["status"] != "approved"
                  and r["task_worker_id"] != c["worker_id"]]
        deleted |= {r["id"] for r in others}
        assert got[c["seq"]]["requests_deleted"] == len(others)
        assert got[c["seq"]]["task_version"] == s.task[task_id]["version"] + 1
    tasks = {x["id"]: x for x in rows(result.tables.tasks)}
    for task_id, c in won.items():
        assert tasks[task_id]["status"] == "assigned" and tasks[task_id]["worker_id"] == c["worker_id"]
        assert tasks[task_id]["updated_at"] == c["ts"]
    assert {r["id"] for r in rows(result.tables.task_requests)} == {r["id"] for r in s.requests} - deleted
    gone_payments = {p["id"] for p in s.payments if p["task_request_id"] in deleted}
    assert {p["id"] for p in rows(result.tables.payment_details)} == {p["id"] for p in s.payments} - gone_payments
    for x in tasks.values():
        assert x["payment_id"] is None or x["payment_id"] not in gone_payments


def cascade_replay(s, college_seeds=(), user_seeds=(), task_seeds=()):
    """Sequentially delete seeds in order; return per-seq removed sets and survivors."""
    alive_users = {u["id"]: u for u in s.users}
    alive_tasks = {x["id"]: x for x in s.tasks}
    alive_requests = {r["id"]: r for r in s.requests}
    alive_payments = {p["id"]: p for p in s.payments}
    alive_tokens = {k["id"]: k for k in s.tokens}
    alive_colleges = {c["id"] for c in s.colleges}
    seeds = sorted([(seq, "college", i) for seq, i in college_seeds]
                   + [(seq, "user", i) for seq, i in user_seeds]
                   + [(seq, "task", i) for seq, i in task_seeds])
    removed = {}
    for seq, kind, ident in seeds:
        colleges = {ident} if kind == "college" else set()
        alive_colleges -= colleges
        users = {u for u, row in alive_users.items() if row["college_id"] in colleges}
        if kind == "user":
            users |= {ident} & set(alive_users)
        tasks = {x for x, row in alive_tasks.items()
                 if row["college_id"] in colleges or row["user_id"] in users}
        if kind == "task":
            tasks |= {ident} & set(alive_tasks)
        requests = {r for r, row in alive_requests.items()
                    if row["task_id"] in tasks or row["task_worker_id"] in users}
        payments = {p for p, row in alive_payments.items()
                    if row["task_request_id"] in requests or row["task_owner_id"] in users}
        tokens = {k for k, row in alive_tokens.items() if row["user_id"] in users}
        for d, gone in ((alive_users, users), (alive_tasks, tasks), (alive_requests, requests),
                        (alive_payments, payments), (alive_tokens, tokens)):
            for key in gone:
                d.pop(key, None)
        removed[seq] = dict(users=len(users), tasks=len(tasks), requests=len(requests))
    return removed, alive_users, alive_tasks, alive_requests, alive_payments, alive_tokens


@pytest.mark.parametrize("scale", SCALES)
def test_deletes(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)

    want, seeds, gone = {}, [], set()
    for c in sorted(rows(commands(spark, root, "delete_task")), key=lambda c: c["seq"]):
        task = s.task.get(c["task_id"])
        if c["actor_id"] not in s.user_ids:
            o = "unauthorized"
        elif task is None or c["task_id"] in gone:
            o = "not_found"
        elif c["actor_id"] != task["user_id"]:
            o = "unauthorized"
        else:
            o = "applied"
            gone.add(c["task_id"])
            seeds.append((c["seq"], c["task_id"]))
        want[c["seq"]] = o
    result = workflow.delete_tasks(t, commands(spark, root, "delete_task"))
    got = {r["seq"]: r for r in rows(result.outcomes)}
    assert {k: v["outcome"] for k, v in got.items()} == want
    removed, _, tasks, requests, payments, _ = cascade_replay(s, task_seeds=seeds)
    for seq, n in removed.items():
        assert got[seq]["removed_requests"] == n["requests"]
    assert {x["id"] for x in rows(result.tables.tasks)} == set(tasks)
    assert {r["id"] for r in rows(result.tables.task_requests)} == set(requests)
    assert {p["id"] for p in rows(result.tables.payment_details)} == set(payments)

    want, seeds, gone = {}, [], set()
    for c in sorted(rows(commands(spark, root, "delete_user")), key=lambda c: c["seq"]):
        if c["actor_id"] not in s.user_ids or c["actor_id"] in gone:
            want[c["seq"]] = "unauthorized"
        else:
            want[c["seq"]] = "applied"
            gone.add(c["actor_id"])
            seeds.append((c["seq"], c["actor_id"]))
    result = workflow.delete_users(t, commands(spark, root, "delete_user"))
    got = {r["seq"]: r for r in rows(result.outcomes)}
    assert {k: v["outcome"] for k, v in got.items()} == want
    removed, users, tasks, requests, payments, tokens = cascade_replay(s, user_seeds=seeds)
    for seq, n in removed.items():
        assert (got[seq]["removed_tasks"], got[seq]["removed_requests"]) == (n["tasks"], n["requests"])
    assert {u["id"] for u in rows(result.tables.users)} == set(users)
    assert {k["id"] for k in rows(result.tables.fcm_tokens)} == set(tokens)

    want, seeds, gone = {}, [], set()
    for c in sorted(rows(commands(spark, root, "delete_college")), key=lambda c: c["seq"]):
        if c["actor_id"] not in s.user_ids:
            want[c["seq"]] = "unauthorized"
        elif c["college_id"] not in s.college_ids or c["college_id"] in gone:
            want[c["seq"]] = "not_found"
        else:
            want[c["seq"]] = "applied"
            gone.add(c["college_id"])
            seeds.append((c["seq"], c["college_id"]))
    result = workflow.delete_colleges(t, commands(spark, root, "delete_college"))
    got = {r["seq"]: r for r in rows(result.outcomes)}
    assert {k: v["outcome"] for k, v in got.items()} == want
    removed, users, tasks, requests, payments, tokens = cascade_replay(s, college_seeds=seeds)
    for seq, n in removed.items():
        assert (got[seq]["removed_users"], got[seq]["removed_tasks"]) == (n["users"], n["tasks"])
    assert {x["id"] for x in rows(result.tables.tasks)} == set(tasks)
    assert {p["id"] for p in rows(result.tables.payment_details)} == set(payments)


def _address(v):
    import re
    return v is not None and re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", v) is not None


@pytest.mark.parametrize("scale", SCALES)
def test_register_and_insert(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    emails = {u["email"] for u in s.users}
    mobiles = {u["mobile"] for u in s.users}
    want = {}
    for b in sorted(rows(bodies(spark, root, "register")), key=lambda b: b["body_id"]):
        mobile = b["mobile"] if b["mobile"] is not None else ""
        blank = any(not b[k] for k in ("name", "email", "dept"))
        long_ = any(b[k] is not None and len(b[k]) > 255 for k in ("name", "email", "dept")) or len(mobile) > 15
        if not b["accepted"] or blank or not _address(b["email"]) or long_:
            o = "invalid"
        elif b["email"] in emails or mobile in mobiles:
            o = "duplicate"
        elif b["college_id"] not in s.college_ids:
            o = "missing_parent"
        else:
            o = "applied"
            emails.add(b["email"])
            mobiles.add(mobile)
        want[b["body_id"]] = o
    result = entities.register_users(t, bodies(spark, root, "register"))
    assert outcome_map(result.outcomes, "body_id") == want

    names = {c["name"] for c in s.colleges}
    domains = {c["domain"] for c in s.colleges}
    want = {}
    for b in sorted(rows(bodies(spark, root, "college_create")), key=lambda b: b["body_id"]):
        if b["actor_id"] not in s.user_ids:
            o = "unauthorized"
        elif (not b["accepted"] or not b["name"] or not b["domain"] or len(b["name"]) > 255
              or len(b["domain"]) > 255 or not _address(b["domain"])):
            o = "invalid"
        elif b["name"] in names or b["domain"] in domains:
            o = "duplicate"
        else:
            o = "applied"
            names.add(b["name"])
            domains.add(b["domain"])
        want[b["body_id"]] = o
    result = entities.insert_colleges(t, bodies(spark, root, "college_create"))
    assert outcome_map(result.outcomes, "body_id") == want


def test_settlement_with_chains(spark):
    # Rows 1..4: 1 takes (a, x); 2 clashes with 1 on email; 3 shares mobile with 2 only,
    # so it is accepted once 2 is refused; 4 clashes with 3.
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "c", "y"), (5, "d", "z")],
                               "body_id long, email string, mobile string")
    got = {r.body_id for r in entities.settle_in_order(df, ["email", "mobile"], "body_id").collect()}
    assert got == {1, 3, 5}


@pytest.mark.parametrize("scale", SCALES)
def test_orders_and_token_removal(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    pending = {}
    for r in s.requests:
        if r["status"] == "pending" and r["task_id"] in s.task:
            pending.setdefault(r["id"], s.task[r["task_id"]])
    recorded = {p["task_request_id"] for p in s.payments}
    want = {}
    for b in sorted(rows(bodies(spark, root, "order")), key=lambda b: b["body_id"]):
        task = pending.get(b["task_request_id"])
        if not b["accepted"] or not b["amount"] or not b["task_id"] or not b["task_request_id"]:
            o = "invalid"
        elif b["actor_id"] not in s.user_ids:
            o = "unauthorized"
        elif task is None:
            o = "not_found"
        elif task["id"] != b["task_id"] or task["user_id"] != b["actor_id"] or task["price"] != b["amount"]:
            o = "unauthorized"
        elif b["task_request_id"] in recorded:
            o = "duplicate"
        else:
            o = "applied"
            recorded.add(b["task_request_id"])
        want[b["body_id"]] = o
    result = entities.record_orders(t, bodies(spark, root, "order"))
    assert outcome_map(result.outcomes, "body_id") == want

    copies = Counter((k["user_id"], k["token"]) for k in s.tokens)
    want, removed = {}, {}
    for b in sorted(rows(bodies(spark, root, "device_token_delete")), key=lambda b: b["body_id"]):
        pair = (b["user_id"], b["token"])
        if not b["accepted"]:
            want[b["body_id"]] = ("invalid", 0)
        elif copies.get(pair, 0) == 0:
            want[b["body_id"]] = ("noop", 0)
        else:
            want[b["body_id"]] = ("applied", copies[pair])
            copies[pair] = 0
    result = entities.remove_device_tokens(t, bodies(spark, root, "device_token_delete"))
    assert {r.body_id: (r.outcome, r.removed) for r in result.outcomes.collect()} == want
    assert result.tables.fcm_tokens.count() == sum(copies.values())


@pytest.mark.parametrize("scale", SCALES)
def test_patches(spark, scale):
    root = data_root(scale)
    t = read_tables(spark, root)
    s = Snapshot(t)
    users = {u["id"]: u for u in s.users}
    email_holders = defaultdict(set)
    mobile_holders = defaultdict(set)
    for u in s.users:
        email_holders[u["email"]].add(u["id"])
        mobile_holders[u["mobile"]].add(u["id"])
    want, done = {}, set()
    fields = ["college_id", "name", "email", "mobile", "avatar", "dept"]
    for b in sorted(rows(bodies(spark, root, "user_patch")), key=lambda b: b["body_id"]):
        old = users.get(b["actor_id"])
        if not b["accepted"]:
            want[b["body_id"]] = "invalid"
            continue
        if old is None:
            want[b["body_id"]] = "unauthorized"
            continue
        m = {f: b[f] if b[f] is not None else old[f] for f in fields}
        bad = (any(not m[k] for k in ("name", "email", "dept")) or not _address(m["email"])
               or any(len(m[k]) > 255 for k in ("name", "email", "dept")) or len(m["mobile"]) > 15
               or len(m["avatar"]) > 512)
        if bad:
            o = "invalid"
        elif (b["expected_version"] is not None and b["expected_version"] != old["version"]) \
                or b["actor_id"] in done:
            o = "edit_conflict"
        elif email_holders[m["email"]] - {old["id"]} or mobile_holders[m["mobile"]] - {old["id"]}:
            o = "duplicate"
        elif m["college_id"] not in s.college_ids:
            o = "missing_parent"
        else:
            o = "applied"
            done.add(b["actor_id"])
            for holders, key in ((email_holders, "email"), (mobile_holders, "mobile")):
                holders[old[key]].discard(old["id"])
                holders[m[key]].add(old["id"])
        want[b["body_id"]] = o
    result = entities.patch_users(t, bodies(spark, root, "user_patch"))
    assert outcome_map(result.outcomes, "body_id") == want


def patched_colleges(spark, names, edits):
    """Outcomes of renaming colleges (numbered from 1) in order; an edit is (college, new name)."""
    root = data_root("sf0.001")
    colleges = [(n + 1, name, f"c{n}@x.org", 1) for n, name in enumerate(names)]
    t = read_tables(spark, root)
    t = t.replace(colleges=spark.createDataFrame(colleges, t.colleges.schema))
    actor = t.users.first()["id"]
    rows = [(n, actor, college, None, True, name, None) for n, (college, name) in enumerate(edits)]
    result = entities.patch_colleges(t, spark.createDataFrame(
        rows, "body_id long, actor_id long, target_id long, expected_version int, accepted boolean, name string, domain string"))
    outcomes = outcome_map(result.outcomes, "body_id")
    stored = {c["id"]: c["name"] for c in result.tables.colleges.collect()}
    return [outcomes[n] for n in range(len(edits))], [stored[n + 1] for n in range(len(names))]


def test_college_names_pass_from_edit_to_edit(spark):
    assert patched_colleges(spark, ["a", "b"], [(1, "same"), (2, "same")]) == (["applied", "duplicate"], ["same", "b"])
    assert patched_colleges(spark, ["a", "b"], [(2, "a"), (1, "c"), (2, "a"), (2, "d")]) == (
        ["duplicate", "applied", "applied", "edit_conflict"], ["c", "a"])
    names = [f"n{k}" for k in range(8)]
    chain = [(1, "free")] + [(k + 1, names[k - 1]) for k in range(1, 8)]
    assert patched_colleges(spark, names, chain) == (["applied"] * 8, ["free", *names[:-1]])
    assert patched_colleges(spark, names, chain[::-1])[0] == ["duplicate"] * 7 + ["applied"]


@pytest.mark.parametrize("scale", SCALES)
def test_post_tasks_matches_sql(spark, scale, scratch_dir):
    from tasklane.plans import writes

    from conftest import assert_same_rows

    root = data_root(scale)
    assert_same_rows(writes.post_tasks(spark, root, scratch_dir), writes.POST_TASKS_SQL, root)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["submit_requests", "withdraw_requests", "reject_requests", "delete_users", "delete_colleges",
                                  "approve_requests", "delete_tasks"])
def test_command_outcomes_match_sql(spark, scale, name, scratch_dir):
    from tasklane.plans import writes

    from conftest import assert_same_rows

    root = data_root(scale)
    job = getattr(writes, name)
    assert_same_rows(job(spark, root, scratch_dir), getattr(writes, name.upper() + "_SQL"), root)


def test_every_write_publishes_a_readable_snapshot(spark, scratch_dir):
    import glob

    from tasklane.plans import writes
    from tasklane.sources.snapshot import read_snapshot

    root = data_root("odd")
    jobs = ["submit_requests", "withdraw_requests", "reject_requests", "approve_requests", "delete_tasks",
            "delete_users", "delete_colleges", "insert_colleges", "patch_colleges", "register_users",
            "patch_users", "add_device_tokens", "remove_device_tokens", "record_orders", "post_tasks"]
    for name in jobs:
        target = os.path.join(scratch_dir, name)
        outcomes = getattr(writes, name)(spark, root, target)
        (folder,) = glob.glob(os.path.join(target, "snapshot=*"))
        tables = read_snapshot(spark, folder)
        for table, df in tables.items():
            assert df.count() >= 0, (name, table)
        assert outcomes.count() > 0
