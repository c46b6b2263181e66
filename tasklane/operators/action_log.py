"""Apply a whole workflow command log to a snapshot, in the order of ``seq``.

Every command sees what all earlier ones changed.  First it is settled when
each college and user disappears: that depends on deletions of colleges and
users only.  Every other outcome then depends on one task, its requests and
its commands, so these are brought together by task and replayed in order,
one pass per partition.  Deletions cascade once, at the end.

Checkouts change nothing; they are labelled ``noop`` when allowed, else by
why not.  Commands with an unknown action are ``invalid``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.operators.cascade import Removed, cascade_delete, left_at
from tasklane.operators.commands import WriteResult, conform, next_ids, with_defaults
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables

TASK_ACTIONS = ["submit", "withdraw", "reject", "approve", "checkout", "delete_task"]
NEVER = 2**63 - 1  # later than every seq
LAST = NEVER - 1  # after all commands

#: One row per task, request or command, in the order of the replay.
EVENT = ("key long, kind int, seq long, task_id long, action string, actor_id long, worker_id long, gone long, "
         "worker_gone long, version int, status string, ts timestamp, new_id long, request_id long, amount long, paid_until long")
CHANGE = ("kind string, id long, outcome string, task_id long, worker_id long, status string, version int, ts timestamp, "
          "seq long, until long")


def deletion_times(t: Tables, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, by) of the colleges and of the users that disappear, with the seq of the command that does it.

    A college goes with the first command whose actor still exists then.  Each
    turn of the loop settles at least the next college in order, so it ends
    after as many turns as colleges are deleted.
    """
    own = log.where(F.col("action") == "delete_user").groupBy(F.col("actor_id").alias("id")).agg(F.min("seq").alias("own"))
    users = t.users.select("id", "college_id").join(own, "id", "left")
    asked = cut_lineage(
        log.where(F.col("action") == "delete_college").groupBy("college_id", "actor_id").agg(F.min("seq").alias("seq"))
        .join(t.colleges.select(F.col("id").alias("college_id")), "college_id", "left_semi")
        .join(users.select(F.col("id").alias("actor_id"), F.col("college_id").alias("home"), "own"), "actor_id"))
    colleges = log.sparkSession.createDataFrame([], "id long, by long")
    before: list = []
    while True:
        alive = (F.col("seq") <= F.coalesce("own", F.lit(NEVER))) & (F.col("seq") <= F.coalesce("by", F.lit(NEVER)))
        colleges = cut_lineage(asked.join(colleges, F.col("home") == F.col("id"), "left").where(alive)
                               .groupBy(F.col("college_id").alias("id")).agg(F.min("seq").alias("by")))
        now = sorted(map(tuple, colleges.collect()))  # a row per deleted college
        if now == before:
            break
        before = now
    homes = colleges.select(F.col("id").alias("college_id"), F.col("by").alias("_college"))
    gone = users.join(homes, "college_id", "left").select("id", F.least("own", "_college").alias("by"))
    return colleges, cut_lineage(gone.where("by is not null"))


def _replayer():
    """The replay as closures only, so that workers need nothing of this package."""

    def end(row: dict, until: int, changes: list[tuple]) -> None:
        """Note how long a task or request stayed as the last command left it, unless it is as stored."""
        if row["since"] is not None:
            changes.append((row["kind"], row["id"], None, row["task"], row["worker"], row["status"], row["version"], row["ts"],
                            row["since"], until))
            row["since"] = None

    def alter(row: dict, seq: int, changes: list[tuple], **values) -> None:
        end(row, seq, changes)
        row.update(values, version=row["version"] + 1, since=seq)

    def decide(c, task: dict | None, requests: list[dict], changes: list[tuple]) -> str:
        """Apply one command to its task's state and return its outcome."""
        seq, worker = c.seq, c.worker_id
        if c.gone < seq:
            return "unauthorized"
        if task is not None and task["gone"] < seq:
            close(task, requests, changes)
            task = None
            requests[:] = []
        for r in requests:
            if r["gone"] < seq:
                end(r, r["gone"], changes)
        requests[:] = [r for r in requests if r["gone"] >= seq]
        pair = [r for r in requests if worker is not None and r["worker"] == worker]
        pending = [r for r in pair if r["status"] == "pending"]
        if c.action == "order":
            asked = next((r for r in requests if r["id"] == c.request_id and r["status"] == "pending"), None)
            if task is None or asked is None:
                return "not_found"
            if c.task_id != task["id"] or c.actor_id != task["owner"] or task["price"] is None or c.amount != task["price"]:
                return "unauthorized"
            if asked["paid_until"] >= seq:
                return "duplicate"
            asked["paid_until"] = 2**63 - 1
            return "applied"
        if c.action == "submit":
            if c.task_id is None or worker is None:
                return "invalid"
            if task is None or c.worker_gone < seq:
                return "missing_parent"
            if any(r["status"] == "approved" for r in requests):
                return "already_assigned"
            if pair:
                return "noop"
            requests.append({"kind": "request", "id": c.new_id, "task": task["id"], "worker": worker, "status": "pending",
                             "version": 1, "ts": c.ts, "gone": c.worker_gone, "since": seq, "paid_until": -1})
            return "applied"
        if c.action == "withdraw":
            if c.actor_id != worker:
                return "unauthorized"
            dropped = pending
        else:
            if task is None:
                return "not_found"
            if c.actor_id != task["owner"]:
                return "unauthorized"
            if c.action == "checkout":
                return "noop"
            if c.action == "delete_task":
                changes.append(("delete_task", c.task_id, *[None] * 6, seq, seq))
                task["gone"] = seq
                return "applied"
            if c.action == "reject":
                for r in pending:
                    alter(r, seq, changes, status="rejected")
                return "applied" if pending else "noop"
            if not pending:
                return "not_found"
            if c.version is not None and c.version != task["version"]:
                return "edit_conflict"
            alter(task, seq, changes, status="assigned", worker=worker, ts=c.ts)
            for r in pending:
                alter(r, seq, changes, status="approved")
            dropped = [r for r in requests if r["status"] != "approved" and r["worker"] != worker]
        for r in dropped:
            requests.remove(r)
            end(r, seq, changes)
            changes.append(("delete_request", r["id"], *[None] * 6, seq, seq))
        return "applied" if dropped or c.action == "approve" else "noop"

    def close(task: dict | None, requests: list[dict], changes: list[tuple]) -> None:
        """Note what is left of a task at the end of the log, or when it disappears."""
        gone = 2**63 - 1 if task is None else task["gone"]
        for row in requests if task is None else [task, *requests]:
            end(row, min(row["gone"], gone), changes)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["kind", "id", "outcome", "task_id", "worker_id", "status", "version", "ts", "seq", "until"]
        key, task, requests = None, None, []
        for batch in batches:
            changes: list[tuple] = []
            for c in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if c.key != key:
                    close(task, requests, changes)
                    key, task, requests = c.key, None, []
                if c.kind == 0:
                    task = {"kind": "task", "id": c.key, "task": c.key, "owner": c.actor_id, "version": c.version, "gone": c.gone,
                            "price": c.amount, "since": None}
                elif c.kind == 1:
                    requests.append({"kind": "request", "id": c.seq, "task": c.key, "worker": c.worker_id, "status": c.status,
                                     "version": c.version, "ts": c.ts, "gone": c.worker_gone, "since": None,
                                     "paid_until": c.paid_until})
                else:
                    changes.append(("outcome", c.seq, decide(c, task, requests, changes), *[None] * 5, c.seq, c.seq))
            yield pd.DataFrame(changes, columns=columns)
        changes = []
        close(task, requests, changes)
        yield pd.DataFrame(changes, columns=columns)

    return replay


def apply_action_log(t: Tables, log: DataFrame) -> WriteResult:
    """The tables after every command of ``log``, and (seq, action, outcome) per command."""
    replayed = replay_commands(t, log, *deletion_times(t, log), next_ids(t.task_requests, F.col("seq")))
    return WriteResult(replayed.tables_at(t, LAST), replayed.outcomes)


@dataclass(frozen=True)
class Replayed:
    """What the commands did, and when: ``changes`` of tasks and requests, ``removed`` rows and ``payments`` recorded at ``seq``."""

    changes: DataFrame
    removed: Removed
    payments: DataFrame | None
    outcomes: DataFrame

    def tables_at(self, t: Tables, seq: int) -> Tables:
        """The tables after the command ``seq``, where ``t`` is what they would be then without any command."""
        if self.payments is not None:
            t = t.replace(payment_details=t.payment_details.unionByName(self.payments.where(F.col("seq") <= seq).drop("seq")))
        left = left_at(t, self.removed, seq)
        current = self.changes.where((F.col("seq") <= seq) & (F.col("until") > seq))
        new_requests = current.where(F.col("kind") == "request").select(
            "id", "task_id", F.col("worker_id").alias("task_worker_id"), "status", "version", F.col("ts").alias("created_at"))
        kept = left.task_requests.join(new_requests.select("id"), "id", "left_anti")
        assigned = current.where(F.col("kind") == "task").select(
            "id", F.col("worker_id").alias("_w"), F.col("status").alias("_s"), F.col("version").alias("_v"), F.col("ts").alias("_t"))
        renewed = {"worker_id": "_w", "status": "_s", "version": "_v", "updated_at": "_t"}
        new_tasks = left.tasks.join(assigned, "id", "left").select(*[
            F.coalesce(renewed[c], c).alias(c) if c in renewed else F.col(c) for c in left.tasks.columns])
        return left.replace(tasks=conform(new_tasks, t.tasks), task_requests=kept.unionByName(conform(new_requests, t.task_requests)))


def replay_commands(t: Tables, log: DataFrame, colleges: DataFrame, users: DataFrame, new_id: Column,
                    orders: DataFrame | None = None) -> Replayed:
    """Apply ``log`` where it is known which ``colleges`` and ``users`` (id, by) disappear, and when.

    ``new_id`` numbers submitted requests.  ``orders`` (seq, ts, new_id, actor_id,
    task_id, request_id, amount, gateway_order_id) record payments for pending
    requests; their outcomes have the action ``order``.
    """
    never = F.lit(NEVER)
    college_gone = colleges.select(F.col("id").alias("college_id"), F.col("by").alias("_college"))
    known = t.users.select("id").join(users, "id", "left").select("id", F.coalesce("by", never).alias("by"))
    # Unknown users and NULL ids are gone before the first command.
    actors = known.select(F.col("id").alias("actor_id"), F.col("by").alias("_actor"))
    workers = known.select(F.col("id").alias("worker_id"), F.col("by").alias("_worker"))
    start = F.lit(-1).cast("long")
    none = lambda kind: F.lit(None).cast(kind)

    tasks = (t.tasks.select("id", "user_id", "college_id", "version", "price")
             .join(college_gone, "college_id", "left")
             .join(users.select(F.col("id").alias("user_id"), "by"), "user_id", "left")
             .select(F.col("id").alias("key"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("seq"),
                     F.col("id").alias("task_id"), none("string").alias("action"), F.col("user_id").alias("actor_id"),
                     none("long").alias("worker_id"), F.coalesce(F.least("by", "_college"), never).alias("gone"),
                     never.alias("worker_gone"), "version", none("string").alias("status"), none("timestamp").alias("ts"),
                     none("long").alias("new_id"), none("long").alias("request_id"), F.col("price").alias("amount"),
                     none("long").alias("paid_until")))
    known_requests = t.task_requests.withColumn("paid_until", start)
    if orders is not None:
        # A recorded payment lasts as long as the user who owes it.
        owners = users.select(F.col("id").alias("task_owner_id"), F.col("by").alias("_owner"))
        paid = (t.payment_details.join(owners, "task_owner_id", "left").groupBy(F.col("task_request_id").alias("id"))
                .agg(F.max(F.coalesce("_owner", never)).alias("paid_until")))
        known_requests = t.task_requests.join(paid, "id", "left")
    requests = (known_requests.join(users.select(F.col("id").alias("task_worker_id"), "by"), "task_worker_id", "left")
                .select(F.col("task_id").alias("key"), F.lit(1).alias("kind"), F.col("id").alias("seq"), "task_id",
                        none("string").alias("action"), none("long").alias("actor_id"),
                        F.col("task_worker_id").alias("worker_id"), never.alias("gone"),
                        F.coalesce("by", never).alias("worker_gone"), "version", "status", F.col("created_at").alias("ts"),
                        none("long").alias("new_id"), none("long").alias("request_id"), none("long").alias("amount"),
                        F.coalesce("paid_until", start).alias("paid_until")))
    commands = (log.where(F.col("action").isin(TASK_ACTIONS)).join(actors, "actor_id", "left").join(workers, "worker_id", "left")
                .select(F.coalesce("task_id", -1 - F.col("seq")).alias("key"), F.lit(2).alias("kind"), "seq", "task_id",
                        "action", "actor_id", "worker_id", F.coalesce("_actor", start).alias("gone"),
                        F.coalesce("_worker", start).alias("worker_gone"), F.col("expected_version").alias("version"),
                        none("string").alias("status"), "ts", new_id.alias("new_id"), none("long").alias("request_id"),
                        none("long").alias("amount"), none("long").alias("paid_until")))
    if orders is not None:
        # An order belongs to the task of the request it names, whatever task it states.
        homes = t.task_requests.select(F.col("id").alias("request_id"), F.col("task_id").alias("_task"))
        asked = (orders.join(actors, "actor_id", "left").join(homes, "request_id", "left").withColumns(
            {"key": F.coalesce("_task", -1 - F.col("seq")), "kind": F.lit(2), "action": F.lit("order"),
             "gone": F.coalesce("_actor", start), "worker_gone": start}))
        commands = commands.unionByName(asked.select("request_id", "amount", "seq", "task_id", "actor_id", "key", "kind", "action",
                                                     "gone", "worker_gone"), allowMissingColumns=True)
    # Tasks without commands keep their state and take no part.
    touched = commands.select("key").distinct()
    events = tasks.unionByName(requests).join(touched, "key", "left_semi").unionByName(commands)
    changes = cut_lineage(events.repartition("key").sortWithinPartitions("key", "kind", "seq")
                          .mapInPandas(_replayer(), CHANGE))

    def dropped(kind: str) -> DataFrame:
        return changes.where(F.col("kind") == kind).select("id", F.col("seq").alias("by"))

    payments = None
    on_tasks = changes.where(F.col("kind") == "outcome").select("seq", F.col("outcome").alias("_task_outcome"))
    if orders is not None:
        orders = orders.join(on_tasks, "seq")
        recorded = orders.where(F.col("_task_outcome") == "applied").select(
            F.col("new_id").alias("id"), F.col("request_id").alias("task_request_id"), F.col("actor_id").alias("task_owner_id"),
            "amount", F.col("gateway_order_id").alias("razorpay_order_id"), "ts", "seq")
        payments = cut_lineage(with_defaults(recorded, "payment_details", now=F.col("ts"), also=["seq"]))
        t = t.replace(payment_details=t.payment_details.unionByName(payments.drop("seq")))
    _, removed = cascade_delete(t, colleges=colleges, users=users, tasks=dropped("delete_task"),
                                task_requests=dropped("delete_request"))

    gone = F.coalesce("_actor", start) < F.col("seq")
    outcome = (F.when(F.col("action").isin(TASK_ACTIONS), F.col("_task_outcome"))
               .when(~F.col("action").isin("delete_user", "delete_college"), "invalid")
               .when(gone, "unauthorized")
               .when((F.col("action") == "delete_user") | (F.col("_college") == F.col("seq")), "applied")
               .otherwise("not_found"))
    outcomes = (log.join(actors, "actor_id", "left").join(college_gone, "college_id", "left").join(on_tasks, "seq", "left")
                .select("seq", "action", outcome.alias("outcome")))
    if orders is not None:
        outcomes = outcomes.unionByName(orders.select(
            "seq", F.lit("order").alias("action"), F.col("_task_outcome").alias("outcome")))
    return Replayed(changes, removed, payments, outcomes)
