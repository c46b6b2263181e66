"""The request workflow and deletions, applied to whole command tables.

Commands come from the action log: ``seq`` (unique), ``ts``, ``actor_id``,
``action``, ``task_id``, ``worker_id``, ``college_id`` and
``expected_version``.  Each function takes the commands of its action and
returns the new tables with one outcome per command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.operators.cascade import Removed, cascade_delete, count_by
from tasklane.operators.commands import (WriteResult, conform, flag_first, flag_known, next_ids,
                                         with_defaults)
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


def _with_actor(t: Tables, cmds: DataFrame) -> DataFrame:
    return flag_known(cmds, "actor_id", t.users, "_actor")


def _with_owner(t: Tables, cmds: DataFrame) -> DataFrame:
    owners = t.tasks.select(F.col("id").alias("task_id"), F.col("user_id").alias("_owner"),
                            F.col("version").alias("_task_version"))
    return cmds.join(owners, "task_id", "left")


def _pending_pairs(t: Tables) -> DataFrame:
    """One row per (task, worker) with a pending request: the lowest such request."""
    return (t.task_requests.where(F.col("status") == "pending")
            .groupBy(F.col("task_id"), F.col("task_worker_id").alias("worker_id"))
            .agg(F.min("id").alias("_request_id"),
                 F.min_by("version", "id").alias("_request_version")))


# ---------------------------------------------------------------- submit

def submit_requests(t: Tables, cmds: DataFrame) -> WriteResult:
    """Create pending requests; refuse assigned tasks and existing pairs."""
    c = _with_actor(t, cmds)
    c = flag_known(c, "task_id", t.tasks, "_task")
    c = flag_known(c, "worker_id", t.users, "_worker")
    approved = t.task_requests.where(F.col("status") == "approved").select(F.col("task_id").alias("id"))
    c = flag_known(c, "task_id", approved, "_assigned")
    pairs = t.task_requests.select("task_id", F.col("task_worker_id").alias("worker_id")) \
        .distinct().withColumn("_exists", F.lit(True))
    c = c.join(pairs, ["task_id", "worker_id"], "left")
    before = (F.when(~F.col("_actor"), F.lit("unauthorized"))
              .when(F.col("task_id").isNull() | F.col("worker_id").isNull(), F.lit("invalid"))
              .when(~F.col("_task") | ~F.col("_worker"), F.lit("missing_parent"))
              .when(F.col("_assigned"), F.lit("already_assigned"))
              .when(F.col("_exists"), F.lit("noop")))
    c = c.withColumn("_before", before)
    c = flag_first(c, F.col("_before").isNull(), ["task_id", "worker_id"], "seq", "_win")
    outcome = F.coalesce(F.col("_before"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("noop")))
    c = c.withColumn("outcome", outcome)
    c = cut_lineage(c)
    c = c.withColumn("id", F.when(F.col("outcome") == "applied", next_ids(t.task_requests, F.col("seq"))))
    added = c.where(F.col("outcome") == "applied").select(
        "id", "task_id", F.col("worker_id").alias("task_worker_id"), "ts")
    requests = t.task_requests.unionByName(with_defaults(added, "task_requests", now=F.col("ts")))
    return WriteResult(t.replace(task_requests=requests),
                       c.select("seq", "outcome", "id", "task_id", "worker_id"))


# -------------------------------------------------------------- withdraw

def withdraw_requests(t: Tables, cmds: DataFrame) -> WriteResult:
    """Workers withdraw their own pending requests, with their payments."""
    c = _with_actor(t, cmds).join(_pending_pairs(t), ["task_id", "worker_id"], "left")
    unauthorized = ~F.col("_actor") | ~F.col("actor_id").eqNullSafe(F.col("worker_id"))
    before = (F.when(unauthorized, F.lit("unauthorized"))
              .when(F.col("_request_id").isNull(), F.lit("noop")))
    c = c.withColumn("_before", before)
    c = flag_first(c, F.col("_before").isNull(), ["task_id", "worker_id"], "seq", "_win")
    c = c.withColumn("outcome", F.coalesce(
        F.col("_before"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("noop"))))
    c = cut_lineage(c)
    applied = c.where(F.col("outcome") == "applied")
    gone = (t.task_requests.where(F.col("status") == "pending")
            .join(applied.select("task_id", F.col("worker_id").alias("task_worker_id"), "seq"),
                  ["task_id", "task_worker_id"], "inner")
            .select("id", F.col("seq").alias("by")))
    tables, _ = cascade_delete(t, task_requests=gone)
    return WriteResult(tables, c.select(
        "seq", "outcome",
        F.when(F.col("outcome") == "applied", F.col("_request_id")).alias("request_id")))


# ---------------------------------------------------------------- reject

def reject_requests(t: Tables, cmds: DataFrame) -> WriteResult:
    """Task owners reject pending requests; each rejected request's version goes up."""
    c = _with_owner(t, _with_actor(t, cmds)).join(_pending_pairs(t), ["task_id", "worker_id"], "left")
    before = (F.when(~F.col("_actor"), F.lit("unauthorized"))
              .when(F.col("_owner").isNull(), F.lit("not_found"))
              .when(F.col("actor_id") != F.col("_owner"), F.lit("unauthorized"))
              .when(F.col("_request_id").isNull(), F.lit("noop")))
    c = c.withColumn("_before", before)
    c = flag_first(c, F.col("_before").isNull(), ["task_id", "worker_id"], "seq", "_win")
    c = c.withColumn("outcome", F.coalesce(
        F.col("_before"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("noop"))))
    c = cut_lineage(c)
    applied = c.where(F.col("outcome") == "applied").select(
        "task_id", F.col("worker_id").alias("task_worker_id"), F.lit(True).alias("_rejected"))
    r = t.task_requests.join(applied, ["task_id", "task_worker_id"], "left")
    r = r.withColumn("_hit", F.coalesce(F.col("_rejected"), F.lit(False)) & (F.col("status") == "pending"))
    hit = F.col("_hit")
    r = (r.withColumn("status", F.when(hit, F.lit("rejected")).otherwise(F.col("status")))
         .withColumn("version", F.when(hit, F.col("version") + 1).otherwise(F.col("version"))))
    applied_now = F.col("outcome") == "applied"
    return WriteResult(t.replace(task_requests=conform(r, t.task_requests)), c.select(
        "seq", "outcome", F.when(applied_now, F.col("_request_id")).alias("request_id"),
        F.when(applied_now, F.col("_request_version") + 1).cast("int").alias("version")))


# --------------------------------------------------------------- approve

def assign_workers(t: Tables, winners: DataFrame) -> tuple[Tables, Removed]:
    """Give tasks to their winners (task_id, worker_id, seq, ts), at most one per task.

    Each winner is assigned, their pending request approved, and the task's other
    unapproved requests deleted with their payments.
    """
    others = (t.task_requests.join(winners.select("task_id", F.col("worker_id").alias("_w"), "seq"),
                                   "task_id", "inner")
              .where((F.col("status") != "approved") & (F.col("task_worker_id") != F.col("_w")))
              .select("id", F.col("seq").alias("by")))
    tables, removed = cascade_delete(t, task_requests=others)

    w = winners.select(F.col("task_id").alias("id"), F.col("worker_id").alias("_w"),
                       F.col("ts").alias("_ts"))
    tasks = tables.tasks.join(w, "id", "left")
    won = F.col("_w").isNotNull()
    tasks = (tasks.withColumn("worker_id", F.when(won, F.col("_w")).otherwise(F.col("worker_id")))
             .withColumn("status", F.when(won, F.lit("assigned")).otherwise(F.col("status")))
             .withColumn("version", F.when(won, F.col("version") + 1).otherwise(F.col("version")))
             .withColumn("updated_at", F.when(won, F.col("_ts")).otherwise(F.col("updated_at"))))
    pairs = winners.select("task_id", F.col("worker_id").alias("task_worker_id"), F.lit(True).alias("_ok"))
    r = tables.task_requests.join(pairs, ["task_id", "task_worker_id"], "left")
    hit = F.coalesce(F.col("_ok"), F.lit(False)) & (F.col("status") == "pending")
    r = r.select(*[F.when(hit, F.lit("approved")).otherwise(F.col(c)).alias(c) if c == "status"
                   else F.when(hit, F.col(c) + 1).otherwise(F.col(c)).alias(c) if c == "version" else F.col(c)
                   for c in t.task_requests.columns])
    return tables.replace(tasks=conform(tasks, t.tasks), task_requests=conform(r, t.task_requests)), removed


def approve_requests(t: Tables, cmds: DataFrame) -> WriteResult:
    """Owners approve one pending request per task, as one consistent change (see ``assign_workers``)."""
    c = _with_owner(t, _with_actor(t, cmds)).join(_pending_pairs(t), ["task_id", "worker_id"], "left")
    stale = F.col("expected_version").isNotNull() & (F.col("expected_version") != F.col("_task_version"))
    before = (F.when(~F.col("_actor"), F.lit("unauthorized"))
              .when(F.col("_owner").isNull(), F.lit("not_found"))
              .when(F.col("actor_id") != F.col("_owner"), F.lit("unauthorized"))
              .when(F.col("_request_id").isNull(), F.lit("not_found"))
              .when(stale, F.lit("edit_conflict")))
    c = c.withColumn("_before", before)
    c = flag_first(c, F.col("_before").isNull(), ["task_id"], "seq", "_win")
    c = c.withColumn("outcome", F.coalesce(
        F.col("_before"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("edit_conflict"))))
    c = cut_lineage(c)
    new, removed = assign_workers(t, c.where(F.col("outcome") == "applied").select("task_id", "worker_id", "seq", "ts"))

    deleted = count_by(removed.task_requests, "_deleted")
    out = c.join(deleted.withColumnRenamed("by", "seq"), "seq", "left")
    applied_now = F.col("outcome") == "applied"
    return WriteResult(new, out.select(
        "seq", "outcome", "task_id", "worker_id",
        F.when(applied_now, F.col("_task_version") + 1).cast("int").alias("task_version"),
        F.when(applied_now, F.coalesce(F.col("_deleted"), F.lit(0))).cast("int").alias("requests_deleted")))


# --------------------------------------------------------------- deletes

def delete_tasks(t: Tables, cmds: DataFrame) -> WriteResult:
    """Owners delete tasks in any status, with their requests and payments."""
    c = _with_owner(t, _with_actor(t, cmds))
    valid = F.col("_actor") & F.col("_owner").isNotNull() & (F.col("actor_id") == F.col("_owner"))
    c = flag_first(c, valid, ["task_id"], "seq", "_win")
    outcome = (F.when(~F.col("_actor"), F.lit("unauthorized"))
               .when(F.col("_owner").isNull(), F.lit("not_found"))
               .when(F.col("seq") > F.col("_win_order"), F.lit("not_found"))
               .when(F.col("actor_id") != F.col("_owner"), F.lit("unauthorized"))
               .otherwise(F.lit("applied")))
    c = c.withColumn("outcome", outcome)
    c = cut_lineage(c)
    seeds = c.where(F.col("outcome") == "applied").select(F.col("task_id").alias("id"),
                                                          F.col("seq").alias("by"))
    tables, removed = cascade_delete(t, tasks=seeds)
    out = c.join(count_by(removed.task_requests, "_n").withColumnRenamed("by", "seq"), "seq", "left")
    return WriteResult(tables, out.select(
        "seq", "task_id", "outcome",
        F.when(F.col("outcome") == "applied", F.coalesce(F.col("_n"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("removed_requests")))


def delete_users(t: Tables, cmds: DataFrame) -> WriteResult:
    """Users delete themselves, with their tasks, requests, payments and tokens."""
    c = _with_actor(t, cmds)
    c = flag_first(c, F.col("_actor"), ["actor_id"], "seq", "_win")
    c = c.withColumn("outcome", F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("unauthorized")))
    c = cut_lineage(c)
    seeds = c.where(F.col("_win")).select(F.col("actor_id").alias("id"), F.col("seq").alias("by"))
    tables, removed = cascade_delete(t, users=seeds)
    out = (c.join(count_by(removed.tasks, "_tasks").withColumnRenamed("by", "seq"), "seq", "left")
           .join(count_by(removed.task_requests, "_requests").withColumnRenamed("by", "seq"), "seq", "left"))
    return WriteResult(tables, out.select(
        "seq", "actor_id", "outcome",
        F.coalesce(F.col("_tasks"), F.lit(0)).cast("long").alias("removed_tasks"),
        F.coalesce(F.col("_requests"), F.lit(0)).cast("long").alias("removed_requests")))


def delete_colleges(t: Tables, cmds: DataFrame) -> WriteResult:
    """Delete colleges with everything that depends on them."""
    c = _with_actor(t, cmds)
    c = flag_known(c, "college_id", t.colleges, "_college")
    c = flag_first(c, F.col("_actor") & F.col("_college"), ["college_id"], "seq", "_win")
    outcome = (F.when(~F.col("_actor"), F.lit("unauthorized"))
               .when(F.col("_win"), F.lit("applied")).otherwise(F.lit("not_found")))
    c = c.withColumn("outcome", outcome)
    c = cut_lineage(c)
    seeds = c.where(F.col("outcome") == "applied").select(F.col("college_id").alias("id"),
                                                          F.col("seq").alias("by"))
    tables, removed = cascade_delete(t, colleges=seeds)
    out = (c.join(count_by(removed.users, "_users").withColumnRenamed("by", "seq"), "seq", "left")
           .join(count_by(removed.tasks, "_tasks").withColumnRenamed("by", "seq"), "seq", "left"))
    return WriteResult(tables, out.select(
        "seq", "college_id", "outcome",
        F.coalesce(F.col("_users"), F.lit(0)).cast("long").alias("removed_users"),
        F.coalesce(F.col("_tasks"), F.lit(0)).cast("long").alias("removed_tasks")))
