"""Cascading deletes with attribution to the command that caused them.

Seeds name rows to delete directly, each with ``by``: the seq (or body id)
of the command deleting it.  The cascade follows the database's rules:
users of deleted colleges; tasks of deleted colleges or posted by deleted
users; requests of deleted tasks or by deleted users; payments of deleted
requests or owned by deleted users; tokens of deleted users; then
``tasks.payment_id`` is set to NULL where its payment went.  A row reached
along several paths is attributed to the lowest ``by``.

Every step is a join of a table with the (id, by) rows of its deleted
parents followed by a ``min(by)`` per id, so a parent with many children
costs one partial aggregation, not a fan-out.  Each set of deleted ids is
checkpointed: it is small next to its table, and every later step and every
rewritten table reads it, so the joins that found it run once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


@dataclass(frozen=True)
class Removed:
    """Deleted ids with the ``by`` of the command each is attributed to."""

    colleges: DataFrame
    users: DataFrame
    tasks: DataFrame
    task_requests: DataFrame
    payment_details: DataFrame
    fcm_tokens: DataFrame


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "id bigint, by bigint")


def _reached(table: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """(id, by) of ``table`` rows whose ``column`` names a deleted parent."""
    return table.select("id", column).join(
        parents.select(F.col("id").alias(column), "by"), column, "inner").select("id", "by")


def _lowest(*parts: DataFrame) -> DataFrame:
    """(id, lowest by) over all paths; stored once, since every later step reads it."""
    merged = reduce(lambda a, b: a.unionByName(b), parts).groupBy("id").agg(F.min("by").alias("by"))
    return cut_lineage(merged)


def cascade_delete(t: Tables, colleges: DataFrame | None = None, users: DataFrame | None = None,
                   tasks: DataFrame | None = None,
                   task_requests: DataFrame | None = None) -> tuple[Tables, Removed]:
    """Delete the seed rows and everything that depends on them.

    Tables that no seed can reach are returned unchanged (the same
    DataFrames), so a publisher need not rewrite them.
    """
    none = _empty(t.colleges.sparkSession)
    reach_colleges = colleges is not None
    reach_users = reach_colleges or users is not None
    reach_tasks = reach_users or tasks is not None
    reach_requests = reach_tasks or task_requests is not None

    colleges_del = _lowest(colleges) if reach_colleges else none
    users_del = (_lowest(*[p for p in (users, _reached(t.users, "college_id", colleges_del)
                                        if reach_colleges else None) if p is not None])
                 if reach_users else none)
    task_parts = [tasks] if tasks is not None else []
    if reach_colleges:
        task_parts.append(_reached(t.tasks, "college_id", colleges_del))
    if reach_users:
        task_parts.append(_reached(t.tasks, "user_id", users_del))
    tasks_del = _lowest(*task_parts) if reach_tasks else none
    request_parts = [task_requests] if task_requests is not None else []
    if reach_tasks:
        request_parts.append(_reached(t.task_requests, "task_id", tasks_del))
    if reach_users:
        request_parts.append(_reached(t.task_requests, "task_worker_id", users_del))
    requests_del = _lowest(*request_parts) if reach_requests else none
    payment_parts = [_reached(t.payment_details, "task_request_id", requests_del)] if reach_requests else []
    if reach_users:
        payment_parts.append(_reached(t.payment_details, "task_owner_id", users_del))
    payments_del = _lowest(*payment_parts) if payment_parts else none
    tokens_del = _lowest(_reached(t.fcm_tokens, "user_id", users_del)) if reach_users else none

    def keep(df: DataFrame, gone: DataFrame, reached: bool) -> DataFrame:
        return df.join(gone.select("id"), "id", "left_anti") if reached else df

    tasks_kept = keep(t.tasks, tasks_del, reach_tasks)
    new = Tables(
        colleges=keep(t.colleges, colleges_del, reach_colleges),
        users=keep(t.users, users_del, reach_users),
        tasks=_null_removed_payments(tasks_kept, payments_del) if reach_requests else tasks_kept,
        task_requests=keep(t.task_requests, requests_del, reach_requests),
        payment_details=keep(t.payment_details, payments_del, reach_requests),
        fcm_tokens=keep(t.fcm_tokens, tokens_del, reach_users),
    )
    return new, Removed(colleges_del, users_del, tasks_del, requests_del, payments_del, tokens_del)


def left_at(t: Tables, removed: Removed, seq: int) -> Tables:
    """What is left of the tables after the command ``seq``, when all it and earlier ones removed is gone."""
    gone = {name: getattr(removed, name).where(F.col("by") <= seq) for name, _ in t.items()}
    left = Tables(**{name: df.join(gone[name].select("id"), "id", "left_anti") for name, df in t.items()})
    return left.replace(tasks=_null_removed_payments(left.tasks, gone["payment_details"]))


def _null_removed_payments(tasks: DataFrame, payments_del: DataFrame) -> DataFrame:
    gone = payments_del.select(F.col("id").alias("payment_id"), F.lit(True).alias("_gone"))
    return tasks.join(gone, "payment_id", "left").select(*[
        F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("payment_id"))
        .alias("payment_id") if c == "payment_id" else F.col(c) for c in tasks.columns])


def count_by(removed: DataFrame, name: str) -> DataFrame:
    """Rows removed per ``by``, as column ``name``."""
    return removed.groupBy("by").agg(F.count(F.lit(1)).alias(name))

