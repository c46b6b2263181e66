"""Reports against their SQL statements; jobs that go on from published snapshots."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tasklane.operators import workflow
from tasklane.operators.reports import rank_in_groups
from tasklane.plans import reports, writes
from tasklane.sources.snapshot import latest_snapshot, read_input, read_tables

from conftest import assert_same_rows, data_root

JOBS = ["worker_leaderboard", "college_monthly_report", "route_health_hourly", "task_digest"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_report_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_same_rows(getattr(reports, name)(spark, root), getattr(reports, f"{name.upper()}_SQL"), root)


def test_digest_messages(spark, scratch_dir):
    root = data_root("odd")
    digest = {}
    for r in sorted(reports.task_digest(spark, root, target_root=scratch_dir).collect()):
        digest.setdefault(r.user_id, []).append(r.task_id)
    t = read_tables(spark, root)
    titles = {r.id: r.title for r in t.tasks.collect()}
    tokens = {}
    for r in t.fcm_tokens.collect():
        tokens.setdefault(r.user_id, set()).add(r.token)
    messages = [json.loads(line) for path in glob.glob(os.path.join(scratch_dir, "digest=*", "*.json")) for line in open(path)]
    assert {m["user_id"]: (m["titles"], m["tokens"]) for m in messages} == {
        u: ([titles[i] for i in tasks], sorted(tokens[u])) for u, tasks in digest.items()}
    assert len(messages) == len(digest)


def test_ranks_of_a_group_that_spans_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, 2).otherwise(1).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    ranked = rank_in_groups(rows, ["g"], [F.col("v").desc()], "rank").collect()
    for g in (1, 2):
        own = sorted((r.rank, r.v) for r in ranked if r.g == g)
        assert [r for r, _ in own] == list(range(1, len(own) + 1))
        assert [v for _, v in own] == sorted((v for _, v in own), reverse=True)


def test_jobs_go_on_from_published_snapshots(spark, scratch_dir):
    root = data_root("sf0.01")
    log = read_input(spark, root, "action_log")
    folder, t = root, read_tables(spark, root)
    for action, name in (("submit", "submit_requests"), ("approve", "approve_requests"), ("delete_user", "delete_users")):
        getattr(writes, name)(spark, root, target_root=scratch_dir, tables_root=folder)
        folder = latest_snapshot(spark, scratch_dir)
        t = getattr(workflow, name)(t, log.where(F.col("action") == action)).tables
    assert t.users.count() < read_tables(spark, root).users.count()
    for name, want in t.items():
        got = getattr(read_tables(spark, folder), name)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
