"""Quality checks agree with their SQL statements and with small hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.operators import quality
from tasklane.plans import quality as jobs
from tasklane.sources.snapshot import Tables, read_tables

from conftest import assert_same_rows, data_root

JOBS = [
    (jobs.validate_rows, jobs.VALIDATE_ROWS_SQL),
    (jobs.unique_violations, jobs.UNIQUE_VIOLATIONS_SQL),
    (jobs.orphan_rows, jobs.ORPHAN_ROWS_SQL),
    (jobs.assignment_consistency, jobs.ASSIGNMENT_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_audit_covers_every_check(spark):
    root = data_root("odd")
    audit = {r["check"]: r["failures"] for r in jobs.integrity_audit(spark, root).collect()}
    assert len(audit) == 12 + 12 + 9
    orphans = jobs.orphan_rows(spark, root).groupBy("ref").count().collect()
    for r in orphans:
        assert audit[f"ref:{r['ref']}"] == r["count"]
    valid = jobs.validate_rows(spark, root).groupBy("table_name", "field").count().collect()
    for r in valid:
        assert audit[f"valid:{r['table_name']}.{r['field']}"] == r["count"]


def test_repair_leaves_no_orphans(spark, scratch_dir):
    root = data_root("odd")
    report = jobs.repair_snapshot(spark, root, target_root=scratch_dir)
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == set(schemas.ENTITY_SCHEMAS)
    for r in rows.values():
        assert r["rows_after"] == r["rows_before"] - r["rows_removed"]
    after, _ = quality.cascade(read_tables(spark, root))
    assert quality.orphan_rows(after).count() == 0
    assert rows["users"]["rows_after"] == after.users.count()


def _tables(spark, **rows):
    frames = {}
    for name, schema in schemas.ENTITY_SCHEMAS.items():
        data = rows.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        frames[name] = spark.createDataFrame(full, schema)
    return Tables(**frames)


def test_cascade_reaches_tasks_through_posters_and_nulls_payment(spark):
    now = dt.datetime(2026, 1, 1)
    t = _tables(
        spark,
        colleges=[{"id": 1, "name": "A", "domain": "a@a.ex", "version": 1}],
        users=[{"id": 1, "college_id": 1}, {"id": 2, "college_id": 9}],
        tasks=[{"id": 1, "user_id": 1, "college_id": 1, "payment_id": 5, "created_at": now},
               {"id": 2, "user_id": 2, "college_id": 1, "created_at": now}],
        task_requests=[{"id": 5, "task_id": 2, "task_worker_id": 1},
                       {"id": 6, "task_id": 1, "task_worker_id": 1}],
        payment_details=[{"id": 5, "task_request_id": 5, "task_owner_id": 1}],
        fcm_tokens=[{"id": 1, "user_id": 2, "token": "x"}],
    )
    after, nulled = quality.cascade(t)
    assert [r.id for r in after.users.collect()] == [1]
    assert [(r.id, r.payment_id) for r in after.tasks.collect()] == [(1, None)]
    assert [r.id for r in after.task_requests.collect()] == [6]
    assert after.payment_details.count() == 0 and after.fcm_tokens.count() == 0
    assert nulled.count() == 1


def test_validation_messages_in_rule_order(spark):
    t = _tables(
        spark,
        colleges=[{"id": 1, "name": "", "domain": "no-at-sign"},
                  {"id": 2, "name": "x" * 256, "domain": "a b@c.d"}],
        tasks=[{"id": 3, "title": "T", "category": "delivery", "status": "open", "price": 0},
               {"id": 4, "title": "T", "category": "Delivery", "status": "open", "price": -5,
                "expiry": dt.datetime(2026, 1, 1)}],
    )
    got = {(r.table_name, r.id, r.field): r.message for r in quality.validate_rows(t).collect()}
    assert got == {
        ("colleges", 1, "name"): "is required",
        ("colleges", 1, "domain"): "must be a type of email",
        ("colleges", 2, "name"): "is too long",
        ("colleges", 2, "domain"): "must be a type of email",
        ("tasks", 3, "category"): "is not a known category",
        ("tasks", 3, "price"): "is required",
        ("tasks", 3, "expiry"): "is required",
    }


def test_snapshot_round_trip_and_partial_publish(spark, scratch_dir):
    from tasklane.sources.snapshot import read_snapshot, write_snapshot

    root = data_root("odd")
    t = read_tables(spark, root)
    changed = t.replace(fcm_tokens=t.fcm_tokens.where("user_id % 2 = 0"))
    folder = write_snapshot(changed, scratch_dir, base=t, base_root=root)
    back = read_snapshot(spark, folder)
    import os

    assert not os.path.exists(os.path.join(folder, "users.parquet"))
    assert os.path.exists(os.path.join(folder, "fcm_tokens.parquet"))
    for name, df in changed.items():
        other = getattr(back, name)
        assert other.columns == df.columns
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.integrity_audit, jobs.INTEGRITY_AUDIT_SQL),
                                     (jobs.repair_snapshot, jobs.REPAIR_SNAPSHOT_SQL)],
                         ids=["integrity_audit", "repair_snapshot"])
def test_summaries_match_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_no_task_gets_most_of_the_values(spark, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 50)
    now = dt.datetime(2026, 5, 4)
    rows = {"fcm_tokens": [(i % 990, 1, "t", now) for i in range(1000)]}
    tables = Tables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.ENTITY_SCHEMAS.items()})
    found = quality.unique_violations(tables).collect()
    assert sorted(map(tuple, found)) == sorted(("fcm_tokens.id", str(i), 2, [i, i]) for i in range(10))
    dealt = quality.dealt_by_value(quality.rule_values(tables))
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) < 150
