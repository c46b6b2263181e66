"""The command log applied in order: every command sees what earlier ones changed."""

from __future__ import annotations

import datetime as dt

import pytest

from tasklane import schemas
from tasklane.operators import workflow
from tasklane.operators.action_log import apply_action_log
from tests.test_hand_cases import T0, build

STEPS = {"submit": workflow.submit_requests, "withdraw": workflow.withdraw_requests, "reject": workflow.reject_requests,
         "approve": workflow.approve_requests, "delete_task": workflow.delete_tasks, "delete_user": workflow.delete_users,
         "delete_college": workflow.delete_colleges}

# action, actor, task, worker, college, expected version, outcome
LOG = [
    ("withdraw", 2, 1, 2, None, None, "applied"),
    ("submit", 2, 1, 2, None, None, "applied"),
    ("approve", 1, 1, 2, None, 1, "applied"),
    ("approve", 1, 1, 3, None, None, "not_found"),
    ("submit", 3, 1, 3, None, None, "already_assigned"),
    ("delete_task", 1, 1, None, None, None, "applied"),
    ("approve", 1, 1, 2, None, None, "not_found"),
    ("submit", 3, 2, 3, None, None, "applied"),
    ("reject", 1, 2, 3, None, None, "applied"),
    ("delete_college", 3, None, None, 2, None, "applied"),
    ("delete_college", 3, None, None, 1, None, "unauthorized"),
    ("submit", 1, 2, 3, None, None, "missing_parent"),
    ("delete_user", 2, None, None, None, None, "applied"),
    ("delete_user", 2, None, None, None, None, "unauthorized"),
    ("reject", 1, 3, 1, None, None, "not_found"),
]


@pytest.fixture(scope="module")
def tables(spark):
    user = lambda i, college: dict(id=i, college_id=college, name=f"U{i}", email=f"u{i}@mail.ex", mobile=f"90{i}", avatar="default",
                                   dept="cs", tasks_completed=0, earned=0, rating=0.0, created_at=T0, version=1)
    task = lambda i, owner, payment=None: dict(id=i, user_id=owner, college_id=1, title="T", description="d", category="Delivery",
                                               status="open", created_at=T0, updated_at=T0, images=[], files=[], scope="college",
                                               payment_id=payment, version=1)
    request = lambda i, task_id, worker: dict(id=i, task_id=task_id, task_worker_id=worker, status="pending", version=1, created_at=T0)
    return build(spark, colleges=[dict(id=i, name=f"C{i}", domain=f"a@c{i}.ex", version=1) for i in (1, 2)],
                 users=[user(1, 1), user(2, 1), user(3, 2)], tasks=[task(1, 1, 1), task(2, 1), task(3, 2)],
                 task_requests=[request(1, 1, 2), request(2, 1, 3), request(3, 99, 1)],
                 payment_details=[dict(id=1, task_request_id=2, task_owner_id=1, amount=9, razorpay_order_id="o", status="pending",
                                       created_at=T0, updated_at=T0, version=1)])


def test_outcomes_and_tables_equal_one_by_one_application(spark, tables):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), actor, action, task, worker, college, version)
            for i, (action, actor, task, worker, college, version, _) in enumerate(LOG)]
    fields = ["seq", "ts", "actor_id", "action", "task_id", "worker_id", "college_id", "expected_version"]
    schema = schemas.INPUT_SCHEMAS["action_log"]
    log = spark.createDataFrame([tuple(dict(zip(fields, r))[f.name] for f in schema.fields) for r in rows], schema)
    result = apply_action_log(tables, log)
    assert [r["outcome"] for r in result.outcomes.orderBy("seq").collect()] == [c[-1] for c in LOG]

    now = tables
    for seq, command in enumerate(LOG, 1):
        step = STEPS[command[0]](now, log.where(f"seq = {seq}"))
        assert step.outcomes.first()["outcome"] == command[-1]
        now = type(now)(**{name: spark.createDataFrame(df.collect(), df.schema) for name, df in step.tables.items()})
    for name, want in now.items():
        got = getattr(result.tables, name)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
