"""Small hand-made cases with answers worked out from the service's rules."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.functions.signing import hmac_sha256_hex, read_key
from tasklane.operators import entities, views, workflow
from tasklane.operators.paging import Page
from tasklane.sources.snapshot import Tables

T0 = dt.datetime(2026, 1, 1)


def build(spark, **rows):
    frames = {}
    for name, schema in schemas.ENTITY_SCHEMAS.items():
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(full, schema)
    return Tables(**frames)


@pytest.fixture(scope="module")
def t(spark):
    def user(i, college, name, rating):
        return dict(id=i, college_id=college, name=name, email=f"u{i}@mail.ex", mobile=f"90{i}",
                    avatar="default", dept="cs", tasks_completed=0, earned=0, rating=rating,
                    created_at=T0, version=1)

    def task(i, owner, worker, college, category, price, status, payment=None):
        return dict(id=i, user_id=owner, worker_id=worker, college_id=college, title=f"Task {i}",
                    description="d", category=category, price=price, status=status,
                    created_at=T0 + dt.timedelta(hours=i), updated_at=T0, expiry=T0, images=[], files=[],
                    scope="college", payment_id=payment, version=1)

    return build(
        spark,
        colleges=[dict(id=1, name="North University", domain="a@north.ex", version=1),
                  dict(id=2, name="South University", domain="a@south.ex", version=1),
                  dict(id=3, name="East College of Technology", domain="a@east.ex", version=1)],
        users=[user(1, 1, "Ana", 4.5), user(2, 1, "bo", 3.0), user(3, 2, "Cy", 4.5), user(4, 3, "Di", 0.0)],
        tasks=[task(1, 1, None, 1, "Delivery", 200, "open", payment=1), task(2, 1, None, 1, "Fashion", 500, "open"),
               task(3, 2, None, 1, "Delivery", None, "open"), task(4, 2, 3, 1, "Delivery", 200, "assigned"),
               task(5, 3, None, 1, "IT Support", 200, "open"), task(6, 4, None, 3, "Delivery", 100, "open")],
        task_requests=[dict(id=1, task_id=1, task_worker_id=2, status="pending", version=1, created_at=T0),
                       dict(id=2, task_id=1, task_worker_id=3, status="pending", version=1, created_at=T0),
                       dict(id=3, task_id=1, task_worker_id=4, status="rejected", version=1, created_at=T0),
                       dict(id=4, task_id=4, task_worker_id=3, status="approved", version=1, created_at=T0)],
        payment_details=[dict(id=1, task_request_id=2, task_owner_id=1, amount=200, razorpay_order_id="order_1",
                              status="pending", created_at=T0, updated_at=T0, version=1)],
        fcm_tokens=[dict(id=1, user_id=1, token="a", created_at=T0), dict(id=2, user_id=1, token="a", created_at=T0),
                    dict(id=3, user_id=1, token="b", created_at=T0), dict(id=4, user_id=3, token="c", created_at=T0)],
    )


def ids(df, order="position"):
    return [r.id for r in df.orderBy(order).collect()]


def commands(spark, *rows):
    data = [(seq, T0, actor, action, task, worker, None, version)
            for seq, actor, action, task, worker, version in rows]
    return spark.createDataFrame(data, schemas.ACTION_LOG)


def test_feed_sorts_and_pages(t):
    page = views.open_task_feed(t, 1, Page(1, 10, "-price"))
    assert ids(page) == [3, 2, 1, 5] and {r.total_records for r in page.collect()} == {4}
    assert ids(views.open_task_feed(t, 1, Page(1, 10, "price"))) == [1, 5, 2, 3]
    assert ids(views.open_task_feed(t, 1, Page(1, 10, "name"))) == [1, 2, 5, 3]
    second = views.open_task_feed(t, 1, Page(2, 3, "-price")).collect()
    assert [(r.id, r.last_page) for r in second] == [(5, 2)]
    assert views.open_task_feed(t, 1, Page(3, 3, "-price")).count() == 0


def test_category_filter(t):
    assert ids(views.open_task_feed(t, 1, Page(), categories="Delivery")) == [1, 3]
    assert ids(views.open_task_feed(t, 1, Page(), categories="'Delivery','Fashion'")) == [1, 2, 3]
    with pytest.raises(ValueError):
        views.open_task_feed(t, 1, Page(), categories="Deliveries")


def test_worker_listing_shows_poster(t):
    rows = views.tasks_by_worker(t, 3, Page()).collect()
    assert [(r.id, r.user_name) for r in rows] == [(4, "bo")]


def test_details_and_checkout(spark, t):
    details = {r.id: [q.id for q in r.requesters] for r in views.task_details(t).collect()}
    assert details[1] == [1, 2, 3] and details[2] == []
    pairs = spark.createDataFrame([(2, 4)], "task_id long, worker_id long")
    assert views.checkout_summaries(t, pairs).count() == 1


def test_college_search(t):
    assert ids(views.search_colleges(t, "uni", Page(1, 10, "id"))) == [1, 2]
    assert ids(views.search_colleges(t, "n_rth", Page(1, 10, "id"))) == [1]


def test_tokens_and_removal(spark, t):
    tokens = {r.user_id: r.tokens for r in views.device_tokens(t).collect()}
    assert tokens[1] == ["a", "a", "b"]
    body = spark.createDataFrame([(1, T0, "device_token_delete", True, None, 1, "a")],
                                 "body_id long, ts timestamp, endpoint string, accepted boolean, "
                                 "reason string, user_id long, token string")
    result = entities.remove_device_tokens(t, body)
    assert [(r.outcome, r.removed) for r in result.outcomes.collect()] == [("applied", 2)]
    left = {r.user_id: r.tokens for r in views.device_tokens(result.tables).collect()}
    assert left[1] == ["b"]


def test_registration_settles_in_body_order(spark, t):
    rows = [(1, "x@mail.ex", "1"), (2, "x@mail.ex", "2"), (3, "y@mail.ex", "2")]
    bodies = spark.createDataFrame(
        [(i, T0, "register", None, True, None, 1, "New", email, mobile, "cs") for i, email, mobile in rows],
        "body_id long, ts timestamp, endpoint string, actor_id long, accepted boolean, reason string, "
        "college_id long, name string, email string, mobile string, dept string")
    result = entities.register_users(t, bodies)
    assert [r.outcome for r in result.outcomes.orderBy("body_id").collect()] == ["applied", "duplicate", "applied"]


def test_request_workflow(spark, t):
    out = workflow.submit_requests(t, commands(spark, (1, 2, "submit", 4, 2, None), (2, 4, "submit", 1, 4, None)))
    assert [r.outcome for r in out.outcomes.orderBy("seq").collect()] == ["already_assigned", "noop"]
    out = workflow.withdraw_requests(t, commands(spark, (1, 4, "withdraw", 1, 4, None)))
    assert [r.outcome for r in out.outcomes.collect()] == ["noop"]

    approved = workflow.approve_requests(t, commands(spark, (1, 1, "approve", 1, 2, None)))
    assert [r.outcome for r in approved.outcomes.collect()] == ["applied"]
    task1 = [r for r in approved.tables.tasks.collect() if r.id == 1][0]
    assert (task1.worker_id, task1.status, task1.version, task1.payment_id) == (2, "assigned", 2, None)
    requests = {r.id: r.status for r in approved.tables.task_requests.collect()}
    assert requests == {1: "approved", 4: "approved"}
    assert approved.tables.payment_details.count() == 0

    refused = workflow.approve_requests(t, commands(spark, (1, 2, "approve", 1, 2, None),
                                                    (2, 1, "approve", 1, 2, 7)))
    assert [r.outcome for r in refused.outcomes.orderBy("seq").collect()] == ["unauthorized", "edit_conflict"]
    assert refused.tables.task_requests.where("status = 'approved'").count() == 1


def test_deleting_a_user_and_a_college(spark, t):
    gone = workflow.delete_users(t, commands(spark, (1, 3, "delete_user", None, None, None))).tables
    assert 5 not in ids(gone.tasks, "id")
    assert ids(gone.task_requests, "id") == [1, 3]
    assert gone.payment_details.count() == 0 and ids(gone.fcm_tokens, "id") == [1, 2, 3]
    kept = {r.id: r for r in gone.tasks.collect()}
    assert kept[1].payment_id is None and kept[4].worker_id == 3

    cmd = spark.createDataFrame([(1, T0, 1, "delete_college", None, None, 1, None)], schemas.ACTION_LOG)
    left = workflow.delete_colleges(t, cmd).tables
    assert ids(left.colleges, "id") == [2, 3] and ids(left.users, "id") == [3, 4]
    assert ids(left.tasks, "id") == [6] and ids(left.fcm_tokens, "id") == [4]


def test_orders(spark, t):
    rows = [(1, 1, 200), (2, 1, 199), (3, 2, 200), (4, 3, 200)]
    bodies = spark.createDataFrame(
        [(i, T0, "order", 1, f"gw_{i}", True, None, 1, req, amount) for i, req, amount in rows],
        "body_id long, ts timestamp, endpoint string, actor_id long, gateway_order_id string, "
        "accepted boolean, reason string, task_id long, task_request_id long, amount long")
    result = entities.record_orders(t, bodies)
    got = [r.outcome for r in result.outcomes.orderBy("body_id").collect()]
    assert got == ["applied", "unauthorized", "duplicate", "not_found"]


def test_signature_of_fixture_key(spark, scratch_dir):
    path = os.path.join(scratch_dir, "key.txt")
    with open(path, "w") as fh:
        fh.write("fixture-key\n")  # made up for this test
    df = spark.createDataFrame([("order_1|pay_1",)], "m string")
    got = df.select(hmac_sha256_hex(F.col("m"), read_key(spark, path)).alias("h")).first().h
    assert got == "016092a09a87324a80d69b21bca6f5c8f4cd936d69b13d469d3b74226753ae21"
    assert got == hmac.new(b"fixture-key", b"order_1|pay_1", hashlib.sha256).hexdigest()
