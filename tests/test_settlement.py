"""Payments settled by callbacks, against taking the callbacks one by one.  Key, orders and callbacks are made up."""

import copy
import datetime as dt
import hashlib
import hmac
import random

import pytest

from tasklane import schemas
from tasklane.operators.payments import refunds_due
from tasklane.operators.settlement import settle_payments
from test_service_replay import Service, crowded, rows

KEY = "made-up key"


def sign(order, payment):
    return hmac.new(KEY.encode(), f"{order}|{payment}".encode(), hashlib.sha256).hexdigest()


def market(spark, seed):
    """Crowded tables with a payment for most requests, some under one order id, and callbacks for them."""
    pick = random.Random(seed)
    t = crowded(spark, seed)[0]
    at = dt.datetime(2026, 7, 2)
    payments = [(i, i + 1 if i % 9 == 0 else i, i % 12, 5, "old" if i % 11 == 0 else None, f"o{i % 20}", None, "pending", at, at, 1)
                for i in range(33) if i % 5]
    calls = []
    for n in range(90):
        order, payment = f"o{pick.randrange(22)}", f"p{pick.randrange(3)}"
        signature = pick.choice([sign(order, payment)] * 5 + [None, "wrong", sign(order, payment).upper()])
        calls.append((n, at + dt.timedelta(minutes=pick.randrange(99)), at, order, payment, signature))
    calls.append((90, at, at, None, "p", "x"))
    return t.replace(payment_details=spark.createDataFrame(payments, schemas.PAYMENT_DETAILS)), spark.createDataFrame(
        calls, schemas.PAYMENT_CALLBACKS)


def settle(service, c):
    if c["razorpay_order_id"] is None or c["razorpay_signature"] != sign(c["razorpay_order_id"], c["razorpay_payment_id"]):
        return "invalid", None, None, None, None
    payment = min((p for p in service.t["payment_details"].values() if p["razorpay_order_id"] == c["razorpay_order_id"]),
                  key=lambda p: p["id"], default=None)
    request = payment and service.t["task_requests"].get(payment["task_request_id"])
    task = request and service.t["tasks"].get(request["task_id"])
    if task is None:
        return "not_found", None, None, None, None
    if payment["razorpay_payment_id"] is not None:
        return "noop", None, None, None, None
    payment.update(razorpay_payment_id=c["razorpay_payment_id"], razorpay_signature=c["razorpay_signature"], status="funded",
                   version=payment["version"] + 1, updated_at=c["event_ts"])
    approved = request["status"] == "pending"
    if approved:
        service.command({"action": "approve", "actor_id": task["user_id"], "worker_id": request["task_worker_id"], "task_id": task["id"],
                         "expected_version": None, "ts": c["event_ts"]})
    return "applied", payment["id"], task["id"], request["task_worker_id"], approved


@pytest.mark.parametrize("seed", range(4))
def test_equals_one_callback_at_a_time(spark, seed):
    t, calls = market(spark, seed)
    keys = spark.createDataFrame([(KEY,)], "key string")
    service = Service(t)
    want = {c["callback_id"]: settle(service, c) for c in sorted(rows(calls), key=lambda c: c["callback_id"])}
    result = settle_payments(t, calls, keys)
    assert {r[0]: tuple(r)[1:] for r in result.outcomes.collect()} == want
    assert {"applied", "noop", "not_found", "invalid"} == {o[0] for o in want.values()}
    for name, df in result.tables.items():
        assert {r["id"]: r for r in rows(df)} == service.t[name], name
    again = settle_payments(result.tables, calls, keys).outcomes
    assert again.where("outcome = 'applied'").isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_refunds(spark, seed):
    t, calls = market(spark, seed)
    tables = copy.deepcopy(Service(t).t)
    genuine = [c for c in rows(calls) if c["razorpay_order_id"] and c["razorpay_signature"] == sign(c["razorpay_order_id"], c["razorpay_payment_id"])]
    want = {}
    for order, payment in {(c["razorpay_order_id"], c["razorpay_payment_id"]) for c in genuine}:
        own = [c for c in genuine if c["razorpay_order_id"] == order]
        paid_at = min(c["event_ts"] for c in own if c["razorpay_payment_id"] == payment)
        row = min((p for p in tables["payment_details"].values() if p["razorpay_order_id"] == order), key=lambda p: p["id"], default=None)
        if row is None:
            want[order, payment] = ("unknown_order", None, None, None, paid_at)
            continue
        kept = row["razorpay_payment_id"] or min(own, key=lambda c: c["callback_id"])["razorpay_payment_id"]
        request = tables["task_requests"].get(row["task_request_id"])
        others = [r for r in tables["task_requests"].values() if request and r["task_id"] == request["task_id"]]
        if kept != payment:
            reason = "paid_twice"
        elif row["status"] == "refunded" and row["razorpay_payment_id"]:
            continue
        elif request is None or request["task_id"] not in tables["tasks"]:
            reason = "no_task"
        elif request["status"] == "rejected":
            reason = "rejected"
        elif request["status"] != "approved" and any(r["status"] == "approved" for r in others):
            reason = "other_worker"
        else:
            continue
        want[order, payment] = (reason, row["id"], row["task_owner_id"], row["amount"], paid_at)
    got = refunds_due(t, calls, spark.createDataFrame([(KEY,)], "key string"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want
