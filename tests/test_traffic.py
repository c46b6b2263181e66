"""Limiter replay against a plain sequential replay; log analytics against SQL."""

import datetime as dt
import hashlib
import hmac
import os
from fractions import Fraction

import pytest

from tasklane.operators import payments, throttle
from tasklane.functions.signing import read_key

from conftest import data_root


def replay(rows, rate, burst):
    """Sequential token bucket over (event_id, client, ts_us) rows, in exact integers."""
    r = Fraction(rate)
    unit = 10**6 * r.denominator
    cap = burst * unit
    state, out = {}, {}
    for eid, client, us in sorted(rows, key=lambda x: (x[1], x[2], x[0])):
        tokens, last = state.get(client, (cap, us))
        tokens = min(cap, tokens + (us - last) * r.numerator)
        out[eid] = tokens >= unit
        state[client] = (tokens - unit if out[eid] else tokens, us)
    return out


def _micros(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6 + ts.microsecond


def test_fixture_burst(spark):
    base = dt.datetime(2026, 1, 1)
    times = [base] * 12 + [base + dt.timedelta(milliseconds=50)] + \
        [base + dt.timedelta(milliseconds=100)] * 2
    df = spark.createDataFrame([(i, "c", t) for i, t in enumerate(times)],
                               "event_id long, client string, ts timestamp")
    got = [r.allowed for r in throttle.throttle(df).orderBy("event_id").collect()]
    assert got == [True] * 10 + [False] * 3 + [True, False]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("rate,burst", [(10, 10), (Fraction(1, 43200), 3), (2, 1)])
def test_limiter_matches_sequential_replay(spark, scale, rate, burst):
    log = spark.read.parquet(os.path.join(data_root(scale), "access_log.parquet"))
    requests = throttle.distinct_requests(log)
    # A small time bucket forces segments to cross bucket borders.
    got = {r.event_id: r.allowed for r in throttle.throttle(requests, rate, burst, 5).collect()}
    rows = [(r.event_id, r.client, _micros(r.ts)) for r in requests.collect()]
    assert got == replay(rows, rate, burst)


def test_signatures_and_order_links(spark, scratch_dir):
    key = "test-only-key"  # made up for this test
    path = os.path.join(scratch_dir, "key.txt")
    with open(path, "w") as fh:
        fh.write(key + "\n")
    good = hmac.new(key.encode(), b"order_1|pay_1", hashlib.sha256).hexdigest()
    callbacks = spark.createDataFrame(
        [(1, "order_1", "pay_1", good), (2, "order_1", "pay_1", good.upper()),
         (3, "order_1", "pay_1", None), (4, "pay_1", "order_1", good), (5, None, "pay_1", good),
         (6, "order_9", "pay_1", good), (7, "order_1", "pay_1", " " + good)],
        "callback_id long, razorpay_order_id string, razorpay_payment_id string, "
        "razorpay_signature string")
    details = spark.createDataFrame([(4, "order_1", "pay_1"), (3, "order_1", None), (8, "order_2", "x")],
                                    "id long, razorpay_order_id string, razorpay_payment_id string")
    keys = read_key(spark, path)
    got = {r.callback_id: (r.signature_valid, r.payment_id)
           for r in payments.verify_payments(callbacks, details, keys).collect()}
    assert got == {1: (True, 3), 2: (False, 3), 3: (False, 3), 4: (False, None), 5: (False, None),
                   6: (False, None), 7: (False, 3)}
    rec = {r.id: (r.callbacks, r.valid_callbacks, r.paid, r.payment_matches)
           for r in payments.payment_reconciliation(details, callbacks, keys).collect()}
    assert rec == {4: (4, 1, True, True), 3: (4, 1, True, None), 8: (0, 0, False, False)}


def test_hot_client_is_split_and_exact(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2026, 5, 4)
    rows, clock = [], {}
    for i in range(3000):
        client = "hot" if i % 3 == 0 else f"c{rng.randrange(50)}"
        gap = rng.choice([0, 20_000, 90_000, 400_000, 1_500_000])
        clock[client] = clock.get(client, 0) + gap
        rows.append((i, client, base + dt.timedelta(microseconds=clock[client])))
    df = spark.createDataFrame(rows, "event_id long, client string, ts timestamp")
    segments = throttle.segment_requests(df, 10, 10, bucket_seconds=5).where("client = 'hot'")
    assert segments.select("segment").distinct().count() > 50
    got = {r.event_id: r.allowed for r in throttle.throttle(df, 10, 10, bucket_seconds=5).collect()}
    assert got == replay([(e, c, _micros(t)) for e, c, t in rows], 10, 10)


@pytest.mark.parametrize("rate, burst", [(10, 10), (Fraction(7, 3), 4), (5, 1)])
def test_client_that_never_pauses_is_split_into_pieces(spark, rate, burst):
    import random

    rng = random.Random(11)
    base = dt.datetime(2026, 5, 4)
    rows, clock = [], 0
    for i in range(6000):
        # Mostly faster than the refill, with calmer stretches, and never a pause that fills the bucket.
        clock += rng.choice([0, 13_007, 40_011]) if i // 500 % 3 else rng.choice([60_001, 150_003])
        rows.append((i, "gateway", base + dt.timedelta(microseconds=clock)))
    df = spark.createDataFrame(rows, "event_id long, client string, ts timestamp")
    pieces = throttle.segment_requests(df, rate, burst, 5, 300)
    assert pieces.select("segment").distinct().count() < 5 < pieces.select("piece").distinct().count()
    got = {r.event_id: r.allowed for r in throttle.throttle(df, rate, burst, 5, 300).collect()}
    assert got == replay([(e, c, _micros(t)) for e, c, t in rows], rate, burst)
