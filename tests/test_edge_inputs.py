"""Inputs at the edge of the rules for addresses, numbers, dates and request gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.functions.bodies import check_body
from tasklane.functions.text import EMAIL_PATTERN
from tasklane.operators import views
from tasklane.operators.ingest import _DIGITS, _WHEN
from tasklane.operators.throttle import segment_requests
from tasklane.sources.snapshot import Tables
from tests.test_hand_cases import T0, build


def matching(spark, pattern, values):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").where(F.col("v").rlike(pattern)).collect()]


def test_final_line_breaks_and_wide_blanks_are_refused(spark):
    assert matching(spark, EMAIL_PATTERN, ["a@b.c", "a@b.c\n", "a b@c.d", "a@b.c ", "é@b.c"]) == ["a@b.c", "é@b.c"]
    assert matching(spark, _DIGITS, ["250", "250\n", "-3", "٣"]) == ["250", "-3"]
    assert matching(spark, _WHEN, ["2026-07-01", "2026-07-01\n", "2026-07-01T10:00:00"]) == ["2026-07-01", "2026-07-01T10:00:00"]


def test_integers_of_any_length_have_a_wrong_type_beyond_64_bits():
    for digits in ("9" * 19, "9" * 25, "9" * 5000):
        assert check_body("order", f'{{"task_id": 1, "task_request_id": 1, "amount": {digits}}}')[0] == "wrong_type"


def test_one_profile_answers_for_a_shared_email(spark):
    user = lambda i: dict(id=i, college_id=1, name=f"U{i}", email="same@mail.ex", mobile=f"9{i}", avatar="default", dept="cs",
                          tasks_completed=0, earned=0, rating=0.0, created_at=T0, version=1)
    t: Tables = build(spark, colleges=[dict(id=1, name="C", domain="a@c.ex", version=1)], users=[user(7), user(3)])
    lookups = spark.createDataFrame([(1, "same@mail.ex"), (2, "Same@mail.ex")], "body_id long, email string")
    rows = views.users_by_email(t, lookups).orderBy("body_id").collect()
    assert [(r["body_id"], r["id"], r["found"]) for r in rows] == [(1, 3, True), (2, None, False)]


def test_fractional_rates_survive_long_gaps(spark):
    rows = [(i, "10.0.0.1", None, "GET", "/", 200, T0 + gap, T0 + gap) for i, gap in enumerate([dt.timedelta(0), dt.timedelta(days=40)])]
    requests = spark.createDataFrame(rows, schemas.ACCESS_LOG)
    assert segment_requests(requests, 3.3333333, 10).select("segment").distinct().count() == 2
