"""The rows that writes store: device tokens as given, and defaults of new rows."""

import datetime as dt

from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.operators import entities
from tasklane.operators.commands import with_defaults
from tests.test_hand_cases import T0, build

NOW = T0 + dt.timedelta(days=3)


def test_device_tokens_are_stored_as_given_with_repeats(spark):
    user = dict(id=5, college_id=1, name="Ana", email="a@mail.ex", mobile="90", avatar="default", dept="cs",
                tasks_completed=0, earned=0, rating=0.0, created_at=T0, version=1)
    tables = build(spark, users=[user], fcm_tokens=[dict(id=8, user_id=5, token="old", created_at=T0)])
    # Tokens made up for the test.
    given = [(1, 5, " Tok "), (2, 5, "old"), (3, 6, "x"), (4, 5, ""), (5, 5, None), (6, 5, "y" * 513), (7, 5, "é" * 512)]
    bodies = spark.createDataFrame([(i, NOW, True, u, t) for i, u, t in given] + [(9, NOW, False, 5, "z")],
                                   "body_id long, ts timestamp, accepted boolean, user_id long, token string")
    written = entities.add_device_tokens(tables, bodies)
    outcomes = {r["body_id"]: r for r in written.outcomes.collect()}
    assert {i: r["outcome"] for i, r in outcomes.items()} == {
        1: "applied", 2: "applied", 3: "missing_parent", 4: "invalid", 5: "invalid", 6: "invalid", 7: "applied", 9: "invalid"}
    stored = written.tables.fcm_tokens.orderBy("id").collect()
    assert [(r["user_id"], r["token"], r["created_at"]) for r in stored] == [
        (5, "old", T0), (5, " Tok ", NOW), (5, "old", NOW), (5, "é" * 512, NOW)]
    assert [r["id"] for r in stored] == [8, *(outcomes[i]["id"] for i in (1, 2, 7))]
    assert all(outcomes[i]["id"] is None and outcomes[i]["token"] is None for i in (3, 4, 5, 6, 9))


def test_new_rows_get_the_defaults_of_their_table(spark):
    given = spark.createDataFrame([(1, NOW, 7)], "id long, ts timestamp, version int")
    stored = {name: with_defaults(given if name == "users" else given.drop("version"), name, F.col("ts")).first().asDict()
              for name in schemas.ENTITY_SCHEMAS}
    filled = {name: {c: v for c, v in row.items() if v is not None and c != "id"} for name, row in stored.items()}
    assert filled == {
        "colleges": {"version": 1},
        "users": {"avatar": "default", "tasks_completed": 0, "earned": 0, "rating": 0.0, "created_at": NOW, "version": 7},
        "tasks": {"status": "open", "created_at": NOW, "updated_at": NOW, "images": [], "scope": "college", "version": 1},
        "task_requests": {"status": "pending", "created_at": NOW, "version": 1},
        "payment_details": {"status": "pending", "created_at": NOW, "updated_at": NOW, "version": 1},
        "fcm_tokens": {"created_at": NOW},
    }
    for name, schema in schemas.ENTITY_SCHEMAS.items():
        assert list(stored[name]) == schema.fieldNames()
