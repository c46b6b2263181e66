"""Body checks, form parsing and attachment names."""

import json

import pytest
from pyspark.sql import functions as F

from tasklane.functions.bodies import check_body
from tasklane.operators import ingest
from tasklane.plans import exports, ingest as jobs

from conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.parse_task_forms, jobs.PARSE_TASK_FORMS_SQL),
                                     (jobs.attachment_manifest, jobs.ATTACHMENT_MANIFEST_SQL)],
                         ids=["parse_task_forms", "attachment_manifest"])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_each_reject_reason(spark):
    bodies = [
        (1, "register", ""), (2, "register", "   \n"), (3, "register", '{"name": "a"'),
        (4, "register", '{"nickname": "a"}'), (5, "register", '{"name": 5}'),
        (6, "register", '{"name": "a"} {"name": "b"}'), (7, "register", '{"name": "' + "x" * 1_048_577 + '"}'),
        (8, "register", "{'name': 'a'}"), (9, "register", '[{"name": "a"}]'),
        (10, "order", '{"amount": 5.0}'), (11, "order", '{"amount": 1e3}'),
        (12, "register", '{"NAME": "a", "name": "b", "college_id": null}'),
        (13, "order", '{"Amount": 9223372036854775807, "task_id": -1}'),
        (14, "order", '{"amount": 9223372036854775808}'), (15, "login", '{"email": "a"} x'),
    ]
    df = spark.createDataFrame(bodies, "body_id long, endpoint string, body string")
    got = {r.body_id: (r.reason, r.fields) for r in ingest.check_api_bodies(df).collect()}
    reasons = {k: v[0] for k, v in got.items()}
    assert reasons == {1: "empty", 2: "empty", 3: "malformed", 4: "unknown_key", 5: "wrong_type",
                       6: "multiple_values", 7: "too_large", 8: "malformed", 9: "wrong_type",
                       10: "wrong_type", 11: "wrong_type", 12: None, 13: None, 14: "wrong_type",
                       15: "multiple_values"}
    assert json.loads(got[12][1]) == {"name": "b"}
    assert json.loads(got[13][1]) == {"amount": 9223372036854775807, "task_id": -1}


def test_first_key_error_wins():
    assert check_body("register", '{"zzz": 1, "name": 5}')[0] == "unknown_key"
    assert check_body("register", '{"name": 5, "zzz": 1}')[0] == "wrong_type"


def test_form_rules(spark):
    def form(i, **fields):
        return (i, [{"name": k, "value": v} for k, v in fields.items()])

    forms = spark.createDataFrame([
        form(1, title="T", category="Delivery", price=" 250", status="open", expiry="2026-07-01"),
        form(2, Title="T", category="delivery", price="+300", status="open", expiry="2026-07-01T10:00:00"),
        form(3, title="T", category="Delivery,Fashion", price="", status="", expiry="01/07/2026"),
        form(4, title="T", category="Fashion", price="-50", status="open", expiry="2026-07-01 10:00:00"),
    ], "form_id long, fields array<struct<name string, value string>>")
    got = {r.form_id: (r.price, r.expiry is not None, r.errors)
           for r in ingest.parse_task_forms(forms.withColumn("ts", F.current_timestamp())
                                            .withColumn("actor_id", F.lit(1).cast("long"))).collect()}
    assert got == {1: (None, True, ["price"]), 2: (300, True, ["category", "title"]),
                   3: (0, False, ["category", "expiry", "price", "status"]), 4: (-50, True, [])}


def test_extensions(spark):
    names = ["photo.png", "a.tar.gz", ".hidden", "photo.", "C:\\fakepath\\photo.PNG", "dir.v2/file", "noext"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = [r.e for r in df.select(F.regexp_extract("filename", ingest.EXTENSION, 1).alias("e")).collect()]
    assert got == [".png", ".gz", ".hidden", ".", ".PNG", "", ""]


def test_exported_documents_parse_to_the_views(spark, scratch_dir):
    root = data_root("odd")
    docs = exports.export_task_details(spark, root, scratch_dir).collect()
    from tasklane.plans import lookups

    details = {r.id: r for r in lookups.task_details(spark, root).collect()}
    assert len(docs) == len(details)
    for d in docs[:200]:
        data = json.loads(d.doc)["data"]
        row = details[d.id]
        assert data["title"] == row.title and data["price"] == row.price
        assert ("images" in data) == bool(row.images)
        assert ("files" in data) == bool(row.files)
        assert [x["id"] for x in data["requesters"]] == [x.id for x in row.requesters]
        assert d.n_requesters == len(row.requesters)
    feeds = exports.export_college_feeds(spark, root, scratch_dir).collect()
    for f in feeds:
        doc = json.loads(f.doc)
        assert doc["metadata"]["total_records"] == f.total_records
        assert len(doc["data"]) == f.n_cards <= 10
        assert all(c["time"].endswith("Z") for c in doc["data"])
