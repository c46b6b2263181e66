"""All records held about each user, for people who ask for their own data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.session import cut_lineage
from tasklane.sources.export import json_text

#: Per table, the columns that name a user the row is about.
USER_COLUMNS = {
    "users": ["id"], "tasks": ["user_id", "worker_id"], "task_requests": ["task_worker_id"], "fcm_tokens": ["user_id"],
    "payment_details": ["task_owner_id"], "access_log": ["user_id"], "action_log": ["actor_id", "worker_id"],
    "task_forms": ["actor_id"], "api_bodies": ["actor_id"],
}


def linked_owners(tables: dict[str, DataFrame], checked: DataFrame) -> dict[str, DataFrame]:
    """Per table, (user_id, key): whose a record is by what other tables or its own text say, not by a column.

    The key is the table's first column, but for callbacks their order id.
    ``checked`` are the bodies with ``accepted`` and ``fields``.
    """
    payments = tables["payment_details"].select("id", "task_owner_id", "task_request_id", "razorpay_order_id")
    requested = tables["task_requests"].select(F.col("id").alias("task_request_id"), "task_worker_id")
    payments = cut_lineage(payments.join(requested.hint("merge"), "task_request_id", "left"))
    ordered = F.explode(F.array("task_owner_id", "task_worker_id")).alias("user_id")
    named = checked.where("accepted").select("body_id", F.from_json("fields", "email string, user_id bigint").alias("v"))
    by_email = tables["users"].select(F.col("id").alias("_id"), F.col("email").alias("_email"))
    named = named.join(by_email.hint("merge"), F.col("v.email") == F.col("_email"), "left")
    found = {
        "payment_details": payments.select(F.col("task_worker_id").alias("user_id"), F.col("id").alias("key")),
        "payment_callbacks": payments.select(ordered, F.col("razorpay_order_id").alias("key")),
        "uploads": tables["task_forms"].select(F.col("actor_id").alias("user_id"), F.col("form_id").alias("key")),
        "api_bodies": named.select(F.explode(F.array("v.user_id", "_id")).alias("user_id"), F.col("body_id").alias("key")),
    }
    return {name: pairs.where("user_id is not null").distinct() for name, pairs in found.items()}


def user_records(tables: dict[str, DataFrame], checked: DataFrame) -> DataFrame:
    """One row per user and table with any record: sorted distinct ``ids`` and ``records``, a JSON list of the full rows.

    Only users in ``users`` count.  A record may belong to several users; repeated rows count once.
    Full rows are large, so they are dealt out by user once, and the result stays dealt that way.
    """
    parts = []
    linked = linked_owners(tables, checked)
    for name in {**USER_COLUMNS, **linked}:
        rows = tables[name]
        record = F.struct(F.col(rows.columns[0]).alias("id"), json_text(F.struct(*rows.columns)).alias("record")).alias("r")
        if name in USER_COLUMNS:
            users = F.array_distinct(F.array_compact(F.array(*USER_COLUMNS[name])))
            parts.append(rows.select(users.alias("users"), record).select(
                F.explode("users").alias("user_id"), F.lit(name).alias("table_name"), "r"))
        if name in linked:
            key = "razorpay_order_id" if name == "payment_callbacks" else rows.columns[0]
            records = rows.select(F.col(key).alias("key"), record)
            parts.append(records.join(linked[name].hint("merge"), "key").select("user_id", F.lit(name).alias("table_name"), "r"))
    known = tables["users"].select(F.col("id").alias("user_id")).distinct()
    # Not a semi join: Spark would do that for each part, and then deal all rows out once more.
    theirs = reduce(DataFrame.unionByName, parts).join(known.hint("shuffle_hash"), "user_id")
    grouped = theirs.groupBy("user_id", "table_name").agg(F.sort_array(F.collect_set("r")).alias("r"))
    return grouped.select("user_id", "table_name", F.array_distinct(F.transform("r", lambda r: r["id"])).alias("ids"),
                          F.concat(F.lit("["), F.array_join(F.transform("r", lambda r: r["record"]), ","), F.lit("]")).alias("records"))


def user_documents(records: DataFrame) -> DataFrame:
    """Per user, the ``ids`` by table and one JSON document: ``{"user_id": .., "data": {table: [rows]}}``."""
    part = F.concat(F.lit('"'), "table_name", F.lit('":'), "records")
    parts = F.sort_array(F.collect_list(F.struct("table_name", "ids", part.alias("part"))))
    doc = F.concat(F.lit('{"user_id":'), F.col("user_id").cast("string"), F.lit(',"data":{'),
                   F.array_join(F.transform("parts", lambda p: p["part"]), ","), F.lit("}}"))
    held = F.transform("parts", lambda p: F.struct(p["table_name"].alias("table_name"), p["ids"].alias("ids")))
    return records.groupBy("user_id").agg(parts.alias("parts")).select("user_id", held.alias("held"), doc.alias("doc"))
