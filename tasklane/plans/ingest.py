"""Ingest jobs: request bodies, logins, task forms and attachment manifests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.operators import ingest, views
from tasklane.schemas import CATEGORIES
from tasklane.session import publish_root
from tasklane.sources.snapshot import read_input, read_tables


def checked_bodies(spark: SparkSession, root: str) -> DataFrame:
    return ingest.check_api_bodies(read_input(spark, root, "api_bodies"))


def ingest_api_bodies(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Check every request body; write one typed table per endpoint and a quarantine.

    The checked bodies are written once under a fresh folder (below
    ``target_root``, or the session's shared checkpoint folder); the typed
    tables, the quarantine and the returned result are read from them.
    """
    folder = f"{(target_root or publish_root(spark)).rstrip('/')}/api_bodies-{uuid.uuid4().hex}"
    checked_bodies(spark, root).write.mode("errorifexists").parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    ingest.write_ingested(checked, folder)
    return checked.select("body_id", "endpoint", "accepted", "reason")


def users_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each accepted login body's email to a profile, exactly and case-sensitively."""
    logins = ingest.typed_bodies(checked_bodies(spark, root), "login")
    lookups = logins.select("body_id", F.coalesce(F.col("email"), F.lit("")).alias("email"))
    found = views.users_by_email(read_tables(spark, root), lookups)
    return found.select("body_id", "email", "found", "id", "name", "college_name")


def parse_task_forms(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields and rule failures of every posted task form."""
    parsed = ingest.parse_task_forms(read_input(spark, root, "task_forms"))
    return parsed.select("form_id", "title", "description", "category", "price", "status", "expiry",
                         "errors", "valid")


def attachment_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Stored attachment paths per form and key."""
    t = read_tables(spark, root)
    posters = ingest.form_posters(read_input(spark, root, "task_forms"), t.users)
    return ingest.attachment_manifest(read_input(spark, root, "uploads"), posters)


_CATEGORY_LIST = ", ".join("'" + c + "'" for c in CATEGORIES)


def _field(name: str) -> str:
    return f"coalesce(list_filter(fields, lambda x: x.name = '{name}')[1].value, '')"


PARSE_TASK_FORMS_SQL = f"""
WITH raw AS (
    SELECT form_id, {_field('title')} AS title, {_field('description')} AS description,
           {_field('category')} AS category, {_field('price')} AS price_text,
           {_field('status')} AS status, {_field('expiry')} AS expiry_text
    FROM task_forms),
typed AS (
    SELECT form_id, title, description, category,
           CASE WHEN price_text = '' THEN CAST(0 AS BIGINT)
                WHEN regexp_full_match(price_text, '[+-]?[0-9]+') THEN TRY_CAST(price_text AS BIGINT) END AS price,
           status,
           CASE WHEN regexp_full_match(expiry_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
                THEN TRY_CAST(replace(expiry_text, 'T', ' ') AS TIMESTAMP) END AS expiry
    FROM raw),
checked AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN title = '' OR length(title) > 255 THEN 'title' END,
        CASE WHEN category = '' OR length(category) > 255 OR category NOT IN ({_CATEGORY_LIST})
             THEN 'category' END,
        CASE WHEN status = '' OR length(status) > 32 THEN 'status' END,
        CASE WHEN price IS NULL OR price = 0 THEN 'price' END,
        CASE WHEN expiry IS NULL THEN 'expiry' END], lambda x: x IS NOT NULL)) AS errors
    FROM typed)
SELECT form_id, title, description, category, price, status, expiry, errors, len(errors) = 0 AS valid
FROM checked
"""

ATTACHMENT_MANIFEST_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM uploads),
p AS (SELECT f.form_id, f.actor_id AS user_id, us.college_id
      FROM task_forms f JOIN users us ON us.id = f.actor_id),
x AS (SELECT u.form_id, u.key, u.pos, u.filename,
             '/public/' || u.key || '/' || CAST(p.user_id AS VARCHAR) || '_' || CAST(p.college_id AS VARCHAR)
             || '_' || substr(sha256(CAST(u.form_id AS VARCHAR) || '/' || u.key || '/' || CAST(u.pos AS VARCHAR)), 1, 8)
             || regexp_extract(u.filename, '(\.[^./]*)$', 1) AS path
      FROM u JOIN p ON p.form_id = u.form_id)
SELECT form_id, key, list(path ORDER BY pos, filename, path) AS paths, CAST(count(*) AS INTEGER) AS n_files
FROM x GROUP BY form_id, key
"""
