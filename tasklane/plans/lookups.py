"""Lookup jobs: colleges, users, owners, tokens, requesters and task details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.operators import views
from tasklane.operators.paging import Page
from tasklane.sources.snapshot import read_input, read_tables


def college_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every college as the single-college lookup returns it."""
    return views.get_colleges(read_tables(spark, root))


def search_colleges(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 of colleges whose name contains 'uni', by name."""
    page = views.search_colleges(read_tables(spark, root), "uni", Page(1, 10, "name"))
    return page.select("position", "id", "name", "domain", "version", "total_records", "last_page")


def search_users(spark: SparkSession, root: str) -> DataFrame:
    """Per college, page 1 of users whose name contains 'an', best rated first."""
    return views.search_users(read_tables(spark, root), None, "an", Page(1, 10, "-rating"))


def task_owners(spark: SparkSession, root: str) -> DataFrame:
    """Each task's poster and version."""
    return views.task_owners(read_tables(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every user's public profile with the college name."""
    return views.user_profiles(read_tables(spark, root))


def device_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sorted device tokens, repeats kept."""
    return views.device_tokens(read_tables(spark, root))


def task_requesters(spark: SparkSession, root: str) -> DataFrame:
    """Every task's requesters."""
    return views.task_requesters(read_tables(spark, root))


def task_details(spark: SparkSession, root: str) -> DataFrame:
    """Every task's detail view."""
    return views.task_details(read_tables(spark, root))


def checkout_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Checkout page summary for every checkout command of the action log."""
    t = read_tables(spark, root)
    checkouts = read_input(spark, root, "action_log").where(F.col("action") == "checkout") \
        .select("seq", "task_id", "worker_id")
    return views.checkout_summaries(t, checkouts).select(
        "seq", "task_id", "title", "category", "price", "created_at", "expiry", "worker_id",
        "worker_name", "worker_avatar", "worker_college")


def payable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pending requests with their task's owner and price."""
    return views.payable_requests(read_tables(spark, root))


def has_approved_request(spark: SparkSession, root: str) -> DataFrame:
    """Whether each task has an approved request."""
    return views.has_approved_request(read_tables(spark, root))


def authorize_commands(spark: SparkSession, root: str) -> DataFrame:
    """Authorization label of every action-log command."""
    t = read_tables(spark, root)
    commands = read_input(spark, root, "action_log")
    return views.authorize_commands(t, commands).select("seq", "action", "authorized", "reason")


COLLEGE_DIRECTORY_SQL = "SELECT id, name, domain, version FROM colleges"

SEARCH_COLLEGES_SQL = """
WITH found AS (SELECT * FROM colleges WHERE lower(name) LIKE '%uni%'),
ranked AS (SELECT *, row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS pos,
                  count(*) OVER () AS total FROM found)
SELECT CAST(pos AS INTEGER) AS position, id, name, domain, version, CAST(total AS BIGINT) AS total_records,
       CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

SEARCH_USERS_SQL = """
WITH found AS (SELECT * FROM users WHERE lower(name) LIKE '%an%'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY college_id ORDER BY rating DESC NULLS FIRST, id) AS pos,
                  count(*) OVER (PARTITION BY college_id) AS total FROM found)
SELECT college_id, CAST(pos AS INTEGER) AS position, id, name, dept, avatar, rating,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

TASK_OWNERS_SQL = "SELECT id, user_id, version FROM tasks"

USER_PROFILES_SQL = """
SELECT u.id, u.college_id, u.name, u.email, u.avatar, u.dept, u.tasks_completed, u.earned, u.rating,
       c.name AS college_name
FROM users u JOIN colleges c ON c.id = u.college_id
"""

DEVICE_TOKENS_SQL = """
SELECT user_id, list_sort(list(token)) AS tokens, CAST(count(*) AS INTEGER) AS n_tokens
FROM fcm_tokens GROUP BY user_id
"""

_REQUESTERS = """
    SELECT r.task_id,
           list({'id': r.id, 'userid': r.task_worker_id, 'status': r.status, 'name': w.name,
                 'avatar': w.avatar, 'college_name': c.name} ORDER BY r.id) AS requesters
    FROM task_requests r
    LEFT JOIN users w ON w.id = r.task_worker_id
    LEFT JOIN colleges c ON c.id = w.college_id
    GROUP BY r.task_id
"""

TASK_REQUESTERS_SQL = f"""
WITH lists AS ({_REQUESTERS})
SELECT t.id AS task_id, coalesce(l.requesters, []) AS requesters,
       CAST(coalesce(len(l.requesters), 0) AS INTEGER) AS n_requesters
FROM tasks t LEFT JOIN lists l ON l.task_id = t.id
"""

TASK_DETAILS_SQL = f"""
WITH lists AS ({_REQUESTERS})
SELECT t.id, t.user_id, t.title, t.description, t.category, t.price, t.status, t.created_at, t.expiry,
       t.images, t.files, u.name AS user_name, u.avatar AS user_avatar, u.rating AS user_rating,
       c.name AS college_name, coalesce(l.requesters, []) AS requesters
FROM tasks t JOIN users u ON u.id = t.user_id JOIN colleges c ON c.id = t.college_id
LEFT JOIN lists l ON l.task_id = t.id
"""

CHECKOUT_SUMMARIES_SQL = """
SELECT a.seq, t.id AS task_id, t.title, t.category, t.price, t.created_at, t.expiry,
       u.id AS worker_id, u.name AS worker_name, u.avatar AS worker_avatar, c.name AS worker_college
FROM action_log a JOIN tasks t ON t.id = a.task_id JOIN users u ON u.id = a.worker_id
JOIN colleges c ON c.id = u.college_id
WHERE a.action = 'checkout'
"""

PAYABLE_REQUESTS_SQL = """
SELECT r.id, r.task_id, r.task_worker_id AS worker_id, t.user_id AS owner_id, t.price
FROM task_requests r JOIN tasks t ON t.id = r.task_id WHERE r.status = 'pending'
"""

HAS_APPROVED_REQUEST_SQL = """
SELECT t.id, EXISTS (SELECT 1 FROM task_requests r WHERE r.task_id = t.id AND r.status = 'approved')
       AS has_approved
FROM tasks t
"""

AUTHORIZE_COMMANDS_SQL = """
WITH labelled AS (
    SELECT a.seq, a.action,
           CASE
             WHEN a.actor_id IS NULL OR u.id IS NULL THEN 'unauthenticated'
             WHEN a.action NOT IN ('submit', 'withdraw', 'approve', 'reject', 'checkout',
                                   'delete_task', 'delete_user', 'delete_college') THEN 'invalid'
             WHEN a.action IN ('delete_task', 'approve', 'reject', 'checkout') AND t.id IS NULL
               THEN 'not_found'
             WHEN a.action IN ('delete_task', 'approve', 'reject', 'checkout') AND a.actor_id <> t.user_id
               THEN 'not_owner'
             WHEN a.action = 'withdraw' AND a.actor_id IS DISTINCT FROM a.worker_id THEN 'not_worker'
           END AS reason
    FROM action_log a LEFT JOIN users u ON u.id = a.actor_id LEFT JOIN tasks t ON t.id = a.task_id)
SELECT seq, action, reason IS NULL AS authorized, reason FROM labelled
"""
