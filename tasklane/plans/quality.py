"""Data-quality jobs over a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.operators import quality
from tasklane.schemas import CATEGORIES
from tasklane.session import publish_root
from tasklane.sources.snapshot import read_snapshot, read_tables, table_path, write_snapshot


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored field that breaks a validation rule."""
    return quality.validate_rows(read_tables(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values that break a uniqueness rule."""
    return quality.unique_violations(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose references point to missing parents."""
    return quality.orphan_rows(read_tables(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Failure count of every check."""
    return quality.integrity_audit(read_tables(spark, root))


def repair_snapshot(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Cascade away orphaned rows and write the repaired snapshot.

    The snapshot goes below ``target_root`` (or the session's shared
    checkpoint folder); the report counts the written tables.
    """
    before = read_tables(spark, root)
    after, nulled = quality.cascade(before)
    folder = write_snapshot(after, target_root or publish_root(spark), extras={"payment_nulled": nulled.select("id")})
    written = read_snapshot(spark, folder)
    nulled_back = spark.read.parquet(table_path(folder, "payment_nulled"))
    return quality.repair_report(before, written, nulled_back)


def assignment_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose status, worker and approvals disagree."""
    return quality.assignment_consistency(read_tables(spark, root))


_CATEGORY_LIST = ", ".join("'" + c + "'" for c in CATEGORIES)
_EMAIL = r"'^[^@\s]+@[^@\s]*\.[^@\s]*$'"

VALIDATE_ROWS_SQL = f"""
WITH checks AS (
    SELECT 'colleges' AS table_name, id, 'name' AS field,
           CASE WHEN name IS NULL OR name = '' THEN 'is required'
                WHEN length(name) > 255 THEN 'is too long' END AS message FROM colleges
    UNION ALL
    SELECT 'colleges', id, 'domain',
           CASE WHEN domain IS NULL OR domain = '' THEN 'is required'
                WHEN NOT regexp_matches(domain, {_EMAIL}) THEN 'must be a type of email'
                WHEN length(domain) > 255 THEN 'is too long' END FROM colleges
    UNION ALL
    SELECT 'users', id, 'name',
           CASE WHEN name IS NULL OR name = '' THEN 'is required'
                WHEN length(name) > 255 THEN 'is too long' END FROM users
    UNION ALL
    SELECT 'users', id, 'email',
           CASE WHEN email IS NULL OR email = '' THEN 'is required'
                WHEN NOT regexp_matches(email, {_EMAIL}) THEN 'must be a type of email'
                WHEN length(email) > 255 THEN 'is too long' END FROM users
    UNION ALL
    SELECT 'users', id, 'dept',
           CASE WHEN dept IS NULL OR dept = '' THEN 'is required'
                WHEN length(dept) > 255 THEN 'is too long' END FROM users
    UNION ALL
    SELECT 'users', id, 'avatar', CASE WHEN length(avatar) > 512 THEN 'is too long' END FROM users
    UNION ALL
    SELECT 'users', id, 'mobile', CASE WHEN length(mobile) > 15 THEN 'is too long' END FROM users
    UNION ALL
    SELECT 'tasks', id, 'title',
           CASE WHEN title IS NULL OR title = '' THEN 'is required'
                WHEN length(title) > 255 THEN 'is too long' END FROM tasks
    UNION ALL
    SELECT 'tasks', id, 'category',
           CASE WHEN category IS NULL OR category = '' THEN 'is required'
                WHEN length(category) > 255 THEN 'is too long'
                WHEN category NOT IN ({_CATEGORY_LIST}) THEN 'is not a known category' END FROM tasks
    UNION ALL
    SELECT 'tasks', id, 'status',
           CASE WHEN status IS NULL OR status = '' THEN 'is required'
                WHEN length(status) > 32 THEN 'is too long' END FROM tasks
    UNION ALL
    SELECT 'tasks', id, 'price', CASE WHEN price IS NULL OR price = 0 THEN 'is required' END FROM tasks
    UNION ALL
    SELECT 'tasks', id, 'expiry', CASE WHEN expiry IS NULL THEN 'is required' END FROM tasks)
SELECT table_name, id, field, message FROM checks WHERE message IS NOT NULL
"""

_RULES = """
    SELECT 'colleges.id' AS rule, CAST(id AS VARCHAR) AS value, id FROM colleges
    UNION ALL SELECT 'users.id', CAST(id AS VARCHAR), id FROM users
    UNION ALL SELECT 'tasks.id', CAST(id AS VARCHAR), id FROM tasks
    UNION ALL SELECT 'task_requests.id', CAST(id AS VARCHAR), id FROM task_requests
    UNION ALL SELECT 'payment_details.id', CAST(id AS VARCHAR), id FROM payment_details
    UNION ALL SELECT 'fcm_tokens.id', CAST(id AS VARCHAR), id FROM fcm_tokens
    UNION ALL SELECT 'colleges.name', name, id FROM colleges
    UNION ALL SELECT 'colleges.domain', domain, id FROM colleges
    UNION ALL SELECT 'users.email', email, id FROM users
    UNION ALL SELECT 'users.mobile', mobile, id FROM users
    UNION ALL SELECT 'task_requests.task_id,task_worker_id',
                     CAST(task_id AS VARCHAR) || ',' || CAST(task_worker_id AS VARCHAR), id FROM task_requests
    UNION ALL SELECT 'payment_details.task_request_id', CAST(task_request_id AS VARCHAR), id
              FROM payment_details
"""

UNIQUE_VIOLATIONS_SQL = f"""
WITH r AS ({_RULES})
SELECT rule, value, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM r WHERE value IS NOT NULL GROUP BY rule, value HAVING count(*) > 1
"""

_ORPHANS = """
    SELECT 'users.college_id' AS ref, c.id AS child_id, c.college_id AS missing FROM users c
      WHERE c.college_id IS NOT NULL AND c.college_id NOT IN (SELECT id FROM colleges)
    UNION ALL SELECT 'tasks.user_id', c.id, c.user_id FROM tasks c
      WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'tasks.college_id', c.id, c.college_id FROM tasks c
      WHERE c.college_id IS NOT NULL AND c.college_id NOT IN (SELECT id FROM colleges)
    UNION ALL SELECT 'task_requests.task_id', c.id, c.task_id FROM task_requests c
      WHERE c.task_id IS NOT NULL AND c.task_id NOT IN (SELECT id FROM tasks)
    UNION ALL SELECT 'task_requests.task_worker_id', c.id, c.task_worker_id FROM task_requests c
      WHERE c.task_worker_id IS NOT NULL AND c.task_worker_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'payment_details.task_request_id', c.id, c.task_request_id FROM payment_details c
      WHERE c.task_request_id IS NOT NULL AND c.task_request_id NOT IN (SELECT id FROM task_requests)
    UNION ALL SELECT 'payment_details.task_owner_id', c.id, c.task_owner_id FROM payment_details c
      WHERE c.task_owner_id IS NOT NULL AND c.task_owner_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'tasks.payment_id', c.id, c.payment_id FROM tasks c
      WHERE c.payment_id IS NOT NULL AND c.payment_id NOT IN (SELECT id FROM payment_details)
    UNION ALL SELECT 'fcm_tokens.user_id', c.id, c.user_id FROM fcm_tokens c
      WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users)
"""

ORPHAN_ROWS_SQL = f"SELECT ref, child_id, missing FROM ({_ORPHANS})"

ASSIGNMENT_CONSISTENCY_SQL = """
WITH a AS (
    SELECT r.task_id, r.task_worker_id FROM task_requests r WHERE r.status = 'approved'),
p AS (
    SELECT t.id, 'many_approved' AS problem FROM tasks t
      WHERE (SELECT count(*) FROM a WHERE a.task_id = t.id) > 1
    UNION ALL SELECT id, 'no_worker' FROM tasks
      WHERE status IN ('assigned', 'completed') AND worker_id IS NULL
    UNION ALL SELECT id, 'open_with_worker' FROM tasks WHERE status = 'open' AND worker_id IS NOT NULL
    UNION ALL SELECT t.id, 'worker_not_approved' FROM tasks t WHERE t.worker_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM a WHERE a.task_id = t.id AND a.task_worker_id = t.worker_id)
    UNION ALL SELECT t.id, 'approved_not_worker' FROM tasks t WHERE EXISTS (
      SELECT 1 FROM a WHERE a.task_id = t.id AND (t.worker_id IS NULL OR a.task_worker_id <> t.worker_id)))
SELECT id, problem FROM p
"""


_CHECK_NAMES = ", ".join(f"('{n}')" for n in (
    [f"valid:{t}.{f}" for t, f in quality.VALIDATED_FIELDS]
    + [f"unique:{r}" for r in (
        "colleges.id", "users.id", "tasks.id", "task_requests.id", "payment_details.id", "fcm_tokens.id",
        "colleges.name", "colleges.domain", "users.email", "users.mobile",
        "task_requests.task_id,task_worker_id", "payment_details.task_request_id")]
    + [f"ref:{r}" for r in (
        "users.college_id", "tasks.user_id", "tasks.college_id", "task_requests.task_id",
        "task_requests.task_worker_id", "payment_details.task_request_id", "payment_details.task_owner_id",
        "tasks.payment_id", "fcm_tokens.user_id")]))

INTEGRITY_AUDIT_SQL = f"""
WITH names("check") AS (VALUES {_CHECK_NAMES}),
v AS (SELECT 'valid:' || table_name || '.' || field AS "check", count(*) AS n
      FROM ({VALIDATE_ROWS_SQL}) GROUP BY 1),
u AS (SELECT 'unique:' || rule AS "check", sum(n_rows) AS n FROM ({UNIQUE_VIOLATIONS_SQL}) GROUP BY 1),
r AS (SELECT 'ref:' || ref AS "check", count(*) AS n FROM ({ORPHAN_ROWS_SQL}) GROUP BY 1),
a AS (SELECT * FROM v UNION ALL SELECT * FROM u UNION ALL SELECT * FROM r)
SELECT n."check", CAST(coalesce(a.n, 0) AS BIGINT) AS failures FROM names n LEFT JOIN a USING ("check")
"""

REPAIR_SNAPSHOT_SQL = """
WITH uk AS (SELECT * FROM users WHERE college_id IN (SELECT id FROM colleges)),
tk AS (SELECT * FROM tasks WHERE user_id IN (SELECT id FROM uk) AND college_id IN (SELECT id FROM colleges)),
rk AS (SELECT * FROM task_requests WHERE task_id IN (SELECT id FROM tk) AND task_worker_id IN (SELECT id FROM uk)),
pk AS (SELECT * FROM payment_details
       WHERE task_request_id IN (SELECT id FROM rk) AND task_owner_id IN (SELECT id FROM uk)),
fk AS (SELECT * FROM fcm_tokens WHERE user_id IN (SELECT id FROM uk)),
counts AS (
    SELECT 'colleges' AS table_name, (SELECT count(*) FROM colleges) AS b, (SELECT count(*) FROM colleges) AS a,
           0 AS nulled
    UNION ALL SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM uk), 0
    UNION ALL SELECT 'tasks', (SELECT count(*) FROM tasks), (SELECT count(*) FROM tk),
           (SELECT count(*) FROM tk WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT id FROM pk))
    UNION ALL SELECT 'task_requests', (SELECT count(*) FROM task_requests), (SELECT count(*) FROM rk), 0
    UNION ALL SELECT 'payment_details', (SELECT count(*) FROM payment_details), (SELECT count(*) FROM pk), 0
    UNION ALL SELECT 'fcm_tokens', (SELECT count(*) FROM fcm_tokens), (SELECT count(*) FROM fk), 0)
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS rows_removed,
       CAST(a AS BIGINT) AS rows_after, CAST(nulled AS BIGINT) AS nulled
FROM counts
"""
