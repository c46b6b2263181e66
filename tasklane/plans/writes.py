"""Write jobs: each applies one kind of command or body to the snapshot.

Every job publishes the tables it changed as a new snapshot (under
``target_root``, or the session's shared checkpoint folder) with the
outcomes beside them, and returns the outcomes: one row per input row.
Unchanged tables are not copied; the snapshot's manifest points to them.

Commands and bodies come from ``root``, and so do the tables unless
``tables_root`` names another folder, such as a snapshot that an earlier job
published (``latest_snapshot`` finds it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.functions.signing import read_key
from tasklane.operators import action_log, entities, ingest, service_replay, settlement, workflow
from tasklane.operators.commands import WriteResult
from tasklane.session import publish_root
from tasklane.sources.snapshot import Tables, read_input, read_tables, table_path, write_snapshot


def _publish(spark: SparkSession, root: str, before: Tables, result: WriteResult,
             target_root: str | None) -> DataFrame:
    """Write the changed tables as a new snapshot with the outcomes beside them.

    Unchanged tables are not copied; the snapshot's manifest points to them
    under ``root``.  Without ``target_root`` the snapshot goes under the
    session's shared checkpoint folder.  Returns the outcomes as written.
    """
    folder = write_snapshot(result.tables, target_root or publish_root(spark),
                            extras={"outcomes": result.outcomes}, base=before, base_root=root)
    return spark.read.parquet(table_path(folder, "outcomes"))


def _commands(spark: SparkSession, root: str, action: str) -> DataFrame:
    return read_input(spark, root, "action_log").where(F.col("action") == action)


def _bodies(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    checked = ingest.check_api_bodies(read_input(spark, root, "api_bodies"))
    return ingest.endpoint_bodies(checked, endpoint)


def _command_job(action: str, op: Callable[[Tables, DataFrame], WriteResult], doc: str):
    def job(spark: SparkSession, root: str, target_root: str | None = None, tables_root: str | None = None) -> DataFrame:
        t = read_tables(spark, tables_root or root)
        return _publish(spark, tables_root or root, t, op(t, _commands(spark, root, action)), target_root)
    job.__name__ = op.__name__
    job.__doc__ = doc
    return job


def _body_job(endpoint: str, op: Callable[[Tables, DataFrame], WriteResult], doc: str):
    def job(spark: SparkSession, root: str, target_root: str | None = None, tables_root: str | None = None) -> DataFrame:
        t = read_tables(spark, tables_root or root)
        return _publish(spark, tables_root or root, t, op(t, _bodies(spark, root, endpoint)), target_root)
    job.__name__ = op.__name__
    job.__doc__ = doc
    return job


submit_requests = _command_job("submit", workflow.submit_requests,
                               "Create pending requests from the log's submit commands.")
withdraw_requests = _command_job("withdraw", workflow.withdraw_requests,
                                 "Apply the log's withdrawals of pending requests.")
reject_requests = _command_job("reject", workflow.reject_requests,
                               "Apply the log's rejections of pending requests.")
approve_requests = _command_job("approve", workflow.approve_requests,
                                "Apply the log's approvals, one per task.")
delete_tasks = _command_job("delete_task", workflow.delete_tasks,
                            "Apply the log's task deletions with their cascade.")
delete_users = _command_job("delete_user", workflow.delete_users,
                            "Apply the log's user deletions with their cascade.")
delete_colleges = _command_job("delete_college", workflow.delete_colleges,
                               "Apply the log's college deletions with their cascade.")

insert_colleges = _body_job("college_create", entities.insert_colleges,
                            "Add colleges from create bodies.")
patch_colleges = _body_job("college_patch", entities.patch_colleges,
                           "Apply college patch bodies.")
register_users = _body_job("register", entities.register_users,
                           "Register users from registration bodies.")
patch_users = _body_job("user_patch", entities.patch_users, "Apply users' profile patches.")
add_device_tokens = _body_job("device_token", entities.add_device_tokens,
                              "Store device tokens from token bodies.")
remove_device_tokens = _body_job("device_token_delete", entities.remove_device_tokens,
                                 "Remove device tokens on request.")
record_orders = _body_job("order", entities.record_orders, "Record payment orders from order bodies.")


def post_tasks(spark: SparkSession, root: str, target_root: str | None = None, tables_root: str | None = None) -> DataFrame:
    """Post valid task forms as tasks, with their attachment paths."""
    t = read_tables(spark, tables_root or root)
    forms = read_input(spark, root, "task_forms")
    parsed = ingest.parse_task_forms(forms)
    manifest = ingest.attachment_manifest(read_input(spark, root, "uploads"), ingest.form_posters(forms, t.users))
    return _publish(spark, tables_root or root, t, entities.post_tasks(t, parsed, manifest), target_root)


def apply_action_log(spark: SparkSession, root: str, target_root: str | None = None, tables_root: str | None = None) -> DataFrame:
    """Apply the whole action log in seq order and publish the next snapshot."""
    t = read_tables(spark, tables_root or root)
    result = action_log.apply_action_log(t, read_input(spark, root, "action_log"))
    return _publish(spark, tables_root or root, t, result, target_root)


def merge_duplicate_colleges(spark: SparkSession, root: str, target_root: str | None = None,
                             tables_root: str | None = None) -> DataFrame:
    """Unite colleges entered more than once and publish the tables."""
    t = read_tables(spark, tables_root or root)
    return _publish(spark, tables_root or root, t, entities.merge_duplicate_colleges(t), target_root)


MERGE_DUPLICATE_COLLEGES_SQL = r"""
WITH n AS (SELECT DISTINCT id, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name FROM colleges),
m AS (SELECT id, min(id) OVER (PARTITION BY coalesce(name, CAST(id AS VARCHAR))) AS merged_into FROM n)
SELECT id, merged_into,
       CASE WHEN id = merged_into THEN 0 ELSE (SELECT count(*) FROM users u WHERE u.college_id = m.id) END AS moved_users,
       CASE WHEN id = merged_into THEN 0 ELSE (SELECT count(*) FROM tasks t WHERE t.college_id = m.id) END AS moved_tasks
FROM m
"""


def replay_service_writes(spark: SparkSession, root: str, target_root: str | None = None,
                          tables_root: str | None = None) -> DataFrame:
    """Apply all bodies, forms and commands in time order and publish the six tables they leave."""
    t = read_tables(spark, tables_root or root)
    bodies = ingest.check_api_bodies(read_input(spark, root, "api_bodies"))
    inputs = [read_input(spark, root, name) for name in ("task_forms", "uploads", "action_log")]
    return _publish(spark, tables_root or root, t, service_replay.replay_service_writes(t, bodies, *inputs), target_root)


def settle_payments(spark: SparkSession, root: str, key_path: str, target_root: str | None = None,
                    tables_root: str | None = None) -> DataFrame:
    """Record genuine payment callbacks and assign the work they pay for; the key is read from ``key_path``."""
    t = read_tables(spark, tables_root or root)
    result = settlement.settle_payments(t, read_input(spark, root, "payment_callbacks"), read_key(spark, key_path))
    return _publish(spark, tables_root or root, t, result, target_root)


def _post_tasks_sql() -> str:
    from tasklane.plans.ingest import ATTACHMENT_MANIFEST_SQL, PARSE_TASK_FORMS_SQL

    applied = "o.outcome = 'applied'"
    return f"""
WITH parsed AS ({PARSE_TASK_FORMS_SQL}),
man AS ({ATTACHMENT_MANIFEST_SQL}),
f AS (SELECT p.*, tf.actor_id, tf.ts, u.college_id AS actor_college, u.id IS NOT NULL AS known
      FROM parsed p JOIN task_forms tf ON tf.form_id = p.form_id LEFT JOIN users u ON u.id = tf.actor_id),
o AS (SELECT f.*, CASE WHEN NOT known THEN 'unauthorized' WHEN NOT valid THEN 'invalid'
                       ELSE 'applied' END AS outcome FROM f)
SELECT o.form_id, o.outcome,
       CASE WHEN {applied} THEN (SELECT max(id) FROM tasks) + o.form_id END AS id,
       CASE WHEN {applied} THEN o.actor_id END AS user_id,
       CASE WHEN {applied} THEN o.actor_college END AS college_id,
       CASE WHEN {applied} THEN o.title END AS title,
       CASE WHEN {applied} THEN o.description END AS description,
       CASE WHEN {applied} THEN o.category END AS category,
       CASE WHEN {applied} THEN o.price END AS price,
       CASE WHEN {applied} THEN o.status END AS status,
       CASE WHEN {applied} THEN o.expiry END AS expiry,
       CASE WHEN {applied} THEN coalesce(mi.paths, CAST([] AS VARCHAR[])) END AS images,
       CASE WHEN {applied} THEN coalesce(mf.paths, CAST([] AS VARCHAR[])) END AS files,
       CASE WHEN {applied} THEN o.ts END AS created_at
FROM o
LEFT JOIN man mi ON mi.form_id = o.form_id AND mi.key = 'images'
LEFT JOIN man mf ON mf.form_id = o.form_id AND mf.key = 'files'
"""


POST_TASKS_SQL = _post_tasks_sql()


_KNOWN_ACTOR = "(c.actor_id IS NOT NULL AND c.actor_id IN (SELECT id FROM users))"
_PENDING = """(SELECT task_id, task_worker_id AS worker_id, min(id) AS rid, arg_min(version, id) AS rv
               FROM task_requests WHERE status = 'pending' GROUP BY 1, 2)"""

SUBMIT_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM action_log WHERE action = 'submit'),
l AS (SELECT c.seq, c.task_id, c.worker_id,
             CASE WHEN NOT {_KNOWN_ACTOR} THEN 'unauthorized'
                  WHEN c.task_id IS NULL OR c.worker_id IS NULL THEN 'invalid'
                  WHEN c.task_id NOT IN (SELECT id FROM tasks) OR c.worker_id NOT IN (SELECT id FROM users)
                    THEN 'missing_parent'
                  WHEN c.task_id IN (SELECT task_id FROM task_requests WHERE status = 'approved')
                    THEN 'already_assigned'
                  WHEN EXISTS (SELECT 1 FROM task_requests r
                               WHERE r.task_id = c.task_id AND r.task_worker_id = c.worker_id) THEN 'noop'
             END AS early
      FROM c),
w AS (SELECT *, min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY task_id, worker_id) AS first_seq
      FROM l)
SELECT seq, coalesce(early, CASE WHEN seq = first_seq THEN 'applied' ELSE 'noop' END) AS outcome,
       CASE WHEN early IS NULL AND seq = first_seq THEN (SELECT max(id) FROM task_requests) + seq END AS id,
       task_id, worker_id
FROM w
"""

WITHDRAW_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM action_log WHERE action = 'withdraw'),
l AS (SELECT c.seq, c.task_id, c.worker_id, p.rid,
             CASE WHEN NOT {_KNOWN_ACTOR} OR c.actor_id IS DISTINCT FROM c.worker_id THEN 'unauthorized'
                  WHEN p.rid IS NULL THEN 'noop' END AS early
      FROM c LEFT JOIN {_PENDING} p ON p.task_id = c.task_id AND p.worker_id = c.worker_id),
w AS (SELECT *, min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY task_id, worker_id) AS first_seq
      FROM l)
SELECT seq, coalesce(early, CASE WHEN seq = first_seq THEN 'applied' ELSE 'noop' END) AS outcome,
       CASE WHEN early IS NULL AND seq = first_seq THEN rid END AS request_id
FROM w
"""

REJECT_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM action_log WHERE action = 'reject'),
l AS (SELECT c.seq, c.task_id, c.worker_id, p.rid, p.rv,
             CASE WHEN NOT {_KNOWN_ACTOR} THEN 'unauthorized'
                  WHEN t.id IS NULL THEN 'not_found'
                  WHEN c.actor_id <> t.user_id THEN 'unauthorized'
                  WHEN p.rid IS NULL THEN 'noop' END AS early
      FROM c LEFT JOIN tasks t ON t.id = c.task_id
      LEFT JOIN {_PENDING} p ON p.task_id = c.task_id AND p.worker_id = c.worker_id),
w AS (SELECT *, min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY task_id, worker_id) AS first_seq
      FROM l),
o AS (SELECT *, coalesce(early, CASE WHEN seq = first_seq THEN 'applied' ELSE 'noop' END) AS outcome FROM w)
SELECT seq, outcome, CASE WHEN outcome = 'applied' THEN rid END AS request_id,
       CASE WHEN outcome = 'applied' THEN CAST(rv + 1 AS INTEGER) END AS version
FROM o
"""

APPROVE_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM action_log WHERE action = 'approve'),
l AS (SELECT c.seq, c.task_id, c.worker_id, t.version AS tv,
             CASE WHEN NOT {_KNOWN_ACTOR} THEN 'unauthorized'
                  WHEN t.id IS NULL THEN 'not_found'
                  WHEN c.actor_id <> t.user_id THEN 'unauthorized'
                  WHEN p.rid IS NULL THEN 'not_found'
                  WHEN c.expected_version IS NOT NULL AND c.expected_version <> t.version THEN 'edit_conflict'
             END AS early
      FROM c LEFT JOIN tasks t ON t.id = c.task_id
      LEFT JOIN {_PENDING} p ON p.task_id = c.task_id AND p.worker_id = c.worker_id),
w AS (SELECT *, min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY task_id) AS first_seq FROM l),
o AS (SELECT *, coalesce(early, CASE WHEN seq = first_seq THEN 'applied' ELSE 'edit_conflict' END) AS outcome
      FROM w)
SELECT seq, outcome, task_id, worker_id,
       CASE WHEN outcome = 'applied' THEN CAST(tv + 1 AS INTEGER) END AS task_version,
       CASE WHEN outcome = 'applied' THEN CAST((
           SELECT count(*) FROM task_requests r
           WHERE r.task_id = o.task_id AND r.status <> 'approved' AND r.task_worker_id <> o.worker_id)
           AS INTEGER) END AS requests_deleted
FROM o
"""

DELETE_TASKS_SQL = """
WITH c AS (SELECT * FROM action_log WHERE action = 'delete_task'),
l AS (SELECT c.seq, c.task_id, c.actor_id, t.user_id AS owner, u.id IS NOT NULL AS known
      FROM c LEFT JOIN tasks t ON t.id = c.task_id LEFT JOIN users u ON u.id = c.actor_id),
w AS (SELECT *, min(CASE WHEN known AND owner IS NOT NULL AND actor_id = owner THEN seq END)
                OVER (PARTITION BY task_id) AS first_seq FROM l),
o AS (SELECT *, CASE WHEN NOT known THEN 'unauthorized' WHEN owner IS NULL THEN 'not_found'
                     WHEN seq > first_seq THEN 'not_found' WHEN actor_id <> owner THEN 'unauthorized'
                     ELSE 'applied' END AS outcome FROM w)
SELECT seq, task_id, outcome,
       CAST(CASE WHEN outcome = 'applied'
                 THEN (SELECT count(*) FROM task_requests r WHERE r.task_id = o.task_id) ELSE 0 END AS BIGINT)
           AS removed_requests
FROM o
"""

DELETE_USERS_SQL = """
WITH c AS (SELECT * FROM action_log WHERE action = 'delete_user'),
l AS (SELECT seq, actor_id, coalesce(actor_id IN (SELECT id FROM users), false) AS known FROM c),
w AS (SELECT *, min(CASE WHEN known THEN seq END) OVER (PARTITION BY actor_id) AS first_seq FROM l),
o AS (SELECT *, CASE WHEN known AND seq = first_seq THEN 'applied' ELSE 'unauthorized' END AS outcome FROM w),
d AS (SELECT actor_id AS uid, seq FROM o WHERE outcome = 'applied'),
tk AS (SELECT t.id, d.seq FROM tasks t JOIN d ON d.uid = t.user_id),
rq AS (SELECT id, min(s) AS seq FROM (
           SELECT r.id, tk.seq AS s FROM task_requests r JOIN tk ON tk.id = r.task_id
           UNION ALL SELECT r.id, d.seq FROM task_requests r JOIN d ON d.uid = r.task_worker_id) x
       GROUP BY id)
SELECT o.seq, o.actor_id, o.outcome,
       CAST((SELECT count(*) FROM tk WHERE tk.seq = o.seq) AS BIGINT) AS removed_tasks,
       CAST((SELECT count(*) FROM rq WHERE rq.seq = o.seq) AS BIGINT) AS removed_requests
FROM o
"""

DELETE_COLLEGES_SQL = """
WITH c AS (SELECT * FROM action_log WHERE action = 'delete_college'),
l AS (SELECT seq, college_id, coalesce(actor_id IN (SELECT id FROM users), false) AS known,
             coalesce(college_id IN (SELECT id FROM colleges), false) AS exists_ FROM c),
w AS (SELECT *, min(CASE WHEN known AND exists_ THEN seq END) OVER (PARTITION BY college_id) AS first_seq FROM l),
o AS (SELECT *, CASE WHEN NOT known THEN 'unauthorized' WHEN seq = first_seq THEN 'applied'
                     ELSE 'not_found' END AS outcome FROM w),
d AS (SELECT college_id AS cid, seq FROM o WHERE outcome = 'applied'),
us AS (SELECT u.id, d.seq FROM users u JOIN d ON d.cid = u.college_id),
tk AS (SELECT id, min(s) AS seq FROM (
           SELECT t.id, d.seq AS s FROM tasks t JOIN d ON d.cid = t.college_id
           UNION ALL SELECT t.id, us.seq FROM tasks t JOIN us ON us.id = t.user_id) x
       GROUP BY id)
SELECT o.seq, o.college_id, o.outcome,
       CAST((SELECT count(*) FROM us WHERE us.seq = o.seq) AS BIGINT) AS removed_users,
       CAST((SELECT count(*) FROM tk WHERE tk.seq = o.seq) AS BIGINT) AS removed_tasks
FROM o
"""
