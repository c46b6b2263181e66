"""Jobs that report on the marketplace and the request log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tasklane.operators import reports
from tasklane.session import cut_lineage, publish_root
from tasklane.sources.snapshot import read_input, read_tables

DIGEST_TIME = dt.datetime(2026, 7, 1)


def worker_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per college, all workers with approved requests, best first."""
    return reports.worker_leaderboard(read_tables(spark, root))


def college_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """How each college's marketplace does month by month."""
    return reports.college_monthly_report(read_tables(spark, root))


def route_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and errors of every route per hour of the request log."""
    return reports.route_health(read_input(spark, root, "access_log"))


def task_digest(spark: SparkSession, root: str, as_of: dt.datetime = DIGEST_TIME, target_root: str | None = None) -> DataFrame:
    """Ten open tasks for every user with a device; the push messages are written as JSON lines.

    They go to a new folder under ``target_root``, or under the session's
    shared checkpoint folder.
    """
    t = read_tables(spark, root)
    digest = cut_lineage(reports.task_digest(t, as_of))
    folder = f"{(target_root or publish_root(spark)).rstrip('/')}/digest={uuid.uuid4().hex}"
    reports.digest_messages(t, digest).write.json(folder)
    return digest


WORKER_LEADERBOARD_SQL = """
WITH paid AS (SELECT task_request_id, sum(amount) AS paid FROM payment_details
              WHERE razorpay_payment_id IS NOT NULL GROUP BY 1),
w AS (SELECT t.college_id, r.task_worker_id AS worker_id, count(*) AS approved_requests,
             CAST(coalesce(sum(p.paid), 0) AS BIGINT) AS paid_amount
      FROM task_requests r JOIN tasks t ON t.id = r.task_id LEFT JOIN paid p ON p.task_request_id = r.id
      WHERE r.status = 'approved' GROUP BY 1, 2)
SELECT college_id, CAST(row_number() OVER (PARTITION BY college_id
           ORDER BY approved_requests DESC, paid_amount DESC, worker_id) AS INTEGER) AS rank,
       worker_id, approved_requests, paid_amount
FROM w
"""

COLLEGE_MONTHLY_REPORT_SQL = """
WITH paid AS (SELECT r.task_id, sum(p.amount) AS paid FROM payment_details p JOIN task_requests r ON r.id = p.task_request_id
              WHERE p.razorpay_payment_id IS NOT NULL GROUP BY 1),
t AS (SELECT t.*, CAST(date_trunc('month', epoch_ms(epoch_ms(t.created_at))) AS DATE) AS month, p.paid,
             t.id IN (SELECT task_id FROM task_requests WHERE task_id IS NOT NULL) AS asked,
             t.id IN (SELECT task_id FROM task_requests WHERE task_id IS NOT NULL AND status = 'approved') AS done
      FROM tasks t LEFT JOIN paid p ON p.task_id = t.id)
SELECT college_id, month, count(*) AS tasks, count(*) FILTER (asked) AS requested, count(*) FILTER (done) AS filled,
       CAST(median(price) AS DOUBLE) AS median_price,
       median((epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0) FILTER (done) AS median_fill_hours,
       CAST(coalesce(sum(paid), 0) AS BIGINT) AS paid_amount
FROM t GROUP BY 1, 2
"""

ROUTE_HEALTH_HOURLY_SQL = """
WITH l AS (SELECT date_trunc('hour', ts) AS hour, method, event_id, user_id, status,
                  array_to_string(list_transform(string_split(string_split(route, '?')[1], '/'),
                      lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN ':id' ELSE s END), '/') AS route
           FROM access_log)
SELECT hour, method, route, count(DISTINCT event_id) AS requests, count(DISTINCT user_id) AS users,
       count(DISTINCT event_id) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(DISTINCT event_id) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT event_id) FILTER (status BETWEEN 500 AND 599) / count(DISTINCT event_id) AS server_error_share
FROM l GROUP BY 1, 2, 3
"""

TASK_DIGEST_SQL = """
WITH interests AS (SELECT r.task_worker_id AS user_id, t.category, count(*) AS n
                   FROM task_requests r JOIN tasks t ON t.id = r.task_id GROUP BY 1, 2),
c AS (SELECT u.id AS user_id, t.id AS task_id, coalesce(i.n, 0) AS interest, t.created_at
      FROM users u JOIN tasks t ON t.college_id = u.college_id LEFT JOIN interests i ON i.user_id = u.id AND i.category = t.category
      WHERE u.id IN (SELECT user_id FROM fcm_tokens) AND t.status = 'open' AND t.user_id <> u.id
        AND (t.expiry IS NULL OR t.expiry > TIMESTAMP '2026-07-01 00:00:00')
        AND NOT EXISTS (SELECT 1 FROM task_requests r WHERE r.task_id = t.id AND r.task_worker_id = u.id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY interest DESC, created_at DESC, task_id) AS pos FROM c)
SELECT user_id, CAST(pos AS INTEGER) AS position, task_id, interest FROM r WHERE pos <= 10
"""
