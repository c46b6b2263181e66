"""Streaming jobs run over a table until all of it has been read.

Each run keeps its checkpoint and outputs in a fresh folder under
``target_root`` (by default the session's shared checkpoint folder) and
returns the results read back from the outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tasklane.functions.signing import read_key
from tasklane.session import publish_root
from tasklane.sources.snapshot import read_input, table_path
from tasklane.streaming import bodies, payments, throttle


def _run_folder(spark: SparkSession, target_root: str | None, name: str) -> str:
    return f"{(target_root or publish_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ingest_api_bodies_stream(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Check the request bodies as a stream; accepted rows per endpoint, rejects quarantined."""
    run = _run_folder(spark, target_root, "api_bodies_stream")
    query = bodies.start(spark, table_path(root, "api_bodies"), f"{run}/checkpoint", f"{run}/out")
    query.awaitTermination()
    return bodies.results(spark, f"{run}/out")


def verify_payments_stream(spark: SparkSession, root: str, key_path: str,
                           target_root: str | None = None) -> DataFrame:
    """Verify payment callbacks as a stream against the recorded orders."""
    run = _run_folder(spark, target_root, "payment_callbacks_stream")
    query = payments.start(spark, table_path(root, "payment_callbacks"),
                           read_input(spark, root, "payment_details"), read_key(spark, key_path),
                           f"{run}/checkpoint", f"{run}/out")
    query.awaitTermination()
    return payments.results(spark, f"{run}/out")


def throttle_access_log_stream(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Run the limiter over the request log as a stream, with late requests set aside."""
    run = _run_folder(spark, target_root, "access_log_stream")
    query = throttle.start(spark, table_path(root, "access_log"), f"{run}/checkpoint", f"{run}/out")
    query.awaitTermination()
    throttle.drain(spark, f"{run}/out")
    return throttle.results(spark, f"{run}/out")


# Final result of the streaming limiter: first-received copies arriving more
# than ten minutes after their time are late; the rest are replayed in order.
THROTTLE_ACCESS_LOG_STREAM_SQL = """
WITH RECURSIVE first_copy AS (
    SELECT event_id, arg_min(client, received_at) AS client, arg_min(ts, received_at) AS ts,
           min(received_at) AS received_at
    FROM access_log GROUP BY event_id),
marked AS (SELECT *, epoch_us(received_at) - epoch_us(ts) > 600000000 AS late FROM first_copy),
ev AS (
    SELECT event_id, client, ts, epoch_us(ts) AS us,
           row_number() OVER (PARTITION BY client ORDER BY epoch_us(ts), event_id) AS rn
    FROM marked WHERE NOT late),
bucket(client, rn, us, tokens, allowed) AS (
    SELECT client, rn, us, CAST(9000000 AS BIGINT), true FROM ev WHERE rn = 1
    UNION ALL
    SELECT e.client, e.rn, e.us,
           CASE WHEN least(10000000, b.tokens + (e.us - b.us) * 10) >= 1000000
                THEN least(10000000, b.tokens + (e.us - b.us) * 10) - 1000000
                ELSE least(10000000, b.tokens + (e.us - b.us) * 10) END,
           least(10000000, b.tokens + (e.us - b.us) * 10) >= 1000000
    FROM bucket b JOIN ev e ON e.client = b.client AND e.rn = b.rn + 1)
SELECT e.event_id, e.client, e.ts, false AS late, b.allowed
FROM ev e JOIN bucket b ON b.client = e.client AND b.rn = e.rn
UNION ALL
SELECT event_id, client, ts, true AS late, CAST(NULL AS BOOLEAN) AS allowed FROM marked WHERE late
"""
