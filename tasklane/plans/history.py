"""Daily snapshots of the service's state, with what changed each day."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.operators import ingest, service_replay
from tasklane.operators.changes import table_changes
from tasklane.session import publish_root
from tasklane.sources.snapshot import read_input, read_snapshot, read_tables, retire_snapshots, write_snapshot

KEEP_DAYS = 3
CHANGES = ["inserted", "updated", "deleted"]


def daily_snapshots(spark: SparkSession, root: str, target_root: str | None = None, keep: int = KEEP_DAYS) -> DataFrame:
    """Publish the six tables after every UTC day of writes; returns each day's row counts and changes per table.

    All days' change sets stay in the folder ``changes``, one table each by
    day.  Of the snapshots only the latest ``keep`` stay; the others are deleted,
    except for tables that a kept snapshot shares.  The exports are only read.
    """
    target = f"{(target_root or publish_root(spark)).rstrip('/')}/daily-{uuid.uuid4().hex}"
    tables = read_tables(spark, root)
    bodies = ingest.check_api_bodies(read_input(spark, root, "api_bodies"))
    history = service_replay.service_history(tables, bodies, *(read_input(spark, root, n) for n in ("task_forms", "uploads", "action_log")))
    last = history.order.groupBy(F.to_date("ts").alias("day")).agg(F.max("seq")).orderBy("day").collect()
    days = [today for today, _ in last]
    snapshots, counts = [], []
    for today, seq in last:
        snapshots.append(write_snapshot(history.tables_at(seq), target, str(today)))
        after = read_snapshot(spark, snapshots[-1])

        def compare(name: str) -> tuple:
            rows, changes = getattr(after, name), f"{target}/changes/{name}/day={today}"
            table_changes(getattr(tables, name), rows).write.parquet(changes)
            by_kind = dict(map(tuple, spark.read.parquet(changes).groupBy("change").count().collect()))
            return (today, name, rows.count(), *(by_kind.get(c, 0) for c in CHANGES), today in days[-keep:])

        with ThreadPoolExecutor() as pool:
            counts += pool.map(compare, [name for name, _ in after.items()])
        tables = after
        # The snapshot before today's is no longer read once today's changes are written.
        if len(snapshots) > keep:
            retire_snapshots(spark, snapshots[:-keep], snapshots[-keep:])
    return spark.createDataFrame(counts, "day date, table_name string, rows long, inserted long, updated long, deleted long, kept boolean")
