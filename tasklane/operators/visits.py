"""Visits in the request log: requests of one client and user that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklane.operators.reports import plain_route
from tasklane.session import cut_lineage

GAP_MINUTES = 30
#: Requests are put in order within portions of so many hours, so that a busy client spreads over tasks.
PORTION_HOURS = 6


def user_visits(log: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit; a longer pause than ``gap_minutes`` between two requests begins a new one.

    Of rows sharing an event only the one received first counts.  A portion of the log
    learns from one row per earlier portion when the client was last seen and
    which visit was under way.
    """
    kept = F.struct("client", "user_id", "ts", "method", "status", plain_route(F.col("route")).alias("route"))
    portion = F.floor(F.unix_micros("ts") / (PORTION_HOURS * 3_600_000_000)).alias("_portion")
    requests = cut_lineage(log.groupBy("event_id").agg(F.min_by(kept, F.struct("received_at", "ts", "client")).alias("r"))
                           .select("event_id", "r.*").select("*", portion))
    visitor = ["client", "user_id"]
    within = Window.partitionBy(*visitor, "_portion").orderBy("ts", "event_id")
    earlier = Window.partitionBy(*visitor).orderBy("_portion").rowsBetween(Window.unboundedPreceding, -1)


    def with_earlier(rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add the greatest ``value`` of the visitor's earlier portions."""
        portions = (rows.groupBy(*visitor, "_portion").agg(F.max(value).alias("_value"))
                    .select(F.col("client").alias("_client"), F.col("user_id").alias("_user"), F.col("_portion").alias("_at"),
                            F.max("_value").over(earlier).alias(name)))
        same = ((F.col("client") == F.col("_client")) & F.col("user_id").eqNullSafe(F.col("_user"))
                & (F.col("_portion") == F.col("_at")))
        return rows.join(portions, same, "left").drop("_client", "_user", "_at")

    before = F.coalesce(F.lag("ts").over(within), F.col("_seen"))
    pause = F.unix_micros("ts") - F.unix_micros(before)
    begins = before.isNull() | (pause > gap_minutes * 60_000_000)
    marked = cut_lineage(with_earlier(requests, "ts", "_seen").withColumn("_begin", F.when(begins, F.struct("ts", "event_id"))))
    placed = with_earlier(marked, "_begin", "_open")
    visit = F.coalesce(F.max("_begin").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.col("_open"))
    at, page = F.struct("ts", "event_id"), F.concat_ws(" ", "method", "route")
    return (placed.withColumn("visit_id", visit["event_id"]).groupBy("visit_id", *visitor)
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
                 F.min_by(page, at).alias("entry"), F.max_by(page, at).alias("exit"),
                 F.bool_or((F.col("method") != "GET") & (F.col("status") < 400)).alias("acted"),
                 F.max_by(F.col("status") >= 400, at).alias("failed")))
