"""Reports on the marketplace: leaderboards, monthly figures, task digests and route health."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklane.functions.time import utc_day
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables

_MICROS_PER_HOUR = 3_600_000_000


def rank_in_groups(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], rank: str) -> DataFrame:
    """Number the rows of each group from 1 in the given order, which must leave no ties.

    Rows are first dealt out by range, so that a group of any size spreads over
    many tasks; each task numbers its own part, and the sizes of the parts
    before it are added.
    """
    dealt = cut_lineage(rows.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_part", F.spark_partition_id()))
    sizes = dealt.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    return (dealt.withColumn("_within", within).join(sizes.withColumn("_before", before).drop("_n"), [*groups, "_part"])
            .withColumn(rank, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before"))


def paid_amounts(t: Tables) -> DataFrame:
    """Per request, the money of its paid orders."""
    return (t.payment_details.where(F.col("razorpay_payment_id").isNotNull())
            .groupBy(F.col("task_request_id").alias("request_id")).agg(F.sum("amount").alias("paid")))


def worker_leaderboard(t: Tables) -> DataFrame:
    """Workers of each college's tasks, ranked by approved requests, then by money paid, then by id."""
    colleges = t.tasks.select(F.col("id").alias("task_id"), "college_id")
    approved = (t.task_requests.where(F.col("status") == "approved")
                .select(F.col("id").alias("request_id"), "task_id", F.col("task_worker_id").alias("worker_id"))
                .join(colleges, "task_id").join(paid_amounts(t), "request_id", "left"))
    workers = approved.groupBy("college_id", "worker_id").agg(
        F.count(F.lit(1)).alias("approved_requests"), F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("paid_amount"))
    order = [F.col("approved_requests").desc(), F.col("paid_amount").desc(), F.col("worker_id").asc()]
    return rank_in_groups(workers, ["college_id"], order, "rank").select(
        "college_id", F.col("rank").cast("int"), "worker_id", "approved_requests", "paid_amount")


def college_monthly_report(t: Tables) -> DataFrame:
    """Per college and month of posting: tasks, how many were requested and filled, prices, time to fill, money paid.

    Requests are summed up per task before they meet the tasks.  The exact
    medians keep a count per distinct value, not a list of rows.
    """
    requests = (t.task_requests.select(F.col("id").alias("request_id"), F.col("task_id").alias("id"), "status")
                .join(paid_amounts(t), "request_id", "left")
                .groupBy("id").agg(F.bool_or(F.col("status") == "approved").alias("_filled"), F.sum("paid").alias("_paid")))
    hours = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / _MICROS_PER_HOUR
    return (t.tasks.select("id", "college_id", "created_at", "updated_at", "price").join(requests, "id", "left")
            .groupBy("college_id", F.trunc(utc_day(F.col("created_at")), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("tasks"), F.count("_filled").alias("requested"),
                 F.count_if(F.coalesce("_filled", F.lit(False))).alias("filled"),
                 F.median("price").alias("median_price"), F.median(F.when(F.col("_filled"), hours)).alias("median_fill_hours"),
                 F.coalesce(F.sum("_paid"), F.lit(0)).cast("long").alias("paid_amount")))


def plain_route(route: Column) -> Column:
    """The path without its query, with numeric segments as ``:id``."""
    return F.regexp_replace(F.substring_index(route, "?", 1), r"(?<![^/])[0-9]+(?![^/])", ":id")


def route_health(log: DataFrame) -> DataFrame:
    """Per UTC hour, method and route (see ``plain_route``): distinct requests, users and errors."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / _MICROS_PER_HOUR).cast("long") * _MICROS_PER_HOUR)
    errors = lambda first: F.count_distinct(F.when(F.col("status").between(first, first + 99), F.col("event_id")))
    return (log.groupBy(hour.alias("hour"), "method", plain_route(F.col("route")).alias("route"))
            .agg(F.count_distinct("event_id").alias("requests"), F.count_distinct("user_id").alias("users"),
                 errors(400).alias("client_errors"), errors(500).alias("server_errors"))
            .withColumn("server_error_share", F.col("server_errors") / F.col("requests")))


def task_digest(t: Tables, as_of: dt.datetime, size: int = 10) -> DataFrame:
    """For every user with a device, the ``size`` open tasks of their college that suit them best.

    Tasks of categories the user has often asked for come first, then new ones.
    A user's own tasks and those already requested are left out.

    Interest depends on the category only.  So the newest tasks of each category
    that interests the user, and the newest of the college, hold all answers,
    if as many more are looked at as the user has tasks to leave out.  Each is
    looked up by its place, and no user meets all tasks of a college.
    """
    users = (t.users.join(t.fcm_tokens.select(F.col("user_id").alias("id")), "id", "left_semi")
             .select(F.col("id").alias("user_id"), "college_id"))
    lasting = F.col("expiry").isNull() | (F.col("expiry") > F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    open_tasks = t.tasks.where((F.col("status") == "open") & lasting).select(
        F.col("id").alias("task_id"), "college_id", "category", "created_at")
    newest = [F.col("created_at").desc(), F.col("task_id").asc()]
    # Each task stands on two shelves: that of its category and that of the whole college.
    both = open_tasks.withColumn("shelf", F.explode(F.array(F.struct(F.lit(True).alias("all"), F.lit("").alias("name")),
                                                            F.struct(F.lit(False).alias("all"), F.col("category").alias("name")))))
    ranked = rank_in_groups(both.select("task_id", "college_id", "category", "created_at", F.col("shelf.all").alias("all"),
                                        F.col("shelf.name").alias("shelf")), ["college_id", "all", "shelf"], newest, "place")

    asked = t.task_requests.select(F.col("task_worker_id").alias("user_id"), "task_id")
    interests = (asked.join(t.tasks.select(F.col("id").alias("task_id"), "category"), "task_id")
                 .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("interest")))
    left_out = asked.unionByName(t.tasks.select("user_id", F.col("id").alias("task_id"))).distinct()
    skips = left_out.join(open_tasks.select("task_id"), "task_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("skips"))
    shelves = (users.select("user_id", "college_id", F.lit(True).alias("all"), F.lit("").alias("shelf"))
               .unionByName(users.join(interests, "user_id").select(
                   "user_id", "college_id", F.lit(False).alias("all"), F.col("category").alias("shelf"))))
    places = shelves.join(skips, "user_id", "left").withColumn(
        "place", F.explode(F.sequence(F.lit(1).cast("long"), size + F.coalesce("skips", F.lit(0)))))
    found = (places.join(ranked, ["college_id", "all", "shelf", "place"])
             .select("user_id", "task_id", "category", "created_at").distinct()
             .join(left_out, ["user_id", "task_id"], "left_anti")
             .join(interests, ["user_id", "category"], "left")
             .withColumn("interest", F.coalesce("interest", F.lit(0)).cast("long")))
    best = Window.partitionBy("user_id").orderBy(F.col("interest").desc(), *newest)
    return (found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= size)
            .select("user_id", "position", "task_id", "interest"))


def digest_messages(t: Tables, digest: DataFrame) -> DataFrame:
    """One push message per user of a digest: the task titles in order, and each distinct device token once."""
    titles = (digest.join(t.tasks.select(F.col("id").alias("task_id"), "title"), "task_id").groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "title"))).alias("listed")))
    tokens = t.fcm_tokens.groupBy("user_id").agg(F.sort_array(F.collect_set("token")).alias("tokens"))
    return titles.join(tokens, "user_id").select("user_id", F.col("listed.title").alias("titles"), "tokens")
