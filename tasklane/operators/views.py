"""Read-only views: task feeds, listings, lookups and nested task details.

Every view works on whole tables.  Where the service looks up one id, the
view returns the rows for every id (or for the ids in a DataFrame), and where
the service serves one page of one college, the grouped form serves the page
of every college at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.functions.text import name_contains, parse_categories
from tasklane.operators.paging import Page, last_page, paginate, sort_order
from tasklane.schemas import ACTIONS, CATEGORIES
from tasklane.sources.snapshot import Tables

# Sort keys of task listings and the columns they sort on; name and rating
# are the poster's.
TASK_SORTS = {
    "id": "id", "name": "user_name", "rating": "user_rating", "price": "price",
    "created_at": "created_at", "updated_at": "updated_at", "expiry": "expiry",
}
COLLEGE_SORTS = {"id": "id", "name": "name"}
USER_SORTS = {"id": "id", "name": "name", "tasks_completed": "tasks_completed",
              "rating": "rating", "earned": "earned"}

CARD_COLUMNS = ["id", "user_id", "college_id", "title", "description", "category", "price",
                "status", "created_at", "expiry", "images", "user_name", "user_avatar",
                "user_rating"]

REQUESTER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("userid", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("avatar", T.StringType()), T.StructField("college_name", T.StringType()),
])
REQUESTERS = T.ArrayType(REQUESTER)


def posters(users: DataFrame) -> DataFrame:
    """The poster columns a task card shows, keyed by ``user_id``."""
    return users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                        F.col("avatar").alias("user_avatar"), F.col("rating").alias("user_rating"))


def task_cards(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Tasks joined to their posters; tasks whose poster is gone drop out."""
    return tasks.join(posters(users), "user_id", "inner")


# ---------------------------------------------------------------- task feeds

def open_feed(t: Tables, college_id: int | None = None, categories: str | None = None) -> DataFrame:
    """Cards of open tasks, optionally of one college and some categories.

    ``status`` must be exactly ``'open'``; expiry and scope do not matter.
    The college is the task's own, never the poster's current one.
    """
    tasks = t.tasks.where(F.col("status") == "open")
    if college_id is not None:
        tasks = tasks.where(F.col("college_id") == F.lit(college_id))
    names = parse_categories(categories)
    if names is not None:
        tasks = tasks.where(F.col("category").isin(names))
    return task_cards(tasks, t.users)


def open_task_feed(t: Tables, college_id: int | None, page: Page,
                   categories: str | None = None) -> DataFrame:
    """One page of a college's open-task feed, or of every college's feed.

    With ``college_id=None`` the page is computed for every college in one
    job, grouped by the task's ``college_id``.
    """
    feed = open_feed(t, college_id, categories)
    order = sort_order(page.sort, TASK_SORTS)
    by = () if college_id is not None else ("college_id",)
    return paginate(feed, page, order, by=by)


def category_pages(t: Tables, page: Page) -> DataFrame:
    """The same page of every (college, category) feed; odd categories drop out."""
    feed = open_feed(t).where(F.col("category").isin(CATEGORIES))
    order = sort_order(page.sort, TASK_SORTS)
    return paginate(feed, page, order, by=("college_id", "category"))


def feed_ranks(t: Tables, sort: str, page_size: int, max_pages: int = 100) -> DataFrame:
    """Rank, page and slot of every servable task of every college's feed.

    Only ranks up to ``max_pages * page_size`` can be served, so the ranking
    keeps those; the per-group limit runs before the shuffle.
    """
    feed = open_feed(t)
    order = sort_order(sort, TASK_SORTS)
    w = Window.partitionBy("college_id").orderBy(*order)
    ranked = (feed.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= max_pages * page_size)
              .select("college_id", "id", "rank"))
    totals = feed.groupBy("college_id").agg(F.count(F.lit(1)).alias("total_records"))
    page_no = F.ceil(F.col("rank") / F.lit(page_size)).cast("int")
    return ranked.join(totals, "college_id").select(
        "college_id", "id", "rank", page_no.alias("page"),
        (F.col("rank") - F.lit(page_size) * (page_no - 1)).cast("int").alias("slot"),
        "total_records", last_page(F.col("total_records"), page_size).alias("last_page"),
    )


def feed_metadata(t: Tables, page: Page) -> DataFrame:
    """Paging metadata of every college's feed; colleges with no feed task have none."""
    counts = open_feed(t).groupBy("college_id").agg(F.count(F.lit(1)).alias("total_records"))
    return counts.select(
        "college_id",
        F.lit(page.page).cast("int").alias("current_page"),
        F.lit(page.page_size).cast("int").alias("page_size"),
        F.lit(1).cast("int").alias("first_page"),
        last_page(F.col("total_records"), page.page_size).alias("last_page"),
        "total_records",
    )


def tasks_by_poster(t: Tables, user_id: int | None, page: Page) -> DataFrame:
    """Tasks a user posted, in any status; every poster's page when ``user_id`` is None."""
    tasks = t.tasks if user_id is None else t.tasks.where(F.col("user_id") == F.lit(user_id))
    cards = task_cards(tasks, t.users)
    by = ("user_id",) if user_id is None else ()
    return paginate(cards, page, sort_order(page.sort, TASK_SORTS), by=by)


def tasks_by_worker(t: Tables, worker_id: int | None, page: Page) -> DataFrame:
    """Tasks assigned to a worker, each shown with its poster.

    The worker need not exist; the poster must.
    """
    tasks = t.tasks.where(F.col("worker_id").isNotNull())
    if worker_id is not None:
        tasks = tasks.where(F.col("worker_id") == F.lit(worker_id))
    cards = task_cards(tasks, t.users)
    by = ("worker_id",) if worker_id is None else ()
    return paginate(cards, page, sort_order(page.sort, TASK_SORTS), by=by)


# ------------------------------------------------------- colleges and users

def get_colleges(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Colleges as the single-college lookup returns them, for the given ids or all."""
    colleges = t.colleges.select("id", "name", "domain", "version")
    return colleges if ids is None else colleges.join(ids.select("id"), "id", "left_semi")


def search_colleges(t: Tables, name: str, page: Page) -> DataFrame:
    """One page of colleges whose name contains ``name``, ignoring case."""
    found = t.colleges.where(name_contains(F.col("name"), name))
    return paginate(found, page, sort_order(page.sort, COLLEGE_SORTS))


def search_users(t: Tables, college_id: int | None, name: str, page: Page) -> DataFrame:
    """Users of a college whose name contains ``name``; every college when None.

    Contact details (email, mobile) are never returned.
    """
    users = t.users.where(name_contains(F.col("name"), name))
    if college_id is not None:
        users = users.where(F.col("college_id") == F.lit(college_id))
    by = ("college_id",) if college_id is None else ()
    ranked = paginate(users, page, sort_order(page.sort, USER_SORTS), by=by)
    return ranked.select(*by, "position", "id", *(["college_id"] if not by else []), "name",
                         "dept", "avatar", "rating", "total_records", "last_page")


def task_owners(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each task's poster and current version."""
    owners = t.tasks.select("id", "user_id", "version")
    return owners if ids is None else owners.join(ids.select("id"), "id", "left_semi")


def user_profiles(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Public profiles with the college name; users of a deleted college drop out."""
    users = t.users if ids is None else t.users.join(ids.select("id"), "id", "left_semi")
    colleges = t.colleges.select(F.col("id").alias("college_id"), F.col("name").alias("college_name"))
    return users.join(colleges, "college_id", "inner").select(
        "id", "college_id", "name", "email", "avatar", "dept", "tasks_completed", "earned",
        "rating", "college_name")


def users_by_email(t: Tables, lookups: DataFrame) -> DataFrame:
    """Resolve ``lookups.email`` to profiles by exact, case-sensitive match.

    ``lookups`` keeps its other columns; ``found`` tells whether a profile
    matched, and the profile columns are NULL otherwise.  Of users who share an
    email, the lowest id answers.
    """
    profiles = user_profiles(t).groupBy(F.col("email").alias("_email")).agg(
        F.min(F.struct("id", "name", "college_name")).alias("p")).select("_email", "p.*")
    joined = lookups.join(profiles, lookups["email"] == profiles["_email"], "left")
    return joined.withColumn("found", F.col("_email").isNotNull()).drop("_email")


def device_tokens(t: Tables, user_ids: DataFrame | None = None) -> DataFrame:
    """Each user's tokens as one sorted list; repeated tokens are kept."""
    tokens = t.fcm_tokens
    if user_ids is not None:
        tokens = tokens.join(user_ids.select("user_id"), "user_id", "left_semi")
    return (tokens.groupBy("user_id").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


# ----------------------------------------------------------- task details

def requester_rows(t: Tables) -> DataFrame:
    """One row per request of an existing task, with the worker's name, avatar and college."""
    workers = t.users.select(F.col("id").alias("task_worker_id"), "name", "avatar",
                             F.col("college_id").alias("worker_college_id"))
    colleges = t.colleges.select(F.col("id").alias("worker_college_id"),
                                 F.col("name").alias("college_name"))
    requests = t.task_requests.join(t.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi")
    return (requests.join(workers, "task_worker_id", "left")
            .join(colleges, "worker_college_id", "left"))


def requester_lists(t: Tables) -> DataFrame:
    """Per task with requests, its requesters sorted by request id."""
    item = F.struct(F.col("id"), F.col("task_worker_id").alias("userid"), "status", "name",
                    "avatar", "college_name")
    return requester_rows(t).groupBy("task_id").agg(F.sort_array(F.collect_list(item)).alias("requesters"))


def _with_requesters(tasks: DataFrame, lists: DataFrame) -> DataFrame:
    empty = F.array().cast(REQUESTERS)
    return (tasks.join(lists.withColumnRenamed("task_id", "id"), "id", "left")
            .withColumn("requesters", F.coalesce(F.col("requesters").cast(REQUESTERS), empty)))


def task_requesters(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Every task (or those in ``ids``) with its list of requests (any status); ``[]`` when none."""
    tasks = t.tasks.select("id")
    if ids is not None:
        tasks = tasks.join(ids.select("id"), "id", "left_semi")
    out = _with_requesters(tasks, requester_lists(t))
    return out.select(F.col("id").alias("task_id"), "requesters",
                      F.size("requesters").alias("n_requesters"))


def task_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """The detail view of every task whose poster and college exist."""
    tasks = t.tasks if ids is None else t.tasks.join(ids.select("id"), "id", "left_semi")
    colleges = t.colleges.select(F.col("id").alias("college_id"), F.col("name").alias("college_name"))
    detailed = task_cards(tasks, t.users).join(colleges, "college_id", "inner")
    out = _with_requesters(detailed, requester_lists(t))
    return out.select("id", "user_id", "title", "description", "category", "price", "status",
                      "created_at", "expiry", "images", "files", "user_name", "user_avatar",
                      "user_rating", "college_name", "requesters")


def checkout_summaries(t: Tables, pairs: DataFrame) -> DataFrame:
    """Task and worker summary for each (task_id, worker_id) pair.

    No request need link the two; pairs whose task or worker (with college)
    is missing drop out.  Other columns of ``pairs`` are kept.
    """
    tasks = t.tasks.select(F.col("id").alias("task_id"), "title", "category", "price",
                           "created_at", "expiry")
    workers = t.users.select(F.col("id").alias("worker_id"), F.col("name").alias("worker_name"),
                             F.col("avatar").alias("worker_avatar"), "college_id")
    colleges = t.colleges.select(F.col("id").alias("college_id"), F.col("name").alias("worker_college"))
    return (pairs.join(tasks, "task_id", "inner").join(workers, "worker_id", "inner")
            .join(colleges, "college_id", "inner").drop("college_id"))


def payable_requests(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Pending requests (all, or those in ``ids``) of existing tasks, with owner and price."""
    tasks = t.tasks.select(F.col("id").alias("task_id"), F.col("user_id").alias("owner_id"), "price")
    pending = t.task_requests.where(F.col("status") == "pending")
    if ids is not None:
        pending = pending.join(ids.select("id"), "id", "left_semi")
    return pending.join(tasks, "task_id", "inner").select(
        "id", "task_id", F.col("task_worker_id").alias("worker_id"), "owner_id", "price")


def approved_task_ids(t: Tables) -> DataFrame:
    """Distinct task ids holding at least one approved request."""
    return t.task_requests.where(F.col("status") == "approved").select(
        F.col("task_id").alias("id")).distinct()


def has_approved_request(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """For every task (or those in ``ids``), whether any of its requests is approved.

    An id that names no task gets no row; as a filter, join with
    ``approved_task_ids`` (semi or anti) instead.
    """
    flagged = approved_task_ids(t).withColumn("has_approved", F.lit(True))
    tasks = t.tasks.select("id")
    if ids is not None:
        tasks = tasks.join(ids.select("id"), "id", "left_semi")
    return tasks.join(flagged, "id", "left").select(
        "id", F.coalesce(F.col("has_approved"), F.lit(False)).alias("has_approved"))


# ----------------------------------------------------------- authorization

TASK_OWNER_ACTIONS = ["delete_task", "approve", "reject", "checkout"]


def authorize_commands(t: Tables, commands: DataFrame) -> DataFrame:
    """Label workflow commands with ``authorized`` and the first failing ``reason``.

    Reasons, in order: ``unauthenticated`` (no known actor), ``invalid``
    (unknown action), ``not_found`` (task commands on a missing task),
    ``not_owner`` (task commands by someone other than the poster) and
    ``not_worker`` (a withdrawal for another worker).
    """
    actors = t.users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_actor_known"))
    owners = t.tasks.select(F.col("id").alias("task_id"), F.col("user_id").alias("_owner_id"))
    labelled = commands.join(actors, "actor_id", "left").join(owners, "task_id", "left")
    action = F.col("action")
    on_task = action.isin(TASK_OWNER_ACTIONS)
    reason = (
        F.when(F.col("_actor_known").isNull(), F.lit("unauthenticated"))
        .when(~action.isin(ACTIONS), F.lit("invalid"))
        .when(on_task & F.col("_owner_id").isNull(), F.lit("not_found"))
        .when(on_task & (F.col("actor_id") != F.col("_owner_id")), F.lit("not_owner"))
        .when((action == "withdraw") & ~F.col("actor_id").eqNullSafe(F.col("worker_id")),
              F.lit("not_worker"))
    )
    return (labelled.withColumn("reason", reason)
            .withColumn("authorized", F.col("reason").isNull())
            .drop("_actor_known", "_owner_id"))
