"""Feed and listing jobs over tasks and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.operators import views
from tasklane.operators.paging import Page
from tasklane.sources.snapshot import read_tables

CARD = ["id", "user_id", "college_id", "title", "description", "category", "price", "status",
        "created_at", "expiry", "images", "user_name", "user_avatar", "user_rating"]


def open_task_feed(spark: SparkSession, root: str) -> DataFrame:
    """First page of college 1's open-task feed, highest price first, with the total."""
    t = read_tables(spark, root)
    page = views.open_task_feed(t, college_id=1, page=Page(1, 10, "-price"))
    return page.select("position", *CARD, "total_records", "last_page")


def college_feed_first_pages(spark: SparkSession, root: str) -> DataFrame:
    """First feed page of every college at once."""
    t = read_tables(spark, root)
    page = views.open_task_feed(t, college_id=None, page=Page(1, 10, "-price"))
    return page.select("college_id", "position", *[c for c in CARD if c != "college_id"],
                       "total_records", "last_page")


def feed_pages_all(spark: SparkSession, root: str) -> DataFrame:
    """Rank, page and slot of every servable task of every college's feed, newest first."""
    return views.feed_ranks(read_tables(spark, root), sort="-created_at", page_size=10)


def feed_page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Paging metadata of page 1 (size 10) of every college's feed."""
    return views.feed_metadata(read_tables(spark, root), Page(1, 10))


def category_feed(spark: SparkSession, root: str) -> DataFrame:
    """College 1's feed limited to Delivery and Fashion, cheapest first."""
    t = read_tables(spark, root)
    page = views.open_task_feed(t, 1, Page(1, 10, "price"), categories="Delivery,Fashion")
    return page.select("position", "id", "category", "price", "user_name", "total_records",
                       "last_page")


def category_first_pages(spark: SparkSession, root: str) -> DataFrame:
    """First page of every (college, category) feed, newest first."""
    page = views.category_pages(read_tables(spark, root), Page(1, 10, "-created_at"))
    return page.select("college_id", "category", "position", "id", "title", "price", "user_name",
                       "total_records", "last_page")


def tasks_by_poster(spark: SparkSession, root: str) -> DataFrame:
    """First page of every poster's tasks, in id order."""
    page = views.tasks_by_poster(read_tables(spark, root), None, Page(1, 10, "id"))
    return page.select("user_id", "position", "id", "title", "status", "price", "created_at",
                       "user_name", "total_records", "last_page")


def tasks_by_worker(spark: SparkSession, root: str) -> DataFrame:
    """First page of every worker's assigned tasks, highest price first."""
    page = views.tasks_by_worker(read_tables(spark, root), None, Page(1, 10, "-price"))
    return page.select("worker_id", "position", "id", "title", "status", "price", "user_id",
                       "user_name", "total_records", "last_page")


_FEED = """
    SELECT t.*, u.name AS user_name, u.avatar AS user_avatar, u.rating AS user_rating
    FROM tasks t JOIN users u ON u.id = t.user_id
    WHERE t.status = 'open'
"""

OPEN_TASK_FEED_SQL = f"""
WITH feed AS ({_FEED} AND t.college_id = 1),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY price DESC NULLS FIRST, id) AS pos,
           count(*) OVER () AS total FROM feed)
SELECT CAST(pos AS INTEGER) AS position, id, user_id, college_id, title, description, category,
       price, status, created_at, expiry, images, user_name, user_avatar, user_rating,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

COLLEGE_FEED_FIRST_PAGES_SQL = f"""
WITH feed AS ({_FEED}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY college_id ORDER BY price DESC NULLS FIRST, id) AS pos,
           count(*) OVER (PARTITION BY college_id) AS total FROM feed)
SELECT college_id, CAST(pos AS INTEGER) AS position, id, user_id, title, description, category,
       price, status, created_at, expiry, images, user_name, user_avatar, user_rating,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

FEED_PAGES_ALL_SQL = f"""
WITH feed AS ({_FEED}),
ranked AS (
    SELECT college_id, id,
           row_number() OVER (PARTITION BY college_id ORDER BY created_at DESC NULLS FIRST, id) AS r,
           count(*) OVER (PARTITION BY college_id) AS total FROM feed)
SELECT college_id, id, CAST(r AS INTEGER) AS rank, CAST(ceil(r / 10.0) AS INTEGER) AS page,
       CAST(r - 10 * (ceil(r / 10.0) - 1) AS INTEGER) AS slot, CAST(total AS BIGINT) AS total_records,
       CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE r <= 1000
"""

FEED_PAGE_METADATA_SQL = f"""
WITH feed AS ({_FEED})
SELECT college_id, 1 AS current_page, 10 AS page_size, 1 AS first_page,
       CAST(ceil(count(*) / 10.0) AS INTEGER) AS last_page, CAST(count(*) AS BIGINT) AS total_records
FROM feed GROUP BY college_id
"""

CATEGORY_FEED_SQL = f"""
WITH feed AS ({_FEED} AND t.college_id = 1 AND t.category IN ('Delivery', 'Fashion')),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY price ASC NULLS LAST, id) AS pos,
           count(*) OVER () AS total FROM feed)
SELECT CAST(pos AS INTEGER) AS position, id, category, price, user_name,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

_CATEGORY_LIST = ", ".join("'" + c.replace("'", "''") + "'" for c in views.CATEGORIES)

CATEGORY_FIRST_PAGES_SQL = f"""
WITH feed AS ({_FEED} AND t.category IN ({_CATEGORY_LIST})),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY college_id, category
                                 ORDER BY created_at DESC NULLS FIRST, id) AS pos,
           count(*) OVER (PARTITION BY college_id, category) AS total FROM feed)
SELECT college_id, category, CAST(pos AS INTEGER) AS position, id, title, price, user_name,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

TASKS_BY_POSTER_SQL = """
WITH cards AS (SELECT t.*, u.name AS user_name FROM tasks t JOIN users u ON u.id = t.user_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS pos,
           count(*) OVER (PARTITION BY user_id) AS total FROM cards)
SELECT user_id, CAST(pos AS INTEGER) AS position, id, title, status, price, created_at, user_name,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""

TASKS_BY_WORKER_SQL = """
WITH cards AS (SELECT t.*, u.name AS user_name FROM tasks t JOIN users u ON u.id = t.user_id
               WHERE t.worker_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY price DESC NULLS FIRST, id) AS pos,
           count(*) OVER (PARTITION BY worker_id) AS total FROM cards)
SELECT worker_id, CAST(pos AS INTEGER) AS position, id, title, status, price, user_id, user_name,
       CAST(total AS BIGINT) AS total_records, CAST(ceil(total / 10.0) AS INTEGER) AS last_page
FROM ranked WHERE pos <= 10
"""
