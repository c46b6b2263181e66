"""Export jobs: JSON envelopes, users' own data, masked copies and snapshot loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.functions.signing import read_key
from tasklane.operators import ingest, masking, user_records, views
from tasklane.operators.paging import Page
from tasklane.schemas import ALL_SCHEMAS
from tasklane.session import publish_root
from tasklane.sources import export, snapshot
from tasklane.sources.snapshot import read_input, read_tables


def _folder(spark: SparkSession, target_root: str | None, name: str) -> str:
    return f"{(target_root or publish_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def export_college_feeds(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write every college's first feed page as a JSON envelope, one folder per college."""
    pages = views.open_task_feed(read_tables(spark, root), None, Page(1, 10, "-price"))
    folder = _folder(spark, target_root, "college_feeds")
    export.feed_documents(pages).write.mode("errorifexists").parquet(folder)
    docs = spark.read.parquet(folder)
    export.write_documents(docs, folder + "-json", partition="college_id")
    return docs.select("college_id", "n_cards", "total_records", "doc")


def export_task_details(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write every task's detail view as a JSON envelope."""
    docs = export.task_documents(views.task_details(read_tables(spark, root)))
    folder = _folder(spark, target_root, "task_details")
    docs.write.mode("errorifexists").parquet(folder)
    out = spark.read.parquet(folder)
    export.write_documents(out, folder + "-json")
    return out


def load_snapshot(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Read the six exports with their declared schemas and publish them as a snapshot."""
    return snapshot.load_snapshot(spark, root, target_root or publish_root(spark))


def export_user_data(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write one JSON document per user with every record about them, gzipped; returns the records' ids by table."""
    tables = {name: read_input(spark, root, name) for name in ALL_SCHEMAS}
    folder = _folder(spark, target_root, "user_data")
    records = user_records.user_records(tables, ingest.check_api_bodies(tables["api_bodies"]))
    user_records.user_documents(records).write.mode("errorifexists").parquet(folder, compression="zstd")
    out = spark.read.parquet(folder)
    export.write_documents(out, folder + "-json", compression="gzip")
    return out.select("user_id", F.inline("held"))


def masked_snapshot(spark: SparkSession, root: str, key_path: str, target_root: str | None = None) -> DataFrame:
    """Publish a copy of the tables without personal data, under the key in ``key_path``; returns its users."""
    masked = masking.masked_tables(read_tables(spark, root), read_key(spark, key_path))
    folder = snapshot.write_snapshot(masked, target_root or publish_root(spark))
    return snapshot.read_snapshot(spark, folder).users
