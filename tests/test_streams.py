"""Streams equal their batch forms across micro-batch splits and restarts."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tasklane.operators import ingest, throttle
from tasklane.sources.snapshot import read_input
from tasklane.streaming import bodies, payments
from tasklane.streaming import throttle as stream_throttle
from tasklane.functions.signing import read_key

from conftest import data_root


def split_table(src: str, parts: int) -> tuple[str, list[str]]:
    """Cut a Parquet file into ``parts`` files in row order, in a fresh staging folder."""
    table = pq.read_table(src)
    staging = tempfile.mkdtemp(prefix="run-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return staging, files


def feed(files, folder):
    for f in files:
        shutil.copy2(f, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_body_stream_split_and_restarted(spark, scale):
    root = data_root(scale)
    _, files = split_table(os.path.join(root, "api_bodies.parquet"), 4)
    run = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    feed(files[:2], source)
    bodies.start(spark, source, f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    feed(files[2:], source)
    bodies.start(spark, source, f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    got = bodies.results(spark, f"{run}/out")
    want = ingest.check_api_bodies(read_input(spark, root, "api_bodies")).select(
        "body_id", "endpoint", "accepted", "reason")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    n_quarantined = bodies.quarantined(spark, f"{run}/out").count()
    assert n_quarantined == want.where(~F.col("accepted")).count()
    n_typed = sum(bodies.accepted(spark, f"{run}/out", e).count() for e in ingest.BODY_KEYS)
    assert n_typed == want.where("accepted").count()


def test_payment_stream_matches_batch(spark):
    root = data_root("sf0.01")
    _, files = split_table(os.path.join(root, "payment_callbacks.parquet"), 3)
    run = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    key = os.path.join(run, "key.txt")
    with open(key, "w") as fh:
        fh.write("test-only-key\n")  # made up for this test
    keys = read_key(spark, key)
    details = read_input(spark, root, "payment_details")
    for arrived in (files[:2], files[2:]):  # stopped and started again in between
        feed(arrived, source)
        payments.start(spark, source, details, keys, f"{run}/ck", f"{run}/out",
                       max_files_per_trigger=1).awaitTermination()
    got = payments.results(spark, f"{run}/out")
    from tasklane.operators import payments as batch

    want = batch.verify_payments(read_input(spark, root, "payment_callbacks"), details, keys).select(
        "callback_id", "signature_valid", "payment_id")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _expected_throttle(spark, root, lateness_us=600_000_000):
    log = spark.read.parquet(os.path.join(root, "access_log.parquet"))
    first = log.groupBy("event_id").agg(
        F.min_by(F.struct("client", "ts", "received_at"), F.struct("received_at", "ts", "client")).alias("r")
    ).select("event_id", "r.*")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(lateness_us)
    decided = throttle.throttle(first.where(~late).select("event_id", "client", "ts"))
    return (decided.select("event_id", "client", "ts", F.lit(False).alias("late"), "allowed")
            .unionByName(first.where(late).select("event_id", "client", "ts", F.lit(True).alias("late"),
                                                  F.lit(None).cast("boolean").alias("allowed"))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_limiter_stream_split_and_restarted(spark, scale):
    root = data_root(scale)
    _, files = split_table(os.path.join(root, "access_log.parquet"), 5)
    run = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    feed(files[:2], source)
    stream_throttle.start(spark, source, f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    feed(files[2:], source)
    stream_throttle.start(spark, source, f"{run}/ck", f"{run}/out", max_files_per_trigger=2).awaitTermination()
    stream_throttle.drain(spark, f"{run}/out")
    got = stream_throttle.results(spark, f"{run}/out")
    want = _expected_throttle(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_limiter_stream_forgets_idle_clients_and_old_state(spark):
    _, files = split_table(os.path.join(data_root("sf0.01"), "access_log.parquet"), 5)
    run = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    feed(files, source)
    stream_throttle.start(spark, source, f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    assert sorted(os.listdir(f"{run}/out/buckets")) == ["batch=3", "batch=4"]
    seen = spark.read.parquet(f"{run}/out/progress/batch=4").first()[0]
    buckets = spark.read.parquet(f"{run}/out/buckets/batch=4").collect()
    assert all(seen - 600_000_000 - b.last_us < 1_000_000 for b in buckets)
    assert len(buckets) < 50 < spark.read.parquet(f"{run}/out/decided").select("client").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_limiter_stream_job_matches_sql(spark, scale, scratch_dir):
    from tasklane.plans import streams

    from conftest import assert_same_rows

    root = data_root(scale)
    assert_same_rows(streams.throttle_access_log_stream(spark, root, scratch_dir),
                     streams.THROTTLE_ACCESS_LOG_STREAM_SQL, root)
