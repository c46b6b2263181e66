"""The per-client limiter run continuously over the request log.

Requests arrive in order of ``received_at``.  A request is *late* when its
first-received copy arrived more than the allowed lateness after its ``ts``;
late requests go to a side table and touch no bucket.  Every other request
is decided exactly as the batch limiter decides the table without late rows:
per client in (ts, event_id) order.

Why this is exact: once requests up to arrival time ``R`` have been seen, no
request still to come that is not late can have ``ts`` below
``R - lateness``.  Each micro-batch therefore decides the waiting requests
with ``ts`` below that frontier, starting from every client's bucket as the
previous batch left it, and keeps the rest waiting.  Copies of a waiting
request are dropped against the waiting set, and the first-received copy
wins when results are read.  A request that is not late but arrives behind
the frontier (the input was not in arrival order) makes the batch decide its
client again from the client's whole history; the newer decisions supersede
the older ones, so the result stays exact for any order at the cost of that
recomputation.

State lives in tables written per batch id (bucket per client, waiting
requests, frontier), next to the decisions and the late side table, so a
replayed batch rewrites the same folders and a restart resumes from the last
complete batch.  Clients whose bucket has filled up again leave the state, and a
batch's state is deleted once two later batches of the same run are complete, so
neither grows with the stream's age.  :func:`drain` decides the requests still waiting when the
input has ended.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasklane import schemas
from tasklane.operators import throttle
from tasklane.streaming import epochs

WAITING = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("client", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
])
# Outputs that only the next batch reads.
STATE = ("arrived", "redo", "waiting", "buckets", "progress")
PROGRESS = T.StructType([T.StructField("max_received_us", T.LongType())])
DECIDED = T.StructType(throttle.DECISION_STATE.fields + [
    T.StructField("received_at", T.TimestampType()), T.StructField("batch", T.LongType())])
RESULT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("client", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("late", T.BooleanType()),
    T.StructField("allowed", T.BooleanType()),
])


def _first_copies(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("client", "ts", "received_at"), F.struct("received_at", "ts", "client"))
    return rows.groupBy("event_id").agg(first.alias("r")).select(
        "event_id", "r.client", "r.ts", "r.received_at")


def _previous(spark: SparkSession, target: str, before: int) -> int | None:
    done = [b for b in epochs.done_batches(spark, target) if b < before]
    return done[-1] if done else None


def _state(spark: SparkSession, target: str, batch: int | None):
    if batch is None:
        return (spark.createDataFrame([], throttle.BUCKET), spark.createDataFrame([], WAITING), None)
    def read(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(epochs.batch_folder(target, name, batch))

    progress = read("progress", PROGRESS).first()
    return read("buckets", throttle.BUCKET), read("waiting", WAITING), progress["max_received_us"]


def _decide_ready(waiting: DataFrame, buckets: DataFrame, frontier_us: int | None,
                  rate, burst) -> tuple[DataFrame, DataFrame]:
    """Split waiting requests at the frontier and decide the ready ones."""
    ready = waiting if frontier_us is None else waiting.where(F.unix_micros("ts") < F.lit(frontier_us))
    still = waiting.limit(0) if frontier_us is None else waiting.where(F.unix_micros("ts") >= F.lit(frontier_us))
    clients = ready.select("client").distinct()
    start = buckets.join(clients, "client", "left_semi")
    decided = throttle.decide(ready.select("event_id", "client", "ts"), rate, burst, state=start)
    decided = decided.join(ready.select("event_id", "received_at"), "event_id") \
        .withColumn("batch", F.lit(None).cast("long"))
    return decided.select(*DECIDED.fieldNames()), still


def _latest_decisions(spark: SparkSession, target: str) -> DataFrame:
    """Decisions of all complete batches; a later batch's decision of an event supersedes."""
    decided = epochs.read_output(spark, target, "decided", DECIDED)
    latest = F.max_by(F.struct(*[c for c in DECIDED.fieldNames() if c != "event_id"]), "batch")
    return decided.groupBy("event_id").agg(latest.alias("d")).select("event_id", "d.*")


def start(spark: SparkSession, source: str, checkpoint: str, target: str,
          rate: float | Fraction = 10, burst: int = 10, lateness_seconds: int = 600,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the limiter over the request log at ``source``."""
    stream = epochs.read_stream(spark, source, schemas.ACCESS_LOG, max_files_per_trigger)
    lateness_us = lateness_seconds * 1_000_000
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        buckets, waiting, max_seen = _state(session, target, _previous(session, target, batch_id))
        rows = _first_copies(batch.select("event_id", "client", "ts", "received_at"))
        rows = epochs.materialize(rows, target, "arrived", batch_id)
        is_late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(lateness_us)
        epochs.write_batch(rows.where(is_late), target, "late", batch_id)
        fresh = rows.where(~is_late).join(waiting.select("event_id"), "event_id", "left_anti")
        batch_max = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        known = [v for v in (max_seen, batch_max) if v is not None]
        seen = max(known) if known else None
        pending = waiting.unionByName(fresh)
        # Requests behind the previous frontier arrived out of order: their
        # clients are decided again from their whole history.
        behind = fresh.where(F.unix_micros("ts") < F.lit(max_seen - lateness_us)) \
            if max_seen is not None else fresh.limit(0)
        redo = behind.select("client").distinct()
        redo = epochs.materialize(redo, target, "redo", batch_id)
        if seen is None:
            decided, still = session.createDataFrame([], DECIDED), pending
        elif redo.isEmpty():
            decided, still = _decide_ready(pending, buckets, seen - lateness_us, rate, burst)
        else:
            history = _latest_decisions(session, target).join(redo, "client", "left_semi") \
                .select(*WAITING.fieldNames())
            again = _first_copies(history.unionByName(pending.join(redo, "client", "left_semi")))
            redone, still_redo = _decide_ready(again, buckets.limit(0), seen - lateness_us, rate, burst)
            normal, still_normal = _decide_ready(pending.join(redo, "client", "left_anti"),
                                                 buckets.join(redo, "client", "left_anti"),
                                                 seen - lateness_us, rate, burst)
            decided, still = redone.unionByName(normal), still_redo.unionByName(still_normal)
        decided = epochs.materialize(decided.withColumn("batch", F.lit(batch_id).cast("long")),
                                     target, "decided", batch_id)
        epochs.write_batch(still, target, "waiting", batch_id)
        state = throttle.bucket_state(decided, buckets)
        if seen is not None:
            state = throttle.unfilled(state, seen - lateness_us, rate, burst)
        epochs.write_batch(state, target, "buckets", batch_id)
        epochs.write_batch(session.createDataFrame([(seen,)], PROGRESS), target, "progress", batch_id)
        epochs.mark_done(session, target, batch_id)
        written.append(batch_id)
        # The batch before stays: after a crash this one may run once more.
        while len(written) > 2:
            old = written.pop(0)
            for name in STATE:
                epochs.drop_batch(session, target, name, old)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def drain(spark: SparkSession, target: str, rate: float | Fraction = 10, burst: int = 10) -> None:
    """Decide the requests still waiting after the last complete batch (input has ended).

    The drained decisions are kept apart, tagged with that batch; a batch
    processed later supersedes them.
    """
    last = _previous(spark, target, 2**62)
    if last is None:
        return
    buckets, waiting, _ = _state(spark, target, last)
    decided, _ = _decide_ready(waiting, buckets, None, rate, burst)
    epochs.write_batch(decided.withColumn("batch", F.lit(last + 1).cast("long")), target, "drained", last)


def results(spark: SparkSession, target: str) -> DataFrame:
    """One row per event_id seen: decided requests, late ones with ``allowed`` NULL.

    Where copies disagree, the first-received copy decides.
    """
    decided = _latest_decisions(spark, target)
    last = _previous(spark, target, 2**62)
    if last is not None and epochs.exists(spark, epochs.batch_folder(target, "drained", last)):
        decided = decided.unionByName(
            spark.read.schema(DECIDED).parquet(epochs.batch_folder(target, "drained", last))
            .select(*decided.columns))
    late = epochs.read_output(spark, target, "late", WAITING)
    rows = decided.select("event_id", "client", "ts", "received_at", F.lit(False).alias("late"), "allowed") \
        .unionByName(late.select("event_id", "client", "ts", "received_at", F.lit(True).alias("late"),
                                 F.lit(None).cast("boolean").alias("allowed")))
    first = F.min_by(F.struct("client", "ts", "late", "allowed"), F.struct("received_at", "late"))
    return rows.groupBy("event_id").agg(first.alias("r")).select(
        "event_id", "r.client", "r.ts", "r.late", "r.allowed")
