"""Per-client token-bucket limiter replayed over a request log.

Each client has a bucket of ``burst`` tokens, full at its first request and
refilled continuously at ``rate`` tokens per second of event time.  A request
is allowed when the bucket holds at least one token and then spends it; a
denied request spends nothing.

Each decision depends on the one before, so it is not a window count.  The
job splits every client's history where it is exact to do so: after a gap of
at least ``burst / rate`` seconds the bucket is full whatever came before, so
each *segment* between such gaps starts full and is independent of all
others.  Segment starts are found with windows over (client, time bucket)
plus a small per-bucket carry, so no window ever holds a client's whole
history.  Segments of at most ``burst`` requests allow them all; the others are
decided in parallel, one ordered pass per partition.

A client that never pauses would be one endless segment.  Long histories are
therefore also cut into *pieces* of about ``piece_requests`` requests.  All pieces
are decided at once from a presumed level, and those whose predecessor in truth
leaves another level are decided again until every level fits.  The presumed level
is nearly always right: since the bucket was last at a whole number of tokens, its
fraction follows from the time passed alone, and a client that outruns its refill
holds no whole token.

Token counts are kept as exact integers: one token is ``10**6 * den``
credit units and a microsecond refills ``num`` units, where ``num / den``
is the rate in tokens per second.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.session import cut_lineage

DECISION = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("client", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("allowed", T.BooleanType()),
])
# Decisions with the bucket left after each request, for carrying state on.
DECISION_STATE = T.StructType(DECISION.fields + [
    T.StructField("ts_us", T.LongType()), T.StructField("tokens_after", T.LongType()),
])
REPLAYED = T.StructType(DECISION_STATE.fields + [T.StructField("segment", T.LongType())])
PIECE_REQUESTS = 100_000
# Bucket state of a client: credit units held after its last decided request.
BUCKET = T.StructType([
    T.StructField("client", T.StringType()), T.StructField("last_us", T.LongType()),
    T.StructField("tokens", T.LongType()),
])


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first (ties broken on its values)."""
    first = F.min_by(F.struct("client", "ts"), F.struct("received_at", "ts", "client"))
    return log.groupBy("event_id").agg(first.alias("r")).select("event_id", "r.client", "r.ts")


def _units(rate: float | Fraction, burst: int) -> tuple[int, int, int]:
    """(refill units per microsecond, units per token, bucket capacity in units)."""
    r = Fraction(rate).limit_denominator(10**9)
    if r <= 0 or burst < 1:
        raise ValueError("rate must be positive and burst at least 1")
    unit = 10**6 * r.denominator
    return r.numerator, unit, burst * unit


def segment_requests(requests: DataFrame, rate: float | Fraction, burst: int,
                     bucket_seconds: int = 60, piece_requests: int = PIECE_REQUESTS) -> DataFrame:
    """Add ``ts_us``, ``segment`` and ``piece``.

    ``segment`` is the start (µs) of the client's full-bucket segment, and ``piece``
    that of the part of it that the request lies in; the first part starts with the
    segment.  All other columns of ``requests`` are kept.
    """
    refill, _, capacity = _units(rate, burst)
    bucket_us = bucket_seconds * 1_000_000
    if "ts_us" not in requests.columns:
        requests = requests.withColumn("ts_us", F.unix_micros("ts"))
    ev = requests.withColumn("bucket", F.floor(F.col("ts_us") / F.lit(bucket_us)).cast("long"))
    in_bucket = Window.partitionBy("client", "bucket").orderBy("ts_us", "event_id")
    by_bucket = Window.partitionBy("client").orderBy("bucket")

    last_in_bucket = ev.groupBy("client", "bucket").agg(F.max("ts_us").alias("last_ts"))
    prev_bucket = last_in_bucket.select(
        "client", "bucket", F.lag("last_ts").over(by_bucket).alias("prev_bucket_ts"))
    ev = ev.join(prev_bucket, ["client", "bucket"])
    prev = F.coalesce(F.lag("ts_us").over(in_bucket), F.col("prev_bucket_ts"))
    starts = prev.isNull() | (F.col("ts_us") - prev >= F.lit(-(-capacity // refill)))
    ev = ev.withColumn("start_us", F.when(starts, F.col("ts_us")))
    ev = ev.withColumn("open_start", F.max("start_us").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = (ev.groupBy("client", "bucket").agg(F.max("start_us").alias("bucket_start"), F.count(F.lit(1)).alias("n"))
               .select("client", "bucket", F.max("bucket_start").over(earlier).alias("carried_start"),
                       F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / piece_requests).alias("part")))
    new_part = F.when(F.col("part") > F.lag("part").over(by_bucket), F.col("bucket") * bucket_us)
    carried = (carried.withColumn("new_part", new_part)
               .select("client", "bucket", "carried_start", F.max("new_part").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("part_start")))
    return (ev.join(carried, ["client", "bucket"])
            .withColumn("segment", F.coalesce("open_start", "carried_start"))
            .withColumn("piece", F.greatest("segment", "part_start"))
            .drop("bucket", "prev_bucket_ts", "start_us", "open_start", "carried_start", "part_start"))


def _bucket_decider(rate: float | Fraction, burst: int):
    """A ``mapInPandas`` function deciding rows sorted by (client, segment, ts, event_id).

    The bucket is full at the start of every segment, except where a state
    row (``_state_tokens`` set) opens the segment and supplies the credit
    held at that time.  State carries across the Arrow batches of one
    partition; state rows are not returned.
    """
    refill, unit, capacity = _units(rate, burst)

    def decide(batches):
        key, tokens, last = None, capacity, 0
        for pdf in batches:
            clients = pdf["client"].tolist()
            segments = pdf["segment"].tolist()
            times = pdf["ts_us"].tolist()
            states = pdf["_state_tokens"].tolist() if "_state_tokens" in pdf else [None] * len(times)
            allowed = np.zeros(len(times), dtype=bool)
            after = np.zeros(len(times), dtype=np.int64)
            keep = np.ones(len(times), dtype=bool)
            for i, now in enumerate(times):
                here = (clients[i], segments[i])
                if here != key:
                    key, tokens, last = here, capacity, now
                tokens = min(capacity, tokens + (now - last) * refill)
                last = now
                state = states[i]
                if state is not None and state == state:
                    tokens = min(capacity, int(state))
                    keep[i] = False
                elif tokens >= unit:
                    tokens -= unit
                    allowed[i] = True
                after[i] = tokens
            out = pd.DataFrame({"event_id": pdf["event_id"], "client": pdf["client"], "ts": pdf["ts"],
                                "allowed": allowed, "ts_us": pdf["ts_us"], "tokens_after": after,
                                "segment": pdf["segment"]})
            yield out[keep]

    return decide


def _replay(rows: DataFrame, rate: float | Fraction, burst: int) -> DataFrame:
    """Decide ``rows``, each segment in order within one task."""
    ordered = (rows.repartition("client", "segment")
               .sortWithinPartitions("client", "segment", "ts_us", F.col("event_id").asc_nulls_first()))
    return ordered.mapInPandas(_bucket_decider(rate, burst), REPLAYED)


def decide(requests: DataFrame, rate: float | Fraction = 10, burst: int = 10,
           bucket_seconds: int = 60, state: DataFrame | None = None) -> DataFrame:
    """Decisions with the credit left after each request (``DECISION_STATE`` columns).

    ``state`` optionally gives each client's bucket (``BUCKET`` columns) at
    a time before all of its requests here.
    """
    rows = requests.select("event_id", "client", "ts", F.unix_micros("ts").alias("ts_us"),
                           F.lit(None).cast("long").alias("_state_tokens"))
    if state is not None:
        rows = rows.unionByName(state.select(
            F.lit(None).cast("long").alias("event_id"), "client",
            F.timestamp_micros("last_us").alias("ts"), F.col("last_us").alias("ts_us"),
            F.col("tokens").alias("_state_tokens")))
    segmented = segment_requests(rows, rate, burst, bucket_seconds)
    return _replay(segmented, rate, burst).select(*DECISION_STATE.fieldNames())


def _replay_pieces(requests: DataFrame, levels: DataFrame, rate: float | Fraction, burst: int) -> DataFrame:
    """Decide each piece on its own, from its level in ``levels`` or else from a full bucket."""
    rows = requests.select("event_id", "client", "ts", "ts_us", F.col("piece").alias("segment"),
                           F.lit(None).cast("long").alias("_state_tokens"))
    opening = levels.where("piece > segment").select(
        F.lit(None).cast("long").alias("event_id"), "client", F.timestamp_micros("level_us").alias("ts"),
        F.col("level_us").alias("ts_us"), F.col("piece").alias("segment"), F.col("level").alias("_state_tokens"))
    return _replay(rows.unionByName(opening), rate, burst)


def piece_levels(requests: DataFrame, rate: float | Fraction, burst: int) -> DataFrame:
    """The bucket before each piece of the segments that have several.

    Takes segmented requests; returns client, segment, piece, ``level`` in credit
    units and ``level_us``, the time it is held at.  Every turn settles at least
    one more piece of each segment, and nearly always all of them.
    """
    _, unit, capacity = _units(rate, burst)
    refill = F.lit(_units(rate, burst)[0]).cast("decimal(18,0)")
    chain = Window.partitionBy("client", "segment").orderBy("piece")
    earlier = chain.rowsBetween(Window.unboundedPreceding, -1)
    long_segments = cut_lineage(requests.where("piece > segment").select("client", "segment").distinct())
    if long_segments.isEmpty():
        return requests.sparkSession.createDataFrame([], "client string, segment long, piece long, level long, level_us long")
    rows = cut_lineage(requests.join(long_segments, ["client", "segment"], "left_semi"))
    # whole_us: when the piece last held a whole number of tokens; tokens: what it leaves.
    pieces = rows.groupBy("client", "segment", "piece").agg(F.max("ts_us").alias("last_us")).select(
        "*", F.lit(0).cast("long").alias("tokens"), F.when(F.col("piece") == F.col("segment"), F.col("segment")).alias("whole_us"),
        F.lit(None).cast("long").alias("level"))
    while True:
        left = F.lag("tokens").over(chain)
        passed = F.lag("last_us").over(chain) - F.last("whole_us", ignorenulls=True).over(earlier)
        fraction = (passed.cast("decimal(19,0)") * refill % F.lit(unit).cast("decimal(19,0)")).cast("long")
        pieces = cut_lineage(pieces.select(
            "client", "segment", "piece", "last_us", "tokens", "whole_us", F.lag("last_us").over(chain).alias("level_us"),
            F.col("level").alias("presumed"), F.coalesce(left - left % unit + fraction, F.lit(capacity)).alias("level"),
        ).withColumn("stale", ~F.col("level").eqNullSafe(F.col("presumed"))))
        stale = pieces.where("stale")
        if stale.isEmpty():
            return pieces.select("client", "segment", "piece", "level", "level_us")
        again = _replay_pieces(rows.join(stale.select("client", "piece"), ["client", "piece"], "left_semi"), stale, rate, burst)
        ends = again.groupBy("client", F.col("segment").alias("piece")).agg(
            F.max_by("tokens_after", F.struct("ts_us", "event_id")).alias("new_tokens"),
            F.max(F.when(F.col("tokens_after") % unit == 0, F.col("ts_us"))).alias("new_whole_us"))
        pieces = pieces.join(ends, ["client", "piece"], "left").select(
            "client", "segment", "piece", "last_us", F.when(F.col("stale"), F.col("new_tokens")).otherwise(F.col("tokens")).alias("tokens"),
            F.when(F.col("stale"), F.col("new_whole_us")).otherwise(F.col("whole_us")).alias("whole_us"), "level")


def throttle(requests: DataFrame, rate: float | Fraction = 10, burst: int = 10,
             bucket_seconds: int = 60, piece_requests: int = PIECE_REQUESTS) -> DataFrame:
    """Decide every request of ``requests`` (event_id, client, ts; one row per event).

    Returns event_id, client, ts and ``allowed``.  Only pieces that could deny a
    request are replayed; a busy client's pieces spread over all tasks.
    """
    columns = DECISION.fieldNames()
    pieces = segment_requests(requests.select("event_id", "client", "ts"), rate, burst, bucket_seconds, piece_requests)
    pieces = cut_lineage(pieces.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("client", "piece"))))
    calm = (F.col("n") <= burst) & (F.col("piece") == F.col("segment"))
    decided = _replay_pieces(pieces.where(~calm), piece_levels(pieces, rate, burst), rate, burst)
    return pieces.where(calm).withColumn("allowed", F.lit(True)).select(*columns).unionByName(decided.select(*columns))


def unfilled(state: DataFrame, at_us: int, rate: float | Fraction = 10, burst: int = 10) -> DataFrame:
    """The buckets of ``state`` that may not be full yet at ``at_us``; a client without one starts full."""
    refill, _, capacity = _units(rate, burst)
    return state.where(F.lit(at_us) - F.col("last_us") < F.lit(-(-capacity // refill)))


def bucket_state(decisions: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Each client's bucket after its last decision, over an optional earlier state."""
    last = decisions.groupBy("client").agg(
        F.max_by(F.struct("ts_us", "tokens_after"), F.struct("ts_us", "event_id")).alias("s"))
    now = last.select("client", F.col("s.ts_us").alias("last_us"), F.col("s.tokens_after").alias("tokens"))
    if previous is None:
        return now
    return previous.join(now.select("client"), "client", "left_anti").unionByName(now)


def throttle_summary(decisions: DataFrame) -> DataFrame:
    """Allowed and denied counts per client, with its first and last request."""
    allowed = F.sum(F.col("allowed").cast("long"))
    return decisions.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), allowed.alias("allowed"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).select("client", "requests", "allowed", (F.col("requests") - F.col("allowed")).alias("denied"),
             "first_ts", "last_ts",
             ((F.col("requests") - F.col("allowed")) / F.col("requests")).alias("denied_share"))
