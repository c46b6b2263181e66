"""Gateway callbacks that take effect: payments are recorded and the work they pay for is assigned.

Callbacks count in the order of ``callback_id``.  A task is assigned once at most:
the first callback that pays for one of its pending requests approves that one and
deletes its rivals, so none is left pending.  That first callback is a minimum per
task, and so is the callback that settles each payment.  Deleting a payment can only
matter to later callbacks of the same order id, which may then mean another payment;
so the assignment is repeated until it no longer changes, as a rule once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.operators.commands import WriteResult, conform
from tasklane.operators.payments import signature_valid
from tasklane.operators.unique_values import NEVER, digest
from tasklane.operators.workflow import assign_workers
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


def payable_work(t: Tables) -> DataFrame:
    """Each payment with its order id, whether it is paid, and its request and task where both exist."""
    requests = t.task_requests.join(t.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi").select(
        F.col("id").alias("task_request_id"), "task_id", F.col("task_worker_id").alias("worker_id"), F.col("status").alias("_status"))
    return (t.payment_details.select(F.col("id").alias("payment_id"), "razorpay_order_id", "task_request_id",
                                     F.col("razorpay_payment_id").isNotNull().alias("_paid"))
            .join(requests, "task_request_id", "left"))


def settle_payments(t: Tables, callbacks: DataFrame, keys: DataFrame) -> WriteResult:
    """Record genuine callbacks on their payments and approve the pending requests they pay for.

    Outcomes: ``invalid`` signatures; ``not_found`` without payment, request or task;
    ``noop`` for payments that are paid already, so that retries change nothing; else
    ``applied``.
    """
    checked = cut_lineage(callbacks.withColumn("_genuine", signature_valid(callbacks, keys)))
    genuine = checked.where("_genuine").select("callback_id", "event_ts", "razorpay_order_id")
    work = cut_lineage(payable_work(t).join(genuine.select("razorpay_order_id").distinct(), "razorpay_order_id", "left_semi"))
    gone, before = work.select("payment_id", F.lit(NEVER).alias("_gone")).limit(0), None
    while True:
        meant = F.min(F.struct("payment_id", "task_id", "worker_id", "_status", "_paid")).alias("w")
        hits = cut_lineage(
            genuine.join(work.join(gone, "payment_id", "left"), "razorpay_order_id")
            .where(F.col("callback_id") <= F.coalesce("_gone", F.lit(NEVER)))
            .groupBy("callback_id", "event_ts").agg(meant).select("callback_id", "event_ts", "w.*").where("task_id is not null"))
        approving = hits.where((F.col("_status") == "pending") & ~F.col("_paid"))
        winners = approving.groupBy("task_id").agg(F.min("callback_id").alias("seq"), F.min_by("worker_id", "callback_id").alias("_winner"),
                                                   F.min_by("event_ts", "callback_id").alias("ts"))
        rivals = work.join(winners, "task_id").where((F.col("_status") != "approved") & (F.col("worker_id") != F.col("_winner")))
        gone = cut_lineage(rivals.select("payment_id", F.col("seq").alias("_gone")))
        now = digest(gone)
        if now == before:
            break
        before = now
    firsts = hits.where("not _paid").groupBy("payment_id").agg(F.min("callback_id").alias("_first"))
    winners = cut_lineage(winners.withColumnRenamed("_winner", "worker_id"))
    settled = hits.join(firsts, "payment_id", "left").join(winners.select("task_id", F.col("seq").alias("_approval")), "task_id", "left")
    judged = cut_lineage(checked.drop("event_ts").join(settled, "callback_id", "left").withColumn("outcome", F.when(
        ~F.col("_genuine"), "invalid").when(F.col("payment_id").isNull(), "not_found")
        .when(F.coalesce(F.col("_first") == F.col("callback_id"), F.lit(False)), "applied").otherwise("noop")))

    applied = F.col("outcome") == "applied"
    paid = judged.where(applied).select(F.col("payment_id").alias("id"), F.col("event_ts").alias("_at"),
                                        F.col("razorpay_payment_id").alias("_payment"), F.col("razorpay_signature").alias("_signature"))
    tables, _ = assign_workers(t, winners)
    hit = F.col("_at").isNotNull()
    changes = {"razorpay_payment_id": F.col("_payment"), "razorpay_signature": F.col("_signature"), "status": F.lit("funded"),
               "version": F.col("version") + 1, "updated_at": F.col("_at")}
    payments = tables.payment_details.join(paid, "id", "left").select(*[
        F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in t.payment_details.columns])
    return WriteResult(tables.replace(payment_details=conform(payments, t.payment_details)), judged.select(
        "callback_id", "outcome", *[F.when(applied, F.col(c)).alias(c) for c in ("payment_id", "task_id", "worker_id")],
        F.when(applied, F.coalesce(F.col("_approval") == F.col("callback_id"), F.lit(False))).alias("approved")))
