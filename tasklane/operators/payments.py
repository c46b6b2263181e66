"""Payment callbacks: signature verification and reconciliation with orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.signing import hmac_sha256_hex
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


def order_payment_ids(payment_details: DataFrame) -> DataFrame:
    """The lowest payment id per gateway order id."""
    return (payment_details.where(F.col("razorpay_order_id").isNotNull())
            .groupBy("razorpay_order_id").agg(F.min("id").alias("payment_id")))


def signature_valid(callbacks: DataFrame, keys: DataFrame) -> Column:
    expected = hmac_sha256_hex(
        F.concat(F.col("razorpay_order_id"), F.lit("|"), F.col("razorpay_payment_id")), keys)
    return F.coalesce(F.col("razorpay_signature") == expected, F.lit(False))


def verify_payments(callbacks: DataFrame, payment_details: DataFrame, keys: DataFrame) -> DataFrame:
    """Each callback with ``signature_valid`` and the recorded ``payment_id`` of its order.

    The signature must equal the lower-case hex HMAC-SHA256 of
    ``order_id|payment_id`` exactly; no stored row changes.
    """
    return verify_against_orders(callbacks, order_payment_ids(payment_details), keys)


def verify_against_orders(callbacks: DataFrame, orders: DataFrame, keys: DataFrame) -> DataFrame:
    """As ``verify_payments``, with the payment id of each order already found by ``order_payment_ids``."""
    checked = callbacks.withColumn("signature_valid", signature_valid(callbacks, keys))
    return checked.join(orders, "razorpay_order_id", "left")


def payment_reconciliation(payment_details: DataFrame, callbacks: DataFrame,
                           keys: DataFrame) -> DataFrame:
    """Per recorded order: callbacks seen, genuine ones, paid, and payment-id agreement.

    Callbacks are first counted per (order id, payment id), which bounds
    the rows joined to each order by its distinct payment ids.
    """
    checked = callbacks.withColumn("signature_valid", signature_valid(callbacks, keys))
    per_pair = checked.where(F.col("razorpay_order_id").isNotNull()).groupBy(
        "razorpay_order_id", "razorpay_payment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("signature_valid").cast("long")).alias("n_valid"))
    per_order = per_pair.groupBy("razorpay_order_id").agg(
        F.sum("n").alias("callbacks"), F.sum("n_valid").alias("valid_callbacks"))
    genuine = per_pair.where(F.col("n_valid") > 0).select(
        "razorpay_order_id", "razorpay_payment_id", F.lit(True).alias("_genuine"))
    out = (payment_details.select("id", "razorpay_order_id", "razorpay_payment_id")
           .join(per_order, "razorpay_order_id", "left")
           .join(genuine, ["razorpay_order_id", "razorpay_payment_id"], "left"))
    callbacks_n = F.coalesce(F.col("callbacks"), F.lit(0)).cast("long")
    valid_n = F.coalesce(F.col("valid_callbacks"), F.lit(0)).cast("long")
    return out.select(
        "id", "razorpay_order_id", callbacks_n.alias("callbacks"), valid_n.alias("valid_callbacks"),
        (valid_n > 0).alias("paid"),
        F.when(F.col("razorpay_payment_id").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_genuine"), F.lit(False))).alias("payment_matches"))


def orders_awaiting_payment(payment_details: DataFrame, callbacks: DataFrame, keys: DataFrame) -> DataFrame:
    """Recorded orders still ``pending`` with no genuine callback.

    One row per such order: id, task_request_id, task_owner_id, amount,
    created_at and the callbacks seen for it (none genuine).
    """
    reconciled = payment_reconciliation(payment_details, callbacks, keys)
    waiting = (payment_details.where(F.col("status") == "pending")
               .join(reconciled.where(~F.col("paid")).select("id", "callbacks"), "id", "inner"))
    return waiting.select("id", "task_request_id", "task_owner_id", "amount", "created_at", "callbacks")


def refunds_due(t: Tables, callbacks: DataFrame, keys: DataFrame) -> DataFrame:
    """Genuine payments that pay for no work, with the reason and the order they belong to.

    Retries of a payment count once.  Of several payments for one order the stored
    one counts, or the one called back first; the others were paid twice.
    """
    genuine = cut_lineage(callbacks.withColumn("_genuine", signature_valid(callbacks, keys)).where("_genuine"))
    pairs = genuine.groupBy("razorpay_order_id", "razorpay_payment_id").agg(
        F.min("event_ts").alias("paid_at"), F.min("callback_id").alias("_called"))
    firsts = pairs.groupBy("razorpay_order_id").agg(F.min_by("razorpay_payment_id", "_called").alias("_first"))
    lowest = order_payment_ids(t.payment_details).select("payment_id")
    orders = t.payment_details.join(lowest, F.col("id") == F.col("payment_id")).select(
        "razorpay_order_id", "payment_id", "task_owner_id", "amount", "task_request_id",
        F.col("razorpay_payment_id").alias("_stored"), (F.col("status") == "refunded").alias("_refunded"))
    requests = t.task_requests.join(t.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi").select(
        F.col("id").alias("task_request_id"), "task_id", F.col("status").alias("_status"))
    assigned = t.task_requests.where(F.col("status") == "approved").select("task_id", F.lit(True).alias("_assigned")).distinct()
    found = (pairs.join(firsts, "razorpay_order_id").join(orders, "razorpay_order_id", "left")
             .join(requests, "task_request_id", "left").join(assigned, "task_id", "left"))
    reason = (F.when(F.col("payment_id").isNull(), "unknown_order")
              .when(F.col("razorpay_payment_id") != F.coalesce("_stored", "_first"), "paid_twice")
              .when(F.col("_refunded") & F.col("_stored").isNotNull(), F.lit(None)).when(F.col("_status").isNull(), "no_task")
              .when(F.col("_status") == "rejected", "rejected")
              .when((F.col("_status") != "approved") & F.col("_assigned"), "other_worker"))
    return found.withColumn("reason", reason).where("reason is not null").select(
        "razorpay_order_id", "razorpay_payment_id", "reason", "payment_id", "task_owner_id", "amount", "paid_at")
