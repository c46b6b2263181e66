"""Payment callbacks verified continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasklane import schemas
from tasklane.operators import payments
from tasklane.session import cut_lineage
from tasklane.streaming import epochs

VERDICT = T.StructType([T.StructField("callback_id", T.LongType()),
                        T.StructField("signature_valid", T.BooleanType()),
                        T.StructField("payment_id", T.LongType())])


def start(spark: SparkSession, source: str, payment_details: DataFrame, keys: DataFrame,
          checkpoint: str, target: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start verifying the callbacks of ``source`` against a fixed table of orders.

    Late callbacks are checked like any other: the check needs no event-time
    state, so nothing is ever dropped.  The payment id of each order is found
    once, before the first batch.
    """
    stream = epochs.read_stream(spark, source, schemas.PAYMENT_CALLBACKS, max_files_per_trigger)
    orders = cut_lineage(payments.order_payment_ids(payment_details))

    def write(batch: DataFrame, batch_id: int) -> None:
        verdicts = payments.verify_against_orders(batch, orders, keys)
        epochs.write_batch(verdicts.select("callback_id", "signature_valid", "payment_id"),
                           target, "verdicts", batch_id)
        epochs.mark_done(batch.sparkSession, target, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results(spark: SparkSession, target: str) -> DataFrame:
    return epochs.read_output(spark, target, "verdicts", VERDICT)
