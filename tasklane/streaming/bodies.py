"""Request bodies checked continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasklane import schemas
from tasklane.operators import ingest
from tasklane.schemas import BODY_KEYS
from tasklane.streaming import epochs

CHECKED = T.StructType(schemas.API_BODIES.fields + [
    T.StructField("reason", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("fields", T.StringType())])


def start(spark: SparkSession, source: str, checkpoint: str, target: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start checking the bodies of ``source`` as a stream.

    Each batch writes every checked body, then the accepted ones as typed
    rows per endpoint and the rejected ones to a quarantine, all under
    ``target``.
    """
    stream = epochs.read_stream(spark, source, schemas.API_BODIES, max_files_per_trigger)
    checked = ingest.check_api_bodies(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        epochs.write_batch(batch, target, "checked", batch_id)
        written = batch.sparkSession.read.parquet(epochs.batch_folder(target, "checked", batch_id))
        for endpoint in BODY_KEYS:
            epochs.write_batch(ingest.typed_bodies(written, endpoint), target, f"accepted_{endpoint}", batch_id)
        epochs.write_batch(ingest.quarantine(written), target, "quarantine", batch_id)
        epochs.mark_done(batch.sparkSession, target, batch_id)

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results(spark: SparkSession, target: str) -> DataFrame:
    """Every body checked so far: body_id, endpoint, accepted and reason."""
    checked = epochs.read_output(spark, target, "checked", CHECKED)
    return checked.select("body_id", "endpoint", "accepted", "reason")


def accepted(spark: SparkSession, target: str, endpoint: str) -> DataFrame:
    written = epochs.read_output(spark, target, "checked", CHECKED).limit(0)
    schema = ingest.typed_bodies(written, endpoint).schema
    return epochs.read_output(spark, target, f"accepted_{endpoint}", schema)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    written = epochs.read_output(spark, target, "checked", CHECKED).limit(0)
    return epochs.read_output(spark, target, "quarantine", ingest.quarantine(written).schema)


