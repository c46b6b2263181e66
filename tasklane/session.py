"""Session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew
# splitting, and partition coalescing after shuffles; no web UI is served.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tasklane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (and any extra ones)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there.  The folder must be visible to every executor, so it is
    never guessed: a session without it is refused.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def carry_over(df: DataFrame) -> DataFrame:
    """Write ``df``, which one turn of a loop hands to the next, to the shared checkpoint folder and read it back.

    A checkpoint keeps the size that Spark estimated for its plan, and joins multiply
    such estimates.  From turn to turn they would grow to numbers of millions of
    digits, which take longer to multiply than the rows take to join.  Files
    have a size of their own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/turns/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_root(spark: SparkSession) -> str:
    """Default folder for snapshots and outputs that jobs publish: under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/published"
