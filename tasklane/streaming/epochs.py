"""Per-batch output folders with completion markers, and table streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DONE = "_BATCH_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_stream(spark: SparkSession, table_path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table folder, or a single Parquet file."""
    fs, path = _fs(spark, table_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        parent, name = os.path.split(table_path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(table_path)


def batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows of output ``name``."""
    df.write.mode("overwrite").parquet(batch_folder(root, name, batch_id))


def drop_batch(spark: SparkSession, root: str, name: str, batch_id: int) -> None:
    """Delete one batch's rows of output ``name``; call it only for batches that the same run wrote."""
    fs, path = _fs(spark, batch_folder(root, name, batch_id))
    fs.delete(path, True)


def mark_done(spark: SparkSession, root: str, batch_id: int) -> None:
    fs, path = _fs(spark, f"{root.rstrip('/')}/_batches/{batch_id}{DONE}")
    fs.create(path, True).close()


def done_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches whose outputs are all written."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/_batches")
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n[: -len(DONE)]) for n in names if n.endswith(DONE))


def read_output(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All complete batches of output ``name``."""
    batches = done_batches(spark, root)
    paths = [batch_folder(root, name, b) for b in batches]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write one batch's rows and read them back, so later steps reuse them."""
    write_batch(df, root, name, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_folder(root, name, batch_id))
