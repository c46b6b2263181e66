"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tasklane.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    What follows reads the written rows, so the work above is neither repeated
    nor lost with an executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, in one bucket of files per hash of ``key``: joins on it then leave these rows where they are.

    There are as many buckets as ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    name = f"by_key_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("compression", "zstd")
     .option("path", f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}").saveAsTable(name))
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files are external to it
    return rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
