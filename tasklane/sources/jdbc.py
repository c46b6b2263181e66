"""The service's PostgreSQL tables over JDBC.

Reading splits every table into ``num_partitions`` id ranges read in
parallel; the bounds come from one small ``min/max`` query per table.
Writing goes parent first (colleges, users, tasks, requests, payments,
tokens), so the database's foreign keys hold at every step; rows are
appended, and each table is written by the executors in parallel batches.
A PostgreSQL JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.sources.snapshot import Tables, check_schema


def _bounds(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> tuple[int, int]:
    query = f"(SELECT coalesce(min(id), 1) AS lo, coalesce(max(id), 1) AS hi FROM {table}) AS b"
    row = spark.read.jdbc(url, query, properties=props).first()
    return int(row["lo"]), int(row["hi"])


def read_table_jdbc(spark: SparkSession, url: str, table: str, props: dict[str, str],
                    num_partitions: int = 64) -> DataFrame:
    """One table, read in parallel id ranges and cast to its declared schema."""
    lo, hi = _bounds(spark, url, table, props)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties={**props, "fetchsize": "10000"})
    schema = schemas.ENTITY_SCHEMAS[table]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return check_schema(typed, schema, table)


def read_tables_jdbc(spark: SparkSession, url: str, props: dict[str, str],
                     num_partitions: int = 64) -> Tables:
    """The six entity tables straight from the database."""
    return Tables(**{name: read_table_jdbc(spark, url, name, props, num_partitions)
                     for name in schemas.ENTITY_SCHEMAS})


def write_tables_jdbc(tables: Tables, url: str, props: dict[str, str], mode: str = "append",
                      batch_size: int = 10_000) -> None:
    """Write the tables parent first, so references hold after each table."""
    for name, df in tables.items():
        df.write.jdbc(url, name, mode=mode, properties={**props, "batchsize": str(batch_size)})
