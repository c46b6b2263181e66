"""Parquet snapshots of the entity tables.

A snapshot is a folder holding one Parquet table per entity and a completion
marker written last.  Readers only trust folders with the marker, so they see
either a whole snapshot or none of it.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane import schemas

MARKER = "_SNAPSHOT_COMPLETE"
MANIFEST = "_tables.json"


class SchemaMismatch(ValueError):
    """An export's columns or types differ from the declared schema."""


@dataclass(frozen=True)
class Tables:
    """The six entity tables of one database state."""

    colleges: DataFrame
    users: DataFrame
    tasks: DataFrame
    task_requests: DataFrame
    payment_details: DataFrame
    fcm_tokens: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)


def _type_key(dt: T.DataType) -> str:
    # Compare types without nullability, which Parquet does not keep reliably.
    return dt.simpleString()


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Refuse ``df`` unless its column names and types are the declared ones."""
    got = [(f.name, _type_key(f.dataType)) for f in df.schema.fields]
    want = [(f.name, _type_key(f.dataType)) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from Parquet and check it against its declared schema."""
    df = spark.read.parquet(path)
    return check_schema(df, schemas.ALL_SCHEMAS[name], name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table named ``name`` laid out as ``{root}/{name}.parquet``."""
    return read_table(spark, table_path(root, name), name)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Read the six entity tables from ``{root}/{table}.parquet``, or from a published snapshot."""
    fs, manifest = _fs_path(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if fs.exists(manifest):
        return read_snapshot(spark, root)
    return Tables(**{n: read_input(spark, root, n) for n in schemas.ENTITY_SCHEMAS})


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_snapshot(tables: Tables, target_root: str, snapshot_id: str | None = None,
                   extras: dict[str, DataFrame] | None = None, base: Tables | None = None,
                   base_root: str | None = None) -> str:
    """Write a new snapshot folder and mark it complete.

    With ``base`` and ``base_root``, tables that are the very same
    DataFrames as in ``base`` are not copied: the snapshot's manifest points
    to where ``base_root`` keeps them.  Only changed tables are written.
    ``extras`` are further tables written into the folder (such as the
    outcomes of the commands that produced it).  Returns the folder.  Its
    name is new for every call, so no snapshot is ever overwritten; the
    manifest and the completion marker go last.
    """
    spark = tables.colleges.sparkSession
    snapshot_id = snapshot_id or uuid.uuid4().hex
    folder = f"{target_root.rstrip('/')}/snapshot={snapshot_id}"
    fs, marker = _fs_path(spark, f"{folder}/{MARKER}")
    if fs.exists(marker):
        raise FileExistsError(f"snapshot {folder} is already complete")

    def write(table: tuple[str, DataFrame]) -> str:
        """Write a table unless ``base`` has it; returns where it is."""
        name, df = table
        if base is not None and base_root is not None and df is getattr(base, name):
            return resolve_table(spark, base_root, name)
        df.select(*schemas.ENTITY_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(table_path(folder, name))
        return table_path(folder, name)

    # Side by side, as small tables leave most of a cluster idle.
    with ThreadPoolExecutor() as pool:
        locations = dict(zip(schemas.ENTITY_SCHEMAS, pool.map(write, tables.items())))
    for name, df in (extras or {}).items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
    _, manifest = _fs_path(spark, f"{folder}/{MANIFEST}")
    out = fs.create(manifest, True)
    out.write(bytearray(json.dumps(locations, indent=1).encode()))
    out.close()
    fs.create(marker, False).close()
    return folder


def resolve_table(spark: SparkSession, root: str, name: str) -> str:
    """Where a snapshot (or plain export folder) keeps table ``name``."""
    fs, manifest = _fs_path(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if fs.exists(manifest):
        stream = fs.open(manifest)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)[name]
    return table_path(root, name)


def is_complete(spark: SparkSession, folder: str) -> bool:
    fs, marker = _fs_path(spark, f"{folder.rstrip('/')}/{MARKER}")
    return bool(fs.exists(marker))


def latest_snapshot(spark: SparkSession, target_root: str) -> str:
    """The folder of the complete snapshot published last under ``target_root``."""
    fs, pattern = _fs_path(spark, f"{target_root.rstrip('/')}/snapshot=*/{MARKER}")
    markers = fs.globStatus(pattern)
    if not markers:
        raise FileNotFoundError(f"no complete snapshot under {target_root}")
    newest = max(markers, key=lambda m: m.getModificationTime())
    return newest.getPath().getParent().toString()


def read_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Read a snapshot folder written by :func:`write_snapshot`."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} is not a complete snapshot")
    return Tables(**{n: read_table(spark, resolve_table(spark, folder, n), n)
                     for n in schemas.ENTITY_SCHEMAS})


def retire_snapshots(spark: SparkSession, retired: list[str], kept: list[str]) -> None:
    """Delete what ``retired`` snapshots hold, except tables that a manifest of a ``kept`` one points to.

    Pass only folders that :func:`write_snapshot` returned in this run.  The
    completion marker goes first, so a reader never meets half a snapshot.
    """
    needed = {resolve_table(spark, folder, name) for folder in kept for name in schemas.ENTITY_SCHEMAS}
    for folder in retired:
        fs, marker = _fs_path(spark, f"{folder}/{MARKER}")
        fs.delete(marker, False)
        tables = [table_path(folder, name) for name in schemas.ENTITY_SCHEMAS]
        # One that still lends tables is tidied once its borrowers are retired too.
        unneeded = [path for path in tables if path not in needed]
        for path in unneeded if len(unneeded) < len(tables) else [folder]:
            fs.delete(_fs_path(spark, path)[1], True)


def load_snapshot(spark: SparkSession, export_root: str, target_root: str | None = None) -> DataFrame:
    """Read the six exports with their declared schemas and publish a snapshot.

    Nothing is repaired or deduplicated.  Returns one row per table with the
    rows read and, when a target is given, the rows of the written copy read
    back from the new snapshot.
    """
    tables = read_tables(spark, export_root)
    read_counts = _row_counts(tables)
    if target_root is None:
        return read_counts.withColumn("rows_written", F.col("rows_read"))
    folder = write_snapshot(tables, target_root)
    written = _row_counts(read_snapshot(spark, folder)).withColumnRenamed("rows_read", "rows_written")
    return read_counts.join(written, "table_name")


def _row_counts(tables: Tables) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(n).alias("table_name"), "rows_read")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
