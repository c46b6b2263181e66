"""Building blocks shared by the command jobs.

A command table has one row per command with a unique order column (``seq``
or ``body_id``).  Each job labels every command with one ``outcome`` and
derives the new tables from the applied ones.  When applied commands would
compete for the same row, the lowest order value wins; that winner is found
with a ``min`` aggregation per key (combined on the map side) joined back on
the key.  The joined side has one row per key, so the join never fans out,
and adaptive execution splits the partition of a key that draws most
commands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane import schemas
from tasklane.sources.snapshot import Tables


@dataclass(frozen=True)
class WriteResult:
    """The tables after a batch of commands, and one outcome row per command."""

    tables: Tables
    outcomes: DataFrame


def flag_known(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` names a row of ``ids`` (column ``id``)."""
    keys = ids.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_first(df: DataFrame, eligible: Column, keys: Sequence[str], order: str,
               flag: str) -> DataFrame:
    """Add ``flag``: the row is the lowest ``order`` among eligible rows of its key.

    Also adds ``{flag}_order``, that lowest order value per key (NULL when
    the key has no eligible row).
    """
    winners = (df.where(eligible).groupBy(*keys).agg(F.min(order).alias(f"{flag}_order")))
    out = df.join(winners, list(keys), "left")
    return out.withColumn(flag, F.coalesce(F.col(order) == F.col(f"{flag}_order"), F.lit(False)))


def next_ids(existing: DataFrame, order: Column) -> Column:
    """New ids above every existing id, increasing with ``order`` (which must be unique)."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).scalar()
    return top + order


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """Columns of ``like`` in its order and types, taken from ``df``."""
    types = {f.name: f.dataType for f in like.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in like.columns])


# Column defaults of new rows, per table; other missing columns are NULL.
DEFAULTS = {
    "colleges": {"version": 1},
    "users": {"avatar": "default", "tasks_completed": 0, "earned": 0, "rating": 0.0, "version": 1},
    "tasks": {"status": "open", "images": [], "scope": "college", "version": 1},
    "task_requests": {"status": "pending", "version": 1},
    "payment_details": {"status": "pending", "version": 1},
    "fcm_tokens": {},
}


def with_defaults(rows: DataFrame, table: str, now: Column | None = None, also: Sequence[str] = ()) -> DataFrame:
    """New rows of ``table`` with every declared column: given, defaulted or NULL; columns in ``also`` stay.

    Timestamps other than ``expiry`` default to ``now`` (the command's time).
    """
    schema = schemas.ENTITY_SCHEMAS[table]
    out = []
    for field in schema.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        elif field.name in DEFAULTS[table]:
            default = DEFAULTS[table][field.name]
            value = F.array().cast(field.dataType) if default == [] else F.lit(default)
        elif now is not None and field.dataType.typeName() == "timestamp":
            value = now
        else:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*out, *also)
