"""Numbers for rows and new ids, without gathering a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.session import cut_lineage

#: monotonically_increasing_id() keeps a row's place in its partition in so many bits.
PLACE_BITS = 33


def number_rows(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``: 1, 2, 3... in the given order.

    Each partition sorts its own range; the sizes of the earlier ranges, one
    number each, give its first row's number.
    """
    rows = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", PLACE_BITS)
    firsts, total = [], 0
    for number, size in sorted(map(tuple, rows.groupBy(part.alias("part")).count().collect())):
        firsts.append((number, total))
        total += size
    starts = df.sparkSession.createDataFrame(firsts, "_part long, _first long")
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, F.col("_first") + place + 1).drop("_place", "_part", "_first"))


def free_ids(existing: DataFrame, named: DataFrame, count: int) -> int:
    """A number above all ``existing`` ids after which ``count`` ids are not in ``named``.

    Both have a column ``id``.  Ids are looked at in blocks of ``count``: the
    first block that holds no named id is free.
    """
    size = count + 1
    top = existing.agg(F.max("id")).first()[0] or 0
    taken = cut_lineage(named.where(F.col("id") > top).select(F.expr(f"id div {size}").alias("block")).distinct())
    first = top // size + 1
    after = taken.select((F.col("block") + 1).alias("block")).where(F.col("block") > first)
    candidates = after.unionByName(existing.sparkSession.createDataFrame([(first,)], "block long"))
    return candidates.join(taken, "block", "left_anti").agg(F.min("block")).first()[0] * size
