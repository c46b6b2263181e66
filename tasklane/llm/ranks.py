"""Places of rows in a sorted table that no task holds whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.llm.storage import stored

#: monotonically_increasing_id() keeps a row's place in its partition in so many bits.
PLACE_BITS = 33


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``rank`` 1, 2, 3... in the given order.

    Each partition sorts its own range; the sizes of the earlier ranges, one
    number each, give its first rank.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", PLACE_BITS)
    sizes = sorted(map(tuple, rows.groupBy(part.alias("part")).count().collect()))
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    firsts = df.sparkSession.createDataFrame(starts, "_part long, _first long")
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    return (rows.join(F.broadcast(firsts), part == F.col("_part"))
            .withColumn("rank", F.col("_first") + place + 1).drop("_place", "_part", "_first"))
