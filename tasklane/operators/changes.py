"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows ``inserted``, ``updated`` or ``deleted`` (column ``change``) by id, as the newer state has them if it does.

    A row is updated when any column differs; NULL equals NULL.  Ids are unique in both states.
    """
    before, after = (df.select("id", F.struct(*new.columns).alias(side)) for df, side in ((old, "old"), (new, "new")))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "updated"))
    return (before.join(after, "id", "full").select(change.alias("change"), F.coalesce("new", "old").alias("row"))
            .where("change is not null").select("change", "row.*"))
