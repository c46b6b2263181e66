"""Unique values that rows give up and take over while a batch of edits is applied in order.

An edit may take a value that an earlier edit of the batch gave up, and not one
that an earlier edit took.  So an edit's fate depends on earlier ones, which
depend on still earlier ones.  All edits are judged at once under an assumption
of which ones apply, and again with what came out, until nothing changes.  As
each edit looks only at earlier ones, the first edit is right after one turn, what
depends on it after two, and so on; what no longer changes is what applying
the edits one by one would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklane.session import carry_over, cut_lineage

ALWAYS, NEVER = -(2**63), 2**63 - 1  # before and after every edit


def digest(df: DataFrame) -> tuple:
    """Row count and sum of hashes, to tell whether a small table changed."""
    hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return tuple(df.agg(F.count(F.lit(1)), hashes).first())


def clashing(wishes: DataFrame, holdings: DataFrame, order: str) -> DataFrame:
    """Orders of the ``wishes`` (order, id, value) for a value that another row holds just before.

    ``holdings`` has a row per time that row ``holder`` holds ``value``: after
    ``since`` up to and including ``until``.  Holders are counted by time, in all
    and for the row itself, so that a value that many edits want takes no pairs of them.
    """
    change = lambda column, holders: F.struct(F.col(column).alias("at"), F.lit(holders).alias("holders"))
    changes = (holdings.where("since < until")
               .select(F.col("holder").alias("id"), "value", F.explode(F.array(change("since", 1), change("until", -1))).alias("c"))
               .select("id", "value", "c.*"))
    both = wishes.select("id", "value", F.col(order).alias("at"), F.lit(0).alias("holders")).unionByName(changes)
    # A wish comes before the changes of its own time.
    so_far = lambda *keys: F.sum("holders").over(Window.partitionBy(*keys).orderBy("at", F.abs("holders")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    counted = both.where("id is not null and value is not null").withColumn("others", so_far("value") - so_far("value", "id"))
    return counted.where("holders = 0 and others > 0").select(F.col("at").alias(order)).distinct()


def settle_edits(edits: DataFrame, rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Judge ``edits`` of which at most one applies to each row: adds ``_first`` and ``_dup``.

    An edit names its row in ``id`` and has the row's new value for every key;
    ``_ok`` tells whether nothing but uniqueness stands against it.  ``_first``
    is the order of the edit that applies to the row, ``_dup`` whether another
    row of ``rows`` holds one of the new values at that point.
    """
    edits = cut_lineage(edits)
    stored = {}
    for key in keys:
        wanted = edits.select(F.col(key).alias("value")).distinct()
        stored[key] = cut_lineage(rows.select(F.col("id").alias("holder"), F.col(key).alias("value"))
                                  .join(wanted, "value", "left_semi"))
    applied = edits.select("id", order, *keys).limit(0)
    before = None
    while True:
        dups = []
        for key in keys:
            taken = applied.select(F.col("id").alias("holder"), F.col(key).alias("_new"), F.col(order).alias("_at"))
            # An edit that keeps the value gives nothing up.
            kept = stored[key].join(taken.hint("merge"), "holder", "left").select(
                "holder", "value", F.lit(ALWAYS).alias("since"),
                F.when(F.col("_new") != F.col("value"), F.col("_at")).otherwise(NEVER).alias("until"))
            new = taken.select("holder", F.col("_new").alias("value"), F.col("_at").alias("since"), F.lit(NEVER).alias("until"))
            dups.append(clashing(edits.select(order, "id", F.col(key).alias("value")), kept.unionByName(new), order))
        clash = reduce(DataFrame.unionByName, dups).distinct().withColumn("_dup", F.lit(True))
        judged = edits.join(clash, order, "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))
        firsts = judged.where(F.col("_ok") & ~F.col("_dup")).groupBy("id").agg(F.min(order).alias("_first"))
        judged = cut_lineage(judged.join(firsts, "id", "left"))
        applied = carry_over(judged.where(F.col(order) == F.col("_first")).select("id", order, *keys))
        now = digest(applied)
        if now == before:
            return judged
        before = now
