"""Sorting, paging and page metadata for every listing.

A listing sorts on one safelisted key (a leading ``-`` means descending),
breaks ties on ``id`` ascending, and returns one page plus the number of
matches before paging.  NULLs sort last ascending and first descending.

Two forms exist.  The global form returns one page of the whole listing and
is planned as a bounded top-k.  The grouped form returns the same page for
every value of ``by`` at once (every college, every poster); it is planned as
a per-group limit, which Spark applies before the shuffle, so a group holding
a large share of the rows costs no more than any other.  Totals come from a
separate partial aggregation joined on the group key, never from a window
over the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE = 100
MAX_PAGE_SIZE = 100


@dataclass(frozen=True)
class Page:
    """List parameters: page number, page size and sort key."""

    page: int = 1
    page_size: int = 10
    sort: str = "id"

    def __post_init__(self) -> None:
        if not 1 <= int(self.page) <= MAX_PAGE:
            raise ValueError(f"page must be between 1 and {MAX_PAGE}")
        if not 1 <= int(self.page_size) <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.page_size

    @property
    def last_rank(self) -> int:
        return self.page * self.page_size


def sort_order(sort: str, safelist: Mapping[str, str], tie: str = "id") -> list[Column]:
    """Ordering for a sort key such as ``'-price'``.

    ``safelist`` maps each accepted key to the column it sorts on.  Unknown
    keys raise ``ValueError``.
    """
    descending = sort.startswith("-")
    key = sort[1:] if descending else sort
    if key not in safelist:
        raise ValueError(f"invalid sort key {sort!r}; allowed: {sorted(safelist)}")
    column = F.col(safelist[key])
    first = column.desc_nulls_first() if descending else column.asc_nulls_last()
    order = [first]
    if safelist[key] != tie:
        order.append(F.col(tie).asc())
    return order


def last_page(total: Column, page_size: int) -> Column:
    return F.ceil(total / F.lit(page_size)).cast("int")


def with_total(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``total_records``: the row count of ``df`` (per ``by`` group)."""
    if by:
        totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_records"))
        return df.join(totals, list(by), "inner")
    return df.withColumn("total_records", df.agg(F.count(F.lit(1))).scalar())


def paginate(df: DataFrame, page: Page, order: Sequence[Column],
             by: Sequence[str] = (), page_size_for_last: int | None = None) -> DataFrame:
    """One page of ``df`` in ``order``, per ``by`` group when given.

    Adds ``position`` (1-based over the whole sorted listing or group),
    ``total_records`` and ``last_page``.  A page past the end has no rows.
    """
    size = page_size_for_last or page.page_size
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("position", F.row_number().over(w)).where(
            (F.col("position") > page.offset) & (F.col("position") <= page.last_rank))
        totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_records"))
        out = ranked.join(totals, list(by), "inner")
    else:
        top = df.orderBy(*order).limit(page.last_rank)
        # At most page * page_size rows reach this window.
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
        ranked = ranked.where(F.col("position") > page.offset)
        out = ranked.withColumn("total_records", df.agg(F.count(F.lit(1))).scalar())
    return out.withColumn("last_page", last_page(F.col("total_records"), size))


def page_metadata(df: DataFrame, page: Page, by: Sequence[str] = ()) -> DataFrame:
    """Paging metadata of a listing; a listing with no rows has none."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_records")).where("total_records > 0")
    return counts.select(
        *by,
        F.lit(page.page).cast("int").alias("current_page"),
        F.lit(page.page_size).cast("int").alias("page_size"),
        F.lit(1).cast("int").alias("first_page"),
        last_page(F.col("total_records"), page.page_size).alias("last_page"),
        "total_records",
    )
