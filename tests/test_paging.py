"""Paging properties: pages partition the sorted listing; parameters are checked."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasklane.operators.paging import Page, paginate, sort_order

SORTS = {"id": "id", "price": "price"}


def test_page_bounds():
    for bad in [(0, 10), (101, 10), (1, 0), (1, 101)]:
        with pytest.raises(ValueError):
            Page(*bad)
    with pytest.raises(ValueError):
        sort_order("-nope", SORTS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=25),
       size=st.integers(1, 7), descending=st.booleans(), groups=st.integers(1, 3))
def test_pages_partition_the_listing(spark, prices, size, descending, groups):
    rows = [(i + 1, (i % groups), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "id long, g long, price long")
    sort = "-price" if descending else "price"

    def key(r):
        missing = r[2] is None
        if descending:
            return (0 if missing else 1, -(r[2] or 0), r[0])
        return (1 if missing else 0, r[2] or 0, r[0])

    for by in [(), ("g",)]:
        seen = {}
        last = max(1, -(-len(rows) // size))
        for page_no in range(1, last + 2):
            page = paginate(df, Page(page_no, size, sort), sort_order(sort, SORTS), by=by).collect()
            for r in page:
                seen.setdefault(r["g"] if by else None, []).append((r["position"], r["id"]))
            if not by and page_no > last:
                assert page == []
        for g, got in seen.items():
            members = sorted([r for r in rows if not by or r[1] == g], key=key)
            assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(members)]
