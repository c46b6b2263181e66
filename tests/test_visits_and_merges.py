"""Visits and merged colleges against their SQL statements and on the tables they leave."""

import pytest

from tasklane.operators.entities import merge_duplicate_colleges
from tasklane.plans import writes
from tasklane.sources.snapshot import read_tables

from conftest import assert_same_rows, data_root


def test_merged_colleges(spark, scratch_dir):
    root = data_root("sf0.01")
    assert_same_rows(writes.merge_duplicate_colleges(spark, root, scratch_dir), writes.MERGE_DUPLICATE_COLLEGES_SQL, root)
    t = read_tables(spark, root)
    names = [(1, "North  Campus"), (2, " north campus\t"), (5, "North Cámpus"), (7, "NORTH CAMPUS")]
    colleges = spark.createDataFrame([(i, n, f"{i}@x.org", 1) for i, n in names], t.colleges.schema)
    result = merge_duplicate_colleges(t.replace(colleges=colleges))
    assert {r["id"]: r["merged_into"] for r in result.outcomes.collect()} == {1: 1, 2: 1, 5: 5, 7: 1}
    for name in ("users", "tasks"):
        old, new = ({r["id"]: r["college_id"] for r in getattr(x, name).collect()} for x in (t, result.tables))
        assert new == {i: 1 if c in (2, 7) else c for i, c in old.items()}
    again = merge_duplicate_colleges(result.tables).outcomes
    assert again.where("id != merged_into or moved_users + moved_tasks > 0").isEmpty()
