"""Daily snapshots against one replay of all writes, and what is left on disk."""

import os
from collections import Counter

from tasklane.plans import history, writes
from tasklane.sources.snapshot import latest_snapshot, read_snapshot, read_tables

from conftest import data_root, normalize


def contents(df):
    return Counter(normalize(r) for r in df.collect())


def test_days_add_up_to_one_replay(spark, scratch_dir):
    root = data_root("sf0.001")
    daily, whole = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "whole")
    rows = history.daily_snapshots(spark, root, daily).collect()
    writes.replay_service_writes(spark, root, whole)
    target = os.path.join(daily, os.listdir(daily)[0])
    days = sorted({r["day"] for r in rows})
    assert len(rows) == 6 * len(days) and {r["day"] for r in rows if r["kept"]} == set(days[-3:])
    assert sorted(f for f in os.listdir(target) if f.startswith("snapshot=")) == [f"snapshot={d}" for d in days[-3:]]

    last, expected = (read_snapshot(spark, latest_snapshot(spark, folder)) for folder in (target, whole))
    for name, before in read_tables(spark, root).items():
        assert contents(getattr(last, name)) == contents(getattr(expected, name)), name
        # The change sets lead from the exports to every kept snapshot.
        state = {r["id"]: r for r in before.collect()}
        for day in days:
            counts = Counter()
            for r in spark.read.parquet(f"{target}/changes/{name}/day={day}").select("change", *before.columns).collect():
                counts[r["change"]] += 1
                assert (r["id"] in state) == (r["change"] != "inserted")
                if r["change"] == "deleted":
                    del state[r["id"]]
                else:
                    state[r["id"]] = r[1:]
            [row] = [r for r in rows if (r["day"], r["table_name"]) == (day, name)]
            assert tuple(row)[2:6] == (len(state), counts["inserted"], counts["updated"], counts["deleted"])
            if row["kept"]:
                kept = getattr(read_snapshot(spark, f"{target}/snapshot={day}"), name).collect()
                assert sorted(map(repr, map(tuple, state.values()))) == sorted(map(repr, map(tuple, kept)))
