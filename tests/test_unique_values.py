"""Values that edits give up and take over: who holds them when, and how Spark plans the turns."""

import random
import re
from decimal import Decimal

from tasklane.operators.unique_values import ALWAYS, NEVER, clashing, settle_edits


def test_clashes_equal_all_pairs(spark, capsys):
    pick = random.Random(5)
    some = lambda n: pick.choice([None, *range(n)])
    wishes = [(at, some(6), pick.choice([None, "", "a", "b"])) for at in range(120)]
    time = lambda: pick.choice([ALWAYS, NEVER, *range(120)])
    holdings = [(some(6), pick.choice([None, "", "a", "b"]), time(), time()) for _ in range(40)]
    want = {at for at, row, value in wishes for holder, held, since, until in holdings
            if None not in (row, value, holder) and value == held and holder != row and since < at <= until}
    got = clashing(spark.createDataFrame(wishes, "seq long, id long, value string"),
                   spark.createDataFrame(holdings, "holder long, value string, since long, until long"), "seq")
    assert sorted(r["seq"] for r in got.collect()) == sorted(want) and 0 < len(want) < 120
    got.explain()
    assert "Join" not in capsys.readouterr().out


def test_size_estimates_do_not_grow_with_turns(spark, capsys):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(8)], "id long, name string")
    estimates = []
    for step in (1, -1):
        # Each row takes the value of the next one: free at once if that one moved before, else never.
        edits = [(n, i, f"v{i + 1}", True) for n, i in enumerate(range(8)[::step])]
        judged = settle_edits(spark.createDataFrame(edits, "seq long, id long, name string, _ok boolean"), rows, ["name"], "seq")
        assert judged.where("seq = _first").count() == (1 if step == 1 else 8)
        judged.explain("cost")
        estimates.append(Decimal(re.search(r"sizeInBytes=([\d.E+]+) B", capsys.readouterr().out)[1]))
    assert max(estimates) < 10 * min(estimates)
