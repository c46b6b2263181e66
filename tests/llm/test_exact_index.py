"""The duplicate index against plain grouping, with hashes that collide and buckets that split."""

import hashlib
from collections import defaultdict

import pytest

from tasklane.llm import exact_index

SCHEMA = "doc_id long, text string, _id string, hash string, bucket string"
TEXTS = [None, "", " \n\t", "a b", "ab", "a\x0bb ", "ba", "a b", "é" * 3000, "é " * 3000, "x" * 9, "nul \0", "nul\0"] + \
    ["one text that many copy"] * 40 + [f"text {n}" for n in range(60)]


def expected(rows):
    groups = defaultdict(list)
    for number, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), number))
    found = []
    for text, members in groups.items():
        keep = min(members)[1]
        found += [(n, keep, len(members), n == keep, hashlib.sha256(text.encode()).hexdigest()) for _, n in members]
    return sorted(found)


@pytest.mark.parametrize("options", [{}, {"hash_of": lambda text: len(text) % 5 << 60, "bucket_bytes": 100},
                                     {"hash_of": lambda text: 7}, {"bucket_bytes": 1}])
def test_duplicates_match_plain_grouping(spark, options):
    docs = spark.createDataFrame([(n, t, "x", "y", "z") for n, t in enumerate(TEXTS)], SCHEMA)
    assert sorted(map(tuple, exact_index.find_exact_duplicates(docs, **options).collect())) == expected(list(enumerate(TEXTS)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "", "", ""), (1, "a", "", "", ""), (None, "b", "", "", ""), (2, "b", "", "", "")], SCHEMA)
    rows = [tuple(r)[:4] for r in exact_index.find_exact_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted([(1, 1, 2, True)] * 2 + [(None, None, 2, True), (2, None, 2, False)], key=str)
    assert exact_index.find_exact_duplicates(docs.filter("doc_id > 5")).count() == 0


def test_directory_splits_overfull_buckets_only(spark):
    """Hashes spread over the low quarter, with one that many texts share."""
    low = -(1 << 63)
    rows = [(low + (n << 54), 10) for n in range(256)] + [(low, 10)] * 1000
    starts = exact_index.grow_directory(spark.createDataFrame(rows, "hash long, size long"), 100)
    assert starts == sorted(set(starts)) and starts[0] == low
    loads = defaultdict(set)
    for number, _ in rows:
        loads[max(s for s in starts if s <= number)].add(number)
    assert all(len(hashes) * 10 <= 100 for hashes in loads.values())
