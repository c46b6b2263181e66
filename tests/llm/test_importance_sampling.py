"""Importance resampling against a plain computation, and the ranks behind it."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tasklane.llm.importance_sampling import draw_like_target, lowest_drawn
from tasklane.llm.ranks import ranked

SCHEMA = "doc_id long, text string, score string, rank string, _id string"
VOCABULARY = "Alpha beta gamma délta epsilon's zeta-7 eta theta ΩMEGA".split()


def features(text, max_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, n_buckets, max_run, min_words=20):
    bucket = lambda feature: zlib.crc32(feature.encode()) % n_buckets
    corpus, wanted = (Counter(bucket(f) for t in texts for f in features(t, max_run)[1]) for texts in (docs, target))
    s, t = corpus.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + n_buckets) / ((corpus[b] + 1) * (t + n_buckets))))
             for b in range(n_buckets)]
    rows = []
    for number, text in enumerate(docs):
        n_words, found = features(text, max_run)
        weight = sum(gains[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((number, len(found), weight, score, n_words))
    best = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(best[:10 * len(best) // 100])}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def test_draw_matches_plain_computation(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(VOCABULARY, k=pick.randrange(60))) for _ in range(400)] + [None, "", "Alpha " * 50_000]
    target = ["alpha beta beta", None, "zeta 7"]
    docs = spark.createDataFrame([(n, t, "x", "y", "z") for n, t in enumerate(texts)], SCHEMA)
    wanted = spark.createDataFrame([(n, t) for n, t in enumerate(target)], "item_id long, text string")
    for n_buckets, max_run in ((10_000, 1), (50, 2)):
        got = draw_like_target(docs, wanted, n_buckets=n_buckets, max_run=max_run)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(texts, target, n_buckets, max_run)


def test_odd_tables(spark):
    text = "alpha beta " * 20
    docs = spark.createDataFrame([(None if n == 3 else n % 20, text, "", "", "") for n in range(60)], SCHEMA)
    wanted = spark.createDataFrame([], "item_id long, text string")
    rows = draw_like_target(docs, wanted).collect()
    assert len(rows) == 60 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 7))
    assert draw_like_target(docs.filter("doc_id > 99"), wanted).count() == 0
    assert [r["rank"] for r in draw_like_target(docs.limit(5), wanted).collect()] == [None] * 5


def test_cutoff_among_equal_scores(spark):
    scores = spark.range(10_000).select(F.when(F.col("id") < 9_000, 5).otherwise(F.col("id")).cast("long").alias("score"))
    assert [lowest_drawn(scores, n) for n in (1, 1_000, 1_001, 10_000)] == [9_999, 9_000, 5, 5]


def test_ranks_run_through_partitions(spark):
    rows = ranked(spark.range(1_000).withColumn("key", F.col("id") % 7).repartition(9), F.desc("key"), F.asc("id")).collect()
    order = sorted(range(1_000), key=lambda i: (-(i % 7), i))
    assert {r["id"]: r["rank"] for r in rows} == {i: n + 1 for n, i in enumerate(order)}
