"""Draws documents that resemble a target collection.

Words, or runs of words, fall into a fixed number of buckets.  How much more
frequent a bucket is in the target than in the corpus is its gain; a document's
weight is the mean gain of its features.  Weights plus Gumbel noise, seeded by
document, make the highest scores a random draw in proportion to likeness.

The lowest score drawn is found without sorting all: a quantile sketch gives a
bracket of scores, exact counts of what lies above and in it confirm the bracket
or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.ranks import ranked
from tasklane.llm.storage import read_table, stored

N_BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"

#: ASCII characters other than letters and digits end a word; A-Z count as a-z.
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Buckets of so many features are remembered by a task.
REMEMBERED = 1 << 20
#: Half the width of the first bracket, as a share of all scores: more than the sketch's error.
BRACKET = 0.02


class Buckets(dict):
    """Bucket of each feature, found once."""

    def __init__(self, n_buckets: int):
        super().__init__()
        self.n_buckets = n_buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.n_buckets
        return bucket


def feature_buckets(text: str | None, buckets: Buckets, max_run: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``max_run`` words."""
    words = (text or "").encode().translate(BREAKS).split()
    found = list(map(buckets.__getitem__, words))
    for length in range(2, max_run + 1):
        found.extend(buckets[b" ".join(run)] for run in zip(*[words[k:] for k in range(length)]))
    return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, text_col: str, n_buckets: int = N_BUCKETS, max_run: int = MAX_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, total = Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch["_text"]:
                total += np.bincount(feature_buckets(text, buckets, max_run)[1], minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (texts.select(F.col(text_col).alias("_text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most n_buckets
    out = np.zeros(n_buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    n, corpus, target = len(corpus), corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def lowest_drawn(scores: DataFrame, n_drawn: int) -> int:
    """The score at place ``n_drawn`` from the top of column ``score``."""
    total = scores.count()
    sketch = stored(scores.agg(F.kll_sketch_agg_bigint("score").alias("sketch"), F.min("score").alias("least"),
                               F.max("score").alias("most")))
    middle, width = 1 - n_drawn / total, BRACKET
    while True:
        bounds = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) if 0 < q < 1 else F.col("least" if q <= 0 else "most")
                  for q in (middle - width, middle + width)]
        low, high = sketch.select(*bounds).first()
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < n_drawn <= above + within:
            break
        width *= 2
    bracket = ranked(scores.filter(F.col("score").between(low, high)).select("score"), F.desc("score"))
    return bracket.filter(F.col("rank") == n_drawn - above).first()["score"]


def draw_like_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text", percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
                     n_buckets: int = N_BUCKETS, max_run: int = MAX_RUN, seed: str = SEED) -> DataFrame:
    """One row per document: n_features, weight, score, and its rank if drawn.

    Of the documents with ``min_words`` words or more, ``percent`` percent are
    drawn, highest scores first, equal ones by the smaller id.  Null texts count as
    empty and weigh 0, like a null id's noise counts as that of an empty id.
    Repeated rows are scored alike and ranked one after another; an empty table
    gives an empty result, and an empty target draws rare words first.  Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, n_buckets, max_run),
                         bucket_counts(target, target_text_col, n_buckets, max_run))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(n_buckets)
        for batch in batches:
            rows = []
            for text in batch:
                n_words, found = feature_buckets(text, buckets, max_run)
                rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(docs.select(F.col(id_col).alias("_id"), weigh(text_col).alias("_w")).select(
        "_id", "_w.*", (F.col("_w.weight") + noise).alias("score")))
    eligible = scored.filter(F.col("n_words") >= min_words)
    n_drawn = percent * eligible.count() // 100
    columns = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    ahead = (F.col("n_words") >= min_words) & (F.col("score") >= lowest_drawn(eligible, n_drawn))
    best = ranked(scored.filter(ahead), F.desc("score"), F.asc("_id"))
    drawn = best.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.filter(~ahead).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of ``documents`` that resembles the texts of ``benchmark``."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
