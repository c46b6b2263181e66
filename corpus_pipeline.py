"""Training corpus from raw documents: filter, deduplicate, decontaminate, mask secrets, pack.

Every stage takes (session, documents, folder of the tables) and works on all
that the stage before it kept.  All but the last return the columns of
``documents``.  A document is known by its ``doc_id``: rows that share one stay or
go together.  Null texts count as empty, and an empty table passes through.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm import secret_ownership, simhash, string_tiling, toxicity, window_packing
from tasklane.llm.id_filter import may_hold
from tasklane.llm.storage import free_name, read_table, stored


#: So many texts at a time reach a Python worker; Spark's own default of 10,000 long texts takes much memory.
BATCH_TEXTS = 500


def _small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, with small batches set for the session that runs it."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, root)

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``.

    A filter of fixed size lets most documents pass where they are.  Only those
    that may be rejected are joined with the ids, which take many times their file
    size in memory and so are never sent to every task.
    """
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")).distinct())
    suspect = F.col("doc_id").isNotNull() & may_hold(ids, "_rejected", "doc_id")
    suspects = docs.filter(suspect)
    cleared = suspects.join(ids.hint("merge"), suspects["doc_id"] == ids["_rejected"], "left_anti")
    return docs.filter(~suspect).unionByName(cleared)


@_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, scores below one half."""
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    score = free_name(docs, "_toxicity")
    return toxicity.score_texts(docs, model, "text", score).filter(F.col(score) < 0.5).drop(score)


@_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the least id."""
    grouped = simhash.near_duplicates(docs)
    return _without(docs, grouped.filter("doc_id != component_id"))


@_small_batches
def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return _without(docs, string_tiling.find_leaks(docs, read_table(spark, root, "benchmark")))


@_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return secret_ownership.mask_secrets(docs)


@_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return window_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], window_packing.VOCABULARY_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
