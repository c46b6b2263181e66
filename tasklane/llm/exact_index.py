"""Exact duplicates by an extendible-hash index on shared files.

Texts are indexed by a 64-bit hash.  A bucket holds the hashes that begin with
the same bits; while one is overfull, the directory doubles: it looks at one bit
more, and overfull buckets split.  Each bucket so becomes a range of hashes with
about as much text as the others, written to the shared folder by the task that
owns it.  Owners then read their buckets and compare whole texts byte by byte,
so that different texts of one hash stay apart.

A text that a third of all documents repeat is no burden to its owner: copies
that are read together reach the index as one entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table, stored, stored_by_key

HASH_BITS = 64
#: A bucket holds at most so many bytes of text, unless they all have one hash.
BUCKET_BYTES = 64 << 20
#: Small corpora get smaller buckets, so that each task owns about so many.
BUCKETS_PER_TASK = 16
#: The directory doubles so many times in one pass, or more often if a bucket needs it.
LEAST_DOUBLINGS = 4
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of a text without ASCII white space; null is empty."""
    return (text or "").encode().translate(None, BLANKS)


def grow_directory(sizes: DataFrame, bucket_bytes: int) -> list[int]:
    """First hash of every bucket, for texts with column ``hash`` and ``size``.

    The directory has one number for ``bucket_bytes`` of text or less.  Hashes are
    signed here, so they count from the lowest signed number.
    """
    first = -(1 << (HASH_BITS - 1))
    prefix = lambda depth: F.shiftright("hash", HASH_BITS - depth)
    starts, depth = [], 0
    overfull, load = sizes, sizes.agg(F.sum("size")).first()[0] or 0
    while load > bucket_bytes and depth < HASH_BITS:
        depth = min(HASH_BITS, depth + max(LEAST_DOUBLINGS, math.ceil(math.log2(load / bucket_bytes))))
        buckets = overfull.groupBy(prefix(depth).alias("prefix")).agg(
            F.sum("size").alias("load"), (F.min("hash") != F.max("hash")).alias("splits")).collect()
        starts += [b["prefix"] << (HASH_BITS - depth) for b in buckets]
        full = [b for b in buckets if b["load"] > bucket_bytes and b["splits"]]
        load = max((b["load"] for b in full), default=0)
        if full:
            listed = sizes.sparkSession.createDataFrame([(b["prefix"],) for b in full], "full long")
            overfull = overfull.join(F.broadcast(listed), prefix(depth) == F.col("full"), "left_semi")
    return sorted({first, *starts})


def write_index(docs: DataFrame, id_col: str, text_col: str, hash_of: Callable[[bytes], int],
                bucket_bytes: int) -> DataFrame:
    """The index: a row for each text and portion of input, with the ``ids`` and ``lengths`` of its documents."""
    signed = lambda hashes: np.array(hashes, np.uint64).view(np.int64)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [normalised(t) for t in batch["_text"]]
            yield pd.DataFrame({"hash": signed([hash_of(t) for t in texts]), "size": [len(t) for t in texts]})

    source = docs.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"))
    sizes = stored(source.select("_text").mapInPandas(measure, "hash long, size long"))
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    starts = np.array(grow_directory(sizes, max(1, min(bucket_bytes, total // (BUCKETS_PER_TASK * n_tasks)))))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entries: dict[bytes, tuple[list, list]] = {}
            for number, text in zip(batch["_id"], batch["_text"]):
                ids, lengths = entries.setdefault(normalised(text), ([], []))
                ids.append(number)
                lengths.append(len(text or ""))
            hashes = signed([hash_of(t) for t in entries])
            yield pd.DataFrame({
                "bucket": np.searchsorted(starts, hashes, "right"), "hash": hashes, "content": list(entries),
                "digest": [hashlib.sha256(t).hexdigest() for t in entries],
                "ids": [e[0] for e in entries.values()], "lengths": [e[1] for e in entries.values()]})

    entries = source.mapInPandas(enter, "bucket long, hash long, content binary, digest string, ids array<string>, "
                                        "lengths array<long>")
    return stored_by_key(entries.repartition(n_tasks, "bucket"), "bucket")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          hash_of: Callable[[bytes], int] = xxhash.xxh64_intdigest,
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: the keep_id and group_size of its group of equal texts, and whether it is ``kept``.

    Texts are equal if they differ in ASCII white space only.  Of each group the
    longest original stays, of equally long ones that with the smallest id; rows
    that share this id stay together.  ``text_sha256`` is the digest of the text
    without white space.  Null counts as empty, a null id as the smallest; an empty
    table gives an empty result, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType
    index = write_index(docs, id_col, text_col, hash_of, bucket_bytes)
    members = F.arrays_zip(F.transform("lengths", lambda n: -n).alias("order"), F.col("ids").cast(f"array<{kind.simpleString()}>").alias("id"))
    equal = Window.partitionBy("bucket", "hash", "content")
    groups = (index.withColumn("members", members)
              .withColumn("best", F.min(F.array_min("members")).over(equal))
              .withColumn("group_size", F.sum(F.size("members").cast("long")).over(equal))
              .select("digest", "group_size", F.col("best.id").alias("keep_id"), F.explode("members.id").alias("_id")))
    return groups.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                         F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the exact duplicates among all rows of ``documents``."""
    return find_exact_duplicates(read_table(spark, root, "documents"))
