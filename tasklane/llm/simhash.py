"""Near-duplicates by SimHash, with candidates from the pigeonring principle.

Two fingerprints that differ in at most ``t`` bits, cut into a ring of ``t + 1``
segments, have a segment from where every chain of ``l`` segments differs in at
most ``l * t / (t + 1)`` bits.  So some segment is equal and the next differs in
one bit at most: that is the join key.  Longer chains are checked on the
candidates, the whole ring last.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.components import connected_components
from tasklane.llm.storage import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit as in most of its shingles' XXH64 hashes.

    Words are separated by ASCII white space, and A-Z count as a-z.  A shorter
    text is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)]))
        total = len(words) - shingle + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, "<u8", min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between the ids of different fingerprints (node, print) at most ``max_bits`` apart."""
    parts = max_bits + 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    widths = [b - a for a, b in zip(edges, edges[1:])]

    def chain_mask(start: int, length: int) -> int:
        mask = sum(((1 << widths[k % parts]) - 1) << edges[k % parts] for k in range(start, start + length))
        return mask - (1 << BITS) if mask >> (BITS - 1) else mask

    def segment(k: int):
        k %= parts
        return F.shiftrightunsigned("print", edges[k]).bitwiseAND((1 << widths[k]) - 1)

    keys = F.array(*[F.struct(F.lit(k).alias("start"), F.lit(widths[(k + 1) % parts]).alias("width"), F.shiftleft(
        segment(k), widths[(k + 1) % parts]).bitwiseOR(segment(k + 1)).alias("key")) for k in range(parts)])
    index = prints.select("node", "print", F.explode(keys).alias("_k")).select("node", "print", "_k.*")
    flips = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << k) for k in range(max(widths))]])
    probes = (index.select("node", "print", "start", "key", F.explode(F.slice(flips, F.lit(1), F.col("width") + 1)).alias("flip"))
              .select(F.col("node").alias("u"), F.col("print").alias("p"), F.col("start").alias("s"),
                      F.col("key").bitwiseXOR(F.col("flip")).alias("k")))
    differing = F.col("p").bitwiseXOR(F.col("print"))
    near = (F.col("s") == F.col("start")) & (F.col("k") == F.col("key")) & (F.col("u") > F.col("node"))
    for length in range(3, parts + 1):
        masks = F.array(*[F.lit(chain_mask(k, length)) for k in range(parts)])
        near = near & (F.bit_count(differing.bitwiseAND(masks[F.col("start")])) <= length * max_bits // parts)
    near = near & (F.bit_count(differing) <= max_bits)
    # Spark takes exploded rows for no larger than the fingerprints and would send them all through its driver.
    return probes.join(index.hint("merge"), near).select("u", F.col("node").alias("v"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the least id of its component.

    Equal fingerprints are one node, so copies cost no links.  Null and empty
    texts share fingerprint 0 and are linked like any others.  Repeated rows
    stay, an empty table gives an empty result, other columns are ignored; a
    document without an id takes its component from the others.
    """
    fingerprint = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "long")
    prints = stored(docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col)).alias("print")))
    nodes = stored(prints.groupBy("print").agg(F.min("_id").alias("node")))
    groups = connected_components(near_pairs(nodes.filter("node is not null"), max_bits)) if max_bits else None
    if groups is not None:
        nodes = (nodes.join(groups.withColumnRenamed("node", "_node").hint("merge"), F.col("node") == F.col("_node"), "left")
                 .select("print", F.coalesce("component", "node").alias("node")))
    nodes = nodes.select(F.col("print").alias("_print"), F.col("node").alias("component_id"))
    return prints.join(nodes.hint("merge"), F.col("print") == F.col("_print")).select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Group every row of ``documents`` with its near-duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))
