"""Removal of long strings that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes is known by the smallest hash among its short
pieces.  Neighbouring strings mostly share that smallest piece and so fall into
runs of about a hundred starts.  Runs are compared first: where two agree as a
whole, all their strings repeat; where a piece occurs in one run only, none
does.  Runs in between, at the edges of copied passages, are split into parts of
16 starts and compared again, and what is still open string by string.  No
string is judged on a sample.

Equal texts repeat from end to end, so one of each is compared with the others.
These texts are stored once in buckets, and all comparisons read them there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table, stored, stored_by_key

REPEATED_BYTES = 200
PIECE_BYTES = 32  # a power of two
RADIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20
STEP = 16
ROWS = 100_000


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash of every string of ``size`` bytes, for any size up to the data's."""
    def power(n: int) -> np.uint64:
        return np.uint64(pow(int(RADIX), n, 1 << 64))

    block, width = data.astype(np.uint64) + np.uint64(1), 1
    total, done = None, 0
    while True:
        if size & width:  # the next part of the string begins where the last one ended
            part = block[done:done + len(data) - size + 1]
            total = part.copy() if total is None else total * power(width) + part
            done += width
        if done == size:
            break
        block = block[:-width] * power(width) + block[width:]
        width *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    return total


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width, low = 1, values
    while width * 2 <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = size - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def runs_of(data: bytes, length: int = REPEATED_BYTES) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Runs of starts whose strings share their smallest piece: start, number, place of the piece, piece, content, periodic.

    ``periodic`` runs hold their piece more than once, so strings inside one run
    may be equal.  Works through long texts block by block.
    """
    piece = min(PIECE_BYTES, length)
    for base in range(0, len(data) - length + 1, BLOCK):
        part = np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - base), base)
        hashes = _hashes(part, piece)
        least = _sliding_minimum(hashes, length - piece + 1)
        edges = np.flatnonzero(least[1:] != least[:-1]) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(least)]):
            key = least[start]
            places = np.flatnonzero(hashes[start:end + length - piece] == key)
            content = xxhash.xxh3_64_intdigest(part[start:end + length - 1])
            yield (base + start, end - start, base + start + int(places[0]), int(key.view(np.int64)), content - (1 << 63),
                   len(places) > 1)


def cut(data: bytes, starts: list[tuple[int, int]], length: int) -> tuple[int, int, str]:
    """Bytes and spans removed, and the SHA-256 of the rest, if strings at these runs of starts go."""
    removed = spans = end = 0
    rest = hashlib.sha256()
    for start, number in sorted(starts):
        if start > end or not spans:
            rest.update(data[end:start])
            spans += 1
            end = start
        stop = max(end, start + number - 1 + length)
        removed += stop - end
        end = stop
    rest.update(data[end:])
    return removed, spans, rest.hexdigest()


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of starts that repeat as a whole, and one of each kind that may repeat in part.

    ``piece`` is what equal strings of different runs have in common.  A run
    that stays ``open`` still needs an answer; the others lend their strings.
    """
    kinds = runs.groupBy("piece", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "number", "anchor", "open")).alias("one"),
        F.max("periodic").alias("periodic"), F.max("open").alias("open"))
    variants = kinds.groupBy(F.col("piece").alias("_piece")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("total"), F.max("periodic").alias("_periodic"),
        F.max(F.col("open") & (F.col("n") == 1)).alias("_unsettled"))
    telling = stored(kinds.join(variants.filter("total > 1 or _periodic"), F.col("piece") == F.col("_piece")).select(
        "piece", "content", "n", "one",
        (F.col("_unsettled") & ((F.col("variants") > 1) | F.col("_periodic"))).alias("mixed"),
        F.col("_periodic").alias("periodic")))
    whole = (runs.filter("open").join(telling.filter("n > 1").select("piece", "content"), ["piece", "content"])
             .select("key", "start", "number"))
    mixed = telling.filter("mixed").select(
        "one.key", "one.start", "one.number", "one.anchor", "piece", "periodic",
        (F.col("one.open") & (F.col("n") == 1)).alias("open"))
    return whole, mixed


def blocks_of(data: np.ndarray, run: dict, length: int) -> Iterator[tuple]:
    """Parts of a run whose borders depend on its piece's place only, so that they agree between texts.

    All strings of a part share its core, which is hashed as the new piece.
    """
    start, stop, anchor = run["start"], run["start"] + run["number"], run["anchor"]
    for number in range((start - anchor) // STEP, (stop - 1 - anchor) // STEP + 1):
        base = anchor + number * STEP
        first, last = max(start, base), min(stop, base + STEP)
        core = xxhash.xxh3_64_intdigest(data[base + STEP - 1:base + length], seed=number % (1 << 32))
        content = xxhash.xxh3_64_intdigest(data[first:last + length - 1])
        yield first, last - first, first, core - (1 << 63), content - (1 << 63), False, run["open"]


def strings_of(data: np.ndarray, run: dict, length: int) -> Iterator[tuple]:
    """Every single string of a run."""
    for start in range(run["start"], run["start"] + run["number"]):
        content = xxhash.xxh3_64_intdigest(data[start:start + length])
        yield start, 1, start, run["piece"], content - (1 << 63), False, run["open"]


def to_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


RUNS = "key binary, start long, number long, anchor long, piece long, content long, periodic boolean, open boolean"


def distinct_texts(docs: DataFrame, text_col: str = "text", length: int = REPEATED_BYTES) -> DataFrame:
    """Each different text of ``length`` bytes or more: its MD5 as ``key``, the text, and whether it has ``copies``."""
    long = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")).filter(F.octet_length("text") >= length)
    return stored_by_key(long.groupBy("key").agg(F.first("text").alias("text"), (F.count(F.lit(1)) > 1).alias("copies")), "key")


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.encode(text, "UTF-8")))


def find_repeats(texts: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """Runs of starts of repeated strings, (key, starts), for those of the distinct texts that have no copies."""
    def tables(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        while part := list(islice(rows, ROWS)):
            yield pd.DataFrame(part, columns=["key", "start", "number", "anchor", "piece", "content", "periodic", "open"])

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return tables((key, *run, not copies) for batch in batches
                      for key, text, copies in zip(batch["key"], batch["text"], batch["copies"])
                      for run in runs_of(text.encode(), length))

    def split(mixed: DataFrame, parts) -> DataFrame:
        """The parts of the listed runs, read from their texts."""
        def list_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return tables((key, *part) for batch in batches
                          for key, data, runs in zip(batch["key"], batch["text"].map(to_bytes), batch["runs"])
                          for run in runs for part in parts(data, run, length))

        lists = mixed.groupBy("key").agg(F.collect_list(F.struct("start", "number", "anchor", "piece", "open")).alias("runs"))
        return texts.join(lists, "key").select("key", "text", "runs").mapInPandas(list_parts, RUNS)

    whole, mixed = settle(stored(texts.mapInPandas(find_runs, RUNS)))
    whole_blocks, mixed_blocks = settle(stored(split(mixed.filter("not periodic"), blocks_of)))
    strings = stored(split(mixed.filter("periodic").unionByName(mixed_blocks), strings_of).select(
        "key", "start", "number", "piece", "content", "open"))
    twice = strings.groupBy("piece", "content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    whole_strings = strings.filter("open").join(twice, ["piece", "content"]).select("key", "start", "number")
    return whole.unionByName(whole_blocks).unionByName(whole_strings).groupBy("key").agg(
        F.collect_list(F.struct("start", "number")).alias("starts"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEATED_BYTES) -> DataFrame:
    """One row per document: its bytes, bytes and spans removed, and the SHA-256 of what is kept.

    Removed is every byte under a string of ``length`` bytes that also starts
    elsewhere, in the same text or another; overlaps count.  Null texts count as
    empty, repeated rows repeat each other's strings, an empty table gives an
    empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = distinct_texts(docs.select(text.alias("text")), "text", length)

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def judge(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t.encode(), [(s["start"], s["number"]) for s in runs], length) for t, runs in zip(texts, starts)],
                            columns=["n_removed", "n_spans", "kept_sha256"])

    everywhere = F.array(F.struct(F.lit(0).cast("long").alias("start"),
                                  (F.octet_length("text") - length + 1).cast("long").alias("number")))
    cuts = (texts.join(find_repeats(texts, length), "key", "left").filter("copies or starts is not null")
            .select(F.col("key").alias("_key"), judge("text", F.when(F.col("copies"), everywhere).otherwise(F.col("starts"))).alias("_cut")))
    # From here on documents are known by their text's key: the texts themselves stay behind.
    known = docs.select(F.col(id_col).alias("_id"), text_key(text).alias("_text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(F.encode(text, "UTF-8"), 256).alias("_sha256"))
    return known.join(cuts, F.col("_text_key") == F.col("_key"), "left").select(
        F.col("_id").alias(id_col), "n_bytes", F.coalesce("_cut.n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("_cut.n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("_cut.kept_sha256", "_sha256").alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Remove strings of 200 bytes that repeat anywhere in ``documents``."""
    return remove_repeats(read_table(spark, root, "documents"))
