"""Packing: documents joined into one stream of tokens and cut into equal sequences.

The first pass tokenizes each partition and keeps running totals within it.
Prefix sums over the partitions' totals then give every document its place in
the whole stream.  The second pass cuts the stream into fixed windows; a
document that crosses a border leaves a piece on either side.  No document
moves between tasks, and only the last sequence can need padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasklane.llm.storage import read_table, stored

SEQUENCE_TOKENS = 1024
END_ID = 0
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_BYTES = 4

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Text to token ids by the byte-level BPE vocabulary of a tokenizers file.

    Such files write each byte as a printable character: itself where it has
    one, else the next free code point from 256 on.  Texts that hold one of the
    file's added tokens, which have ids of their own, go to the slower
    tokenizer that knows their rules.
    """
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    added = [token["content"] for token in stated["added_tokens"]]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(as_byte[c] for c in token): number for token, number in stated["model"]["vocab"].items()
             if all(c in as_byte for c in token) and token not in added}
    plain = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Loaded when a text first needs it: few do, and it takes much memory.
    whole = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        if any(token in text for token in added):
            return whole().encode(text, add_special_tokens=False).ids
        return plain.encode_ordinary(text)

    return encode


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its document, place in document and sequence, and token ids.

    ``ids`` holds little-endian unsigned 32-bit ids.  Each document ends with
    ``end_id``, so an empty or null text is one token long.  Repeated rows are
    packed each on its own, an empty table gives an empty result, and other
    columns are ignored.  The vocabulary's added tokens keep their ids where a
    text spells them out.
    """
    schema = docs.select(F.col(id_col)).schema.add("_ids", "binary").add("_part", "integer").add("_before", "long")

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_path)
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.array([*encode(t or ""), end_id], "<u4").tobytes() for t in batch[text_col]]
            before = total + np.cumsum([0, *(len(i) // TOKEN_BYTES for i in ids)])
            total = int(before[-1])
            yield pd.DataFrame({id_col: batch[id_col], "_ids": ids, "_part": part, "_before": before[:-1]})

    tokens = stored(docs.select(id_col, text_col).mapInPandas(tokenize, schema))
    size = (F.octet_length("_ids") / TOKEN_BYTES).cast("long")
    # One row per partition of the first pass.
    totals = tokens.select("_part", (F.col("_before") + size).alias("_end")).groupBy("_part").agg(F.max("_end").alias("_n"))
    starts = totals.select(F.col("_part").alias("_p"),
                           (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_first"))
    placed = (tokens.join(F.broadcast(starts), F.col("_part") == F.col("_p"))
              .withColumn("_at", F.col("_first") + F.col("_before")).withColumn("_size", size))
    n = sequence_tokens
    pieces = F.expr(f"""transform(sequence(_at div {n}, (_at + _size - 1) div {n}), s -> named_struct(
        'start', greatest(s * {n} - _at, 0L),
        'length', least((s + 1) * {n}, _at + _size) - greatest(s * {n}, _at),
        'sequence_id', s,
        'offset', greatest(_at - s * {n}, 0L),
        'ids', substring(_ids, cast(greatest(s * {n} - _at, 0L) * {TOKEN_BYTES} + 1 as int),
                         cast((least((s + 1) * {n}, _at + _size) - greatest(s * {n}, _at)) * {TOKEN_BYTES} as int))))""")
    return placed.select(id_col, F.col("_size").alias("doc_tokens"), F.inline(pieces))


def piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents with the vocabulary in ``$TOKENIZER_DIR``; ids appear as their CRC-32."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack every row of ``documents``."""
    return piece_digests(read_table(spark, root, "documents"))
