"""Groups spellings of one word by exact search for neighbours one letter apart.

Every beginning of a word is a node of a trie, and every ending one of a trie of
reversed words.  Nodes are numbered by a fingerprint of their letters, so tasks
number them alike without sharing a trie.  A place between two letters is then a
pair of numbers (node before, node behind), and a skipped letter is a pair as well:

* two words with one letter replaced agree in a pair that skips it;
* a word with one letter more, skipping it, meets the other word's place.

Equal pairs are joined, and the few links are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table, stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be so many times as frequent as its variants.
LEAD = 2

#: Latin-1 letters, A-Z as a-z; anything else ends a word.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 192 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
RADIX = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: Places are handed on in portions of about so many rows.
PORTION = 100_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n) of the words with enough letters and occurrences in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["_text"]:
                # Latin-1 has one byte a letter; what it lacks becomes a question mark.
                found.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            rows = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= min_letters]
            yield pd.DataFrame(rows, columns=["word", "n"])

    return (docs.select(F.col(text_col).alias("_text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def trie_nodes(letters: Iterable[int]) -> list[int]:
    """Numbers of the nodes on a word's way through a trie, from the root on."""
    return list(accumulate(letters, lambda node, letter: (node * RADIX + letter + 1) & MASK, initial=0))


def places(words: DataFrame) -> DataFrame:
    """Pairs (head, tail) of nodes for every place in every word (id, word).

    ``skips`` tells that a letter lies between head and tail; ``first`` is false
    where the letter before it is the same, as skipping that one gives the same word.
    """
    schema = "id long, head long, tail long, skips boolean, first boolean"

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def portion(rows: list[tuple]) -> pd.DataFrame:
            ids, heads, tails, skips, first = zip(*rows)
            signed = lambda nodes: np.array(nodes, np.uint64).view(np.int64)
            return pd.DataFrame({"id": ids, "head": signed(heads), "tail": signed(tails), "skips": skips, "first": first})

        rows: list[tuple] = []
        for batch in batches:
            for number, word in zip(batch["id"], batch["word"]):
                heads, tails = trie_nodes(map(ord, word)), trie_nodes(map(ord, reversed(word)))[::-1]
                for i in range(len(word) + 1):
                    rows.append((number, heads[i], tails[i], False, True))
                    if i < len(word):
                        rows.append((number, heads[i], tails[i + 1], True, i == 0 or word[i] != word[i - 1]))
                    if len(rows) >= PORTION:
                        yield portion(rows)
                        rows = []
        if rows:
            yield portion(rows)

    return words.select("id", "word").mapInPandas(locate, schema)


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair (id, near_id) of words that one inserted, deleted or replaced letter turns into each other.

    Pairs come in both directions, with the neighbour's ``near_word`` and ``near_n``.
    """
    index = stored(places(words))
    a, b = index.alias("a"), index.alias("b")
    replaced = F.col("a.skips") & F.col("b.skips")
    inserted = (F.col("a.skips") != F.col("b.skips")) & F.col("a.first") & F.col("b.first")
    same_pair = (F.col("a.head") == F.col("b.head")) & (F.col("a.tail") == F.col("b.tail"))
    links = a.join(b, same_pair & (F.col("a.id") != F.col("b.id")) & (replaced | inserted)).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("near_id"))
    others = words.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    return (links.join(others, "near_id").join(words.select("id", "word"), "id")
            .filter(F.levenshtein("word", "near_word", 1) == 1).select("id", "near_id", "near_word", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (id, form_id) to the end: rows (id, root_id).

    Each turn doubles the steps taken.  Forms grow more frequent at every step,
    so the way ends.
    """
    roots = stored(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"))
        moved = stored(roots.join(further, "root_id", "left").select(
            "id", F.coalesce("_next", "root_id").alias("root_id"), F.col("_next").isNotNull().alias("_moved")))
        roots = moved.select("id", "root_id")
        if moved.filter("_moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    lead: int = LEAD) -> DataFrame:
    """One row per frequent word: its count n, its n_near neighbours, its form and the root it leads to.

    A word's form is its most frequent neighbour (of equals the first in code-point
    order) if that is ``lead`` times as frequent; its root is the last form on the
    way from there, or itself.  Null and empty texts hold no words, repeated rows
    count each, an empty table gives an empty result, and other columns are ignored.
    """
    words = stored(count_words(docs, text_col, min_letters, min_count).withColumn("id", F.monotonically_increasing_id()))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("word"), F.col("near_id").alias("id")))
    near = neighbours(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= lead * F.col("n")
    formed = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.id")).alias("form_id"), F.when(leads, F.col("best.word")).alias("form"),
        F.when(leads, -F.col("best.order")).alias("form_n")))
    names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    roots = last_forms(formed.filter("form_id is not null")).join(names, "root_id").select("id", "root")
    return formed.join(roots, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                   "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Group the spellings of all words of ``documents``."""
    return group_spellings(read_table(spark, root, "documents"))
