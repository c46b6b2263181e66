"""Benchmark decontamination by greedy string tiling.

Windows of five words that a document and a benchmark item share are seeds.
For items that seeds could cover far enough, the longest common runs of words
are marked one after another, never overlapping, until none of five words is
left.  The share of the item's words under such tiles tells a leak, even where
its passages were reordered.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table, stored

MIN_TILE = 5
MIN_COVERAGE = 0.8
# Items are searched for in blocks of about this many characters, so that a
# task holds one block's index (some 100 bytes a word) and never more.
BLOCK_CHARS = 50_000_000

# In lower-cased UTF-8, ASCII characters other than letters and digits end a word.
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
RADIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(BREAKS).split()


def window_hashes(ids: np.ndarray, size: int = MIN_TILE) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` word numbers."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * RADIX + ids[k:k + n].astype(np.uint64)
    return out


class RunningHashes:
    """Karp-Rabin hashes of all windows of a text, for any window size in one pass."""

    def __init__(self, length: int):
        self.powers = np.cumprod(np.full(length, RADIX))
        self.inverse = np.cumprod(np.full(length, np.uint64(pow(int(RADIX), -1, 2**64))))

    def windows(self, ids: np.ndarray, size: int) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * self.powers[:len(ids)])])
        return (sums[size:] - sums[:-size]) * self.inverse[:len(ids) - size + 1]


def greedy_tiles(doc: np.ndarray, item: np.ndarray, size: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (place in doc, place in item, length), longest first, then by place.

    Words of ``item`` are numbered from 1; 0 in ``doc`` matches nothing.  Each turn
    finds the greatest length at which unmarked words still agree and marks such
    matches, so time grows with the lengths of both texts and the number of turns,
    not with the number of equal windows.
    """
    doc, item, tiles = doc.copy(), item.copy(), []
    hashes = RunningHashes(max(len(doc), len(item)))
    longest = min(len(doc), len(item))
    while longest >= size:
        low = size - 1  # the greatest length known to agree
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(hashes.windows(item, middle), hashes.windows(doc, middle)).any():
                low = middle
            else:
                longest = middle - 1
        if low < size:
            break
        places = defaultdict(deque)
        for q, h in enumerate(hashes.windows(item, low).tolist()):
            places[h].append(q)
        free_from = 0
        for p, h in enumerate(hashes.windows(doc, low).tolist()):
            if p < free_from or h not in places:
                continue
            while places[h] and (item[places[h][0]:places[h][0] + low] < 0).any():
                places[h].popleft()
            q = next((q for q in places[h] if np.array_equal(doc[p:p + low], item[q:q + low])), None)
            if q is not None:
                tiles.append((p, q, low))
                doc[p:p + low], item[q:q + low] = 0, -1
                free_from = p + low
        longest = low - 1  # all matches of this length are marked or overlap one
    return tiles


class BenchmarkIndex:
    """Windows of a block of benchmark items, by hash."""

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(t)], np.int64)
                      for t in texts]
        # Items too short for a tile, by their words.
        self.short = defaultdict(list)
        for number, ids in enumerate(self.items):
            if 0 < len(ids) < MIN_TILE:
                self.short[tuple(ids.tolist())].append(number)
        hashes = [window_hashes(i) for i in self.items]
        order = np.argsort(flat := np.concatenate([np.empty(0, np.uint64), *hashes]), kind="stable")
        self.owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(h)) for h in hashes]])[order]
        self.keys, first = np.unique(flat[order], return_index=True)
        self.bounds = np.append(first, len(flat))

    def leaks(self, text: str | None, min_coverage: float) -> Iterator[tuple[int, float, int, int]]:
        """Items that tiles of the text cover: number, coverage, tiles, longest tile."""
        words = split_words(text)
        doc = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        if len(doc) < MIN_TILE:
            for number in self.short.get(tuple(doc.tolist()), ()):
                yield number, 1.0, 1, len(doc)
            return
        known = np.convolve(doc > 0, np.ones(MIN_TILE, int), "valid") == MIN_TILE
        at = np.flatnonzero(known)
        if not len(at) or not len(self.keys):
            return
        hashes = window_hashes(doc)[at]
        slot = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[slot] == hashes
        places = defaultdict(list)
        for s, p in zip(slot[hit].tolist(), at[hit].tolist()):
            places[s].append(p)
        seeds = defaultdict(list)
        for s in places:
            for k in range(self.bounds[s], self.bounds[s + 1]):
                seeds[int(self.owner[k])].append((int(self.place[k]), s))
        for number, found in seeds.items():
            item = self.items[number]
            reach = np.zeros(len(item), bool)
            for q, _ in found:
                reach[q:q + MIN_TILE] = True
            if reach.mean() < min_coverage:  # tiles lie within seeds
                continue
            # Tiles lie within seeds in the document too; a 0 keeps its separate stretches apart.
            starts = np.concatenate([places[s] for s in {s for _, s in found}])
            at = np.unique(starts[:, None] + np.arange(MIN_TILE))
            tiles = greedy_tiles(np.insert(doc[at], np.flatnonzero(np.diff(at) > 1) + 1, 0), item)
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= min_coverage:
                yield number, coverage, len(tiles), max(t[2] for t in tiles)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_coverage: float = MIN_COVERAGE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it holds, with coverage and tiles.

    Words are runs of letters and digits in lower case.  Null or empty texts
    match nothing.  An item under five words matches only a document of exactly these
    words: within a longer text so short a phrase tells nothing.  Repeated documents or items give
    repeated pairs, empty tables an empty result; other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_chars))
    schema = docs.select(F.col(id_col)).schema.add("item_id", items.schema["item"].dataType)
    schema = schema.add("coverage", "double").add("n_tiles", "long").add("longest_tile", "long")
    sources = docs.select(id_col, text_col)
    if n_blocks > 1:
        items = stored(items)
    found = None
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            names, texts = shared.value
            index = BenchmarkIndex(texts)
            for batch in batches:
                yield pd.DataFrame([(doc, names[number], *rest) for doc, text in zip(batch[id_col], batch[text_col])
                                    for number, *rest in index.leaks(text, min_coverage)], columns=schema.names)

        part = sources.mapInPandas(scan, schema)
        found = part if found is None else found.unionByName(part)
    return found


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Search every row of ``documents`` for every item of ``benchmark``."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
