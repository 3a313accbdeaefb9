"""Finds benchmark items in documents, so that no model is trained on its own test.

A document is compared in windows of an item's length, at every place where it shares a word
shingle with the benchmark; elsewhere no window can be similar. A document shorter than the item is
one window. Each window gets a SimHash, which is held against those of items of that length that have
a rare shingle nearby: a text without any of an item's rarest shingles can't share enough of the others.
Fingerprints are cut into one block more than the differing bits allowed, so that at least one block of
any close pair is equal: items are looked up by their blocks, and none within the distance is missed.
Candidates are then verified by their exact similarity, the shingles weighted by how often they occur.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import staged, text_or_empty
from tablesmith.session import read_table

_WORD = re.compile(r"\w+")
#: Code points of benchmark text sent to the executors at a time.
BLOCK = 20_000_000
#: Windows whose SimHashes are worked out together, unless an item is longer.
WINDOWS = 20_000


def _word_hash(word: str) -> int:
    """Never 0, which stands for words that no item has."""
    return xxhash.xxh3_64_intdigest(word) | 1


def _simhashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of every ``length`` consecutive shingle hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = 2 * (sums[length:] - sums[:-length]) > length
    return np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]


def similarities(text: list[int], starts: list[int], length: int, item: Counter) -> Iterator[float]:
    """How similar an item is to each window of a text: shared over total weight of their shingles.

    A shingle weighs its number of occurrences. Windows start in ascending order, and are followed from
    one to the next, so that the work grows with the text and not with the windows' lengths.
    """
    held, shared, total, left, right = Counter(), 0, item.total(), starts[0], starts[0]
    for start in starts:
        for s in text[right : start + length]:
            shared += held[s] < item[s]
            held[s] += 1
        right = min(start + length, len(text))
        for s in text[left:start]:
            held[s] -= 1
            shared -= held[s] < item[s]
        left = start
        yield shared / (right - left + total - shared)


class Benchmark:
    """Items to look for, by length. Shorter items than a shingle are one shingle."""

    def __init__(self, items: Sequence[tuple[int, str]], shingle_words: int, max_bits: int):
        self.k, self.max_bits = shingle_words, max_bits
        edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
        self.blocks = [(a, (1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
        words = [(item, _WORD.findall(text.lower())) for item, text in items]
        self.words = {w: _word_hash(w) for _, ws in words for w in ws}
        self.by_length = defaultdict(list)
        for item, ws in words:
            if ws:
                hashes = np.array([self.words[w] for w in ws], np.uint64)
                shingles = self._shingles(hashes, min(self.k, len(ws)))
                self.by_length[len(ws)].append((item, shingles, _simhashes(shingles, len(shingles))[0]))
        #: Lengths of the items that have a shingle, by the shingle's number of words.
        self.lengths = defaultdict(lambda: defaultdict(set))
        for length, group in self.by_length.items():
            for _, shingles, _ in group:
                for s in shingles.tolist():
                    self.lengths[min(self.k, length)][s].add(length)
        self.rare = lru_cache(self._rare)

    @staticmethod
    def _shingles(words: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            out = (out ^ words[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return out

    def _rare(self, length: int, least: float) -> dict[int, list[int]]:
        """Places of the items of this length by their rarest shingles, of which each similar window has one.

        A window with the similarity ``least`` has at least that share of the item's shingles.
        """
        group, places = self.by_length[length], defaultdict(list)
        common = Counter(s for _, shingles, _ in group for s in set(shingles.tolist()))
        for i, (_, shingles, _) in enumerate(group):
            own = sorted(shingles.tolist(), key=lambda s: (common[s], s))
            for s in set(own[: len(own) - math.ceil(least * len(own) - 1e-9) + 1]):
                places[s].append(i)
        return places

    def _near(self, windows: list[int], length: int, items: set[int]) -> dict[int, list[int]]:
        """For each of these items, the windows whose SimHash is within the distance of its own."""
        prints = {i: int(self.by_length[length][i][2]) for i in items}
        tables = [defaultdict(list) for _ in self.blocks]
        for table, (shift, mask) in zip(tables, self.blocks):
            for i, f in prints.items():
                table[f >> shift & mask].append(i)
        near = defaultdict(list)
        for place, w in enumerate(windows):
            met = {i for table, (shift, mask) in zip(tables, self.blocks) for i in table.get(w >> shift & mask, ())}
            for i in met:
                if (w ^ prints[i]).bit_count() <= self.max_bits:
                    near[i].append(place)
        return near

    @staticmethod
    def _starts(hits: np.ndarray, n: int, total: int, least: float) -> list[np.ndarray]:
        """Runs of windows that hold enough of the ``hits`` to be similar to an item of n shingles.

        Windows have n shingles too, or all of the text's if it has fewer. Lists of m and n
        shingles with a similarity s share s / (1 + s) * (m + n) of them.
        """
        size = min(n, total)
        needed = least / (1 + least) * (size + n) - 1e-9
        if len(hits) < needed:
            return []
        held = np.concatenate([[0], np.cumsum(np.bincount(hits, minlength=total))])
        starts = np.flatnonzero(held[size:] - held[:-size] >= needed)
        ends = np.flatnonzero(np.diff(starts) > 1) + 1
        longest = max(n, WINDOWS)
        return [run[i : i + longest] for run in np.split(starts, ends) for i in range(0, len(run), longest)]

    def search(self, text: str, least: float) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window for each item found."""
        found = _WORD.findall(text.lower())
        # To find shared shingles, words that no item has need no hash; SimHashes count them too.
        words = np.fromiter((self.words.get(w, 0) for w in found), np.uint64, len(found))
        known, hashed = np.concatenate([[0], np.cumsum(words != 0)]), False
        best: dict[int, tuple[float, int, int]] = {}
        for size, lengths in self.lengths.items():
            if len(words) < size:
                continue
            whole = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(whole):
                continue
            shingles, places = self._shingles(words, size), defaultdict(list)
            for place, s in zip(whole.tolist(), shingles[whole].tolist()):
                for length in lengths.get(s, ()):
                    places[length].append(place)
            for length, hits in places.items():
                n = length - size + 1
                runs = self._starts(np.array(hits), n, len(shingles), least)
                if runs and not hashed:
                    for i in np.flatnonzero(words == 0).tolist():
                        words[i] = _word_hash(found[i])
                    shingles, hashed = self._shingles(words, size), True
                for run in runs:
                    first, part = int(run[0]), shingles[run[0] : run[-1] + n]
                    text_part, rare = part.tolist(), self.rare(length, least)
                    items = {i for s in set(text_part) for i in rare.get(s, ())}
                    if not items:
                        continue
                    windows = _simhashes(part, min(n, len(part))).tolist()
                    for i, starts in self._near(windows, length, items).items():
                        item, own, _ = self.by_length[length][i]
                        for start, score in zip(starts, similarities(text_part, starts, n, Counter(own.tolist()))):
                            if score >= least and score > best.get(item, (0,))[0]:
                                best[item] = (score, first + start, min(n, len(part)) + size - 1)
        return [(item, *match) for item, match in sorted(best.items())]


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...], shingle_words: int, max_bits: int) -> Benchmark:
    """The index of these items, made once in each worker process and not for each task."""
    return Benchmark(items, shingle_words, max_bits)


def item_blocks(benchmark: DataFrame, id: str = "item_id", text: str = "text") -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items in one or more blocks of bounded size, without those that have no id or text."""
    items = benchmark.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null and text is not null")
    n = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    for i in range(n):
        yield tuple(tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).sort("id", "text").collect())


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", shingle_words: int = 5, least_similarity: float = 0.8, max_bits: int = 20,
) -> DataFrame:
    """(id, item_id, similarity, first_word, n_words): each document's best window for each item.

    Case and punctuation don't count. Documents without a find give no row; NULL texts and items
    match nothing. Equal items are all reported. Rows of ``docs`` that repeat are searched each.
    The benchmark goes to the executors in blocks of bounded size, one pass over ``docs`` each.
    """
    blocks = item_blocks(benchmark, item_id, item_text)
    rows = docs.select(F.col(f"`{id}`").alias("id"), text_or_empty(text).alias("text"))
    schema = "id long, item_id long, similarity double, first_word long, n_words long"

    def search(block: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = _index(block, shingle_words, max_bits)
            for b in batches:
                out = [(doc, *m) for doc, t in zip(b["id"], b["text"]) for m in known.search(t, least_similarity)]
                yield pd.DataFrame(out, columns=["id", "item_id", "similarity", "first_word", "n_words"])

        return rows.mapInPandas(run, schema)

    out = search(next(blocks))
    for block in blocks:  # written at once, so that the items of one block at a time are held in memory
        out = staged(out, "benchmark-items").union(search(block))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds, nearly or exactly."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", shingle_words: int = 5, least_similarity: float = 0.8, max_bits: int = 20,
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ids."""

    def holder(block: tuple[tuple[int, str], ...]) -> Callable[..., Column]:
        @F.pandas_udf("boolean")
        def holds_item(texts: pd.Series) -> pd.Series:
            known = _index(block, shingle_words, max_bits)
            return texts.map(lambda t: bool(known.search(t, least_similarity))).astype(bool)

        return holds_item

    for block in item_blocks(benchmark):
        docs = docs.where(~holder(block)(text_or_empty(text)))
    return docs
