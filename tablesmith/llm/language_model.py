"""Scores texts by a word-pair language model that is learned from the corpus itself.

The probability of a word after another one mixes three estimates: how often it followed that word,
how often it occurs at all, and one over the vocabulary. How much each counts depends on how often
the earlier word was seen. The weights come from deleted interpolation: part of the texts is held back
when word pairs are counted, and expectation-maximisation finds the weights under which those texts
are most likely. Scores then use the counts of all texts that are learned from.

Counts of all pairs don't fit into one process, so documents are packed into blocks. Each block asks
once for every distinct word and pair that it holds, however often they occur in it. The questions are
dealt by hash to tasks that add up the counts, and the answers return to their blocks. A very frequent
word is thus one row for each block, and no task gets more than a bounded number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import staged, text_or_empty
from tablesmith.session import read_table

#: Tokens of a block, unless a single document has more.
BLOCK = 200_000
#: Tokens whose words and pairs are added up in one task.
SHARE = 2_000_000
#: One of so many learned texts is held back to find the weights.
HELD_BACK = 10
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END = xxhash.xxh3_64_intdigest(b"\n")  # no word has a line break
_BLOCKS = "block long, held_back boolean, ids array<long>, learned binary, sizes binary, highs binary, lows binary, tokens binary, n_learned long"
_SCORES = "id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def _packed(numbers: np.ndarray, width: int = 0) -> bytes:
    """Whole numbers in ``width`` bytes, or as many as the largest needs: first all lowest bytes, then
    all second ones and so on, as small numbers compress well that way."""
    width = width or max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    """``n`` numbers as :func:`_packed` wrote them."""
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, : len(data) // n] = np.frombuffer(data, np.uint8).reshape(-1, n).T
    return out.reshape(-1).view("<u8")


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text, learned, held_back) as blocks of word numbers; held-back texts go to blocks of their own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        open_blocks = {False: [], True: []}

        def row(held_back):
            ids, learned, hashes = zip(*open_blocks[held_back])
            sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            n = int(sizes[np.array(learned)].sum())
            open_blocks[held_back] = []
            halves = (words >> np.uint64(32)).astype("<u4").tobytes(), words.astype("<u4").tobytes()
            row = (number, held_back, list(ids), np.array(learned).tobytes(), sizes.tobytes(), *halves, _packed(tokens), n)
            return pd.DataFrame([row], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

        held = {False: 0, True: 0}
        for b in batches:
            for id, text, learned, back in zip(b["id"].astype(object).where(b["id"].notna(), None), b["text"], b["learned"], b["held_back"]):
                words = text.encode().lower().split()
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                open_blocks[back].append((id, learned, np.append(hashes, np.uint64(_END))))
                held[back] += len(words) + 1
                if held[back] >= BLOCK:
                    yield row(back)
                    number, held[back] = number + 1, 0
        for back in (False, True):
            if open_blocks[back]:
                yield row(back)
                number += 1

    return docs.mapInPandas(run, _BLOCKS)


class Block:
    """A block's distinct words and pairs, and where they occur.

    Which task answers for a word or pair follows from the upper halves of the words' hashes, so the
    lower halves are only needed to ask.
    """

    def __init__(self, row, parts: int):
        self.sizes = np.frombuffer(row.sizes, np.int64)
        highs = np.frombuffer(row.highs, "<u4").astype(np.uint64)
        self.n_words = len(highs)
        self.tokens = _unpacked(row.tokens, int(self.sizes.sum())).astype(np.int64)
        before = np.concatenate((self.tokens[-1:], self.tokens[:-1]))  # every text ends in the same token
        pairs, self.pair_of = np.unique(before * self.n_words + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, self.n_words)
        pair = (highs[self.first] * _MIX + highs[self.second]) * _MIX >> np.uint64(32)
        part = (np.concatenate((highs, pair)) % np.uint64(parts)).astype(np.int64)
        # Questions in the order of the tasks that answer them, words first, and where each task's start.
        self.order = np.argsort(part, kind="stable")
        self.parts = part[self.order]
        self.starts = np.flatnonzero(np.diff(self.parts, prepend=-1))
        self.stops = np.append(self.starts[1:], len(part))

    def hashes(self, row) -> np.ndarray:
        """What tells the questions apart: 64 bits of a word, and 40 of a pair."""
        words = np.frombuffer(row.highs, "<u4").astype(np.uint64) << np.uint64(32) | np.frombuffer(row.lows, "<u4")
        pairs = (words[self.first] ^ words[self.first] >> np.uint64(29)) * _MIX + words[self.second]
        pairs = (pairs ^ pairs >> np.uint64(32)) * _MIX >> np.uint64(24)
        return np.concatenate((words, pairs))[self.order]

    def occurrences(self, learned: np.ndarray) -> np.ndarray:
        """How often each question's word or pair occurs in the texts that are ``learned``."""
        counted = np.repeat(learned, self.sizes).astype(float)
        counts = [np.bincount(self.tokens, counted, self.n_words), np.bincount(self.pair_of, counted, len(self.first))]
        return np.concatenate(counts).astype(np.int64)[self.order]

    def answers(self, found: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the block's words and pairs, from the answers of each part."""
        counts = np.zeros(len(self.order), np.int64)
        for start, stop in zip(self.starts, self.stops):
            counts[self.order[start:stop]] = _unpacked(found[int(self.parts[start])], stop - start)
        return counts[: self.n_words], counts[self.n_words :]


def _counts(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, total, counted, known): the answers to each block's questions.

    ``total`` counts over all learned texts and ``counted`` without those held back; only blocks of
    the latter need it. ``known``, on one row of each part, is its number of distinct learned words.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                block, rows = Block(r, parts), []
                own, hashes = block.occurrences(np.frombuffer(r.learned, bool)), block.hashes(r)
                n_words = np.add.reduceat(block.order < block.n_words, block.starts, dtype=np.int64)
                for start, stop, n in zip(block.starts, block.stops, n_words):
                    asked = _packed(hashes[start : start + n], 8), _packed(hashes[start + n : stop], 5), _packed(own[start:stop])
                    rows.append((r.block, r.held_back, block.parts[start], *asked))
                yield pd.DataFrame(rows, columns=["block", "held_back", "part", "words", "pairs", "own"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([(len(w) // 8, len(p) // 5) for w, p in zip(asked["words"], asked["pairs"])])
        own = [_unpacked(o, n) for o, n in zip(asked["own"], sizes.sum(axis=1))]
        back, known, counts = asked["held_back"].to_numpy(bool), 0, []
        for kind, column, its in ((0, "words", [o[:n] for o, (n, _) in zip(own, sizes)]), (1, "pairs", [o[n:] for o, (n, _) in zip(own, sizes)])):
            hashes = np.concatenate([_unpacked(h, n) for h, n in zip(asked[column], sizes[:, kind])])
            distinct, place = np.unique(hashes, return_inverse=True)
            its = np.concatenate(its).astype(float)
            total = np.bincount(place, its, len(distinct))
            counted = total - np.bincount(place, np.where(np.repeat(back, sizes[:, kind]), its, 0), len(distinct))
            known = int((total > 0).sum()) if kind == 0 else known
            cuts = np.cumsum(sizes[:-1, kind])
            counts.append([np.split(c[place].astype(np.int64), cuts) for c in (total, counted)])
        (words, words_counted), (pairs, pairs_counted) = counts
        joined = lambda a, b: _packed(np.concatenate((a, b)))
        return pd.DataFrame({
            "block": asked["block"], "part": asked["part"], "total": list(map(joined, words, pairs)),
            "counted": [joined(w, p) if b else None for w, p, b in zip(words_counted, pairs_counted, back)],
            "known": [known] + [0] * (len(asked) - 1),
        })

    asked = blocks.mapInPandas(ask, "block long, held_back boolean, part long, words binary, pairs binary, own binary")
    return asked.groupBy("part").applyInPandas(answer, "block long, part long, total binary, counted binary, known long")


def _answered(blocks: DataFrame, answers: DataFrame, column: str) -> DataFrame:
    by_block = answers.groupBy("block").agg(F.collect_list("part").alias("parts"), F.collect_list(column).alias("counts"))
    return blocks.drop("lows").join(by_block, "block")


def _estimates(block: Block, words: np.ndarray, pairs: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each pair: the bucket of its context's frequency, and the three estimates of its second word."""
    context = words[block.first]
    buckets = np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int64)
    return buckets, np.stack([pairs / np.maximum(context, 1), words[block.second] / max(n, 1), np.full(len(pairs), 1 / (v + 1))])


def mixture_weights(buckets: np.ndarray, n: np.ndarray, estimates: np.ndarray, steps: int = 100) -> np.ndarray:
    """For each of 64 buckets, the weights of the estimates under which the held-back counts are most likely.

    ``n`` tokens of a bucket had the ``estimates`` of one column. Buckets are first taken together;
    what that gives counts as ten more tokens of each bucket, so that one with few tokens, or none,
    has sensible weights and no weight becomes zero.
    """

    def maximised(of: np.ndarray, prior: np.ndarray, rows: int) -> np.ndarray:
        weights = np.repeat(prior[None], rows, axis=0)
        for _ in range(steps):
            shares = weights[of].T * estimates
            shares *= n / shares.sum(axis=0)
            weights = np.stack([np.bincount(of, s, rows) for s in shares], axis=1) + 10 * prior
            weights /= weights.sum(axis=1, keepdims=True)
        return weights

    start = np.full(len(estimates), 1 / len(estimates))
    weights = maximised(buckets, maximised(np.zeros_like(buckets), start, 1)[0], 64)
    weights[0, 0] = 0  # nothing ever followed a context that was never seen
    return weights / weights.sum(axis=1, keepdims=True)


def _learned_weights(blocks: DataFrame, answers: DataFrame, parts: int, n: int, v: int) -> np.ndarray:
    """Weights from the texts held back.

    Their tokens are added up by bucket and by both estimates to a quarter of a power of two, which
    makes a table of bounded size whatever the corpus. Each of its rows keeps the estimates' means.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                block = Block(r, parts)
                words, pairs = block.answers(dict(zip(r.parts, r.counts)))
                buckets, (followed, occurs, _) = _estimates(block, words, pairs, n, v)
                times = np.bincount(block.pair_of, minlength=len(pairs))
                step = lambda p: np.where(p > 0, np.round(4 * np.log2(np.where(p > 0, p, 1))), 1).astype(np.int64)
                rows = pd.DataFrame({"bucket": buckets, "a": step(followed), "b": step(occurs), "n": times, "followed": followed * times, "occurs": occurs * times})
                yield rows.groupby(["bucket", "a", "b"], as_index=False).sum()

    rows = _answered(blocks, answers, "counted").mapInPandas(run, "bucket long, a long, b long, n long, followed double, occurs double")
    rows = rows.groupBy("bucket", "a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "followed", "occurs")]).toPandas()
    times = rows["n"].to_numpy(float)
    estimates = np.stack([rows["followed"] / times, rows["occurs"] / times, np.full(len(rows), 1 / (v + 1))])
    return mixture_weights(rows["bucket"].to_numpy(np.int64), times, estimates)


def scored(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: id, learned, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``learn`` is true. Tokens are the words, A-Z lower-cased,
    and one end. ``n_known`` of them occur in the learned texts, which have ``train_tokens`` in all.
    ``score`` is the base-10 logarithm of the text's probability, ``base_score`` that by words alone,
    each count raised by a half.

    NULL text is empty and has only its end. Rows without an id, and rows that repeat one, are
    scored, and learned from, like any other. With nothing to learn from, every word is unknown.
    """
    name = F.col(f"`{id}`").cast("long")
    learned = F.coalesce(learn, F.lit(False))
    back = learned & (F.pmod(F.xxhash64(F.lit("held back"), name), F.lit(HELD_BACK)) == 0)
    rows = docs.select(name.alias("id"), text_or_empty(text).alias("text"), learned.alias("learned"), back.alias("held_back"))
    blocks = staged(_blocks(rows), "language-model-texts")
    size = blocks.agg(
        F.sum("n_learned"), F.sum(F.when(~F.col("held_back"), F.col("n_learned"))), F.sum(F.octet_length("tokens")),
    ).first()
    n, counted = size[0] or 0, size[1] or 0
    parts = 1 + (size[2] or 0) // (2 * SHARE)  # most word numbers take two bytes
    answers = staged(_counts(blocks, parts), "language-model-counts")
    v = answers.agg(F.sum("known")).first()[0] or 0
    weights = _learned_weights(blocks.where("held_back"), answers.where("counted is not null"), parts, counted, v)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                block = Block(r, parts)
                words, pairs = block.answers(dict(zip(r.parts, r.counts)))
                buckets, estimates = _estimates(block, words, pairs, n, v)
                likely = np.log10((weights[buckets].T * estimates).sum(axis=0))[block.pair_of]
                base = np.log10((words + 0.5) / (n + 0.5 * (v + 1)))[block.tokens]
                starts = np.cumsum(block.sizes) - block.sizes
                of_text = lambda x: np.add.reduceat(x, starts)
                yield pd.DataFrame({
                    "id": pd.array(r.ids, "Int64"), "learned": np.frombuffer(r.learned, bool), "n_tokens": block.sizes,
                    "n_known": of_text((words > 0)[block.tokens].astype(np.int64)), "base_score": of_text(base), "score": of_text(likely),
                })

    out = _answered(blocks, answers, "total").mapInPandas(run, _SCORES)
    return out.select("id", "learned", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a model of the four fifths of them that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = scored(docs, F.coalesce(~held_out, F.lit(True)))
    return rows.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
