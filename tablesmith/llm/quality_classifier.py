"""Grades documents by an ordinal regression on their words.

Ratings are grades in order, from worst to best. One weight per hashed word, shared by all grades,
gives a document its score; ordered thresholds cut the scores into grades (a cumulative-link
model with a logistic link). The result is the expected grade, and the probability of reaching a
wanted grade, by which documents are selected.

The model is fitted on a bounded sample of rated documents and applied to all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import text_or_empty
from tablesmith.session import read_table

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str, bits: int) -> np.ndarray:
    """The distinct hashed words and punctuation marks of a whole text, lower-cased."""
    tokens = set(_TOKEN.findall(text.lower()))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, tokens), np.int64, len(tokens))
    return np.unique(hashes & ((1 << bits) - 1)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray  # by hashed word
    thresholds: np.ndarray  # ascending; a score above the k-th speaks for a grade above k

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def reaching(self, texts: list[str]) -> np.ndarray:
        """For each text, the probabilities of grade 1 or more, 2 or more, and so on."""
        scores = np.array([self.weights[features(t, self.bits)].sum() for t in texts])
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(
    documents: list[np.ndarray], grades: np.ndarray, levels: int, bits: int,
    least_documents: int = 5, penalty: float = 1e-3, steps: int = 200, rate: float = 0.05,
) -> OrdinalModel:
    """Fits weights and thresholds by gradient steps on the likelihood of all ``documents``.

    Words that fewer than ``least_documents`` hold get no weight.
    """
    words = np.concatenate([*documents, np.zeros(0, np.int32)])
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    common = np.bincount(words, minlength=1 << bits) >= least_documents
    words, rows = words[common[words]], rows[common[words]]
    # Thresholds are the first one and the logarithms of the gaps, which keeps them in order.
    above = grades[:, None] > np.arange(levels - 1)
    x = np.zeros((1 << bits) + levels - 1)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, cuts = x[: 1 << bits], x[1 << bits :]
        gaps = np.exp(cuts[1:])
        thresholds = np.cumsum(np.concatenate([cuts[:1], gaps]))
        scores = np.bincount(rows, w[words], len(documents))
        p = np.pad(_sigmoid(scores[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        # d log(p[g] - p[g+1]) / d score, and the same for each threshold
        i = np.arange(len(documents))
        upper, lower = p[i, grades], p[i, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = by_upper - by_lower
        by_cut = np.zeros((len(documents), levels + 1))
        by_cut[i, grades] -= by_upper
        by_cut[i, grades + 1] += by_lower
        by_cut = by_cut[:, 1:-1].sum(axis=0)
        after = np.cumsum(by_cut[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.concatenate([
            np.bincount(words, by_score[rows], 1 << bits) / len(documents) - penalty * w,
            np.concatenate([after[:1], after[1:] * gaps]) / len(documents),
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        x = x + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = x[1 << bits :]
    return OrdinalModel(x[: 1 << bits].astype(np.float32), np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def train(
    docs: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 10_000, bits: int = 18,
) -> OrdinalModel:
    """Fits a model to ``ratings`` (id, grade), the grades being 0 and up.

    At most ``sample`` rated documents are used, chosen by a hash of their ids, so that the
    fit's memory and time don't grow with the corpus. Ratings without a grade or a document are
    left out. With fewer than two grades rated there is nothing to learn: the model then gives every
    text an even chance of reaching each grade.
    """
    chosen = ratings.where("grade is not null").orderBy(F.xxhash64("id"), "grade").limit(sample)
    rows = docs.select(F.col(f"`{id}`").alias("id"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "grade": b["grade"], "words": [features(t, bits) for t in b["text"]]})

    rated = rows.mapInPandas(run, "id long, grade int, words array<int>").toPandas().sort_values(["id", "grade"])
    grades = rated["grade"].to_numpy(np.int64)
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(1 << bits, np.float32), np.zeros(max(int(grades.max(initial=0)), 1)))
    return fit([*rated["words"]], grades, int(grades.max()) + 1, bits)


def grade(docs: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, expected_grade, top_probability) for each row; NULL text is judged as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            reaching = model.reaching([*b["text"]])
            yield pd.DataFrame({"id": b["id"], "expected_grade": reaching.sum(axis=1), "top_probability": reaching[:, -1]})

    rows = docs.select(F.col(f"`{id}`").alias("id"), text_or_empty(text).alias("text"))
    return rows.mapInPandas(run, "id long, expected_grade double, top_probability double")


def graded_documents(spark: SparkSession, data_dir: str, least_probability: float = 0.2) -> DataFrame:
    """Every document's grade (0 toxic, 1 poor, 2 good), and whether it is worth keeping.

    A document is kept if it is good with at least ``least_probability``: in doubt it stays.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ratings = labels.selectExpr("doc_id as id", "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end as grade")
    return grade(docs, train(docs, ratings)).select(
        F.col("id").alias("doc_id"), "expected_grade", "top_probability",
        (F.col("top_probability") >= least_probability).alias("kept"),
    )
