"""Removes passages that an earlier document already holds.

A window of consecutive words is a repeat if the same words, in the same order, start somewhere
in a document with a smaller id. Words that such windows cover are removed.

Most windows of a corpus occur once, so they are not shuffled. Instead each window is named by
the smallest hash among its short word runs. Equal windows have equal names, and neighbouring
windows mostly share theirs, so a document has few distinct names. Only windows whose name occurs
in two documents are then compared, by the hash of all their words. Copies of a whole document
are told by its digest and take no part in this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import staged, text_or_empty
from tablesmith.session import read_table

#: Words in the short runs that name a window.
RUN = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each hash's entropy over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive word hashes, wherever they stand."""
    out, done = words, 1
    while done < length:  # runs of twice the length, or overlapping ones for the rest
        step = min(done, length - done)
        out = _mixed(out[:-step] * _BASE + out[step:])
        done += step
    return out


def window_names(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among the runs of RUN words inside it."""
    run = min(RUN, window)
    out, done, width = run_hashes(words, run), 1, window - run + 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _summaries(rows: DataFrame, window: int) -> DataFrame:
    """(id, n_words, sha256, names) of each document, the names of its windows once each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for id, text in zip(b["id"], b["text"]):
                words, names = text.encode().split(), []
                if len(words) >= window:
                    names = np.unique(window_names(_word_hashes(words), window)).view(np.int64)
                out.append((id, len(words), _sha256(words), names))
            yield pd.DataFrame(out, columns=["id", "n_words", "sha256", "names"])

    return rows.mapInPandas(run, "id long, n_words long, sha256 string, names array<long>")


def _windows(suspects: DataFrame, window: int) -> DataFrame:
    """(id, start, hash) of the windows whose name is among the document's shared ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for id, text, shared in zip(b["id"], b["text"], b["shared"]):
                words = _word_hashes(text.encode().split())
                names = window_names(words, window).view(np.int64)
                start = np.flatnonzero(np.isin(names, shared))
                hashes = run_hashes(words, window)[start].view(np.int64)
                yield pd.DataFrame({"id": id, "start": start, "hash": hashes})

    return suspects.mapInPandas(run, "id long, start int, hash long")


def _without(texts: DataFrame, window: int) -> DataFrame:
    """(id, n_removed, kept_sha256) of texts with the starts of their repeated windows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for id, text, starts in zip(b["id"], b["text"], b["starts"]):
                words = text.encode().split()
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, np.asarray(starts) + window, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                out.append((id, len(words) - len(kept), _sha256([words[i] for i in kept])))
            yield pd.DataFrame(out, columns=["id", "n_removed", "kept_sha256"])

    return texts.mapInPandas(run, "id long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_sha256) for each document.

    The digest is that of the kept words, joined by single spaces. Words are runs of anything but
    ASCII white space; NULL text has none. Ids must be unique, but a row that repeats an id and
    its text counts as one document and appears once; rows without an id are left out.
    """
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), text_or_empty(text).alias("text"))
    rows = rows.where("id is not null")
    all_docs = staged(_summaries(rows, window).dropDuplicates(["id"]), "passage-names")

    firsts = all_docs.groupBy("sha256").agg(F.min("id").alias("first"))
    judged = all_docs.join(firsts, "sha256").select("id", "n_words", "sha256", (F.col("id") != F.col("first")).alias("copy"))
    judged = staged(judged, "passage-copies")

    # Names that two different documents share, and the documents that hold them.
    held = all_docs.join(judged.where("not copy").select("id"), "id", "left_semi").select("id", F.explode("names").alias("name"))
    shared = held.groupBy("name").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("name")
    shared = held.join(shared, "name", "left_semi").groupBy("id").agg(F.collect_list("name").alias("shared"))
    suspects = staged(rows.join(shared, "id").dropDuplicates(["id"]), "passage-suspects")

    windows = staged(_windows(suspects, window), "passage-windows")
    first = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = windows.join(first.select("hash", "first"), "hash").where("id > first")
    repeats = repeats.groupBy("id").agg(F.collect_list("start").alias("starts"))
    changed = _without(suspects.select("id", "text").join(repeats, "id"), window)

    whole = F.col("copy") & (F.col("n_words") >= window)
    return judged.join(changed, "id", "left").select(
        "id", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
