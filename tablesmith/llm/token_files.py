"""Documents as flat files of token ids, for training jobs that map them into memory.

``write_tokens`` leaves two part files for each partition, in the order of the documents' ids:
``kind=ids`` holds the ids of all its documents as unsigned little-endian integers, and
``kind=documents`` three 64-bit integers for each document: its id, where it starts in the ids
file, and its number of ids. A prefix sum over the sizes of the ids files gives the place of each
file in the whole sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.binary_files import write_binary
from tablesmith.llm.common import new_folder, text_or_empty
from tablesmith.session import read_table

#: Words whose ids a Python worker remembers at most; beyond that it starts anew.
WORDS = 1_200_000
#: Bytes of text encoded and handed on at a time.
BLOCK = 1 << 22
#: Marks that are encoded apart from the word they follow, if the tokenizer does so itself.
MARKS = ".,;:!?$&#*()\""


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space, remembering the ids of words.

    Such a tokenizer treats what stands between two spaces on its own, so a text's ids are those
    of its parts in order, and each distinct part needs encoding only once. If the tokenizer ignores
    case, so do the parts, unless a special string may be among them. The parts are still
    encoded by the library, special strings included. With any other tokenizer, which a few
    probes tell apart, whole texts are encoded.
    """

    def __init__(self, tokenizer: str, dtype: str):
        from tokenizers import Tokenizer

        self.library, self.dtype, self.known = Tokenizer.from_str(tokenizer), dtype, {}
        a, b, *both = self._ids(["a", "b", "a b", "a  b", " a\nb "])
        self.by_word = {*both} == {a + b}
        special = [t.content.lower() for t in self.library.get_added_tokens_decoder().values()]
        self.special, self.folds_case = special, self._ids(["A"]) == [a]
        marks, *marked = self._ids([MARKS, "a" + MARKS, "a b" + MARKS])
        self.parts_marks = marked == [a + marks, a + b + marks]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encodes unseen words in one text, and cuts its ids where the words end."""
        stems = {}
        if self.parts_marks:
            for w in words:
                stem = w.rstrip(MARKS)
                if len(stem) < len(w) and stem.lower()[-1:].isalpha() and not any(s in w.lower() for s in self.special):
                    stems[w] = stem
        parts = [w for w in words if w not in stems]
        parts = {*parts, *stems.values(), *(w[len(s) :] for w, s in stems.items())}
        parts = [w for w in parts if w not in self.known]
        found = self.library.encode(" ".join(parts), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        size = np.dtype(self.dtype).itemsize
        cuts = (size * np.searchsorted(starts, ends)).tolist()
        ids = np.array(found.ids, self.dtype).tobytes()
        self.known.update((w, ids[i:j]) for w, i, j in zip(parts, [0, *cuts], cuts))
        self.known.update((w, self.known[s] + self.known[w[len(s) :]]) for w, s in stems.items())

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids([text])[0]
        if self.folds_case:
            folded = text.encode().lower().decode()  # A-Z only
            if not any(s in folded for s in self.special):
                text = folded
        words = text.replace("\n", " ").split(" ")
        if new := [w for w in {*words} if w not in self.known]:
            if len(self.known) + len(new) > WORDS:
                self.known.clear()
                new = [*{*words}]
            self._learn(new)
        return b"".join([self.known[w] for w in words])


_encoders: dict[tuple[int, str], WordEncoder] = {}


def _encoder(tokenizer: str, dtype: str) -> WordEncoder:
    """One encoder for each worker process, so that later tasks find its words."""
    key = (hash(tokenizer), dtype)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = WordEncoder(tokenizer, dtype)
    return _encoders[key]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text", dtype: str = "<u2",
    ordered: bool = True,
) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, in ascending order of ``id``.

    With ``ordered`` false they keep the order that ``docs`` has, as a shuffled corpus should.

    ``tokenizer`` is the JSON text of a tokenizer and ``dtype`` an unsigned little-endian type
    that holds its ids; a larger id fails the write, and so does an ``end_id`` that fills the
    type's last byte. NULL text is empty. Rows without an id come first, as id 0. Rows that
    repeat an id stand one after the other.
    """
    end = np.array([end_id], dtype).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, at, order = _encoder(tokenizer, dtype), 0, 0
        for b in batches:
            ids, index, size = [], [], 0
            for doc, text in zip(b["id"], b["text"]):
                ids.append(encoder.encode(text) + end)
                n = len(ids[-1]) // len(end)
                index.append((doc, at, n))
                at, size = at + n, size + len(text)
                if size > BLOCK:
                    yield _rows(ids, index, order)
                    ids, index, size, order = [], [], 0, order + 1
            if ids:
                yield _rows(ids, index, order)
            order += 1

    rows = docs.select(F.coalesce(F.col(f"`{id}`"), F.lit(0)).cast("long").alias("id"), text_or_empty(text).alias("text"))
    if ordered:
        n = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        rows = rows.repartitionByRange(int(n), "id").sortWithinPartitions("id")
    parts = rows.mapInPandas(run, "kind string, place long, value binary").sortWithinPartitions("kind", "place")
    write_binary(parts.select("kind", "value"), "value", path)


def _rows(ids: list[bytes], index: list[tuple[int, int, int]], order: int) -> pd.DataFrame:
    value = [b"".join(ids), np.array(index, "<i8").tobytes()]
    return pd.DataFrame({"kind": ["ids", "documents"], "place": order, "value": value})


def token_files(spark: SparkSession, path: str, dtype: str = "<u2") -> DataFrame:
    """(part, ids_path, documents_path, base): the files of each part, and the ids before it."""
    files = spark.read.format("binaryFile").options(pathGlobFilter="part-*", recursiveFileLookup="true").load(path)
    files = files.select("path", "length", F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part"))
    ids = files.where("path like '%/kind=ids/%'").selectExpr("part", "path as ids_path", "length")
    documents = files.where("path like '%/kind=documents/%'").selectExpr("part", "path as documents_path")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    base = F.coalesce(F.sum("length").over(before), F.lit(0)) / np.dtype(dtype).itemsize
    return ids.withColumn("base", base.cast("long")).join(documents, "part").drop("length")


def _local(path: str) -> Path:
    """A file that Spark names, as a path to map; training nodes mount the folder the same way."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{path} can't be mapped into memory; mount its file system and pass the mounted path")
    return Path(unquote(url.path))


def map_part(ids_path: str, documents_path: str, dtype: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    """The ids of a part and its (id, start, length) rows, both mapped instead of read."""
    ids = np.memmap(_local(ids_path), dtype, "r")
    return ids, np.memmap(_local(documents_path), "<i8", "r").reshape(-1, 3)


def read_tokens(spark: SparkSession, path: str, dtype: str = "<u2") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, from the files.

    ``start`` counts the ids of all documents before it; the checksum is that of its ids as
    unsigned 32-bit integers, whatever type the files use.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ids_path, documents_path, base in zip(b["ids_path"], b["documents_path"], b["base"]):
                ids, index = map_part(ids_path, documents_path, dtype)
                for i in range(0, len(index), 10_000):
                    doc, start, n = index[i : i + 10_000].T
                    crc = [zlib.crc32(ids[s : s + k].astype("<u4")) for s, k in zip(start, n)]
                    yield pd.DataFrame({"id": doc, "start": start + base, "n_tokens": n, "ids_crc32": crc})

    files = token_files(spark, path, dtype)
    # With a number, as Spark would put so short a list into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts).mapInPandas(run, "id long, start long, n_tokens long, ids_crc32 long")


def written_and_read(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, ordered: bool = True) -> DataFrame:
    """``docs`` as token files in a new folder, by id or as ``docs`` has them, and their index read back from there.

    ``tokenizer`` is a file in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "token-files")
    write_tokens(docs, path, (Path(os.environ["TOKENIZER_DIR"]) / tokenizer).read_text(encoding="utf-8"), end_id, ordered=ordered)
    return read_tokens(spark, path).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files, how many they are and their checksum."""
    return written_and_read(read_table(spark, data_dir, "documents"))
