"""Token counts of documents, kept in a cache so that no text is encoded twice.

The cache holds one row per tokenizer and text, both named by their SHA-256. Texts that the tokenizer
normalises to the same string share a row. A run joins its
texts with it, encodes only the distinct ones that are missing, appends their counts and reads
all counts back. Any later run over the same or overlapping documents encodes only what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import new_folder, text_or_empty
from tablesmith.session import read_table

CACHE = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) of every text counted so far with this tokenizer version."""
    try:
        rows = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    # Two runs at the same time may both have appended a text.
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: bytes, cache: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for each row of ``docs``, by the SentencePiece ``model``.

    Texts are encoded whole, without begin or end tokens. NULL text counts as empty. Rows that
    repeat are counted like any other. ``cache`` is a folder that all executors reach; it is
    created by the first run.
    """
    spark, tokenizer = docs.sparkSession, hashlib.sha256(model).hexdigest()
    rows = docs.select(F.col(f"`{id}`").alias("id"), text_or_empty(text).alias("text"))

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        import sentencepiece

        normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        return texts.map(lambda t: hashlib.sha256(normalize(t).encode()).digest())

    rows = rows.withColumn("digest", digest("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for b in batches:
            yield pd.DataFrame({
                "tokenizer": tokenizer, "digest": b["digest"],
                "n_tokens": [len(encoder.encode(t, add_bos=False, add_eos=False)) for t in b["text"]],
            })

    missing = rows.select("digest", "text").dropDuplicates(["digest"]).join(
        read_cache(spark, cache, tokenizer), "digest", "left_anti"
    )
    missing.mapInPandas(encode, CACHE).write.mode("append").parquet(cache)
    return rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        read_cache(spark, cache, tokenizer), "digest", "left"
    ).select("id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = "piece_bpe_32k.model", context: int = 4096,
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``context`` tokens.

    ``tokenizer`` is a model file in the folder that TOKENIZER_DIR names. The run starts with an
    empty cache of its own.
    """
    model = (Path(os.environ["TOKENIZER_DIR"]) / tokenizer).read_bytes()
    counts = count_tokens(read_table(spark, data_dir, "documents"), model, new_folder(spark, "token-counts"))
    return counts.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit")
    )
