"""A training corpus from raw documents, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm.common import staged
from tablesmith.llm.decontamination import without_benchmark
from tablesmith.llm.host_rules import keep_good
from tablesmith.llm.near_duplicates import keep_one_of_each
from tablesmith.llm.source_mixing import mix
from tablesmith.llm.token_files import written_and_read
from tablesmith.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, stricter ones on hosts that mostly fail them."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that every source has the same share of the text."""
    return mix(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture as token files in its shuffled order, and the place of each document in them."""
    return written_and_read(docs, ordered=False)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage applied to ``documents``; each result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus")
    return docs
