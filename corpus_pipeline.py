"""The corpus pipeline: from raw documents to training tokens.

Each stage is a function of the session, the documents so far and the folder with the input tables.  Its
result is written as Parquet and read again before the next stage, so a lost executor repeats one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwatch.llm import bpe, near_copies, neighbour_quality, phrase_index, queries, repeated_bytes
from blockwatch.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality vote accepts."""
    return neighbour_quality.good_documents(docs, queries.read(spark, base_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.without_near_copies(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the passages that occur more than once: strings of 200 bytes, which passages of 50 words exceed."""
    return repeated_bytes.without_repeats(docs, repeated_bytes.PASSAGE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no ten-word run with a benchmark item."""
    return phrase_index.without_matches(docs, queries.read(spark, base_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return bpe.encoded(docs, queries.default_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = queries.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
