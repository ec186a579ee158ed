"""Jobs that apply the training-data operators to the tables of one folder.

Each takes the session and the folder, reads whole tables and returns one row per document, vector or
conversation, with digests that make results easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe,
    byte_language,
    licences,
    near_copies,
    near_vectors,
    neighbour_quality,
    phrase_index,
    pieces,
    ranked_search,
    repeated_bytes,
    spelling,
    toxic_passages,
)
from .samples import id_bucket


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to."""
    found = bpe.encoded(read(spark, base_dir, "documents"), default_vocabulary())
    return found.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    found = pieces.encoded(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return found.select("doc_id", "n_tokens", F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return ranked_search.ranked_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent words of the documents, each with the more frequent word that it may misspell."""
    return spelling.spelling_forms(spelling.varied_words(read(spark, base_dir, "documents")))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word run of a benchmark item, and the items concerned."""
    found = phrase_index.contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents chained by a similarity of 0.8 or more of their sets of two-word shingles."""
    found = near_copies.near_copy_groups(read(spark, base_dir, "documents"), width=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_byte_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    found = repeated_bytes.kept_bytes(read(spark, base_dir, "documents"), length=400)
    size = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_passage",
    )


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 3) == 1
    voters = neighbour_quality.fit_voters(docs, read(spark, base_dir, "labels").where(~held_out), "quality")
    return predictions(neighbour_quality.scored(docs, voters), held_out)


def predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 5) == 0
    lexicon = toxic_passages.fit_lexicon(docs, read(spark, base_dir, "labels").where(~held_out), "toxic")
    return predictions(toxic_passages.toxic_passages(docs, lexicon), held_out)


def text_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 3) == 1
    found = byte_language.languages(docs, byte_language.fit_network(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licences.licence_notices(read(spark, base_dir, "documents"))


def near_vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    found = near_vectors.near_vector_groups(read(spark, base_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
