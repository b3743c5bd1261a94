"""The operators of this package over the stored tables.

Every job takes (spark, folder) and reads the whole table named in its
docstring from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evstar.llm import (
    codebooks,
    coordinates,
    extraction,
    minhash,
    neighbours,
    packing,
    quality,
    repeats,
    segmentation,
    sharding,
    simhash,
    trie,
)
from evstar.llm.tokens import tokenizer_file


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read(spark, folder, "labels")))


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled SentencePiece segmentations of every document."""
    return segmentation.sample_segmentations(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size."""
    placed = sharding.shard_documents(read(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprint of every document and the class of documents with nearly the same shingles."""
    return minhash.near_duplicates(read(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by shingle sets that are 85% alike."""
    return coordinates.near_duplicates(read(spark, folder, "documents"), per_cent=85)


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations' first turns, and what each shared beginning saves."""
    return trie.prefix_trie(read(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encode_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and the errors' sum over its label."""
    coded = codebooks.encode(read(spark, folder, "embeddings"), carried=("label",))
    # stored, so that a join with few labels can be a broadcast and one with a frequent label be split
    by_label = (coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))).checkpoint()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(read(spark, folder, "pages"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training windows."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())
