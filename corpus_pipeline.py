"""From raw documents to training windows.

Good documents stay, one of each group of near duplicates stays, passages that an
earlier document holds go, and the rest is packed into windows of tokens.  Every stage
works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evstar.llm import packing, quality, repeats, simhash
from evstar.llm.jobs import read
from evstar.llm.tokens import tokenizer_file
from evstar.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, tuple(COLUMNS[1:])).where("predicted = 1").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate component; null ids come last.

    Rows with equal ids are told apart by their contents, and of equal rows one stays.
    """
    # a hash passes over nulls, so it also takes where they are
    values = [*COLUMNS, *[F.isnull(c) for c in COLUMNS]]
    key = ("row_hash", "second_hash")
    marked = docs.select(*COLUMNS, F.xxhash64(*values).alias(key[0]), F.xxhash64(F.lit(1), *values).alias(key[1]))
    first = simhash.first_of_components(marked, key, shingle_words=3, radius=2)
    return marked.join(first, [*key], "left_semi").dropDuplicates([*key]).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that documents with smaller ids hold."""
    found = repeats.remove_repeats(docs, carried=("lang", "source"), as_text=True)
    return found.withColumnRenamed("kept", "text").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces in training windows."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
