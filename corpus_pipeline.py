"""Turn raw documents into training tokens, stage by stage.

Each stage takes all documents that the stage before kept and is written to
the shared folder before the next one reads it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, exact, jaccard, language, mixing
from marquee.session import work_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def drop_wordless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are written in some language."""
    found = language.predict_languages(docs, language.learn_languages(docs))
    return _only(docs, found.where("lang_pred <> 'und'"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return _only(docs, jaccard.similar_documents(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents source by source in proportion to the weights; a
    document taken twice gives two rows."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    return bpe.encode_documents(docs, keep=("lang", "source")).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "lang", "source")


STAGES = [
    ("language ID", drop_wordless),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens per source and language that all stages leave, to
    plan training budgets. A document taken twice counts twice."""
    return run(spark, sf_dir).groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.sum(F.col("n_tokens").cast("long")).alias("tokens"))
