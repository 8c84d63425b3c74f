"""Reports over the document and vector tables: one operator each, applied to
the whole table, with results reduced to counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe, exact, jaccard, language, licenses, mixing, neighbours, parsing, passages, phrases, secrets, vectors)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text; doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return bpe.token_digests(bpe.encode_documents(_documents(spark, root)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every text: counts per kind, a digest of the pattern matches, all spans."""
    return secrets.secret_report(secrets.find_secrets(_documents(spark, root)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language by what two thirds of the labelled
    documents teach; held_out marks the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, root)
    found = language.predict_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixing.fair_queue(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "finish_times")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal without white space."""
    return exact.exact_duplicates(_documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, by class and group."""
    return jaccard.similar_documents(_documents(spark, root))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label that point almost the same way, by group."""
    return vectors.similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document refers to."""
    found = licenses.find_licenses(_documents(spark, root))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def _removed() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_removed")


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds."""
    found = parsing.repeated_strings(_documents(spark, root))
    return found.select("doc_id", "n_bytes", _removed(), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 20-word passages that were seen before."""
    found = passages.repeated_passages(_documents(spark, root))
    return found.select("doc_id", "n_words", _removed(), F.sha2("kept", 256).alias("kept_sha256"))


def best_products(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the greatest inner product, in steps of 1/64."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), neighbours.in_steps("embedding", 64).alias("vector"))
    return neighbours.top_products(vectors.where("id % 20 = 0"), vectors, k=20)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(_documents(spark, root)).select(
        "lang", "rank", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score")
