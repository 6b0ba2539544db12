"""Corpus jobs over the tables of one data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, divergence, embeddings, interpolation, language, licenses, merkle, packing, repeats, resampling, simhash, toxicity, warc
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.sources.tables import table_path

#: From this score on a text is called toxic.
TOXIC = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, never teaches a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", "toxic").distinct()
    return toxicity.fit_toxicity_model(docs.select("doc_id", "text").join(broadcast_if_bounded(known), "doc_id"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Learned from the documents with a known language that are not held out."""
    return language.fit_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once strings of 400 bytes that repeat are gone."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"), length=400)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document."""
    docs = table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages as archived and read back."""
    return warc.archive_pages(table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, as digests."""
    return bpe.encode_documents(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words=3, radius=2, seed=42)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, piece by piece."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), max_tokens=1024, end_id=0)
    return pieces.drop("loss_tokens")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents, and how they tell an edited text from another."""
    return merkle.fingerprint_edits(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"), least=0.98)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = interpolation.score_documents(table(spark, data_dir, "documents"), teaches=~held_out)
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit_sources(table(spark, data_dir, "documents"), min_docs=30, top=50)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    docs, target = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return resampling.resample(docs, target, percent=10, min_words=20, longest=1, buckets=10_000, seed=2024)
