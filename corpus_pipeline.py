"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``; its result is written and read back
before the next one starts, so a stopped run loses one stage at most. All but
the last return the columns of ``documents``. Null texts have no language and
leave at the first stage; repeated rows leave at the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs, language, packing, repeats, simhash, toxicity
from tillroll.llm.tables import keep_texts, stored

#: A prediction less likely than this is no identification.
LEAST_LANGUAGE_SCORE = 0.4

#: Bytes from which a repeated string is cut. About 99 in 100 passages of over 50
#: words are at least as long.
REPEATED_BYTES = 250


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that was learned from the known ones."""
    model = jobs.language_model(docs)

    def keeps(text: str | None) -> bool:
        found, score = model.predict(text)
        return found != language.UNDETERMINED and score >= LEAST_LANGUAGE_SCORE

    return keep_texts(docs, keeps)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    evidence = "_".join(["evidence", *docs.columns])  # no column has this name
    scored = toxicity.with_evidence(docs, model, evidence)
    return scored.where(model.score(F.col(evidence)) < jobs.TOXIC).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so different texts of one id, or of none,
    stay. Of equal rows one does.
    """
    row = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), words=3, radius=2, seed=42)
    ids = docs.select(row.alias("row"), F.col("doc_id").alias("id")).distinct()
    place = F.struct(F.col("id").isNull(), "id", "row")
    first = ids.join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row").groupBy("component_id").agg(F.min_by("row", place).alias("_row"))
    return docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about 50 words or more that repeat out of the texts.
    Characters that a cut divides go too."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = repeats.remove_repeats(docs, length=REPEATED_BYTES, with_kept=True, carry=others)
    return kept.withColumn("text", F.col("kept")).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, max_tokens=1024, end_id=0)


STAGES = [
    ("known_language", known_language),
    ("not_toxic", not_toxic),
    ("one_of_each", one_of_each),
    ("without_repeats", without_repeats),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
