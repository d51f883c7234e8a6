"""From raw documents to training tokens, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.decontamination import find_contamination, is_contaminated
from sharecast.llm.language import UNKNOWN, train_on_documents, with_languages
from sharecast.llm.near_duplicates import find_near_duplicates
from sharecast.llm.secrets import find_secrets, redact
from sharecast.llm.storage import written
from sharecast.llm.subwords import default_model, encode_texts
from sharecast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's language by its text, and drop documents without a recognisable one.

    ``lang`` then holds what the text is written in and not what its source claimed. The score is no
    ground to drop a document: it is low where a text switches between several languages, and where
    the few words of a short text fit more than one. Where no document names its language there is
    nothing to learn from, and all stay as they are.
    """
    model = train_on_documents(docs)
    if not model.languages:
        return docs
    found = with_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    copies = find_near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Rows without an id cannot be compared and stay.
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    # Written first: Spark would push a filter on the counts below the search and run it once per mention.
    judged = written(found.select("doc_id", is_contaminated().alias("contaminated")), "contamination")
    return docs.join(judged.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = find_secrets(docs).withColumn("text", redact())
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword tokens of what is left."""
    return encode_texts(docs, default_model())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("subword encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
