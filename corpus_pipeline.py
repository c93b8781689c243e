"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Its result is written to shared storage and read back,
so losing an executor recomputes at most a task of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import exact_dedup, jaccard_join, language_id, queries
from feedlake.llm.corpus import read_documents, materialize_compact


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents that match no known language."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_classifier(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return exact_dedup.drop_duplicates(docs, ignore_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (75% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences, returning one row per document segment."""
    return queries.build_packing_report(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_compact(stage(spark, docs, sf_dir))
    return docs
