"""Topic modelling on article keywords using latent semantic analysis (LSA) and k-means."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedlake import datasets
from feedlake.analytics.keywords import with_keywords
from feedlake.functions.text import full_text
from feedlake.learning.keyword_matrix import (
    KeywordMatrix,
    matrix_to_lists,
    lists_to_matrix,
)
from feedlake.learning.training import build_kmeans, save_model
from feedlake.operators.ranking import top_per_group
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_input
from feedlake.sources.table import Table

ARTICLE_TOPICS_SCHEMA = {
    "event_id": "string",
    "topic": "int",
    "topic_keywords": "array<string>",
}

TOPIC_COUNT = 12
KEYWORDS_PER_TOPIC = 10

ITERATIONS = 4


def discover_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit up to twelve topics, label each with ten keywords, and assign a topic to every article with keywords.

    Short texts on the same subject share few words, so k-means on raw term vectors produces one huge cluster
    of unrelated articles. Clustering runs in the LSA latent space instead.
    The k-means model and the ``word_vectors`` table are saved under ``models`` in the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    stop_words = read_input(spark, data_dir, "stop_words")
    articles = with_keywords(
        datasets.load_events(spark, data_dir), full_text(), stop_words
    )
    articles = materialize(articles.select("event_id", "keywords"))
    has_keywords = size("keywords") > 0
    if articles.filter(has_keywords).isEmpty():
        assignments = articles.withColumn("topic", lit(None).cast("int"))
    else:
        matrix = KeywordMatrix(articles.filter(has_keywords), "event_id")
        word_vectors = fit_word_vectors(articles, matrix, TOPIC_COUNT)
        points = materialize(matrix.article_vectors(word_vectors)).withColumn(
            "latent", array_to_vector("vector")
        )
        model = Pipeline(
            stages=[
                Normalizer(inputCol="latent", outputCol="features"),
                build_kmeans(TOPIC_COUNT),
            ]
        ).fit(points)
        word_vectors.write.parquet(
            f"{save_model(model, folder, 'topics')}/word_vectors"
        )
        topics = model.transform(points).select(
            "event_id", (col("prediction") + 1).alias("topic")
        )
        assignments = materialize(articles.join(topics, "event_id", "left"))

    table = Table(spark, f"{folder}/article_topics", ARTICLE_TOPICS_SCHEMA)
    table.replace(
        assignments.join(
            broadcast(extract_topic_keywords(assignments)), "topic", "left"
        )
    )
    return table.read()


def fit_word_vectors(
    articles: DataFrame, matrix: KeywordMatrix, num_components: int
) -> DataFrame:
    """Return the IDF ``weight`` and LSA ``vector`` of every ``keyword``, with no minimum frequency.

    The components are singular vectors of the TF-IDF matrix, computed by randomized subspace iteration with 2x
    oversampling. The first is dropped because it only reflects overall word frequency. The vectors stay
    distributed; only their small Gram matrix is collected to the driver.
    """
    dimensions = 2 * num_components
    initial_vector = transform(
        sequence(lit(1), lit(dimensions)), lambda n: xxhash64("keyword", n) / 2.0**63
    )
    idf = log((articles.count() + 1) / col("count"))
    doc_frequencies = (
        articles.select(explode("keywords").alias("keyword")).groupBy("keyword").count()
    )
    word_vectors = doc_frequencies.select(
        "keyword", idf.alias("weight"), initial_vector.alias("vector")
    )
    for _ in range(ITERATIONS):
        word_vectors = _orthonormalise(
            materialize(matrix.pass_vectors(word_vectors, dimensions)), dimensions
        )
    return materialize(
        word_vectors.withColumn("vector", F.slice("vector", 2, num_components))
    )


def _orthonormalise(words: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalise the word matrix's columns, by descending singular value. Columns beyond its rank become 0."""

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in (lists_to_matrix(batch["vector"]) for batch in batches):
            yield pa.record_batch(
                {
                    "cell": np.arange(dimensions**2),
                    "product": (vectors.T @ vectors).ravel(),
                }
            )

    gram = (
        words.select("vector")
        .mapInArrow(compute_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    eigvecs, eigvals, _ = np.linalg.svd(
        gram.toArrow().sort_by("cell")[1].to_numpy().reshape(dimensions, dimensions)
    )
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals[0], eigvals, np.inf)
    )
    whiten_udf = arrow_udf(
        lambda vectors: matrix_to_lists(lists_to_matrix(vectors) @ whitening),
        "array<double>",
    )
    return words.withColumn("vector", whiten_udf("vector"))


def extract_topic_keywords(
    assignments: DataFrame, top_n: int = KEYWORDS_PER_TOPIC
) -> DataFrame:
    """Return one row per ``topic`` with its most representative article keywords as ``topic_keywords``.

    Keywords at least twice as frequent in the topic as overall rank first. Both tiers are ordered by topic share
    minus overall share, descending. Topics with too few keywords are padded with the most frequent ones overall.
    """
    sizes = materialize(assignments.groupBy("topic").agg(count("*").alias("size")))
    keyword_counts = materialize(
        assignments.select("topic", explode("keywords").alias("keyword"))
        .groupBy("topic", "keyword")
        .count()
    )
    totals = keyword_counts.groupBy("keyword").agg(F.sum("count").alias("overall"))
    most_frequent = (
        totals.orderBy(desc("overall"), "keyword")
        .limit(top_n)
        .agg(collect_list("keyword"))
        .scalar()
    )
    fallbacks = sizes.select("topic", most_frequent.alias("words")).select(
        "topic", explode("words"), lit(0)
    )

    topic_share = col("count") / col("size")
    overall_share = col("overall") / sizes.agg(F.sum("size")).scalar()
    candidates = (
        keyword_counts.union(fallbacks)
        .groupBy("topic", "keyword")
        .agg(F.sum("count").alias("count"))
        .join(totals, "keyword")
        .join(sizes, "topic")
        .withColumns(
            {
                "is_typical": topic_share >= 2 * overall_share,
                "excess": topic_share - overall_share,
            }
        )
    )
    top_keywords = top_per_group(
        candidates, ["topic"], [desc("is_typical"), desc("excess"), "keyword"], top_n
    )
    sorted_keywords = sort_array(collect_list(struct("position", "keyword")))["keyword"]
    return top_keywords.groupBy("topic").agg(sorted_keywords.alias("topic_keywords"))
