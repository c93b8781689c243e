"""Topic discovery by clustering article embeddings, with weekly trends in topic share."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    least,
    lit,
    trim,
    try_divide,
    unix_date,
)

from feedlake import datasets
from feedlake.analytics.keywords import MIN_KEYWORD_LETTERS
from feedlake.functions.exact import percent
from feedlake.functions.text import full_text, tokens
from feedlake.functions.timestamps import publication_date, week_start
from feedlake.learning.topics import extract_topic_keywords
from feedlake.learning.training import build_kmeans, save_model
from feedlake.operators.filters import filter_without_pushdown
from feedlake.scoring.neural import LanguageModel
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.table import Table

SEMANTIC_TOPICS_SCHEMA = {
    "event_id": "string",
    "week_start": "date",
    "topic": "int",
    "keywords": "array<string>",
}


def discover_topics_by_meaning(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    topic_count: int = 20,
) -> DataFrame:
    """Cluster articles by their language model embeddings and report each topic's weekly share.

    The clustering model is saved under ``models`` in the output directory, next to a table of topic assignments.
    """
    output_path = resolve_output_folder(spark, output_dir)
    embeddings_df = materialize(
        embed_articles(
            datasets.load_events(spark, data_dir), LanguageModel(spark, model_dir)
        )
    )
    table = Table(spark, f"{output_path}/semantic_topics", SEMANTIC_TOPICS_SCHEMA)
    if embeddings_df.isEmpty():
        table.replace(embeddings_df.withColumn("topic", lit(None)))
    else:
        vectors_df = embeddings_df.withColumn(
            "embedding", array_to_vector(col("embedding"))
        )
        model = fit_clusters(vectors_df, topic_count)
        save_model(model, output_path, "semantic-topics")
        table.replace(
            model.transform(vectors_df).withColumn("topic", col("prediction") + 1)
        )
    return compute_weekly_topic_shares(table.read()).join(
        broadcast(extract_topic_keywords(table.read())), "topic", "left"
    )


def embed_articles(articles_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute an ``embedding`` for each non-empty article and extract title keywords for labeling topics."""
    return filter_without_pushdown(articles_df, trim(full_text()) != "").select(
        "event_id",
        week_start(publication_date()).alias("week_start"),
        array_distinct(tokens("title", MIN_KEYWORD_LETTERS)).alias("keywords"),
        model.vectors(full_text()).alias("embedding"),
    )


def fit_clusters(vectors_df: DataFrame, topic_count: int) -> PipelineModel:
    """L2-normalize the ``embedding`` vectors and fit k-means to them."""
    stages = [
        Normalizer(inputCol="embedding", outputCol="features"),
        build_kmeans(topic_count),
    ]
    return Pipeline(stages=stages).fit(vectors_df)


def compute_weekly_topic_shares(
    assignments_df: DataFrame,
    baseline_weeks: int = 4,
    min_growth: float = 1.5,
    min_articles: int = 10,
) -> DataFrame:
    """Compute each topic's weekly article count and share, plus its baseline share over the preceding weeks.

    A topic is emerging if its share is at least ``min_growth`` times its baseline share, and both its weekly count
    and the baseline total across all topics are at least ``min_articles``.
    The windows run over counts aggregated by topic and week, so their size does not grow with article volume.
    """
    article_count = col("article_count")
    week_window = Window.orderBy(unix_date("week_start"))
    baseline_window = week_window.rangeBetween(-7 * baseline_weeks, -1)
    counts_df = (
        assignments_df.groupBy("topic", "week_start")
        .agg(count("*").alias("article_count"))
        .withColumn(
            "own_before",
            F.sum(article_count).over(baseline_window.partitionBy("topic")),
        )
        .withColumn("all_before", F.sum(article_count).over(baseline_window))
        .withColumn(
            "all_now", F.sum(article_count).over(week_window.rangeBetween(0, 0))
        )
        .fillna(0, ["own_before", "all_before"])
    )
    meets_min_growth = article_count / col("all_now") >= min_growth * try_divide(
        "own_before", "all_before"
    )
    return counts_df.select(
        "topic",
        "week_start",
        article_count,
        percent(article_count, "all_now").alias("share_pct"),
        percent(col("own_before"), "all_before").alias("baseline_share_pct"),
        ((least(article_count, "all_before") >= min_articles) & meets_min_growth).alias(
            "is_emerging"
        ),
    )
