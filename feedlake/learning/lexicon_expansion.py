"""Infer polarities for words missing from the lexicon using keyword co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake import datasets
from feedlake.analytics.keywords import with_keywords
from feedlake.functions.text import full_text
from feedlake.learning.keyword_matrix import KeywordMatrix
from feedlake.session import materialize
from feedlake.sources.inputs import read_input


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for unlabeled keywords by label propagation over the article-keyword graph."""
    seed_df = read_input(spark, data_dir, "polarity_lexicon")
    stop_words_df = read_input(spark, data_dir, "stop_words")
    return propagate_polarity(
        datasets.articles(spark, data_dir), seed_df, stop_words_df
    )


def propagate_polarity(
    articles_df: DataFrame,
    seed_df: DataFrame,
    stop_words_df: DataFrame,
    iterations: int = 10,
    min_articles: int = 5,
) -> DataFrame:
    """Propagate seed lexicon polarities by alternately averaging per article and per unlabeled keyword.

    Values are materialized after each iteration, and Spark chooses a broadcast or shuffle join based on their size.
    """
    matrix = KeywordMatrix(with_keywords(articles_df, full_text(), stop_words_df))
    labeled_df = seed_df.filter("polarity IS NOT NULL").selectExpr(
        "word AS keyword", "double(polarity) AS value"
    )
    values_df = labeled_df
    for _ in range(iterations):
        totals_df = matrix.pass_through_articles(values_df, average=True).join(
            labeled_df, "keyword", "left_anti"
        )
        inferred_df = materialize(
            totals_df.selectExpr(
                "keyword", "article_count", "total / article_count AS polarity"
            )
        )
        values_df = labeled_df.union(inferred_df.select("keyword", "polarity"))
    return inferred_df.filter(col("article_count") >= min_articles)
