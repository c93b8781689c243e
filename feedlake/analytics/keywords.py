"""Keyword reports. A keyword is a lowercased token of three or more ASCII letters that is not a stop word."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    datediff,
    explode,
    lag,
    lit,
    when,
    zip_with,
)

from feedlake import datasets
from feedlake.functions.exact import fraction_sort_key, to_wide_decimal
from feedlake.functions.labels import label_counts, summed_label_counts, title_label
from feedlake.functions.text import full_text, tokens
from feedlake.functions.timestamps import publication_date, week_start
from feedlake.operators.ranking import top_per_group
from feedlake.operators.word_lookup import WordLookup
from feedlake.session import materialize
from feedlake.sources.inputs import read_input

MIN_KEYWORD_LETTERS = 3


def with_keywords(
    articles: DataFrame, text_col: Column | str, stop_words: DataFrame
) -> DataFrame:
    """Add a ``keywords`` array of the distinct keywords in ``text_col``, empty if there are none."""
    stop_word_lookup = WordLookup(stop_words.select("word", lit(True).alias("value")))
    tokenized = articles.withColumn(
        "_words", array_distinct(tokens(text_col, MIN_KEYWORD_LETTERS))
    )
    keywords = array_compact(
        zip_with(
            "_words",
            "_stops",
            lambda word, is_stop_word: when(is_stop_word.isNull(), word),
        )
    )
    flagged = stop_word_lookup.attach(tokenized, "_stops", col("_words"))
    return flagged.select(*articles.columns, keywords.alias("keywords"))


def explode_keywords(
    articles: DataFrame,
    text_col: Column | str,
    stop_words: DataFrame,
    repeats: bool = False,
) -> DataFrame:
    """Return one row per article and distinct ``keyword``, or one row per occurrence if ``repeats`` is set."""
    words = tokens(text_col, MIN_KEYWORD_LETTERS)
    exploded = articles.withColumn(
        "keyword", explode(words if repeats else array_distinct(words))
    )
    return exploded.join(
        stop_words.select(col("word").alias("keyword")), "keyword", "left_anti"
    )


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline sentiment over the articles that mention each keyword."""
    return count_labels_by_keyword(
        datasets.load_scored_titles(spark, data_dir),
        read_input(spark, data_dir, "stop_words"),
    )


def count_labels_by_keyword(
    scored: DataFrame, stop_words: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Count labels per keyword. Pre-aggregating by keyword and source reduces skew and yields the source count."""
    return (
        explode_keywords(scored, full_text(), stop_words)
        .groupBy("keyword", "source_id")
        .agg(*label_counts(title_label()))
        .groupBy("keyword")
        .agg(*summed_label_counts(), count("source_id").alias("source_count"))
        .filter(col("total_count") >= min_articles)
        .withColumn(
            "net_sentiment",
            (col("positive_count") - col("negative_count")) / col("total_count"),
        )
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing headline keywords of each week."""
    return find_trending_keywords(
        datasets.articles(spark, data_dir), read_input(spark, data_dir, "stop_words")
    )


def find_trending_keywords(
    articles: DataFrame, stop_words: DataFrame, top_k: int = 10, min_articles: int = 3
) -> DataFrame:
    """Rank keywords by week-over-week title count ratio. Add-one smoothing keeps the ratio finite for new keywords."""
    keyword_window = Window.partitionBy("keyword").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(keyword_window)) == 7
    )
    current_count = col("article_count")
    previous_count = col("previous_count")
    growing_keywords = (
        explode_keywords(
            articles.withColumn("week_start", week_start(publication_date())),
            "title",
            stop_words,
        )
        .groupBy("keyword", "week_start")
        .agg(count("*").alias("article_count"))
        .withColumn(
            "previous_count",
            when(
                is_consecutive_week, lag(current_count).over(keyword_window)
            ).otherwise(0),
        )
        .filter((current_count >= min_articles) & (current_count > previous_count))
    )
    order_by = [
        fraction_sort_key(current_count + 1, previous_count + 1).desc(),
        current_count.desc(),
        "keyword",
    ]
    return top_per_group(growing_keywords, ["week_start"], order_by, top_k).select(
        "week_start",
        "position",
        "keyword",
        current_count,
        previous_count,
        ((current_count + 1) / (previous_count + 1)).alias("growth"),
    )


def source_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive keywords of each source."""
    return signatures(
        datasets.articles(spark, data_dir), read_input(spark, data_dir, "stop_words")
    )


def signatures(
    articles: DataFrame, stop_words: DataFrame, top_k: int = 10, min_articles: int = 2
) -> DataFrame:
    """Rank keywords per source by article count, weighted by the source's share of all articles with the keyword."""
    source_count = col("source_count")
    overall_count = col("overall_count")
    counts = materialize(
        explode_keywords(articles, full_text(), stop_words)
        .groupBy("source", "keyword")
        .agg(count("*").alias("source_count"))
    )
    totals = counts.groupBy("keyword").agg(F.sum(source_count).alias("overall_count"))
    candidates = counts.filter(
        col("source").isNotNull() & (source_count >= min_articles)
    ).join(materialize(totals), "keyword")
    order_by = [
        fraction_sort_key(
            to_wide_decimal(source_count) * source_count, overall_count
        ).desc(),
        "keyword",
    ]
    return top_per_group(candidates, ["source"], order_by, top_k).select(
        "source",
        "position",
        "keyword",
        source_count,
        overall_count,
        (F.pow(source_count, 2) / overall_count).alias("weight"),
    )
