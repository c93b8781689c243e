"""Volume and sentiment of the topics on a manually maintained watchlist of words and phrases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    size,
    struct,
    transform,
)

from feedlake import datasets
from feedlake.functions.exact import percent
from feedlake.functions.labels import label_counts, title_label
from feedlake.functions.text import tokens
from feedlake.functions.timestamps import publication_date, week_start
from feedlake.operators.word_lookup import WordLookup
from feedlake.sources.inputs import read_input


def watched_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each watched topic's weekly headline label counts and its share of that week's articles."""
    return aggregate_topics_by_week(
        datasets.load_scored_titles(spark, data_dir),
        read_input(spark, data_dir, "watch_terms"),
    )


def with_watched_topics(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Add a ``topics`` array of the topics with a term that matches consecutive tokens in the title or summary.

    Terms are indexed by their first word, so a phrase is compared only at positions where that word occurs.
    """
    phrases = terms.select("topic", tokens("term").alias("phrase")).filter(
        "topic IS NOT NULL AND size(phrase) > 0"
    )
    phrases_by_first_word = phrases.groupBy(col("phrase")[0].alias("word")).agg(
        collect_set(struct("phrase", "topic")).alias("value")
    )

    def match_topics(candidates: Column, index: Column) -> Column:
        return F.filter(
            candidates,
            lambda term: F.slice("_words", index + 1, size(term.phrase)) == term.phrase,
        ).topic

    # Phrases never contain an empty token, so this separator prevents matches spanning the title and summary.
    tokenized = articles.withColumn(
        "_words", concat(tokens("title"), lit([""]), tokens("summary"))
    )
    topics = array_distinct(
        flatten(array_compact(transform("_candidates", match_topics)))
    )
    with_candidates = WordLookup(phrases_by_first_word).attach(
        tokenized, "_candidates", col("_words")
    )
    return with_candidates.select(*articles.columns, topics.alias("topics"))


def aggregate_topics_by_week(scored: DataFrame, terms: DataFrame) -> DataFrame:
    """Count labels per topic and week. A null topic added to every article yields weekly totals in the same pass."""
    counts = (
        with_watched_topics(scored, terms)
        .withColumn("topic", explode(array_append("topics", lit(None).cast("string"))))
        .groupBy("topic", week_start(publication_date()).alias("week_start"))
        .agg(*label_counts(title_label()))
    )
    week_total = F.max("total_count").over(Window.partitionBy("week_start"))
    return counts.withColumn(
        "share_pct", percent(col("total_count"), week_total)
    ).filter(col("topic").isNotNull())
