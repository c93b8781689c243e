"""Reports on individual articles and their headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    floor,
    size,
    struct,
    when,
)

from feedlake import datasets
from feedlake.functions.labels import (
    label_counts,
    summed_label_counts,
    title_label,
    title_tone,
    with_label_shares,
)
from feedlake.functions.text import tokens
from feedlake.functions.timestamps import publication_date, whole_seconds_between
from feedlake.operators.filters import filter_without_pushdown
from feedlake.operators.ordered import with_preceding_sum
from feedlake.operators.ranking import top_per_group
from feedlake.scoring.lexicon import LexiconScorer


def strongest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and the five most negative headlines of each day."""
    return get_top_headlines_per_day(
        datasets.load_events(spark, data_dir),
        datasets.load_lexicon_scorer(spark, data_dir),
    )


def get_top_headlines_per_day(
    events: DataFrame, scorer: LexiconScorer, top_k: int = 5
) -> DataFrame:
    """Rank headlines per day and label by title score, then summary score. Neutral titles skip summary scoring."""
    polarity = title_tone()
    non_neutral = scorer.score(
        filter_without_pushdown(scorer.score_titles(events), polarity != 0),
        ("summary",),
    )
    order_by = [
        (polarity * col(f"{col_name}_sentiment_score")).desc()
        for col_name in ("title", "summary")
    ]
    labelled = non_neutral.withColumns(
        {"date": publication_date(), "label": title_label()}
    )
    return top_per_group(
        labelled, ["date", "label"], [*order_by, "event_id"], top_k
    ).select(
        "date",
        "label",
        "position",
        "event_id",
        "source_id",
        "title",
        "title_sentiment_score",
    )


def shared_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines published by multiple sources, with the first source and the publication time span."""
    return find_shared_stories(
        datasets.articles(spark, data_dir),
        datasets.load_lexicon_scorer(spark, data_dir),
    )


def find_shared_stories(
    articles: DataFrame, scorer: LexiconScorer, min_words: int = 4
) -> DataFrame:
    """Group articles by tokenized title. Identical tokens give identical scores, so each group is scored once."""
    first_publication = F.min(struct("first_published", "source"))
    stories = (
        articles.filter(col("source").isNotNull())
        .groupBy(array_join(tokens("title"), " ").alias("headline"), "source")
        .agg(
            count("*").alias("articles"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .groupBy("headline")
        .agg(
            F.sum("articles").alias("article_count"),
            count("*").alias("source_count"),
            first_publication["first_published"].alias("first_published"),
            first_publication["source"].alias("first_source"),
            whole_seconds_between(
                first_publication["first_published"], F.max("last_published")
            ).alias("spread_seconds"),
        )
    )
    stories = filter_without_pushdown(
        stories, (col("source_count") > 1) & (size(tokens("headline")) >= min_words)
    )
    scored = scorer.score(stories, ("headline",))
    return scored.select(
        *stories.columns, col("headline_sentiment_label").alias("label")
    )


def sentiment_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the summary labels of short and long articles, by exact deciles of the engagement score."""
    return compute_engagement_deciles(datasets.load_scored_events(spark, data_dir))


def compute_engagement_deciles(scored: DataFrame) -> DataFrame:
    """Compute deciles from a score histogram, so ties fall in the same decile. Null scores go to decile 0."""
    score = col("engagement_score")
    histogram = scored.groupBy(score, score.isNotNull().alias("is_scored")).agg(
        *label_counts(col("summary_sentiment_label"))
    )
    cumulative = with_preceding_sum(
        histogram, ["is_scored"], floor(score), "engagement_score", "total_count"
    )
    decile = when(col("is_scored"), expr("int(10 * below div total) + 1")).otherwise(0)
    deciles = cumulative.groupBy(decile.alias("decile")).agg(
        F.min(score).alias("min_engagement"),
        F.max(score).alias("max_engagement"),
        *summed_label_counts(),
    )
    return with_label_shares(deciles)
