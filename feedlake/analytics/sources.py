"""Comparisons between sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    floor,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from feedlake import datasets
from feedlake.analytics.trends import aggregate_daily_tone
from feedlake.functions.exact import fraction_sort_key, percent
from feedlake.functions.labels import title_tone, tone
from feedlake.functions.timestamps import publication_date
from feedlake.operators.filters import filter_without_pushdown
from feedlake.operators.ordered import with_preceding_sum
from feedlake.session import materialize


def source_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by net headline sentiment, and include volume and engagement metrics."""
    return build_source_leaderboard(datasets.load_scored_events(spark, data_dir))


def build_source_leaderboard(scored: DataFrame, min_articles: int = 20) -> DataFrame:
    """Return one row per non-null source, ranking those with at least ``min_articles``. Ties follow SQL ``RANK``.

    Ranks come from a blockwise prefix sum of source counts, which avoids a single-partition sort.
    """
    article_count = col("article_count")
    source_stats = materialize(
        scored.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("article_count"),
            count_distinct(publication_date()).alias("active_days"),
            F.sum(title_tone()).alias("tone"),
            avg(col("engagement_score").cast("double")).alias("mean_engagement"),
        )
        .withColumn(
            "standing",
            when(
                article_count >= min_articles,
                fraction_sort_key(-col("tone"), article_count),
            ),
        )
    )
    sort_key_counts = (
        source_stats.filter(col("standing").isNotNull()).groupBy("standing").count()
    )
    block_key = struct("standing.place_0", floor(col("standing.place_1") / 10**15))
    ranks = with_preceding_sum(sort_key_counts, [], block_key, "standing", "count")
    return source_stats.join(ranks, "standing", "left").select(
        "source",
        article_count,
        percent(article_count, source_stats.agg(F.sum(article_count)).scalar()).alias(
            "share_pct"
        ),
        "active_days",
        (col("tone") / article_count).alias("net_sentiment"),
        "mean_engagement",
        (col("below") + 1).cast("int").alias("sentiment_rank"),
    )


def headline_tone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much more positive or negative each source's headlines are than their summaries."""
    return compare_title_and_summary_tone(datasets.load_scored_events(spark, data_dir))


def compare_title_and_summary_tone(scored: DataFrame) -> DataFrame:
    """Compare title and summary labels and scores per source, for articles that have both fields."""
    articles = filter_without_pushdown(
        scored, col("title").isNotNull() & col("summary").isNotNull()
    ).select(
        "source",
        (title_tone() - tone(col("summary_sentiment_label"))).alias("steps"),
        (col("title_sentiment_score") - col("summary_sentiment_score")).alias("gap"),
    )
    tone_diff = col("steps")
    return articles.groupBy("source").agg(
        count("*").alias("article_count"),
        count_if(tone_diff == 0).alias("agree_count"),
        count_if(tone_diff > 0).alias("rosier_count"),
        count_if(tone_diff < 0).alias("darker_count"),
        count_if(F.abs(tone_diff) == 2).alias("opposite_count"),
        avg("gap").alias("mean_gap"),
    )


def source_mood_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations of daily sentiment for the top 50 sources by article count."""
    return compute_tone_correlations(datasets.load_scored_titles(spark, data_dir))


def compute_tone_correlations(
    scored: DataFrame, max_sources: int = 50, min_days: int = 10
) -> DataFrame:
    """Compute Pearson correlations of daily mean tone between the top sources; null if either series is constant.

    Each side of the self-join has at most ``max_sources`` rows per date, regardless of article volume.
    """
    daily_tone = materialize(
        aggregate_daily_tone(scored.filter(col("source").isNotNull()), "source")
    )
    source_volumes = daily_tone.groupBy("source").agg(F.sum("articles").alias("size"))
    top_sources = source_volumes.orderBy(desc("size"), "source").limit(max_sources)
    daily_means = daily_tone.join(
        broadcast(top_sources), "source", "left_semi"
    ).withColumn("mood", col("tone") / col("articles"))
    left, right = (
        daily_means.select(
            "date", col("source").alias(f"source_{side}"), col("mood").alias(side)
        )
        for side in "ab"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right, "date")
        .filter(col("source_a") < col("source_b"))
        .groupBy("source_a", "source_b")
        .agg(
            count("*").alias("shared_days"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(col("shared_days") >= min_days)
    )
