"""Attribution of week-over-week changes in overall tone to sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from feedlake import datasets
from feedlake.analytics.trends import aggregate_daily_tone
from feedlake.functions.timestamps import week_start
from feedlake.session import materialize


def sentiment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in overall tone into per-source tone and mix (article share) effects."""
    return compute_weekly_tone_effects(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def compute_weekly_tone_effects(daily_tone: DataFrame) -> DataFrame:
    """Compute ``tone_effect`` and ``mix_effect`` per source for each non-empty week that follows a non-empty week.

    A source missing from either week has only a mix effect. A week's effects sum to its overall change.
    """
    # Emit each day twice: as current values for its own week and as previous values for the next week.
    stack_expr = (
        "stack(2, week, articles, tone, 0L, 0L, week + 7, 0L, 0L, articles, tone)"
    )
    measures = ["article_count", "tone", "previous_count", "previous_tone"]
    daily_with_week = daily_tone.withColumn("week", week_start(col("date")))
    source_totals = materialize(
        daily_with_week.select(
            "source_id", expr(stack_expr).alias("week_start", *measures)
        )
        .groupBy("week_start", "source_id")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    weekly_totals = source_totals.groupBy("week_start").agg(
        *(F.sum(measure).alias(f"all_{measure}") for measure in measures)
    )
    mean = try_divide("tone", "article_count")
    previous_mean = try_divide("previous_tone", "previous_count")
    mean, previous_mean = coalesce(mean, previous_mean), coalesce(previous_mean, mean)
    share, previous_share = (
        col(count_col) / col(f"all_{count_col}")
        for count_col in ("article_count", "previous_count")
    )
    previous_deviation = previous_mean - col("all_previous_tone") / col(
        "all_previous_count"
    )
    return source_totals.join(
        weekly_totals.filter("all_article_count > 0 AND all_previous_count > 0"),
        "week_start",
    ).select(
        "week_start",
        "source_id",
        "article_count",
        "previous_count",
        (share * (mean - previous_mean)).alias("tone_effect"),
        ((share - previous_share) * previous_deviation).alias("mix_effect"),
    )
