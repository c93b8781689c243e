"""Time-series analysis of tone per source. Tone is 1, 0 or -1 for a positive, neutral or negative headline.

Articles are pre-aggregated by source and day, so each source's window partition has at most one row per
calendar day, regardless of article volume.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    sqrt,
    try_multiply,
    unix_date,
    when,
)

from feedlake import datasets
from feedlake.functions.exact import clamp, square_fraction_sort_key, to_wide_decimal
from feedlake.functions.labels import title_tone
from feedlake.functions.timestamps import publication_date, utc_date
from feedlake.operators.ranking import first_per_group
from feedlake.sources.inputs import read_staging


def aggregate_daily_tone(scored: DataFrame, source_col: str = "source_id") -> DataFrame:
    """Compute the count (``articles``), summed ``tone`` and non-neutral count (``polar``) per source and ``date``."""
    article_tones = scored.select(
        source_col, publication_date().alias("date"), title_tone().alias("tone")
    )
    return article_tones.groupBy(source_col, "date").agg(
        count("*").alias("articles"),
        F.sum("tone").alias("tone"),
        F.sum(F.abs("tone")).alias("polar"),
    )


def rolling_source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's seven-day rolling mean tone and its change from the previous seven days."""
    return compute_rolling_weekly_tone(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def compute_rolling_weekly_tone(daily_tone: DataFrame) -> DataFrame:
    """Compute article-weighted rolling means. Windows span calendar days, including days with no articles."""
    current_window = _date_ordered_window("source_id").rangeBetween(-6, 0)
    previous_window = _date_ordered_window("source_id").rangeBetween(-13, -7)
    return daily_tone.select(
        "source_id",
        "date",
        col("articles").alias("day_count"),
        F.sum("articles").over(current_window).alias("week_count"),
        (
            F.sum("tone").over(current_window) / F.sum("articles").over(current_window)
        ).alias("week_net"),
        (
            F.sum("tone").over(previous_window)
            / F.sum("articles").over(previous_window)
        ).alias("previous_net"),
    ).withColumn("net_change", col("week_net") - col("previous_net"))


def sentiment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes and drops in tone against a trailing two-week baseline, overall and per source."""
    return detect_anomalies(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def detect_anomalies(
    daily_tone: DataFrame,
    baseline_days: int = 14,
    min_articles: int = 5,
    min_baseline_articles: int = 20,
    z_threshold: int = 3,
) -> DataFrame:
    """Z-test each day's mean tone against its baseline. Omit days with too few articles or zero baseline variance."""
    measures = ("articles", "tone", "polar")
    baseline_window = _date_ordered_window("scope").rangeBetween(-baseline_days, -1)
    daily_by_scope = (
        daily_tone.withColumn(
            "scope", explode(array_compact(array(lit("all"), "source_id")))
        )
        .groupBy("scope", "date")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            {
                f"base_{measure}": F.sum(measure).over(baseline_window)
                for measure in measures
            }
        )
    )
    article_count, tone, baseline_count, baseline_tone = map(
        col, ("articles", "tone", "base_articles", "base_tone")
    )

    # z = scaled_deviation / sqrt(scaled_variance). Both are integers, so the threshold check is exact. A deviation
    # whose square overflows 38 digits is far beyond any threshold.
    scaled_deviation = (
        to_wide_decimal(tone) * baseline_count
        - to_wide_decimal(baseline_tone) * article_count
    )
    scaled_variance = (
        to_wide_decimal(col("base_polar")) * baseline_count
        - to_wide_decimal(baseline_tone) * baseline_tone
    ) * article_count
    is_within_threshold = (
        try_multiply(scaled_deviation, scaled_deviation)
        < scaled_variance * z_threshold**2
    )
    return daily_by_scope.filter(
        (article_count >= min_articles)
        & (baseline_count >= min_baseline_articles)
        & (scaled_variance > 0)
    ).select(
        "scope",
        "date",
        article_count.alias("article_count"),
        (tone / article_count).alias("net_sentiment"),
        baseline_count.alias("baseline_count"),
        (baseline_tone / baseline_count).alias("baseline_net"),
        (scaled_deviation.cast("double") / sqrt(scaled_variance)).alias("z"),
        when(is_within_threshold, "none")
        .when(scaled_deviation > 0, "spike")
        .otherwise("drop")
        .alias("flag"),
    )


def source_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in each source's tone."""
    return detect_change_points(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def detect_change_points(daily_tone: DataFrame, min_articles: int = 10) -> DataFrame:
    """Find the split date that explains the most variance in each source's tone, breaking ties by earliest date."""
    preceding_window = _date_ordered_window("source_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    source_window = Window.partitionBy("source_id")
    before_count, after_count, tone_before, tone_after = map(
        col, ("before_count", "after_count", "tone_before", "tone_after")
    )
    splits = (
        daily_tone.filter(col("source_id").isNotNull())
        .withColumns(
            {
                "before_count": F.sum("articles").over(preceding_window),
                "tone_before": F.sum("tone").over(preceding_window),
            }
        )
        .withColumn("after_count", F.sum("articles").over(source_window) - before_count)
        .withColumn("tone_after", F.sum("tone").over(source_window) - tone_before)
        .filter((before_count >= min_articles) & (after_count >= min_articles))
    )
    scaled_mean_diff = (
        to_wide_decimal(tone_after) * before_count
        - to_wide_decimal(tone_before) * after_count
    )
    count_product = to_wide_decimal(before_count) * after_count
    strength = (
        F.pow(scaled_mean_diff, 2)
        / count_product.cast("double")
        / (before_count + after_count)
    )
    splits = splits.withColumn(
        "exact_strength", square_fraction_sort_key(scaled_mean_diff, count_product)
    )
    return first_per_group(
        splits, ["source_id"], [desc("exact_strength"), "date"]
    ).select(
        "source_id",
        col("date").alias("shift_date"),
        before_count,
        after_count,
        (tone_before / before_count).alias("before_net"),
        (tone_after / after_count).alias("after_net"),
        strength.alias("strength"),
    )


def smoothed_source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's exponentially smoothed tone, with weights that decay per calendar day."""
    return apply_exponential_smoothing(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def apply_exponential_smoothing(
    daily_tone: DataFrame, daily_decay: float = 0.8
) -> DataFrame:
    """Compute an exponential moving average of daily mean tone, decaying by ``daily_decay`` per elapsed day.

    The recurrence is unrolled into a running sum, with each input scaled by the inverse decay since a fixed
    origin. The origin resets for each block of days (``era``) so the scale factor cannot overflow a double.
    Each block carries over only the previous block, since older weights have decayed below 1e-200.
    """
    if not 0 < daily_decay < 1:
        raise ValueError("daily_decay must lie between 0 and 1")
    block_days = math.ceil(-200 / math.log10(daily_decay))
    epoch_day = unix_date("date")
    net_sentiment = col("tone") / col("articles")
    day_in_block = pmod(epoch_day, lit(block_days))
    decay_factor = coalesce(
        F.pow(
            daily_decay,
            epoch_day - lag(epoch_day).over(_date_ordered_window("source_id")),
        ),
        lit(0.0),
    )
    scaled_inputs = daily_tone.withColumns(
        {
            "era": floor(epoch_day / block_days),
            "input": (1 - decay_factor)
            * net_sentiment
            / F.pow(daily_decay, day_in_block),
        }
    )
    running_sum = F.sum("input").over(_date_ordered_window("source_id", "era"))
    previous_block_sum = F.sum("input").over(
        Window.partitionBy("source_id").orderBy("era").rangeBetween(-1, -1)
    )
    smoothed = (
        running_sum + coalesce(previous_block_sum, lit(0.0)) * daily_decay**block_days
    ) * F.pow(daily_decay, day_in_block)
    return scaled_inputs.withColumn("smoothed", smoothed).select(
        "source_id",
        "date",
        col("articles").alias("article_count"),
        net_sentiment.alias("net_sentiment"),
        clamp(col("smoothed"), 1.0).alias("smoothed"),
    )


def forecast_source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's tone for the next week from the four weeks ending on the latest load date."""
    latest_load_date = (
        read_staging(spark, data_dir).agg(utc_date(F.max("load_timestamp"))).first()[0]
    )
    return forecast_tone(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir)),
        lit(latest_load_date).cast("date"),
    )


def forecast_tone(
    daily_tone: DataFrame,
    as_of_date: Column,
    history_days: int = 28,
    horizon_days: int = 7,
    min_articles: int = 10,
) -> DataFrame:
    """Fit a least-squares line per source, with one observation per article, and extrapolate past ``as_of_date``."""
    day_offset = datediff("date", as_of_date)
    regression_sums = (
        daily_tone.filter(
            col("source_id").isNotNull() & day_offset.between(1 - history_days, 0)
        )
        .groupBy("source_id")
        .agg(
            F.sum("articles").alias("article_count"),
            F.sum(col("articles") * day_offset).alias("x"),
            F.sum(col("articles") * day_offset * day_offset).alias("xx"),
            F.sum("tone").alias("y"),
            F.sum(col("tone") * day_offset).alias("xy"),
        )
    )
    article_count = col("article_count")
    variance = to_wide_decimal(article_count) * col("xx") - to_wide_decimal(
        col("x")
    ) * col("x")
    covariance = to_wide_decimal(article_count) * col("xy") - to_wide_decimal(
        col("x")
    ) * col("y")
    forecast = col("y") / article_count + col("slope") * (
        col("ahead") - col("x") / article_count
    )
    return (
        regression_sums.filter((article_count >= min_articles) & (variance > 0))
        .withColumn("slope", covariance.cast("double") / variance.cast("double"))
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "source_id",
            date_add(as_of_date, "ahead").alias("forecast_date"),
            article_count,
            "slope",
            clamp(forecast, 1.0).alias("forecast_net"),
        )
    )


def _date_ordered_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(unix_date("date"))
