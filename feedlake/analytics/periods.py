"""Sentiment by calendar period, weekday and hour, in each publisher's local time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    dayofweek,
    explode,
    hour,
    lit,
    map_from_arrays,
    quarter,
    substring,
    trunc,
    when,
)

from feedlake import datasets
from feedlake.functions.exact import percent
from feedlake.functions.labels import (
    label_counts,
    summed_label_counts,
    title_label,
    title_tone,
    sum_or_zero,
    with_label_shares,
)
from feedlake.functions.timestamps import is_weekend, year_month, publication_date
from feedlake.scoring.classifier import predict


def sentiment_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headline label counts by month, quarter, year and overall, per source and across all sources."""
    return build_calendar_rollup(datasets.load_scored_titles(spark, data_dir))


def build_calendar_rollup(scored: DataFrame) -> DataFrame:
    """Aggregate articles once by source and month, then derive all eight rollup levels from those counts."""
    month_start = trunc(publication_date(), "month").alias("month")
    monthly_counts = scored.groupBy("source", month_start).agg(
        *label_counts(title_label())
    )
    year = substring(year_month(col("month")), 1, 4)
    periods = {
        "all": lit("all"),
        "year": year,
        "quarter": concat_ws("-Q", year, quarter("month")),
        "month": year_month(col("month")),
    }
    period_by_level = map_from_arrays(lit(list(periods)), array(*periods.values()))
    totals = (
        monthly_counts.select(
            "*", explode(period_by_level).alias("period_level", "period")
        )
        .withColumn("all_sources", explode(lit([False, True])))
        .withColumn("source", when(~col("all_sources"), col("source")))
        .groupBy("period_level", "period", "all_sources", "source")
        .agg(*summed_label_counts())
    )
    return with_label_shares(totals)


def publishing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article volume and net sentiment for every combination of weekday and hour."""
    return build_hourly_heatmap(datasets.load_scored_titles(spark, data_dir))


def build_hourly_heatmap(scored: DataFrame) -> DataFrame:
    """Return a row for each of the 168 hours of the week. Mean tone is null for hours with no articles."""
    time_keys = [
        dayofweek(publication_date()).alias("day_of_week"),
        hour("published_local").alias("published_hour"),
    ]
    hourly_by_source = scored.groupBy(*time_keys, "source_id").agg(
        count("*").alias("articles"), F.sum(title_tone()).alias("tone")
    )
    empty_grid = scored.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS day_of_week", "int(id % 24) AS published_hour"
    )
    return (
        hourly_by_source.unionByName(empty_grid, allowMissingColumns=True)
        .groupBy(
            "day_of_week",
            "published_hour",
            is_weekend(col("day_of_week")).alias("is_weekend"),
        )
        .agg(
            sum_or_zero("articles").alias("article_count"),
            count("source_id").alias("source_count"),
            (F.sum("tone") / F.sum("articles")).alias("net_sentiment"),
        )
    )


def predicted_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily share and mean confidence of each predicted label."""
    return compute_daily_prediction_shares(
        predict(
            datasets.articles(spark, data_dir), datasets.classifier(spark, data_dir)
        )
    )


def compute_daily_prediction_shares(
    predictions: DataFrame, confidence_threshold: float = 0.9
) -> DataFrame:
    """Aggregate predictions into one row per date and class predicted on that date."""
    article_count = count("*")
    return predictions.groupBy(
        publication_date().alias("date"), "predicted_sentiment"
    ).agg(
        article_count.alias("article_count"),
        percent(
            article_count,
            F.sum(article_count).over(Window.partitionBy(publication_date())),
        ).alias("pct"),
        avg("confidence").alias("mean_confidence"),
        count_if(col("confidence") >= confidence_threshold).alias("confident_count"),
    )
