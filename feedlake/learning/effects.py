"""Additive model of headline tone: global mean + source effect + day effect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from feedlake import datasets
from feedlake.analytics.trends import aggregate_daily_tone
from feedlake.session import cached, materialize


def source_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of source and publication day on headline tone, each controlling for the other."""
    return fit_effects(
        aggregate_daily_tone(datasets.load_scored_titles(spark, data_dir))
    )


def fit_effects(
    daily_df: DataFrame, iterations: int = 10, shrinkage: int = 10
) -> DataFrame:
    """Fit source and day effects by backfitting, shrinking each toward 0 with a pseudo-count of ``shrinkage`` articles.

    The source-day aggregates are cached and partitioned by source, so each iteration shuffles only partial sums by day.
    """
    partitioned_df = (
        daily_df.filter("source_id IS NOT NULL")
        .repartition("source_id")
        .sortWithinPartitions("source_id")
    )
    with cached(partitioned_df) as source_daily_df:
        mean_tone = (
            source_daily_df.agg(F.sum("tone") / F.sum("articles")).first()[0] or 0.0
        )

        def sum_residuals(effect_column: str) -> Column:
            return F.sum(
                col("tone") - col("articles") * (mean_tone + col(effect_column))
            )

        window = Window.partitionBy("source_id")
        source_effect = sum_residuals("day_effect").over(window) / (
            F.sum("articles").over(window) + shrinkage
        )
        day_effect = sum_residuals("source_effect") / (F.sum("articles") + shrinkage)

        with_day_effect_df = source_daily_df.withColumn("day_effect", lit(0.0))
        for _ in range(iterations):
            with_source_effect_df = with_day_effect_df.withColumn(
                "source_effect", source_effect
            ).drop("day_effect")
            day_effects_df = materialize(
                with_source_effect_df.groupBy("date").agg(
                    day_effect.alias("day_effect")
                )
            )
            with_day_effect_df = source_daily_df.join(day_effects_df, "date", "left")
        return materialize(
            _summarize_effects(
                with_source_effect_df.join(day_effects_df, "date", "left")
            )
        )


def _summarize_effects(effects_df: DataFrame) -> DataFrame:
    unpivot = "stack(2, 'source', source_id, source_effect, 'day', string(date), day_effect) AS (kind, name, effect)"
    return (
        effects_df.selectExpr("articles", "tone", unpivot)
        .groupBy("kind", "name")
        .agg(
            F.sum("articles").alias("article_count"),
            (F.sum("tone") / F.sum("articles")).alias("raw_net"),
            first("effect").alias("effect"),
        )
    )
