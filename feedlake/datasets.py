"""Data models as lazy DataFrames over a directory of input tables, for jobs that run without a warehouse.

Going from staging to scored articles takes a single shuffle, on the link. Each DataFrame retains its upstream
columns, and Catalyst prunes those a report does not use, including the summary scores.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.models.deliveries import latest_articles, parse_deliveries
from feedlake.models.facts import (
    articles_to_events,
    derive_dimension_keys,
    enrich_events,
)
from feedlake.scoring.classifier import LinearClassifier
from feedlake.scoring.lexicon import LexiconScorer, ModifierScorer
from feedlake.sources.inputs import read_input, read_staging


def build_current_events(staging_df: DataFrame) -> DataFrame:
    """Build one event per link from its latest staged delivery."""
    return articles_to_events(derive_dimension_keys(latest_articles(staging_df)))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with their parsed fields and publication time."""
    return parse_deliveries(read_staging(spark, data_dir))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery for each link."""
    return latest_articles(read_staging(spark, data_dir))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load articles with their event, source and date keys."""
    return build_current_events(read_staging(spark, data_dir))


def load_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with their length features and publication hour."""
    return enrich_events(load_events(spark, data_dir))


def load_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load enriched events with lexicon scores for the title and summary."""
    return load_lexicon_scorer(spark, data_dir).score(
        load_enriched_events(spark, data_dir)
    )


def load_scored_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with title scores only, which gives headline reports a smaller query plan."""
    return load_lexicon_scorer(spark, data_dir).score_titles(
        load_events(spark, data_dir)
    )


def load_lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(read_input(spark, data_dir, "polarity_lexicon"))


def load_modifier_scorer(spark: SparkSession, data_dir: str) -> ModifierScorer:
    return ModifierScorer(read_input(spark, data_dir, "polarity_lexicon"))


def classifier(spark: SparkSession, data_dir: str) -> LinearClassifier:
    return LinearClassifier(read_input(spark, data_dir, "classifier_weights"))
