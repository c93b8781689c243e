"""Jobs that score the enriched articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from feedlake import datasets
from feedlake.functions.labels import title_label
from feedlake.functions.text import full_text, tokenize_for_model
from feedlake.plans.warehouse import Warehouse
from feedlake.schemas import CLASSIFIER_INPUT_SCHEMA, SCORES_SCHEMA
from feedlake.scoring.classifier import Classifier, predict
from feedlake.scoring.neural import LanguageModel, NeuralClassifier
from feedlake.session import resolve_output_folder

# Default number of articles to sample when inference is expensive.
SAMPLE_SIZE = 5_000


def score_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and label each article's title and summary separately with the lexicon, and overwrite the scored table."""
    table = Warehouse(spark, resolve_output_folder(spark, output_dir)).table(
        "score_sentiment"
    )
    table.replace(datasets.load_scored_events(spark, data_dir))
    return table.read()


def score_with_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every article with negation and intensity modifiers, and flag those whose title label changes."""
    baseline_df = datasets.load_scored_titles(spark, data_dir).withColumn(
        "plain_label", title_label()
    )
    rescored_df = datasets.load_modifier_scorer(spark, data_dir).score(baseline_df)
    return rescored_df.select(
        "event_id",
        *SCORES_SCHEMA,
        (title_label() != col("plain_label")).alias("title_label_changed"),
    )


def predict_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Classifier | None = None,
) -> DataFrame:
    """Classify every article and overwrite the predictions table. The default model uses the input weights table."""
    table = Warehouse(spark, resolve_output_folder(spark, output_dir)).table(
        "predict_sentiment"
    )
    table.replace(
        predict(
            datasets.load_enriched_events(spark, data_dir),
            model or datasets.classifier(spark, data_dir),
        )
    )
    return table.read()


def predict_with_transformer(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every article's cleaned text with a pretrained language model, and overwrite the predictions table."""
    return predict_sentiment(
        spark, data_dir, output_dir, NeuralClassifier(LanguageModel(spark, model_dir))
    )


def model_input_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's preprocessed classifier input and its word count."""
    tokens_df = datasets.load_events(spark, data_dir).select(
        "event_id", tokenize_for_model(full_text()).alias("words")
    )
    return tokens_df.select(
        "event_id",
        array_join("words", " ").alias("clean_text"),
        F.size("words").alias("word_count"),
    )


def scoring_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` articles for a model that is expensive to run."""
    return draw_sample(datasets.load_events(spark, data_dir), size)


def draw_sample(articles_df: DataFrame, size: int) -> DataFrame:
    """Take the articles with the lowest IDs. IDs are hashes, so the sample is uniform and a subset of any larger one."""
    return articles_df.select(*CLASSIFIER_INPUT_SCHEMA).orderBy("event_id").limit(size)
