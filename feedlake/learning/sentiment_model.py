"""Three-class sentiment classifier: logistic regression on hashed terms, trained on review verdicts."""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    transform,
    upper,
    when,
)

from feedlake import datasets
from feedlake.functions.labels import LABELS, tone
from feedlake.functions.text import tokens
from feedlake.learning.training import repartition_for_training, save_model
from feedlake.scoring.reviews import get_latest_verdicts
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.files import Folder
from feedlake.sources.inputs import read_input
from feedlake.sources.table import Table

log = logging.getLogger(__name__)

TRAINED_PREDICTIONS_SCHEMA = {
    "event_id": "string",
    "split": "string",
    "verdict": "string",
    "predicted_sentiment": "string",
    "predicted_label": "int",
    "confidence": "double",
}

# Words that negate the following token.
NEGATIONS = ("no", "not", "never")

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURE_COUNT = 1 << 16

# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 3.0


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on 75% of the labelled articles, evaluate accuracy on the rest, and predict labels for all articles.

    The model and its accuracy are saved under ``models`` in the output folder. Predictions use the reloaded model.
    """
    folder = resolve_output_folder(spark, output_dir)
    reviews = read_input(spark, data_dir, "article_reviews")
    articles = materialize(
        with_train_test_split(datasets.load_events(spark, data_dir), reviews)
    )
    model_path = save_model(
        train(articles.filter(col("split") == "train")), folder, "sentiment"
    )

    predictions = Table(
        spark, f"{folder}/trained_predictions", TRAINED_PREDICTIONS_SCHEMA
    )
    predictions.replace(classify(articles, PipelineModel.load(model_path)))
    accuracy = compute_test_accuracy(predictions.read())
    log.info("accuracy on the test articles: %s", accuracy)
    Folder(spark, model_path).write(
        "evaluation.json", json.dumps({"test_accuracy": accuracy}).encode()
    )
    return predictions.read()


def with_train_test_split(articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each article's text, verdict and ``split``. Splitting by link hash keeps the assignment stable."""
    verdicts = get_latest_verdicts(reviews).filter(col("verdict").isin(*LABELS))
    split = (
        when(col("verdict").isNull(), "none")
        .when(col("clean_id") < "4", "test")
        .otherwise("train")
    )
    return articles.join(verdicts, "link", "left").select(
        "event_id", "title", "summary", "verdict", split.alias("split")
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on rows with ``title``, ``summary`` and ``verdict`` columns."""
    # Add one empty example per label so the model has all three classes, even with very few verdicts.
    dummies = labelled.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(LABELS))).alias("verdict")
    )
    examples = labelled.unionByName(dummies, allowMissingColumns=True)
    label = (array_position(lit(list(LABELS)), col("verdict")) - 1).cast("double")
    examples = materialize(_with_terms(examples).select("terms", label.alias("label")))
    count = examples.count()
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=FEATURE_COUNT,
            binary=True,
        ),
        LogisticRegression(
            regParam=REGULARIZATION_STRENGTH / count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(repartition_for_training(examples, count))


def classify(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_sentiment``, ``predicted_label`` and ``confidence`` to rows with a title and a summary."""
    label = get(lit(list(LABELS)), col("prediction").cast("int"))
    return model.transform(_with_terms(articles)).select(
        *articles.columns,
        upper(label).alias("predicted_sentiment"),
        tone(label).alias("predicted_label"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if the split is empty."""
    is_correct = (lower("predicted_sentiment") == col("verdict")).cast("int")
    return predictions.filter(col("split") == "test").agg(avg(is_correct)).first()[0]


def _with_terms(articles: DataFrame) -> DataFrame:
    """Add ``terms``: all tokens with negation marking, plus a prefixed copy of the title tokens."""

    def mark_negations(tokens_col: str) -> Column:
        def prefix_if_negated(word: Column, index: Column) -> Column:
            return when(
                get(tokens_col, index - 1).isin(*NEGATIONS), concat(lit("not "), word)
            ).otherwise(word)

        return transform(tokens_col, prefix_if_negated)

    title_terms = transform("_title", lambda word: concat(lit("title "), word))
    return (
        articles.withColumns({"_title": tokens("title"), "_summary": tokens("summary")})
        .withColumns(
            {"_title": mark_negations("_title"), "_summary": mark_negations("_summary")}
        )
        .select(
            *articles.columns, concat("_title", "_summary", title_terms).alias("terms")
        )
    )
