"""Article-level classification with a trained model supplied by the caller."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    element_at,
    expr,
    lit,
    lower,
    upper,
    when,
)

from feedlake.functions.labels import tone
from feedlake.functions.text import full_text, tokenize_for_model
from feedlake.operators.word_lookup import MAX_INLINE_WORDS, WordLookup

BIAS_TOKEN = "[bias]"

# Capped because each class adds an expression to the query plan.
MAX_CLASSES = 1_000

# Maximum input length of the supplied model, in words. It was not trained on longer inputs.
MODEL_INPUT_WORDS = 512

# Weights are rounded to six decimal places and summed as integers, so that ties between classes are exact.
FIXED_POINT_SCALE = 1_000_000


class Classifier(Protocol):
    """The interface a model must implement to be used by the prediction jobs."""

    def classify(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``predicted_class`` and ``confidence`` based on each row's array of cleaned tokens."""


def predict(articles_df: DataFrame, model: Classifier) -> DataFrame:
    """Add uppercase ``predicted_sentiment``, its numeric code ``predicted_label`` and the model's ``confidence``."""
    classified_df = model.classify(articles_df, tokenize_for_model(full_text()))
    return classified_df.withColumns(
        {
            "predicted_sentiment": upper("predicted_class"),
            "predicted_label": tone(lower("predicted_class")),
        }
    ).drop("predicted_class")


def with_predicted_class(
    df: DataFrame, logits: Column, classes: list[str]
) -> DataFrame:
    """Add ``predicted_class``, the argmax of the logits, and its softmax ``confidence``. Ties go to the first class."""
    predicted_class = element_at(
        lit(classes), expr("int(array_position(_scores, _best))")
    )
    # Subtract the maximum logit to keep the exponentials from overflowing.
    confidence = expr(
        "1 / aggregate(_scores, 0D, (odds, score) -> odds + exp(score - _best))"
    )
    return (
        df.withColumn("_scores", logits)
        .withColumn("_best", array_max("_scores"))
        .withColumns({"predicted_class": predicted_class, "confidence": confidence})
        .drop("_scores", "_best")
    )


class LinearClassifier:
    """A bag-of-words softmax model defined by rows of ``token``, ``class_name`` and ``weight``. It runs in the JVM.

    Inputs are truncated to ``max_input_words``; pass None to disable truncation.
    """

    def __init__(
        self,
        weights_df: DataFrame,
        max_input_words: int | None = MODEL_INPUT_WORDS,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        scaled_weight = F.round(col("weight") * FIXED_POINT_SCALE).cast("bigint")
        bias = F.sum(when(col("token") == BIAS_TOKEN, scaled_weight).otherwise(0))
        self._biases = dict(
            sorted(weights_df.groupBy("class_name").agg(bias).take(MAX_CLASSES + 1))
        )
        if not 0 < len(self._biases) <= MAX_CLASSES:
            raise ValueError(f"a model must have from 1 to {MAX_CLASSES} classes")
        weight_vector = array(
            *(
                F.sum(when(col("class_name") == name, scaled_weight).otherwise(0))
                for name in self._biases
            )
        )
        lookup_df = weights_df.groupBy(col("token").alias("word")).agg(
            weight_vector.alias("value")
        )
        self._weights = WordLookup(lookup_df, max_inline_words)
        self._input_words = max_input_words

    def classify(self, df: DataFrame, tokens: Column) -> DataFrame:
        model_input = (
            F.slice(tokens, 1, self._input_words) if self._input_words else tokens
        )
        weighted_df = self._weights.attach(df, "_weights", model_input)
        compacted_df = weighted_df.withColumn("_weights", array_compact("_weights"))
        logits = (
            expr(
                f"aggregate(_weights, {bias}L, (total, word) -> total + word[{index}]) / {FIXED_POINT_SCALE}"
            )
            for index, bias in enumerate(self._biases.values())
        )
        # Classes are sorted by name, so ties are broken in name order.
        return with_predicted_class(
            compacted_df, array(*logits), list(self._biases)
        ).drop("_weights")
