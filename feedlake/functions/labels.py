"""Sentiment labels, their numeric encoding, and the count and percentage measures used in fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedlake.functions.exact import percent

LABELS = ("positive", "neutral", "negative")
COUNT_COLUMNS = (*(f"{label}_count" for label in LABELS), "total_count")

# Scores from -0.1 to 0.1 inclusive are neutral.
NEUTRAL_BAND = 0.1


def score_to_label(score: Column, threshold: Column | float = NEUTRAL_BAND) -> Column:
    """Label a score 'positive' above ``threshold``, 'negative' below ``-threshold`` and 'neutral' otherwise."""
    return (
        when(score > threshold, "positive")
        .when(score < -threshold, "negative")
        .otherwise("neutral")
    )


def tone(label: Column) -> Column:
    """Encode a label as 1 for positive, -1 for negative and 0 for anything else."""
    return when(label == "positive", 1).when(label == "negative", -1).otherwise(0)


def title_label() -> Column:
    return col("title_sentiment_label")


def title_tone() -> Column:
    return tone(title_label())


def label_counts(label: Column, weight: Column | None = None) -> list[Column]:
    """Build aggregates for the three label counts and the total. Null and unknown labels count only in the total."""
    weight = lit(1) if weight is None else weight
    weight_exprs = [when(label == name, weight) for name in LABELS] + [weight]
    return [
        sum_or_zero(expr).alias(column)
        for expr, column in zip(weight_exprs, COUNT_COLUMNS)
    ]


def summed_label_counts() -> list[Column]:
    """Build aggregates that roll up existing label counts to a coarser grain."""
    return [F.sum(column).alias(column) for column in COUNT_COLUMNS]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def with_label_shares(counts_df: DataFrame) -> DataFrame:
    """Add each label's count as a percentage of the total."""
    total = col("total_count")
    return counts_df.withColumns(
        {f"{label}_pct": percent(col(f"{label}_count"), total) for label in LABELS}
    )
