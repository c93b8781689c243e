"""Human-assigned article labels, used as ground truth for training and evaluating scorers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lower, trim

from feedlake import datasets
from feedlake.functions.labels import LABELS, label_counts, with_label_shares
from feedlake.functions.timestamps import publication_date
from feedlake.models.facts import derive_dimension_keys
from feedlake.operators.ranking import first_per_group
from feedlake.sources.inputs import read_input


def get_latest_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return each link's ``verdict``: its latest review's title label, or else the summary label (``is_fallback``)."""
    latest_df = first_per_group(
        reviews_df.filter(col("link").isNotNull()),
        ["link"],
        [desc("reviewed_at"), desc("review_id")],
    )
    return latest_df.select(
        "link",
        _normalize_review_label().alias("verdict"),
        (col("title_label").isNull() & col("summary_label").isNotNull()).alias(
            "is_fallback"
        ),
    )


def read_reviewed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviewed articles, joined to their latest verdict."""
    reviews_df = read_input(spark, data_dir, "article_reviews")
    return datasets.articles(spark, data_dir).join(
        get_latest_verdicts(reviews_df), "link"
    )


def read_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles whose verdict is positive, neutral or negative."""
    return read_reviewed_articles(spark, data_dir).filter(col("verdict").isin(*LABELS))


def reviewed_overall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verdicts by day and source. Null and unrecognized verdicts count only toward the total."""
    counts_df = (
        derive_dimension_keys(read_reviewed_articles(spark, data_dir))
        .groupBy(publication_date().alias("date"), "source_id")
        .agg(
            *label_counts(col("verdict")),
            count_if("is_fallback").alias("fallback_count")
        )
    )
    return with_label_shares(counts_df)


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement per label, which limits a scorer's measurable accuracy.

    ``agreement`` is the share of a link's other reviews that have the same label, averaged over the reviews with
    that label. It is derived from per-link counts, which avoids a self-join of the reviews.
    """
    reviews_df = read_input(spark, data_dir, "article_reviews").withColumn(
        "label", _normalize_review_label()
    )
    by_link = reviews_df.filter(
        col("link").isNotNull() & col("label").isin(*LABELS)
    ).groupBy("link")
    counts_df = (
        by_link.agg(*label_counts(col("label")))
        .toDF("link", *LABELS, "total")
        .filter("total > 1")
    )
    label_count = col("alike")
    return (
        counts_df.unpivot("total", list(LABELS), "label", "alike")
        .filter(label_count > 0)
        .groupBy("label")
        .agg(
            count("*").alias("link_count"),
            F.sum(label_count).alias("review_count"),
            (
                F.sum(label_count * ((label_count - 1) / (col("total") - 1)))
                / F.sum(label_count)
            ).alias("agreement"),
        )
    )


def _normalize_review_label() -> Column:
    return lower(trim(coalesce("title_label", "summary_label")))
