"""Evaluation metrics for the scorers. Metrics that need ground truth (``verdict``) score only labelled articles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    lower,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from feedlake import datasets
from feedlake.functions.exact import percent, to_wide_decimal
from feedlake.functions.labels import (
    LABELS,
    label_counts,
    score_to_label,
    title_label,
    title_tone,
    sum_or_zero,
)
from feedlake.scoring.classifier import predict
from feedlake.scoring.reviews import read_labelled_articles


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lexicon coverage per source, including headlines that are neutral only because no word matched."""
    coverage_df = (
        datasets.load_scored_events(spark, data_dir)
        .groupBy("source")
        .agg(
            F.count("*").alias("article_count"),
            F.sum(col("title_token_count") + col("summary_token_count")).alias(
                "token_count"
            ),
            F.sum(col("title_match_count") + col("summary_match_count")).alias(
                "matched_count"
            ),
            count_if(title_label() == "neutral").alias("neutral_titles"),
            count_if(col("title_match_count") == 0).alias("blind_titles"),
        )
    )
    return coverage_df.withColumn(
        "matched_pct", percent(col("matched_count"), col("token_count"))
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon's title label with the classifier's label using Cohen's kappa, per source and overall."""
    predictions_df = predict(
        datasets.load_scored_titles(spark, data_dir),
        datasets.classifier(spark, data_dir),
    )
    lexicon = col("lexicon")
    classifier = col("classifier")
    count = col("count")
    confusion_df = predictions_df.groupBy(
        "source_id",
        title_label().alias("lexicon"),
        lower("predicted_sentiment").alias("classifier"),
        (title_tone() * col("predicted_label") < 0).alias("is_opposite"),
    ).count()

    # Scale kappa's numerator and denominator by the squared article count to keep both integers.
    article_count = F.sum(count)
    agree_count = sum_or_zero(when(lexicon == classifier, count))
    chance_agreement = sum(
        to_wide_decimal(sum_or_zero(when(lexicon == label, count)))
        * sum_or_zero(when(classifier == label, count))
        for label in LABELS
    )
    numerator = to_wide_decimal(agree_count) * article_count - chance_agreement
    denominator = to_wide_decimal(article_count) * article_count - chance_agreement
    return (
        confusion_df.withColumn(
            "scope", explode(array_compact(array(lit("all"), "source_id")))
        )
        .groupBy("scope")
        .agg(
            article_count.alias("article_count"),
            agree_count.alias("agree_count"),
            sum_or_zero(when(col("is_opposite"), count)).alias("opposite_count"),
            try_divide(numerator.cast("double"), denominator.cast("double")).alias(
                "kappa"
            ),
        )
    )


def scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1 for the lexicon, the lexicon with modifiers and the classifier."""
    eval_df = predict(
        read_labelled_articles(spark, data_dir), datasets.classifier(spark, data_dir)
    )
    eval_df = (
        datasets.load_lexicon_scorer(spark, data_dir)
        .score_titles(eval_df)
        .withColumn("lexicon", title_label())
    )
    eval_df = (
        datasets.load_modifier_scorer(spark, data_dir)
        .score_titles(eval_df)
        .withColumn("modifiers", title_label())
    )
    scorers = ["lexicon", "modifiers", "classifier"]
    confusion_df = (
        eval_df.withColumn("classifier", lower("predicted_sentiment"))
        .groupBy("verdict", *scorers)
        .count()
    )

    def count_outcomes(scorer: str, label: str) -> Column:
        is_actual = col("verdict") == label
        is_predicted = col(scorer) == label
        count = col("count")
        return struct(
            lit(scorer).alias("scorer"),
            lit(label).alias("label"),
            sum_or_zero(when(is_actual, count)).alias("verdict_count"),
            sum_or_zero(when(is_predicted, count)).alias("predicted_count"),
            sum_or_zero(when(is_actual & is_predicted, count)).alias("correct_count"),
        )

    outcome_counts = array(
        *(count_outcomes(scorer, label) for scorer in scorers for label in LABELS)
    )
    true_positives = col("correct_count")
    predicted_count = col("predicted_count")
    support = col("verdict_count")
    metrics = {
        "precision": try_divide(true_positives, predicted_count),
        "recall": try_divide(true_positives, support),
        "f1": try_divide(2 * true_positives, predicted_count + support),
    }
    return (
        confusion_df.agg(outcome_counts.alias("tallies"))
        .select(inline("tallies"))
        .withColumns(metrics)
    )


def confidence_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare the classifier's mean confidence with its accuracy in each confidence bin."""
    return (
        predict(
            read_labelled_articles(spark, data_dir),
            datasets.classifier(spark, data_dir),
        )
        .groupBy(
            least(floor(col("confidence") * bins), lit(bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(
            F.count("*").alias("article_count"),
            count_if(lower("predicted_sentiment") == col("verdict")).alias(
                "correct_count"
            ),
            avg("confidence").alias("mean_confidence"),
        )
        .withColumn("accuracy", col("correct_count") / col("article_count"))
        .withColumn("gap", col("mean_confidence") - col("accuracy"))
        .select(
            "bin",
            "article_count",
            "correct_count",
            "accuracy",
            "mean_confidence",
            "gap",
        )
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the neutral threshold from 0 to 0.5 in steps of 0.05, and flag the most accurate value."""
    eval_df = datasets.load_lexicon_scorer(spark, data_dir).score_titles(
        read_labelled_articles(spark, data_dir)
    )
    counts_df = eval_df.groupBy("title_sentiment_score", "verdict").count()
    # Add a zero-count placeholder row so that every threshold has a result even with no labelled articles.
    counts_df = counts_df.unionByName(
        spark.range(1).select(lit(0).alias("count")), allowMissingColumns=True
    )

    hundredths = explode(sequence(lit(0), lit(50), lit(5)))
    threshold = col("hundredths") / 100
    label = score_to_label(col("title_sentiment_score"), threshold)
    sweep_df = (
        counts_df.withColumn("hundredths", hundredths)
        .groupBy(threshold.cast("decimal(3,2)").alias("threshold"))
        .agg(
            *label_counts(label, weight=col("count")),
            sum_or_zero(when(label == col("verdict"), col("count"))).alias(
                "correct_count"
            ),
        )
    )
    return sweep_df.withColumn(
        "is_best",
        row_number().over(Window.orderBy(desc("correct_count"), "threshold")) == 1,
    )
