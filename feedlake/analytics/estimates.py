"""Approximate analytics with known error bounds, using sketches, Bloom filters and sampling."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from feedlake import datasets
from feedlake.analytics.keywords import explode_keywords
from feedlake.functions.labels import LABELS
from feedlake.functions.text import full_text
from feedlake.functions.timestamps import year_month, publication_date, utc_date
from feedlake.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    filter_definitely_absent,
)
from feedlake.operators.filters import filter_without_pushdown
from feedlake.scoring.classifier import Classifier, predict
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.feeds import extract_feed_entries, materialize_parsed
from feedlake.sources.inputs import read_input, read_staging
from feedlake.sources.table import Table

LINK_SKETCHES_SCHEMA = {
    "source": "string",
    "load_date": "date",
    "delivery_count": "bigint",
    "sketch": "binary",
}

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_distinct_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct links by source and month from persisted daily sketches, which are mergeable over any period.

    In the totals, month 'all' means all months and a null source means all sources.
    """
    sketch_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/link_sketches",
        LINK_SKETCHES_SCHEMA,
    )
    sketch_table.replace(
        build_daily_link_sketches(datasets.deliveries(spark, data_dir))
    )
    return estimate_links_by_source_and_month(sketch_table.read())


def build_daily_link_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the links for each source and UTC load date."""
    # Hash the link first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("link"), SKETCH_PRECISION)
    return (
        deliveries.filter("link IS NOT NULL AND source IS NOT NULL")
        .groupBy("source", utc_date("load_timestamp").alias("load_date"))
        .agg(count("*").alias("delivery_count"), sketch.alias("sketch"))
    )


def estimate_links_by_source_and_month(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per source and month, with totals across months and sources."""
    merge_aggs = [
        F.sum("delivery_count").alias("delivery_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    monthly_sketches = sketches.groupBy(
        "source", year_month(col("load_date")).alias("month")
    ).agg(*merge_aggs)
    totals = (
        monthly_sketches.cube("source", "month")
        .agg(*merge_aggs)
        .fillna("all", ["month"])
    )
    return totals.select(
        "source",
        "month",
        "delivery_count",
        hll_sketch_estimate("sketch").alias("approx_links"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the summary sentiment score, which give more detail than the three labels."""
    return estimate_daily_score_quantiles(datasets.load_scored_events(spark, data_dir))


def estimate_daily_score_quantiles(
    scored: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate score quantiles per day. Partial aggregation keeps the merge cost independent of daily volume."""
    quantiles = percentile_approx(
        "summary_sentiment_score", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    daily_quantiles = (
        filter_without_pushdown(scored, col("summary").isNotNull())
        .groupBy(publication_date().alias("date"))
        .agg(count("*").alias("article_count"), quantiles.alias("quantiles"))
    )
    return daily_quantiles.withColumns(
        {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.2% of all occurrences, without keeping a count for every word."""
    stop_words = read_input(spark, data_dir, "stop_words")
    return find_frequent_keywords(
        explode_keywords(
            datasets.articles(spark, data_dir), full_text(), stop_words, repeats=True
        )
    )


def find_frequent_keywords(
    occurrences: DataFrame, min_support: float = 0.002, num_merge_groups: int = 1024
) -> DataFrame:
    """Return every keyword whose relative frequency reaches ``min_support``, and none below half that threshold.

    A frequent-items sketch with 16 / min_support counters has an error below min_support / 4, in any row order.
    Partial sketches are merged in two stages, so the final task merges at most ``num_merge_groups`` sketches.
    """
    num_counters = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    merged_sketch = (
        occurrences.withColumn("merge_group", spark_partition_id() % num_merge_groups)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(keyword, {num_counters})").alias("sketch"),
            count("*").alias("count"),
        )
        # Group by a constant key so that empty input yields no rows; a global aggregate would always yield one.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("count").alias("total_count"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "keyword", "approx_count"
    )
    return merged_sketch.select(estimates, "total_count").filter(
        col("approx_count") >= 0.75 * min_support * col("total_count")
    )


def approx_unseen_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return polled links absent from a persisted Bloom filter of all known links. Known links are never returned."""
    seen_links = read_input(spark, data_dir, "seen_links")
    known_links = seen_links.union(datasets.deliveries(spark, data_dir).select("link"))
    capacity = seen_links.count() + read_staging(spark, data_dir).count()
    bloom_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/known_links_filter",
        BLOOM_FILTER_SCHEMA,
    )
    bloom_table.replace(build_bloom_filter(known_links, "link", capacity))
    candidates = (
        extract_feed_entries(spark, data_dir)
        .filter(col("link").isNotNull())
        .groupBy("link")
        .agg(
            F.min("polled_at").alias("first_polled_at"), count("*").alias("entry_count")
        )
    )
    return filter_definitely_absent(
        materialize_parsed(candidates), "link", bloom_table.read()
    )


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the classifier's monthly label shares from a 10% sample, for when full inference is too expensive."""
    return estimate_shares_from_sample(
        datasets.load_events(spark, data_dir), datasets.classifier(spark, data_dir)
    )


def estimate_shares_from_sample(
    articles: DataFrame, model: Classifier, sample_rate: float = 0.1
) -> DataFrame:
    """Estimate monthly label shares. Sampling on the ``event_id`` hash is stable across row orders and retries."""
    is_sampled = (
        conv(substring("event_id", 1, 8), 16, 10).cast("bigint") < sample_rate * 16**8
    )
    text_cols = (
        when(is_sampled, col(col_name)).alias(col_name)
        for col_name in ("title", "summary")
    )
    month = year_month(publication_date()).alias("month")
    flagged_articles = materialize(
        articles.select(month, is_sampled.alias("is_sampled"), *text_cols)
    )

    def label_percentage(label: str) -> Column:
        return (
            count_if(col("predicted_sentiment") == label.upper()) * 100 / count("*")
        ).alias(f"{label}_pct")

    shares = (
        predict(flagged_articles.filter("is_sampled"), model)
        .groupBy("month")
        .agg(*map(label_percentage, LABELS))
    )
    count_aggs = [
        count("*").alias("article_count"),
        count_if("is_sampled").alias("sample_count"),
    ]
    return (
        flagged_articles.groupBy("month").agg(*count_aggs).join(shares, "month", "left")
    )
