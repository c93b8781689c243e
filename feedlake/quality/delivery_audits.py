"""Audits of the staged deliveries: schema drift, publication times, freshness and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from feedlake import datasets
from feedlake.functions.exact import percent
from feedlake.functions.json_text import VARIANT_SETTINGS, json_type, parse_strict_json
from feedlake.functions.labels import sum_or_zero
from feedlake.functions.text import content_digest
from feedlake.functions.timestamps import (
    MICROS_PER_DAY,
    micros_between,
    utc_date,
    whole_seconds_between,
)
from feedlake.operators.joins import join_null_safe
from feedlake.operators.ordered import with_preceding_sum
from feedlake.schemas import ENTRY_FIELDS
from feedlake.session import default_settings, materialize
from feedlake.sources.inputs import read_staging

LAG_PERCENTILES = (50, 90, 99)


def entry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the entries' top-level keys, with their JSON types and load time ranges, to detect schema drift."""
    entries_df = read_staging(spark, data_dir).select(
        "load_timestamp",
        parse_strict_json("rss_entry", "map<string, variant>").alias("entry"),
    )

    def describe_field(item: Column) -> Column:
        return struct(
            item["key"].alias("field"), json_type(item["value"]).alias("json_type")
        )

    # Emit one extra row with a null field per entry, so that entries are counted in the same pass.
    fields = concat(
        array_distinct(transform(map_entries("entry"), describe_field)),
        array(lit(None)),
    )
    with default_settings(spark, VARIANT_SETTINGS):
        field_counts_df = materialize(
            entries_df.filter(col("entry").isNotNull())
            .select("load_timestamp", inline(fields))
            .groupBy("field", "json_type")
            .agg(
                count("*").alias("delivery_count"),
                F.min("load_timestamp").alias("first_loaded"),
                F.max("load_timestamp").alias("last_loaded"),
            )
        )
    entry_count = (
        field_counts_df.filter(col("field").isNull()).select("delivery_count").scalar()
    )
    return field_counts_df.filter(col("field").isNotNull()).select(
        "field",
        "json_type",
        "delivery_count",
        percent(col("delivery_count"), entry_count).alias("pct"),
        "first_loaded",
        "last_loaded",
        (
            col("field").isin(*ENTRY_FIELDS) & col("json_type").isin("string", "null")
        ).alias("expected"),
    )


def published_time_audit(
    spark: SparkSession, data_dir: str, old_days: int = 30
) -> DataFrame:
    """Count missing, unparseable and implausible publication timestamps per source."""
    unparseable_value = when(col("stated_at").isNull(), col("published"))
    age_micros = micros_between("stated_at", "load_timestamp")
    return (
        datasets.deliveries(spark, data_dir)
        .groupBy("source")
        .agg(
            count("*").alias("delivery_count"),
            count_if(col("published").isNull()).alias("missing_count"),
            count(unparseable_value).alias("invalid_count"),
            F.min(unparseable_value).alias("invalid_example"),
            count_if(age_micros < 0).alias("future_count"),
            count_if(age_micros > old_days * MICROS_PER_DAY).alias("old_count"),
            count_if(col("stated_local").cast("date") != utc_date("stated_at")).alias(
                "other_day_count"
            ),
        )
    )


def ingest_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of ingestion lag per source, in seconds from publication to first load.

    Percentiles are derived from a cumulative histogram, so no task has to hold all the lags of a source.
    """
    lag, link_count = col("lag"), col("count")
    histogram_df = (
        datasets.deliveries(spark, data_dir)
        .filter(col("link").isNotNull())
        .groupBy("source", "link")
        .agg(
            F.min("stated_at").alias("published"),
            F.min(when(col("stated_at").isNotNull(), col("load_timestamp"))).alias(
                "loaded"
            ),
        )
        .filter(col("published").isNotNull())
        .groupBy("source", whole_seconds_between("published", "loaded").alias("lag"))
        .count()
    )
    cumulative_df = with_preceding_sum(
        histogram_df, ["source"], floor(lag / 86_400), "lag", "count"
    )

    def compute_percentile(pct: int) -> Column:
        return F.min(
            when((col("below") + link_count) * 100 >= col("total") * pct, lag)
        ).alias(f"p{pct}_seconds")

    return cumulative_df.groupBy("source").agg(
        F.sum(link_count).alias("link_count"),
        *map(compute_percentile, LAG_PERCENTILES),
        F.max(lag).alias("max_seconds"),
        percent(
            sum_or_zero(when(lag.between(0, 3600), link_count)), F.sum(link_count)
        ).alias("within_hour_pct"),
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's links that were redelivered, edited or shared with another source.

    Texts are compared by their SHA-256 digest, so that only links and digests are shuffled.
    """
    link_stats_df = materialize(
        datasets.deliveries(spark, data_dir)
        .filter(col("link").isNotNull())
        .select(
            "source", "link", content_digest("title", "summary_html").alias("digest")
        )
        .groupBy("source", "link")
        .agg(
            count("*").alias("deliveries"),
            (F.min("digest") != F.max("digest")).alias("edited"),
        )
    )
    # Derive the shared count from the links exclusive to one source, which avoids joining back on link.
    exclusive_counts_df = (
        link_stats_df.groupBy("link")
        .agg(count("*").alias("sources"), F.max("source").alias("source"))
        .filter(col("sources") == 1)
        .groupBy("source")
        .agg(count("*").alias("exclusive_links"))
    )
    source_stats_df = link_stats_df.groupBy("source").agg(
        F.sum("deliveries").alias("delivery_count"),
        count("*").alias("link_count"),
        count_if(col("deliveries") > 1).alias("repeated_links"),
        count_if("edited").alias("edited_links"),
        F.max("deliveries").alias("max_deliveries"),
    )
    shared_count = col("link_count") - coalesce("exclusive_links", lit(0))
    return join_null_safe(
        source_stats_df, exclusive_counts_df, ["source"], "left"
    ).select(
        "source",
        "delivery_count",
        "link_count",
        "repeated_links",
        "edited_links",
        shared_count.alias("shared_links"),
        "max_deliveries",
    )
