"""Streaming jobs that monitor deliveries over time: alerts, hourly volume and bursts.

None of them sets a watermark by default. Feeds can date articles years ahead, which would advance a watermark past
all correctly dated rows, and a backfill must count like any other load. Each micro-batch is scored and aggregated
as a static DataFrame, so a lexicon of any size works, and its counts are added to those in a stored table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from feedlake import datasets
from feedlake.functions.exact import percent
from feedlake.functions.labels import COUNT_COLUMNS, label_counts, title_label
from feedlake.functions.timestamps import MICROS_PER_HOUR, floor_time, micros_between
from feedlake.models.deliveries import parse_deliveries, with_entry_fields
from feedlake.operators.incremental import add_counts
from feedlake.schemas import INPUT_SCHEMAS
from feedlake.session import cached, materialize, resolve_output_folder
from feedlake.sources.inputs import stream_input
from feedlake.sources.table import Table
from feedlake.streaming.runner import run_streams

ALERT_WINDOW, ALERT_SLIDE = "24 hours", "6 hours"
ALERT_MIN_DELIVERIES = 3
LATENESS_LIMIT = 24 * MICROS_PER_HOUR
BURST_GAP = 2 * MICROS_PER_HOUR

WINDOW_COUNTS_SCHEMA = {
    "source": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "delivery_count": "bigint",
    "negative_count": "bigint",
}
ALERTS_SCHEMA = WINDOW_COUNTS_SCHEMA | {"negative_pct": "decimal(23,2)"}
HOURLY_VOLUME_SCHEMA = {
    "hour_start": "timestamp",
    **dict.fromkeys([*COUNT_COLUMNS, "late_count", "early_count"], "bigint"),
}
UNTIMELY_DELIVERIES_SCHEMA = INPUT_SCHEMAS["feed_staging"] | {
    "published_at": "timestamp",
    "timing": "string",
}
BURSTS_SCHEMA = {
    "source": "string",
    "first_loaded": "timestamp",
    "last_loaded": "timestamp",
    "delivery_count": "bigint",
    "untitled_count": "bigint",
}


def stream_negative_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    close_after: str | None = None,
) -> DataFrame:
    """Raise an alert while at least half of a source's headlines in a 24-hour sliding window are negative.

    An alert is retracted if later deliveries in its window bring the share below half. If ``close_after`` is a delay
    such as '7 days', a window is finalized once a load timestamp that far past its end is seen, and ignores further rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    alerts = Table(
        spark, f"{folder}/negative_alerts", ALERTS_SCHEMA, ["source", "window_start"]
    )
    windows = Table(spark, f"{folder}/alert_windows", WINDOW_COUNTS_SCHEMA, alerts.key)
    load_times = Table(spark, f"{folder}/alert_loads", {"newest": "timestamp"})
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    total = col("delivery_count")
    negative = col("negative_count")

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            scorer.score_titles(
                with_entry_fields(batch).filter(col("source").isNotNull())
            )
            .groupBy("source", window("load_timestamp", ALERT_WINDOW, ALERT_SLIDE))
            .agg(
                count("*").alias("delivery_count"),
                count_if(title_label() == "negative").alias("negative_count"),
                F.max("load_timestamp").alias("newest"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        if close_after:
            watermark = (
                load_times.read()
                .agg(F.max("newest") - lit(close_after).cast("interval"))
                .scalar()
            )
            batch_counts = batch_counts.filter(
                coalesce(col("window_end") > watermark, lit(True))
            )
        totals = add_counts(
            windows.read(),
            batch_counts,
            windows.key,
            ["delivery_count", "negative_count"],
        )
        # Counts only increase, so a window still below the minimum counts has never had an alert to retract.
        candidates = totals.filter(
            (total >= ALERT_MIN_DELIVERIES) & (2 * negative >= ALERT_MIN_DELIVERIES)
        )
        # Write each table before the tables it is derived from, so a replayed batch produces the same rows.
        alerts.patch(
            candidates.withColumn("negative_pct", percent(negative, total)),
            batch_id,
            2 * negative < total,
        )
        windows.patch(totals, batch_id)
        load_times.append(batch_counts.agg(F.max("newest").alias("newest")), batch_id)

    writer = stream_input(spark, data_dir, "feed_staging").writeStream.foreachBatch(
        aggregate_batch
    )
    run_streams(spark, {"negative_alerts": writer}, folder, every)
    return alerts.read()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deliveries by UTC hour of publication. Those loaded over a day late or early go to a side table."""
    folder = resolve_output_folder(spark, output_dir)
    volume = Table(
        spark, f"{folder}/hourly_volume", HOURLY_VOLUME_SCHEMA, ["hour_start"]
    )
    untimely = Table(spark, f"{folder}/untimely_deliveries", UNTIMELY_DELIVERIES_SCHEMA)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    timing = col("timing")

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        delay = micros_between("published_at", "load_timestamp")
        timing_label = when(delay > LATENESS_LIMIT, "late").when(
            delay < -LATENESS_LIMIT, "early"
        )
        labeled = parse_deliveries(batch).withColumn("timing", timing_label)
        labeled = labeled.withColumn(
            "rss_entry", when(timing.isNotNull(), col("rss_entry"))
        )
        deliveries = materialize(labeled.select(*UNTIMELY_DELIVERIES_SCHEMA, "title"))
        hourly_counts = materialize(
            scorer.score_titles(deliveries)
            .groupBy(floor_time("published_at", MICROS_PER_HOUR).alias("hour_start"))
            .agg(
                *label_counts(title_label(), weight=timing.isNull().cast("int")),
                count_if(timing == "late").alias("late_count"),
                count_if(timing == "early").alias("early_count"),
            )
        )
        untimely.append(deliveries.filter(timing.isNotNull()), batch_id)
        volume.patch(
            add_counts(
                volume.read(),
                hourly_counts,
                volume.key,
                hourly_counts.drop(*volume.key).columns,
            ),
            batch_id,
        )

    writer = stream_input(spark, data_dir, "feed_staging").writeStream.foreachBatch(
        aggregate_batch
    )
    run_streams(spark, {"hourly_volume": writer}, folder, every)
    return volume.read()


def stream_source_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each source's deliveries into bursts separated by more than two hours of inactivity.

    Spark's session windows emit only after the watermark passes. Instead, each micro-batch is merged into the stored
    bursts for its sources, so open bursts are visible and a late row can merge two bursts into one.
    """
    folder = resolve_output_folder(spark, output_dir)
    bursts = Table(
        spark, f"{folder}/source_bursts", BURSTS_SCHEMA, ["source", "first_loaded"]
    )

    def merge_batch(deliveries: DataFrame, batch_id: int) -> None:
        with cached(aggregate_partial_bursts(deliveries)) as partial_bursts:
            stored = bursts.read().join(partial_bursts, "source", "left_semi")
            bursts.patch(
                compute_burst_changes(stored, partial_bursts),
                batch_id,
                removed=col("is_absorbed"),
            )

    deliveries = with_entry_fields(
        stream_input(spark, data_dir, "feed_staging")
    ).filter(col("source").isNotNull())
    writer = deliveries.select(
        "source", "load_timestamp", "title"
    ).writeStream.foreachBatch(merge_batch)
    run_streams(spark, {"source_bursts": writer}, folder, every)
    return bursts.read()


def aggregate_partial_bursts(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries by source and two-hour bucket. No bucket spans two bursts, and the time range bounds their number."""
    partial_bursts = deliveries.groupBy(
        "source", floor_time("load_timestamp", BURST_GAP)
    ).agg(
        F.min("load_timestamp").alias("first_loaded"),
        F.max("load_timestamp").alias("last_loaded"),
        count("*").alias("delivery_count"),
        count_if(col("title").isNull()).alias("untitled_count"),
    )
    return partial_bursts.select(*BURSTS_SCHEMA)


def compute_burst_changes(stored: DataFrame, partial_bursts: DataFrame) -> DataFrame:
    """Return the bursts created or updated by ``partial_bursts``, and the stored bursts merged into them (``is_absorbed``)."""
    source_window = Window.partitionBy("source").orderBy("first_loaded", "is_new")
    previous_end = F.max("last_loaded").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("source", "burst_start")
    agg_exprs = {
        "last_loaded": F.max("last_loaded").over(burst_window),
        "delivery_count": F.sum("delivery_count").over(burst_window),
        "untitled_count": F.sum("untitled_count").over(burst_window),
        "is_changed": F.max("is_new").over(burst_window),
    }
    return (
        stored.withColumn("is_new", lit(False))
        .unionByName(partial_bursts.withColumn("is_new", lit(True)))
        .withColumn(
            "opens",
            coalesce(
                micros_between(previous_end, "first_loaded") > BURST_GAP, lit(True)
            ),
        )
        .withColumn(
            "burst_start",
            F.max(when(col("opens"), col("first_loaded"))).over(source_window),
        )
        .withColumns(agg_exprs)
        .withColumn(
            "is_absorbed", ~col("is_new") & (col("first_loaded") > col("burst_start"))
        )
        .filter(col("is_changed") & (col("opens") | col("is_absorbed")))
    )
