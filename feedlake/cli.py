"""Command-line interface: ``python -m feedlake JOB [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from feedlake import commands
from feedlake.analytics import (
    attribution,
    cooccurrence,
    estimates,
    headlines,
    keywords,
    periods,
    sources,
    trends,
    watchlist,
)
from feedlake.learning import (
    effects,
    lexicon_expansion,
    semantic_topics,
    sentiment_model,
    topics,
    word_weights,
)
from feedlake.plans import (
    archiving,
    compaction,
    drift,
    first_loads,
    hourly,
    incremental_loads,
    ingestion,
    producer,
    reconciliation,
    repairs,
    salvage,
)
from feedlake.plans.cycle import QualityError
from feedlake.quality import delivery_audits, identity_audits, reports, transport_audits
from feedlake.scoring import evaluation, jobs, reviews
from feedlake.session import build_session
from feedlake.sources import feeds
from feedlake.streaming import articles, consumer, flushes, messages, monitors

JOBS: tuple[Callable[..., DataFrame], ...] = (
    commands.ingest,
    commands.load,
    commands.cycle,
    commands.repair,
    commands.archive,
    commands.check,
    commands.score,
    commands.predict,
    feeds.extract_feed_entries,
    producer.produce_feed_messages,
    consumer.land_queue_batches,
    compaction.compact_landing_files,
    producer.stream_feed_polls,
    flushes.stream_queue_flushes,
    repairs.repair_warehouse,
    reconciliation.reconcile_ledger,
    archiving.archive_staging,
    salvage.salvage_landing_files,
    ingestion.ingest_feeds_to_staging,
    ingestion.landing_to_dashboard,
    hourly.hourly_cycle,
    hourly.hourly_cycle_rerun,
    hourly.hourly_cycle_incremental,
    first_loads.build_base,
    first_loads.build_clean,
    first_loads.build_source_dim,
    first_loads.build_date_dim,
    first_loads.build_events,
    first_loads.build_enriched,
    first_loads.daily_trends,
    first_loads.source_daily,
    first_loads.overall_daily,
    first_loads.source_sentiment_view,
    first_loads.source_name_rollup,
    first_loads.quarantine_deliveries,
    first_loads.article_revisions,
    incremental_loads.upsert_events,
    incremental_loads.append_enriched,
    incremental_loads.score_new_articles,
    incremental_loads.daily_trends_incremental,
    incremental_loads.source_daily_incremental,
    incremental_loads.daily_trends_refresh,
    drift.late_article_loss,
    drift.stale_events,
    jobs.score_sentiment,
    jobs.score_with_modifiers,
    jobs.predict_sentiment,
    jobs.predict_with_transformer,
    jobs.model_input_text,
    jobs.scoring_sample,
    reviews.reviewed_overall_daily,
    reviews.review_agreement,
    evaluation.lexicon_coverage,
    evaluation.scorer_agreement,
    evaluation.scorer_accuracy,
    evaluation.confidence_calibration,
    evaluation.label_threshold_sweep,
    reports.quality_report,
    reports.input_quality_report,
    delivery_audits.entry_field_profile,
    delivery_audits.published_time_audit,
    delivery_audits.ingest_lag_by_source,
    delivery_audits.redelivery_report,
    transport_audits.feed_outages,
    transport_audits.message_number_gaps,
    transport_audits.poll_yield,
    transport_audits.load_gaps,
    identity_audits.link_variants,
    identity_audits.source_aliases,
    articles.stream_new_links,
    articles.stream_latest_articles,
    articles.stream_source_daily,
    messages.stream_score_messages,
    messages.stream_queue_health,
    monitors.stream_negative_alerts,
    monitors.stream_hourly_volume,
    monitors.stream_source_bursts,
    periods.sentiment_calendar_rollup,
    periods.publishing_heatmap,
    periods.predicted_daily_trends,
    sources.source_leaderboard,
    sources.headline_tone_gap,
    sources.source_mood_correlation,
    trends.rolling_source_sentiment,
    trends.smoothed_source_sentiment,
    trends.sentiment_anomalies,
    trends.source_sentiment_shifts,
    trends.forecast_source_sentiment,
    attribution.sentiment_change_drivers,
    headlines.strongest_headlines,
    headlines.shared_headlines,
    headlines.sentiment_by_engagement,
    keywords.keyword_sentiment,
    keywords.trending_keywords,
    keywords.source_signature_keywords,
    cooccurrence.keyword_pairs,
    cooccurrence.keyword_themes,
    watchlist.watched_topic_trends,
    estimates.approx_distinct_links,
    estimates.approx_score_quantiles,
    estimates.approx_frequent_keywords,
    estimates.approx_unseen_links,
    estimates.sampled_sentiment_shares,
    lexicon_expansion.expand_lexicon,
    word_weights.learn_word_polarity,
    sentiment_model.train_sentiment_classifier,
    effects.source_and_day_effects,
    topics.discover_topics,
    semantic_topics.discover_topics_by_meaning,
)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Job parameters exposed as command-line options.
OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "output_dir": {"help": "folder in which the job keeps its tables and its progress"},
    "landing_dir": {"help": "folder in which JSON array files arrive"},
    "model_dir": {"help": "folder with model.onnx, tokenizer.json and config.json"},
    "database": {"help": "catalog database in which to publish the reporting views"},
    "quarantine": {
        "action": "store_true",
        "help": "set aside the deliveries that would fail a check",
    },
    "incremental": {
        "action": "store_true",
        "help": "handle only the deliveries loaded since the last cycle",
    },
    "table": {"help": "the one table to check, by the name of the job that builds it"},
    "every": {
        "help": "keep running, with a micro-batch at an interval such as '5 minutes'"
    },
    "close_after": {"help": "delay, such as '7 days', after which a window is final"},
    "keep_running": {
        "action": "store_true",
        "help": "keep running until SIGINT or SIGTERM",
    },
    "cutoffs": {
        "type": instant,
        "nargs": "*",
        "help": "load times at which to cut the history into runs",
    },
    "restart_at": {"type": instant, "help": "poll time at which the first run ends"},
    "second_from": {"type": instant, "help": "load time at which the first cycle ends"},
    "retention_days": {
        "type": int,
        "help": "days for which superseded deliveries stay in staging",
    },
    "size": {"type": int, "help": "number of articles to draw"},
    "topic_count": {"type": int, "help": "number of topics to find"},
    "bins": {"type": int, "help": "number of confidence bins"},
    "gap_minutes": {
        "type": int,
        "help": "longest pause between loads that is not reported",
    },
    "old_days": {
        "type": int,
        "help": "age in days beyond which a publication time is implausible",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 if a data quality check fails."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlake", description="News-feed warehousing and sentiment analytics."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag, required=parameter.default is parameter.empty, **OPTIONS[name]
                )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser
