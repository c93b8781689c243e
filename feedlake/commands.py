"""Production jobs, intended to run on a schedule or continuously.

The jobs persist their progress in a shared output directory, so each can be stopped and restarted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from feedlake import datasets
from feedlake.plans import archiving, ingestion, repairs
from feedlake.plans.cycle import Cycle, QualityError, raise_on_failure
from feedlake.plans.hourly import build_stage_report
from feedlake.plans.warehouse import Warehouse
from feedlake.quality.checks import get_table_checks, run_checks
from feedlake.scoring import classifier
from feedlake.scoring.jobs import draw_sample
from feedlake.scoring.neural import LanguageModel, NeuralClassifier
from feedlake.session import materialize
from feedlake.sources.inputs import read_input, read_staging, stream_input
from feedlake.streaming.loader import Loader


def ingest(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Publish, land and load new entries from the available feed polls, and return the staging table."""
    polls_df = stream_input(spark, data_dir, "feed_polls", whole_backlog=True)
    return ingestion.ingest(
        polls_df, output_dir, read_input(spark, data_dir, "seen_links"), every=every
    ).read()


def load(
    spark: SparkSession, landing_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append JSON array files landed by an external consumer to the staging table, and return the load history."""
    loader = Loader(spark, output_dir)
    loader.load_folder(landing_dir, current_timestamp(), every)
    return loader.history.read()


def cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    quarantine: bool = False,
    incremental: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run the hourly cycle over historical and newly loaded staging rows. Fail if a quality check fails."""
    warehouse = Warehouse(spark, output_dir, database)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    results = Cycle(warehouse, scorer, quarantine, incremental).run(
        _read_all_staged_rows(spark, data_dir, output_dir)
    )
    raise_on_failure(results)
    return build_stage_report(spark, results)


def repair(
    spark: SparkSession, data_dir: str, output_dir: str, database: str | None = None
) -> DataFrame:
    """Repair the fact tables after a cycle so they match a full rebuild. Fail if a quality check fails."""
    warehouse = Warehouse(spark, output_dir, database)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    return repairs.repair_facts(
        warehouse, _read_all_staged_rows(spark, data_dir, output_dir), scorer
    )


def archive(
    spark: SparkSession, output_dir: str, retention_days: int = archiving.RETENTION_DAYS
) -> DataFrame:
    """Archive superseded deliveries past the retention period, and return staging and archive row counts.

    Applies to deliveries staged by ``ingest`` or ``load``.
    """
    return archiving.archive_superseded(
        Loader(spark, output_dir).staging, retention_days
    )


def check(spark: SparkSession, output_dir: str, table: str | None = None) -> DataFrame:
    """Run data quality checks on one or all stored warehouse tables. Fail if any check fails."""
    report_df = materialize(
        run_checks(get_table_checks(table), Warehouse(spark, output_dir).read)
    )
    if failed := report_df.filter("failures > 0").collect():
        raise QualityError(
            "; ".join(
                f"{r.table_name} {r.check_name}({r.column_name}): {r.failures}"
                for r in failed
            )
        )
    return report_df


def score(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Rescore the warehouse's enriched articles, for example after a lexicon update."""
    warehouse = Warehouse(spark, output_dir)
    scored_df = datasets.load_lexicon_scorer(spark, data_dir).score(
        warehouse.read("build_enriched")
    )
    warehouse.table("score_sentiment").replace(scored_df)
    return warehouse.read("score_sentiment")


def predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Classify the warehouse's enriched articles, or a sample of them, with the linear or neural classifier."""
    warehouse = Warehouse(spark, output_dir)
    articles_df = warehouse.read("build_enriched")
    if size is not None:
        articles_df = draw_sample(articles_df, size).repartition(
            spark.sparkContext.defaultParallelism
        )
    model = (
        NeuralClassifier(LanguageModel(spark, model_dir))
        if model_dir
        else datasets.classifier(spark, data_dir)
    )
    warehouse.table("predict_sentiment").replace(classifier.predict(articles_df, model))
    return warehouse.read("predict_sentiment")


def _read_all_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    history_df = read_staging(spark, data_dir)
    loaded_df = Loader(spark, output_dir).staging.read()
    return history_df.union(loaded_df.select(*history_df.columns))
