"""The hourly cycle: build eleven outputs in order, run quality checks on each, and stop at the first failure."""

import json
import logging
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedlake.functions.timestamps import publication_date
from feedlake.models import rollups
from feedlake.models.deliveries import (
    get_latest_typed_articles,
    validate_deliveries,
    parse_deliveries,
    nullify_untied_entries,
)
from feedlake.models.dimensions import build_date_dimension, source_dimension
from feedlake.models.facts import articles_to_events, enrich_events, join_dimension_keys
from feedlake.operators.incremental import get_new_rows
from feedlake.plans.load_rules import (
    LoadRule,
    insert_above_mark,
    insert_new,
    insert_new_of_rebuilt,
    merge_rebuilt,
    filter_from_watermark_day,
    replace_span,
)
from feedlake.plans.runs import RunLog, LoadTimeRange
from feedlake.plans.warehouse import VIEWS, Warehouse
from feedlake.scoring.lexicon import LexiconScorer
from feedlake.sources.files import Folder
from feedlake.sources.table import Table

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

STAGES = (
    "build_base",
    "build_clean",
    "build_source_dim",
    "build_date_dim",
    "build_events",
    "build_enriched",
    "score_sentiment",
    "daily_trends",
    "source_daily",
    "source_sentiment_view",
    "overall_daily",
)

DAILY_FACTS = {
    "daily_trends": rollups.headline_labels_by_day,
    "source_daily": rollups.headline_labels_by_source,
    "overall_daily": rollups.overall_labels_by_source,
}

# Load rule for each table when its rows are computed from the full history.
LOAD_RULES: dict[str, LoadRule] = {
    "quarantine_deliveries": Table.replace,
    "build_base": Table.replace,
    "build_clean": Table.replace,
    "build_source_dim": Table.merge,
    "build_date_dim": Table.merge,
    "build_events": merge_rebuilt,
    "build_enriched": insert_new_of_rebuilt,
    "score_sentiment": Table.replace,
    **dict.fromkeys(DAILY_FACTS, insert_above_mark),
}

# Patching preserves key uniqueness in these tables, so rows that already passed their checks need no revalidation.
PATCHED_STAGES = ("build_clean", "build_events")


def build_incremental_rules(span: LoadTimeRange) -> dict[str, LoadRule]:
    """Return the load rules to use when tables containing text are computed from a single load-time range."""
    return LOAD_RULES | {
        "quarantine_deliveries": partial(replace_span, span=span),
        "build_base": partial(replace_span, span=span),
        **dict.fromkeys(PATCHED_STAGES, Table.patch),
        "build_enriched": insert_new,
        "score_sentiment": Table.append,
    }


class StageResult(NamedTuple):
    """The outcome of a stage. ``row_count`` and ``failed_checks`` are None for skipped stages."""

    cycle: int
    position: int
    stage: str
    status: str
    row_count: int | None = None
    failed_checks: list[str] | None = None


class QualityError(RuntimeError):
    """Raised when a table fails its data quality checks."""


class Cycle:
    """Runs load cycles against a warehouse.

    With ``quarantine``, deliveries that would fail a check are quarantined first. With ``incremental``, only
    deliveries added to staging since the last cycle are parsed, scored, written and checked; a late-arriving delivery
    also triggers reprocessing of those loaded after it (see ``runs``). The tables match those of a full cycle as long
    as the lexicon is unchanged. Full and incremental cycles can be run in any order.

    A cycle completes by writing its results to the warehouse's ``cycles`` folder. Until then, the next run resumes
    the same cycle: tables already written are checked but not reloaded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        scorer: LexiconScorer,
        quarantine: bool = False,
        incremental: bool = False,
    ):
        self.warehouse = warehouse
        self.scorer = scorer
        self.quarantine = quarantine
        self.incremental = incremental
        self._journal = Folder(warehouse.spark, f"{warehouse.folder}/cycles")

    def run(
        self, staging: DataFrame, stop_after: str | None = None
    ) -> list[StageResult]:
        """Run or resume a cycle. A failed stage's write is not rolled back, and subsequent stages are skipped."""
        cycle_id = (
            int(
                next(self._journal.names_descending("*.json"), "0").removesuffix(
                    ".json"
                )
            )
            + 1
        )
        run_log = self._plan(staging, cycle_id)
        previously_passed = self._passed_stages(cycle_id - 1)
        results = []
        for position, stage in enumerate(STAGES, start=1):
            if results and results[-1].status != PASSED:
                results.append(StageResult(cycle_id, position, stage, SKIPPED))
                continue
            self._build(stage, staging, run_log)
            is_patched = (
                self.incremental
                and stage in PATCHED_STAGES
                and stage in previously_passed
            )
            row_count, failed_checks = self.warehouse.inspect(
                stage, run_log.span(cycle_id) if is_patched else None
            )
            status = FAILED if failed_checks else PASSED
            log.info(
                "cycle %d, %s: %s with %d rows", cycle_id, stage, status, row_count
            )
            results.append(
                StageResult(cycle_id, position, stage, status, row_count, failed_checks)
            )
            if stage == stop_after and status == PASSED:
                return results
        json_lines = "\n".join(json.dumps(result._asdict()) for result in results)
        self._journal.write(f"{cycle_id:08d}.json", json_lines.encode())
        return results

    def _plan(self, staging: DataFrame, cycle_id: int) -> RunLog:
        run_log = RunLog(self.warehouse.spark, f"{self.warehouse.folder}/cycle_spans")
        while run_log.last < cycle_id:
            staging_counts, span = run_log.census().recount(staging)
            run_log.add(span or LoadTimeRange(staging_counts.end), staging_counts)
        return run_log

    def _passed_stages(self, cycle_id: int) -> set[str]:
        json_lines = (
            self._journal.read(f"{cycle_id:08d}.json").splitlines() if cycle_id else []
        )
        return {
            result["stage"]
            for result in map(json.loads, json_lines)
            if result["status"] == PASSED
        }

    def _build(self, stage: str, staging: DataFrame, run_log: RunLog) -> None:
        if stage in VIEWS:
            self.warehouse.publish_views()
        elif not (table := self.warehouse.table(stage)).has_reached(run_log.last):
            span = (
                run_log.span_after(table.last_step() or 0)
                if self.incremental
                else LoadTimeRange()
            )
            if stage == "build_base" and self.quarantine:
                self._load("quarantine_deliveries", staging, span, None)
            self._load(stage, staging, span, run_log.last)

    def _load(
        self, table_name: str, staging: DataFrame, span: LoadTimeRange, step: int | None
    ) -> None:
        rules = build_incremental_rules(span) if self.incremental else LOAD_RULES
        rules[table_name](
            self.warehouse.table(table_name),
            self._model(table_name, staging, span),
            step,
        )

    def _model(
        self, table_name: str, staging: DataFrame, span: LoadTimeRange
    ) -> DataFrame:
        """Compute a table's rows from its persisted upstream tables."""
        read, filter_span = self.warehouse.read, span.of
        if table_name in DAILY_FACTS:
            return DAILY_FACTS[table_name](
                filter_from_watermark_day(
                    self.warehouse.table(table_name), read("score_sentiment")
                )
            )
        match table_name:
            case "quarantine_deliveries":
                return validate_deliveries(
                    parse_deliveries(filter_span(staging))
                ).faulty
            case "build_base":
                deliveries = nullify_untied_entries(
                    parse_deliveries(filter_span(staging)), filter_span(staging)
                )
                return (
                    validate_deliveries(deliveries).usable
                    if self.quarantine
                    else deliveries
                )
            case "build_clean":
                return get_latest_typed_articles(filter_span(read("build_base")))
            case "build_source_dim":
                return source_dimension(read("build_clean"), staging)
            case "build_date_dim":
                is_complete = self.incremental and _calendar_covers_articles(
                    read(table_name), filter_span(read("build_clean"))
                )
                return (
                    read(table_name)
                    if is_complete
                    else build_date_dimension(read("build_clean"))
                )
            case "build_events":
                articles = filter_span(read("build_clean"))
                return articles_to_events(
                    join_dimension_keys(
                        articles, read("build_source_dim"), read("build_date_dim")
                    )
                )
            case "build_enriched":
                return enrich_events(filter_span(read("build_events")))
            case "score_sentiment":
                unscored_df = filter_span(read("build_enriched"))
                if self.incremental and not filter_span(read(table_name)).isEmpty():
                    unscored_df = get_new_rows(
                        filter_span(read(table_name)), unscored_df, ["event_id"]
                    )
                return self.scorer.score(unscored_df)
        raise ValueError(f"the cycle does not build {table_name}")


def raise_on_failure(results: Iterable[StageResult]) -> None:
    """If a stage failed, raise a ``QualityError`` naming the stage and its failed checks."""
    for result in results:
        if result.status == FAILED:
            raise QualityError(
                f"{result.stage} failed its checks: {'; '.join(result.failed_checks)}"
            )


def _calendar_covers_articles(date_dim: DataFrame, articles: DataFrame) -> bool:
    """Return whether the date dimension is contiguous and already covers every article's publication date."""
    min_date, max_date, day_count = date_dim.agg(
        F.min("full_date"), F.max("full_date"), count("*")
    ).first()
    is_contiguous = day_count > 0 and (max_date - min_date).days + 1 == day_count
    return (
        is_contiguous
        and articles.filter(~publication_date().between(min_date, max_date)).isEmpty()
    )
