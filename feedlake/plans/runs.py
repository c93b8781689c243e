"""Plans numbered incremental runs and the load-time range that each one covers.

Rows can reach staging late, from a partially written load or a backfill. To detect them, each run saves statistics
(a ``Census``): the staged row count and an ID checksum per hour of load time. The next run starts after the latest
load counted, or at the first hour whose statistics have changed. A run therefore always extends to the present, and
its deliveries take precedence over all those before its range. Unlike a file manifest, the statistics stay valid
when staging is compacted or moved. Computing them does not read entry payloads.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, unix_micros, when, xxhash64

from feedlake.functions.timestamps import MICROS_PER_HOUR, floor_time
from feedlake.sources.files import Folder
from feedlake.sources.inputs import read_staging
from feedlake.sources.table import Table

# By default, staged history is backfilled monthly: one run up to each cutoff, then one for the remainder.
BACKFILL_CUTOFFS = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))

Cutoffs = Sequence[datetime]


class LoadTimeRange(NamedTuple):
    """A half-open range ``[start, end)`` of load times in epoch microseconds. None means unbounded."""

    start: int | None = None
    end: int | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to rows loaded in this range. The bounds are literals, which allows predicate pushdown."""
        for bound, comparison in zip(self, (">=", "<")):
            if bound is not None:
                df = df.filter(f"load_timestamp {comparison} timestamp_micros({bound})")
        return df


class Census(NamedTuple):
    """Staging statistics: ``[hour, row count, checksum]`` per load hour, and the exclusive upper load-time bound."""

    hours: list[list[int]]
    end: int | None

    def recount(self, staging: DataFrame) -> tuple["Census", LoadTimeRange | None]:
        """Return current staging statistics and a range covering all rows not previously counted, if any."""
        load_micros = unix_micros("load_timestamp")
        was_counted = lit(False) if self.end is None else load_micros < self.end
        checksum = xxhash64(load_micros, "id").bitwiseAND(0xFFFF)
        current, prior = (
            array(count(c), F.sum(c)) for c in (checksum, when(was_counted, checksum))
        )
        by_hour = staging.groupBy(
            unix_micros(floor_time("load_timestamp", MICROS_PER_HOUR)).alias("hour")
        )
        # Safe to collect: there is at most one row per calendar hour.
        hours = sorted(
            by_hour.agg(
                current.alias("now"),
                prior.alias("before"),
                F.max(load_micros).alias("newest"),
            ).collect()
        )
        stats = Census(
            [[row.hour, *row.now] for row in hours],
            hours[-1].newest + 1 if hours else None,
        )
        saved_totals = {hour: totals for hour, *totals in self.hours}
        changed_hours = [
            row.hour
            for row in hours
            if row.before[0] and row.before != saved_totals.get(row.hour)
        ]
        if changed_hours:
            return stats, LoadTimeRange(changed_hours[0])
        return stats, (
            LoadTimeRange(self.end)
            if any(row.now != row.before for row in hours)
            else None
        )


class Run(NamedTuple):
    """A 1-based run number and the staged rows to process, which may include previously processed rows."""

    number: int
    staged: DataFrame


class RunLog:
    """Write-ahead log of each run's load-time range and staging statistics, stored in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._notes = Folder(spark, path)
        self.last = int(
            next(self._notes.names_descending("*.json"), "0").removesuffix(".json")
        )

    def census(self) -> Census:
        return (
            Census(*self._read(self.last)["census"]) if self.last else Census([], None)
        )

    def span(self, run_number: int) -> LoadTimeRange:
        return LoadTimeRange(*self._read(run_number)["span"])

    def span_after(self, run_number: int) -> LoadTimeRange:
        """Return an open-ended range covering all later runs, so that a lagging table can catch up."""
        starts = [
            self.span(later_run).start
            for later_run in range(run_number + 1, self.last + 1)
        ]
        return LoadTimeRange(None if None in starts else min(starts, default=None))

    def add(self, span: LoadTimeRange, stats: Census) -> None:
        self._notes.write(
            f"{self.last + 1:08d}.json",
            json.dumps({"span": span, "census": stats}).encode(),
        )
        self.last += 1

    def _read(self, run_number: int) -> dict:
        return json.loads(self._notes.read(f"{run_number:08d}.json"))


def plan_pending_runs(
    table: Table, data_dir: str, folder: str, cutoffs: Cutoffs = ()
) -> Iterator[Run]:
    """Plan a run for any new staged rows, and yield the runs not yet applied to the table.

    Cutoffs only split the initial backfill: one run up to each cutoff, and one for the remainder.
    """
    log = RunLog(table.spark, f"{folder}/runs")
    staging = read_staging(table.spark, data_dir)
    stats, span = log.census().recount(staging)
    start = log.span(log.last).end if log.last else None
    if start is not None or cutoffs and not log.last:
        for cutoff in sorted(cutoffs):
            end = (cutoff - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
            if start is None or end > start:
                log.add(LoadTimeRange(start, end), Census([], None))
                start = end
        span = LoadTimeRange(start)
    if span:
        log.add(span, stats)
    for run_number in range((table.last_step() or 0) + 1, log.last + 1):
        yield Run(run_number, log.span(run_number).of(staging))
