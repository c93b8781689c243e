"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no MERGE, and overwriting a folder deletes the old rows before the new ones exist.
Here each write is staged in a hidden folder and committed by renaming that folder to ``<version>-<kind>[-<step>]``.
The current snapshot consists of the latest ``full`` commit and all later commits. Long runs of appends or patches
are compacted into one commit, ``<version>-<first version>_<kind>[-<step>]``, so a read opens few folders.
Like a streaming checkpoint, this requires a single writer at a time and a file system with atomic renames.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedlake.operators.incremental import upsert
from feedlake.operators.joins import join_null_safe
from feedlake.operators.screens import KeyScreen
from feedlake.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    build_empty_query,
)
from feedlake.session import PARQUET_CODEC
from feedlake.sources.files import Folder
from feedlake.sources.inputs import create_stream_reader

FULL, APPEND, PATCH = "full", "append", "patch"
COMMITTED_GLOB = "[0-9]*"
TOMBSTONE_SCHEMA = {"_removed": "boolean"}

# Tiered compaction threshold: this many commits of one kind are compacted into one, and likewise for those results.
FOLD_AT = 24
# Patches add overhead to every read. Once they reach this share of the table size, compaction rewrites the whole table.
MAX_PATCH_RATIO = 0.1
# Up to this size, joining all rows to the patches is cheaper than a second scan to filter out unaffected rows.
MAX_UNFILTERED_BYTES = 2**20


class Commit(NamedTuple):
    """Commit metadata parsed from a committed folder's name."""

    name: str
    version: int
    kind: str
    step: int | None
    first_version: int

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, kind, *step = name.split("-", 2)
        first_version, _, kind = kind.rpartition("_")
        return cls(
            name,
            int(version),
            kind,
            int(step[0]) if step else None,
            int(first_version or version),
        )

    @property
    def writes(self) -> int:
        return self.version - self.first_version + 1


class Table:
    """A versioned Parquet table with a declared schema.

    Every write takes an optional ``step``: a number that increases with each run or micro-batch.
    A write whose step the table has already reached is a no-op, so a restarted job cannot load a batch twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = (),
        after_commit: Callable[["Table"], object] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self._after_commit = after_commit
        self._written: set[str] = set()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._newest().version

    def last_step(self) -> int | None:
        return self._newest().step

    def last_replaced(self) -> int:
        """Return the version of the latest full overwrite, or 0 if there is none."""
        return next(
            (commit.version for commit in self._live_commits() if commit.kind == FULL),
            0,
        )

    def has_reached(self, step: int) -> bool:
        last_step = self.last_step()
        return last_step is not None and last_step >= step

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self._live_commits()
        if all(commit.kind != PATCH for commit in commits):
            return self._scan(commits, self.schema)
        return (
            self._patched(commits)
            .filter(~col("_removed").eqNullSafe(True))
            .select(*self.schema)
        )

    def read_appended(self, after_version: int) -> DataFrame:
        """Read the rows appended after the given version, without a full table scan."""
        commits = map(Commit.parse, self.folder.names_descending(COMMITTED_GLOB))
        newer = takewhile(
            lambda commit: commit.version > after_version and commit.kind != FULL,
            commits,
        )
        return self._scan(
            [
                commit
                for commit in newer
                if commit.kind == APPEND and commit.writes == 1
            ],
            self.schema,
        )

    def stream_appended(self) -> DataFrame:
        """Read the appended rows as a stream. Only committed writes are visible."""
        return create_stream_reader(self.spark, self.schema).parquet(
            self.folder.child(f"{COMMITTED_GLOB}-{APPEND}*")
        )

    def replace(self, df: DataFrame, step: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._commit(FULL, conform_to_schema(df, self.schema), step)

    def append(self, df: DataFrame, step: int | None = None) -> None:
        """Append rows without modifying existing ones."""
        self._commit(APPEND, conform_to_schema(df, self.schema), step)
        self._fold()

    def merge(self, df: DataFrame, step: int | None = None) -> None:
        """Upsert rows by key, rewriting the table (copy-on-write). Use for batches that affect most keys."""
        self.replace(
            upsert(self.read(), conform_to_schema(df, self.schema), self.key), step
        )

    def patch(
        self, df: DataFrame, step: int | None = None, removed: Column | None = None
    ) -> None:
        """Upsert rows by key, writing only those rows (merge-on-read). Use for batches that affect few keys.

        Keys of rows that match the ``removed`` condition are deleted. Key comparison is null-safe.
        """
        removed = lit(False) if removed is None else removed
        if self.version() == 0:
            self.replace(df.filter(~removed), step)
            return
        self._commit(
            PATCH,
            conform_to_schema(
                df.withColumn("_removed", removed), self.schema | TOMBSTONE_SCHEMA
            ),
            step,
        )
        self._fold()

    def compact(self) -> None:
        """Rewrite the current snapshot as one folder of evenly sized files."""
        self.replace(self.read().hint("rebalance"))

    def as_sql(self) -> str:
        """Return a query over the current snapshot, for use in a catalog view. The table must have no live patches."""
        commits = self._live_commits()
        if any(commit.kind == PATCH for commit in commits):
            raise ValueError(
                f"compact {self.folder.path} before reading its files directly"
            )
        if not commits:
            return build_empty_query(self.schema)
        names = ",".join(commit.name for commit in commits)
        return f"SELECT * FROM parquet.`{self.folder.path}/{{{names}}}`"

    def superseded_folders(self) -> list[str]:
        """List folders outside the current snapshot, which a retention policy can expire once streams are past them."""
        live = {commit.name for commit in self._live_commits()}
        return [
            self.folder.child(name)
            for name in self.folder.names_descending(COMMITTED_GLOB)
            if name not in live
        ]

    def discard_own_superseded(self) -> None:
        """Delete the superseded folders written by this instance. Folders from earlier runs are never deleted."""
        for name in self._written - {commit.name for commit in self._live_commits()}:
            self.folder.remove(name)
            self._written.remove(name)

    def _newest(self) -> Commit:
        return Commit.parse(
            next(self.folder.names_descending(COMMITTED_GLOB), f"0-{FULL}")
        )

    def _live_commits(self) -> list[Commit]:
        names = self.folder.names(COMMITTED_GLOB)
        commits = []
        end = len(names)
        while end and not (commits and commits[-1].kind == FULL):
            commits.append(commit := Commit.parse(names[end - 1]))
            end = (
                end - 1
                if commit.writes == 1
                else bisect_left(names, f"{commit.first_version:08d}")
            )
        return commits

    def _patched(self, commits: list[Commit]) -> DataFrame:
        """Return the rows and tombstones in the given commits that are not superseded by a later patch among them.

        Only rows that predate a patch and may match one of its keys are joined; the rest are only scanned.
        """
        commit_dfs = {
            commit: self._scan([commit], self.schema | TOMBSTONE_SCHEMA).withColumn(
                "_version", lit(commit.version)
            )
            for commit in commits
        }
        last_patch_version = max(
            commit.version for commit in commits if commit.kind == PATCH
        )
        older_commits = [
            commit for commit in commits if commit.version < last_patch_version
        ]
        current_dfs = [
            df for commit, df in commit_dfs.items() if commit not in older_commits
        ]
        patches_df = reduce(
            DataFrame.union,
            (df for commit, df in commit_dfs.items() if commit.kind == PATCH),
        )
        candidates_df = reduce(
            DataFrame.union,
            (commit_dfs[commit] for commit in older_commits),
            patches_df.limit(0),
        )
        if self._bytes(older_commits) > MAX_UNFILTERED_BYTES:
            key_filter = KeyScreen.of(patches_df, self.key)
            current_dfs.append(key_filter.rejected(candidates_df))
            candidates_df = key_filter.admitted(candidates_df)
        patch_versions_df = patches_df.groupBy(*self.key).agg(
            F.max("_version").alias("_patched_in")
        )
        is_superseded = col("_version") < col("_patched_in")
        current_dfs.append(
            join_null_safe(
                candidates_df, patch_versions_df, self.key, "left_anti", is_superseded
            )
        )
        return reduce(DataFrame.union, current_dfs).drop("_version")

    def _fold(self) -> None:
        while len(live := self._live_commits()) >= FOLD_AT:
            same_tier = list(
                takewhile(
                    lambda c: c.kind == live[0].kind and c.writes < 2 * live[0].writes,
                    live,
                )
            )
            if len(same_tier) < FOLD_AT:
                return
            if live[0].kind == APPEND:
                self._commit(
                    f"{same_tier[-1].first_version}_{APPEND}",
                    self._scan(same_tier, self.schema),
                    None,
                )
            elif self._bytes(
                [c for c in live if c.kind == PATCH]
            ) < MAX_PATCH_RATIO * self._bytes(live):
                self._commit(
                    f"{same_tier[-1].first_version}_{PATCH}",
                    self._patched(same_tier).hint("rebalance"),
                    None,
                )
            else:
                self.compact()

    def _bytes(self, commits: list[Commit]) -> int:
        return sum(self.folder.size(commit.name) for commit in commits)

    def _scan(self, commits: list[Commit], schema: Schema) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *(self.folder.child(commit.name) for commit in commits)
        )

    def _commit(self, kind: str, df: DataFrame, step: int | None) -> None:
        latest_commit = self._newest()
        if step is None:
            step = latest_commit.step
        elif latest_commit.step is not None and step <= latest_commit.step:
            return
        temp_name = f"_pending-{uuid.uuid4().hex}"
        df.write.parquet(self.folder.child(temp_name), compression=PARQUET_CODEC)
        name = f"{latest_commit.version + 1:08d}-{kind}" + (
            "" if step is None else f"-{step}"
        )
        self.folder.rename(temp_name, name)
        self._written.add(name)
        if self._after_commit:
            self._after_commit(self)
