"""Spark session configuration, and shared storage for data that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.files import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so filters on load time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A pipeline cycle generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tables are mostly text and hexadecimal keys, and are nearly twice as large with Spark's default codec.
PARQUET_CODEC = "zstd"

_scratch_folders: dict[tuple[str, str], Folder] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("feedlake").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def fixed_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition setting for streams and cached DataFrames, which adaptive execution cannot tune.

    Uses one partition per core, but on a cluster at least Spark's default, because executors may still be starting.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            cores if _is_local_mode(spark) else max(cores, 200)
        )
    }


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path under the shared folder."""
    if output_dir:
        return str(output_dir)
    folder = f"{get_shared_folder(spark)}/feedlake-output-{uuid.uuid4().hex}"
    log.info("no output folder was given; writing to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Folder(
            spark, f"{cache_key[1]}/feedlake-scratch-{uuid.uuid4().hex}"
        )
        _scratch_folders[cache_key].create_until_exit()
    return _scratch_folders[cache_key].child(uuid.uuid4().hex)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast only if it really is small.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        with default_settings(
            rows.sparkSession, fixed_partition_settings(rows.sparkSession)
        ):
            yield rows.persist()
    finally:
        rows.unpersist()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
