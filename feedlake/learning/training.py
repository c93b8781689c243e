"""Shared helpers for MLlib training jobs."""

import logging
import math
import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

EXAMPLES_PER_TASK = 20_000
SEED = 7


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition the examples evenly based on the row count, and sort each partition for a deterministic order.

    Small partitions are wasteful: each task sends a model-sized gradient per iteration, regardless of its row count.
    """
    partitions = min(
        math.ceil(row_count / EXAMPLES_PER_TASK),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(max(partitions, 1)).sortWithinPartitions(*df.columns)


def build_kmeans(cluster_count: int) -> KMeans:
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    return KMeans(k=cluster_count, seed=SEED, maxIter=20, solver="row")


def save_model(model: PipelineModel, folder: str, name: str) -> str:
    """Save a model under ``models`` in the job's folder, keeping earlier versions, and return its path."""
    path = f"{folder}/models/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    log.info("saved the model as %s", path)
    return path
