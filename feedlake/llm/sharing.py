"""Broadcast helpers for models and word tables, which each Python worker deserializes once and reuses across tasks."""

import pickle
import zlib
from collections.abc import Callable
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size as a compressed cloudpickle, so executors do not need its code installed."""
    compressed = zlib.compress(cloudpickle.dumps(value), 1)
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(zlib.decompress, compressed))
    )


class _DeferredCall:
    """Wrapper that unpickles to the result of ``function(argument)``."""

    def __init__(self, function: Callable, argument: object):
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call
