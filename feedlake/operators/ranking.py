"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Columns, order: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles at most ``limit``
    rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_group(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row of each group."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
