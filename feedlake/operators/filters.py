"""Filters on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but only after the columns in the condition have been computed.

    Catalyst's predicate pushdown inlines a column's expression once per reference in the filter, which can parse
    or score every text many times. Wrapping the condition in a generator blocks the pushdown.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )
