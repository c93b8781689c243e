"""Order-dependent operations on groups that are too large for a single task.

A regular window sends an entire group to one task. These operators split each group into blocks, process
the blocks in parallel, and then run a window over one summary row per block to propagate results between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
)

from feedlake.operators.joins import join_null_safe
from feedlake.session import materialize

# Must be a power of two so that each sorted partition starts on a block boundary.
BLOCK_ROWS = 1 << 16


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], block_id: Column, order: str, value_col: str
) -> DataFrame:
    """Add ``below`` (exclusive running sum of ``value_col``) and ``total`` (its sum) per group of a histogram.

    ``block_id`` must group a bounded number of adjacent bins and be non-decreasing in the sort order.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    group_window = Window.partitionBy(*keys).orderBy("_block")
    blocked_df = materialize(df.withColumn("_block", block_id))
    offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(group_window) - col("_sum")).alias("_offset"),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    prefix_sum = col("_offset") + F.sum(value_col).over(block_window) - col(value_col)
    return join_null_safe(blocked_df, offsets, [*keys, "_block"]).select(
        *df.columns, prefix_sum.alias("below"), "total"
    )


def with_row_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``below`` (zero-based position in the group) and ``total`` (group size). The sort order must be unique."""
    blocked_df = _sort_into_blocks(df, [*keys, *order], BLOCK_ROWS).withColumn(
        "_one", lit(1)
    )
    return with_preceding_sum(blocked_df, keys, col("_block"), "_row", "_one").select(
        *df.columns, "below", "total"
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's keys, value and ``previous`` (the lagged value, null for the first row of a group).

    The sort order must be unique within each group, and ``value_col`` must not contain nulls.
    """
    blocked_df = materialize(
        _sort_into_blocks(df, [*keys, *order], block_rows).select(
            *keys, "_block", "_row", value_col
        )
    )
    lagged_df = blocked_df.withColumn(
        "previous",
        lag(value_col).over(Window.partitionBy(*keys, "_block").orderBy("_row")),
    )
    boundaries = blocked_df.groupBy(*keys, "_block").agg(
        min_by(value_col, "_row").alias(value_col),
        max_by(value_col, "_row").alias("_last"),
    )
    block_starts = boundaries.withColumn(
        "previous", lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    )
    columns = [*keys, value_col, "previous"]
    return (
        lagged_df.filter(col("previous").isNotNull())
        .select(*columns)
        .union(block_starts.select(*columns))
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Column,
    detail: Column,
    weight: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Collapse each run of consecutive rows with the same state in a group into one row (gaps and islands).

    The sort order must be unique within each group. Returns the keys plus ``run`` (numbered from 1), ``weight``
    (summed over the run), ``first`` and ``last`` (the ``detail`` of the run's first and last rows), and ``next``
    (the ``detail`` of the row following the run, if any).
    """
    annotated_df = df.withColumns(
        {"_state": state, "_detail": detail, "_weight": weight}
    )
    window = Window.partitionBy("_block", *keys).orderBy("_row")
    state_changed = lag("_row").over(window).isNotNull() & ~col("_state").eqNullSafe(
        lag("_state").over(window)
    )
    # A partial run is the part of a run within one block. ``_piece`` numbers them from 0 per group and block.
    partial_runs = materialize(
        _sort_into_blocks(annotated_df, [*keys, *order], block_rows)
        .withColumn("_changed", state_changed)
        .withColumn(
            "_piece",
            count_if("_changed").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("_block", *keys, "_piece", "_state")
        .agg(
            F.sum("_weight").alias("weight"),
            min_by("_detail", "_row").alias("first"),
            max_by("_detail", "_row").alias("last"),
            (F.min("_row") % block_rows == 0).alias("_opens_block"),
        )
        .withColumn(
            "next",
            lead("first").over(Window.partitionBy("_block", *keys).orderBy("_piece")),
        )
    )
    # Only groups that start a block can span multiple blocks. Runs in all other groups are already complete.
    boundary_keys = materialize(partial_runs.filter("_opens_block").select(*keys))
    full_runs = join_null_safe(
        partial_runs, boundary_keys, keys, "left_anti"
    ).withColumn("run", col("_piece") + 1)
    merged_runs = _merge_partial_runs(
        join_null_safe(partial_runs, boundary_keys, keys, "left_semi"), keys
    )
    return merged_runs.union(full_runs.select(*merged_runs.columns))


def _sort_into_blocks(
    df: DataFrame, order: Sequence[str], block_rows: int
) -> DataFrame:
    """Sort globally, then add a monotonically increasing ``_row`` ID and the corresponding ``_block`` ID.

    The sort reads its input twice. The sort order is unique, so IDs are deterministic across task retries.
    """
    numbered_df = df.orderBy(*order).withColumn("_row", monotonically_increasing_id())
    return numbered_df.withColumn("_block", expr(f"_row div {block_rows}"))


def _merge_partial_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_block")
    continues_run = (row_number().over(window) > 1) & col("_opening").eqNullSafe(
        lag("_closing").over(window)
    )
    block_summaries = (
        partial_runs.groupBy(*keys, "_block")
        .agg(
            min_by("_state", "_piece").alias("_opening"),
            max_by("_state", "_piece").alias("_closing"),
            min_by("first", "_piece").alias("_head"),
            F.max("_piece").alias("_changes"),
        )
        .withColumn("_new_runs", col("_changes") + when(continues_run, 0).otherwise(1))
        .select(
            *keys,
            "_block",
            (F.sum("_new_runs").over(window) - col("_changes")).alias("_opening_run"),
            lead("_head").over(window).alias("_next_head"),
        )
    )
    return (
        join_null_safe(partial_runs, block_summaries, [*keys, "_block"])
        .groupBy(*keys, (col("_opening_run") + col("_piece")).alias("run"))
        .agg(
            F.sum("weight").alias("weight"),
            min_by("first", "_block").alias("first"),
            max_by("last", "_block").alias("last"),
            max_by(coalesce("next", "_next_head"), "_block").alias("next"),
        )
    )
