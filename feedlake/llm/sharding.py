"""Hilbert curve sharding, which clusters rows so that a filter on any of several columns can skip most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    grouping,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from feedlake.operators.ordered import BLOCK_ROWS, with_preceding_sum
from feedlake.session import materialize

MAX_BITS_PER_DIMENSION = 16
MAX_SHARDS = 1_000_000


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break_cols: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the zero-based position within the shard) to every row.

    Each dimension (a numeric, string or temporal column) is quantised into ``2 ** bits`` cells with roughly equal
    row counts, with nulls in the first cell. Rows are sorted by their cell's Hilbert index, then by
    ``tie_break_cols``, and split into contiguous shards whose sizes differ by at most one row. With a ``weight``
    column, each shard's total weight is instead within one row's weight of the mean; nulls and weights below 1 count
    as 1. A large cell can span shards, so a hot source skews neither shards nor tasks. Duplicate rows each get their
    own slot. If there are fewer rows than shards, some shards are empty.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    if not dimensions or not 1 <= bits <= min(
        MAX_BITS_PER_DIMENSION, 63 // len(dimensions)
    ):
        raise ValueError(
            f"each dimension takes 1 to {MAX_BITS_PER_DIMENSION} bits, and all together at most 63"
        )
    axis_cols = [f"axis_{n}" for n in range(len(dimensions))]
    tie_aliases = [f"tie_{n}" for n in range(len(tie_break_cols))]
    base_df = df.drop("curve_index", "shard", "slot")
    keyed_df = base_df.select(
        struct("*").alias("row"),
        *(
            col(name).alias(alias)
            for name, alias in zip(
                [*dimensions, *tie_break_cols], [*axis_cols, *tie_aliases]
            )
        ),
        (greatest(col(weight), lit(1)) if weight else lit(1))
        .cast("long")
        .alias("weight"),
    )
    cell_bounds = _compute_cell_bounds(keyed_df, axis_cols, bits)

    @arrow_udf("long")
    def compute_curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [_quantise(axis, *bounds) for axis, bounds in zip(values, cell_bounds)],
                bits,
            )
        )

    indexed_df = keyed_df.select(
        "row",
        "weight",
        *tie_aliases,
        compute_curve_index(*axis_cols).alias("curve_index"),
    )
    ranked_df = _with_running_total(indexed_df, ["curve_index", *tie_aliases], "weight")
    ranked_df = ranked_df.withColumn(
        "shard", expr(f"int(cast(below as decimal(20)) * {num_shards} div total)")
    )
    if weight:
        return _with_shard_slots(ranked_df).select(
            "row.*", "curve_index", "shard", "slot"
        )
    slot = expr(f"below - (shard * total + {num_shards - 1}) div {num_shards}")
    return ranked_df.select("row.*", "curve_index", "shard", slot.alias("slot"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new directory per shard. Each file covers a contiguous curve range, keeping Parquet statistics tight."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid point (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved axis bits now form the index in Gray code; decode it to binary.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _with_running_total(
    df: DataFrame, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the sums of ``value_col`` over preceding rows (``below``) and all rows (``total``). Ties break arbitrarily."""
    numbered_df = df.orderBy(*order_cols).withColumn(
        "_row", monotonically_increasing_id()
    )
    return with_preceding_sum(
        numbered_df, [], expr(f"_row div {BLOCK_ROWS}"), "_row", value_col
    ).drop("_row")


def _compute_cell_bounds(
    df: DataFrame, axis_cols: list[str], bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and ids of each axis's non-empty cells, from an exact histogram of all rows."""
    axis_index = coalesce(
        *(when(grouping(axis) == 0, n) for n, axis in enumerate(axis_cols))
    )
    histogram_df = df.groupingSets([[axis] for axis in axis_cols], *axis_cols).agg(
        axis_index.alias("axis"), count("*").alias("rows")
    )
    ranked_df = _with_running_total(histogram_df, ["axis", *axis_cols], "rows")
    # The running total spans all axes in sequence. Each value is assigned to the cell containing its middle row.
    rows_per_axis = f"(total div {len(axis_cols)})"
    cell = expr(
        f"(below % {rows_per_axis} + rows div 2) * {1 << bits} div {rows_per_axis}"
    )
    bounds = ranked_df.groupBy("axis", cell.alias("cell")).agg(
        *(F.min(axis).alias(axis) for axis in axis_cols)
    )
    bounds = bounds.toArrow().sort_by("cell")
    axis_bounds = [bounds.select([axis, "cell"]).drop_null() for axis in axis_cols]
    return [(table[0].to_numpy(), table[1].to_numpy()) for table in axis_bounds]


def _quantise(
    values: pa.Array, lower_bounds: np.ndarray, cell_ids: np.ndarray
) -> np.ndarray:
    quantised = np.zeros(len(values), np.int64)
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    quantised[values.is_valid().to_numpy(zero_copy_only=False)] = cell_ids[
        np.searchsorted(lower_bounds, non_null, "right") - 1
    ]
    return quantised


def _with_shard_slots(ranked_df: DataFrame) -> DataFrame:
    unit_weight_df = ranked_df.select(
        "row", "curve_index", "shard", col("below").alias("place"), lit(1).alias("one")
    )
    numbered_df = _with_running_total(unit_weight_df, ["place"], "one")
    shard_offsets_df = materialize(
        numbered_df.groupBy("shard").agg(F.min("below").alias("first"))
    )
    return numbered_df.join(broadcast(shard_offsets_df), "shard").withColumn(
        "slot", col("below") - col("first")
    )
