"""Exact arithmetic on counts, so that floating-point error cannot affect rounding or sort order."""

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    lit,
    struct,
    try_divide,
    when,
)

_DIGIT_BASE = 10**18


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid 64-bit overflow in products."""
    return count.cast("decimal(38,0)")


def percent(count: Column, total: Column | str) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimal places, or null if the total is 0.

    The decimal quotient has a scale of 14, which makes the rounding exact for any total below 10**12.
    """
    return F.round(try_divide(count * lit(Decimal(100)), total), 2).cast(
        "decimal(23,2)"
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact, tie-preserving sort key for a fraction with a denominator from 1 to 10**18.

    The key is a struct of the integer part and the first 36 decimal places, computed by long division.
    """
    digits = []
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    for place in range(3):
        digits.append(call_function("div", dividend, divisor).alias(f"place_{place}"))
        dividend = dividend % divisor * _DIGIT_BASE
    return struct(*digits)


def square_fraction_sort_key(root: Column, denominator: Column) -> Column:
    """Build an exact, tie-preserving sort key for ``root ** 2 / denominator``, for integers of up to 38 digits.

    The square can exceed the precision of every Spark numeric type, so a UDF divides it using Python integers,
    keeping 256 fractional bits.
    """

    @arrow_udf("binary")
    def encode_quotient(roots: pa.Array, denominators: pa.Array) -> pa.Array:
        pairs = zip(roots.to_pylist(), denominators.to_pylist())
        return pa.array(
            [((int(r) ** 2 << 256) // int(d)).to_bytes(64) for r, d in pairs],
            pa.binary(),
        )

    return encode_quotient(to_wide_decimal(root), to_wide_decimal(denominator))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
