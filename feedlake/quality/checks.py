"""Declarative column checks: not null, uniqueness and referential integrity."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

FAILURES_PER_VALUE_SQL = f"""
    CASE WHEN value IS NULL THEN if(kind = '{NOT_NULL}', copies, 0)
         WHEN kind = '{UNIQUE}' AND copies > 1 THEN 1
         WHEN kind = '{RELATIONSHIPS}' AND NOT in_parent THEN copies
         ELSE 0
    END"""


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. ``parent`` is set only for relationship checks."""

    table: str
    column: str
    kind: str
    parent: str | None = None


def not_null(table: str, *columns: str) -> list[Check]:
    """Build a not-null check per column. Each row with a null counts as one failure."""
    return [Check(table, column, NOT_NULL) for column in columns]


def unique(table: str, *columns: str) -> list[Check]:
    """Build a uniqueness check per column. Each duplicated non-null value counts as one failure."""
    return [Check(table, column, UNIQUE) for column in columns]


def relationship(table: str, column: str, parent: str) -> Check:
    """Build a foreign key check against the same column in ``parent``. Each row with an unmatched non-null key fails."""
    return Check(table, column, RELATIONSHIPS, parent)


WAREHOUSE_CHECKS = (
    *not_null("build_clean", "clean_id", "link", "published_at", "title"),
    *unique("build_clean", "clean_id", "link"),
    *not_null("build_source_dim", "source_id", "source_name"),
    *unique("build_source_dim", "source_id"),
    *not_null("build_date_dim", "date_key", "full_date"),
    *unique("build_date_dim", "date_key"),
    *not_null(
        "build_events",
        "event_id",
        "source_id",
        "date_key",
        "published_at",
        "load_timestamp",
    ),
    *unique("build_events", "event_id"),
    relationship("build_events", "source_id", parent="build_source_dim"),
    relationship("build_events", "date_key", parent="build_date_dim"),
    *not_null(
        "daily_trends",
        "date",
        "total_count",
        "positive_count",
        "neutral_count",
        "negative_count",
    ),
    *unique("daily_trends", "date"),
    *not_null("overall_daily", "date", "source_id", "total_count"),
)


def get_table_checks(
    table: str | None, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> list[Check]:
    """Return the checks for ``table``, or all checks if it is None."""
    return [check for check in checks if table in (None, check.table)]


def run_checks(
    checks: Sequence[Check], read: Callable[[str], DataFrame], by_hash: bool = False
) -> DataFrame:
    """Return one row per check: ``failures``, the table's ``row_count`` and the smallest failing value as ``example``.

    Each table is scanned once, without joins, regardless of the number of checks: child and parent values
    are counted in a single aggregation. Partial aggregation runs before the shuffle, so a heavily skewed
    value costs no more than a rare one.

    With ``by_hash``, uniqueness is checked on 64-bit hashes. A pass is still conclusive, but a failure may be
    a hash collision and must be confirmed against the original values.
    """
    if not checks:
        raise ValueError("there are no checks to run")

    def get_check_field(field: str) -> Column:
        return expr(
            f"array({', '.join(repr(getattr(check, field)) for check in checks)})[check_no]"
        )

    return (
        _select_check_values(checks, read, by_hash)
        .groupBy("check_no", "value")
        .agg(F.sum("copies").alias("copies"), bool_or("in_parent").alias("in_parent"))
        .withColumn("kind", get_check_field("kind"))
        .withColumn("failures", expr(FAILURES_PER_VALUE_SQL))
        .groupBy("check_no")
        .agg(
            get_check_field("table").alias("table_name"),
            get_check_field("column").alias("column_name"),
            get_check_field("kind").alias("check_name"),
            F.sum("failures").alias("failures"),
            F.sum("copies").alias("row_count"),
            expr("min(if(failures > 0, value, NULL))").alias("example"),
        )
        .drop("check_no")
    )


def _select_check_values(
    checks: Sequence[Check], read: Callable[[str], DataFrame], by_hash: bool
) -> DataFrame:
    """Unpivot to one row of ``check_no``, ``value``, ``copies`` and ``in_parent`` per check and input row."""
    exprs_by_table = defaultdict(list)
    for check_no, check in enumerate(checks):
        value_expr = (
            f"if({check.column} IS NULL, NULL, '')"
            if check.kind == NOT_NULL
            else f"string({check.column})"
        )
        if by_hash and check.kind == UNIQUE:
            value_expr = f"if({check.column} IS NULL, NULL, string(unhex(hex(xxhash64({value_expr})))))"
        exprs_by_table[check.table].append(f"{check_no}, {value_expr}, 1, false")
        if check.parent:
            exprs_by_table[check.parent].append(f"{check_no}, {value_expr}, 0, true")
    unpivoted_dfs = [
        read(table).selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (check_no, value, copies, in_parent)"
        )
        for table, exprs in exprs_by_table.items()
    ]
    # Add a zero-count placeholder row per check so that empty tables still produce a result.
    check_ids_df = unpivoted_dfs[0].sparkSession.range(len(checks), numPartitions=1)
    return reduce(DataFrame.union, unpivoted_dfs).union(
        check_ids_df.selectExpr("int(id)", "NULL", "0", "false")
    )
