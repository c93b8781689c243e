"""Incremental daily aggregates that handle late and edited articles at a cost proportional to the new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedlake.functions.labels import (
    COUNT_COLUMNS,
    label_counts,
    title_label,
    with_label_shares,
)
from feedlake.functions.timestamps import publication_date
from feedlake.operators.incremental import add_counts
from feedlake.operators.joins import join_null_safe
from feedlake.session import materialize
from feedlake.sources.table import Table


class IncrementalLabelCounter:
    """Incrementally maintains a table of label counts, grouped by the table's key.

    A narrow state table tracks the group and label under which each link is counted. When a link is
    redelivered, its previous count is retracted. Stored text is never reread or rescored.
    """

    def __init__(self, fact: Table):
        self.fact = fact
        schema = {
            "link": "string",
            **{column: fact.schema[column] for column in fact.key},
            "label": "string",
        }
        self.counted = Table(fact.spark, f"{fact.folder.path}_links", schema, ["link"])
        self._arriving = Table(fact.spark, f"{fact.folder.path}_arriving", schema)

    def apply(self, scored: DataFrame, step: int, **audit_columns: Column) -> None:
        """Add scored articles (at most one per link) to the counts, retracting earlier versions of the same links.

        Only groups whose counts change are written, with ``audit_columns`` added. Groups that become empty are deleted.
        """
        # A retried step reuses the input rows it persisted and skips writes that were already committed.
        self._arriving.replace(
            scored.withColumns({"date": publication_date(), "label": title_label()}),
            step,
        )
        incoming = self._arriving.read()
        updates = with_label_shares(self._changed_groups(incoming)).withColumns(
            audit_columns
        )
        self.fact.patch(updates, step, removed=col("total_count") == 0)
        self.counted.patch(incoming, step)

    def _changed_groups(self, incoming: DataFrame) -> DataFrame:
        retractions = join_null_safe(
            self.counted.read(), incoming.select("link"), ["link"], "left_semi"
        )
        deltas = (
            incoming.withColumn("sign", lit(1))
            .unionByName(retractions.withColumn("sign", lit(-1)))
            .groupBy(*self.fact.key)
            .agg(*label_counts(col("label"), weight=col("sign")))
            .filter(" OR ".join(f"{column} != 0" for column in COUNT_COLUMNS))
        )
        return add_counts(
            self.fact.read(), materialize(deltas), self.fact.key, COUNT_COLUMNS
        )
