"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedlake.operators.joins import join_salted
from feedlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to a ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every node into the
    node with the smallest hash among itself and its neighbours. The graph shrinks by a constant factor, so even a
    long chain needs only a logarithmic number of iterations. Each iteration is materialized to truncate the lineage.
    Salted joins spread the edges of high-degree nodes and the members of giant components across many tasks.
    """
    mappings = []
    while not mappings or edges.count():
        mapping, edges = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_salted(
            mapping,
            components.toDF("component", "final"),
            ["component"],
            ["node"],
            "left",
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the node-to-representative mapping and the edges between representatives."""
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hashed_endpoints = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    representative = F.min(least(*hashed_endpoints))["node"].alias("component")
    nodes = materialize(
        endpoints.groupBy("node").agg(representative, count("*").alias("degree"))
    )
    mapping = nodes.drop("degree")
    degrees = nodes.drop("component")
    for endpoint in "ab":
        edges = join_salted(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            ["a", "b"],
            counts=degrees.toDF(endpoint, "count"),
        )
    edges = edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
    remaining_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return mapping, materialize(remaining_edges.distinct())
