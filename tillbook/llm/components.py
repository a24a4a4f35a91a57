"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise


def _min_neighbours(edges_df: DataFrame, node_column: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS inner"))
        .filter(F.col("inner"))
        .isEmpty()
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) rows for the undirected edges (a, b) in ``pairs_df``, omitting the roots themselves.

    A root is its component's minimum node. The edge count never grows, and neighbours are aggregated, never collected.
    """
    edges_df = materialise(
        pairs_df.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        # Reconnect each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum neighbour.
        large_star_df = skew_join(
            edges_df, _min_neighbours(edges_df, "low"), "low"
        ).selectExpr("high", "nvl(lowest, low) AS low")
        small_star_df = skew_join(
            large_star_df, _min_neighbours(large_star_df, "high"), "high"
        )
        edges_df = materialise(
            small_star_df.selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return edges_df.selectExpr("high AS node", "low AS root")


def map_to_roots(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    joined_df = skew_join(df, components_df.withColumnRenamed("node", column), column)
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")
