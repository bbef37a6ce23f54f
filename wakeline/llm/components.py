"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
increases the edge count. Each node's minimum neighbour is computed with partial aggregation and
joined back, so no task holds all neighbours of a high-degree node at once. Every step is
materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from wakeline.operators.balance import Lookup, join_lookup
from wakeline.sources.workspace import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component_id``, its smallest reachable node.

    The smallest node of each component is omitted from the output. Duplicate edges, self-loops and
    edges with a null endpoint are ignored.
    """
    edges_df = materialize(_orient_edges(raw_edges_df).distinct())
    while True:
        min_neighbours = Lookup(_find_min_neighbours(edges_df))
        if min_neighbours.rows.filter("not is_leaf").count() == 0:
            return edges_df.toDF("node", "component_id")
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, min_neighbours)))
        )


def with_components(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own id if it is not in ``components_df``."""
    lookup_df = components_df.withColumnRenamed("node", id_column)
    joined_df = join_lookup(df, lookup_df, [id_column], "left")
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))


def _orient_edges(raw_edges_df: DataFrame) -> DataFrame:
    edges_df = raw_edges_df.toDF("a", "b").filter("a != b")
    return edges_df.selectExpr("greatest(a, b) as high", "least(a, b) as low")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour.

    The graph has converged to a set of stars when all of these nodes are leaves.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) as (node, neighbour)"
    )
    return (
        bidirectional_df.groupBy("node")
        .agg(F.min("neighbour").alias("least"), (count("*") == 1).alias("is_leaf"))
        .filter("least < node")
    )


def _large_star(edges_df: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = min_neighbours.select(col("node").alias("low"), "least").join_to(
        edges_df, ["low"], "left"
    )
    return joined_df.selectExpr("high", "coalesce(least, low) as low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = join_lookup(edges_df, min_neighbours_df, ["high"])
    return joined_df.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()
