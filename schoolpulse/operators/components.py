"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.skew import with_group_aggregates
from schoolpulse.session import new_scratch_folder
from schoolpulse.sources.tables import Table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node ID in its component.

    ``input_edges`` must have two node ID columns. Root nodes have no output row of their own.
    """
    spark = input_edges.sparkSession
    node_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("other")
    )
    # Materialize to a table for accurate size statistics. A checkpoint inherits its plan's size
    # estimate, which the joins raise to a power on each iteration until planning dominates runtime.
    edge_table = Table(spark, new_scratch_folder(spark, "components"), edges.schema)
    edge_table.replace(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges := edge_table.read()):
        edge_table.replace(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min(F.least("node", "other")).alias("lowest")
    return with_group_aggregates(edges, ["node"], [min_neighbour], spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root or has a root as its only neighbour."""
    not_converged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
