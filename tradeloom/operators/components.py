"""Connected components of a graph stored as an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tradeloom.operators.joins import join_summary
from tradeloom.workspace import checkpoint


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map every ``node`` to the ``root`` of its component, which is the component's smallest node.

    ``edges`` contains the ``group_keys`` columns, which identify separate graphs, and the endpoints ``node``
    and ``root`` in either order. Roots and isolated nodes get no output row.

    Alternates large-star and small-star steps until the graph is a star forest, regardless of path length. The
    edge count never grows (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    edges = _orient_edges(edges, group_keys)
    while not _is_star_forest(edges, group_keys):
        edges = _small_star(_large_star(edges, group_keys), group_keys)
    return edges


def _orient_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return checkpoint(
        edges.where(col("node") != col("root"))
        .select(*group_keys, *endpoints)
        .distinct()
    )


def _min_neighbours(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, group_keys).withColumnRenamed(
        "node", "root"
    )
    joined = join_summary(edges, min_neighbours, [*group_keys, "root"], "left")
    return _orient_edges(
        joined.withColumn("root", coalesce("lowest", "root")), group_keys
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_summary(
        edges, _min_neighbours(edges, group_keys), [*group_keys, "node"]
    )
    endpoints = [
        explode(array("node", "root")).alias("node"),
        col("lowest").alias("root"),
    ]
    return _orient_edges(joined.select(*group_keys, *endpoints), group_keys)


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        *group_keys, posexplode(array("node", "root")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*group_keys, "end").agg(
        bool_or(col("side") == 0).alias("points"), count("*").alias("n")
    )
    return degrees.where(col("points") & (col("n") > 1)).isEmpty()
