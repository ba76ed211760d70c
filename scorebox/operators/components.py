"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Each step is a per-node minimum and a join. No step collects adjacency lists or increases the edge count, and the number
of steps is logarithmic in the length of the longest path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from scorebox.sources.scratch import Workspace, materialize

EDGES_PER_FILE = 250_000

Materializer = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`.

    Each input edge connects a `node` to a smaller `parent`. Component roots have no row of their own in the result.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.materialize(edges)
        # Avoid small files: every step writes the edges, and the session's partition count is sized for far more rows.
        num_files = 1 + edges.count() // EDGES_PER_FILE

        def checkpoint(df: DataFrame) -> DataFrame:
            return workspace.materialize(df.coalesce(num_files))

        while not _is_star_forest(edges):
            edges = _small_star(_large_star(edges, checkpoint), checkpoint)
        return materialize(edges)


def _large_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _find_min_parents(edges, checkpoint).withColumnRenamed(
        "node", "parent"
    )
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    source_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(_find_min_parents(edges, checkpoint), "node")
    return checkpoint(
        joined.select(
            source_node.alias("node"), col("smallest").alias("parent")
        ).distinct()
    )


def _find_min_parents(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    # Materializing gives this join side its own shuffle, so Spark can split a high-degree node's skewed partition.
    return checkpoint(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("is_parent").alias("always_parent")
    )
    return degrees.filter((col("links") > 1) & (col("always_parent") == 0)).isEmpty()
