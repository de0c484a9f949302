"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from coppice.session import checkpoint


def connected_components(
    links: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Map each ``doc_id`` in ``links(doc_id, other_id)`` to the smallest id in its component.

    Returns ``(doc_id, component_id)`` for all but the smallest id of each component. Each step
    uses partial aggregations and joins that adaptive query execution can split on skew, so no task
    has to collect all of a node's neighbors. The iteration count is logarithmic in practice.

    Args:
        materialize: Persists the edges after each iteration. A checkpoint keeps the partition count
            it was written with, whereas a Parquet table is split by size when read.
    """
    pairs = links.filter(col("doc_id") != col("other_id")).select(
        greatest("doc_id", "other_id").alias("node"),
        least("doc_id", "other_id").alias("parent"),
    )
    edges = materialize(pairs.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).toDF("parent", "lowest")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has two parents, or a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, children)"
    )
    degrees = endpoints.groupBy("id").agg(
        (F.sum("parents") + F.max("children")).alias("roles")
    )
    return not degrees.filter("roles > 1").count()
