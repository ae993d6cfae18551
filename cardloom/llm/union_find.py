"""Distributed union-find on DataFrames. Each round of unions and each path compression step runs in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.scratch import ScratchSpace

# Late rounds have few edges, so shuffle overhead would far exceed the actual work.
_SINGLE_TASK_BYTES = 2**21


def union_find(
    edges: DataFrame, scratch: ScratchSpace, roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component as ``root``. Root nodes have no row.

    ``edges`` has two long columns. Pass a previous result as ``roots`` to extend it incrementally. Each round attaches
    every root to its smallest adjacent root, then flattens the trees by pointer jumping. The number of components with
    remaining edges at least halves every two rounds. Neighbors are only aggregated with ``min``, so the edges of a
    high-degree node are never collected in a single task.
    """
    edges = scratch.table(edges.toDF("high", "low"), one_task_bytes=_SINGLE_TASK_BYTES)
    if roots is None:
        roots = edges.limit(0).toDF("node", "root")
    while True:
        cross_component_edges = with_roots(
            with_roots(edges, roots, "high", "one"), roots, "low", "other"
        ).filter("one != other")
        edges = cross_component_edges.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        edges = scratch.table(edges, one_task_bytes=_SINGLE_TASK_BYTES)
        if edges.isEmpty():
            return roots
        roots = _compress_paths(
            roots.union(edges.groupBy("high").agg(F.min("low"))), scratch
        )


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str = "root"
) -> DataFrame:
    """Add ``root_col`` with the root of each node in ``node_col``. Unmatched nodes are their own root."""
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.ifnull(root_col, node_col)
    )


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    while True:
        parents = scratch.table(parents, one_task_bytes=_SINGLE_TASK_BYTES)
        grandparents = with_roots(parents, parents, "root", "above")
        if grandparents.filter("above != root").isEmpty():
            return parents
        parents = grandparents.select("node", F.col("above").alias("root"))
