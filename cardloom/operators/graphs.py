"""Graph algorithms whose iteration count is logarithmic in the length of a chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import staged

# A cyclic path doubles in length on every iteration. No shortest path reaches this limit.
_ENDLESS_ROUTE = 2**60


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component (``component``).

    ``links`` is a two-column undirected edge list. Nodes that are their own component label are omitted.
    Large-star and small-star steps alternate until each component is a star centered on its smallest node
    (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Neighbors are only
    aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    """
    edges = staged(_orient_edges(links, *links.columns))
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _orient_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = links.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return edges.filter("high != low").distinct()


def _get_min_neighbors(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return skew_safe_join(edges, _get_min_neighbors(edges, "low"), ["low"]).select(
        "high", F.ifnull("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(
        skew_safe_join(edges, _get_min_neighbors(edges, "high"), ["high"]).withColumn(
            "moved", relinked_node
        ),
        "moved",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return node_degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def compute_root_distances(links: DataFrame) -> DataFrame:
    """Compute the shortest distance (``steps``) from each non-root ``node`` to a root, a node without a parent.

    ``links`` holds distinct ``node`` and ``parent`` pairs. ``steps`` is null if all paths end in a cycle.
    The state is a table of paths from a node to an ancestor; a path with a null ``target`` has
    reached a root. Each iteration extends a path with its target's completed path, and skips over a
    target that has only one open path (pointer jumping). Linear chains therefore halve in length,
    and a branch costs at most one iteration.
    """
    children = links.select("node").distinct()
    non_root_targets = children.select(
        F.col("node").alias("parent"), F.col("node").alias("target")
    )
    paths = skew_safe_join(links, non_root_targets, ["parent"]).select(
        "node", "target", F.lit(1).cast("long").alias("steps")
    )
    is_complete = F.isnull("target")
    previous_progress = None
    while True:
        paths = staged(paths)
        open_path_count, *progress = paths.agg(
            F.count("target"),
            F.count_if(is_complete),
            F.sum(F.when(is_complete, F.col("steps")).cast("decimal(38)")),
        ).first()
        if not open_path_count or progress == previous_progress:
            return children.join(
                paths.filter(is_complete).drop("target"), "node", "left"
            )
        previous_progress = progress
        paths = _extend_paths(paths)


def _extend_paths(paths: DataFrame) -> DataFrame:
    is_complete = F.isnull("target")
    steps = F.col("steps")
    out_degree = F.col("ways")
    next_hops = paths.groupBy("node").agg(
        F.min(F.when(is_complete, steps)).alias("to_root"),
        F.count("target").alias("ways"),
        F.min("target").alias("next_target"),
        F.min(F.when(~is_complete, steps)).alias("next_steps"),
    )
    current_path = F.struct("target", "steps")
    root_path = F.struct(
        F.lit(None).alias("target"), (steps + F.col("to_root")).alias("steps")
    )
    shortcut_path = F.struct(
        F.col("next_target").alias("target"),
        (steps + F.col("next_steps")).alias("steps"),
    )
    extended_paths = (
        skew_safe_join(
            paths.filter(~is_complete),
            next_hops.withColumnRenamed("node", "target"),
            ["target"],
            "inner",
        )
        .select(
            "node",
            F.inline(
                F.array(
                    root_path,
                    F.when(out_degree > 1, current_path).otherwise(shortcut_path),
                )
            ),
        )
        .filter((steps < _ENDLESS_ROUTE) & ~F.equal_null("node", "target"))
    )
    return (
        extended_paths.unionByName(paths.filter(is_complete))
        .groupBy("node", "target")
        .agg(F.min("steps").alias("steps"))
    )
