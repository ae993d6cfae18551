"""Recommend checklists using cluster-based collaborative filtering.

Collectors are clustered by label propagation, repeated several times with different tie-breaking.
Themes are ranked by popularity within each cluster, and each collector is recommended the top themes
across their clusters. There are no pairwise collector or theme comparisons, so cost scales with the
number of follows, regardless of skew from popular themes or very active collectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, row_number, top_n_per_group
from cardloom.workspace import checkpointed

_NUM_CLUSTERINGS = 8
# An extra cluster contains all collectors. Its weight is low, so it only breaks ties and pads short lists.
_GLOBAL_CLUSTER_ID = 0
_GLOBAL_CLUSTER_WEIGHT = 0.01
# Accumulate scores as scaled integers so that sums do not depend on the order of addition.
_SCORE_SCALE = 10**12

_FOLLOW_KEY = ["collector_id", "theme_id"]


def get_followed_themes(box_marks: DataFrame) -> DataFrame:
    """Return one row per collector and marked theme, with the earliest mark timestamp as ``started``."""
    return box_marks.groupBy(*_FOLLOW_KEY).agg(F.min("marked_at").alias("started"))


def cluster_collectors(follows: DataFrame) -> DataFrame:
    """Assign each collector one cluster label (``circle``) per clustering run.

    Each theme starts with its own label. Collectors take the most frequent label among their themes,
    themes take the most frequent label among their followers, and collectors are then updated once more.
    """

    def get_most_frequent_label(labeled_edges: DataFrame, node_col: str) -> DataFrame:
        label_counts = labeled_edges.groupBy(node_col, "grouping", "circle").count()
        top_label = F.max_by("circle", F.struct("count", "circle"))
        return label_counts.groupBy(node_col, "grouping").agg(top_label.alias("circle"))

    replicated_edges = follows.select(
        *_FOLLOW_KEY, F.explode(F.lit(list(range(_NUM_CLUSTERINGS)))).alias("grouping")
    )
    labeled_edges = replicated_edges.withColumn(
        "circle", F.xxhash64("grouping", "theme_id")
    )
    for node_col in _FOLLOW_KEY:
        labeled_edges = skew_safe_join(
            replicated_edges,
            get_most_frequent_label(labeled_edges, node_col),
            [node_col, "grouping"],
        )
    return get_most_frequent_label(labeled_edges, "collector_id").drop("grouping")


def recommend(follows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each collector's ``top_n`` themes followed only by others, or all such themes if there are fewer."""
    follows = follows.select(*_FOLLOW_KEY)
    follows = checkpointed(
        Groups.of(follows, "collector_id").scan(
            follows, ["theme_id"], own_no=row_number()
        )
    )
    global_cluster = follows.filter("own_no = 1").select(
        "collector_id", F.lit(_GLOBAL_CLUSTER_ID)
    )
    clustered_follows = checkpointed(
        skew_safe_join(
            follows, cluster_collectors(follows).union(global_cluster), ["collector_id"]
        )
    )

    # Fetch one extra rank per followed theme, so a cluster's best ``top_n`` new themes survive the anti join.
    follow_number = F.col("own_no")
    ranks = F.sequence(
        F.when(follow_number == 1, 1).otherwise(follow_number + top_n),
        follow_number + top_n,
    )
    candidate_ranks = clustered_follows.select(
        "collector_id", "circle", F.explode(ranks).alias("place")
    )
    scores = (
        skew_safe_join(
            candidate_ranks,
            _rank_themes_by_cluster(clustered_follows).hint("merge"),
            ["circle", "place"],
            "inner",
        )
        .groupBy(*_FOLLOW_KEY)
        .agg((F.sum("points") / (_SCORE_SCALE * _NUM_CLUSTERINGS)).alias("score"))
        .join(follows, _FOLLOW_KEY, "left_anti")
    )
    ranked = top_n_per_group(
        scores, ["collector_id"], [F.desc("score"), "theme_id"], top_n, "rec_rank"
    )
    return ranked.select("collector_id", "rec_rank", "theme_id", "score")


def recommend_with_holdout(box_marks: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend themes, holding out the latest theme (``held_out``) of each collector with at least three."""
    follows = checkpointed(get_followed_themes(box_marks))
    latest_theme = F.max_by("theme_id", F.struct("started", "theme_id"))
    holdout = follows.groupBy("collector_id").agg(
        F.when(F.count("*") >= 3, latest_theme).alias("held_out")
    )
    training = skew_safe_join(follows, holdout, ["collector_id"]).filter(
        ~F.equal_null("theme_id", "held_out")
    )
    return recommend(training, top_n).join(holdout, "collector_id")


def _rank_themes_by_cluster(clustered_follows: DataFrame) -> DataFrame:
    """Rank themes within each cluster (``place``) and score them by the share of members following (``points``)."""
    follower_counts = checkpointed(
        clustered_follows.groupBy("circle", "theme_id").agg(
            F.count("*").alias("followers")
        )
    )
    ranked_themes = Groups.of(follower_counts, "circle").scan(
        follower_counts, [-F.col("followers"), "theme_id"], place=row_number()
    )
    cluster_sizes = (
        clustered_follows.filter("own_no = 1")
        .groupBy("circle")
        .agg(F.count("*").alias("members"))
    )
    weight = F.when(
        F.col("circle") == _GLOBAL_CLUSTER_ID, _GLOBAL_CLUSTER_WEIGHT
    ).otherwise(1.0)
    scaled_score = F.ceil(F.col("followers") / F.col("members") * weight * _SCORE_SCALE)
    return skew_safe_join(ranked_themes, cluster_sizes, ["circle"]).select(
        "circle", "place", "theme_id", scaled_score.alias("points")
    )
