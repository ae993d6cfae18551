"""Exact set similarity joins for finding themes with nearly the same cards.

Themes are compared by Jaccard similarity using prefix filtering. With cards in a global order of
ascending frequency, two similar themes must share several of their first cards. Only these prefixes
are joined, and the few candidate pairs are verified by their full overlap (Xiao, Wang, Lin and Yu, WWW 2008;
Wang, Li and Feng, SIGMOD 2012). The most frequent cards sort last and are excluded from the join.

Cards that are skewed even within the prefixes are never used as join keys. Themes with such cards ("dense" themes)
are compared in tiles: near duplicates only if they share a partition signature, and families only until connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import integer_divide
from cardloom.operators import set_tiles
from cardloom.operators.graphs import connected_components
from cardloom.operators.joins import (
    count_shared_items,
    get_skew_threshold,
    find_skewed_keys,
    skew_safe_join,
)
from cardloom.operators.scans import Groups
from cardloom.operators.set_tiles import (
    Sets,
    get_sets_per_block,
    spanning_pairs,
    compute_tiled_overlaps,
)
from cardloom.operators.theme_sets import (
    deduplicate_identical_themes,
    rank_cards_by_frequency,
    twins,
)
from cardloom.workspace import checkpointed, staged

# Prefixes are extended by this fraction of the required overlap and must then share that many cards.
# This prunes nearly all false-positive candidate pairs.
_PREFIX_MARGIN = Fraction(1, 10)

# The number of parts per hash bucket of cards, and the number of those parts combined into one signature.
_PARTS, _SIGNED_PARTS = 8, 3

_PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]


def _ceil_fraction(fraction: Fraction, size_col: str) -> Column:
    return integer_divide(
        F.col(size_col) * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Prefix index for a given similarity threshold, with one representative per group of identical themes.

    ``dense`` holds the entries for skewed cards, or None if there are none. ``prefixes`` holds all other entries.
    """

    members: DataFrame
    twins: DataFrame
    prefixes: DataFrame
    dense: DataFrame | None
    threshold: Fraction

    @classmethod
    def build(cls, memberships: DataFrame, min_similarity: float) -> "_PrefixIndex":
        threshold = Fraction(min_similarity).limit_denominator(1_000)
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        canonical_mapping = twins(memberships)
        ranked_cards = rank_cards_by_frequency(
            deduplicate_identical_themes(memberships, canonical_mapping),
            Groups.of(memberships, "theme_id"),
        )

        def is_in_prefix(overlap_ratio: Fraction) -> Column:
            return F.col("place") <= F.col("size") - _ceil_fraction(
                overlap_ratio, "size"
            ) + _ceil_fraction(threshold * _PREFIX_MARGIN, "size")

        # The smaller theme of a pair shares a larger fraction of its cards, so a shorter prefix is sufficient.
        prefixes = ranked_cards.filter(
            is_in_prefix(threshold) & (F.col("holders") > 1)
        ).select(
            "card",
            "theme_id",
            "size",
            is_in_prefix(2 * threshold / (1 + threshold)).alias("in_short_prefix"),
        )
        prefixes = checkpointed(prefixes)
        skewed_cards = find_skewed_keys(prefixes, ["card"])
        if skewed_cards is None:
            return cls(memberships, canonical_mapping, prefixes, None, threshold)
        dense_prefixes = staged(
            skew_safe_join(prefixes, skewed_cards, ["card"], "left_semi")
        )
        return cls(
            memberships,
            canonical_mapping,
            skew_safe_join(prefixes, skewed_cards, ["card"], "left_anti"),
            dense_prefixes,
            threshold,
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return similar pairs and their overlap (``shared``), including all whose prefixes share no skewed card."""
        short_prefixes = (
            self.prefixes.filter("in_short_prefix")
            .drop("in_short_prefix")
            .toDF("card", "small", "small_size")
        )
        prefix_matches = short_prefixes.join(
            self.prefixes.drop("in_short_prefix").toDF("card", "large", "large_size"),
            "card",
        )
        is_ordered = F.struct("small_size", "small") < F.struct("large_size", "large")
        passes_size_filter = F.col("small_size") >= _ceil_fraction(
            self.threshold, "large_size"
        )
        match_counts = (
            prefix_matches.filter(is_ordered & passes_size_filter)
            .groupBy(*_PAIR_COLUMNS)
            .count()
        )
        candidate_pairs = match_counts.filter(
            F.col("count")
            >= _ceil_fraction(self.threshold * _PREFIX_MARGIN, "small_size")
        ).select(*_PAIR_COLUMNS)

        join_sides = (
            self.members.withColumnRenamed("theme_id", name)
            for name in ("small", "large")
        )
        union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
        meets_threshold = (
            F.col("shared") * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return (
            count_shared_items(candidate_pairs, *join_sides, ["card"])
            .filter(meets_threshold)
            .select("small", "large", "shared")
        )

    def sets(self, probes: DataFrame, signature: Column, *family_cols: str) -> Sets:
        """Build one side of a tiled comparison. A pair's required overlap is the sum of both themes' contributions."""
        overlap_contribution = F.col("size") * float(
            self.threshold / (1 + self.threshold)
        )
        return Sets.of(
            self.members.select("theme_id", "card"),
            probes.select("theme_id", signature, overlap_contribution, *family_cols),
        )


def near_duplicate_themes(
    memberships: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Return all theme pairs with a Jaccard similarity of at least ``min_similarity``, with the smaller id first."""
    index = _PrefixIndex.build(memberships, min_similarity)
    pairs = index.ordinary_pairs()
    if index.dense is not None:
        signature_sets = index.sets(
            staged(_build_partition_signatures(index)), F.col("signature")
        )
        all_pairs = pairs.union(
            compute_tiled_overlaps(signature_sets, signature_sets)
        ).filter("small != large")
        ordered_ids = F.least("small", "large").alias("small"), F.greatest(
            "small", "large"
        ).alias("large")
        pairs = all_pairs.select(*ordered_ids, "shared").distinct()
    pairs = pairs.union(
        index.twins.filter("theme_id != twin").select("twin", "twin", "size").distinct()
    )
    for side, theme_col in (("small", "one"), ("large", "other")):
        # Rebalance first so that the pairs of a large group of identical themes do not end up in a single task.
        pairs = skew_safe_join(
            pairs.hint("rebalance"),
            index.twins.toDF(theme_col, side, f"{side}_size"),
            [side],
            "inner",
        )
    return pairs.filter("small != large OR one < other").select(
        F.least("one", "other").alias("theme_a"),
        F.greatest("one", "other").alias("theme_b"),
        F.col("shared").alias("shared_cards"),
        (
            F.col("shared")
            / (F.col("small_size") + F.col("large_size") - F.col("shared"))
        ).alias("similarity"),
    )


def _build_partition_signatures(index: _PrefixIndex) -> DataFrame:
    """Build signatures for the dense themes so that similar themes share at least one (Arasu et al., VLDB 2006).

    Cards are hashed into enough buckets that two similar themes differ by at most five cards in some bucket. At least
    three of that bucket's eight parts are then equal, and each combination of three parts forms a signature. The bucket
    count depends on the smaller theme's size class, so a theme gets signatures for every class a match could fall in.
    """
    threshold, size = index.threshold, F.col("size")

    def get_size_class(smaller_size: Column) -> Column:
        max_differences = integer_divide(
            smaller_size * (threshold.denominator - threshold.numerator),
            threshold.numerator,
        )
        return F.ceil(
            2 * F.log2(integer_divide(max_differences, _PARTS - _SIGNED_PARTS + 1) + 1)
        )

    size_classes = F.sequence(
        get_size_class(_ceil_fraction(threshold, "size")), get_size_class(size)
    )
    bucket_counts = F.array_distinct(
        F.transform(size_classes, lambda size_class: F.ceil(F.pow(2, size_class / 2)))
    )
    themes = (
        index.dense.filter(size <= set_tiles.LISTED_ITEMS)
        .select("theme_id", "size")
        .distinct()
    )
    themes = themes.withColumn("bundles", F.explode(bucket_counts))

    part_id = F.pmod(F.xxhash64("card"), F.col("bundles") * _PARTS)
    card_hash = F.xxhash64(F.lit(1), "card")
    part_cols = [f"part_{i}" for i in range(_PARTS)]
    part_hashes = (
        skew_safe_join(index.members, themes, ["theme_id"], "inner")
        .groupBy("theme_id", "bundles", integer_divide(part_id, _PARTS).alias("bundle"))
        .agg(
            *(
                F.bit_xor(F.when(part_id % _PARTS == i, card_hash)).alias(part_col)
                for i, part_col in enumerate(part_cols)
            )
        )
    )
    signatures = [
        F.xxhash64("bundles", "bundle", F.lit(i), *selected_parts)
        for i, selected_parts in enumerate(combinations(part_cols, _SIGNED_PARTS))
    ]
    theme_signatures = (
        themes.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.col("bundles") - 1))
        )
        .join(part_hashes, ["theme_id", "bundles", "bundle"], "left")
        .select("theme_id", "size", F.explode(F.array(*signatures)).alias("signature"))
    )
    # The few themes too large for this scheme, and any that could match them, use their prefix cards as signatures.
    large_theme_prefixes = index.dense.filter(
        size * threshold.denominator >= set_tiles.LISTED_ITEMS * threshold.numerator
    )
    return theme_signatures.union(
        large_theme_prefixes.select("theme_id", "size", F.xxhash64("card"))
    )


def theme_families(memberships: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Group themes into connected components of the similarity graph. A family's id is its smallest theme id."""
    index = _PrefixIndex.build(memberships, min_similarity)
    edges = (
        index.ordinary_pairs() if index.dense is None else _find_spanning_edges(index)
    )
    families = checkpointed(
        _assign_family_ids(index.twins, "twin", edges).select("theme_id", "family_id")
    )
    family_sizes = families.groupBy("family_id").agg(F.count("*").alias("family_size"))
    family_memberships = skew_safe_join(memberships, families, ["theme_id"])
    card_counts = family_memberships.groupBy("family_id").agg(
        F.count_distinct("card").alias("family_cards")
    )
    return skew_safe_join(
        families, family_sizes.join(card_counts, "family_id"), ["family_id"]
    ).select("theme_id", "family_id", "family_size", "family_cards")


def _assign_family_ids(df: DataFrame, theme_col: str, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("small", "large")).toDF(
        theme_col, "family_id"
    )
    return skew_safe_join(df, components, [theme_col]).withColumn(
        "family_id", F.ifnull("family_id", theme_col)
    )


def _find_spanning_edges(index: _PrefixIndex) -> DataFrame:
    """Return enough edges to connect every family without enumerating all pairs in a large cluster of similar themes.

    Two initial rounds each assign every dense theme to a single tile, using a different MinHash of its skewed cards.
    This takes constant work per theme and connects most of such a cluster. The final pass can then skip pairs that are
    already in the same large family.
    """
    min_hashes = (
        index.dense.withColumn("deal", F.explode(F.lit([0, 1])))
        .groupBy("theme_id", "size", "deal")
        .agg(F.min(F.xxhash64("deal", "card")).alias("lot"))
    )
    tile_counts = min_hashes.groupBy("lot").agg(
        F.ceil(F.count("*") / get_sets_per_block(min_hashes)).alias("tiles")
    )
    bucketed_themes = staged(skew_safe_join(min_hashes, tile_counts, ["lot"]))
    tile_id = F.xxhash64("lot", F.pmod(F.xxhash64("lot", "theme_id"), "tiles"))
    first_round, second_round = (
        index.sets(bucketed_themes.filter(F.col("deal") == round_no), tile_id)
        for round_no in (0, 1)
    )
    initial_edges = index.ordinary_pairs().union(
        compute_tiled_overlaps(first_round, first_round, spanning_pairs)
    )
    initial_edges = staged(
        initial_edges.union(
            compute_tiled_overlaps(second_round, second_round, spanning_pairs)
        )
    )

    initial_families = staged(
        _assign_family_ids(
            bucketed_themes.filter("deal = 0").select("theme_id"),
            "theme_id",
            initial_edges,
        )
    )
    family_sizes = initial_families.groupBy("family_id").count()
    large_family_id = F.when(
        F.col("count") > get_skew_threshold(family_sizes.sparkSession),
        F.col("family_id"),
    ).alias("family")
    dense_prefixes = skew_safe_join(
        index.dense,
        skew_safe_join(initial_families, family_sizes, ["family_id"]).select(
            "theme_id", large_family_id
        ),
        ["theme_id"],
    )
    smaller_sets, larger_sets = (
        index.sets(side, F.col("card"), "family")
        for side in (dense_prefixes.filter("in_short_prefix"), dense_prefixes)
    )
    return initial_edges.union(
        compute_tiled_overlaps(smaller_sets, larger_sets, spanning_pairs)
    )
