"""Find the themes that share the most cards, for which a collector of both needs duplicate copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import zero_if_null
from cardloom.operators.joins import (
    count_shared_items,
    find_skewed_keys,
    skew_safe_join,
)
from cardloom.operators.scans import Groups, top_n_per_group
from cardloom.operators.set_tiles import (
    Sets,
    make_top_k_selector,
    compute_tiled_overlaps,
)
from cardloom.operators.theme_sets import (
    deduplicate_identical_themes,
    rank_cards_by_frequency,
    twins,
)
from cardloom.workspace import checkpointed, staged

_THEME_PAIR_KEY = ["theme_id", "other_theme_id"]
_TWIN_PAIR_KEY = ["twin", "other_twin"]
# The lowest-ranked partner sets the pruning threshold, so several candidates are evaluated per partner slot.
_CANDIDATES_PER_PARTNER = 4
# Upper bound on the overlap of two themes, given that this card is the rarest one they share.
_SUFFIX_LENGTH_EXPR = "size - place + 1 AS reach"


def theme_overlap(members: DataFrame, partners: int = 3) -> DataFrame:
    """Return, for each theme, the top ``partners`` other themes by number of shared cards. The result is exact.

    Shared cards are counted with a self-join only for cards in a bounded number of themes. Skewed cards,
    which would produce too many theme pairs, are handled by ``_SkewedCardOverlaps``.
    """
    skewed_cards = find_skewed_keys(members, ["card"])
    if skewed_cards is None:
        overlaps = _count_overlaps_by_self_join(members)
    else:
        unskewed_overlaps = _count_overlaps_by_self_join(
            skew_safe_join(members, skewed_cards, ["card"], "left_anti")
        )
        overlaps = _SkewedCardOverlaps(
            skew_safe_join(members, skewed_cards, ["card"], "left_semi"), partners
        ).contenders(unskewed_overlaps)

    theme_sizes = members.groupBy("theme_id").agg(F.count("*").alias("size"))
    top_partners = _select_top_partners(overlaps, "theme_id", partners).join(
        theme_sizes, "theme_id"
    )
    return skew_safe_join(
        top_partners,
        theme_sizes.toDF("other_theme_id", "other_size"),
        ["other_theme_id"],
    ).select(
        "theme_id",
        F.col("rank").alias("overlap_rank"),
        "other_theme_id",
        F.col("shared").alias("shared_cards"),
        (
            F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
        ).alias("similarity"),
    )


def _select_top_partners(overlaps: DataFrame, group_col: str, n: int) -> DataFrame:
    return top_n_per_group(
        overlaps, [group_col], [F.desc("shared"), "other_theme_id"], n, "rank"
    )


def _count_overlaps_by_self_join(members: DataFrame) -> DataFrame:
    themes_by_card = members.groupBy("card").agg(
        F.collect_list("theme_id").alias("themes")
    )
    pairs = themes_by_card.withColumn("theme_id", F.explode("themes")).withColumn(
        "other_theme_id", F.explode("themes")
    )
    return (
        pairs.filter("theme_id != other_theme_id")
        .groupBy(*_THEME_PAIR_KEY)
        .agg(F.count("*").alias("shared"))
    )


class _SkewedCardOverlaps:
    """Counts overlaps on cards that are in too many themes to self-join, without missing any top partner.

    Themes with identical skewed cards are deduplicated to one representative (``twin``), and skewed cards are
    only compared between representatives.
    """

    def __init__(self, members: DataFrame, partners: int) -> None:
        self.members = checkpointed(members)
        self.partners = partners
        representatives = twins(self.members)
        self.twin_of = representatives.drop("size")
        self.other_twin_of = self.twin_of.toDF("other_theme_id", "other_twin")
        ranked_cards = rank_cards_by_frequency(
            deduplicate_identical_themes(self.members, representatives),
            Groups.of(self.members, "theme_id"),
        )
        self.twin_cards = staged(ranked_cards.withColumnRenamed("theme_id", "twin"))

    def contenders(self, unskewed_overlaps: DataFrame) -> DataFrame:
        """Add the skewed-card counts to ``unskewed_overlaps`` for every pair that could rank among the top partners."""
        initial_top = checkpointed(self._best_known(unskewed_overlaps))
        pairs = initial_top.drop("rank").unionByName(self._challengers(initial_top))
        return pairs.groupBy(*_THEME_PAIR_KEY).agg(F.max("shared").alias("shared"))

    def _best_known(self, unskewed_overlaps: DataFrame) -> DataFrame:
        """Return the top partners among an initial set of candidates.

        Candidates share an unskewed card, are among the lowest theme ids for a skewed card, or come from ``_promising``.
        """
        other_members = self.members.withColumnRenamed("theme_id", "other_theme_id")
        lowest_ids_per_card = top_n_per_group(
            other_members, ["card"], ["other_theme_id"], self.partners + 1, "rank"
        )
        seed_pairs = skew_safe_join(
            self.members, lowest_ids_per_card, ["card"], "inner"
        ).select(*_THEME_PAIR_KEY, F.lit(0))
        seed_pairs = seed_pairs.union(
            self._promising().select(*_THEME_PAIR_KEY, F.lit(0))
        )
        candidates = (
            unskewed_overlaps.union(seed_pairs)
            .groupBy(*_THEME_PAIR_KEY)
            .agg(F.max("shared").alias("ordinary"))
        )
        candidates = skew_safe_join(
            candidates.filter("theme_id != other_theme_id"), self.twin_of, ["theme_id"]
        )
        candidates = checkpointed(
            skew_safe_join(candidates, self.other_twin_of, ["other_theme_id"])
        )
        totals = skew_safe_join(
            candidates, self._count(candidates), _TWIN_PAIR_KEY
        ).withColumn("shared", F.col("ordinary") + zero_if_null("shared"))
        return _select_top_partners(totals, "theme_id", self.partners).select(
            *_THEME_PAIR_KEY, "shared", "rank"
        )

    def _promising(self) -> DataFrame:
        """Pair each theme with the largest themes containing its rarest skewed card, to raise the pruning threshold."""
        num_candidates = _CANDIDATES_PER_PARTNER * self.partners
        largest_themes = top_n_per_group(
            self.twin_cards, ["card"], [F.desc("size"), "twin"], num_candidates, "rank"
        )
        rarest_cards = self.twin_cards.filter("place = 1").select("twin", "card")
        pairs = skew_safe_join(
            rarest_cards,
            largest_themes.select("card", F.col("twin").alias("other_theme_id")),
            ["card"],
            "inner",
        )
        return skew_safe_join(self.twin_of, pairs, ["twin"], "inner")

    def _challengers(self, initial_top: DataFrame) -> DataFrame:
        """Return the candidates that could displace a partner in ``initial_top`` on skewed cards alone.

        One shared card is never enough, because ties go to the lowest ids, which are already seeded. A candidate must
        reach the overlap of the lowest-ranked partner, which allows prefix filtering: the rarest shared card must be
        followed by enough more frequent cards in both themes, and if those only allow a tie, the candidate must have the
        lower id. Many pairs may pass the filter, so they are compared in tiles, which emit only each theme's top matches.
        """
        tie_break_id = F.when(
            F.every(zero_if_null("shared") >= 2), F.max("other_theme_id")
        ).alias("bar_holder")
        thresholds = (
            self.twin_of.join(
                initial_top.filter(F.col("rank") == self.partners), "theme_id", "left"
            )
            .groupBy("twin")
            .agg(F.min(F.greatest("shared", F.lit(2))).alias("bar"), tie_break_id)
        )
        prefix_cards = skew_safe_join(self.twin_cards, thresholds, ["twin"]).filter(
            "place <= size - bar + 1"
        )
        cards = self.twin_cards.select("twin", "card")
        last_partner_expr = (
            "if(place = size - bar + 1, bar_holder, NULL) AS last_partner"
        )
        left_sets = Sets.of(
            cards,
            prefix_cards.selectExpr(
                "twin",
                "card",
                "bar",
                "NULL AS family",
                _SUFFIX_LENGTH_EXPR,
                last_partner_expr,
            ),
        )
        right_sets = Sets.of(
            cards,
            self.twin_cards.selectExpr(
                "twin", "card", "0 AS need", "NULL AS family", _SUFFIX_LENGTH_EXPR
            ),
        )
        overlaps = compute_tiled_overlaps(
            left_sets, right_sets, make_top_k_selector(self.partners + 1)
        ).toDF(*_TWIN_PAIR_KEY, "shared")
        lowest_ids_per_twin = top_n_per_group(
            self.other_twin_of,
            ["other_twin"],
            ["other_theme_id"],
            self.partners + 1,
            "rank",
        )
        top_partners = _select_top_partners(
            skew_safe_join(overlaps, lowest_ids_per_twin.drop("rank"), ["other_twin"]),
            "twin",
            self.partners + 1,
        )
        pairs = skew_safe_join(self.twin_of, top_partners, ["twin"], "inner")
        return pairs.filter("theme_id != other_theme_id").select(
            *_THEME_PAIR_KEY, "shared"
        )

    @property
    def _other_cards(self) -> DataFrame:
        return self.twin_cards.select(F.col("twin").alias("other_twin"), "card")

    def _count(self, pairs: DataFrame) -> DataFrame:
        left_cards = self.twin_cards.select("twin", "card")
        return staged(
            count_shared_items(
                pairs.select(*_TWIN_PAIR_KEY).distinct(),
                left_cards,
                self._other_cards,
                ["card"],
            )
        )
