"""Queries that compare themes by their cards."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import cover, overlap, similarity
from cardloom.operators.theme_sets import build_memberships
from cardloom.queries import inputs
from cardloom.sources.tables import Tables


def theme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each theme, return the top three other themes by number of shared cards."""
    return overlap.theme_overlap(_load_theme_memberships(spark, data_dir))


def theme_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to twenty themes to maximize card coverage."""
    return cover.greedy_theme_cover(_load_theme_memberships(spark, data_dir))


def theme_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group themes into families, the connected components of the theme similarity graph."""
    return similarity.theme_families(_load_theme_memberships(spark, data_dir))


def near_duplicate_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate themes by the Jaccard similarity of their cards."""
    return similarity.near_duplicate_themes(_load_theme_memberships(spark, data_dir))


def _load_theme_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_memberships(inputs.dump_cards(Tables(spark, data_dir)))
