"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import integer_divide
from cardloom.workspace import staged

SKEWED_KEY_SETTING = "spark.cardloom.crowdedKeyRows"
DEFAULT_SKEWED_KEY_ROWS = 100

_HASH_COLUMN = "_key_hash"
# Each refinement removes a third of a string, so after this many, less than a tenth remains to distinguish strings.
_MAX_REFINEMENTS = 6


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns so that int and long values of the same number hash identically."""
    return F.xxhash64(F.concat_ws("|", *keys))


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left``, which may have skewed keys, to a ``right`` table that grows with the data.

    Adaptive query execution broadcasts ``right`` if it turns out to be small and otherwise splits the
    skewed partitions of the join. It can only split a join that reads both sides directly from a shuffle,
    which is not the case when a side was just aggregated on the same keys. Adding a hash of the keys
    to the join key gives each side its own shuffle, and the sort a cheap leading column.
    """
    hash_expr = key_hash(keys)
    return (
        left.withColumn(_HASH_COLUMN, hash_expr)
        .join(right.withColumn(_HASH_COLUMN, hash_expr), [_HASH_COLUMN, *keys], how)
        .drop(_HASH_COLUMN)
    )


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that may be collected into an array or joined pairwise."""
    return int(spark.conf.get(SKEWED_KEY_SETTING, str(DEFAULT_SKEWED_KEY_ROWS)))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose row count exceeds the skew threshold, or ``None`` if there are none."""
    skewed_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_skew_threshold(df.sparkSession))
        .drop("count")
    )
    skewed_keys = staged(skewed_keys)
    return None if skewed_keys.isEmpty() else skewed_keys


def substring_join(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``texts`` to the non-empty ``patterns`` that occur in its ``text_col`` and share its ``keys``.

    At each offset in a text, one substring is extracted per length of the patterns starting with that character,
    and the substrings are equi-joined to the patterns. The cost grows with the length of the texts and the
    number of matches, not with texts times patterns. Duplicate rows in ``texts`` count once.
    """
    patterns = patterns.filter(F.length(pattern_col) > 0)
    pattern_lengths = patterns.groupBy(
        *keys, F.substring(pattern_col, 1, 1).alias("_initial")
    ).agg(F.collect_set(F.length(pattern_col)).alias("_lengths"))
    text_chars = texts.select(
        "*", F.posexplode(F.split(text_col, "")).alias("_offset", "_initial")
    )
    offset = F.col("_offset")
    length = F.col("_length")
    substrings = (
        skew_safe_join(
            text_chars, staged(pattern_lengths), [*keys, "_initial"], "inner"
        )
        .withColumn("_length", F.explode("_lengths"))
        .filter(offset + length <= F.length(text_col))
        .select(
            *texts.columns, F.substring(text_col, offset + 1, length).alias(pattern_col)
        )
    )
    matches = skew_safe_join(
        substrings,
        patterns.select(*keys, pattern_col).distinct(),
        [*keys, pattern_col],
        "left_semi",
    ).distinct()
    return skew_safe_join(matches, patterns, [*keys, pattern_col], "inner")


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return the distinct string pairs that share ``keys`` and are at most ``max_edits`` apart, with their ``distance``.

    Each right string is split into ``max_edits + 1`` segments. At least one of them is unaffected by the edits and
    appears in the left string at nearly the same offset, so an equi-join on segments misses no pair
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Pass the smaller table as ``left``.

    Strings are not joined on a skewed segment, such as a common prefix. That segment is removed from both strings,
    and because all edits must then lie in the remainders, those are segmented and joined in the next iteration.
    """

    def init_segment_state(df: DataFrame, text_col: str) -> DataFrame:
        distinct_texts = df.select(*keys, text_col).distinct()
        return distinct_texts.withColumns(
            {"_rest": F.col(text_col), "_signature": F.lit(0).cast("long")}
        )

    length_diffs = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))
    probe_df, index_df = init_segment_state(left, left_col).withColumn(
        "_growth", length_diffs
    ), init_segment_state(right, right_col)
    join_keys = ["_signature", *keys]
    candidate_pairs = []
    for level in range(_MAX_REFINEMENTS + 1):
        probe_df, index_df = _build_probe_segments(
            probe_df, max_edits
        ), _build_index_segments(index_df, max_edits)
        can_refine = F.length("_rest") > max_edits
        skewed_keys = (
            find_skewed_keys(index_df.filter(can_refine), join_keys)
            if level < _MAX_REFINEMENTS
            else None
        )
        non_skewed_df = (
            index_df
            if skewed_keys is None
            else skew_safe_join(index_df, skewed_keys, join_keys, "left_anti")
        )
        candidate_pairs.append(
            probe_df.join(non_skewed_df.drop("_rest"), join_keys).select(
                *keys, left_col, right_col
            )
        )
        if skewed_keys is None:
            break
        probe_df, index_df = (
            staged(skew_safe_join(side, skewed_keys, join_keys, "left_semi").distinct())
            for side in (probe_df, index_df)
        )
    return (
        reduce(DataFrame.union, candidate_pairs)
        .withColumn(
            "distance", F.levenshtein(left_col, right_col, max_edits).cast("long")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _build_index_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    segments = texts.withColumn(
        "_segment", F.explode(F.lit(list(range(max_edits + 1))))
    )
    return _extract_segment(
        segments, F.length("_rest"), F.lit(0), max_edits + 1
    ).select(*texts.columns)


def _build_probe_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a probe for each position where a segment of a string ``_growth`` characters shorter could match.

    At least one intact segment has no more edits than segments before it, and likewise after it, which bounds the shift.
    """
    segment_shifts = [
        (index, shift)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
    ]
    segment_shift_array = F.arrays_zip(
        *(F.lit(list(values)) for values in zip(*segment_shifts))
    )
    length_diff = F.col("_growth")
    shift = F.col("_shift")
    probes = texts.select(
        "*", F.inline(segment_shift_array).alias("_segment", "_shift")
    )
    feasible_probes = probes.filter(
        F.abs(length_diff - shift) <= max_edits - F.col("_segment")
    )
    return _extract_segment(
        feasible_probes, F.length("_rest") - length_diff, shift, max_edits + 1
    ).select(*texts.columns)


def _extract_segment(
    texts: DataFrame, length: Column, shift: Column, num_segments: int
) -> DataFrame:
    """Remove segment ``_segment`` of a string of the given ``length`` from ``_rest`` and hash it into ``_signature``."""
    segment = F.col("_segment")
    start, stop = (
        (integer_divide(length * boundary, num_segments) + shift).cast("int")
        for boundary in (segment, segment + 1)
    )
    return texts.withColumns(
        {
            "_signature": F.xxhash64(
                "_signature",
                length,
                segment,
                F.substring("_rest", start + 1, stop - start),
            ),
            "_rest": F.concat(F.left("_rest", start), F.substr("_rest", stop + 1)),
        }
    )


def count_shared_items(
    pairs: DataFrame, left: DataFrame, right: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Add the intersection size (``shared``) to distinct candidate ``pairs`` of sets, dropping disjoint pairs.

    ``left`` and ``right`` hold distinct items; their other columns are the set keys used in ``pairs``.
    The cost is proportional to the size of each pair's left set, so that should be the smaller one.
    """
    pairs = staged(pairs)
    left_keys, right_keys = (
        [name for name in side.columns if name not in item_cols]
        for side in (left, right)
    )
    left_items = skew_safe_join(pairs, left, left_keys, "inner")
    right_items = skew_safe_join(
        right, pairs.select(*right_keys).distinct(), right_keys, "left_semi"
    )
    # Force a sort-merge join: both sides are as large as the item tables, which their size estimates do not reflect.
    shared_items = skew_safe_join(
        left_items, right_items.hint("merge"), right.columns, "left_semi"
    )
    return shared_items.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
