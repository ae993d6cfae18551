"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus, without Python UDFs.

Identical lines are aggregated first and share one signature. Lines in the same MinHash bucket are candidate pairs,
exact Jaccard verification turns candidates into edges, and union-find builds the connected components.

To avoid comparing all pairs in a bucket, each step merges the components it finds and the next step only compares
lines in different components:

1. Each line is verified against a single candidate, which already connects most groups of near-duplicates.
2. In buckets that still span several components, every line is compared with a pseudo-randomly chosen pivot.
3. Lines outside their bucket's largest component (outsiders) are compared with the bucket's other lines in rounds.
   Each round samples several times as many of those lines (hosts) as the previous one, until all have been used. A
   small sample therefore connects a large group before its members would be compared pairwise.
4. Buckets with too many outsiders go through the same rounds using a prefix filter, which prunes most pairs.

From step 2 on, a pair must pass a bitmap filter to become a candidate. The bitmap and prefix filters have no false
negatives, so every similar pair that shares a bucket ends up in the same component.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.documents import (
    DOC_KEY,
    key_columns,
    restore_doc_columns,
    join_doc_results,
)
from cardloom.llm.line_similarity import LineSimilarity, prefix_for_self_join
from cardloom.llm.scratch import ScratchSpace
from cardloom.llm.union_find import union_find, with_roots
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, get_shuffle_partitions
from cardloom.workspace import staged

_FINGERPRINT = ["hash", "check"]
_PAIR = ["one", "other"]
_HASHED_LINES = 1_000_000
_WAVE_GROWTH = 8


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    crowded_lines: int = 4096,
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first line of each component by ``doc_id`` and position.

    Lines are split on line feeds. Adds or overwrites ``removed_lines``, the zero-based positions of the removed lines.
    Buckets with more than ``crowded_lines`` outsiders use the prefix filter. This only affects performance: per line,
    the filter costs as much as many thousands of bitmap comparisons, so it only pays off for large buckets.

    No rows are dropped. Blank lines are never removed, null text stays null, and a text with all its lines removed
    becomes empty. Null ids sort last, texts with the same id are ordered by hash, and rows with the same id and text
    are treated as one document and get the same result. Very long texts and lines are compared in full, and empty
    input returns no rows.
    """
    lines = (
        docs.select(*key_columns(), _split_lines("text").alias("lines"))
        .select(*DOC_KEY, F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(F.ltrim("line", F.lit(" \t\v\f\r")) != "")
        .withColumns(
            {"hash": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}
        )
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        # Repeated lines are likely the originals, so give them the lowest ids to have others compared against them.
        numbered = similarity.banded(lines, *_FINGERPRINT).withColumn(
            "line_id", F.monotonically_increasing_id() + 1
        )
        numbered = numbered.withColumn(
            "line_id", F.expr("if(copies > 1, -line_id, line_id)")
        )
        # Parquet writes flat columns faster than arrays.
        bands = {
            f"band_{band}": F.col("buckets")[band] for band in range(similarity.bands)
        }
        signatures = scratch.table(
            numbered.withColumns(bands).drop("buckets"), mostly_hashes=True
        )
        members = scratch.table(
            _find_colliding_buckets(signatures, list(bands)), mostly_hashes=True
        )
        neighbors = scratch.table(_build_neighbor_pairs(members))

        # Avoid sorting text in a sort-merge join when each partition's lines fit in a hash table.
        join_hint = (
            "shuffle_hash"
            if signatures.count()
            <= _HASHED_LINES * get_shuffle_partitions(docs.sparkSession)
            else "merge"
        )
        candidates = neighbors.select(
            F.explode(F.array(*_PAIR)).alias("line_id"),
            F.lit(True).alias("is_candidate"),
        )
        possible_duplicates = signatures.join(
            candidates.distinct().hint(join_hint), "line_id", "left"
        ).filter("copies > 1 OR is_candidate")
        location = F.struct(*DOC_KEY, "line_no").alias("place")
        text = F.expr("if(is_candidate, line, NULL) AS line")
        occurrences = scratch.table(
            lines.join(possible_duplicates.hint(join_hint), _FINGERPRINT).select(
                "line_id", location, text
            )
        )
        texts = occurrences.select("line_id", "line").filter(F.isnotnull("line"))
        texts = texts.filter("line_id > 0").union(
            scratch.table(texts.filter("line_id < 0").distinct())
        )
        roots = _find_connected_components(
            members, neighbors, texts, similarity, crowded_lines, scratch
        )
        duplicate_positions = staged(
            _find_duplicate_positions(with_roots(occurrences, roots, "line_id"))
        )

    kept_lines = F.transform(
        F.array(_split_lines("row.text")),
        lambda doc_lines: _drop_positions(doc_lines, F.col("removed")),
    )[0]
    return restore_doc_columns(
        join_doc_results(docs, duplicate_positions.hint(join_hint)),
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        removed_lines=F.ifnull("removed", F.array().cast("array<int>")),
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _drop_positions(lines: Column, positions: Column) -> Column:
    return F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
        lambda index: lines[index],
    )


def _find_colliding_buckets(signatures: DataFrame, bands: list[str]) -> DataFrame:
    """Return the members of buckets with multiple lines, with the bucket's size (``lines``) and minimum id (``least``).

    Regular buckets use a single window pass. Hot buckets use an aggregation, so no task has to hold an entire one.
    """
    members = signatures.select("line_id", F.explode(F.array(*bands)).alias("bucket"))
    regular_members, hot_members = Groups.of(members, "bucket").split(members)
    bucket_window = Window.partitionBy("bucket")
    collisions = regular_members.withColumn(
        "lines", F.count("*").over(bucket_window)
    ).filter("lines > 1")
    collisions = collisions.withColumn("least", F.min("line_id").over(bucket_window))
    if hot_members is None:
        return collisions
    hot_stats = hot_members.groupBy("bucket").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("least")
    )
    return collisions.unionByName(
        skew_safe_join(hot_members, hot_stats, ["bucket"], "inner")
    )


def _build_neighbor_pairs(members: DataFrame) -> DataFrame:
    """Pair each line (``other``) with the minimum id (``one``) in each of its buckets.

    ``are_alone`` is true if the two lines are the only members of some bucket.
    """
    pairs = members.filter("least < line_id").groupBy(
        F.col("least").alias("one"), F.col("line_id").alias("other")
    )
    return pairs.agg(F.bool_or(F.col("lines") == 2).alias("are_alone"))


def _filter_untested_buckets(
    members: DataFrame, neighbors: DataFrame, tested_pairs: DataFrame
) -> DataFrame:
    """Return bucket members, excluding buckets that consist of a single pair from ``tested_pairs``.

    Near-duplicates are usually the only members of their buckets, so buckets of the same two lines are collapsed.
    """
    untested_pairs = neighbors.filter("are_alone").join(
        tested_pairs, _PAIR, "left_anti"
    )
    pair_buckets = untested_pairs.select(
        F.xxhash64(*_PAIR).alias("bucket"), F.explode(F.array(*_PAIR)).alias("line_id")
    )
    return members.filter("lines > 2").select("bucket", "line_id").union(pair_buckets)


def _find_connected_components(
    members: DataFrame,
    neighbors: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    crowded_lines: int,
    scratch: ScratchSpace,
) -> DataFrame:
    initial_pairs = scratch.table(
        neighbors.groupBy("other").agg(F.min("one").alias("one"))
    )
    roots = union_find(similarity.verified(initial_pairs, texts, scratch), scratch)

    members = scratch.table(
        with_roots(
            _filter_untested_buckets(members, neighbors, initial_pairs),
            roots,
            "line_id",
        )
    )
    unresolved = scratch.table(_assign_pivots(members))
    if unresolved.isEmpty():
        return roots
    texts = scratch.table(
        texts.join(unresolved.select("line_id", "root").distinct(), "line_id")
    )
    sketches = scratch.table(similarity.sketched(texts))
    pivot_pairs = scratch.table(
        _build_pivot_pairs(unresolved, sketches, similarity).join(
            initial_pairs, _PAIR, "left_anti"
        )
    )
    roots = union_find(similarity.verified(pivot_pairs, texts, scratch), scratch, roots)

    unresolved = scratch.table(_add_outsider_counts(_update_roots(unresolved, roots)))
    max_bucket_size, max_outsiders = unresolved.agg(
        F.max("lines"), F.max("outsiders")
    ).first()
    if max_bucket_size is None:
        return roots
    needs_prefix_filter = F.col("outsiders") > crowded_lines
    prefixes = None
    if max_outsiders > crowded_lines:
        large_bucket_sketches = sketches.join(
            unresolved.filter(needs_prefix_filter), "line_id", "left_semi"
        )
        prefixes = similarity.prefixed(
            large_bucket_sketches.join(texts.drop("root"), "line_id"), scratch
        )
    first_round = next(
        round_index
        for round_index in count()
        if max_bucket_size < _WAVE_GROWTH ** (round_index + 2)
    )
    for round_index in range(first_round, -1, -1):
        # A bucket becomes active in the first round that is expected to sample a few of its lines as hosts.
        min_bucket_size = _WAVE_GROWTH ** (round_index + 1)
        active = unresolved.filter(
            ~needs_prefix_filter
            & (F.col("lines") >= (min_bucket_size if round_index else 0))
        )
        hosts = active.filter(
            _is_host_in_round(
                round_index,
                has_had_a_wave=F.col("lines") >= min_bucket_size * _WAVE_GROWTH,
            )
        )
        pairs = _build_outsider_pairs(
            hosts,
            active.filter("is_outside"),
            _update_roots(sketches, roots),
            similarity,
        )
        if prefixes is not None:
            is_host = _is_host_in_round(
                round_index,
                has_had_a_wave=F.lit(max_bucket_size >= min_bucket_size * _WAVE_GROWTH),
            )
            pairs = pairs.union(
                similarity.prefix_pairs(_update_roots(prefixes, roots), is_host)
            )
        untested_pairs = pairs.distinct().join(
            initial_pairs.unionByName(pivot_pairs), _PAIR, "left_anti"
        )
        roots = union_find(
            similarity.verified(untested_pairs, texts, scratch), scratch, roots
        )
    return roots


def _is_host_in_round(round_index: int, has_had_a_wave: Column) -> Column:
    """Return whether a line is sampled as a host in this round. Rounds count down to 0 and sample each line once."""
    in_current_sample, in_previous_sample = (
        F.xxhash64("line_id") % _WAVE_GROWTH**level == 0
        for level in (round_index, round_index + 1)
    )
    return in_current_sample & ~(in_previous_sample & has_had_a_wave)


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with each bucket's ``pivot``.

    The pivot is the line with the lowest id after XOR with a per-bucket mask, so buckets that contain the same lines
    can pick different pivots.
    """
    mask = F.xxhash64("bucket")
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_open"),
        F.min(F.col("line_id").bitwiseXOR(mask)).bitwiseXOR(mask).alias("pivot"),
    )
    return skew_safe_join(
        members,
        buckets.filter("is_open").select("bucket", "pivot"),
        ["bucket"],
        "inner",
    )


def _build_pivot_pairs(
    members: DataFrame, sketches: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    pairs = members.select(
        F.least("line_id", "pivot"), F.greatest("line_id", "pivot")
    ).toDF("line_id", "its_line_id")
    with_left_sketch = skew_safe_join(
        pairs.filter("line_id != its_line_id").distinct(),
        sketches,
        ["line_id"],
        "inner",
    )
    return similarity.plausible(
        skew_safe_join(
            with_left_sketch, prefix_for_self_join(sketches), ["its_line_id"], "inner"
        )
    )


def _add_outsider_counts(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may have untested pairs, with the count of lines outside the largest component.

    Two-line buckets are excluded because their only pair was tested in the pivot step.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.sum("count").alias("lines"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return skew_safe_join(
        members, bucket_stats.filter("outsiders > 0 AND lines > 2"), ["bucket"], "inner"
    ).select(
        "bucket",
        "line_id",
        "lines",
        "outsiders",
        (F.col("root") != F.col("largest")).alias("is_outside"),
    )


def _build_outsider_pairs(
    hosts: DataFrame,
    outsiders: DataFrame,
    sketches: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    hosts, outsiders = (
        members.join(sketches, "line_id") for members in (hosts, outsiders)
    )
    pairs = skew_safe_join(
        hosts, prefix_for_self_join(outsiders, "bucket"), ["bucket"], "inner"
    )
    return similarity.plausible(pairs.filter("NOT is_outside OR line_id < its_line_id"))


def _update_roots(lines: DataFrame, roots: DataFrame) -> DataFrame:
    return with_roots(lines.drop("root"), roots, "line_id")


def _find_duplicate_positions(occurrences: DataFrame) -> DataFrame:
    """Return, per document with duplicates, the positions of lines that are not the first in their component.

    First occurrences are grouped by document instead of being joined back by component, which saves a shuffle.
    """
    first_occurrences = (
        occurrences.groupBy("root")
        .agg(F.min("place").alias("place"))
        .select("place.*", F.lit(True).alias("is_first"))
    )
    flagged = occurrences.select("place.*", F.lit(False).alias("is_first")).union(
        first_occurrences
    )
    duplicates = F.array_except(
        F.collect_list("line_no"),
        F.collect_list(F.when(F.col("is_first"), F.col("line_no"))),
    )
    return (
        flagged.groupBy(*DOC_KEY)
        .agg(F.sort_array(duplicates).alias("removed"))
        .filter(F.size("removed") > 0)
    )
