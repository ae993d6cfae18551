"""A count-based classifier that predicts labels by weighted voting among samples that share a context.

A context is any combination of feature columns, such as "same set and rarity". Training counts labels
per context, and prediction joins to those counts. This takes a fixed number of shuffles, scales to
high-cardinality labels such as illustrators, and is deterministic.

Counts also make leave-one-out exact: a sample's own label is subtracted before its contexts vote. The
accuracy on labeled samples is therefore held-out accuracy.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName
from cardloom.operators.scans import get_shuffle_partitions
from cardloom.workspace import staged

# Minimum share of a context that a label needs to get its vote. This limits each context to five labels.
_MIN_SHARE = 0.2
# Votes are scaled to integers so that their sum does not depend on the order of addition.
_VOTE_UNIT = 1_000_000
_MEMBERS_PER_TASK = 500_000
_HASHED_CONTEXTS = 1_000_000


@dataclass(frozen=True)
class VotingContext:
    """A weighted grouping of samples by the feature columns in ``traits``. Samples with a null feature are excluded."""

    weight: float
    traits: Sequence[ColumnOrName]


def predict_by_vote(
    samples: DataFrame,
    key: Sequence[str],
    label: str,
    contexts: Sequence[VotingContext],
) -> DataFrame:
    """Return ``key``, ``label``, ``predicted`` and ``confidence`` for each sample. A null label means unlabeled.

    A context's vote for a label is its weight times the square of the label's smoothed share, so a
    homogeneous context outweighs a mixed one. Confidence is the predicted label's weighted mean share
    over the contexts that have other labeled samples. Samples with no votes get the most frequent label.
    """
    context_hashes = F.array(
        *(_encode_context(index, context) for index, context in enumerate(contexts))
    )
    # Samples are exploded to one row per context. Those rows use numeric ids, and strings are joined back at the end.
    sample_id = F.monotonically_increasing_id().alias("case_no")
    samples = staged(
        samples.select(
            sample_id,
            *key,
            F.col(label).alias("label"),
            context_hashes.alias("contexts"),
        )
    )
    label_counts = samples.dropna(subset="label").groupBy("label").count()
    # Label ids follow the sort order of the labels, so both break ties the same way.
    label_counts = staged(
        label_counts.orderBy("label").withColumn(
            "label_no", F.monotonically_increasing_id()
        )
    )
    members = samples.join(label_counts, "label", "left").select(
        "case_no", "label_no", F.posexplode("contexts").alias("kind", "context")
    )
    members = members.dropna(subset="context")

    num_partitions = _estimate_partition_count(samples, len(contexts))
    votes = _ballots(
        _hash_join_model(members, _model(members, num_partitions)), contexts
    )
    top_labels = _winners(votes.repartition(num_partitions, "case_no"))
    predictions = top_labels.join(
        label_counts.select("label_no", F.col("label").alias("predicted")), "label_no"
    )
    return samples.join(predictions, "case_no", "left").select(
        *key,
        F.col("label").alias(label),
        F.ifnull("predicted", _leave_one_out_mode(label_counts)).alias("predicted"),
        F.ifnull("confidence", F.lit(0.0)).alias("confidence"),
    )


def _estimate_partition_count(samples: DataFrame, contexts: int) -> int:
    """Estimate the partition count from the number of exploded rows.

    Numeric rows compress so well that partitions sized by bytes would hold millions of counters each.
    """
    spark = samples.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(
        min_partitions, math.ceil(samples.count() * contexts / _MEMBERS_PER_TASK)
    )


def _model(members: DataFrame, num_partitions: int) -> DataFrame:
    """Return each context's ``labeled`` sample count and its candidate labels (``nominees``)."""
    counts = (
        members.dropna(subset="label_no")
        .groupBy("context", "label_no")
        .count()
        .repartition(num_partitions, "context")
    )
    counts = counts.withColumn(
        "labeled", F.sum("count").over(Window.partitionBy("context"))
    )
    candidate = F.when(
        F.col("count") / F.col("labeled") >= _MIN_SHARE, F.struct("label_no", "count")
    )
    return staged(
        counts.groupBy("context", "labeled").agg(
            F.collect_list(candidate).alias("nominees")
        )
    )


def _hash_join_model(members: DataFrame, model: DataFrame) -> DataFrame:
    """Shuffle hash join members to the model, with the model as the build side so that members are not buffered.

    The hash table cannot spill, so fall back to a sort-merge join if there are too many contexts per partition.
    """
    fits_in_memory = model.count() <= _HASHED_CONTEXTS * get_shuffle_partitions(
        model.sparkSession
    )
    return members.join(
        model.hint("shuffle_hash" if fits_in_memory else "merge"), "context"
    )


def _ballots(members: DataFrame, contexts: Sequence[VotingContext]) -> DataFrame:
    """Compute votes per sample, context and label. Only a context's first row carries its weight, as ``turnout``."""
    num_other_labeled = F.col("labeled") - F.isnotnull("label_no").cast("int")
    share = (
        F.col("nominee.count")
        - F.equal_null("nominee.label_no", "label_no").cast("int")
    ) / (num_other_labeled + 1)
    weight = F.get(
        F.lit([round(context.weight * _VOTE_UNIT) for context in contexts]), "kind"
    )
    is_first = F.ifnull("place", F.lit(0)) == 0
    is_vote = share >= _MIN_SHARE
    return (
        members.filter(num_other_labeled > 0)
        .select("*", F.posexplode_outer("nominees").alias("place", "nominee"))
        .filter(is_first | is_vote)
        .select(
            "case_no",
            F.when(is_vote, F.col("nominee.label_no")).alias("label_no"),
            F.when(is_vote, F.floor(weight * share * share)).alias("votes"),
            F.when(is_vote, F.floor(weight * share)).alias("support"),
            F.when(is_first, weight).alias("turnout"),
        )
    )


def _winners(ballots: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("votes", "support", "turnout"))
    top_label = F.min(
        F.when(
            F.isnotnull("label_no"), F.struct(-F.col("votes"), "label_no", "support")
        )
    )
    return (
        ballots.groupBy("case_no", "label_no")
        .agg(*sums)
        .groupBy("case_no")
        .agg(
            top_label["label_no"].alias("label_no"),
            (top_label["support"] / F.sum("turnout")).alias("confidence"),
        )
    )


def _encode_context(index: int, context: VotingContext) -> Column:
    context_hash = F.xxhash64(F.lit(index), *context.traits)
    for feature in context.traits:
        context_hash = F.when(F.isnotnull(feature), context_hash)
    return context_hash


def _leave_one_out_mode(label_counts: DataFrame) -> Column:
    """Return the most frequent label excluding the current sample. It is always one of the overall top two."""
    top_two = (
        label_counts.select("label", "count").orderBy(F.desc("count"), "label").take(2)
    )
    (first, first_count), (second, second_count) = [*top_two, (None, 0), (None, 0)][:2]
    remaining = first_count - 1
    is_still_mode = remaining > second_count or (
        remaining == second_count > 0 and first < second
    )
    return (
        F.when(F.col("label") == first, first if is_still_mode else second)
        .otherwise(first)
        .cast("string")
    )
