"""Document quality classifier: a sparse rule ensemble that uses only text statistics as features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.documents import sanitize_text
from cardloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from cardloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from cardloom.workspace import prepare_workers


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents are sampled by id hash and collected to the driver, each as one row of text
    statistics. A larger ``penalty`` keeps fewer rules; ``print`` the model to inspect them.

    Null ids and other label values are ignored. Rows are deduplicated by id, keeping the minimum label and the minimum
    text. The model has no rules unless both classes are present, and with no examples every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("statistics"))
        .toArrow()
        .flatten()
        .sort_by("doc_id")
    )
    features = np.array(
        [examples[f"statistics.{name}"].to_numpy() for name in STATISTIC_NAMES]
    ).T
    return fit_rule_ensemble(
        features,
        examples["quality"].to_numpy().astype(float),
        STATISTIC_NAMES,
        num_trees,
        max_depth,
        penalty,
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability that ``text`` is high quality) and ``predicted`` (1 if score >= threshold, else 0).

    No shuffle is needed. Each row is scored only on its own text, so identical texts get identical scores, and null
    text is treated as empty. Existing ``score`` and ``predicted`` columns are overwritten. Very long texts are not
    truncated, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    features_df = docs.withColumn("score", text_statistics(sanitize_text()))
    scored_df = features_df.withColumn("score", model.probability(F.col("score")))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
