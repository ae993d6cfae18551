"""Predict the vendor's order code for sets that are missing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.learning.votes import VotingContext, predict_by_vote
from cardloom.operators.cards import project_cards
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.matching import deduplicate_set_aliases
from cardloom.operators.orders import deduplicate_set_codes
from cardloom.operators.scans import first_row_per_group
from cardloom.workspace import checkpointed

# A code used by at least this many sets is treated as a vendor catch-all code.
_MIN_SETS_PER_SHARED_CODE = 3
_SHARED_SCHEME_PREFIX = "shared:"
_OWN_CODE_SCHEME = "own_code"


def predict_code_schemes(
    records: DataFrame, set_aliases: DataFrame, set_codes: DataFrame
) -> DataFrame:
    """Predict each known set's code scheme and derive a code from it. ``set_code`` holds the actual code.

    A code is the set id (``set_id``), the zero-padded id (``padded_id``), a code shared by many sets
    (``shared_code``), or a custom code (``own_code``). Sets with similar names, ids and series vote
    on the scheme. Custom codes cannot be derived, so they fall back to the set id with zero confidence.
    """
    metadata_counts = (
        project_cards(records).groupBy("set_key", "set_name", "series").count()
    )
    set_metadata = first_row_per_group(
        metadata_counts, ["set_key"], [-F.col("count"), "set_name", "series"]
    ).drop("count")
    vendor_names = (
        deduplicate_set_aliases(set_aliases)
        .groupBy("set_key")
        .agg(F.min("vendor_set").alias("vendor_set"))
    )
    codes = deduplicate_set_codes(set_codes)
    codes = skew_safe_join(
        codes,
        codes.groupBy("set_code").agg(F.count("*").alias("sets_with_code")),
        ["set_code"],
    )
    sets = checkpointed(
        set_metadata.join(vendor_names, "set_key", "full")
        .filter("set_key != ''")
        .join(codes, "set_key", "left")
        .withColumn("set_name", F.ifnull("set_name", "vendor_set"))
    )

    code = F.col("set_code")
    uppercase_id = F.upper("set_key")
    padded_id = F.regexp_replace(uppercase_id, r"(?<![0-9])([0-9])(?![0-9])", "0$1")
    scheme = (
        F.when(code == uppercase_id, "set_id")
        .when(code == padded_id, "padded_id")
        .when(
            F.col("sets_with_code") >= _MIN_SETS_PER_SHARED_CODE,
            F.concat(F.lit(_SHARED_SCHEME_PREFIX), code),
        )
        .when(F.isnotnull(code), _OWN_CODE_SCHEME)
    )
    set_name = F.lower("set_name")
    contexts = [
        VotingContext(1.0, [F.substring_index(set_name, " ", -2)]),
        VotingContext(1.0, [F.substring_index(set_name, " ", -1)]),
        VotingContext(0.5, [F.regexp_replace("set_key", "^[a-z]*[0-9]*", "")]),
        VotingContext(0.3, [F.regexp_replace("set_key", "[0-9]+", "#")]),
        VotingContext(0.1, [F.lower("series")]),
    ]
    predictions = predict_by_vote(
        sets.withColumn("scheme", scheme),
        ["set_key", "set_name", "set_code"],
        "scheme",
        contexts,
    )

    predicted_scheme = F.col("predicted")
    is_shared = predicted_scheme.startswith(_SHARED_SCHEME_PREFIX)
    predicted_code = F.when(
        is_shared, F.substr(predicted_scheme, F.lit(len(_SHARED_SCHEME_PREFIX) + 1))
    ).when(predicted_scheme == "padded_id", padded_id)
    return predictions.select(
        "set_key",
        "set_name",
        "set_code",
        predicted_code.otherwise(uppercase_id).alias("guessed_code"),
        F.when(is_shared, "shared_code")
        .otherwise(F.ifnull(predicted_scheme, F.lit(_OWN_CODE_SCHEME)))
        .alias("scheme"),
        F.when(predicted_scheme != _OWN_CODE_SCHEME, F.col("confidence"))
        .otherwise(0.0)
        .alias("confidence"),
    )


def guess_set_codes(
    records: DataFrame, set_aliases: DataFrame, set_codes: DataFrame
) -> DataFrame:
    """Return one predicted code for each catalog or alias set without a code, for manual review."""
    return (
        predict_code_schemes(records, set_aliases, set_codes)
        .filter("set_code IS NULL")
        .drop("set_code")
    )
