"""Illustrator credit reports, used to choose illustrator themes and find cards those themes would miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import illustrators, is_valid_release_date
from cardloom.functions.text import folded
from cardloom.operators.catalog import get_latest_records
from cardloom.workspace import checkpointed


def illustrator_credits(records: DataFrame) -> DataFrame:
    """Aggregate each illustrator's solo and joint credits in the current catalog."""
    flattened = records.withColumns(
        {
            "set_key": folded("card_set.id"),
            "release_date": F.col("card_set.release_date"),
        }
    )
    cards = get_latest_records(
        flattened, "artist", "set_key", "release_date"
    ).withColumn("names", illustrators("artist"))
    valid_release_date = F.when(
        is_valid_release_date("release_date"), F.col("release_date")
    )
    return (
        cards.withColumn("illustrator", F.explode("names"))
        .groupBy("illustrator")
        .agg(
            F.count("*").alias("cards"),
            F.count_if(F.size("names") > 1).alias("joint_cards"),
            F.count_distinct("set_key").alias("set_count"),
            F.min(valid_release_date).alias("first_release"),
            F.max(valid_release_date).alias("last_release"),
        )
    )


def illustrator_spellings(records: DataFrame) -> DataFrame:
    """Suggest for each illustrator the most credited name at edit distance 1, if it has more cards.

    Two names are one edit apart exactly when both match a pattern "prefix, one optional character, suffix".
    All names that match a pattern are within one edit of each other, so only the top name per pattern
    is needed, which avoids a pairwise comparison of names.
    """
    credits = get_latest_records(records, "artist").select(
        F.explode(illustrators("artist")).alias("illustrator")
    )
    counts = checkpointed(
        credits.groupBy("illustrator").agg(F.count("*").alias("cards"))
    )
    split_pos = F.col("cut")

    def delete_chars(num_chars: int) -> Column:
        return F.concat(
            F.left("illustrator", split_pos),
            F.substr("illustrator", split_pos + 1 + num_chars),
        )

    patterns = (
        counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length("illustrator")))
        )
        .withColumn("rest", F.explode(F.array(delete_chars(0), delete_chars(1))))
        .withColumn(
            "standing", F.struct((-F.col("cards")).alias("fewer"), "illustrator")
        )
    )
    top_name_per_pattern = (
        patterns.groupBy("cut", "rest")
        .agg(
            F.min("standing").alias("leader"),
            (F.min("cards") < F.max("cards")).alias("uneven"),
        )
        .filter("uneven")
    )
    return (
        patterns.join(top_name_per_pattern, ["cut", "rest"])
        .groupBy("illustrator", "cards")
        .agg(F.min("leader").alias("leader"))
        .select(
            "illustrator",
            "cards",
            F.col("leader.illustrator").alias("suggestion"),
            (-F.col("leader.fewer")).alias("suggestion_cards"),
        )
        .filter("suggestion_cards > cards")
    )
