"""Machine learning queries for imputing missing values and recommending themes."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.learning import card_fields, product_names, recommendations, set_codes
from cardloom.plans.predictions import predict_variants
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def learn_missing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's listed variants, if any, and the variants predicted from other cards."""
    predictions = predict_variants(
        Tables(spark, data_dir), new_scratch_path(spark, "variant-model")
    )
    return predictions.select("card_id", "listed", "predicted", "confidence")


def learn_missing_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's rarity, if any, and the rarity predicted from other cards."""
    return card_fields.predict_rarity(Tables(spark, data_dir)["catalog_cards"])


def attribute_illustrators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's sole illustrator, if credited, and the illustrator predicted from other cards."""
    return card_fields.attribute_illustrators(Tables(spark, data_dir)["catalog_cards"])


def learn_product_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor product's card matched by number, if any, and the card predicted from the product name."""
    tables = Tables(spark, data_dir)
    return product_names.learn_product_matcher(
        tables["catalog_cards"], inputs.offers(tables)
    )


def guess_set_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a set code for each set that has none."""
    tables = Tables(spark, data_dir)
    return set_codes.guess_set_codes(
        tables["catalog_cards"], tables["set_aliases"], tables["set_codes"]
    )


def recommend_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommended checklists per collector, along with the one held out for evaluation."""
    return recommendations.recommend_with_holdout(Tables(spark, data_dir)["box_marks"])
