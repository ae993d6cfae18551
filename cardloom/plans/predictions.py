"""Job that trains a model to improve on the fallback variant rules for cards without prices."""

from pyspark.sql import DataFrame

from cardloom.learning.card_fields import learn_variants, evaluate_variant_accuracy
from cardloom.sources.sinks import write_table
from cardloom.sources.tables import Tables


def predict_variants(tables: Tables, output: str) -> DataFrame:
    """Write predicted variants to ``<output>/predictions`` and return them.

    ``<output>/accuracy`` compares the model's held-out accuracy with that of the fixed fallback rules.
    """
    predictions = write_table(
        learn_variants(tables["catalog_cards"], tables.vocabulary()),
        f"{output}/predictions",
    )
    write_table(evaluate_variant_accuracy(predictions), f"{output}/accuracy")
    return predictions
