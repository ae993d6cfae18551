"""End-to-end query from downloaded dumps to printable sheets, binders and order lists."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.plans import publishing
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def publish_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sheets, binders and order lists from each theme's latest valid dump file and return their entries."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "collections")
    return publishing.publish_collections(
        tables["dump_files"], tables, output_path, inputs.today()
    )
