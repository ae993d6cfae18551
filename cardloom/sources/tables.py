"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from cardloom.functions.vocabulary import Vocabulary
from cardloom.sources.schemas import TABLE_SCHEMAS
from cardloom.workspace import run_concurrently


class InputError(ValueError):
    """Raised when a job's input fails validation."""


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``. ``tables["themes"]`` reads one with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a directory or a glob. A glob with one alternative also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def vocabulary(self) -> Vocabulary:
        return Vocabulary.load(self["variant_dim"])

    def check(self, *names: str) -> None:
        """Validate stored tables against their declared schemas, since missing fields would silently read as null."""

        def find_mismatches(name: str) -> list[str]:
            return _find_schema_mismatches(
                name, self[name].schema, self.spark.read.parquet(self.path(name)).schema
            )

        mismatches = list(
            chain(
                *run_concurrently(
                    self.spark, *(partial(find_mismatches, name) for name in names)
                )
            )
        )
        if mismatches:
            raise InputError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{path} is missing"]
    if type(expected) is not type(actual):
        return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    if isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        children = [
            (f"{path}.{field.name}", field.dataType, actual_types.get(field.name))
            for field in expected
        ]
    elif isinstance(expected, ArrayType):
        children = [(f"{path}[]", expected.elementType, actual.elementType)]
    elif isinstance(expected, MapType):
        children = [
            (f"{path} key", expected.keyType, actual.keyType),
            (f"{path} value", expected.valueType, actual.valueType),
        ]
    else:
        children = []
    return [
        mismatch for child in children for mismatch in _find_schema_mismatches(*child)
    ]
