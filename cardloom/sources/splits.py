"""Parallel reading of files whose parser state depends on all preceding bytes.

A task cannot know whether its split begins inside quotes. A first pass therefore reduces each split to one row that
maps every possible start state to an end state. Scanning these rows gives the actual start state of each split, which
lets a second pass read the splits independently.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.functions.text import ColumnOrName
from cardloom.sources.folders import uri_to_path
from cardloom.workspace import prepare_workers

SPLIT_KEY = ["file", "split"]

# Takes a split's metadata and batches of its pieces. Yields dicts that map output column names to values.
SplitReader = Callable[[dict, Iterator[pa.Array]], Iterator[dict]]


def file_key(path: ColumnOrName) -> Column:
    """Hash a file path into the key used in the ``file`` column."""
    return F.xxhash64(path)


def split_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return two windows for a table with one row per split: a file's ordered splits, and only the preceding ones."""
    file_window = Window.partitionBy("file").orderBy("split")
    return file_window, file_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Splits:
    """File contents as one row per delimited ``piece``, with its ``file`` key and the start offset of its ``split``."""

    pieces: DataFrame

    @classmethod
    def of(cls, text_df: DataFrame) -> "Splits":
        """Wrap the output of Spark's text reader and pin its split boundaries.

        Spark replans splits for every query based on the cores available at the time. Rebuilding the DataFrame from the
        reader's RDD keeps the boundaries stable without reading or persisting any data.
        """
        spark = text_df.sparkSession
        prepare_workers(spark)
        pieces = text_df.select(
            file_key(uri_to_path("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("piece"),
        )._jdf
        return cls(
            DataFrame(
                spark._jsparkSession.createDataFrame(pieces.rdd(), pieces.schema()),
                spark,
            )
        )

    def knowing(self, states: DataFrame) -> "Splits":
        """Inner-join the splits with ``states``, whose columns are then passed to readers as split metadata.

        Broadcasting preserves the partitioning and order of the pieces. ``states`` has at most one row per split, and
        the driver already holds the list of splits in memory.
        """
        return Splits(self.pieces.join(F.broadcast(states), SPLIT_KEY))

    def read(self, reader: SplitReader, columns_ddl: str) -> DataFrame:
        """Apply ``reader`` to each split and return ``file``, ``split`` and the columns in ``columns_ddl``."""
        schema = StructType.fromDDL(f"file long, split long, {columns_ddl}")
        return self.pieces.mapInArrow(
            partial(_read_splits, reader, to_arrow_schema(schema)), schema
        )


def _read_splits(
    reader: SplitReader, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_split_metadata(batch: pa.RecordBatch) -> dict:
        return batch[:1].drop_columns("piece").to_pylist()[0]

    for split, split_batches in groupby(
        chain.from_iterable(map(_slice_batch_by_split, filter(len, batches))),
        get_split_metadata,
    ):
        for result in reader(
            split, (batch["piece"].cast(pa.binary()) for batch in split_batches)
        ):
            num_rows = len(next(iter(result.values())))
            yield pa.RecordBatch.from_pydict(
                {name: np.full(num_rows, split[name]) for name in SPLIT_KEY} | result,
                schema,
            )


def _slice_batch_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = (
        np.flatnonzero(
            np.diff(batch["file"].to_numpy()) | np.diff(batch["split"].to_numpy())
        )
        + 1
    )
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
    )
