"""Streaming job for collectors' box tick and clear events."""

from pyspark.sql import DataFrame

from cardloom.operators.collectors import (
    COLLECTOR_BOX_KEY,
    MARK_ORDER,
    normalize_box_marks,
)
from cardloom.operators.scans import last_row_per_group
from cardloom.sources.merge_table import MergeTable
from cardloom.streaming.runs import merge_stream


def track_box_state(box_marks: DataFrame, output: str) -> DataFrame:
    """Upsert the latest mark for each box into ``<output>/boxes`` and return the ticked boxes.

    Clear events are retained as tombstones so that an older, late-arriving tick cannot tick the box again.
    """
    table = MergeTable(
        box_marks.sparkSession,
        f"{output}/boxes",
        COLLECTOR_BOX_KEY,
        lambda marks: last_row_per_group(marks, COLLECTOR_BOX_KEY, MARK_ORDER),
    )
    return (
        merge_stream(normalize_box_marks(box_marks), table, output)
        .filter("ticked")
        .drop("ticked")
    )
