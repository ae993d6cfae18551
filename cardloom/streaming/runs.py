"""Helpers for running the streaming jobs.

Each job processes all available input, checkpoints under its output directory and returns.
Rerunning with the same directory resumes from the checkpoint, even after a crash. Watermarks are
not used because rows can arrive weeks late and none may be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardloom.sources.merge_table import MergeTable


def run_available_now(writer: DataStreamWriter, output: str) -> None:
    """Process all currently available input, raising if the streaming query fails."""
    writer.option("checkpointLocation", f"{output}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def merge_stream(
    stream: DataFrame,
    table: MergeTable,
    output: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, merge the result into ``table`` and return the table's contents.

    A replayed micro-batch keeps its batch ID, so it is merged exactly once.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.merge(batch_id, transform(batch))
        else:
            # Stateful operators commit their state only when the batch is executed.
            batch.write.format("noop").mode("append").save()

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(merge_batch), output
    )
    return (
        table.read()
        if table.exists()
        else transform(table.spark.createDataFrame([], stream.schema))
    )
