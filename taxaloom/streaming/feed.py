"""Write a stream to a workspace with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taxaloom.errors import MissingInput
from taxaloom.operators.schema import align_to_schema
from taxaloom.sources.scratch import scratch_scope
from taxaloom.sources.workspace import Change, Workspace


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job on a workspace. `name` identifies its checkpoint and progress marker in the store."""

    workspace: Workspace
    name: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the source table's existing and newly arriving files as a stream."""
        path = self.workspace.source_path(table)
        if not path.exists():
            raise MissingInput(f"no table {table} in {self.workspace.source}")
        reader = self.workspace.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source requires a directory or a glob, so pass a single-file table as a glob.
        return reader.parquet(
            str(path)
            if path.is_folder()
            else f"{self.workspace.source}/{{{table}.parquet}}"
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Change, DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` on each micro-batch and commit its change atomically with the progress marker.

        Spark replays the last batch if it stopped before checkpointing its completion. Comparing the batch ID
        with the marker prevents it from being written twice.
        """
        workspace = self.workspace
        spark = self.workspace.spark
        progress_key = f"batches of {self.name}"

        def commit_batch(batch_df: DataFrame, next_batch_id: int) -> None:
            with scratch_scope(spark), workspace.change() as change:
                process_batch(change, batch_df)
                change.set_mark(progress_key, next_batch_id)

        def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
            workspace.refresh()
            if batch_id >= (workspace.mark(progress_key) or 0):
                commit_batch(batch_df, next_batch_id=batch_id + 1)
            else:
                # A replayed batch must still be evaluated so that a stateful query updates its state store.
                batch_df.write.format("noop").mode("append").save()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            commit_if_new
        )
        writer = writer.option(
            "checkpointLocation", f"{workspace.store}/streams/{self.name}"
        )
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

        if workspace.mark(progress_key) is None:
            commit_batch(
                align_to_schema(spark.range(0), stream_df.schema), next_batch_id=0
            )
