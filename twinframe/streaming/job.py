"""Base classes for streaming jobs, which store their tables and checkpoint in one directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twinframe.ingest.ledger import Ledger
from twinframe.operators.keyed import drop_copies
from twinframe.storage import StoredTable, cached


class StreamJob:
    """A job that transforms a stream and merges each micro-batch into a stored `table`.

    These jobs accept arbitrarily late data, so no watermark could bound a state store. State that
    grows with the data is kept in the tables instead. Tables skip micro-batches they have already
    committed, which gives exactly-once results when restarting from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, job_dir: str, table: StoredTable):
        self.table = table
        self._checkpoint = f"{job_dir}/checkpoint"

    def tables(self) -> list[StoredTable]:
        """Return all tables that the job writes to."""
        return [
            value for value in vars(self).values() if isinstance(value, StoredTable)
        ]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. By default, upsert it into a `MergedTable`."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the job's current result."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start or resume the job, for example with `processingTime="1 minute"`."""
        for table in self.tables():
            table.hold()
        writer = self.transform(stream_df).writeStream.outputMode(self.output_mode)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.foreachBatch(self._store_in_order).start(
            checkpointLocation=self._checkpoint
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _store_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only the last batch is ever replayed. Skipping an older batch ID would lose new rows.
        if self.table.has(batch_id + 1):
            raise RuntimeError(
                f"{self._checkpoint} is behind its tables; use a new folder"
            )
        self.store(batch_df, batch_id)


class DeduplicatingStreamJob(StreamJob):
    """A job that deduplicates records by `record_id` within and across micro-batches.

    Each batch reads only the ledger blocks that cover its own IDs, regardless of their age.
    """

    def __init__(self, job_dir: str, table: StoredTable):
        super().__init__(job_dir, table)
        self.ledger = Ledger(table.spark, f"{job_dir}/seen")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(drop_copies(batch_df)) as deduplicated_df:
            self.store_unseen(
                self.ledger.unseen(deduplicated_df, as_of=batch_id - 1), batch_id
            )
            self.ledger.add(deduplicated_df, batch_id)

    def store_unseen(self, new_records: DataFrame, batch_id: int) -> None:
        """Write the records not seen in any earlier micro-batch. By default, append them."""
        self.table.append(new_records, batch_id)
