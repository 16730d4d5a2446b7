"""Run streaming queries that write to tables exactly once, even across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.runs import OutboxDispatcher, RunTables
from orderloom.sources.feed_log import FeedLog, FeedRun
from orderloom.sources.inputs import Inputs
from orderloom.sources.receivers import Sender
from orderloom.sources.tables import Table


class Stream(ABC):
    """A streaming job that stores its checkpoint and output tables in one directory."""

    def __init__(self, inputs: Inputs, folder: str):
        self._inputs = inputs
        self._folder = str(folder)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        It processes the available data and stops, unless ``every`` sets a trigger interval such as
        ``"15 minutes"``.
        """
        return start_stream(self._changes(), self._folder, self._apply, every)

    def catch_up(self) -> None:
        """Process all available data, blocking until done."""
        self.start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Return the streaming DataFrame whose updates form the micro-batches."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch, passing ``label`` to every table write."""


class TableStream(Stream):
    """A stream that writes to a single output table."""

    def __init__(self, inputs: Inputs, folder: str, table: Table):
        super().__init__(inputs, folder)
        self.table = table

    def read(self) -> DataFrame:
        """Return the rows of the output table."""
        return self.table.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        commit_micro_batch(self.table, batch_df, label)


class FeedStream(Stream):
    """A stream that writes to an outbox. If a ``sender`` is given, new outbox rows are delivered
    and each micro-batch is recorded as a run in ``log``.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        feed: str,
        sender: Sender | None,
        log: FeedLog | None,
    ):
        super().__init__(inputs, folder)
        self.outcomes = Table(inputs.spark, f"{folder}/outcomes")
        self._feed = feed
        self._sender = sender
        self._log = log

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        if self._sender is None:
            self._fill_outbox(batch_df, label)
            return
        with RunTables(self._inputs.spark, self._folder, label) as tables:
            run = FeedRun(self._feed, self._sender.clock())
            dispatcher = OutboxDispatcher(tables, run, self._sender, self._log)
            with dispatcher.fetching():
                outbox_df = self._fill_outbox(batch_df, label)
            dispatcher.deliver(outbox_df)

    @abstractmethod
    def _fill_outbox(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Write one micro-batch, and return the rows it added to the outbox."""


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` for each micro-batch, checkpointing in ``folder``.

    A micro-batch that is replayed after a restart gets the same label, so table writes that are
    already committed under that label are skipped.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query id so that a stream with a fresh checkpoint isn't mistaken for a replay.
        process_batch(
            batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_label)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def commit_micro_batch(table: Table, batch_df: DataFrame, label: str) -> DataFrame:
    """Append a stateful stream's micro-batch, and read back the committed rows for later steps.

    Evaluating ``batch_df`` is what updates the state store, so it must happen exactly once per
    call, even on a replay whose rows are already committed.
    """
    if table.has(label):
        batch_df.write.format("noop").mode("append").save()
    return table.append(batch_df, label)
