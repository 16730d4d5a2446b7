"""Shared job utilities for labelling runs, writing output tables and logging deliveries."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from inspect import isfunction

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import to_utc
from orderloom.operators.delivery import deliver_batches, deliver_orders
from orderloom.sources.feed_log import FeedLog, FeedRun
from orderloom.sources.receivers import Sender
from orderloom.sources.tables import Table

_DELIVERY_FUNCTIONS = {"orders": deliver_orders, "tracking": deliver_batches}
_MAX_ERROR_CHARS = 2_000


def build_run_label(as_of: datetime, *parameters: object) -> str:
    """Build a deterministic label from ``as_of`` and the parameters that affect a run's output.

    Only a rerun with identical parameters gets the same label and resumes the run. Functions in
    ``parameters`` are identified by their qualified name.
    """

    def serialize(value: object) -> str:
        return (
            f"{value.__module__}.{value.__qualname__}"
            if isfunction(value)
            else repr(value)
        )

    digest = hashlib.sha256(
        json.dumps(parameters, default=serialize).encode()
    ).hexdigest()
    return f"{to_utc(as_of):%Y%m%dT%H%M%S.%f}Z_{digest[:16]}"


class RunTables:
    """Writes a run's outputs to the tables in a folder, tagging each commit with the run label.

    Use it as a context manager; exiting waits for all background writes to finish.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str):
        self.label = label
        self.folder = folder
        self._spark = spark
        self._background = ThreadPoolExecutor()

    def __enter__(self) -> RunTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._background.shutdown()

    def write(
        self, table_name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table unless this run already has, and return the committed rows."""
        return Table(self._spark, f"{self.folder}/{table_name}").append(
            df, label or self.label
        )

    def write_meanwhile(self, table_name: str, df: DataFrame) -> Future[DataFrame]:
        """Run :meth:`write` in a background thread, for output that the next steps don't need."""
        write = inheritable_thread_target(self._spark)(self.write)
        return self._background.submit(write, table_name, df)


class OutboxDispatcher:
    """Sends a run's outbox once per destination and records the run in ``log``, if provided.

    Commit labels include a hash of the destination, so a dry run is never mistaken for a real one.
    """

    def __init__(
        self, tables: RunTables, run: FeedRun, sender: Sender, log: FeedLog | None
    ):
        destination_hash = hashlib.sha256(sender.destination.encode()).hexdigest()
        self.label = f"{tables.label}_{run.feed}_{destination_hash[:12]}"
        self._tables = tables
        self._run = run
        self._sender = sender
        self._log = log

    @contextmanager
    def fetching(self) -> Iterator[None]:
        """Time the steps that read the inputs. On failure, log the run's error and re-raise."""
        start = time.monotonic()
        try:
            yield
        except Exception as error:
            self._run.query_error = f"{type(error).__name__}: {error}"[
                :_MAX_ERROR_CHARS
            ]
            raise
        finally:
            self._run.query_ms = round(1000 * (time.monotonic() - start))
            if self._log and self._run.query_error:
                self._log.record(uuid.uuid4().hex, self._run)

    def deliver(self, outbox: DataFrame) -> DataFrame:
        """Send ``outbox`` unless it has already been sent, and return the stored outcomes."""
        send_results = _DELIVERY_FUNCTIONS[self._run.feed](outbox, self._sender)
        outcomes = self._tables.write("outcomes", send_results, self.label)
        if self._log:
            self._log.record(self.label, self._run, outcomes)
        return outcomes
