"""Helpers that write named query output to new subdirectories of the session's shared directory."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import new_work_dir
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table
from orderloom.streaming.runner import Stream

AnyStream = TypeVar("AnyStream", bound=Stream)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Overwrite the table in ``folder`` (default: a new directory) with ``df`` and read it back."""
    spark = df.sparkSession
    return Table(spark, folder or new_work_dir(spark, name)).replace(df)


def run_stream_to_completion(
    stream_cls: type[AnyStream], spark: SparkSession, data_dir: str, **options
) -> AnyStream:
    """Run a new stream over all available data in ``data_dir`` and return the stream."""
    stream = stream_cls(
        Inputs(spark, data_dir), new_work_dir(spark, stream_cls.__name__), **options
    )
    stream.catch_up()
    return stream
