"""Helpers for applying Python functions to Arrow batches of bounded byte size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.session import ship_library_to_executors

CHUNK_BYTES = 8 << 20


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    added_schema: str,
    keep_cols: Iterable[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns declared in ``added_schema``, computed by ``func``.

    ``func`` receives about ``chunk_bytes`` of rows at a time, or a single larger row, and returns
    one sequence of values per added column.
    """
    ship_library_to_executors()
    keep_cols, added_types = list(keep_cols), ddl_to_arrow_schema(added_schema).types
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk), added_types)
            ]
            yield pa.record_batch(
                [*chunk.select(keep_cols).columns, *added_arrays], names=schema.names
            )

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, for row-wise work such as file I/O."""
    ship_library_to_executors()
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in func(
            row for chunk in _iter_chunks(batches) for row in chunk.to_pylist()
        ):
            buffer.append(record)
            buffer_bytes += sum(map(sys.getsizeof, record.values()))
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, dtype=np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_bytes += (
                    np.int64(8) * pc.list_value_length(column).fill_null(0).to_numpy()
                )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
