"""Small synthetic corpora, reference implementations and assertions shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.llm.batches import ddl_to_arrow_schema
from tests.comparing import records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with intermediate or output columns (ignoring case), or that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "key_hash",
    "node",
    "position",
    "group",
    "Kept",
    "n_tokens",
    "a.b",
    "c`d",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with multiple partitions; omitted trailing values default to null."""
    arrow_schema = ddl_to_arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    rows = records(result_df)
    assert rows and len({name.lower() for name in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def prose(seed: int, words: int, vocab_size: int = 50_000) -> str:
    """Generate seeded random text with ``words`` synthetic words, ten per sentence."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}{'.' * (n % 10 == 9)}" for n in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_reference_sql(
    result_df: DataFrame, sql: str, data_dir: Path, table_name: str
) -> None:
    """Assert that a result matches a DuckDB query on one table, comparing only the query's columns."""
    path = data_dir / f"{table_name}.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.select(expected.column_names).toArrow()
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )


def assert_no_python_udfs_or_cross_joins(result_df: DataFrame) -> None:
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
