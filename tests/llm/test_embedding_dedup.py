"""Tests for embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderloom.llm import queries, queries_sql
from orderloom.llm.embedding_dedup import dedupe_embeddings
from tests.comparing import records
from tests.llm import corpora
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write 4-dimensional embeddings dense enough that links cross the boundaries of every cell."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 4))
    vectors[:150] = vectors[0] + rng.normal(scale=0.05, size=(150, 4))
    vectors[150:250] = vectors[-1]
    rows = [
        (n, vector.tolist(), n % 2) for n, vector in enumerate(rng.permutation(vectors))
    ]
    data_dir = tmp_path_factory.mktemp("vectors")
    table(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return data_dir


def test_small_cells_and_blocks_count_each_link_exactly_once(spark, crowded):
    vectors_df = queries.read_table(spark, str(crowded), "embeddings")
    result = dedupe_embeddings(vectors_df, cell_rows=20, block_rows=25, fit_rows=300)
    corpora.assert_matches_reference_sql(
        result, queries_sql.EMBEDDING_DUPLICATES, crowded, "embeddings"
    )

    no_border_df = dedupe_embeddings(
        vectors_df, cell_rows=20, border_reach=0, fit_passes=1
    )
    partial_links, total_links = (
        sum(row["n_links"] for row in records(df)) for df in (no_border_df, result)
    )
    assert 0.3 * total_links < partial_links < total_links


def test_query_matches_reference_sql(spark, crowded):
    result = queries.embedding_duplicates(spark, str(crowded))
    corpora.assert_matches_reference_sql(
        result, queries_sql.EMBEDDING_DUPLICATES, crowded, "embeddings"
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    first, second = np.float32([[1, 0.1, 0.3], [1, 0.2, 0.2]]).astype(np.float64)
    cosine = first @ second / np.linalg.norm(first) / np.linalg.norm(second)
    rows = [(1, first.tolist(), 1), (2, second.tolist(), 1)]
    vectors_df = table(spark, rows, VECTOR_SCHEMA.replace("double", "float"))
    for threshold, expected_links in ((cosine - 1e-12, 1), (cosine + 1e-12, 0)):
        actual = records(dedupe_embeddings(vectors_df, threshold=threshold))
        assert [row["n_links"] for row in actual] == [expected_links, expected_links]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, None, 0],
        [1, math.nan],
        [1, math.inf],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1, 0], 1), (1, [1, 0], 1), (None, [1e300, 0], 1), (2, [1e-300, 0], 1)]
    rows += [
        (30, [1, 0, 0], 1),
        (31, [1, 0], 2),
        (32, [1, 0], None),
        (33, [1, 0], None),
    ]
    rows += [(34, [1.0] * 20_000, 1)]
    vectors_df = corpora.with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result = dedupe_embeddings(vectors_df, cell_rows=1, fit_passes=1)
    actual = records(result.select("vec_id", "n_links", "component_id", "kept"))
    assert len(actual) == len(rows)
    for vec_id, *dedup_fields in map(dict.values, actual):
        assert dedup_fields == (
            [3, 1, vec_id == 1] if vec_id in (1, 2, None) else [0, vec_id, True]
        )
    corpora.assert_columns_preserved(result.drop("embedding"), ["Kept"])


def test_handles_empty_input(spark):
    assert dedupe_embeddings(table(spark, [], VECTOR_SCHEMA), scope_col=None).isEmpty()
