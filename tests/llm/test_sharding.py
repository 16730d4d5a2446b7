"""Tests for bin packing against an item-by-item reference, and for the resulting shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from orderloom.llm import queries
from orderloom.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from orderloom.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_as_dict, records
from tests.llm import corpora
from tests.llm.corpora import table

SIZES = st.lists(st.integers(1, 30), max_size=80)


def pack_item_by_item(sizes: list[int], capacity: int) -> list[int]:
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, remaining in enumerate(free_space) if remaining >= size
        ]
        if not candidate_bins:
            free_space.append(capacity)
        assignments.append(
            min(candidate_bins, key=free_space.__getitem__, default=len(free_space) - 1)
        )
        free_space[assignments[-1]] -= size
    return assignments


def get_bin_assignments(plan) -> list[int]:
    return [step.number for step in plan for _ in range(step.items)]


def assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 70))
def test_histogram_packing_matches_item_by_item_packing(sizes, capacity):
    assert get_bin_assignments(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == pack_item_by_item(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 12))
def test_fixed_bin_count_balances_loads_within_largest_item_size(sizes, n_bins):
    plan = best_fit_decreasing(
        Counter(sizes), compute_balanced_capacity(Counter(sizes), n_bins), n_bins
    )
    loads = [0] * n_bins
    for size, bin_id in zip(
        sorted(sizes, reverse=True), get_bin_assignments(plan), strict=True
    ):
        loads[bin_id] += size
    assert max(loads) - min(loads) <= max(sizes, default=0)
    assert sum(map(bool, loads)) == min(n_bins, len(sizes))


def test_fixed_capacity_shards_match_best_fit_decreasing(spark, tmp_path):
    sizes = [1 + n * n % 97 for n in range(700)]
    items_df = table(spark, enumerate(sizes), "id int, size int")
    assigned_df = assign_shards(
        items_df, size=col("size"), group=col("id"), capacity=3_000
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    actual = records(spark.read.parquet(str(tmp_path / "shards")))
    expected = zip(sorted(sizes, reverse=True), pack_item_by_item(sizes, 3_000))
    assert Counter((row["size"], row["shard"]) for row in actual) == Counter(expected)
    assert_contiguous_slots(actual)


def test_query_balances_bytes_and_colocates_identical_texts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = collect_as_dict(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    actual = records(queries.document_shards(spark, data_dir))
    loads = Counter()
    shards_by_content = defaultdict(set)
    for row in actual:
        content = texts.pop(row["doc_id"]).encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        loads[row["shard"]] += row["size"]
        shards_by_content[content].add(row["shard"])
    assert (
        not texts
        and len(loads) == 40
        and max(loads.values()) < 1.001 * min(loads.values())
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert_contiguous_slots(actual)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (None, None), (2, ""), (3, "x" * 500_000), *[(4, "again")] * 600]
    docs_df = corpora.with_conflicting_columns(table(spark, rows))
    result = assign_shards(docs_df, size=length("text"), group=col("text"), shards=40)
    actual = records(result)
    assert sorted(Counter(row["shard"] for row in actual).values()) == [1, 1, 2, 600]
    assert_contiguous_slots(actual)
    corpora.assert_columns_preserved(result)


def test_handles_empty_input_and_requires_shard_count_or_capacity(spark):
    shard_kwargs = {"size": length("text"), "group": col("text")}
    assert assign_shards(table(spark, []), shards=3, **shard_kwargs).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(table(spark, []), **shard_kwargs)
