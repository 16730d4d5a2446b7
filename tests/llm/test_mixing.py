"""Tests for temperature weights and how closely the sampled mixture matches them."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderloom.llm.mixing import mix_sources, temperature_weights
from tests.comparing import records
from tests.llm import corpora
from tests.llm.corpora import prose, table

TOKENS_BY_SOURCE = {"web": 900_000, "books": 90_000, "code": 9_000, "poems": 1_000}


def compute_weights(spark, **kwargs) -> list[dict]:
    sources_df = table(spark, TOKENS_BY_SOURCE.items(), "source string, tokens bigint")
    return records(temperature_weights(sources_df, **kwargs))


def test_exponent_meets_target_entropy(spark):
    weights = compute_weights(spark, target_entropy=1.5, max_epochs=1_000)
    assert -sum(
        row["weight"] * math.log2(row["weight"]) for row in weights
    ) == pytest.approx(1.5)
    normalizer = sum(row["tokens"] ** row["exponent"] for row in weights)
    assert all(
        r["weight"] == pytest.approx(r["tokens"] ** r["exponent"] / normalizer)
        for r in weights
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(spark, target_entropy=2.0, max_epochs=3)
    assert max(row["budget"] / row["tokens"] for row in weights) == 3
    with pytest.raises(ValueError, match="epochs"):
        compute_weights(spark, token_budget=3_000_001, max_epochs=3)


def test_corpus_above_target_entropy_is_not_reweighted(spark):
    assert all(
        row["budget"] == row["tokens"]
        for row in compute_weights(spark, target_entropy=0.1)
    )


def test_sampling_fills_each_budget_evenly_regardless_of_partitioning(spark):
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 40
    docs_df = table(
        spark, [(n, prose(n, 5 + n % 20), "en", name) for n, name in enumerate(sources)]
    )
    result = mix_sources(docs_df, token_budget=12_000)
    sampled_rows = records(result)
    corpora.assert_no_python_udfs_or_cross_joins(result)
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row["source"] == source]
        budget = 12_000 * source_rows[0]["source_weight"]
        for fraction in (0.3, 1.0):
            tokens = sum(
                row["n_tokens"] for row in source_rows if row["mix_position"] < fraction
            )
            assert abs(tokens - fraction * budget) <= 13
        samples_per_doc = Counter(row["doc_id"] for row in source_rows)
        counts = [
            samples_per_doc[n] for n, name in enumerate(sources) if name == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        assert min(counts) == {"web": 0, "books": 1, None: 3}[source]
    assert (
        records(mix_sources(docs_df.repartition(7), token_budget=12_000))
        == sampled_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (None, prose(1, 100_000)),
    ]
    result = mix_sources(corpora.with_conflicting_columns(table(spark, rows)))
    assert sorted(row["n_tokens"] for row in records(result)) == [1, 2, 2, 100_000]
    corpora.assert_columns_preserved(result, ["n_tokens"])


def test_accepts_custom_token_count_column(spark):
    docs_df = table(
        spark, [(n, "x", "en", "web", size) for n, size in enumerate([7, None, -1, 0])]
    )
    assert [
        row["n_tokens"] for row in records(mix_sources(docs_df, tokens=col("n_chars")))
    ] == [7]
