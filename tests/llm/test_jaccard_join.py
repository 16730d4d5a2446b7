"""Tests for the Jaccard join against brute force, and for the bounds that make it exact."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from orderloom.llm.shingles import BAND_MASK, SizeBands
from orderloom.llm.tiles import compare_in_tiles
from tests.comparing import collect_as_dict, records
from tests.llm import corpora
from tests.llm.corpora import prose, table


def brute_force_jaccard_components(
    texts: dict[int, str], words: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in corpora.split_words(text)]
        starts = range(max(bool(tokens), len(tokens) - words + 1))
        shingle_sets[doc_id] = {
            b" ".join(tokens[start : start + words]) for start in starts
        }

    def meets_threshold(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_threshold(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = corpora.find_connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def collect_shingle_counts_and_components(df) -> dict[int, tuple[int, int]]:
    return {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in records(df)
    }


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 45)])
def test_groups_near_threshold_match_brute_force(spark, words, percent):
    rng = random.Random(percent)
    texts = []
    for seed, length in enumerate(
        [1, 2, 4, 9, 17, 33, 34, 63, 66, 67, 120, 130, 258, 260] * 2
    ):
        variants = [prose(seed, length, 2_000).split()]
        for _ in range(rng.choice([2, 5, 30])):
            variant = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length * (100 - percent) // (70 * words))):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = rng.choice(
                    [[], [f"N{rng.random()}"]]
                )
            variants.append(variant)
        texts += [rng.choice([" ", "\n\t"]).join(variant) for variant in variants]
    rng.shuffle(texts)
    docs_df = table(spark, enumerate(texts))
    result = jaccard_groups(
        docs_df, words_per_shingle=words, threshold=percent / 100, block_rows=4
    )
    assert collect_shingle_counts_and_components(
        result
    ) == brute_force_jaccard_components(dict(enumerate(texts)), words, percent)


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = pq.read_table(data_dir / "documents.parquet").to_pydict()
    result = queries.near_duplicate_groups(spark, str(data_dir))
    assert collect_shingle_counts_and_components(
        result
    ) == brute_force_jaccard_components(dict(zip(docs["doc_id"], docs["text"])), 3, 90)


@pytest.mark.parametrize("threshold", [*map(Fraction, ["9/10", "4/5", "1/3", "1"])])
def test_sets_exactly_at_threshold_share_enough_signatures(threshold):
    rng = np.random.default_rng(0)
    bands = SizeBands(threshold)
    for n_shared in range(1, 700):
        n_differing = int(n_shared / threshold) - n_shared
        hashes = rng.integers(2**64, size=n_shared + n_differing, dtype=np.uint64)
        n_left_only = rng.choice([0, n_differing // 2])
        left = np.sort(hashes[: n_shared + n_left_only])
        right = np.sort(hashes[n_left_only:])
        band = min(len(left), len(right)).bit_length()
        common_signatures = np.intersect1d(
            bands.signatures(left), bands.signatures(right)
        )
        assert (common_signatures & BAND_MASK == band).sum() >= bands.agreements(band)


def test_lists_pairs_of_distinct_sets_and_counts_links_per_row(spark):
    rng = random.Random(4)
    sets = [frozenset(rng.sample("abcdefghij", rng.randrange(10))) for _ in range(300)]
    docs_df = table(spark, enumerate(map(" ".join, sets)))
    pairs_df, membership_df = jaccard_links(
        docs_df, words_per_shingle=1, threshold=0.75, block_rows=16
    )

    def jaccard(left: frozenset, right: frozenset) -> float:
        return len(left & right) / max(1, len(left | right))

    assert collect_as_dict(membership_df, "doc_id", "n_links") == {
        n: sum(jaccard(doc_set, other) >= 0.75 for other in sets) - bool(doc_set)
        for n, doc_set in enumerate(sets)
    }
    sets_by_no = {
        set_no: sets[n]
        for n, set_no in collect_as_dict(membership_df, "doc_id", "set_no").items()
    }
    actual = [
        (frozenset({sets_by_no[a], sets_by_no[b]}), similarity)
        for a, b, similarity in pairs_df.collect()
    ]
    expected = {frozenset(pair): jaccard(*pair) for pair in combinations(set(sets), 2)}
    assert dict(actual) == {
        pair: value for pair, value in expected.items() if value >= 0.75
    }
    assert len(actual) == len(dict(actual))


def test_tile_output_is_bounded_for_large_group_straddling_threshold(
    spark, monkeypatch
):
    rng, texts = random.Random(6), []
    for doc_id in range(1_200):
        variant = prose(1, 92).split()
        variant[rng.choice([10, 30, 50, 51, 70])] = f"own{doc_id}"
        texts.append(" ".join(variant))
    row_counts = []

    def spy_compare_in_tiles(*args):
        row_counts.append(compare_in_tiles(*args).count())
        return compare_in_tiles(*args)

    monkeypatch.setattr(
        "orderloom.llm.jaccard_join.compare_in_tiles", spy_compare_in_tiles
    )
    result = jaccard_groups(table(spark, enumerate(texts)))
    assert collect_shingle_counts_and_components(
        result
    ) == brute_force_jaccard_components(dict(enumerate(texts)), 5, 80)
    assert max(row_counts) < 30 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "Two words")] * 2,
        (None, "two\tWORDS"),
    ]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, long_text),
        (8, f"{long_text} and more"),
        (8, "another text, same id"),
    ]
    docs_df = corpora.with_conflicting_columns(table(spark, rows))
    counts_df = jaccard_groups(docs_df).groupBy("component_id").count()
    component_sizes = collect_as_dict(counts_df, "component_id", "count")
    assert component_sizes == {1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: 1, 7: 2, 8: 1}

    deduped_df = drop_near_duplicates(docs_df)
    assert collect_as_dict(deduped_df, "doc_id", "text") == {
        n: text for n, text in rows if n
    }
    corpora.assert_columns_preserved(deduped_df)
