"""Tests for text statistics, exact binomial bounds and the cutoffs' false rejection guarantee."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from orderloom.llm import queries, queries_sql
from orderloom.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from orderloom.llm.quality import (
    apply_quality_rules,
    calibrate_cutoffs,
    with_text_statistics,
)
from tests.comparing import collect_as_dict, records
from tests.llm import corpora
from tests.llm.corpora import prose, table

LABEL_SCHEMA = "doc_id bigint, quality int"


def exact_binomial_cdf(events: int, trials: int, rate: float) -> float:
    p = Fraction(rate)
    terms = (
        math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(events + 1)
    )
    return float(sum(terms))


def test_binomial_probabilities_and_bounds_are_exact(spark):
    cases_df = table(
        spark, [(0, 1), (0, 59), (3, 100), (40, 1500)], "events bigint, trials bigint"
    )
    count_cols = col("events"), col("trials")
    result = cases_df.select(
        *count_cols,
        binomial_cdf(*count_cols, lit(0.05)),
        clopper_pearson_upper_bound(*count_cols, 0.01),
    )
    for events, trials, probability, bound in result.collect():
        assert probability == pytest.approx(
            exact_binomial_cdf(events, trials, 0.05), rel=1e-9
        )
        assert exact_binomial_cdf(events, trials, bound) == pytest.approx(
            0.01, rel=1e-6
        )


def test_text_statistics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "é𝄞 #\n<b>\n<b>\n<b> \n\n": (4, 13, 7, 1, 0),
        "to be " * 100_000: (200_000, 400_000, 0, 0, 200_000),
    }
    result = with_text_statistics(
        table(spark, zip(expected), "text string"), col("text")
    )
    assert {row.text: row[1:6] for row in result.collect()} == expected


def test_query_matches_reference_sql_and_agrees_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = queries.quality_verdicts(spark, str(data_dir))
    corpora.assert_matches_reference_sql(
        result, queries_sql.TEXT_STATISTICS, data_dir, "documents"
    )
    corpora.assert_no_python_udfs_or_cross_joins(result)
    assert result.filter("base_failed AND kept").isEmpty()
    labelled_df = result.join(
        queries.read_table(spark, str(data_dir), "labels"), "doc_id"
    )
    evaluated_rows = records(
        labelled_df.filter("NOT base_failed AND cutoff IS NOT NULL")
    )
    assert (
        sum(row["kept"] == row["quality"] for row in evaluated_rows)
        >= 0.98 * len(evaluated_rows)
        > 100
    )


def test_false_rejection_rate_is_bounded_per_stratum_on_holdout_set(spark):
    rng = random.Random(2)
    median_symbols_by_lang = {"prose": 3, "code": 24, None: 9}
    rows, labels = [], []
    for doc_id in range(9_000):
        lang, is_good = rng.choice(list(median_symbols_by_lang)), rng.random() < 0.4
        # The classes overlap so much that minimizing total error would reject many good documents.
        n_symbols = round(
            median_symbols_by_lang[lang]
            * rng.lognormvariate(0 if is_good else 0.6, 0.4)
        )
        rows.append((doc_id, prose(doc_id, 60) + "#" * n_symbols, lang))
        labels.append((doc_id, int(is_good)))
    docs_df = table(spark, rows)
    cutoffs_df = calibrate_cutoffs(docs_df, table(spark, labels[:4_500], LABEL_SCHEMA))
    cutoff_by_stratum = collect_as_dict(cutoffs_df, "stratum", "cutoff")
    assert (
        cutoff_by_stratum["prose"] < cutoff_by_stratum[None] < cutoff_by_stratum["code"]
    )
    assert all(row["false_rejection_bound"] <= 0.05 for row in records(cutoffs_df))

    holdout_df = apply_quality_rules(docs_df, cutoffs_df).join(
        table(spark, labels[4_500:], LABEL_SCHEMA), "doc_id"
    )
    rejection_rates = (
        holdout_df.groupBy("lang", "quality").agg(expr("avg(int(NOT kept))")).collect()
    )
    assert len(rejection_rates) == 6
    assert all(
        rate <= 0.05 if is_good else rate > 0.15 for _, is_good, rate in rejection_rates
    )


def test_handles_edge_case_rows_and_insufficient_labels(spark):
    low_quality_text = prose(1, 60) + "#" * 500
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, low_quality_text, "en"),
        (3, low_quality_text, "en"),
        (None, prose(2, 50)),
    ]
    rows += [(doc_id, prose(3, 60), "en") for doc_id in range(10, 200)]
    labels = [
        (3, 0),
        (3, 0),
        (None, 1),
        (2, None),
        *((doc_id, 1) for doc_id in range(10, 200)),
    ]
    docs_df = corpora.with_conflicting_columns(table(spark, rows))
    cutoffs_df = calibrate_cutoffs(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert cutoffs_df.isEmpty(), "copies of one good text certify nothing"

    result = apply_quality_rules(docs_df, cutoffs_df)
    assert result.count() == len(rows)
    assert collect_as_dict(result.filter("NOT kept"), "doc_id", "base_failed") == {
        1: True,
        2: True,
    }
    corpora.assert_columns_preserved(result, ["Kept"])
