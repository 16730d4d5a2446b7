"""Tests for the corpus pipeline stages, both in isolation and end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from orderloom.llm.piece_codec import decode_tokens
from tests.comparing import collect_as_dict, collect_column, records
from tests.llm import corpora
from tests.llm.corpora import prose, table

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        (n, prose(n, 100), "en", "large" if n % 10 else "small") for n in range(200)
    ]
    rows += [
        (200, prose(200, 100) + "#" * 300, "en", "small"),
        (201, "too short", "en", "small"),
        (202, prose(1, 100), "en", "small"),
        (203, f"{prose(203, 60)}\n{prose(2, 100)}!", "en", "small"),
        (204, f"{prose(3, 100)} and three words", "en", "small"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = table(spark, [(n, int(n < 200)) for n in range(201)], LABEL_SCHEMA)
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tables, tmp_path):
    encoded_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    filtered_df, line_deduped_df, near_deduped_df, mixed_df, _ = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    clean_ids = set(range(200))
    assert set(collect_column(filtered_df, "doc_id")) == clean_ids | {202, 203, 204}
    assert set(collect_column(line_deduped_df, "doc_id")) == clean_ids | {203, 204}
    assert collect_as_dict(line_deduped_df, "doc_id", "n_chars")[203] == len(
        prose(203, 60)
    )
    assert set(collect_column(near_deduped_df, "doc_id")) == clean_ids | {203}
    source_counts = collect_as_dict(
        mixed_df.groupBy("source").count(), "source", "count"
    )
    assert source_counts["small"] > 42 and source_counts["large"] < 160
    assert records(decode_tokens(encoded_df).select(mixed_df.columns)) == records(
        mixed_df
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [3, 3, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("source_mixing", [3, 3, 4, None]),
        ("sentencepiece", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tables, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = prose(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, prose(2, 50_000)),
    ]
    result_df = stage(
        spark, corpora.with_conflicting_columns(table(spark, rows)), tables
    )
    assert sorted(collect_column(result_df, "doc_id"), key=str) == ids

    empty_result_df = stage(spark, table(spark, []), tables)
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
    assert name == "sentencepiece" or result_df.dtypes == table(spark, []).dtypes
