"""Tests for passage deduplication against a sequential scan of the corpus."""

from __future__ import annotations

import cProfile
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderloom.llm import passage_dedup, queries
from orderloom.llm.passage_dedup import _hash_anchored_spans, dedupe_passages
from orderloom.session import checkpointed, get_shared_dir
from tests.comparing import collect_as_dict, records, count_shuffled_rows
from tests.llm import corpora
from tests.llm.corpora import prose, table


@pytest.mark.parametrize(
    ("unit", "end"), [("line", "\n"), ("paragraph", "\n \n"), ("sentence", ". ")]
)
def test_keeps_only_first_occurrence_of_each_unit(spark, unit, end):
    rng = random.Random(1)
    seen = set()
    texts = []
    expected = []
    for _ in range(80):
        texts.append("")
        expected.append("")
        for unit_id in rng.choices(range(250), k=6):
            template = rng.choice(["straße 𝄞 {}", "STRASSE  𝄞\t{}", "ｓtraße 𝄞 {}"])
            texts[-1] += template.format(unit_id) + end
            expected[-1] += "" if unit_id in seen else template.format(unit_id) + end
            seen.add(unit_id)
    result = dedupe_passages(table(spark, enumerate(texts)), unit=unit, min_words=1)
    assert collect_as_dict(result, "doc_id", "text") == dict(enumerate(expected))


def test_removes_passage_within_line_and_keeps_short_common_phrase(spark):
    passage = prose(1, 60)
    rows = [
        (1, f"Thank you. As it was put {passage}\nThe end", "en", "forum"),
        (2, f"Thank you. Unrelated. {passage}", "en", "book"),
        (3, "Thank you. Something else.", "en", None),
    ]
    result = dedupe_passages(table(spark, rows), rank=col("source"))
    prefix = "Thank you. As it was put "
    assert collect_as_dict(result, "doc_id", "text") == {
        1: f"{prefix}\nThe end",
        2: rows[1][1],
        3: rows[2][1],
    }
    [span] = collect_as_dict(result, "doc_id", "removed_spans")[1]
    assert (span["start"], span["end"], span["first_id"]) == (
        len(prefix),
        rows[0][1].index("\n"),
        2,
    )
    assert rows[1][1][span["first_start"] :][:40] in passage


def test_removes_whole_mid_sentence_passages_and_short_duplicate_lines(spark):
    head, tail, unpunctuated = (prose(seed, 30).replace(".", "") for seed in range(3))
    passage = f"{head}. Only four words here. {tail}"
    rows = [
        (1, f"First {passage} then {unpunctuated} ends.\nRead more"),
        (2, f"Second {passage} again."),
        (3, f"Third {unpunctuated.upper()} likewise."),
        (4, "Fourth\nread  more\nRead more elsewhere"),
    ]
    assert collect_as_dict(dedupe_passages(table(spark, rows)), "doc_id", "text") == {
        1: rows[0][1],
        2: "Second again.",
        3: "Third likewise.",
        4: "Fourth\nRead more elsewhere",
    }


@pytest.mark.parametrize("width", [7, 20])
def test_passage_dedup_matches_brute_force_sliding_window(spark, width):
    rng = random.Random(width)
    word_pool = (
        rng.choices(["a", "é", "𝄞", "dd"], k=900) + ["a"] * 50 + ["é", "dd"] * 30
    )
    texts, expected, seen = [], {}, {}
    for doc_id in range(60):
        words = [f"own{doc_id}"]
        for start in rng.choices(range(len(word_pool)), k=3):
            words += word_pool[start : start + rng.randrange(70)]
        removed_positions = set()
        for pos in range(len(words) - width + 1):
            if seen.setdefault(
                tuple(words[pos : pos + width]), (doc_id, pos + width)
            ) <= (doc_id, pos):
                removed_positions.update(range(pos, pos + width))
        texts.append("  " + " ".join(words))
        expected[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    result = dedupe_passages(table(spark, enumerate(texts)), passage_words=width)
    assert {row["doc_id"]: row["text"].split() for row in records(result)} == expected


def test_query_removes_exactly_the_reported_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    original_texts = collect_as_dict(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    actual = records(queries.deduplicated_passages(spark, data_dir))
    for row in actual:
        text = original_texts.pop(row["doc_id"])
        assert row["n_removed_chars"] == len(text) - len(row["text"])
        for span in reversed(row["removed_spans"]):
            assert span["first_id"] <= row["doc_id"]
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]
    assert not original_texts and any(row["removed_spans"] for row in actual)


def test_splits_on_any_whitespace_and_respects_document_boundaries(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    words = [f"ß{n}" for n in range(len(spaces))]
    spaced_text = "".join(word.upper() + space for word, space in zip(words, spaces))
    texts = [
        " ".join(words[:15]),
        " ".join(words[15:]),
        " ".join(words),
        f"𝄞 {spaced_text}end",
    ]
    result = dedupe_passages(table(spark, enumerate(texts)).coalesce(1))
    assert collect_as_dict(result, "doc_id", "text") == dict(
        enumerate([*texts[:3], "𝄞 end"])
    )


def test_word_hashing_is_vectorized():
    texts = [
        " ".join(f"w{text_idx}x{word_idx}" for word_idx in range(100))
        for text_idx in range(100)
    ]
    profile = cProfile.Profile()
    profile.runcall(_hash_anchored_spans, 20, pa.record_batch({"text": texts}))
    assert sum(entry.callcount for entry in profile.getstats()) < 100 * len(texts) / 2


def test_cleans_up_temporary_digest_tables(spark):
    result = dedupe_passages(table(spark, enumerate([prose(1, 60)] * 2)))
    assert not list(Path(get_shared_dir(spark)).glob("pieces-*"))
    assert collect_as_dict(result, "doc_id", "text") == {0: prose(1, 60), 1: ""}


def test_shuffles_each_line_once_to_find_first_occurrence(spark, monkeypatch):
    shuffled_row_counts = []

    def spy_checkpointed(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return checkpointed(df)

    monkeypatch.setattr(passage_dedup, "checkpointed", spy_checkpointed)
    lines = [f"line {n}" for n in range(2000)]
    result = dedupe_passages(table(spark, enumerate(lines * 2)), unit="line")
    assert collect_as_dict(result, "doc_id", "text") == dict(
        enumerate(lines + [""] * 2000)
    )
    # All 4,000 lines are shuffled by digest, then the 2,000 duplicates are shuffled by document.
    assert 5000 < sum(shuffled_row_counts) < 7000


def test_hot_key_handling_does_not_change_spans(spark, monkeypatch):
    passage, phrase = prose(1, 40), prose(2, 12)
    rows = [
        (n, f"{prose(n, 15)} {phrase} {prose(n % 7 + 3, 15)}\nMore")
        for n in range(10, 110)
    ]
    rows += [
        (1, passage),
        (1, passage),
        (1, f"{passage} Too"),
        (None, passage),
        (2, None),
        (3, ""),
    ]
    baseline = records(dedupe_passages(table(spark, rows)))
    assert [row["doc_id"] for row in baseline if "More" in (row["text"] or "")] == [10]

    def collect_all_keys(df, key_col):
        return [row[key_col] for row in df.distinct().collect()]

    for hot_keys_stub in (collect_all_keys, lambda df, key_col: []):
        monkeypatch.setattr(passage_dedup, "hot_keys", hot_keys_stub)
        assert records(dedupe_passages(table(spark, rows))) == baseline


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
        (4, long_text),
        (None, long_text),
    ]
    result = dedupe_passages(corpora.with_conflicting_columns(table(spark, rows)))
    actual = [(row["doc_id"], row["text"]) for row in records(result)]
    assert sorted(actual, key=repr) == [*rows[:-1], (None, "")]
    corpora.assert_columns_preserved(result)


def test_handles_empty_input(spark):
    assert dedupe_passages(table(spark, [])).isEmpty()
