"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random
from functools import cache

import pytest

from orderloom.llm.line_dedup import dedupe_lines
from tests.comparing import collect_as_dict, records
from tests.llm import corpora
from tests.llm.corpora import prose, table


@cache
def within(first: str, second: str, edits: int) -> bool:
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    if not (edits and first and second):
        return max(len(first), len(second)) <= edits
    suffix_pairs = [(first[1:], second), (first, second[1:]), (first[1:], second[1:])]
    return any(within(*pair, edits - 1) for pair in suffix_pairs)


def brute_force_line_dedup(
    texts: list[str], edits: int, min_chars: int
) -> dict[int, str]:
    seen_lines, deduped_texts = [], {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip()
            edit_limits = (
                edits * (min(len(line), len(other)) >= min_chars)
                for other in seen_lines
            )
            if not line or not any(
                map(within, seen_lines, [line] * len(seen_lines), edit_limits)
            ):
                retained_lines.append(raw_line)
            seen_lines.append(line)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_character_edit_dedup_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("aabé𝄞 ", k=rng.randrange(2, 30))) for _ in range(25)
    ]

    def mutate(line: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(["", "a", "z"]) + line[pos + rng.randrange(2) :]
            )
        return line

    texts = ["\n".join(map(mutate, rng.choices(base_lines, k=7))) for _ in range(50)]
    result = dedupe_lines(
        table(spark, enumerate(texts)), max_edits=edits, min_fuzzy_chars=5
    )
    assert collect_as_dict(result, "doc_id", "text") == brute_force_line_dedup(
        texts, edits, 5
    )
    corpora.assert_no_python_udfs_or_cross_joins(result)


def test_single_word_edit_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["aaa", "bbbb", "ééé", "𝄞𝄞𝄞"]
    base_lines = [tuple(rng.choices(vocabulary, k=n_words)) for n_words in range(8, 33)]

    def mutate(line: tuple) -> tuple:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            inserted = rng.choices(vocabulary, k=rng.randrange(2))
            line = (*line[:pos], *inserted, *line[pos + rng.randrange(2) :])
        return line

    lines = list(map(mutate, rng.choices(base_lines, k=300)))
    expected = {}
    for n, line in enumerate(lines):
        is_duplicate = any(
            within(line, other, min(len(line), len(other)) >= 10) for other in lines[:n]
        )
        expected[n] = "" if is_duplicate else " ".join(line)
    result = dedupe_lines(table(spark, enumerate(map(" ".join, lines))))
    assert collect_as_dict(result, "doc_id", "text") == expected
    corpora.assert_no_python_udfs_or_cross_joins(result)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 30_000)
    line = "a line that is long enough"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{line}\n\n \n\n{line}!\nok\nOk\n ok\r"),
        (3, f"{line}\n\n \n\n{line}!\nok\nOk\n ok\r"),
        (None, f"{line}\nits own"),
        (4, long_text),
        (5, long_text[:100_000] + "?" + long_text[100_000:]),
    ]
    result = dedupe_lines(corpora.with_conflicting_columns(table(spark, rows)))
    actual = records(result.select("doc_id", "text", "removed_lines", "n_near_lines"))
    assert sorted(map(repr, (tuple(row.values()) for row in actual))) == [
        repr((1, None, [], 0)),
        repr((2, "", [], 0)),
        *[repr((3, f"{line}\n\n \n\nok\nOk", [4, 7], 1))] * 2,
        repr((4, long_text, [], 0)),
        repr((5, "", [0], 1)),
        repr((None, "its own", [0], 0)),
    ]
    corpora.assert_columns_preserved(result)


def test_rejects_max_edits_not_below_min_fuzzy_chars(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedupe_lines(table(spark, []), max_edits=3, min_fuzzy_chars=3)
