"""Fuzzy line deduplication by edit distance, using a deletion-neighbourhood join.

Two lines within ``k`` edits become equal after deleting at most ``k`` characters from each
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each distinct line
therefore emits hashes of its deletion variants as join keys, and the edit distance of each match
is then verified.

One key per character would be many times the size of the corpus. However, a single edit falls
within one block of a line, and the text around that block (its *context*) is identical in both
lines. Contexts are counted first for line halves and then for short blocks, and variants are
emitted only where another line has the same context. This prunes only variants that can't match.

Near-duplicate prose usually differs by a whole word, so the same join also runs at word level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from orderloom.llm.frames import quoted_col, let, pack_row, row_key, unpack_row
from orderloom.llm.words import WHITE_SPACE, has_word, split_words
from orderloom.operators.columns import compute_once
from orderloom.operators.joins import lookup, build_prefilter
from orderloom.session import checkpointed

_CHAR_HALF_SPECS = {
    f"half_{side}_less_{deleted}": (side, deleted)
    for deleted in (0, 1)
    for side in (0, 1)
}
_WORD_HALF_SPECS = {f"word_{name}": spec for name, spec in _CHAR_HALF_SPECS.items()}


def dedupe_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_fuzzy_chars: int = 16,
    min_fuzzy_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line anywhere in the corpus.

    Lines are split on ``\\n``, trimmed before comparison, and ordered by document and position. An
    edit inserts, deletes or replaces one character. The earlier line counts as a match even if it
    is removed too. Lines shorter than ``min_fuzzy_chars`` match only exact duplicates, and blank
    lines are always kept.

    Unless ``max_edits`` is 0, a line is also removed if it differs from an earlier one by at most
    one inserted, deleted or replaced word and both have at least ``min_fuzzy_words`` words. In
    shorter lines, a single word carries too much of the meaning.

    Returns ``docs`` with the cleaned text, ``removed_lines`` (zero-based original line numbers) and
    ``n_near_lines`` (the number of removed lines with no earlier exact duplicate). Null or empty
    text is unchanged. Rows with the same id and text count as one document and get the same result.

    Lines may be of any length. With ``max_edits`` above 1 there is no pruning, so each line emits
    about ``length ** max_edits`` keys. That is practical for logs and titles, but not for prose.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("max_edits has to be at least 0 and less than min_fuzzy_chars")
    if min_fuzzy_words < 2:
        raise ValueError("min_fuzzy_words has to be at least 2")
    key = row_key(quoted_col(id_col), quoted_col(text_col))
    texts = docs.select(key.alias("key"), quoted_col(text_col).alias("text"))
    distinct_lines = checkpointed(_find_first_occurrences(texts))
    fuzzy_lines = distinct_lines.filter(col("chars") >= min_fuzzy_chars)
    near_duplicates = _find_char_near_duplicates(texts, fuzzy_lines, max_edits).select(
        "place"
    )
    if max_edits:
        near_duplicates = near_duplicates.union(
            _find_word_near_duplicates(
                texts, fuzzy_lines.filter(col("n_words") >= min_fuzzy_words)
            )
        )

    doc_results = (
        distinct_lines.selectExpr("place.key", "place.line_no AS first_line")
        .unionByName(
            near_duplicates.selectExpr("place.key", "place.line_no AS near_line"), True
        )
        .groupBy("key")
        .agg(
            collect_list("first_line").alias("firsts"),
            collect_set("near_line").alias("near"),
        )
        .selectExpr("key", "array_except(firsts, near) AS kept", "size(near) AS n_near")
    )
    cleaned = compute_once(
        lookup(pack_row(docs, key=key), doc_results, ["key"]),
        cleaned=_rebuild_text(col("row")[text_col], coalesce("kept", array())),
    )
    result_cols = {
        text_col: "cleaned.text",
        "removed_lines": coalesce("cleaned.removed", array()),
        "n_near_lines": coalesce("n_near", lit(0)),
    }
    return unpack_row(cleaned, result_cols)


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its first position (``place``) and context hashes."""
    lines = (
        texts.select("key", posexplode(split("text", "\n")).alias("line_no", "raw"))
        .filter(has_word(col("raw")))
        .select(
            struct("key", "line_no").alias("place"),
            _trim_line(col("raw")).alias("line"),
        )
        .withColumn("chars", length("line"))
    )
    lines = compute_once(lines, words=split_words(col("line")))
    lines = lines.withColumn("n_words", size("words"))
    half_hashes = []
    for name, (side, deleted) in _CHAR_HALF_SPECS.items():
        width = f"int((chars - {deleted} + 1) div 2)"
        half_hashes.append(
            expr(
                _build_char_context_hash_sql(f"{side} * {width}", width, str(deleted))
            ).alias(name)
        )
    for name, (side, deleted) in _WORD_HALF_SPECS.items():
        width = f"int((n_words - {deleted} + 1) div 2)"
        half_hashes.append(
            expr(
                _build_word_context_hash_sql(f"{side} * {width}", width, str(deleted))
            ).alias(name)
        )
    return lines.groupBy(*half_hashes, "chars", "n_words").agg(
        F.min("place").alias("place")
    )


def _find_char_near_duplicates(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line."""
    if max_edits == 0:
        return distinct_lines.limit(0)
    if max_edits == 1:
        windows = _find_candidate_blocks(
            _join_line_text(
                texts, _find_half_hash_candidates(distinct_lines, *_CHAR_HALF_SPECS)
            )
        )
    else:
        windows = _join_line_text(texts, distinct_lines).selectExpr(
            "place",
            "0L AS context",
            "line AS window",
            f"explode(sequence(0, {max_edits})) deleted",
        )

    variants = _generate_deletion_variants(windows, max_edits)
    # Lines with the same variant and gaps are interchangeable, so join against only the earliest.
    # This avoids expanding a bucket into all of its pairs.
    earliest = variants.groupBy("variant", col("gaps").alias("other_gaps")).agg(
        F.min(struct("place", "window")).alias("other")
    )
    return (
        variants.join(earliest, "variant")
        .filter(
            f"other.place < place AND size(array_union(gaps, other_gaps)) <= {max_edits}"
        )
        .filter(levenshtein("window", "other.window", max_edits) >= 0)
    )


def _find_word_near_duplicates(
    texts: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the ``place`` of each distinct line within one word-level edit of an earlier line."""
    lines = _join_line_text(
        texts, _find_half_hash_candidates(distinct_lines, *_WORD_HALF_SPECS)
    )
    blocks = (
        compute_once(lines, words=split_words(col("line")))
        .selectExpr(
            "place",
            "words",
            "size(words) AS n_words",
            "explode(array(0, 1)) AS deleted",
        )
        .selectExpr("*", "int(ceil(sqrt(n_words - deleted))) AS width")
        .selectExpr("*", "explode(sequence(0, n_words - deleted - 1, width)) AS start")
        .selectExpr(
            "place",
            f"{_build_word_context_hash_sql('start', 'width', 'deleted')} AS context",
            "array_join(slice(words, start + 1, width + deleted), ' ') AS window",
            "deleted",
        )
    )
    variants = (
        _filter_shared_contexts(checkpointed(blocks))
        .withColumn("words", split("window", " "))
        .selectExpr(
            "*",
            "explode_outer(IF(deleted = 1, sequence(0, size(words) - 1), NULL)) gap",
        )
        .selectExpr(
            "*", "array_join(filter(words, (word, at) -> NOT at <=> gap), ' ') AS rest"
        )
        .selectExpr("xxhash64(context, rest) AS variant", "gap", "place", "rest")
    )
    earliest = variants.groupBy("variant", col("gap").alias("other_gap")).agg(
        F.min(struct("place", "rest")).alias("other")
    )
    return (
        variants.join(earliest, "variant")
        .filter(
            "other.place < place AND other.rest = rest AND coalesce(gap = other_gap, true)"
        )
        .select("place")
    )


def _find_half_hash_candidates(distinct_lines: DataFrame, *hash_cols: str) -> DataFrame:
    half_hashes = distinct_lines.select(
        "place", explode(array(*hash_cols)).alias("context")
    )
    return checkpointed(_filter_shared_contexts(half_hashes).select("place").distinct())


def _join_line_text(texts: DataFrame, positions: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy("place.key").agg(
        collect_list("place.line_no").alias("wanted")
    )
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "wanted",
            lambda i: struct(i.alias("line_no"), _trim_line(lines[i]).alias("line")),
        ),
    )
    return (
        lookup(
            build_prefilter(line_numbers, ["key"])(texts),
            line_numbers,
            ["key"],
            "inner",
        )
        .select("key", inline(selected_lines))
        .select(
            struct("key", "line_no").alias("place"),
            "line",
            length("line").alias("chars"),
        )
        .distinct()
    )


def _find_candidate_blocks(lines: DataFrame) -> DataFrame:
    """Split lines into about ``sqrt(length)`` blocks and keep those that could contain an edit."""
    blocks = (
        lines.selectExpr("*", "explode(array(0, 1)) AS deleted")
        .selectExpr("*", "int(ceil(sqrt(chars - deleted))) AS width")
        .selectExpr("*", "explode(sequence(0, chars - deleted - 1, width)) AS start")
        .selectExpr(
            "place",
            f"{_build_char_context_hash_sql('start', 'width', 'deleted')} AS context",
            "substring(line, start + 1, width + deleted) AS window",
            "deleted",
        )
    )
    return _filter_shared_contexts(checkpointed(blocks))


def _build_char_context_hash_sql(start: str, width: str, deleted: str) -> str:
    """Return SQL that hashes the text around a block from which ``deleted`` characters are cut."""
    prefix = f"left(line, {start})"
    suffix = f"substring(line, {start} + {width} + {deleted} + 1)"
    return f"xxhash64(chars - {deleted}, {start}, {prefix}, {suffix})"


def _build_word_context_hash_sql(start: str, width: str, deleted: str) -> str:
    """Word-level equivalent of :func:`_build_char_context_hash_sql`."""
    prefix = f"slice(words, 1, {start})"
    suffix = f"slice(words, {start} + {width} + {deleted} + 1, n_words)"
    return f"xxhash64(n_words - {deleted}, {start}, {prefix}, {suffix})"


def _filter_shared_contexts(blocks: DataFrame) -> DataFrame:
    shared_contexts = checkpointed(
        blocks.groupBy("context").count().filter("count > 1").select("context")
    )
    return blocks.join(shared_contexts, "context", "left_semi")


def _generate_deletion_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each ``window`` with ``deleted`` characters removed.

    ``gaps`` records the deletion positions in the variant, numbering repeats at the same position.
    For two lines that share a variant, the size of the union of their gaps is an upper bound on
    their edit distance.
    """
    variants = windows.selectExpr(
        "*",
        "window AS rest",
        "CAST(array() AS array<struct<at: int, nth: int>>) AS gaps",
    )
    for step in range(max_edits):
        min_pos = "coalesce(array_max(gaps.at), 0)"
        max_pos = f"length(rest) - deleted + {step}"
        gap = "struct(at, size(filter(gaps, gap -> gap.at = at)) AS nth)"
        variants = variants.selectExpr(
            "*",
            f"explode_outer(IF(deleted > {step}, sequence({min_pos}, {max_pos}), NULL)) AS at",
        ).selectExpr(
            *windows.columns,
            "IF(at IS NULL, rest, left(rest, at) || substring(rest, at + 2)) AS rest",
            f"IF(at IS NULL, gaps, array_append(gaps, {gap})) AS gaps",
        )
    return variants.selectExpr(
        "xxhash64(context, rest) AS variant", "gaps", "place", "window"
    )


def _rebuild_text(text: Column, kept_indices: Column) -> Column:
    def drop_lines(lines: Column, removed_indices: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        cleaned_text = array_join(
            transform(remaining_indices, lambda i: lines[i]), "\n"
        )
        return struct(cleaned_text.alias("text"), removed_indices.alias("removed"))

    def remove_duplicates(lines: Column) -> Column:
        non_blank_indices = array_compact(
            transform(lines, lambda line, i: when(has_word(line), i))
        )
        return let(
            array_except(non_blank_indices, kept_indices),
            lambda removed: drop_lines(lines, removed),
        )

    return when(text.isNotNull(), let(split(text, "\n"), remove_duplicates))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))
