"""Corpus-wide passage deduplication by hashing lines, sentences and word windows.

Each text segment is normalised and hashed, segments are grouped by digest across the corpus, and
the first occurrence is kept.

A copied passage often starts and ends mid-sentence, so every sliding *window* of words is compared
too. Storing one digest per word would take more space than the corpus itself. However, identical
windows have the same *anchor*, the minimum hash of their n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Consecutive windows with one anchor are first compared together, as an
*anchored span*, and individually only where different spans share an anchor. Only windows that
can't produce a match are skipped.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from orderloom.llm.batches import map_chunks, lengths_to_offsets
from orderloom.llm.frames import quoted_col, pack_row, row_key, unpack_row
from orderloom.operators.joins import hot_keys, lookup, build_prefilter
from orderloom.session import checkpointed, temporary_table

# Each pattern matches the end of a unit. Trailing whitespace is part of the unit.
UNIT_DELIMITER_PATTERNS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "sentence": r"[\n.!?。！？](?:(?<=[.!?])\s+|(?<![.!?])\s*)",
}
# U+3000 is the highest whitespace code point; all higher ones are clipped to the final entry.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_SEGMENTS_SCHEMA = "array<struct<digest: bigint, words: int, start: int, end: int>>"
_ANCHORED_SPANS_SCHEMA = (
    "array<struct<digest: bigint, words: int, start: int, end: int, anchor: bigint>>"
)
# Keep chunks small: as Python objects, segments use many times the memory of their text.
_CHUNK_BYTES = 1 << 20


def dedupe_passages(
    docs: DataFrame,
    *,
    unit: str = "sentence",
    min_words: int = 20,
    passage_words: int = 20,
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines and passages within and across documents, keeping the first occurrence.

    Removes:

    - every duplicate line of any length, or with ``unit="paragraph"`` every duplicate paragraph;
    - every duplicate passage of at least ``passage_words`` words, wherever it starts and ends;
    - with ``unit="sentence"``, each run of duplicate sentences totalling at least ``min_words``,
      even if they come from different places. Shorter runs are kept, since common phrases recur by
      chance; ``min_words=1`` removes every duplicate sentence.

    Text is a duplicate if it equals earlier, non-overlapping text after NFKC normalisation, case
    folding and whitespace collapsing. Occurrences are ordered by ``rank`` (such as source priority;
    nulls last), then by id and offset.

    Returns ``docs`` with the cleaned text, ``n_removed_chars`` and ``removed_spans``. Each span has
    a ``start`` and exclusive ``end`` in code points of the original text, plus ``first_id`` and
    ``first_start``, which locate the first occurrence of its longest segment. The cleaned text is
    the original minus exactly those spans; a trailing line break is kept if a span starts mid-line.

    Null, empty and blank texts are unchanged. Rows with the same id, text and rank are treated as
    one document and all get the same result.
    """
    if unit not in UNIT_DELIMITER_PATTERNS:
        raise ValueError(f"unit has to be one of {sorted(UNIT_DELIMITER_PATTERNS)}")
    if passage_words < 1:
        raise ValueError("passage_words has to be at least 1")
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    key = struct(
        *rank_cols, row_key(quoted_col(id_col), quoted_col(text_col)).alias("doc")
    )
    rows = pack_row(docs, text_col, key=key, text=quoted_col(text_col))
    texts = rows.drop("row")

    duplicates = _find_duplicate_passages(texts, passage_words)
    if unit == "sentence":
        sentences = _merge_overlapping_segments(
            _find_duplicate_units(texts, unit)
        ).filter(col("words") >= min_words)
        duplicates = duplicates.unionByName(checkpointed(sentences))
    duplicates = duplicates.unionByName(
        _find_duplicate_units(texts, "line" if unit == "sentence" else unit)
    )
    run_struct = expr("struct(start, end, first_id, first_start)")
    runs = (
        _merge_overlapping_segments(duplicates)
        .groupBy("key")
        .agg(sort_array(collect_list(run_struct)).alias("runs"))
    )

    rows = lookup(rows, checkpointed(runs), ["key"])
    rows = rows.selectExpr("row", "text", "coalesce(runs, array()) AS runs")
    cleaned = map_chunks(
        rows,
        _remove_duplicate_spans,
        "cleaned string, ends array<int>",
        ["row", "runs"],
    )
    spans = zip_with("runs", "ends", lambda run, end: run.withField("end", end))
    removed_chars = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    output_cols = {
        text_col: "cleaned",
        "n_removed_chars": removed_chars.cast("bigint"),
        "removed_spans": spans,
    }
    return unpack_row(cleaned, output_cols)


def _find_duplicate_units(texts: DataFrame, unit: str) -> DataFrame:
    units = _find_candidate_segments(
        texts,
        partial(_hash_units, UNIT_DELIMITER_PATTERNS[unit]),
        _SEGMENTS_SCHEMA,
        "digest",
    )
    return _select_duplicates(units)


def _find_duplicate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return segments that together cover exactly the duplicate windows of ``width`` words."""
    spans = _find_candidate_segments(
        texts, partial(_hash_anchored_spans, width), _ANCHORED_SPANS_SCHEMA, "anchor"
    )
    first_occurrences = spans.filter("NOT repeated").select(
        "key", "start", "end", "anchor"
    )
    shared_anchor_spans = checkpointed(
        _filter_recurring_hashes(first_occurrences, "anchor")
        .groupBy("key")
        .agg(collect_set(array("start", "end")).alias("stretches"))
    )
    candidate_texts = lookup(
        build_prefilter(shared_anchor_spans, ["key"])(texts),
        shared_anchor_spans,
        ["key"],
        "inner",
    )
    windows = _find_candidate_segments(
        candidate_texts, partial(_hash_windows, width), _SEGMENTS_SCHEMA, "digest"
    )
    return _select_duplicates(spans).unionByName(_select_duplicates(windows))


def _find_candidate_segments(
    texts: DataFrame, hash_fn: Callable, kind: str, name: str
) -> DataFrame:
    """Segment the texts and flag duplicates among segments whose hash column ``name`` may recur."""
    hashed = map_chunks(texts, hash_fn, f"pieces {kind}", ["key"], _CHUNK_BYTES)
    with temporary_table(hashed, "pieces") as materialized:
        hot_hashes = hot_keys(
            materialized.select(explode(f"pieces.{name}").alias(name)), name
        )
        return checkpointed(
            _flag_duplicates(
                materialized.select("key", inline("pieces")), name, hot_hashes
            )
        )


def _filter_recurring_hashes(pieces: DataFrame, name: str) -> DataFrame:
    # Most hashes are unique, so counting just the hashes is far cheaper than ranking every row.
    recurring = checkpointed(
        pieces.groupBy(name).count().filter("count > 1").select(name)
    )
    return pieces.join(recurring, name, "left_semi")


def _flag_duplicates(pieces: DataFrame, name: str, hot_hashes: list[int]) -> DataFrame:
    """Add the location of each segment's first occurrence and a ``repeated`` flag.

    Identical segments share the hash column ``name``, so one shuffle on it is enough to rank them
    and drop those with a unique hash. The ``hot_hashes`` would skew that shuffle, so their segments
    are aggregated and joined instead, which spreads them across tasks.
    """
    dedup_cols = ["digest", "words"]
    is_hot = col(name).isin(hot_hashes)
    partition_cols = dedup_cols if name in dedup_cols else [name, *dedup_cols]
    first_occurrence = F.min(struct("key", "start", "end"))
    cold_segments = (
        pieces.filter(~is_hot)
        .repartition(name)
        .sortWithinPartitions(partition_cols)
        .withColumn("count", count("*").over(Window.partitionBy(name)))
        .filter("count > 1")
        .select(
            *pieces.columns,
            first_occurrence.over(Window.partitionBy(partition_cols)).alias("first"),
        )
    )
    hot_segments = checkpointed(pieces.filter(is_hot))
    hot_first_occurrences = hot_segments.groupBy(dedup_cols).agg(
        first_occurrence.alias("first")
    )
    return cold_segments.unionByName(
        lookup(hot_segments, hot_first_occurrences, dedup_cols, "inner")
    ).selectExpr(
        *pieces.columns,
        "first.key.doc.id AS first_id",
        "first.start AS first_start",
        "key != first.key OR start >= first.end AS repeated",
    )


def _select_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.filter("repeated").drop("repeated", "digest", "anchor")


def _merge_overlapping_segments(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping segments within each document, summing their ``words``."""
    # Spark sorts much faster on a leading numeric column than on a struct.
    doc_cols = ["content", "key"]
    doc_window = Window.partitionBy(*doc_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(coalesce(prev_max_end, lit(-1)) < col("start"), col("start"))
    return (
        duplicates.repartition("key")
        .distinct()
        .withColumn("content", col("key.doc.content"))
        .withColumn("opening", new_run_start)
        .withColumn("run_start", F.max("opening").over(doc_window))
        .groupBy(*doc_cols, "run_start")
        .agg(
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            expr("min(struct(-words, start, first_id, first_start)) AS longest"),
        )
        .selectExpr(
            "key",
            "run_start AS start",
            "end",
            "words",
            "longest.first_id",
            "longest.first_start",
        )
    )


def _hash_units(ends: str, chunk: pa.RecordBatch) -> list[pa.Array]:
    pattern, units, end_offsets, unit_counts = re.compile(ends), [], [], []
    for text in chunk["text"].fill_null("").to_pylist():
        boundaries = [*map(re.Match.end, pattern.finditer(text)), len(text)]
        units += [text[start:end] for start, end in zip([0, *boundaries], boundaries)]
        end_offsets += boundaries
        unit_counts.append(len(boundaries))
    normalized = [
        _collapse_whitespace(_normalize_text(unit)).encode() for unit in units
    ]
    is_nonempty = np.fromiter(map(bool, normalized), bool)
    segments = {
        "digest": _hash64_array(normalized),
        "words": np.int32([unit.count(b" ") + 1 for unit in normalized]),
        "start": np.int32(end_offsets) - np.fromiter(map(len, units), np.int32),
        "end": np.int32(end_offsets),
    }
    row_indices = np.repeat(np.arange(chunk.num_rows), unit_counts)[is_nonempty]
    return [
        _group_into_list_array(
            {name: values[is_nonempty] for name, values in segments.items()},
            row_indices,
            chunk.num_rows,
        )
    ]


def _hash_anchored_spans(width: int, chunk: pa.RecordBatch) -> list[pa.Array]:
    words = _TokenizedTexts(chunk["text"].fill_null("").to_pylist())
    window_starts = words.windows(width)
    # The n-gram size doesn't affect the result. Shorter n-grams produce fewer spans, but more
    # anchors that are shared by chance.
    ngram_size = width // 3 + 1
    ngram_count = max(len(words.digests) - ngram_size + 1, 0)
    ngram_hashes = sum(
        words.digests[n : n + ngram_count] * (_hash64(bytes(n)) | 1)
        for n in range(ngram_size)
    )
    anchors = _sliding_minimum(ngram_hashes, width - ngram_size + 1)[window_starts]
    # A span ends when its text ends, a smaller hash enters the window, or its anchor leaves it.
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(words.text[window_starts]) > 0) | (
        anchors[1:] < anchors[:-1]
    )
    is_boundary[1:] |= anchors == ngram_hashes[window_starts]
    span_starts = window_starts[is_boundary[:-1]]
    span_ends = window_starts[is_boundary[1:]] + width
    segments = words.pieces(span_starts, span_ends) | {
        "anchor": anchors[is_boundary[:-1]]
    }
    return [_group_into_list_array(segments, words.text[span_starts], chunk.num_rows)]


def _hash_windows(width: int, chunk: pa.RecordBatch) -> list[pa.Array]:
    texts = chunk["text"].to_pylist()
    row_indices = np.repeat(np.arange(len(texts)), chunk["stretches"].value_lengths())
    spans = chunk["stretches"].flatten().flatten().to_numpy().reshape(-1, 2)
    words = _TokenizedTexts(
        [
            texts[row][start:end]
            for row, start, end in zip(row_indices, *spans.T.tolist())
        ]
    )
    window_starts = words.windows(width)
    span_indices = words.text[window_starts]
    segments = words.pieces(
        window_starts, window_starts + width, shift=spans[span_indices, 0]
    )
    return [_group_into_list_array(segments, row_indices[span_indices], chunk.num_rows)]


class _TokenizedTexts:
    """Flat word arrays for a batch of texts: word hashes in ``digests``, text indices in ``text``."""

    def __init__(self, texts: list[str]):
        joined = " ".join(["", *texts])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_space = _IS_SPACE.take(code_points, mode="clip")
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        lengths = np.fromiter(map(len, texts), np.int64)
        text_offsets = lengths_to_offsets(lengths + 1)
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_starts, text_offsets))
        )
        self._starts = np.append(word_starts, text_offsets[-1])
        self._origins = text_offsets

        word_lists = pc.utf8_split_whitespace(
            pa.array([joined.strip()], pa.large_string())
        )
        words = word_lists.flatten()[: len(word_starts)].dictionary_encode()
        self.digests = _hash_words(words.dictionary)[words.indices.to_numpy()]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within one text."""
        end_text_indices = self.text[width - 1 :]
        return np.flatnonzero(self.text[: len(end_text_indices)] == end_text_indices)

    def pieces(
        self,
        start_indices: np.ndarray,
        end_indices: np.ndarray,
        shift: np.ndarray | int = 0,
    ) -> dict[str, np.ndarray]:
        """Build segment fields for word ranges, adding ``shift`` to their text-relative offsets."""
        data = self.digests.tobytes()
        itemsize = self.digests.itemsize
        byte_ranges = zip(
            (itemsize * start_indices).tolist(), (itemsize * end_indices).tolist()
        )
        text_start = self._origins[self.text[start_indices]]
        text_end = self._origins[self.text[start_indices] + 1] - 1
        return {
            "digest": _hash64_array(data[start:end] for start, end in byte_ranges),
            "words": np.int32(end_indices - start_indices),
            "start": np.int32(self._starts[start_indices] - text_start + shift),
            "end": np.int32(
                np.minimum(self._starts[end_indices], text_end) - text_start + shift
            ),
        }


def _hash_words(words: pa.Array) -> np.ndarray:
    normalized = pc.ascii_lower(words).cast(pa.large_binary()).to_numpy(False)
    # Lowercasing is enough for ASCII; only the other words need full Unicode normalisation.
    non_ascii_indices = np.flatnonzero(~pc.string_is_ascii(words).to_numpy(False))
    normalized[non_ascii_indices] = [
        _normalize_text(word).encode()
        for word in words.take(non_ascii_indices).to_numpy(False)
    ]
    return _hash64_array(normalized)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _group_into_list_array(
    fields: dict[str, np.ndarray], row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group segments into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), [*fields])
    )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _collapse_whitespace(text: str) -> str:
    text = text.strip()
    # Fast path: the ASCII space is the only printable whitespace character.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _hash64(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _hash64_array(data: Iterable[bytes]) -> np.ndarray:
    unsigned = np.fromiter(map(xxhash.xxh3_64_intdigest, data), np.uint64)
    return (unsigned - np.uint64(2**63)).view(np.int64)


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> zip:
    def remove_spans(
        text: str | None, spans: list[dict]
    ) -> tuple[str | None, list[int]]:
        if not spans:
            return text, []
        retained_parts, ends = [], [0]
        for span in spans:
            start, end = span["start"], span["end"]
            if start and text[start - 1] != "\n":
                line_break = text.find("\n", start + len(text[start:end].rstrip()), end)
                end = end if line_break < 0 else line_break
            retained_parts.append(text[ends[-1] : start])
            ends.append(end)
        return "".join(retained_parts) + text[ends[-1] :], ends[1:]

    return zip(*map(remove_spans, chunk["text"].to_pylist(), chunk["runs"].to_pylist()))
