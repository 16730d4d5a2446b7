"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Within a tile, the Hamming distance between two bitmaps gives an upper bound on the sets' overlap
(Sandes, Teodoro and Melo, "Bitmap Filter", 2020). Only pairs that pass this filter have their
sorted arrays intersected. Each tile is therefore compared twice: first on bitmaps alone, to find
which texts it needs, and then with those texts. Candidate pairs are never shuffled.

Tiling whole size bands would be quadratic in the corpus size, so each band is split into
overlapping cells. A cell holds the sets that share a rare partition signature with one set, its
*hub*. Similar sets always share a cell (see :class:`~orderloom.llm.shingles.SizeBands`). To find
groups, each hub is first compared with the rest of its cell, which resolves a group of
near-duplicates in linear time. All pairs that are not yet connected are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from orderloom.llm.batches import map_chunks
from orderloom.llm.frames import quoted_col, pack_row, row_key, unpack_row
from orderloom.llm.shingles import (
    BAND_MASK,
    SizeBands,
    bitmap_word_count,
    parity_bitmap,
    intersection_sizes,
    iter_shingle_sets,
)
from orderloom.llm.tiles import compare_in_tiles
from orderloom.operators.components import components_of_edges
from orderloom.operators.joins import lookup, build_prefilter
from orderloom.session import checkpointed

BLOCK_ROWS = 256
# Maximum shingles per block. Blocks of long texts get fewer rows to stay within it.
_BLOCK_SHINGLES = 1 << 21
_MEMBER_COLUMNS = ["cell", "node", "resident", "component", "n_shingles", "bitmap"]
_LINK_TYPE = pa.struct(
    [("first", pa.int64()), ("second", pa.int64()), ("jaccard", pa.float64())]
)


class JaccardLinks(NamedTuple):
    """The result of :func:`jaccard_links`."""

    pairs: DataFrame
    membership: DataFrame


def jaccard_links(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardLinks:
    """Return all pairs of distinct shingle sets with Jaccard similarity >= ``threshold``.

    ``pairs`` has ``first_set``, ``second_set`` and their ``jaccard`` similarity. ``membership`` has
    one row per row of ``docs``: its id, ``set_no`` and ``n_links`` (the number of other similar
    rows, including exact duplicates). Edge cases are handled as in :func:`jaccard_groups`. Prefer
    that function when near-duplicate groups are too large to enumerate their pairs.
    """
    state = _JaccardJoinState(
        docs, id_col, text_col, words_per_shingle, threshold, block_rows
    )
    all_members = state.members.selectExpr("*", "true AS resident", "node AS component")
    pairs = state.links(all_members, spanning=False).distinct()
    symmetric_pairs = pairs.selectExpr(
        "stack(2, first, second, second, first) AS (set_no, node)"
    )
    link_counts = (
        lookup(symmetric_pairs, state.sets, ["node"])
        .groupBy("set_no")
        .agg(F.sum("copies").alias("partners"))
    )
    set_counts = state.sets.withColumnRenamed("node", "set_no").join(
        link_counts, "set_no", "left"
    )
    membership = lookup(
        state.rows.select("key", "digest"), set_counts, ["digest"]
    ).select(
        col("key.id").alias(id_col),
        "set_no",
        expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"),
    )
    set_pairs = pairs.selectExpr(
        "first AS first_set", "second AS second_set", "jaccard"
    )
    return JaccardLinks(set_pairs, membership)


def jaccard_groups(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns one row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id
    in the component; null only if all ids are null), ``group_size`` and ``kept`` (true for exactly
    one row per group, the first by id). The grouping is exact, although a pair is only compared if
    it could still merge two groups. Shingles are compared by their 64-bit hashes.

    A text shorter than ``words_per_shingle`` is a single shingle. A null or blank text has no
    shingles and no links. Repeated rows count as ordinary duplicates. Other columns are ignored.
    """
    groups = _assign_groups(
        _JaccardJoinState(
            docs, id_col, text_col, words_per_shingle, threshold, block_rows
        )
    )
    return groups.select(
        col("key.id").alias(id_col), "n_shingles", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row by id of each group from :func:`jaccard_groups`, with all its columns.

    Ties between rows with the same id and text, blank or not, are broken by a hash of the other
    columns.
    """
    groups = _assign_groups(
        _JaccardJoinState(
            docs, id_col, text_col, words_per_shingle, threshold, block_rows
        )
    )
    tiebreak_cols = [
        quoted_col(name).cast("string") for name in docs.columns if name != text_col
    ]
    packed = pack_row(
        docs,
        key=row_key(quoted_col(id_col), quoted_col(text_col)),
        lot=xxhash64(*tiebreak_cols),
    )
    deduplicated = packed.groupBy("key").agg(min_by("row", "lot").alias("row"))
    return unpack_row(deduplicated.join(groups.filter("kept"), "key", "left_semi"), {})


class _JaccardJoinState:
    """Holds the per-row sketches (``rows``), distinct shingle ``sets`` and cell ``members``."""

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        words: int,
        threshold: float,
        block_rows: int,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold has to lie in (0, 1]"
            )
        self._words, self._block_rows = words, block_rows
        self._bands = SizeBands(Fraction(threshold).limit_denominator(1_000_000))
        text = quoted_col(text_col)
        texts = docs.select(
            row_key(quoted_col(id_col), text).alias("key"), text.alias("text")
        )
        sketches = map_chunks(
            texts,
            partial(_compute_sketches, words=words, bands=self._bands),
            "n_shingles bigint, digest binary, bitmap binary, signatures array<bigint>",
            ["key"],
        )
        self.rows = checkpointed(
            sketches.withColumn("node", monotonically_increasing_id())
        )
        non_empty = self.rows.filter("n_shingles > 0")
        # Deduplicate identical shingle sets so that one representative row enters the join.
        self.sets = checkpointed(
            non_empty.groupBy("digest").agg(
                F.min("node").alias("node"), count("*").alias("copies")
            )
        )
        bitmaps = self.rows.select("node", "key", "n_shingles", "bitmap")
        self.members = checkpointed(
            _assign_cells(non_empty, self.sets, self._bands).join(bitmaps, "node")
        )
        keys = self.members.select("key", "node").distinct()
        self._texts = checkpointed(
            build_prefilter(keys, ["key"])(texts)
            .dropDuplicates(["key"])
            .join(keys, "key")
            .drop("key")
        )

    def links(self, cell_members: DataFrame, spanning: bool = True) -> DataFrame:
        """Return similar pairs between a ``resident`` and a member of a different ``component``.

        With ``spanning``, each tile emits only a spanning forest, skipping already connected pairs.
        """
        members = cell_members.withColumn("cell", struct("band", "hub")).select(
            _MEMBER_COLUMNS
        )
        band_row_limit = ceil(_BLOCK_SHINGLES / F.pow(2, "cell.band"))
        block_rows = least(lit(self._block_rows), band_row_limit)
        bitmap_filter = partial(_filter_candidates, bands=self._bands)
        candidates = compare_in_tiles(
            members, bitmap_filter, members.schema.simpleString(), block_rows
        )
        return checkpointed(
            compare_in_tiles(
                checkpointed(candidates.distinct().join(self._texts, "node")),
                partial(
                    _find_similar_pairs,
                    words=self._words,
                    bands=self._bands,
                    spanning=spanning,
                ),
                "first bigint, second bigint, jaccard double",
                block_rows,
            )
        )


def _assign_groups(state: _JaccardJoinState) -> DataFrame:
    rows = state.rows.select("digest", "key", "node", "n_shingles")
    set_components = state.sets.join(
        _find_components(state), "node", "left"
    ).selectExpr("digest", "coalesce(component, node) AS component")
    labelled = lookup(rows.filter("n_shingles > 0"), set_components, ["digest"])
    group_stats = labelled.groupBy("component").agg(
        F.min(struct("key", "node")).alias("earliest"), count("*").alias("group_size")
    )
    grouped = lookup(labelled, group_stats, ["component"]).selectExpr(
        "key",
        "n_shingles",
        "earliest.key.id AS component_id",
        "group_size",
        "node = earliest.node AS kept",
    )
    empty_docs = rows.filter("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key.id", "1L", "true"
    )
    return grouped.union(empty_docs)


def _compute_sketches(
    chunk: pa.RecordBatch, words: int, bands: SizeBands
) -> list[list]:
    shingle_sets = list(iter_shingle_sets(chunk["text"], words))
    sketch_fns = (len, xxhash.xxh3_128_digest, parity_bitmap, bands.signatures)
    return [list(map(sketch_fn, shingle_sets)) for sketch_fn in sketch_fns]


def _assign_cells(sketches: DataFrame, sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return each ``node`` with the ``band`` and ``hub`` of every cell that it belongs to."""
    signatures = sketches.select("node", explode("signatures").alias("signature"))
    shared_signatures = checkpointed(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    # Similar sets share at least k signatures, so each set can safely skip k - 1. Skipping the most
    # frequent keeps boilerplate and empty partitions from pulling unrelated sets into a cell.
    n_skipped = lit([bands.agreements(band) - 1 for band in range(32)])[col("band")]
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "signature"
    )
    rare_signatures = checkpointed(
        signatures.join(shared_signatures, "signature")
        .join(sets.select("node"), "node")
        .withColumn("band", col("signature").bitwiseAND(BAND_MASK).cast("int"))
        .withColumn("needed", row_number().over(frequency_window) > n_skipped)
        .filter("needed")
        .select("signature", "band", "node")
    )
    hubs = rare_signatures.groupBy("signature").agg(
        F.min("node").alias("hub"), count("*").alias("holders")
    )
    return (
        lookup(rare_signatures, hubs.filter("holders > 1"), ["signature"], "inner")
        .select("band", "hub", "node")
        .distinct()
    )


def _find_components(state: _JaccardJoinState) -> DataFrame:
    members = state.members
    edge_cols = ["second", "first"]
    hub_edges = state.links(
        members.selectExpr("*", "node = hub AS resident", "node AS component")
    )
    components = components_of_edges(hub_edges.select(edge_cols))
    hub_components = components.selectExpr("node AS hub", "component AS hub_component")
    non_hub_members = (
        lookup(
            members.filter("node != hub").join(components, "node", "left"),
            hub_components,
            ["hub"],
        )
        .withColumn("component", coalesce("component", "node"))
        .withColumn("resident", expr("component != coalesce(hub_component, hub)"))
    )
    cross_edges = state.links(checkpointed(non_hub_members)).select(edge_cols)
    return (
        components
        if cross_edges.isEmpty()
        else components_of_edges(components.union(cross_edges))
    )


def _iter_candidate_masks(
    residents: pa.Table, others: pa.Table, bands: SizeBands
) -> Iterator[np.ndarray]:
    """Yield, per resident, a mask of ``others`` in other components that pass the bitmap filter."""
    bitmap_width = bitmap_word_count(residents["cell"][0]["band"].as_py())

    def to_arrays(block: pa.Table) -> tuple[np.ndarray, ...]:
        # Sets from a higher band have wider bitmaps, so XOR-fold them to this band's width.
        bitmaps = [
            np.bitwise_xor.reduce(
                np.frombuffer(bitmap, np.uint64).reshape(-1, bitmap_width)
            )
            for bitmap in block["bitmap"].to_pylist()
        ]
        return (
            block["component"].to_numpy(),
            block["n_shingles"].to_numpy(),
            np.array(bitmaps),
        )

    components, sizes, bitmaps = to_arrays(others)
    for i, (component, size, bitmap) in enumerate(zip(*to_arrays(residents))):
        hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size + sizes - hamming_distances) // 2, np.minimum(size, sizes)
        )
        mask = bands.is_similar(max_overlap, size, sizes) & (components != component)
        if others is residents:
            mask[:i] = False
        yield mask


def _filter_candidates(
    residents: pa.Table, others: pa.Table, bands: SizeBands
) -> pa.Table:
    pair_mask = np.array(list(_iter_candidate_masks(residents, others, bands)))
    row_mask = np.concatenate([pair_mask.any(axis=1), pair_mask.any(axis=0)])
    return (
        pa.concat_tables([residents, others]).select(_MEMBER_COLUMNS).filter(row_mask)
    )


def _find_similar_pairs(
    residents: pa.Table, others: pa.Table, words: int, bands: SizeBands, spanning: bool
) -> pa.Table:
    tile = residents if others is residents else pa.concat_tables([residents, others])
    shingle_sets = list(iter_shingle_sets(tile["text"].combine_chunks(), words))
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    links = []
    for i, mask in enumerate(_iter_candidate_masks(residents, others, bands)):
        candidates = np.flatnonzero(mask) + tile.num_rows - others.num_rows
        candidates = candidates[components[candidates] != components[i]]
        overlaps = intersection_sizes(
            shingle_sets[i], [shingle_sets[j] for j in candidates]
        )
        is_similar = bands.is_similar(overlaps, sizes[i], sizes[candidates])
        for j, overlap in zip(candidates[is_similar], overlaps[is_similar]):
            if components[j] != components[i]:
                jaccard = overlap / (sizes[i] + sizes[j] - overlap)
                links.append((*sorted(nodes[[i, j]]), jaccard))
                if spanning:
                    components[components == components[j]] = components[i]
    return pa.Table.from_struct_array(pa.array(links, _LINK_TYPE))
