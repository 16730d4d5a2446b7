"""Near-duplicate detection for embeddings, partitioned into cells by spherical k-means.

Follows Abbas et al., "SemDeDup", 2023, but does not miss pairs that cross a cell boundary. If two
unit vectors at distance ``d`` lie in different cells, one of them is within ``d / 2`` of the
hyperplane between the two centroids. Each vector is therefore also replicated to every cell whose
boundary is within that margin.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    first,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
)

from orderloom.llm.batches import map_chunks
from orderloom.llm.frames import quoted_col, fingerprint, pack_row, unpack_row
from orderloom.llm.tiles import compare_in_tiles
from orderloom.operators.components import components_of_edges, compute_component_labels
from orderloom.operators.joins import lookup
from orderloom.session import checkpointed

# Only the centroids are collected and broadcast; this caps them at 32 MB.
MAX_CENTROID_VALUES = 4_000_000
_MAX_SCORES_PER_BATCH = 2_000_000
_ROUNDING_TOLERANCE = 1e-7
_SINGLE_CELL_CENTROIDS = np.ones((1, 1))


def dedupe_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    cell_rows: int = 512,
    block_rows: int = 1024,
    border_reach: float = 1.0,
    fit_rows: int = 200_000,
    fit_passes: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scope_col: str | None = "label",
) -> DataFrame:
    """Link vectors with equal ``scope_col`` and dimension and cosine similarity >= ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (true for rows with that id). Similarity is computed in
    double precision. A row has no links if its scope is null, or if its vector is null, empty, zero
    or contains a null or non-finite value. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if every id in the component is null.

    Centroids are fitted in ``fit_passes`` iterations on a sample of about ``fit_rows`` distinct
    vectors, targeting ``cell_rows`` per cell for the largest scope; all vectors are then assigned.
    With a ``border_reach`` of 1 the result equals an all-pairs comparison, regardless of the
    centroids. Lower values trade recall for less replication to neighbouring cells.
    """
    if not (0 < threshold <= 1 and 0 <= border_reach <= 1):
        raise ValueError("threshold has to lie in (0, 1] and border_reach in [0, 1]")
    row_id = quoted_col(id_col)
    vector = quoted_col(vector_col)
    # Float widens to double losslessly, so shuffle it as is and cast only when comparing.
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    scope = quoted_col(scope_col) if scope_col else lit(0)
    key = fingerprint(scope, array_size(vector), vector)
    valid_vectors = vectors.filter(
        scope.isNotNull() & _is_finite_nonzero(vector)
    ).select(
        key.alias("key"),
        row_id.alias("id"),
        struct(scope.alias("name"), size(vector).alias("length")).alias("scope"),
        vector.alias("vector"),
    )
    distinct_vectors = valid_vectors.groupBy("key").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("scope").alias("scope"),
        first("vector").alias("vector"),
    )

    centroids = _fit_centroids(valid_vectors, cell_rows, fit_rows, fit_passes)
    margin = border_reach * math.sqrt(2 - 2 * threshold) / 2
    points = checkpointed(
        _assign_cells(distinct_vectors, centroids, margin).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = points.selectExpr("*", "explode(visits) AS visited").selectExpr(
        "struct(scope, visited) AS cell",
        "visited = home AS resident",
        "node",
        "copies",
        "home",
        "IF(visited = home, visits, NULL) AS visits",
        "vector",
    )
    tile_links = checkpointed(
        compare_in_tiles(
            members,
            partial(_find_links_in_tile, threshold=threshold),
            "node bigint, leader bigint, partners bigint",
            block_rows,
        )
    )

    joined = lookup(
        pack_row(vectors, key=key, own_id=row_id),
        _summarize_links(points, tile_links),
        ["key"],
    )
    component_id = coalesce("component_id", "own_id")
    result_cols = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("own_id")),
    }
    return unpack_row(joined, result_cols)


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _fit_centroids(
    vectors: DataFrame, cell_rows: int, fit_rows: int, n_iterations: int
) -> np.ndarray:
    """Fit spherical k-means (Lloyd's algorithm): assign and sum in Spark, normalise on the driver.

    Sampling is by vector hash, so it is unaffected by duplicates or partitioning.
    """
    n_vectors, max_scope_size, dim = (
        vectors.groupBy("scope")
        .agg(count_distinct("key").alias("count"))
        .agg(F.sum("count"), F.max("count"), max_by("scope.length", "count"))
        .first()
    )
    if not n_vectors:
        return _SINGLE_CELL_CENTROIDS
    sampled_rows = vectors.filter(pmod("key.low", lit(n_vectors)) < fit_rows)
    sample = checkpointed(sampled_rows.select("key", "vector").dropDuplicates(["key"]))
    n_cells = max(
        1, min(math.ceil(max_scope_size / cell_rows), MAX_CENTROID_VALUES // dim)
    )
    seeds = sample.orderBy("key").limit(n_cells).select("vector").toArrow()["vector"]
    if len(seeds) < 2:
        return _SINGLE_CELL_CENTROIDS
    centroids = _normalize_rows(_to_unit_matrix(seeds, dim))
    for _ in range(n_iterations):
        sums = (
            _assign_cells(sample.drop("key"), centroids, 0.0, with_direction=True)
            .select("home", posexplode("direction").alias("axis", "value"))
            .groupBy("home", "axis")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        centroids[sums["home"].to_numpy(), sums["axis"].to_numpy()] = sums[
            "value"
        ].to_numpy()
        centroids = _normalize_rows(centroids)
    return centroids


def _assign_cells(
    points: DataFrame,
    centroids: np.ndarray,
    margin: float,
    with_direction: bool = False,
) -> DataFrame:
    """Add ``home`` (the nearest cell) and ``visits`` (``home`` plus cells within ``margin``)."""
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))

    def assign_chunk(chunk: pa.RecordBatch) -> tuple:
        centers = broadcast_centroids.value
        unit_vectors = _to_unit_matrix(chunk["vector"], centers.shape[1])
        primary_cells, probe_cells = [], []
        for start in range(0, len(unit_vectors), batch_size):
            scores = unit_vectors[start : start + batch_size] @ centers.T
            nearest = scores.argmax(axis=1)
            center_distances = np.sqrt(
                np.maximum(0, 2 - 2 * centers[nearest] @ centers.T)
            )
            in_margin = (
                scores.max(axis=1, keepdims=True) - scores
                <= margin * center_distances + _ROUNDING_TOLERANCE
            )
            primary_cells.extend(nearest)
            probe_cells.extend(map(np.flatnonzero, in_margin))
        return primary_cells, probe_cells, list(unit_vectors)

    added_schema = (
        "home bigint, visits array<bigint>"
        + with_direction * ", direction array<double>"
    )
    return map_chunks(points, assign_chunk, added_schema, points.columns)


def _find_links_in_tile(
    residents: pa.Table, others: pa.Table, threshold: float
) -> pa.Table:
    """Return one row per linked vector, with its link count and tile-local component root."""
    dim = len(residents["vector"][0])
    cosines = (
        _to_unit_matrix(residents["vector"], dim)
        @ _to_unit_matrix(others["vector"], dim).T
    )
    is_similar = cosines >= threshold
    left, right = np.nonzero(
        np.triu(is_similar, 1) if others is residents else is_similar
    )

    # Vectors replicated to each other's cell are compared twice; count the pair in the lower cell.
    cell = residents["home"][0].as_py()
    right_cells = others["home"].to_numpy()[right]
    probe_cells = residents["visits"].combine_chunks()
    probe_keys = (
        pc.list_parent_indices(probe_cells).to_numpy() << 32
        | probe_cells.flatten().to_numpy()
    )
    keep_mask = (right_cells >= cell) | ~np.isin(left << 32 | right_cells, probe_keys)
    left, right = left[keep_mask], right[keep_mask]

    tile = residents if others is residents else pa.concat_tables([residents, others])
    right = right + tile.num_rows - others.num_rows
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(tile.num_rows, dtype=np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = nodes[compute_component_labels(tile.num_rows, left, right)]
    return pa.table({"node": nodes, "leader": roots, "partners": link_counts}).filter(
        link_counts > 0
    )


def _summarize_links(points: DataFrame, tile_links: DataFrame) -> DataFrame:
    components = components_of_edges(
        tile_links.filter("node != leader").select("node", "leader")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("partners").alias("partners"))
    labelled = (
        points.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "key",
            "id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
    )
    component_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return lookup(labelled, component_ids, ["component"]).select(
        "key", "n_links", "component_id"
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to ``dim``, which increases no distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    for length in np.unique(lengths):
        mask = lengths == length
        values = pc.list_flatten(vectors.filter(mask)).cast(pa.float64())
        rows = values.to_numpy().reshape(-1, length)
        # Scale by the largest absolute value first so that squaring can't overflow or underflow.
        matrix[mask, :length] = _normalize_rows(
            rows / np.abs(rows).max(axis=1)[:, None]
        )[:, :dim]
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
