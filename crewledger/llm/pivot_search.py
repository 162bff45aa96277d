"""Exact top-k maximum inner product search over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and the table is
range-partitioned and sorted by that key (Jagadish et al., "iDistance", 2005). A *cell* holds one
pivot's rows within one partition, so a skewed pivot is spread over many tasks. Cells are stored as
*pages*, and pages are scanned in *annuli*, runs of rows at a similar distance from the pivot.

By the triangle inequality, the distance from a query to an annulus is a lower bound on its distance
to any vector in it, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2 turns that into an upper bound on the
score. Each query first probes its home cell, the one it falls in, and then only the cells whose
bound is at least its current k-th best score. Within a page, annuli are scanned best-first until no
bound reaches that score. The pivots are fitted on a bounded sample and affect only how much is
pruned, not the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
)

from crewledger.llm.frames import bounded_sample
from crewledger.session import materialize, repartition_by_keys

PAGE_ROWS = 4096
ANNULUS_ROWS = 256
BLOCK_ROWS = 1024

_SAMPLE_PER_PIVOT = 32
_KMEANS_ITERATIONS = 8
_SCORE_LIMITS = np.iinfo(np.int64)

_PAGE_FIELDS = (
    "cell bigint, pivot bigint, inner double, outer double, square double, "
    "ids array<bigint>, vectors array<bigint>"
)
_BLOCK_FIELDS = (
    "cell bigint, query_ids array<bigint>, floors array<double>, queries array<bigint>"
)


class Rings(NamedTuple):
    """Ring-shaped regions, each with a pivot, inner and outer radii, and a maximum squared norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray

    def only(self, selector: np.ndarray | slice) -> Rings:
        """Return the subset of rings given by a mask, index array or slice."""
        return Rings(*(field[selector] for field in self))


@dataclass(frozen=True)
class PivotIndex:
    """The index ``pages`` and a broadcast ``directory`` of pivots, cell IDs and cell rings.

    The number of cells is at most the number of pivots plus the number of shuffle partitions.
    """

    pages: DataFrame
    directory: Broadcast


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(``scale`` * x). Return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to an integer matrix, truncating or zero-padding each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=np.float64).sum(1)


def _euclidean_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * (points @ pivots.T)
    )
    return np.sqrt(np.maximum(squared, 0))


def _distances_to_rings(distances: np.ndarray, rings: Rings) -> np.ndarray:
    pivot_distances = distances[:, rings.pivot]
    return np.maximum(
        0, np.maximum(pivot_distances - rings.outer, rings.inner - pivot_distances)
    )


def score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, rings: Rings
) -> np.ndarray:
    """For each query and ring, return an upper bound on the score of any vector in the ring."""
    sq_norms = _squared_norms(queries)[:, None]
    ring_bound = (
        sq_norms
        + rings.square
        - _distances_to_rings(_euclidean_distances(queries, pivots), rings) ** 2
    ) / 2
    ball_bound = (queries @ pivots.T)[:, rings.pivot] + np.sqrt(sq_norms) * rings.outer
    tolerance = 1e-6 * (sq_norms + rings.square + _squared_norms(pivots)[rings.pivot])
    return np.maximum(np.minimum(ring_bound, ball_bound) + tolerance, _SCORE_LIMITS.min)


def _exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    unclipped = queries.astype(object) @ vectors.T.astype(object)
    return unclipped.clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(np.int64)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with k-means, initialized from the first ``count`` distinct sample points."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample.astype(np.float64)
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:count]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _euclidean_distances(sample, pivots).argmin(1)
        pivots = np.array(
            [sample[nearest == pivot].mean(0) for pivot in np.unique(nearest)]
        )
    return pivots


def _iter_vector_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, _to_matrix(block["vector"], width)


def _assign_nearest_pivots(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block, vectors in _iter_vector_blocks(batches, pivots.shape[1]):
        distances = _euclidean_distances(vectors, pivots)
        keyed = block.append_column("pivot", pa.array(distances.argmin(1)))
        yield keyed.append_column("distance", pa.array(distances.min(1)))


def _pack_pages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
        for cell_start, cell_stop in pairwise([0, *boundaries, batch.num_rows]):
            for start in range(cell_start, cell_stop, PAGE_ROWS):
                page = batch.slice(start, min(PAGE_ROWS, cell_stop - start))
                vectors = _to_matrix(page["vector"], width)
                yield pa.record_batch(
                    {
                        "cell": page["cell"][:1],
                        "pivot": page["pivot"][:1],
                        "inner": page["distance"][:1],
                        "outer": page["distance"][-1:],
                        "square": [_squared_norms(vectors).max()],
                        "ids": [page["vec_id"].to_numpy()],
                        "vectors": [vectors.ravel()],
                    }
                )


def build_pivot_index(vectors: DataFrame, max_pivots: int = 1024) -> PivotIndex:
    """Build an index over rows of ``vec_id`` and an integer ``vector``, using one shuffle.

    The pivots are fitted on at most 32 * ``max_pivots`` sampled rows. Rows with a null ID, vector
    or component are dropped. Shorter vectors are zero-padded. Other columns are ignored.
    """
    vectors = _select_valid_vectors(vectors)
    count, max_length = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    width = max(1, max_length or 0)
    n_pivots = min(max_pivots, 1 + math.isqrt(count) // 4)
    sample = bounded_sample(vectors, n_pivots * _SAMPLE_PER_PIVOT, "vec_id").toArrow()
    pivots = _fit_pivots(_to_matrix(sample["vector"].combine_chunks(), width), n_pivots)

    sort_keys = ["pivot", "distance", "vec_id"]
    keyed = vectors.mapInArrow(
        partial(_assign_nearest_pivots, pivots=pivots),
        "vec_id bigint, vector array<bigint>, pivot bigint, distance double",
    )
    pages = materialize(
        materialize(keyed)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(
            "cell", spark_partition_id().cast("long") * len(pivots) + col("pivot")
        )
        .mapInArrow(partial(_pack_pages, width=width), _PAGE_FIELDS)
    )
    cells = pages.groupBy("cell", "pivot").agg(
        F.min("inner"), F.max("outer"), F.max("square")
    )
    cell_ids, *rings = (
        column.to_numpy() for column in cells.toArrow().sort_by("cell").columns
    )
    return PivotIndex(
        pages, pages.sparkSession.sparkContext.broadcast((pivots, cell_ids, rings))
    )


def _opened(directory: Broadcast) -> tuple[np.ndarray, np.ndarray, Rings]:
    # Broadcast values are unpickled without access to this package, so they hold only plain arrays.
    pivots, cell_ids, rings = directory.value
    return pivots, cell_ids, Rings(*rings)


def _assign_home_cells(
    batches: Iterable[pa.RecordBatch], directory: Broadcast
) -> Iterator[pa.RecordBatch]:
    pivots, cell_ids, rings = _opened(directory)
    for block, queries in _iter_vector_blocks(batches, pivots.shape[1]):
        distances = _euclidean_distances(queries, pivots)
        home_cells = np.full(len(queries), -1)
        nearest = distances.argmin(1)
        for pivot in np.intersect1d(nearest, rings.pivot):
            pivot_mask = rings.pivot == pivot
            ring_distances = _distances_to_rings(
                distances[nearest == pivot], rings.only(pivot_mask)
            )
            home_cells[nearest == pivot] = cell_ids[pivot_mask][
                ring_distances.argmin(1)
            ]
        yield block.append_column("home", pa.array(home_cells))


def _route_queries(
    batches: Iterable[pa.RecordBatch], directory: Broadcast, at_home: bool
) -> Iterator[pa.RecordBatch]:
    """For each query block, yield one row per cell containing the queries that must probe it."""
    pivots, cell_ids, rings = _opened(directory)
    for block, queries in _iter_vector_blocks(batches, pivots.shape[1]):
        ids, thresholds, home_cells = (
            block[name].to_numpy() for name in ("vec_id", "floor", "home")
        )
        for start in range(0, len(cell_ids), BLOCK_ROWS):
            cell_slice = slice(start, start + BLOCK_ROWS)
            should_probe = home_cells[:, None] == cell_ids[cell_slice]
            if not at_home:
                bounds = score_upper_bounds(queries, pivots, rings.only(cell_slice))
                should_probe = ~should_probe & (bounds >= thresholds[:, None])
            for cell_id, mask in zip(cell_ids[cell_slice], should_probe.T):
                if mask.any():
                    columns = [
                        cell_id,
                        ids[mask],
                        thresholds[mask],
                        queries[mask].ravel(),
                    ]
                    names = ["cell", "query_ids", "floors", "queries"]
                    yield pa.record_batch([[value] for value in columns], names)


def _search_page(
    probe: dict[str, np.ndarray], pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows in one page, among those meeting its score threshold."""
    ids, query_ids = probe["ids"], probe["query_ids"]
    vectors = probe["vectors"].reshape(len(ids), -1)
    queries = probe["queries"].reshape(len(query_ids), -1)
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    distances = _euclidean_distances(vectors, pivot[None])[:, 0]
    annuli = Rings(
        np.zeros(len(starts), int),
        np.minimum.reduceat(distances, starts),
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(_squared_norms(vectors), starts),
    )
    bounds = score_upper_bounds(queries, pivot[None], annuli)

    # Column 0 of top_scores always holds the minimum, which is the query's current threshold.
    top_scores = np.repeat(probe["floors"][:, None], k, axis=1)
    hits = np.zeros((3, 0), np.int64)
    unvisited = np.ones(len(starts), bool)
    while (candidates := (bounds >= top_scores[:, :1]) & unvisited).any():
        annulus = np.where(candidates, bounds, -np.inf).max(0).argmax()
        unvisited[annulus], active = False, np.flatnonzero(candidates[:, annulus])
        rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        scores = _exact_scores(queries[active], vectors[rows])
        not_self = query_ids[active, None] != ids[rows]
        merged = np.hstack([top_scores[active], np.where(not_self, scores, -np.inf)])
        top_scores[active] = np.partition(merged, -k, axis=1)[:, -k:]
        query_idx, row_idx = np.nonzero(not_self & (scores >= top_scores[active, :1]))
        new_hits = np.stack(
            [
                query_ids[active[query_idx]],
                ids[rows][row_idx],
                scores[query_idx, row_idx],
            ]
        )
        hits = _top_k_per_query(np.hstack([hits, new_hits]), k)
    return pa.record_batch(list(hits), ["query_id", "vec_id", "score"])


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query. Each column of ``hits`` is (query ID, vector ID, score)."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def _search_pages(
    batches: Iterable[pa.RecordBatch], directory: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    pivots, *_ = directory.value
    for batch in batches:
        list_columns = batch.drop_columns("pivot")
        for row, pivot in enumerate(batch["pivot"].to_pylist()):
            probe = {
                name: list_columns[name][row].values.to_numpy()
                for name in list_columns.column_names
            }
            yield _search_page(probe, pivots[pivot], k)


def _probe_cells(
    index: PivotIndex, queries: DataFrame, k: int, at_home: bool
) -> DataFrame:
    route = partial(_route_queries, directory=index.directory, at_home=at_home)
    sorted_queries = queries.repartitionByRange("home", "vec_id").sortWithinPartitions(
        "home"
    )
    blocks = sorted_queries.mapInArrow(route, _BLOCK_FIELDS)
    # A sort-merge join buffers the right side's rows for each key. With pages on the right, it
    # buffers only one cell, however many queries probe it.
    probes = repartition_by_keys(blocks, "cell").join(
        repartition_by_keys(index.pages, "cell").hint("merge"), "cell"
    )
    return probes.select(
        "pivot", "ids", "vectors", "query_ids", "floors", "queries"
    ).mapInArrow(
        partial(_search_pages, directory=index.directory, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_top_k(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same schema and null handling as the indexed rows, and a query never matches
    a row with its own ID. Ties are broken by the smaller ``vec_id``. Scores are exact integers,
    clamped to the int64 range. Duplicate indexed rows are ranked separately, while queries are
    deduplicated by ID, keeping the smallest vector. If there are fewer than ``k`` candidates, all
    are returned, so empty input on either side returns an empty result.
    """
    deduplicated = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    assign_cells = partial(_assign_home_cells, directory=index.directory)
    queries = materialize(
        deduplicated.mapInArrow(
            assign_cells, "vec_id bigint, vector array<bigint>, home bigint"
        )
    )
    no_threshold = lit(-math.inf)
    home_hits = _probe_cells(
        index, queries.withColumn("floor", no_threshold), k, at_home=True
    )
    home_hits = materialize(_rank_hits(home_hits, k))

    kth_scores = home_hits.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    threshold = coalesce(col("score").cast("double"), no_threshold)
    with_threshold = queries.join(kth_scores, "vec_id", "left").withColumn(
        "floor", threshold
    )
    return _rank_hits(
        home_hits.drop("rank").union(
            _probe_cells(index, with_threshold, k, at_home=False)
        ),
        k,
    )
