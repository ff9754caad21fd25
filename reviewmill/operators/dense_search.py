"""K-nearest-neighbour search over dense vectors by cosine similarity.

Exact search multiplies large blocks of vectors and keeps the top k hits per query. Approximate
search uses NN-descent (Dong, Charikar and Li, 2011): every vector keeps a short neighbour list,
and each pass compares a vector's neighbours with each other. It stops once a sample with known
ground truth reaches the target recall.

An NN-descent pass shuffles every vector to dozens of small groups. When the data spans several
inverted file (IVF) cells, vectors probe their nearest cells first, so few or no passes are needed.
Only NN-descent uses extra neighbours, so lists are limited to the requested count until it starts.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from reviewmill.operators.arrow import as_matrix, as_numbers
from reviewmill.operators.blocks import search_in_blocks
from reviewmill.operators.cells import (
    PROBES,
    get_cell_count,
    merge_probe_rounds,
    search_cells,
    assign_cells,
)
from reviewmill.operators.joins import can_broadcast, join_lookup
from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.sources.tables import repartition_small_scan
from reviewmill.workspace import Scratch, materialize, eager_shuffle_cleanup

CALIBRATION_QUERIES = 256

_ROWS_PER_PRODUCT = 256
_LANES = 128
_MARGIN = 1e-8
_RANDOM_GROUP_LISTS = 8
_STALLED_GAIN = 0.02


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int,
    recall: float | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Find ``count`` nearest neighbours per row. Rows need a unique ``id`` and non-zero ``vector``.

    Returns ``query``, ``rank``, ``neighbour`` and the exact cosine ``similarity``, excluding
    self-matches. Ties go to the smaller id; with ``decimals``, similarities are rounded for
    ranking. The search is exact unless a target ``recall`` is given.
    """
    vectors = materialize(vectors.select("id", "vector"))
    # Among duplicate vectors, only those with the smallest ids can be returned as neighbours.
    eligible = materialize(
        get_top_n_per_group(vectors, ["vector"], ["id"], count + 1, "copy")
    )
    if recall is None:
        hits = _find_exact_hits(vectors, eligible, count)
    else:
        hits = _run_nn_descent(eligible, count, recall).union(
            _find_excess_duplicate_hits(vectors, eligible, count)
        )
    similarity = (
        col("similarity") if decimals is None else F.round("similarity", decimals)
    )
    top_hits = get_top_n_per_group(
        hits, ["query"], [similarity.desc(), "neighbour"], count, "rank"
    )
    return top_hits.select("query", "rank", "neighbour", "similarity")


def _get_hit_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"query {id_type}, neighbour {id_type}, similarity double"


def _best(hits: DataFrame, count: int, of: str = "query") -> DataFrame:
    order = [desc("similarity"), "neighbour", "query"]
    return get_top_n_per_group(hits, [of], order, count, "rank").drop("rank")


def _find_exact_hits(vectors: DataFrame, eligible: DataFrame, count: int) -> DataFrame:
    queries = vectors.select(col("id").alias("query"), "vector")
    candidates = eligible.select(col("id").alias("neighbour"), "vector")
    if not can_broadcast(candidates):
        row_bytes = 4 * size("vector") + 32
        return search_in_blocks(
            queries, candidates, row_bytes, partial(_search_by_cosine, count)
        )
    broadcast_candidates = vectors.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_by_cosine(
                count, batch, broadcast_candidates.value
            ).to_batches()

    return repartition_small_scan(queries).mapInArrow(
        search_partition, _get_hit_schema(vectors)
    )


def _find_excess_duplicate_hits(
    vectors: DataFrame, eligible: DataFrame, count: int
) -> DataFrame:
    """Match each excluded duplicate to its eligible copies, which fill its neighbour list."""
    ids_by_vector = eligible.groupBy("vector").agg(collect_list("id").alias("copies"))
    duplicate_groups = materialize(ids_by_vector.filter(size("copies") > count))
    excess = join_lookup(vectors, duplicate_groups, "vector").filter(
        ~array_contains("copies", col("id"))
    )
    return excess.select("id", explode("copies"), lit(1.0))


def _run_nn_descent(vectors: DataFrame, count: int, recall: float) -> DataFrame:
    """Refine neighbour lists until they reach ``recall``, growing them only if progress stalls."""
    total = vectors.count()
    ground_truth = _sample_ground_truth(vectors, count)
    thresholds = ground_truth.groupBy("query").agg(F.min("similarity").alias("floor"))
    target_matches = recall * min(total, CALIBRATION_QUERIES) * min(count, total - 1)
    length, num_matches, lists = 3 * count, 0, None
    probes = []
    if (num_cells := get_cell_count(total)) > 1:
        vectors = assign_cells(vectors, total)
        probes = [probe for probe in PROBES if probe.start < num_cells]
        probes = merge_probe_rounds(vectors, ground_truth, probes, recall)
    for seed in itertools.count():
        top_k = count if probes else length
        with_thresholds = _with_similarity_thresholds(
            vectors, lists and lists.rows, top_k
        )
        if lists and probes:
            hits = _hits_in_cells(with_thresholds, probes.pop(0), top_k)
        else:
            groups = comparison_groups(
                vectors, lists and lists.rows, total, length, seed
            )
            hits = _find_hits_in_groups(
                with_thresholds.select("id", "vector", "floor"), groups, top_k
            )
        with eager_shuffle_cleanup(vectors.sparkSession):
            prev_lists, lists = lists, Scratch(
                _merge_hits(hits, lists and lists.rows, top_k)
            )
        if prev_lists:
            prev_lists.release()
        sample_hits = _best(lists.rows.join(broadcast(thresholds), "query"), count)
        prev_matches = num_matches
        num_matches = sample_hits.filter(f"similarity >= floor - {_MARGIN}").count()
        if num_matches >= target_matches:
            return lists.rows
        if (
            top_k == length
            and num_matches - prev_matches < _STALLED_GAIN * target_matches
        ):
            length += length // 2


def _sample_ground_truth(vectors: DataFrame, count: int) -> DataFrame:
    """Compute the exact neighbours of a fixed-size sample of queries."""
    sampled = vectors.orderBy(xxhash64("id")).limit(CALIBRATION_QUERIES)
    queries = sampled.select(col("id").alias("query"), "vector").toArrow()

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_by_cosine(count, queries, batch).to_batches()

    hits = vectors.withColumnRenamed("id", "neighbour").mapInArrow(
        search_partition, _get_hit_schema(vectors)
    )
    return materialize(_best(hits, count))


def comparison_groups(
    vectors: DataFrame, lists: DataFrame | None, total: int, length: int, seed: int
) -> DataFrame:
    """Return the (``group``, ``id``) memberships for one pass; ``length`` bounds the group size.

    Each vector has a group containing its neighbours and its nearest reverse neighbours.
    Random groups initialize the neighbour lists and introduce new candidates.
    """
    num_buckets = lit(max(1, math.ceil(total / (_RANDOM_GROUP_LISTS * length))))

    def assign_random_groups(salt: int) -> DataFrame:
        bucket = pmod(xxhash64(lit(salt), "id"), num_buckets)
        return vectors.select(xxhash64(lit(salt), bucket).alias("group"), "id")

    if lists is None:
        return assign_random_groups(seed).union(assign_random_groups(~seed))
    forward_neighbours = lists.select(xxhash64("query"), "neighbour")
    reverse_neighbours = _best(lists, length, of="neighbour").select(
        xxhash64("neighbour"), "query"
    )
    return (
        assign_random_groups(seed).union(forward_neighbours).union(reverse_neighbours)
    )


def _with_similarity_thresholds(
    vectors: DataFrame, lists: DataFrame | None, length: int
) -> DataFrame:
    """Add ``floor``, the minimum similarity needed to enter each vector's neighbour list."""
    if lists is None:
        return vectors.withColumn("floor", lit(-2.0))
    thresholds = lists.groupBy(col("query").alias("id")).agg(
        when(F.count("*") >= length, F.min("similarity")).alias("floor")
    )
    return vectors.join(thresholds, "id", "left").fillna(-2.0, "floor")


def _hits_in_cells(known: DataFrame, probes: range, length: int) -> DataFrame:
    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_by_cosine(
            length, queries, candidates, as_numbers(queries["floor"])
        )

    return search_cells(known, probes, search_tile, _get_hit_schema(known))


def _find_hits_in_groups(known: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    members = collect_set(struct("id", "floor", "vector")).alias("members")
    grouped = (
        join_lookup(groups.repartition("group"), known, "id")
        .groupBy("group")
        .agg(members)
    )
    return grouped.mapInArrow(partial(_compare_members, length), _get_hit_schema(known))


def _merge_hits(hits: DataFrame, lists: DataFrame | None, length: int) -> DataFrame:
    pairs = (hits if lists is None else hits.union(lists)).groupBy("query", "neighbour")
    return _best(pairs.agg(F.max("similarity").alias("similarity")), length)


def _compare_members(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's top hits within its groups that meet its similarity threshold."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
            groups = batch["members"].slice(start, _ROWS_PER_PRODUCT)
            ids, floors, vectors = groups.flatten().flatten()
            unit_vectors = _to_unit_vectors(vectors)
            floors = as_numbers(floors)
            results = []
            for group_start, group_end in itertools.pairwise(
                [0, *np.cumsum(groups.value_lengths())]
            ):
                cosines = (
                    unit_vectors[group_start:group_end]
                    @ unit_vectors[group_start:group_end].T
                )
                np.fill_diagonal(cosines, -3)
                rows, columns = _select_top_k(
                    cosines, length, floors[group_start:group_end]
                )
                results.append(
                    (rows + group_start, columns + group_start, cosines[rows, columns])
                )
            rows, columns, cosines = map(np.concatenate, zip(*results))
            id_codes = as_numbers(ids.dictionary_encode().indices).astype(np.int64)
            _, unique_idx = np.unique(
                id_codes[rows] << 32 | id_codes[columns], return_index=True
            )
            hits = [
                ids.take(rows[unique_idx]),
                ids.take(columns[unique_idx]),
                cosines[unique_idx],
            ]
            yield pa.record_batch(hits, ["query", "neighbour", "similarity"])


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(column).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_top_k(
    cosines: np.ndarray, count: int, floors: np.ndarray | float = -2.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``count`` values that meet its threshold, including ties."""
    kth = -min(count, cosines.shape[1])
    floors = np.maximum(np.partition(cosines, kth, axis=1)[:, kth], floors)
    return np.divmod(
        np.flatnonzero(cosines >= floors[:, None] - _MARGIN), cosines.shape[1]
    )


def _prefilter_candidates(
    queries: np.ndarray, candidates: np.ndarray, count: int, floors: np.ndarray
) -> np.ndarray:
    """Return indices of candidates that could be in a query's top k, allowing for float32 error.

    Candidates are split into disjoint lanes. The ``count``-th largest lane maximum is a lower
    bound on the top-k similarities and needs little sorting.
    """
    if len(candidates) < _LANES or count > _LANES:
        return np.arange(len(candidates))
    cosines = queries.astype(np.float32) @ candidates.T
    lane_maxima = (
        cosines[:, len(candidates) % _LANES :]
        .reshape(len(queries), -1, _LANES)
        .max(axis=1)
    )
    floors = np.maximum(
        np.partition(lane_maxima, -count, axis=1)[:, -count], floors, dtype=np.float32
    )
    tolerance = (candidates.shape[1] + 4) * np.finfo(np.float32).eps
    return np.flatnonzero((cosines >= floors[:, None] - tolerance).any(axis=0))


def _search_by_cosine(
    count: int,
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.Table | pa.RecordBatch,
    floors: np.ndarray | float = -2.0,
) -> pa.Table:
    query_matrix = _to_unit_vectors(queries["vector"])
    candidate_matrix = _to_unit_vectors(candidates["vector"])
    results = []
    floors = np.broadcast_to(floors, len(query_matrix))
    candidates_f32 = candidate_matrix.astype(np.float32)
    for start in range(0, len(query_matrix), _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        # Fetch one extra hit in case of a self-match. Include index 0 to avoid an empty product.
        shortlist = np.union1d(
            _prefilter_candidates(
                query_matrix[chunk], candidates_f32, count + 1, floors[chunk]
            ),
            0,
        )
        cosines = query_matrix[chunk] @ candidate_matrix[shortlist].T
        rows, columns = _select_top_k(cosines, count + 1, floors[chunk])
        results.append((rows + start, shortlist[columns], cosines[rows, columns]))
    rows, columns, cosines = map(np.concatenate, zip(*results))
    query_ids = queries["query"].take(rows)
    neighbour_ids = candidates["neighbour"].take(columns)
    hits = pa.table(
        {"query": query_ids, "neighbour": neighbour_ids, "similarity": cosines}
    )
    return hits.filter(pc.not_equal(query_ids, neighbour_ids))
