"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension has a list of candidates sorted by descending absolute value, which is scanned in
chunks. No unread value can exceed the next one in its list in magnitude, which gives lower and
upper bounds on every score. A query stops early once no candidate outside its top k has an upper
bound that reaches the k-th lower bound (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware", 2003). Exact scores are then computed only for the top k.

Candidates are partitioned into shards and queries into blocks, so task memory does not grow with
the input size.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from twinframe.llm.columns import is_finite_vector
from twinframe.llm.tasks import to_padded_matrix, prepare_tasks
from twinframe.storage import save_step

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Number of queries whose score bounds are held in memory at once.
_QUERY_BATCH_SIZE = 64

# Initial scan depths at which to check for early stopping, as fractions of the list length.
_EARLY_STOP_FRACTIONS = (1 / 64, 1 / 16, 1 / 4)


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null unless all are finite."""
    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite_vector(vector), quantized)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_size: int = 8_192,
    block_size: int = 4_096,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `embedding`; other columns are ignored. The score is
    the inner product, ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Missing dimensions are treated as 0, and
    scores are clamped to the int64 range. Rows are deduplicated by id, keeping the greatest vector.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k, the shard size and the block size must be positive")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _HITS_SCHEMA.empty_table()
        return pa.concat_tables(_search_shard(block, shard.sort_by("vec_id"), k))

    prepare_tasks()
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_blocks = math.ceil(queries.count() / block_size) or 1
    n_shards = math.ceil(candidates.count() / shard_size) or 1
    blocks = queries.withColumns(
        {"block": _hash_bucket(n_blocks), "shard": _explode_buckets(n_shards)}
    )
    shards = candidates.withColumns(
        {"block": _explode_buckets(n_blocks), "shard": _hash_bucket(n_shards)}
    )
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return save_step(
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<BIGINT>) AS embedding"
        )
        .where("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return expr(f"explode(sequence(0L, {n_buckets - 1}L))")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.Table]:
    candidates = to_padded_matrix(shard["embedding"], np.int64)
    n_dims = candidates.shape[1]
    queries = to_padded_matrix(block["embedding"], np.int64, n_dims)[:, :n_dims]
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    index = SortedLists(candidates, np.abs(queries, dtype=float).sum(axis=1).max())
    # Fetch k + 1 candidates because a query may match itself.
    top_rows, _ = index.winners(queries, min(k + 1, len(candidate_ids)))
    for batch in _batch_queries(np.arange(len(queries))):
        scores = index.resolve(queries[batch], top_rows[batch])
        hit_query_ids = query_ids[batch].repeat(top_rows.shape[1])
        hit_ids = candidate_ids[top_rows[batch].ravel()]
        yield pa.table(
            [hit_query_ids, hit_ids, scores.ravel()], schema=_HITS_SCHEMA
        ).filter(hit_query_ids != hit_ids)


def _batch_queries(query_indices: np.ndarray) -> list[np.ndarray]:
    return np.split(
        query_indices, range(_QUERY_BATCH_SIZE, len(query_indices), _QUERY_BATCH_SIZE)
    )


class SortedLists:
    """Per-dimension sorted lists of `candidates`, for queries with L1 norm up to `max_l1_norm`."""

    def __init__(self, candidates: np.ndarray, max_l1_norm: float):
        self._size = len(candidates)
        # Encode bounds as score * size - row, so that a plain comparison also breaks ties.
        max_bound = (
            (max_l1_norm + 1)
            * np.abs(candidates, dtype=float).max(initial=1)
            * self._size
        )
        self._exact = np.float64 if max_bound < 2**52 else object
        self._candidates = candidates.astype(self._exact)
        self._rows = np.argsort(-np.abs(self._candidates.T), axis=1)
        self._values = np.take_along_axis(self._candidates.T, self._rows, axis=1)

    def winners(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each query's top `k` candidates and the scan depth reached.

        Checking the bounds costs more than scanning further, so once a whole batch of queries fails
        the stopping condition, the remaining batches skip to the next depth.
        """
        top_rows = np.empty((len(queries), k), np.intp)
        depths = np.zeros(len(queries), int)
        weights = queries.astype(self._exact) * self._size
        tie_breaks = np.arange(self._size).astype(self._exact)
        for depth, seen, unseen_bounds in self._read():
            for batch in _batch_queries(np.flatnonzero(depths == 0)):
                partial_scores = weights[batch] @ seen - tie_breaks
                max_error = np.abs(weights[batch]) @ unseen_bounds
                kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                    :, -k, None
                ]
                is_candidate = partial_scores + max_error >= kth_lower_bound
                can_stop = np.count_nonzero(is_candidate, axis=1) == k
                if not can_stop.any():
                    break
                top_rows[batch[can_stop]] = np.nonzero(is_candidate[can_stop])[
                    1
                ].reshape(-1, k)
                depths[batch[can_stop]] = depth
            if depths.all():
                break
        return top_rows, depths

    def resolve(self, queries: np.ndarray, top_rows: np.ndarray) -> np.ndarray:
        """Compute exact scores for each query's top candidates."""
        scores = (
            queries.astype(self._exact)[:, None] * self._candidates[top_rows]
        ).sum(axis=2)
        return scores.clip(-(2**63), 2**63 - 1).astype(np.int64)

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the depth, the values seen so far and bounds on unseen values after each chunk."""
        seen = np.zeros(self._rows.shape, self._exact)
        is_unseen = np.ones(self._rows.shape, bool)
        for start, end in pairwise(self._stops()):
            np.put_along_axis(
                seen, self._rows[:, start:end], self._values[:, start:end], axis=1
            )
            np.put_along_axis(is_unseen, self._rows[:, start:end], False, axis=1)
            frontier = np.abs(self._values[:, end : end + 1]).sum(axis=1, keepdims=True)
            yield end, seen, is_unseen * frontier

    def _stops(self) -> list[int]:
        """Return chunk boundaries from 0 to the end. Later chunks cover 3/4 of the unread rows."""
        stops = sorted(
            {
                math.ceil(fraction * self._size)
                for fraction in (0, *_EARLY_STOP_FRACTIONS)
            }
        )
        while stops[-1] < self._size:
            stops.append(self._size - (self._size - stops[-1]) // 4)
        return stops
