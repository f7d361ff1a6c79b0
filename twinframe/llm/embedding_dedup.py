"""Link near-duplicate embeddings by exact cosine similarity, using a subspace pigeonhole join.

Unit vectors with cosine similarity >= t have squared distance <= 2 - 2t. When the dimensions are
split into blocks, at least one block is within its proportional share of that distance budget.
Each block is therefore range-joined on a grid, and candidate pairs are verified on the full
vectors. A random rotation is applied first to balance variance across blocks.

Rotated coordinates are quantized to integers so that all tasks agree on which one owns a pair: the
task for the first block within budget and the cell containing the pair's midpoint.
"""

import math
from dataclasses import dataclass
from functools import cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    expr,
    get,
    inline,
    lit,
    md5,
    nvl,
    size,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from twinframe.llm.columns import join_findings, is_finite_vector
from twinframe.llm.tasks import Batches, to_padded_matrix, map_batches, split_batch
from twinframe.llm.tiles import compare_in_tiles, assign_link_groups, sample_per_group
from twinframe.operators.keyed import lookup
from twinframe.storage import save_step

# The L2 norm of a rotated vector in quantized coordinates.
_QUANTIZATION_SCALE = 2**14

_CELL_KEY = ["scope", "block", "cell"]
_POINT_FIELD = pa.field("point", pa.list_(pa.int16()))
_CELLS_FIELD = pa.field(
    "cells", pa.list_(pa.struct({"block": pa.int64(), "cell": pa.int64()}))
)


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    block_dims: int = 8,
    room_size: int = 1_500,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Adds `n_links`, the number of other rows linked directly; `component_id`, the minimum `vec_id`
    in the connected component; and `kept`, true where that is the row's own id. Similarities use
    double precision. Results are exact: the other parameters only affect performance.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    a null or non-finite component. Vectors of different dimensions never link. Identical vectors,
    including duplicate rows, always link and are compared only once. Hot cells are split into
    buckets of about `room_size` vectors, and each task holds two buckets at a time.
    """
    if not -1 <= threshold <= 1 or min(block_dims, room_size) < 1:
        raise ValueError(
            "The threshold is a cosine, and blocks and rooms cannot be empty"
        )
    vector = col("embedding")
    is_valid = expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite_vector(
        vector
    )
    is_valid &= exists(vector, lambda component: component != 0)
    dedup_key = unhex(md5(to_json(struct("label", vector))))
    scope = concat_ws(" ", size(vector), col("label").cast("string"))
    distinct_vectors = save_step(
        vectors.where(is_valid)
        .select(dedup_key.alias("key"), scope.alias("scope"), vector, "vec_id")
        .groupBy("key", "scope", "embedding")
        .agg(F.min("vec_id").cast("bigint").alias("id"), count("*").alias("copies"))
    )

    join = _PigeonholeJoin(threshold, block_dims, seed)
    grid_depth = expr(
        f"int(ceil(log2(greatest(count(*) / {room_size}, 1)))) AS halvings"
    )
    vectors_with_depth = lookup(
        distinct_vectors,
        save_step(distinct_vectors.groupBy("scope").agg(grid_depth)),
        ["scope"],
    )
    output_schema = (
        to_arrow_schema(vectors_with_depth.schema)
        .append(_POINT_FIELD)
        .append(_CELLS_FIELD)
    )
    indexed_vectors = save_step(
        map_batches(vectors_with_depth, join.place, output_schema)
    )
    cell_counts = (
        indexed_vectors.select("scope", inline("cells")).groupBy(*_CELL_KEY).count()
    )
    hot_cells = save_step(cell_counts.where(col("count") > 2 * room_size))
    cliques = save_step(_find_cliques(indexed_vectors, hot_cells, threshold))
    cell_members = _explode_cells(
        indexed_vectors.join(cliques.select("key", "clique"), "key", "left")
    )
    tile_results = compare_in_tiles(
        _split_hot_cells(cell_members, hot_cells, room_size), _CELL_KEY, join.compare
    )

    components = assign_link_groups(
        distinct_vectors, tile_results, cliques
    ).withColumnRenamed("group_id", "component_id")
    component_id = coalesce("component_id", "vec_id")
    return join_findings(
        vectors, when(is_valid, dedup_key), save_step(components)
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }
    )


def _explode_cells(indexed_vectors: DataFrame) -> DataFrame:
    return indexed_vectors.select("*", inline("cells")).drop("cells")


def _find_cliques(
    indexed_vectors: DataFrame, hot_cells: DataFrame, threshold: float
) -> DataFrame:
    """Find vectors within half the link distance of the median point of their largest hot cell."""
    largest_cells = (
        lookup(
            _explode_cells(indexed_vectors.select("key", "scope", "cells")),
            hot_cells,
            _CELL_KEY,
        )
        .groupBy("key")
        .agg(xxhash64(F.max(struct("count", *_CELL_KEY))).alias("clique"))
    )
    candidates = save_step(
        indexed_vectors.select("key", "id", "copies", "point").join(
            largest_cells, "key"
        )
    )
    median_sql = (
        "array_sort(transform(points, point -> point[dim]))[size(points) DIV 2]"
    )
    centres = (
        sample_per_group(candidates, ["clique"])
        .groupBy("clique")
        .agg(collect_list("point").alias("points"))
        .selectExpr(
            "clique", f"transform(points[0], (_, dim) -> int({median_sql})) AS centre"
        )
    )
    squared_diffs_sql = (
        "zip_with(point, centre, (own, central) -> pow(own - central, 2))"
    )
    distance = expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    # Quantization can reduce the gap between two points by at most 1 per dimension.
    safe_distance = (
        _QUANTIZATION_SCALE * math.sqrt(2 - 2 * threshold) - sqrt(size("point")) - 1
    )
    clique_members = lookup(candidates, centres, ["clique"]).where(
        2 * distance <= safe_distance
    )
    return clique_members.select("key", "id", "copies", "clique")


def _split_hot_cells(
    cell_members: DataFrame, hot_cells: DataFrame, room_size: int
) -> DataFrame:
    """Split each hot cell into one group per clique, plus one for the remaining vectors.

    Each group (`house`) has `n_rooms` buckets. All other cells get a single bucket.
    """
    group_id = coalesce("clique", lit(0))
    group_struct = struct("number", ceil(col("count") / room_size).alias("n_rooms"))
    layouts = save_step(
        lookup(cell_members, hot_cells, _CELL_KEY, "left_semi")
        .groupBy(*_CELL_KEY, group_id.alias("number"))
        .count()
        .groupBy(*_CELL_KEY)
        .agg(collect_list(group_struct).alias("houses"))
    )
    default_group = expr("struct(0L AS number, 1L AS n_rooms)")
    assigned_group = get(F.filter("houses", lambda group: group.number == group_id), 0)
    return lookup(cell_members, layouts, _CELL_KEY, "left").withColumns(
        {
            "house": nvl(assigned_group, default_group),
            "houses": nvl("houses", array(default_group)),
        }
    )


@dataclass(frozen=True)
class _DimensionBlock:
    """A slice of dimensions with its squared-distance budget and per-dimension grid edges."""

    dims: slice
    budget: int
    edges: list[np.ndarray]

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs within this block's distance budget."""
        left = left[:, self.dims]
        right = right[:, self.dims]
        scores = (2 * left) @ right.T
        scores -= np.square(right).sum(axis=1)
        return scores >= np.square(left).sum(axis=1, keepdims=True) - self.budget

    def cells_near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with all cells within half the join radius, where a midpoint could fall."""
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        squared_distances = np.zeros(len(points))
        for dim_values, edges in zip(points[:, self.dims].T, self.edges):
            coords = dim_values[rows, None]
            totals = squared_distances[:, None] + np.square(
                coords - np.clip(coords, edges[:-1], edges[1:])
            )
            candidate_indices, bin_indices = np.nonzero(4 * totals <= self.budget)
            cells = cells[candidate_indices] * (len(edges) - 1) + bin_indices
            rows = rows[candidate_indices]
            squared_distances = totals[candidate_indices, bin_indices]
        return rows, cells

    def midpoint_in(self, cell: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs whose midpoint is in `cell`."""
        in_cell = np.ones((len(left), len(right)), bool)
        bin_indices = np.unravel_index(cell, [len(edges) - 1 for edges in self.edges])
        for dim, (bin_index, edges) in enumerate(
            zip(bin_indices, self.edges), self.dims.start
        ):
            coord_sums = left[:, dim, None] + right[:, dim]
            in_cell &= (coord_sums >= 2 * edges[bin_index]) & (
                coord_sums < 2 * edges[bin_index + 1]
            )
        return in_cell


@dataclass(frozen=True)
class _PigeonholeJoin:
    threshold: float
    block_dims: int
    seed: int

    def place(self, batches: Batches) -> Batches:
        """Add each vector's rotated `point` and its grid `cells` across all blocks."""
        get_rotation = cache(partial(_random_rotation, self.seed))
        for batch in batches:
            for chunk in split_batch(batch, pc.list_value_length(batch["embedding"])):
                grid_specs = np.c_[
                    pc.list_value_length(chunk["embedding"]), chunk["halvings"]
                ]
                for grid_spec in np.unique(grid_specs, axis=0).tolist():
                    matching_rows = chunk.filter((grid_specs == grid_spec).all(axis=1))
                    yield _assign_grid_cells(
                        matching_rows,
                        get_rotation(grid_spec[0]),
                        self._blocks(*grid_spec),
                    )

    def compare(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Range-join two buckets of a cell and verify the candidate pairs that the cell owns."""
        left_points = to_padded_matrix(left["point"], float)
        right_points = to_padded_matrix(right["point"], float)
        blocks = self._blocks(left_points.shape[1], left["halvings"][0].as_py())
        *previous_blocks, block = blocks[: left["block"][0].as_py() + 1]
        links = block.in_range(left_points, right_points)
        if left is right:
            np.fill_diagonal(links, False)
        rows = np.flatnonzero(links.any(axis=1))
        columns = np.flatnonzero(links.any(axis=0))
        if len(rows):
            left_points = left_points[rows]
            right_points = right_points[columns]
            is_owned = block.midpoint_in(
                left["cell"][0].as_py(), left_points, right_points
            )
            for previous_block in previous_blocks:
                is_owned &= ~previous_block.in_range(left_points, right_points)
            similarities = _cosines(
                left["embedding"].take(rows), right["embedding"].take(columns)
            )
            links[np.ix_(rows, columns)] &= is_owned & (similarities >= self.threshold)
        return links

    def _blocks(self, n_dims: int, grid_depth: int) -> list[_DimensionBlock]:
        """Build the blocks, each with 2^`grid_depth` cells that are equiprobable for random points."""
        # Quantization can increase the gap between two points by at most 1 per dimension.
        max_distance = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold)
            + math.sqrt(n_dims)
            + 1
        )
        distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(n_dims))
        blocks = []
        for start in range(0, n_dims, self.block_dims):
            width = min(self.block_dims, n_dims - start)
            split_dims = range(max(1, min(width, grid_depth)))
            bins_per_dim = [
                2 ** len(range(dim, grid_depth, width)) for dim in split_dims
            ]
            quantiles = [
                [round(distribution.inv_cdf(i / n)) for i in range(1, n)]
                for n in bins_per_dim
            ]
            edges = [
                np.array([-np.inf, *inner_edges, np.inf]) for inner_edges in quantiles
            ]
            budget = math.ceil(max_distance**2 * width / n_dims)
            blocks.append(_DimensionBlock(slice(start, start + width), budget, edges))
        return blocks


def _random_rotation(seed: int, n_dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((n_dims, n_dims)))[
        0
    ]


def _assign_grid_cells(
    batch: pa.RecordBatch, rotation: np.ndarray, blocks: list[_DimensionBlock]
) -> pa.RecordBatch:
    vectors = _rescale_embeddings(batch["embedding"])
    points = np.rint(
        _QUANTIZATION_SCALE
        * (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        @ rotation
    )
    rows, cells = zip(*(block.cells_near(points) for block in blocks))
    block_ids = np.repeat(np.arange(len(blocks)), list(map(len, rows)))
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    order = np.argsort(rows, kind="stable")
    cell_structs = pa.StructArray.from_arrays(
        [block_ids[order], cells[order]], ["block", "cell"]
    )
    row_offsets = np.arange(len(points) + 1)
    point_array = pa.ListArray.from_arrays(
        row_offsets * points.shape[1], points.astype(np.int16).ravel()
    )
    cells_array = pa.ListArray.from_arrays(
        np.searchsorted(rows[order], row_offsets), cell_structs
    )
    return batch.append_column(_POINT_FIELD, point_array).append_column(
        _CELLS_FIELD, cells_array
    )


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Scale vectors by powers of two, preserving cosine similarity and avoiding overflow on squaring."""
    vectors = to_padded_matrix(embeddings, float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosines(left: pa.Array, right: pa.Array) -> np.ndarray:
    left_vectors = _rescale_embeddings(left)
    right_vectors = _rescale_embeddings(right)
    squared_norm_products = np.outer(
        np.square(left_vectors).sum(axis=1), np.square(right_vectors).sum(axis=1)
    )
    return left_vectors @ right_vectors.T / np.sqrt(squared_norm_products)
