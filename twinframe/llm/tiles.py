"""Final stages of a similarity join: tiled pairwise comparison and grouping of linked items.

An *item* represents all rows with identical content. It has a unique `key`, the minimum `id` of
those rows and their count in `copies`. Items that are likely to match share a bucket (`house`),
which is split into blocks (`room`) of bounded size. A *tile* is a pair of blocks, or one block
compared with itself. Tasks never emit the matching pairs: each linked item reports only the number
of rows it links to and the minimum id reachable within the tile, which is enough to compute link
counts and groups.

A *clique* is a set of items so close to one centroid that every pair must match. Its members are
counted instead of compared pairwise, so even a huge group of near-duplicates takes linear time.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from twinframe.graph.components import connected_components
from twinframe.llm.tasks import prepare_tasks
from twinframe.operators.keyed import lookup
from twinframe.storage import save_step

_LINK_REPORT_SCHEMA = pa.schema(
    {"key": pa.binary(), "id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)

# The centroid affects only performance, so a small sample is enough to estimate it.
_CENTROID_SAMPLE_SIZE = 25

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def sample_per_group(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return a small hash-based sample of each group for estimating its centroid."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy("key"))
    return (
        items.withColumn("place", rank)
        .where(col("place") <= _CENTROID_SAMPLE_SIZE)
        .drop("place")
    )


def compare_in_tiles(
    items: DataFrame, partition_cols: Sequence[str], compare: Comparison
) -> DataFrame:
    """Run `compare` on each tile and return link reports for the matching items.

    `items` has a nullable `clique`, the item's own bucket (`house`) and the buckets to compare it
    with (`houses`). A bucket is a struct of an id (`number`), scoped to `partition_cols`, and a
    block count (`n_rooms`). A bucket that shares a clique's id contains only that clique's members.
    `compare` receives two blocks, or the same object twice, and returns a Boolean adjacency matrix.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low_room"][0] == tile["high_room"][0]:
            return _build_link_report(
                tile, *np.nonzero(np.triu(compare(tile, tile), 1))
            )
        is_left = pc.equal(tile["room"], tile["low_room"])
        left = tile.filter(is_left)
        right = tile.filter(pc.invert(is_left))
        if not (len(left) and len(right)):
            return _LINK_REPORT_SCHEMA.empty_table()
        src, dst = np.nonzero(compare(left, right))
        return _build_link_report(pa.concat_tables([left, right]), src, dst + len(left))

    prepare_tasks()
    replicated_items = items.selectExpr(
        "* EXCEPT (house, houses)",
        "xxhash64(house.number, pmod(xxhash64(key), house.n_rooms)) AS room",
        """explode(flatten(transform(
               filter(houses, other -> other.number IS DISTINCT FROM clique),
               other -> transform(sequence(0L, other.n_rooms - 1), n -> xxhash64(other.number, n))
           ))) AS other_room""",
    )
    block_cols = ["room", "other_room"]
    tiles = replicated_items.withColumns(
        {"low_room": least(*block_cols), "high_room": greatest(*block_cols)}
    )
    return (
        tiles.drop("other_room")
        .groupBy(*partition_cols, "low_room", "high_room")
        .applyInArrow(compare_tile, from_arrow_schema(_LINK_REPORT_SCHEMA))
    )


def assign_link_groups(
    items: DataFrame, reports: DataFrame, clique_members: DataFrame
) -> DataFrame:
    """Return `group_id` and `n_links` (how many other rows each of its rows links to) per `key`.

    `clique_members` holds the items that belong to a clique, with the clique id in `clique`.
    """
    clique_stats = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("id").alias("root")
    )
    clique_reports = lookup(clique_members, clique_stats, ["clique"]).selectExpr(
        "key", "id", "n - copies", "root"
    )
    reports = save_step(reports.union(clique_reports))
    components = connected_components(
        reports.selectExpr("id AS twin_id").distinct(),
        reports.selectExpr("id AS source_id", "root AS target_id"),
    ).selectExpr("twin_id AS id", "component_id")
    link_counts = (
        items.selectExpr("key", "id", "copies - 1 AS n_links")
        .union(reports.drop("root"))
        .groupBy("key", "id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return lookup(link_counts, components, ["id"], "left").selectExpr(
        "key", "n_links", "coalesce(component_id, id) AS group_id"
    )


def _build_link_report(items: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    ids = items["id"].to_numpy()
    copies = items["copies"].to_numpy()
    clique_ids = items["clique"].fill_null(0).to_numpy()
    is_non_clique_edge = items["clique"].is_null().to_numpy()[src] | (
        clique_ids[src] != clique_ids[dst]
    )
    src = src[is_non_clique_edge]
    dst = dst[is_non_clique_edge]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    components = _label_connected_components(len(ids), src, dst)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    columns = [items["key"].cast(pa.binary()), ids, n_links, min_ids[components]]
    return pa.table(columns, schema=_LINK_REPORT_SCHEMA).filter(n_links > 0)


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum index, by union-find with path compression."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
