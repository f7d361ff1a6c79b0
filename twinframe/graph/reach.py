"""Reachability and shortest paths at any depth, including in graphs with cycles.

Edges have `source_id` and `target_id`. Routes have the same columns plus `hops`, the shortest path
length. Each iteration is checkpointed, so losing an executor only recomputes that iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from twinframe.operators.keyed import lookup, newest
from twinframe.storage import save_step

ENDPOINT_COLUMNS = ["source_id", "target_id"]

# Number of traversal joins between checkpoints.
_STRIDE = 4

# Most searches finish within this many iterations, where shortcuts would only add overhead.
_STEPS_WITHOUT_SHORTCUTS = 4


def simple_edges(links: DataFrame) -> DataFrame:
    """Return the distinct edges, excluding self-loops."""
    return links.select(*ENDPOINT_COLUMNS).filter("source_id <> target_id").distinct()


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return the shortest route from each twin to every other twin it can reach.

    Each iteration doubles the path length covered, since any longer route starts with one of
    exactly the current maximum length. A depth of 1,000 therefore takes ten iterations.
    """
    routes = longest_routes = save_step(simple_edges(links).withColumn("hops", lit(1)))
    max_hops = 1
    while not longest_routes.isEmpty():
        routes = save_step(
            _keep_shortest_routes(routes.union(_extend_routes(longest_routes, routes)))
        )
        max_hops *= 2
        longest_routes = routes.filter(f"hops = {max_hops}")
    return routes


def shortest_paths_from(
    sources: DataFrame, links: DataFrame, nearest: int | None = None
) -> DataFrame:
    """Return the shortest routes from each `source_id` in `sources`, including to itself at 0 hops.

    Uses breadth-first search, so the cost scales with the reachable subgraph, not the whole graph.
    Deep searches add increasingly long shortcut edges along one incoming route per twin, so long
    chains take few iterations. If `nearest` is set, each twin keeps only the routes from that many
    closest sources, with ties broken by lowest id. Each link counts as one hop unless `links` has
    a `hops` column.
    """
    weighted_links = (
        links if "hops" in links.columns else links.withColumn("hops", lit(1))
    )
    edges = save_step(
        _keep_shortest_routes(weighted_links.filter("source_id <> target_id"))
    )
    shortcuts = newest(edges, ["target_id"], ["source_id"])
    routes = sources.selectExpr(
        "source_id", "source_id AS target_id", "0 AS hops", "true AS fresh"
    )
    n_steps = 0
    while not (routes.filter("fresh") if n_steps else edges).isEmpty():
        if n_steps >= _STEPS_WITHOUT_SHORTCUTS:
            shortcuts = save_step(reduce(_extend_routes, [shortcuts] * _STRIDE))
            edges = edges.unionByName(shortcuts)
        routes = save_step(_expand_frontier(routes, edges, nearest))
        n_steps += 1
    return routes.drop("fresh")


def compress_chains(
    twins: DataFrame, sums: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Point each twin's single `feeder` at its first ancestor not in `twins`, or null if none.

    The columns in `sums` are accumulated along the path. Each iteration multiplies the path length
    covered. The added `ended` column is false for twins whose chain runs into a cycle.
    """
    twins = twins.withColumn("ended", isnull("feeder"))
    n_pending = None
    updates = {
        "feeder": expr("if(up IS NULL, feeder, up.feeder)"),
        "ended": expr("coalesce(up.ended, true)"),
        **{name: null_safe_add(name, f"up.{name}") for name in sums},
    }
    while True:
        parents = twins.select(
            *within, expr("twin_id AS feeder"), struct(*updates).alias("up")
        )
        for _ in range(_STRIDE):
            twins = (
                lookup(twins, parents, ["feeder", *within], "left")
                .withColumns(updates)
                .drop("up")
            )
        twins = save_step(twins)
        prev_n_pending = n_pending
        n_pending = twins.filter("NOT ended").count()
        if n_pending in (0, prev_n_pending):
            return twins


def null_safe_add(left: str, right: str) -> Column:
    """Add two columns, returning null only if both are null, like SQL `SUM`."""
    return coalesce(col(left) + col(right), left, right)


def model_family(models: DataFrame, model: str) -> DataFrame:
    """Return `model` and every model that extends it, each with its inheritance `distance`."""
    inheritance_edges = models.selectExpr(
        "explode(parents) AS source_id", "model_id AS target_id"
    )
    root = models.sparkSession.range(1, numPartitions=1).select(
        lit(model).alias("source_id")
    )
    return shortest_paths_from(root, inheritance_edges).selectExpr(
        "target_id AS model", "hops AS distance"
    )


def _expand_frontier(
    routes: DataFrame, edges: DataFrame, nearest: int | None
) -> DataFrame:
    """Extend the `fresh` routes, then mark as fresh only those the last hop found or shortened."""
    frontier = routes.filter("fresh").drop("fresh")
    visited = routes.filter("NOT fresh").drop("fresh")
    for _ in range(_STRIDE):
        visited = visited.union(frontier)
        frontier = _keep_nearest_sources(
            _keep_shortest_routes(_extend_routes(frontier, edges)), nearest
        )
    candidates = visited.selectExpr("*", "hops AS known").unionByName(
        frontier, allowMissingColumns=True
    )
    shortest_routes = candidates.groupBy(*ENDPOINT_COLUMNS).agg(
        F.min("hops").alias("hops"),
        expr("min(hops) IS DISTINCT FROM min(known) AS fresh"),
    )
    return _keep_nearest_sources(shortest_routes, nearest)


def _extend_routes(routes: DataFrame, onward: DataFrame) -> DataFrame:
    prefixes = routes.selectExpr("source_id", "target_id AS via", "hops AS hops_before")
    return (
        lookup(prefixes, onward.withColumnRenamed("source_id", "via"), ["via"])
        .filter("source_id <> target_id")
        .selectExpr(*ENDPOINT_COLUMNS, "hops_before + hops AS hops")
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy(*ENDPOINT_COLUMNS).agg(F.min("hops").alias("hops"))


def _keep_nearest_sources(routes: DataFrame, n: int | None) -> DataFrame:
    """Keep the `n` nearest sources per target, or all of them if `n` is None.

    Spark applies the limit in each task before the shuffle, so high-degree twins do not cause skew.
    """
    if n is None:
        return routes
    rank_sql = (
        "row_number() OVER (PARTITION BY target_id ORDER BY hops, source_id) AS place"
    )
    return routes.selectExpr("*", rank_sql).filter(f"place <= {n}").drop("place")
