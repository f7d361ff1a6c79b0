"""Totals over each twin's upstream twins, counting each once regardless of the number of paths.

Materializing the transitive closure would be quadratic along chains, around hubs and within cycles.
Instead, each strongly connected component is first collapsed into one vertex. Then all *chains*
(paths of twins with at most one incoming and one outgoing link) are repeatedly replaced by a single
edge until none remain. This is tree contraction (Miller and Reif, 1985), which reduces any tree in
a logarithmic number of steps. Paths are only computed for the remaining core.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from twinframe.graph.components import strongly_connected_components
from twinframe.graph.reach import (
    ENDPOINT_COLUMNS,
    compress_chains,
    null_safe_add,
    shortest_paths_from,
    simple_edges,
)
from twinframe.operators.keyed import lookup, set_digest
from twinframe.storage import save_step


def roll_up(twins: DataFrame, links: DataFrame) -> DataFrame:
    """Sum every column of `twins` except `twin_id` over each twin and all its upstream twins."""
    columns = twins.drop("twin_id").columns
    edges = save_step(simple_edges(links))
    components = strongly_connected_components(edges.withColumn("name", lit("")))
    cycles = save_step(components.select("twin_id", "group_id"))
    for key in ENDPOINT_COLUMNS:
        edges = (
            _with_group_id(edges, cycles, key)
            .drop(key)
            .withColumnRenamed("group_id", key)
        )
    members = _with_group_id(twins, cycles)
    totals = _sum_acyclic(
        members.selectExpr("group_id AS twin_id", *columns), edges, columns
    )
    group_sums = totals.withColumnRenamed("twin_id", "group_id")
    return lookup(members.select("twin_id", "group_id"), group_sums, ["group_id"]).drop(
        "group_id"
    )


def find_downstream_twins(causes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_causes`, `hops` and `nearest_cause` per twin reachable from another in `causes`.

    The search keeps only the two nearest causes per twin, since one may be the twin itself. Causes
    are then counted with a roll-up over the reached twins.
    """
    edges = save_step(simple_edges(links))
    paths = shortest_paths_from(
        causes.selectExpr("twin_id AS source_id"), edges, nearest=2
    )
    reached = save_step(
        paths.groupBy(col("target_id").alias("twin_id")).agg(
            expr("count_if(hops = 0) AS own"),
            expr(
                "min(struct(hops, source_id AS nearest_cause)) FILTER (WHERE hops > 0) AS best"
            ),
        )
    )
    subgraph = lookup(
        edges, reached.selectExpr("twin_id AS source_id"), ["source_id"], "left_semi"
    )
    counts = roll_up(reached.selectExpr("twin_id", "nullif(own, 0) AS n_all"), subgraph)
    downstream = reached.filter("best IS NOT NULL").join(counts, "twin_id")
    return downstream.selectExpr("twin_id", "n_all - own AS n_causes", "best.*")


def _sum_acyclic(
    weights: DataFrame, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Contract the DAG, compute totals for its core, then expand the chains in reverse order."""
    contracted_chains = []
    while True:
        edges = save_step(simple_edges(edges))
        twins = save_step(_with_neighbours(weights, edges, columns))
        weights = twins.filter("NOT in_run").select("twin_id", *columns)
        if twins.filter("in_run").isEmpty():
            break
        # For each twin in a chain, find the chain's predecessor and the cumulative sum so far.
        chains = compress_chains(twins.filter("in_run").drop("in_run"), sums=columns)
        contracted_chains.append(chains)
        # Propagate the sum at each chain's tail to the chain's successor.
        tails = lookup(
            chains, weights.selectExpr("twin_id AS fed"), ["fed"], "left_semi"
        )
        for key in ENDPOINT_COLUMNS:
            edges = lookup(
                edges, weights.selectExpr(f"twin_id AS {key}"), [key], "left_semi"
            )
        edges = edges.select(*ENDPOINT_COLUMNS).union(tails.select("feeder", "fed"))
        weights = weights.union(tails.select("fed", *columns))

    totals = [save_step(_sum_core(weights, edges, columns))]
    for chains in reversed(contracted_chains):
        resolved = reduce(DataFrame.union, totals)
        upstream = resolved.select(
            col("twin_id").alias("feeder"), struct(*columns).alias("before")
        )
        sums = (null_safe_add(name, f"before.{name}").alias(name) for name in columns)
        totals.append(
            save_step(
                lookup(chains, upstream, ["feeder"], "left").select("twin_id", *sums)
            )
        )
    return reduce(DataFrame.union, totals)


def _with_neighbours(
    weights: DataFrame, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the weights per twin and flag chain members with `in_run`.

    For chain members, `feeder` is the predecessor and `fed` is the successor.
    """
    neighbours = edges.selectExpr(
        "stack(2, target_id, source_id, NULL, source_id, NULL, target_id) AS (twin_id, feeder, fed)"
    )
    return (
        weights.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("twin_id")
        .agg(
            *_sums(columns),
            expr("greatest(count(feeder), count(fed)) = 1 AS in_run"),
            F.min("feeder").alias("feeder"),
            F.min("fed").alias("fed"),
        )
    )


def _sum_core(
    weights: DataFrame, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Propagate weights to all reachable twins, pre-aggregating sources with the same targets."""
    if edges.isEmpty():
        return weights
    target_sets = edges.groupBy("source_id").agg(
        set_digest("target_id").alias("targets")
    )
    sources = save_step(
        target_sets.join(
            weights.dropna("all", subset=list(columns)), expr("source_id = twin_id")
        )
        .groupBy("targets")
        .agg(F.min("source_id").alias("source_id"), *_sums(columns))
    )
    propagated = lookup(
        shortest_paths_from(sources, edges).filter("hops > 0"), sources, ["source_id"]
    )
    contributions = weights.union(propagated.select("target_id", *columns))
    return contributions.groupBy("twin_id").agg(*_sums(columns))


def _with_group_id(
    df: DataFrame, cycles: DataFrame, column: str = "twin_id"
) -> DataFrame:
    """Add the `group_id` of the twin in `column`, defaulting to its own id if it is in no cycle."""
    joined = lookup(df, cycles.withColumnRenamed("twin_id", column), [column], "left")
    return joined.withColumn("group_id", coalesce("group_id", column))


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
