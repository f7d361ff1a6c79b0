"""Connected and strongly connected components, computed without enumerating vertex pairs.

Both algorithms propagate the minimum *label* along *arcs*: rows that pair a twin with a `sender`
it receives labels from. Every twin also has a self-loop. A label is a (hash, id) struct ordered by
hash first, so ids that increase along a chain, as real ones do, do not slow convergence.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from twinframe.graph.reach import ENDPOINT_COLUMNS, compress_chains
from twinframe.operators.keyed import lookup
from twinframe.storage import checkpoint, save_step

# Number of label propagation joins between checkpoints.
_STRIDE = 3

# Cycle detection treats each link name and direction as a separate graph.
_LAYER_KEYS = ["name", "forward"]


def connected_components(twins: DataFrame, links: DataFrame) -> DataFrame:
    """Return each twin's `component_id` and `component_size`, ignoring link direction.

    The component id is the minimum twin id in the component. Each iteration contracts every twin
    into the minimum label in its neighborhood, which shrinks the graph by a constant
    factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    merges are then composed in reverse, from the smallest graph back to the original.
    """
    merges = []
    arcs = save_step(_undirected_arcs(links))
    while not arcs.isEmpty():
        labels = _propagate_labels(
            _initialize_labels(arcs, [], seed=len(merges)), arcs, []
        )
        merge = save_step(labels.selectExpr("twin_id", "label.id AS leader"))
        merges.append(merge)
        contracted = arcs.filter("twin_id < sender")
        for old_endpoint, new_endpoint in zip(("twin_id", "sender"), ENDPOINT_COLUMNS):
            contracted = lookup(
                contracted, merge.toDF(old_endpoint, new_endpoint), [old_endpoint]
            )
        arcs = save_step(_undirected_arcs(contracted))
    identity_mapping = twins.selectExpr("twin_id", "twin_id AS leader")
    members = reduce(_compose_merges, [*reversed(merges), identity_mapping])
    return _with_group_stats(members, ["leader"]).selectExpr(
        "twin_id", "group_id AS component_id", "group_size AS component_size"
    )


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return the twins on a cycle of links with the same `name`, with `group_id` and `group_size`.

    A group is a maximal set of mutually reachable twins. Each twin is assigned its minimum
    downstream and upstream labels; twins whose two labels match form that label's group. A link
    whose endpoints differ in either label is not on a cycle, so the next iteration drops it.
    """
    links = save_step(links.select("name", *ENDPOINT_COLUMNS).distinct())
    assignments = [
        links.filter("source_id = target_id").selectExpr(
            "name", "source_id AS twin_id", "string(NULL) AS leader"
        )
    ]
    edges = links.filter("source_id <> target_id")
    arcs = save_step(_layered_arcs(_prune_trees(_prune_dead_ends(edges))))
    while not arcs.isEmpty():
        labels = _min_reachable_labels(arcs, seed=len(assignments))
        assignments.append(
            labels.filter("ahead = behind").select("name", "twin_id", "ahead")
        )
        unassigned = labels.filter("ahead <> behind")
        source_labels, target_labels = (
            unassigned.withColumnRenamed("twin_id", endpoint)
            for endpoint in ENDPOINT_COLUMNS
        )
        edges = arcs.filter("forward AND twin_id <> sender").selectExpr(
            "name", "sender AS source_id", "twin_id AS target_id"
        )
        edges = lookup(edges, source_labels, ["name", "source_id"])
        edges = lookup(
            edges, target_labels, ["name", "target_id", "ahead", "behind"], "left_semi"
        )
        arcs = save_step(_layered_arcs(_prune_trees(_prune_dead_ends(edges))))
    members = (
        reduce(DataFrame.union, assignments)
        .groupBy("name", "twin_id")
        .agg(
            expr("coalesce(max(leader), twin_id) AS leader"),
            expr("some(leader IS NULL) AS self_linked"),
        )
    )
    groups = _with_group_stats(members, ["name", "leader"]).filter(
        "self_linked OR group_size > 1"
    )
    return groups.select("name", "twin_id", "group_id", "group_size")


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge.

    This removes most of the edges in a hierarchy.
    """
    remaining_edges = edges
    for endpoint, other_endpoint in (ENDPOINT_COLUMNS, reversed(ENDPOINT_COLUMNS)):
        connected_ids = edges.selectExpr(
            "name", f"{other_endpoint} AS {endpoint}"
        ).distinct()
        remaining_edges = lookup(
            remaining_edges, connected_ids, ["name", endpoint], "left_semi"
        )
    return remaining_edges


def _prune_trees(edges: DataFrame) -> DataFrame:
    """Drop edges from twins whose only incoming path leads back to a root, at any depth."""
    edges = save_step(edges)
    if edges.isEmpty():
        return edges
    endpoints = edges.selectExpr(
        "name", "stack(2, target_id, source_id, source_id, NULL) AS (twin_id, feeder)"
    )
    predecessors = endpoints.groupBy("name", "twin_id").agg(
        F.min("feeder").alias("feeder"), count("feeder").alias("n_feeders")
    )
    chains = compress_chains(predecessors.filter("n_feeders <= 1"), within=["name"])
    rooted = chains.filter("feeder IS NULL").selectExpr("name", "twin_id AS source_id")
    return lookup(edges, rooted, ["source_id", "name"], "left_anti")


def _min_reachable_labels(arcs: DataFrame, seed: int) -> DataFrame:
    labels = save_step(
        _propagate_labels(
            _initialize_labels(arcs, _LAYER_KEYS, seed), arcs, _LAYER_KEYS
        )
    )
    while not labels.filter("changed").isEmpty():
        # Pointer jumping: an arc from its label's owner lets a twin skip increasingly long paths.
        shortcuts = labels.selectExpr(*_LAYER_KEYS, "twin_id", "label.id AS sender")
        labels = save_step(
            _propagate_labels(labels, arcs.unionByName(shortcuts), _LAYER_KEYS)
        )
    return labels.groupBy("name", "twin_id").agg(
        expr("max(label.id) FILTER (WHERE NOT forward) AS ahead"),
        expr("max(label.id) FILTER (WHERE forward) AS behind"),
    )


def _undirected_arcs(edges: DataFrame) -> DataFrame:
    endpoints_sql = "explode(array(source_id, target_id))"
    receivers = edges.filter("source_id <> target_id").selectExpr(
        *ENDPOINT_COLUMNS, f"{endpoints_sql} AS twin_id"
    )
    return receivers.selectExpr("twin_id", f"{endpoints_sql} AS sender").distinct()


def _layered_arcs(edges: DataFrame) -> DataFrame:
    senders_sql = "array(twin_id, if(forward, source_id, target_id))"
    return (
        edges.selectExpr(
            "name", *ENDPOINT_COLUMNS, "explode(array(true, false)) AS forward"
        )
        .selectExpr("*", "explode(array(source_id, target_id)) AS twin_id")
        .selectExpr(*_LAYER_KEYS, "twin_id", f"explode({senders_sql}) AS sender")
        .distinct()
    )


def _initialize_labels(
    arcs: DataFrame, layer_keys: Sequence[str], seed: int
) -> DataFrame:
    label_sql = f"struct(xxhash64({seed}, sender) AS hash, sender AS id) AS label"
    return _aggregate_min_labels(arcs.selectExpr("*", label_sql), layer_keys)


def _propagate_labels(
    labels: DataFrame, arcs: DataFrame, layer_keys: Sequence[str]
) -> DataFrame:
    for _ in range(_STRIDE):
        senders = labels.selectExpr(*layer_keys, "twin_id AS sender", "label")
        labels = _aggregate_min_labels(
            lookup(arcs, senders, [*layer_keys, "sender"]), layer_keys
        )
    return labels


def _aggregate_min_labels(messages: DataFrame, layer_keys: Sequence[str]) -> DataFrame:
    return messages.groupBy(*layer_keys, "twin_id").agg(
        expr("min(label) AS label"),
        expr("min(label) < min(label) FILTER (WHERE sender = twin_id) AS changed"),
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each twin in `earlier` to its final leader by resolving its leader through `later`."""
    joined = lookup(earlier, later.toDF("leader", "final_leader"), ["leader"], "left")
    return joined.selectExpr("twin_id", "coalesce(final_leader, leader) AS leader")


def _with_group_stats(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    members = checkpoint(members)
    group_stats = members.groupBy(*keys).agg(
        F.min("twin_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, group_stats, keys)
