"""Tests for graph algorithms on deep chains, long cycles, hubs and random graphs."""

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force.documents import group_by_key
from tests.brute_force.graph import hop_distances
from tests.compare import assert_same_rows
from twinframe.graph.components import (
    connected_components,
    strongly_connected_components,
)
from twinframe.graph.reach import transitive_closure
from twinframe.graph.totals import find_downstream_twins, roll_up
from twinframe.storage import new_folder, save_step


def ids(prefix, n):
    return [f"{prefix}{i:02}" for i in range(n)]


class SampleGraph:
    """A connected chain, ring and hub, plus a random subgraph, self-loop and isolated vertex."""

    def __init__(self, spark, depth, n_tangled):
        chain = ids("chain", depth)
        ring = ids("ring", depth)
        spokes = ids("spoke", 60)
        random_ids = ids("x", n_tangled)
        choice = random.Random(3).choice
        self.edges = [
            *pairwise(chain),
            *pairwise([*ring, ring[0]]),
            *[
                (chain[-1], ring[2]),
                (ring[1], "hub"),
                ("self", "self"),
                (chain[-3], chain[-1]),
            ],
            *(("hub", spoke) for spoke in spokes[:40]),
            *((spoke, "hub") for spoke in spokes[20:]),
            *((spoke, f"below {spoke}") for spoke in spokes[:10]),
            *(
                (choice(random_ids), choice(random_ids))
                for _ in range(n_tangled * 3 // 2)
            ),
        ]
        self.causes = [
            chain[0],
            ring[0],
            spokes[1],
            *spokes[38:42],
            "self",
            "alone",
            *random_ids[:4],
        ]
        self.ids = sorted(
            {"alone", *random_ids, *(vertex for edge in self.edges for vertex in edge)}
        )
        self.reached = {
            twin_id: hop_distances(group_by_key(self.edges), twin_id)
            for twin_id in self.ids
        }

        sources, targets = zip(*self.edges, *self.edges[::7])
        links = {
            "source_id": sources,
            "target_id": targets,
            "name": ["feeds"] * len(sources),
        }
        twins = {"twin_id": self.ids, "weight": range(len(self.ids))}
        self.links = save_step(spark.createDataFrame(pa.table(links)).coalesce(1))
        self.twins = save_step(spark.createDataFrame(pa.table(twins)).coalesce(1))


@pytest.fixture(scope="module")
def deep(spark):
    return SampleGraph(spark, depth=60, n_tangled=80)


@pytest.fixture(params=["deep", "shallow"])
def graph(request, spark, deep):
    return deep if request.param == "deep" else SampleGraph(spark, depth=4, n_tangled=8)


def test_transitive_closure_returns_all_shortest_distances(deep):
    expected = [
        (a, b, hops) for a in deep.ids for b, hops in deep.reached[a].items() if a != b
    ]
    assert_same_rows(transitive_closure(deep.links), expected)


def test_roll_up_counts_each_member_once(graph):
    weights_by_ancestor = group_by_key(
        (ancestor_id, weight)
        for weight, twin_id in enumerate(graph.ids)
        for ancestor_id in {twin_id, *graph.reached[twin_id]}
    )
    expected = [
        (ancestor_id, sum(weights))
        for ancestor_id, weights in weights_by_ancestor.items()
    ]
    assert_same_rows(roll_up(graph.twins, graph.links), expected)


def test_downstream_search_fully_traverses_chains_and_cycles(graph):
    paths_by_target = group_by_key(
        (b, (hops, a))
        for a in graph.causes
        for b, hops in graph.reached[a].items()
        if a != b
    )
    causes_df = graph.twins.filter(graph.twins.twin_id.isin(graph.causes))
    expected = [
        (twin_id, len(paths), *min(paths)) for twin_id, paths in paths_by_target.items()
    ]
    assert_same_rows(find_downstream_twins(causes_df, graph.links), expected)


def test_downstream_search_bounds_intermediate_rows_on_deep_and_wide_graphs(spark):
    n = 2_000
    ring, chain, upstream, downstream = (
        ids(prefix, n) for prefix in ("ring", "chain", "above", "below")
    )
    edges = [*pairwise([*ring, ring[0]]), *pairwise(chain)]
    for hub in ("hub", "spare hub"):
        edges += [(twin_id, hub) for twin_id in upstream] + [
            (hub, twin_id) for twin_id in downstream
        ]
    links_df = spark.createDataFrame(
        pa.table([*map(list, zip(*edges))], ["source_id", "target_id"])
    )
    causes_df = links_df.selectExpr(
        "explode(array(source_id, target_id)) AS twin_id"
    ).distinct()
    scratch_dir = Path(urlsplit(new_folder(spark, "probe")).path).parent
    existing_files = set(scratch_dir.glob("*/*.parquet"))

    expected = [
        *((twin_id, n - 1) for twin_id in ring),
        *((twin_id, position) for position, twin_id in enumerate(chain) if position),
        *((twin_id, n + 2) for twin_id in downstream),
        *[("hub", n), ("spare hub", n)],
    ]
    assert_same_rows(
        find_downstream_twins(causes_df, links_df).select("twin_id", "n_causes"),
        expected,
    )
    new_files = set(scratch_dir.glob("*/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 30 * len(edges)


def test_connected_components_ignore_edge_direction(deep):
    neighbours = group_by_key([*deep.edges, *(edge[::-1] for edge in deep.edges)])
    components = {
        twin_id: {twin_id, *hop_distances(neighbours, twin_id)} for twin_id in deep.ids
    }
    expected = [
        (twin_id, min(members), len(members)) for twin_id, members in components.items()
    ]
    assert_same_rows(connected_components(deep.twins, deep.links), expected)


def test_strongly_connected_components_exclude_vertices_outside_cycles(deep):
    components = {
        a: [b for b in deep.reached[a] if a in deep.reached[b]] for a in deep.ids
    }
    expected = [
        ("feeds", a, min(members), len(members))
        for a, members in components.items()
        if members
    ]
    assert_same_rows(strongly_connected_components(deep.links), expected)


def test_handles_graph_without_edges(deep):
    empty_df = deep.links.filter("false")
    assert (
        transitive_closure(empty_df).isEmpty()
        and strongly_connected_components(empty_df).isEmpty()
    )
    assert find_downstream_twins(deep.twins, empty_df).isEmpty()
    assert_same_rows(
        connected_components(deep.twins, empty_df), [(a, a, 1) for a in deep.ids]
    )
