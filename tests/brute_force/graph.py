from collections import Counter

from tests.brute_force.documents import group_by_key, drop_nulls, read, read_fields


def hop_distances(adjacency, start):
    """Return {node: shortest hop count} for every node reachable from `start` in one or more hops."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in adjacency.get(node, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def scan_relationships(data):
    for link in data.links:
        properties = read_fields(
            link.json, "/medium", "/share:double", "/since:timestamp"
        )
        yield *link.key, link.record_id, link.target, link.name, *properties


def join_related(data):
    for link in data.resolved("isPartOf"):
        source = data.twins[link.source]
        target = data.twins[link.target]
        yield *link.key, link.target, source.model, source.name, target.model, target.name


def select_twin_structs(data):
    for link in data.resolved("locatedIn"):
        device = data.twins[link.source]
        room = data.twins[link.target]
        updated_at = read(device.json, "/$metadata/name/lastUpdateTime", "timestamp")
        area = read(room.json, "/area", "double")
        yield *link.key, device.model, device.name, updated_at, room.id, room.model, room.name, area


def join_related_multi_hop(data):
    devices_by_room = group_by_key(
        (link.target, link.source) for link in data.resolved("locatedIn")
    )
    gateways_by_device = data.targets("reportsTo")
    matches = group_by_key(
        ((lease.source, gateway), (lease.target, device))
        for lease in data.resolved("leases")
        for device in devices_by_room.get(lease.target, ())
        for gateway in gateways_by_device.get(device, ())
    )
    for (tenant, gateway), pairs in matches.items():
        distinct_counts = [len(set(column)) for column in zip(*pairs)]
        yield tenant, gateway, *distinct_counts, read(
            data.twins[gateway].json, "/online", "boolean"
        )


def relationships_dangling(data):
    def normalize_id(raw_id):
        return raw_id.strip(" ").encode().lower()

    candidates_by_key = group_by_key(
        (normalize_id(twin_id), twin_id) for twin_id in data.twins
    )
    for link in data.links:
        missing_sides = [
            side
            for side in ("source", "target")
            if getattr(link, side) not in data.twins
        ]
        suggestion = None
        if "target" in missing_sides and link.target is not None:
            suggestion = min(
                candidates_by_key.get(normalize_id(link.target), []), default=None
            )
        if missing_sides:
            side = missing_sides[0] if len(missing_sides) == 1 else "both"
            yield *link.key, link.name, link.target, side, suggestion


def _neighbours(data):
    links = data.resolved()
    return group_by_key(
        pair for e in links for pair in ((e.source, e.target), (e.target, e.source))
    )


def twins_degree(data):
    out_degree = Counter(link.source for link in data.resolved())
    in_degree = Counter(link.target for link in data.resolved())
    neighbours = _neighbours(data)
    for twin in data.twins.values():
        neighbour_ids = set(neighbours.get(twin.id, ())) - {twin.id}
        yield twin.id, twin.model, out_degree[twin.id], in_degree[twin.id], len(
            neighbour_ids
        )


def graph_model_summary(data):
    groups = group_by_key(
        (
            (data.twins[link.source].model, link.name, data.twins[link.target].model),
            link,
        )
        for link in data.resolved()
    )
    for key, links in groups.items():
        out_degree = Counter(e.source for e in links)
        in_degree = Counter(e.target for e in links)
        max_degrees = max(out_degree.values()), max(in_degree.values())
        yield *key, len(links), len(out_degree), len(in_degree), *max_degrees


def graph_components(data):
    neighbours, visited = _neighbours(data), set()
    for root_id in sorted(data.twins):
        if root_id not in visited:
            component = {root_id, *hop_distances(neighbours, root_id)}
            visited |= component
            yield from ((twin_id, root_id, len(component)) for twin_id in component)


def hierarchy_closure(data):
    parents = data.targets("isPartOf")
    for twin_id in parents:
        for ancestor, hops in hop_distances(parents, twin_id).items():
            if ancestor != twin_id:
                yield twin_id, ancestor, hops, data.twins[ancestor].model


def hierarchy_rollup(data):
    parents = data.targets("isPartOf", "locatedIn")
    subtrees = group_by_key(
        (root_id, twin.json)
        for twin in data.twins.values()
        for root_id in {twin.id, *hop_distances(parents, twin.id)}
    )
    for twin_id, documents in subtrees.items():
        areas = drop_nulls(read(document, "/area", "double") for document in documents)
        n_offline = sum(
            read(document, "/online", "boolean") is False for document in documents
        )
        if len(documents) > 1:
            total_area = sum(areas) if areas else None
            yield twin_id, data.twins[twin_id].model, len(
                documents
            ), total_area, n_offline


def hierarchy_cycles(data):
    for name in ("isPartOf", "feeds"):
        adjacency = data.targets(name)
        reachable = {
            twin_id: hop_distances(adjacency, twin_id) for twin_id in adjacency
        }
        for twin_id in adjacency:
            if component := [
                node
                for node in reachable[twin_id]
                if twin_id in reachable.get(node, ())
            ]:
                yield name, twin_id, min(component), len(component)


def feeds_fault_impact(data):
    downstream = data.targets("feeds")
    upstream_faults = group_by_key(
        (twin_id, (hops, source.id))
        for source in data.twins.values()
        if read(source.json, "/state") == "fault"
        for twin_id, hops in hop_distances(downstream, source.id).items()
        if twin_id != source.id
    )
    for twin_id, faults in upstream_faults.items():
        yield twin_id, data.twins[twin_id].model, len(faults), *min(faults)
