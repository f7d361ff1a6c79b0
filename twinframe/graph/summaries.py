"""Summary counts over resolved links.

Each summary is a chain of aggregations, so high-degree twins are pre-aggregated map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from twinframe.graph.links import filter_links_by_name
from twinframe.operators.keyed import lookup, set_digest
from twinframe.storage import checkpoint


def degrees(twins: DataFrame, links: DataFrame) -> DataFrame:
    """Add each twin's out-degree (`n_out`), in-degree (`n_in`) and `n_neighbours`.

    `n_neighbours` counts distinct adjacent twins, excluding the twin itself.
    """
    endpoints = links.selectExpr(
        "stack(2, source_id, target_id, 1, 0, target_id, source_id, 0, 1)"
        " AS (twin_id, other_id, n_out, n_in)"
    )
    degree_sums = [F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in")]
    counts = (
        endpoints.groupBy("twin_id", "other_id")
        .agg(*degree_sums)
        .groupBy("twin_id")
        .agg(*degree_sums, expr("count_if(other_id <> twin_id) AS n_neighbours"))
    )
    return twins.join(counts, "twin_id", "left").fillna(
        0, ["n_out", "n_in", "n_neighbours"]
    )


def model_summary(joined_links: DataFrame) -> DataFrame:
    """Aggregate the output of `join_endpoints` by source model, link name and target model."""
    group_keys = ["source_model", "name", "target_model"]
    endpoints = joined_links.selectExpr(
        "source.model AS source_model",
        "name",
        "target.model AS target_model",
        "explode(map(true, source_id, false, target_id)) AS (is_source, twin_id)",
    )
    return (
        endpoints.groupBy(*group_keys, "is_source", "twin_id")
        .count()
        .groupBy(*group_keys)
        .agg(
            expr("sum(count) FILTER (WHERE is_source) AS n_links"),
            expr("count_if(is_source) AS n_sources"),
            expr("count_if(NOT is_source) AS n_targets"),
            expr("max(count) FILTER (WHERE is_source) AS max_per_source"),
            expr("max(count) FILTER (WHERE NOT is_source) AS max_per_target"),
        )
    )


def tenant_gateways(links: DataFrame) -> DataFrame:
    """Count the distinct leased rooms and devices that each gateway serves for each tenant.

    A naive three-way join would pair every tenant of a room with every device in it. To avoid this
    fan-out, devices located in the same set of rooms are pre-aggregated per gateway and joined as
    one batch. Each batch is counted once, regardless of how many of its rooms a tenant leases.
    """
    edges = filter_links_by_name(links, "leases", "locatedIn", "reportsTo").select(
        "name", "source_id", "target_id"
    )
    edges = checkpoint(edges.distinct())

    def get_edges(name: str, source: str, target: str) -> DataFrame:
        return filter_links_by_name(edges, name).selectExpr(
            f"source_id AS {source}", f"target_id AS {target}"
        )

    device_rooms = get_edges("locatedIn", "device_id", "room_id")
    batch_keys = device_rooms.groupBy("device_id").agg(
        set_digest("room_id").alias("batch")
    )
    gateways = lookup(
        get_edges("reportsTo", "device_id", "gateway_id"), batch_keys, ["device_id"]
    )
    devices = lookup(device_rooms, gateways, ["device_id"])
    batch_counts = devices.groupBy("room_id", "gateway_id", "batch").count()
    tenant_batches = lookup(
        get_edges("leases", "tenant_id", "room_id"), batch_counts, ["room_id"]
    )
    item_counts = tenant_batches.selectExpr(
        "tenant_id",
        "gateway_id",
        """inline(array(struct(room_id AS item, 1L AS n_rooms, 0L AS n_devices),
                        struct(batch AS item, 0L AS n_rooms, count AS n_devices)))""",
    )
    return (
        item_counts.distinct()
        .groupBy("tenant_id", "gateway_id")
        .agg(F.sum("n_rooms").alias("n_rooms"), F.sum("n_devices").alias("n_devices"))
    )
