"""Graph jobs over twins and the links between them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinframe.functions import boolean_at, double_at, string_at, timestamp_at
from twinframe.graph import components, reach, summaries, totals
from twinframe.graph.links import (
    LINK_KEY,
    find_dangling_links,
    get_latest_links,
    filter_links_by_name,
    join_endpoints,
    resolved,
)
from twinframe.operators.keyed import lookup
from twinframe.operators.twins import MODEL_PATH, get_latest_twins
from twinframe.plans.typed import typed_pairs
from twinframe.sources.landing import read_table
from twinframe.storage import checkpoint

_PLACED_TWIN_COLUMNS = """
    `$dtId` STRING, name STRING, area DOUBLE,
    `$metadata` STRUCT<`$model` STRING, name STRUCT<lastUpdateTime TIMESTAMP>>
"""


def scan_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table from the latest links, with their endpoints, name and properties.

    Links are not validated against the twins, so the result includes dangling links, self-loops
    and parallel links.
    """
    properties = {
        "medium": string_at("/medium"),
        "share": double_at("/share"),
        "since": timestamp_at("/since"),
    }
    links = _read_links(spark, data_dir, **properties)
    return links.select(*LINK_KEY, "record_id", "target_id", "name", *properties)


def join_related(
    spark: SparkSession, data_dir: str, relationship: str = "isPartOf"
) -> DataFrame:
    """Join the links of one relationship to their source and target twins.

    Returns one row per link with the model and name of both twins. Links with an unknown endpoint
    are dropped; `relationships_dangling` lists them.
    """
    twins = _read_twins(
        spark, data_dir, model=string_at(MODEL_PATH), name=string_at("/name")
    )
    return join_endpoints(
        twins, filter_links_by_name(_read_links(spark, data_dir), relationship), twins
    ).selectExpr(
        *LINK_KEY,
        "target_id",
        "source.model AS source_model",
        "source.name AS source_name",
        "target.model AS target_model",
        "target.name AS target_name",
    )


def select_twin_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each device with its room, selecting fields from the typed struct of each twin.

    `typed_pairs` keeps each twin in a separate struct, so shared field names such as `name` do not
    collide.
    """
    pairs = typed_pairs(
        spark, data_dir, "locatedIn", ("dt", "room"), _PLACED_TWIN_COLUMNS
    )
    return pairs.selectExpr(
        "source_id AS twin_id",
        "relationship_id",
        "dt.`$metadata`.`$model` AS dt_model",
        "dt.name AS dt_name",
        "dt.`$metadata`.name.lastUpdateTime AS dt_name_updated",
        "room.`$dtId` AS room_id",
        "room.`$metadata`.`$model` AS room_model",
        "room.name AS room_name",
        "room.area AS room_area",
    )


def join_related_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tenants to the gateways they depend on through the devices in their leased rooms.

    Returns one row per tenant and gateway with room and device counts and the gateway's online
    status. Use it to find which tenants to notify of an outage.
    """
    twins = _read_twins(spark, data_dir, online=boolean_at("/online"))
    pairs = summaries.tenant_gateways(resolved(_read_links(spark, data_dir), twins))
    gateways = twins.selectExpr("twin_id AS gateway_id", "online AS gateway_online")
    return lookup(pairs, gateways, ["gateway_id"]).select(
        *pairs.columns, "gateway_online"
    )


def relationships_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest links whose source or target matches no twin, so they can be repaired.

    If an unknown target differs from an existing id only by case or surrounding spaces, that id is
    returned as `suggested_target`.
    """
    return find_dangling_links(
        _read_links(spark, data_dir), _read_twins(spark, data_dir)
    )


def twins_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree, in-degree and neighbour count of each latest twin.

    High degrees identify hubs that cause join skew. Zero degrees identify isolated twins that no
    traversal can reach.
    """
    twins = _read_twins(spark, data_dir, model=string_at(MODEL_PATH))
    return summaries.degrees(twins, resolved(_read_links(spark, data_dir), twins))


def graph_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the graph to one row per source model, link name and target model.

    The link and twin counts and the maximum links per source or target show each relationship's
    cardinality: one-to-one, one-to-many or many-to-many.
    """
    twins = _read_twins(spark, data_dir, model=string_at(MODEL_PATH))
    return summaries.model_summary(
        join_endpoints(twins, _read_links(spark, data_dir), twins)
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each latest twin to its connected component.

    Each component is identified by its minimum twin id and reported with its size. A healthy graph
    is one large component, so small ones indicate missing links.
    """
    twins = _read_twins(spark, data_dir)
    return components.connected_components(
        twins, resolved(_read_links(spark, data_dir), twins)
    )


def hierarchy_closure(
    spark: SparkSession, data_dir: str, relationship: str = "isPartOf"
) -> DataFrame:
    """Compute a relationship's transitive closure: each twin and ancestor with their hop count.

    The closure table turns a recursive query such as "everything in this building" into a filter.
    Multiple parents and cycles are supported.
    """
    twins = _read_twins(spark, data_dir, model=string_at(MODEL_PATH))
    closure = reach.transitive_closure(
        resolved(
            filter_links_by_name(_read_links(spark, data_dir), relationship), twins
        )
    )
    ancestors = twins.withColumnRenamed("twin_id", "target_id")
    return lookup(closure, ancestors, ["target_id"]).selectExpr(
        "source_id AS twin_id",
        "target_id AS ancestor_id",
        "hops",
        "model AS ancestor_model",
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member count, floor area and offline device count for each twin with descendants.

    Members are the twin itself and its `isPartOf` or `locatedIn` descendants at any depth, each
    counted once.
    """
    twins = _read_twins(
        spark,
        data_dir,
        model=string_at(MODEL_PATH),
        n_members=lit(1),
        total_area=double_at("/area"),
        n_offline=boolean_at("/online").eqNullSafe(False).cast("int"),
    )
    links = resolved(
        filter_links_by_name(_read_links(spark, data_dir), "isPartOf", "locatedIn"),
        twins,
    )
    rollups = totals.roll_up(twins.drop("model"), links).filter("n_members > 1")
    return twins.select("twin_id", "model").join(rollups, "twin_id")


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cycles in `isPartOf` links and in `feeds` links, which usually indicate input errors.

    Returns one row per link name and twin in a cycle, with the id and size of its strongly
    connected component.
    """
    links = filter_links_by_name(_read_links(spark, data_dir), "isPartOf", "feeds")
    return components.strongly_connected_components(
        resolved(links, _read_twins(spark, data_dir))
    )


def feeds_fault_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all twins downstream of a twin in the `fault` state, following `feeds` links.

    Each row has the number of upstream faults and the nearest one, as a starting point for
    troubleshooting.
    """
    is_faulty = string_at("/state") == "fault"
    twins = _read_twins(spark, data_dir, model=string_at(MODEL_PATH), faulty=is_faulty)
    feed_links = resolved(
        filter_links_by_name(_read_links(spark, data_dir), "feeds"), twins
    )
    return twins.join(
        totals.find_downstream_twins(twins.filter("faulty"), feed_links), "twin_id"
    ).selectExpr(
        "twin_id",
        "model",
        "n_causes AS n_faults",
        "hops",
        "nearest_cause AS nearest_fault",
    )


def _read_twins(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    """Read a narrow vertex table, checkpointed because it is joined to both link endpoints."""
    latest_twins = get_latest_twins(
        read_table(spark, data_dir, "twin_records"), **columns
    )
    return checkpoint(latest_twins.select("twin_id", *columns))


def _read_links(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return get_latest_links(
        read_table(spark, data_dir, "relationship_records"), **columns
    )
