"""Build the edge table and join twins to its endpoints.

A link is *resolved* if both of its endpoints are known twins. Links can be heavily skewed toward
a few twins, so every join from links to twins uses `lookup`.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, translate, trim
from pyspark.sql.types import StructType

from twinframe.functions import string_at
from twinframe.functions.strict import DOCUMENT
from twinframe.operators.conform import conform, build_typed_columns
from twinframe.operators.documents import extract_columns
from twinframe.operators.inference import (
    collect_type_counts,
    infer_schemas,
    schema_from_type_counts,
    type_census,
)
from twinframe.operators.keyed import lookup, newest
from twinframe.operators.schemas import as_schema
from twinframe.operators.twins import EXPORT_ORDER
from twinframe.storage import checkpoint

# A relationship id is only unique within its source.
LINK_KEY = ["source_id", "relationship_id"]

# JSON Pointers to the endpoints, id and name in a link document.
LINK_PATHS = {
    "source_id": "/$sourceId",
    "relationship_id": "/$relationshipId",
    "target_id": "/$targetId",
    "name": "/$relationshipName",
}


def parse_links(records: DataFrame, **columns: Column) -> DataFrame:
    """Parse each link record into an edge. `columns` extend or override those in `LINK_PATHS`."""
    defaults = {name: string_at(path) for name, path in LINK_PATHS.items()}
    return extract_columns(records, **(defaults | columns))


def get_latest_links(records: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest record for each link, parsed as an edge."""
    return newest(
        parse_links(records, **columns).dropna(subset=LINK_KEY), LINK_KEY, EXPORT_ORDER
    )


def filter_links_by_name(links: DataFrame, *names: str) -> DataFrame:
    """Return the links whose name exactly matches one of `names`."""
    return links.filter(col("name").isin(*names))


def resolved(links: DataFrame, twins: DataFrame) -> DataFrame:
    """Return the links whose endpoints are both in `twins`."""
    for endpoint in ("source_id", "target_id"):
        links = lookup(
            links, twins.selectExpr(f"twin_id AS {endpoint}"), [endpoint], "left_semi"
        )
    return links


def join_endpoints(
    sources: DataFrame,
    links: DataFrame,
    targets: DataFrame,
    aliases: Sequence[str] = ("source", "target"),
) -> DataFrame:
    """Return one row per link from a twin in `sources` to a twin in `targets`.

    Each twin's columns are nested in a struct under its alias to avoid column name collisions.
    """
    for endpoint, twins, alias in zip(
        ("source_id", "target_id"), (sources, targets), aliases
    ):
        endpoint_twins = twins.select(
            col("twin_id").alias(endpoint), struct("*").alias(alias)
        )
        links = lookup(links, endpoint_twins, [endpoint])
    return links


def join_typed_endpoints(
    twins: DataFrame,
    links: DataFrame,
    aliases: Sequence[str] = ("source", "target"),
    declared_schema: StructType | str | None = None,
) -> DataFrame:
    """Join twins to links like `join_endpoints`, with each full twin document as a typed struct.

    Each alias's schema is inferred from the twins at that endpoint and extends `declared_schema`,
    so callers can rely on the declared names and types. A twin is converted once per endpoint,
    regardless of how many links it has. `links` is read twice, so it should be materialized.
    """
    base_schema = as_schema(declared_schema or StructType())
    endpoints = links.selectExpr(
        "explode(map('source_id', source_id, 'target_id', target_id))"
    )
    linked_twins = checkpoint(
        twins.join(endpoints.toDF("end", "twin_id").distinct(), "twin_id")
    )
    schemas = infer_schemas(linked_twins, "end", ["record_id"], base_schema)
    for endpoint, alias in zip(("source_id", "target_id"), aliases):
        twin_struct = struct(
            *build_typed_columns(schemas.get(endpoint, base_schema))
        ).alias(alias)
        endpoint_twins = linked_twins.filter(col("end") == endpoint).select(
            col("twin_id").alias(endpoint), twin_struct
        )
        links = lookup(links, endpoint_twins, [endpoint])
    return links


def get_typed_sources(twins: DataFrame, links: DataFrame) -> DataFrame:
    """Return `twin_id`, `relationship_id` and typed source columns per link from a known twin.

    The schema is inferred from these source twins only and includes the fields of all their models.
    """
    keys = ["twin_id", "relationship_id"]
    sources = links.select(*LINK_KEY).toDF(*keys)
    records = checkpoint(
        lookup(sources, twins.select("twin_id", DOCUMENT), ["twin_id"])
    )
    type_counts = collect_type_counts(type_census(records, order=["twin_id"]))
    return conform(
        records, schema_from_type_counts(type_counts, reserved=keys), keep=keys
    )


def find_dangling_links(links: DataFrame, twins: DataFrame) -> DataFrame:
    """Return the links with a `missing_end`, suggesting a likely match for unknown targets.

    The suggestion is the minimum twin id that equals the target, ignoring surrounding spaces and
    ASCII case.
    """
    for endpoint in ("source", "target"):
        known_ids = twins.selectExpr(
            f"twin_id AS {endpoint}_id", f"true AS has_{endpoint}"
        )
        links = lookup(links, known_ids, [f"{endpoint}_id"], "left")
    dangling = links.filter("has_source IS NULL OR has_target IS NULL").withColumn(
        "spelling", _normalize_id("target_id")
    )
    candidates = twins.groupBy(_normalize_id("twin_id").alias("spelling")).agg(
        F.min("twin_id").alias("lookalike")
    )
    return lookup(dangling, candidates, ["spelling"], "left").selectExpr(
        *LINK_KEY,
        "name",
        "target_id",
        "CASE WHEN has_target THEN 'source' WHEN has_source THEN 'target' ELSE 'both' END"
        " AS missing_end",
        "CASE WHEN has_target IS NULL THEN lookalike END AS suggested_target",
    )


def _normalize_id(column: str) -> Column:
    return translate(trim(column), ascii_uppercase, ascii_lowercase)
