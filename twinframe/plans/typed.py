"""Jobs that return typed tables directly, using an inferred or explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from twinframe.graph.links import (
    LINK_KEY,
    get_latest_links,
    filter_links_by_name,
    join_typed_endpoints,
    get_typed_sources,
)
from twinframe.operators.conform import conform
from twinframe.operators.documents import parse_documents
from twinframe.operators.inference import (
    DEFAULT_SAMPLE_SIZE,
    UnsupportedPolicy,
    infer_schema,
)
from twinframe.operators.twins import get_latest_twin_documents, get_twins_by_ids
from twinframe.sources.landing import read_table
from twinframe.sources.reader import read
from twinframe.storage import StoredTable, checkpoint


def typed_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    schema: StructType | str | None = None,
    sample: int | None = DEFAULT_SAMPLE_SIZE,
    unsupported: UnsupportedPolicy = "skip",
    left_out_dir: str | None = None,
) -> DataFrame:
    """Load records from a dataset's complete scans, optionally saving the IDs of excluded scans."""
    reader = read(spark).landed(data_dir, dataset).schema(schema)
    result = reader.options(
        limit="all" if sample is None else sample, unsupported=unsupported
    ).open()
    if left_out_dir:
        StoredTable(spark, left_out_dir).replace(result.left_out)
    return result.records


def typed_records(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    """Apply a schema to a table of raw records, returning one row per input row."""
    return conform(
        parse_documents(read_table(spark, data_dir, table)), schema, keep=["record_id"]
    )


def typed_twins(
    spark: SparkSession, data_dir: str, schema: StructType | str | None = None
) -> DataFrame:
    """Return the latest twins of all models with one column per key, null where it is missing."""
    twins = get_latest_twin_documents(read_table(spark, data_dir, "twin_records"))
    if schema is None:
        twins = checkpoint(twins)
        schema = infer_schema(twins, sample=None, reserved=["twin_id"])
    return conform(twins, schema, keep=["twin_id"])


def typed_parts(
    spark: SparkSession, data_dir: str, target_id: str, relationship: str = "isPartOf"
) -> DataFrame:
    """Load the twins linked to `target_id`, inferring the schema from those twins only."""
    records = read_table(spark, data_dir, "twin_records")
    links = _read_links_by_name(spark, data_dir, relationship)
    target_exists = not get_twins_by_ids(records, [target_id]).isEmpty()
    inbound_links = checkpoint(
        links.filter((col("target_id") == target_id) & target_exists)
    )
    source_ids = inbound_links.selectExpr("source_id AS twin_id")
    return get_typed_sources(
        get_latest_twin_documents(records, source_ids), inbound_links
    )


def typed_pairs(
    spark: SparkSession,
    data_dir: str,
    relationship: str,
    aliases: Sequence[str] = ("source", "target"),
    declared: StructType | str | None = None,
) -> DataFrame:
    """Return the full source and target twins of each link as typed structs named by `aliases`."""
    links = checkpoint(_read_links_by_name(spark, data_dir, relationship))
    endpoint_ids = links.selectExpr("explode(array(source_id, target_id)) AS twin_id")
    twins = get_latest_twin_documents(
        read_table(spark, data_dir, "twin_records"), endpoint_ids
    )
    return join_typed_endpoints(twins, links, aliases, declared)


def _read_links_by_name(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    links = get_latest_links(read_table(spark, data_dir, "relationship_records"))
    return filter_links_by_name(links, name).select(*LINK_KEY, "target_id")
