"""Infer a query's schema from its first response, before fetching the full result."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number
from pyspark.sql.types import StructType

from twinframe.functions.strict import FIELD_KINDS, UNSUPPORTED_KINDS
from twinframe.operators.inference import (
    SchemaError,
    collect_type_counts,
    schema_from_type_counts,
    type_census,
)
from twinframe.operators.keyed import lookup
from twinframe.operators.pages import explode_bodies
from twinframe.operators.requests import validate_requests
from twinframe.sources.replay import replay_first_requests, join_responses
from twinframe.storage import save_step


def probe_schemas(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replay the first page of each valid request from `fetches` and list the sampled fields.

    Rows have `scan_id`, `outcome`, `path`, `kind`, `sibling` and `first_seen`. The outcome is
    `invalid`, `unanswered`, `failed`, `empty`, `unsupported` (a sampled array or null) or
    `inferred`. A request with no fields yields one row with a null path. Schemas are represented
    as DataFrame rows, so any number of requests can be processed in a single pass.
    """
    validated = validate_requests(requests).select("scan_id", "verdict", "sample_limit")
    first_requests = replay_first_requests(fetches, validated.filter("verdict = 'ok'"))
    probes = save_step(validated.join(first_requests, "scan_id", "left"))
    pages = join_responses(
        probes.filter("n_records > 0"), fetches.filter("request_token IS NULL")
    )
    records = explode_bodies(pages.select("scan_id", "sample_limit", "body"))
    type_counts = save_step(
        type_census(records.filter("pos < sample_limit"), ["pos"], ["scan_id"])
    )

    has_unsupported = expr(f"some(kind IN {UNSUPPORTED_KINDS}) AS unsupported")
    outcomes = probes.join(
        type_counts.groupBy("scan_id").agg(has_unsupported), "scan_id", "left"
    ).selectExpr(
        "scan_id",
        """CASE WHEN verdict <> 'ok' THEN 'invalid'
                WHEN n_records IS NULL THEN outcome
                WHEN n_records = 0 THEN 'empty'
                WHEN unsupported THEN 'unsupported'
                ELSE 'inferred' END AS outcome""",
    )
    type_rank = row_number().over(
        Window.partitionBy("scan_id", "path").orderBy("first_seen")
    )
    fields = type_counts.filter(f"kind IN {FIELD_KINDS}").select(
        "scan_id", "path", "kind", (type_rank - 1).alias("sibling"), "first_seen"
    )
    return lookup(outcomes, fields, ["scan_id"], "left")


def get_probed_schema(probes: DataFrame, scan_id: int) -> StructType:
    """Return the schema that `probe_schemas` inferred for one request, for use in a later read."""
    fields = collect_type_counts(probes.filter(col("scan_id") == scan_id))
    if not fields:
        raise SchemaError(f"The probe of scan {scan_id} found no fields")
    return schema_from_type_counts(fields)
