"""Load raw scan responses into a single typed table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode
from pyspark.sql.types import StructType

from twinframe.functions.strict import FIELD_KINDS, SCALAR_KINDS, UNSUPPORTED_KINDS
from twinframe.operators.conform import DocumentProjection, build_typed_columns
from twinframe.operators.documents import with_columns_evaluated_once
from twinframe.operators.flatten import flatten
from twinframe.operators.inference import (
    DEFAULT_SAMPLE_SIZE,
    UnsupportedPolicy,
    infer_schema,
    type_census,
)
from twinframe.operators.keyed import (
    assign_range_blocks,
    lookup,
    apply_bloom_filter,
    with_running_aggregate,
)
from twinframe.operators.pages import (
    PAGE_KEY,
    SCAN_ORDER,
    filter_complete_scan_pages,
    find_incomplete_scans,
    index_scans,
    inspect_fetches,
    filter_by_scans,
    build_page_index,
    explode_indexed_pages,
    scan_position,
    summarize_scans,
    with_record_offsets,
)
from twinframe.operators.requests import sample_size
from twinframe.operators.schemas import as_schema
from twinframe.storage import checkpoint

# Field kinds a value can populate. A timestamp string is also compatible with a string field.
_COMPATIBLE_KINDS_SQL = (
    "if(kind = 'timestamp', array('timestamp', 'string'), array(kind))"
)


@dataclass(frozen=True)
class Load:
    """Result of a load: the typed records of all complete scans, and the excluded scans."""

    schema: StructType
    table: DataFrame
    """Typed records with exactly the schema's columns."""
    records: DataFrame
    """The rows of `table` with leading `scan_id`, `page_no` and `pos` columns."""
    left_out: DataFrame
    """The `scan_id` of each scan that has a broken token chain, is unfinished or got no response."""


def load_pages(
    fetches: DataFrame,
    schema: StructType | str | None = None,
    *,
    scans: DataFrame | None = None,
    sample: int | None = DEFAULT_SAMPLE_SIZE,
    unsupported: UnsupportedPolicy = "skip",
) -> Load:
    """Load typed records from the complete scans in `fetches`, optionally limited to `scans`.

    With an explicit `schema`, evaluation is lazy, each body is parsed once, and only the schema's
    keys are shuffled. Otherwise the schema is inferred from the first `sample` records in scan
    order, or all records if `sample` is None. Keys and kinds missing from the sample are dropped
    from later records.
    """
    if scans is None:
        scans = fetches.select("scan_id").distinct()
    else:
        fetches = filter_by_scans(fetches, scans)
    if schema is None:
        sampled = _get_first_records(fetches, scans, sample)
        schema = infer_schema(
            sampled, ["position"], sample, unsupported, reserved=SCAN_ORDER
        )
    schema = as_schema(schema)
    ok_fetches = fetches.filter("status = 200 AND scan_id IS NOT NULL")
    pages = filter_complete_scan_pages(
        build_page_index(inspect_fetches(ok_fetches), project_page_content(schema))
    )
    incomplete_scans = find_incomplete_scans(
        scans.select("scan_id"), index_scans(fetches)
    )
    return load_contents(pages, schema, incomplete_scans)


def project_page_content(schema: StructType) -> Column:
    """Extract the records from a parsed body, pruned to the fields that `schema` reads."""
    return DocumentProjection(schema).of_elements("/value")


def load_contents(
    pages: DataFrame, schema: StructType, incomplete_scans: DataFrame
) -> Load:
    """Load typed records from pages whose `content` column comes from `project_page_content`."""
    rows = pages.select(*PAGE_KEY, posexplode("content").alias("pos", "record"))
    columns = build_typed_columns(
        schema, locate=partial(DocumentProjection(schema).locate, "record")
    )
    return Load(
        schema,
        rows.select(*columns),
        rows.select(*SCAN_ORDER, *columns),
        incomplete_scans,
    )


def assess_loads(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Report the result of loading each request separately, with a schema from its own sample.

    The `outcome` is `incomplete`, `empty`, `unsupported` (a sampled array or null) or `loaded`.
    Schemas are kept as DataFrame rows, so any number of requests takes one pass over the records.
    """
    index = checkpoint(index_scans(fetches))
    sample_sizes = requests.select("scan_id", sample_size().alias("sample_size"))
    pages = lookup(
        with_record_offsets(filter_complete_scan_pages(index)),
        sample_sizes,
        ["scan_id"],
    )
    records = explode_indexed_pages(pages, fetches).selectExpr(
        "scan_id", "record_offset + pos < sample_size AS in_sample", "document"
    )
    fields = (
        flatten(records, ["scan_id", "in_sample"])
        .selectExpr("*", f"explode({_COMPATIBLE_KINDS_SQL}) AS field_kind")
        .groupBy("scan_id", "path", "field_kind")
        .agg(
            expr("count(*) AS n_fitting"),
            expr("some(in_sample AND kind = field_kind) AS seen"),
        )
        .filter("seen")
    )
    schema_stats = fields.groupBy("scan_id").agg(
        expr(f"some(field_kind IN {UNSUPPORTED_KINDS}) AS unsupported"),
        expr(f"count_if(field_kind IN {FIELD_KINDS}) AS n_fields"),
        expr(f"sum(n_fitting) FILTER (WHERE field_kind IN {SCALAR_KINDS}) AS n_cells"),
    )
    outcome_sql = """
        CASE WHEN scan_complete IS NOT TRUE THEN 'incomplete'
             WHEN n_records = 0 THEN 'empty'
             WHEN unsupported THEN 'unsupported'
             ELSE 'loaded' END"""
    count_exprs = [
        f"CASE WHEN outcome = 'loaded' THEN coalesce({name}, 0) END AS {name}"
        for name in ("n_records", "n_fields", "n_cells")
    ]
    return (
        requests.join(summarize_scans(index), "scan_id", "left")
        .join(schema_stats, "scan_id", "left")
        .selectExpr("*", f"{outcome_sql} AS outcome")
        .selectExpr("scan_id", "outcome", *count_exprs)
    )


def count_sampling_losses(
    fetches: DataFrame, requests: DataFrame, sample: int
) -> DataFrame:
    """Count the records for each scalar field missing from a dataset's first `sample` records.

    The `cause` is `wrong_type` if the sample has the path with other kinds, else `unknown_key`.
    """
    if sample < 1:
        raise ValueError(f"The sample must hold at least 1 record; got {sample}")
    complete_pages = filter_complete_scan_pages(
        checkpoint(index_scans(fetches))
    ).filter("n_records > 0")
    pages = lookup(complete_pages, requests.select("scan_id", "dataset"), ["scan_id"])
    pages = assign_range_blocks(pages, "dataset", PAGE_KEY)
    sample_ends = (
        with_running_aggregate(
            pages, "n_before", F.sum, "n_records", key="dataset", order=PAGE_KEY
        )
        .selectExpr(
            "*", f"least({sample} - coalesce(n_before, 0), n_records) - 1 AS pos"
        )
        .filter("pos >= 0")
        .groupBy("dataset")
        .agg(F.max(scan_position()).alias("sample_end"))
    )
    records = with_columns_evaluated_once(
        explode_indexed_pages(pages, fetches), position=scan_position()
    )
    type_counts = type_census(records, ["position"], ["dataset"]).filter(
        f"kind IN {FIELD_KINDS}"
    )
    sampled_kinds_sql = "collect_set(if(first_seen <= sample_end, kind, NULL))"
    return (
        lookup(type_counts, sample_ends, ["dataset"])
        .selectExpr(
            "*", f"{sampled_kinds_sql} OVER (PARTITION BY dataset, path) AS sampled"
        )
        .filter(
            f"kind IN {SCALAR_KINDS} AND NOT arrays_overlap(sampled, {_COMPATIBLE_KINDS_SQL})"
        )
        .selectExpr(
            "dataset",
            "path",
            "kind",
            "if(size(sampled) = 0, 'unknown_key', 'wrong_type') AS cause",
            "n_records",
        )
    )


def _get_first_records(
    fetches: DataFrame, scans: DataFrame, n_records: int | None
) -> DataFrame:
    """Return records and their `position` from enough pages to cover the first `n_records`."""
    if n_records is None:
        pages = filter_complete_scan_pages(checkpoint(index_scans(fetches)))
    else:
        pages = _index_first_pages(fetches, scans, max(n_records, 1))
        fetches = apply_bloom_filter(fetches, pages, "fetch_id")
    return with_columns_evaluated_once(
        explode_indexed_pages(pages, fetches), position=scan_position()
    )


def _index_first_pages(
    fetches: DataFrame, scans: DataFrame, n_records: int
) -> DataFrame:
    """Index a growing prefix of scans until the complete ones cover `n_records` or none remain."""
    scan_limit = n_records
    while True:
        first_scans = scans.select("scan_id").orderBy("scan_id").limit(scan_limit)
        n_scans, max_scan_id = first_scans.agg(count("*"), F.max("scan_id")).first()
        pages = filter_complete_scan_pages(
            index_scans(fetches.filter(col("scan_id") <= max_scan_id))
        )
        pages = checkpoint(
            pages.filter("n_records > 0").orderBy(*PAGE_KEY).limit(n_records)
        )
        if (
            n_scans < scan_limit
            or (pages.agg(F.sum("n_records")).first()[0] or 0) >= n_records
        ):
            return pages
        scan_limit *= 16
