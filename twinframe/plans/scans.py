"""Jobs that run, validate and report on scans using their requests and raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, map_keys, to_json, zeroifnull

from twinframe.functions import members_at, string_at
from twinframe.functions.pointers import ROOT
from twinframe.functions.strict import DOCUMENT
from twinframe.ingest.resume import ResumedScans
from twinframe.operators import pages
from twinframe.operators.requests import filter_by_datasets, validate_requests
from twinframe.operators.twins import ID_PATH
from twinframe.sources.landing import read_table
from twinframe.sources.probe import probe_schemas
from twinframe.sources.replay import replay_scans
from twinframe.storage import StoredTable, new_folder


def source_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded scans offline through the `twinquery` source.

    Shows how far a reader gets by following continuation tokens alone. Returns one row per request
    with its `step`, the token sent, the matching fetch and its `outcome`.
    """
    replayed = replay_scans(read_table(spark, data_dir, "result_pages"))
    return replayed.selectExpr(
        "scan_id",
        "page_no AS step",
        "request_token",
        "fetch_id",
        "n_records",
        "outcome",
    )


def source_schema_probe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each request's schema from a single response, or report why it cannot be inferred.

    Returns one row per request and sampled field, or a single row for a request with no fields. The
    rows are written to `output_dir`, so `get_probed_schema` can supply the schema for a later read.
    """
    requests = read_table(spark, data_dir, "scan_requests")
    table = StoredTable(spark, output_dir or new_folder(spark, "schema-probes"))
    table.replace(probe_schemas(requests, read_table(spark, data_dir, "result_pages")))
    return table.read().drop("first_seen")


def scan_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate load requests up front to avoid service calls that would be rejected.

    Each request gets a `verdict`: `missing`, `endpoint`, `query_empty`, `query_start`,
    `query_from`, `limit` or `ok`. Valid requests also have their normalized query and sample size.
    """
    return validate_requests(read_table(spark, data_dir, "scan_requests"))


def pages_unnest(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Explode all successful responses into records, including refetched pages.

    Use this untyped view to trace a record to its request. Returns one row per fetch and position,
    with the record's id, key count and JSON text.
    """
    records = pages.explode_pages(
        read_table(spark, data_dir, "result_pages"), fail_fast
    )
    return records.select(
        "fetch_id",
        "pos",
        *pages.PAGE_KEY,
        string_at(ID_PATH).alias("twin_id"),
        zeroifnull(array_size(map_keys(members_at(ROOT)))).alias("n_keys"),
        to_json(DOCUMENT).alias("record_json"),
    )


def pages_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the pages of each scan form an unbroken chain of continuation tokens.

    A scan with missing pages looks like a smaller result, so loads accept only scans marked
    `scan_complete`. Each page also gets the offset of its first record within the scan.
    """
    return pages.chain_pages(read_table(spark, data_dir, "result_pages"))


def pages_errors(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Classify each fetch that failed to return a page.

    The `cause` is `no_answer`, `status`, `unreadable`, `no_value` or `value_not_array`. Only rows
    that are not `recovered` by a retry need attention.
    """
    return pages.find_page_errors(
        read_table(spark, data_dir, "result_pages"), fail_fast
    )


def scan_resume_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a resume point for each incomplete scan, so valid pages can be reused.

    Each row has the next continuation token and the counts of retained and discarded pages.
    `get_pending_scans` converts these rows into scans for the source to run.
    """
    fetches = read_table(spark, data_dir, "result_pages")
    table = StoredTable(spark, output_dir or new_folder(spark, "resume-points"))
    table.replace(
        pages.resume_points(fetches, read_table(spark, data_dir, "scan_requests"))
    )
    return table.read()


def scan_resume_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume incomplete scans by replaying responses from a second run, and report the outcomes.

    The outcome is `loaded`, `failed`, `unanswered` or `loop`. Existing and new pages are written to
    `output_dir`, along with updated resume points for scans that are still incomplete.
    """
    table_names = ("scan_requests", "result_pages", "resumed_fetches")
    job = ResumedScans(spark, output_dir or new_folder(spark, "resumed-scans"))
    return job.run(*(read_table(spark, data_dir, name) for name in table_names))


def scan_repeated_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate twins within each scan of the `twins` or `directory` dataset.

    Paginating over a changing graph can return duplicates, which loads do not remove. Each row has
    the scan, the twin, its record count and the pages those records span.
    """
    scans = filter_by_datasets(
        read_table(spark, data_dir, "scan_requests"), "twins", "directory"
    )
    return pages.find_duplicate_twins(
        pages.filter_by_scans(read_table(spark, data_dir, "result_pages"), scans)
    )


def scan_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service health metrics for capacity planning and throttling detection.

    Returns one row per UTC day and dataset with counts of fetches, successes, HTTP 429 responses,
    retries, records and bytes. Scans with no matching request have a null dataset.
    """
    fetches = read_table(spark, data_dir, "result_pages")
    return pages.summarize_service_health(
        fetches, read_table(spark, data_dir, "scan_requests")
    )
