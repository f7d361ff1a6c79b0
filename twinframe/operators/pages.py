"""Validate raw service responses, check their pagination and extract their records.

A *fetch* is one request and its response. It is *valid* if it has status 200 and a parseable body
with an array under `value`. A *page* is the latest valid fetch for a scan and page number. A scan
is *complete* if continuation tokens link its pages from page 0 to a page with no next token.

Scan-level checks run on a page index, which retains only the parts of each body the caller needs.
No step needs a whole scan in one task, so very long scans are distributed like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length, posexplode

from twinframe.functions import array_length_at, elements_at, string_at, utc_day
from twinframe.functions.strict import DOCUMENT, cast_sql
from twinframe.operators.documents import parse_documents, with_columns_evaluated_once
from twinframe.operators.keyed import lookup, newest, with_running_aggregate
from twinframe.storage import checkpoint

PAGE_KEY = ["scan_id", "page_no"]
FETCH_KEY = [*PAGE_KEY, "fetch_id"]
SCAN_ORDER = [*PAGE_KEY, "pos"]

_PAGES_PER_BLOCK = 4096


def inspect_fetches(fetches: DataFrame) -> DataFrame:
    """Add the parsed `document`, `n_records`, `next_token` and failure `cause` (null if valid)."""
    raw = fetches.drop("n_records", "next_token")
    parsed = parse_documents(raw, "CASE WHEN status = 200 THEN body END")
    with_metadata = with_columns_evaluated_once(
        parsed,
        n_records=array_length_at("/value"),
        next_token=string_at("/continuationToken"),
    )
    cause_sql = f"""
        CASE WHEN n_records IS NOT NULL THEN NULL
             WHEN status IS NULL THEN 'no_answer'
             WHEN status <> 200 THEN 'status'
             WHEN {DOCUMENT} IS NULL THEN 'unreadable'
             WHEN {cast_sql(DOCUMENT, "/value", "variant")} IS NULL THEN 'no_value'
             ELSE 'value_not_array' END"""
    return with_metadata.selectExpr("*", f"{cause_sql} AS cause")


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Return one `inspect_fetches` row per fetch, with `body_bytes` in place of the body."""
    inspected = inspect_fetches(fetches).withColumn("body_bytes", octet_length("body"))
    return inspected.drop("body", DOCUMENT).dropDuplicates(FETCH_KEY)


def explode_pages(fetches: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Explode valid fetches into one row per record, with the fetch key, `pos` and `document`.

    With `fail_fast`, a status 200 response without a records array aborts the job.
    """
    inspected = inspect_fetches(fetches.dropDuplicates(FETCH_KEY))
    if fail_fast:
        inspected = _raise_if(inspected, "status = 200 AND cause IS NOT NULL")
    return inspected.select(
        *FETCH_KEY, posexplode(elements_at("/value")).alias("pos", DOCUMENT)
    )


def explode_bodies(pages: DataFrame) -> DataFrame:
    """Explode `body` into one row per record, replacing it with `pos` and `document`."""
    keep_cols = [column for column in pages.columns if column != "body"]
    records = posexplode(elements_at("/value")).alias("pos", DOCUMENT)
    return parse_documents(pages, "body").select(*keep_cols, records)


def scan_position() -> Column:
    """Encode `SCAN_ORDER` as a single number so Spark can compute its minimum without sorting."""
    return expr(
        f"CAST(scan_id AS DECIMAL(19)) * {2**63} + (bigint(page_no) * {2**31} + pos)"
    )


def find_page_errors(fetches: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Return invalid fetches with their `cause`, flagged as `recovered` if a retry succeeded.

    With `fail_fast`, a failure with no successful retry aborts the job.
    """
    summary = checkpoint(
        summarize_fetches(fetches).select(*FETCH_KEY, "status", "reason", "cause")
    )
    latest_valid = (
        summary.filter("cause IS NULL")
        .groupBy(*PAGE_KEY)
        .agg(F.max("fetch_id").alias("good_id"))
    )
    errors = lookup(
        summary.filter("cause IS NOT NULL"), latest_valid, PAGE_KEY, "left"
    ).selectExpr(
        "fetch_id",
        *PAGE_KEY,
        "status",
        "reason",
        "cause",
        "coalesce(good_id > fetch_id, false) AS recovered",
    )
    return _raise_if(errors, "NOT recovered") if fail_fast else errors


def get_latest_pages(fetches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per page with `columns` from `inspect_fetches`, including incomplete scans."""
    valid = inspect_fetches(fetches.filter("status = 200")).filter(
        "n_records IS NOT NULL"
    )
    return newest(valid.select(*FETCH_KEY, *columns), PAGE_KEY, ["fetch_id"])


def build_page_index(inspected: DataFrame, content: Column | None = None) -> DataFrame:
    """Return each page's `fetch_id`, `n_records`, `next_token`, `chain_state` and any `content`.

    The state is `ok` if the page was requested with the previous page's token (no token for page
    0), `gap` if the previous page is missing, else `mismatch`. Each fetch is emitted for both its
    own page and the next, so one aggregation finds both the latest fetch and its predecessor.
    """
    valid, content_cols = inspected.filter("n_records IS NOT NULL"), []
    if content is not None:
        valid, content_cols = valid.withColumn("content", content), ["content"]
    paging_cols = ["n_records", "request_token", "next_token"]
    exploded = valid.selectExpr(
        *FETCH_KEY, *paging_cols, *content_cols, "explode(array(0L, 1L)) AS ahead"
    )
    fetch_struct = f"struct({', '.join(['fetch_id', *paging_cols, *content_cols])})"
    paired = exploded.groupBy("scan_id", expr("page_no + ahead AS page_no")).agg(
        expr(f"max_by({fetch_struct}, fetch_id) FILTER (WHERE ahead = 0) AS own"),
        expr("max(struct(fetch_id, next_token)) FILTER (WHERE ahead = 1) AS previous"),
    )
    return paired.filter("own IS NOT NULL").selectExpr(
        "scan_id",
        "int(page_no) AS page_no",
        *(
            f"own.{name}"
            for name in ("fetch_id", "n_records", "next_token", *content_cols)
        ),
        """CASE WHEN page_no = 0 THEN if(own.request_token IS NULL, 'ok', 'mismatch')
                WHEN previous IS NULL THEN 'gap'
                WHEN own.request_token = previous.next_token THEN 'ok'
                ELSE 'mismatch' END AS chain_state""",
    )


def filter_by_scans(fetches: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the fetches whose `scan_id` is in `scans`."""
    return lookup(fetches, scans.select("scan_id"), ["scan_id"], "left_semi")


def index_scans(fetches: DataFrame) -> DataFrame:
    """Build a page index from raw fetches. See `build_page_index`."""
    return build_page_index(inspect_fetches(fetches.filter("status = 200")))


def summarize_scans(index: DataFrame) -> DataFrame:
    """Compute `n_pages`, `n_records` and `scan_complete` for each scan that has pages."""
    return index.groupBy("scan_id").agg(
        count("*").alias("n_pages"),
        F.sum("n_records").alias("n_records"),
        expr("every(chain_state = 'ok') AND some(next_token IS NULL) AS scan_complete"),
    )


def scan_progress(summaries: DataFrame) -> DataFrame:
    """Compute each scan's counts and `scan_state` from the output of `summarize_fetches`.

    A scan that isn't `complete` is `failed` if its latest fetch is invalid, and `open` otherwise.
    """
    attempts = summaries.groupBy("scan_id").agg(
        count("*").alias("n_fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
        expr("max_by(n_records IS NULL, fetch_id) AS last_failed"),
    )
    return attempts.join(
        summarize_scans(build_page_index(summaries)), "scan_id", "left"
    ).selectExpr(
        "scan_id",
        "n_fetches",
        "coalesce(n_pages, 0) AS n_pages",
        "coalesce(n_records, 0) AS n_records",
        "last_fetched_at",
        "CASE WHEN scan_complete THEN 'complete' WHEN last_failed THEN 'failed' ELSE 'open' END"
        " AS scan_state",
    )


def filter_complete_scan_pages(index: DataFrame) -> DataFrame:
    """Filter a page index to the pages of complete scans."""
    # This filter makes both join sides read the same parts of the index, so Spark computes it once.
    chained = index.filter("chain_state = 'ok'")
    return lookup(chained, _get_complete_scan_ids(index), ["scan_id"], "left_semi")


def find_incomplete_scans(scans: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `scans` that have a broken token chain, are unfinished or got no response."""
    return scans.join(_get_complete_scan_ids(index), "scan_id", "left_anti")


def with_record_offsets(
    index: DataFrame, pages_per_block: int = _PAGES_PER_BLOCK
) -> DataFrame:
    """Add `record_offset`, the number of records on the preceding pages of the scan."""
    blocks = index.selectExpr("*", f"page_no DIV {pages_per_block} AS block")
    with_offsets = with_running_aggregate(
        blocks, "record_offset", F.sum, "n_records", key="scan_id", order=["page_no"]
    )
    return with_offsets.fillna({"record_offset": 0})


def chain_pages(fetches: DataFrame) -> DataFrame:
    """Return every page with its record offset within the scan and its token chain state."""
    index = checkpoint(index_scans(fetches))
    scan_status = summarize_scans(index).select("scan_id", "scan_complete")
    return lookup(with_record_offsets(index), scan_status, ["scan_id"]).selectExpr(
        *FETCH_KEY,
        "n_records",
        "record_offset",
        "chain_state",
        "next_token IS NULL AS is_last",
        "scan_complete",
    )


def with_bodies(index: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each row of a page index to the `body` of its fetch."""
    bodies = fetches.filter("status = 200").select(*FETCH_KEY, "body")
    # Deduplication leaves the bodies sorted for a sort-merge join. Without the hint, Spark may
    # broadcast them based on their compressed size and then parse them in the index's few tasks.
    return bodies.dropDuplicates(FETCH_KEY).join(index.hint("merge"), FETCH_KEY)


def explode_indexed_pages(index: DataFrame, fetches: DataFrame) -> DataFrame:
    """Explode indexed pages into one row per record: the index columns, `pos` and `document`."""
    return explode_bodies(with_bodies(index, fetches))


def resume_points(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the token that follows each unfinished scan's unbroken page chain from page 0.

    A null `resume_token` means the scan restarts from the beginning.
    """
    index = checkpoint(index_scans(fetches))
    chain_breaks = (
        index.filter("page_no >= 0 AND chain_state <> 'ok'")
        .groupBy("scan_id")
        .agg(F.min("page_no").alias("first_break"))
    )
    pages = lookup(index, chain_breaks, ["scan_id"], "left").selectExpr(
        "*", "page_no >= 0 AND coalesce(page_no < first_break, true) AS kept"
    )
    all_scans = requests.select("scan_id").union(fetches.select("scan_id"))
    return (
        pages.unionByName(all_scans, allowMissingColumns=True)
        .groupBy("scan_id")
        .agg(
            expr("count_if(kept) AS n_pages_kept"),
            expr("sum(if(kept, n_records, 0)) AS n_records_kept"),
            expr("max_by(next_token, page_no) FILTER (WHERE kept) AS resume_token"),
            expr("count_if(NOT kept) AS n_pages_dropped"),
        )
        .filter("n_pages_kept = 0 OR resume_token IS NOT NULL")
    )


def extract_twin_ids() -> Column:
    """Extract each record's twin ID from a parsed body, or null if the record has none."""
    records = cast_sql(DOCUMENT, "/value", "array<struct<`$dtId`: binary>>")
    return expr(f"CAST({records}.`$dtId` AS ARRAY<STRING>)")


def find_duplicate_twins(fetches: DataFrame) -> DataFrame:
    """Find twins that appear more than once in a scan's pages. Only their IDs are shuffled."""
    return (
        get_latest_pages(fetches, extract_twin_ids().alias("ids"))
        .selectExpr(*PAGE_KEY, "explode(ids) AS twin_id")
        .filter("twin_id IS NOT NULL")
        .groupBy("scan_id", "twin_id")
        .agg(
            count("*").alias("n_records"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        .filter("n_records > 1")
    )


def summarize_service_health(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize requests, throttling, retries and response volume per UTC day and dataset."""
    first_attempts = fetches.groupBy(*PAGE_KEY).agg(
        F.min("fetch_id").alias("first_try")
    )
    attempts = lookup(summarize_fetches(fetches), first_attempts, PAGE_KEY)
    return (
        lookup(attempts, requests.select("scan_id", "dataset"), ["scan_id"], "left")
        .groupBy(utc_day("fetched_at").alias("fetch_day"), "dataset")
        .agg(
            expr("count(*) AS n_fetches"),
            expr("count(n_records) AS n_good"),
            expr("count_if(status = 429) AS n_throttled"),
            expr("count_if(fetch_id > first_try) AS n_retries"),
            expr("coalesce(sum(n_records), 0) AS n_records"),
            expr("coalesce(sum(body_bytes), 0) AS body_bytes"),
        )
    )


def _get_complete_scan_ids(index: DataFrame) -> DataFrame:
    return summarize_scans(index).filter("scan_complete").select("scan_id")


def _raise_if(fetches: DataFrame, condition: str) -> DataFrame:
    message = (
        "format_string('Fetch %s of scan %s, page %s failed (%s): status %s, reason %s',"
        " fetch_id, scan_id, page_no, cause, status, reason)"
    )
    return fetches.filter(f"if({condition}, raise_error({message}), true)")
