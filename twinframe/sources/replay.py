"""Replay scans through the paginated source using recorded responses.

A live scan must be paginated sequentially. A recording already contains the tokens, so scans are
split into *segments* (identified by the `leg` column) that run in parallel and are then merged. A
segment begins at the start of a scan or where a token points to another file of the recording, and
continues as long as its responses are in that file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from twinframe.graph.reach import shortest_paths_from
from twinframe.operators.keyed import lookup, newest
from twinframe.operators.pages import PAGE_KEY, inspect_fetches
from twinframe.sources.recording import NO_FILE
from twinframe.sources.scans import read_pages
from twinframe.storage import new_folder, save_step
from twinframe.storage.files import escape_glob

# Replay doesn't validate credentials or open connections, so the required options are placeholders.
_OPTIONS = {
    "tenantId": "replay",
    "clientId": "replay",
    "clientSecret": "unused-by-a-recording",
    "endpoint": "https://recording.invalid",
    "tokenUrl": "https://recording.invalid/token",
    "retries": 0,
    "failFast": False,
}

# Each task holds one file's responses in memory at a time.
_RESPONSES_PER_FILE = 20_000

_RESPONSE_COLUMNS = ["request_token", "fetch_id", "n_records", "next_token", "outcome"]


def write_recording(
    fetches: DataFrame,
    folder: str,
    bodies: bool = True,
    answers_per_file: int = _RESPONSES_PER_FILE,
) -> DataFrame:
    """Write the latest response for each request and return the written rows with their `file`.

    Responses are sorted by scan and fetch order, so a replayed scan rarely switches files.
    """
    responses = _get_latest_responses(fetches, bodies)
    sorted_responses = responses.orderBy("scan_id", "fetch_id")
    sorted_responses.write.option("maxRecordsPerFile", answers_per_file).parquet(folder)
    return _read_back(responses, folder).withColumn("file", col("_metadata.file_name"))


def replay_scans(
    fetches: DataFrame,
    scans: DataFrame | None = None,
    answers_per_file: int = _RESPONSES_PER_FILE,
) -> DataFrame:
    """Replay `scans` and return one row per request with its matching fetch, excluding the body.

    Each request matches the latest fetch with the same scan and token; recorded page numbers are
    ignored. By default, all scans in `fetches` are replayed. If `scans` has `resume_token` and
    `n_pages_kept` columns, each scan resumes from that position.
    """
    scans = fetches.select("scan_id").distinct() if scans is None else scans
    return _truncate_at_token_cycles(
        save_step(_merge_segments(*_run_segments(fetches, scans, answers_per_file)))
    )


def replay_first_requests(fetches: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each scan's first `replay_scans` row using a join, since no pagination is needed."""
    responses = _get_latest_responses(
        fetches.filter("request_token IS NULL"), bodies=False
    )
    outcome = expr("""CASE WHEN fetch_id IS NULL THEN 'unanswered'
                WHEN n_records IS NULL THEN 'failed'
                WHEN next_token IS NULL THEN 'last'
                ELSE 'more' END""")
    requests = scans.select("scan_id").distinct().join(responses, "scan_id", "left")
    return requests.withColumn("outcome", outcome).selectExpr(
        "scan_id", "0 AS page_no", *_RESPONSE_COLUMNS
    )


def join_responses(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Inner join `requests` to `fetches` to add the fetch time, status, reason and body."""
    responses = fetches.select("fetch_id", "fetched_at", "status", "reason", "body")
    # Without the hint, Spark may broadcast the bodies based on their compressed size.
    return responses.dropDuplicates(["fetch_id"]).join(
        requests.hint("merge"), "fetch_id"
    )


def _get_latest_responses(fetches: DataFrame, bodies: bool) -> DataFrame:
    columns = ["scan_id", "request_token", "fetch_id", "status", "reason", "n_records"]
    valid_next_token = "if(n_records IS NULL, NULL, next_token) AS next_token"
    summaries = inspect_fetches(fetches).selectExpr(
        *columns, valid_next_token, *["body"] * bodies
    )
    return newest(summaries, ["scan_id", "request_token"], ["fetch_id"])


def _run_segments(
    fetches: DataFrame, scans: DataFrame, answers_per_file: int
) -> tuple[DataFrame, DataFrame]:
    """Plan and replay segments, returning the segments and the requests that each one sent."""
    spark = fetches.sparkSession
    if "resume_token" not in scans.columns:
        scans = scans.selectExpr(
            "scan_id", "string(NULL) AS resume_token", "0 AS n_pages_kept"
        )
    recording_dir = new_folder(spark, "recording")
    segments_dir = new_folder(spark, "legs")
    segments = _plan_segments(
        scans, write_recording(fetches, recording_dir, False, answers_per_file)
    )
    segments.write.parquet(segments_dir)
    requests = read_pages(
        spark, scans=segments_dir, recording=recording_dir, **_OPTIONS
    )
    return (
        _read_back(segments, segments_dir).withColumnRenamed("scan_id", "leg"),
        save_step(requests.selectExpr("scan_id AS leg", "page_no", *_RESPONSE_COLUMNS)),
    )


def _read_back(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _request_key_sql(scan_col: str, token_col: str) -> str:
    """Build the SQL for a null-safe join key: a struct of scan ID and token."""
    return f"struct({scan_col} AS scan_id, {token_col} AS token) AS request"


def _plan_segments(scans: DataFrame, responses: DataFrame) -> DataFrame:
    """Plan replay segments, sorted by file. Only a scan's first segment has `first_page` set."""
    first_requests = scans.selectExpr(
        _request_key_sql("scan_id", "resume_token"), "n_pages_kept AS first_page"
    )
    next_requests = responses.filter("next_token IS NOT NULL").selectExpr(
        _request_key_sql("scan_id", "next_token"), "file AS from_file"
    )
    files = responses.selectExpr(_request_key_sql("scan_id", "request_token"), "file")
    return (
        lookup(
            first_requests.unionByName(next_requests, allowMissingColumns=True),
            files,
            ["request"],
            "left",
        )
        .filter("from_file IS NULL OR from_file <> file")
        .groupBy("request", coalesce("file", lit(NO_FILE)).alias("recorded_file"))
        .agg(F.max("first_page").alias("first_page"))
        .orderBy("recorded_file", "request")
        .selectExpr(
            "monotonically_increasing_id() AS scan_id",
            "request.token AS resume_token",
            "request.scan_id AS recorded_scan",
            "recorded_file",
            "first_page",
        )
    )


def _merge_segments(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge segments into scans and renumber their pages.

    A request left unanswered in one segment may be the first request of the next.
    """
    segment_starts = segments.selectExpr(
        "recorded_scan", "resume_token AS request_token", "leg AS target_id"
    )
    unanswered = requests.filter("outcome = 'unanswered' AND page_no > 0").join(
        segments, "leg"
    )
    transitions = lookup(unanswered, segment_starts, ["recorded_scan", "request_token"])
    transitions = save_step(
        transitions.selectExpr("leg AS source_id", "target_id", "page_no AS hops")
    )
    first_segments = segments.filter("first_page IS NOT NULL").withColumnRenamed(
        "leg", "source_id"
    )
    offsets = lookup(
        shortest_paths_from(first_segments, transitions), first_segments, ["source_id"]
    ).selectExpr(
        "target_id AS leg", "recorded_scan AS scan_id", "first_page + hops AS offset"
    )
    boundary_requests = transitions.selectExpr("source_id AS leg", "hops AS page_no")
    return (
        requests.join(boundary_requests, boundary_requests.columns, "left_anti")
        .join(offsets, "leg")
        .selectExpr("scan_id", "int(offset + page_no) AS page_no", *_RESPONSE_COLUMNS)
    )


def _truncate_at_token_cycles(requests: DataFrame) -> DataFrame:
    """Truncate each scan at the first repeated token, including repeats across segments."""
    sent_tokens = requests.groupBy(
        "scan_id", col("request_token").alias("next_token")
    ).agg(F.min("page_no").alias("first_sent"))
    cycles = (
        requests.join(sent_tokens, ["scan_id", "next_token"])
        .filter("first_sent <= page_no")
        .groupBy("scan_id")
        .agg(F.min("page_no").alias("loops_at"))
    )
    return (
        lookup(requests, cycles, ["scan_id"], "left")
        .filter("loops_at IS NULL OR page_no <= loops_at")
        .withColumn("outcome", expr("if(page_no = loops_at, 'loop', outcome)"))
        .select(*PAGE_KEY, *_RESPONSE_COLUMNS)
    )
