"""Resume incomplete scans from their resume points and store the resulting pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from twinframe.operators.keyed import lookup
from twinframe.operators.pages import (
    FETCH_KEY,
    inspect_fetches,
    get_latest_pages,
    extract_twin_ids,
    resume_points,
)
from twinframe.sources.replay import replay_scans, join_responses
from twinframe.storage import StoredTable, save_step

_RESPONSE_COLUMNS = ["request_token", "fetched_at", "status", "reason", "body"]


class ResumedScans:
    """The resume points before and after a second run, and the combined pages of both runs."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.started_from = StoredTable(spark, f"{base_path}/started_from")
        self.pages = StoredTable(spark, f"{base_path}/pages")
        self.unfinished = StoredTable(spark, f"{base_path}/unfinished")

    def run(
        self, requests: DataFrame, first_run: DataFrame, second_run: DataFrame
    ) -> DataFrame:
        """Resume the incomplete scans of `first_run` using the responses in `second_run`.

        All three tables are overwritten. `load_pages` treats the loaded scans in `pages` as
        complete. Returns one row per scan with its `outcome`, counts and stop token.
        """
        self.started_from.replace(resume_points(first_run, requests))
        start_points = self.started_from.read().select(
            "scan_id", "resume_token", "n_pages_kept"
        )
        incomplete_scan_fetches = lookup(first_run, start_points, ["scan_id"])
        reusable_fetches = incomplete_scan_fetches.filter(
            "page_no BETWEEN 0 AND n_pages_kept - 1"
        )
        retained_pages = save_step(
            get_latest_pages(reusable_fetches, *_RESPONSE_COLUMNS)
        )
        replayed = save_step(replay_scans(second_run, start_points))
        scan_ends = save_step(_find_scan_ends(replayed, retained_pages))

        new_pages = lookup(replayed.drop("outcome"), scan_ends, ["scan_id"]).filter(
            "page_no < n_pages"
        )
        pages = retained_pages.unionByName(
            join_responses(new_pages, second_run).select(*FETCH_KEY, *_RESPONSE_COLUMNS)
        )
        self.pages.replace(pages)
        incomplete = scan_ends.filter("outcome <> 'loaded'").select(
            "scan_id", "stop_token", "n_pages"
        )
        self.unfinished.replace(incomplete.toDF(*start_points.columns))
        return (
            start_points.join(scan_ends, "scan_id")
            .join(_count_records_and_twins(self.pages.read()), "scan_id", "left")
            .selectExpr(
                "scan_id",
                "outcome",
                "n_pages_kept",
                "n_pages - n_pages_kept AS n_pages_added",
                "coalesce(n_records, 0) AS n_records",
                "coalesce(n_twins, 0) AS n_twins",
                "stop_token",
            )
        )


def _find_scan_ends(replayed: DataFrame, retained_pages: DataFrame) -> DataFrame:
    """Find where each scan ends: at its last request, or before it re-requests a retained page."""
    used_tokens = retained_pages.selectExpr(
        "scan_id", "request_token", "true AS is_kept"
    ).distinct()
    end_state_sql = """
        CASE WHEN is_kept THEN (page_no AS n_pages, 'loop' AS outcome, request_token AS stop_token)
             WHEN n_records IS NULL THEN (page_no AS n_pages, outcome, request_token AS stop_token)
             ELSE (page_no + 1 AS n_pages,
                   if(outcome = 'last', 'loaded', outcome) AS outcome,
                   next_token AS stop_token) END"""
    return (
        lookup(replayed, used_tokens, ["scan_id", "request_token"], "left")
        .filter("is_kept OR outcome <> 'more'")
        .groupBy("scan_id")
        .agg(expr(f"min_by({end_state_sql}, page_no) AS first_end"))
        .select("scan_id", "first_end.*")
    )


def _count_records_and_twins(pages: DataFrame) -> DataFrame:
    """Count the records and distinct twins in each scan."""
    return (
        inspect_fetches(pages)
        .select("scan_id", explode(extract_twin_ids()).alias("twin_id"))
        .groupBy("scan_id", "twin_id")
        .count()
        .groupBy("scan_id")
        .agg(F.sum("count").alias("n_records"), count("twin_id").alias("n_twins"))
    )
