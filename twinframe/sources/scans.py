"""Run queries through the `twinquery` data source and return the raw responses."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, try_parse_url

from twinframe.operators.requests import option_value, validate_requests
from twinframe.sources.options import SourceOptions
from twinframe.sources.paged import FORMAT_NAME, register_source
from twinframe.storage import new_folder
from twinframe.storage.files import qualify

_FOLDER_OPTIONS = ("scans", "recording")


def read_pages(spark: SparkSession, **options: object) -> DataFrame:
    """Read the raw responses to the queries in `options`. Every action refetches the data."""
    SourceOptions.parse(options)
    register_source(spark)
    reader_options = {
        name: qualify(spark, str(value)) if name.lower() in _FOLDER_OPTIONS else value
        for name, value in options.items()
        if value is not None
    }
    return spark.read.format(FORMAT_NAME).options(**reader_options).load()


def run_scans(
    scans: DataFrame, num_tasks: int | None = None, **options: object
) -> DataFrame:
    """Fetch the raw responses for any number of scans, using `num_tasks` parallel tasks.

    `scans` must have `scan_id` and `query` columns. If it also has `resume_token` and
    `n_pages_kept`, each scan resumes from that position.
    """
    spark = scans.sparkSession
    scans_dir = new_folder(spark, "scans")
    scans.repartition(num_tasks or spark.sparkContext.defaultParallelism).write.parquet(
        scans_dir
    )
    return read_pages(spark, scans=scans_dir, **options)


def get_pending_scans(
    requests: DataFrame, endpoint: str, resume_points: DataFrame | None = None
) -> DataFrame:
    """Return the valid requests for `endpoint` as input for `run_scans`.

    If `resume_points` is given, return only the incomplete scans, each with its resume position.
    """
    host = try_parse_url(option_value("endpoint"), lit("AUTHORITY"))
    requests = requests.filter(lower(host) == urlsplit(endpoint).netloc.lower())
    valid = validate_requests(requests).filter("verdict = 'ok'").select("scan_id")
    scans = requests.select("scan_id", option_value("query").alias("query")).join(
        valid, "scan_id"
    )
    if resume_points is None:
        return scans
    return scans.join(
        resume_points.select("scan_id", "resume_token", "n_pages_kept"), "scan_id"
    )
