"""Reader API for loading typed records, configured with options and an optional schema."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from twinframe.operators.documents import parse_documents, with_columns_evaluated_once
from twinframe.operators.inference import DEFAULT_SAMPLE_SIZE, infer_schema
from twinframe.operators.loads import (
    Load,
    load_contents,
    load_pages,
    project_page_content,
)
from twinframe.operators.pages import (
    PAGE_KEY,
    SCAN_ORDER,
    filter_by_scans,
    scan_position,
    explode_bodies,
)
from twinframe.operators.requests import filter_by_datasets
from twinframe.operators.schemas import as_schema
from twinframe.sources.landing import read_table
from twinframe.sources.options import TypingOptions
from twinframe.sources.replay import replay_scans, join_responses
from twinframe.sources.scans import read_pages
from twinframe.sources.service import ServiceError
from twinframe.storage import save_step


class Reader:
    """A reader similar to Spark's `DataFrameReader` that returns typed records, not raw pages.

    It queries the configured service unless `replaying` or `landed` selects another source. In all
    cases, only complete scans produce records, and the schema is applied in the JVM.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._options: dict[str, object] = {}
        self._schema: StructType | str | None = None
        self._open = self._from_service

    def option(self, name: str, value: object) -> Self:
        """Set one option. Names are case-insensitive."""
        self._options[name.lower()] = value
        return self

    def options(self, **options: object) -> Self:
        """Set several options."""
        for name, value in options.items():
            self.option(name, value)
        return self

    def schema(self, schema: StructType | str | None) -> Self:
        """Set an explicit schema, which defers service requests until an action runs."""
        self._schema = schema
        return self

    def replaying(self, fetches: DataFrame, scans: DataFrame) -> Self:
        """Replay `scans` against recorded `fetches` instead of the live service."""
        self._fetches, self._scans = filter_by_scans(fetches, scans), scans.select(
            "scan_id"
        )
        self._requests: DataFrame | None = None
        self._open = self._from_recording
        return self

    def landed(self, data_dir: str, dataset: str) -> Self:
        """Read a dataset's pages from a landing folder without sending any requests."""
        self._fetches = read_table(self._spark, data_dir, "result_pages")
        self._scans = filter_by_datasets(
            read_table(self._spark, data_dir, "scan_requests"), dataset
        )
        self._open = self._from_pages
        return self

    def open(self) -> Load:
        """Return the table along with its schema, record positions and excluded scans."""
        return self._open(self._typing())

    def load(self) -> DataFrame:
        """Load the typed records as a DataFrame."""
        result = self.open()
        return result.records if self._typing().positions else result.table

    def create_view(self, name: str) -> None:
        """Register the typed table as a temporary SQL view."""
        self.load().createOrReplaceTempView(name)

    def _typing(self) -> TypingOptions:
        return TypingOptions.parse(self._options, DEFAULT_SAMPLE_SIZE)

    def _from_service(self, options: TypingOptions) -> Load:
        responses = read_pages(
            self._spark, **(self._options | {"wholescans": options.fail_fast})
        )
        if options.snapshot:
            first_responses = responses = save_step(responses)
        else:
            first_responses = read_pages(
                self._spark, **(self._options | {"maxpages": 1})
            )
        schema = self._schema_for(responses, first_responses, options)
        pages = _with_content(responses, schema)
        if not options.fail_fast:
            # Unlike a self-join, a window queries the service only once. Each window partition
            # holds only pages fetched by a single task.
            is_complete = (
                "some(outcome = 'last') OVER (PARTITION BY scan_id) AS is_whole"
            )
            pages = pages.selectExpr("*", is_complete).filter("is_whole")
        return load_contents(pages, schema, _find_incomplete_scans(responses))

    def _from_recording(self, options: TypingOptions) -> Load:
        if self._requests is None:
            self._requests = save_step(replay_scans(self._fetches, self._scans))
        requests = self._requests
        incomplete_scans = _find_incomplete_scans(self._requests)
        if options.fail_fast and (failed_scan := incomplete_scans.first()):
            raise ServiceError(
                f"Scan {failed_scan.scan_id} was cut short: {failed_scan.cause}"
            )
        complete_scan_requests = filter_by_scans(
            requests, requests.filter("outcome = 'last'")
        )
        responses = join_responses(complete_scan_requests, self._fetches)
        first_responses = join_responses(
            requests, self._fetches.filter("request_token IS NULL")
        )
        schema = self._schema_for(responses, first_responses, options)
        return load_contents(_with_content(responses, schema), schema, incomplete_scans)

    def _from_pages(self, options: TypingOptions) -> Load:
        inference_options = {
            "sample": options.sample,
            "unsupported": options.unsupported,
        }
        return load_pages(
            self._fetches, self._schema, scans=self._scans, **inference_options
        )

    def _schema_for(
        self, responses: DataFrame, first_responses: DataFrame, options: TypingOptions
    ) -> StructType:
        """Return the explicit schema or infer one, using only first pages when sampling."""
        if self._schema is not None:
            return as_schema(self._schema)
        if options.sample is not None:
            non_empty_pages = first_responses.filter("page_no = 0 AND n_records > 0")
            responses = non_empty_pages.orderBy("scan_id").limit(options.sample)
        records = explode_bodies(
            responses.filter("n_records > 0").select(*PAGE_KEY, "body")
        )
        with_position = with_columns_evaluated_once(records, position=scan_position())
        return infer_schema(
            with_position, ["position"], options.sample, options.unsupported, SCAN_ORDER
        )


def read(spark: SparkSession) -> Reader:
    """Create a reader for typed records."""
    return Reader(spark)


def load_query(
    spark: SparkSession, schema: StructType | str | None = None, **options: object
) -> Load:
    """Run queries and load their records using `schema`, or one inferred from their first pages."""
    return read(spark).options(**options).schema(schema).open()


def _with_content(responses: DataFrame, schema: StructType) -> DataFrame:
    parsed = parse_documents(responses.filter("n_records IS NOT NULL"), "body")
    return with_columns_evaluated_once(
        parsed, content=project_page_content(schema)
    ).select(*PAGE_KEY, "outcome", "content")


def _find_incomplete_scans(requests: DataFrame) -> DataFrame:
    """Return the scans that did not reach their last page, with the final outcome as `cause`."""
    final_outcomes = requests.groupBy("scan_id").agg(
        max_by("outcome", "page_no").alias("cause")
    )
    return final_outcomes.filter("cause <> 'last'").replace(
        "more", "cut_short", "cause"
    )
