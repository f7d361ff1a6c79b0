"""The `twinquery` data source, which runs queries on executors and yields one row per request.

Continuation tokens must be followed sequentially, so work is parallelized by scan. Response bodies
are returned as text, and `load_pages` parses them into typed records in the JVM on all executors.
"""

import hashlib
import json
import time
from collections.abc import Iterator, Sequence
from itertools import count, islice
from pkgutil import resolve_name
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import twinframe.sources
from twinframe.sources.options import OptionsError, SourceOptions
from twinframe.sources.recording import ReplayTransport
from twinframe.sources.service import (
    Response,
    ServiceClient,
    ServiceError,
    Transport,
    post,
)
from twinframe.sources.task_files import ParquetFolder

FORMAT_NAME = "twinquery"

_OUTPUT_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "scan_id": pa.int64(),
        "page_no": pa.int32(),
        "request_token": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "reason": pa.string(),
        "body": pa.string(),
        "n_records": pa.int64(),
        "next_token": pa.string(),
        "outcome": pa.string(),
    }
)

_PAGES_PER_BATCH = 128

# A generated fetch ID is a millisecond timestamp followed by this many bits for the task number.
_TASK_BITS = 20


class Scan(NamedTuple):
    """A query to run from the first page or resume from an earlier run.

    A replay segment reads the responses for `recorded_scan` from a single `recorded_file`.
    """

    scan_id: int
    query: str | None = None
    resume_token: str | None = None
    n_pages_kept: int | None = None
    recorded_scan: int | None = None
    recorded_file: str | None = None


class TwinQuerySource(DataSource):
    """Data source with the `result_pages` schema plus `n_records`, `next_token` and `outcome`.

    The outcome is `more`, `last`, `failed`, `unanswered`, or `loop` if the next token was already
    sent in this scan. Only `more` continues. The last three abort the job unless `failFast` is off.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self._checked = SourceOptions.parse(options)

    def schema(self) -> StructType:
        return from_arrow_schema(_OUTPUT_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        if schema.names != _OUTPUT_SCHEMA.names:
            raise OptionsError(
                f"{FORMAT_NAME} yields raw pages; twinframe.read takes a schema"
            )
        return PageReader(self._checked)


class PageReader(DataSourceReader):
    """Read pages with one partition per query, or per file in the `scans` folder."""

    def __init__(self, options: SourceOptions):
        self._options = options

    def partitions(self) -> Sequence[InputPartition]:
        task_inputs = (
            self._options.queries or ParquetFolder(self._options.scans).names()
        )
        if not task_inputs:
            raise OptionsError("Option scans names a folder without Parquet files")
        return [
            InputPartition(indexed_input) for indexed_input in enumerate(task_inputs)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        task_no, task_input = partition.value
        scans, transport = self._scans(task_no, task_input), self._transport()
        if isinstance(transport, ReplayTransport):
            scans = _iter_replay_scans(scans, transport)
        client = ServiceClient(self._options, transport)
        fetch_ids = _generate_fetch_ids(task_no)
        rows = (
            row
            for scan in scans
            for row in islice(
                self._follow(scan, client, fetch_ids), self._options.max_pages
            )
        )
        while batch := list(islice(rows, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _OUTPUT_SCHEMA)

    def _transport(self) -> Transport:
        if self._options.recording:
            return ReplayTransport(self._options.recording)
        return (
            resolve_name(self._options.transport) if self._options.transport else post
        )

    def _scans(self, task_no: int, task_input: str) -> Iterator[Scan]:
        if self._options.queries:
            yield Scan(task_no, task_input)
            return
        file = ParquetFolder(self._options.scans).open(task_input)
        columns = [name for name in Scan._fields if name in file.schema.names]
        for batch in file.to_batches(columns=columns):
            yield from (Scan(**row) for row in batch.to_pylist())

    def _follow(
        self, scan: Scan, client: ServiceClient, fetch_ids: Iterator[int]
    ) -> Iterator[dict]:
        token = scan.resume_token
        seen_hashes = set()
        max_pages = self._options.max_pages
        for page_no in count(scan.n_pages_kept or 0):
            seen_hashes.add(_hash_token(token))
            response = client.ask(scan.scan_id, scan.query, token)
            n_records, next_token = _parse_page(response)
            if n_records is None:
                no_response = response.status is None and response.recorded_id is None
                outcome = "unanswered" if no_response else "failed"
            elif next_token is None:
                outcome = "last"
            else:
                outcome = "loop" if _hash_token(next_token) in seen_hashes else "more"
            if self._options.fail_fast and outcome not in ("more", "last"):
                raise client.error(
                    f"Scan {scan.scan_id}, page {page_no}: {outcome}", response
                )
            if self._options.whole_scans and (outcome, len(seen_hashes)) == (
                "more",
                max_pages,
            ):
                raise ServiceError(
                    f"Scan {scan.scan_id} was cut short after {max_pages} pages"
                )
            yield {
                "fetch_id": (
                    response.recorded_id if self._options.recording else next(fetch_ids)
                ),
                "scan_id": scan.scan_id,
                "page_no": page_no,
                "request_token": token,
                "fetched_at": time.time_ns() // 1_000,
                "status": response.status,
                "reason": response.reason,
                "body": response.body,
                "n_records": n_records,
                "next_token": next_token,
                "outcome": outcome,
            }
            if outcome != "more":
                return
            token = next_token


def register_source(spark: SparkSession) -> None:
    """Register the data source for `spark.read.format` and `CREATE TEMPORARY VIEW ... USING`."""
    # Pickle the package by value so executors don't need the library installed.
    cloudpickle.register_pickle_by_value(twinframe.sources)
    spark.dataSource.register(TwinQuerySource)


def _iter_replay_scans(
    scans: Iterator[Scan], transport: ReplayTransport
) -> Iterator[Scan]:
    for scan in scans:
        is_segment = scan.recorded_scan is not None
        transport.cue(
            scan.recorded_scan if is_segment else scan.scan_id, scan.recorded_file
        )
        yield scan


def _parse_page(response: Response) -> tuple[int | None, str | None]:
    """Return the record count and next token, or `(None, None)` for a failed or invalid page."""
    if response.recorded_page:
        return response.recorded_page
    if response.status != 200 or response.body is None:
        return None, None
    try:
        page = json.loads(
            response.body,
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=float,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None, None
    if not (isinstance(page, dict) and isinstance(page.get("value"), list)):
        return None, None
    token = page.get("continuationToken")
    return len(page["value"]), token if isinstance(token, str) else None


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object has a key twice")
    return members


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _hash_token(token: str | None) -> bytes:
    """Hash a token to save memory: tokens can be kilobytes long, and a scan tracks all it sends."""
    return hashlib.blake2b(json.dumps(token).encode(), digest_size=16).digest()


def _generate_fetch_ids(task_no: int) -> Iterator[int]:
    """Yield time-ordered IDs that are unique across tasks, so later attempts take precedence."""
    timestamp_ms = 0
    while True:
        timestamp_ms = max(timestamp_ms + 1, time.time_ns() // 1_000_000)
        yield timestamp_ms << _TASK_BITS | task_no % (1 << _TASK_BITS)
