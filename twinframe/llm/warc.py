"""Write and read WARC archives, and group their records into captures."""

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    length,
    md5,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from twinframe.llm.tasks import Batches, map_batches
from twinframe.llm.warc_records import Page, Record, serialize_capture, parse_records
from twinframe.operators.keyed import lookup
from twinframe.sources.task_files import resolve
from twinframe.storage import save_step
from twinframe.storage.files import HadoopFileSystem, escape_glob, qualify

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_WRITE_RESULT_SCHEMA = pa.schema({"n_pages": pa.int64()})
_IS_RESPONSE = "record_type IN ('response', 'revisit')"

# Limits on the rows and payload bytes a task buffers as Python objects.
_MAX_BUFFERED_ROWS = 2_000
_MAX_BUFFERED_BYTES = 8 * 1024**2


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1024**3,
    compression_level: int = 1,
) -> int:
    """Archive `page_id`, `url` and `html` in a new folder; return the number of pages written.

    Each page produces a request, a response with the UTF-8 HTML, and a metadata record with its
    id, each a separate gzip member. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the lowest id (nulls last) stores the payload and the rest become revisits of it.

    Null HTML is written as empty and a null URL as `about:blank`. Record ids are derived from the
    page, so duplicate rows produce identical records. Files are renamed into place once complete,
    and task retries are idempotent: they write the same pages under the same file names.
    """
    spark = pages.sparkSession
    folder = qualify(spark, folder)
    HadoopFileSystem(spark, folder).create_folder(folder)
    captures = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
        .withColumn("digest", sha2("payload", 256))
        .withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    )
    first_page = F.min(struct(isnull("page_id"), "page_id", "capture", "url")).alias(
        "first"
    )
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .selectExpr("digest", "first.capture AS original", "first.url AS original_url")
    )
    to_write = lookup(captures, save_step(originals), ["digest"], "left").select(
        *Page._fields
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(_write_partition, folder, date, max_file_bytes, compression_level)
    counts = map_batches(
        to_write.sortWithinPartitions("page_id", "capture"), write, _WRITE_RESULT_SCHEMA
    )
    return counts.agg(F.sum("n_pages")).first()[0] or 0


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files under `folder`, one row per record.

    `payload_bytes` and `payload_digest` (SHA-256) are computed from the bytes read, even when
    `payloads` is False and `payload` is left null. Files are streamed, so they can be any size. A
    corrupt file fails the job with an error that includes its path.
    """
    files = spark.read.format("binaryFile").load(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    paths = files.select("path")
    records = map_batches(paths, partial(_read_files, payloads), _RECORD_SCHEMA)
    return records.withColumn("date", col("date").try_cast("timestamp"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `url`, `response`, `requests` and `metadata`.

    A capture is a response or revisit, which supplies its id, plus the requests and metadata
    linked to it by `concurrent_to`. Links are undirected and transitive, and can span files. A
    record linked to several responses is assigned to the nearest, with ties broken by lowest id.
    A record linked to none forms its own capture with a null response. Records are deduplicated
    by id. Other record types, records without an id and extra columns are ignored.
    """
    predicate = f"record_id IS NOT NULL AND ({_IS_RESPONSE} OR record_type IN ('request', 'metadata'))"
    records = save_step(records.select(*_RECORD_SCHEMA.names).filter(predicate))
    record = struct(*_RECORD_SCHEMA.names)

    def collect_records(record_type: str) -> Column:
        return sort_array(collect_set(when(col("record_type") == record_type, record)))

    return (
        lookup(records, _link_concurrent_records(records), ["record_id"], "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.min(when(expr(_IS_RESPONSE), record)).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
        .selectExpr(
            "capture_id",
            "coalesce(response.url, get(requests, 0).url, get(metadata, 0).url) AS url",
            "* EXCEPT (capture_id)",
        )
    )


def _link_concurrent_records(records: DataFrame) -> DataFrame:
    """Map linked requests and metadata to a `capture_id` by breadth-first search from responses."""
    responses = records.filter(_IS_RESPONSE).select("record_id").distinct()
    frontier = responses.withColumn("capture_id", responses.record_id)
    directed_edges = records.selectExpr(
        "record_id AS one", "explode(concurrent_to) AS other"
    )
    edges = directed_edges.selectExpr(
        "stack(2, one, other, other, one) AS (record_id, tied_to)"
    )
    assignments = [frontier.filter("false")]
    while not (
        edges := save_step(lookup(edges, frontier, ["record_id"], "left_anti"))
    ).isEmpty():
        neighbors = lookup(
            edges, frontier.withColumnRenamed("record_id", "tied_to"), ["tied_to"]
        )
        frontier = save_step(
            neighbors.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        if frontier.isEmpty():
            break
        assignments.append(frontier)
    return reduce(DataFrame.union, assignments)


def _write_partition(
    folder: str, date: str, max_file_bytes: int, level: int, batches: Batches
) -> Batches:
    fs, root = resolve(folder)
    partition_id = TaskContext.get().partitionId()
    compress = partial(zlib.compress, level=level, wbits=16 + zlib.MAX_WBITS)
    captures = (
        b"".join(map(compress, serialize_capture(page, date)))
        for page in _iter_pages(batches)
    )
    for file_index, first_capture in enumerate(captures):
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        n_pages = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for capture in chain([first_capture], captures):
                file.write(capture)
                n_pages += 1
                if file.tell() >= max_file_bytes:
                    break
        fs.move(temp_path, f"{root}/pages-{partition_id:06}-{file_index:03}.warc.gz")
        yield pa.record_batch([[n_pages]], schema=_WRITE_RESULT_SCHEMA)


def _iter_pages(batches: Batches) -> Iterator[Page]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BUFFERED_ROWS):
            columns = batch.slice(start, _MAX_BUFFERED_ROWS).columns
            yield from map(Page, *(column.to_pylist() for column in columns))


def _read_files(payloads: bool, batches: Batches) -> Batches:
    buffer, n_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _read_file(path, payloads):
            buffer.append(record)
            n_bytes += record.payload_bytes
            if len(buffer) >= _MAX_BUFFERED_ROWS or n_bytes >= _MAX_BUFFERED_BYTES:
                yield pa.record_batch(
                    list(map(list, zip(*buffer))), schema=_RECORD_SCHEMA
                )
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=_RECORD_SCHEMA)


def _read_file(uri: str, payloads: bool) -> Iterator[Record]:
    fs, path = resolve(uri)
    try:
        with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
            yield from parse_records(stream, payloads)
    except (OSError, ValueError) as error:
        raise OSError(f"Cannot read the archive {uri}: {error}") from error
