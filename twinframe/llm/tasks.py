"""Helpers for Arrow-based transformations that run in Python workers."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import twinframe.sources

# Number of text bytes or list elements that a task materializes at a time.
_SLICE_SIZE = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_tasks() -> None:
    """Pickle this package by value so it ships with the job, and limit the Arrow batch size.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory per
    executor. A batch size already set on the session is preserved.
    """
    conf = SparkSession.active().conf
    conf.set(
        _MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, str(4 * _SLICE_SIZE))
    )
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    cloudpickle.register_pickle_by_value(twinframe.sources)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition of `df` through `func` as Arrow record batches."""
    prepare_tasks()
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_column(
    column: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
) -> Column:
    """Stream one column through `func`, which yields one value per row in batches of any size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    prepare_tasks()
    return arrow_udf(apply, from_arrow_type(return_type))(column)


def map_texts(
    func_factory: Callable[[], Callable[[str], object]], return_type: pa.DataType
) -> Column:
    """Map `text` with a function built once per task by `func_factory`, treating null as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array([func(text) for text in texts], return_type)

    return map_column("text", process_batches, return_type)


def split_batch(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices with a total size of roughly `_SLICE_SIZE`."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
        pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """Yield a batch of texts as small lists. Null becomes empty; invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    for chunk in split_batch(raw, pc.binary_length(raw)):
        yield [text.decode(errors="replace") for text in chunk.to_pylist()]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector or `min_width` if that is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, dtype)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
