"""Byte-level BPE tokenization of a corpus, with frequent words precompiled into a transducer.

A few frequent words make up most of a corpus. They are encoded once, and their token ids are then
read from a memory-mapped lexicon. All other words are encoded on the fly, so the lexicon only
affects performance: the ids always match those of the tokenizers library.
"""

import uuid
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from twinframe.llm.columns import with_struct_fields
from twinframe.llm.tasks import (
    Batches,
    map_batches,
    map_column,
    split_batch,
    text_slices,
)
from twinframe.llm.transducer import Transducer, compile_transducer
from twinframe.llm.vocabulary import TOKEN_IDS_TYPE, Vocabulary
from twinframe.llm.word_splitter import WordSplitter
from twinframe.storage import new_folder, save_step
from twinframe.storage.files import HadoopFileSystem

_WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})
_FILE_SCHEMA = pa.schema({"content": pa.binary()})

# Number of text slices a task pre-aggregates before emitting partial word counts.
_MAX_BUFFERED_SLICES = 16


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile up to `max_words` of the most frequent words into a lexicon and return its path.

    The file stays in the shared directory until the application ends. A copy can be reused for any
    corpus with the same vocabulary. Words over 64 bytes are excluded and encoded on the fly.
    """

    def count_words(batches: Batches) -> Batches:
        splitter = _make_splitter(vocabulary)
        all_slices = chain.from_iterable(
            text_slices(batch["text"]) for batch in batches
        )
        slice_counts = (
            splitter.split(texts).values.value_counts() for texts in all_slices
        )
        for buffered_counts in batched(slice_counts, _MAX_BUFFERED_SLICES):
            counts = pa.Table.from_struct_array(pa.chunked_array(buffered_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(_WORD_COUNT_SCHEMA.names).cast(
                _WORD_COUNT_SCHEMA
            ).to_batches()

    def compile_words(batches: Batches) -> Batches:
        words = [word for batch in batches for word in batch["word"].to_pylist()]
        entries = zip(
            words, vocabulary.merge_all(pa.array(words, pa.binary())).to_pylist()
        )
        yield pa.record_batch([[compile_transducer(entries)]], schema=_FILE_SCHEMA)

    word_counts = save_step(
        map_batches(docs.select("text"), count_words, _WORD_COUNT_SCHEMA)
        .filter("length(word) <= 64")
        .groupBy("word")
        .agg(F.sum("count").alias("frequency"))
    )
    # The unpartitioned window is safe: a corpus of n words has at most sqrt(2n) distinct frequencies.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("frequency")))
    histogram = (
        word_counts.groupBy("frequency").count().withColumn("n_words", cumulative_count)
    )
    cutoff = (
        histogram.filter(histogram.n_words > max_words)
        .agg(F.max("frequency"))
        .first()[0]
        or 0
    )
    frequent_words = word_counts.filter(word_counts.frequency > cutoff).repartition(1)
    compiled = map_batches(frequent_words, compile_words, _FILE_SCHEMA).first()
    path = f"{new_folder(docs.sparkSession, 'lexicon')}/{uuid.uuid4().hex}.fst"
    content = compiled.content if compiled else compile_transducer([])
    HadoopFileSystem(docs.sparkSession, path).write_bytes(path, content)
    return path


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str, and_decode: bool = False
) -> DataFrame:
    """Add `token_ids` for each full `text`, without a shuffle. Null or empty text yields no tokens.

    No special tokens are inserted, but added tokens that occur in the text map to their own ids.
    Spark distributes the file at `lexicon_path` to all executors, including those added later.
    `and_decode` also adds the output of `decode_tokens`, avoiding a second Python process per task.
    """
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    file_name = lexicon_path.rpartition("/")[2]
    result_type = pa.struct(
        {"token_ids": TOKEN_IDS_TYPE} | ({"decoded": pa.string()} if and_decode else {})
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = _make_splitter(vocabulary)
        transducer = Transducer(SparkFiles.get(file_name))
        for texts in chain.from_iterable(map(text_slices, batches)):
            token_ids = _encode(splitter.split(texts), vocabulary, transducer)
            columns = (
                [token_ids, vocabulary.decode(token_ids)] if and_decode else [token_ids]
            )
            yield pa.StructArray.from_arrays(columns, fields=result_type)

    return with_struct_fields(docs, map_column("text", encode, result_type))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping all added tokens.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 becomes
    U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in split_batch(batch, pc.list_value_length(batch)):
                yield vocabulary.decode(id_lists)

    return df.withColumn("decoded", map_column("token_ids", decode, pa.string()))


def _make_splitter(vocabulary: Vocabulary) -> WordSplitter:
    return WordSplitter([token.decode() for token in vocabulary.added])


def _encode(
    words: pa.ListArray, vocabulary: Vocabulary, transducer: Transducer
) -> pa.ListArray:
    dict_encoded = words.values.dictionary_encode()
    distinct_words = dict_encoded.dictionary
    cached_ids = transducer.lookup(distinct_words.to_numpy(zero_copy_only=False))
    miss_indices = np.flatnonzero(cached_ids.is_null())
    encodings = pa.concat_arrays(
        [cached_ids, vocabulary.merge_all(distinct_words.take(miss_indices))]
    )
    encoding_indices = np.arange(len(distinct_words))
    encoding_indices[miss_indices] = len(distinct_words) + np.arange(len(miss_indices))
    ids_per_word = encodings.take(encoding_indices[dict_encoded.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
