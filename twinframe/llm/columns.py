"""Column expressions and join helpers shared by the corpus operators."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    forall,
    from_json,
    inline,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    when,
    xxhash64,
)

from twinframe.operators.keyed import lookup, split_by_bloom_filter

# Matches a run of digits, a-z and non-ASCII characters in lowercase text. On the JVM this is
# several times faster than the equivalent negated character class.
WORD = "[a-z0-9\x80-\U0010ffff]+"


def lowercase_words() -> Column:
    """Split the `text` column into lowercase words. Null text yields an empty array."""
    # The Kelvin sign is the only non-ASCII character that lowercases to a plain ASCII letter.
    text = replace("text", lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)


def document_key() -> Column:
    """Build a document key that handles duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(all_finite, lit(False))


def join_findings(
    df: DataFrame, join_key: Column, findings: DataFrame, sparse: bool = False
) -> DataFrame:
    """Left-join `findings` to `df` where its `key` column equals `join_key`. Keys may be skewed.

    With `sparse`, `df` is scanned twice and a Bloom filter lets most rows bypass the join.
    """
    key_name = f"key_{uuid.uuid4().hex}"
    keyed_df = df.withColumn(key_name, join_key).drop(*findings.drop("key").columns)
    findings = findings.withColumnRenamed("key", key_name)
    if not sparse:
        return lookup(keyed_df, findings, [key_name], "left").drop(key_name)
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, findings, key_name)
    joined_df = lookup(candidates_df, findings, [key_name], "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(key_name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column. The struct is computed once per row."""
    field_names = df.select(struct).schema[0].dataType.names
    struct_df = df.withColumn(field_names[0], struct)
    return struct_df.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_word_positions(target_words: Iterable[str], words: Column) -> Column:
    """Return the zero-based positions in `words` that match any of `target_words`."""
    positions = transform(
        words, lambda word, index: when(word.isin(sorted(target_words)), index)
    )
    return array_compact(positions)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows without running Python on the executors."""
    literal = nested_literal(list(rows), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
