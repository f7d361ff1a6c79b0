"""Parse JSON text into documents, the VARIANT column that the other operators read."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct

from twinframe.functions.shapes import normalize_to_shape
from twinframe.functions.strict import DOCUMENT
from twinframe.operators.keyed import drop_copies
from twinframe.storage import checkpoint

# Over-fetch factor: rows `get_first_records` reads per requested row before trying a full scan.
_SPARE_ROWS = 8


def parse_documents(df: DataFrame, json_col: str = "doc") -> DataFrame:
    """Add a `document` column parsed from `json_col`, or null where the JSON is invalid.

    Valid input is a single strict JSON object with no duplicate keys at any depth. Spark's parser
    stops after the first value and ignores trailing content. To detect that, the text is parsed as
    `[text, hash of text]` and accepted only if the second element matches the hash.
    """
    checksum = f"xxhash64({json_col})"
    wrapped = df.selectExpr(
        "*", f"try_parse_json(concat('[', {json_col}, ',', {checksum}, ']')) AS _sealed"
    )
    document = expr(
        f"CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = {checksum}"
        " AND try_variant_get(_sealed, '$[0]', 'struct<>') IS NOT NULL"
        " THEN try_variant_get(_sealed, '$[0]', 'variant') END"
    )
    return with_columns_evaluated_once(wrapped, **{DOCUMENT: document}).drop("_sealed")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Catalyst inlines a regular column's expression into every filter and join condition that uses
    it. It cannot inline generator output, so the columns are wrapped in a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def extract_columns(records: DataFrame, **columns: Column) -> DataFrame:
    """Replace the JSON text in `doc` with columns extracted from it, keeping every row."""
    return with_columns_evaluated_once(parse_documents(records), **columns).drop(
        "doc", DOCUMENT
    )


def readable(records: DataFrame) -> DataFrame:
    """Return the rows whose `doc` is a valid JSON object, with the parsed `document` added."""
    return parse_documents(records).filter(f"{DOCUMENT} IS NOT NULL")


def distinct_documents(records: DataFrame) -> DataFrame:
    """Deduplicate the records and return those with a valid document."""
    return readable(drop_copies(records))


def distinct_shapes(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one `document` with placeholder values per `by` group and shape of valid record.

    `n_records` is the deduplicated record count and `record_id` is the lowest id. Paths and kinds
    can be analyzed on this small result without shuffling any record values.
    """
    shapes = records.select(
        "record_id", *by, normalize_to_shape("doc").alias("doc")
    ).distinct()
    shape_counts = shapes.groupBy(*by, "doc").agg(
        count("*").alias("n_records"), F.min("record_id").alias("record_id")
    )
    return readable(shape_counts).drop("doc")


def get_first_records(
    records: DataFrame,
    n: int,
    get_candidates: Callable[[DataFrame], DataFrame] = drop_copies,
) -> DataFrame:
    """Return the first `n` rows of `get_candidates(records)` by `record_id`, numbered in `row_no`.

    These are almost always among the lowest ids, so an id-only scan finds a cutoff and a
    pushed-down filter reads the rows up to it. Falls back to a full table scan only if duplicates
    or filtered-out rows leave fewer than `n`.
    """
    if n < 1:
        raise ValueError(f"The number of records must be at least 1; got {n}")

    def select_first_n(df: DataFrame) -> DataFrame:
        first_rows = get_candidates(df).orderBy("record_id").limit(n)
        return first_rows.selectExpr(
            "*", "row_number() OVER (ORDER BY record_id) AS row_no"
        )

    lowest_ids = records.select("record_id").orderBy("record_id").limit(n * _SPARE_ROWS)
    cutoff = lowest_ids.agg(F.max("record_id")).first()[0]
    result = checkpoint(select_first_n(records.filter(col("record_id") <= cutoff)))
    return result if result.count() == n else select_first_n(records)


def get_first_documents(records: DataFrame, n: int) -> DataFrame:
    """Return the `n` distinct valid records with the lowest `record_id`."""
    return get_first_records(records, n, distinct_documents)
