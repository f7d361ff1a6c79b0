"""Schema inference by aggregation: count records per path and kind, then derive the schema.

The kinds of a key are ordered by the earliest position at which each appears, so the result does
not depend on how the documents are partitioned.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    upper,
    zeroifnull,
)
from pyspark.sql.types import StructType

from twinframe.functions.pointers import last_key, parent_path, path_depth
from twinframe.functions.strict import DOCUMENT, FIELD_KINDS, UNSUPPORTED_KINDS
from twinframe.operators.documents import distinct_shapes
from twinframe.operators.flatten import flatten
from twinframe.operators.keyed import assign_range_blocks, with_running_aggregate
from twinframe.operators.schemas import Field, extend_schema, iter_fields
from twinframe.storage import checkpoint

DEFAULT_SAMPLE_SIZE = 30

UnsupportedPolicy = Literal["skip", "keep", "fail"]


class SchemaError(ValueError):
    """Raised when a schema cannot be inferred from the documents."""


def type_census(
    documents: DataFrame,
    order: Sequence[str] = ("record_id",),
    by: Sequence[str] = (),
    with_root: bool = False,
) -> DataFrame:
    """Compute `n_records` and `first_seen` (the minimum `order`) per `by`, `path` and `kind`."""
    values = flatten(documents, list(dict.fromkeys([*by, *order])), with_root=with_root)
    position = order[0] if len(order) == 1 else struct(*order)
    return values.groupBy(*by, "path", "kind").agg(
        count("*").alias("n_records"), F.min(position).alias("first_seen")
    )


def count_record_types(
    records: DataFrame, by: Sequence[str] = (), with_root: bool = False
) -> DataFrame:
    """Compute `type_census` for raw records ordered by `record_id`, counting duplicates once."""
    shapes = distinct_shapes(records, by)
    values = flatten(shapes, [*by, "n_records", "record_id"], with_root=with_root)
    return values.groupBy(*by, "path", "kind").agg(
        F.sum("n_records").alias("n_records"), F.min("record_id").alias("first_seen")
    )


def infer_schema(
    documents: DataFrame,
    order: Sequence[str] = ("record_id",),
    sample: int | None = DEFAULT_SAMPLE_SIZE,
    unsupported: UnsupportedPolicy = "skip",
    reserved: Iterable[str] = (),
    max_fields: int | None = None,
) -> StructType:
    """Infer a schema from the first `sample` documents by `order`, or all if `sample` is None.

    Raises `SchemaError` if there are no documents or the schema exceeds `max_fields`. That limit
    guards against documents that use IDs as keys and is disabled by default.
    """
    if sample is not None:
        if sample < 1:
            raise ValueError(f"The sample must hold at least 1 record; got {sample}")
        documents = documents.orderBy(*order).limit(sample)
    type_counts = collect_type_counts(
        type_census(documents, order, with_root=True), unsupported, max_fields
    )
    if not type_counts:
        raise SchemaError("There are no records to infer a schema from")
    return schema_from_type_counts(
        type_counts, unsupported=unsupported, reserved=reserved
    )


def infer_schemas(
    documents: DataFrame,
    by: str,
    order: Sequence[str],
    base: StructType | None = None,
    reserved: Iterable[str] = (),
) -> dict[str, StructType]:
    """Infer a schema for each value of the `by` column in a single pass over all documents.

    Values nested in a VARIANT column of `base` stay there and do not get their own columns.
    """
    type_counts = type_census(documents, order, [by], with_root=True)
    for field in iter_fields(base or StructType()):
        if field.kind == "variant":
            type_counts = type_counts.filter(
                ~concat("path", lit("/")).startswith(f"{field.path}/")
            )
    counts_by_group = defaultdict(list)
    for row in collect_type_counts(type_counts):
        counts_by_group[row[by]].append(row)
    return {
        group: schema_from_type_counts(group_counts, base, reserved=reserved)
        for group, group_counts in counts_by_group.items()
    }


def collect_type_counts(
    type_counts: DataFrame,
    unsupported: UnsupportedPolicy = "skip",
    max_fields: int | None = None,
) -> list[Row]:
    """Collect the type counts that affect the schema, in order of first appearance.

    Skipped arrays and nulls matter only if their key looks like a sibling column name (`key__1`).
    """
    is_field = col("kind").isin(*FIELD_KINDS)
    if max_fields is not None:
        type_counts = checkpoint(type_counts)
        if type_counts.filter(is_field & (col("path") != "")).count() > max_fields:
            raise SchemaError(
                f"The documents hold more than {max_fields} fields. Look at their type census,"
                " and declare a schema that reads the wide objects as VARIANT"
            )
    if unsupported == "skip":
        type_counts = type_counts.filter(is_field | col("path").rlike(r"__[0-9]+\z"))
    rows = type_counts.withColumn("last_key", last_key()).collect()
    return sorted(rows, key=lambda row: (row.first_seen, row.last_key, row.path))


def schema_from_type_counts(
    type_counts: Iterable[Row],
    base: StructType | None = None,
    unsupported: UnsupportedPolicy = "skip",
    reserved: Iterable[str] = (),
) -> StructType:
    """Build a nested schema from collected type counts, extending `base`.

    Arrays and nulls have no column type. `skip` omits them, `fail` raises an error, and `keep`
    maps arrays to VARIANT and always-null keys to STRING.
    """
    fields = [Field(row["path"], row["kind"]) for row in type_counts if row["path"]]
    if unsupported == "keep":
        fields = _with_fallback_kinds(fields)
    elif unsupported == "fail":
        for field in fields:
            if field.kind in UNSUPPORTED_KINDS:
                raise SchemaError(
                    f"No column type fits the {field.kind} at {field.path}"
                )
    elif unsupported != "skip":
        raise ValueError(
            f"unsupported must be 'skip', 'keep' or 'fail'; got {unsupported!r}"
        )
    return extend_schema(base or StructType(), fields, reserved)


def union_documents(
    *inputs: DataFrame, order: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Union sets of documents so they can be typed together, ordered by `input_no, *order`.

    Types are applied afterwards because Spark cannot union a string and a double column.
    """
    numbered_inputs = [
        documents.select(lit(input_no).alias("input_no"), *order, DOCUMENT)
        for input_no, documents in enumerate(inputs)
    ]
    return reduce(DataFrame.unionByName, numbered_inputs)


def number_siblings(type_counts: DataFrame) -> DataFrame:
    """Return the type counts that map to columns, with a zero-based `sibling` index per path."""
    row_number = F.row_number().over(Window.partitionBy("path").orderBy("first_seen"))
    return _fields(type_counts).withColumn("sibling", row_number - 1)


def resolve_type_conflicts(type_counts: DataFrame) -> DataFrame:
    """Return the fields of paths with multiple kinds, each with its assigned `column_name`.

    Later siblings are named `key__1`, `key__2` and so on, skipping names used by existing keys.
    """
    type_counts = checkpoint(type_counts)
    conflicts = (
        number_siblings(type_counts)
        .withColumn("n_kinds", count("*").over(Window.partitionBy("path")))
        .filter("n_kinds > 1")
    )
    # Sibling n gets the nth free suffix: n plus the count of existing suffixes with free_below < n.
    suffix_pattern = r"(?s)^(.*)__([1-9][0-9]{0,8})\z"
    existing_suffixes = (
        type_counts.filter(col("path").rlike(suffix_pattern))
        .select(
            regexp_extract("path", suffix_pattern, 1).alias("path"),
            regexp_extract("path", suffix_pattern, 2).cast("int").alias("suffix"),
        )
        .distinct()
        .selectExpr(
            "path",
            "suffix - row_number() OVER (PARTITION BY path ORDER BY suffix) AS free_below",
        )
    )
    return (
        conflicts.join(existing_suffixes, "path", "left")
        .groupBy("path", "kind", "sibling", "n_records", "first_seen")
        .agg(expr("sibling + count_if(free_below < sibling) AS suffix"))
        .withColumn(
            "column_name", concat_ws("__", last_key(), expr("nullif(suffix, 0)"))
        )
        .select("path", "kind", "sibling", "column_name", "n_records", "first_seen")
    )


def find_case_collisions(type_counts: DataFrame) -> DataFrame:
    """Find keys of an object that collide case-insensitively in Spark, with their `first_path`."""
    keys = (
        _fields(type_counts)
        .groupBy("path")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    window = Window.partitionBy(parent_path(), lower(upper(last_key())))
    return (
        keys.withColumn(
            "first_path", min_by("path", struct("first_seen", "path")).over(window)
        )
        .withColumn("n_spellings", count("*").over(window))
        .filter("n_spellings > 1")
    )


def describe_nested_fields(type_counts: DataFrame) -> DataFrame:
    """Return one row per field of the merged schema, with its parent, ordinal and child count."""
    fields = checkpoint(_fields(type_counts)).withColumns(
        {"parent_path": parent_path(), "field_key": last_key(), "depth": path_depth()}
    )
    children = fields.groupBy(
        col("parent_path").alias("path"), lit("object").alias("kind")
    )
    order = ["first_seen", "field_key"]
    blocks = assign_range_blocks(fields.withColumn("one", lit(1)), "parent_path", order)
    ranked = with_running_aggregate(
        blocks, "n_before", F.sum, "one", key="parent_path", order=order
    )
    return ranked.join(children.count(), ["path", "kind"], "left").select(
        "path",
        "kind",
        "parent_path",
        "field_key",
        "depth",
        zeroifnull("n_before").cast("int").alias("ordinal"),
        zeroifnull("count").alias("n_children"),
    )


def _fields(type_counts: DataFrame) -> DataFrame:
    return type_counts.filter(col("kind").isin(*FIELD_KINDS))


def _with_fallback_kinds(fields: list[Field]) -> list[Field]:
    typed_paths = {field.path for field in fields if field.kind != "null"}
    fallback_kinds = {"array": "variant", "null": "string"}
    return [
        field._replace(kind=fallback_kinds.get(field.kind, field.kind))
        for field in fields
        if field.kind != "null" or field.path not in typed_paths
    ]
