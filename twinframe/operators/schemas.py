"""Utilities for Spark schemas whose columns map to document keys.

A key with multiple value kinds gets one column per kind: the first uses the key name, and its
siblings are named `key__1`, `key__2` and so on. Inferred columns store their source key in their
metadata, so an actual key such as `serial__1` is never mistaken for a sibling.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from twinframe.functions.pointers import ROOT, child_path, split_path
from twinframe.storage.files import HadoopFileSystem

_TYPE_OF_KIND = {
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "string": StringType(),
    "object": StructType(),
    "variant": VariantType(),
}

# Parquet cannot store an empty struct, so objects that are always empty get a placeholder field.
_PLACEHOLDER_FIELD = StructField("_empty", BooleanType(), metadata={"filler": True})


class Field(NamedTuple):
    """A top-level or nested column, with its source path, kind and column path (`names`)."""

    path: str
    kind: str
    names: tuple[str, ...] = ()
    metadata: Mapping[str, Any] = {}

    @property
    def sibling(self) -> int:
        """The index of an inferred column among the columns with the same source key."""
        return self.metadata.get("sibling", 0)


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def source_key(column: StructField) -> str | None:
    """Return a column's source key: its `key` metadata, or its name without the `__N` suffix."""
    if column.metadata.get("filler"):
        return None
    return column.metadata.get("key", re.sub(r"__[0-9]+\Z", "", column.name))


def get_field_kind(column: StructField) -> str:
    """Return the value kind a column accepts, raising `TypeError` for unsupported data types."""
    if isinstance(column.dataType, NumericType):
        return "double"
    for kind, data_type in _TYPE_OF_KIND.items():
        if isinstance(column.dataType, type(data_type)):
            return kind
    raise TypeError(
        f"Column {column.name!r} has type {column.dataType.simpleString()}; documents can only"
        " fill numeric, boolean, timestamp, string, struct and variant columns"
    )


def iter_fields(
    schema: StructType, parent_path: str = ROOT, parent_names: tuple[str, ...] = ()
) -> Iterator[Field]:
    """Yield all fields of a schema depth-first, with each struct before its nested fields."""
    for column in schema:
        if (key := source_key(column)) is not None:
            path = child_path(parent_path, key)
            column_names = (*parent_names, column.name)
            yield Field(path, get_field_kind(column), column_names, column.metadata)
            if isinstance(column.dataType, StructType):
                yield from iter_fields(column.dataType, path, column_names)


def extend_schema(
    schema: StructType, observed_fields: Iterable[Field], reserved: Iterable[str] = ()
) -> StructType:
    """Return `schema` with any missing `observed_fields` appended in order as nullable columns.

    Existing columns keep their name, type and position. Arrays and nulls get no column, but their
    keys are never used as sibling names. Spark resolves names case-insensitively, so a key that
    differs only in case from an earlier one, or from a `reserved` top-level name, gets a suffix.
    """
    fields_by_parent = defaultdict(list)
    for field in observed_fields:
        fields_by_parent[field.path.rpartition("/")[0]].append(field)

    def extend(
        struct: StructType, path: str, reserved_names: Iterable[str] = ()
    ) -> StructType:
        extended = StructType()
        for column in _with_new_columns(struct, fields_by_parent[path], reserved_names):
            data_type = column.dataType
            if isinstance(data_type, StructType):
                data_type = extend(data_type, child_path(path, source_key(column)))
            extended.add(column.name, data_type, metadata=column.metadata)
        return extended

    return extend(schema, ROOT, reserved)


def to_parquet_schema(schema: StructType) -> StructType:
    """Return a Parquet-compatible schema that keeps `{}` distinct from a missing key."""
    columns = [
        (
            StructField(
                column.name,
                to_parquet_schema(column.dataType),
                metadata=column.metadata,
            )
            if isinstance(column.dataType, StructType)
            else column
        )
        for column in schema
    ]
    return StructType(columns or [_PLACEHOLDER_FIELD])


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema to a file so that later loads can skip inference.

    Does nothing if the file already contains the same schema. Raises `FileExistsError` if it
    exists with different content.
    """
    fs = HadoopFileSystem(spark, path)
    if not (fs.exists(path) and fs.read_text(path) == schema.json()):
        fs.write_text(path, schema.json())


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema written by `save_schema`."""
    return StructType.fromJson(
        json.loads(HadoopFileSystem(spark, path).read_text(path))
    )


def _with_new_columns(
    struct: StructType, observed_fields: list[Field], reserved: Iterable[str]
) -> Iterator[StructField]:
    yield from struct
    kinds_by_key = defaultdict(list)
    for column in struct:
        kinds_by_key[source_key(column)].append(get_field_kind(column))
    used_names = {_fold_case(name) for name in ("", *reserved, *struct.names)}
    observed_keys = {
        _fold_case(split_path(field.path)[-1]) for field in observed_fields
    }
    for field in observed_fields:
        key = name = split_path(field.path)[-1]
        if field.kind not in _TYPE_OF_KIND or field.kind in kinds_by_key[key]:
            continue
        suffixes = count(1)
        while _fold_case(name) in used_names or (
            name != key and _fold_case(name) in observed_keys
        ):
            name = f"{key}__{next(suffixes)}"
        metadata = {**field.metadata, "key": key, "sibling": len(kinds_by_key[key])}
        yield StructField(name, _TYPE_OF_KIND[field.kind], metadata=metadata)
        kinds_by_key[key].append(field.kind)
        used_names.add(_fold_case(name))


def _fold_case(name: str) -> str:
    return name.upper().lower()
