"""Conform documents to a typed schema."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from twinframe.functions.pointers import ROOT, child_path, split_path
from twinframe.functions.strict import (
    DOCUMENT,
    cast_sql,
    is_object_sql,
    name_sql,
    read_at,
    strict_sql,
    text_sql,
)
from twinframe.operators.schemas import as_schema, get_field_kind, source_key

# Resolves a path to the SQL expression for its containing value and the path relative to it.
_Locator = Callable[[str], tuple[str, str | None]]


def conform(
    documents: DataFrame, schema: StructType | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per document: the `keep` columns followed by the `schema` columns.

    Keys match case-sensitively and keys outside the schema are dropped. A missing key or a type
    mismatch yields null; `{}` yields a struct of nulls. A column `key__N` reads `key`, so each
    value populates the sibling columns of a compatible type. This is a single projection and
    also supports streaming DataFrames.
    """
    return documents.select(*keep, *build_typed_columns(schema))


def build_typed_columns(
    schema: StructType | str,
    conditions: Mapping[tuple[str, str], str] | None = None,
    locate: _Locator = lambda path: (DOCUMENT, path),
) -> list[Column]:
    """Build the column expressions for `conform`.

    `conditions` maps a (path, kind) pair to a SQL predicate that must hold to populate that field.
    """
    columns = []
    for field in as_schema(schema):
        column = expr(_column_sql(field, ROOT, conditions or {}, locate))
        if isinstance(field.dataType, StructType):
            column = column.cast(field.dataType.toNullable())
        columns.append(column.alias(field.name, metadata=field.metadata))
    return columns


class DocumentProjection:
    """The subset of a document that the given columns read, as nested structs of VARIANT values.

    A single cast prunes all records in a page to this subset, so unused fields are not shuffled.
    """

    def __init__(self, columns: Iterable[StructField]):
        types_by_key = defaultdict(list)
        for column in columns:
            if (key := source_key(column)) is not None:
                types_by_key[key].append(column.dataType)
        # A key that is also read as a non-object type is not pruned.
        self._parts = {
            key: (
                DocumentProjection(chain(*types))
                if all(isinstance(t, StructType) for t in types)
                else None
            )
            for key, types in types_by_key.items()
        }
        self._names = {key: f"_{index}" for index, key in enumerate(types_by_key)}

    def of_elements(self, path: str) -> Column:
        """Apply the projection to every element of the array at `path`."""
        pruned_sql = cast_sql(DOCUMENT, path, f"array<{self._type_sql(by_key=True)}>")
        return expr(f"CAST({pruned_sql} AS array<{self._type_sql(by_key=False)}>)")

    def locate(self, projected_col: str, path: str) -> tuple[str, str | None]:
        """Resolve `path` in `projected_col` to a SQL expression and subpath (None for a struct)."""
        if path == ROOT:
            return projected_col, None
        key = split_path(path)[0]
        member = f"{projected_col}.{self._names[key]}"
        subpath = path[len(child_path(ROOT, key)) :]
        return (
            self._parts[key].locate(member, subpath)
            if self._parts[key]
            else (member, subpath)
        )

    def _type_sql(self, by_key: bool) -> str:
        members = []
        for key, child in self._parts.items():
            name = name_sql(key) if by_key else self._names[key]
            members.append(f"{name}: {child._type_sql(by_key) if child else 'variant'}")
        return f"struct<{', '.join(members)}>"


def build_flat_columns(
    column_specs: Mapping[str, tuple[str, str]],
) -> dict[str, Column]:
    """Flat strict reads by alias, from `{"town": ("/address/town", "string"), ...}`."""
    return {alias: read_at(path, kind) for alias, (path, kind) in column_specs.items()}


def _column_sql(
    field: StructField,
    parent: str,
    conditions: Mapping[tuple[str, str], str],
    locate: _Locator,
) -> str:
    key = source_key(field)
    kind = get_field_kind(field)
    data_type = field.dataType
    if key is None:
        return f"CAST(NULL AS {data_type.simpleString()})"
    path = child_path(parent, key)
    source, subpath = locate(path)
    if kind == "object":
        members = ", ".join(
            f"{text_sql(member.name)}, {_column_sql(member, path, conditions, locate)}"
            for member in data_type
        )
        is_object = (
            f"{source} IS NOT NULL"
            if subpath is None
            else is_object_sql(source, subpath)
        )
        value = f"CASE WHEN {is_object} THEN named_struct({members}) END"
    elif kind == "variant":
        value = cast_sql(source, subpath, kind)
    elif kind == "double":
        value = _number_sql(source, subpath, data_type)
    else:
        value = strict_sql(source, subpath, kind)
    condition = conditions.get((path, kind))
    return f"CASE WHEN {condition} THEN {value} END" if condition else value


def _number_sql(source: str, path: str, data_type: DataType) -> str:
    """Build SQL to cast a JSON number to `data_type`. Integer types accept only whole numbers."""
    as_double = strict_sql(source, path, "double")
    if isinstance(data_type, DoubleType):
        return as_double
    check = "% 1 = 0" if isinstance(data_type, IntegralType) else "IS NOT NULL"
    as_target_type = cast_sql(source, path, data_type.simpleString())
    return f"CASE WHEN {as_double} {check} THEN {as_target_type} END"
