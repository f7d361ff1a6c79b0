"""Flatten documents into one row per key, at any depth, with the kind of each value."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from twinframe.functions.pointers import ROOT, child_path_sql
from twinframe.functions.strict import DOCUMENT, is_object_sql, strict_sql
from twinframe.functions.times import timestamp_sql

# Nesting levels expanded with codegen. Deeper objects are rare and use an interpreted loop.
_COMPILED_LEVELS = 4

# The interpreted loop nests two loops of this length to cover the JSON parser's 1,000-level limit.
_LOOP_LENGTH = 32

_EMPTY_ENTRIES_SQL = "CAST(array() AS ARRAY<STRUCT<path: STRING, value: VARIANT>>)"

# Builds the SQL expression that expands a value into key-value entries.
_Parts = Callable[[str], str]


def flatten(
    documents: DataFrame,
    keep_cols: Sequence[str] = (),
    *,
    properties_only: bool = False,
    with_root: bool = False,
) -> DataFrame:
    """Return one row per key with `keep_cols`, `path` and the `describe_values` columns.

    Arrays are not expanded. `properties_only` excludes top-level keys starting with `$` and their
    descendants. `with_root` adds a row with an empty path for the document itself, so documents
    can be counted in the same pass. Requires no shuffle and supports streaming DataFrames.
    """
    return describe_values(
        _values(documents, keep_cols, _members_sql, properties_only, with_root)
    )


def flatten_arrays(documents: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return a row for each array element and each value nested in it, which `flatten` omits.

    The output has `keep_cols`, `array_path`, the element's `pos`, the value's `inner_path` relative
    to the element (nested arrays are addressed by index), and the `describe_values` columns.
    """
    elements = _values(documents, keep_cols, _members_sql).selectExpr(
        *keep_cols,
        "path AS array_path",
        f"posexplode(try_cast(value AS ARRAY<VARIANT>)) AS (pos, {DOCUMENT})",
    )
    nested = _values(
        elements, [*keep_cols, "array_path", "pos"], _children_sql, with_root=True
    )
    return describe_values(nested.withColumnRenamed("path", "inner_path"))


def describe_values(df: DataFrame) -> DataFrame:
    """Replace the VARIANT `value` with `kind` and typed columns, filling only the matching one."""
    kind_sql = f"""
        CASE WHEN time_value IS NOT NULL THEN 'timestamp'
             WHEN _text IS NOT NULL THEN 'string'
             WHEN {is_object_sql("value")} THEN 'object'
             WHEN is_variant_null(value) THEN 'null'
             WHEN try_cast(value AS ARRAY<BINARY>) IS NOT NULL THEN 'array'
             WHEN schema_of_variant(value) = 'BOOLEAN' THEN 'boolean'
             WHEN value IS NOT NULL THEN 'double' END"""
    return (
        df.selectExpr("*", f"{strict_sql('value', ROOT, 'string')} AS _text")
        .selectExpr("*", f"{timestamp_sql('_text')} AS time_value")
        .selectExpr("*", f"explode(array({kind_sql})) AS kind")
        .selectExpr(
            "* EXCEPT (value, _text, time_value)",
            "CASE WHEN kind = 'double' THEN try_cast(value AS DOUBLE) END AS num_value",
            "CASE WHEN kind = 'boolean' THEN try_cast(value AS BOOLEAN) END AS bool_value",
            "time_value",
            "CASE WHEN kind = 'string' THEN _text END AS text_value",
        )
    )


def _values(
    documents: DataFrame,
    keep_cols: Sequence[str],
    expand_sql: _Parts,
    properties_only: bool = False,
    with_root: bool = False,
) -> DataFrame:
    df = documents.selectExpr(
        *keep_cols, "'' AS path", f"{DOCUMENT} AS value", "true AS _unopened"
    )
    df = _flatten_level(df, keep_cols, expand_sql)
    if properties_only:
        df = df.filter("NOT startswith(path, '/$')")
    if not with_root:
        df = df.filter("_unopened")
    for _ in range(_COMPILED_LEVELS - 1):
        df = _flatten_level(df, keep_cols, expand_sql)
    return _flatten_remaining_levels(df, keep_cols, expand_sql)


def _members_sql(value: str) -> str:
    return f"map_entries(try_cast({value} AS MAP<STRING, VARIANT>))"


def _children_sql(value: str) -> str:
    to_entry = (
        "(element, index) -> named_struct('key', string(index), 'value', element)"
    )
    array_entries = f"transform(try_cast({value} AS ARRAY<VARIANT>), {to_entry})"
    return f"coalesce({_members_sql(value)}, {array_entries})"


def _flatten_level(
    df: DataFrame, keep_cols: Sequence[str], expand_sql: _Parts
) -> DataFrame:
    """Add a row per member of each unexpanded object. A null member preserves the parent row."""
    members = f"CASE WHEN _unopened THEN array_append({expand_sql('value')}, NULL) END"
    return df.selectExpr("*", f"explode_outer({members}) AS _member").selectExpr(
        *keep_cols,
        f"if(_member IS NULL, path, {child_path_sql('path', '_member.key')}) AS path",
        "coalesce(_member.value, value) AS value",
        "_member IS NOT NULL AS _unopened",
    )


def _flatten_remaining_levels(
    df: DataFrame, keep_cols: Sequence[str], expand_sql: _Parts
) -> DataFrame:
    """Replace each unexpanded object with rows for itself and its descendants, breadth-first."""
    child = f"named_struct('path', {child_path_sql('parent.path', 'm.key')}, 'value', m.value)"
    children = f"coalesce(transform({expand_sql('parent.value')}, m -> {child}), {_EMPTY_ENTRIES_SQL})"
    next_level = f"""
        (walk, step) -> if(array_size(walk.level) = 0, walk, named_struct(
            'found', concat(walk.found, walk.level),
            'level', flatten(transform(walk.level, parent -> {children}))))"""
    subtree = f"""
        aggregate(
            sequence(1, {_LOOP_LENGTH}),
            named_struct('found', {_EMPTY_ENTRIES_SQL}, 'level', array(struct(path, value))),
            (so_far, lap) -> if(array_size(so_far.level) = 0, so_far,
                                aggregate(sequence(1, {_LOOP_LENGTH}), so_far, {next_level})),
            done -> done.found)"""
    entries = (
        f"CASE WHEN _unopened AND {expand_sql('value')} IS NOT NULL THEN {subtree} END"
    )
    return df.selectExpr("*", f"explode_outer({entries}) AS _entry").selectExpr(
        *keep_cols,
        "coalesce(_entry.path, path) AS path",
        "coalesce(_entry.value, value) AS value",
    )
