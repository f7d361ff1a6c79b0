"""Field-level views of a typed table, with the same output columns for any input schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, count, expr, lit, size
from pyspark.sql.types import StructType

from twinframe.functions.strict import (
    SCALAR_KINDS,
    VALUE_COLUMNS,
    interpreted_sql,
    name_sql,
    text_sql,
)
from twinframe.operators.documents import with_columns_evaluated_once
from twinframe.operators.schemas import Field, iter_fields


def cells(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null scalar field.

    The output has the `keep` columns, `path`, `kind`, `sibling` and the value columns.
    """
    renamed, fields = _scalar_fields(df, keep)
    arrays, indexed_fields = {}, []
    for kind in SCALAR_KINDS:
        field_exprs = [sql for sql, field in fields.items() if field.kind == kind]
        array_sql = f"CAST(array({', '.join(field_exprs)}) AS ARRAY<{kind}>)"
        arrays[f"_{kind}s"] = expr(interpreted_sql(array_sql))
        indexed_fields += enumerate(fields[sql] for sql in field_exprs)
    value_exprs = [
        f"CASE WHEN kind = '{kind}' THEN get(_{kind}s, _slot) END AS {column}"
        for kind, column in VALUE_COLUMNS.items()
    ]
    return (
        with_columns_evaluated_once(renamed, **arrays)
        .selectExpr(*keep, *arrays, _field_rows_sql(indexed_fields))
        .selectExpr(*keep, "path", "kind", "sibling", *value_exprs)
        .dropna(how="all", subset=list(VALUE_COLUMNS.values()))
    )


def compute_field_stats(
    df: DataFrame,
    skip: Sequence[str],
    by: Sequence[str] = (),
    notes: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_rows`, `n_filled` and `newest_time` per `by` group and scalar field.

    Fields are identified by `path`, `kind` and `sibling`. `skip` lists the non-document columns,
    and `notes` lists the field metadata keys to return as strings. Aggregation happens before
    unpivoting, so only the totals are expanded into rows.
    """
    renamed, fields = _scalar_fields(df, skip)
    counts_sql = ", ".join(f"count({sql})" for sql in fields)
    max_times_sql = ", ".join(
        f"max({sql})" if field.kind == "timestamp" else "NULL"
        for sql, field in fields.items()
    )
    totals = renamed.groupBy(*by).agg(
        count("*").alias("n_rows"),
        expr(f"CAST(array({counts_sql}) AS ARRAY<BIGINT>) AS counts"),
        expr(f"CAST(array({max_times_sql}) AS ARRAY<TIMESTAMP>) AS times"),
    )
    per_field = totals.selectExpr(
        "*", _field_rows_sql(list(enumerate(fields.values())), notes)
    )
    stat_exprs = ["counts[_slot] AS n_filled", "times[_slot] AS newest_time"]
    return per_field.selectExpr(
        *by, "path", "kind", "sibling", "n_rows", *stat_exprs, *notes
    )


def field_value(schema: StructType, path: str, kind: str) -> Column:
    """Return the column with the given path and scalar kind, or null if the schema has none."""
    matches = (
        _column(field) for field in iter_fields(schema) if field[:2] == (path, kind)
    )
    return next(matches, lit(None).cast(kind))


def count_non_null_fields(schema: StructType) -> Column:
    """Count the non-null scalar fields in each row, including nested fields."""
    is_null = [
        _column(field).isNull()
        for field in iter_fields(schema)
        if field.kind in SCALAR_KINDS
    ]
    return size(array_remove(array(lit(True), *is_null), True))


def _column(field: Field) -> Column:
    return col(".".join(map(name_sql, field.names)))


def _scalar_fields(
    df: DataFrame, skip: Sequence[str]
) -> tuple[DataFrame, dict[str, Field]]:
    """Return `df` with typed columns safely aliased, and its scalar fields by SQL expression."""
    names, fields = [], {}
    for index, column in enumerate(df.schema):
        names.append(column.name if column.name in skip else f"_c{index}")
        for field in iter_fields(StructType([] if column.name in skip else [column])):
            if field.kind in SCALAR_KINDS:
                accessor = "".join(f"[{text_sql(name)}]" for name in field.names[1:])
                fields[names[-1] + accessor] = field
    return df.toDF(*names), fields


def _field_rows_sql(
    indexed_fields: list[tuple[int, Field]], notes: Sequence[str] = ()
) -> str:
    """Build generator SQL that emits one row per field, with its array index and metadata."""
    names = ["path", "kind", *notes]
    rows = []
    for index, field in indexed_fields:
        values = [field.path, field.kind, *(field.metadata[key] for key in notes)]
        rows.append(
            f"struct({index}, {field.sibling}, {', '.join(map(text_sql, values))})"
        )
    row_schema = ", ".join(
        ["_slot: INT", "sibling: INT", *(f"{name}: STRING" for name in names)]
    )
    return f"inline(CAST(array({', '.join(rows)}) AS ARRAY<STRUCT<{row_schema}>>))"
