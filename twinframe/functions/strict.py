"""Strictly typed reads from a VARIANT document: mismatched JSON types yield null, never a cast.

Spark's `try_variant_get` coerces "12" to 12.0 and 1 to true, so each read is guarded by a type
check. Expressions are built as SQL strings, because a wide schema would otherwise require
thousands of JVM calls before the job starts.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from twinframe.functions.pointers import ROOT, split_path
from twinframe.functions.times import timestamp_sql

DOCUMENT = "document"

SCALAR_KINDS = ("double", "boolean", "timestamp", "string")
FIELD_KINDS = (*SCALAR_KINDS, "object")
UNSUPPORTED_KINDS = ("array", "null")

# Value column for each scalar kind in long-format tables (one row per value).
VALUE_COLUMNS = {
    "double": "num_value",
    "boolean": "bool_value",
    "timestamp": "time_value",
    "string": "text_value",
}

_PLAIN_KEY = re.compile(r"[A-Za-z0-9_$]+")


def text_sql(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping `$` to prevent `${...}` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def name_sql(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def interpreted_sql(sql: str) -> str:
    """Bypass code generation for `sql` by wrapping it in a lambda, which Spark interprets."""
    return f"transform(array(0), _ -> {sql})[0]"


def cast_sql(document: str, path: str, sql_type: str) -> str:
    """Build SQL that reads `path` with Spark's lenient cast. Keys may contain any character."""
    source, variant_path = document, "$"
    for key in split_path(path):
        if _PLAIN_KEY.fullmatch(key):
            variant_path += f".{key}"
        else:
            members = (
                f"try_variant_get({source}, '{variant_path}', 'map<string,variant>')"
            )
            source = f"try_element_at({members}, {text_sql(key)})"
            variant_path = "$"
    if (variant_path, sql_type) == ("$", "variant"):
        return source
    return f"try_variant_get({source}, '{variant_path}', {text_sql(sql_type)})"


def is_object_sql(document: str, path: str = ROOT) -> str:
    """Build SQL that checks whether `path` holds an object.

    Only objects can be cast to a struct, and casting to an empty struct is free.
    """
    return f"{cast_sql(document, path, 'struct<>')} IS NOT NULL"


def strict_sql(document: str, path: str, kind: str) -> str:
    """Build SQL that returns the value at `path` if it matches the scalar `kind`, else null."""
    if kind not in SCALAR_KINDS:
        raise ValueError(
            f"Unknown kind {kind!r}; expected one of {', '.join(SCALAR_KINDS)}"
        )
    if kind in ("string", "timestamp"):
        # Strings are the only JSON values that cast to binary.
        text = f"string({cast_sql(document, path, 'binary')})"
        return text if kind == "string" else timestamp_sql(text)
    variant_type = f"substring_index(schema_of_variant({cast_sql(document, path, 'variant')}), '(', 1)"
    accepted_types = (
        "'BOOLEAN'" if kind == "boolean" else "'BIGINT', 'DECIMAL', 'DOUBLE'"
    )
    return f"CASE WHEN {variant_type} IN ({accepted_types}) THEN {cast_sql(document, path, kind)} END"


def read_at(path: str, kind: str, document: str = DOCUMENT) -> Column:
    """Read one of the `SCALAR_KINDS` at a JSON Pointer, returning null on a type mismatch."""
    return expr(strict_sql(document, path, kind))


def string_at(path: str, document: str = DOCUMENT) -> Column:
    """Read any JSON string, including date-time strings."""
    return read_at(path, "string", document)


def double_at(path: str, document: str = DOCUMENT) -> Column:
    """Read any JSON number as the nearest double."""
    return read_at(path, "double", document)


def boolean_at(path: str, document: str = DOCUMENT) -> Column:
    """Read a JSON boolean."""
    return read_at(path, "boolean", document)


def timestamp_at(path: str, document: str = DOCUMENT) -> Column:
    """Read an ISO date-time string as a timestamp."""
    return read_at(path, "timestamp", document)


def is_object_at(path: str, document: str = DOCUMENT) -> Column:
    """Check whether the value is an object, including an empty one. Never returns null."""
    return expr(is_object_sql(document, path))


def value_at(path: str, document: str = DOCUMENT) -> Column:
    """Read the value as a VARIANT: SQL null for a missing key, a variant null for JSON null."""
    return expr(cast_sql(document, path, "variant"))


def members_at(path: str, document: str = DOCUMENT) -> Column:
    """Read an object as a map from key to VARIANT, or null for any other type."""
    return expr(cast_sql(document, path, "map<string,variant>"))


def elements_at(path: str, document: str = DOCUMENT) -> Column:
    """Read a JSON array as an array of VARIANT, or null for any other type."""
    return expr(cast_sql(document, path, "array<variant>"))


def array_length_at(path: str, document: str = DOCUMENT) -> Column:
    """Return the length of an array without copying its elements, or null for any other type."""
    return expr(f"bigint(array_size({cast_sql(document, path, 'array<binary>')}))")
