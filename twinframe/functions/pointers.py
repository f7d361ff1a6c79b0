"""JSON Pointer (RFC 6901) helpers, used throughout the library to address keys at any depth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_count, regexp_replace

ROOT = ""


def child_path(parent: str, key: str) -> str:
    """Return the path of `key` inside the object at `parent`."""
    return f"{parent}/{key.replace('~', '~0').replace('/', '~1')}"


def split_path(path: str) -> list[str]:
    """Split `path` into unescaped keys, starting at the document root."""
    if path != ROOT and not path.startswith("/"):
        raise ValueError(f"A path starts with '/', like '/address/town'; got {path!r}")
    return [
        segment.replace("~1", "/").replace("~0", "~") for segment in path.split("/")[1:]
    ]


def child_path_sql(parent: str, key: str) -> str:
    """Build the SQL equivalent of `child_path` from two SQL expressions."""
    return f"concat({parent}, '/', replace(replace({key}, '~', '~0'), '/', '~1'))"


def parent_path(column: str = "path") -> Column:
    """Return the path of the parent object, or an empty string for a top-level key."""
    return regexp_replace(column, r"/[^/]*\z", "")


def last_key(column: str = "path") -> Column:
    """Return the last key of a path, unescaped."""
    return expr(
        f"replace(replace(substring_index({column}, '/', -1), '~1', '/'), '~0', '~')"
    )


def path_depth(column: str = "path") -> Column:
    """Return the number of keys in a path."""
    return regexp_count(column, lit("/"))
