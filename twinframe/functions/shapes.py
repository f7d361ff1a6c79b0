"""Normalize JSON text to its shape by replacing scalar values with placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace

from twinframe.functions.times import GUARANTEED_VALID_DATE_TIME

# A quote after a letter or digit can only close a string, so this colon always ends a key.
_AFTER_KEY = r':(?<=\w":) ?'

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}\s])"
_POSSIBLE_TIMESTAMP = r"[\d-]{10}[Tt]|[\d-]*+\\"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

# Patterns for values of unambiguous type, each mapped to a placeholder of that type.
_PLACEHOLDERS = {
    f'"{GUARANTEED_VALID_DATE_TIME}"': '"2000-01-01T00:00:00Z"',
    f'"(?!{_POSSIBLE_TIMESTAMP}){_STRING_BODY}"': '""',
    _NUMBER: "0",
}


def normalize_to_shape(column: str) -> Column:
    """Replace JSON scalars in `column` with placeholders, preserving paths, types and validity.

    Each replacement swaps a valid value for another of the same type; unusual values are left
    unchanged. This reduces billions of documents to thousands of shapes without parsing them.
    """
    shape = col(column)
    for pattern, placeholder in _PLACEHOLDERS.items():
        shape = regexp_replace(shape, _AFTER_KEY + pattern, f":{placeholder}")
    return shape
