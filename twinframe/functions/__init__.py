"""Column expressions over JSON documents. All of them run inside the JVM."""

from twinframe.functions.strict import (
    array_length_at,
    boolean_at,
    double_at,
    elements_at,
    is_object_at,
    members_at,
    read_at,
    string_at,
    timestamp_at,
    value_at,
)
from twinframe.functions.times import parse_timestamp, utc_day

__all__ = [
    "array_length_at",
    "boolean_at",
    "double_at",
    "elements_at",
    "is_object_at",
    "members_at",
    "parse_timestamp",
    "read_at",
    "string_at",
    "timestamp_at",
    "utc_day",
    "value_at",
]
