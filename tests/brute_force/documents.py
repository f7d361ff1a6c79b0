"""JSON parsing, type inference and strictly typed field access."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

SCALARS = ("double", "boolean", "timestamp", "string")
FIELDS = (*SCALARS, "object")
MISSING = object()

_DATE_TIME = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)[Tt](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?"
    r"(?:(?:[Zz]|([+-])(\d\d):(\d\d)(?::(\d\d))?)(?:\[[^\]]+\])?)?",
    re.ASCII,
)


def parse(text):
    """Parse `text` as a JSON object. Return None if it is malformed or not an object."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=float,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_timestamp(text):
    match = _DATE_TIME.fullmatch(text)
    if not match:
        return None
    *datetime_parts, fraction, sign, hours, minutes, seconds = match.groups(default="0")
    offset = timedelta(hours=int(hours), minutes=int(minutes), seconds=int(seconds))
    if int(minutes) > 59 or int(seconds) > 59 or offset > timedelta(hours=18):
        return None
    try:
        local_time = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]), UTC
        )
    except ValueError:
        return None
    return local_time + offset if sign == "-" else local_time - offset


def kind(value):
    if isinstance(value, str):
        return "timestamp" if parse_timestamp(value) else "string"
    type_names = {float: "double", bool: "boolean", dict: "object", list: "array"}
    return type_names.get(type(value), "null")


def unescape(segment):
    return segment.replace("~1", "/").replace("~0", "~")


def find(document, path):
    for segment in path.split("/")[1:]:
        if not isinstance(document, dict):
            return MISSING
        document = document.get(unescape(segment), MISSING)
    return document


def read(document, path, dtype="string"):
    value = find(document, path)
    if dtype == "timestamp":
        return parse_timestamp(value) if isinstance(value, str) else None
    python_types = {"string": str, "double": float, "boolean": bool, "object": dict}
    return value if type(value) is python_types[dtype] else None


def read_fields(document, *specs):
    """Strict reads for specs such as "/name" (a string) and "/area:double"."""
    return tuple(read(document, *spec.split(":")) for spec in specs)


def walk(document, parent_path=""):
    """Recursively yield (path, type, value) for every key in the document."""
    for key, value in document.items() if isinstance(document, dict) else ():
        path = parent_path + "/" + key.replace("~", "~0").replace("/", "~1")
        yield path, kind(value), value
        yield from walk(value, path)


def properties(document):
    return {key: value for key, value in document.items() if not key.startswith("$")}


def infer(documents):
    """Infer a schema as {(path, type): sibling index}, numbering each path's types in first-seen order."""
    schema, type_counts = {}, Counter()
    for document in documents:
        for path, dtype, _ in walk(document):
            if dtype in FIELDS and (path, dtype) not in schema:
                schema[path, dtype] = type_counts[path]
                type_counts[path] += 1
    return schema


def to_value_columns(dtype, value):
    """Return the four typed value columns, with `value` in the `dtype` column and None elsewhere."""
    return tuple(value if dtype == scalar_type else None for scalar_type in SCALARS)


def cells(document, schema):
    for (path, dtype), sibling_index in schema.items():
        if dtype in SCALARS and (value := read(document, path, dtype)) is not None:
            yield path, dtype, sibling_index, *to_value_columns(dtype, value)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def drop_nulls(values):
    return [value for value in values if value is not None]
