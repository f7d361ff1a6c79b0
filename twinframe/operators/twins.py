"""Operators for twins: latest state, filtering and property change detection."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_filter,
    struct,
    to_json,
    when,
)

from twinframe.functions import members_at, string_at, timestamp_at
from twinframe.functions.pointers import ROOT
from twinframe.functions.strict import DOCUMENT, SCALAR_KINDS, VALUE_COLUMNS, cast_sql
from twinframe.functions.times import MICROS_PER_DAY
from twinframe.operators.conform import build_flat_columns
from twinframe.operators.documents import parse_documents, with_columns_evaluated_once
from twinframe.operators.flatten import describe_values, flatten
from twinframe.operators.keyed import newest, apply_bloom_filter

# JSON pointers to a twin document's ID, ETag, metadata and model.
ID_PATH = "/$dtId"
ETAG_PATH = "/$etag"
METADATA_PATH = "/$metadata"
MODEL_PATH = "/$metadata/$model"

# A later export always takes precedence, even over late-arriving rows from an older export.
EXPORT_ORDER = ["export_no", "record_id"]

# Above this many IDs, searching the raw JSON for each one costs more than parsing it.
_MAX_IDS_TO_SEARCH = 32


def identity_columns() -> dict[str, Column]:
    """Return expressions for the fields common to all twins: `etag`, `model` and `name`."""
    return {
        "etag": string_at(ETAG_PATH),
        "model": string_at(MODEL_PATH),
        "name": string_at("/name"),
    }


def property_keys() -> Column:
    """Return a document's sorted top-level keys, excluding those that start with `$`."""
    members_sql = cast_sql(DOCUMENT, ROOT, "map<string,struct<>>")
    return expr(
        f"sort_array(filter(map_keys({members_sql}), key -> NOT startswith(key, '$')))"
    )


def with_twin_identity(records: DataFrame, **columns: Column) -> DataFrame:
    """Add `document`, `twin_id` and the given `columns` to twin records, preserving every row."""
    return with_columns_evaluated_once(
        parse_documents(records), twin_id=string_at(ID_PATH), **columns
    )


def get_latest_twins(records: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest record per twin, with `twin_id`, the record's own columns and `columns`.

    `columns` are extracted before the shuffle, so the rest of the document is not shuffled.
    """
    twins = with_twin_identity(records, **columns).filter("twin_id IS NOT NULL")
    return newest(twins.drop("doc", DOCUMENT), ["twin_id"], EXPORT_ORDER)


def get_latest_twin_documents(
    records: DataFrame, twin_ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest record per twin, with its `model` and full `document`.

    If `twin_ids` is given, a Bloom filter on its `twin_id` column drops nearly all other twins
    before the shuffle.
    """
    twins = with_twin_identity(records, model=string_at(MODEL_PATH)).filter(
        "twin_id IS NOT NULL"
    )
    if twin_ids is not None:
        twins = apply_bloom_filter(twins, twin_ids, "twin_id")
    return newest(twins.drop("doc"), ["twin_id"], EXPORT_ORDER)


def select_twin_properties(
    records: DataFrame, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select properties of the latest twins as flat columns, given `{alias: (path, kind)}`."""
    selected = struct(
        *(column.alias(name) for name, column in build_flat_columns(fields).items())
    )
    return get_latest_twins(records, picked=selected).select("twin_id", "picked.*")


def get_twins_by_ids(
    records: DataFrame, ids: Sequence[str], **columns: Column
) -> DataFrame:
    """Return the latest record for each twin whose ID exactly matches one of `ids`.

    An ID without special characters appears in JSON either verbatim or with a Unicode escape, so
    a substring prefilter can discard all other documents without parsing them.
    """
    if len(ids) <= _MAX_IDS_TO_SEARCH and not any(
        re.search(r'["\\/\x00-\x1f]', i) for i in ids
    ):
        records = records.filter(reduce(or_, map(col("doc").contains, ["\\u", *ids])))
    return get_latest_twins(records, **columns).filter(col("twin_id").isin(list(ids)))


def get_twins_by_model(records: DataFrame, model: str, **columns: Column) -> DataFrame:
    """Return the twins whose latest record exactly matches `model`, including its version."""
    is_match = string_at(MODEL_PATH) == model
    fields = struct(
        lit(model).alias("model"), *(c.alias(name) for name, c in columns.items())
    )
    twins = get_latest_twins(records, _match=when(is_match, fields)).filter(
        "_match IS NOT NULL"
    )
    return twins.select("*", "_match.*").drop("_match")


def get_property_updates(records: DataFrame) -> DataFrame:
    """Return each property's last update time from the metadata of each twin's latest record."""
    twins = get_latest_twins(records, metadata=members_at(METADATA_PATH))
    updates = _extract_update_times(twins).filter("property IS NOT NULL")
    return updates.select("twin_id", "property", "updated_at")


def compute_freshness(records: DataFrame, stale_after_days: int) -> DataFrame:
    """Return each latest twin's last update and whether the twin was stale when fetched."""
    twins = get_latest_twins(
        records, model=string_at(MODEL_PATH), metadata=members_at(METADATA_PATH)
    )
    sort_key_sql = "struct(-unix_micros(updated_at), property, updated_at)"
    age_micros_sql = "unix_micros(fetched_at) - unix_micros(last.updated_at)"
    return (
        _extract_update_times(twins)
        .groupBy("twin_id", "model", "fetched_at")
        .agg(expr(f"min({sort_key_sql}) FILTER (WHERE updated_at IS NOT NULL) AS last"))
        .selectExpr(
            "twin_id",
            "model",
            "last.updated_at AS last_update",
            "last.property AS last_property",
            f"""CASE WHEN last IS NULL THEN 'unknown'
                     WHEN {age_micros_sql} > {stale_after_days * MICROS_PER_DAY} THEN 'stale'
                     ELSE 'fresh' END AS freshness""",
        )
    )


def extract_property_observations(records: DataFrame) -> DataFrame:
    """Return one row per scalar property of every record that has a twin ID.

    `updated_at` is the property's `lastUpdateTime`, falling back to the record's `fetched_at`.
    """
    twins = with_twin_identity(records, metadata=members_at(METADATA_PATH)).filter(
        "twin_id IS NOT NULL"
    )
    members = twins.select("*", explode(members_at(ROOT)).alias("property", "value"))
    properties = describe_values(members.filter("NOT startswith(property, '$')"))
    last_update_time = timestamp_at(
        "/lastUpdateTime", "try_element_at(metadata, property)"
    )
    return properties.filter(f"kind IN {SCALAR_KINDS}").select(
        "twin_id",
        "property",
        coalesce(last_update_time, "fetched_at").alias("updated_at"),
        "record_id",
        "kind",
        *VALUE_COLUMNS.values(),
    )


def detect_property_changes(records: DataFrame) -> DataFrame:
    """Find property paths `added`, `removed`, `retyped` or `changed` since a twin's prior export.

    System keys are dropped before the shuffle. Most twins keep the same properties between
    exports, so only the documents that differ are flattened.
    """
    twins = with_twin_identity(records).filter("twin_id IS NOT NULL")
    versions = _drop_system_keys(twins).select("twin_id", *EXPORT_ORDER, "doc")
    snapshots = newest(versions, ["twin_id", "export_no"], ["record_id"])
    changed = (
        snapshots.selectExpr(
            "*", "lag(doc) OVER (PARTITION BY twin_id ORDER BY export_no) AS old"
        )
        .filter("doc <> old")
        .selectExpr(
            "twin_id",
            "export_no",
            "explode(map('old', old, 'new', doc)) AS (side, doc)",
        )
    )
    values = flatten(
        parse_documents(changed), ["twin_id", "export_no", "side"], properties_only=True
    )
    value_sql = f"struct(kind, {', '.join(VALUE_COLUMNS.values())})"
    return (
        values.groupBy("twin_id", "export_no", "path")
        .agg(
            *(
                expr(f"max({value_sql}) FILTER (WHERE side = '{s}') AS {s}")
                for s in ("old", "new")
            )
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "twin_id",
            "export_no",
            "path",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN old.kind <> new.kind THEN 'retyped'
                    ELSE 'changed' END AS change_type""",
            "old.kind AS old_kind",
            "new.kind AS new_kind",
        )
    )


def _drop_system_keys(twins: DataFrame) -> DataFrame:
    """Serialize `document` back into `doc`, without the top-level keys that start with `$`.

    Spark serializes a number that overflows a double as the string "Infinity", which changes its
    kind. Documents that may be affected keep their original JSON.
    """
    properties = map_filter(members_at(ROOT), lambda key, _: ~key.startswith("$"))
    serialized = with_columns_evaluated_once(twins, _properties=to_json(properties))
    json_text = expr("if(contains(_properties, 'Infinity'), doc, _properties)")
    return serialized.withColumn("doc", json_text).drop("_properties")


def _extract_update_times(twins: DataFrame) -> DataFrame:
    """Return one row per metadata key, at least one per twin; `property` is null for `$` keys."""
    entries = twins.selectExpr("*", "explode_outer(metadata) AS (key, entry)")
    is_property = ~col("key").startswith("$")
    return with_columns_evaluated_once(
        entries,
        property=when(is_property, col("key")),
        updated_at=when(is_property, timestamp_at("/lastUpdateTime", "entry")),
    )
