import re
from collections import Counter
from itertools import count, pairwise

from tests.brute_force.documents import (
    FIELDS,
    SCALARS,
    group_by_key,
    infer,
    drop_nulls,
    properties,
    unescape,
    walk,
)


def index_record_ids_by_field(records):
    """Map each (path, type) to the ids of the records containing it, ascending for input sorted by id."""
    return group_by_key(
        ((path, dtype), r.record_id) for r in records for path, dtype, _ in walk(r.json)
    )


def schema_type_census(data):
    return [
        (*field, len(ids), ids[0])
        for field, ids in index_record_ids_by_field(
            data.readable("twin_records")
        ).items()
    ]


def schema_sampled(data):
    sample = data.readable("reading_records")[:30]
    ids_by_field = index_record_ids_by_field(sample)
    for field, sibling_index in infer(record.json for record in sample).items():
        yield *field, sibling_index, len(ids_by_field[field])


def schema_union_models(data):
    models_by_field = group_by_key(
        ((path, dtype), twin.model)
        for twin in data.twins.values()
        for path, dtype, _ in walk(properties(twin.json))
        if dtype in FIELDS
    )
    for field, models in models_by_field.items():
        distinct_models = set(drop_nulls(models))
        n_missing = len(data.twins) - len(models)
        yield *field, len(models), len(distinct_models), min(
            distinct_models, default=None
        ), n_missing


def schema_merge_nested(data):
    children = group_by_key(
        (
            path.rpartition("/")[0],
            (ids[0], unescape(path.rpartition("/")[2]), path, dtype),
        )
        for (path, dtype), ids in index_record_ids_by_field(
            data.readable("twin_records")
        ).items()
        if dtype in FIELDS
    )
    for parent, fields in children.items():
        for ordinal, (_, key, path, dtype) in enumerate(sorted(fields)):
            n_children = len(children.get(path, [])) if dtype == "object" else 0
            yield path, dtype, parent, key, path.count("/"), ordinal, n_children


def schema_split_conflicts(data):
    ids_by_field = index_record_ids_by_field(data.readable("twin_records"))
    existing_paths = {path for path, _ in ids_by_field}
    for path, dtypes in group_by_key(
        (path, dtype) for path, dtype in ids_by_field if dtype in FIELDS
    ).items():
        unused_paths = (
            f"{path}__{n}" for n in count(1) if f"{path}__{n}" not in existing_paths
        )
        for sibling_index, dtype in enumerate(dtypes if len(dtypes) > 1 else []):
            name = unescape(
                (next(unused_paths) if sibling_index else path).rpartition("/")[2]
            )
            yield path, dtype, sibling_index, name, len(
                ids_by_field[path, dtype]
            ), ids_by_field[path, dtype][0]


def schema_case_clashes(data):
    ids_by_field = index_record_ids_by_field(data.readable("twin_records"))
    ids_by_path = group_by_key(
        (path, record_id)
        for (path, dtype), ids in ids_by_field.items()
        if dtype in FIELDS
        for record_id in ids
    )
    for path, ids in ids_by_path.items():
        parent = path.rpartition("/")[0]
        case_variants = [
            p
            for p in ids_by_path
            if p.rpartition("/")[0] == parent and p.upper() == path.upper()
        ]
        if len(case_variants) > 1:
            first_variant = min(
                case_variants, key=lambda variant: (min(ids_by_path[variant]), variant)
            )
            yield path, len(ids), min(ids), first_variant, len(case_variants)


def schema_unsupported_report(data):
    for table in ("twin_records", "relationship_records", "reading_records"):
        records = data.readable(table)
        sampled_ids = {record.record_id for record in records[:30]}
        for (path, dtype), ids in index_record_ids_by_field(records).items():
            if dtype in ("array", "null"):
                yield table, path, dtype, len(ids), ids[0], ids[0] in sampled_ids


def _group_twins_by_model(data):
    return group_by_key(
        (twin.model, twin) for twin in data.twins.values() if twin.model is not None
    )


def schema_per_model(data):
    for model, twins in _group_twins_by_model(data).items():
        values_by_field = group_by_key(
            ((p, t), v) for twin in twins for p, t, v in walk(properties(twin.json))
        )
        for (path, dtype), values in values_by_field.items():
            min_max = (min(values), max(values)) if dtype == "double" else (None, None)
            yield model, path, dtype, len(values), len(values) / len(twins), *min_max


def schema_drift_daily(data):
    records_by_day = group_by_key(
        (record.fetched_at.date(), record)
        for record in data.readable("reading_records")
    )
    seen_fields, prev_fields = set(), set()
    for day in sorted(records_by_day):
        ids_by_field = index_record_ids_by_field(records_by_day[day])
        for field in ids_by_field.keys() - prev_fields:
            yield day, *field, "returned" if field in seen_fields else "appeared", len(
                ids_by_field[field]
            )
        yield from (
            (day, *field, "vanished", 0) for field in prev_fields - ids_by_field.keys()
        )
        prev_fields = set(ids_by_field)
        seen_fields |= prev_fields


def schema_sample_coverage(data):
    records = data.readable("reading_records")
    ids_by_field = {
        field: ids
        for field, ids in index_record_ids_by_field(records).items()
        if field[1] in SCALARS
    }
    for sample_size in (1, 10, 30, 100):
        schema = infer(record.json for record in records[:sample_size])
        covered_fields = {
            *schema,
            *((path, "timestamp") for path, dtype in schema if dtype == "string"),
        }
        loss_counts = Counter(
            i
            for field, ids in ids_by_field.items()
            if field not in covered_fields
            for i in ids
        )
        yield sample_size, len(schema), sum(
            map(len, ids_by_field.values())
        ), loss_counts.total(), len(loss_counts)


def schema_model_version_diff(data):
    twins_by_model = _group_twins_by_model(data)
    matches = drop_nulls(
        re.fullmatch(r"(.*);([0-9]{1,9})", model, re.DOTALL) for model in twins_by_model
    )

    def infer_field_types(model):
        fields = infer(properties(twin.json) for twin in twins_by_model[model])
        return {
            path: ",".join(sorted(dtypes))
            for path, dtypes in group_by_key(fields).items()
        }

    for versions in group_by_key((m[1], (int(m[2]), m[0])) for m in matches).values():
        for (_, old_model), (_, new_model) in pairwise(sorted(versions)):
            old = infer_field_types(old_model)
            new = infer_field_types(new_model)
            for path in old | new:
                change = (
                    "added"
                    if path not in old
                    else "removed" if path not in new else "retyped"
                )
                if old.get(path) != new.get(path):
                    yield new_model, path, old_model, change, old.get(path), new.get(
                        path
                    )


def twins_validate_models(data):
    declared_models = {model for model, _ in data.declared}
    for twin in data.twins.values():
        if twin.model not in declared_models:
            status = "no_model" if twin.model is None else "unknown_model"
            yield twin.id, twin.model, status, None, None, None
            continue
        actual_types = {
            path: dtype
            for path, dtype, _ in walk(properties(twin.json))
            if dtype != "null"
        }
        invalid_paths = [
            p
            for p, dtype in actual_types.items()
            if dtype not in data.declared.get((twin.model, p), [])
        ]
        n_type_mismatches = sum(
            (twin.model, path) in data.declared for path in invalid_paths
        )
        error_summary = (
            len(invalid_paths) - n_type_mismatches,
            n_type_mismatches,
            min(invalid_paths, default=None),
        )
        yield twin.id, twin.model, (
            "invalid" if invalid_paths else "valid"
        ), *error_summary
