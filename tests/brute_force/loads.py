from collections import Counter

from tests.brute_force.documents import (
    SCALARS,
    cells,
    group_by_key,
    infer,
    read,
    read_fields,
    walk,
)
from tests.brute_force.scans import (
    parse_limit,
    scan_requests_validate,
    source_paged_scan,
)


def read_related_inferred(data):
    keys = sorted(
        link.key for link in data.resolved("isPartOf") if link.target == "building-main"
    )
    schema = infer(data.twins[twin_id].json for twin_id, _ in keys)
    return [
        (*key, *cell) for key in keys for cell in cells(data.twins[key[0]].json, schema)
    ]


def read_inferred(data):
    records = data.scan_records("readings")
    schema = infer(record for _, _, record in records[:30])
    for page, pos, record in records:
        yield from (
            (page.scan_id, page.page_no, pos, *cell) for cell in cells(record, schema)
        )


def read_with_schema(data):
    for page, pos, record in data.scan_records("placements"):
        yield (
            *(page.scan_id, page.page_no, pos),
            *read_fields(
                record, "/$dtId", "/dt/name", "/dt/area:double", "/dt/bookable:boolean"
            ),
            *read_fields(
                record, "/dt/floor:double", "/dt/floor", "/dt/$metadata/$model"
            ),
            read(record, "/dt/$metadata/name/lastUpdateTime", "timestamp"),
            read(record, "/parent", "object") is not None,
            read(record, "/parent/$dtId"),
        )


def read_sql_view(data):
    records_by_twin = group_by_key(
        (read(r, "/$dtId"), r) for _, _, r in data.scan_records("directory")
    )
    columns = "/name", "/area:double", "/bookable:boolean", "/nameUpdated:timestamp"
    for twin_id, records in records_by_twin.items():
        if twin_id is not None:
            yield twin_id, len(records), *read_fields(records[-1], *columns)


def source_typed_load(data):
    valid_scan_ids = {row[0] for row in scan_requests_validate(data) if row[1] == "ok"}
    twin_scan_ids = {
        scan_id
        for scan_id in valid_scan_ids
        if data.requests[scan_id].dataset == "twins"
    }
    steps = sorted(step for step in source_paged_scan(data) if step[0] in twin_scan_ids)
    records_by_fetch = {fetch.fetch_id: fetch.records for fetch in data.fetches}
    complete_scan_ids = {step[0] for step in steps if step[5] == "last"}
    loaded_records = [
        record
        for step in steps
        if step[0] in complete_scan_ids
        for record in records_by_fetch[step[3]]
    ]
    first_page_records = [
        record
        for step in steps
        if step[1] == 0
        for record in records_by_fetch.get(step[3], [])
    ]
    columns = [
        *[(path, "string") for path in ("/$dtId", "/$metadata/$model")],
        *[("/area", "double"), ("/online", "boolean"), ("/installed", "timestamp")],
        *[("/serial", "string"), ("/serial", "double"), ("/setpoint/value", "double")],
    ]
    for mode, schema in ("declared", dict.fromkeys(columns)), (
        "inferred",
        infer(first_page_records[:30]),
    ):
        for record in loaded_records:
            values = [
                read(record, *field) if field in schema else None for field in columns
            ]
            yield mode, *values, len(list(cells(record, schema)))


def read_each_request(data):
    for scan_id, request in data.requests.items():
        records = [record for page in data.pages[scan_id] for record in page.records]
        sample = records[: parse_limit(request) or 30]
        if not data.is_complete(scan_id):
            yield scan_id, "incomplete", None, None, None
        elif not records:
            yield scan_id, "empty", None, None, None
        elif any(
            dtype in ("array", "null")
            for record in sample
            for _, dtype, _ in walk(record)
        ):
            yield scan_id, "unsupported", None, None, None
        else:
            schema = infer(sample)
            n_cells = sum(1 for record in records for _ in cells(record, schema))
            yield scan_id, "loaded", len(records), len(schema), n_cells


def read_saved_page_files(data):
    columns = (
        "/$sourceId",
        "/$relationshipId",
        "/$targetId",
        "/$relationshipName",
        "/share:double",
    )
    for page, pos, record in data.scan_records("relationships", complete=False):
        yield page.scan_id, page.page_no, pos, *read_fields(record, *columns)


def read_sample_losses(data):
    for dataset in {request.dataset for request in data.requests.values()}:
        records = [record for _, _, record in data.scan_records(dataset)]
        sampled_types = group_by_key(infer(records[:30]))
        loss_counts = Counter(
            (path, dtype)
            for record in records
            for path, dtype, _ in walk(record)
            if dtype in SCALARS
            and all(read(record, path, t) is None for t in sampled_types.get(path, []))
        )
        for (path, dtype), n in loss_counts.items():
            yield dataset, path, dtype, (
                "wrong_type" if path in sampled_types else "unknown_key"
            ), n
