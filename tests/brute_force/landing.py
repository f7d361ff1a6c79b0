"""In-memory view of the tables in a landing directory."""

from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.documents import group_by_key, parse, read, read_fields


class Landing:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table):
        """Return all rows of a table, including duplicates, with the parsed JSON in `json`."""
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [
            SimpleNamespace(**row, json=parse(row.get("doc", row.get("body"))))
            for row in rows
        ]

    def distinct(self, table, key="record_id"):
        rows_by_key = {getattr(row, key): row for row in self.rows(table)}
        return [rows_by_key[value] for value in sorted(rows_by_key)]

    def readable(self, table):
        return [row for row in self.distinct(table) if row.json is not None]

    @cached_property
    def requests(self):
        return {row.scan_id: row for row in self.distinct("scan_requests", "scan_id")}

    @cached_property
    def fetches(self):
        return self.answers("result_pages")

    def answers(self, table):
        fetches = self.distinct(table, "fetch_id")
        for fetch in fetches:
            value = (fetch.json or {}).get("value")
            fetch.good = fetch.status == 200 and isinstance(value, list)
            fetch.records = value if fetch.good else []
            fetch.next_token = read(fetch.json, "/continuationToken")
        return fetches

    @cached_property
    def pages(self):
        """Map each requested or fetched scan id to its latest successful fetch per page, in page order."""
        latest_fetches = {
            (fetch.scan_id, fetch.page_no): fetch
            for fetch in self.fetches
            if fetch.good
        }
        pages_by_scan = group_by_key(
            (key[0], latest_fetches[key]) for key in sorted(latest_fetches)
        )
        scan_ids = {*self.requests, *(fetch.scan_id for fetch in self.fetches)}
        return {scan_id: pages_by_scan.get(scan_id, []) for scan_id in sorted(scan_ids)}

    def sound_run(self, scan_id):
        valid_pages, token = [], None
        for expected_page_no, page in enumerate(
            page for page in self.pages[scan_id] if page.page_no >= 0
        ):
            if (
                page.page_no != expected_page_no
                or page.request_token != token
                or (valid_pages and token is None)
            ):
                break
            valid_pages.append(page)
            token = page.next_token
        return valid_pages

    def is_complete(self, scan_id):
        valid_pages = self.sound_run(scan_id)
        return (
            0 < len(valid_pages) == len(self.pages[scan_id])
            and valid_pages[-1].next_token is None
        )

    def scan_records(self, *datasets, complete=True):
        """Return (page, position, record) tuples for the given datasets, in scan order."""
        return [
            (page, pos, record)
            for scan_id, request in self.requests.items()
            if request.dataset in datasets
            and (self.is_complete(scan_id) or not complete)
            for page in self.pages[scan_id]
            for pos, record in enumerate(page.records)
        ]

    @cached_property
    def twin_records(self):
        records = self.distinct("twin_records")
        for row in records:
            row.id, row.etag, row.model, row.name = read_fields(
                row.json, "/$dtId", "/$etag", "/$metadata/$model", "/name"
            )
        return sorted(records, key=lambda row: row.export_no)

    @cached_property
    def twins(self):
        return {row.id: row for row in self.twin_records if row.id is not None}

    @cached_property
    def twin_exports(self):
        """Map each twin id to its latest record per export, oldest export first."""
        latest_records = {
            (row.id, row.export_no): row
            for row in self.twin_records
            if row.id is not None
        }
        return group_by_key((row.id, row) for row in latest_records.values())

    @cached_property
    def link_records(self):
        records = self.distinct("relationship_records")
        for row in records:
            row.source, row.id, row.target, row.name, row.etag = read_fields(
                row.json,
                "/$sourceId",
                "/$relationshipId",
                "/$targetId",
                "/$relationshipName",
                "/$etag",
            )
            row.key = None if None in (row.source, row.id) else (row.source, row.id)
        return sorted(records, key=lambda row: row.export_no)

    @cached_property
    def links(self):
        return list({row.key: row for row in self.link_records if row.key}.values())

    def resolved(self, *relationship_names):
        return [
            link
            for link in self.links
            if link.source in self.twins and link.target in self.twins
            if not relationship_names or link.name in relationship_names
        ]

    def targets(self, *relationship_names):
        """Return the adjacency map {source id: set of target ids} for resolved links."""
        adjacency = group_by_key(
            (link.source, link.target) for link in self.resolved(*relationship_names)
        )
        return {source: set(targets) for source, targets in adjacency.items()}

    @cached_property
    def readings(self):
        readings = self.distinct("reading_records")
        for row in readings:
            row.at = read(row.json, "/at", "timestamp")
            payload = read(row.json, "/dt/data", "object") or {}
            row.metrics = {
                key: value for key, value in payload.items() if type(value) is float
            }
        return readings

    @cached_property
    def timed_readings(self):
        return [row for row in self.readings if row.twin_id is not None and row.at]

    @cached_property
    def declared(self):
        """Map each declared (model, path) to its accepted types. String fields also accept timestamps."""
        types_by_field = group_by_key(
            ((row.model_id, row.path), row.kind) for row in self.rows("model_fields")
        )
        return {
            key: dtypes + ["timestamp"] * ("string" in dtypes)
            for key, dtypes in types_by_field.items()
        }
