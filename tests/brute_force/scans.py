import re

from tests.brute_force.documents import group_by_key, infer, drop_nulls, read, walk


def source_paged_scan(data):
    responses = {(fetch.scan_id, fetch.request_token): fetch for fetch in data.fetches}
    for scan_id in {fetch.scan_id for fetch in data.fetches}:
        sent_tokens, outcome = [None], "more"
        while outcome == "more":
            fetch = responses.get((scan_id, sent_tokens[-1]))
            if fetch is None:
                outcome = "unanswered"
            elif not fetch.good:
                outcome = "failed"
            elif fetch.next_token is None:
                outcome = "last"
            elif fetch.next_token in sent_tokens:
                outcome = "loop"
            n_records = len(fetch.records) if fetch and fetch.good else None
            yield scan_id, len(sent_tokens) - 1, sent_tokens[
                -1
            ], fetch and fetch.fetch_id, n_records, outcome
            sent_tokens.append(fetch and fetch.next_token)


def parse_options(request):
    entries = [entry for entry in request.load_options or [] if entry]
    return {
        e["name"].lower(): e["value"]
        for e in entries
        if None not in (e["name"], e["value"])
    }


def parse_limit(request):
    raw_limit = parse_options(request).get("limit", "30")
    return (
        int(raw_limit)
        if re.fullmatch("[+-]?[0-9]+", raw_limit) and 1 <= int(raw_limit) <= 100
        else None
    )


def scan_requests_validate(data):
    dns_label = "[A-Za-z0-9-]+"
    for request in data.requests.values():
        options = parse_options(request)
        required = ("tenantId", "clientId", "clientSecret", "endpoint", "query")
        missing = ", ".join(name for name in required if name.lower() not in options)
        query = re.sub(r"\s+", " ", options.get("query", ""), flags=re.ASCII).strip(" ")
        endpoint_match = re.fullmatch(
            rf"https://({dns_label}\.)+{dns_label}(:\d+)?(/\S*)?",
            options.get("endpoint", ""),
            re.ASCII,
        )
        errors = {
            "missing": missing,
            "endpoint": not endpoint_match,
            "query_empty": not query,
            "query_start": not query.lower().startswith("select"),
            "query_from": not re.search("from twins|from relationships", query.lower()),
            "limit": not parse_limit(request),
        }
        if any(errors.values()):
            yield request.scan_id, next(
                filter(errors.get, errors)
            ), missing or None, None, None
        else:
            yield request.scan_id, "ok", None, query, parse_limit(request)


def source_schema_probe(data):
    responses = {
        fetch.scan_id: fetch for fetch in data.fetches if fetch.request_token is None
    }
    for scan_id, status, _, _, limit in scan_requests_validate(data):
        response, sample = responses.get(scan_id), []
        if status != "ok":
            outcome = "invalid"
        elif not (response and response.good):
            outcome = "failed" if response else "unanswered"
        elif sample := response.records[:limit]:
            dtypes = {dtype for record in sample for _, dtype, _ in walk(record)}
            outcome = "unsupported" if dtypes & {"array", "null"} else "inferred"
        else:
            outcome = "empty"
        for field, sibling_index in (infer(sample) or {(None, None): None}).items():
            yield scan_id, outcome, *field, sibling_index


def pages_unnest(data):
    for fetch in data.fetches:
        for pos, record in enumerate(fetch.records):
            n_keys = len(record) if isinstance(record, dict) else 0
            provenance = fetch.fetch_id, pos, fetch.scan_id, fetch.page_no
            yield *provenance, read(record, "/$dtId"), n_keys, record


def pages_chain(data):
    for scan_id, pages in data.pages.items():
        pages_by_number = {page.page_no: page for page in pages}
        for page in pages:
            prev_page = pages_by_number.get(page.page_no - 1)
            if page.page_no == 0:
                state = "ok" if page.request_token is None else "mismatch"
            elif prev_page is None:
                state = "gap"
            else:
                token_matches = (
                    prev_page.next_token is not None
                    and page.request_token == prev_page.next_token
                )
                state = "ok" if token_matches else "mismatch"
            offset = sum(
                len(other.records) for other in pages if other.page_no < page.page_no
            )
            flags = page.next_token is None, data.is_complete(scan_id)
            yield scan_id, page.page_no, page.fetch_id, len(
                page.records
            ), offset, state, *flags


def _group_attempts_by_page(data):
    return group_by_key(
        ((fetch.scan_id, fetch.page_no), fetch) for fetch in data.fetches
    ).values()


def pages_errors(data):
    for attempts in _group_attempts_by_page(data):
        for attempt_index, fetch in enumerate(attempts):
            errors = {
                "no_answer": fetch.status is None,
                "status": fetch.status != 200,
                "unreadable": fetch.json is None,
                "no_value": "value" not in (fetch.json or {}),
                "value_not_array": not fetch.good,
            }
            if not fetch.good:
                fetch_fields = (
                    fetch.fetch_id,
                    fetch.scan_id,
                    fetch.page_no,
                    fetch.status,
                    fetch.reason,
                )
                recovered = any(attempt.good for attempt in attempts[attempt_index:])
                yield *fetch_fields, next(filter(errors.get, errors)), recovered


def scan_resume_points(data):
    for scan_id, pages in data.pages.items():
        valid_pages = data.sound_run(scan_id)
        token = valid_pages[-1].next_token if valid_pages else None
        if not valid_pages or token is not None:
            n_records = sum(len(page.records) for page in valid_pages)
            yield scan_id, len(valid_pages), n_records, token, len(pages) - len(
                valid_pages
            )


def scan_resume_replay(data):
    responses = {
        (f.scan_id, f.request_token): f for f in data.answers("resumed_fetches")
    }
    for scan_id, n_valid_pages, _, token, _ in scan_resume_points(data):
        pages, outcome = data.sound_run(scan_id), None
        while not outcome:
            response = responses.get((scan_id, token))
            if token in [page.request_token for page in pages]:
                outcome = "loop"
            elif not (response and response.good):
                outcome = "failed" if response else "unanswered"
            else:
                pages.append(response)
                token = response.next_token
                outcome = "loaded" if token is None else None
        ids = [read(record, "/$dtId") for page in pages for record in page.records]
        yield scan_id, outcome, n_valid_pages, len(pages) - n_valid_pages, len(
            ids
        ), len({*drop_nulls(ids)}), token


def scan_repeated_twins(data):
    records = data.scan_records("twins", "directory", complete=False)
    occurrences = group_by_key(
        ((page.scan_id, read(r, "/$dtId")), page.page_no) for page, _, r in records
    )
    for (scan_id, twin_id), page_numbers in occurrences.items():
        if twin_id is not None and len(page_numbers) > 1:
            yield scan_id, twin_id, len(page_numbers), min(page_numbers), max(
                page_numbers
            )


def scan_service_health(data):
    first_attempt_ids = {
        attempts[0].fetch_id for attempts in _group_attempts_by_page(data)
    }
    dataset_by_scan = {
        scan_id: request.dataset for scan_id, request in data.requests.items()
    }
    daily_fetches = group_by_key(
        ((f.fetched_at.date(), dataset_by_scan.get(f.scan_id)), f) for f in data.fetches
    )
    for key, fetches in daily_fetches.items():
        yield (
            *key,
            len(fetches),
            sum(fetch.good for fetch in fetches),
            sum(fetch.status == 429 for fetch in fetches),
            sum(fetch.fetch_id not in first_attempt_ids for fetch in fetches),
            sum(len(fetch.records) for fetch in fetches),
            sum(len((fetch.body or "").encode()) for fetch in fetches),
        )
