"""Options for the paginated source, validated before any request is sent."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, urljoin

REQUIRED_OPTIONS = ("tenantId", "clientId", "clientSecret", "endpoint", "query")

# An HTTPS URL: a host name of two or more labels, an optional port and an optional path.
HTTPS_URL = r"https://[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+(:[0-9]+)?(/\S*)?"

# Path of the query API. It replaces any path in the configured endpoint.
QUERY_PATH = "/query?api-version=2020-10-31"

# Mutually exclusive options that specify which queries to run.
_QUERY_SOURCE_OPTIONS = ("query", "queries", "scans")


class OptionsError(ValueError):
    """An option is missing or invalid. The message never includes option values."""


@dataclass(frozen=True)
class SourceOptions:
    """Validated source options. See the README for a description of each."""

    token_url: str
    query_url: str
    client_id: str
    client_secret: str = field(repr=False)
    resource: str
    queries: tuple[str, ...]
    scans: str | None
    max_pages: int | None
    whole_scans: bool
    fail_fast: bool
    retries: int
    timeout: int
    recording: str | None
    transport: str | None

    @classmethod
    def parse(cls, options: Mapping[str, object]) -> "SourceOptions":
        """Parse and validate reader options. Names are case-insensitive."""
        normalized = _normalize_options(options)
        query_sources = [name for name in _QUERY_SOURCE_OPTIONS if name in normalized]
        present = {*normalized, "query"} if query_sources else set(normalized)
        missing = [
            name
            for name in (*REQUIRED_OPTIONS, "tokenUrl")
            if name.lower() not in present
        ]
        if missing:
            raise OptionsError(f"Missing options: {', '.join(missing)}")
        if len(query_sources) > 1:
            raise OptionsError(
                f"Give only one of the options {', '.join(query_sources)}"
            )
        endpoint = _parse_https_url(normalized, "endpoint")
        tenant = quote(normalized["tenantid"], safe="")
        return cls(
            token_url=_parse_https_url(normalized, "tokenUrl").replace(
                "{tenantId}", tenant
            ),
            query_url=urljoin(endpoint, QUERY_PATH),
            client_id=normalized["clientid"],
            client_secret=normalized["clientsecret"],
            resource=normalized.get("resource", urljoin(endpoint, "/")),
            queries=_parse_queries(normalized),
            scans=normalized.get("scans"),
            max_pages=_parse_int_option(normalized, "maxPages", default=None, least=1),
            whole_scans=_parse_bool_option(normalized, "wholeScans", default=False),
            fail_fast=_parse_bool_option(normalized, "failFast", default=True),
            retries=_parse_int_option(normalized, "retries", default=4, least=0),
            timeout=_parse_int_option(normalized, "timeout", default=60, least=1),
            recording=normalized.get("recording"),
            transport=normalized.get("transport"),
        )


@dataclass(frozen=True)
class TypingOptions:
    """Validated options for a typed load. A `sample` of None means all records."""

    sample: int | None
    unsupported: str
    positions: bool
    snapshot: bool
    fail_fast: bool

    @classmethod
    def parse(
        cls, options: Mapping[str, object], default_sample: int
    ) -> "TypingOptions":
        """Parse and validate options, ignoring source-only ones. Names are case-insensitive."""
        normalized = _normalize_options(options)
        sample_all = normalized.get("limit") == "all"
        if normalized.setdefault("unsupported", "skip") not in ("skip", "keep", "fail"):
            raise OptionsError("Option unsupported must be skip, keep or fail")
        return cls(
            sample=(
                None
                if sample_all
                else _parse_int_option(normalized, "limit", default_sample, least=1)
            ),
            unsupported=normalized["unsupported"],
            positions=_parse_bool_option(normalized, "positions", default=False),
            snapshot=_parse_bool_option(normalized, "snapshot", default=False),
            fail_fast=_parse_bool_option(normalized, "failFast", default=True),
        )


def _normalize_options(options: Mapping[str, object]) -> dict[str, str]:
    return {
        name.lower(): str(value) for name, value in options.items() if value is not None
    }


def _parse_int_option(
    options: Mapping[str, str], name: str, default: int | None, least: int
) -> int | None:
    """Parse an integer option. The keys of `options` must be lowercase."""
    text = options.get(name.lower())
    if text is None:
        return default
    if not re.fullmatch(r"[+-]?[0-9]+", text) or int(text) < least:
        raise OptionsError(f"Option {name} must be a whole number of at least {least}")
    return int(text)


def _parse_bool_option(options: Mapping[str, str], name: str, default: bool) -> bool:
    text = options.get(name.lower(), str(default)).lower()
    if text not in ("true", "false"):
        raise OptionsError(f"Option {name} must be true or false")
    return text == "true"


def _parse_https_url(options: Mapping[str, str], name: str) -> str:
    if not re.fullmatch(HTTPS_URL, options[name.lower()]):
        raise OptionsError(f"Option {name} must be an https:// address")
    return options[name.lower()]


def _parse_queries(options: Mapping[str, str]) -> tuple[str, ...]:
    if "scans" in options:
        return ()
    try:
        queries = (
            [options["query"]] if "query" in options else json.loads(options["queries"])
        )
    except ValueError:
        queries = None
    if not (
        isinstance(queries, list)
        and queries
        and all(isinstance(q, str) for q in queries)
    ):
        raise OptionsError("Option queries must be a JSON list of one or more strings")
    if not all(query.strip() for query in queries):
        raise OptionsError("A query must not be blank")
    return tuple(queries)
