"""Tests for source options, authentication and individual requests, without network access."""

import io
import json
import time
import urllib.error
import urllib.request
from email.message import Message
from urllib.parse import parse_qs
from urllib.response import addinfourl

import pytest

from tests.fake_service import ACCESS_TOKEN, OPTIONS, SECRET, make_token_response, page
from twinframe.sources.options import OptionsError, SourceOptions
from twinframe.sources.service import (
    Response,
    ServiceClient,
    Request,
    ServiceError,
    post,
)

VALID_OPTIONS = {
    **OPTIONS,
    "query": "SELECT *\n  FROM twins WHERE name = 'two  spaces'",
}


class ScriptedTransport:
    """A fake transport that returns predefined responses in order and records each request."""

    def __init__(self, *responses, **options):
        self.answers, self.requests = list(responses), []
        self.connection = ServiceClient(
            SourceOptions.parse(VALID_OPTIONS | options), self
        )

    def __call__(self, request):
        self.requests.append(request)
        return self.answers.pop(0)

    def ask(self, token=None):
        return self.connection.ask(7, VALID_OPTIONS["query"], token)


def test_option_names_are_case_insensitive_and_query_is_unchanged():
    options = SourceOptions.parse(
        {name.upper(): value for name, value in VALID_OPTIONS.items()}
    )
    assert options.queries == (VALID_OPTIONS["query"],)
    assert options.query_url == "https://graph.example/query?api-version=2020-10-31"
    assert options.token_url == "https://login.example/tenant%2F1/token"
    assert SECRET not in repr(options)


def test_error_lists_all_missing_options():
    with pytest.raises(
        OptionsError, match="tenantId, clientSecret, endpoint, query, tokenUrl$"
    ):
        SourceOptions.parse({"clientID": "reader", "endpoint": None})


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"endpoint": "http://graph.example"}, "endpoint"),
        ({"endpoint": f"https://user:{SECRET}@graph.example"}, "endpoint"),
        ({"tokenUrl": "login"}, "tokenUrl"),
        ({"query": " \n"}, "blank"),
        ({"queries": '["a"]'}, "only one"),
        ({"query": None, "queries": "a, b"}, "JSON list"),
        ({"query": None, "queries": "[]"}, "JSON list"),
        ({"maxPages": 0}, "maxPages"),
        ({"retries": "many"}, "retries"),
        ({"failFast": "yes"}, "failFast"),
    ],
)
def test_rejects_invalid_options(change, message):
    with pytest.raises(OptionsError, match=message) as exc_info:
        SourceOptions.parse(VALID_OPTIONS | change)
    assert SECRET not in str(exc_info.value)


def test_pagination_sends_query_then_only_continuation_token():
    transport = ScriptedTransport(
        make_token_response(expires_in="600"), page([]), page([])
    )
    token = '{"at": "\\"x\\" ü"}'
    transport.ask()
    transport.ask(token)
    auth_request, first_page_request, next_page_request = transport.requests
    assert parse_qs(auth_request.body) == {
        "grant_type": ["client_credentials"],
        "client_id": ["reader"],
        "client_secret": [SECRET],
        "resource": ["https://graph.example/"],
    }
    assert json.loads(first_page_request.body) == {"query": VALID_OPTIONS["query"]}
    assert json.loads(next_page_request.body) == {"continuationToken": token}
    assert next_page_request.headers["Authorization"] == f"Bearer {ACCESS_TOKEN}"
    assert next_page_request.headers["max-items-per-page"] == "100"


def test_refreshes_expired_access_token():
    expired = make_token_response(expires_on="1000", expires_in="600")
    valid = make_token_response(expires_on=time.time() + 600)
    transport = ScriptedTransport(expired, page([]), valid, page([]), page([]))
    for _ in range(3):
        transport.ask()
    is_auth_request = [request.url.endswith("/token") for request in transport.requests]
    assert is_auth_request == [True, False, True, False, False]


@pytest.mark.parametrize(
    ("answer", "message"),
    [
        (
            Response(400, "Bad Request", f"bad secret {SECRET}"),
            r"400 \(Bad Request\), body bad secret",
        ),
        (make_token_response(), "no access token with an expiry"),
        (Response(200, "OK", "[]"), "no access token"),
    ],
)
def test_authentication_error_does_not_leak_credentials(answer, message):
    with pytest.raises(ServiceError, match=message) as exc_info:
        ScriptedTransport(answer).ask()
    assert SECRET not in str(exc_info.value) and ACCESS_TOKEN not in str(exc_info.value)


def test_retries_only_transient_errors_up_to_limit(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    transient_errors = [Response(429, retry_after=7), Response(), Response(503)]
    assert (
        ScriptedTransport(
            make_token_response(expires_in=600), *transient_errors, page([])
        )
        .ask()
        .status
        == 200
    )
    assert delays[0] == 7 and len(delays) == 3
    assert (
        ScriptedTransport(
            make_token_response(expires_in=600), *transient_errors, retries=2
        )
        .ask()
        .status
        == 503
    )
    assert (
        ScriptedTransport(make_token_response(expires_in=600), Response(404))
        .ask()
        .status
        == 404
    )


@pytest.mark.parametrize(("status", "wait"), [(200, None), (429, 3), (302, None)])
def test_post_returns_response_without_following_redirects(monkeypatch, status, wait):
    sent_requests = []

    def fake_https_open(_, request):
        sent_requests.append(
            (request.get_method(), request.full_url, request.data, request.timeout)
        )
        headers = Message()
        headers["Location"], headers["Retry-After"] = "https://elsewhere.example", str(
            wait
        )
        raw_response = addinfourl(
            io.BytesIO("größe".encode()), headers, request.full_url, status
        )
        raw_response.msg = raw_response.reason = "Reason"
        return raw_response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    response = post(Request("https://graph.example/query", {}, "ü", 5))
    assert response == Response(status, "Reason", "größe", wait)
    assert sent_requests == [("POST", "https://graph.example/query", "ü".encode(), 5)]


def test_timeout_returns_response_without_status(monkeypatch):
    def raise_timeout(*_):
        raise urllib.error.URLError(TimeoutError("timed out"))

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", raise_timeout)
    assert post(Request("https://graph.example/query", {}, "", 5)).status is None
