"""HTTP client that tasks use to authenticate with the twin service and fetch result pages."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote_plus, urlencode

from twinframe.sources.options import SourceOptions

RECORDS_PER_PAGE = 100

# Correlates each request with its scan in service logs and recordings.
SCAN_HEADER = "x-scan-id"

_TOKEN_REFRESH_MARGIN_SECONDS = 30
_MAX_BACKOFF_SECONDS = 60


class ServiceError(RuntimeError):
    """The service rejected a request or returned an invalid response."""


class Request(NamedTuple):
    """An HTTP POST request."""

    url: str
    headers: Mapping[str, str]
    body: str
    timeout: int


class Response(NamedTuple):
    """An HTTP response. `status` is None if no response was received.

    A recorded response also includes the fetch ID, record count and next continuation token.
    """

    status: int | None = None
    reason: str | None = None
    body: str | None = None
    retry_after: int | None = None
    recorded_id: int | None = None
    recorded_page: tuple[int | None, str | None] | None = None


Transport = Callable[[Request], Response]


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which could leak the access token to an unvalidated URL."""

    def redirect_request(self, *_):
        return None


def post(request: Request) -> Response:
    """Send a request over HTTPS."""
    http_request = urllib.request.Request(
        request.url, request.body.encode(), dict(request.headers)
    )
    try:
        try:
            resp = urllib.request.build_opener(_NoRedirectHandler).open(
                http_request, timeout=request.timeout
            )
        except urllib.error.HTTPError as http_error:
            resp = http_error
        with resp:
            body = resp.read().decode("utf-8-sig", errors="replace")
    except (OSError, HTTPException) as exc:
        return Response(reason=str(exc))
    delay = resp.headers.get("Retry-After", "")
    return Response(
        resp.status, resp.reason, body, int(delay) if delay.isdecimal() else None
    )


class ServiceClient:
    """A per-task service client that caches its access token while it is valid."""

    def __init__(self, options: SourceOptions, transport: Transport):
        self._options = options
        self._transport = transport
        self._access_token = ""
        self._renew_at = float("-inf")

    def ask(self, scan_id: int, query: str, token: str | None) -> Response:
        """Fetch the first page of a query, or the next page given a continuation token."""
        body = json.dumps(
            {"query": query} if token is None else {"continuationToken": token}
        )

        def build_headers() -> dict[str, str]:
            return {
                "Authorization": f"Bearer {self._valid_access_token()}",
                "Content-Type": "application/json",
                "max-items-per-page": str(RECORDS_PER_PAGE),
                SCAN_HEADER: str(scan_id),
            }

        return self._send(self._options.query_url, build_headers, body)

    def error(self, message: str, resp: Response) -> ServiceError:
        """Build an error from the response status, reason and body, with credentials redacted."""
        resp = self._masked(resp)
        return ServiceError(
            f"{message}: status {resp.status} ({resp.reason}), body {resp.body}"
        )

    def _valid_access_token(self) -> str:
        if time.time() >= self._renew_at:
            self._sign_in()
        return self._access_token

    def _sign_in(self) -> None:
        form = {
            "grant_type": "client_credentials",
            "client_id": self._options.client_id,
            "client_secret": self._options.client_secret,
            "resource": self._options.resource,
        }
        headers = {
            "Content-Type": "application/x-www-form-urlencoded",
            "Accept": "application/json",
        }
        resp = self._send(self._options.token_url, lambda: headers, urlencode(form))
        if resp.status != 200:
            raise self.error("Signing in failed", resp)
        try:
            payload = json.loads(resp.body)
            self._access_token = payload["access_token"]
            expiry = float(
                payload.get("expires_on") or time.time() + float(payload["expires_in"])
            )
        except (KeyError, TypeError, ValueError):
            raise ServiceError(
                "Signing in gave no access token with an expiry"
            ) from None
        self._renew_at = expiry - _TOKEN_REFRESH_MARGIN_SECONDS

    def _send(
        self, url: str, get_headers: Callable[[], Mapping[str, str]], body: str
    ) -> Response:
        """Send a POST, retrying with backoff on connection failures, throttling and 5xx errors."""
        for attempt in range(self._options.retries + 1):
            resp = self._transport(
                Request(url, get_headers(), body, self._options.timeout)
            )
            is_retryable = (
                resp.status is None or resp.status == 429 or resp.status >= 500
            )
            if not is_retryable or attempt == self._options.retries:
                break
            backoff = random.uniform(0.5, 1) * 2**attempt
            delay = backoff if resp.retry_after is None else resp.retry_after
            time.sleep(min(delay, _MAX_BACKOFF_SECONDS))
        return resp if resp.status == 200 else self._masked(resp)

    def _masked(self, resp: Response) -> Response:
        """Redact credentials, since errors may echo the request and end up in rows and logs."""
        secret = self._options.client_secret
        reason, body = resp.reason, resp.body
        for credential in filter(
            None, (secret, quote_plus(secret), self._access_token)
        ):
            reason = reason and reason.replace(credential, "***")
            body = body and body.replace(credential, "***")
        return resp._replace(reason=reason, body=body)
