"""Serve recorded responses instead of calling the live service, to rerun or audit scans offline."""

import json

import pyarrow as pa
import pyarrow.dataset as ds

from twinframe.sources.service import SCAN_HEADER, Response, Request
from twinframe.sources.task_files import ParquetFolder

# Sentinel file name for a request with no recorded response.
NO_FILE = ""

# Replay doesn't validate credentials, so every authentication request gets this response.
_TOKEN_RESPONSE = '{"access_token": "recorded-access-token", "expires_in": 3600}'


class ReplayTransport:
    """A transport that looks up responses by scan and token in the output of `write_recording`."""

    def __init__(self, folder: str):
        self._folder = ParquetFolder(folder)
        self._scan_id = self._file = None
        self._answers: dict[tuple[int, str | None], Response] = {}

    def cue(self, scan_id: int, file: str | None = None) -> None:
        """Select the scan to replay, loading its responses from `file` or, if None, all files."""
        if file is None:
            scan_responses = self._folder.open().to_table(
                filter=ds.field("scan_id") == scan_id
            )
            self._answers = _index_by_request(scan_responses)
        elif file == NO_FILE:
            self._answers = {}
        elif file != self._file:
            self._answers = _index_by_request(self._folder.open(file).to_table())
        self._scan_id, self._file = scan_id, file

    def __call__(self, request: Request) -> Response:
        if SCAN_HEADER not in request.headers:
            return Response(200, "OK", _TOKEN_RESPONSE)
        token = json.loads(request.body).get("continuationToken")
        return self._answers.get((self._scan_id, token), Response())


def _index_by_request(responses: pa.Table) -> dict[tuple[int, str | None], Response]:
    return {
        (row["scan_id"], row["request_token"]): Response(
            row["status"],
            row["reason"],
            row.get("body"),
            recorded_id=row["fetch_id"],
            recorded_page=(row["n_records"], row["next_token"]),
        )
        for row in responses.to_pylist()
    }
