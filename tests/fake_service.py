"""Fake service that returns canned responses. All credentials and tokens are dummy values."""

import json

from twinframe.sources.service import Response

SECRET = "made up & secret"
ACCESS_TOKEN = "made-up-access-token"
OPTIONS = {
    "tenantId": "tenant/1",
    "clientId": "reader",
    "clientSecret": SECRET,
    "endpoint": "https://graph.example/ignored/path",
    "tokenUrl": "https://login.example/{tenantId}/token",
    "transport": "tests.fake_service:answer",
}


def make_token_response(**expiry):
    return Response(200, "OK", json.dumps({"access_token": ACCESS_TOKEN, **expiry}))


def page(records, token=None):
    return Response(
        200, "OK", json.dumps({"value": records, "continuationToken": token})
    )


def make_page_token(query, page_no):
    return json.dumps({"query": query, "page": page_no})


def answer(request):
    """Serve three pages of two records per query, unless the query selects another scenario."""
    if request.url.endswith("/token"):
        return make_token_response(expires_in=600)
    body = json.loads(request.body)
    cursor = json.loads(
        body.get("continuationToken") or make_page_token(body["query"], 0)
    )
    if "query" not in cursor:
        return Response(400, "Bad Request", "Unknown continuation token")
    query, page_no = cursor["query"], cursor["page"]
    if query.startswith("log to "):
        with open(query.removeprefix("log to "), "a") as log:
            print(page_no, file=log)
    if query == "nothing":
        return page([])
    if query == "breaks" and page_no == 1:
        return Response(
            400,
            "Bad Request",
            f"Refused {request.headers['Authorization']} of {SECRET}",
        )
    records = [
        {"query": query, "n": 2 * page_no + n, f"on_page_{page_no}": True}
        for n in (0, 1)
    ]
    return page(records, make_page_token(query, page_no + 1) if page_no < 2 else None)
