"""Tests for the HTTP client: request protocol, rate limiting and reporting of failures as rows.

The URL, API key and upload policy are synthetic.
"""

from __future__ import annotations

import email
import hashlib
import io
import json
import socket
from types import SimpleNamespace
from unittest import mock

import pytest

from scanfold.functions.requests import RequestSettings
from scanfold.operators import documents, logs
from scanfold.service.http import (
    HttpResponse,
    HttpRequest,
    EndpointConfig,
    HttpService,
    send,
)
from tests.builders import FAKE_API_KEY
from tests.comparing import to_sorted_tuples
from tests.scripted_http import SERVICE_URL, ScriptedHttp

SETTINGS = RequestSettings("records", model="forms", threshold=0.5, job_name="nightly")
HEADERS = {"x-api-key": FAKE_API_KEY, "Content-Type": "application/json"}
INSECURE_CALL = HttpRequest(
    "POST", "http://service.example.invalid/v1/tasks/", HEADERS, b"{}", timeout=5
)


def submit(spark, endpoint, files: dict[str, bytes]) -> list[tuple]:
    uploads = documents.fingerprint(
        spark.createDataFrame(list(files.items()), "path string, content binary")
    )
    return to_sorted_tuples(
        logs.with_outcome(HttpService(endpoint).submit(uploads, SETTINGS)),
        "path",
        "outcome",
        "job_id",
    )


def test_submission_makes_three_requests(spark, tmp_path):
    http = ScriptedHttp(tmp_path / "calls")
    assert submit(spark, http.endpoint(), {"/in/7.pdf": b"abc"}) == [
        ("/in/7.pdf", "accepted", "7")
    ]
    location_call, upload_call, job_call = http.calls()
    assert [call["timeout"] for call in (location_call, upload_call, job_call)] == [
        20,
        120,
        60,
    ]
    assert (
        location_call["headers"]["x-api-key"]
        == job_call["headers"]["x-api-key"]
        == FAKE_API_KEY
    )
    assert "x-api-key" not in upload_call["headers"]
    form = email.message_from_string(
        f"Content-Type: {upload_call['headers']['Content-Type']}\r\n\r\n{upload_call['body']}"
    )
    parts = [
        (part.get_param("name", header="Content-Disposition"), part.get_payload())
        for part in form.get_payload()
    ]
    assert parts == [("key", "slot"), ("policy", "made-up-policy"), ("file", "YWJj")]
    request = json.loads(job_call["body"])
    assert (request["name"], request["request"]["service"]) == ("nightly", "records")
    assert request["request"]["document"] == {
        "name": "7.pdf",
        "dataType": "blob",
        "encodingType": "base64/utf-8",
        "mimeType": "pdf",
        "model": "forms",
        "confidenceInterval": 0.5,
        "isPerformOCR": True,
        "sizeBytes": 3,
        "md5Sum": hashlib.md5(b"abc").hexdigest(),
        "dataKey": "slot",
    }


def test_failed_request_affects_only_its_document(spark, tmp_path):
    http = ScriptedHttp(tmp_path / "calls")
    assert submit(
        spark, http.endpoint(), {"/1.pdf": b"", "/2.pdf": b"x", "/timeout.pdf": b"x"}
    ) == [
        ("/1.pdf", "upload_failed", None),
        ("/2.pdf", "accepted", "2"),
        ("/timeout.pdf", "submit_failed", None),
    ]
    assert http.submitted() == ["2.pdf", "timeout.pdf"]
    for bad_response in (
        HttpResponse(),
        HttpResponse(403, '{"message": "Forbidden"}'),
        HttpResponse(200, "[]"),
    ):
        endpoint = http.endpoint(transport=lambda _, response=bad_response: response)
        assert submit(spark, endpoint, {"/1.pdf": b"x"}) == [
            ("/1.pdf", "no_location", None)
        ]


def test_submissions_are_throttled_only_by_submission_rate_limit(spark, tmp_path):
    files = {f"/{number}.pdf": b"x" for number in range(1, 7)}
    unthrottled = ScriptedHttp(tmp_path / "free")
    throttled = ScriptedHttp(tmp_path / "paced")
    submit(spark, unthrottled.endpoint(connections=1, polls_per_second=0.1), files)
    submit(spark, throttled.endpoint(connections=1, submissions_per_second=5), files)
    (first, *_, last), (first_throttled, *_, last_throttled) = (
        http.calls("/upload-locations") for http in (unthrottled, throttled)
    )
    assert (
        last["time"] - first["time"] < 10
        and last_throttled["time"] - first_throttled["time"] >= 0.95
    )


def test_polling_rate_limit_applies_across_connections(spark, tmp_path):
    http = ScriptedHttp(tmp_path / "calls")
    jobs = spark.createDataFrame(
        [(str(number),) for number in range(1, 21)], "job_id string"
    )
    endpoint = http.endpoint(
        connections=4, polls_per_second=20, submissions_per_second=0.01
    )
    responses = HttpService(endpoint).poll(jobs.distinct(), 1)
    assert len(responses.inputFiles()) == 4
    assert all(
        state == "completed" and FAKE_API_KEY not in body
        for state, body in to_sorted_tuples(responses, "state", "body")
    )
    assert len(set(to_sorted_tuples(responses, "seq"))) == 20
    times = [call["time"] for call in http.calls()]
    assert len(times) == 20 and times[-1] - times[0] >= 0.95 * (20 - 4) / 20


@pytest.fixture
def wire(monkeypatch):
    """Mock the sockets used by ``urllib``, recording the bytes sent and replaying ``replies``."""
    traffic = SimpleNamespace(sent=[], replies=[])

    def connect(*_):
        if not traffic.replies:
            raise TimeoutError
        reply = io.BytesIO(traffic.replies.pop(0))
        sent = bytearray()
        traffic.sent.append(sent)
        return mock.Mock(sendall=sent.extend, makefile=lambda *_: reply)

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", connect)
    return traffic


def test_send_transmits_request_unchanged_and_returns_error_response(wire):
    wire.replies.append(b"HTTP/1.1 404 Not Found\r\nContent-Length: 4\r\n\r\ngone")
    assert send(INSECURE_CALL) == HttpResponse(404, "gone")
    lines = wire.sent[0].decode().split("\r\n")
    assert (lines[0], lines[-1]) == ("POST /v1/tasks/ HTTP/1.1", "{}")
    assert {
        f"X-Api-Key: {FAKE_API_KEY}",
        "Content-Type: application/json",
        "Content-Length: 2",
    } <= set(lines)


def test_api_key_is_not_forwarded_on_redirect(wire):
    wire.replies.append(
        b"HTTP/1.1 302 Found\r\nLocation: http://other.example.invalid/\r\n\r\n"
    )
    wire.replies.append(b"HTTP/1.1 200 OK\r\n\r\nhello")
    assert send(INSECURE_CALL) == HttpResponse(200, "hello")
    assert [FAKE_API_KEY.encode() in sent for sent in wire.sent] == [True, False]


def test_truncated_body_timeout_and_unsupported_scheme_return_empty_response(wire):
    wire.replies.append(b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\ncut")
    assert (
        send(INSECURE_CALL)
        == send(INSECURE_CALL)
        == send(INSECURE_CALL._replace(url=f"file://{__file__}"))
        == HttpResponse()
    )


def test_endpoint_requires_api_key_and_omits_it_from_repr():
    assert FAKE_API_KEY not in repr(EndpointConfig(SERVICE_URL, FAKE_API_KEY))
    with pytest.raises(ValueError, match="API key"):
        EndpointConfig(SERVICE_URL, "")
