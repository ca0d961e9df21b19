"""HTTP client for the live extraction service. Requests are sent from the executors.

A submission takes three requests: ``POST upload-locations`` returns a storage location, the base64 payload is
uploaded there as a multipart form, and ``POST tasks/`` starts the job. ``GET tasks/ID`` polls the job's status.
"""

from __future__ import annotations

import functools
import http.client
import json
import math
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, sha2, xxhash64
from pyspark.sql.types import StructType

from scanfold.functions.credentials import mask_api_key, truncate_api_key
from scanfold.functions.requests import RequestSettings, request_json
from scanfold.operators import logs
from scanfold.service import RECEIPT_COLUMNS
from scanfold.session import materialize
from scanfold.sources.progress import ProgressCheckpoint
from scanfold.sources.tables import SCHEMAS

MAX_CONNECTIONS = 1024


class HttpRequest(NamedTuple):
    """A single HTTP request."""

    method: str
    url: str
    headers: dict[str, str]
    body: bytes | None
    timeout: float


class HttpResponse(NamedTuple):
    """An HTTP response. Both fields are None after a timeout or connection error."""

    status: int | None = None
    text: str | None = None


class Timeouts(NamedTuple):
    """Timeout in seconds for each request type."""

    location: float = 20
    upload: float = 120
    submit: float = 60
    poll: float = 60


def send(call: HttpRequest) -> HttpResponse:
    """Send one request. Error statuses are returned rather than raised, and headers are not forwarded on redirect."""
    if not call.url.startswith(("https://", "http://")):
        return HttpResponse()
    try:
        request = urllib.request.Request(call.url, call.body, method=call.method)
        for name, value in call.headers.items():
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=call.timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return HttpResponse(
                response.status, response.read().decode("utf-8", "replace")
            )
    except (OSError, ValueError, http.client.HTTPException):
        return HttpResponse()


@dataclass(frozen=True)
class EndpointConfig:
    """Service address, credentials, and concurrency and rate limits.

    Each rate limit is split evenly across ``connections`` concurrent tasks, so it applies cluster-wide.
    By default only polls are throttled; submissions are limited only by the number of connections.
    """

    address: str
    api_key: str = field(repr=False)
    connections: int = 4
    polls_per_second: float = 1.0
    submissions_per_second: float = math.inf
    timeouts: Timeouts = Timeouts()
    transport: Callable[[HttpRequest], HttpResponse] = send

    def __post_init__(self) -> None:
        if not self.address.startswith(("https://", "http://")) or not self.api_key:
            raise ValueError("the service needs an HTTP address and an API key")
        if (
            not 1 <= self.connections <= MAX_CONNECTIONS
            or min(self.polls_per_second, self.submissions_per_second) <= 0
        ):
            raise ValueError(
                f"use 1 to {MAX_CONNECTIONS} connections and positive rates"
            )


class HttpService:
    """An ``ExtractionService`` over HTTP. A failed request produces a row instead of failing the Spark task.

    A retried task resends its most recent requests, so each submission carries an ``Idempotency-Key``. The key is
    stable across retries but differs between batches, where resubmitting a document is intentional. ``store``
    persists each poll's responses, with the API key masked, using the ``poll_responses`` schema.
    """

    def __init__(
        self,
        endpoint: EndpointConfig,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> None:
        self._endpoint = endpoint
        self._store = store
        self.connections = endpoint.connections

    def submit(
        self,
        uploads: DataFrame,
        settings: RequestSettings,
        progress: ProgressCheckpoint = ProgressCheckpoint(),
    ) -> DataFrame:
        requests = uploads.withColumns(
            {
                "request_json": request_json(settings, lit(None).cast("string")),
                "idempotency_key": sha2(concat(lit(uuid.uuid4().hex), "path"), 256),
            }
        )
        receipt_schema = StructType.fromDDL(SCHEMAS["submit_receipts"])
        schema = StructType(
            [
                *uploads.drop("payload_b64").schema,
                *(receipt_schema[name] for name in RECEIPT_COLUMNS),
            ]
        )
        # Coalesce enforces the connection limit without a shuffle, so each payload is sent by the task that built it.
        return progress.call_for_each(
            requests.coalesce(self.connections),
            self._connecting(_RateLimitedConnection.submit),
            schema,
        )

    def poll(self, jobs: DataFrame, round_no: int) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS["poll_responses"])
        # Partition by a hash: with plain job_id, Spark could reuse an earlier shuffle and coalesce its partitions.
        partitioned_jobs = jobs.repartition(self.connections, xxhash64("job_id"))
        responses = ProgressCheckpoint(calls=1).call_for_each(
            partitioned_jobs, self._connecting(_RateLimitedConnection.poll), schema
        )
        stored_responses = self._store(
            responses.withColumn("body", truncate_api_key("body"))
        )
        return logs.with_state(stored_responses).select(
            "job_id", "seq", "state", "body"
        )

    def _connecting(
        self, call: Callable[[_RateLimitedConnection, dict], dict]
    ) -> Callable[[], Callable[[dict], dict]]:
        endpoint = self._endpoint
        return lambda: functools.partial(
            call, _RateLimitedConnection(endpoint, TaskContext.get().partitionId())
        )


class _RateLimitedConnection:
    """Per-task client that throttles requests to its share of the rate limits."""

    def __init__(self, endpoint: EndpointConfig, partition_id: int) -> None:
        self._endpoint = endpoint
        self._number = partition_id
        self._last_call = time.monotonic()
        self._last_micros = 0

    def submit(self, document: dict) -> dict:
        """Run the three submission steps for one document, stopping at the first failure, and return its receipt."""
        if document["md5"] is None:
            return dict(zip(("attempt_id", "submitted_at"), self._stamp()))
        self._wait_for_turn(self._endpoint.submissions_per_second)
        timeouts = self._endpoint.timeouts
        location_response = self._call("POST", "upload-locations", timeouts.location)
        attempt_id, submitted_at = self._stamp()
        receipt = {"attempt_id": attempt_id, "submitted_at": submitted_at}
        try:
            location = json.loads(location_response.text)
            url = str(location["url"])
            fields = location["fields"]
            key = str(location["fields"]["key"])
        except (ValueError, TypeError, KeyError):
            return receipt
        # The location's other fields contain the upload signature, so exclude them from the receipt.
        receipt["upload_location"] = {"url": url, "fields": {"key": key}}
        upload_response = self._endpoint.transport(
            HttpRequest(
                "POST",
                url,
                *_encode_multipart_form(fields, document["payload_b64"]),
                timeouts.upload,
            )
        )
        receipt["upload_status"] = upload_response.status
        if upload_response.status is None or upload_response.status >= 300:
            return receipt
        request = json.loads(document["request_json"])
        request["request"]["document"]["dataKey"] = key
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": document["idempotency_key"],
        }
        submit_response = self._call(
            "POST", "tasks/", timeouts.submit, headers, json.dumps(request).encode()
        )
        return receipt | {
            "submit_status": submit_response.status,
            "reply": mask_api_key(submit_response.text, visible=0),
        }

    def poll(self, job: dict) -> dict:
        """Poll one job and return the response."""
        self._wait_for_turn(self._endpoint.polls_per_second)
        response = self._call(
            "GET",
            f"tasks/{quote(job['job_id'], safe='')}",
            self._endpoint.timeouts.poll,
        )
        seq, ts = self._stamp()
        return {
            "seq": seq,
            "ts": ts,
            "http_status": response.status,
            "body": response.text,
        }

    def _wait_for_turn(self, requests_per_second: float) -> None:
        time.sleep(
            max(
                0.0,
                self._last_call
                + self._endpoint.connections / requests_per_second
                - time.monotonic(),
            )
        )
        self._last_call = time.monotonic()

    def _call(
        self,
        method: str,
        route: str,
        timeout: float,
        headers: dict[str, str] | None = None,
        body: bytes | None = None,
    ) -> HttpResponse:
        endpoint = self._endpoint
        url = f"{endpoint.address.rstrip('/')}/{route}"
        return endpoint.transport(
            HttpRequest(
                method,
                url,
                {"x-api-key": endpoint.api_key} | (headers or {}),
                body,
                timeout,
            )
        )

    def _stamp(self) -> tuple[int, int]:
        """Return a time-ordered sequence number, unique across connections, and the timestamp in microseconds."""
        self._last_micros = max(self._last_micros + 1, time.time_ns() // 1000)
        return self._last_micros * MAX_CONNECTIONS + self._number, self._last_micros


def _encode_multipart_form(
    fields: dict[str, str], payload: str
) -> tuple[dict[str, str], bytes]:
    """Build multipart form headers and body. The file goes last because storage services ignore fields after it."""
    boundary = uuid.uuid4().hex
    parts = {f'name="{name}"': value for name, value in fields.items()} | {
        'name="file"; filename="file"': payload
    }
    part_prefix = f"--{boundary}\r\nContent-Disposition: form-data; "
    body = "".join(
        f"{part_prefix}{disposition_params}\r\n\r\n{value}\r\n"
        for disposition_params, value in parts.items()
    )
    return {
        "Content-Type": f"multipart/form-data; boundary={boundary}"
    }, f"{body}--{boundary}--\r\n".encode()
