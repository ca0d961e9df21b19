"""A fake HTTP transport with canned responses, so tests need no server. Requests are logged to a directory."""

from __future__ import annotations

import dataclasses
import json
import time
import uuid
from pathlib import Path

from scanfold.service.http import HttpResponse, HttpRequest, EndpointConfig
from tests.builders import FAKE_API_KEY, envelope, field

SERVICE_URL = "https://service.example.invalid/v1"
STORAGE_URL = "https://uploads.example.invalid/"


@dataclasses.dataclass(frozen=True)
class ScriptedHttp:
    """Fake transport that maps ``N.pdf`` to job N. Jobs 1-99 complete, 100-199 fail and higher IDs never finish."""

    log: Path

    def __post_init__(self) -> None:
        self.log.mkdir()

    def endpoint(self, **overrides) -> EndpointConfig:
        unthrottled_config = EndpointConfig(
            SERVICE_URL,
            FAKE_API_KEY,
            connections=2,
            polls_per_second=1e6,
            transport=self,
        )
        return dataclasses.replace(unthrottled_config, **overrides)

    def calls(self, url_suffix: str = "") -> list[dict]:
        logged_calls = [json.loads(path.read_text()) for path in self.log.iterdir()]
        return sorted(
            (call for call in logged_calls if call["url"].endswith(url_suffix)),
            key=lambda call: call["time"],
        )

    def submitted(self) -> list[str]:
        return sorted(
            json.loads(call["body"])["request"]["document"]["name"]
            for call in self.calls("/tasks/")
        )

    def __call__(self, request: HttpRequest) -> HttpResponse:
        body = (request.body or b"").decode()
        (self.log / uuid.uuid4().hex).write_text(
            json.dumps(request._asdict() | {"body": body, "time": time.time()})
        )
        if request.url.endswith("/upload-locations"):
            return HttpResponse(
                200,
                json.dumps(
                    {
                        "url": STORAGE_URL,
                        "fields": {"key": "slot", "policy": "made-up-policy"},
                    }
                ),
            )
        if request.url == STORAGE_URL:
            return HttpResponse(
                403 if 'filename="file"\r\n\r\n\r\n' in body else 204, ""
            )
        if request.method == "POST":
            job_id = json.loads(body)["request"]["document"]["name"].split(".")[0]
            return (
                HttpResponse(200, envelope(int(job_id), state="queued"))
                if job_id.isdigit()
                else HttpResponse()
            )
        job_id = int(request.url.rsplit("/", 1)[1])
        return HttpResponse(
            200,
            envelope(
                job_id,
                [field()],
                state=["completed", "error", "running"][min(job_id // 100, 2)],
            ),
        )
