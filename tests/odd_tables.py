"""Generate small edge-case input tables with ties, nulls, duplicates, hot keys and special characters.

All data is synthetic, including the API keys and the deliberately corrupted JSON and PDFs.
Values are sampled from short lists to maximize collisions.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import at

FOLDERS = [
    "",
    "/intake",
    "/intake/inbox",
    "/intake/inbox/_late pages",
    "/intake/inbox2",
    "/intake/v1.1/.é+%41[0]",
]
STEMS = [
    "scan1",
    "scan10",
    "scan1_dv",
    "scan1_dv_dv",
    "scan1_7",
    "",
    ".hidden",
    "rev.2",
    "_記録 #1, 'b'",
    "Scan1",
]
JOB_IDS = [
    "7",
    "007",
    "8",
    "9",
    "10",
    "11",
    "12",
    "99",
    "100",
    "999999999999999999",
    *map(str, range(20, 60)),
]
API_KEYS = [
    builders.FAKE_API_KEY,
    "made-up-short15",
    "made-up-ü-🔑-.*]^-long",
    "made-up-0123456...",
    "",
    None,
    1234567,
]
PIDS = [
    "001",
    "001",
    "002",
    "007",
    "7",
    "",
    "a/b",
    "a%2Fb",
    "..",
    "null",
    "É 1",
    "é 1",
    "p" * 300,
    None,
    None,
]
IDENTITY_LABELS = ["patient_name", "birth_date", "record_number", "account_number"]
LABELS = [*IDENTITY_LABELS, "procedure", "Note", "note ", "🩺", "ﬁ", " \t", "", None]
VALUES = [
    "Ann",
    " ann\t",
    "ÉVA",
    "éva",
    "R-1",
    " R-1\r\n",
    "N/A",
    "000",
    'a,"b"\nc\r',
    " ",
    "",
    " ",
    None,
]
CONFIDENCES = [0.0, 0.3, 0.5, 0.8999, 0.9, 0.9, 0.95, 0.95, 0.99, 1.0, 1.5, -0.1, None]
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    "7",
    '"completed"',
    '{"state": "completed", "metad',
    "{} {}",
    "{'id': 7}",
    "<html>",
]

_COLUMN_TYPES = {
    "page": pa.int32(),
    "pages_processed": pa.int32(),
    "http_status": pa.int32(),
    "upload_status": pa.int32(),
    "submit_status": pa.int32(),
    "box": pa.list_(pa.int32()),
}


def write_edge_case_tables(folder: Path, seed: int) -> None:
    for name, rows in _TableGenerator(seed).tables().items():
        columns = {
            column: pa.array([row[column] for row in rows], _COLUMN_TYPES.get(column))
            for column in rows[0]
        }
        pq.write_table(
            pa.table(columns), folder / f"{name}.parquet", row_group_size=100
        )


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        positions = [*self.sample(range(-200, 20_000), 600), *range(2**40, 2**40 + 600)]
        extractions = [self.archived(pos) for pos in positions]
        return {
            "scan_files": [
                self.scan_file(path)
                for path in sorted({self.document() for _ in range(110)})
            ],
            "result_files": [
                {"path": path, "modified_at": self.time(), "body": self.body()}
                for path in sorted({self.result_path() for _ in range(130)})
            ],
            "ledger_lines": [
                {"line_no": 3 * i, "line": self.line()} for i in range(70)
            ],
            "submit_receipts": self.with_copies([self.receipt(i) for i in range(220)]),
            "poll_responses": self.with_copies([self.response(i) for i in range(330)]),
            "past_results": [self.past_result(i) for i in range(1, 40)],
            "past_extractions": self.with_copies(extractions),
            "field_reviews": [
                self.review(i, self.choice(extractions)) for i in range(1500)
            ],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 5)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        hour = self.choice([0, 1, 2, 3, 5, 23, 24, 11 * 24])
        return at(
            3600 * hour
            + self.choice([0, 0.5, 240, 240.000001, 1800, 2040, 3599.999999])
        )

    def base(self) -> str:
        return f"{self.choice(FOLDERS)}/{self.choice(STEMS)}"

    def document(self) -> str:
        return self.base() + self.choice(
            [".pdf", ".pdf", ".pdf", ".png", ".jpg", ".PDF", ".bmp", "~"]
        )

    def result_path(self) -> str:
        job_id = self.choice([*JOB_IDS[:10], "1" * 19, "x"])
        suffixes = [
            f"_{job_id}.completed",
            f"_{job_id}.error",
            f"_{job_id}.error",
        ] * 3 + ["_notes", "-a.completed"]
        return f"{self.base()}{self.choice(suffixes)}.json"

    def scan_file(self, path: str) -> dict:
        valid_pdf = builders.pdf(
            self.randint(1, 9),
            b"/Title (%d)" % self.randint(1, 4),
            self.choice(["table", "stream"]),
        )
        content = self.choice(
            [valid_pdf] * 9
            + [
                b"",
                b"\x89PNG..",
                b"\xff\xd8\xff..",
                valid_pdf[:-20],
                builders.encrypted_pdf(),
            ]
        )
        return {
            "path": path,
            "modified_at": self.time(),
            "listed_size": self.randint(0, 2**40),
            "content": content,
        }

    def record(self) -> object:
        members = {
            "OriginDocumentPage": self.choice(
                [1, 1, 2, 3, 10, 0, -1, 2.5, 2**31, "2", "cover", None]
            ),
            "label": self.choice([*LABELS, 5, ["a"]]),
            "confidence": self.choice([*CONFIDENCES, 1, "0.9", "NaN", True]),
            "pid": self.choice([*PIDS, 7, False]),
            "value": self.choice(
                [*VALUES, '{"label": "x"}', "true", 1.5, {"a": [None]}]
            ),
            'unit.code, "x"': self.choice(["12", 12, [], "[]"]),
        }
        sampled_keys = self.sample(sorted(members), self.choice([0, 4, 5, 6, 6, 6]))
        return self.choice(
            [{key: members[key] for key in sampled_keys}] * 30
            + [None, 7, "7", '{"pid": "1"}', [1]]
        )

    def body(self) -> str:
        records = [self.record() for _ in range(self.randint(1, 9))]
        valid_body = builders.envelope(
            job_id=self.choice([7, "007", None]),
            records=self.choice([records] * 8 + [[], None, {"label": "x"}, "[]"]),
            pages=self.choice([1, 2, 3, 4, 12, 0, -(2**31), None, "3"]),
            state=self.choice(
                [
                    "completed",
                    "Completed",
                    "COMPLETED",
                    "error",
                    "Error",
                    "running",
                    "completed ",
                    5,
                ]
            ),
            key=self.choice(API_KEYS),
            name=self.choice(["uploads/a, b.pdf", "é.pdf", "folder/", None]),
        )
        indented_body = json.dumps(
            json.loads(valid_body) | {"callback": {"apiKey": self.choice(API_KEYS)}},
            indent=2,
        )
        error_body = json.dumps(
            {
                "state": "error",
                "response": "call back",
                "message": self.choice(["no", 3, None]),
            }
        )
        return self.choice(
            [
                valid_body,
                valid_body,
                valid_body,
                indented_body,
                indented_body,
                error_body,
                valid_body + "]",
                self.choice(MALFORMED_BODIES),
            ]
        )

    def line(self) -> str:
        job_id = self.choice([*JOB_IDS, "job_x"])
        path = self.document()
        return self.choice(
            [f"{job_id} {path}"] * 8
            + [f"{job_id}   {path} \t\r", "", "\t", job_id, f"{job_id} ", f" {path}"]
        )

    def receipt(self, index: int) -> dict:
        job_id = self.choice(JOB_IDS)
        reply = json.dumps(
            {
                "id": self.choice([job_id, job_id, int(job_id), None]),
                "metadata": {"apiKey": self.choice(API_KEYS)},
            }
        )
        location = {
            "url": "https://uploads.example.invalid/",
            "fields": {"key": f"k{index}", "policy": "p"},
        }
        return builders.receipt(
            index,
            self.document(),
            job_id,
            submitted_at=self.time(),
            service=self.choice(["busy", "busy", "quiet", "unknown", None]),
            model=self.choice(["forms", "forms", "charts", None]),
            upload_location=self.choice(
                [location] * 9 + [{"url": None, "fields": None}, None]
            ),
            upload_status=self.choice([204] * 9 + [299, 300, None]),
            submit_status=self.choice([200] * 9 + [202, None]),
            reply=self.choice([reply] * 9 + [None, self.choice(MALFORMED_BODIES)]),
        )

    def response(self, index: int) -> dict:
        return {
            "seq": 2**33 + index,
            "job_id": self.choice(
                [self.choice([*JOB_IDS, "stray", "70", "71"])] * 2 + ["9"]
            ),
            "ts": self.time(),
            "http_status": self.choice([200, 200, 404, 429, 500, 503, None]),
            "body": self.choice(
                [self.body(), self.body(), '{"state": "running"}', None]
            ),
        }

    def past_result(self, result_id: int) -> dict:
        first_of_month = datetime(2024, self.choice([1, 2, 5, 10, 11]), 1, tzinfo=UTC)
        return {
            "result_id": result_id,
            "document_path": f"/archive/{self.randint(1, 15)}.pdf",
            "model": self.choice(["forms", "forms", "charts", "unknown", None]),
            "pages_processed": self.choice([1, 3, 7, 1024, 1025, 2500, 0, -1, None]),
            "completed_at": first_of_month - timedelta(microseconds=self.randint(0, 1)),
        }

    def archived(self, pos: int) -> dict:
        return {
            "result_id": self.choice([3, self.randint(0, 35), self.randint(0, 35)]),
            "pos": pos,
            "page": self.choice(
                [1, 1, 2, 3, 5, 6, 10, 1024, 1025, 0, -1, 2**31 - 1, None]
            ),
            "label": self.choice(IDENTITY_LABELS * 2 + LABELS),
            "confidence": self.choice(
                [*CONFIDENCES, float("nan"), round(self.random(), 2)]
            ),
            "pid": self.choice(PIDS),
            "field_value": self.choice(
                [self.choice(VALUES), f"R-{self.randint(1, 60)}"]
            ),
            "box": self.choice([[1, 2, 3, 4], [], None]),
        }

    def review(self, review_id: int, extraction: dict) -> dict:
        is_correct = self.random() < (
            0.99 if (extraction["confidence"] or 0) >= 0.95 else 0.7
        )
        return {
            "review_id": review_id,
            "result_id": extraction["result_id"],
            "pos": extraction["pos"] + (self.random() < 0.05),
            "reviewed_at": self.time(),
            "is_correct": self.choice([is_correct] * 9 + [None]),
        }
