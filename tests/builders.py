"""Builders for small test inputs. All documents, names and API keys are synthetic."""

from __future__ import annotations

import json
import random
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scanfold.sources.tables import SCHEMAS

FAKE_API_KEY = "made-up-0123456789abcdef"
START = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def field(page=1, label="surgeon", confidence=0.95, pid="001", **overrides) -> dict:
    return {
        "OriginDocumentPage": page,
        "label": label,
        "confidence": confidence,
        "pid": pid,
        **overrides,
    }


def envelope(
    job_id=7,
    records=(),
    pages=1,
    state="completed",
    key=FAKE_API_KEY,
    name="uploads/scan.pdf",
) -> str:
    result = {"METADATA": {"pagesProcessed": pages}, "RESULT": records}
    response = {"processedDocument": {"name": name}, "result": result}
    body = {
        "id": job_id,
        "state": state,
        "metadata": {"apiKey": key},
        "response": response,
    }
    return json.dumps(body, ensure_ascii=False)


def corrupted_envelopes(count: int) -> list[str]:
    """Return ``count`` variants of an envelope, each with characters randomly inserted, replaced or deleted."""
    rng = random.Random(3)
    original = envelope(
        7, [field(1, value='a "b"'), field(2, pid=None, box=[1, 2])], pages=3
    )
    variants = []
    for _ in range(count):
        start = rng.randrange(len(original))
        replacement = rng.choice(["", *'{}[]",:x0 \\'])
        variants.append(
            original[:start]
            + replacement
            + original[start + rng.choice([0, 1, 1, 30]) :]
        )
    return variants


def receipt(
    attempt_id: int, path: str, job_id, seconds: float = 0, **overrides
) -> dict:
    return {
        "attempt_id": attempt_id,
        "path": path,
        "submitted_at": at(seconds),
        "service": "records",
        "model": "forms",
        "threshold": 0.9,
        "upload_location": {
            "url": "https://uploads.example.invalid/",
            "fields": {"key": f"k{attempt_id}"},
        },
        "upload_status": 204,
        "submit_status": 200,
        "reply": json.dumps({"id": job_id, "metadata": {"apiKey": FAKE_API_KEY}}),
    } | overrides


def response(
    seq: int, job_id, state="completed", seconds: float = 0, **overrides
) -> dict:
    body = envelope(job_id, [field()], state=state)
    return {
        "seq": seq,
        "job_id": str(job_id),
        "ts": at(seconds),
        "http_status": 200,
        "body": body,
    } | overrides


def write_files(root: Path, files: dict[str, bytes | str]) -> None:
    for path, content in files.items():
        target = root / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        f"/{path.relative_to(root)}": path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def pdf(
    pages: int = 1,
    info: bytes | None = b"/Title (scan)",
    xref_format: str = "table",
    trailer: bytes = b"",
) -> bytes:
    """Build a minimal PDF.

    ``xref_format`` is ``table`` for a cross-reference table, ``stream`` for a cross-reference stream, or ``packed``
    for a cross-reference stream with a PNG predictor and the objects stored in an object stream.
    """
    kids = b" ".join(b"%d 0 R" % (4 + page) for page in range(pages))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Count %d /MediaBox [0 0 595.3 841.9] >>"
        % (kids, pages),
        b"<< %s >>" % (info or b""),
        *[b"<< /Type /Page /Parent 2 0 R >>"] * pages,
    ]
    trailer += b" /Root 1 0 R" + (b"" if info is None else b" /Info 3 0 R")
    content, xref_entries = b"%PDF-1.5\n", [(0, 0, 255)]
    if xref_format == "packed":
        offsets = [len(b"".join(objects[:i])) for i in range(len(objects))]
        header = b"".join(b"%d %d " % pair for pair in enumerate(offsets, start=1))
        xref_entries += [(2, len(objects) + 1, i) for i in range(len(objects))]
        objects = [
            _pdf_stream(
                b"/Type /ObjStm /N %d /First %d" % (len(objects), len(header)),
                header + b"".join(objects),
            )
        ]
    for body in objects:
        xref_entries.append((1, len(content), 0))
        content += b"%d 0 obj\n%s\nendobj\n" % (len(xref_entries) - 1, body)
    footer = b"startxref\n%d\n%%%%EOF\n" % len(content)
    if xref_format == "table":
        lines = b"".join(
            b"%010d 00000 %s \n" % (offset, b"n" if entry_type else b"f")
            for entry_type, offset, _ in xref_entries
        )
        return (
            content
            + b"xref\n0 %d\n%strailer\n<< /Size %d%s >>\n"
            % (len(xref_entries), lines, len(xref_entries), trailer)
            + footer
        )
    lines = [
        bytes([entry_type, *location.to_bytes(3), extra])
        for entry_type, location, extra in [*xref_entries, (1, len(content), 0)]
    ]
    attributes = b"/Type /XRef /Size %d /W [1 3 1]%s" % (len(lines), trailer)
    if xref_format == "packed":
        line_pairs = zip(lines, [bytes(5), *lines])
        lines = [
            bytes(
                [
                    2,
                    *(
                        (byte - prev_byte) % 256
                        for byte, prev_byte in zip(line, prev_line)
                    ),
                ]
            )
            for line, prev_line in line_pairs
        ]
        attributes += b" /DecodeParms << /Predictor 12 /Columns 5 >>"
    return (
        content
        + b"%d 0 obj\n%s\nendobj\n"
        % (len(xref_entries), _pdf_stream(attributes, b"".join(lines)))
        + footer
    )


def encrypted_pdf() -> bytes:
    return pdf(trailer=b" /Encrypt << /Filter /Standard >>")


def _pdf_stream(attributes: bytes, data: bytes) -> bytes:
    compressed = zlib.compress(data)
    return b"<< %s /Filter /FlateDecode /Length %d >>\nstream\n%s\nendstream" % (
        attributes,
        len(compressed),
        compressed,
    )
