"""The extraction service as jobs see it: ``http`` talks to a live one, ``recorded`` replays its logs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from scanfold.functions.requests import RequestSettings
from scanfold.sources.progress import ProgressCheckpoint

RECEIPT_COLUMNS = (
    "attempt_id",
    "submitted_at",
    "upload_location",
    "upload_status",
    "submit_status",
    "reply",
)


class ExtractionService(Protocol):
    """Takes documents and answers questions about their jobs, a whole table at a time."""

    # In how many tasks the payloads are needed; None if they aren't needed at all.
    connections: int | None

    def submit(
        self,
        uploads: DataFrame,
        settings: RequestSettings,
        progress: ProgressCheckpoint = ProgressCheckpoint(),
    ) -> DataFrame:
        """Send fingerprinted documents; each row comes back with ``RECEIPT_COLUMNS`` instead of its payload.

        A step that failed or wasn't reached leaves nulls, and a row without an ``md5`` reaches none. Nothing is
        sent until the result is stored, and the caller stores it exactly once. A service whose calls have effects
        makes them through ``progress``.
        """

    def poll(self, jobs: DataFrame, round_no: int) -> DataFrame:
        """Ask about distinct ``job_id``s: at most one row per job, with ``seq``, ``state`` and ``body``."""
