"""Replay the service's logged responses to rebuild a tree without resending any requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when

from scanfold.functions.credentials import truncate_api_key
from scanfold.functions.requests import RequestSettings
from scanfold.operators import logs
from scanfold.operators.bloom import prefilter_by_keys
from scanfold.service import RECEIPT_COLUMNS
from scanfold.session import materialize
from scanfold.sources.progress import ProgressCheckpoint


class RecordedService:
    """Replay the latest receipt for each submitted path, and each job's final response on the first poll."""

    connections = None

    def __init__(self, receipts: DataFrame, responses: DataFrame) -> None:
        self._receipts = receipts
        self._responses = responses

    def submit(
        self,
        uploads: DataFrame,
        settings: RequestSettings,
        progress: ProgressCheckpoint = ProgressCheckpoint(),
    ) -> DataFrame:
        latest_receipts = logs.latest_receipts(
            self._receipts.select("path", *RECEIPT_COLUMNS)
        )
        receipt_cols_if_sent = {
            name: when(col("md5").isNotNull(), col(name)) for name in RECEIPT_COLUMNS
        }
        return (
            uploads.drop("payload_b64")
            .join(latest_receipts, "path", "left")
            .withColumns(receipt_cols_if_sent)
        )

    def poll(self, jobs: DataFrame, round_no: int) -> DataFrame:
        responses = prefilter_by_keys(self._responses, jobs, ["job_id"])
        return logs.get_final_responses(responses, body=col("body")).drop("finished_at")


class SequentialReplayService(RecordedService):
    """Replay the k-th logged response on the k-th poll of each job in ``jobs``, for up to ``rounds`` polls."""

    def __init__(
        self, receipts: DataFrame, responses: DataFrame, jobs: DataFrame, rounds: int
    ) -> None:
        # The rank filter lets each task keep only a job's first few responses before the shuffle.
        ranked_keys = materialize(
            prefilter_by_keys(responses.select("job_id", "seq"), jobs, ["job_id"])
            .distinct()
            .withColumn(
                "turn", row_number().over(Window.partitionBy("job_id").orderBy("seq"))
            )
            .filter(col("turn") <= rounds)
            .join(jobs.select("job_id").distinct(), "job_id", "left_semi")
        )
        candidate_responses = prefilter_by_keys(
            responses, ranked_keys, ["seq"]
        ).dropDuplicates(["seq"])
        replay_responses = logs.with_state(
            candidate_responses.join(ranked_keys.drop("job_id"), "seq")
        )
        super().__init__(
            receipts,
            materialize(replay_responses.withColumn("body", truncate_api_key("body"))),
        )

    def poll(self, jobs: DataFrame, round_no: int) -> DataFrame:
        return self._responses.filter(col("turn") == round_no).select(
            "job_id", "seq", "state", "body"
        )
