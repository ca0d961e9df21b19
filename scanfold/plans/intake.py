"""Intake: submit the documents that still need a result, track their jobs and collect the results."""

from __future__ import annotations

import functools
import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from scanfold.functions import states
from scanfold.functions.credentials import redact_api_key
from scanfold.functions.requests import RequestSettings, request_json
from scanfold.operators import documents, logs, planning
from scanfold.plans import recovery
from scanfold.plans.collect import POLL_ONCE, PollingConfig, collect_results
from scanfold.service import ExtractionService
from scanfold.sources.corpus import Corpus, FileListing
from scanfold.sources.progress import (
    DEFAULT_CHECKPOINT_CALLS,
    ProgressCheckpoint,
    append_with_checkpoints,
    recover_interrupted_run,
    list_recovered_parts,
)
from scanfold.sources.workspace import Workspace

log = logging.getLogger(__name__)

MODES = ("submit", "collect", "both")
RECEIPTS_TABLE = "submit_receipts"
RESPONSES_TABLE = "poll_responses"


@dataclass(frozen=True)
class IntakeOptions:
    """Document selection and submission options for an intake run.

    ``rule`` determines when a document counts as completed (see ``planning``). ``reprocess`` skips no documents;
    ``resend_pending`` skips only completed ones. Each connection checkpoints its receipts every ``batch_size``
    documents or 30 seconds, so a crash can duplicate only the submissions since the last checkpoint.
    """

    request: RequestSettings
    folder: str = "/"
    types: documents.FileTypes = documents.DEFAULT_TYPES
    exclude: str | None = None
    rule: str = "exact"
    reprocess: bool = False
    resend_pending: bool = False
    batch_size: int | None = DEFAULT_CHECKPOINT_CALLS
    polling: PollingConfig = PollingConfig()


@dataclass(frozen=True)
class IntakeReport:
    """The outputs of an intake run. Fields that don't apply to the run's mode are None."""

    pending: DataFrame
    files_by_type: DataFrame | None
    plan: DataFrame | None
    receipts: DataFrame | None
    polls: DataFrame | None
    locked_folders: DataFrame | None

    def documents(self) -> DataFrame:
        """Return each document's ``action`` and, if it was submitted, its ``job_id``, ``state`` and ``result_path``."""
        if self.plan is None or self.polls is None:
            raise ValueError(
                "only a run in mode 'both' follows documents from plan to result"
            )
        accepted_df = self.receipts.filter(col("outcome") == states.ACCEPTED).select(
            "path", "job_id"
        )
        stored_df = self.polls.filter(
            states.is_terminal() & col("write_error").isNull()
        )
        state = when(
            col("job_id").isNotNull(), coalesce("state", lit(states.PENDING))
        ).when(col("action") == "submit", "not_accepted")
        return self.plan.join(
            accepted_df.join(stored_df, ["path", "job_id"], "left"), "path", "left"
        ).select("path", "action", "job_id", state.alias("state"), "result_path")

    def submissions(self) -> DataFrame:
        """Return the ``status`` of each document and unreadable folder, with its ``job_id`` or ``error``."""
        if self.plan is None:
            raise ValueError("a run in mode 'collect' submits nothing")
        is_accepted = col("outcome") == states.ACCEPTED
        status = (
            when(col("action") != "submit", col("action"))
            .when(col("read_error").isNotNull(), "file_unreadable")
            .when(is_accepted, states.ACCEPTED)
            .otherwise("not_accepted")
        )
        submissions_df = self.plan.join(self.receipts, "path", "left").select(
            "path", status, when(is_accepted, col("job_id")), "read_error"
        )
        if self.locked_folders is not None:
            submissions_df = submissions_df.union(
                self.locked_folders.select(
                    "path", lit("folder_unreadable"), lit(None), "problem"
                )
            )
        return submissions_df.toDF("path", "status", "job_id", "error")

    def failures(self) -> DataFrame:
        """Return the ``path`` and ``problem`` of every read, submission and write failure."""
        failure_dfs = [] if self.locked_folders is None else [self.locked_folders]
        if self.receipts is not None:
            failure_dfs.append(
                self.receipts.filter(col("outcome") != states.ACCEPTED).select(
                    "path", "outcome"
                )
            )
        if self.polls is not None:
            failure_dfs.append(self.polls.select("path", "write_error").dropna())
        return functools.reduce(DataFrame.union, failure_dfs).toDF("path", "problem")


def run_intake(
    corpus: Corpus,
    service: ExtractionService,
    workspace: Workspace,
    options: IntakeOptions,
    mode: str = "both",
) -> IntakeReport:
    """Run the intake in one of ``MODES``.

    In mode ``both``, pending jobs are collected first, so that documents whose job failed are resubmitted in
    the same run. A restart on the same workspace doesn't resubmit completed or pending documents. Unreadable
    folders and files are reported and skipped, and the next run retries them.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")
    recover_submissions(workspace)
    files_by_type = plan = receipts = polls = locked_folders = None
    if mode == "both" and not options.reprocess:
        collect_results(workspace, service, corpus.tree, POLL_ONCE)
    if mode != "collect":
        listing = corpus.listing(options.folder)
        files_by_type = workspace.table("files_by_type").replace(
            documents.count_by_type(listing.scan_files, options.types)
        )
        plan = workspace.table("intake_plan").replace(
            plan_intake(listing, workspace, options)
        )
        if listing.locked_folders is not None:
            locked_folders = workspace.table("locked_folders").replace(
                listing.locked_folders
            )
        to_submit_df = plan.filter(col("action") == "submit")
        filtered_corpus = corpus.only(documents.is_document(options.types))
        batch = submit_batch(
            to_submit_df,
            filtered_corpus,
            service,
            workspace,
            options.request,
            batch_size=options.batch_size,
        )
        receipts = workspace.table(RECEIPTS_TABLE).read_batches(batch)
    if mode != "submit":
        polls = collect_results(workspace, service, corpus.tree, options.polling)
    return IntakeReport(
        workspace.ledger.entries(), files_by_type, plan, receipts, polls, locked_folders
    )


def plan_intake(
    listing: FileListing, workspace: Workspace, options: IntakeOptions
) -> DataFrame:
    """Assign each document an ``action``: ``submit``, ``skip_completed`` or ``skip_pending``."""
    documents_df = documents.select_documents(
        listing.scan_files, options.types, options.exclude
    ).select("path")
    action = lit("submit")
    if not options.reprocess:
        unquarantined_df = recovery.exclude_quarantined(listing.result_files, workspace)
        documents_df = planning.with_status(
            documents_df, unquarantined_df, workspace.ledger.entries(), options.rule
        )
        should_skip = col("status").isin(
            ["completed"] if options.resend_pending else ["completed", "pending"]
        )
        action = when(should_skip, concat(lit("skip_"), "status")).otherwise(action)
    return documents_df.select("path", action.alias("action"))


def submit_batch(
    to_submit_df: DataFrame,
    corpus: Corpus,
    service: ExtractionService,
    workspace: Workspace,
    settings: RequestSettings,
    batch: str | None = None,
    batch_size: int | None = DEFAULT_CHECKPOINT_CALLS,
) -> str:
    """Load and submit the documents at ``to_submit_df.path``, store their receipts and track the accepted jobs.

    The receipts have the columns of the ``submit_receipts`` log, with the API key redacted, plus each document's
    fingerprint, request, ``job_id`` and ``outcome``. A document that can't be read isn't submitted; its outcome is
    ``unreadable`` and ``read_error`` gives the reason. Returns the batch name. Replaying a finished batch submits
    and appends nothing; replaying an interrupted one submits only the documents without a checkpointed receipt.
    """
    recover_submissions(workspace)
    receipts_table = workspace.table(RECEIPTS_TABLE)
    batch = batch or uuid.uuid4().hex
    to_submit_df = to_submit_df.select("path")
    if recovered_parts := list_recovered_parts(receipts_table, batch):
        to_submit_df = to_submit_df.join(
            receipts_table.read_batches(*recovered_parts), "path", "left_anti"
        )
    uploads_df = corpus.load(
        to_submit_df, derived=documents.upload_columns(), tasks=service.connections
    )

    def submit_uploads(checkpoint: ProgressCheckpoint) -> DataFrame:
        return _enrich_receipts(
            service.submit(uploads_df, settings, checkpoint), settings
        )

    append_with_checkpoints(
        receipts_table, submit_uploads, batch_size, batch, asdict(settings)
    )
    _track_latest_receipt_batch(workspace)
    return batch


def recover_submissions(workspace: Workspace) -> None:
    """Recover receipts from task checkpoints after a crash, and add any missing accepted jobs to the ledger."""
    _track_latest_receipt_batch(workspace)
    recover_interrupted_run(
        workspace.table(RECEIPTS_TABLE),
        lambda receipts, settings: _enrich_receipts(
            receipts, RequestSettings(**settings)
        ),
    )
    _track_latest_receipt_batch(workspace)


def _enrich_receipts(receipts: DataFrame, settings: RequestSettings) -> DataFrame:
    return logs.with_outcome(receipts).withColumns(
        {
            "outcome": when(col("read_error").isNotNull(), states.UNREADABLE).otherwise(
                col("outcome")
            ),
            "service": lit(settings.service),
            "model": lit(settings.model),
            "threshold": lit(float(settings.threshold)),
            "request_json": request_json(settings, "upload_location.fields.key"),
            "reply": redact_api_key("reply"),
        }
    )


def _track_latest_receipt_batch(workspace: Workspace) -> None:
    """Append the accepted jobs of the latest receipt batch to the ledger, unless it already has them.

    Each batch is tracked before the next is stored, so only the latest can be missing.
    """
    receipts_table = workspace.table(RECEIPTS_TABLE)
    ledger = workspace.ledger
    if (batch := receipts_table.last_batch()) and not ledger.has_batch(batch):
        ledger.append(
            receipts_table.read_batches(batch).filter(
                col("outcome") == states.ACCEPTED
            ),
            batch,
        )
        log.info("the accepted jobs of batch %s are in the ledger", batch)
