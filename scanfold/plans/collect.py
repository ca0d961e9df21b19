"""Result collection: poll the ledger's jobs, store the results of finished ones, and only then remove their entries."""

from __future__ import annotations

import functools
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from scanfold.functions import paths, states
from scanfold.functions.credentials import truncate_api_key
from scanfold.operators.skew import skew_lookup_join
from scanfold.service import ExtractionService
from scanfold.sources.tree import FileTree
from scanfold.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollingConfig:
    """How long a run polls for results (four minutes by default). Slower jobs stay in the ledger for the next run."""

    rounds: int = 6
    wait_seconds: float = 48

    def __post_init__(self) -> None:
        if self.rounds < 1:
            raise ValueError("jobs must be polled at least once")


POLL_ONCE = PollingConfig(rounds=1)


def collect_results(
    workspace: Workspace,
    service: ExtractionService,
    tree: FileTree,
    polling: PollingConfig = PollingConfig(),
) -> DataFrame:
    """Write each finished ledger job's envelope next to its document. Returns the output of ``poll_ledger``."""
    return poll_ledger(
        workspace, service, functools.partial(write_sidecars, tree=tree), polling
    )


def poll_ledger(
    workspace: Workspace,
    service: ExtractionService,
    write_results: Callable[[DataFrame], DataFrame],
    polling: PollingConfig,
) -> DataFrame:
    """Poll until the ledger is empty or the round limit is reached, rewriting the ledger after each round.

    ``write_results`` receives all pending entries; the finished ones have a ``result_path`` and a masked ``body``.
    It stores them and returns the rows with ``write_error`` in place of the body. A finished entry is removed only
    if ``write_error`` is null, so a crash or an unwritable folder causes another poll, never a lost result.

    Returns one row per entry per round: ``round_no``, ``job_id``, ``path``, ``seq``, ``state``,
    ``result_path`` and ``write_error``. Malformed ledger lines are appended to the ``rejected_ledger_lines`` table.
    """
    ledger = workspace.ledger
    if not (rejected_df := ledger.rejected()).isEmpty():
        workspace.table("rejected_ledger_lines").append(rejected_df)
    poll_dfs = []
    for round_no in range(1, polling.rounds + 1):
        entries_df = ledger.entries()
        responses_df = service.poll(entries_df.select("job_id").distinct(), round_no)
        written_df = write_results(
            with_sidecar_columns(
                skew_lookup_join(entries_df, responses_df, ["job_id"], "path")
            )
        )
        ledger.replace(
            written_df.filter(
                col("result_path").isNull() | col("write_error").isNotNull()
            )
        )
        poll_dfs.append(written_df.select(lit(round_no).alias("round_no"), "*"))
        if round_no == polling.rounds or ledger.lines().isEmpty():
            break
        log.info(
            "jobs are pending after poll %d of %d; waiting %g s",
            round_no,
            polling.rounds,
            polling.wait_seconds,
        )
        time.sleep(polling.wait_seconds)
    return functools.reduce(DataFrame.unionByName, poll_dfs)


def with_sidecar_columns(answers: DataFrame) -> DataFrame:
    """Add ``result_path`` to each ``(job_id, path)`` in a terminal state, and mask the API key in its ``body``."""
    is_terminal = states.is_terminal()
    return answers.withColumns(
        {
            "result_path": when(is_terminal, paths.sidecar("path", "job_id", "state")),
            "body": truncate_api_key(when(is_terminal, col("body"))),
        }
    )


def write_sidecars(answers: DataFrame, tree: FileTree) -> DataFrame:
    """Atomically write each non-null ``body`` to its ``result_path``."""
    return tree.write(answers.withColumnRenamed("body", "content"), "result_path")


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Count the jobs polled in each round, in total and by state."""
    state = col("state")
    return (
        polls.select("round_no", "job_id", "state")
        .distinct()
        .groupBy("round_no")
        .agg(
            count("*").alias("n_polled"),
            count_if(state == states.COMPLETED).alias("n_completed"),
            count_if(state == states.ERROR).alias("n_error"),
            count_if(state == states.NOT_FOUND).alias("n_not_found"),
        )
        .withColumn("n_pending", col("n_polled") - col("n_completed") - col("n_error"))
    )
