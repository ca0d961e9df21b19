"""Command-line interface for running workflows on a file tree and reports on a directory of tables."""

from __future__ import annotations

import logging
import os
import pkgutil
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanfold.functions import states
from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.functions.requests import DEFAULT_JOB_NAME, DEFAULT_MODEL, RequestSettings
from scanfold.operators import attention, documents, pdfs, planning
from scanfold.plans import (
    embed,
    extract,
    inspection,
    intake,
    packing,
    publish,
    recovery,
    tabulate,
)
from scanfold.plans.collect import PollingConfig
from scanfold.queries.catalog import all_queries
from scanfold.service.http import EndpointConfig, HttpService
from scanfold.session import build_session, require_shared_location, temporary_stages
from scanfold.sources.corpus import FolderCorpus, ScanScope, stream_results
from scanfold.sources.ledger import read_lines, rebase_lines
from scanfold.sources.tables import SCHEMAS
from scanfold.sources.tree import FileTree
from scanfold.sources.workspace import Workspace
from scanfold.streaming.documents import watch_documents
from scanfold.streaming.results import tabulate_results

API_KEY_VARIABLE = "SCANFOLD_API_KEY"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if any read, submission or write failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scanfold").setLevel(
        logging.DEBUG if arguments.verbose else logging.INFO
    )
    with temporary_stages():
        failures_df = arguments.run(
            SparkSession.getActiveSession() or build_session(), arguments
        )
        if failures_df is None or failures_df.isEmpty():
            return 0
        print(
            "Some of the work failed and will be tried again by the next run, for example:"
        )
        failures_df.show(truncate=False)
        return 1


def _run_intake(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Submit the documents that need processing and collect their results."""
    options = intake.IntakeOptions(
        RequestSettings(
            arguments.service, arguments.model, arguments.threshold, arguments.job_name
        ),
        folder=arguments.folder,
        types=arguments.types,
        exclude=arguments.exclude,
        rule=arguments.rule,
        reprocess=arguments.reprocess,
        resend_pending=arguments.resend_pending,
        batch_size=arguments.batch_size,
        polling=PollingConfig(arguments.polls, arguments.wait),
    )
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    service = _build_service(arguments, workspace)
    if arguments.adopt_ledger:
        workspace.ledger.adopt(
            rebase_lines(read_lines(spark, arguments.adopt_ledger), arguments.root)
        )
    report = intake.run_intake(corpus, service, workspace, options, arguments.mode)
    if report.plan is not None:
        report.files_by_type.show()
        _show_counts(report.plan, "action")
        _show_counts(report.receipts, "outcome")
    _show_examples(report.pending, "jobs are still pending", workspace.folder("ledger"))
    return report.failures()


def _run_extract(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a custom extractor on new or changed documents."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    option_names = (
        "types",
        "model",
        "threshold",
        "retry_errors",
        "batch_size",
        "verify_contents",
    )
    options = {name: getattr(arguments, name) for name in option_names}
    responses_df = extract.apply_extractor(
        corpus, arguments.extractor, workspace.table("extractor_responses"), **options
    )
    _show_counts(responses_df, "action", "status")
    return responses_df.filter(col("action") == states.UNREADABLE).select(
        "path", "error"
    )


def _run_publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Collect the pending jobs and write their sidecars, CSV files and annotated PDFs."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    intake.recover_submissions(workspace)
    polling = PollingConfig(arguments.polls, arguments.wait)
    manifest_df = publish.collect_and_publish(
        corpus, _build_service(arguments, workspace), workspace, polling
    )
    _show_counts(manifest_df, "pdf_status")
    return manifest_df.filter(col("problem").isNotNull())


def _run_recover(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the ledger so that jobs with a missing or corrupt result are polled again."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    intake.recover_submissions(workspace)
    _show_counts(
        recovery.resume_after_stop(workspace, _receipts(workspace), corpus.results()),
        "status",
    )


def _run_tabulate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export results as CSV files and audit their pages."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    result_files = corpus.results(
        ScanScope(arguments.folder, arguments.recursive, arguments.file)
    )
    manifest_df = tabulate.export_csv(
        result_files, corpus.tree, workspace, arguments.split_on_pid
    )
    audit_df = tabulate.audit_results(result_files, workspace)
    _show_counts(audit_df, "parse_status", "flagged")
    _show_examples(
        attention.audit_findings(audit_df),
        "faults were found",
        workspace.folder("page_audit"),
    )
    renamed_df = manifest_df.filter("renamed").select("pid", "csv_path")
    _show_examples(
        renamed_df, "pids can't be file names", workspace.folder("csv_manifest")
    )
    return manifest_df.filter(
        col("write_error").isNotNull() | (col("parse_status") == states.UNREADABLE)
    )


def _run_embed(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Embed results in their PDFs."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    result_files = corpus.results(
        ScanScope(arguments.folder, arguments.recursive, arguments.file)
    )
    report_df = embed.embed_results(
        result_files, corpus, workspace, arguments.in_place, arguments.key
    )
    _show_counts(report_df, "status")
    return report_df.filter(col("status").isin("not_written", states.UNREADABLE))


def _run_inspect(spark: SparkSession, arguments: Namespace) -> None:
    """Report issues that need attention and verify each result against its submission."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    report = inspection.report_attention(corpus, workspace)
    print(report.summary())
    report.findings.show(truncate=False)
    verified_df = inspection.verify_results(corpus, _receipts(workspace), workspace)
    _show_examples(
        verified_df.filter(col("reasons") != ""),
        "results fail a check",
        workspace.folder("verified_results"),
    )


def _run_watch(spark: SparkSession, arguments: Namespace) -> None:
    """Watch the file tree and list new documents or tabulate new results."""
    corpus, workspace = _open_corpus_and_workspace(spark, arguments)
    journal_dir = workspace.folder(f"arrived_{arguments.what}")
    while True:
        with temporary_stages():
            if arguments.what == "documents":
                query = watch_documents(
                    corpus.tree.arrivals(journal_dir, documents.is_document()),
                    corpus,
                    workspace,
                )
            else:
                query = tabulate_results(
                    stream_results(corpus.tree, journal_dir), workspace
                )
            query.awaitTermination()
        if arguments.every is None:
            return
        time.sleep(arguments.every)


def _run_pack(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export the file tree, ledger and logs to a directory of tables for the query command."""
    return packing.export_tables(
        *_open_corpus_and_workspace(spark, arguments), arguments.data_dir
    )


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report or job on a directory of tables."""
    result_df = all_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _open_corpus_and_workspace(
    spark: SparkSession, arguments: Namespace
) -> tuple[FolderCorpus, Workspace]:
    root, workspace = (
        require_shared_location(spark, location)
        for location in (arguments.root, arguments.workspace)
    )
    return FolderCorpus(FileTree(spark, root)), Workspace(spark, workspace)


def _receipts(workspace: Workspace) -> DataFrame:
    return workspace.table(intake.RECEIPTS_TABLE, SCHEMAS["submit_receipts"]).read()


def _build_service(arguments: Namespace, workspace: Workspace) -> HttpService:
    api_key = os.environ.get(API_KEY_VARIABLE)
    if not api_key:
        raise SystemExit(f"Set {API_KEY_VARIABLE} to the service's API key.")
    rate_limits = arguments.polls_per_second, arguments.submissions_per_second
    endpoint = EndpointConfig(
        arguments.address, api_key, arguments.connections, *rate_limits
    )
    return HttpService(endpoint, store=workspace.table(intake.RESPONSES_TABLE).append)


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show()


def _show_examples(df: DataFrame, what: str, location: str) -> None:
    if count := df.count():
        print(f"{count} {what}. All are in {location}; the first are:")
        df.orderBy(*df.columns).show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scanfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--verbose", action="store_true", help="log every table that is written"
        )
        for add_options in option_groups:
            add_options(command)

    add_command(
        "intake",
        _run_intake,
        _add_location_options,
        _add_service_options,
        _add_request_options,
        _add_intake_options,
    )
    add_command(
        "extract",
        _run_extract,
        _add_location_options,
        _add_request_options,
        _add_extract_options,
    )
    add_command("publish", _run_publish, _add_location_options, _add_service_options)
    add_command("recover", _run_recover, _add_location_options)
    add_command(
        "tabulate",
        _run_tabulate,
        _add_location_options,
        _add_scope_options,
        _add_tabulate_options,
    )
    add_command(
        "embed",
        _run_embed,
        _add_location_options,
        _add_scope_options,
        _add_embed_options,
    )
    add_command("inspect", _run_inspect, _add_location_options)
    add_command("watch", _run_watch, _add_location_options, _add_watch_options)
    add_command("pack", _run_pack, _add_location_options, _add_pack_options)
    add_command("query", _run_query, _add_query_options)
    return parser


def _add_location_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--root", required=True, help="the tree of documents: a shared path or a URI"
    )
    command.add_argument(
        "--workspace",
        required=True,
        help="a shared folder for the ledger and the reports",
    )


def _add_service_options(command: ArgumentParser) -> None:
    command.epilog = (
        f"The API key is taken from the environment variable {API_KEY_VARIABLE}."
    )
    add = command.add_argument
    add("--address", required=True, help="the service's base URL")
    add(
        "--connections",
        type=int,
        default=EndpointConfig.connections,
        help="tasks that call the service at once",
    )
    add(
        "--polls-per-second",
        type=float,
        default=EndpointConfig.polls_per_second,
        help="for all tasks together",
    )
    add(
        "--submissions-per-second",
        type=float,
        default=EndpointConfig.submissions_per_second,
        help="by default no limit",
    )
    add(
        "--polls",
        type=int,
        default=PollingConfig.rounds,
        help="how often to ask about each job",
    )
    add(
        "--wait",
        type=float,
        default=PollingConfig.wait_seconds,
        help="seconds between polls",
    )


def _add_request_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--types",
        default=",".join(documents.DEFAULT_TYPES),
        help="extensions, separated by commas",
    )
    add(
        "--model",
        default=DEFAULT_MODEL,
        help="the model that should read the documents",
    )
    add(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the least confidence of a returned field",
    )
    add(
        "--batch-size",
        type=int,
        default=intake.IntakeOptions.batch_size,
        help="answers that a task stores at once",
    )


def _add_extract_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "extractor",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="executors must be able to import it",
    )
    add(
        "--retry-errors",
        action="store_true",
        help="call it again for the documents on which it has failed",
    )
    add(
        "--verify-contents",
        action="store_true",
        help="read even the files whose size and time haven't changed",
    )


def _add_intake_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--service", required=True, help="the name of your service at the provider")
    add("--mode", choices=intake.MODES, default="both")
    add(
        "--folder",
        default="/",
        help="take only the documents below this path from the root",
    )
    add(
        "--exclude",
        help="leave out documents whose path matches this regular expression",
    )
    add(
        "--job-name",
        default=DEFAULT_JOB_NAME,
        help="the name under which the service files the jobs",
    )
    add(
        "--rule",
        choices=planning.COMPLETION_RULES,
        default="exact",
        help="how results are matched to documents",
    )
    add(
        "--reprocess",
        action="store_true",
        help="send completed and pending documents too",
    )
    add("--resend-pending", action="store_true", help="send pending documents too")
    add(
        "--adopt-ledger",
        metavar="FILE",
        help="take over an existing text ledger, once per workspace",
    )


def _add_scope_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--folder",
        default="/",
        help="the folder with the results, as a path from the root",
    )
    command.add_argument(
        "--recursive",
        action="store_true",
        help="take the results in its subfolders too",
    )
    command.add_argument(
        "--file", help="take only this result, as a path from the root"
    )


def _add_tabulate_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--split-on-pid", action="store_true", help="also write one CSV per encounter"
    )


def _add_embed_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--in-place", action="store_true", help="replace each PDF instead of copying it"
    )
    command.add_argument(
        "--key",
        default=pdfs.DEFAULT_KEY,
        help="the metadata entry that holds the result",
    )


def _add_watch_options(command: ArgumentParser) -> None:
    command.add_argument("what", choices=["documents", "results"])
    command.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look again this often",
    )


def _add_pack_options(command: ArgumentParser) -> None:
    command.add_argument("data_dir", help="the new folder for the Parquet tables")


def _add_query_options(command: ArgumentParser) -> None:
    queries = all_queries()
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    command.add_argument("data_dir", help="the folder that holds the Parquet tables")
    command.add_argument(
        "--output",
        help="write the rows to this new Parquet folder instead of showing a few",
    )
