"""The table of each document's current extractions. Reprocessing a document replaces its previous rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from scanfold.functions import envelopes, paths, states
from scanfold.functions.columns import let, evaluate_once
from scanfold.operators import logs
from scanfold.operators.bloom import prefilter_by_keys
from scanfold.operators.planning import completed_sidecars
from scanfold.operators.results import parse_envelopes
from scanfold.operators.skew import skew_lookup_join
from scanfold.sources.versioned import VersionedTable

DOCUMENT_KEY = ["folder", "stem"]


class CurrentResultsTable:
    """Stores one row per document, with its extractions in a nested array.

    A merge therefore replaces all of a document's extractions at once, writes only the changed documents, and
    is atomic. Only envelopes with a ``RESULT`` array are included, even if that array is empty.
    """

    def __init__(self, table: VersionedTable) -> None:
        self._table = table

    def start_from(self, result_files: DataFrame) -> None:
        """Initialize the table from each document's completed sidecar with the highest job number."""
        latest_df = _get_latest_results(
            completed_sidecars(result_files), tie_break="result_path"
        )
        self._table.replace(
            _to_table_rows(
                latest_df.withColumn("replaced_job", lit(None).cast("string"))
            )
        )

    def merge(self, entries: DataFrame, responses: DataFrame) -> DataFrame:
        """Upsert the results of completed ledger jobs that are newer than the stored ones. This is idempotent.

        Returns ``folder``, ``stem`` and the ``change`` made: ``inserted`` or ``updated``.
        """
        final_responses_df = logs.get_final_responses(
            prefilter_by_keys(responses, entries, ["job_id"]), body=col("body")
        )
        completed_df = final_responses_df.filter(col("state") == states.COMPLETED)
        valid_entries_df = entries.filter(
            col("job_id").rlike(rf"^{paths.JOB_ID_PATTERN}\z")
        )
        candidates_df = skew_lookup_join(
            valid_entries_df, completed_df, ["job_id"], "path", "inner"
        ).withColumn("base", paths.base("path"))
        existing_df = self.documents().select(
            *DOCUMENT_KEY, col("job_id").alias("replaced_job")
        )
        is_newer = col("replaced_job").isNull() | (
            _number("job_id") > _number("replaced_job")
        )
        changes_df = (
            _get_latest_results(candidates_df, tie_break="seq")
            .join(existing_df, DOCUMENT_KEY, "left")
            .filter(is_newer)
        )
        upserted_df = self._table.append(_to_table_rows(changes_df))
        change_type = when(col("replaced_job").isNull(), "inserted").otherwise(
            "updated"
        )
        return upserted_df.select(*DOCUMENT_KEY, change_type.alias("change"))

    def documents(self) -> DataFrame:
        """Return ``folder``, ``stem``, ``job_id``, ``extractions`` and their counts, and ``replaced_job``, if any."""
        return self._table.latest(DOCUMENT_KEY)

    def extractions(self) -> DataFrame:
        """Return one row per current extraction."""
        return self.documents().select(*DOCUMENT_KEY, "job_id", inline("extractions"))

    def compact(self) -> None:
        """Rewrite the table without superseded results."""
        self._table.compact(DOCUMENT_KEY)


def _get_latest_results(candidates_df: DataFrame, tie_break: str) -> DataFrame:
    """Return each document's latest ``job_id`` and ``records``, from rows with ``base``, ``job_id`` and ``body``."""
    latest_result = max_by(
        struct("job_id", "records"), struct(_number("job_id"), tie_break)
    )
    return (
        parse_envelopes(candidates_df)
        .withColumns({"folder": paths.folder("base"), "stem": paths.name("base")})
        .select(*DOCUMENT_KEY, "job_id", tie_break, "envelope.records")
        .filter(col("records").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(latest_result.alias("newest"))
        .select(*DOCUMENT_KEY, "newest.*")
    )


def _to_table_rows(latest_df: DataFrame) -> DataFrame:
    def parse_record(record: Column, position: Column) -> Column:
        fields = envelopes.extraction(record)
        return let(
            fields,
            lambda parsed: parsed.withField("pos", position).withField(
                "record", record
            ),
        )

    return latest_df.withColumn(
        "extractions", evaluate_once(transform("records", parse_record))
    ).select(
        *DOCUMENT_KEY,
        "job_id",
        "extractions",
        size("extractions").cast("bigint").alias("n_extractions"),
        size(array_distinct(array_compact("extractions.pid")))
        .cast("bigint")
        .alias("n_encounters"),
        "replaced_job",
    )


def _number(job_id_col: str) -> Column:
    return col(job_id_col).try_cast("bigint")
