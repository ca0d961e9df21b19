"""Path conventions that link a document to its derived files.

For the document ``/in/scan.pdf`` and job 7::

    /in/scan                        the base path, shared with its sidecars
    /in/scan_7.completed.json       the sidecar holding the job's result (or ``.error.json``)
    /in/scan_7.completed.csv        the result as a table
    /in/scan_7.completed/001.csv    the rows of encounter 001
    /in/scan_dv.pdf                 a copy of the PDF with the result in its metadata
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    url_encode,
    when,
)

from scanfold.functions.columns import ColumnOrName, column

ANNOTATED_SUFFIX = "_dv.pdf"
JOB_ID_PATTERN = "[0-9]{1,18}"

_SIDECAR_SUFFIX = rf"_({JOB_ID_PATTERN})\.(completed|error)\.json\z"
_MAX_CSV_STEM_LENGTH = 255 - len(".csv")


def name(path: ColumnOrName) -> Column:
    """Return the file name: the part after the last slash."""
    return substring_index(path, "/", -1)


def folder(path: ColumnOrName) -> Column:
    """Return the parent folder; empty at the root and for a bare file name."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def base(path: ColumnOrName) -> Column:
    """Return the path without its last extension."""
    return regexp_replace(path, r"\.[^./]*\z", "")


def stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return name(base(path))


def extension(path: ColumnOrName) -> Column:
    """Return the last extension without its dot; empty if there is none."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)


def folder_ancestors(folder_path: ColumnOrName) -> Column:
    """Return an array of the folder and all its ancestors. The root is the empty string."""
    depth = size(split(folder_path, "/"))
    return transform(
        sequence(lit(1), depth),
        lambda level: call_function(
            "substring_index", column(folder_path), lit("/"), level
        ),
    )


def sidecar(
    document_path: ColumnOrName, job_id: ColumnOrName, state: ColumnOrName
) -> Column:
    """Build the path of the sidecar that stores the result of a document's job."""
    return concat(base(document_path), lit("_"), job_id, lit("."), state, lit(".json"))


def is_sidecar(path: ColumnOrName) -> Column:
    """Return whether a path matches the sidecar naming pattern."""
    return column(path).rlike(_SIDECAR_SUFFIX)


def sidecar_base(path: ColumnOrName) -> Column:
    """Return the base path of the documents that a sidecar belongs to."""
    return regexp_replace(path, _SIDECAR_SUFFIX, "")


def sidecar_job_id(path: ColumnOrName) -> Column:
    """Extract the job id from a sidecar path; empty for other files."""
    return regexp_extract(path, _SIDECAR_SUFFIX, 1)


def sidecar_state(path: ColumnOrName) -> Column:
    """Extract the state (``completed`` or ``error``) from a sidecar path; empty for other files."""
    return regexp_extract(path, _SIDECAR_SUFFIX, 2)


def result_precedence(result_path: ColumnOrName) -> Column:
    """Build a sort key struct whose maximum identifies a document's preferred result.

    Completed sidecars rank above error sidecars, which rank above other files. Ties are broken by the later job,
    then by the greater ``result_path``, which is the struct's last field.
    """
    return struct(
        array_position(lit(["error", "completed"]), sidecar_state(result_path)).alias(
            "kind"
        ),
        nullif(sidecar_job_id(result_path), lit("")).cast("bigint").alias("job_number"),
        column(result_path).alias("result_path"),
    )


def encounter_folder(result_path: ColumnOrName) -> Column:
    """Return the folder for a result's per-encounter CSV files."""
    return base(result_path)


def result_csv_path(result_path: ColumnOrName) -> Column:
    """Return the path of the CSV file for the full result."""
    return concat(base(result_path), lit(".csv"))


def is_filename_safe_pid(pid: ColumnOrName) -> Column:
    """Return whether a pid is usable as a file name: only letters, digits and hyphens, within the length limit."""
    return column(pid).rlike(rf"^[A-Za-z0-9-]{{1,{_MAX_CSV_STEM_LENGTH}}}\z")


def encounter_csv_name(pid: ColumnOrName) -> Column:
    """Build a CSV file name that is unique to the pid and safe from path traversal.

    A filename-safe pid is used unchanged. Any other is percent-encoded with the prefix ``pid_``, or
    hashed with the prefix ``sha256_`` if the encoded form would be too long for a file name.
    """
    escaped = concat(lit("pid_"), replace(url_encode(pid), lit("*"), lit("%2A")))
    file_stem = (
        when(is_filename_safe_pid(pid), column(pid))
        .when(
            length(escaped) > _MAX_CSV_STEM_LENGTH,
            concat(lit("sha256_"), sha2(pid, 256)),
        )
        .otherwise(escaped)
    )
    return concat(file_stem, lit(".csv"))


def source_pdf(result_path: ColumnOrName) -> Column:
    """Derive the source PDF path from a result's file name up to its last underscore; null if it has none."""
    job_suffix_pattern = r"_[^_/]*\z"
    return when(
        column(result_path).rlike(job_suffix_pattern),
        regexp_replace(result_path, job_suffix_pattern, ".pdf"),
    )


def annotated_pdf(pdf_path: ColumnOrName) -> Column:
    """Return the path of the PDF copy that embeds the result."""
    return concat(base(pdf_path), lit(ANNOTATED_SUFFIX))
