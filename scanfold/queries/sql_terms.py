"""Shared DuckDB SQL fragments used to build the ``*_SQL`` reference queries.

Functions return SQL expressions. The ``*_CTE`` constants are common table expressions for use in a ``WITH`` clause.
"""


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def as_json_object(text: str) -> str:
    """Parse the text as JSON, returning null unless it is an object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def number(document: str, json_path: str) -> str:
    """Extract the value at ``json_path`` as a double, or null if it is not a number."""
    is_number = (
        f"json_type({document}, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} THEN try_cast(({document} ->> '{json_path}') AS DOUBLE) END"


def page(document: str, json_path: str = "$.OriginDocumentPage") -> str:
    """Extract the value at ``json_path`` as a 32-bit integer, or null if it is not one."""
    return f"CASE WHEN {number(document, json_path)} % 1 = 0 THEN try_cast({number(document, json_path)} AS INT) END"


def records(document: str) -> str:
    """Return an envelope's extractions as a list of JSON values, or null if RESULT is not an array."""
    json_path = "$.response.result.RESULT"
    return f"CASE WHEN json_type({document}, '{json_path}') = 'ARRAY' THEN json_extract({document}, '{json_path}[*]') END"


def page_count(document: str) -> str:
    """Extract the processed page count from an envelope."""
    return page(document, "$.response.result.METADATA.pagesProcessed")


def base(path: str) -> str:
    """Remove the last file extension from the path."""
    return rf"regexp_replace({path}, '\.[^./]*$', '')"


def folder(path: str) -> str:
    """Return the parent directory of the path."""
    return f"regexp_extract({path}, '^(.*)/', 1)"


def name(path: str) -> str:
    """Return the file name component of the path."""
    return f"regexp_extract({path}, '[^/]*$')"


def sidecar_path(path: str, job_id: str, state: str) -> str:
    """Build the path of the sidecar file that stores a job's result."""
    return f"{base(path)} || '_' || {job_id} || '.' || {state} || '.json'"


def mask_api_key(key: str) -> str:
    """Mask an API key in the format used by stored results."""
    return f"CASE WHEN length({key}) > 15 THEN left({key}, 15) || '...' WHEN {key} IS NOT NULL THEN 'hidden' END"


DOCUMENTS_CTE = rf"""
documents AS (
    SELECT *, {base("path")} AS base FROM scan_files WHERE regexp_matches(path, '\.(pdf|png|jpg)$'))"""

# Validity and page count rely on PDF markers alone, which is sufficient for files with uncompressed objects.
PDFS_CTE = r"""
pdfs AS (
    SELECT path, content,
           regexp_matches(text, '^%PDF-.*%%EOF( |\\x0[9AD])*$') AND NOT contains(text, '/Encrypt') AS is_good,
           len(regexp_extract_all(text, '/Type /Page\b'))::INT AS page_count
    FROM (SELECT *, content::VARCHAR AS text FROM scan_files WHERE ends_with(path, '.pdf')))"""

SIDECARS_CTE = rf"""
sidecars AS (
    SELECT path AS result_path, modified_at, body, {as_json_object("body")} AS envelope,
           part.base, part.job_id, try_cast(part.job_id AS BIGINT) AS job_number, part.state
    FROM (SELECT *, regexp_extract(path, '^(.*)_([0-9]{{1,18}})\.(completed|error)\.json$',
                                   ['base', 'job_id', 'state']) AS part
          FROM result_files)
    WHERE part.state <> '')"""

RESULTS_CTE = f"""
results AS (
    SELECT path AS result_path, body, envelope, {records("envelope")} AS records,
           {page_count("envelope")} AS pages_processed,
           {name("(envelope ->> '$.response.processedDocument.name')")} AS document_name,
           CASE WHEN envelope IS NULL THEN 'malformed' WHEN records IS NULL THEN 'no_result'
                WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS parse_status
    FROM (SELECT *, {as_json_object("body")} AS envelope FROM result_files))"""

FIELDS_CTE = f"""{RESULTS_CTE},
fields AS (
    SELECT *, {page("record")} AS page, record ->> 'label' AS label,
           {number("record", "$.confidence")} AS confidence, record ->> 'pid' AS pid
    FROM (SELECT result_path, document_name, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS record
          FROM results))"""

ENTRIES_CTE = f"""
entries AS (
    SELECT DISTINCT split_part(line, ' ', 1) AS job_id, {strip("substr(line, strpos(line, ' '))")} AS path
    FROM ledger_lines WHERE strpos(line, ' ') > 1 AND path <> '')"""

RECEIPTS_CTE = f"""
receipts AS (
    SELECT DISTINCT *, ({as_json_object("reply")}) ->> 'id' AS job_id,
           CASE WHEN upload_location IS NULL THEN 'no_location'
                WHEN coalesce(upload_status, 300) >= 300 THEN 'upload_failed'
                WHEN job_id IS NULL THEN 'submit_failed'
                WHEN submit_status = 200 THEN 'accepted' ELSE 'untracked' END AS outcome
    FROM submit_receipts),
accepted AS (SELECT * FROM receipts WHERE outcome = 'accepted'),
first_accepted AS (SELECT * FROM accepted QUALIFY attempt_id = min(attempt_id) OVER (PARTITION BY job_id)),
last_receipts AS (SELECT * FROM receipts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY path))"""

RESPONSES_CTE = f"""
responses AS (
    SELECT *, CASE WHEN http_status = 404 THEN '404error'
                   WHEN lower(envelope ->> 'state') IN ('completed', 'error') THEN lower(envelope ->> 'state')
                   ELSE 'inprogress' END AS state,
           state IN ('completed', 'error') AS is_terminal, coalesce(http_status, 500) >= 500 AS failed
    FROM (SELECT *, {as_json_object("body")} AS envelope FROM (SELECT DISTINCT * FROM poll_responses))),
deciding AS (SELECT * FROM responses WHERE is_terminal QUALIFY seq = min(seq) OVER (PARTITION BY job_id))"""

EXTRACTIONS_CTE = """
extractions AS (
    SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence)
    FROM past_extractions)"""

VERDICTS_CTE = """
verdicts AS (
    SELECT result_id, pos, is_correct FROM field_reviews WHERE is_correct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY result_id, pos ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

READING_ORDER = "page NULLS LAST, label NULLS LAST, confidence DESC NULLS LAST, pos"
