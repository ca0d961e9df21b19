"""Detect credentials in a corpus and distinguish live secrets from widely copied examples.

Regexes alone can't separate the two, since a key in documentation looks like any other, but their distribution
across owners can. Each candidate is hashed in the task that finds it, and the hashes are counted by repository
and owner over the whole corpus. A value shared by many owners is an example. A high-entropy value confined to one
owner is probably live, which also catches unlabeled keys. Only hashes leave the scanning task, never raw values.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from scanfold.functions.columns import ColumnOrName, column, let, evaluate_once, running
from scanfold.llm.frames import wrap_with_key, record, row_key, unwrap_row
from scanfold.operators.bloom import bloom_left_join
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretRule(NamedTuple):
    """A detection rule. The only capture group of ``pattern`` is the value, and must end where the match ends.

    Non-overlapping matches are found left to right, then those with a value shorter than ``min_chars`` are dropped.
    ``clues`` is a substring prefilter: texts containing none of them are skipped. Matches of a ``firm``
    (high-confidence) rule are always reported; for other rules, reporting depends on corpus-wide statistics.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    min_chars: int = 1
    firm: bool = True


# Published formats of widely used access tokens.
_TOKEN_FORMATS = (
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"[sr]k_live_[A-Za-z0-9]{16,}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
)
_PEM_LINE = r"[A-Za-z0-9+/=]++"
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        min_chars=8,
    ),
    SecretRule("access", "(AKIA[A-Z0-9]{12,})", clues=("AKIA",)),
    SecretRule("hex", "([0-9a-f]{32,})"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "token",
        rf"(?<![\w-])({'|'.join(_TOKEN_FORMATS)})",
        clues=("_", "glpat-", "xox", "AIza", "eyJ"),
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", clues=("://",)),
    SecretRule(
        "private_key",
        rf"PRIVATE KEY-----\s++({_PEM_LINE}(?:\s++{_PEM_LINE})*+)(?=\s++-----END)",
        clues=("-----",),
    ),
    SecretRule(
        "bare", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)([\w+/-]{12,}+={0,2})", firm=False
    ),
)

# Common placeholder values, and code identifiers that the rules would mistake for secrets.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}|0{8}|1234567|abcdefg"
    r"|^[$<{%]|^[a-z_]++(?:\.[a-z_]++)++$"
)
_MIXED_CHARSET_PATTERN = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24}"
# Minimum entropy, in bits per character, for a value to count as plausible and as machine-generated.
_PLAUSIBLE_BITS, _GENERATED_BITS = 2.5, 4.2
_SPAN_FIELDS = ("start", "end", "byte_start", "byte_end", "match_start")
_OCCURRENCE_KEYS = ("digest", "owner", "repository")


class SecretScan(NamedTuple):
    """Scan results, per document and per value.

    ``documents`` has each input row's ``doc_id``, a ``text_hash`` that distinguishes rows with the same id, and its
    ``secrets``, sorted by start offset and then rule order. Each secret has a ``kind``, the value's zero-based
    ``start`` and exclusive ``end`` in code points, the same offsets in UTF-8 bytes, a ``digest`` and a ``verdict``.
    ``match_start`` is the code point offset of the full match, including any label such as ``password=``.

    ``credentials`` has one row per reported ``digest`` with its ``verdict``, ``n_occurrences``, ``n_repositories``,
    ``n_owners``, the ``main_owner`` with the most repositories (ties go to the smallest), and its ``main_share``.

    ``holdings`` has one row per candidate ``digest``, ``owner`` and ``repository``, reported or not. It is the only
    state an incremental scan needs. Weak passwords can be brute-forced from digests, so restrict access to these tables.
    """

    documents: DataFrame
    credentials: DataFrame
    holdings: DataFrame


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    rules: Sequence[SecretRule] = RULES,
    min_owners: int = 3,
    max_main_share: float = 0.6,
    earlier: DataFrame | None = None,
) -> SecretScan:
    """Scan each full ``text`` once and classify every candidate value by its distribution across owners.

    A value is an ``example`` if it has at least ``min_owners`` owners and none has more than ``max_main_share`` of
    its repositories, so a few forks can't mask a key that one owner uses widely. Otherwise it is ``live`` if it
    looks plausible and a ``placeholder`` if not. Matches of firm rules are reported regardless of verdict. Other
    matches are reported only if they overlap no firm match, are live, and either look machine-generated or are
    matched by a firm rule somewhere in the corpus.

    To scan incrementally, pass the previous scan's ``holdings`` as ``earlier``. Verdicts for the new documents and
    counts for all credentials are then identical to those of a full scan over every batch so far.

    Null or empty texts have no secrets. Duplicate rows are all returned and don't increase repository counts. Null
    is treated as a regular owner or repository, and repositories are scoped to their owner. Other columns are
    ignored. Empty input produces empty DataFrames.
    """
    texts = docs.select(
        row_key().alias("key"),
        column(owner).cast("string").alias("owner"),
        column(repository).cast("string").alias("repository"),
        evaluate_once(_sanitize_text("text")).alias("text"),
    )
    scanned = texts.withColumns(
        {
            "row": monotonically_increasing_id(),
            "found": _find_candidates(col("text"), rules),
        }
    )
    scanned = materialize(scanned.drop("text"))
    candidates = scanned.select("row", "key", "owner", "repository", inline("found"))
    occurrences = _aggregate_occurrences(candidates, earlier)
    credentials = materialize(
        _assign_verdicts(_aggregate_ownership(occurrences), min_owners, max_main_share)
    )

    verdicts = skew_lookup_join(
        candidates.drop("owner", "repository"),
        credentials["digest", "verdict"],
        ["digest"],
        "row",
    )
    secret = struct("kind", *_SPAN_FIELDS, "digest", "verdict").alias("secret")
    reported = when(
        col("firm") | (col("verdict") == LIVE), struct("start", "rank", secret)
    )
    matched_docs = verdicts.groupBy("row", "key").agg(
        sort_array(collect_list(reported))["secret"].alias("secrets")
    )
    unmatched_docs = scanned.filter(size("found") == 0).select(
        "row", "key", array().alias("secrets")
    )
    return SecretScan(
        matched_docs.union(unmatched_docs).select("key.*", "secrets"),
        credentials,
        occurrences,
    )


def find_exposed_owners(scan: SecretScan) -> DataFrame:
    """Return one row per ``owner`` with a live credential, treating null as a regular owner.

    Each row has ``n_credentials``, ``n_repositories`` and ``n_spread``, the number of credentials also found under
    other owners, which should be revoked first. The result is empty if there are no live credentials.
    """
    live_credentials = scan.credentials.filter(col("verdict") == LIVE).select(
        "digest", "n_owners"
    )
    return (
        skew_lookup_join(
            scan.holdings, live_credentials, ["digest"], "repository", "inner"
        )
        .groupBy("owner")
        .agg(
            count_distinct("digest").alias("n_credentials"),
            count_distinct(struct("repository")).alias("n_repositories"),
            count_distinct(when(col("n_owners") > 1, col("digest"))).alias("n_spread"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    scan: SecretScan,
    verdicts: Sequence[str] = (LIVE,),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return every scanned row, replacing secrets whose verdict is in ``verdicts`` with ``mask``.

    Overlapping secrets share one mask, and ``n_masked`` counts the masks. Only texts that may change are shuffled.
    Null and empty texts are unchanged, and duplicate rows are all returned. Other columns pass through, but an
    existing ``n_masked`` column is overwritten.
    """
    selected_secrets = F.filter(
        "secrets", lambda secret: secret["verdict"].isin(*verdicts)
    )
    spans = scan.documents.select(
        struct("doc_id", "text_hash").alias("key"),
        evaluate_once(selected_secrets).alias("cuts"),
    )
    spans = materialize(spans.filter(size("cuts") > 0).distinct())
    joined = bloom_left_join(wrap_with_key(docs), spans, ["key"])
    fragments = when(
        col("cuts").isNotNull(),
        _split_around_spans(_sanitize_text("row.text"), col("cuts")),
    )
    return unwrap_row(
        joined.select("row", evaluate_once(fragments).alias("pieces")),
        text=coalesce(array_join("pieces", mask), "row.text"),
        n_masked=coalesce(array_size("pieces") - 1, lit(0)),
    )


def _sanitize_text(text: str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _find_candidates(text: Column, rules: Sequence[SecretRule]) -> Column:
    """Return the matches of all rules sorted by start offset, dropping non-firm matches that overlap another."""

    def drop_overlaps(matches: Column) -> Column:
        def has_no_overlap(max_ends: Column, match: Column, index: Column) -> Column:
            overlaps = (get(max_ends, index - 1) > match["start"]) | (
                get(matches, index + 1)["start"] < match["end"]
            )
            return ~overlaps.eqNullSafe(True)

        return let(
            running(matches["end"], greatest),
            lambda max_ends: F.filter(
                matches,
                lambda match, index: match["firm"]
                | has_no_overlap(max_ends, match, index),
            ),
        )

    matches = concat(
        *(_find_rule_matches(text, rule, rank) for rank, rule in enumerate(rules))
    )
    return transform(let(sort_array(matches), drop_overlaps), _summarize_match)


def _find_rule_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Find a rule's matches. Spark doesn't return their offsets, so these are running sums of match and gap lengths."""
    pattern = lit(rule.pattern)

    def locate_matches(parts: Column) -> Column:
        def build_match(ends: Column, value: Column, index: Column) -> Column:
            end = ends["chars"][index]
            byte_end = ends["bytes"][index]
            return record(
                start=end - length(value),
                rank=lit(rank),
                end=end,
                byte_start=byte_end - octet_length(value),
                byte_end=byte_end,
                match_start=end - length(parts["wholes"][index]),
                kind=lit(rule.kind),
                firm=lit(rule.firm),
                value=value,
            )

        def cumulative_lengths(length_fn: Callable[[Column], Column]) -> Column:
            return running(
                zip_with(
                    parts["gaps"],
                    parts["wholes"],
                    lambda gap, match: length_fn(gap) + length_fn(match),
                )
            )

        end_offsets = record(
            chars=cumulative_lengths(length), bytes=cumulative_lengths(octet_length)
        )
        return let(
            end_offsets,
            lambda ends: transform(
                parts["values"], functools.partial(build_match, ends)
            ),
        )

    full_matches, values = (
        regexp_extract_all(text, pattern, group) for group in (0, 1)
    )
    matches = let(
        record(gaps=split(text, pattern), wholes=full_matches, values=values),
        locate_matches,
    )
    passes_prefilter = functools.reduce(
        operator.or_, map(text.contains, rule.clues or [""])
    )
    valid_matches = F.filter(
        matches, lambda match: match["end"] - match["start"] >= rule.min_chars
    )
    return when(passes_prefilter & text.rlike(rule.pattern), valid_matches).otherwise(
        array()
    )


def _summarize_match(match: Column) -> Column:
    value = match["value"]

    def build_summary(entropy: Column) -> Column:
        return record(
            **{name: match[name] for name in (*_SPAN_FIELDS, "rank", "kind", "firm")},
            digest=substring(sha2(value, 256), 1, 32),
            plausible=(entropy >= _PLAUSIBLE_BITS) & ~value.rlike(_PLACEHOLDER_PATTERN),
            generated=(entropy >= _GENERATED_BITS)
            & value.rlike(_MIXED_CHARSET_PATTERN),
        )

    return let(_entropy(value), build_summary)


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of a value's printable ASCII characters, in bits per character."""

    def add_term(acc: Column, char_code: Column) -> Column:
        frequency = 1 - octet_length(replace(value, char(char_code))) / octet_length(
            value
        )
        return when(
            value.contains(char(char_code)), acc - frequency * log2(frequency)
        ).otherwise(acc)

    return F.round(
        aggregate(sequence(lit(ord("!")), lit(ord("~"))), lit(0.0), add_term), 9
    )


def _flag_aggregates() -> list[Column]:
    return [bool_or(name).alias(name) for name in ("firm", "plausible", "generated")]


def _aggregate_occurrences(
    candidates: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    occurrences = candidates.groupBy(*_OCCURRENCE_KEYS).agg(
        count("*").alias("n_occurrences"), *_flag_aggregates()
    )
    if earlier is None:
        return occurrences
    merged = occurrences.union(earlier.select(*occurrences.columns))
    return materialize(
        merged.groupBy(*_OCCURRENCE_KEYS).agg(
            F.sum("n_occurrences").alias("n_occurrences"), *_flag_aggregates()
        )
    )


def _aggregate_ownership(occurrences: DataFrame) -> DataFrame:
    """Aggregate by owner and then by digest, so that hot digests are combined map-side before each shuffle."""
    total_occurrences = F.sum("n_occurrences").alias("n_occurrences")
    flags = _flag_aggregates()
    by_owner = occurrences.groupBy("digest", "owner").agg(
        total_occurrences, count("*").alias("held"), *flags
    )
    return by_owner.groupBy("digest").agg(
        total_occurrences,
        F.sum("held").alias("n_repositories"),
        count("*").alias("n_owners"),
        F.min(struct(-col("held"), "owner"))["owner"].alias("main_owner"),
        (F.max("held") / F.sum("held")).alias("main_share"),
        *flags,
    )


def _assign_verdicts(
    ownership: DataFrame, min_owners: int, max_main_share: float
) -> DataFrame:
    is_example = (col("n_owners") >= min_owners) & (col("main_share") <= max_main_share)
    verdict = (
        when(is_example, EXAMPLE).when(col("plausible"), LIVE).otherwise(PLACEHOLDER)
    )
    reported = ownership.filter(col("firm") | (col("generated") & (verdict == LIVE)))
    return reported.withColumn("verdict", verdict).drop(
        "firm", "plausible", "generated"
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after the spans. Slices by byte offset to avoid counting code points."""

    def slice_fragments(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), running(spans["byte_end"], greatest))
        ends = concat(spans["byte_start"], array(length(text_bytes)))
        fragments = zip_with(
            starts,
            ends,
            lambda pos, end: when(
                pos <= end, substring(text_bytes, pos + 1, end - pos)
            ),
        )
        return array_compact(fragments).cast("array<string>")

    return let(text.cast("binary"), slice_fragments)
