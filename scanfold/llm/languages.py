"""Language identification that combines a document's text with evidence from its markup, URL and host.

The posterior of a language is the product of three factors:

- the likelihood of the text under a byte trigram model;
- the likelihood of the language declared in the markup, given declaration error rates estimated from the corpus;
- a prior from the host's other documents, smoothed hierarchically towards its domain, then its top-level domain
  (TLD), then the whole corpus and the main language of the TLD's country.

The text therefore dominates for long documents, while short ones rely more on the prior. The posterior can be near
1 even if a text switches language halfway, so the *share* of the text in the predicted language is also measured.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from scanfold.functions.columns import let, evaluate_once, total
from scanfold.llm.arrays import map_batches, offsets, concat_ranges, slice_by_text_bytes
from scanfold.llm.frames import (
    bounded_sample_per_label,
    wrap_with_key,
    row_key,
    unwrap_row,
)
from scanfold.operators.bloom import bloom_left_join
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize, small_batches

UNDETERMINED, MIXED = "und", "mul"

_HASH_BITS = 17
_BYTES_PER_SLICE = 2**18
# Expected fraction of out-of-language trigrams in a text: names, quotations and noise.
_FOREIGN_SHARE = 0.05
# Each byte occurs in three trigrams, so they carry about a third of the evidence of independent ones.
_TRIGRAM_OVERLAP = 3
# Chunk size in trigrams, and the likelihood ratio above which another language rules one out for a chunk.
_TRIGRAMS_PER_STRETCH, _CLEAR_ODDS = 128, 100
# Pseudocount: the number of documents a host, domain or TLD needs to weigh as much as its parent level.
_SMOOTHING = 10.0
# Prior accuracy of declared languages and of country-code TLDs, assumed until corpus evidence outweighs it.
_DECLARATION_TRUST, _SUFFIX_TRUST = 0.8, 0.6
# Main language for each country-code TLD.
_SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
# All ASCII bytes except lowercase letters map to 0 and act as word separators.
_LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).islower() else 0 for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios of each hashed trigram in each of the ``languages``, relative to an unknown language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_text_model(docs: DataFrame, max_documents: int = 4000) -> TextModel:
    """Fit a trigram model on a sample of at most ``max_documents`` rows with non-null ``text`` and ``lang``.

    The sample is stratified by language, so even a language with a single row is included.
    """
    labelled = docs.select(_primary_subtag(col("lang")).alias("lang"), "text").dropna()
    sample = bounded_sample_per_label(
        labelled.filter(col("lang") != UNDETERMINED), "lang", max_documents
    )
    batch_counts = map_batches(
        sample.withColumn("text", make_valid_utf8("text")),
        _count_trigrams,
        "lang string, trigram int, n long",
    )
    # Safe to collect: at most one row per language and hash.
    counts = (
        batch_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    matrix = np.zeros((len(languages), 2**_HASH_BITS))
    matrix[
        pc.index_in(counts["lang"], languages).to_numpy(), counts["trigram"].to_numpy()
    ] = counts["n"].to_numpy()
    ratios = (1 - _FOREIGN_SHARE) * matrix / matrix.mean(
        axis=1, keepdims=True
    ) + _FOREIGN_SHARE
    return TextModel(tuple(languages.to_pylist()), np.log(ratios).astype(np.float32))


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the main ``text``, ``host`` and ``declared`` language per ``page_id`` from ``url`` and ``html``.

    Rows are processed independently. Null HTML gives a null text and no declared language, and a URL without a host
    gives an empty host. Other columns are ignored.
    """
    strip_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    lang_patterns = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    )
    declared = coalesce(
        *(
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in lang_patterns
        )
    )
    host = regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1)
    text = regexp_replace("html", strip_pattern, " ")
    return pages.select(
        "page_id", text.alias("text"), host.alias("host"), declared.alias("declared")
    )


def identify_languages(
    df: DataFrame, model: TextModel, min_confidence: float = 0.5, min_share: float = 0.5
) -> DataFrame:
    """Add each row's predicted ``language``, with its ``confidence`` and ``share``, and drop ``text``.

    The ``host`` and ``declared`` columns are optional and nullable. The language is ``und`` if the text is null,
    empty, has no letters or matches none of the model's languages, or if no posterior reaches ``min_confidence``.
    It is ``mul`` if the most likely language covers less than ``min_share`` of the text.

    Texts are never truncated, and ties are broken alphabetically by language. Duplicate rows are all returned and
    counted. Other columns pass through, unless an output column of the same name replaces them. An empty input
    gives an empty result.
    """
    classes = [*model.languages, UNDETERMINED]
    with small_batches(df.sparkSession):
        posterior_df = _add_posterior(materialize(_score_rows(df, model)), classes)
    best_idx = array_position("posterior", array_max("posterior")) - 1
    confidence, share = (
        coalesce(col(name)[best_idx], lit(0.0)) for name in ("posterior", "shares")
    )
    language = (
        when(best_idx.isNull() | (confidence < min_confidence), UNDETERMINED)
        .when(share < min_share, MIXED)
        .otherwise(lit(classes)[best_idx])
    )
    return unwrap_row(
        posterior_df, language=language, confidence=confidence, share=share
    ).drop("text")


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    host_col: str = "source",
    **thresholds: float,
) -> DataFrame:
    """Keep the rows identified as one of ``languages`` (default: any model language), with all their columns.

    ``host_col`` names the column holding each document's origin, and ``thresholds`` are forwarded to
    ``identify_languages``. A model fitted without labelled text cannot reject any language, so by default it only
    drops rows without letters.
    """
    if languages is None and not model.languages:
        return docs.filter(_has_letters())
    features = docs.select(row_key().alias("key"), "text", col(host_col).alias("host"))
    predictions = identify_languages(features, model, **thresholds)
    rejected = predictions.filter(
        ~col("language").isin(list(model.languages if languages is None else languages))
    )
    drop_flags = materialize(
        rejected.select(
            struct("key", "host").alias("key"), lit(True).alias("goes")
        ).distinct()
    )
    keyed_docs = wrap_with_key(docs).withColumn(
        "key", struct("key", col("row")[host_col].alias("host"))
    )
    return (
        bloom_left_join(keyed_docs, drop_flags, ["key"])
        .filter(col("goes").isNull())
        .select("row.*")
    )


def _has_letters() -> Column:
    return col("text").rlike(r"\p{L}")


def _primary_subtag(tag: Column) -> Column:
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]+)", 1), lit(""))


def _score_rows(df: DataFrame, model: TextModel) -> DataFrame:
    """Return each ``row`` with its grouping keys and text-only probabilities (``by_text``, null without letters)."""

    def col_or_null(name: str) -> Column:
        return (col(name) if name in df.columns else lit(None)).cast("string")

    broadcast_ratios = df.sparkSession.sparkContext.broadcast(model.log_ratios)

    @arrow_udf("by_text array<double>, shares array<double>")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = slice_by_text_bytes(
            [pa.record_batch({"text": texts})], _BYTES_PER_SLICE
        )
        return pa.concat_arrays(
            [_score_texts(batch["text"], broadcast_ratios.value) for batch in batches]
        )

    host = coalesce(btrim(lower(col_or_null("host")), lit(". ")), lit(""))
    declared = _primary_subtag(col_or_null("declared"))
    # Under suffixes such as co.uk, a domain has three labels.
    domain = regexp_extract(
        host, r"(?:^|\.)([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\...$))?\.[^.]*)$", 1
    )
    features = df.select(
        struct("*").withField("text", lit("")).alias("row"),
        host.alias("host"),
        domain.alias("domain"),
        regexp_extract(host, r"\.([a-z][^.]*)$", 1).alias("suffix"),
        when(~declared.isin(list(model.languages)), UNDETERMINED)
        .otherwise(declared)
        .alias("declared"),
        coalesce(_has_letters(), lit(False)).alias("has_letters"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    scores = when(col("has_letters"), score_udf("text"))
    return features.withColumns(
        {name: scores[name] for name in ("by_text", "shares")}
    ).drop("text", "has_letters")


def _add_posterior(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Add the ``posterior`` over all classes, using leave-one-out statistics for each row."""
    sums = array(*(total(col("by_text")[i]) for i in range(len(classes)))).alias("sums")
    # Safe to collect: one row per declared class, plus one for rows without a declaration.
    by_declaration = {
        row.declared: np.array(row.sums)
        for row in scored.groupBy("declared").agg(sums).collect()
    }
    corpus_counts = sum(by_declaration.values(), np.ones(len(classes)))

    hosts = materialize(scored.groupBy("suffix", "domain", "host").agg(sums))
    level_stats = hosts.withColumnRenamed("sums", "host_sums")
    for level in ("domain", "suffix"):
        rollup = array(*(F.sum(col("sums")[i]) for i in range(len(classes))))
        level_stats = skew_lookup_join(
            level_stats,
            hosts.groupBy(level).agg(rollup.alias(f"{level}_sums")),
            [level],
            "host",
        )
    enriched = skew_lookup_join(
        scored,
        materialize(level_stats.drop("suffix", "domain")),
        ["host"],
        col("row").cast("string"),
    )

    prior = _suffix_prior(corpus_counts / corpus_counts.sum(), classes)
    for level in ("suffix", "domain", "host"):
        prior = _smooth_class_shares(prior, level)
    posterior = _elementwise_product(
        _elementwise_product(prior, col("by_text")),
        _declaration_likelihoods(by_declaration, classes),
    )
    return enriched.select(
        "row", "shares", evaluate_once(_normalize(posterior)).alias("posterior")
    )


def _suffix_prior(corpus_prior: np.ndarray, classes: list[str]) -> Column:
    def build_prior(language: str) -> Column:
        return lit(
            (
                (1 - _SUFFIX_TRUST) * corpus_prior
                + _SUFFIX_TRUST * (np.array(classes) == language)
            ).tolist()
        )

    supported = {
        suffix: language
        for suffix, language in _SUFFIX_LANGUAGES.items()
        if language in classes
    }
    priors = (
        when(col("suffix") == suffix, build_prior(language))
        for suffix, language in supported.items()
    )
    return coalesce(*priors, lit(corpus_prior.tolist()))


def _smooth_class_shares(parent_prior: Column, level: str) -> Column:
    """Return the leave-one-out class distribution at ``level``, smoothed towards ``parent_prior``."""
    has_key = (col(level) != "").cast("double")
    counts = zip_with(
        f"{level}_sums",
        "by_text",
        lambda group_sum, prob: has_key * greatest(group_sum - prob, lit(0.0)),
    )
    return _normalize(
        zip_with(counts, parent_prior, lambda count, prior: count + _SMOOTHING * prior)
    )


def _declaration_likelihoods(
    by_declaration: dict[str | None, np.ndarray], classes: list[str]
) -> Column:
    """Return the likelihood of the row's declared language under each class, or all ones if none is declared."""
    prior = _DECLARATION_TRUST * np.eye(len(classes)) + (1 - _DECLARATION_TRUST) / len(
        classes
    )
    counts = (
        np.array([by_declaration.get(name, np.zeros(len(classes))) for name in classes])
        + _SMOOTHING * prior
    )

    def leave_one_out(sums: Column) -> Column:
        return zip_with(sums, "by_text", lambda group_sum, prob: group_sum - prob)

    joint_counts = coalesce(
        *(
            when(col("declared") == name, lit(row.tolist()))
            for name, row in zip(classes, counts)
        )
    )
    class_totals = lit(counts.sum(axis=0).tolist())
    rates = zip_with(
        leave_one_out(joint_counts),
        leave_one_out(class_totals),
        lambda joint, marginal: joint / marginal,
    )
    return coalesce(rates, lit([1.0] * len(classes)))


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        weight_sum = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            weight_sum, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the trigrams centred on each letter byte, and the offsets that delimit each text."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    bounds = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    letters = _LETTER_LOOKUP[np.frombuffer(padded.buffers()[2], np.uint8, bounds[-1])]
    hashes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _HASH_BITS)
    positions = np.flatnonzero(letters[1:-1] != 0)
    return hashes[positions].astype(np.intp), np.searchsorted(positions, bounds)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        for language in pc.unique(batch["lang"]):
            counts = np.bincount(
                _hash_trigrams(batch["text"].filter(pc.equal(batch["lang"], language)))[
                    0
                ]
            )
            hashes = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(hashes)),
                    "trigram": hashes,
                    "n": counts[hashes],
                }
            )


def _score_texts(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    """Return each text's probability (under a uniform prior) and share per language, with the unknown class last.

    The share is the fraction of the text's chunks in which no other language is clearly more likely.
    """
    trigrams, bounds = _hash_trigrams(texts)
    sizes = np.diff(bounds)
    n_chunks = np.maximum(sizes // _TRIGRAMS_PER_STRETCH, 1)
    text_idx = np.repeat(np.arange(len(texts)), n_chunks)
    starts = (
        bounds[text_idx]
        + concat_ranges(np.zeros_like(sizes), n_chunks)
        * sizes[text_idx]
        // n_chunks[text_idx]
    )
    scores = np.zeros((len(text_idx), len(log_ratios) + 1))
    non_empty = sizes[text_idx] > 0
    for lang_idx, ratios in enumerate(log_ratios):
        scores[non_empty, lang_idx] = (
            np.add.reduceat(ratios.take(trigrams), starts[non_empty]) / _TRIGRAM_OVERLAP
        )

    chunk_offsets = offsets(n_chunks)[:-1]
    plausible = scores >= scores.max(axis=1, keepdims=True) - np.log(_CLEAR_ODDS)
    text_scores = np.add.reduceat(scores, chunk_offsets)
    odds = np.exp(text_scores - text_scores.max(axis=1, keepdims=True))
    matrices = (
        odds / odds.sum(axis=1, keepdims=True),
        np.add.reduceat(plausible, chunk_offsets) / n_chunks[:, None],
    )
    arrays = (
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
        )
        for matrix in matrices
    )
    return pa.StructArray.from_arrays(list(arrays), ["by_text", "shares"])
