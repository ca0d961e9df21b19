"""Paragraph-level detection of licence notices.

A multinomial logistic regression over unigrams and bigrams scores each licence family against ``unknown``. It is
trained on the notices in ``license_texts``, embedded in prose sampled from the corpus, and on negated notices. It is
calibrated on held-out phrasings and on licence names not seen in training. A prediction is *confirmed* if the paragraph
also matches one of that family's templates. If a template names its licence, the paragraph must contain the full name
without negating it, because the text around a name is the same for all licences.

The model has a few thousand weights and is embedded in the query as a literal, so a scan is one pass with no shuffle.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from scanfold.functions.columns import UNKNOWN, let, evaluate_once
from scanfold.llm.frames import (
    bounded_sample,
    nested_literal,
    normalized_words,
    record,
    unwrap_row,
)
from scanfold.llm.license_texts import (
    NEGATED_TEMPLATES,
    LICENSE_FAMILIES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
)
from scanfold.session import materialize

_HASH_BUCKETS = 2048
# Terms that occur in more than this fraction of ordinary paragraphs are uninformative on their own.
_COMMON_SHARE = 0.02
# Replaces a family's name during template matching. It is not a word character, so normalized text never contains it.
_NAME_PLACEHOLDER = "@"
_NEGATION_PATTERN = rf"\b(?:not|never|no longer|neither|nor|\w+n t) (?:\S+ ){{0,2}}(?:under|by) (?:\S+ ){{0,4}}?{_NAME_PLACEHOLDER}"
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier: ``classes`` (``unknown`` first), calibrated weights, template bigrams and name regexes."""

    classes: list[str]
    intercepts: list[float]
    # Hash table: each bucket maps its terms to their per-class weights.
    weights: list[dict[str, list[float]]]
    templates: dict[str, list[list[str]]]
    name_patterns: dict[str, str]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_documents: int = 1000,
    max_line_chars: int = 400,
) -> LicenseModel:
    """Train on the notices of ``families`` and on one line from each of up to ``max_documents`` rows of ``docs``.

    The sampled lines represent the corpus's ordinary prose. To bound the sample size, lines longer than
    ``max_line_chars`` are split first. If no lines are sampled, as with an empty table, only the notices are used.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    notices = materialize(_build_notices(spark, families))
    patterns = {name: _name_pattern(family) for name, family in families.items()}
    template_bigrams = _normalized_bigrams(
        col("text"), lit(list(patterns.values()))[col("label") - 1]
    )
    positives_by_label = notices.filter(col("label") > 0).groupBy("label")
    bigram_rows = positives_by_label.agg(
        collect_set(template_bigrams), flatten(collect_set(_bigrams(col("words"))))
    ).collect()
    templates = {
        classes[label]: sorted(family_templates)
        for label, family_templates, _ in bigram_rows
    }
    prose = _sample_prose(
        docs,
        max_documents,
        max_line_chars,
        {bigram for *_, bigrams in bigram_rows for bigram in bigrams},
    )
    examples = materialize(_build_training_examples(notices, prose).coalesce(1))

    terms = examples.select("origin", explode("terms").alias("term")).groupBy("term")
    counts = terms.agg(
        *(
            count_if(col("origin") == origin).alias(origin)
            for origin in ("notice", "prose")
        )
    )
    informative_terms = counts.filter(
        (col("notice") > 0) & (col("prose") <= max(2, _COMMON_SHARE * len(prose)))
    )
    vocabulary = sorted(
        informative_terms.select("term", _hash_bucket(col("term"))).collect()
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        [term for term, _ in vocabulary], "terms", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter(~col("held_out"))))
    temperature, offset = _calibrate(
        lr_model.transform(vectorizer.transform(examples.filter("held_out")))
    )

    weights: list[dict[str, list[float]]] = [{} for _ in range(_HASH_BUCKETS)]
    for (term, bucket), row in zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T / temperature
    ):
        weights[bucket][term] = row.round(3).tolist()
    intercepts = [
        value / temperature + offset * (label == 0)
        for label, value in enumerate(lr_model.interceptVector)
    ]
    return LicenseModel(
        classes,
        [round(float(value), 3) for value in intercepts],
        weights,
        templates,
        patterns,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return every row with its ``findings`` and ``licenses``, the sorted families of the confirmed findings.

    A finding holds the zero-based ``paragraph`` index, the ``family``, its ``probability`` relative to ``unknown``, the
    ``similarity`` to that family's closest template, and ``confirmed``: whether it reaches ``min_similarity``. The
    top-scoring family is reported if it reaches ``min_probability``, with ties going to the earlier class. Other
    families that reach it are reported only if confirmed, as with a dual licence.
    Text is split on the regex ``paragraph_break``; for hard-wrapped text, pass one that matches a blank line.

    Every paragraph is scored, regardless of text length. Null and empty texts have no findings. Rows are processed
    independently, so null ids, duplicate rows and empty tables need no special handling. Other columns pass through,
    but existing ``findings`` and ``licenses`` columns are overwritten.
    """
    families = model.classes[1:]
    templates = nested_literal(
        [model.templates[family] for family in families], "array<array<array<string>>>"
    )
    patterns = nested_literal(
        [model.name_patterns[family] for family in families], "array<string>"
    )

    def scan_paragraph(paragraph: Column, paragraph_idx: Column) -> Column:
        def classify(words: Column, logits: Column) -> Column:
            scores = F.slice(logits, 2, len(families))

            def to_probability(score: Column) -> Column:
                return 1 / (1 + exp(logits[0] - score))

            def evaluate_family(score: Column, family_idx: Column) -> Column:
                def build_finding(similarity: Column) -> Column:
                    match_fields = {
                        "similarity": similarity,
                        "confirmed": similarity >= min_similarity,
                    }
                    prediction_fields = {
                        "paragraph": paragraph_idx,
                        "family": lit(families)[family_idx],
                        "probability": to_probability(score),
                    }
                    is_top_family = family_idx + 1 == array_position(
                        scores, array_max(scores)
                    )
                    return when(
                        match_fields["confirmed"] | is_top_family,
                        record(**prediction_fields, **match_fields),
                    )

                similarity = _template_similarity(
                    _normalized_bigrams(paragraph, patterns[family_idx]),
                    templates[family_idx],
                )
                return when(
                    to_probability(score) >= min_probability,
                    let(similarity, build_finding),
                )

            return when(
                to_probability(array_max(scores)) >= min_probability,
                transform(scores, evaluate_family),
            )

        return let(
            normalized_words(paragraph),
            lambda words: let(
                _logits(words, model), lambda logits: classify(words, logits)
            ),
        )

    paragraphs = split(coalesce("text", lit("")), paragraph_break)
    findings = F.filter(
        flatten(F.filter(transform(paragraphs, scan_paragraph), isnotnull)), isnotnull
    )
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    scanned = docs.select(
        struct("*").alias("row"), evaluate_once(findings).alias("findings")
    )
    return unwrap_row(
        scanned,
        licenses=sort_array(array_distinct(confirmed_families)),
        findings=col("findings"),
    )


def _bigrams(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: concat(words[i], lit(" "), word)
    )


def _terms(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _hash_bucket(term: Column) -> Column:
    return F.hash(term).bitwiseAND(_HASH_BUCKETS - 1)


def _logits(words: Column, model: LicenseModel) -> Column:
    def score(weight_table: Column) -> Column:
        def add_term_weights(logits: Column, term: Column) -> Column:
            return zip_with(
                logits,
                weight_table[_hash_bucket(term)][term],
                lambda logit, weight: logit + weight,
            )

        known_terms = F.filter(
            _terms(words),
            lambda term: weight_table[_hash_bucket(term)][term].isNotNull(),
        )
        return aggregate(
            array_distinct(known_terms), lit(model.intercepts), add_term_weights
        )

    return let(
        nested_literal(model.weights, "array<map<string, array<double>>>"), score
    )


def _cross_entropy(logits: Column, target_logit: Column) -> Column:
    """Return the negative log of the softmax probability of ``target_logit``."""

    def compute_loss(target: Column) -> Column:
        return log(
            aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - target))
        )

    return let(target_logit, compute_loss)


def _name_pattern(family: LicenseFamily) -> str:
    """Build a regex that matches the family's names within a clause, preferring the longest match."""
    names = {" +".join(re.findall(r"[^\W_]+", name.lower())) for name in family.names}
    return rf"(?<=\S )(?:{'|'.join(sorted(names, reverse=True))})(?!\S)"


def _normalized_bigrams(text: Column, name_pattern: Column) -> Column:
    """Return the distinct bigrams, with non-negated licence names replaced by ``_NAME_PLACEHOLDER``.

    The placeholder is also included as a unigram when present.
    """
    # Separate words with one space and clauses with two.
    normalized = regexp_replace(
        lower(text), r"(?=[.,;!?]( )|)[^\p{L}\p{N}\p{M}]+", " $1"
    )
    masked = regexp_replace(
        regexp_replace(normalized, name_pattern, lit(_NAME_PLACEHOLDER)),
        f" an? {_NAME_PLACEHOLDER}",
        f" the {_NAME_PLACEHOLDER}",
    )
    words = regexp_extract_all(
        regexp_replace(masked, _NEGATION_PATTERN, ""), lit(r"\S+"), 0
    )
    return let(
        words,
        lambda tokens: array_union(
            _bigrams(tokens), array_intersect(tokens, lit([_NAME_PLACEHOLDER]))
        ),
    )


def _template_similarity(bigrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in ``bigrams``.

    A template that names its licence scores 0 if the name is missing.
    """

    def max_similarity(matched_bigrams: Column) -> Column:
        def is_matched(bigram: Column) -> Column:
            # In "X or Y", the words that precede X also apply to Y.
            is_listed = arrays_overlap(
                matched_bigrams,
                lit([f"or {_NAME_PLACEHOLDER}", f"and {_NAME_PLACEHOLDER}"]),
            )
            return array_contains(matched_bigrams, bigram) | (
                bigram.endswith(_NAME_PLACEHOLDER) & is_listed
            )

        def score_template(template: Column) -> Column:
            name_matches = forall(
                template,
                lambda bigram: ~bigram.endswith(_NAME_PLACEHOLDER) | is_matched(bigram),
            )
            return when(
                name_matches,
                try_divide(size(F.filter(template, is_matched)), size(template)),
            ).otherwise(0.0)

        return array_max(transform(templates, score_template))

    relevant_bigrams = concat(
        flatten(templates), lit([f"or {_NAME_PLACEHOLDER}", f"and {_NAME_PLACEHOLDER}"])
    )
    return let(array_intersect(bigrams, relevant_bigrams), max_similarity)


def _build_notices(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    """Return the ``text``, ``words`` and ``label`` of all templated notices, full notices and negative examples.

    A few phrasings of each family's names are marked ``held_out``. Some of the other licences are held out entirely.
    """
    rows = [(0, text, False) for text in HARD_NEGATIVES * 3]
    rows += [
        (0, template.format(name), i % 4 == 0)
        for template in NOTICE_TEMPLATES
        for i, name in enumerate(OTHER_LICENSES)
    ]
    negated_templates = itertools.cycle(NEGATED_TEMPLATES)
    for label, family in enumerate(families.values(), start=1):
        templated_notices = [
            template.format(name)
            for name, template in itertools.product(family.names, NOTICE_TEMPLATES)
        ]
        rows += [(label, text, i % 5 == 4) for i, text in enumerate(templated_notices)]
        rows += [
            (0, next(negated_templates).format(name), False) for name in family.names
        ]
        # Each name appears once per template, so oversample full notices to match.
        rows += [(label, notice, False) for notice in family.notices] * len(
            NOTICE_TEMPLATES
        )
    records = [
        {"label": label, "text": text, "held_out": held_out}
        for label, text, held_out in rows
    ]
    notices_array = nested_literal(
        records, "array<struct<label: int, text: string, held_out: boolean>>"
    )
    numbered = spark.range(1, numPartitions=1).select(
        posexplode(notices_array).alias("number", "notice")
    )
    return numbered.select(
        "number", "notice.*", normalized_words("notice.text").alias("words")
    )


def _sample_prose(
    docs: DataFrame, max_documents: int, max_line_chars: int, notice_bigrams: set[str]
) -> list[list[str]]:
    """Tokenize one line per sampled document, skipping lines with at least half their bigrams in ``notice_bigrams``."""
    lines = regexp_extract_all("text", lit(rf"[^\n]{{1,{max_line_chars}}}"), 0)
    line = let(
        lines, lambda arr: get(arr, pmod(F.hash("text"), greatest(size(arr), lit(1))))
    )
    sample = bounded_sample(docs.select("text"), max_documents).select(
        evaluate_once(normalized_words(line)).alias("words")
    )
    notice_bigrams_array = nested_literal(sorted(notice_bigrams), "array<string>")
    bigrams = _bigrams(col("words"))
    is_prose = 2 * size(array_intersect(bigrams, notice_bigrams_array)) < size(bigrams)
    return sorted(row.words for row in sample.filter(is_prose).collect())


def _build_training_examples(notices: DataFrame, prose: list[list[str]]) -> DataFrame:
    """Build examples from each notice alone, each notice appended to prose, and prose alone (a fifth ``held_out``)."""
    lines = nested_literal(prose or [[]], "array<array<string>>")
    notice_with_prose = let(
        lines, lambda arr: concat(arr[pmod(F.hash("number"), size(arr))], "words")
    )
    prose_df = notices.sparkSession.range(1, numPartitions=1).select(
        posexplode(lines).alias("number", "words")
    )
    examples = (
        notices.select("label", "held_out", "words", lit("notice").alias("origin"))
        .union(notices.select("label", "held_out", notice_with_prose, lit("both")))
        .union(prose_df.select(lit(0), col("number") % 5 == 4, "words", lit("prose")))
    )
    return examples.select(
        "label",
        "origin",
        "held_out",
        array_distinct(_terms(col("words"))).alias("terms"),
    )


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit offset that minimize log loss on ``predictions``."""
    grid = [
        {"temperature": t, "offset": o}
        for t, o in itertools.product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    grid_predictions = predictions.select(
        "label",
        vector_to_array("rawPrediction").alias("raw"),
        inline(
            nested_literal(grid, "array<struct<temperature: double, offset: double>>")
        ),
    )
    logits = transform(
        "raw",
        lambda logit, i: logit / col("temperature")
        + (i == 0).cast("int") * col("offset"),
    )
    loss = avg(let(logits, lambda arr: _cross_entropy(arr, arr[col("label")]))).alias(
        "loss"
    )
    best = (
        grid_predictions.groupBy("temperature", "offset")
        .agg(loss)
        .orderBy("loss", "temperature", "offset")
        .first()
    )
    return best.temperature, best.offset
