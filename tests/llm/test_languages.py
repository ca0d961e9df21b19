"""Tests for language identification: held-out accuracy and the effect of each signal on the prediction."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, trim

from scanfold.llm import languages, queries
from scanfold.llm.languages import (
    fit_text_model,
    identify_languages,
    filter_by_language,
    extract_page_features,
)
from tests.comparing import (
    assert_same_rows,
    sort_rows,
    read_table_rows,
    to_sorted_tuples,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

# Two synthetic languages with the same structure, disjoint alphabets and one shared word.
ALPHABETS_BY_LANGUAGE = {"de": "abcdef", "fr": "ghijkl"}
SHARED_WORD = "zz"


def make_text(language, seed=0, n_words=30):
    return f"{prose(seed, n_words, ALPHABETS_BY_LANGUAGE[language])} {SHARED_WORD}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_text(language, i), language)
        for language in ALPHABETS_BY_LANGUAGE
        for i in range(30)
    ]
    rows += [(1, None, "de"), (2, "12", "it"), (3, "ab", None)]
    return fit_text_model(table(spark, rows, "doc_id", "text", "lang"))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    documents = queries.read_table(spark, sample_dir, "documents")
    fitted_model = fit_text_model(documents.filter("doc_id % 2 = 0"), max_documents=200)
    result = identify_languages(documents.filter("doc_id % 2 = 1"), fitted_model)
    assert (
        result.agg(avg((col("language") == col("lang")).cast("int"))).first()[0] > 0.98
    )


def test_corpus_languages_query_covers_documents_and_pages(spark, sample_dir):
    actual = set(
        to_sorted_tuples(
            queries.corpus_languages(spark, sample_dir),
            "doc_id",
            "page_id",
            "language",
            "keep",
        )
    )
    expected = {
        (row["doc_id"], None, row["lang"], True)
        for row in read_table_rows(sample_dir, "documents")
    }
    expected |= {
        (None, row["page_id"], row["url"].split("/")[3], True)
        for row in read_table_rows(sample_dir, "pages")
    }
    assert len(actual) == len(expected) and len(actual & expected) > 0.98 * len(
        expected
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, as_at_scale
):
    language_by_host = {
        "a.one.com": "de",
        "b.one.com": "fr",
        "a.two.co.uk": "fr",
        "a.three.co.uk": "de",
    }
    rows = [
        (0, make_text(language, i), host, language)
        for host, language in language_by_host.items()
        for i in range(40)
    ]
    cases = {
        (1, SHARED_WORD, "A.one.com.", None): "de",
        (2, SHARED_WORD, "b.one.com", None): "fr",
        (3, SHARED_WORD, "new.two.co.uk", None): "fr",
        (4, SHARED_WORD, "new.three.co.uk", None): "de",
        (5, SHARED_WORD, "unseen.fr", None): "fr",
        (6, SHARED_WORD, "unseen.at", None): "de",
        (7, SHARED_WORD, None, "FR-ca"): "fr",
        (8, SHARED_WORD, None, "de"): "de",
        (9, make_text("fr"), "a.one.com", "de"): "fr",
        (10, prose(0, 30, "абвгде"), "a.one.com", "de"): "und",
    }
    result = identify_languages(
        table(spark, [*rows, *cases], "doc_id", "text", "host", "declared"), model, 0.6
    )
    assert to_sorted_tuples(result.filter("doc_id > 0"), "doc_id", "language") == [
        (row[0], language) for row, language in cases.items()
    ]


def test_language_declared_by_all_rows_has_little_weight(spark, model):
    rows = [
        (0, make_text(language, i), "fr")
        for language in ALPHABETS_BY_LANGUAGE
        for i in range(200)
    ] + [(1, SHARED_WORD, "fr")]
    result = identify_languages(table(spark, rows, "doc_id", "text", "declared"), model)
    assert result.filter("doc_id = 1").first().confidence < 0.55


def test_reports_language_share_for_mixed_language_text(spark, model):
    rows = [
        (n_words, f"{make_text('de', 1, 1000)} {make_text('fr', 2, n_words)}")
        for n_words in (0, 250, 900)
    ]
    actual = to_sorted_tuples(
        identify_languages(table(spark, rows), model, min_share=0.6),
        "doc_id",
        "language",
        "share",
    )
    expected = [(0, "de", 1.0), (250, "de", 0.8), (900, "mul", 0.5)]
    assert [
        (doc_id, language, round(share, 1)) for doc_id, language, share in actual
    ] == expected


def test_extracts_main_text_host_and_declared_language_from_pages(spark):
    noisy_html = (
        "<HTML dir=x LANG='de-AT'><script>'</p>'</script><nav>no</nav>ja&amp;<!-- no"
    )
    rows = [
        (1, "https://me@Www.example.de:80/a?b", noisy_html),
        (
            2,
            "nonsense",
            '<meta content="fr" http-equiv="Content-Language"><p lang="it">oui',
        ),
        (3, None, None),
    ]
    result = extract_page_features(
        table(spark, rows, "page_id", "url", "html")
    ).withColumn("text", trim("text"))
    assert to_sorted_tuples(result) == [
        (1, "ja", "Www.example.de", "de-AT"),
        (2, "oui", "", "fr"),
        (3, None, None, None),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    valid_rows = [
        (None, make_text("de"), None),
        *[(1, make_text("fr"), "x")] * 2,
        (2, make_text("de", 1, 200_000), ""),
    ]
    undetermined_rows = [
        (None, None, None),
        (1, "", "x"),
        (3, "12 + 34 — …", "x"),
        (4, prose(0, 30, "абвгде"), "x"),
    ]
    docs = with_conflicting_columns(
        table(spark, valid_rows + undetermined_rows, "doc_id", "text", "source"),
        "language",
        "host",
        "goes",
        "suffix",
    )
    filtered = filter_by_language(docs, model)
    identified = identify_languages(docs, model)
    assert to_sorted_tuples(filtered, "doc_id", "text", "source") == sort_rows(
        valid_rows
    )
    assert (
        to_sorted_tuples(identified, "language")
        == [("de",)] * 2 + [("fr",)] * 2 + [("und",)] * 4
    )
    assert to_sorted_tuples(filter_by_language(docs, model, ["fr"]), "doc_id") == [
        (1,),
        (1,),
    ]
    assert_conflicting_columns_preserved(filtered)
    assert_conflicting_columns_preserved(identified)
    assert identify_languages(table(spark, []), model).count() == 0


def test_model_without_labels_identifies_nothing_and_drops_only_rows_without_letters(
    spark,
):
    docs = table(
        spark, [(1, "some words", None), (2, "12", None)], "doc_id", "text", "lang"
    )
    empty_model = fit_text_model(docs)
    assert to_sorted_tuples(identify_languages(docs, empty_model), "language") == [
        ("und",),
        ("und",),
    ]
    assert to_sorted_tuples(filter_by_language(docs, empty_model), "doc_id") == [(1,)]


def test_rare_language_with_five_labelled_rows_is_learned_and_retained(spark):
    rows = [(i, make_text("de", i, 8), "de", "web") for i in range(40_000)]
    rows += [(-i, prose(i, 30, "абвгдежз"), "ru", "web") for i in range(1, 6)]
    docs = table(spark, rows, "doc_id", "text", "lang", "source")
    fitted_model = fit_text_model(docs)
    assert fitted_model.languages == ("de", "ru") and filter_by_language(
        docs, fitted_model
    ).count() == len(rows)


def test_posterior_matches_row_by_row_reference(spark, model):
    def normalize(weights):
        return weights / weights.sum()

    rng = random.Random(2)
    texts = [
        SHARED_WORD,
        "ab",
        "gh",
        "ab gh",
        "abc ghij",
        make_text("de"),
        make_text("fr"),
    ]
    hosts = ["a.one.com", "b.one.com", "a.two.com", "a.one.fr"]
    rows = [
        (i, rng.choice(texts), rng.choice(hosts), rng.choice([None, "de", "fr"]))
        for i in range(60)
    ]
    text_scores = languages._score_texts(
        pa.array([row[1] for row in rows]), model.log_ratios
    )
    text_probs = np.array(text_scores.field("by_text").to_pylist())
    expected = []
    for i, _, host, declared in rows:
        other_rows = [(row, text_probs[row[0]]) for row in rows if row[0] != i]
        prior = normalize(text_probs.sum(axis=0) + 1)
        prior = 0.4 * prior + [0, 0.6, 0] if host.endswith(".fr") else prior
        for host_suffix in (host[5:], host[1:], host):
            prior = normalize(
                10 * prior
                + sum(
                    probs for row, probs in other_rows if row[2].endswith(host_suffix)
                )
            )
        if declared:
            declaration_prior = (
                0.8 * (np.array(["de", "fr", "und"]) == declared) + 0.2 / 3
            )
            same_declaration_counts = 10 * declaration_prior + sum(
                probs for row, probs in other_rows if row[3] == declared
            )
            prior = (
                prior
                * same_declaration_counts
                / (10 + sum(probs for row, probs in other_rows if row[3]))
            )
        posterior = normalize(prior * text_probs[i])
        expected.append(
            (i, ["de", "fr", "und"][posterior.argmax()], float(posterior.max()))
        )
    result = identify_languages(
        table(spark, rows, "doc_id", "text", "host", "declared"), model, 0, 0
    )
    assert_same_rows(
        to_sorted_tuples(result, "doc_id", "language", "confidence"), expected
    )


def test_ties_are_broken_alphabetically_by_language(spark, model):
    tied_model = languages.TextModel(("da", "no"), model.log_ratios[[0, 0]])
    prediction = identify_languages(
        table(spark, [(1, make_text("de"))]), tied_model, min_confidence=0.4
    ).first()
    assert (prediction.language, prediction.confidence) == ("da", pytest.approx(0.5))
