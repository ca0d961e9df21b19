"""Tests for the license classifier on the sample corpus and on unseen notices."""

from __future__ import annotations

import dataclasses
import itertools
import re

import numpy as np
import pytest

from scanfold.llm import queries
from scanfold.llm.license_texts import (
    LICENSE_FAMILIES,
    NOTICE_TEMPLATES,
    OTHER_LICENSES,
)
from scanfold.llm.licenses import fit_license_model, scan_licenses
from tests.comparing import physical_plan, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

# All notices and copyright holders are synthetic test data.
UNSEEN_NOTICES = {
    "Frobnicate is distributed under the Apache License, Version 2.0, so enjoy it.": "Apache",
    " * Our widgets are RELEASED UNDER THE MIT LICENSE (see the wiki).": "MIT",
    "These photos are licensed under CC BY-NC-SA 4.0 by their makers.": "CC-BY-NC-SA",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "CC-BY-SA",
    "The map data is licensed under CC BY 4.0.": "CC-BY",
    "The library is distributed under the terms of the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
    "Copyright 2031 Example Widgets Ltd. All Rights Reserved.": "proprietary",
    LICENSE_FAMILIES["MIT"].notices[0].removesuffix(" without restriction"): "MIT",
    "This file is not released under the MIT License.": None,
    "Widgets aren't licensed under the terms of the GNU General Public License.": None,
    "Licensed under the Example License, mit Gruss. The author studied at MIT.": None,
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "Licensed under the Example Widgets Community License, Version 7.": None,
    "She renewed her fishing license and released the trout.": None,
    "Der Hund geht mit, und die Katze kommt auch mit.": None,
    "The general public may use the library free of charge.": None,
    "We run Apache on version 2.0 of the cluster.": None,
}
UNKNOWN_LICENSES = (
    "Apple Public Source License 2.0",
    "Blue Oak Model License 1.0.0",
    "Business Source License",
    "BUSL-1.1",
    "Common Public License Version 1.0",
    "Creative Commons Sampling Plus 1.0",
    "curl license",
    "Elastic License 2.0",
    "Educational Community License, Version 2.0",
    "Functional Source License",
    "GNU All-permissive License",
    "Hippocratic License 3.0",
    "IBM Public License",
    "ISC License",
    "JSON License",
    "Lucent Public License",
    "Netscape Public License",
    "Open Software License 3.0",
    "PolyForm Noncommercial License",
    "PostgreSQL License",
    "Python Software Foundation License",
    "Server Side Public License",
    "WTFPL",
    "zlib License",
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(table(spark, []))


def test_query_detects_exactly_the_corpus_licenses_without_shuffle(spark, sample_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    result_df = queries.document_licenses(spark, sample_dir)
    documents = read_table_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: [name for name in markers if markers[name] in row["text"]]
        for row in documents
    }
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert "Exchange" not in physical_plan(result_df)


def test_classifies_unseen_notices(spark, model):
    rows = scan_licenses(table(spark, enumerate(UNSEEN_NOTICES)), model).collect()
    assert {row.text: row.licenses for row in rows} == {
        text: [name] if name else [] for text, name in UNSEEN_NOTICES.items()
    }


def test_unknown_licenses_are_not_confirmed(spark, model):
    assert not set(UNKNOWN_LICENSES) & set(OTHER_LICENSES)
    texts = [
        template.format(name)
        for template in NOTICE_TEMPLATES
        for name in UNKNOWN_LICENSES
    ]
    rows = scan_licenses(table(spark, enumerate(texts)), model).collect()
    assert [row.text for row in rows if row.licenses] == []
    assert sum(not row.findings for row in rows) > 0.9 * len(texts)


def test_handles_dual_licenses_and_partial_notices(spark, model):
    texts = [
        "SPDX-License-Identifier: MIT OR Apache-2.0",
        "SPDX-License-Identifier: ISC OR Apache-2.0 OR MIT",
    ]
    dual_license_rows = scan_licenses(table(spark, enumerate(texts)), model).collect()
    assert [row.licenses for row in dual_license_rows] == [["Apache", "MIT"]] * 2
    # Several other licenses start with the same words.
    partial_df = table(
        spark,
        [
            (
                1,
                "Permission is hereby granted, free of charge, to any person obtaining a copy",
            )
        ],
    )
    (finding,) = scan_licenses(partial_df, model, min_probability=0).first().findings
    assert (finding.family, finding.similarity, finding.confirmed) == (
        "MIT",
        12 / 27,
        False,
    )


def test_scores_match_numpy_reference(spark, model):
    weights = {
        term: term_weights
        for bucket in model.weights
        for term, term_weights in bucket.items()
    }
    for row in scan_licenses(
        table(spark, enumerate(UNSEEN_NOTICES)),
        model,
        min_probability=0,
        min_similarity=2,
    ).collect():
        words = re.findall(r"[^\W_]+", row.text.lower())
        terms = {*words, *map(" ".join, itertools.pairwise(words))} & set(weights)
        unknown_odds, *odds = np.exp(
            np.sum([model.intercepts, *map(weights.get, terms)], axis=0)
        )
        expected = model.classes[1 + np.argmax(odds)], pytest.approx(
            max(odds) / (max(odds) + unknown_odds)
        )
        assert [(finding.family, finding.probability) for finding in row.findings] == [
            expected
        ]


def test_probability_tie_resolves_to_first_family(spark, model):
    zero_model = dataclasses.replace(
        model,
        intercepts=[0.0] * len(model.classes),
        weights=[{} for _ in model.weights],
    )
    (finding,) = (
        scan_licenses(table(spark, [(1, "anything")]), zero_model).first().findings
    )
    assert (finding.family, finding.probability, finding.confirmed) == (
        model.classes[1],
        0.5,
        False,
    )


def test_blank_line_delimiter_keeps_wrapped_notice_in_one_paragraph(spark, model):
    text = "Hello.\n\nThis work is licensed\nunder the Mozilla\nPublic License.\n\nBye."
    (finding,) = (
        scan_licenses(table(spark, [(1, text)]), model, paragraph_break=r"\n\s*\n")
        .first()
        .findings
    )
    assert (finding.paragraph, finding.family, finding.confirmed) == (1, "MPL", True)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    repeated_text = "Released under the MIT License.\n\nAll rights reserved.\nReleased under the MIT License."
    long_text = f"{prose(0, 100_000)} Licensed under the Apache License."
    rows = [
        (None, None),
        (1, ""),
        (2, repeated_text),
        (2, repeated_text),
        (3, long_text),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, rows), "licenses", "findings"), model
    )
    actual = (
        result_df.orderBy("doc_id").select("licenses", "findings.paragraph").collect()
    )
    assert actual == [
        ([], []),
        ([], []),
        *[(["MIT", "proprietary"], [0, 2, 3])] * 2,
        (["Apache"], [0]),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert scan_licenses(table(spark, []), model).collect() == []
