"""Tests that connected components match a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from scanfold.operators.linking import connected_components_by_key
from scanfold.queries.encounters import link_encounters
from scanfold.queries.housekeeping import document_families
from tests.comparing import (
    assert_same_rows,
    read_document_rows,
    read_table_rows,
    to_sorted_tuples,
)


def connected_components(keys_by_member: dict) -> list[set]:
    members_by_key = defaultdict(set)
    for member, keys in keys_by_member.items():
        for key in keys:
            members_by_key[key].add(member)
    unvisited, components = set(keys_by_member), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier_keys = {
                key for member in frontier for key in keys_by_member[member]
            }
            frontier = {
                member for key in frontier_keys for member in members_by_key[key]
            } - component
        unvisited -= component
        components.append(component)
    return components


def test_components_with_long_chain_hot_key_and_singletons(spark, as_at_scale):
    rng = random.Random(11)
    names = [
        f"{rng.choice('aéﬁ🩺')}{number}" for number in rng.sample(range(10**6), 2400)
    ]
    keys = {name: [f"chain{i}", f"chain{i + 1}"] for i, name in enumerate(names[:1000])}
    keys |= {name: ["hub"] for name in names[1000:1800]}
    keys |= {
        name: [f"few{rng.randrange(900)}" for _ in range(2)] for name in names[1800:]
    }
    pairs = [(name, key) for name in keys for key in keys[name]]
    memberships = spark.createDataFrame(pairs, "member string, key string")
    expected = [
        (member, min(group))
        for group in connected_components(keys)
        for member in group - {min(group)}
    ]
    assert_same_rows(
        to_sorted_tuples(connected_components_by_key(memberships)), expected
    )


def test_links_encounters_into_patients(spark, data_dir):
    identifiers = {}
    for row in read_table_rows(data_dir, "past_extractions"):
        if row["pid"] is not None:
            encounter_identifiers = identifiers.setdefault(
                (row["result_id"], row["pid"]), set()
            )
            is_identifier = (
                row["label"] in ("record_number", "account_number")
                and (row["confidence"] or 0) >= 0.9
            )
            if is_identifier and re.search("[1-9]", row["field_value"] or ""):
                encounter_identifiers.add(
                    (row["label"], row["field_value"].strip(" \t\r\n"))
                )
    expected = [
        (*member, *min(group), len(group))
        for group in connected_components(identifiers)
        for member in group
    ]
    assert_same_rows(to_sorted_tuples(link_encounters(spark, data_dir)), expected)


def test_groups_documents_into_families(spark, data_dir):
    files = {row["path"]: row for row in read_document_rows(data_dir)}
    link_keys = {path: {row["content"]} - {b""} for path, row in files.items()}
    for path in files:
        annotated_path = path.removesuffix(".pdf") + "_dv.pdf"
        if path.endswith(".pdf") and annotated_path in files:
            link_keys[path].add(annotated_path)
            link_keys[annotated_path].add(annotated_path)
    expected = []
    for family in connected_components(link_keys):
        origin = min(family, key=lambda path: (files[path]["modified_at"], path))
        expected += [
            (
                path,
                origin,
                len(family),
                sum(member.endswith("_dv.pdf") for member in family),
            )
            for path in family
        ]
    assert_same_rows(to_sorted_tuples(document_families(spark, data_dir)), expected)
