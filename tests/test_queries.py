"""Tests that each query with reference SQL returns the same rows and has a scalable physical plan."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from scanfold.operators import results
from scanfold.queries.catalog import all_queries
from scanfold.sources.tables import read_table
from tests.comparing import assert_matches_sql, physical_plan
from tests.settings import LARGE_SCALE_CONF, changed_settings

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def compare(spark, data_dir: str, name: str) -> None:
    df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )
    assert_matches_sql(df, data_dir, REFERENCE_SQL[name])


@pytest.fixture(scope="module", params=["sample", "odd"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query at a time leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with changed_settings(
        spark, LARGE_SCALE_CONF if request.param == "odd" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, spark, data_dir, name) for name in names}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "plan_work",
        "skip_completed",
        "folder_progress",
        "orphan_artifacts",
        "stale_results",
    ],
)
def test_planning_queries_prune_file_content_columns(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert "content" not in plan and "body" not in plan


def test_confidence_filter_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(confidence,0.9)" in physical_plan(
        QUERIES["filter_confidence"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["review_queue", "reprocess_diff"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "step", [results.flatten_extractions, results.audit_pages, results.csv_files]
)
def test_downstream_filter_does_not_duplicate_envelope_parsing(spark, sample_dir, step):
    df = step(results.parse_results(read_table(spark, sample_dir, "result_files")))
    marker = "StructField(processedDocument"
    # Expect two parses: the default one and the fallback branch for envelopes that need special handling.
    assert (
        physical_plan(df.dropna()).count(marker) == physical_plan(df).count(marker) == 2
    )
