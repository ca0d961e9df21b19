"""Tests that incremental jobs shuffle only the documents and envelopes they need, even when no table can be broadcast."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql.functions import col, count, lit

from scanfold.functions.requests import RequestSettings
from scanfold.operators import bloom, documents
from scanfold.service.http import HttpService
from scanfold.service.recorded import RecordedService
from scanfold.session import materialize
from scanfold.sources.corpus import PackedCorpus
from scanfold.sources.tables import read_tables
from tests.comparing import physical_plan, to_sorted_tuples
from tests.scripted_http import ScriptedHttp

pytestmark = pytest.mark.usefixtures("as_at_scale")


def find_shuffles_with_column(df, column):
    """Yield the physical plan subtree under each Exchange whose input includes the column."""
    tree, *details = physical_plan(df).split("\n\n")
    exchange_ids = [
        text.split()[0]
        for text in details
        if re.match(rf"\s*\(\d+\) Exchange\nInput .*\b{column}#", text)
    ]
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in tree.splitlines()]
    for index, (depth, line) in enumerate(nodes):
        if line.endswith(tuple(exchange_ids)):
            yield "\n".join(
                text
                for _, text in itertools.takewhile(
                    lambda node: node[0] > depth, nodes[index + 1 :]
                )
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).union(spark.range(1).select(lit(None)))
    keys_df = spark.range(0, 300_000, 3).select(
        col("id").cast("int"), lit("x").alias("mark")
    )
    filtered_df = bloom.maybe_among(df, keys_df, ["id"])
    assert (
        filtered_df.filter("id % 3 = 0").count() == 100_000
        and filtered_df.count() < 100_100
    )
    assert bloom.bloom_left_join(df, keys_df, ["id"]).agg(
        count("*"), count("mark")
    ).first() == (300_001, 100_000)


def test_documents_are_filtered_before_single_shuffle_and_encoded_after(
    sample_dir, workspace, tmp_path
):
    corpus = PackedCorpus.open(sample_dir, workspace).only(documents.is_document("png"))
    service = HttpService(ScriptedHttp(tmp_path / "calls").endpoint())
    paths_df = materialize(corpus.scan_files.select("path").limit(3))
    uploads = corpus.load(
        paths_df, derived=documents.upload_columns(), tasks=service.connections
    )
    receipts = service.submit(uploads, RequestSettings("records"))
    (subplan,) = find_shuffles_with_column(receipts, "content")
    assert (
        "BroadcastHashJoin LeftSemi" in subplan
        and "StringEndsWith(path,.png)" in physical_plan(receipts)
    )
    assert not list(find_shuffles_with_column(receipts, "payload_b64"))
    assert to_sorted_tuples(receipts, "path") == to_sorted_tuples(paths_df)


def test_responses_for_other_jobs_are_filtered_before_shuffle(spark, sample_dir):
    receipts, responses = read_tables(
        spark, sample_dir, "submit_receipts", "poll_responses"
    )
    jobs = materialize(responses.select("job_id").distinct().limit(5))
    polled_df = RecordedService(receipts, responses).poll(jobs, 1)
    assert all(
        "BroadcastHashJoin LeftSemi" in subplan
        for subplan in find_shuffles_with_column(polled_df, "job_id")
    )
    assert 0 < polled_df.count() <= 5


def test_bloom_join_falls_back_to_plain_join_when_filter_would_saturate(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "_SATURATING_BYTES", 10)
    joined_df = bloom.bloom_left_join(
        spark.range(3), spark.range(2, 9).withColumn("mark", lit("x")), ["id"]
    )
    assert to_sorted_tuples(joined_df) == [
        (0, None),
        (1, None),
        (2, "x"),
    ] and "Union" not in physical_plan(joined_df)
