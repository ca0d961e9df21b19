"""Tests that small-batch planning matches full planning and shuffles only the rows relevant to the batch."""

from __future__ import annotations

from pyspark.sql.functions import crc32

from scanfold.operators import documents, planning
from scanfold.session import materialize
from scanfold.sources.ledger import ledger_entries
from tests.comparing import to_sorted_tuples


def load_planning_inputs(spark, folder):
    table_names = ("scan_files", "result_files", "ledger_lines")
    files, results, lines = (
        spark.read.parquet(f"{folder}/{name}.parquet") for name in table_names
    )
    batch_df = (
        documents.select_documents(files).select("path").filter(crc32("path") % 3 > 0)
    )
    return materialize(batch_df), results, ledger_entries(lines)


def test_plan_small_batch_matches_plan_work(spark, data_dir):
    batch_df, results, entries = load_planning_inputs(spark, data_dir)
    expected = to_sorted_tuples(planning.plan_work(batch_df, results, entries))
    assert 0 < len(expected) < batch_df.count()
    assert (
        to_sorted_tuples(planning.plan_small_batch(batch_df, results, entries))
        == expected
    )
    assert (
        to_sorted_tuples(planning.plan_small_batch(batch_df.limit(0), results, entries))
        == []
    )


def test_ledger_and_results_are_semi_joined_before_any_shuffle(
    spark, sample_dir, capsys
):
    planning.plan_small_batch(*load_planning_inputs(spark, sample_dir)).explain()
    semi_join_inputs = [
        part.partition("FileScan")[0]
        for part in capsys.readouterr().out.split("LeftSemi, BuildRight")[1:]
    ]
    assert len(semi_join_inputs) == 2 and not any(
        "Exchange" in part for part in semi_join_inputs
    )
