"""Test that Python worker batches stay within a few megabytes regardless of files per task. All data is synthetic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, rpad
from scanfold.plans import collect
from scanfold.sources import tree
from scanfold.sources.progress import append_with_checkpoints

N_FILES = 96
FILE_BYTES = 2**18
FEW_BYTES = 5 * 2**20


def make_large_rows_df(spark):
    """Return a single-partition DataFrame with a large ``body`` per row and its Arrow batch's bytes in ``held``."""

    @arrow_udf("long")
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    df = spark.range(N_FILES, numPartitions=1).select(
        col("id").cast("string").alias("job_id")
    )
    return df.withColumn("body", rpad("job_id", FILE_BYTES, " ")).withColumn(
        "held", get_batch_bytes("body")
    )


def assert_small_batches(df):
    n_rows, max_batch_bytes = df.agg(count("*"), F.max("held")).first()
    assert n_rows == N_FILES and max_batch_bytes < FEW_BYTES


def test_sidecars_are_masked_and_written_in_small_batches(spark, corpus, root):
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    responses_df = make_large_rows_df(spark).withColumns(
        {"path": lit("/scan.pdf"), "state": lit("completed")}
    )
    assert_small_batches(
        collect.write_sidecars(collect.with_sidecar_columns(responses_df), corpus.tree)
    )
    assert [file.stat().st_size for file in root.iterdir()] == [FILE_BYTES] * N_FILES
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_files_are_read_in_small_batches(corpus, root):
    for i in range(N_FILES):
        (root / str(i)).write_bytes(bytes(FILE_BYTES))
    paths = pa.record_batch({"path": [f"/{i}" for i in range(N_FILES)]})
    batch_sizes = [
        batch["content"].nbytes
        for batch in tree._read_file_batches(corpus.tree._opener, "path", [paths])
    ]
    assert sum(batch_sizes) >= N_FILES * FILE_BYTES and max(batch_sizes) < FEW_BYTES


def test_documents_are_submitted_in_small_batches(spark, workspace):
    for name, interval in {"at once": None, "resumably": 10}.items():
        result_df = append_with_checkpoints(
            workspace.table(name),
            lambda _: make_large_rows_df(spark),
            interval,
            "first",
        )
        assert_small_batches(result_df)
