"""Tests that streaming results match batch results despite restarts, crashes, late files and duplicate deliveries."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from holdfast.bank import get_table_schema
from holdfast.operators.joins import lookup_join
from holdfast.plans import ingest, streams, streams_sql
from holdfast.sources.keyed_table import KeyedTable
from holdfast.storage.workspace import Workspace
from holdfast.streaming.feeds import (
    run_available_now,
    deduplicate_stream,
    read_file_stream,
)
from holdfast.streaming.sinks import AppendSink, CsvIngestSink
from tests import awkward_tables
from tests.support import query_duckdb, assert_same_rows, column, write_rows


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_ingest_csv, "bank_csv", streams_sql.STREAM_INGEST_CSV),
        (
            streams.stream_request_profile,
            "scoring_requests",
            streams_sql.STREAM_REQUEST_PROFILE,
        ),
        (
            streams.stream_confusion_matrix,
            "risk_reviews",
            streams_sql.STREAM_CONFUSION_MATRIX,
        ),
    ],
    ids=["ingest", "profile", "matrix"],
)
def test_stream_resumes_after_crash_and_ignores_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    rows = awkward_tables.build()[table]
    input_dir = tmp_path / f"{table}.parquet"
    output_dir = str(tmp_path / "out")
    write_rows(input_dir / "first.parquet", table, rows[::2])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, batch):
        original_upsert(self, batch)
        raise RuntimeError("stopped after the write and before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        job(spark, str(tmp_path), output_dir)

    write_rows(input_dir / "late.parquet", table, rows[1::2])
    os.utime(input_dir / "late.parquet", (1e9, 1e9))
    write_rows(input_dir / "first again.parquet", table, rows[::2])
    assert_same_rows(
        job(spark, str(tmp_path), output_dir).toArrow(), query_duckdb(sql, awkward_dir)
    )


def test_single_file_is_replayed_exactly_once_across_micro_batches(
    spark, small_dir, tmp_path
):
    first_result = streams.stream_confusion_matrix(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        streams.stream_confusion_matrix(spark, small_dir, str(tmp_path)).toArrow(),
        first_result,
    )
    assert Workspace(spark, str(tmp_path / "checkpoint" / "commits")).entries() == [
        "0",
        "1",
        "2",
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_redelivered_invalid_line_is_quarantined_once(spark, awkward_dir, tmp_path):
    for name in ("a", "b"):
        write_rows(
            tmp_path / "feed" / f"{name}.parquet",
            "bank_csv",
            awkward_tables.build()["bank_csv"],
        )
    lines_df = read_file_stream(
        spark, str(tmp_path / "feed"), get_table_schema("bank_csv"), files_per_batch=1
    )
    sink = CsvIngestSink(
        lines_df, ingest.EXPORT, Workspace(spark, str(tmp_path / "out"))
    )
    run_available_now(spark, sink.writer)
    expected_df = ingest.EXPORT.rejected(
        ingest.EXPORT.parse(ingest.read_export_lines(spark, awkward_dir))
    )
    assert_same_rows(sink.quarantine.read().toArrow(), expected_df.toArrow())


def test_deduplicate_stream_drops_duplicates_and_keeps_late_records(spark, tmp_path):
    batches = [[(1, 1), (2, 20)], [(2, 20), (3, 19)], [(1, 1), (4, 2), (5, 21)]]
    for i, batch in enumerate(batches):
        rows = [
            {"review_id": key, "received_at": datetime(2024, 1, day)}
            for key, day in batch
        ]
        write_rows(tmp_path / "feed" / f"{i}.parquet", "risk_reviews", rows)
        stream_df = read_file_stream(
            spark, str(tmp_path / "feed"), get_table_schema("risk_reviews")
        )
        deduplicated_df = deduplicate_stream(stream_df, "review_id")
        sink = AppendSink(
            deduplicated_df, Workspace(spark, str(tmp_path / "out")), "reviews"
        )
        run_available_now(spark, sink.writer)
    assert column(sink.read(), "review_id", "review_id") == [1, 2, 3, 4, 5]


def test_stream_static_join_spreads_skewed_key_across_partitions(
    spark, tmp_path, many_slices
):
    rows = [{"review_id": i, "customer_id": 7} for i in range(4000)]
    write_rows(tmp_path / "feed" / "0.parquet", "risk_reviews", rows)
    stream_df = read_file_stream(
        spark, str(tmp_path / "feed"), get_table_schema("risk_reviews")
    )
    lookup_df = (
        spark.range(100).selectExpr("id AS customer_id", "-id AS found").hint("merge")
    )
    joined_df = lookup_join(stream_df, lookup_df, "customer_id", limit=0).withColumn(
        "task", spark_partition_id()
    )
    sink = AppendSink(joined_df, Workspace(spark, str(tmp_path / "out")), "reviews")
    run_available_now(spark, sink.writer)
    assert column(sink.read(), "found", "review_id") == [-7] * 4000
    assert sink.read().groupBy("task").count().agg(F.max("count")).first()[0] < 1500
