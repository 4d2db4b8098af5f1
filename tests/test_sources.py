"""Tests for CSV reading, quarantining of rejected export lines, workspaces and upserts. The CSV data is synthetic."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from holdfast.bank import read_table
from holdfast.functions.tables import create_local_dataframe
from holdfast.plans import ingest
from holdfast.sources.csv_export import REJECTIONS
from holdfast.sources.csv_files import column_names, read_csv, read_lines
from holdfast.sources.keyed_table import KeyedTable
from holdfast.storage.scratch import get_shared_dir
from holdfast.storage.workspace import Workspace
from tests.awkward_tables import HEADER, make_csv_line
from tests.support import assert_same_rows, column, get_query_plan


def test_read_csv_parses_column_names_types_and_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,rate.b,c,d\n1,NA,"x ""q"", y",7\n 2 ,3.5,,seven\n'
    )
    df = read_csv(spark, str(tmp_path), row_id="id")
    assert df.dtypes == [
        ("id", "bigint"),
        ("a", "bigint"),
        ("rate_b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert sorted(df.collect()) == [
        (0, 1, None, 'x "q", y', "7"),
        (1, 2, 3.5, None, "seven"),
    ]
    assert (
        dict(read_csv(spark, str(tmp_path), types={"a": "string"}).dtypes)["a"]
        == "string"
    )
    with pytest.raises(PySparkException, match="numbers are expected: d"):
        read_csv(spark, str(tmp_path), types={"d": "double"}).collect()


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_stays_splittable_alongside_multiline_file(
    spark, tmp_path, small_splits
):
    (tmp_path / "large.csv").write_text(
        "id,note\n" + "".join(f'{key},"a, ""b"""\n' for key in range(1000))
    )
    assert (
        read_csv(spark, str(tmp_path)).select(spark_partition_id()).distinct().count()
        > 5
    )

    (tmp_path / "wrapped.csv").write_text('id,note\n1000,"first\nsecond"\n1001,last\n')
    df = read_csv(spark, str(tmp_path), row_id="row")
    assert column(df, "note", "row") == ['a, "b"'] * 1000 + ["first\nsecond", "last"]
    assert (
        read_csv(spark, str(tmp_path)).select(spark_partition_id()).distinct().count()
        > 5
    )


def test_declared_types_are_not_inferred(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("a,b\n1,x\nNA,\n")
    monkeypatch.delattr("holdfast.sources.csv_files.infer_types")
    assert read_csv(
        spark, str(tmp_path), types={"a": "double", "b": "string"}
    ).collect() == [(1.0, "x"), (None, None)]


def test_column_names_are_unique_and_avoid_reserved_names():
    assert column_names(["a.b", "A b", "Fold", "", "subset"]) == [
        "a_b",
        "A_b_",
        "Fold_",
        "_",
        "subset_",
    ]


def test_read_lines_preserves_order_across_files_and_splits(
    spark, tmp_path, many_slices, small_splits
):
    lines = [f"line {i}" if i % 50 else "" for i in range(1, 3000)]
    (tmp_path / "2.csv").write_text("\n".join(lines[99:]) + "\n")
    (tmp_path / "1.csv").write_text("\r\n".join(lines[:99]))
    rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.line_id, row.line) for row in rows) == list(
        enumerate(lines, start=1)
    )


def test_later_import_supersedes_earlier_record(spark, tmp_path):
    for file_name, age in (("b.csv", 30), ("a.csv", 31)):
        (tmp_path / file_name).write_text(f"{HEADER}\n{make_csv_line(age=age)}\n")
        ingest.import_csv_files(
            spark, str(tmp_path / file_name), str(tmp_path / "tables")
        )
    customers_df = ingest.wrangle_bank_csv(spark, str(tmp_path / "tables"))
    assert customers_df.select("age", "version_count").collect() == [(31, 2)]


def test_load_is_idempotent_and_reconciles_with_audit(spark, awkward_dir, tmp_path):
    for _ in range(2):
        accepted_df = ingest.load_bank_csv(spark, awkward_dir, str(tmp_path))
    quarantine_df = ingest.EXPORT.quarantine(Workspace(spark, str(tmp_path)))
    audit = (
        ingest.validate_bank_csv(spark, awkward_dir).drop("file_name").toPandas().sum()
    )
    assert accepted_df.count() == audit.accepted
    assert dict(quarantine_df.groupBy("reason").count().collect()) == {
        reason: audit[reason] for reason in REJECTIONS
    }
    assert (
        quarantine_df.drop("reason")
        .exceptAll(read_table(spark, awkward_dir, "bank_csv"))
        .isEmpty()
    )


def test_query_plan_splits_each_line_once(spark, awkward_dir):
    parsed_df = ingest.EXPORT.parse(read_table(spark, awkward_dir, "bank_csv"))
    assert (
        get_query_plan(ingest.EXPORT.accepted(parsed_df)).count("regexp_extract_all")
        == 1
    )


def test_normalize_text_columns_is_idempotent(spark, awkward_dir):
    cleaned_df = ingest.wrangle_bank_csv(spark, awkward_dir)
    assert_same_rows(
        ingest.normalize_text_columns(cleaned_df).toArrow(), cleaned_df.toArrow()
    )


def test_load_and_profile_writes_profile_tables(spark, small_dir, tmp_path):
    ingest.load_and_profile(spark, small_dir, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    first_line_ids = column(ingest.EXPORT.loaded(workspace), "line_id", "line_id")[:5]
    assert (
        column(workspace.read("profile/preview"), "line_id", "line_id")
        == first_line_ids
    )
    assert (
        workspace.read("profile/pair_counts")
        .select("measure_x", "measure_y", "churn")
        .distinct()
        .count()
        == 90
    )
    assert workspace.read("profile/densities").count() == 9 * 2 * 200


def test_workspace_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Workspace(spark).root != Workspace(spark).root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_rejects_different_input_or_settings(
    spark, small_dir, usual_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    workspace.bind_to(read_table(spark, small_dir, "bank_csv"))
    workspace.bind_to(read_table(spark, small_dir, "bank_csv"))
    with pytest.raises(ValueError, match="other input"):
        workspace.bind_to(read_table(spark, usual_dir, "bank_csv"))
    with pytest.raises(ValueError, match="or settings"):
        workspace.bind_to(read_table(spark, small_dir, "bank_csv"), "another label")


def test_workspace_rejects_modified_input_of_same_size(spark, tmp_path):
    source = tmp_path / "labels.csv"
    workspace = Workspace(spark, str(tmp_path / "out"))
    source.write_text("y\n0\n1\n")
    os.utime(source, (0, 1000))
    workspace.bind_to(spark.read.text(str(source)))
    source.write_text("y\n1\n0\n")
    with pytest.raises(ValueError, match="other input"):
        workspace.bind_to(spark.read.text(str(source)))


def test_workspace_write_is_atomic_and_preserves_existing_files(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    unrelated_file = tmp_path / "numbers" / "notes.txt"
    with pytest.raises(FileNotFoundError):
        workspace.read("numbers")
    first_version_df = workspace.write("numbers", spark.range(1))
    unrelated_file.write_text("not ours")
    workspace.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers",
            spark.range(3).select(raise_error("stopped").cast("int").alias("id")),
        )
    assert (first_version_df.count(), workspace.read("numbers").count()) == (1, 2)
    assert unrelated_file.exists()


SCHEMA = "id int, version int, text string"


def test_upserts_are_order_independent_across_compactions(spark, tmp_path):
    table = KeyedTable(
        Workspace(spark, str(tmp_path)),
        "notes",
        SCHEMA,
        ["id"],
        ["version"],
        compact_after=2,
    )
    assert table.read().isEmpty()
    old_rows = [(1, 1, "old"), (1, 2, "newer"), (2, 1, "only")]
    new_rows = [(1, 3, None), (3, 1, "added")]
    for batch in (new_rows, old_rows, new_rows, old_rows):
        table.upsert(create_local_dataframe(spark, batch, SCHEMA))
    assert sorted(table.read().collect()) == [
        (1, 3, None),
        (2, 1, "only"),
        (3, 1, "added"),
    ]
    assert [Path(path).name for path in table.live_paths()] == [
        "v00000005-changes",
        "v00000004",
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(
        Workspace(spark, str(tmp_path)), "notes", SCHEMA, ["id"], ["version"]
    )
    table.upsert(create_local_dataframe(spark, [(1, 1, "kept")], SCHEMA))
    batch_df = create_local_dataframe(spark, [(1, 2, "new")], SCHEMA)
    with pytest.raises(PySparkException):
        table.upsert(
            batch_df.repartition(2).withColumn(
                "text", raise_error("stopped").cast("string")
            )
        )
    writer_without_marker = batch_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "notes" / "v00000003-changes"))
    assert column(table.read(), "text") == ["kept"]
    table.upsert(batch_df)
    assert column(table.read(), "text") == ["new"]
