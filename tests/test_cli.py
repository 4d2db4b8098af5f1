"""Tests for the command-line interface. All CSV data is synthetic."""

import pytest

from holdfast import cli
from holdfast.catalog import JOBS
from holdfast.ml.training import TrainedModel
from holdfast.storage.workspace import Workspace
from tests.support import read_workspace_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    } == set(JOBS)


def test_run_writes_output_tables_and_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "scale_fit",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--result",
            str(tmp_path / "rows"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 10
    assert not read_workspace_table(spark, tmp_path, "standardised").isEmpty()


@pytest.mark.parametrize("option", [["--model", "anywhere"], ["--seed", "1"]])
def test_run_rejects_options_unsupported_by_job(small_dir, option):
    with pytest.raises(SystemExit):
        cli.main(["run", "null_counts", "--data", small_dir, *option])


def test_outputs_lists_versions_with_status(spark, tmp_path, capsys):
    workspace = Workspace(spark, str(tmp_path))
    for name in ("records", "records", "profile/summary"):
        workspace.write(name, spark.range(1))
    (tmp_path / "records" / "v00000003").mkdir()
    cli.main(["outputs", str(tmp_path)])
    assert capsys.readouterr().out.replace(str(tmp_path), "").splitlines() == [
        "profile/summary\tcurrent\t/profile/summary/v00000001",
        "records\tunfinished\t/records/v00000003",
        "records\tcurrent\t/records/v00000002",
        "records\tsuperseded\t/records/v00000001",
    ]


def test_profile_supports_arbitrary_csv_with_multiclass_label(spark, tmp_path):
    records = [f'{i:03d};{i / 2};"kind;{i % 3}";NA' for i in range(30)]
    (tmp_path / "any.csv").write_text(
        "\n".join(["", "value;value;kind;empty", *records, "7;-0;b;", '1;2;"broken;'])
    )
    cli.main(
        [
            "profile",
            str(tmp_path / "any.csv"),
            "--output",
            str(tmp_path),
            "--by",
            "kind",
            "--separator",
            ";",
        ]
    )

    profile_df = read_workspace_table(spark, tmp_path, "column_profile").orderBy(
        "column_position"
    )
    assert profile_df.select(
        "column_name", "inferred_type", "distinct_count", "median", "top_value"
    ).collect() == [
        ("value", "bigint", 30, 14, None),
        ("value", "double", 30, 7, None),
        ("kind", "string", 4, None, "kind;0"),
        ("empty", "double", 0, None, None),
    ]
    assert [
        row.value
        for row in read_workspace_table(spark, tmp_path, "preview")
        .orderBy("line_id")
        .collect()
    ] == [0, 1, 2, 3, 4]
    assert [
        row.line
        for row in read_workspace_table(spark, tmp_path, "quarantine").collect()
    ] == ['1;2;"broken;']
    class_counts = dict(
        read_workspace_table(spark, tmp_path, "pair_counts")
        .groupBy("class_label")
        .sum("row_count")
        .collect()
    )
    assert class_counts == {"kind;0": 10, "kind;1": 10, "kind;2": 10, "b": 1}
    assert read_workspace_table(spark, tmp_path, "densities").count() == 2 * 3 * 200


@pytest.mark.slow
def test_study_supports_custom_settings_and_predictive_feature_named_fold(
    spark, tmp_path
):
    records = [
        f'{"FM"[i % 2]};{i if i % 9 else "NA"};note {i};{"yes" if i > 90 else "no"}'
        for i in range(150)
    ]
    source = tmp_path / "clients.csv"
    output = tmp_path / "out"
    source.write_text(
        "\n".join(["Gender;fold;remark.text;y", *records, "F;1;unlabelled;"])
    )
    input_args = [
        "--label",
        "y",
        "--positive",
        "yes",
        "--ignore",
        "remark.text",
        "--separator",
        ";",
    ]
    training_args = "--test-share 0.3 --seed 7 --folds 2 --trees 9 --grid-trees 5 20 --grid-depths none 3 --max-bins 64"
    cli.main(
        [
            "study",
            str(source),
            "--output",
            str(output),
            *input_args,
            *training_args.split(),
        ]
    )

    scores_df = read_workspace_table(spark, output, "search_scores").orderBy(
        "candidate"
    )
    assert scores_df.select("max_depth", "trees").collect() == [
        (None, 5),
        (None, 20),
        (3, 5),
        (3, 20),
    ]
    assert [name for name in scores_df.columns if name.startswith("accuracy")] == [
        "accuracy_1",
        "accuracy_2",
    ]
    saved_classifier = TrainedModel.load(
        Workspace(spark, str(output)).current("model")
    ).classifier
    assert (saved_classifier.getMaxBins(), saved_classifier.getSeed()) == (64, 7)

    summary = read_workspace_table(spark, output, "summary").collect()
    assert [(row.train_rows, row.test_rows, row.roc_auc > 0.9) for row in summary] == [
        (105, 45, True)
    ] * 2

    (tmp_path / "new.csv").write_text("name,Gender,fold\nactive,,3\nidle,,140\n")
    cli.main(
        [
            "score",
            str(tmp_path / "new.csv"),
            "--model",
            str(output / "model"),
            "--output",
            str(output),
        ]
    )
    assert dict(
        read_workspace_table(spark, output, "scores")
        .select("name", "prediction")
        .collect()
    ) == {"active": 0, "idle": 1}
