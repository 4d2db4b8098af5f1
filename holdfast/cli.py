"""Command-line interface to list and run jobs, import CSV files, and profile, study or score any CSV file."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from holdfast.catalog import JOB_MODULES, JOBS
from holdfast.ml.settings import StudySettings
from holdfast.ml.study import score_csv, study_csv
from holdfast.plans.ingest import import_csv_files
from holdfast.session import build_session
from holdfast.sources.csv_profile import profile_csv
from holdfast.storage.workspace import Workspace


def _limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _add_study_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "study settings", argument_default=argparse.SUPPRESS
    )
    group.add_argument(
        "--test-share", type=float, help="share of the labelled rows to hold out (0.2)"
    )
    group.add_argument(
        "--seed", type=int, help="seed of the split, the folds and the forests (42)"
    )
    group.add_argument("--folds", type=int, help="folds of the cross-validation (3)")
    group.add_argument("--trees", type=int, help="trees of the baseline forest (100)")
    group.add_argument(
        "--max-depth", type=_limit, help="depth of the baseline forest (none)"
    )
    group.add_argument(
        "--grid-trees", type=int, nargs="+", help="forest sizes to search (50 100 200)"
    )
    group.add_argument(
        "--grid-depths", type=_limit, nargs="+", help="depths to search (none 10 20 30)"
    )
    group.add_argument(
        "--max-bins",
        type=int,
        help="split points that a tree tries for each feature (32)",
    )
    group.add_argument(
        "--max-rows",
        type=_limit,
        help="most rows that a forest learns from, or none (100000)",
    )
    group.add_argument(
        "--tasks",
        type=int,
        help="tasks that share a fit; by default it follows from the rows",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job on the bank's tables")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    run_parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the jobs that store tables or models",
    )
    run_parser.add_argument(
        "--model",
        dest="model_dir",
        help="saved model, for the jobs that score with one",
    )
    run_parser.add_argument(
        "--result", help="new folder for the returned rows, which are otherwise shown"
    )
    _add_study_arguments(run_parser)

    outputs_parser = subparsers.add_parser(
        "outputs", help="show where the current and the superseded outputs of a job lie"
    )
    outputs_parser.add_argument("output", help="the folder that was given as --output")

    import_parser = subparsers.add_parser(
        "import-csv", help="append delivered CSV files to the table bank_csv"
    )
    import_parser.add_argument("files", help="a file, a folder or a glob")
    import_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )

    profile_parser = subparsers.add_parser(
        "profile", help="profile any headed CSV file, without a label or training"
    )
    profile_parser.add_argument("files", help="a file, a folder or a glob")
    profile_parser.add_argument("--output", required=True, help="folder for the tables")
    profile_parser.add_argument(
        "--by", help="a class column by which the pair plot is split"
    )
    profile_parser.add_argument("--separator", default=",")

    study_parser = subparsers.add_parser(
        "study", help="run the whole study on any headed CSV file with a label"
    )
    study_parser.add_argument("files", help="a file, a folder or a glob")
    study_parser.add_argument(
        "--output", required=True, help="folder for the tables and the model"
    )
    study_parser.add_argument("--label", required=True, help="the column to predict")
    study_parser.add_argument(
        "--positive", help="the label's value for class 1, if the label is not 0 or 1"
    )
    study_parser.add_argument(
        "--key", help="a unique column; by default the records are numbered"
    )
    study_parser.add_argument(
        "--ignore", nargs="*", default=[], help="columns that are no features"
    )
    study_parser.add_argument("--separator", default=",")
    _add_study_arguments(study_parser)

    score_parser = subparsers.add_parser(
        "score", help="score any headed CSV file with a saved model"
    )
    score_parser.add_argument("files", help="a file, a folder or a glob")
    score_parser.add_argument(
        "--model", required=True, help="the model that a study saved"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder for the table 'scores'"
    )
    score_parser.add_argument("--separator", default=",")
    return parser


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(module.__name__.rpartition(".")[2])
        for name in module.__all__:
            print(f"  {name:<27}{inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _get_settings_kwargs(args: argparse.Namespace) -> dict[str, StudySettings]:
    """Return the ``settings`` keyword argument, or an empty dict if no study setting was provided."""
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(StudySettings)
        if field.name in args
    }
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }
    return {"settings": StudySettings(**values)} if values else {}


def _get_job_kwargs(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, object]:
    """Return the job's directory and settings kwargs. Exit with an error if the job does not accept one of them."""
    dir_kwargs = {
        name: path
        for name in ("output_dir", "model_dir")
        if (path := getattr(args, name))
    }
    job_kwargs = dir_kwargs | _get_settings_kwargs(args)
    for name in job_kwargs.keys() - inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} takes no {name.removesuffix('_dir')}")
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    job_kwargs = _get_job_kwargs(parser, args) if args.command == "run" else {}

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "run":
        result_df = JOBS[args.job](spark, args.data, **job_kwargs)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()
    elif args.command == "import-csv":
        import_csv_files(spark, args.files, args.data)
    elif args.command == "outputs":
        for output in Workspace(spark, args.output).outputs():
            print(*output, sep="\t")
    elif args.command == "profile":
        profile_df = profile_csv(
            args.files, Workspace(spark, args.output), args.by, args.separator
        )
        profile_df.orderBy("column_position").show(profile_df.count())
    elif args.command == "score":
        score_csv(
            args.files, args.model, Workspace(spark, args.output), args.separator
        ).show()
    else:
        csv_kwargs = {
            name: getattr(args, name)
            for name in ("label", "positive", "key", "ignore", "separator")
        }
        study_csv(
            args.files,
            Workspace(spark, args.output),
            **csv_kwargs,
            **_get_settings_kwargs(args),
        ).show()
