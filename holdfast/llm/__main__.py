"""Run a corpus job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from holdfast.llm.jobs import JOBS
from holdfast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(
        f"  {name:<23}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "holdfast.llm", description=__doc__, epilog=job_help, formatter_class=formatter
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--result", help="new folder for the returned rows, which are otherwise shown"
    )
    args = parser.parse_args(argv)

    result_df = JOBS[args.job](build_session(), args.data)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
