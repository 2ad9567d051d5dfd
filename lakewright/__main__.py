"""Command-line interface for listing and running jobs."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from lakewright.plans.catalog import Job, discover_all_jobs
from lakewright.session import build_session
from lakewright.storage.published import publish


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_all_jobs()
    parser = argparse.ArgumentParser(
        prog="lakewright", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="write the result to <output>/result and what the job saves to <output>/saved",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    saves_output = args.output and "output" in inspect.signature(job).parameters
    result = job(
        build_session(args.job),
        args.data_dir,
        **({"output": f"{args.output}/saved"} if saves_output else {}),
    )
    if args.output:
        result = publish(result, f"{args.output}/result")
    result.show()


if __name__ == "__main__":
    main()
