"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from wardstar.errors import WardstarError
from wardstar.jobs import Job, find_jobs
from wardstar.session import build_session
from wardstar.sources.scratch import temporary_scratch
from wardstar.sources.tables import write_parquet

log = logging.getLogger(__name__)

# argparse settings by parameter type. All other types are parsed as strings.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the hospital data jobs."""
    parser = argparse.ArgumentParser(
        prog="wardstar", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.add_argument(
        "--result",
        help="store the result at this path instead of showing its first rows",
    )
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        # Scratch data is deleted on exit, so jobs that write tables need an explicit output directory.
        required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            **_OPTION_TYPES.get(parameter.annotation, {}),
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a `WardstarError` such as bad input or config."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            result_df = job(spark, **options)
            if result_df is not None and result_path:
                write_parquet(result_df, result_path)
            elif result_df is not None:
                result_df.show(truncate=60)
    except WardstarError as error:
        log.error("%s stopped: %s", job.__name__, error)
        return 1
    return 0
