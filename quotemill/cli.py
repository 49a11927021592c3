"""Run a job from the command line. Each job parameter is exposed as an option.

The run time and "today" default to the current UTC time and date.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from quotemill.jobs import get_all_jobs
from quotemill.plans import defaults
from quotemill.session import build_session

# Option parsers by parameter type. Lists and mappings are passed as JSON.
_READERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder of the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_READERS.get(parameter.annotation, json.loads),
            default=_get_parameter_default(parameter),
            help="default: %(default)s",
        )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or else print these"
    )


def _get_parameter_default(parameter: inspect.Parameter):
    """Return the CLI default. An optional ``run_at`` stays None, as the job may resume a run."""
    if parameter.name == "run_at":
        return defaults.now() if parameter.annotation is datetime else None
    return defaults.now().date() if parameter.name == "today" else parameter.default
