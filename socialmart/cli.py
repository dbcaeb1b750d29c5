"""Command-line interface: `python -m socialmart <job> <input_dir> [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import types
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import chain
from typing import Any, get_args, get_origin

from socialmart.catalog import JOB_GROUPS, Job
from socialmart.session import build_session

JobGroups = Mapping[str, Sequence[Job]]

_MAX_DISPLAY_ROWS = 50

# Help text for shared options. Job-specific options are documented in the job's description.
_SHARED_OPTIONS = {
    "output_dir": "where the job keeps its tables; without it, this is a trial run",
    "state_dir": "where the ingest state is kept; default: the folder 'state' of the output",
    "first_day": "the first day of the calendar; default: %(default)s",
    "last_day": "the last day of the calendar; default: %(default)s",
    "files_per_batch": "the most files per table in one micro-batch; default: %(default)s",
    "poll_seconds": "keep running and look for new files this often",
}


def main(argv: Sequence[str] | None = None, subjects: JobGroups = JOB_GROUPS) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(subjects).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("socialmart").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def build_parser(subjects: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in `subjects`."""
    parser = argparse.ArgumentParser(
        prog="socialmart",
        description="Competitor analytics on brands' social-media posts and comments.",
        epilog="\n\n".join(
            f"{subject}:\n"
            + "\n".join(f"  {job.__name__}\n      {summary(job)}" for job in jobs)
            for subject, jobs in subjects.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="job", help="see below")
    for job in chain.from_iterable(subjects.values()):
        subparser = subparsers.add_parser(job.__name__, description=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        subparser.add_argument(
            "--result", help="a new folder to store the result in, as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    default_help = None if parameter.default is None else "default: %(default)s"
    kwargs = {
        "default": parameter.default,
        "help": _SHARED_OPTIONS.get(parameter.name, default_help),
    }
    if get_origin(param_type) is Sequence:
        return {**kwargs, "nargs": "+"}
    return {
        **kwargs,
        "type": {datetime: _utc_time, date: date.fromisoformat}.get(
            param_type, param_type
        ),
    }


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
