"""Run any job from the command line. A job's keyword arguments are its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from cartwheel.catalog import JOBS, Job, summary
from cartwheel.session import build_session
from cartwheel.sources.tables import ShardRange

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    ShardRange: ShardRange.parse,
}

# By default, Spark truncates timestamps to milliseconds and trims whitespace from CSV values on write.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {"header": True, **_TIMESTAMP_OPTIONS, **_CSV_TEXT_OPTIONS},
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it, a preview is printed",
        )
        subparser.add_argument(
            "--format", choices=_WRITE_OPTIONS, default="parquet", help="of the output"
        )
        hints = get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                default=default,
                help=f"default: {_format_default(default)}",
                **_argument_options(hints[option]),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named in the arguments, then write or preview its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    file_format = options.pop("format")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.save(output_path, file_format, **_WRITE_OPTIONS[file_format])
    else:
        result_df.show()


def _argument_options(hint: object) -> dict:
    if isinstance(hint, UnionType):
        return _argument_options(get_args(hint)[0])
    if get_origin(hint) is tuple:
        return {"nargs": "*", **_argument_options(get_args(hint)[0])}
    return {"type": _PARSERS.get(hint, hint)}


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if type(default) is tuple else str(default)
