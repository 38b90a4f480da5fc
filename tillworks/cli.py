"""Command-line interface: ``python -m tillworks JOB SOURCE [--target FOLDER] [options]``.

Each job is a subcommand whose options are the keyword arguments of its function. The ``sql`` subcommand runs
an ad hoc SQL statement, and ``tables``, ``superseded`` and ``compact`` are warehouse maintenance commands.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tillworks.feed.deliveries import harmonize_deliveries
from tillworks.jobs import JOBS
from tillworks.plans.loads import LoadError
from tillworks.products.ledger import product_sales
from tillworks.quality.validation import format_validation, warehouse_validation_report
from tillworks.reports.views import run_statement
from tillworks.session import build_session
from tillworks.sources import upkeep
from tillworks.streaming.runner import Pace

_COMMANDS = JOBS | {
    "harmonize_deliveries": harmonize_deliveries,
    "product_sales": product_sales,
    "sql": run_statement,
    "tables": upkeep.table_folders,
    "superseded": upkeep.superseded_folders,
    "compact": upkeep.compact_tables,
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = _COMMANDS
) -> None:
    """Run a job, then print its first rows or save the full result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    num_rows = options.pop("show")
    output_path = options.pop("save_as")
    as_csv = options.pop("csv")
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    try:
        result_df = job(build_session(f"tillworks {job.__name__}"), **options)
    except (FileNotFoundError, LoadError) as error:
        raise SystemExit(f"tillworks: {error}") from error
    if output_path and as_csv:
        result_df.write.csv(output_path, **_CSV_OPTIONS)
    elif output_path:
        result_df.write.parquet(output_path)
    elif job is warehouse_validation_report:
        print(format_validation(result_df.first()))
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail invoice analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder to read")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save-as",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="with --save-as: write CSV files instead"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _session, _source, *parameters = inspect.signature(job).parameters.items()
    for name, parameter in parameters:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "target":
            parser.add_argument(
                flag,
                metavar="FOLDER",
                help="warehouse to write to (default: a new trial copy)",
            )
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, type=parameter.annotation)
        elif isinstance(default, Pace):
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag,
                type=_get_argument_converter(default),
                default=default,
                help="default: %(default)s",
            )


def _get_argument_converter(default: object) -> Callable[[str], object]:
    if isinstance(default, date):
        return type(default).fromisoformat
    return json.loads if isinstance(default, Mapping) else type(default)
