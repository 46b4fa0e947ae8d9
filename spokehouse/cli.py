"""Run any job from the command line: ``python -m spokehouse JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from spokehouse.plans.catalog import get_all_jobs
from spokehouse.session import get_session

# Maps the type annotation of a job parameter to its add_argument() options.
_ARGPARSE_KWARGS_BY_TYPE = {
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "*"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Bike-share trip analytics."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the feeds")
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
        subparser.add_argument(
            "--master", help="Spark master, if not given by spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then either preview its result or write it to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    output_dir = options.pop("save")
    logging.basicConfig()
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    result_df = job(get_session(master), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(30, truncate=False)
