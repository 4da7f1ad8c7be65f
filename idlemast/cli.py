"""Command-line interface: ``python -m idlemast <job> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args

from idlemast import catalog
from idlemast.plans.history.published import compare_reports
from idlemast.rules import LeasePick, Rules
from idlemast.schemas import MissingColumnsError
from idlemast.session import build_session

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Each job exposes only the options that match a parameter in its function signature.
_JOB_OPTIONS = {
    "output_dir": {
        "metavar": "FOLDER",
        "help": "where the job writes; give the same folder again to rerun or resume",
    },
    "as_of": {**_DATE_ARG_KWARGS, "help": "the day of the exports"},
    "export_day": {
        **_DATE_ARG_KWARGS,
        "help": "the day of the lease export that the feed continues",
    },
    "older": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "the day of the earlier report",
    },
    "newer": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "the day of the later report",
    },
    "fallback_day": {
        **_DATE_ARG_KWARGS,
        "help": "the day whose exports stand in for missing ones",
    },
    "since": {**_DATE_ARG_KWARGS, "help": "the first month of the history"},
    "learn_before": {
        **_DATE_ARG_KWARGS,
        "help": "learn from the deals closed before this day",
    },
    "redo": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "help": "finished days to compute again",
    },
    "infer_dates": {
        "action": "store_true",
        "help": "read each file's dates in its own convention",
    },
    "horizon_months": {
        "type": int,
        "metavar": "N",
        "help": "how far ahead cash flows are counted",
    },
    "marketing_cost": {
        "type": float,
        "metavar": "AMOUNT",
        "help": "the one-off cost of marketing a tower",
    },
    "budget": {
        "type": float,
        "metavar": "AMOUNT",
        "help": "the money available for new removals",
    },
    "tolerance": {
        "type": float,
        "metavar": "SHARE",
        "help": "the change between two exports that raises an alert",
    },
    "seed": {"type": int, "help": "the seed of the random choices"},
}
_RULE_OPTIONS = {
    "lookback_months": {
        "type": int,
        "metavar": "N",
        "help": "how long a start or a notice counts as recent",
    },
    "lease_pick": {
        "choices": get_args(LeasePick),
        "help": "the ended lease from which a vacancy is counted",
    },
    "radius_miles": {
        "type": float,
        "metavar": "MILES",
        "help": "how far away a structure counts as nearby",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show its first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save", None)
    if overrides := {
        name: options.pop(name) for name in _RULE_OPTIONS if name in options
    }:
        try:
            options["rules"] = Rules(**overrides)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("idlemast").setLevel(logging.INFO)
    try:
        result = job(build_session(), data_dir, **options)
    except (MissingColumnsError, FileNotFoundError) as error:
        parser.exit(1, f"idlemast: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "idlemast", description="Find, explain and act on vacant telecom towers."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(
        {**catalog.jobs(), "compare_reports": compare_reports}.items()
    ):
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the tables, or the landing area"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        parameters = inspect.signature(job).parameters
        job_options = {
            option: kwargs
            for option, kwargs in _JOB_OPTIONS.items()
            if option in parameters
        }
        for option, kwargs in (
            job_options | _RULE_OPTIONS if "rules" in parameters else job_options
        ).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser
