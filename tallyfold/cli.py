"""Run a job from the command line: ``tallyfold JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.session import build_session

DOMAINS = ("flights", "loans", "payroll", "revenue", "offers", "streaming", "plans")

# Default display order for ranking jobs. Other results are sorted by all columns, ascending.
DISPLAY_SORT_ORDER = {
    "loans_rollup": "year, quarter, month, level",
    "loans_account_ranking": "position",
    "district_client_count": "position",
    "district_repaid_loans": "count_position",
    "district_loan_share": "amount_share desc",
    "report_route_reliability": "major desc, nb",
    "airport_traffic": "position",
    "route_traffic": "position",
    "airport_importance": "score desc",
    "revenue_share": "share desc",
    "offers_count_by_city": "run_date desc, offers desc",
    "offers_team_cost": "run_date desc, position",
}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all domains, keyed by name."""
    return discover_jobs(
        importlib.import_module(f"tallyfold.{domain}.jobs") for domain in DOMAINS
    )


def _get_option_parameters(target: Job | type) -> list[inspect.Parameter]:
    """Return the keyword-only parameters of a job, or the fields of an options dataclass."""
    parameters = inspect.signature(target).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY or dataclasses.is_dataclass(target)
    ]


def _add_options(parser: argparse.ArgumentParser, target: Job | type) -> None:
    for parameter in _get_option_parameters(target):
        option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(option_type):
            _add_options(parser, option_type)
        elif option_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        else:
            converter = dt.date.fromisoformat if option_type is dt.date else option_type
            parser.add_argument(flag, type=converter, **kwargs)


def _build_kwargs(target: Job | type, args: argparse.Namespace) -> dict[str, object]:
    def get_value(name: str, option_type: type) -> object:
        if dataclasses.is_dataclass(option_type):
            return option_type(**_build_kwargs(option_type, args))
        return getattr(args, name)

    return {
        option.name: get_value(option.name, option.annotation)
        for option in _get_option_parameters(target)
    }


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Run a job on a table folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet table for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        subparser.add_argument(
            "--order-by",
            default=DISPLAY_SORT_ORDER.get(name, ""),
            help='the order of the printed rows, such as "year desc, month"',
        )
        _add_options(subparser, job)
    return parser


def sort_for_display(df: DataFrame, order_by: str) -> DataFrame:
    """Sort by ``order_by``, then by all columns. ``show`` only needs a top-N sort of the result."""
    sort_terms = (term.split() for term in order_by.split(",") if term.strip())
    sort_keys = (
        F.desc_nulls_last(name) if direction == ["desc"] else F.asc_nulls_last(name)
        for name, *direction in sort_terms
    )
    return df.orderBy(*sort_keys, *map(F.asc_nulls_last, df.columns))


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named in ``argv``, then save or print its result."""
    jobs = jobs or get_all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    job = jobs[args.job]
    result = job(build_session(), args.data_dir, **_build_kwargs(job, args))
    if args.save:
        result.write.parquet(args.save)
    else:
        sort_for_display(result, args.order_by).show(args.show, truncate=False)
