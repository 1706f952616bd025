"""Command-line interface: ``python -m wagelens <job> --<location> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from wagelens.plans import (
    charts,
    collect,
    end_to_end,
    exchange,
    history,
    incremental,
    modelling,
    preprocess,
    refresh,
)
from wagelens.session import build_session
from wagelens.streaming import commands

JOBS: dict[str, Callable] = {
    "validate": collect.validate,
    "validate-items": collect.validate_items,
    "import-dictionary": collect.import_dictionary,
    "grow-dictionary": collect.grow_dictionary,
    "resume": collect.resume,
    "ingest": collect.ingest,
    "retag": collect.retag,
    "export-list": exchange.export_list,
    "import-list": exchange.import_list,
    "preprocess": preprocess.preprocess,
    "preprocess-files": preprocess.preprocess_files,
    "export-wide": preprocess.export_wide,
    "merge-postings": incremental.merge_postings,
    "compact-postings": incremental.compact_postings,
    "snapshot-postings": incremental.snapshot_postings,
    "upsert-listings": incremental.upsert_listings,
    "compact-listings": incremental.compact_listings,
    "track-adverts": history.track_adverts,
    "train": modelling.train,
    "tune-forest": modelling.tune_forest,
    "train-per-field": modelling.train_per_field,
    "refresh": refresh.refresh,
    "compare": modelling.compare,
    "score": modelling.score,
    "score-exports": modelling.score_exports,
    "estimate-ranges": modelling.estimate_ranges,
    "explain-estimates": modelling.explain_estimates,
    "explain": modelling.explain,
    "charts": charts.chart_tables,
    "run-all": end_to_end.run_all,
    "stream-ingest": commands.ingest,
    "stream-completion": commands.search_completion,
    "stream-dedupe": commands.dedupe,
    "stream-coverage": commands.daily_coverage,
    "stream-demand": commands.skill_demand,
    "stream-spells": commands.listing_spells,
    "stream-score": commands.score,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its string and boolean parameters as options."""
    parser = argparse.ArgumentParser(
        prog="wagelens", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = f"--{parameter.name}"
            if parameter.annotation is bool:
                subparser.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif parameter.annotation in (str, str | None):
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and log its reports."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wagelens").setLevel(logging.INFO)
    JOBS[options.pop("job")](build_session(), **options)
