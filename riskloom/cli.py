"""Command-line interface with one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scores import DEFAULT_CUTOFF, PREDICTION
from riskloom.models.risk_model import RiskModel
from riskloom.models.search import FAMILY_SEARCHES
from riskloom.models.settings import FAMILIES, SUBSAMPLED, Settings
from riskloom.operators.bounded import create_small_dataframe
from riskloom.plans import (
    datasets,
    features,
    maintenance,
    retraining,
    scoring,
    selection,
    wide_parts,
)
from riskloom.plans.staging import StagedBuild
from riskloom.plans.training import Experiment
from riskloom.schema import CREDIT, FILE_NAME, LABEL, HistorySpec
from riskloom.session import build_session
from riskloom.sources.parquet import FileRange
from riskloom.streaming.feeds import Feed, await_all
from riskloom.streaming.histories import stream_scores

Job = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_ARGUMENTS = {
    "histories": "Parquet file or folder of loan histories",
    "applicants": "Parquet file or folder of the histories to score",
    "labels": "id and flag, as Parquet or as *.csv",
    "matrix": "wide feature matrix, as Parquet or as *.csv",
    "updates": "Parquet feed of corrected and new loans",
    "lines": "Parquet feed of raw label lines",
    "parts": "folder of wide count and share files",
    "model": "folder of a saved model",
    "output": "folder to publish the result in",
    "quarantine": "folder for rejected rows",
}

_OPTIONS = {
    "--prefix": {"help": "read only the history files whose names start with this"},
    "--offset": {
        "type": int,
        "default": 0,
        "help": "skip this many of the files, in the order of their names",
    },
    "--count": {"type": int, "help": "read at most this many of the files"},
    "--count-prefix": {
        "default": wide_parts.COUNT_FILES.prefix,
        "help": "how the names of count files start",
    },
    "--share-prefix": {
        "default": wide_parts.SHARE_FILES.prefix,
        "help": "how the names of share files start",
    },
    "--columns": {
        "nargs": "+",
        "metavar": "FEATURE_VALUE",
        "help": "keep only these cells",
    },
    "--labels": {"help": "id and outcome to join, as Parquet or as *.csv"},
    "--label-name": {"default": LABEL, "help": "the name of the outcome column"},
    "--positive-weight": {
        "type": float,
        "help": "a factor on the weight of rows with outcome 1",
    },
    "--partitions": {
        "type": int,
        "help": "the fewest tasks that share a fit; large matrices get a multiple",
    },
    "--family": {"choices": list(FAMILIES), "default": SUBSAMPLED.family},
    "--max-trees": {"type": int, "help": "lower the tree budget"},
    "--cutoff": {
        "type": float,
        "default": DEFAULT_CUTOFF,
        "help": "predict a default above this probability",
    },
    "--candidates": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "saved models whose settings compete",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}

_FILE_RANGE_OPTIONS = ("--prefix", "--offset", "--count")
_TRAINING_OPTIONS = ("--label-name", "--max-trees", "--positive-weight", "--partitions")

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments
        return job

    return register


@_register_command("validate", "histories", "output", *_FILE_RANGE_OPTIONS)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split incoming loans into accepted and quarantined rows."""
    return maintenance.validate_histories(
        spark, args.histories, args.output, files=_get_file_range(args)
    ).sort(FILE_NAME)


@_register_command("merge-updates", "histories", "updates", "output", "quarantine")
def _merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrected and new loans into the histories."""
    maintenance.merge_history_updates(
        spark, args.histories, args.updates, args.output, args.quarantine
    )


@_register_command(
    "build-matrix",
    "histories",
    "labels",
    "output",
    *_FILE_RANGE_OPTIONS,
    "--label-name",
)
def _build_matrix(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled feature matrix as Parquet."""
    features.build_training_matrix(
        spark,
        args.histories,
        args.labels,
        args.output,
        _build_history_spec(args),
        _get_file_range(args),
    )


@_register_command(
    "export-csv", "histories", "labels", "output", *_FILE_RANGE_OPTIONS, "--label-name"
)
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage the profiles, resuming an interrupted build, and export the labelled matrix as CSV."""
    build = StagedBuild(
        spark,
        args.histories,
        f"{args.output}/staging",
        _build_history_spec(args),
        _get_file_range(args),
    )
    build.export_csv(f"{args.output}/matrix.csv", args.labels)


@_register_command("export-unlabelled", "applicants", "output", *_FILE_RANGE_OPTIONS)
def _export_unlabelled(spark: SparkSession, args: Namespace) -> None:
    """Stage the profiles of unlabelled histories and export their matrix as CSV."""
    build = StagedBuild(
        spark, args.applicants, f"{args.output}/staging", files=_get_file_range(args)
    )
    build.export_csv(f"{args.output}/matrix.csv")


@_register_command("export-parts", "histories", "output", *_FILE_RANGE_OPTIONS)
def _export_parts(spark: SparkSession, args: Namespace) -> None:
    """Write pairs of wide count and share files, each with only its own columns."""
    wide_parts.export_parts(
        spark, args.histories, args.output, files=_get_file_range(args)
    )


@_register_command(
    "assemble-parts",
    *("parts", "output", "--count-prefix", "--share-prefix", "--offset", "--count"),
    *("--columns", "--labels", "--label-name"),
)
def _assemble_parts(spark: SparkSession, args: Namespace) -> None:
    """Join wide count and share files into one matrix, as CSV if the output is named *.csv."""
    file_ranges = (
        FileRange(prefix, args.offset, args.count)
        for prefix in (args.count_prefix, args.share_prefix)
    )
    wide_parts.assemble_parts(
        spark,
        args.parts,
        *file_ranges,
        args.output,
        args.labels,
        _build_history_spec(args),
        args.columns,
    )


@_register_command("split", "matrix", "output", "--label-name")
def _split(spark: SparkSession, args: Namespace) -> None:
    """Write a matrix's training and test sets."""
    datasets.split_saved_matrix(
        spark, args.matrix, args.output, _build_history_spec(args)
    )


@_register_command(
    "train",
    "histories",
    "labels",
    "output",
    *_FILE_RANGE_OPTIONS,
    "--family",
    *_TRAINING_OPTIONS,
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one model family and evaluate it on the test set."""
    settings = _apply_overrides(FAMILIES[args.family], args)
    return (
        _build_experiment(spark, args)
        .train(settings, args.output)
        .select("n_trees", "test_auc")
        .distinct()
    )


@_register_command(
    "compare", "histories", "labels", "output", *_FILE_RANGE_OPTIONS, *_TRAINING_OPTIONS
)
def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, cross-validate, test and save all three model families."""
    searches = [
        replace(
            search,
            candidates=tuple(
                _apply_overrides(settings, args) for settings in search.candidates
            ),
        )
        for search in FAMILY_SEARCHES
    ]
    return (
        _build_experiment(spark, args)
        .compare_families(args.output, searches)
        .drop("settings")
    )


@_register_command("select", "matrix", "model", "--candidates", *_TRAINING_OPTIONS)
def _select_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate candidates on a matrix, then refit and save the best."""
    saved_settings = [
        RiskModel.load(spark, path).booster.settings for path in args.candidates or ()
    ]
    candidates = [
        _apply_overrides(settings, args)
        for settings in saved_settings or FAMILIES.values()
    ]
    result = selection.select_and_fit(
        spark, args.matrix, args.model, candidates, spec=_build_history_spec(args)
    )
    rows = (
        (trial.settings.family, trial.mean_score, trial is result.best)
        for trial in result.trials
    )
    return create_small_dataframe(
        spark, rows, "family string, mean_auc double, is_best boolean"
    )


@_register_command(
    "first-model", "histories", "labels", "model", "--family", *_TRAINING_OPTIONS
)
def _train_initial_model(spark: SparkSession, args: Namespace) -> None:
    """Fit the initial serving model, holding out the borrowers used to evaluate it during retraining."""
    settings = _apply_overrides(FAMILIES[args.family], args)
    retraining.fit_serving_model(
        spark,
        args.histories,
        args.labels,
        args.model,
        settings,
        _build_history_spec(args),
    )


@_register_command(
    "retrain", "histories", "labels", "updates", "lines", "model", "output"
)
def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the loan and label feeds, retrain, and promote the new model if it beats the serving model."""
    paths = (
        args.histories,
        args.labels,
        args.updates,
        args.lines,
        args.model,
        args.output,
    )
    return (
        retraining.retrain_and_promote(spark, *paths)
        .select("auc_old", "auc_new", "promoted")
        .distinct()
    )


@_register_command(
    "score", "applicants", "model", "output", *_FILE_RANGE_OPTIONS, "--cutoff"
)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score raw histories with a saved model."""
    scored = scoring.score_applicants(
        spark,
        args.applicants,
        args.model,
        args.output,
        _get_file_range(args),
        args.cutoff,
    )
    return scored.rows.groupBy(PREDICTION).count().orderBy("count", ascending=False)


@_register_command("follow-scores", "applicants", "model", "output", "--interval")
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Update scores as history files arrive in a folder."""
    await_all(
        stream_scores(
            spark, Feed(args.applicants, args.interval), args.model, args.output
        )
    )


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit scoring from loan histories on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(
                argument,
                **(_OPTIONS.get(argument) or {"help": _PATH_ARGUMENTS[argument]}),
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    summary = args.job(build_session(f"riskloom {args.command}"), args)
    if summary is not None:
        summary.show(100, truncate=False)


def _get_file_range(args: Namespace) -> FileRange | None:
    reads_all_files = (args.prefix, args.offset, args.count) == (None, 0, None)
    return (
        None
        if reads_all_files
        else FileRange(args.prefix or "", args.offset, args.count)
    )


def _build_history_spec(args: Namespace) -> HistorySpec:
    return replace(CREDIT, label=args.label_name)


def _apply_overrides(settings: Settings, args: Namespace) -> Settings:
    options = {"positive_weight": args.positive_weight, "partitions": args.partitions}
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(settings.within_budget(args.max_trees), **overrides)


def _build_experiment(spark: SparkSession, args: Namespace) -> Experiment:
    return Experiment(
        spark,
        args.histories,
        args.labels,
        _build_history_spec(args),
        _get_file_range(args),
    )
