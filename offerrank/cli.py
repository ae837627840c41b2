"""Command-line interface for running the full pipeline, post-processing its output, or running a single job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerrank.operators.classifiers import BOOSTING, BOOSTING_PRESETS, FOREST, LOGISTIC
from offerrank.operators.thresholds import DEFAULT_THRESHOLD
from offerrank.plans import (
    after_run,
    campaign,
    evaluation,
    features,
    full_run,
    monitoring,
    profiles,
    quality,
    retraining,
    scoring,
    training,
    uploads,
)
from offerrank.session import get_session
from offerrank.sources.csv_files import read_customer_file, read_raw_bundle
from offerrank.sources.scratch import temporary_scratch_tables, write_parquet
from offerrank.sources.tables import read_bundle
from offerrank.streaming import customers, outcomes

_MODEL_MODULES = (
    full_run,
    quality,
    profiles,
    features,
    training,
    evaluation,
    scoring,
    after_run,
    retraining,
)
_CAMPAIGN_MODULES = (campaign, monitoring, uploads, customers, outcomes)
_FILTER_ARG_TYPES = {
    "genders": str,
    "vehicle_damages": str,
    "deciles": int,
    "age_groups": str,
}
_CANDIDATES = {"logistic": LOGISTIC, "forest": FOREST, "boosting": BOOSTING}
_MODELS = _CANDIDATES | {preset.name: preset for preset in BOOSTING_PRESETS}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: func
        for module in (*_MODEL_MODULES, *_CAMPAIGN_MODULES)
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not func.__name__.startswith("_")
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    bundle = (
        read_raw_bundle(spark, options.data)
        if options.format == "csv"
        else read_bundle(spark, options.data)
    )
    full_run.run(
        bundle, options.output, tuple(_MODELS[name] for name in options.models)
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    is_csv = options.format == "csv"
    customers_df = (
        read_customer_file(spark, options.customers)
        if is_csv
        else spark.read.parquet(options.customers)
    )
    scoring.score_customers(options.scorer, customers_df, options.output)


def _campaign(spark: SparkSession, options: argparse.Namespace) -> None:
    filters = {
        name: values
        for name in _FILTER_ARG_TYPES
        if (values := getattr(options, name)) is not None
    }
    after_run.export_call_lists(
        spark, options.run, options.audiences, **filters
    ).groupBy("audience_name").count().show()


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> None:
    after_run.diagnose_run(spark, options.run, options.threshold)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    output_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, options.data, **output_kwargs, **dict(options.set))
    write_parquet(result_df, f"{options.output}/results/{options.name}").show()


def _job_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as a model name (``candidate`` only), then JSON, then plain text."""
    name, value = text.split("=", 1)
    if name == "candidate" and value in _MODELS:
        return name, _MODELS[value]
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="audit, compare models, refit the winner, score and export"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the three raw tables"
    )
    run_parser.add_argument(
        "--models",
        nargs="+",
        choices=_MODELS,
        default=list(_CANDIDATES),
        help="the models to compare",
    )
    run_parser.set_defaults(command=_run)

    score_parser = subparsers.add_parser(
        "score", help="rank a table of raw customers with a saved scorer"
    )
    score_parser.add_argument(
        "--scorer", required=True, help="folder of the saved scorer"
    )
    score_parser.add_argument(
        "--customers", required=True, help="file or folder of the customers"
    )
    score_parser.set_defaults(command=_score)

    campaign_parser = subparsers.add_parser(
        "campaign", help="export ranked call lists from a run's folder"
    )
    campaign_parser.add_argument(
        "--audiences",
        help="folder of the saved audience_filters; else the lists below describe one",
    )
    for name, arg_type in _FILTER_ARG_TYPES.items():
        campaign_parser.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="*",
            type=arg_type,
            help="the values to allow",
        )
    campaign_parser.set_defaults(command=_campaign)

    diagnose_parser = subparsers.add_parser(
        "diagnose", help="publish curves and threshold metrics from a run's folder"
    )
    diagnose_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="score that predicts a response",
    )
    diagnose_parser.set_defaults(command=_diagnose)

    job_list = "\n".join(
        f"  {name:<29}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    job_parser = subparsers.add_parser(
        "job",
        help="run one job",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--data",
        required=True,
        help="folder of the Parquet tables, or of a run for reports on its scores",
    )
    job_parser.add_argument(
        "--set",
        nargs="+",
        type=_job_parameter,
        default=[],
        metavar="NAME=VALUE",
        help="the job's other parameters",
    )
    job_parser.set_defaults(command=_job)

    for subparser in (campaign_parser, diagnose_parser):
        subparser.add_argument(
            "--run", required=True, help="output folder of a finished run"
        )
    for subparser in (run_parser, score_parser):
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="format of the input",
        )
    for subparser in (run_parser, score_parser, job_parser):
        subparser.add_argument("--output", required=True, help="folder for the results")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = get_session()
    with temporary_scratch_tables(spark):
        options.command(spark, options)
