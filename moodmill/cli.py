"""Command-line interface. Run ``python -m moodmill``, or pass ``moodmill/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from importlib import import_module
from types import ModuleType

import yaml
from pyspark.sql import DataFrame, SparkSession

from moodmill import plans, workflow
from moodmill.functions.examples import SPLITS
from moodmill.operators.run_configs import RUN_MODES
from moodmill.settings import Settings

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs from every ``plans`` subpackage, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return get_module_jobs(
        *(
            import_module(f"{plans.__name__}.{subpackage}.jobs")
            for subpackage in subpackages
        )
    )


def get_module_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_job_cli(program: str, jobs: Jobs) -> None:
    """Run a standalone CLI that executes one of ``jobs``."""
    parser = argparse.ArgumentParser(
        prog=program, description=f"Run one of the jobs {', '.join(jobs)}."
    )
    _add_job_options(parser, jobs)
    options = parser.parse_args()
    options.action(options)


def parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict:
    """Parse ``key=value`` pairs with YAML values. A mapping overrides individual fields of a dataclass default."""
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for key, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if key not in parameters:
            raise SystemExit(f"{job.__name__} has no argument {key!r}")
        value, default = yaml.safe_load(raw_value), parameters[key].default
        if is_dataclass(default):
            value = replace(
                default,
                **{
                    name: type(getattr(default, name))(item)
                    for name, item in value.items()
                },
            )
        kwargs[key] = float(value) if isinstance(default, float) else value
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodmill", description="Text classification over topics, on Spark."
    )
    parser.add_argument(
        "--quiet", "-q", action="store_true", help="log no losses, metrics or paths"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    publish = commands.add_parser("publish", help="publish splits as mini-batches")
    publish.add_argument(
        "--config", "-c", required=True, help="a YAML file of settings"
    )
    publish.add_argument("--split", required=True, nargs="+", choices=SPLITS)
    publish.add_argument(
        "--label",
        default="",
        help="names the publication, so that a retry adds nothing",
    )
    publish.set_defaults(action=_publish)

    run = commands.add_parser(
        "run", help="train on the train topics, or test the saved model"
    )
    run.add_argument("--config", "-c", required=True, help="a YAML file of settings")
    run.add_argument("--mode", required=True, choices=RUN_MODES)
    run.add_argument("--save-dir", help="overrides the configured save_dir")
    run.add_argument("--datasets", nargs="+", help="overrides the configured datasets")
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep training until stopped, say every '5 seconds'",
    )
    run.set_defaults(action=_run)

    _add_job_options(
        commands.add_parser("job", help="run one job on a folder of tables"),
        discover_jobs(),
    )
    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, jobs: Jobs) -> None:
    parser.add_argument(
        "name", choices=sorted(jobs), metavar="name", help="the job to run"
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an argument of the job",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.set_defaults(action=_job, jobs=jobs)


def _session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _publish(options: argparse.Namespace) -> None:
    settings = Settings.from_yaml(options.config)
    workflow.publish(_session(), settings, *options.split, label=options.label)


def _run(options: argparse.Namespace) -> None:
    settings = Settings.from_yaml(options.config)
    overrides = {
        name: value
        for name in ("datasets", "save_dir")
        if (value := getattr(options, name))
    }
    settings = replace(settings, **overrides)
    if options.every:
        if options.mode != "train":
            raise SystemExit("--every needs --mode train")
        workflow.start_training(_session(), settings, options.every).awaitTermination()
        return
    try:
        result = workflow.run(_session(), settings, options.mode)
    except workflow.NothingToLearn as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, workflow.Evaluation):
        result.metrics.orderBy("topic").show(truncate=False)


def _job(options: argparse.Namespace) -> None:
    job = options.jobs[options.name]
    kwargs = parse_job_arguments(job, options.set)
    result_df = job(_session(), options.data_dir, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
