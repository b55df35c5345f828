"""Command-line interface to list and run jobs, and to inspect and promote model versions."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from tastemill.plans import (
    content,
    evaluation,
    factors,
    ingest,
    monitoring,
    serving,
    text,
    training,
)
from tastemill.session import get_or_create_session
from tastemill.settings import DEFAULTS, Settings, SettingsError, load_settings
from tastemill.sources.inputs import BadInput
from tastemill.sources.registry import ModelRegistry, ModelUnavailable
from tastemill.streaming import jobs as streams


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Collect the public functions defined in ``modules`` as jobs, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest, text, training, factors, content, serving, evaluation, monitoring, streams
)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Callable] = JOBS) -> int:
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SettingsError, BadInput, ModelUnavailable, FileNotFoundError) as error:
        print(f"tastemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config", help="TOML file with storage locations and model settings"
    )
    common_parser.add_argument(
        "--output", help="folder for datasets and models; overrides output_dir"
    )

    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    parser.set_defaults(known=jobs)
    subparsers = parser.add_subparsers(required=True)

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    jobs_parser.set_defaults(command=_describe_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run jobs, one after the other"
    )
    run_parser.add_argument("jobs", nargs="+", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", help="folder of the input tables; overrides data_dir"
    )
    run_parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N rows of each result"
    )
    run_parser.set_defaults(command=_run)

    versions_parser = subparsers.add_parser(
        "versions", parents=[common_parser], help="list a model's versions"
    )
    versions_parser.add_argument("model")
    versions_parser.set_defaults(command=_list_versions)

    promote_parser = subparsers.add_parser(
        "promote", parents=[common_parser], help="put a version into service"
    )
    promote_parser.add_argument("model")
    promote_parser.add_argument("version", nargs="?", help="the newest if left out")
    promote_parser.add_argument("--stage", help="the configured stage if left out")
    promote_parser.set_defaults(command=_promote)
    return parser


def _describe_jobs(options: argparse.Namespace) -> None:
    if options.job:
        print(inspect.getdoc(options.known[options.job]).replace("``", ""))
        return
    width = max(map(len, options.known))
    for name, job in options.known.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    if not (data_dir := options.data or settings.data_dir):
        raise SettingsError("name the input folder with --data or data_dir")
    spark = get_or_create_session(f"tastemill {' '.join(options.jobs)}")
    for name in options.jobs:
        result = options.known[name](spark, data_dir, settings)
        if options.show:
            result.show(options.show)


def _list_versions(options: argparse.Namespace) -> None:
    registry = ModelRegistry.under(
        get_or_create_session("tastemill"), _load_settings(options).output_dir
    )
    version_by_stage = {
        stage: version.name for stage, version in registry.stages(options.model).items()
    }
    for version in registry.model(options.model).history():
        stages = sorted(
            stage for stage, name in version_by_stage.items() if name == version.name
        )
        print(json.dumps({"version": version.name, "stages": stages, **version.record}))


def _promote(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    registry = ModelRegistry.under(
        get_or_create_session("tastemill"), settings.output_dir
    )
    version = registry.version(options.model, options.version)
    stage = options.stage or settings.serving.stage
    registry.promote(options.model, version.name, stage)
    print(f"{stage} now serves {options.model} {version.name}")


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = load_settings(options.config) if options.config else DEFAULTS
    if not (output_dir := options.output or settings.output_dir):
        raise SettingsError("name the output folder with --output or output_dir")
    return replace(settings, output_dir=output_dir)
