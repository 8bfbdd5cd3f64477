"""Run a job by name: ``python -m riskprep JOB --data-dir TABLES --output-dir OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from riskprep.plans import (
    cohort,
    evaluation,
    experiments,
    exploration,
    ingestion,
    preparation,
    scoring,
    serving,
    source,
    training,
)
from riskprep.plans.training import RunSettings
from riskprep.schema import TableSpec
from riskprep.session import build_session
from riskprep.sources.workspace import Workspace
from riskprep.streaming import bedside, intake
from riskprep.streaming.runner import Pace

_BATCH_MODULES = (
    source,
    cohort,
    ingestion,
    exploration,
    preparation,
    training,
    experiments,
    evaluation,
    serving,
    scoring,
)
_STREAM_MODULES = (intake, bedside)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    name = args.pop("job")
    data_dir = args.pop("data_dir")
    output_dir = args.pop("output_dir")
    job = discover_jobs()[name]
    options = {option: value for option, value in args.items() if value is not None}
    job_params = inspect.signature(job).parameters
    if unsupported_options := sorted(set(options) - set(job_params)):
        parser.error(f"{name} takes no {', '.join(unsupported_options)}")

    spark = build_session(f"riskprep {name}")
    workspace = Workspace.open(spark, output_dir)
    if "output_dir" in job_params:
        result_df = job(spark, data_dir, workspace.root, **options)
    else:
        result_df = workspace.write(name, job(spark, data_dir, **options))
    result_df.show()
    print(f"Outputs are in {workspace.root}")


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="riskprep",
        description="Run one job and show the first rows of its result.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output-dir",
        help="the folder to write to; by default a new one in spark.checkpoint.dir",
    )
    parser.add_argument("--run-id", help="the name of the run to start or resume")
    parser.add_argument(
        "--registry-dir",
        help="the output folder of a promotion, to score with its live model",
    )
    parser.add_argument("--delivery-id", type=int, help="the one delivery to transform")
    parser.add_argument(
        "--export",
        help="a file or folder of JSON lines in the data folder, to train from",
    )
    parser.add_argument("--table", help="the table in the data folder to train on")
    parser.add_argument(
        "--spec",
        type=_make_json_loader(TableSpec),
        metavar="FILE",
        help="JSON with the columns' roles",
    )
    parser.add_argument(
        "--settings",
        type=_make_json_loader(RunSettings),
        metavar="FILE",
        help="JSON with a run's settings",
    )
    parser.add_argument(
        "--test-share", type=float, help="the share of the rows to hold out for testing"
    )
    parser.add_argument(
        "--min-accuracy",
        type=float,
        help="the train accuracy below which no model is saved",
    )
    parser.add_argument(
        "--min-f1-gain",
        type=float,
        help="by how much a challenger's F1 must beat the champion's",
    )
    parser.add_argument(
        "--upgrade-model",
        action="store_true",
        default=None,
        help="switch a resumed stream to the model now live",
    )
    parser.add_argument(
        "--every",
        dest="pace",
        type=lambda interval: Pace(interval=interval),
        metavar="INTERVAL",
        help="keep a stream running, looking for new files this often, such as '1 minute'",
    )
    return parser


def _make_json_loader(config_cls: type) -> Callable[[str], object]:
    return lambda path: config_cls(**json.loads(Path(path).read_text()))
