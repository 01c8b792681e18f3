"""Run a query, a job or a stream from the command line."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.sandbox import CommandDetector
from reviewlens.operators.timeline import FILL_RULES
from reviewlens.plans import (
    base_tables,
    cohorts,
    detections,
    followups,
    inference,
    lexicon,
    lineage,
    models,
    outcomes,
    prevalence,
    profiles,
    reports,
    validation,
)
from reviewlens.plans.study import Study
from reviewlens.scope import Scope
from reviewlens.session import build_session
from reviewlens.sources.bundles import publish_bundle
from reviewlens.streaming.comments import (
    CommentTagging,
    DailyCategories,
    PrCounts,
    PrevalenceByAgent,
)
from reviewlens.streaming.detections import DetectorResults
from reviewlens.streaming.job import read_landing_stream
from reviewlens.streaming.timeline import FollowUpCounts, TimelineState
from reviewlens.vocabulary import AGENTS, LABELS, LANGUAGES

_TOPICS = (
    profiles,
    base_tables,
    prevalence,
    inference,
    reports,
    validation,
    lexicon,
    cohorts,
    followups,
    detections,
    outcomes,
    lineage,
    models,
)
_STREAMS = {
    "comment_tagging": CommentTagging,
    "daily_categories": DailyCategories,
    "prevalence_by_agent": PrevalenceByAgent,
    "pr_counts": PrCounts,
    "timeline_state": TimelineState,
    "followup_counts": FollowUpCounts,
    "detector_results": DetectorResults,
}
# Maps each streaming input parameter of a job's ``start`` method to its source table.
_STREAM_INPUTS = {
    "comments": "pr_review_comments",
    "timeline": "pr_timeline",
    "runs": "detector_runs",
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs by name: the public plan functions that return a DataFrame."""
    return {
        name: function
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``reviewlens`` command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0]
            for name, query in discover_queries().items()
        }
        print(
            "".join(f"{name:33}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    if options.command == "run":
        for required_arg, value in _filter_supported_kwargs(
            discover_queries()[options.name], _get_job_inputs(options)
        ).items():
            if not value:
                parser.error(f"{options.name} needs --{required_arg.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewlens").setLevel(logging.INFO)
    scope_args = map(tuple, (options.agents, options.languages, options.labels))
    scope = Scope(
        *scope_args, detections_dir=options.output, fill_rule=options.fill_rule
    )
    runner = _run if options.command == "run" else _stream
    runner(build_session(), scope, options).show(options.show, truncate=60)


def _run(spark: SparkSession, scope: Scope, options: argparse.Namespace) -> DataFrame:
    function = discover_queries()[options.name]
    kwargs = {"scope": scope, "output_dir": options.output, "host": options.host}
    kwargs |= _get_job_inputs(options)
    if limits_param := inspect.signature(function).parameters.get("limits"):
        overrides = {"timeout": options.timeout, "concurrency": options.concurrency}
        kwargs |= {
            "detector": CommandDetector(shlex.split(options.detector)),
            "limits": replace(limits_param.default, **_drop_none_values(overrides)),
            "trial_size": options.trial_size,
            "checkpoint": options.checkpoint,
        }
    result_df = function(
        spark,
        options.input,
        **_filter_supported_kwargs(function, _drop_none_values(kwargs)),
    )
    if options.output:
        result_dir = f"{options.output}/results/{options.name}"
        return publish_bundle({"result": result_df}, result_dir, options.format).read(
            "result"
        )
    return result_df


def _stream(
    spark: SparkSession, scope: Scope, options: argparse.Namespace
) -> DataFrame:
    job = _STREAMS[options.name](
        spark, f"{options.output}/{options.name}", options.interval
    )
    input_streams = {
        name: read_landing_stream(
            spark, f"{options.input}/{table}.parquet", table, options.files
        )
        for name, table in _filter_supported_kwargs(job.start, _STREAM_INPUTS).items()
    }
    context = _filter_supported_kwargs(
        job.start, {"scope": scope, "study": Study(spark, options.input, scope)}
    )
    job.start(**input_streams, **context).awaitTermination()
    return job.result()


def _get_job_inputs(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in ("detector", "detector_folder", "sheet")
    }


def _filter_supported_kwargs(function: Callable, kwargs: dict) -> dict:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _drop_none_values(options: dict) -> dict:
    return {name: value for name, value in options.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")

    run = subparsers.add_parser("run", help="run a query or a job")
    run.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    run.add_argument(
        "input", help="folder of the source tables, or the report job's CSV"
    )
    run.add_argument(
        "--output", help="folder for the result and for a job's other outputs"
    )
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--host", help="host in the addresses of pull requests")
    run.add_argument(
        "--detector", help="command with {repository} and {target} that prints JSON"
    )
    run.add_argument(
        "--detector-folder", help="folder of a detector's result and checkpoint files"
    )
    run.add_argument(
        "--checkpoint", help="checkpoint file that detect_prs resumes from"
    )
    run.add_argument("--sheet", help="hand-labelled CSV file or folder")
    run.add_argument("--timeout", type=float, help="seconds allowed per detector call")
    run.add_argument("--concurrency", type=int, help="detector calls at the same time")
    run.add_argument("--trial-size", type=int, help="PRs in a detector's trial run")

    stream = subparsers.add_parser(
        "stream", help="keep a result current as files arrive"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "input", help="folder of the source tables, in whose folders files land"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the result and the progress"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )
    stream.add_argument("--files", type=int, help="most files to take into one batch")

    for subparser in (run, stream):
        subparser.add_argument(
            "--agents", nargs="+", default=AGENTS, help="agents to study"
        )
        subparser.add_argument(
            "--languages", nargs="+", default=LANGUAGES, help="languages to study"
        )
        subparser.add_argument(
            "--labels", nargs="+", default=LABELS, help="terms that flag comments"
        )
        subparser.add_argument("--fill-rule", choices=FILL_RULES, default="forward")
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
    return parser
