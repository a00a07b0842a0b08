"""Command-line interface. Each job is a subcommand with arguments derived from its function signature."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.jobs import chain, indexing, loading, searching, upkeep
from termloom.plans.catalog import QUERIES
from termloom.session import get_session
from termloom.sources.outputs import validate_paths, write_table
from termloom.streaming import jobs as streams
from termloom.streaming.feeds import Feed


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of tables.

    If `output` is set, write the result table to `output`/result and any side outputs to `output`/data.
    """
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    query = QUERIES[name]
    if output is None:
        return query(spark, data_dir)
    validate_paths(spark, [data_dir], [output])
    output_kwargs = (
        {"output": f"{output}/data"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return write_table(query(spark, data_dir, **output_kwargs), f"{output}/result")


COMMANDS: dict[str, Callable] = {
    "index": indexing.build_index,
    "weights": indexing.build_weights,
    "vectors": indexing.export_vectors,
    "phrases": indexing.build_phrase_index,
    "live-index": indexing.build_live_index,
    "update-index": indexing.update_live_index,
    "load-rows": loading.load_rows,
    "load-cells": loading.load_cells,
    "resume-load": loading.resume_load,
    "search-index": searching.search_index,
    "search-store": searching.search_store,
    "sort-results": searching.sort_saved_results,
    "answer-requests": searching.answer_request_log,
    "saved-searches": searching.run_saved_searches,
    "search-blocks": searching.answer_from_blocks,
    "compare-stores": searching.compare_stores,
    "chain": chain.index_load_search,
    "compact": upkeep.compact_cells,
    "repair": upkeep.repair_cells,
    "purge": upkeep.purge_cells,
    "migrate": upkeep.migrate_rows,
    "export": upkeep.export_store,
    "split": upkeep.split_store,
    "blocks": upkeep.write_blocks,
    "follow-changes": streams.follow_changes,
    "follow-files": streams.follow_files,
    "follow-lines": streams.follow_index_lines,
    "follow-demand": streams.follow_demand,
    "answer-feed": streams.answer_feed,
    "raise-alerts": streams.raise_alerts,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Text indexing and ranked search on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows of a result to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 2 for invalid arguments; all other errors propagate."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    spark = get_session(arguments.get("title") or f"termloom {arguments['command']}")
    try:
        result = _call(COMMANDS[arguments["command"]], {**arguments, "spark": spark})
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        NotADirectoryError,
    ) as error:
        print(f"termloom: {error}", file=sys.stderr)
        return 2
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, loading.CommitLog):
        result.finished().orderBy("load_ts").show(arguments["show"])
    elif isinstance(result, DataFrame):
        (result.orderBy("rank") if "rank" in result.columns else result).show(
            arguments["show"], truncate=80
        )
    return 0


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a positional argument for each required parameter and an option for each one with a default."""
    for name, parameter in inspect.signature(function).parameters.items():
        param_types = {parameter.annotation, *typing.get_args(parameter.annotation)}
        option = f"--{name.replace('_', '-')}"
        if SparkSession in param_types:
            continue
        if Feed in param_types:
            _add_arguments(parser, Feed)
        elif name == "terms":
            parser.add_argument(
                option,
                nargs="+",
                required=True,
                help="matched literally; the index is lower-case",
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(
                name, nargs="+" if Sequence[str] in param_types else None
            )
        elif bool in param_types:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            arg_type = int if int in param_types else str
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _call(function: Callable, arguments: dict) -> object:
    parameters = inspect.signature(function).parameters.values()
    values = (
        _call(Feed, arguments) if param.annotation is Feed else arguments[param.name]
        for param in parameters
    )
    return function(*values)
