"""Run a corpus query on a directory of tables: `python -m termloom.llm QUERY TABLES OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from termloom.llm import queries
from termloom.session import get_session
from termloom.sources.outputs import validate_paths, write_table

COMMANDS = {
    "extract": queries.page_texts,
    "filter-urls": queries.url_verdicts,
    "quality": queries.quality_verdicts,
    "near-duplicates": queries.near_duplicate_components,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data,
    "count-tokens": queries.token_counts,
    "round-trip": queries.bpe_round_trip,
    "token-files": queries.token_file_contents,
    "shard": queries.document_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        "termloom.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("query", choices=COMMANDS, metavar="query")
    parser.add_argument(
        "tables", help="a folder with the tables documents, pages, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="gets the table result, and the folder data for shards or token files",
    )
    arguments = parser.parse_args(argv)
    spark = get_session(f"termloom {arguments.query}")
    query = COMMANDS[arguments.query]
    validate_paths(spark, [arguments.tables], [arguments.output])
    output_kwargs = (
        {"output": f"{arguments.output}/data"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, arguments.tables, **output_kwargs), f"{arguments.output}/result"
    ).show(truncate=60)


if __name__ == "__main__":
    main()
