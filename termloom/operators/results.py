"""Parse saved search results, (run_id, raw_line), and format hits as one-line answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.functions.formats import (
    format_answer_line,
    first_field,
    is_blank,
    number,
    second_field,
)
from termloom.operators.joins import merge_join
from termloom.operators.ordering import sort_with_position, concat_in_order
from termloom.operators.search import hit_sort_order, rank_hits


def deduplicate_result_lines(lines: DataFrame) -> DataFrame:
    """Return (run_id, file_name, raw_line): the lexicographically greatest line with a valid score per run and file."""
    valid_line = F.when(number(second_field("raw_line")).isNotNull(), F.col("raw_line"))
    by_file = lines.groupBy("run_id", first_field("raw_line").alias("file_name"))
    return by_file.agg(F.max(valid_line).alias("raw_line")).dropna(subset="raw_line")


def import_scores(lines: DataFrame) -> DataFrame:
    """Parse each run's deduplicated lines into (run_id, file_name, score)."""
    score = second_field("raw_line").cast("double")
    return deduplicate_result_lines(lines).select(
        "run_id", "file_name", score.alias("score")
    )


def count_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return (run_id, malformed) for every run. Blank lines don't count as malformed."""
    is_malformed = ~is_blank("raw_line") & number(second_field("raw_line")).isNull()
    return lines.groupBy("run_id").agg(F.count_if(is_malformed).alias("malformed"))


def build_ranked_lists(hits: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `files` (hit count) and `ranked_line` (file names in rank order) to all `groups`, even those without hits.

    Each list is built in a single task and is limited to 2 GB. `build_ranked_list_parts` has no such limit.
    """
    ranked_lists = concat_in_order(
        sort_with_position(hits, [*groups.columns, *hit_sort_order()]),
        "file_name",
        groups.columns,
    )
    return merge_join(groups, ranked_lists, groups.columns, "left").select(
        *groups.columns,
        F.coalesce("items", F.lit(0)).alias("files"),
        format_answer_line("joined").alias("ranked_line")
    )


def build_ranked_list_parts(
    hits: DataFrame, groups: DataFrame, files_per_line: int
) -> DataFrame:
    """Like `build_ranked_lists`, but split into bounded lines with a 1-based `part_no` and a per-part `files` count."""
    if files_per_line < 1:
        raise ValueError("a line must hold at least one file")
    part_no = (F.floor((F.col("rank") - 1) / files_per_line) + 1).alias("part_no")
    file_names = F.array_join(collect_in_order("file_name", "rank"), ",").alias("names")
    group_cols = groups.columns
    ranked = rank_hits(hits.select(*group_cols, "file_name", "score"), group_cols)
    parts = ranked.groupBy(*group_cols, part_no).agg(
        F.count("*").alias("files"), file_names
    )
    empty_groups = merge_join(
        groups, ranked.where(F.col("rank") == 1), group_cols, "left_anti"
    )
    lines = parts.unionByName(empty_groups, allowMissingColumns=True).fillna(
        {"part_no": 1, "files": 0}
    )
    return lines.select(
        *group_cols,
        "part_no",
        "files",
        format_answer_line("names").alias("ranked_line")
    )
