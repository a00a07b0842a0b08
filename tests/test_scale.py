"""Tests for scalability: skew handling, predicate pushdown and shuffle avoidance."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termloom.jobs.searching import postings_for_requests
from termloom.operators.indexing import format_index_folders, term_frequencies
from termloom.operators.joins import Lookup
from termloom.operators.ordering import (
    sort_with_position,
    concat_in_order,
    last_per_key,
    rank_rows,
    top_rows,
)
from termloom.operators.results import build_ranked_list_parts
from termloom.plans.store_search import answer_search_requests, multi_term_lookup
from termloom.scratch import SHARED_FOLDER_SETTING, new_scratch_path, get_shared_folder
from termloom.sources.tables import read_table, table_path
from tests.helpers import make_df, get_executed_plan, rows


def skewed(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which have the term 'hot'."""
    term = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.format_string("t%d", F.col("id") % 301)
    )
    return (
        spark.range(6000)
        .select(term, F.format_string("f%d", "id"), F.col("id") % 7)
        .toDF("term", "file_name", "tf")
    )


def largest_task_share(df):
    """Return the largest fraction of the hot key's rows in a single partition."""
    hot_key_df = df.withColumn("task", F.spark_partition_id()).where(
        F.col("term") == "hot"
    )
    counts = [count for _, count in hot_key_df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def many_tasks(spark_at_scale):
    session = spark_at_scale.newSession()
    for name, value in spark_at_scale.conf.getAll.items():
        if name.startswith(("spark.termloom", "spark.sql.adaptive")):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    lookup_df = make_df(
        either_spark,
        "term string, df int",
        [("hot", 1), ("hot", 2), ("t5", 3), ("absent", 4), (None, 5)],
    )
    postings = skewed(either_spark)
    assert rows(Lookup(lookup_df, "term").join(postings, how)) == rows(
        postings.join(lookup_df, "term", how)
    )


def test_small_lookup_uses_broadcast_join_without_shuffle(spark):
    plan = get_executed_plan(
        Lookup(skewed(spark).groupBy("term").count(), "term").join(skewed(spark))
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_distributes_hot_key_across_partitions(many_tasks):
    lookup = Lookup(skewed(many_tasks).groupBy("term").count(), "term")
    assert not lookup.is_small
    assert largest_task_share(lookup.join(skewed(many_tasks))) < 0.3


@pytest.mark.parametrize("by", [["term"], []])
def test_rank_rows_matches_window_row_number(either_spark, by):
    order_by = [F.desc("tf"), "file_name"]
    window = Window.partitionBy(*by)
    expected = skewed(either_spark).select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert rows(rank_rows(skewed(either_spark), order_by, by, size_as="size")) == rows(
        expected
    )


def test_rank_rows_distributes_hot_key_across_partitions(many_tasks):
    assert (
        largest_task_share(rank_rows(skewed(many_tasks), ["file_name"], ["term"])) < 0.4
    )


def test_chunked_lines_distribute_hot_key_across_partitions_without_data_loss(
    many_tasks,
):
    postings = skewed(many_tasks).withColumns({"df": F.lit(1), "score": F.lit(1.0)})
    expected_names = [
        name for (name,) in rows(postings.where("term = 'hot'"), "file_name")
    ]
    index = format_index_folders(postings, 100)
    answers = build_ranked_list_parts(postings, postings.select("term").distinct(), 100)
    for lines, part_col, line_col in [
        (index, "folder_no", "index_line"),
        (answers, "part_no", "ranked_line"),
    ]:
        assert largest_task_share(lines) < 0.4
        assert (
            re.findall(
                r"f\d+", str(rows(lines.where("term = 'hot'"), part_col, line_col))
            )
            == expected_names
        )


def test_answer_search_requests_uses_five_checkpoints(spark, small_dir, monkeypatch):
    def checkpoint_spy(df):
        checkpoint_calls.append(df.columns)
        return original_checkpoint(df)

    original_checkpoint = type(spark.range(0)).checkpoint
    checkpoint_calls = []
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    answer_search_requests(spark, small_dir)
    assert len(checkpoint_calls) == 5


@pytest.mark.parametrize("limit", [3, 2500])
def test_top_rows_matches_filtering_by_rank(spark, limit):
    ranked_df = rank_rows(skewed(spark), ["file_name"], ["term"])
    assert rows(top_rows(skewed(spark), ["file_name"], limit, ["term"])) == rows(
        ranked_df.where(F.col("rank") <= limit)
    )


def test_top_rows_applies_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(top_rows(skewed(spark), ["file_name"], 1000, ["term"])),
    )


def test_concat_in_order_preserves_order_across_partitions_and_chunks(either_spark):
    names_by_term = {}
    for term, name, _ in rows(skewed(either_spark)):
        names_by_term.setdefault(term, []).append(name)
    concatenated_df = concat_in_order(
        sort_with_position(skewed(either_spark), ["file_name"]), "file_name", ["term"]
    )
    assert rows(concatenated_df) == [
        (term, ",".join(names), len(names)) for term, names in names_by_term.items()
    ]


def test_last_per_key_preserves_null_values(spark):
    values = [("a", "x", 1), ("a", None, 2), ("b", None, 1), ("b", "", 1)]
    writes = make_df(spark, "key string, value string, ts int", values)
    assert rows(last_per_key(writes, ["key"], ["ts"])) == [("a", None, 2), ("b", "", 1)]


def test_term_frequencies_avoids_shuffle_and_prunes_columns(spark, small_dir):
    corpus = spark.read.parquet(f"{small_dir}/corpus_files.parquet")
    plan = get_executed_plan(term_frequencies(corpus).select("term", "file_name", "tf"))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    assert "ReadSchema: struct<file_name:string,body:string>" in plan


def test_multi_term_lookup_pushes_term_filter_down_to_scan(spark, small_dir):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(term",
        get_executed_plan(multi_term_lookup(spark, small_dir)),
    )


def test_unrequested_terms_are_filtered_before_shuffle(spark, small_dir):
    requests = read_table(spark, small_dir, "search_requests")
    postings = postings_for_requests(table_path(small_dir, "term_cells"), requests)
    plan_below_semi_join = (
        get_executed_plan(postings).split("LeftSemi", 1)[1].split("FileScan", 1)[0]
    )
    assert "Exchange" not in plan_below_semi_join


def test_scratch_paths_are_unique_and_under_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or get_shared_folder(
        spark
    )
    assert (
        shared_folder.rstrip("/") in new_scratch_path(spark) != new_scratch_path(spark)
    )


def test_get_shared_folder_raises_when_unconfigured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
