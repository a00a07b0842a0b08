"""Summaries of weighted posting lists, used for storage layout and early termination of searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.indexing import posting_lists
from termloom.operators.joins import merge_join
from termloom.operators.ordering import top_rows
from termloom.scratch import materialize


def posting_list_lengths(postings: DataFrame) -> DataFrame:
    """Return (term, postings) with the actual length of each posting list, regardless of its stored df."""
    return postings.groupBy("term").agg(F.count("*").alias("postings"))


def build_skip_blocks(postings: DataFrame, block_size: int = 128) -> DataFrame:
    """Build blocks of `entries` with their file name range and maximum weight, so that searches can skip blocks."""
    blocks = posting_lists(postings, block_size).withColumnRenamed(
        "postings", "entries"
    )
    return blocks.select(
        "term",
        "block_no",
        F.element_at("entries", 1)["file_name"].alias("first_file"),
        F.element_at("entries", -1)["file_name"].alias("last_file"),
        F.size("entries").cast("long").alias("postings"),
        (F.array_max("entries.tf") / F.col("df")).alias("max_weight"),
        "df",
        "entries",
    )


def best_files(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return (term, file_name, weight, rank, files): each term's top postings by weight and its posting list length."""
    postings = materialize(postings.select("term", "file_name", "weight"))
    top_postings = top_rows(postings, [F.desc("weight"), "file_name"], limit, ["term"])
    return merge_join(
        top_postings,
        posting_list_lengths(postings).withColumnRenamed("postings", "files"),
        "term",
    )


def posting_length_histogram(postings: DataFrame) -> DataFrame:
    """Return (size_class, term_count, postings, posting_share, top_term) for length buckets 1, 2-3, 4-7, and so on."""
    size_class = F.pow(2, F.length(F.bin("postings")) - 1).cast("long")
    buckets = posting_list_lengths(postings).groupBy(size_class.alias("size_class"))
    buckets = materialize(
        buckets.agg(
            F.count("*").alias("term_count"),
            F.sum("postings").alias("postings"),
            F.min(F.struct(-F.col("postings"), "term"))["term"].alias("top_term"),
        )
    )
    posting_share = F.col("postings") / F.lit(buckets.agg(F.sum("postings")).first()[0])
    return buckets.select(
        "size_class",
        "term_count",
        "postings",
        posting_share.alias("posting_share"),
        "top_term",
    )
