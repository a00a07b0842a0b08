"""End-to-end pipeline: index a corpus, load both stores, and verify that all three return the same results."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.indexing import build_index
from termloom.jobs.loading import load_lines
from termloom.operators.index_lines import import_postings, lines_for_terms
from termloom.operators.search import normalize_query_terms, search
from termloom.sources.filesystem import SUCCESS_MARKER, Location
from termloom.sources.outputs import validate_paths
from termloom.sources.stores import CellStore, RowStore, read_store
from termloom.sources.text_folders import read_index_lines

LOG = logging.getLogger(__name__)

INDEX_LABEL = "index"
POSTINGS_PER_LINE = 100_000


class ResultMismatchError(RuntimeError):
    """Raised when the index and the stores loaded from it return different search results."""


def index_load_search(
    spark: SparkSession, corpus: str, output: str, terms: Sequence[str]
) -> DataFrame:
    """Index a corpus, load both stores and search all three; return (search_path, file_name, score, rank).

    Writes the index, rows and cells directories under `output`. Use a separate `output` for each corpus,
    because a rerun skips any stage that has already completed there.
    """
    terms = normalize_query_terms(terms)
    validate_paths(spark, [corpus], [output])
    index_path = f"{output}/index"
    if Location(spark, index_path).has(SUCCESS_MARKER):
        LOG.info("%s is finished already", index_path)
    else:
        build_index(spark, corpus, index_path, postings_per_line=POSTINGS_PER_LINE)

    lines = read_index_lines(spark, index_path)
    stores = {
        "rows": RowStore.open_or_create(spark, f"{output}/rows"),
        "cells": CellStore.open_or_create(spark, f"{output}/cells"),
    }
    pending_stores = [store for store in stores.values() if not store.has(INDEX_LABEL)]
    if pending_stores:
        load_lines(lines, pending_stores, INDEX_LABEL)

    postings_by_source = {
        name: read_store(spark, store.path, terms).postings()
        for name, store in stores.items()
    }
    postings_by_source["index"] = import_postings(lines_for_terms(lines, terms)).drop(
        "load_ts"
    )
    tagged_postings = (
        postings.withColumn("search_path", F.lit(name))
        for name, postings in postings_by_source.items()
    )
    hits = search(
        reduce(DataFrame.unionByName, tagged_postings), terms, ["search_path"]
    )
    hit_sources = hits.groupBy("file_name", "score", "rank").agg(
        F.collect_list("search_path").alias("only_in")
    )
    mismatches = hit_sources.where(F.size("only_in") < len(postings_by_source)).take(5)
    if mismatches:
        raise ResultMismatchError(
            f"the search paths disagree, for example on {mismatches}"
        )
    return hits
