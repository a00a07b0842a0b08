"""Top-k retrieval for many searches in one pass, without materializing or shuffling long posting lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import distinct_terms, terms_of
from termloom.operators.saved_searches import find_all_terms_hits
from termloom.operators.search import rank_hits
from termloom.scratch import materialize

# All searches are sent to every task, so fall back to joins above this total number of query terms.
MAX_QUERY_TERMS = 2_000
CANDIDATE_SCHEMA = (
    "search_id bigint, file_name string, terms array<bigint>, counts array<bigint>"
)


def find_approximate_top_hits(
    searches: DataFrame, corpus: DataFrame, limit: int = 10, depth: int = 64
) -> DataFrame:
    """Return (search_id, file_name, score, rank) for up to `limit` true matches per search, with exact scores.

    Scoring needs the corpus-wide df, but pruning does not: a file is dominated by any file that contains each query
    term at least as often. Each batch computes its partial df and drops hits dominated by at least `limit` of its top
    `depth` hits by total tf. Only the remaining candidates and the counts are materialized for scoring and ranking.
    The result can differ from the exact top-k only where two scores are indistinguishable in double precision.
    """
    query_terms = (
        searches.select("search_id", F.explode(distinct_terms("terms")))
        .coalesce(1)
        .take(MAX_QUERY_TERMS + 1)
    )
    if len(query_terms) > MAX_QUERY_TERMS:
        return rank_hits(find_all_terms_hits(searches, corpus), ["search_id"], limit)
    vocabulary = sorted({term for _, term in query_terms})
    term_ids_by_search: dict[int, list[int]] = {}
    for search_id, term in sorted(query_terms):
        term_ids_by_search.setdefault(search_id, []).append(vocabulary.index(term))

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_list_type = pa.list_(pa.int64())
        row_type = pa.struct(
            {
                "search_id": pa.int64(),
                "file_name": pa.string(),
                "terms": int_list_type,
                "counts": int_list_type,
            }
        )
        for batch in (batch.sort_by("file_name") for batch in batches):
            tf = _count_terms(batch["terms"], vocabulary)
            rows = [(None, None, range(len(vocabulary)), np.count_nonzero(tf, axis=1))]
            for search_id, term_ids in term_ids_by_search.items():
                file_indices = _find_top_k_candidates(tf[term_ids].T, limit, depth)
                rows += [
                    (
                        search_id,
                        batch["file_name"][i].as_py(),
                        term_ids,
                        tf[term_ids, i],
                    )
                    for i in file_indices
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [(*key, list(ids), counts.tolist()) for *key, ids, counts in rows],
                    row_type,
                )
            )

    pruned = materialize(
        corpus.select("file_name", terms_of("body").alias("terms")).mapInArrow(
            prune_batches, CANDIDATE_SCHEMA
        )
    )
    doc_counts = (
        pruned.where(F.col("search_id").isNull())
        .select(F.posexplode("counts"))
        .groupBy("pos")
        .sum("col")
    )
    doc_frequencies = F.expr(
        f"array({', '.join(f'{count}L' for _, count in sorted(doc_counts.collect()))})"
    ).cast("array<bigint>")
    weights = F.zip_with(
        "terms", "counts", lambda term_id, tf: tf / doc_frequencies[term_id]
    )
    score = F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight
    ).alias("score")
    return rank_hits(
        pruned.dropna(subset="search_id").select("search_id", "file_name", score),
        ["search_id"],
        limit,
    )


def _count_terms(file_terms: pa.ListArray, vocabulary: list[str]) -> np.ndarray:
    """Return a term frequency matrix with a row per `vocabulary` term and a column per file."""
    term_ids = pc.index_in(
        file_terms.flatten(), pa.array(vocabulary, file_terms.type.value_type)
    )
    tf = np.zeros((len(vocabulary), len(file_terms)), np.int32)
    np.add.at(
        tf,
        (
            term_ids.drop_null().to_numpy(),
            file_terms.value_parent_indices().filter(term_ids.is_valid()).to_numpy(),
        ),
        1,
    )
    return tf


def _find_top_k_candidates(tf: np.ndarray, limit: int, depth: int) -> np.ndarray:
    """Return the indices of files that contain all terms and are dominated by fewer than `limit` others.

    Files are compared only against the top `depth` hits by total tf. Rows are in file name order, which breaks ties.
    """
    hits = np.flatnonzero(tf.all(axis=1))
    hits = hits[np.argsort(-tf[hits].sum(axis=1), kind="stable")]
    hit_tf = tf[hits]
    domination_counts = np.zeros(len(hits), np.int64)
    for rank, pivot_tf in enumerate(hit_tf[:depth], 1):
        domination_counts[rank:] += (hit_tf[rank:] <= pivot_tf).all(axis=1)
    return hits[domination_counts < limit]
