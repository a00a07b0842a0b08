"""Query expansion: related terms, pseudo-relevance feedback and spreading activation."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.functions.scoring import round_score
from termloom.models.matrices import Block, BlockedMatrix, sum_by_term
from termloom.operators.indexing import (
    document_frequencies,
    log_weights,
    materialize_frequencies,
    term_statistics,
)
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import top_rows
from termloom.operators.saved_searches import explode_search_terms
from termloom.operators.search import normalize_query_terms
from termloom.scratch import materialize


def find_related_terms(
    terms: DataFrame, corpus: DataFrame, limit: int = 10, min_shared_files: int = 2
) -> DataFrame:
    """Return (term, related_term, shared_files, overlap, rank), ranked by Jaccard similarity of the terms' file sets.

    Only the query terms are paired with a file's other terms, and counts are partially aggregated before the shuffle.
    Counting co-occurrences dominates the cost, so it runs on numeric term IDs.
    """
    frequencies = materialize_frequencies(corpus)
    candidate_terms = document_frequencies(frequencies).where(
        F.col("df") >= min_shared_files
    )
    dictionary = Lookup(
        candidate_terms.withColumn("id", F.monotonically_increasing_id()), "term"
    )
    key_counts = dictionary.table.select("term", F.col("df").alias("count"))
    query_terms = Lookup(
        merge_join(dictionary.table, terms, "term", "left_semi").toDF(
            "term", "df", "given_id"
        ),
        "term",
    )

    matches_by_file = query_terms.join(frequencies, key_counts=key_counts).groupBy(
        "file_name"
    )
    query_term_ids = matches_by_file.agg(F.collect_list("given_id").alias("given_ids"))
    cooccurrences = Lookup(query_term_ids, "file_name").join(
        dictionary.join(frequencies, key_counts=key_counts), salt_by=None
    )
    pairs = cooccurrences.select(
        "id", F.explode("given_ids").alias("given_id")
    ).groupBy("id", "given_id")
    pairs = pairs.agg(F.count("*").alias("shared_files"))
    pairs = pairs.where(
        (F.col("shared_files") >= min_shared_files) & (F.col("id") != F.col("given_id"))
    )

    term_pairs = dictionary.by("id").join(pairs, salt_by=None)
    term_pairs = term_pairs.withColumnsRenamed(
        {"term": "related_term", "df": "related_df"}
    )
    term_pairs = query_terms.by("given_id").join(term_pairs, salt_by="id")
    jaccard = F.col("shared_files") / (
        F.col("df") + F.col("related_df") - F.col("shared_files")
    )
    scored = term_pairs.select(
        "term", "related_term", "shared_files", jaccard.alias("overlap")
    )
    return top_rows(scored, [F.desc("overlap"), "related_term"], limit, ["term"])


def search_with_feedback(
    searches: DataFrame, corpus: DataFrame, additions: int = 3, limit: int = 10
) -> DataFrame:
    """Return (search_id, file_name, score, rank, added_terms) after pseudo-relevance feedback.

    Each of `additions` iterations expands every search with the new term that has the highest total weight in its
    top `limit` files. A file's score is the sum of the TF-IDF weights of the search terms it contains.
    """
    weights = materialize(log_weights(corpus).select("term", "file_name", "weight"))

    def get_top_files(terms: Lookup) -> DataFrame:
        scores = (
            terms.join(weights)
            .groupBy("search_id", "file_name")
            .agg(F.sum("weight").alias("score"))
        )
        return top_rows(
            scores, [round_score("score").desc(), "file_name"], limit, ["search_id"]
        )

    terms = Lookup(
        explode_search_terms(searches).select(
            "search_id", "term", F.lit(0).alias("step")
        ),
        "term",
    )
    for step in range(1, additions + 1):
        feedback_postings = Lookup(
            get_top_files(terms).select("search_id", "file_name"), "file_name"
        ).join(weights, salt_by=None)
        term_weights = feedback_postings.groupBy("search_id", "term").agg(
            F.sum("weight").alias("weight")
        )
        candidate_terms = merge_join(
            term_weights, terms.table, ["search_id", "term"], "left_anti"
        )
        expansion_terms = top_rows(
            candidate_terms, [round_score("weight").desc(), "term"], 1, ["search_id"]
        )
        terms = Lookup(
            terms.table.unionByName(
                expansion_terms.select("search_id", "term", F.lit(step).alias("step"))
            ),
            "term",
        )

    added_terms = F.array_join(
        collect_in_order(F.when(F.col("step") > 0, F.col("term")), "step"), " "
    )
    return merge_join(
        get_top_files(terms),
        terms.table.groupBy("search_id").agg(added_terms.alias("added_terms")),
        "search_id",
    )


def propagate_relevance(
    corpus: DataFrame, terms: Iterable[str], steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Return (file_name, score) from a random walk with restart, seeded with the query terms.

    The score is the probability mass reaching a file in the last of `steps` iterations. A term distributes its mass
    over its files in proportion to tf, and a file over its terms in proportion to tf / df. After each step, a
    fraction `restart` of the mass returns to the query terms that occur in the corpus.
    """
    frequencies = materialize_frequencies(corpus)
    initial_vector = F.array("total_tf", "df", F.lit(0.0)).alias("vector")
    state = Lookup(term_statistics(frequencies).select("term", initial_vector), "term")
    seeds = (
        state.table.where(F.col("term").isin(normalize_query_terms(terms)))
        .toArrow()["term"]
        .combine_chunks()
    )
    step = _RandomWalkStep(seeds, 1.0)
    with BlockedMatrix(
        frequencies.select(
            "file_name", "term", F.col("tf").cast("double").alias("weight")
        )
    ) as matrix:
        for _ in range(steps - 1):
            state, step = sum_by_term(
                matrix.apply(state, step.to_terms, "term"), 3
            ), _RandomWalkStep(seeds, restart)
        scores = matrix.apply(state, step.to_files, "file_name").select(
            "file_name", F.col("vector")[0].alias("score")
        )
        return materialize(scores.where(F.col("score") > 0))


class _RandomWalkStep(NamedTuple):
    """One random walk step over a block of the tf matrix. The state holds each term's total tf, df and received mass."""

    seeds: pa.Array
    restart: float

    def to_files(self, block: Block, state: np.ndarray) -> np.ndarray:
        total_tf, _, term_mass = state.T
        seed_mass = pc.is_in(block.terms, self.seeds).to_numpy(
            zero_copy_only=False
        ) / max(len(self.seeds), 1)
        return block.to_files(
            (((1 - self.restart) * term_mass + self.restart * seed_mass) / total_tf)[
                :, None
            ]
        )

    def to_terms(self, block: Block, state: np.ndarray) -> np.ndarray:
        """Return this block's contribution to the next state."""
        inverse_doc_freq = 1 / state[:, 1:2]
        term_mass = inverse_doc_freq * block.to_terms(
            self.to_files(block, state) / block.to_files(inverse_doc_freq)
        )
        return np.column_stack(
            [
                np.bincount(block.columns, block.weights),
                np.bincount(block.columns),
                term_mass,
            ]
        )
