"""Conjunctive (AND) search: find the files that contain every query term, ranked by their summed tf / df.

All sources of postings share these steps. A single aggregation finds the hits regardless of the number of
terms. `group_cols` names the columns that distinguish multiple searches, such as a load or a search id.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.scoring import sum_in_slot_order, sum_in_term_order
from termloom.operators.indexing import corpus_postings, with_weight
from termloom.operators.joins import Lookup
from termloom.operators.ordering import rank_rows, top_rows

# Queries of up to this many terms are scored with a fixed-width aggregate.
MAX_SHORT_QUERY_TERMS = 6


def normalize_query_terms(terms: Iterable[str]) -> list[str]:
    """Return a query's distinct non-null terms, sorted. They are matched literally, and at least one is required."""
    if isinstance(terms, str):
        raise TypeError("terms must be a list of strings, not one string")
    unique_terms = sorted({term for term in terms if term is not None})
    if not unique_terms:
        raise ValueError("a search needs at least one term")
    return unique_terms


def hit_sort_order() -> list[Column]:
    """Return the sort order for hits: score descending, then file name."""
    return [F.desc("score"), F.asc("file_name")]


def explode_query_terms(queries: DataFrame) -> DataFrame:
    """Explode the sorted, distinct `terms` into one row per `term`, with its 0-based `slot` and term count `asked`."""
    passthrough_cols = [name for name in queries.columns if name != "terms"]
    return queries.select(
        *passthrough_cols,
        F.size("terms").alias("asked"),
        F.posexplode("terms").alias("slot", "term")
    )


def match_query(postings: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Filter postings to one query's terms, adding `asked` and `slot` as in `explode_query_terms`."""
    terms = normalize_query_terms(terms)
    slot = F.array_position(F.lit(terms), F.col("term")) - 1
    return postings.where(F.col("term").isin(terms)).withColumns(
        {"asked": F.lit(len(terms)), "slot": slot}
    )


def score_files(
    matches: DataFrame, group_cols: Sequence[str] = (), num_terms: int | None = None
) -> DataFrame:
    """Return (asked, file_name, matched, score): the count and summed weight of each file's matching postings.

    Short and long queries are scored separately, unless `num_terms` gives a term count shared by all queries.
    """

    def aggregate_scores(df: DataFrame, score: Column) -> DataFrame:
        return df.groupBy(*group_cols, "asked", "file_name").agg(
            F.count("*").alias("matched"), score.alias("score")
        )

    if num_terms is not None:
        return aggregate_scores(
            matches,
            (
                sum_in_slot_order(num_terms)
                if num_terms <= MAX_SHORT_QUERY_TERMS
                else sum_in_term_order("slot")
            ),
        )
    is_short = F.col("asked") <= MAX_SHORT_QUERY_TERMS
    short_query_scores = aggregate_scores(
        matches.where(is_short), sum_in_slot_order(MAX_SHORT_QUERY_TERMS)
    )
    return short_query_scores.unionByName(
        aggregate_scores(matches.where(~is_short), sum_in_term_order("slot"))
    )


def filter_full_matches(scored: DataFrame) -> DataFrame:
    """Keep the scored files that matched all query terms."""
    return scored.where(F.col("matched") == F.col("asked")).drop("asked", "matched")


def find_hits(
    postings: DataFrame, terms: Iterable[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (file_name, score) for the files that have a weighted posting for every term."""
    terms = normalize_query_terms(terms)
    return filter_full_matches(
        score_files(match_query(postings, terms), group_cols, len(terms))
    )


def rank_hits(
    hits: DataFrame, group_cols: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Add `rank`, highest score first, keeping all hits or only the top `limit`."""
    return (
        rank_rows(hits, hit_sort_order(), group_cols)
        if limit is None
        else top_rows(hits, hit_sort_order(), limit, group_cols)
    )


def search(
    postings: DataFrame,
    terms: Iterable[str],
    group_cols: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return (file_name, score, rank) for the files that have a weighted posting for every term."""
    return rank_hits(find_hits(postings, terms, group_cols), group_cols, limit)


def search_corpus(
    corpus: DataFrame, terms: Iterable[str], limit: int | None = None
) -> DataFrame:
    """Search an unindexed corpus in a single pass that counts only the query's terms."""
    terms = normalize_query_terms(terms)
    return search(with_weight(corpus_postings(corpus, terms)), terms, limit=limit)


def intersect_hits(
    saved_hits: DataFrame, hits: DataFrame, run_col: str | None = None
) -> DataFrame:
    """Keep the saved hits that are also in `hits`; `score` becomes `saved_score` plus the score in `hits`.

    `run_col` names the column that distinguishes multiple saved hit lists.
    """
    score_lookup = Lookup(
        hits.select("file_name", F.col("score").alias("added")), "file_name"
    )
    joined = score_lookup.join(
        saved_hits.withColumnRenamed("score", "saved_score"), salt_by=run_col
    )
    passthrough_cols = [name for name in saved_hits.columns if name != "score"]
    return joined.select(
        *passthrough_cols,
        "saved_score",
        (F.col("saved_score") + F.col("added")).alias("score")
    )
