"""Run a table of searches, (search_id, terms, unwanted), against a corpus in one job.

The text is scanned once, and only occurrences of search terms are passed downstream. Search terms are
matched literally, so a capitalized or empty entry matches nothing.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scoring import (
    bm25_idf,
    bm25_saturation,
    round_score,
    sum_in_term_order,
)
from termloom.functions.text import term_counts, distinct_terms, terms_of
from termloom.functions.times import utc_month
from termloom.operators.indexing import (
    document_frequencies,
    join_dictionary,
    materialize_frequencies,
    term_frequencies,
    with_doc_frequency,
    with_weight,
)
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import top_rows
from termloom.operators.search import (
    hit_sort_order,
    filter_full_matches,
    explode_query_terms,
    rank_hits,
    score_files,
)
from termloom.scratch import materialize

FACETS = ["origin", "category", "month"]
MISSING_FACET_VALUE = "(none)"
MAX_LISTED_TERMS = 1000


class CorpusLengthStats(NamedTuple):
    """The number of files that have terms, and their mean number of term occurrences."""

    files: int
    mean: float


def explode_search_terms(searches: DataFrame) -> DataFrame:
    """Return (search_id, asked, slot, term): each search's distinct terms in ascending order, with their count."""
    return explode_query_terms(
        searches.select("search_id", distinct_terms("terms").alias("terms"))
    )


def explode_terms_with_exclusions(searches: DataFrame) -> DataFrame:
    """Return the rows of `explode_search_terms` plus one row per excluded term, flagged by `bars`."""
    excluded_terms = searches.select(
        "search_id",
        F.size(distinct_terms("terms")).alias("asked"),
        F.lit(0).alias("slot"),
        F.explode(distinct_terms("unwanted")).alias("term"),
        F.lit(True).alias("bars"),
    )
    return (
        explode_search_terms(searches)
        .withColumn("bars", F.lit(False))
        .unionByName(excluded_terms)
    )


def count_terms_by_file(corpus: DataFrame, term_lookup: Lookup) -> DataFrame:
    """Return (file_name, length, counts): each file's full length and (term, tf) for at least the lookup's terms.

    If `term_lookup` is small, all other terms are filtered out first, because counting requires a sort.
    """
    collected_terms = [
        term
        for (term,) in term_lookup.table.select("term")
        .coalesce(1)
        .take(MAX_LISTED_TERMS + 1)
    ]
    terms = F.col("terms")
    terms_to_count = (
        F.filter(terms, lambda term: term.isin(set(collected_terms)))
        if len(collected_terms) <= MAX_LISTED_TERMS
        else terms
    )
    files = corpus.select("file_name", terms_of("body").alias("terms"))
    return files.select(
        "file_name",
        F.size(terms).alias("length"),
        term_counts(terms_to_count).alias("counts"),
    )


def get_search_term_frequencies(files: DataFrame, term_lookup: Lookup) -> DataFrame:
    """Return (file_name, length, term, tf) from `count_terms_by_file` output, for only the terms in `term_lookup`."""
    return materialize(
        term_lookup.join(
            files.select("file_name", "length", F.inline("counts")), "left_semi"
        )
    )


def match_terms(corpus: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Join each row of `search_terms` to (file_name, length, tf, df, weight) of every file containing its term."""
    term_lookup = Lookup(search_terms, "term")
    return with_weight(
        term_lookup.join(
            with_doc_frequency(
                get_search_term_frequencies(
                    count_terms_by_file(corpus, term_lookup), term_lookup
                )
            )
        )
    )


def find_all_terms_hits(searches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (search_id, file_name, score) for the files that contain all terms of a search."""
    return filter_full_matches(
        score_files(match_terms(corpus, explode_search_terms(searches)), ["search_id"])
    )


def search_any(searches: DataFrame, corpus: DataFrame, limit: int = 100) -> DataFrame:
    """Return (search_id, file_name, matched, score, rank) for the top files with any term, most terms matched first."""
    scored = score_files(
        match_terms(corpus, explode_search_terms(searches)), ["search_id"]
    )
    return top_rows(
        scored.drop("asked"),
        [F.desc("matched"), *hit_sort_order()],
        limit,
        ["search_id"],
    )


def search_excluding(searches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (search_id, file_name, score, rank) for the files with all `terms` and no entry of `unwanted`.

    Excluded terms get a weight of negative infinity, so the aggregation that scores files also rules them out.
    """
    weight = F.when(F.col("bars"), -math.inf).otherwise(F.col("weight"))
    matches = match_terms(corpus, explode_terms_with_exclusions(searches)).withColumn(
        "weight", weight
    )
    return rank_hits(
        filter_full_matches(score_files(matches, ["search_id"])).where(
            F.col("score") >= 0
        ),
        ["search_id"],
    )


def compute_corpus_length_stats(files: DataFrame) -> CorpusLengthStats:
    """Compute the corpus statistics for BM25 from `count_terms_by_file` output."""
    file_count, total_length = files.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    return CorpusLengthStats(
        file_count, total_length / file_count if file_count else 1.0
    )


def search_bm25(searches: DataFrame, corpus: DataFrame, limit: int = 10) -> DataFrame:
    """Return (search_id, file_name, score, rank) for the top files with any term, ranked by BM25."""
    term_lookup = Lookup(explode_search_terms(searches), "term")
    files = materialize(count_terms_by_file(corpus, term_lookup))
    length_stats = compute_corpus_length_stats(files)
    matches = term_lookup.join(
        with_doc_frequency(get_search_term_frequencies(files, term_lookup))
    )
    weight = bm25_idf(length_stats.files) * bm25_saturation(length_stats.mean)
    scored = score_files(matches.withColumn("weight", weight), ["search_id"])
    return top_rows(
        scored.drop("asked", "matched"),
        [round_score("score").desc(), "file_name"],
        limit,
        ["search_id"],
    )


def search_prefixes(searches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (search_id, file_name, matched, score, rank) for the files that match every prefix in `terms`.

    Prefixes are resolved against the dictionary with an equi-join: each term is expanded into its own
    prefixes, but only at the lengths of the query prefixes that share its first letter.
    """
    frequencies = materialize_frequencies(corpus)
    query_prefixes = explode_search_terms(
        searches.withColumn("terms", F.array_remove("terms", ""))
    ).withColumnRenamed("term", "prefix")
    prefix_lengths = query_prefixes.select(
        F.substring("prefix", 1, 1).alias("initial"), F.length("prefix").alias("length")
    ).distinct()
    terms = document_frequencies(frequencies).withColumn(
        "initial", F.substring("term", 1, 1)
    )
    candidates = (
        Lookup(prefix_lengths, "initial")
        .join(terms, salt_by="term")
        .where(F.col("length") <= F.length("term"))
    )
    term_prefixes = candidates.select(
        "term", "df", F.left("term", "length").alias("prefix")
    )
    matched_terms = Lookup(query_prefixes, "prefix").join(term_prefixes, salt_by="term")
    matched_terms = matched_terms.groupBy("search_id", "asked", "term", "df").agg(
        F.collect_list("prefix").alias("prefixes")
    )

    by_file = with_weight(join_dictionary(frequencies, matched_terms)).groupBy(
        "search_id", "asked", "file_name"
    )
    scored = by_file.agg(
        F.count("*").alias("matched"),
        sum_in_term_order().alias("score"),
        F.size(F.array_distinct(F.flatten(F.collect_list("prefixes")))).alias(
            "covered"
        ),
    )
    return rank_hits(
        scored.where(F.col("covered") == F.col("asked")).drop("asked", "covered"),
        ["search_id"],
    )


def count_hits_by_facet(hits: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count hits by origin, category and month, returning (search_id, facet, facet_value, hits, best_file)."""
    file_metadata = corpus.select(
        "file_name", "origin", "category", utc_month("modified_at").alias("month")
    )
    enriched_hits = merge_join(
        hits, file_metadata.fillna(MISSING_FACET_VALUE, FACETS), "file_name"
    )
    facets = enriched_hits.unpivot(
        ["search_id", "file_name", "score"], FACETS, "facet", "facet_value"
    )
    return facets.groupBy("search_id", "facet", "facet_value").agg(
        F.count("*").alias("hits"),
        F.min(F.struct(-F.col("score"), "file_name"))["file_name"].alias("best_file"),
    )


class SavedSearchMatcher:
    """Prepares saved searches once and matches them against incoming file versions."""

    def __init__(self, searches: DataFrame):
        self.terms = Lookup(explode_terms_with_exclusions(searches), "term")

    def match(self, versions: DataFrame) -> DataFrame:
        """Return (search_id, change_id, file_name, occurrences) for versions with all required and no excluded terms."""
        frequencies = term_frequencies(
            versions.select("change_id", "file_name", "body")
        )
        matches = self.terms.join(frequencies, salt_by="change_id")
        match_counts = matches.groupBy(
            "search_id", "asked", "change_id", "file_name"
        ).agg(
            F.count("*").alias("matched"),
            F.sum("tf").alias("occurrences"),
            F.bool_or("bars").alias("barred"),
        )
        return filter_full_matches(match_counts.where(~F.col("barred"))).drop("barred")
