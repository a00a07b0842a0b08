"""Positional search: phrase matching, proximity ranking and snippets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import bind_once
from termloom.functions.text import distinct_terms, terms_of
from termloom.operators.indexing import tokenize
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import rank_rows
from termloom.operators.saved_searches import explode_search_terms

POSITION_SENTINEL = 2**62


def search_phrases(searches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (search_id, file_name, occurrences, first_position, score, rank) for files containing a search's phrase.

    Each matching token gives a candidate start position: its position minus its offset in the phrase. The
    phrase matches where all of its words give the same start position.
    """
    phrases = searches.select("search_id", F.array_compact("terms").alias("words"))
    phrase_terms = phrases.select(
        "search_id",
        F.size("words").alias("length"),
        F.posexplode("words").alias("offset", "term"),
    )
    term_matches = Lookup(phrase_terms, "term").join(
        tokenize(corpus.select("file_name", "body"))
    )
    start = F.col("position") - F.col("offset")
    candidate_starts = term_matches.groupBy(
        "search_id", "length", "file_name", start.alias("start")
    ).count()
    phrase_matches = candidate_starts.where(F.col("count") == F.col("length")).groupBy(
        "search_id", "file_name"
    )
    hits = phrase_matches.agg(
        F.count("*").alias("occurrences"), F.min("start").alias("first_position")
    )
    ranked = rank_rows(
        hits, [F.desc("occurrences"), "file_name"], ["search_id"], size_as="files"
    )
    return ranked.select(
        *hits.columns, (F.col("occurrences") / F.col("files")).alias("score"), "rank"
    )


def search_by_proximity(searches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (search_id, file_name, span, first_position, rank) for each hit's shortest span covering all query terms.

    A span that starts at an occurrence must extend to the first occurrence of every term, and to the next
    occurrence of each term that precedes its start. That is a running maximum, so one pass over a file's
    occurrences is enough and no self-join is needed.
    """
    term_matches = Lookup(explode_search_terms(searches), "term").join(
        tokenize(corpus.select("file_name", "body"))
    )
    file_window = Window.partitionBy("search_id", "file_name")
    term_window = file_window.orderBy("term", "position")
    is_first = ~F.lag("term").over(term_window).eqNullSafe(F.col("term"))
    next_position = F.when(
        F.lead("term").over(term_window) == F.col("term"),
        F.lead("position").over(term_window),
    )
    occurrences = term_matches.withColumns(
        {
            "first": F.when(is_first, F.col("position")),
            "next": next_position.otherwise(POSITION_SENTINEL),
        }
    )
    hits = occurrences.withColumn("held", F.count("first").over(file_window)).where(
        F.col("held") == F.col("asked")
    )

    preceding_window = file_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = F.greatest(
        F.max("first").over(file_window), F.max("next").over(preceding_window)
    )
    complete_spans = hits.withColumn("end", end).where(F.col("end") < POSITION_SENTINEL)
    span = F.struct(
        (F.col("end") - F.col("position") + 1).alias("span"),
        F.col("position").alias("first_position"),
    )
    shortest_spans = complete_spans.groupBy("search_id", "file_name").agg(
        F.min(span).alias("shortest")
    )
    return rank_rows(
        shortest_spans.select("search_id", "file_name", "shortest.*"),
        ["span", "file_name"],
        ["search_id"],
    )


def with_snippets(
    page: DataFrame, searches: DataFrame, corpus: DataFrame, context: int = 5
) -> DataFrame:
    """Add `snippet` to a page of hits: `context` terms on each side of the first match, with query terms highlighted."""
    hits_with_terms = merge_join(
        page,
        searches.select("search_id", distinct_terms("terms").alias("asked")),
        "search_id",
    )
    hits_with_body = Lookup(hits_with_terms, "file_name").join(
        corpus.select("file_name", "body"), salt_by=None
    )
    snippet = bind_once(
        terms_of("body"), lambda terms: _build_snippet(terms, F.col("asked"), context)
    )
    return hits_with_body.select(*page.columns, snippet.alias("snippet"))


def _build_snippet(terms: Column, query_terms: Column, context: int) -> Column:
    def slice_context(first_match: Column) -> Column:
        start = F.greatest(first_match - context, F.lit(1))
        return F.slice(terms, start, first_match + context + 1 - start)

    def highlight(term: Column) -> Column:
        return F.when(
            F.array_contains(query_terms, term), F.concat(F.lit("["), term, F.lit("]"))
        ).otherwise(term)

    match_positions = F.filter(
        F.transform(query_terms, lambda term: F.array_position(terms, term)),
        lambda position: position > 0,
    )
    return F.array_join(
        F.transform(
            bind_once(F.array_min(match_positions).cast("int"), slice_context),
            highlight,
        ),
        " ",
    )
