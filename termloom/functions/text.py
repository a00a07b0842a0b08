"""Text tokenization.

Each file is a single row, so term frequencies are computed per row and indexing starts without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.arrays import bind_once, map_runs

TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms_of(text: Column | str, pattern: str = TERM_PATTERN) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order. Null text yields an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def extract_matching_terms(text: Column | str, query_terms: Sequence[str]) -> Column:
    """Filter `terms_of(text)` to `query_terms`, skipping tokenization if none of them occurs as a substring."""

    def extract_matches(lower_text: Column) -> Column:
        terms = F.regexp_extract_all(lower_text, F.lit(TERM_PATTERN), 0)
        may_match = F.exists(
            F.lit(list(query_terms)), lambda term: lower_text.contains(term)
        )
        return F.when(
            may_match, F.filter(terms, lambda term: term.isin(list(query_terms)))
        ).otherwise(F.array())

    return bind_once(F.lower(text), extract_matches)


def term_counts(terms: Column) -> Column:
    """Return an array of (term, tf) with one entry per distinct term."""

    def count_runs(sorted_terms: Column) -> Column:
        def build_entry(start: Column, end: Column) -> Column:
            return F.struct(
                sorted_terms[start].alias("term"),
                (end - start).cast("long").alias("tf"),
            )

        return map_runs(sorted_terms, build_entry)

    return bind_once(F.sort_array(terms), count_runs)


def term_positions(terms: Column) -> Column:
    """Return an array of (term, positions) with one entry per distinct term. Positions are 1-based."""

    def group_positions(sorted_tokens: Column) -> Column:
        def build_entry(start: Column, end: Column) -> Column:
            positions = F.transform(
                F.sequence(start, end - 1),
                lambda index: sorted_tokens[index]["position"],
            )
            return F.struct(
                sorted_tokens[start]["term"].alias("term"), positions.alias("positions")
            )

        return bind_once(
            sorted_tokens["term"],
            lambda sorted_terms: map_runs(sorted_terms, build_entry),
        )

    tokens = F.transform(
        terms,
        lambda term, index: F.struct(term.alias("term"), (index + 1).alias("position")),
    )
    return bind_once(F.sort_array(tokens), group_positions)


def distinct_terms(query_terms: Column | str) -> Column:
    """Deduplicate query terms, drop nulls and sort ascending. A null array yields an empty array."""
    unique_terms = F.sort_array(F.array_distinct(F.array_compact(query_terms)))
    return F.coalesce(unique_terms, F.array().cast("array<string>"))
