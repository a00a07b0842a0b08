"""Validation and parsing of index folder lines, given as (load_ts, raw_line).

Lines with the same load_ts come from one folder, called a load. If a load has several valid lines for a term,
deduplication keeps the lexicographically greatest, so the result doesn't depend on line order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.formats import (
    is_blank,
    parse_doc_frequency,
    parse_postings,
    line_error_reason,
    parse_term,
)
from termloom.operators.indexing import with_doc_frequency, with_weight
from termloom.operators.joins import Lookup
from termloom.scratch import materialize


def key_lines_by_term(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a `term` column."""
    return lines.where(~is_blank("raw_line")).withColumn("term", parse_term("raw_line"))


def lines_for_terms(lines: DataFrame, terms: Sequence[str] | DataFrame) -> DataFrame:
    """Filter lines to `terms`, a list or a DataFrame with a `term` column, without parsing their payloads."""
    keyed_lines = key_lines_by_term(lines)
    if isinstance(terms, DataFrame):
        matched_lines = Lookup(terms.select("term").distinct(), "term").join(
            keyed_lines, "left_semi", salt_by="raw_line"
        )
    else:
        matched_lines = keyed_lines.where(F.col("term").isin(list(terms)))
    return matched_lines.select(*lines.columns)


def validate_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Drop blank lines and add `term` and an error `reason`, which is null for valid lines.

    With `strict`, the first malformed line fails the job instead.
    """
    reason = line_error_reason("raw_line")
    if strict:
        message = F.format_string(
            "malformed index line (%s) for '%s' in load %d", reason, "term", "load_ts"
        )
        reason = F.when(reason.isNotNull(), F.raise_error(message)).cast("string")
    return key_lines_by_term(lines).withColumn("reason", reason)


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return (load_ts, term, raw_line) for lines that passed validation."""
    return validated_lines.where(F.col("reason").isNull()).select(
        "load_ts", "term", "raw_line"
    )


def malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return (load_ts, raw_line, reason) for lines that failed validation."""
    return validated_lines.where(F.col("reason").isNotNull()).select(
        "load_ts", "raw_line", "reason"
    )


def deduplicate_lines(validated_lines: DataFrame) -> DataFrame:
    """Return (load_ts, term, raw_line), keeping the lexicographically greatest valid line per load and term."""
    valid_line = F.when(F.col("reason").isNull(), F.col("raw_line"))
    return (
        validated_lines.groupBy("load_ts", "term")
        .agg(F.max(valid_line).alias("raw_line"))
        .dropna(subset="raw_line")
    )


def parse_lines(valid_lines: DataFrame) -> DataFrame:
    """Parse valid lines into (load_ts, term, df, entries), leaving df and each entry's tf as written."""
    return valid_lines.select(
        "load_ts",
        "term",
        parse_doc_frequency("raw_line").alias("df"),
        parse_postings("raw_line").alias("entries"),
    )


def explode_postings(valid_lines: DataFrame) -> DataFrame:
    """Explode valid lines into (load_ts, term, file_name, tf, df), with tf and df as doubles. df is not recomputed."""
    lines_with_doc_freq = valid_lines.withColumn(
        "df", parse_doc_frequency("raw_line").cast("double")
    )
    postings = lines_with_doc_freq.select(
        "load_ts", "term", F.inline(parse_postings("raw_line")), "df"
    )
    return postings.withColumn("tf", F.col("tf").cast("double"))


def import_postings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Validate, deduplicate and parse lines into (load_ts, term, file_name, tf, df, weight)."""
    return with_weight(
        explode_postings(deduplicate_lines(validate_lines(lines, strict)))
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return (load_ts, raw_line, reason, copies) for each distinct line that is malformed or superseded."""
    validated_lines = materialize(
        validate_lines(
            lines.groupBy("load_ts", "raw_line").agg(F.count("*").alias("copies"))
        )
    )
    valid_lines = validated_lines.where(F.col("reason").isNull())
    key_stats = valid_lines.groupBy("load_ts", "term").agg(
        F.max("raw_line").alias("counted"), F.count("*").alias("lines")
    )
    retained_hashes = key_stats.where(F.col("lines") > 1).select(
        "load_ts", "term", F.sha2("counted", 256).alias("counted")
    )
    conflicting_lines = Lookup(retained_hashes, ["load_ts", "term"]).join(
        valid_lines, salt_by="raw_line"
    )
    superseded = conflicting_lines.where(
        F.sha2("raw_line", 256) != F.col("counted")
    ).withColumn("reason", F.lit("superseded"))
    columns = ["load_ts", "raw_line", "reason", "copies"]
    return (
        validated_lines.where(F.col("reason").isNotNull())
        .select(*columns)
        .unionByName(superseded.select(*columns))
    )


def merge_loads(postings: DataFrame) -> DataFrame:
    """Merge loads into one index of (term, file_name, tf, df, load_ts), keeping each file's latest load and recomputing df."""
    postings = materialize(postings.select("term", "file_name", "tf", "load_ts"))
    latest_loads = postings.groupBy("file_name").agg(F.max("load_ts").alias("load_ts"))
    latest_postings = materialize(
        Lookup(latest_loads, ["file_name", "load_ts"]).join(
            postings, "left_semi", salt_by="term"
        )
    )
    return with_doc_frequency(latest_postings).select(
        "term", "file_name", "tf", "df", "load_ts"
    )
