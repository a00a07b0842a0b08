"""Build postings, dictionaries and weight vectors from a corpus of (file_name, body).

Indexes are processed in flat form, with one row per term and file, so the rows of a frequent term can be
distributed across any number of tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.functions.formats import index_line, format_posting, format_tf
from termloom.functions.scoring import round_score, log_weight, ratio_weight
from termloom.functions.text import (
    TERM_PATTERN,
    term_counts,
    term_positions,
    extract_matching_terms,
    terms_of,
)
from termloom.operators.joins import Lookup
from termloom.operators.ordering import (
    sort_with_position,
    concat_in_order,
    last_per_key,
    rank_rows,
    top_rows,
)
from termloom.scratch import materialize


class PrunedIndex(NamedTuple):
    postings: DataFrame
    dropped_terms: DataFrame


def tokenize(corpus: DataFrame, pattern: str = TERM_PATTERN) -> DataFrame:
    """Explode `body` into one row per term occurrence, with its 1-based `position`."""
    passthrough_cols = [name for name in corpus.columns if name != "body"]
    occurrences = corpus.select(
        *passthrough_cols,
        F.posexplode(terms_of("body", pattern)).alias("position", "term")
    )
    return occurrences.withColumn("position", F.col("position").cast("long") + 1)


def term_frequencies(corpus: DataFrame, pattern: str = TERM_PATTERN) -> DataFrame:
    """Explode `body` into one row per file and term, with its term frequency `tf`."""
    passthrough_cols = [name for name in corpus.columns if name != "body"]
    return corpus.select(
        *passthrough_cols, F.inline(term_counts(terms_of("body", pattern)))
    )


def materialize_frequencies(
    corpus: DataFrame, include_terms: Sequence[str] | None = None
) -> DataFrame:
    """Materialize (file_name, term, tf) for reuse, optionally filtered to `include_terms`.

    Without a filter, one row per file is stored, which is far smaller and faster to read than one per posting.
    """
    if include_terms is not None:
        return materialize(
            corpus.select(
                "file_name",
                F.inline(term_counts(extract_matching_terms("body", include_terms))),
            )
        )
    counts_by_file = materialize(
        corpus.select("file_name", term_counts(terms_of("body")).alias("counts"))
    )
    return counts_by_file.select("file_name", F.inline("counts"))


def document_frequencies(frequencies: DataFrame) -> DataFrame:
    """Return (term, df). The input must be unique by term and file."""
    return frequencies.groupBy("term").agg(F.count("*").alias("df"))


def with_doc_frequency(
    frequencies: DataFrame, include_terms: Sequence[str] | None = None
) -> DataFrame:
    """Add each term's df. The input is read twice, so it should be materialized or cheap to recompute.

    With `include_terms`, only those terms are kept, and their few counts are broadcast without a size check.
    """
    if include_terms is None:
        return join_dictionary(frequencies, document_frequencies(frequencies))
    filtered = frequencies.where(F.col("term").isin(list(include_terms)))
    return filtered.join(F.broadcast(document_frequencies(filtered)), "term")


def join_dictionary(frequencies: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join rows unique by term and file to a term dictionary, using its `df` to identify hot keys.

    Most rows belong to a few frequent terms. Those are broadcast however large the dictionary is, so only the rows of
    rare terms are shuffled. `frequencies` may be read twice.
    """
    lookup = Lookup(dictionary, "term")
    if lookup.is_small:
        return lookup.join(frequencies)
    frequent, rare = lookup.split("df")
    key_counts = rare.table.groupBy("term").agg(F.max("df").alias("count"))
    return frequent.join(frequencies).unionByName(
        rare.join(frequent.join(frequencies, "left_anti"), key_counts=key_counts)
    )


def corpus_postings(
    corpus: DataFrame, include_terms: Sequence[str] | None = None
) -> DataFrame:
    """Return (term, file_name, tf, df). Filtering to `include_terms` doesn't change the counts for those terms."""
    return with_doc_frequency(
        materialize_frequencies(corpus, include_terms), include_terms
    )


def with_weight(postings: DataFrame) -> DataFrame:
    """Add a `weight` column equal to tf / df."""
    return postings.withColumn("weight", ratio_weight())


def log_weights(corpus: DataFrame) -> DataFrame:
    """Return postings with the TF-IDF weight tf * ln(N / df), where N counts all files, even those with no terms."""
    return corpus_postings(corpus).withColumn("weight", log_weight(corpus.count()))


def normalize_vectors(weights: DataFrame) -> DataFrame:
    """L2-normalize each file's positive weights. Files with no positive weights are dropped."""
    l2_norm = F.sqrt(
        F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("file_name"))
    )
    return weights.where(F.col("weight") > 0).withColumn(
        "weight", F.col("weight") / l2_norm
    )


def corpus_vectors(corpus: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF vectors as (file_name, term, weight), materialized for reuse."""
    return materialize(
        normalize_vectors(log_weights(corpus).select("file_name", "term", "weight"))
    )


def numbered_dictionary(frequencies: DataFrame) -> DataFrame:
    """Return (term_id, term, df), with 0-based term IDs assigned in code point order."""
    ranked = rank_rows(document_frequencies(frequencies), ["term"])
    return ranked.select((F.col("rank") - 1).alias("term_id"), "term", "df")


def term_statistics(frequencies: DataFrame) -> DataFrame:
    """Aggregate term frequencies into (term, df, total_tf, max_tf)."""
    return frequencies.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        F.max("tf").alias("max_tf"),
    )


def extract_keywords(weights: DataFrame, limit: int = 10) -> DataFrame:
    """Return (file_name, term, weight, rank) for each file's top terms by weight."""
    order_by = [round_score("weight").desc(), "term"]
    return top_rows(
        weights.select("file_name", "term", "weight"), order_by, limit, ["file_name"]
    )


def build_completions(
    dictionary: DataFrame, max_prefix_length: int = 6, limit: int = 5
) -> DataFrame:
    """Return (prefix, term, df, rank) for each prefix's top terms by document frequency."""
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_prefix_length)))
    prefixed = dictionary.withColumn("length", F.explode(lengths))
    prefixed = prefixed.select(F.left("term", "length").alias("prefix"), "term", "df")
    return top_rows(prefixed, [F.desc("df"), "term"], limit, ["prefix"])


def positional_postings(corpus: DataFrame) -> DataFrame:
    """Return (term, file_name, tf, positions), with the positions as an ascending array."""
    postings = corpus.select("file_name", F.inline(term_positions(terms_of("body"))))
    return postings.select(
        "term", "file_name", F.size("positions").cast("long").alias("tf"), "positions"
    )


def prune(corpus: DataFrame, max_doc_fraction: float = 0.5) -> PrunedIndex:
    """Drop terms that occur in only one file, or in more than `max_doc_fraction` of the files that have terms."""
    frequencies = materialize_frequencies(corpus)
    max_doc_freq = max_doc_fraction * frequencies.select("file_name").distinct().count()
    reason = F.when(F.col("df") == 1, "rare").when(F.col("df") > max_doc_freq, "common")
    terms = materialize(
        term_statistics(frequencies).select(
            "term", reason.alias("reason"), "df", "total_tf"
        )
    )
    retained_terms = terms.where(F.col("reason").isNull()).select("term", "df")
    return PrunedIndex(
        join_dictionary(frequencies, retained_terms),
        terms.where(F.col("reason").isNotNull()),
    )


def posting_lists(postings: DataFrame, block_size: int) -> DataFrame:
    """Return (term, block_no, df, postings): each term's (file_name, tf) sorted by file name, in blocks numbered from 1."""
    ranked = rank_rows(
        postings.select("term", "file_name", "tf", "df"), ["file_name"], ["term"]
    )
    block_no = F.floor((F.col("rank") - 1) / block_size) + 1
    block = collect_in_order(F.struct("file_name", "tf"), "rank")
    return ranked.groupBy("term", block_no.alias("block_no"), "df").agg(
        block.alias("postings")
    )


def format_index(corpus: DataFrame) -> DataFrame:
    """Build a text index of (term, df, index_line), with each term's full posting list on one line.

    Sorting the files rather than their postings produces the postings in order, so they are shuffled only
    once, as text.
    """
    frequencies = term_frequencies(
        sort_with_position(corpus.select("file_name", "body"), ["file_name"])
    )
    serialized = concat_in_order(
        frequencies, format_posting("file_name", "tf"), ["term"]
    )
    return serialized.select(
        "term",
        F.col("items").alias("df"),
        index_line("term", "joined", "items").alias("index_line"),
    )


def format_index_folders(
    postings: DataFrame, postings_per_line: int, verbatim: bool = False
) -> DataFrame:
    """Serialize postings to (folder_no, term, index_line) with bounded line length. A term's nth line goes in folder n.

    Every posting round-trips unchanged, unless `verbatim` prevents an ambiguous tf of 2 from being written as 2.0.
    """
    if postings_per_line < 1:
        raise ValueError("a line must hold at least one posting")
    if not verbatim:
        postings = postings.withColumn("tf", format_tf("file_name", "tf"))
    formatted_postings = F.transform(
        "postings", lambda posting: format_posting(posting["file_name"], posting["tf"])
    )
    line = index_line("term", F.array_join(formatted_postings, ","), "df")
    blocks = posting_lists(postings, postings_per_line)
    return blocks.select(
        F.col("block_no").alias("folder_no"), "term", line.alias("index_line")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each file's latest change, ordered by changed_at and then change_id. Deletes have a null body."""
    body = F.when(~F.col("deleted"), F.col("body"))
    versions = changes.select(
        "file_name", "changed_at", "change_id", body.alias("body")
    )
    return last_per_key(versions, ["file_name"], ["changed_at", "change_id"])
