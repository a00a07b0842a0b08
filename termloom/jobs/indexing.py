"""Jobs that index a corpus: a directory of text files, or a Parquet table with file_name and body columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.formats import is_valid_file_name, is_ambiguous_posting
from termloom.functions.scoring import log_weight
from termloom.operators.indexing import (
    corpus_postings,
    format_index,
    format_index_folders,
    join_dictionary,
    log_weights,
    numbered_dictionary,
    materialize_frequencies,
    normalize_vectors,
    with_weight,
)
from termloom.operators.phrases import phrase_postings
from termloom.session import job_title
from termloom.sources.corpus import read_corpus
from termloom.sources.live_index import LiveIndex
from termloom.sources.outputs import validate_paths, write_lines, write_table
from termloom.sources.segments import estimate_bucket_count
from termloom.sources.stores import PhraseIndex
from termloom.sources.tables import TABLES, read_parquet


def default_quarantine_path(output: str) -> str:
    """Return the default quarantine path for records that can't be written as text to `output`."""
    return f"{output.rstrip('/')}.quarantine"


def build_index(
    spark: SparkSession,
    corpus: str,
    output: str,
    title: str = "build index",
    quarantine: str | None = None,
    postings_per_line: int | None = None,
) -> None:
    """Write the inverted index of a corpus to a directory of text files, one line per term.

    The format doesn't support file names containing commas or whitespace. These files are excluded from all
    counts and written to the quarantine table instead.

    A single-line posting list is processed by one task and limited to 2 GB. For a large corpus, set `postings_per_line`
    to write each term's nth line to `output`/folder_no=<n>; the loaders read all partitions as one index. This mode
    also disambiguates names like `scan-1e`. Without it, such files are indexed and also reported in quarantine.
    """
    quarantine = quarantine or default_quarantine_path(output)
    validate_paths(spark, [corpus], [output, quarantine])
    with job_title(spark, title):
        files = read_corpus(spark, corpus)
        has_valid_name = is_valid_file_name("file_name")
        is_ambiguous = is_ambiguous_posting("file_name", F.lit(1)) & F.lit(
            postings_per_line is None
        )
        reason = F.when(~has_valid_name, "unfit_name").when(
            is_ambiguous, "written_but_ambiguous"
        )
        write_table(
            files.withColumn("reason", reason).dropna(subset="reason"), quarantine
        )
        if postings_per_line is None:
            write_lines(format_index(files.where(has_valid_name)), "index_line", output)
        else:
            lines = format_index_folders(
                corpus_postings(files.where(has_valid_name)), postings_per_line
            )
            write_lines(lines, "index_line", output, ["folder_no"])


def build_weights(
    spark: SparkSession,
    corpus: str,
    output: str,
    title: str = "build weights",
    scheme: str = "ratio",
) -> DataFrame:
    """Write a table of term weights for each file and return the written table.

    `scheme` is either 'ratio' for tf / df or 'log' for tf * ln(N / df).
    """
    if scheme not in ("ratio", "log"):
        raise ValueError(f"the scheme must be 'ratio' or 'log', not {scheme!r}")
    validate_paths(spark, [corpus], [output])
    with job_title(spark, title):
        files = read_corpus(spark, corpus)
        weights = (
            log_weights(files)
            if scheme == "log"
            else with_weight(corpus_postings(files))
        )
        return write_table(weights, output)


def export_vectors(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write term IDs to `output`/dictionary and unit-length document vectors to `output`/vectors."""
    validate_paths(spark, [corpus], [output])
    files = read_corpus(spark, corpus)
    frequencies = materialize_frequencies(files)
    dictionary = write_table(numbered_dictionary(frequencies), f"{output}/dictionary")
    weights = join_dictionary(frequencies, dictionary).withColumn(
        "weight", log_weight(files.count())
    )
    return write_table(
        normalize_vectors(weights.select("file_name", "term_id", "term", "weight")),
        f"{output}/vectors",
    )


def build_phrase_index(
    spark: SparkSession,
    corpus: str,
    output: str,
    least_files: int = 5,
    least_lift: int = 10,
) -> DataFrame:
    """Find bigram collocations in a corpus, write their postings keyed by phrase, and return the written table."""
    validate_paths(spark, [corpus], [output])
    postings = phrase_postings(read_corpus(spark, corpus), least_files, least_lift)
    index = PhraseIndex.open_or_create(
        spark, output, estimate_bucket_count(spark, [corpus])
    )
    index.replace(postings)
    return index.read().withColumnRenamed("term", "phrase")


def build_live_index(
    spark: SparkSession, corpus: str, index: str, buckets: int | None = None
) -> LiveIndex:
    """Index a corpus into a live index that supports incremental updates."""
    validate_paths(spark, [corpus], [index])
    files = read_corpus(spark, corpus)
    live_index = LiveIndex.open_or_create(
        spark,
        index,
        estimate_bucket_count(spark, [corpus]) if buckets is None else buckets,
    )
    live_index.build(files)
    return live_index


def update_live_index(spark: SparkSession, changes: str, index: str) -> LiveIndex:
    """Merge a table of changes into a live index. The merge is idempotent and doesn't read unchanged files."""
    live_index = LiveIndex(spark, index)
    live_index.apply(read_parquet(spark, changes, TABLES["corpus_changes"]))
    return live_index
