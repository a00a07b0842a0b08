"""Queries that build indexes, term dictionaries and term weights from the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.formats import parse_doc_frequency, parse_term
from termloom.jobs.indexing import (
    build_index,
    build_live_index,
    build_phrase_index,
    build_weights,
    export_vectors,
    update_live_index,
)
from termloom.jobs.searching import run_saved_searches
from termloom.operators import indexing
from termloom.operators.ordering import rank_rows
from termloom.operators.spelling import group_spelling_variants
from termloom.plans.common import (
    SEARCH_TERMS_CTE,
    CORPUS_CTES,
    DOCUMENT_CTES,
    SCORE_SQL,
    VECTOR_CTES,
    corpus_ctes,
)
from termloom.scratch import new_scratch_path
from termloom.sources.corpus import (
    as_corpus,
    read_corpus,
    read_corpus_folder,
    write_corpus_folder,
)
from termloom.sources.outputs import write_table
from termloom.sources.stores import PositionalIndex
from termloom.sources.tables import read_table, table_path
from termloom.sources.text_folders import read_index_lines

FITTING_FILES_SQL = (
    r"(SELECT * FROM corpus_files WHERE regexp_full_match(file_name, '[^, \t\r\n\f]+'))"
)


def _read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, "corpus_files"))


def corpus_folder_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a directory of text files and read it back."""
    output = output or new_scratch_path(spark)
    write_corpus_folder(_read_corpus_files(spark, data_dir), output)
    return read_corpus_folder(spark, output)


CORPUS_FOLDER_SCAN_SQL = r"""
SELECT file_name, body, strlen(body) AS n_bytes FROM corpus_files
WHERE body <> '' AND strlen(file_name) <= 255 AND regexp_full_match(file_name, '[^_./:\x00][^/:\x00]*')"""


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term occurrence in the corpus, with its position in the file."""
    return indexing.tokenize(_read_corpus_files(spark, data_dir))


TERM_OCCURRENCES_SQL = f"WITH {CORPUS_CTES} SELECT * FROM occurrences"


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each file."""
    return indexing.term_frequencies(_read_corpus_files(spark, data_dir))


TERM_FREQUENCY_SQL = f"WITH {CORPUS_CTES} SELECT file_name, term, tf FROM frequencies"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that contain each term."""
    return indexing.document_frequencies(term_frequency(spark, data_dir))


DOCUMENT_FREQUENCY_SQL = f"WITH {CORPUS_CTES} SELECT DISTINCT term, df FROM postings"


def inverted_index(
    spark: SparkSession, data_dir: str, block_size: int = 1000
) -> DataFrame:
    """Return each term's posting list as JSON, split into blocks to limit row size. Supports any file name."""
    posting_lists = indexing.posting_lists(
        indexing.corpus_postings(_read_corpus_files(spark, data_dir)), block_size
    )
    return posting_lists.withColumn("postings", F.to_json("postings"))


INVERTED_INDEX_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, block_no, df, to_json(list(struct_pack(file_name, tf) ORDER BY file_name))::VARCHAR AS postings
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY file_name) + 999) // 1000 AS block_no FROM postings)
GROUP BY ALL"""


def build_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's inverted index as text and read its lines back."""
    output = output or new_scratch_path(spark)
    build_index(spark, table_path(data_dir, "corpus_files"), output)
    return read_index_lines(spark, output).select(
        parse_term("raw_line").alias("term"),
        parse_doc_frequency("raw_line").cast("long").alias("df"),
        F.col("raw_line").alias("index_line"),
    )


BUILD_INVERTED_INDEX_SQL = f"""
WITH {corpus_ctes(FITTING_FILES_SQL)}
SELECT term, df, term || chr(9) || string_agg(file_name || '-' || tf, ',' ORDER BY file_name) || ',' || df AS index_line
FROM postings GROUP BY term, df"""


def build_term_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tf / df weight of each term in each file and read the table back."""
    return build_weights(
        spark, table_path(data_dir, "corpus_files"), output or new_scratch_path(spark)
    )


BUILD_TERM_WEIGHTS_SQL = f"WITH {CORPUS_CTES} SELECT *, tf / df AS weight FROM postings"


def document_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tf / df term weights for `documents`, a generic table of IDs and text."""
    corpus = as_corpus(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return indexing.with_weight(indexing.corpus_postings(corpus)).withColumnRenamed(
        "file_name", "doc_id"
    )


DOCUMENT_WEIGHTS_SQL = f"""
WITH {DOCUMENT_CTES} SELECT term, file_name AS doc_id, tf, df, tf / df AS weight FROM postings"""


def log_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight, tf * ln(N / df), of each term in each file."""
    return indexing.log_weights(_read_corpus_files(spark, data_dir))


LOG_TERM_WEIGHTS_SQL = f"WITH {VECTOR_CTES} SELECT * FROM log_weights"


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term dictionary with frequency statistics, ranked by document frequency."""
    return rank_rows(
        indexing.term_statistics(term_frequency(spark, data_dir)),
        [F.desc("df"), "term"],
    )


TERM_STATISTICS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf, row_number() OVER (ORDER BY df DESC, term) AS rank
FROM postings GROUP BY term, df"""


def positional_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a positional index keyed by term and read it back."""
    index = PositionalIndex.open_or_create(spark, output or new_scratch_path(spark))
    index.replace(indexing.positional_postings(_read_corpus_files(spark, data_dir)))
    return index.read().withColumn(
        "positions", F.array_join(F.col("positions").cast("array<string>"), ",")
    )


POSITIONAL_INDEX_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, file_name, count(*) AS tf, string_agg(position, ',' ORDER BY position) AS positions
FROM occurrences GROUP BY ALL"""


def prune_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index without stop words or terms found in only one file, and return the dropped terms."""
    pruned = indexing.prune(_read_corpus_files(spark, data_dir))
    write_table(pruned.postings, output or new_scratch_path(spark))
    return pruned.dropped_terms


PRUNE_INDEX_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, if(df = 1, 'rare', 'common') AS reason, df, sum(tf)::BIGINT AS total_tf
FROM postings WHERE df = 1 OR 2 * df > (SELECT count(DISTINCT file_name) FROM postings) GROUP BY term, df"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each file by TF-IDF weight."""
    return indexing.extract_keywords(log_term_weights(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
WITH {VECTOR_CTES}
SELECT file_name, term, weight,
    row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 9) DESC, term) AS rank
FROM log_weights QUALIFY rank <= 10"""


def file_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dictionary of term IDs and a sparse L2-normalized vector per file, and return the vectors."""
    return export_vectors(
        spark, table_path(data_dir, "corpus_files"), output or new_scratch_path(spark)
    )


FILE_VECTORS_SQL = f"""
WITH {VECTOR_CTES}
SELECT file_name, term_id, term, weight
FROM vectors
JOIN (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM postings GROUP BY term) USING (term)"""


def complete_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the top five terms by df for each prefix of up to six characters."""
    return indexing.build_completions(document_frequency(spark, data_dir))


COMPLETE_TERMS_SQL = f"""
WITH {CORPUS_CTES}
SELECT left(term, n) AS prefix, term, df, row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term) AS rank
FROM (SELECT DISTINCT term, df FROM postings) JOIN range(1, 7) AS lengths(n) ON n <= length(term)
QUALIFY rank <= 5"""


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspellings and inflected forms under the variant with the highest document frequency."""
    return group_spelling_variants(document_frequency(spark, data_dir))


SPELLING_VARIANT_GROUPS_SQL = rf"""
WITH RECURSIVE {CORPUS_CTES},
words AS (SELECT DISTINCT term, df FROM postings WHERE regexp_full_match(term, '\p{{L}}+') AND length(term) >= 7),
shortened AS (
    SELECT term, place, term[:place - 1] || term[place + 1:] AS rest
    FROM (SELECT term, unnest(range(1, length(term) + 1)) AS place FROM words)),
links AS MATERIALIZED (
    SELECT one.term AS a, other.term AS b FROM shortened one JOIN shortened other USING (place, rest) WHERE a <> b
    UNION SELECT unnest([s.term, rest]), unnest([rest, s.term]) FROM shortened s JOIN words w ON rest = w.term),
reach(term, member) AS (SELECT a, b FROM links UNION SELECT term, b FROM reach JOIN links ON member = a)
SELECT reach.term, own.df, first(member ORDER BY other.df DESC, member) AS head_term, count(*) AS group_size
FROM reach JOIN words own USING (term) JOIN words other ON member = other.term GROUP BY ALL"""


def update_index_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus index, merge `corpus_changes` into it, and return its weighted postings."""
    output = output or new_scratch_path(spark)
    build_live_index(spark, table_path(data_dir, "corpus_files"), output)
    return (
        update_live_index(spark, table_path(data_dir, "corpus_changes"), output)
        .postings()
        .drop("change_id")
    )


UPDATE_INDEX_INCREMENTALLY_SQL = f"""
WITH deciding AS (
    SELECT * FROM corpus_changes
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1),
present AS (
    SELECT file_name, body FROM corpus_files ANTI JOIN deciding USING (file_name)
    UNION ALL SELECT file_name, body FROM deciding WHERE NOT deleted),
{corpus_ctes("present")}
SELECT *, tf / df AS weight FROM postings"""


def search_live_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus index, merge `corpus_changes` into it, and run all saved searches using only the index."""
    output = output or new_scratch_path(spark)
    build_live_index(spark, table_path(data_dir, "corpus_files"), output)
    update_live_index(spark, table_path(data_dir, "corpus_changes"), output)
    return run_saved_searches(spark, output, table_path(data_dir, "saved_searches"))


SEARCH_LIVE_INDEX_SQL = f"""
WITH {SEARCH_TERMS_CTE}
SELECT search_id, file_name, {SCORE_SQL} AS score,
    row_number() OVER (PARTITION BY search_id ORDER BY score DESC, file_name) AS rank
FROM asked JOIN ({UPDATE_INDEX_INCREMENTALLY_SQL}) USING (term)
GROUP BY search_id, file_name, asked HAVING count(*) = asked"""


def discover_phrases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the corpus's bigram collocations as terms, with a weight for each file that contains them."""
    return build_phrase_index(
        spark, table_path(data_dir, "corpus_files"), output or new_scratch_path(spark)
    )


DISCOVER_PHRASES_SQL = f"""
WITH {CORPUS_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS a, count(*) OVER () AS total FROM occurrences),
pairs AS (
    SELECT term || ' ' || lead(term) OVER in_file AS phrase, file_name, a * lead(a) OVER in_file AS chance, total
    FROM counted WINDOW in_file AS (PARTITION BY file_name ORDER BY position))
SELECT phrase, file_name, tf, df, tf / df AS weight, n * total / chance AS lift
FROM (
    SELECT *, count(*) OVER (PARTITION BY phrase) AS df, sum(tf) OVER (PARTITION BY phrase) AS n
    FROM (SELECT *, count(*) AS tf FROM pairs WHERE phrase IS NOT NULL GROUP BY ALL))
WHERE df >= 5 AND n * total >= 10 * chance"""
