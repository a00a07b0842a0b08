"""Search plans for a corpus with no stored index: single queries, saved searches and query by example."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import expansion, positional, saved_searches
from termloom.operators.evaluation import ranking_quality
from termloom.operators.indexing import corpus_vectors
from termloom.operators.requests import get_distinct_search_terms
from termloom.operators.results import build_ranked_list_parts
from termloom.operators.search import rank_hits, search_corpus
from termloom.operators.similarity import most_alike, newest_per_origin
from termloom.plans.common import (
    SEARCH_TERMS_CTE,
    CORPUS_CTES,
    DOCUMENT_CTES,
    HITS_CTES,
    SCORE_SQL,
    DEFAULT_QUERY_TERMS,
    VECTOR_CTES,
    default_search_sql,
)
from termloom.sources.corpus import as_corpus
from termloom.sources.tables import read_table


def _read_searches_and_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_searches"), read_table(
        spark, data_dir, "corpus_files"
    )


def search_files(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Rank the corpus files that contain all query terms."""
    return search_corpus(read_table(spark, data_dir, "corpus_files"), terms)


SEARCH_FILES_SQL = f"WITH {CORPUS_CTES} {default_search_sql('postings')}"


def search_documents(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("thble", "thing")
) -> DataFrame:
    """Run the corpus search on `documents`, as an example of searching any table with ID and text columns."""
    corpus = as_corpus(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return search_corpus(corpus, terms).withColumnRenamed("file_name", "doc_id")


SEARCH_DOCUMENTS_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT file_name AS doc_id, {SCORE_SQL} AS score, row_number() OVER (ORDER BY score DESC, file_name) AS rank
FROM postings WHERE term IN ('thble', 'thing') GROUP BY file_name HAVING count(*) = 2"""


def search_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ranked hits for each saved search."""
    return rank_hits(
        saved_searches.find_all_terms_hits(*_read_searches_and_corpus(spark, data_dir)),
        ["search_id"],
    )


SEARCH_MANY_SQL = f"WITH {HITS_CTES} SELECT * FROM hits"


def saved_search_answers(
    spark: SparkSession, data_dir: str, files_per_line: int = 1000
) -> DataFrame:
    """Format each saved search's full ranked list as numbered lines. A search with no hits still gets one line."""
    searches, corpus = _read_searches_and_corpus(spark, data_dir)
    return build_ranked_list_parts(
        saved_searches.find_all_terms_hits(searches, corpus),
        searches.select("search_id"),
        files_per_line,
    )


SAVED_SEARCH_ANSWERS_SQL = f"""
WITH {HITS_CTES}
SELECT search_id, (coalesce(rank, 1) + 999) // 1000 AS part_no, count(file_name) AS files,
    'output' || chr(9) || coalesce(string_agg(file_name, ',' ORDER BY rank), 'Nothing relative found') AS ranked_line
FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY search_id, part_no"""


def search_any_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 files matching any term of each saved search, ranked by match count, then score."""
    return saved_searches.search_any(*_read_searches_and_corpus(spark, data_dir))


SEARCH_ANY_TERMS_SQL = f"""
WITH {CORPUS_CTES}, {SEARCH_TERMS_CTE}
SELECT search_id, file_name, count(*) AS matched, {SCORE_SQL} AS score,
    row_number() OVER (PARTITION BY search_id ORDER BY matched DESC, score DESC, file_name) AS rank
FROM asked JOIN postings USING (term) GROUP BY search_id, file_name QUALIFY rank <= 100"""


def search_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, rank the files that contain all required terms and no excluded terms."""
    return saved_searches.search_excluding(*_read_searches_and_corpus(spark, data_dir))


SEARCH_WITH_EXCLUSIONS_SQL = f"""
WITH {HITS_CTES},
barred AS (SELECT * FROM (SELECT search_id, unnest(unwanted) AS term FROM saved_searches) JOIN postings USING (term))
SELECT search_id, file_name, score, row_number() OVER (PARTITION BY search_id ORDER BY hits.rank) AS rank
FROM hits ANTI JOIN barred USING (search_id, file_name)"""


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain each saved search's terms as an exact phrase."""
    return positional.search_phrases(*_read_searches_and_corpus(spark, data_dir))


SEARCH_PHRASE_SQL = f"""
WITH {CORPUS_CTES},
words AS (
    SELECT search_id, words[1] AS first_word, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS shift
    FROM (SELECT search_id, [term FOR term IN terms IF term IS NOT NULL] AS words FROM saved_searches)),
starts AS (
    SELECT search_id, s.file_name, s.position
    FROM words JOIN occurrences s ON s.term = first_word
    LEFT JOIN occurrences o ON o.file_name = s.file_name AND o.position = s.position + shift
    GROUP BY ALL HAVING bool_and(o.term IS NOT DISTINCT FROM word))
SELECT search_id, file_name, count(*) AS occurrences, min(position) AS first_position,
    count(*) / count(*) OVER (PARTITION BY search_id) AS score,
    row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, file_name) AS rank
FROM starts GROUP BY search_id, file_name"""


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved search's hits by term proximity."""
    return positional.search_by_proximity(*_read_searches_and_corpus(spark, data_dir))


SEARCH_PROXIMITY_SQL = f"""
WITH {CORPUS_CTES}, {SEARCH_TERMS_CTE},
starts AS (
    SELECT a.search_id, a.asked, o.file_name, o.position, needed.term
    FROM asked a JOIN occurrences o USING (term) JOIN asked needed ON a.search_id = needed.search_id),
stretches AS (
    SELECT search_id, s.file_name, max(o.position) - s.position + 1 AS span, s.position AS first_position
    FROM starts s ASOF JOIN occurrences o ON s.file_name = o.file_name AND s.term = o.term AND s.position <= o.position
    GROUP BY search_id, asked, s.file_name, s.position HAVING count(*) = asked)
SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY span, file_name) AS rank
FROM (
    SELECT * FROM stretches
    QUALIFY row_number() OVER (PARTITION BY search_id, file_name ORDER BY span, first_position) = 1)"""


def search_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches, treating each term as a prefix."""
    return saved_searches.search_prefixes(*_read_searches_and_corpus(spark, data_dir))


SEARCH_PREFIX_SQL = f"""
WITH {CORPUS_CTES},
prefixes AS (SELECT search_id, list_distinct([entry FOR entry IN terms IF entry <> '']) AS entries FROM saved_searches),
matches AS (
    SELECT search_id, len(entries) AS asked, term, [entry FOR entry IN entries IF starts_with(term, entry)] AS met
    FROM prefixes, (SELECT DISTINCT term FROM postings))
SELECT search_id, file_name, count(*) AS matched, {SCORE_SQL} AS score,
    row_number() OVER (PARTITION BY search_id ORDER BY score DESC, file_name) AS rank
FROM matches JOIN postings USING (term) WHERE len(met) > 0
GROUP BY search_id, file_name, asked HAVING list_unique(flatten(list(met))) = asked"""


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files by BM25 score for each saved search."""
    return saved_searches.search_bm25(*_read_searches_and_corpus(spark, data_dir))


SEARCH_BM25_SQL = f"""
WITH {CORPUS_CTES}, {SEARCH_TERMS_CTE},
files AS (
    SELECT file_name, count(*) AS l, count(*) OVER () AS n, avg(count(*)) OVER () AS a
    FROM occurrences GROUP BY file_name)
SELECT search_id, file_name,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * l / a))) AS score,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, file_name) AS rank
FROM asked JOIN postings USING (term) JOIN files USING (file_name) GROUP BY search_id, file_name QUALIFY rank <= 10"""


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits for each saved search, with highlighted snippets."""
    searches, corpus = _read_searches_and_corpus(spark, data_dir)
    top_hits = rank_hits(
        saved_searches.find_all_terms_hits(searches, corpus), ["search_id"], limit=10
    )
    return positional.with_snippets(top_hits.drop("score"), searches, corpus)


SEARCH_SNIPPETS_SQL = f"""
WITH {HITS_CTES},
page AS (
    SELECT search_id, file_name, rank, min(position) AS centre
    FROM hits JOIN asked USING (search_id) JOIN occurrences USING (file_name, term) WHERE rank <= 10 GROUP BY ALL)
SELECT search_id, file_name, rank,
    string_agg(if(asked.asked IS NULL, term, '[' || term || ']'), ' ' ORDER BY position) AS snippet
FROM page JOIN occurrences USING (file_name) LEFT JOIN asked USING (search_id, term)
WHERE abs(position - centre) <= 5 GROUP BY ALL"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's hits by origin, category and month, with the top-ranked file per facet value."""
    searches, corpus = _read_searches_and_corpus(spark, data_dir)
    return saved_searches.count_hits_by_facet(
        saved_searches.find_all_terms_hits(searches, corpus), corpus
    )


SEARCH_FACETS_SQL = f"""
WITH {HITS_CTES}
SELECT search_id, facet, coalesce(value, '(none)') AS facet_value, count(*) AS hits,
    arg_min(file_name, rank) AS best_file
FROM (
    SELECT hits.*, unnest(['origin', 'category', 'month']) AS facet,
        unnest([origin, category, strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m')]) AS value
    FROM hits JOIN corpus_files USING (file_name))
GROUP BY ALL"""


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved search's ranking against the relevance judgments."""
    searches, corpus = _read_searches_and_corpus(spark, data_dir)
    hits = saved_searches.find_all_terms_hits(searches, corpus)
    return ranking_quality(searches, hits, read_table(spark, data_dir, "judgments"))


EVALUATE_RANKING_SQL = f"""
WITH {HITS_CTES},
gains AS (
    SELECT search_id, file_name, max(grade) AS gain FROM judgments SEMI JOIN saved_searches USING (search_id)
    WHERE grade IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT search_id, gain, row_number() OVER (PARTITION BY search_id ORDER BY gain DESC) AS ideal,
        if(rank IS NULL, NULL, row_number() OVER (PARTITION BY search_id ORDER BY rank NULLS LAST)) AS place
    FROM gains LEFT JOIN hits USING (search_id, file_name))
SELECT search_id, count(*) AS judged, count(*) FILTER (gain >= 2 AND place <= 10) / 10 AS precision_at_10,
    count(place) FILTER (gain >= 2) / count(*) FILTER (gain >= 2) AS recall,
    coalesce(1 / min(place) FILTER (gain >= 2), 0) AS reciprocal_rank,
    coalesce(sum(gain / log2(place + 1)) FILTER (place <= 10), 0) / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10)
        AS ndcg_at_10
FROM placed GROUP BY search_id HAVING max(gain) >= 2"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 related terms for each saved search term, by Jaccard similarity of their file sets."""
    searches, corpus = _read_searches_and_corpus(spark, data_dir)
    return expansion.find_related_terms(get_distinct_search_terms(searches), corpus)


RELATED_TERMS_SQL = f"""
WITH {CORPUS_CTES}
SELECT a.term, b.term AS related_term, count(*) AS shared_files, shared_files / (a.df + b.df - shared_files) AS overlap,
    row_number() OVER (PARTITION BY a.term ORDER BY overlap DESC, b.term) AS rank
FROM postings a JOIN postings b USING (file_name)
WHERE a.term IN (SELECT unnest(terms) FROM saved_searches) AND a.term <> b.term
GROUP BY a.term, b.term, a.df, b.df HAVING shared_files >= 2 QUALIFY rank <= 10"""


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 files most similar to the latest file from each origin."""
    corpus = read_table(spark, data_dir, "corpus_files")
    vectors = corpus_vectors(corpus)
    return most_alike(newest_per_origin(corpus, vectors), vectors)


MORE_LIKE_THIS_SQL = f"""
WITH {VECTOR_CTES},
examples AS (
    SELECT file_name FROM corpus_files SEMI JOIN vectors USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY modified_at DESC, file_name) = 1)
SELECT a.file_name AS example_file, b.file_name, sum(a.weight * b.weight) AS similarity,
    row_number() OVER (PARTITION BY a.file_name ORDER BY round(similarity, 9) DESC, b.file_name) AS rank
FROM examples JOIN vectors a USING (file_name) JOIN vectors b ON a.term = b.term AND a.file_name <> b.file_name
GROUP BY a.file_name, b.file_name QUALIFY rank <= 10"""


def search_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved search by three terms using pseudo-relevance feedback and return its top 10 files."""
    return expansion.search_with_feedback(*_read_searches_and_corpus(spark, data_dir))


_FEEDBACK_STEP_SQL = """
best_{done} AS (
    SELECT search_id, file_name, sum(weight) AS score,
        row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, file_name) AS rank
    FROM terms_{done} JOIN log_weights USING (term) GROUP BY search_id, file_name QUALIFY rank <= 10),
terms_{step} AS MATERIALIZED (
    SELECT * FROM terms_{done} UNION ALL
    SELECT search_id, term, {step}
    FROM best_{done} JOIN log_weights USING (file_name) ANTI JOIN terms_{done} USING (search_id, term)
    GROUP BY search_id, term
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(sum(weight), 9) DESC, term) = 1)"""

SEARCH_WITH_FEEDBACK_SQL = f"""
WITH {VECTOR_CTES}, {SEARCH_TERMS_CTE},
terms_0 AS (SELECT search_id, term, 0 AS step FROM asked),
{",".join(_FEEDBACK_STEP_SQL.format(done=i, step=i + 1) for i in range(4))}
SELECT * FROM best_3 JOIN (
    SELECT search_id, coalesce(string_agg(term, ' ' ORDER BY step) FILTER (step > 0), '') AS added_terms
    FROM terms_3 GROUP BY search_id) USING (search_id)"""


def search_by_association(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Score files by propagating relevance from the query terms. Files without those terms can also score."""
    return expansion.propagate_relevance(
        read_table(spark, data_dir, "corpus_files"), terms
    )


_ASSOCIATION_STEP_SQL = """
files_{step} AS MATERIALIZED (
    SELECT file_name, sum(mass * to_file) AS score FROM terms_{done} JOIN links USING (term) GROUP BY file_name),
terms_{step} AS MATERIALIZED (
    SELECT term, sum(mass) AS mass FROM (
        SELECT term, 0.85 * score * to_term AS mass FROM files_{step} JOIN links USING (file_name)
        UNION ALL SELECT term, 0.15 * mass FROM terms_0)
    GROUP BY term)"""

SEARCH_BY_ASSOCIATION_SQL = f"""
WITH {CORPUS_CTES},
links AS MATERIALIZED (
    SELECT term, file_name, tf / sum(tf) OVER (PARTITION BY term) AS to_file,
        tf / df / sum(tf / df) OVER (PARTITION BY file_name) AS to_term
    FROM postings),
terms_0 AS (SELECT term, 1 / count(*) OVER () AS mass FROM postings WHERE term IN {DEFAULT_QUERY_TERMS} GROUP BY term),
{",".join(_ASSOCIATION_STEP_SQL.format(done=i, step=i + 1) for i in range(10))}
SELECT * FROM files_10"""
