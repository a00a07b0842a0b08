"""Default search terms and SQL fragments shared by the predefined queries."""

# The default query, used to demonstrate and compare all search paths.
DEFAULT_QUERY_TERMS = ("zip", "00")


def tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def parse_number_sql(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END)"""


def corpus_ctes(corpus: str) -> str:
    """Build the `occurrences`, `frequencies` and `postings` CTEs for a relation with file_name and body."""
    return f"""
occurrences AS (
    SELECT file_name, generate_subscripts(terms, 1) AS position, unnest(terms) AS term
    FROM (SELECT file_name, {tokenize_sql("body")} AS terms FROM {corpus})),
frequencies AS (SELECT term, file_name, count(*) AS tf FROM occurrences GROUP BY ALL),
postings AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM frequencies)"""


def cell_ctes(writes: str, prefix: str = "cell") -> str:
    """Build the `<prefix>s` (latest cells) and `<prefix>_postings` CTEs for a relation of writes."""
    return f"""
{prefix}s AS (
    SELECT * FROM {writes}
    QUALIFY row_number() OVER (
        PARTITION BY term, col_family, qualifier ORDER BY ts DESC, cell_value DESC NULLS LAST) = 1),
{prefix}_postings AS (
    SELECT t.term, t.qualifier AS file_name, t.cell_value AS tf_text, d.cell_value AS df_text,
        {parse_number_sql("t.cell_value")} AS tf, {parse_number_sql("d.cell_value")} AS df
    FROM {prefix}s t JOIN {prefix}s d USING (term)
    WHERE t.col_family = 'tf' AND d.col_family = 'df' AND d.qualifier = 'value' AND tf IS NOT NULL AND df > 0)"""


def default_search_sql(postings: str) -> str:
    """Build SQL that returns (file_name, score, rank) for the default query over a relation of postings."""
    return f"""
SELECT file_name, {SCORE_SQL} AS score, row_number() OVER (ORDER BY score DESC, file_name) AS rank
FROM {postings} WHERE term IN {DEFAULT_QUERY_TERMS} GROUP BY file_name HAVING count(*) = {len(DEFAULT_QUERY_TERMS)}"""


SCORE_SQL = (
    "list_reduce(list(tf / df ORDER BY term), lambda total, weight: total + weight)"
)

CORPUS_CTES = corpus_ctes("corpus_files")

DOCUMENT_CTES = corpus_ctes("(SELECT doc_id AS file_name, text AS body FROM documents)")

VECTOR_CTES = f"""{CORPUS_CTES},
log_weights AS (SELECT *, tf * ln((SELECT count(*) FROM corpus_files) / df) AS weight FROM postings),
vectors AS (
    SELECT file_name, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_name)) AS weight
    FROM log_weights WHERE weight > 0)"""

SEARCH_TERMS_CTE = """
asked AS (
    SELECT search_id, term, count(*) OVER (PARTITION BY search_id) AS asked
    FROM (SELECT DISTINCT search_id, unnest(terms) AS term FROM saved_searches) WHERE term IS NOT NULL)"""

HITS_CTES = f"""{CORPUS_CTES}, {SEARCH_TERMS_CTE},
hits AS (
    SELECT search_id, file_name, {SCORE_SQL} AS score,
        row_number() OVER (PARTITION BY search_id ORDER BY score DESC, file_name) AS rank
    FROM asked JOIN postings USING (term) GROUP BY search_id, file_name, asked HAVING count(*) = asked)"""

REQUEST_TERMS_CTE = """
requested AS (
    SELECT request_id, backend, term, count(*) OVER (PARTITION BY request_id) AS asked
    FROM (SELECT DISTINCT request_id, backend, unnest(terms) AS term FROM search_requests) WHERE term IS NOT NULL)"""

_POSTING_PATTERN = r"'^(.+?)-([0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)$'"

LINE_CTES = rf"""
keyed_lines AS (
    SELECT load_ts, raw_line, if(len(fields) = 1, ' ', fields[1]) AS term,
        string_split(rtrim(coalesce(fields[2], fields[1]), ','), ',') AS items
    FROM (SELECT *, regexp_extract_all(raw_line, '[^ \t\r\n\f]+') AS fields FROM index_lines)
    WHERE len(fields) > 0),
checked_lines AS (
    SELECT *, items[-1] AS df, CASE
        WHEN coalesce({parse_number_sql("items[-1]")}, 0) = 0 THEN 'bad_df'
        WHEN len([1 FOR item IN items[:-2] IF {parse_number_sql(f"regexp_extract(item, {_POSTING_PATTERN}, 2)")} IS NULL]) > 0
        THEN 'bad_posting' END AS reason
    FROM keyed_lines),
sound_lines AS (SELECT DISTINCT load_ts, term, raw_line, items, df FROM checked_lines WHERE reason IS NULL),
counted_lines AS (
    SELECT * FROM sound_lines QUALIFY row_number() OVER (PARTITION BY load_ts, term ORDER BY raw_line DESC) = 1),
sound_entries AS (
    SELECT load_ts, term, line, regexp_extract(item, {_POSTING_PATTERN}, 1) AS file_name,
        arg_max(regexp_extract(item, {_POSTING_PATTERN}, 2), place) AS tf, df
    FROM (
        SELECT load_ts, term, md5(raw_line) AS line, df, unnest(items[:-2]) AS item,
            generate_subscripts(items[:-2], 1) AS place
        FROM sound_lines)
    GROUP BY ALL),
line_entries AS (
    SELECT load_ts, term, file_name, tf, df
    FROM sound_entries SEMI JOIN (SELECT load_ts, md5(raw_line) AS line FROM counted_lines) USING (load_ts, line)),
line_postings AS (SELECT load_ts, term, file_name, tf::DOUBLE AS tf, df::DOUBLE AS df FROM line_entries),
line_cells AS (
    SELECT term, 'tf' AS col_family, file_name AS qualifier, tf AS cell_value, load_ts AS ts FROM line_entries
    UNION ALL SELECT term, 'df', 'value', df, load_ts FROM counted_lines)"""

SCORES_CTE = rf"""
scores AS (
    SELECT run_id, fields[1] AS file_name, {parse_number_sql("fields[2]")} AS score
    FROM (SELECT *, regexp_extract_all(raw_line, '[^ \t\r\n\f]+') AS fields FROM result_lines)
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY raw_line DESC) = 1)"""

CELL_CTES = cell_ctes("term_cells")

ROW_CTES = f"""
row_dfs AS (
    SELECT term, df, ts FROM term_rows WHERE df IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY ts DESC, df DESC) = 1),
row_entries AS (
    SELECT term, entry.file_name AS file_name, entry.tf AS tf, ts
    FROM (SELECT term, ts, unnest(entries) AS entry FROM term_rows) WHERE entry.file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY term, file_name ORDER BY ts DESC, tf DESC NULLS LAST) = 1),
row_cells AS (
    SELECT term, 'tf' AS col_family, file_name AS qualifier, tf AS cell_value, ts FROM row_entries
    UNION ALL SELECT term, 'df', 'value', df, ts FROM row_dfs),
row_postings AS (
    SELECT * FROM (
        SELECT term, file_name, e.tf AS tf_text, d.df AS df_text, {parse_number_sql("e.tf")} AS tf, {parse_number_sql("d.df")} AS df
        FROM row_entries e JOIN row_dfs d USING (term))
    WHERE tf IS NOT NULL AND df > 0)"""
