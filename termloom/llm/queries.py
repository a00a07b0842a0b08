"""Queries that run each operator with its default settings on a directory of tables (see `documents.TABLES`).

Where output columns can be expressed in SQL, the equivalent DuckDB SQL follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import bpe, pii
from termloom.llm.decontamination import flag_contaminated
from termloom.llm.documents import read_table
from termloom.llm.extraction import extract_main_text
from termloom.llm.near_duplicates import jaccard_components
from termloom.llm.pretokens import vocabulary_path
from termloom.llm.quality import fit_log_ratios, evaluate_quality
from termloom.llm.sharding import write_shards
from termloom.llm.token_counts import count_tokens
from termloom.llm.token_files import read_token_files, write_token_files
from termloom.llm.url_filter import classify_urls, weak_label
from termloom.llm.urls import ALLOW, BLOCK, Rule
from termloom.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(RANKS_FILE)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks_path, packed=True),
        ranks_path,
    )
    digests = [
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shards and return each document's shard assignment."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"), output or new_scratch_path(spark)
    )
    return sharded_docs.select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    output_dir = output or new_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(TOKENIZER_FILE),
        END_ID,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: match counts per exact pattern, their digest, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_spans = pii.find_personal_data(read_table(spark, data_dir, "documents")).toDF(
        "doc_id", "found"
    )
    return pii_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
    )) AS shingle FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle)
    WHERE a <> b GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to templates learned from the rules and suspect words."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        weak_label(F.col("url"), URL_RULES),
        URL_RULES,
    )


FITTING_URL_RULES_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host FROM pages
)
SELECT page_id, urls.host, urls.path, max_by(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path(TOKENIZER_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, score and verdict, using documents labelled high quality as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, data_dir))
    )


BASE_QUALITY_COUNTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM worded
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeated USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
