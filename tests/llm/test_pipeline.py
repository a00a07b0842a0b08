"""Integration tests for the pipeline, and edge-case input handling for its operators and stages."""

import pytest
from pyspark.sql import functions as F
from termloom.llm import bpe, pii, queries
from termloom.llm.__main__ import main
from termloom.llm.decontamination import flag_contaminated
from termloom.llm.extraction import extract_main_text
from termloom.llm.near_duplicates import jaccard_components
from termloom.llm.pretokens import vocabulary_path
from termloom.llm.quality import fit_log_ratios, evaluate_quality
from termloom.llm.sharding import assign_shards
from termloom.llm.token_counts import count_tokens
from termloom.llm.token_files import read_token_files, write_token_files
from termloom.llm.url_filter import classify_urls
from termloom.scratch import new_scratch_path
from tests.helpers import make_df, rows, write_parquet
from tests.llm.samples import BENCHMARK_SCHEMA, DOCS_SCHEMA, random_words

RANKS = vocabulary_path(queries.RANKS_FILE)
TOKENIZER = vocabulary_path(queries.TOKENIZER_FILE)
LEAKED_TEXT = " ".join(random_words("item", 20))
CONFLICTING_COLUMNS = """row row_key n_tokens ids shard depth n_bytes cell home spans kept score verdict trusted mark seeds seed
    set n_shingles text_key cluster leader item_id host path template pattern is_bad page site blocks a.b""".split()


def through_token_files(docs):
    output_dir = new_scratch_path(docs.sparkSession)
    write_token_files(docs, output_dir, TOKENIZER, 2)
    return read_token_files(docs.sparkSession, output_dir)


def as_pages(docs):
    return docs.withColumnsRenamed({"doc_id": "page_id"}).withColumns(
        {"url": F.col("text"), "html": F.col("text")}
    )


OPERATORS = {
    "encode": lambda docs: bpe.decode(bpe.encode(docs, RANKS), RANKS),
    "shard": lambda docs: assign_shards(docs, 300).select(
        "doc_id", "n_bytes", "shard", "depth"
    ),
    "token_files": through_token_files,
    "personal_data": pii.find_personal_data,
    "near_duplicates": jaccard_components,
    "urls": lambda docs: classify_urls(as_pages(docs), F.col("page_id") > 1),
    "count": lambda docs: count_tokens(docs, TOKENIZER),
    "quality": lambda docs: evaluate_quality(docs, fit_log_ratios(docs, docs)),
    "extract": lambda docs: extract_main_text(as_pages(docs)),
    "decontaminate": lambda docs: flag_contaminated(
        docs, make_df(docs.sparkSession, BENCHMARK_SCHEMA, [(1, LEAKED_TEXT)])
    ),
}


def make_clean_text(seed, length=80):
    return " ".join(random_words(seed, length))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write synthetic tables with a document that exercises each stage. The email address is also synthetic."""
    data_dir = tmp_path_factory.mktemp("tables")
    texts = {
        1: make_clean_text("shared", 45),
        2: make_clean_text("shared", 52),
        3: make_clean_text("shared", 54),
        4: " | ".join(random_words("menu", 400)),
        5: f"{make_clean_text(5)} {LEAKED_TEXT}",
        6: f"{make_clean_text(6)} someone@example.org",
        7: None,
        **{doc_id: make_clean_text(doc_id) for doc_id in range(10, 40)},
    }
    docs = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    write_parquet(
        data_dir / "documents.parquet",
        f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
        docs,
    )
    write_parquet(
        data_dir / "labels.parquet",
        "doc_id int, quality bigint",
        [(doc_id, 1) for doc_id in range(10, 30)],
    )
    write_parquet(data_dir / "benchmark.parquet", BENCHMARK_SCHEMA, [(1, LEAKED_TEXT)])
    return str(data_dir)


def test_cli_writes_token_files_and_summary(spark, tables, tmp_path):
    main(["token-files", tables, str(tmp_path)])
    summary = spark.read.parquet(f"{tmp_path}/result")
    stored = read_token_files(spark, f"{tmp_path}/data")
    assert (
        rows(summary.drop("ids_crc32")) == rows(stored.drop("ids"))
        and summary.count() == 37
    )
