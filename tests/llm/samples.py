"""Small test inputs for the corpus operators. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Whitespace, contractions and scripts that tokenizers special-case, plus a letter recently added to Unicode.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0\u2003\u2028\u3000,.'!-_@",
    *[
        "  ",
        " ",
        " ",
        "\n\n",
        "'s",
        "'ll",
        "'T",
        "the",
        "The",
        "aaa",
        "zzzz",
        "12",
        "٣",
        "é",
        "e\u0301",
        "ß",
        "中文",
    ],
    *["😀", "ไทย", "\U000323b0", "<|endoftext|>", "<|", "ing", "tion"],
]


def make_edge_case_texts(count, seed=0):
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]
    long_word = "".join(rng.choices("abcdehinorst", k=30_000))
    return [
        None,
        "",
        " ",
        "a" * 50_001,
        " " * 3_000 + "x",
        long_word,
        "many words, é. " * 90_000,
        *random_texts,
    ]


def random_words(seed, num_words):
    """Generate a list of `num_words` random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def documents(spark, texts):
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_on_pages(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        return connection.sql(sql).to_arrow_table()
