"""Helpers for building small inputs and comparing results with SQL or Python reference implementations."""

import math
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.sources.tables import TABLES

CORPUS_SCHEMA = "file_name string, body string"

# Every document frequency is a power of two, so all scores are exact in floating point.
SMALL_CORPUS = [
    ("a.txt", "zip zip 00 data"),
    ("b.txt", "Zip, 00 00 00!"),
    ("c.txt", "zip data data"),
    ("d.txt", "zip"),
    ("e.txt", "Für spark"),
    ("f.txt", ""),
    ("g.txt", None),
]
SMALL_INDEX = [
    "00\ta.txt-1,b.txt-3,2",
    "data\ta.txt-1,c.txt-2,2",
    "für\te.txt-1,1",
    "spark\te.txt-1,1",
    "zip\ta.txt-2,b.txt-1,c.txt-1,d.txt-1,4",
]


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema, data):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLES[schema].schema if schema in TABLES else schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )


def make_df(spark, schema, data):
    """Create a DataFrame from tuples. `schema` is a DDL string or a table name in `TABLES`."""
    return spark.createDataFrame(make_arrow_table(schema, data))


def write_parquet(path, schema, data):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, data), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every table in `TABLES` to `data_dir`. Tables are empty unless their rows are given."""
    for name in TABLES:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_text_folder(directory, lines):
    directory.mkdir(parents=True)
    (directory / "part-00000").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_text_lines(directory):
    """Return the sorted lines of all part files in `directory`."""
    return sorted(
        line
        for part in Path(directory).glob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing doubles with a small tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in double_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-11, err_msg=name
        )


def reference_tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def reference_vectors(corpus):
    """Return the file names, vocabulary and dense L2-normalized TF-IDF matrix, excluding files with a zero vector."""
    term_counts = [Counter(reference_tokenize(body)) for _, body in corpus]
    doc_freq = Counter(term for file_counts in term_counts for term in file_counts)
    term_to_column = {term: column for column, term in enumerate(doc_freq)}
    matrix = np.zeros((len(corpus), len(doc_freq)))
    for row, file_counts in enumerate(term_counts):
        for term, tf in file_counts.items():
            matrix[row, term_to_column[term]] = tf * math.log(
                len(corpus) / doc_freq[term]
            )
    norms = np.linalg.norm(matrix, axis=1)
    file_names = [name for (name, _), norm in zip(corpus, norms) if norm]
    return file_names, list(doc_freq), matrix[norms > 0] / norms[norms > 0, None]


def measure_shuffle(spark, action):
    """Run `action` and return its result along with the shuffle rows and bytes written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    shuffle_writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
    return SimpleNamespace(
        result=result,
        rows=sum(n for n, _ in shuffle_writes),
        bytes=sum(n for _, n in shuffle_writes),
    )
