"""Test encoding, token counts and token files against the tiktoken and tokenizers libraries."""

import hashlib
import io
import json
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from termloom.llm import bpe, queries
from termloom.llm.plane_file import DOCUMENT_DTYPE, PlaneReader, PlaneWriter
from termloom.llm.pretokens import (
    SPLIT_PATTERN,
    PreTokenizer,
    split_pieces,
    vocabulary_path,
)
from termloom.llm.token_counts import TokenCounter, count_tokens
from termloom.llm.token_files import read_token_files, write_token_files
from tests.helpers import make_df, rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    FRAGMENTS,
    collect_by_id,
    documents,
    read_table_rows,
    make_edge_case_texts,
)

RANKS = vocabulary_path(queries.RANKS_FILE)
TOKENIZER = vocabulary_path(queries.TOKENIZER_FILE)
PRE_TOKENIZER = PreTokenizer()


def tiktoken_ids(texts, path=RANKS):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(path),
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def huggingface_ids(texts, path=TOKENIZER):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_split_pieces_preserves_pre_tokens(text):
    pieces, _ = split_pieces(pa.array([text]))
    assert [
        token for piece in pieces.to_pylist() for token in PRE_TOKENIZER(piece)
    ] == PRE_TOKENIZER(text)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ba": 2, b"aa": 3, b"aaaa": 4}
    assert bpe.merge_bytes(b"aaa", ranks) == [3, 0]
    assert bpe.merge_bytes(b"baa", ranks) == [2, 0]
    assert bpe.merge_bytes(b"aaaaaab", ranks) == [4, 3, 1]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    texts = make_edge_case_texts(2000)
    path = vocabulary_path(name)
    actual = collect_by_id(bpe.decode(bpe.encode(documents(spark, texts), path), path))
    for doc_id, (text, ids) in enumerate(zip(texts, tiktoken_ids(texts, path))):
        assert tuple(actual[doc_id]) == (doc_id, len(ids), ids, (text or "").encode())


def test_verified_encoding_matches_tiktoken_and_rejects_lossy_vocabulary(
    spark, tmp_path
):
    texts = make_edge_case_texts(200)
    verified = bpe.encode(documents(spark, texts), RANKS, verify=True)
    assert [row.ids for row in sorted(verified.collect())] == tiktoken_ids(texts)
    # Deliberately corrupt the vocabulary: the fake token "qqqqqq" reuses the ID of "a".
    corrupt_path = tmp_path / "damaged.tiktoken"
    corrupt_path.write_text(Path(RANKS).read_text().strip() + "\ncXFxcXFx 64\n")
    with pytest.raises(PythonException, match="don't decode to their text"):
        bpe.encode(documents(spark, ["a"]), str(corrupt_path), verify=True).collect()


def test_unknown_and_null_ids_decode_to_replacement_character(spark):
    input_rows = [(1, None, "x"), (2, [], "x"), (3, [64, None, -5, 10**6, 65], "x")]
    decoded = bpe.decode(
        make_df(spark, "doc_id bigint, ids array<int>, decoded string", input_rows),
        RANKS,
    )
    assert rows(decoded, "doc_id", "decoded") == [
        (1, b""),
        (2, b""),
        (3, "a\ufffd\ufffd\ufffdb".encode()),
    ]


def test_token_counts_match_huggingface(spark):
    texts = [*make_edge_case_texts(3000, seed=1), "x" + " x" * 511, "x" + " x" * 512]
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 512)
        for doc_id, (text, ids) in enumerate(zip(texts, huggingface_ids(texts)))
    ]
    assert rows(count_tokens(documents(spark, texts), TOKENIZER)) == expected
    assert [exceeds_limit for *_, exceeds_limit in expected[-2:]] == [False, True]


def test_token_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(
            json.loads(Path(vocabulary_path("word_bpe_49k.json")).read_text("utf-8"))
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_store_all_tokens_in_doc_id_order(spark, tmp_path, name):
    texts = make_edge_case_texts(600, seed=2)
    path = vocabulary_path(name)
    docs = make_df(
        spark, DOCS_SCHEMA, [(7 * i - 20, text) for i, text in enumerate(texts)][::-1]
    ).repartition(3)
    manifest = write_token_files(
        docs, str(tmp_path), path, 70_000, chunk_tokens=100, file_tokens=500
    )
    actual = rows(read_token_files(spark, str(tmp_path)))
    assert [ids for *_, ids in actual] == [
        [*ids, 70_000] for ids in huggingface_ids(texts, path)
    ]
    assert [offset for _, offset, _, _ in actual] == [
        0,
        *np.cumsum([n for _, _, n, _ in actual])[:-1],
    ]
    assert manifest.count() > 1


def test_token_files_sort_null_ids_first_and_preserve_duplicates(
    spark_at_scale, tmp_path
):
    docs = make_df(
        spark_at_scale, DOCS_SCHEMA, [(5, "a"), (None, "b"), (5, "a"), (0, None)]
    )
    write_token_files(docs, str(tmp_path), TOKENIZER, 2)
    expected = [
        (None, 0, 2, [65, 2]),
        (0, 2, 1, [2]),
        (5, 3, 2, [64, 2]),
        (5, 5, 2, [64, 2]),
    ]
    assert rows(read_token_files(spark_at_scale, str(tmp_path))) == expected


def test_ignores_orphaned_files_from_failed_attempts_and_previous_runs(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, ["an earlier run"]), str(output_dir), TOKENIZER, 2
    )
    shutil.copy(
        next(output_dir.glob("ids/*.tok")), output_dir / "ids/000000-0000-lost.tok"
    )
    write_token_files(documents(spark, ["a"]), str(output_dir), TOKENIZER, 2)
    assert rows(read_token_files(spark, str(output_dir))) == [(0, 0, 2, [64, 2])]


def make_byte_plane_file(ids, chunk_tokens):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, chunk_tokens)
    writer.add(
        np.array([(1, True, len(ids))], DOCUMENT_DTYPE), np.array(ids, np.uint32)
    )
    writer.finish()
    return stream.getvalue()


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.integers(1, 9), st.data())
def test_reads_arbitrary_token_ranges(ids, chunk_tokens, data):
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (
        PlaneReader(io.BytesIO(make_byte_plane_file(ids, chunk_tokens)))
        .read(start, end)
        .tolist()
        == ids[start:end]
    )


def test_byte_planes_compress_better_than_raw_ids_and_corruption_is_detected():
    ids = np.random.default_rng(0).integers(50_000, size=20_000)
    content = make_byte_plane_file(ids, 5_000)
    assert len(content) < 0.85 * len(zstandard.compress(pack_ids(ids)))
    # Deliberately corrupt both files: truncate one and overwrite bytes in the other.
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(content[:-1]))
    corrupt_reader = PlaneReader(io.BytesIO(content[:100] + b"????" + content[104:]))
    assert corrupt_reader.read(5_000, 20_000).tolist() == ids[5_000:].tolist()
    with pytest.raises(zstandard.ZstdError):
        corrupt_reader.read(0, 1)


def test_token_queries_match_reference_tokenizers_on_generated_documents(
    spark, small_dir
):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        )
    )
    digests = [
        (
            doc_id,
            len(tokens),
            hashlib.sha256(pack_ids(tokens)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, tokens in zip(doc_ids, texts, tiktoken_ids(texts))
    ]
    assert rows(queries.bpe_round_trip(spark, small_dir)) == digests
    ids_with_eos = [[*tokens, 2] for tokens in huggingface_ids(texts)]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, offset, ids in zip(doc_ids, offsets, ids_with_eos)
    ]
    assert rows(queries.token_file_contents(spark, small_dir)) == expected
    assert rows(queries.token_counts(spark, small_dir), "doc_id", "n_tokens") == [
        (i, n - 1) for i, _, n, _ in expected
    ]
