"""Tests for the batch jobs: outputs, input validation and recovery after a failure."""

import logging
import os

import pyarrow.parquet as pq
import pytest

from termloom.cli import COMMANDS, main
from termloom.jobs import chain
from termloom.jobs.indexing import build_index, build_weights, export_vectors
from termloom.jobs.loading import load_cells, load_lines, resume_load
from termloom.jobs.searching import search_index, search_store, sort_saved_results
from termloom.jobs.upkeep import split_store
from termloom.plans.saved_results import results_export
from termloom.sources.corpus import read_corpus, read_corpus_folder, write_corpus_folder
from termloom.sources.stores import CellStore, RowStore, read_cells
from termloom.sources.text_folders import read_index_lines
from tests.awkward_tables import EDGE_CASE_FILE_NAMES
from tests.helpers import (
    CORPUS_SCHEMA,
    SMALL_CORPUS,
    SMALL_INDEX,
    make_df,
    rows,
    read_text_lines,
    write_parquet,
    write_tables,
    write_text_folder,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


@pytest.fixture
def corpus(tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    for name, body in [*SMALL_CORPUS, ("no, fit.txt", "zip 00")]:
        (folder / name).write_text(body or "", encoding="utf-8")
    return str(folder)


def test_build_index_overwrites_previous_index_and_quarantines_invalid_names(
    spark, corpus, tmp_path
):
    output = str(tmp_path / "index")
    build_index(
        spark,
        write_parquet(tmp_path / "old.parquet", CORPUS_SCHEMA, [("old", "gone")]),
        output,
    )
    assert read_text_lines(output) == ["gone\told-1,1"]
    build_index(spark, corpus, output, "second run")
    assert read_text_lines(output) == SMALL_INDEX
    assert rows(spark.read.parquet(f"{output}.quarantine")) == [
        ("no, fit.txt", "zip 00", "unfit_name")
    ]


def test_output_never_overwrites_input_or_unrelated_data(spark, corpus, tmp_path):
    unrelated_dir = write_text_folder(tmp_path / "foreign", ["precious"])
    for output, error in [
        (corpus, ValueError),
        (str(tmp_path), ValueError),
        (unrelated_dir, FileExistsError),
    ]:
        with pytest.raises(error):
            build_weights(spark, corpus, output)
    assert read_text_lines(unrelated_dir) == ["precious"]


def test_partially_written_index_is_rejected_and_can_be_rebuilt(
    spark, corpus, tmp_path
):
    output = write_text_folder(tmp_path / "index", SMALL_INDEX[:1])
    (tmp_path / "index" / "_temporary").mkdir()
    with pytest.raises(ValueError, match="did not finish"):
        read_index_lines(spark, output)
    build_index(spark, corpus, output)
    assert [
        line for (line,) in rows(read_index_lines(spark, output), "raw_line")
    ] == SMALL_INDEX


def test_build_weights_validates_schema_before_writing(spark, tmp_path):
    input_path = write_parquet(
        tmp_path / "wrong.parquet", "file_name int, text string", [(1, "zip")]
    )
    with pytest.raises(
        ValueError,
        match="file_name should be string but is int; body should be string but is missing",
    ):
        build_weights(spark, input_path, str(tmp_path / "weights"))
    assert not (tmp_path / "weights").exists()


def test_dictionary_assigns_ids_to_terms_without_weights(spark, tmp_path):
    input_path = write_parquet(
        tmp_path / "corpus.parquet", CORPUS_SCHEMA, [("a", "all zip"), ("b", "all")]
    )
    assert rows(export_vectors(spark, input_path, str(tmp_path / "out"))) == [
        ("a", 1, "zip", 1.0)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/dictionary")) == [
        (0, "all", 2),
        (1, "zip", 1),
    ]


def test_corpus_folder_round_trips_edge_case_names_and_content(spark, tmp_path):
    included = [
        ("50% a+b,é.txt", "\ufeffone\r\ntwo\n"),
        ("%20{x}[y]?.gz", "plain"),
        ("é" * 127, "long"),
    ]
    included += [
        (name, "x")
        for name in (
            " lead",
            "trail ",
            "back\\slash",
            "new\nline",
            "#tab\t",
            "a=b",
            "*",
        )
    ]
    excluded = [
        ("../up", "x"),
        ("a:b", "x"),
        ("..", "x"),
        ("", "x"),
        ("é" * 128, "x"),
        ("_a=b", "x"),
        ("null", None),
    ]
    folder = tmp_path / "a folder%20"
    write_corpus_folder(make_df(spark, CORPUS_SCHEMA, included + excluded), str(folder))
    assert sorted(os.listdir(folder)) == sorted(
        [*dict(included), "_a=b", "null"]
    ) and os.listdir(tmp_path) == [folder.name]
    # Add a synthetic file that is not valid UTF-8.
    (folder / "sub").mkdir()
    (folder / "sub" / "latin").write_bytes(b"caf\xe9")
    expected = [
        *((name, body, len(body.encode())) for name, body in included),
        ("sub/latin", "caf\ufffd", 4),
    ]
    assert rows(read_corpus_folder(spark, str(folder))) == sorted(expected)


def test_read_corpus_detects_format_regardless_of_file_name(spark, tmp_path):
    documents = [
        ("notes.parquet", "PAR1 is how a table starts and ends: PAR1"),
        ("x._COPYING_", "zip"),
    ]
    for count in (1, 2):
        write_corpus_folder(
            make_df(spark, CORPUS_SCHEMA, documents[:count]),
            f"{tmp_path}/texts.parquet",
        )
        assert (
            rows(read_corpus(spark, f"{tmp_path}/texts.parquet")) == documents[:count]
        )
    write_parquet(tmp_path / "table" / "unnamed", CORPUS_SCHEMA, documents)
    assert rows(read_corpus(spark, f"{tmp_path}/table")) == documents


def test_results_export_preserves_file_names_and_scores(spark, tmp_path):
    cells = [
        ("zip", "df", "value", "2", 1),
        *(("zip", "tf", name, "1", 1) for name in EDGE_CASE_FILE_NAMES),
    ]
    exported_df = results_export(
        spark,
        write_tables(tmp_path / "in", term_cells=cells),
        f"{tmp_path}/out",
        ["zip"],
    )
    assert rows(exported_df) == sorted(
        (name, 0.5, " " in name) for name in EDGE_CASE_FILE_NAMES
    )
    assert read_text_lines(f"{tmp_path}/out") == ["scan-1e\t0.5"]


def test_exponent_like_file_name_is_preserved_by_chain_and_flagged_by_build_index(
    spark, tmp_path
):
    input_path = write_parquet(
        tmp_path / "in.parquet",
        CORPUS_SCHEMA,
        [("scan-1e", "zip zip 00"), ("b.txt", "zip 00")],
    )
    hits = chain.index_load_search(
        spark, input_path, f"{tmp_path}/chain", ["zip", "00"]
    )
    assert set(rows(hits.drop("search_path"))) == {
        ("scan-1e", 1.5, 1),
        ("b.txt", 1.0, 2),
    }
    build_index(spark, input_path, f"{tmp_path}/index")
    quarantine_df = spark.read.parquet(f"{tmp_path}/index.quarantine")
    assert rows(quarantine_df, "file_name", "reason") == [
        ("scan-1e", "written_but_ambiguous")
    ]


def test_long_lists_can_be_written_in_numbered_parts(spark, corpus, tmp_path):
    index, results, answers, output = (
        str(tmp_path / name) for name in ("index", "results", "answers", "sorted")
    )
    build_index(spark, corpus, index, postings_per_line=3)
    assert read_text_lines(f"{index}/folder_no=1") == [
        *SMALL_INDEX[:4],
        "zip\ta.txt-2,b.txt-1,c.txt-1,4",
    ]
    assert read_text_lines(f"{index}/folder_no=2") == ["zip\td.txt-1,4"]

    write_text_folder(tmp_path / "whole" / "load_ts=1", SMALL_INDEX)
    search_index(
        spark, f"{tmp_path}/whole", ["zip"], results, answers, files_per_line=3
    )
    parts = ["output\ta.txt,b.txt,c.txt", "output\td.txt"]
    assert [
        line
        for part_no in (1, 2)
        for line in read_text_lines(f"{answers}/load_ts=1/part_no={part_no}")
    ] == parts
    sort_saved_results(spark, results, output, folder_per_run=False, files_per_line=3)
    assert read_text_lines(output) == [f"1\t1\t{parts[0]}", f"1\t2\t{parts[1]}"]


def test_regions_are_written_in_key_order_when_a_term_spans_partitions(
    spark_at_scale, tmp_path
):
    writes = [
        (
            f"t{term:02d}",
            1,
            "1",
            [(f"f{n}", "1") for n in range(400 if term == 9 else 9)],
        )
        for term in range(20)
    ]
    store = write_parquet(tmp_path / "rows.parquet", "term_rows", writes)
    ranges = split_store(spark_at_scale, store, f"{tmp_path}/out", regions=4)
    assert rows(ranges) == [(1, "t00", "t09", 10, 491), (4, "t10", "t19", 10, 100)]
    files = sorted(tmp_path.glob("out/regions/*/*.parquet"))
    keys = [
        tuple(cell.values())[:3]
        for file in files
        for cell in pq.read_table(file).to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == 591 and len(files) > 2


def test_index_folders_with_same_mtime_get_distinct_load_timestamps(spark, tmp_path):
    folders = [
        write_text_folder(tmp_path / name, [f"zip\t{name}-1,1"])
        for name in ("first", "second")
    ]
    for folder in folders:
        os.utime(folder, (1000, 1000))
    assert rows(read_index_lines(spark, folders)) == [
        (1_000_000, "zip\tfirst-1,1"),
        (1_000_001, "zip\tsecond-1,1"),
    ]


def test_search_index_writes_results_and_answers_per_load(spark, tmp_path):
    write_text_folder(tmp_path / "index" / "load_ts=1", SMALL_INDEX)
    write_text_folder(tmp_path / "index" / "load_ts=2", ["zip\tx-1,2000"])
    index, results, answers = (
        str(tmp_path / name) for name in ("index", "results", "answers")
    )
    search_index(spark, index, ["zip"], results, answers)
    assert read_text_lines(f"{results}/load_ts=2") == ["x\t5.0E-4"]
    search_index(spark, index, ["zip", "00"], results, answers)
    assert [read_text_lines(f"{results}/load_ts={ts}") for ts in (1, 2)] == [
        ["a.txt\t1.0", "b.txt\t1.75"],
        [],
    ]
    expected = [["output\tb.txt,a.txt"], ["output\tNothing relative found"]]
    assert [read_text_lines(f"{answers}/load_ts={ts}") for ts in (1, 2)] == expected
    assert rows(
        sort_saved_results(spark, results, str(tmp_path / "sorted")).answers
    ) == [(1, 2, expected[0][0])]


def test_failed_search_is_logged_and_writes_no_answer(spark, tmp_path, caplog):
    # The index line is intentionally malformed.
    index = write_text_folder(tmp_path / "index", ["zip\ta,1"])
    outputs = (f"{tmp_path}/results", f"{tmp_path}/answers")
    with pytest.raises(ValueError, match="at least one term"):
        search_index(spark, index, [], *outputs)
    with pytest.raises(Exception, match="malformed index line"):
        search_index(spark, index, ["zip"], *outputs, strict=True)
    assert (
        "no answer was written" in caplog.text and not (tmp_path / "answers").exists()
    )


def test_sort_saved_results_ranks_each_run_and_skips_malformed_lines(
    spark, tmp_path, caplog
):
    # The second and third lines are intentionally malformed.
    first_folder = write_text_folder(
        tmp_path / "first", ["a\t1", "b\tNaN", "c", "", "d\t2"]
    )
    folders = [first_folder, write_text_folder(tmp_path / "second", [])]
    output = str(tmp_path / "sorted")
    with caplog.at_level(logging.INFO):
        assert sort_saved_results(spark, folders, output).malformed_lines == 2
    assert "skipped 2 malformed lines" in caplog.text
    answers = ["output\td,a", "output\tNothing relative found"]
    assert [
        *read_text_lines(f"{output}/run_id=1"),
        *read_text_lines(f"{output}/run_id=2"),
    ] == answers
    sort_saved_results(spark, folders, output, folder_per_run=False)
    assert read_text_lines(output) == [
        f"1\t{answers[0]}",
        f"2\t{answers[1]}",
    ] and not read_text_lines(f"{output}/run_id=1")


def test_search_store_rejects_empty_terms_and_missing_store(spark, tmp_path):
    with pytest.raises(ValueError):
        search_store(spark, str(tmp_path), [])
    with pytest.raises(FileNotFoundError):
        search_store(spark, str(tmp_path / "absent"), ["zip"])


def test_interrupted_load_resumes_from_ledger(spark, tmp_path, monkeypatch):
    lines = [(ts, f"k\ta-{ts},f{ts}-1,{ts}") for ts in (1, 2, 3, 4)]
    index = write_parquet(tmp_path / "lines.parquet", "index_lines", lines)
    store = str(tmp_path / "store")
    resume_load(spark, index, store, stop_after=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(CellStore, "upsert_rows", stop)
        resume_load(spark, index, store)
    assert set(rows(read_cells(spark, store), "ts")) == {(1,)}

    report = resume_load(spark, index, store, loads_per_write=2).report()
    assert rows(report, "load_ts", "attempt", "cells_current") == [
        (1, 1, 1),
        (2, 3, 1),
        (3, 3, 1),
        (4, 3, 3),
    ]
    assert resume_load(spark, index, store).store.read().count() == 12
    assert rows(read_cells(spark, store)) == rows(
        read_cells(spark, load_cells(spark, index, f"{store}2").path)
    )


def test_chain_skips_completed_stages_and_detects_result_mismatch(
    spark, corpus, tmp_path, monkeypatch
):
    output = str(tmp_path / "chain")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(CellStore, "upsert_rows", stop)
        chain.index_load_search(spark, corpus, output, ["zip", "00"])

    monkeypatch.setattr(chain, "build_index", stop)
    monkeypatch.setattr(RowStore, "upsert_rows", stop)
    hits = [("a.txt", 1.0, 2), ("b.txt", 1.75, 1)]
    expected = [(path, *hit) for path in ("cells", "index", "rows") for hit in hits]
    assert (
        rows(chain.index_load_search(spark, corpus, output, ["zip", "00"])) == expected
    )

    load_lines(
        make_df(spark, "index_lines", [(2**62, "00\td.txt-1,2")]),
        [CellStore(spark, f"{output}/cells")],
    )
    with pytest.raises(chain.ResultMismatchError, match="d.txt"):
        chain.index_load_search(spark, corpus, output, ["zip", "00"])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"termloom {command}" in capsys.readouterr().out


def test_cli_indexes_loads_and_searches_end_to_end(spark, corpus, tmp_path, capsys):
    index = str(tmp_path / "index")
    store = str(tmp_path / "store")
    assert main(["index", corpus, index, "--title", "from the command line"]) == 0
    assert main(["load-rows", index, store, "--buckets", "2"]) == 0
    assert main(["search-store", store, "--terms", "zip", "00"]) == 0
    stdout = capsys.readouterr().out
    assert 0 < stdout.index("b.txt") < stdout.index("a.txt")
    assert main(["load-cells", str(tmp_path / "absent"), store]) == 2
    assert "does not exist" in capsys.readouterr().err


def test_cli_runs_catalog_query(spark, awkward_dir, tmp_path):
    assert main(["query", "prune_index", awkward_dir, "--output", str(tmp_path)]) == 0
    retained_df, pruned_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("data", "result")
    )
    assert ("zipper", "a.txt", 1, 2) in rows(retained_df) and ("zip", "common") in rows(
        pruned_df, "term", "reason"
    )
    assert retained_df.join(pruned_df, "term").isEmpty()
