"""Tests for stored tables: upserts, partition pruning, compaction and recovery from interrupted writes."""

import re

import pytest
from pyspark.sql import functions as F

from termloom.jobs.loading import load_cells, load_lines, load_rows
from termloom.jobs.searching import search_store
from termloom.jobs.upkeep import (
    compact_cells,
    export_store,
    migrate_rows,
    purge_cells,
    repair_cells,
)
from termloom.operators.indexing import corpus_postings, with_weight
from termloom.plans.common import CELL_CTES, LINE_CTES
from termloom.plans.index_folders import index_term_filter
from termloom.plans.store_upkeep import posting_blocks
from termloom.sources import segments as segments_module
from termloom.sources.filesystem import Location
from termloom.sources.live_index import LiveIndex
from termloom.sources.segments import SegmentedTable
from termloom.sources.stores import (
    ENTRIES_PER_ROW,
    CellStore,
    RowStore,
    read_cells,
    read_store,
)
from tests.awkward_tables import CORPUS_CHANGES
from tests.helpers import (
    CORPUS_SCHEMA,
    SMALL_CORPUS,
    SMALL_INDEX,
    make_df,
    get_executed_plan,
    rows,
    sql_rows,
    read_text_lines,
    write_parquet,
    write_text_folder,
)

parametrize_store_types = pytest.mark.parametrize("kind", [RowStore, CellStore])


def load_into_store(store, ts, lines):
    load_lines(
        make_df(store.spark, "index_lines", [(ts, line) for line in lines]), [store]
    )


def stored(store, terms=None):
    return rows(read_store(store.spark, store.path, terms).stored())


@parametrize_store_types
def test_reload_upserts_without_deleting(spark, tmp_path, kind):
    store = kind.open_or_create(spark, str(tmp_path))
    load_into_store(store, 1000, SMALL_INDEX)
    expected = [
        ("00", "a.txt", "1", "2"),
        ("00", "b.txt", "5", "2"),
        ("00", "h.txt", "1", "2"),
    ]
    for _ in range(2):
        load_into_store(store, 2000, ["00\tb.txt-5,h.txt-1,2"])
        assert stored(store, ["00"]) == expected

    before_compaction = stored(store)
    store.compact()
    assert len(store.live_segments()) == 1 and stored(store) == before_compaction
    assert rows(search_store(spark, store.path, ["00"])) == [
        ("a.txt", 0.5, 2),
        ("b.txt", 2.5, 1),
        ("h.txt", 0.5, 3),
    ]


@pytest.mark.parametrize("kind, after_late_load", [(RowStore, "7"), (CellStore, "1")])
def test_loads_with_equal_and_out_of_order_timestamps(
    spark, tmp_path, kind, after_late_load
):
    store = kind.open_or_create(spark, str(tmp_path))
    load_into_store(store, 2000, ["k\ta-9,9"])
    store.compact()
    load_into_store(store, 2000, ["k\ta-1,1"])
    assert stored(store) == [("k", "a", "1", "1")]
    load_into_store(store, 1000, ["k\ta-7,7"])
    assert stored(store) == [("k", "a", after_late_load, after_late_load)]


@pytest.mark.parametrize("job", [load_rows, load_cells])
def test_text_folder_load_quarantines_malformed_lines_and_supports_bucket_pruning(
    spark, tmp_path, job
):
    # The last line is intentionally truncated.
    index_dir = write_text_folder(
        tmp_path / "index", [*SMALL_INDEX, "", "cut\ta.txt-1,b.t"]
    )
    job(spark, index_dir, str(tmp_path / "store"), buckets=5)
    store = job(spark, index_dir, str(tmp_path / "store"), buckets=7)
    assert store.buckets == 5
    assert set(rows(store.quarantine.read(), "raw_line", "reason")) == {
        ("cut\ta.txt-1,b.t", "bad_df")
    }
    assert stored(store, ["für", "unknown"]) == [("für", "e.txt", "1", "1")]
    lookup = store.read(["zip"])
    assert len({re.search(r"bucket=\d+", file)[0] for file in lookup.inputFiles()}) == 1
    assert len(lookup.inputFiles()) < len(
        store.read().inputFiles()
    ) and "EqualTo(term,zip)" in get_executed_plan(lookup)


@pytest.mark.parametrize("job", [load_rows, load_cells])
def test_loaders_reject_invalid_input_and_output_paths(spark, tmp_path, job):
    index_dir, other_dir = (
        write_text_folder(tmp_path / name, SMALL_INDEX) for name in ("index", "other")
    )
    for args, expected_error in [
        (("", str(tmp_path / "store")), ValueError),
        ((index_dir, ""), ValueError),
        ((index_dir, f"{index_dir}/store"), ValueError),
        ((str(tmp_path / "absent"), str(tmp_path / "store")), FileNotFoundError),
        ((index_dir, other_dir), FileExistsError),
    ]:
        with pytest.raises(expected_error):
            job(spark, *args)
    assert not (tmp_path / "store").exists()


def test_long_posting_list_is_split_across_rows(spark, tmp_path):
    store = RowStore.open_or_create(spark, str(tmp_path))
    num_files = 2 * ENTRIES_PER_ROW + 1
    load_into_store(
        store,
        1,
        ["k\t" + "".join(f"f{i}-1," for i in range(num_files)) + "5", "bare\t3"],
    )
    assert rows(store.read(), "term", F.size("entries")) == [
        ("bare", 0),
        ("k", 1),
        *2 * [("k", ENTRIES_PER_ROW)],
    ]
    assert read_store(spark, store.path).postings().count() == num_files


def test_writes_are_atomic_and_labeled_appends_are_idempotent(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.append(spark.range(2), "first")
    failing_df = spark.range(10, 90, 1, 8).where(
        F.assert_true(F.col("id") < 89).isNull()
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    # Simulate a write interrupted after its data files were written but before its _SUCCESS marker.
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(50, 52).write.options(**options).parquet(
        f"{table.path}/segment=00000002-second"
    )
    assert rows(table.read()) == [(0,), (1,)]
    for _ in range(2):
        table.append(spark.range(2, 3), "second")
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_live_index_matches_full_rebuild_after_out_of_order_changes(spark, tmp_path):
    index = LiveIndex.open_or_create(spark, str(tmp_path))
    index.build(make_df(spark, CORPUS_SCHEMA, SMALL_CORPUS))
    for change_ids in ({1, 4, 7}, {2, 3, 5, 6, 8}):
        index.apply(
            make_df(
                spark,
                "corpus_changes",
                [change for change in CORPUS_CHANGES if change[0] in change_ids],
            )
        )
    segments = index.segments()
    index.apply(make_df(spark, "corpus_changes", CORPUS_CHANGES))
    assert index.segments() == segments

    final_corpus = [
        ("a.txt", "zip 00 newest"),
        ("back", "00 zip zip"),
        *SMALL_CORPUS[2:],
    ]
    expected = rows(
        with_weight(corpus_postings(make_df(spark, CORPUS_SCHEMA, final_corpus)))
    )
    assert rows(index.postings().drop("change_id")) == expected
    index.compact()
    index.apply(make_df(spark, "corpus_changes", CORPUS_CHANGES[1:3]))
    assert rows(index.read().dropna(subset="term"), "term", "file_name", "tf") == [
        row[:3] for row in expected
    ]
    assert rows(search_store(spark, index.path, ["00", "zip"])) == [
        ("a.txt", 0.75, 2),
        ("back", 1.0, 1),
    ]


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    assert not repair_cells(
        spark, f"{awkward_dir}/term_cells.parquet", str(tmp_path)
    ).isEmpty()
    assert repair_cells(spark, str(tmp_path), str(tmp_path)).isEmpty()


def test_purge_deletes_all_cell_versions_and_updates_document_frequency(
    spark, awkward_dir, tmp_path
):
    withdrawn_path = f"{awkward_dir}/withdrawn_files.parquet"
    output_dir = str(tmp_path)
    report = purge_cells(
        spark, f"{awkward_dir}/term_cells.parquet", withdrawn_path, output_dir
    )
    assert rows(report) == [("00", 2, 5), ("zip", 1, 8), ("слово", 1, 0)]
    assert (
        CellStore(spark, output_dir)
        .read()
        .where(F.col("qualifier") == "junk")
        .isEmpty()
    )
    doc_freqs = read_store(spark, output_dir, ["00", "zip", "слово"]).dfs
    assert rows(doc_freqs, "term", "df") == [("00", "5"), ("zip", "8"), ("слово", "0")]
    assert purge_cells(spark, output_dir, withdrawn_path, output_dir).isEmpty()


def test_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    compacted = compact_cells(spark, f"{awkward_dir}/term_cells.parquet", str(tmp_path))
    assert rows(compact_cells(spark, str(tmp_path), str(tmp_path))) == rows(
        compacted.withColumn("versions", F.lit(1))
    )
    assert rows(read_cells(spark, str(tmp_path))) == rows(compacted.drop("versions"))


def test_migration_preserves_postings(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/term_rows.parquet"
    cell_store = migrate_rows(spark, source, str(tmp_path))
    assert rows(read_store(spark, cell_store.path).postings()) == rows(
        read_store(spark, source).postings()
    )


def test_export_round_trips_except_for_quarantined_postings(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/term_cells.parquet"
    index_dir = str(tmp_path / "index")
    export_store(spark, source, index_dir, postings_per_line=2)
    # The longest posting list has seven entries, so it spans four folders.
    assert {folder.name for folder in tmp_path.glob("index/folder_no=*")} == {
        f"folder_no={n}" for n in (1, 2, 3, 4)
    }
    quarantined = rows(spark.read.parquet(f"{index_dir}.quarantine").drop("reason"))
    assert [row[:2] for row in quarantined] == [
        ("two words", "a"),
        ("zip", ""),
        ("zip", "com,ma"),
    ]
    reloaded = load_cells(spark, index_dir, str(tmp_path / "store"))
    assert sorted(stored(reloaded) + quarantined) == rows(
        read_store(spark, source).sound()
    )


def test_file_name_with_exponent_suffix_is_exported_safely_or_reported(spark, tmp_path):
    entries = [("scan-1e", "2"), ("scan-2.5E", "1e1"), ("scene", "3")]
    source = write_parquet(
        tmp_path / "rows.parquet", "term_rows", [("k", 1, "4", entries)]
    )
    index_dir = f"{tmp_path}/index"
    export_store(spark, source, index_dir)
    reloaded = load_rows(spark, index_dir, str(tmp_path / "store"))
    assert rows(read_store(spark, reloaded.path).postings()) == rows(
        read_store(spark, source).postings()
    )
    export_store(spark, source, index_dir, verbatim=True)
    assert read_text_lines(f"{index_dir}/folder_no=1") == [
        "k\tscan-1e-2,scan-2.5E-1e1,scene-3,4"
    ]
    assert rows(spark.read.parquet(f"{index_dir}.quarantine"), "file_name") == [
        ("scan-1e",)
    ]


def test_append_and_read_listing_cost_does_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    def glob_spy(location, pattern):
        listed_paths.extend(matches := original_glob(location, pattern))
        return matches

    original_glob = Location.glob
    listed_paths = []
    listing_counts = []
    monkeypatch.setattr(Location, "glob", glob_spy)
    monkeypatch.setattr(segments_module, "SEGMENTS_PER_SHELF", 4)
    table = SegmentedTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(14):
        listed_paths.clear()
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        table.replace(table.read())
        table.append(spark.range(100), f"batch-{batch_id}")
        listing_counts.append(len(listed_paths))
    assert listing_counts[-2:] == listing_counts[4:6] and len(table.segments()) == 28
    assert rows(table.read()) == [(batch_id,) for batch_id in range(14)]


def test_term_lookup_reads_buckets_across_all_segment_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments_module, "SEGMENTS_PER_SHELF", 2)
    store = CellStore.open_or_create(spark, str(tmp_path))
    for ts in (1, 2, 3, 4):
        store.upsert(make_df(spark, "term_cells", [("k", "tf", f"f{ts}", "1", ts)]))
    assert rows(store.read(["k"]), "ts", "revision") == [
        (ts, ts) for ts in (1, 2, 3, 4)
    ]


def test_written_blocks_contain_all_postings_sorted_by_file_name(
    spark, medium_dir, tmp_path
):
    posting_blocks(spark, medium_dir, str(tmp_path))
    blocks = rows(
        spark.read.parquet(str(tmp_path)), "term", "block_no", "df", "entries"
    )
    postings = [
        (term, name, tf, doc_freq)
        for term, _, doc_freq, entries in blocks
        for name, tf in entries
    ]
    expected = sql_rows(
        medium_dir,
        f"WITH {CELL_CTES} SELECT term, file_name, tf, df FROM cell_postings",
    )
    assert postings == sorted(expected)


def test_index_term_filter_writes_deduplicated_lines_for_requested_terms(
    spark, small_dir, tmp_path
):
    index_term_filter(spark, small_dir, str(tmp_path))
    terms_sql = "SELECT unnest(terms) FROM search_requests"
    expected = sql_rows(
        small_dir,
        f"WITH {LINE_CTES} SELECT load_ts, raw_line FROM counted_lines WHERE term IN ({terms_sql})",
    )
    assert (
        rows(spark.read.text(str(tmp_path)), "load_ts", "value")
        == sorted(expected)
        != []
    )
