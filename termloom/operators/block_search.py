"""Exact top-k search over blocks from `posting_lists.build_skip_blocks`, skipping those that cannot affect the result.

Blocks are pruned without reading their postings. A single-term query reads the blocks with the highest maximum weights.
A multi-term query reads the blocks of its shortest posting list whose file name range overlaps a block of every query
term. Files in those blocks are the only candidates, and remain so only if every other term has a block whose range
covers them; only those covering blocks are then read. Query cost is therefore bounded by the shortest posting list,
even though one block of a rare term overlaps nearly all blocks of a frequent one. Posting lists are never joined
pairwise: a file name is located in a list by sorting it together with the first file names of the list's blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import top_rows
from termloom.operators.requests import add_term_set_key, join_results_to_requests
from termloom.operators.search import filter_full_matches, rank_hits, score_files
from termloom.scratch import materialize

BLOCK_KEY = ["term", "block_no"]
# Long posting lists are partitioned into runs of this many blocks, which are searched independently.
BLOCKS_PER_RUN = 64


def search_blocks(requests: DataFrame, blocks: DataFrame, limit: int = 10) -> DataFrame:
    """Return (request_id, rank, file_name, score, blocks_total, blocks_skipped) for each request's top hits.

    A request with no hits produces one row with rank 0. A request with no terms produces no rows.
    """
    keyed_requests = add_term_set_key(requests)
    summaries = blocks.drop("df", "entries")
    term_sets = _term_sets(keyed_requests, summaries)
    range_index = _BlockRangeIndex(summaries)
    matchable_sets = term_sets.where(F.col("least_postings") > 0).select(
        "set_no", "terms", "term"
    )
    top_blocks = top_rows(
        summaries, [F.desc("max_weight"), "block_no"], limit, ["term"]
    )
    single_term_blocks = merge_join(
        matchable_sets.where(F.size("terms") == 1), top_blocks, "term"
    ).select("set_no", "terms", *BLOCK_KEY)
    lead_blocks = Lookup(
        single_term_blocks.unionByName(
            _find_overlapping_blocks(
                matchable_sets.where(F.size("terms") > 1), range_index
            )
        ),
        BLOCK_KEY,
    )

    postings = blocks.select(*BLOCK_KEY, "df", "entries")
    slot = F.array_position("terms", F.col("term")) - 1
    candidates = lead_blocks.join(postings, salt_by=None).withColumns(
        {"asked": F.size("terms"), "slot": slot}
    )
    candidates = candidates.select(
        "set_no", "terms", "term", "asked", "slot", "df", F.inline("entries")
    )
    probes = materialize(_places(candidates.where(F.col("asked") > 1), range_index))
    entry = F.get(
        "entries",
        (F.array_position("entries.file_name", F.col("file_name")) - 1).cast("int"),
    )
    probe_matches = (
        merge_join(probes, postings, BLOCK_KEY)
        .withColumn("tf", entry["tf"])
        .dropna(subset="tf")
    )

    match_exprs = ("set_no", "asked", "slot", "file_name", "tf / df AS weight")
    hits = filter_full_matches(
        score_files(
            candidates.selectExpr(*match_exprs).union(
                probe_matches.selectExpr(*match_exprs)
            ),
            ["set_no"],
        )
    )
    scanned_blocks = lead_blocks.table.select("set_no").union(
        probes.select("set_no", "slot", "block_no").distinct()[["set_no"]]
    )
    scan_counts = merge_join(
        term_sets, scanned_blocks.groupBy("set_no").count(), "set_no", "left"
    )
    results = merge_join(
        scan_counts, rank_hits(hits, ["set_no"], limit), "set_no", "left"
    ).fillna(0, ["count", "rank"])
    skipped = (F.col("blocks_total") - F.col("count")).alias("blocks_skipped")
    return join_results_to_requests(
        keyed_requests,
        results.select(
            "set_key", "rank", "file_name", "score", "blocks_total", skipped
        ),
    )


class _BlockRangeIndex:
    """An index of the blocks' file name ranges that locates any number of file names with one shuffle."""

    def __init__(self, summaries: DataFrame):
        self.ranges = summaries.select(*BLOCK_KEY, "first_file", "last_file")
        run_starts = self.ranges.where(F.col("block_no") % BLOCKS_PER_RUN == 0).groupBy(
            "term"
        )
        self._runs = Lookup(
            run_starts.agg(F.sort_array(F.collect_list("first_file")).alias("heads")),
            "term",
        )
        self._most_runs = self._runs.table.agg(F.max(F.size("heads"))).first()[0] or 0

    def place(self, probes: DataFrame) -> DataFrame:
        """Add a `block` struct (block_no, last_file) for the last block of `term` starting at or before `file_name`."""
        rows = self._runs.join(probes, "left").withColumn("run", F.lit(0))
        # Binary search for the index of the term's last run that starts at or before the file name.
        for power in reversed(range(self._most_runs.bit_length())):
            can_advance = F.get("heads", F.col("run") + (2**power - 1)) <= F.col(
                "file_name"
            )
            rows = rows.withColumn(
                "run", F.col("run") + F.when(can_advance, 2**power).otherwise(0)
            )
        run_expr = f"block_no DIV {BLOCKS_PER_RUN} AS run"
        block_starts = self.ranges.selectExpr(
            "term",
            run_expr,
            "first_file AS file_name",
            "struct(block_no, last_file) AS start",
        )
        combined = rows.drop("heads").unionByName(
            block_starts, allowMissingColumns=True
        )
        run_window = Window.partitionBy("term", "run").orderBy(
            "file_name", F.col("start").isNull()
        )
        block = F.last("start", ignorenulls=True).over(
            run_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            combined.withColumn("block", block)
            .where(F.col("start").isNull())
            .select(*probes.columns, "block")
        )


def _term_sets(keyed_requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return (set_key, terms, blocks_total, set_no, least_postings, term); `term` has the shortest posting list."""
    query_terms = (
        keyed_requests.select("set_key", "terms")
        .distinct()
        .select("set_key", F.explode("terms").alias("term"))
    )
    term_stats = summaries.groupBy("term").agg(
        F.count("*").alias("blocks"), F.sum("postings").alias("least_postings")
    )
    term_sets = (
        Lookup(term_stats, "term")
        .join(query_terms, "left", salt_by="set_key")
        .fillna(0)
        .groupBy("set_key")
        .agg(
            F.sort_array(F.collect_list("term")).alias("terms"),
            F.sum("blocks").alias("blocks_total"),
            F.min(F.struct("least_postings", "term")).alias("least"),
        )
    )
    return materialize(
        term_sets.select(
            "*", F.monotonically_increasing_id().alias("set_no"), "least.*"
        ).drop("least")
    )


def _find_overlapping_blocks(
    term_sets: DataFrame, range_index: _BlockRangeIndex
) -> DataFrame:
    """Return (set_no, terms, term, block_no) for blocks of a set's `term` that overlap a block of every other term."""
    lead_blocks = Lookup(term_sets, "term").join(range_index.ranges, salt_by="block_no")
    other_terms = "explode(array_remove(terms, term)) AS term"
    probes = lead_blocks.selectExpr(
        "set_no",
        "terms",
        "term AS own",
        "block_no",
        "first_file",
        "last_file AS file_name",
        other_terms,
    )
    overlaps = range_index.place(probes).where(
        F.col("block.last_file") >= F.col("first_file")
    )
    overlap_counts = overlaps.groupBy(
        "set_no", "terms", F.col("own").alias("term"), "block_no"
    ).count()
    return overlap_counts.where(F.col("count") == F.size("terms") - 1).drop("count")


def _places(candidates: DataFrame, range_index: _BlockRangeIndex) -> DataFrame:
    """Return (set_no, asked, slot, file_name, term, block_no) for candidates covered by a block of every other term."""
    probes = candidates.selectExpr(
        "set_no",
        "asked",
        "file_name",
        "slot AS own",
        "posexplode(terms) AS (slot, term)",
    )
    covered_probes = range_index.place(probes.where("slot <> own").drop("own")).where(
        "file_name <= block.last_file"
    )
    with_counts = covered_probes.withColumn(
        "others", F.count("*").over(Window.partitionBy("set_no", "file_name"))
    )
    return with_counts.where("others = asked - 1").select(
        "set_no", "asked", "slot", "file_name", "term", "block.block_no"
    )
