"""Answer a log of search requests, (request_id, backend, terms), that grows with the store.

Joining each request to all postings of all its terms would cost O(requests * files), because most requests
contain a frequent term. Instead, term sets are deduplicated, and each search starts from its rarest term:
only that term's files are probed for the other terms. Even those probes grow faster than the store, so
full results are computed locally within file shards, which avoids shuffling the probes.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import distinct_terms
from termloom.functions.times import utc_hour
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import top_rows
from termloom.operators.posting_lists import posting_list_lengths
from termloom.operators.shards import (
    SHARD_HITS_SCHEMA,
    pack_shards,
    search_shard,
    get_term_locations,
)
from termloom.operators.store_content import StoreContent, combine_stores, qualify_term
from termloom.scratch import materialize

# Values of a request's `backend` column that select the row store and the cell store.
ROW_BACKEND = "hbase"
CELL_BACKEND = "cassandra"

HIT_COLUMNS = ("set_no", "least_postings", "file_name")


class Searcher:
    """Searches weighted postings, materializing them once for any number of term sets.

    Takes (term, file_name, weight) rows. `pages` and `best_hits` also work on stored blocks from `pack_shards`.
    """

    def __init__(self, postings: DataFrame):
        self._given = postings

    @cached_property
    def postings(self) -> DataFrame:
        return materialize(self._given.select("term", "file_name", "weight"))

    @cached_property
    def blocks(self) -> DataFrame:
        return (
            self._given
            if "lists" in self._given.columns
            else materialize(pack_shards(self._given))
        )

    def profile(
        self, requests: DataFrame, list_lengths: DataFrame | None = None
    ) -> DataFrame:
        """Return (set_key, set_no, terms, term, least_postings, unknown_terms) per term set; `term` is its rarest.

        `set_no` is stable only once the result is materialized. Both join inputs are plain rows, so that adaptive
        execution can split a skewed term. Pass `list_lengths`, (term, postings), to skip counting the posting lists.
        """
        set_terms = (
            requests.select("set_key", "terms")
            .distinct()
            .select("set_key", F.explode("terms").alias("term"))
        )
        list_lengths = (
            posting_list_lengths(self.postings)
            if list_lengths is None
            else list_lengths
        ).hint("rebalance")
        with_lengths = merge_join(set_terms, list_lengths, "term", "left").fillna(
            0, "postings"
        )
        term_sets = with_lengths.groupBy("set_key").agg(
            F.sort_array(F.collect_list(F.struct("postings", "term"))).alias("lists")
        )
        return term_sets.select(
            "set_key",
            F.monotonically_increasing_id().alias("set_no"),
            F.sort_array("lists.term").alias("terms"),
            F.col("lists")[0]["term"].alias("term"),
            F.col("lists")[0]["postings"].alias("least_postings"),
            F.size(F.filter("lists.postings", lambda length: length == 0))
            .cast("long")
            .alias("unknown_terms"),
        )

    def hits(self, term_sets: Lookup, candidates: DataFrame | None = None) -> DataFrame:
        """Return (set_no, least_postings, file_name, score) for profiled multi-term sets keyed by `term`.

        `candidates`, a subset of the postings, restricts the search to the files it lists under a set's rarest term.
        """
        multi_term_sets = term_sets.where(
            (F.size("terms") > 1) & (F.col("least_postings") > 0)
        )
        probes = multi_term_sets.join(
            self.postings if candidates is None else candidates
        ).selectExpr(
            *HIT_COLUMNS,
            "size(terms) - 1 AS others",
            "struct(int(array_position(terms, term) - 1) AS slot, weight) AS found",
            "posexplode(terms) AS (slot, term)",
        )
        matches = merge_join(
            probes.where("slot <> found.slot"), self.postings, ["term", "file_name"]
        )
        files = matches.groupBy(*HIT_COLUMNS, "others", "found").agg(
            F.expr("collect_list(struct(slot, weight)) AS rest")
        )
        score = "aggregate(sort_array(array_append(rest, found)).weight, 0D, (total, weight) -> total + weight)"
        return files.where("size(rest) = others").selectExpr(
            *HIT_COLUMNS, f"{score} AS score"
        )

    def pages(
        self, requests: DataFrame, limit: int = 10, directory: DataFrame | None = None
    ) -> DataFrame:
        """Return (set_key, hits, page) for each term set from `add_term_set_key` that has hits.

        `page` lists the top hits in rank order. Files are hash-partitioned into shards of bounded size, and each set
        is routed to the shards containing its rarest term. Each shard emits only its hit count and its local top
        hits. Pass `directory`, the query terms' rows of a stored `build_term_directory` result, to avoid scanning the
        terms of every block.
        """
        locations = get_term_locations(self.blocks) if directory is None else directory
        term_sets = Lookup(
            self.profile(
                requests,
                locations.groupBy("term").agg(F.sum("postings").alias("postings")),
            ),
            "term",
        )
        matchable_sets = term_sets.where(F.col("least_postings") > 0)
        routed_sets = matchable_sets.join(
            matchable_sets.screen(locations), salt_by=None
        )
        routed_sets = routed_sets.selectExpr(
            "explode(shards) AS target", "set_no", "terms", "term AS rarest"
        )
        cogrouped = routed_sets.groupBy("target").cogroup(self.blocks.groupBy("shard"))
        shard_hits = cogrouped.applyInArrow(
            lambda sets, blocks: search_shard(sets, blocks, max(limit, 1)),
            SHARD_HITS_SCHEMA,
        )
        page = F.slice(
            F.expr("sort_array(collect_list(struct(-score, file_name, score)))"),
            1,
            limit,
        )
        pages = shard_hits.groupBy("set_no").agg(
            F.sum("hits").alias("hits"), page.alias("page")
        )
        return (
            term_sets.by("set_no")
            .join(pages, salt_by=None)
            .select("set_key", "hits", "page")
        )

    def best_hits(
        self, requests: DataFrame, limit: int = 10, directory: DataFrame | None = None
    ) -> DataFrame:
        """Return (request_id, file_name, score, rank) for each request's top hits, regardless of its backend."""
        keyed_requests = add_term_set_key(requests)
        exploded = join_results_to_requests(
            keyed_requests, self.pages(keyed_requests, limit, directory)
        ).select("request_id", F.posexplode("page"))
        return exploded.selectExpr(
            "request_id", "col.file_name", "col.score", "pos + 1L AS rank"
        )


def add_term_set_key(requests: DataFrame) -> DataFrame:
    """Return distinct (request_id, terms, set_key) rows for requests with terms. Equal term sets share a key."""
    non_empty = requests.select(
        "request_id", distinct_terms("terms").alias("terms")
    ).where(F.size("terms") > 0)
    return non_empty.distinct().withColumn("set_key", _hash_term_set("terms"))


def join_results_to_requests(
    keyed_requests: DataFrame, set_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each term set's results to all requests with the same `set_key`."""
    return (
        Lookup(set_results, "set_key")
        .join(keyed_requests.drop("terms"), how, salt_by="request_id")
        .drop("set_key")
    )


def count_requests_by_term(requests: DataFrame) -> DataFrame:
    """Return (term, requests): the number of distinct requests containing each term."""
    request_terms = add_term_set_key(requests).select(F.explode("terms").alias("term"))
    return request_terms.groupBy("term").agg(F.count("*").alias("requests"))


def get_distinct_search_terms(searches: DataFrame) -> DataFrame:
    """Return (term): the distinct non-null entries of `terms` in requests or saved searches."""
    return searches.select(F.explode("terms").alias("term")).dropna().distinct()


def count_hourly_requests(distinct_requests: DataFrame) -> DataFrame:
    """Return (hour_start, term, requests): the request count per term and UTC hour."""
    hour = utc_hour("asked_at").alias("hour_start")
    request_terms = distinct_requests.select(
        hour, F.explode(distinct_terms("terms")).alias("term")
    )
    return request_terms.groupBy("hour_start", "term").agg(
        F.count("*").alias("requests")
    )


def answer_requests(
    requests: DataFrame, backends: Mapping[str, StoreContent], limit: int = 10
) -> DataFrame:
    """Run each request against its backend's store and return (request_id, status, hits, best_files).

    A request with no terms, or whose backend isn't in `backends`, gets a status and null results.
    """
    normalized = requests.select(
        "request_id", "backend", distinct_terms("terms").alias("terms")
    )
    is_known_backend = F.col("backend").isin(list(backends))
    status = (
        F.when(F.size("terms") == 0, "no_terms")
        .when(is_known_backend, "ok")
        .otherwise("bad_backend")
    )
    terms = F.transform("terms", lambda term: qualify_term("backend", term))
    validated = normalized.select(
        "request_id",
        status.alias("status"),
        terms.alias("terms"),
        _hash_term_set(terms).alias("set_key"),
    )

    is_ok = F.col("status") == "ok"
    pages = Searcher(combine_stores(backends).postings()).pages(
        validated.where(is_ok), limit
    )
    answers = Lookup(
        pages.select(
            "set_key", "hits", F.array_join("page.file_name", " ").alias("best")
        ),
        "set_key",
    )
    return answers.join(
        validated.drop("terms").distinct(), "left", salt_by="request_id"
    ).select(
        "request_id",
        "status",
        F.when(is_ok, F.coalesce("hits", F.lit(0))).alias("hits"),
        F.when(is_ok, F.coalesce("best", F.lit(""))).alias("best_files"),
    )


def compare_answers(
    requests: DataFrame, live: StoreContent, staged: StoreContent, limit: int = 10
) -> DataFrame:
    """Return (request_id, hits_live, hits_staged, page_kept, outcome) for each request with at least one term.

    `page_kept` counts the files in the top `limit` hits of both stores. `outcome` is 'same' if those pages are
    equal, 'reordered' if they differ only in order, and 'changed' otherwise.
    """
    keyed_requests = add_term_set_key(requests)
    stores = {"live": live, "staged": staged}
    store_requests = keyed_requests.withColumn("store", F.explode(F.lit(list(stores))))
    terms = F.transform("terms", lambda term: qualify_term("store", term)).alias(
        "terms"
    )
    searcher = Searcher(combine_stores(stores).postings())
    pages = searcher.pages(
        store_requests.select(F.struct("set_key", "store").alias("set_key"), terms),
        limit,
    )

    def get_store_value(store: str, col_name: str, default: Column) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("set_key.store") == store, F.col(col_name))), default
        )

    live_page, staged_page = (
        get_store_value(store, "page.file_name", F.array()) for store in stores
    )
    change_type = F.when(
        F.sort_array(live_page) == F.sort_array(staged_page), "reordered"
    ).otherwise("changed")
    report = pages.groupBy(F.col("set_key.set_key").alias("key")).agg(
        *(
            get_store_value(store, "hits", F.lit(0)).alias(f"hits_{store}")
            for store in stores
        ),
        F.size(F.array_intersect(live_page, staged_page))
        .cast("long")
        .alias("page_kept"),
        F.when(live_page == staged_page, "same")
        .otherwise(change_type)
        .alias("outcome"),
    )
    request_report = join_results_to_requests(
        keyed_requests, report.withColumnRenamed("key", "set_key"), "left"
    )
    return request_report.fillna(
        {"hits_live": 0, "hits_staged": 0, "page_kept": 0, "outcome": "same"}
    )


def find_zero_hit_requests(
    requests: DataFrame, postings: DataFrame, sample_size: int = 1000
) -> DataFrame:
    """Return (request_id, reason, unknown_terms, rarest_term) for the requests that match no file.

    One hit is enough to rule out a term set, so `sample_size` files of its rarest term are probed first.
    The full posting list is probed only if the sample has no hit.
    """
    searcher = Searcher(postings)
    keyed_requests = add_term_set_key(requests)
    candidate_sets = Lookup(
        searcher.profile(keyed_requests).where(
            (F.size("terms") > 1) | (F.col("unknown_terms") > 0)
        ),
        "term",
    )
    remaining_sets = Lookup(
        _find_sets_without_hits(
            candidate_sets,
            searcher.hits(
                candidate_sets, _sample_posting_lists(searcher.postings, sample_size)
            ),
        ),
        "term",
    )
    full_scan_sets = remaining_sets.where(F.col("least_postings") > sample_size)
    zero_hit_sets = (
        remaining_sets.table
        if full_scan_sets.table.isEmpty()
        else _find_sets_without_hits(remaining_sets, searcher.hits(full_scan_sets))
    )
    reason = (
        F.when(F.col("unknown_terms") > 0, "unknown_term")
        .otherwise("no_common_file")
        .alias("reason")
    )
    return join_results_to_requests(
        keyed_requests,
        zero_hit_sets.select(
            "set_key", reason, "unknown_terms", F.col("term").alias("rarest_term")
        ),
    )


def estimate_hit_counts(
    requests: DataFrame, postings: DataFrame, sample_size: int = 1000
) -> DataFrame:
    """Return (request_id, least_postings, estimated_hits) by sampling the files of each set's rarest term.

    The work per term set is bounded regardless of posting list length. The count is exact for lists up to
    `sample_size`; for longer ones, its standard error is at most least_postings / (2 * sqrt(sample_size)).
    """
    searcher = Searcher(postings)
    keyed_requests = add_term_set_key(requests)
    term_sets = Lookup(searcher.profile(keyed_requests), "term")
    sample_counts = (
        searcher.hits(term_sets, _sample_posting_lists(searcher.postings, sample_size))
        .groupBy("set_no")
        .count()
    )
    scale = F.greatest(F.col("least_postings") / sample_size, F.lit(1.0))
    scaled_count = F.round(F.coalesce("count", F.lit(0)) * scale).cast("long")
    estimate = (
        F.when(F.size("terms") > 1, scaled_count)
        .otherwise(F.col("least_postings"))
        .alias("estimated_hits")
    )
    with_counts = merge_join(term_sets.table, sample_counts, "set_no", "left")
    return join_results_to_requests(
        keyed_requests, with_counts.select("set_key", "least_postings", estimate)
    )


def _hash_term_set(terms: Column | str) -> Column:
    return F.unhex(F.sha2(F.to_json(terms), 256))


def _sample_posting_lists(postings: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic, uniform sample of up to `sample_size` files from each posting list."""
    return top_rows(
        postings, [F.xxhash64("term", "file_name"), "file_name"], sample_size, ["term"]
    )


def _find_sets_without_hits(term_sets: Lookup, hits: DataFrame) -> DataFrame:
    return merge_join(
        term_sets.table, hits.select("set_no").distinct(), "set_no", "left_anti"
    )
