"""A persistent index that applies file inserts, updates and deletes incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.indexing import (
    get_latest_changes,
    term_frequencies,
    with_doc_frequency,
    with_weight,
)
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import last_per_key
from termloom.operators.store_content import Terms
from termloom.scratch import materialize
from termloom.sources.segments import TermTable

VERSIONS_BUCKET = -1
VERSION_COLUMNS = ("changed_at", "change_id")


class LiveIndex(TermTable):
    """Postings keyed by term and versioned by the change that produced them.

    An update writes one segment with the postings of the changed files and a version row (null term) for each
    of those files. Postings from other versions are filtered out on read and removed by `compact`. A deleted
    file keeps its version row as a tombstone, so a late-arriving older change can't restore it.
    Adding a file changes the weight of every posting for its terms, so document frequency (df) is computed on
    read rather than stored.
    """

    KIND = "live-index"
    SCHEMA = "term string, file_name string, tf bigint, changed_at timestamp, change_id bigint"
    SORT_BY = ("term", "file_name")

    def build(self, corpus_df: DataFrame) -> None:
        """Rebuild the index from a corpus. Its files get a null version, so any change supersedes them."""
        null_version = {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
        self.replace(
            term_frequencies(corpus_df.select("file_name", "body")).withColumns(
                null_version
            )
        )

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Merge changes into the index, tokenizing only those newer than the file's stored version."""
        changed_files = Lookup(changes_df.select("file_name").distinct(), "file_name")
        stored_versions_df = self.versions(changed_files).select(
            "file_name", F.struct(*VERSION_COLUMNS).alias("stored")
        )
        joined_df = merge_join(
            get_latest_changes(changes_df), stored_versions_df, "file_name", "left"
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*VERSION_COLUMNS) > F.col("stored")
        )
        updates_df = materialize(joined_df.where(is_newer).drop("stored"))
        if not updates_df.isEmpty():
            self.append(
                term_frequencies(updates_df).unionByName(
                    updates_df.drop("body"), allowMissingColumns=True
                ),
                label,
            )

    def versions(self, files: Lookup | None = None) -> DataFrame:
        """Return (file_name, changed_at, change_id) for each file's latest change, optionally limited to `files`."""
        versions_df = self._scan(self._bucket_folders([VERSIONS_BUCKET])).select(
            "file_name", *VERSION_COLUMNS
        )
        if files is not None:
            versions_df = files.join(versions_df, "left_semi", salt_by=None)
        return last_per_key(versions_df, ["file_name"], VERSION_COLUMNS)

    def postings(self, terms: Terms = None) -> DataFrame:
        """Return (term, file_name, tf, change_id, df, weight) for at least `terms`, or for all terms if None."""
        current_df = self._current(terms).drop("changed_at")
        return with_weight(
            with_doc_frequency(current_df, terms)
            if isinstance(terms, Sequence)
            else with_doc_frequency(materialize(current_df))
        )

    def compact(self) -> None:
        self.replace(
            self._current(None).unionByName(self.versions(), allowMissingColumns=True)
        )

    def _current(self, terms: Terms) -> DataFrame:
        postings_df = self.read(terms).where(F.col("term").isNotNull())
        if not self._bucket_folders([VERSIONS_BUCKET]):
            return postings_df
        version_lookup = Lookup(
            self.versions().select("file_name", F.col("change_id").alias("current")),
            "file_name",
        )
        joined_df = version_lookup.join(postings_df, "left", salt_by="term")
        return joined_df.where(F.col("change_id").eqNullSafe(F.col("current"))).drop(
            "current"
        )

    def _bucket(self, term: Column) -> Column:
        return F.when(term.isNull(), VERSIONS_BUCKET).otherwise(super()._bucket(term))
