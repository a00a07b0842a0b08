"""Derive the current state of a keyed store from its write log.

The cell store takes writes of (term, col_family, qualifier, cell_value, ts). The row store takes writes of
(term, ts, df, entries). Both store values as unvalidated strings, never delete, and use last-write-wins
semantics, with no fallback to an older value if the latest is invalid. Writes may include a `revision`,
the sequence number of their bulk load.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.formats import DF_FAMILY, DF_QUALIFIER, TF_FAMILY, number
from termloom.operators.indexing import with_weight
from termloom.operators.joins import Lookup
from termloom.operators.ordering import last_per_key

CELL_KEY = ("term", "col_family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_value", "ts")

# The terms to read from a store: a list, a table that may be large, or None for all.
type Terms = Sequence[str] | Lookup | None


@dataclass(frozen=True)
class StoreContent:
    """The current index in a cell store or row store.

    `entries` is (term, file_name, tf, ts) and `dfs` is (term, df, ts). `write_counts`, (term, count), is a
    cheap estimate of each term's size; it is computed only if `dfs` is too large to broadcast. It is None
    when the content was fetched for a list of terms, which bounds `dfs` and makes a size check unnecessary.
    """

    entries: DataFrame
    dfs: DataFrame
    write_counts: DataFrame | None

    def stored(self) -> DataFrame:
        """Return (term, file_name, tf, df) for every entry as raw strings; df is null if the term has none."""
        return self._beside(self.entries, self.dfs, "left")

    def sound(self) -> DataFrame:
        """Return the valid rows of `stored`: those with a numeric tf and a positive numeric df."""
        return self._beside(
            self.entries.where(number("tf").isNotNull()),
            self.dfs.where(number("df") > 0),
            "inner",
        )

    def postings(self) -> DataFrame:
        """Return (term, file_name, tf, df, weight) for valid entries, as doubles. The stored df is not recomputed."""
        return with_weight(
            self.sound().withColumns(
                {name: F.col(name).try_cast("double") for name in ("tf", "df")}
            )
        )

    def cells(self) -> DataFrame:
        """Return the content as tf cells and df cells."""
        tf_cells = self.entries.select(
            "term", F.lit(TF_FAMILY), "file_name", "tf", "ts"
        )
        df_cells = self.dfs.select(
            "term", F.lit(DF_FAMILY), F.lit(DF_QUALIFIER), "df", "ts"
        )
        return tf_cells.toDF(*CELL_COLUMNS).unionByName(df_cells.toDF(*CELL_COLUMNS))

    def _beside(
        self, entries: DataFrame, doc_frequencies: DataFrame, how: str
    ) -> DataFrame:
        entries = entries.select("term", "file_name", "tf")
        doc_frequencies = doc_frequencies.select("term", "df")
        if self.write_counts is None:
            return entries.join(F.broadcast(doc_frequencies), "term", how)
        return Lookup(doc_frequencies, "term").join(
            entries, how, key_counts=self.write_counts
        )


def qualify_term(store: Column | str, term: Column | str) -> Column:
    """Prefix a term with its store name, separated by a tab."""
    return F.concat(store, F.lit("\t"), term)


def combine_stores(stores: Mapping[str, StoreContent]) -> StoreContent:
    """Union several stores, namespacing their terms with `qualify_term`, so they can be searched in one pass."""

    def union_field(field_name: str) -> DataFrame | None:
        tables = {
            name: getattr(content, field_name) for name, content in stores.items()
        }
        if any(table is None for table in tables.values()):
            return None
        qualified_tables = (
            table.withColumn("term", qualify_term(F.lit(name), "term"))
            for name, table in tables.items()
        )
        return reduce(DataFrame.unionByName, qualified_tables)

    return StoreContent(
        union_field("entries"), union_field("dfs"), union_field("write_counts")
    )


def is_tf_cell() -> Column:
    return F.col("col_family") == TF_FAMILY


def is_df_cell() -> Column:
    return (F.col("col_family") == DF_FAMILY) & (F.col("qualifier") == DF_QUALIFIER)


def get_latest_cells(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cell by ts, breaking ties by highest revision, then greatest value."""
    return last_per_key(
        writes, CELL_KEY, ["ts", *get_revision_columns(writes), "cell_value"]
    )


def build_cell_store_content(writes: DataFrame, terms: Terms = None) -> StoreContent:
    """Build a cell store's content from its writes for `terms` (or all terms), using only tf and df cells."""
    tf_cells = _repartition_by_file(writes.where(is_tf_cell()), "qualifier", terms)
    if not isinstance(terms, Sequence):
        # A tf cell has few versions, so map-side aggregation would sort all writes twice for little benefit.
        tf_cells = tf_cells.repartition(*CELL_KEY)
    entries = get_latest_cells(tf_cells).select("term", "qualifier", "cell_value", "ts")
    doc_frequencies = get_latest_cells(writes.where(is_df_cell())).select(
        "term", "cell_value", "ts"
    )
    write_counts = (
        None if isinstance(terms, Sequence) else writes.groupBy("term").count()
    )
    return StoreContent(
        entries.toDF("term", "file_name", "tf", "ts"),
        doc_frequencies.toDF("term", "df", "ts"),
        write_counts,
    )


def build_row_store_content(writes: DataFrame, terms: Terms = None) -> StoreContent:
    """Build a row store's content from its writes, keeping the latest by revision, then ts, then value."""
    version_columns = [*get_revision_columns(writes), "ts"]
    entries = writes.select("term", F.inline("entries"), *version_columns).where(
        F.col("file_name").isNotNull()
    )
    doc_frequencies = writes.select("term", "df", *version_columns).where(
        F.col("df").isNotNull()
    )
    entry_count = F.sum(F.coalesce(F.array_size("entries"), F.lit(0)))
    return StoreContent(
        last_per_key(
            _repartition_by_file(entries, "file_name", terms),
            ["term", "file_name"],
            version_columns,
        ).drop("revision"),
        last_per_key(doc_frequencies, ["term"], version_columns).drop("revision"),
        (
            None
            if isinstance(terms, Sequence)
            else writes.groupBy("term").agg(entry_count.alias("count"))
        ),
    )


def prefilter_by_terms(rows: DataFrame, terms: Terms) -> DataFrame:
    """Filter rows to `terms`. If `terms` is a table too large to broadcast, keep all rows to avoid a shuffle."""
    if isinstance(terms, Lookup):
        return terms.join(rows, "left_semi") if terms.is_small else rows
    return rows if terms is None else rows.where(F.col("term").isin(list(terms)))


def convert_rows_to_cells(rows: DataFrame) -> DataFrame:
    """Convert row writes to cell writes: a df cell if df is not null, and a tf cell per entry with a file name."""

    def build_cell(family: str, qualifier: Column, value: Column) -> Column:
        return F.struct(
            F.lit(family).alias("col_family"),
            qualifier.alias("qualifier"),
            value.alias("cell_value"),
        )

    tf_cells = F.transform(
        "entries", lambda entry: build_cell(TF_FAMILY, entry["file_name"], entry["tf"])
    )
    df_cell = F.when(
        F.col("df").isNotNull(), build_cell(DF_FAMILY, F.lit(DF_QUALIFIER), F.col("df"))
    )
    cells = F.concat(F.array(df_cell), F.coalesce(tf_cells, F.array()))
    return rows.select("term", F.inline(cells), "ts").where(
        F.col("qualifier").isNotNull()
    )


def get_revision_columns(writes: DataFrame) -> list[str]:
    """Return the revision column, if present, as a list of sort keys."""
    return ["revision"] if "revision" in writes.columns else []


def _repartition_by_file(
    writes: DataFrame, file_column: str, terms: Terms
) -> DataFrame:
    """Repartition a single query's writes by file, so deduplication and per-file scoring share one shuffle."""
    return writes.repartition(file_column) if isinstance(terms, Sequence) else writes
