"""Parsing and formatting for the three line formats, plus the names the stores use for index data.

index    term<TAB>file-tf,file-tf,...,df
results  file<TAB>score
answer   output<TAB>file,file,...
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.arrays import as_column, bind_once, run_ends

# Format and storage constants that other consumers of this data depend on: the key for a line with no
# term, the two column families, the df column qualifier, and the fixed text of an answer line.
EMPTY_TERM = " "
TF_FAMILY = "tf"
DF_FAMILY = "df"
DF_QUALIFIER = "value"
ANSWER_KEY = "output"
NO_HITS_MESSAGE = "Nothing relative found"

_WHITESPACE = r" \t\r\n\f"
_FIELD = f"[^{_WHITESPACE}]++"
_SEPARATOR = f"[{_WHITESPACE}]++"
_LINE_START = rf"\A[{_WHITESPACE}]*+"
_NUMBER = r"[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# Fast path for payloads whose numbers are too short to overflow. One regex match covers nearly all valid lines.
_SHORT_NUMBER = r"[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{1,2}+)?+"
_PLAIN_PAYLOAD = rf"\A(?:[^,]+-{_SHORT_NUMBER},)*+[^,]*+\z"


def number(text: Column | str) -> Column:
    """Parse the entire string as a finite, unsigned decimal number, returning null if it is invalid."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(rf"\A{_NUMBER}\z") & (value < math.inf), value)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~as_column(line).rlike(f"[^{_WHITESPACE}]")


def first_field(line: Column | str) -> Column:
    """Return the first whitespace-delimited field, or an empty string if it is missing."""
    return F.regexp_extract(line, f"{_LINE_START}({_FIELD})", 1)


def second_field(line: Column | str) -> Column:
    """Return the second whitespace-delimited field, or an empty string if it is missing."""
    return F.regexp_extract(line, f"{_LINE_START}{_FIELD}{_SEPARATOR}({_FIELD})", 1)


def is_single_field(text: Column | str) -> Column:
    """Check whether a string is non-empty and has no whitespace, as the results format requires."""
    return as_column(text).rlike(rf"\A{_FIELD}\z")


def is_valid_term(term: Column | str) -> Column:
    """Check whether a term can be written to an index line."""
    return (as_column(term) == EMPTY_TERM) | is_single_field(term)


def is_valid_file_name(file_name: Column | str) -> Column:
    """Check whether a file name can be written to an index line: it must be a single field with no commas."""
    return F.coalesce(
        as_column(file_name).rlike(rf"\A[^,{_WHITESPACE}]++\z"), F.lit(False)
    )


def parse_term(line: Column | str) -> Column:
    """Extract an index line's term without scanning its payload. Payload-only lines return `EMPTY_TERM`."""
    term = F.regexp_extract(
        line, f"{_LINE_START}({_FIELD}){_SEPARATOR}[^{_WHITESPACE}]", 1
    )
    return F.when(term == "", EMPTY_TERM).otherwise(term)


def parse_payload(line: Column | str) -> Column:
    """Extract the postings and df from an index line's second (or only) field, stripping trailing commas."""
    payload = F.regexp_extract(
        line, f"{_LINE_START}(?:{_FIELD}{_SEPARATOR})?({_FIELD})", 1
    )
    return F.rtrim(payload, F.lit(","))


def parse_doc_frequency(line: Column | str) -> Column:
    """Extract an index line's document frequency as a raw string."""
    return F.substring_index(parse_payload(line), ",", -1)


def line_error_reason(line: Column | str) -> Column:
    """Return 'bad_df' or 'bad_posting' for a malformed index line, or null for a valid one."""

    def is_valid_posting(posting: Column) -> Column:
        return F.coalesce(
            _parse_tf(posting).try_cast("double") < math.inf, F.lit(False)
        )

    def get_payload_error(payload: Column) -> Column:
        doc_freq = F.coalesce(number(F.substring_index(payload, ",", -1)), F.lit(0.0))
        postings_valid = payload.rlike(_PLAIN_PAYLOAD) | F.forall(
            _split_postings(payload), is_valid_posting
        )
        return F.when(doc_freq <= 0, "bad_df").when(~postings_valid, "bad_posting")

    return bind_once(parse_payload(line), get_payload_error)


def parse_postings(line: Column | str) -> Column:
    """Parse a valid line's postings into an array of (file_name, raw tf). Duplicate files keep their last tf."""

    def parse_posting(raw: Column) -> Column:
        def to_struct(tf: Column) -> Column:
            name = F.substring(raw, 1, F.length(raw) - F.length(tf) - 1)
            return F.struct(name.alias("file_name"), tf.alias("tf"))

        may_have_exponent = raw.contains("e-") | raw.contains("E-")
        return bind_once(
            F.when(may_have_exponent, _parse_tf(raw)).otherwise(
                F.substring_index(raw, "-", -1)
            ),
            to_struct,
        )

    return bind_once(
        F.transform(_split_postings(parse_payload(line)), parse_posting),
        _deduplicate_by_file,
    )


def is_ambiguous_posting(file_name: Column | str, tf: Column | str) -> Column:
    """Check whether a posting is ambiguous: `scan-1e` with tf 2 gives `scan-1e-2`, parsed as `scan` with tf 0.01."""
    is_integer = as_column(tf).cast("string").rlike(r"\A[0-9]++\z")
    return as_column(file_name).rlike(r"(?s).-[0-9]++(?:\.[0-9]++)?[eE]\z") & is_integer


def format_tf(file_name: Column | str, tf: Column | str) -> Column:
    """Format tf as a string, appending `.0` if the posting would otherwise be ambiguous."""
    return F.concat(
        as_column(tf).cast("string"),
        F.when(is_ambiguous_posting(file_name, tf), ".0").otherwise(""),
    )


def format_posting(file_name: Column | str, tf: Column | str) -> Column:
    """Format a posting as `file-tf` for an index line."""
    return F.concat(file_name, F.lit("-"), as_column(tf).cast("string"))


def index_line(
    term: Column | str, postings: Column | str, doc_freq: Column | str
) -> Column:
    """Format an index line from comma-separated postings. `EMPTY_TERM` is written as an empty string."""
    term = as_column(term)
    key = F.when(term == EMPTY_TERM, "").otherwise(term)
    return F.concat(
        key, F.lit("\t"), postings, F.lit(","), as_column(doc_freq).cast("string")
    )


def format_result_line(file_name: Column | str, score: Column | str) -> Column:
    """Format a results line, with enough precision for the score to round-trip as a double."""
    return F.concat(file_name, F.lit("\t"), as_column(score).cast("string"))


def format_answer_line(file_names: Column | str) -> Column:
    """Format an answer line from comma-separated file names; null means there were no hits."""
    return F.concat(
        F.lit(f"{ANSWER_KEY}\t"), F.coalesce(file_names, F.lit(NO_HITS_MESSAGE))
    )


def _split_postings(payload: Column) -> Column:
    return bind_once(
        F.split(payload, ","), lambda items: F.slice(items, 1, F.size(items) - 1)
    )


def _parse_tf(posting: Column) -> Column:
    """Extract the tf after the shortest non-empty name, or an empty string. `b-5.0E-4` is `b` with tf 0.0005."""
    return F.regexp_extract(posting, rf"(?s).-({_NUMBER})\z", 1)


def _deduplicate_by_file(entries: Column) -> Column:
    def keep_last(sorted_names: Column) -> Column:
        ends = bind_once(sorted_names["name"], run_ends)
        return F.transform(ends, lambda end: entries[sorted_names[end - 1]["place"]])

    names = entries["file_name"]
    indexed_names = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    has_duplicates = F.size(F.array_distinct(names)) < F.size(entries)
    return F.when(
        has_duplicates, bind_once(F.sort_array(indexed_names), keep_last)
    ).otherwise(entries)
