"""Test tokenization and line formats against hand-computed results. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termloom.functions.formats import number
from termloom.functions.text import distinct_terms, extract_matching_terms, terms_of
from termloom.operators.index_lines import (
    validate_lines,
    import_postings,
    get_rejected_lines,
)
from termloom.operators.indexing import (
    format_index,
    positional_postings,
    term_frequencies,
)
from termloom.operators.results import import_scores, build_ranked_lists
from tests.helpers import CORPUS_SCHEMA, SMALL_CORPUS, SMALL_INDEX, make_df, rows


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def make_single_load_df(spark, *lines):
    return make_df(spark, "index_lines", [(1, line) for line in lines])


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Zip, 00 0 zip_code", ["zip", "00", "0", "zip", "code"]),
        ("\ufeffFür\r\nＫＥ\xa0𠀡𠁅 ½", ["für", "ｋｅ", "𠀡𠁅", "½"]),
        ("cafe\u0301s", ["cafe", "s"]),
        ("ΟΔΟΣ İS", ["οδος", "i", "s"]),
        ("... 📎", []),
        (None, []),
    ],
)
def test_tokenizes_into_lowercase_alphanumeric_terms(spark, text, expected):
    assert evaluate(spark, terms_of(F.lit(text))) == expected


def test_term_extraction_matches_whole_terms_only(spark):
    assert evaluate(
        spark, extract_matching_terms(F.lit("ZIP zipper 000 zip"), ["zip", "00", ""])
    ) == ["zip", "zip"]


def test_supports_custom_term_pattern(spark):
    corpus = make_df(spark, CORPUS_SCHEMA, [("a", "It's it's")])
    assert rows(term_frequencies(corpus, pattern="[a-z']+")) == [("a", "it's", 2)]


def test_distinct_terms_drops_only_nulls_and_duplicates(spark):
    assert evaluate(spark, distinct_terms(F.lit(["b", None, "", "B", "b"]))) == [
        "",
        "B",
        "b",
    ]


def test_parses_valid_numbers_and_returns_null_for_invalid(spark):
    valid = {
        "0": 0.0,
        "007": 7.0,
        "1.5": 1.5,
        "5.0E-4": 0.0005,
        "1e+2": 100.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " 3",
        "3\n",
        "-1",
        "+1",
        ".5",
        "1.",
        "2d",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
        None,
    ]
    texts = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(rows(texts.select("text", number("text")))) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_formats_index_lines_from_corpus(either_spark):
    index = format_index(make_df(either_spark, CORPUS_SCHEMA, SMALL_CORPUS))
    assert [line for (line,) in rows(index, "index_line")] == SMALL_INDEX


def test_postings_record_one_based_term_positions(spark):
    postings = positional_postings(
        make_df(spark, CORPUS_SCHEMA, [("a", "to be, or not... to BE")])
    )
    assert rows(postings, "term", "positions") == [
        ("be", [2, 6]),
        ("not", [4]),
        ("or", [3]),
        ("to", [1, 5]),
    ]


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["\ta-3,1"], [(" ", "a", 3, 1)]),
        (["zip   a-2,1,, ignored"], [("zip", "a", 2, 1)]),
        (
            ["zip\ta-0.25,b-5.0E-4,2000"],
            [("zip", "a", 0.25, 2000), ("zip", "b", 0.0005, 2000)],
        ),
        (["zip\tdoc-1-3,table-4,2"], [("zip", "doc-1", 3, 2), ("zip", "table", 4, 2)]),
        (["zip\ta-9,b-1,a-4,1"], [("zip", "a", 4, 1), ("zip", "b", 1, 1)]),
        (["zip\ta-1e300,1"], [("zip", "a", 1e300, 1)]),
        (["zip\tb-2,1", "zip\ta-1,1", "zip\tc-x,1"], [("zip", "b", 2, 1)]),
        (["zip\t3", "", " \t"], []),
    ],
)
def test_imports_postings_from_index_lines(spark, lines, expected):
    assert (
        rows(
            import_postings(make_single_load_df(spark, *lines)),
            "term",
            "file_name",
            "tf",
            "df",
        )
        == expected
    )


def test_imports_and_validates_very_long_line(spark):
    line = "zip\t" + "".join(f"file-{i}-2," for i in range(200_000)) + "file-0-5,7"
    assert tuple(
        import_postings(make_single_load_df(spark, line))
        .agg(F.count("*"), F.sum("tf"))
        .first()
    ) == (200_000, 400_003)
    assert rows(
        validate_lines(make_single_load_df(spark, line + ",x,1")), "reason"
    ) == [("bad_posting",)]


def test_rejected_lines_include_reason_and_count(spark):
    lines = make_single_load_df(
        spark,
        "k\tb-1,1",
        "k\tb-1,1",
        "k\ta-1,1",
        "k\ta-1,1",
        "k",
        "k\ta-x,0",
        "k\ta-1e999,1",
        "",
    )
    assert rows(get_rejected_lines(lines), "raw_line", "reason", "copies") == [
        ("k", "bad_df", 1),
        ("k\ta-1,1", "superseded", 2),
        ("k\ta-1e999,1", "bad_posting", 1),
        ("k\ta-x,0", "bad_df", 1),
    ]


def test_strict_import_fails_on_malformed_lines_but_skips_blank_lines(spark):
    assert (
        import_postings(
            make_single_load_df(spark, "zip\ta-1,1", ""), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        PySparkException,
        match=r"malformed index line \(bad_posting\) for 'ka' in load 1",
    ):
        import_postings(
            make_single_load_df(spark, "zip\ta-1,1", "ka\ta,1"), strict=True
        ).count()


def test_builds_ranked_lists_from_scores(either_spark):
    lines = [
        "a.txt\t1.0",
        "b.txt\t1.75",
        "tiny.txt\t5.0E-4",
        "my-file.txt\t1.0",
        "zero.txt\t0.0",
        "bad\tNaN",
    ]
    scores = import_scores(
        make_df(either_spark, "result_lines", [(1, line) for line in lines])
    )
    assert rows(
        build_ranked_lists(scores, make_df(either_spark, "run_id bigint", [(1,), (2,)]))
    ) == [
        (1, 5, "output\tb.txt,a.txt,my-file.txt,tiny.txt,zero.txt"),
        (2, 0, "output\tNothing relative found"),
    ]
