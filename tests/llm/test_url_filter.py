"""Test URL parsing and rule matching against reference SQL, and template inference on synthetic sites."""

from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.url_filter import TreeSettings, classify_urls
from tests.helpers import assert_tables_equal, make_df, write_parquet
from tests.llm.samples import PAGES_SCHEMA, random_words, run_sql_on_pages

LABELLED_SCHEMA = "page_id bigint, url string, is_bad boolean"


def get_url_verdicts(spark, labelled_urls, **options):
    pages = make_df(
        spark,
        LABELLED_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate(labelled_urls)],
    )
    results = sorted(classify_urls(pages, F.col("is_bad"), **options).collect())
    return {
        url: (row.template, row.verdict)
        for (url, _), row in zip(labelled_urls, results, strict=True)
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark, tmp_path):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/1": ("", "", None, "allow"),
        "http://WWW.Example.COM/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/2": (
            "awww.example.com",
            "/en/2",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=x://a.net/es/": ("example.com", "", None, "allow"),
        "://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://a.org" + "/deep" * 20_000: ("a.org", "/deep" * 20_000, None, "allow"),
    }
    write_parquet(
        tmp_path / "pages.parquet",
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
    )
    actual = queries.url_verdicts(spark, str(tmp_path)).toArrow().sort_by("page_id")
    assert [tuple(row.values())[1:5] for row in actual.to_pylist()] == list(
        expected.values()
    )
    assert actual["template"][-1].as_py() == "/deep" * TreeSettings().depth + "/{rest}"
    assert_tables_equal(
        actual.select(range(4)),
        run_sql_on_pages(tmp_path, queries.FITTING_URL_RULES_SQL),
    )


def test_url_query_rules_match_reference_sql(spark, medium_dir):
    actual = (
        queries.url_verdicts(spark, medium_dir)
        .select("page_id", "host", "path", "rule")
        .toArrow()
    )
    assert_tables_equal(
        actual, run_sql_on_pages(medium_dir, queries.FITTING_URL_RULES_SQL)
    )


def test_unlabelled_pages_inherit_template_verdict(either_spark):
    users = random_words(1, 30)
    labelled_urls = [
        (f"http://a.org/user/{user}/{page}", page == "offers")
        for user in users
        for page in ("offers", "blog")
    ]
    labelled_urls[0] = (labelled_urls[0][0], False)
    unlabelled_urls = [
        "http://a.org/user/new/offers",
        "http://a.org/user/new/blog",
        "http://b.org/user/new/offers",
    ]
    verdicts = get_url_verdicts(
        either_spark, [*labelled_urls, *((url, None) for url in unlabelled_urls)]
    )
    assert [verdicts[url] for url in (*unlabelled_urls, labelled_urls[0][0])] == [
        ("/user/{any}/offers", "block"),
        ("/user/{any}/blog", "allow"),
        ("/user/new/offers", "allow"),
        ("/user/{any}/offers", "block"),
    ]


def test_merges_similar_branches_to_reach_minimum_support(spark):
    low_support_pages = [
        (f"http://a.org/{name}/{i}.html", True)
        for i, name in enumerate(["win", "bet", "buy"])
    ]
    isolated_page = ("http://b.org/win/0123456789abcdef0123", True)
    verdicts = get_url_verdicts(
        spark, [*low_support_pages, isolated_page, ("http://a.org/help/7.html", None)]
    )
    assert {verdicts[url] for url, _ in low_support_pages} == {
        ("/{alike}/{n}.html", "block")
    }
    assert verdicts["http://a.org/help/7.html"] == ("/help/{n}.html", "allow")
    assert verdicts[isolated_page[0]] == ("/win/{id}", "allow")
