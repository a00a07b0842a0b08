"""Test wrapper induction on synthetic sites with known article text."""

import html
import re

import pytest

from termloom.llm import queries
from termloom.llm.extraction import classify_blocks, extract_main_text
from termloom.llm.html_pages import parse_page
from termloom.llm.wrappers import assign_slots
from tests.helpers import make_df, rows
from tests.llm.samples import PAGES_SCHEMA, random_words, read_table_rows


def make_sentence(seed, length=12):
    return " ".join(random_words(seed, length))


def make_article(number):
    return [
        make_sentence(f"title{number}", 4),
        *(make_sentence(f"{number}.{i}", 30) for i in range(2 + number % 3)),
    ]


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def nameless_site(number):
    """Build a page with no semantic markup for boilerplate and a legal notice longer than any article."""
    title, *body = make_article(number)
    banner = (
        "<div><b>Sale this week</b><ul><li>all must go</ul></div>"
        if number % 3 == 0
        else ""
    )
    return (
        f"<body><div>The Daily Made-Up</div>{banner}<div><h1>{title}</h1>{to_html_paragraphs(body)}<p>Tell your friends</p>"
        f"<div>{make_sentence(f'advert{number % 2}')}</div></div><div>{make_sentence('legal', 400)}</div>"
    )


def declared_site(number):
    """Build a page with semantic markup where all text, including boilerplate, varies between pages."""
    title, lead, *body = make_article(number)
    noise = [make_sentence(f"noise{number}.{i}", 25) for i in range(8)]
    return (
        f'<body class="post-{number} has-sidebar"><form id="page"><header>{noise[0]}</header><main><article><header>'
        f'<h1>{title}</h1>by {number}</header><p class="lead">{lead}</p><div class="adSlot">{noise[1]}</div>'
        f'<section>{to_html_paragraphs(body)}</section><div id="comments"><article>{noise[2]}</article></div></article>'
        f'<ul><li><a href="/x">{noise[3]}</a></ul></main><div class="col">{noise[4]}</div><aside>{noise[5]}</aside>'
        f"<form>{noise[6]}</form><footer>{noise[7]}</footer></form>"
    )


def table_site(number):
    title, *body = make_article(number)
    return (
        f"<h1>{title}</h1><table><tr><td>{make_sentence(f'teaser{number}', 6)}<td>{to_html_paragraphs(body)}"
        f'<td><a href="/next">{make_sentence(f"next{number}")}</a></table>Printed on day {number}'
    )


def test_separates_articles_from_boilerplate_across_site_layouts(either_spark):
    sites = [nameless_site, declared_site, table_site]
    pages = [
        (n, f"http://{site.__name__}.org/{n}", site(n))
        for site in sites
        for n in range(12)
    ]
    expected = sorted((n, url, "\n\n".join(make_article(n))) for n, url, _ in pages)
    assert (
        rows(
            extract_main_text(make_df(either_spark, PAGES_SCHEMA, pages)),
            "page_id",
            "url",
            "text",
        )
        == expected
    )


def test_classifies_static_and_rotating_blocks_as_template(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.org/{n}", nameless_site(n)) for n in range(12)],
    )
    roles = [
        block.role
        for block in classify_blocks(pages).where("page_id = 0").first().blocks
    ]
    assert roles == ["template"] * 3 + ["content"] * 3 + ["template"] * 3


def test_handles_edge_cases_single_page_sites_and_duplicates(spark):
    long_text = make_sentence(1, 200_000)
    pages = [
        (1, None, None),
        (2, "http://a.org/", ""),
        (None, None, "just text"),
        (3, "http://lone.org/", declared_site(3)),
        *[(4, "http://copies.org/", declared_site(4))] * 5,
        (5, "http://long.org/", f"<nav>menu</nav><p>{long_text}"),
        (6, "http://deep.org/", "<div>" * 5_000 + "deep"),
        (7, "http://empty.org/", "<nav>menu</nav><footer>legal</footer>"),
        (
            8,
            "http://tags.org/",
            '<article class="tag-ads"><h2 id="social-ads">Social ads</h2></article>',
        ),
    ]
    texts = {
        1: "",
        2: "",
        None: "just text",
        5: long_text,
        6: "deep",
        7: "",
        8: "Social ads",
    }
    texts |= {page_id: "\n\n".join(make_article(page_id)) for page_id in (3, 4)}
    actual = rows(
        extract_main_text(make_df(spark, PAGES_SCHEMA, pages)),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (page_id, texts[page_id], len(texts[page_id]))
        for page_id in [None, 1, 2, 3, *[4] * 5, 5, 6, 7, 8]
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a &amp;\n\tb&#233;&lt;i&gt; <P>c<br>d", ["a & bé<i>", "c d"]),
        (
            '<p>wo<b>r</b>d<script>x = "</p>"</script> on<!-- no --></p>tail',
            ["word on", "tail"],
        ),
        (
            "<title>t</title><ul><li>a<li>b<ul><li>c</ul></ul><p hidden>x<p>y",
            ["a", "b", "c", "y"],
        ),
        (
            "<p><b>open<p>next</b></i></div><button>press<p>me</button>",
            ["open", "next"],
        ),
        ("<![odd]>a&#" + "9" * 5_000 + ";<p>cut <a hre", ["a\ufffd", "cut"]),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


def test_slots_are_stable_after_node_insertion_and_class_change():
    def get_block_slots(markup, reference_html):
        layout, blocks = parse_page(markup)
        node_slots = list(assign_slots(layout, parse_page(reference_html)[0]))
        return [node_slots[block.node] for block in blocks]

    reference_html = '<div><h1>a</h1><ul><li>b</ul></div><div class="box red">c</div>'
    modified_html = (
        '<div>new</div><div><h1>a</h1><ul><li>b</ul></div><div class="box blue">c</div>'
    )
    inserted, *matched = get_block_slots(modified_html, reference_html)
    assert (
        matched == get_block_slots(reference_html, reference_html)
        and inserted not in matched
    )


def test_page_texts_query_matches_generated_articles(spark, medium_dir):
    def extract_expected_article(markup):
        blocks = re.split(
            "</?(?:h1|p)>",
            re.sub("<b>|<br>", "", re.search("(?s)<article>(.*)</article>", markup)[1]),
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = sorted(
        (page["page_id"], extract_expected_article(page["html"]))
        for page in read_table_rows(medium_dir, "pages")
    )
    assert rows(queries.page_texts(spark, medium_dir), "page_id", "text") == expected
