"""Test template deduction and main-text extraction on synthetic sites with known article text."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit

from milepost.llm import queries
from milepost.llm.html_outline import Outline
from milepost.llm.html_templates import (
    deduce_templates,
    infer_class_nesting,
    page_outlines,
)
from milepost.llm.html_text import extract_main_text
from tests.llm.support import make_text, read_table_rows
from tests.support import rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(page_id):
    """Return the HTML and expected article text for a page with non-semantic markup."""
    title, *paragraphs = [
        make_text(100 * page_id + n, 40) for n in range(2 + page_id % 4)
    ]
    if page_id == 0:
        title, paragraphs = "Brief", ["No."]
    menu = "".join(
        f'<li><a href="/{n}">{make_text(page_id + n, 2)}</a>'
        for n in range(page_id % 3 + 2)
    )
    comments = "".join(
        f'<div class="f"><p>{make_text(-page_id - n, 30, "bb")}</p></div>'
        for n in range(5 - page_id % 5)
    )
    html = f"""<body><div class="a"><ul>{menu}</ul></div><div class="b">{make_text(-1, 300)}</div>
        <div class="c" id="x{page_id}"><h1>{title}</h1><div class="d">{make_text(page_id % 2, 9)}</div>
        <p>{"<p>".join(paragraphs)}<p>Printed from our site.</div><div class="e">{comments}</div>"""
    return html, "\n\n".join([title, *paragraphs])


def test_extracts_article_using_only_the_template(spark):
    site = [make_non_semantic_page(page_id) for page_id in range(20)]
    rows = [
        (n, f"https://Cryptic.example:80/{n}", html) for n, (html, _) in enumerate(site)
    ]
    extracted_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert [text for _, _, text in rows_of(extracted_df)] == [
        article for _, article in site
    ]


def test_extracts_articles_when_a_third_of_pages_are_duplicates_with_an_extra_tag(
    spark,
):
    default_layout = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>"
    layouts = [
        "<h1>{}</h1><p>{}</p><blockquote>{}</blockquote><p>{}</p>",
        "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p>",
        "<h1>{}</h1><p>{}</p><table><tr><td>{}<td>yes<tr><td>{}<td>yes</table>",
        "<section><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></section>",
        "<h1>Take {n}</h1><p>{}</p><p>{}</p><blockquote>{}</blockquote><p>{} {n}</p>",
    ]
    rows, articles = [], []
    for host, layout in enumerate(layouts):
        for n in range(12):
            texts = [make_text(10 * max(n, 3) + block, 40) for block in range(4)]
            article = (layout if n < 4 else default_layout).format(*texts, n=n)
            html = f"<nav>{n}</nav><article>{article}<p>Printed from our site.</p></article>"
            rows.append((len(rows), f"http://h{host}.example/{n}", html))
            articles.append("\n\n".join(filter(None, re.split("<[^>]*>", article))))
    extracted_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert [text for _, _, text in rows_of(extracted_df)] == articles


def test_boilerplate_on_a_third_of_pages_is_excluded_from_short_articles(spark):
    boilerplate = f'<div class="x"><p>{make_text(-1, 80)}</p></div>'
    texts = [make_text(n, 3 if n < 4 else 100) for n in range(12)]
    bodies = [
        f"<article><h1>{n}</h1><p>{text}</p>{boilerplate * (n < 4)}"
        for n, text in enumerate(texts)
    ]
    rows = [(n, f"http://a.example/{n}", body) for n, body in enumerate(bodies)]
    extracted = rows_of(extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)))
    assert [text for _, _, text in extracted] == [
        f"{n}\n\n{text}" for n, text in enumerate(texts)
    ]


def test_repeated_elements_form_classes_nested_in_the_root(spark):
    bodies = [
        f"<ul>{'<li><p>x</p></li>' * n}</ul><div>fixed</div>" for n in (1, 2, 3, 5)
    ]
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", body) for body in bodies], PAGE_SCHEMA
    )
    classes = deduce_templates(page_outlines(pages_df)).groupBy("class_id", "parent_id")
    (item_class_id, parent_id, *item_counts), (root_id, *root_fields) = sorted(
        rows_of(classes.agg(count("rank"), count("*"))), key=lambda row: row[2]
    )
    assert (parent_id, item_counts, root_fields) == (
        root_id,
        [4, 5],
        [None, 6, 7],
    ) and item_class_id != root_id


@pytest.mark.parametrize(
    ("tokens", "broken"),
    [
        ([10, 20, 21, 20, 21, 11], set()),
        ([10, 20, 11, 21], {2}),
        ([10, 21, 20, 11], {2}),
    ],
)
def test_overlapping_or_out_of_order_classes_are_invalid(tokens, broken):
    members = {
        str(t): {"class_id": t // 10, "rank": t % 10, "n_tags": 2} for t in tokens
    }
    assert infer_class_nesting(tokens, members) == ({1: None, 2: 1}, broken)


HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <a <!-- <script> > &#x110000; x ="'.split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_outline_is_balanced_for_arbitrary_markup(fragments):
    outline = Outline("".join(fragments))
    assert len(outline.tokens) == 2 * len(outline.elements) + len(outline.blocks)


def test_handles_edge_cases_and_pages_without_a_template(spark):
    paragraphs = [make_text(n, 50) for n in range(3_000)]
    cases = {
        None: "",
        "": "",
        "just  text &amp; 1 < 2": "just text & 1 < 2",
        "<nav>Home</nav><footer>Imprint</footer>": "",
        """<title>T</title><script>x = "</p>";</script><header>Site</header><article><header>
        <h1>Title</h1><p>Byline</header><p title="a > b">One<b>two</b><br>&lt;p&gt;<!-- c -->
        <p hidden>Unseen<ul><li>A<li>B</ul><form>Sign up</form><div id="comments"><p>Much longer
        than the article itself</div></article>""": "Title\n\nOnetwo <p>\n\nA\n\nB",
        "<div><div>Divs<br> <br>as</div><div>paragraphs</div></div>": "Divs\n\nas\n\nparagraphs",
        '<form><div class="sidebar-left"><nav>Home</nav><h1>In</h1><p>a wrap': "In\n\na wrap",
        """<main><header><h1>Top</h1></header><div class="t"><p>Part one</div><div>Buy</div>
        <div class="t"><p>Two</div>""": "Top\n\nPart one\n\nTwo",
        "<div><p>tie</div><div><p>eit</div>": "tie",
        "<div>" * 5_000 + "<p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        (n, f"http://h{n}.example/" if n % 2 else None, html)
        for n, html in enumerate(cases)
    ]
    rows += [
        (None, "http://copies.example/", "<nav>Home</nav><main><p>Same story</main>")
    ] * 5
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumn("host", lit("old"))
    texts = [text for _, _, text in rows_of(extract_main_text(pages_df))]
    assert texts == [*cases.values(), *["Same story"] * 5]


def test_recorded_pages(spark, recorded_dir):
    expected = []
    for page in read_table_rows(recorded_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(queries.page_main_texts(spark, recorded_dir)) == sorted(expected)
