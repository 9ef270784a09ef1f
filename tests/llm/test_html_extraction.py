"""Test main text extraction on synthetic pages in several markup styles and on the sample pages."""

import html
import re

import pytest

from gablemark.llm.html_blocks import FEATURES, compute_block_features, extract_blocks
from gablemark.llm.html_examples import STYLES, generate_example_pages
from gablemark.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    labelled_examples,
)
from gablemark.llm.queries import page_texts, read_table
from tests.llm.support import collect_sorted_tuples

TITLE = "Rivers rise in the north"
LONG_PARAGRAPH = " ".join(
    ["The water kept rising through the night, and the town prepared."] * 4
)
OPENING = f"<p>{LONG_PARAGRAPH}</p><p>It held.</p>"
ENDING = f"<p>See <a href=/m>the map</a>. {LONG_PARAGRAPH}</p>"
BODY = OPENING + ENDING
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
MAIN_TEXT = f"{TITLE} {LONG_PARAGRAPH} It held. See the map. {LONG_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href=/x>Other news</a>" * 4 + "</ul>"
COOKIE_NOTICE = (
    "We use cookies to improve this site, and by staying here you agree to all of them."
)
COMMENT = "<b>A reader</b><p>I live there, and the water was much higher than this story says.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header>
        <div class=cookie-bar>{COOKIE_NOTICE}</div>
        <main><article>{ARTICLE}<footer>Filed under floods</footer></article>
        <section id=comments><article>{COMMENT}<p>{LONG_PARAGRAPH * 3}</article></section></main>
        <aside>{LONG_PARAGRAPH}</aside><footer>©</footer>""",
    "classes": f"""<body class="has-sidebar"><div id=topNav>{LINKS}</div>
        <div class="post tag-cookies">{ARTICLE}<div class="ad-slot">{LONG_PARAGRAPH}</div></div>
        <div class=comment-list>{COMMENT}</div><form><p>{COOKIE_NOTICE}</p><button>Sign up</button></form>
        <div role=contentinfo>All rights</div>""",
    "no hints": f"""<div class=x1>{COOKIE_NOTICE}</div><div class=x2>{LINKS}</div>
        <div class=x3>{ARTICLE}</div><div class=x4><div>{COMMENT}</div><div>{COMMENT}</div></div>
        <div>{LINKS} All rights</div>""",
    "table": f"<table><tr><td>The Daily<tr><td>{LINKS}<td>{ARTICLE}<td>{COOKIE_NOTICE}<tr><td>© Us</table>",
    "one form": f"<form action=/><nav>{LINKS}</nav><article>{ARTICLE}</article><p>{COOKIE_NOTICE}</form>",
    "misnamed wrapper": f"""<div class="layout-sidebar-right"><main>{ARTICLE}</main>
        <div class=sidebar>{LONG_PARAGRAPH}</div></div><footer>{COOKIE_NOTICE}</footer>""",
    "long comments": f"<div>{ARTICLE}</div><div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
    "headed comments": f"<article>{ARTICLE}<h3>2 Comments</h3><p>{LONG_PARAGRAPH}</p>{LONG_PARAGRAPH}</article>",
    "unmarked comments": f"<article>{ARTICLE}</article><div><div>{COMMENT}</div></div><p>{COOKIE_NOTICE}",
    "nested comments": f"<article>{ARTICLE}<section><article>{COMMENT}</article></section></article>",
    "comments as articles": f"""<div>{ARTICLE}</div>
        <div id=comments><article><h3>A reader</h3><p>{LONG_PARAGRAPH * 5}</article></div>""",
    "wrapper named after the sidebar": f"""<div class=content-sidebar-wrap>
        <div class=sidebar><article><h3>Also</h3><p>{LONG_PARAGRAPH * 5}</article></div>
        <article>{ARTICLE}</article></div><footer>{COOKIE_NOTICE}</footer>""",
    "article in a widget": f"""<div class=main><div class="widget Blog"><div class=post>
        <h3>{TITLE}</h3><div class=post-body>{BODY}</div></div></div></div>
        <div class=widget>{COOKIE_NOTICE}</div>""",
    "article open for comments": f"<article class=comments-open>{ARTICLE}</article><nav>{LINKS}",
    "unclosed menu": f"<div class=menu>{LINKS}<article>{ARTICLE}</article><footer>{COOKIE_NOTICE}</footer>",
    "site name as h1": f"<div><h1>The Daily</h1>{LINKS}</div><div><h2>{TITLE}</h2>{BODY}</div>",
    "linked headline": f"<nav>{LINKS}</nav><article><h1><a href=/>{TITLE}</a></h1>{BODY}</article>",
    "headline with an anchor": f"<article><h1 id=social-news>{TITLE}</h1>{BODY}</article>",
    "header of the main part": f"<nav>{LINKS}</nav><main><header><h1>{TITLE}</h1></header>{BODY}",
    "bare halves": f"""<nav>{LINKS}</nav><div><h1>{TITLE}</h1><div>{OPENING}</div>
        <div class=ad>{COOKIE_NOTICE}</div><div>{ENDING}</div></div><div>{COOKIE_NOTICE}</div>""",
    "grid rows": f"""<div class=row>{COOKIE_NOTICE}</div><div class=row>{ARTICLE}</div>
        <div class=row><div>{COMMENT}</div></div><div class=row>{COOKIE_NOTICE}</div>""",
    "marked frame": f"<div class=menu>{LINKS}</div>{ARTICLE}<div class=footer>{COOKIE_NOTICE}</div>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(labelled_examples(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert tree.main_text(LAYOUTS[layout]) == MAIN_TEXT


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>un<b>bro</b>ken<br>line\n\t two<p>next", ["unbroken line two", "next"]),
        (
            "&amp;lt; &#233;&#xE9; &copy &bogus; a&nbsp;b 1 < 2",
            ["&lt; éé © &bogus; a b 1 < 2"],
        ),
        ('a<script>x="</p><p>no"</script><STYLE>p{}</Style><!-- <p>no -->b', ["ab"]),
        ("<a title='1 > 0' href=x>link</a><svg/> on", ["link on"]),
        ("<title>no</title>yes<script>never closed <p>no", ["yes"]),
        ("</div></p>stray<div", ["stray"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
    ],
)
def test_parses_markup_like_a_browser(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_block_features_include_neighbour_word_count_and_link_density():
    features = compute_block_features(
        extract_blocks("<p><a href=x>a</a><p>b c <a href=x>d e</a><p>f g h")
    )
    assert [row[:6] for row in features] == [
        (1, 1.0, 0, 0.0, 4, 0.5),
        (4, 0.5, 1, 1.0, 3, 0.0),
        (3, 0.0, 4, 0.5, 0, 0.0),
    ]


def test_tree_uses_neighbour_features_and_generalizes_to_unseen_pages(tree):
    def get_split_features(node):
        if node.feature is None:
            return set()
        return (
            {FEATURES[node.feature]}
            | get_split_features(node.up_to)
            | get_split_features(node.above)
        )

    assert {
        "words",
        "link_density",
        "words_before",
        "words_after",
    } <= get_split_features(tree)
    pages = generate_example_pages(200, seed=7)
    for style_index, style in enumerate(STYLES):
        true_positives = errors = 0
        for page, main_text in pages[style_index :: len(STYLES)]:
            actual = set(tree.main_text(page).split())
            expected = set(main_text.split())
            true_positives = true_positives + len(actual & expected)
            errors = errors + len(actual ^ expected)
        assert 2 * true_positives / (2 * true_positives + errors) > (
            0.8 if style == "flat" else 0.95
        ), style


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<div>", "<article>a", "</b>", "<!--", "<svg ", "&#"],
)
def test_parses_pathological_markup_in_linear_time(tree, piece):
    assert (
        tree.main_text(f"<article>{ARTICLE}</article><nav>{piece * 100_000}")
        == MAIN_TEXT
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        read_table(spark, medium_dir, "pages")
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, medium_dir)) == expected


def test_handles_edge_case_pages_and_column_collisions(table, tree):
    long_page = "<article>" + "<p>More of it." * 50_000
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}</footer>",
        long_page,
        long_page,
    ]
    pages_df = table(
        "n long, html string, text long", [(n, page, 0) for n, page in enumerate(pages)]
    )
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df, tree), "n", "text"
        )
    ]
    assert texts == ["", "", "", *[" ".join(["More of it."] * 50_000)] * 2]
    assert extract_main_text(table("html string", []), tree).count() == 0


def test_fits_tree_on_custom_labels(table):
    schema = "html string, main_text string"
    link_examples = [(f"<p>{LONG_PARAGRAPH}<p><a href=x>Index</a>", "Index")] * 10 + [
        (None, "x"),
        ("x", None),
    ]
    assert (
        fit_block_tree(table(schema, link_examples)).main_text(
            f"{LONG_PARAGRAPH}<p><a href=y>Z</a>"
        )
        == "Z"
    )
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(table(schema, []))
