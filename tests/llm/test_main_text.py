"""Tests for main text extraction, using synthetic pages built around a known article."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.main_text import extract_main_text, main_text
from orderloom.llm.queries import page_texts
from tests.llm.corpus import (
    PAGES,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, make_df

LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{note}</header><nav>{menu}</nav><main><article>{article}
        <aside>{note}</aside></article><section id=comments>{talk}</section></main>
        <form><label>Name</label>{note}</form><footer>{note}</footer>""",
    "named boxes": """<div class="page has-sidebar"><div class=cookieNotice>{note}</div>
        <div class=post>{article}<div class="ad-slot">{note}</div>{menu}</div>
        <div id=sidebar>{note}</div></div><div class="comment-list">{talk}</div>""",
    "unnamed boxes": """<div class=a>{menu}</div><div class=b>{note}</div><div class=c>
        <div class=d>{article}</div><div class=e>{talk}</div></div><div class=f>{note}</div>""",
    "bare boxes": """<div>{menu}</div><div>{note}</div><div>{article}</div><div>{talk}</div>
        <div>{note}</div>""",
    "table": """<table><tr><td colspan=2>{note}<tr><td>{menu}<td>{article}<td>{note}
        <tr><td>{note}</table>""",
    "inside a form": "<form><div id=menu>{menu}</div><div>{article}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(draw, layout):
    for _ in range(20):
        tags = ["h1", "p", "p", "h2", "p", "li", "li", "blockquote", "p"]
        texts = [
            generate_text(draw, draw.randint(30, 80) if tag == "p" else 4)
            for tag in tags
        ]
        article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts))
        links = "".join(
            f"<li><a href=/{n}>{generate_text(draw, 3)}</a>" for n in range(9)
        )
        page = LAYOUTS[layout].format(
            article=re.sub("<li>.*</li>", r"<ul>\g<0></ul>", article),
            menu=f"<ul>{links}</ul>",
            note=f"<p>{generate_text(draw, 25)}</p>",
            talk="".join(
                f"<div><b>user</b><p>{generate_text(draw, 40)}</p></div>"
                for _ in range(8)
            ),
        )
        assert main_text(page) == " ".join(texts)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F5B1; &copy &bogus;",
            "a &lt; b é\U0001f5b1 © &bogus;",
        ),
        ("<P>un<b>broken</B>\n\t word<br>next<p>block", "unbroken word next block"),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        (
            '<p title="a > b">1 < 2 <a href="/x">link</a> and more text',
            "1 < 2 link and more text",
        ),
        ("<p>shown</p><p hidden>no</p><p style='display: none'>no</p>", "shown"),
        ("<p>in <svg><text>x</text></svg>line <button>Go</button>", "in line"),
        ("<p>kept <span class=ad>Buy <span>it</span> now</span>too", "kept too"),
        ("</div></p><p>stray ends<foot", "stray ends"),
        ("<article><p>Hi</article><footer>A far longer, dotted. Footer. Text.", "Hi"),
        (
            "<div><p>Prices, in short, are these.</p><table><tr><td>1<td>2</table></div>",
            None,
        ),
        (
            "<article><div><p>One part, told at length.</div><div class=x><p>Two</div>",
            None,
        ),
        ("<nav><a href=/>Home</a></nav><footer>Only this.</footer>", ""),
        ("no markup at all", "no markup at all"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
    ],
    ids=lambda value: ascii(value)[:30],
)
def test_text_is_decoded_and_joined(page, text):
    full_text = " ".join(re.sub("<.*?>", " ", page).split())
    assert main_text(page) == (full_text if text is None else text)


# In each layout, the article consists of the headline `Title`, then `{first}` and `{rest}`.
EDGE_CASE_LAYOUTS = {
    "headline in a header": "<article><header><h1>Title</h1><p>By Ann</header>{first}{rest}",
    "headline in a named header": """<div class=post><div class=entry-header><h1>Title</h1></div>
        <div class=entry-content>{first}{rest}</div></div>""",
    "site name in a story's wrapper": """<div class=post-page><header><h1>Site</h1></header>
        <div class=x><h1>Title</h1>{first}{rest}</div></div>""",
    "linked headline": "<article><h1><a href=/self>Title</a></h1>{first}{rest}</article>",
    "topics as classes": '<div class="post tag-social category-legal"><h2>Title</h2>{first}{rest}',
    "wrapper named after its sidebar": """<div class=sidebar-right><div class=content>
        <h2>Title</h2>{first}{rest}</div><div class=sidebar>{first}</div></div>""",
    "form around a page without h1": "<form><article><h2>Title</h2>{first}{rest}</article></form>",
    "comments as articles": """<div class=x><h2>Title</h2>{first}{rest}</div>
        <div id=comments><article>{cards}</article></div>""",
    "comments in a list": "<div class=x><h1>Title</h1>{first}{rest}</div><div><ul>{items}</div>",
    "nameless comments": "<div class=x><h1>Title</h1>{first}{rest}</div><div class=y>{cards}</div>",
    "nameless comments inside": "<article><h1>Title</h1>{first}{rest}<div>{cards}</div></article>",
    "listed comments inside": "<article><h1>Title</h1>{first}{rest}<div><ul>{items}</article>",
    "comments by heading": """<section><h1>Title</h1>{first}{rest}</section>
        <section><h3>2 Comments</h3>{first}{rest}</section>""",
    "comments by label": "<h1>Title</h1>{first}{rest}<section aria-label=Comments>{rest}</section>",
    "run-together name": "<h1>Title</h1>{first}{rest}<ol class=commentlist>{items}</ol>",
    "heading of links": """<article><h1>Title</h1>{first}{rest}<div class=x><h3>More</h3>
        <ul><li><a href=/1>One story</a><li><a href=/2>Another</a></ul></div></article>""",
    "inline advert": "<h1>Title</h1>{first}<ins class=ad-slot>Buy <b>it</b> now.</ins>{rest}",
    "hidden parts": '<h1>Title<b hidden>x</b></h1>{first}<p aria-hidden="true">Wait</p>{rest}',
    "slash in a bare value": "<h1>Title</h1>{first}<div class=ad data-to=/x/>Buy.</div>{rest}",
}


@pytest.mark.parametrize("trap", EDGE_CASE_LAYOUTS)
def test_extracts_exact_article_from_misleading_markup(draw, trap):
    for _ in range(20):
        first, *rest = (generate_text(draw, draw.randint(30, 80)) for _ in range(3))
        comments = [f"<b>user</b><p>{generate_text(draw, 40)}</p>" for _ in range(40)]
        page = EDGE_CASE_LAYOUTS[trap].format(
            first=f"<p>{first}</p>",
            rest="".join(f"<p>{text}</p>" for text in rest),
            cards="".join(f"<div class=z>{comment}</div>" for comment in comments),
            items="".join(f"<li>{comment}" for comment in comments),
        )
        assert main_text(page) == " ".join(["Title", first, *rest])


@pytest.mark.parametrize(
    "part",
    [
        "<h2>{heading}</h2><div>{text}</div>",
        "<div class=part><h2>{heading}</h2><p>{text}</p></div>",
        "<section><h2>{heading}</h2><p>{text}</p></section>",
        "<ol><li><b>{heading}</b><p>{text}</p></ol>",
    ],
)
def test_keeps_all_sections_with_repeated_markup(draw, part):
    sections = [
        (heading, generate_text(draw, 50))
        for heading in ("Search", "Discussion", "Related work")
    ]
    body = "".join(
        part.format(heading=heading, text=text) for heading, text in sections
    )
    page = f"<div class=x><h1>Title</h1>{body}</div><div class=y><p>{generate_text(draw, 15)}</div>"
    assert main_text(page) == " ".join(["Title", *map(" ".join, sections)])


@pytest.mark.parametrize(
    "story",
    [
        "<div class=x><h1>Title</h1>{parts}<div>{cards}</div><div class=z><p>Buy it.</div></div>",
        "<div class=post><h2>Title</h2>{parts}</div>",
        "<div class=post><h1>Title</h1><div class=entry-content>{parts}</div></div>",
    ],
)
def test_keeps_short_article_sections_in_unnamed_divs(draw, story):
    lead = generate_text(draw, 12)
    word_counts = [(6, 5), (90, 80, 70), (8,), (10, 4)]
    sections = [
        [generate_text(draw, n_words) for n_words in section] for section in word_counts
    ]
    sections_html = "".join(
        f"<div><p>{'<p>'.join(section)}</div>" for section in sections
    )
    comments_html = "".join(
        f"<div><b>user</b><p>{generate_text(draw, 30)}</div>" for _ in range(5)
    )
    page = story.format(parts=f"<p>{lead}</p>{sections_html}", cards=comments_html)
    page += f"<div><p>{generate_text(draw, 15)}<p>{generate_text(draw, 15)}</div>"
    assert main_text(page) == " ".join(["Title", lead, *map(" ".join, sections)])


def test_excludes_unnamed_sibling_of_headline_div(draw):
    text = generate_text(draw, 80)
    boilerplate = generate_text(draw, 15)
    page = f"<div class=post-page><div><h1>Title</h1><p>{text}</div><div><p>{boilerplate}</div></div>"
    assert main_text(page) == f"Title {text}"


def test_labelled_steps_are_not_classified_as_comments(draw):
    intro = generate_text(draw, 80)
    steps = [(f"Step {n}", generate_text(draw, 30)) for n in range(5)]
    body = "".join(
        f"<div class=x><b>{label}</b><p>{text}</p></div>" for label, text in steps
    )
    page = f"<article><h1>Title</h1><p>{intro}</p>{body}</article>"
    assert main_text(page) == " ".join(["Title", intro, *map(" ".join, steps)])


def test_keeps_lead_and_body_with_step_list(draw):
    lead = generate_text(draw, 10)
    intro = generate_text(draw, 200)
    steps = [(f"Step {n}", generate_text(draw, 30)) for n in range(5)]
    items = "".join(f"<li><b>{label}</b><p>{text}</p>" for label, text in steps)
    page = f"<article><p>{lead}</p><div class=x><p>{intro}</p><ol>{items}</ol></div></article>"
    assert main_text(page) == " ".join([lead, intro, *map(" ".join, steps)])


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert main_text("<div>" * 20_000 + "deep" + "</p>" * 20_000) == "deep"
    assert main_text("<article>" + "<p>Go on." * 50_000) == " ".join(
        ["Go on."] * 50_000
    )
    assert main_text("<p>start" + '<a b="' * 50_000) == "start"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&; x", *"p div td li a svg script !-- main h1".split()]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_from_edge_case_rows(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>é"), (None, "u", "<p>é")]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES)).withColumn(
        "text", F.lit(0)
    )
    assert_rows(
        extract_main_text(pages).select("page_id", "text"),
        [(1, ""), (2, ""), (None, "é"), (None, "é")],
    )


def test_page_texts_query_returns_article_element_text(spark):
    def build_expected_row(page_id, url, page):
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", article)).split())
        return page_id, url, text, len(text)

    rows = read_shared_rows("pages", "page_id", "url", "html", scale="sf0.1")
    assert_rows(
        page_texts(spark, data_folder("sf0.1")),
        [build_expected_row(*row) for row in rows],
    )
