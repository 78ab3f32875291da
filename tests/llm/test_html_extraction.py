"""Tests for HTML main text extraction on pages with known article text. All pages and their content are synthetic."""

import html
import random
import re
import time

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    read_table_rows,
    with_clashing_columns,
    random_words,
)
from tests.made_up import make_df
from tunemill.llm import jobs
from tunemill.llm.html_blocks import parse_blocks
from tunemill.llm.html_extraction import (
    BlockRules,
    classify_blocks,
    extract_main_text,
    classify_page_batch,
)

PAGES_SCHEMA = "page_id bigint, html string"
ARTICLE_TEXT = " ".join(
    [
        "The mill stood by the river, and it was the oldest of all that we had seen in the valley."
    ]
    * 3
)
SHORT_PARAGRAPH = (
    "It is said that the wheel was turned by hand in the dry years, but that is not so."
)
KEYWORD_SPAM = " ".join(["cheap flour grain millstone discount wholesale"] * 6)
MENU_HTML = "<div><a href=/>Home</a> | <a href=/news>News</a></div>"


def get_main_text(page):
    (blocks,) = classify_page_batch([page], BlockRules()).to_pylist()
    return " ".join(block["text"] for block in blocks if block["is_main"])


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_two_pass_classification_without_semantic_markup(spark):
    cases = [
        ("Welcome!", "short", False),
        ("<a href=/>Home</a>", "bad", False),
        ("<h2>The mill</h2>", "short", True),
        (ARTICLE_TEXT, "good", True),
        ("It creaked.", "short", True),
        (ARTICLE_TEXT, "good", True),
        (SHORT_PARAGRAPH, "likely", True),
        ("Print this page", "short", False),
        (KEYWORD_SPAM, "sparse", False),
        (SHORT_PARAGRAPH, "likely", False),
        (f"<a href=/more>{ARTICLE_TEXT}</a>", "bad", False),
    ]
    page = "".join(f"<div>{content}</div>" for content, *_ in cases)
    (row,) = classify_blocks(make_df(spark, PAGES_SCHEMA, [(1, page)])).collect()
    assert [(block.first_label, block.is_main) for block in row.blocks] == [
        block[1:] for block in cases
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{MENU_HTML}<div><p>Yes.<p>{ARTICLE_TEXT}<pre>{KEYWORD_SPAM}</pre><p>No.</div>© Mill",
            f"Yes. {ARTICLE_TEXT} {KEYWORD_SPAM} No.",
        ),
        (
            f"<div>{ARTICLE_TEXT}</div><article><p>Brief.</p>{MENU_HTML}<p>### !!!</article>",
            "Brief. ### !!!",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Title</h1>by Ann</header>{SHORT_PARAGRAPH}",
            f"Title {SHORT_PARAGRAPH}",
        ),
        (
            f"<h1>Title</h1><div class='entry-content'>{SHORT_PARAGRAPH}</div><div>{ARTICLE_TEXT}</div>",
            f"Title {SHORT_PARAGRAPH}",
        ),
        (
            f"<article>Text<article>{ARTICLE_TEXT}</article><div id=userComments>{ARTICLE_TEXT}</div></article>",
            "Text",
        ),
        (
            f"<body class=sidebar><form><div class=has-sidebar><main>Text<form>{ARTICLE_TEXT}</form></main>",
            "Text",
        ),
        (
            f"<article><p class=ad>{ARTICLE_TEXT}<p>One <span class=promo>buy</span> two<p hidden>three",
            "One two",
        ),
        (
            "<article><h2 id=cookies>Cookies</h2><pre><span class=comment># bake</span></pre>",
            "Cookies # bake",
        ),
        (
            f"{MENU_HTML}<div><p>日本語の短い記事。</p><p>終わり。</p></div>",
            "日本語の短い記事。 終わり。",
        ),
        (
            f"{MENU_HTML}<aside>{ARTICLE_TEXT}</aside><footer>{ARTICLE_TEXT}</footer>",
            "",
        ),
    ],
    ids=range(10),
)
def test_uses_markup_hints(page, expected):
    assert get_main_text(page) == expected


LAYOUTS = {
    "wrapper named after its sidebar": "<div class=sidebar-right><article>{own}</article><aside>{other}</aside></div>",
    "content in such a wrapper": "<div class=content-sidebar-wrap><div class=content>{own}</div><div>{other}</div>",
    "article as one widget": "<div class=widget><div class=post-body>{own}</div></div><div class=widget>{other}</div>©",
    "page behind a dialog": "<div aria-hidden=true><article>{own}</article></div><div role=dialog>{other}</div>",
    "unclosed menu": "<nav><a href=/>Home</a><article>{own}</article>",
    "unclosed link": "<a href=/>Home<div><a href=/news>News</a></div><div>{own}</div>",
    "setting on the article": "<article class='post comments-open'>{own}</article><div class=comments-open>{other}",
    "article in a real sidebar": "<div>{own}</div><div class=sidebar-left><article>{other}{other}</article></div>",
    "article in a widget beside main": "<main>{own}</main><div class=widget><article>{other}{other}</article></div>",
    "comments known by their heading": "<div>{own}</div><div><h3>3 Comments</h3><div>{other}</div>{other}</div>",
    "comments inside the article": "<article>{own}<section><h2>Kommentare (2)</h2>{other}</section></article>",
    "list of comments": "<div>{own}</div><ol class=commentlist><li>{other}</ol>",
    "teasers after plain text": "<div>{own}</div><div><article><h3><a href=/x>Next</a></h3><p>Read on.</article></div>",
    "teasers after an article": "<article>{own}</article><article><h3><a href=/x>Next</a></h3><p>Read on.</article>",
    "title that links to its page": "<article><h1><a href=/own>Title</a></h1>{own}</article><div>© Mill</div>",
    "labels and unseen text": "<article><p class=sr-only>Skip{own}<p>Advertisement<p><label>Name</label></article>",
    "slash at the end of a value": "<div class=ad data-to=/x/>{other}</div><script src=/y/>no()</script><div>{own}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_misleading_layouts(layout):
    boilerplate = "<p>" + ARTICLE_TEXT.replace("mill", "inn")
    for paragraphs in (
        [ARTICLE_TEXT, "It creaked.", ARTICLE_TEXT],
        [SHORT_PARAGRAPH],
        ["日本語の短い記事。", "終わり。"],
    ):
        page = LAYOUTS[layout].format(
            own="".join(f"<p>{text}</p>" for text in paragraphs), other=boilerplate
        )
        assert get_main_text(MENU_HTML + page) == " ".join(paragraphs)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<article><p>{ARTICLE_TEXT}<h2>Comments</h2><p>{SHORT_PARAGRAPH}</article>",
            f"{ARTICLE_TEXT} Comments {SHORT_PARAGRAPH}",
        ),
        (
            f"{MENU_HTML}<div><h1>No comment</h1><p>{ARTICLE_TEXT}</div>",
            f"No comment {ARTICLE_TEXT}",
        ),
        (
            f"{MENU_HTML}<article><h2>Comments</h2><p>{ARTICLE_TEXT}</article>",
            f"Comments {ARTICLE_TEXT}",
        ),
        (
            f"<article><h1>Advertisement</h1><p>{ARTICLE_TEXT}</article>",
            f"Advertisement {ARTICLE_TEXT}",
        ),
        (
            f"{MENU_HTML}<div id=comments><article>{ARTICLE_TEXT}</article></div><div id=sidebar><article>{ARTICLE_TEXT}",
            "",
        ),
    ],
    ids=range(5),
)
def test_keywords_or_tags_alone_do_not_determine_classification(page, expected):
    assert get_main_text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a<b>b</B>c<br/>d<P>e", ["abc d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&#233; &copy &nosuch;\t&nbsp;\n.",
            ["<p> &amp; 😀é © &nosuch; ."],
        ),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A�"]),
        ("1 < 2 <3 <a title='a > b' href=\"<p>\">link</a>", ["1 < 2 <3 link"]),
        (
            '<!DOCTYPE html><title>t</title><script>x="</p><p>no"</SCRIPT >a<!-- <p>no -->b<style>p{}',
            ["ab"],
        ),
        ("</div></b><p><b>a<p>b</b>c<!-- never closed <p>d", ["a", "bc"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html_into_blocks(page, expected):
    assert [block.text for block in parse_blocks(page)] == expected


def test_extracts_articles_from_generated_pages():
    rng = random.Random(0)

    def make_sentence(n):
        return " ".join(
            rng.choice(["the", "of", "und", "la"]) if i % 3 else w
            for i, w in enumerate(random_words(rng, n))
        )

    wrappers = [
        "<article>{}</article>",
        "<main>{}</main>",
        "<div id=content>{}</div>",
        "<div class=x1>{}</div>",
    ]
    boilerplate = [
        "<nav>{}</nav>",
        "<div class='cookie-notice'>{}</div>",
        "<div><a href=/x>{}</a></div>",
    ]
    boilerplate += [
        "<section id=comments><p>{}</p></section>",
        "<form><p>{}</form>",
        "<div role=banner>{}</div>",
    ]
    for _ in range(300):
        paragraphs = [
            make_sentence(n) + " <&>"
            for n in rng.sample([1, 4, 20, 30, 90], rng.randint(1, 4))
        ] + [make_sentence(80)]
        rng.shuffle(paragraphs)
        before, after = (
            "".join(
                template.format(make_sentence(70))
                for template in rng.sample(boilerplate, 3)
            )
            for _ in range(2)
        )
        article = rng.choice(wrappers).format(
            "".join(f"<p>\n {html.escape(text)}" for text in paragraphs)
        )
        assert get_main_text(
            f"<html><body>{before}{article}{after}<div>© 2024</div>"
        ) == " ".join(paragraphs)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>a",
        "<b>",
        "</i>",
        "<",
        "<a x='",
        "<!--",
        "&",
        "<p>a",
        "<a " + "b " * 9,
        "<div><h2>Comments",
    ],
)
def test_pathological_pages_take_linear_time(piece):
    start = time.thread_time()
    get_main_text(piece * 50_000)
    assert time.thread_time() - start < 10


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{ARTICLE_TEXT}" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "plain text"),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (4, long_page),
    ]
    actual = extract_main_text(
        with_clashing_columns(
            make_df(spark, PAGES_SCHEMA, rows).selectExpr("*", "0 AS text")
        )
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain text"),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join([ARTICLE_TEXT] * 20_000)),
    ]
    assert_same_rows([(row.page_id, row.text) for row in actual], expected)


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()
