"""Tests for extracting the main text from HTML. All pages defined here are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_dicts
from waymark.llm.html_extraction import (
    PRIOR_WEIGHTS,
    best_region,
    extract_main_text,
    label_by_landmarks,
    train_token_weights,
)
from waymark.llm.html_tokens import LINK_WORDS, WORDS

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the outer wall and lights."
SECOND_PARAGRAPH = "Fishing boats were the first to return, and the ferry is expected before the end of May."
READER_COMMENT = "I have lived here for years and never seen such a thing, thank you for writing about it."
MENU = "<ul>" + '<li><a href="/x">Local news</a></li>' * 8 + "</ul>"
LABELLED_SCHEMA = "html string, content_start bigint, content_end bigint"


@pytest.fixture(scope="module")
def weights(spark, corpus_dir):
    return train_token_weights(
        label_by_landmarks(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    )


@pytest.fixture
def extract(spark):
    def extract_texts(sources, weights):
        pages_df = spark.createDataFrame(
            list(enumerate(sources)), "page_id bigint, html string"
        )
        return [
            row["text"]
            for row in collect_dicts(
                extract_main_text(pages_df, weights).orderBy("page_id")
            )
        ]

    return extract_texts


@settings(database=None)
@given(st.lists(st.integers(-9, 9), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[slice(*best_region(scores))]) == max([0, *sums])


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (score > 0) == (kind in (WORDS, LINK_WORDS))
        for (_, kind), score in weights.scores.items()
    )


def test_extracts_layouts_with_and_without_landmarks(weights, extract):
    article = f"<p>{FIRST_PARAGRAPH}</p>{{}}<p>{SECOND_PARAGRAPH}</p>"
    ad = '<div class="ad-slot">Buy our boats</div>'
    layouts = [
        f"""<header><h1>The Gazette</h1>{MENU}</header><div id="cookieNotice">{READER_COMMENT}</div>
        <main><article><header><h1>Open</h1></header>{article.format(f"<aside>{MENU}</aside>")}
        <section class="comments"><p>{READER_COMMENT * 9}</p></section></article>
        <article><p>{READER_COMMENT}</p></article></main><footer>{READER_COMMENT * 9}</footer>""",
        f"""<body class="has-sidebar"><div class="site-header">{READER_COMMENT}</div><div><h1>Open</h1>
        {article.format(ad)}</div><div class="sidebar"><p>{READER_COMMENT * 9}</p></div>
        <form><label>{READER_COMMENT}</label><textarea>{READER_COMMENT}</textarea></form>""",
        f"<div>{MENU}</div><div><h1>Open</h1>{article.format('')}</div><div>All rights reserved</div>",
        f"""<div>{READER_COMMENT}</div><div><h1>Open</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>
        <div>{f"<div><b>Sam</b><p>{READER_COMMENT}</p></div>" * 9}</div>""",
        f"<table><tr><td>{MENU}<td><h1>Open</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<tr><td>{MENU}</table>",
    ]
    assert extract(layouts, weights) == [
        f"Open {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ] * len(layouts)


def test_keeps_main_text_despite_misleading_tags_classes_and_ids(weights, extract):
    body = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    template = f"<nav>{MENU}</nav>{{}}<footer>{READER_COMMENT}</footer>"
    layouts = [
        f'<article class="post comments-open">{body}</article>',
        f'<div class="content-sidebar-wrap"><article>{body}</article><div id="sidebar">{READER_COMMENT * 9}</div></div>',
        f'<div class="page sidebar-right">{body}</div>',
        f'<form><div class="sidebar-right">{body}</div></form>',
        f"<form>{template.format(f'<article>{body}</article>')}</form>",
        f"<div>{body}</div><article>Read this next</article>",
        f'<article><p>{FIRST_PARAGRAPH}</p><section id="discussion">{SECOND_PARAGRAPH}</section><section id="comments">{READER_COMMENT}',
        f'<article><h2 id="social-history">{FIRST_PARAGRAPH}</h2><p>{SECOND_PARAGRAPH}</p></article>',
    ]
    assert extract(map(template.format, layouts), weights) == [
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ] * len(layouts)


def test_unseen_pages_without_landmarks_or_known_names_require_trained_weights(
    spark, corpus_dir, extract
):
    df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    df = df.selectExpr(
        "page_id",
        """replace(replace(html, '"ad"', '"werbung"'), 'footer>', 'fuss>') AS html""",
    )
    trained_weights = train_token_weights(
        label_by_landmarks(df.filter("page_id % 2 = 0"))
    )
    sources = [row["html"] for row in collect_dicts(df.filter("page_id % 2 = 1"))]
    articles = (
        re.search("<article>(.*)</article>", source, re.DOTALL)[1] for source in sources
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    without_landmarks = [source.replace("article>", "div>") for source in sources]
    assert (
        extract(without_landmarks, trained_weights)
        == expected
        != extract(without_landmarks, PRIOR_WEIGHTS)
    )


def test_selects_first_region_on_tie(weights, extract):
    assert extract(
        ["<div><p>one two</p></div><div><p>three four</p></div>"], weights
    ) == ["one two"]


def test_strips_markup_decodes_entities_and_normalizes_whitespace(weights, extract):
    cases = {
        "<p>a<b>b</b>c<br>d</p><p>e\n\t f</p>": "abc d e f",
        "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2</p>": "<p> &amp; é😀 1 < 2",
        '<p title="a>b">one</p><SCRIPT>x = "</p>no";</SCRIPT><!-- <p>no --><p>two': "one two",
        "<style>p{}</style><p hidden>no</p><ul><li>one<li>two</ul></div><p>three": "one two three",
    }
    pages = [f"<title>no</title><article>{source}</article>" for source in cases]
    assert extract(pages, weights) == list(cases.values())


def test_training_on_labelled_pages_changes_selected_region(spark, extract):
    page = "<div><p>one two</p></div><div><p>three four five</p></div>"
    untrained_weights = train_token_weights(
        spark.createDataFrame([(page, None, None)], LABELLED_SCHEMA)
    )
    trained_weights = train_token_weights(
        spark.createDataFrame([(page, 0, len(page))] * 500, LABELLED_SCHEMA)
    )
    assert extract([page], untrained_weights) == ["three four five"]
    assert extract([page], trained_weights) == ["one two three four five"]


def test_handles_edge_case_rows(spark, weights, extract):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    malformed_pages = [
        "<a " * 50_000,
        "<!--" * 50_000,
        "<div>" * 50_000 + "</p>" * 50_000,
        '<p a="' * 50_000,
    ]
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        *malformed_pages,
        "bare words",
        "bare words",
        long_page,
    ]
    assert extract(pages, weights) == [""] * 7 + ["bare words"] * 2 + [
        " ".join([FIRST_PARAGRAPH] * 20_000)
    ]

    collision_df = spark.createDataFrame(
        [("<hr>é one<hr>", "old", "old")], "html text content_end".split()
    )
    row = collect_dicts(extract_main_text(collision_df, weights))[0]
    assert (
        row["html"][row["content_start"] : row["content_end"]] == row["text"] == "é one"
    )


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert extract_main_text(
        pages_df, train_token_weights(label_by_landmarks(pages_df))
    ).isEmpty()
