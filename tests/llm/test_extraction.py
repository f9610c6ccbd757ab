"""Tests for main-content extraction from HTML. All pages here are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from plateflow.llm import jobs
from plateflow.llm.pages.extraction import (
    extract_main_text,
    fit_content_model,
    extract_content_blocks,
    starter_model,
)
from plateflow.llm.pages.starter_set import generate_labelled_pages
from plateflow.llm.pages.tree_model import Forest, sum_product
from tests.llm.support import pages, prose, read_parquet_rows
from tests.support import collect_sorted_rows

ONE, TWO, OTHER = (" ".join(prose(seed, 45).split()) for seed in (1, 2, 3))
STORY = f"<h1>Big news</h1><p>{ONE}</p><h2>More</h2><p>{TWO}</p>"
MENU = "<ul>" + '<li><a href="/">Home page</a></li>' * 5 + "</ul>"
TEASER = '<article><h3><a href="/x">Another long story title</a></h3><p>A short lead.</p></article>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    f"<aside><h3>About</h3><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>",
    "named": f'<div id="cookieBanner">We use cookies. <button>OK</button></div><div class="wrap">'
    f'<div class="post-body">{STORY}</div><div class="right_sidebar"><p>{OTHER}</p></div></div>',
    "anonymous": f'<div class="x1">{MENU}</div><div><div class="x2">{STORY}</div>'
    f'<div class="x3">{MENU}</div></div><div class="x4">© 2020 Some site</div>',
    "table": f"<table><tr><td>{MENU}<td>{STORY}</table>",
    "bare": STORY,
    "divisions as paragraphs": f"<div>{MENU}</div><div>{STORY.replace('p>', 'div>')}</div>",
    "line breaks": f"<table><tr><td>{MENU}<td><h1>Big news</h1>{ONE}<br><br>More<br>{TWO}</table>",
    "headline above the body": f'<div class="top">{MENU}</div><h1>Big news</h1><div id="content">'
    f'{STORY.partition("</h1>")[2]}</div><div class="site-footer">{OTHER}</div>',
    "furniture inside main": f'<main><div role="alert">{OTHER}</div>{STORY}<ul class="share">'
    f'<li>Share this</ul><aside>{OTHER}</aside><div class="comment-list">{OTHER}</div></main>',
    "sections": f"<article><header><h1>Big news</h1></header><section><p>{ONE}</section><section>"
    f"<h2>More</h2><blockquote>{TWO}</blockquote></section><footer>Filed here</footer></article>",
    "anonymous side column": f'<div class="c1"><div class="c2">{STORY}</div><div class="c3">'
    f'<h3>About us</h3><p>{OTHER[:120]}</p>{MENU}</div></div><div class="c4">{OTHER[:90]}</div>',
    "long thread": f'<article>{STORY}<section id="comments"><h2>Comments</h2>'
    + f"<article><p>{OTHER}</p></article>" * 300
    + "</section></article>",
    "advert and form inside": "<article>"
    + STORY.replace("<h2>", f'<div class="ad-slot"><p>{OTHER}</p></div><h2>')
    + "<form><label>Your email</label><input><button>Join</button></form></article>",
    "misnamed wrapper": f'<div class="layout with-sidebar"><article>{STORY}</article>'
    f'<div class="sidebar">{OTHER}</div></div>',
    "unnamed prose beside an article": f"<div><p>{OTHER}</p></div><article>{STORY}</article>"
    f"<section><h3>Readers say</h3>{f'<div><b>Ann</b><p>{OTHER}</p></div>' * 4}</section>",
    "teasers": f"<main><article>{STORY}</article><section><h2>Read on</h2>"
    f"{TEASER * 3}</section></main>",
}


def extracted(page: str) -> str:
    return " ".join(extract_content_blocks([page], starter_model())[0])


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 0, 1, 1, 3, 6, 6, 8])
    forest = Forest(parent, np.array([0, 1, 1, 2, 2, 3, 0, 1, 0]), np.zeros(9), [])
    unary = rng.normal(size=(2, 9))
    pairwise = rng.normal(size=(2, 2, 9))
    states = np.array(list(product((0, 1), repeat=9)))
    nodes = np.arange(9)
    scores = unary[states, nodes] + pairwise[states[:, parent], states, nodes] * (
        forest.depth > 0
    )
    weights = np.exp(scores.sum(axis=1))
    assert np.allclose(
        sum_product(forest, unary, pairwise)[0], weights @ states / weights.sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extracted(page) == f"Big news {ONE} More {TWO}"


def test_decodes_entities_and_normalizes_whitespace_in_visible_text():
    page = (
        '<article><script>a="</p><p>no"</script><style>p{}</style><!-- <p>no</p> --><![x[no]]>'
        "<p> Fish &amp;amp;\n\tch<b>ip</b>s&#33;<br>&lt;b&gt; &#x1F600;<span hidden>no</span>"
        f"<p>{ONE}<ul><li>a<li>b</ul><p>cut off</ar"
    )
    assert extracted(page) == f"Fish &amp; chips! <b> 😀 {ONE} a b cut off"


def test_fitted_model_is_accurate_on_held_out_pages(spark):
    rows = [*generate_labelled_pages(700, seed=1), (None, None)]
    train_df = spark.createDataFrame(rows, "html string, text string")
    model = fit_content_model(train_df, max_pages=600)
    html_pages, texts = zip(*generate_labelled_pages(300, seed=2))
    actual = {
        (n, block)
        for n, blocks in enumerate(extract_content_blocks(html_pages, model))
        for block in blocks
    }
    expected = {
        (n, block) for n, text in enumerate(texts) for block in text.split("\n")
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
        (ONE, ONE),
        ("<p>Short.</p>", "Short."),
        (f"</div></p><article>{f'<p>{ONE}' * 3_000}", " ".join([ONE] * 3_000)),
        (f"{'<div>' * 3_000}<article>{STORY}", f"Big news {ONE} More {TWO}"),
    ]
    rows = [(n, None, page) for n, (page, _) in enumerate(cases)] + [
        (None, "u", None)
    ] * 2
    result_df = extract_main_text(pages_df := pages(spark, rows))
    assert result_df.columns == pages_df.columns
    expected = [(None, "")] * 2 + [(n, text) for n, (_, text) in enumerate(cases)]
    assert collect_sorted_rows(result_df, "page_id", "text") == expected
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_texts_job_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_parquet_rows(sample_dir, "pages"):
        article = row["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, sample_dir)) == sorted(expected)
