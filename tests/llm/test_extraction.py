"""Tests for HTML block parsing, the conditional random field (CRF), and text extraction on unseen layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tastemap.llm import extraction, jobs
from tastemap.llm.crf import FeatureSequence, Crf, CrfLogLikelihood
from tastemap.llm.html_blocks import parse_leaf_blocks
from tastemap.llm.page_layouts import generate_synthetic_pages
from tastemap.runtime import create_small_df
from tests.llm.support import collect_by_id, prose, read_stored_rows

CHAINS = [
    FeatureSequence([["a"], ["a", "b"], [], ["c"]], [0, 1, 2, 0]),
    FeatureSequence([["b"]], [1]),
    FeatureSequence([], []),
]
LABELS = [[1, 1, 0, 1], [0], []]
ONE, TWO, CHATTER = (f"{prose(seed, 45)}." for seed in range(3))
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact us</a></ul>"
STORY = f"<h1>Title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}</p><p>Yes.</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article><aside>{CHATTER}</aside></main>",
    f"<article>{STORY}<section id=comments><article><p>{CHATTER * 9}</article></section><footer>Tags</footer>",
    f"<div class=cookie-notice>{CHATTER}</div><div class='entry-content'>{STORY}</div><form><p>Sign up.</form>",
    f"<div>{MENU}</div><div>{STORY}</div><div>&copy; 2020 Someone. <a href='/'>Terms</a></div>",
    f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr></table><div id=footer>{CHATTER}</div>",
    f"<div class='page has-sidebar'><div>{STORY.replace('<h2', '<div class=advert>Buy now.</div><h2')}</div></div>",
    f"<article><header>{STORY.replace('</h1>', '</h1><p class=byline>By Someone</p></header>')}</article>",
    f"<form id=page><div class=menu>{MENU}</div><div id=content>{STORY}</div><div class=footer>Bye.</div></form>",
    f"<div class='layout sidebar-left'><article>{STORY}</article><div class=sidebar>{CHATTER}</div></div>",
    f"<div class=x1>{MENU}</div><div class=x2>{STORY}</div><div class=x3><h3>Comments</h3><div><p>{CHATTER}",
    f"<div>We use cookies.</div><div>{STORY}</div><div>{f'<div><b>Someone</b><p>{CHATTER}</p></div>' * 6}</div>",
    f"<main><div>{STORY}</div><div>{f'<div><p>Someone said</p><p>{CHATTER}</p></div>' * 3}</div></main>",
    f"<section>{MENU}</section><section>{STORY}</section><section><h3>About</h3><p>{CHATTER}</section>",
    f"<div class=x>{STORY.replace('<h2', '</div><div>Advertisement</div><div class=x><h2')}</div>",
    f"<div>{MENU}</div><div><h1>Title</h1>{ONE}<br> <br><h2>Part two</h2>{TWO}<br><br>Yes.</div>",
    f"<article>{STORY}</article><div><article><h3><a href='/'>Next</a></h3><p>{CHATTER}</article></div>",
    f"<div>{STORY.replace('</h1>', '</h1><section>').replace('<h2', '</section><section><h2')}</div>",
    STORY,
]
BODY = STORY.removeprefix("<h1>Title</h1>")
# Layouts with misleading or unusually placed semantic tags and attributes.
MISLEADING_LAYOUTS = [
    f"<nav>{MENU}</nav><article class='story comments-open'>{STORY}</article><footer>Bye.</footer>",
    f"<nav>{MENU}</nav><article class=section-legal>{STORY}</article><footer>Bye.</footer>",
    f"<article><h1>Title</h1><div class='article-body js-share-selection'>{BODY}</div></article>",
    f"<main><div class=content-sidebar-wrap><article>{STORY}</article><aside>{CHATTER}</aside></div></main>",
    f"<nav>{MENU}</nav><main><div class=widget><h1>Title</h1></div><div class=widget>{BODY}</div></main>",
    f"<nav>{MENU}<article>{STORY}</article><footer>Bye.</footer>",
    f"<header>{MENU}<main><article>{STORY}</article></main><footer>Bye.</footer>",
    f"<div class=ads-enabled><div class=sticky-header><header>{MENU}</header><div class=post>{STORY}</div></div></div>",
    f"<cookie-banner>{CHATTER}</cookie-banner><article>{STORY}<comment-list><p>{CHATTER}</p></comment-list></article>",
    f"<article>{STORY.replace('<h2', '<div aria-label=Advertisement><p>Buy our shoes today.</p></div><h2')}</article>",
    f"<nav>{MENU}</nav><article>{STORY.replace('<p>', '<p class=margin-bottom-2>')}</article>",
    f"<nav>{MENU}</nav><main><h1>Title</h1><article>{BODY}</article></main>",
    f"<article>{STORY}</article><section class=comments>{f'<article class=comment><h1>Re</h1>{CHATTER}</article>' * 9}",
    f"<div class=modal><h1>Subscribe</h1><p>{CHATTER}</p></div><div class=post>{STORY}</div>",
    f"<header><div class=content><h1>Site</h1>{CHATTER}</div></header><article>{STORY.replace('h1>', 'h2>')}</article>",
]


def compute_path_score(weights, transitions, sequence, labels):
    emission_score = sum(
        weights[name]
        for features, label in zip(sequence.features, labels)
        for name in features
        if label
    )
    return emission_score + sum(
        transitions[edge_type][a][b]
        for edge_type, a, b in zip(sequence.links[1:], labels, labels[1:])
    )


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(
        extraction.build_training_pages(create_small_df(spark, [], "html STRING"))
    )


def run_extraction(spark, model, pages):
    pages_df = create_small_df(spark, enumerate(pages), "page_id BIGINT, html STRING")
    text_by_id = collect_by_id(
        pages_df.withColumn("text", extraction.main_text("html", model)), "text"
    )
    return [text_by_id[page_id] for page_id in range(len(pages))]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b<br>c<p> d\n\te&amp;&#233;&lt;p&gt; ", ["a b c", "d e&é<p>"]),
        (
            "<title>t</title><script>var p='</p>x'</script><style>p{}</style><!-- no -->a<div>b</div>c",
            ["a", "b", "c"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button></div></i>",
            ["b"],
        ),
        ("<![odd[ x ]]><h1>a</h2>b", ["a", "b"]),
        pytest.param("<div><b>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_malformed_html_blocks_match_browser_rendering(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


def test_viterbi_and_gradient_match_brute_force():
    likelihood = CrfLogLikelihood(CHAINS, LABELS)

    def score_all_paths(parameters, sequence):
        weights, transitions = likelihood.split(parameters)
        paths = product((0, 1), repeat=len(sequence.links))
        return {
            path: compute_path_score(
                dict(zip(likelihood.names, weights)), transitions, sequence, path
            )
            for path in paths
        }

    def log_likelihood(parameters):
        sequence_scores = [score_all_paths(parameters, sequence) for sequence in CHAINS]
        return sum(
            scores[tuple(labels)] - np.logaddexp.reduce(list(scores.values()))
            for scores, labels in zip(sequence_scores, LABELS)
        )

    for parameters in np.random.default_rng(0).normal(
        size=(10, likelihood.n_parameters)
    ):
        steps = 1e-6 * np.eye(len(parameters))
        numerical_gradient = [
            (log_likelihood(parameters + step) - log_likelihood(parameters - step))
            / 2e-6
            for step in steps
        ]
        assert likelihood.gradient(parameters) == pytest.approx(
            numerical_gradient, abs=1e-6
        )
        weights, transitions = likelihood.split(parameters)
        for sequence in CHAINS:
            scores = score_all_paths(parameters, sequence)
            crf = Crf(dict(zip(likelihood.names, weights)), transitions.tolist())
            assert tuple(crf.viterbi(sequence)) == max(scores, key=scores.get)


@pytest.mark.parametrize(
    "layouts", [LAYOUTS, MISLEADING_LAYOUTS], ids=["plain", "misleading"]
)
def test_extracts_article_from_handwritten_layouts(spark, model, layouts):
    article = "\n\n".join(["Title", ONE, "Part two", TWO, "Yes."])
    assert dict(enumerate(run_extraction(spark, model, layouts))) == dict.fromkeys(
        range(len(layouts)), article
    )


def test_held_out_exact_match_rate_meets_threshold(spark, model):
    pages, texts = zip(*generate_synthetic_pages(200, seed=1))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(run_extraction(spark, model, pages), texts)
            ]
        )
        >= 0.9
    )


def test_empty_pages_return_empty_text_and_long_pages_are_not_truncated(spark, model):
    pages = [
        None,
        "",
        "<html><body> </body>",
        f"<nav>{MENU}</nav>",
        "Bare text",
        "<article>" + f"<p>{ONE}" * 20_000,
    ]
    assert run_extraction(spark, model, pages) == [
        "",
        "",
        "",
        "",
        "Bare text",
        "\n\n".join([ONE] * 20_000),
    ]
    assert run_extraction(spark, model, []) == []


def test_job_extracts_each_article(spark, medium_dir):
    expected = {}
    for page_id, url, page in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page_id] = url, text, len(text)
    assert (
        collect_by_id(
            jobs.extract_main_text(spark, medium_dir), "url", "text", "n_chars"
        )
        == expected
    )
