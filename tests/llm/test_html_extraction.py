from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm.boosting import BoostedTrees
from answerpace.llm.dom import DomForest
from answerpace.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from answerpace.llm.page_layouts import MAIN_LETTER, compose_page
from tests.llm.corpora import to_multiset, frame, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A synthetic article and the synthetic page boilerplate that surrounds it.
TITLE = "The mill turns again"
LINES = [
    "The old mill on the east bank has begun to turn again after forty years at rest. "
    * 3,
    "Nobody expected it.",
    "Volunteers spent two summers clearing the race, and a carpenter rebuilt the wheel. "
    * 2,
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>Local news</a><li><a href=/w>Weather</a></ul>"
COMMENT_HTML = (
    "<p>"
    + "I walked past it only yesterday and I must say it looks very fine. " * 4
    + "</p>"
)
LAYOUTS = {
    "elements": (
        f"<header><h1>Valley Post</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><h2>Comments</h2>{f'<article>{COMMENT_HTML}</article>' * 9}</section>"
        f"</main><aside>{COMMENT_HTML}</aside><footer>All rights reserved</footer>"
    ),
    "names": (
        f"<body class=has-sidebar><div id=cookieBanner>We use cookies. <button>OK</button></div>"
        f"<div class=main-menu>{LINKS}</div><div class=row><div class=sidebar>{COMMENT_HTML}</div>"
        f"<div class='post tag-social'>{ARTICLE_HTML}</div></div>"
        f"{f'<div class=comment>{COMMENT_HTML}</div>' * 4}<div class=site-footer>Imprint and terms</div>"
    ),
    "nameless": (
        f"<div class=x1><div class=x2>{LINKS}</div><div class=x3><div class=x4>{ARTICLE_HTML}</div>"
        f"<div class=x5><h3>More</h3>{LINKS}</div></div><div class=x6>&copy; The Post</div></div>"
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; The Post <a>Terms</a></table>"
    ),
    "furniture_inside": (
        f"<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><p>{LINES[0]}</p>"
        f"<div class=advert>{COMMENT_HTML}</div><p>{LINES[1]}</p><aside>{COMMENT_HTML}</aside><p>{LINES[2]}"
        f"<form><p>Get our letter</p><input><button>Send</button></form><p hidden>Unseen words</p>"
        f"<div class=comments>{COMMENT_HTML * 3}</div><footer>Filed under mills</footer></article>"
    ),
    "page_in_form": f"<form><div id=nav>{LINKS}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "line_breaks": f"<nav>{LINKS}</nav><div><h1>{TITLE}</h1>{'<br><br>'.join(LINES)}</div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        (1, None, None),
        (2, None, ""),
        (3, None, "<nav>a</nav><article><p>b c</article>"),
    ]
    return fit_extractor(with_clashing_columns(frame(spark, pages, PAGES_SCHEMA)))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b> &amp;amp; &eacute;&#x41;<P>c", ["ab &amp; éA", "c"]),
        ("<script>'</p>'</SCRIPT><style>p{}</style><!-- <p>x --><svg/>a", ["a"]),
        ("<p title='x>y'>1 < 2</p></div>3<a href=", ["1 < 2", "3"]),
        ("<!DOCTYPE html><title>x</title>a<!-- cut off", ["a"]),
    ],
)
def test_parser_strips_markup_from_text(html, texts):
    assert [run[2] for run in DomForest([html]).runs] == texts


def test_omitted_end_tags_produce_sibling_nodes():
    assert DomForest(["<ul><li><p><b>a<li>b</ul>c"]).parents == [
        -1,
        0,
        1,
        2,
        3,
        1,
        5,
        0,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-3, 3)), min_size=1, max_size=8)
)
def test_decode_tree_finds_highest_scoring_consistent_labels(nodes):
    parents = [
        parent_seed % (node + 1) - 1 for node, (parent_seed, _) in enumerate(nodes)
    ]
    scores = [score for _, score in nodes]

    def is_consistent(labels) -> bool:
        required = {parent for parent, selected in zip(parents, labels) if selected}
        return all(
            labels[parent] == (parent in required) for parent in parents if parent >= 0
        )

    labels = decode_tree(
        parents, [node not in parents for node in range(len(nodes))], scores
    )
    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert is_consistent(labels)
    assert np.dot(labels, scores) == max(
        np.dot(candidate, scores) for candidate in candidates
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000))
    labels = (features[0] > 0.4) ^ (features[2] > 0.6)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000], trees=20, depth=3)
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        "\n".join([TITLE, *map(str.strip, LINES)])
    ]


def test_precision_and_recall_on_held_out_layouts(model):
    pages = [compose_page(seed) for seed in range(10**6, 10**6 + 300)]
    extracted = " ".join(predict_main_texts(pages, model))
    main_word = MAIN_LETTER * 5
    assert extracted.count(main_word) > 0.99 * len(extracted.split())
    assert extracted.count(main_word) > 0.99 * "".join(pages).count(main_word)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / = ' &# 9 x p li td a h1 !-- script button".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(model, fragments):
    for line in predict_main_texts(["".join(fragments)], model)[0].splitlines():
        assert line == " ".join(line.split()) != ""


def test_edge_case_pages(spark, model):
    paragraphs = [
        f"Paragraph {number} of a very long story." for number in range(20_000)
    ]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{LINKS}</nav>", ""),
        *[(3, "u", "<article><p> Só\n\t🙂 </p></article>", "Só 🙂")] * 2,
        (
            4,
            "u",
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}",
            "\n".join(paragraphs),
        ),
        (5, "u", "<div>" * 5000 + f"<p>{LINES[0]}", LINES[0].strip()),
    ]
    pages = with_clashing_columns(
        frame(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert to_multiset(
        extract_main_text(pages.withColumn("text", pages.url), model)
    ) == to_multiset(expected)


def test_empty_table(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages, fit_extractor(pages, layouts=5)).collect() == []
