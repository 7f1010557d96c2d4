"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then finds the most
likely consistent selection: a node is kept only if its parent is, and an element only if one of
its children is. Each page is parsed, scored and decoded in a single task, with no shuffle.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.boosting import BoostedTrees
from answerpace.llm.dom import NODE_KINDS, PAGE, TEXT, DomForest
from answerpace.llm.dom_features import (
    BOILERPLATE_MASK,
    DomArrays,
    flag_mask,
    node_features,
)
from answerpace.llm.page_layouts import MAIN_LETTER, compose_page
from answerpace.llm.tasks import Columns, map_partitions, map_slices

_EXAMPLE_SCHEMA = "features binary, labels binary"
_MAX_EXAMPLE_NODES = 600
_LAYOUTS_PER_TASK = 200


def _valid_html() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
        "html"
    )


def decode_tree(
    parents: list[int], is_leaf: list[bool], log_odds: list[float]
) -> list[bool]:
    """Select the consistent node set with the highest total log-odds, preferring the smaller on ties.

    Parents must precede their children, and roots have parent -1.
    """
    n_nodes = len(parents)
    # The last slot is a sentinel parent for all roots.
    scores = [0.0] * (n_nodes + 1)
    best_child = [None] * (n_nodes + 1)
    for node in reversed(range(n_nodes)):
        scores[node] += log_odds[node]
        if not is_leaf[node]:
            child = best_child[node]
            scores[node] += -math.inf if child is None else min(scores[child], 0)
        parent = parents[node]
        scores[parent] += max(scores[node], 0)
        if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
            best_child[parent] = node

    selected, best_child[-1] = [False] * n_nodes + [True], None
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            scores[node] > 0 or best_child[parent] == node
        )
    return selected[:-1]


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return each page's selected text blocks in order, one per line, with whitespace collapsed."""
    forest = DomForest(pages)
    trees = DomArrays(forest)
    log_odds = model.log_odds(node_features(trees))
    selected = decode_tree(
        forest.parents, (trees.kinds == TEXT).tolist(), log_odds.tolist()
    )
    page_by_node = (np.cumsum(trees.kinds == PAGE) - 1).tolist()
    lines_by_page = [[] for _ in pages]
    for _, block in groupby(
        (run for run in forest.runs if selected[run[0]]), itemgetter(1)
    ):
        nodes, _, texts, *_ = zip(*block)
        lines_by_page[page_by_node[nodes[0]]].append(" ".join("".join(texts).split()))
    return ["\n".join(lines) for lines in lines_by_page]


def _synthetic_labels(trees: DomArrays) -> tuple[np.ndarray, np.ndarray]:
    main_nodes = [
        node for node, _, text, *_ in trees.forest.runs if MAIN_LETTER in text
    ]
    return trees.in_subtree(trees.at_nodes(main_nodes, None)) > 0, np.ones(
        len(trees.nodes), bool
    )


def _markup_labels(trees: DomArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return weak labels marking non-boilerplate ``article`` content, and a training mask.

    Only small pages with exactly one ``article`` are used for training.
    """
    inherited_flags = trees.from_above(np.bitwise_or, trees.marks)
    in_article = inherited_flags & flag_mask("article_element") != 0
    outside_boilerplate = (
        inherited_flags & (BOILERPLATE_MASK | flag_mask("form_element", "form_hint"))
        == 0
    )
    labels = (
        trees.in_subtree((trees.kinds == TEXT) & in_article & outside_boilerplate) > 0
    )
    has_one_article = trees.in_subtree(trees.kinds == NODE_KINDS.index("article")) == 1
    is_small = trees.ends - trees.nodes <= _MAX_EXAMPLE_NODES
    return labels, (labels & has_one_article & is_small)[trees.pages]


def _build_training_examples(
    pages: list[str], label_fn: Callable[[DomArrays], tuple[np.ndarray, np.ndarray]]
) -> Columns:
    trees = DomArrays(DomForest(pages))
    labels, train_mask = label_fn(trees)
    return [
        [node_features(trees).T[train_mask].tobytes()],
        [labels[train_mask].tobytes()],
    ]


def fit_extractor(
    pages: DataFrame, max_pages: int = 100, layouts: int = 1000
) -> BoostedTrees:
    """Train the model on up to ``max_pages`` of ``pages`` plus ``layouts`` synthetic pages.

    Pages are sampled by a hash of their ``html`` and labelled from their markup where possible.
    """

    def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _build_training_examples(
                list(map(compose_page, batch["id"].to_pylist())), _synthetic_labels
            )

    seeds = pages.sparkSession.range(
        0, layouts, 1, math.ceil(layouts / _LAYOUTS_PER_TASK)
    )
    html_hash = F.xxhash64("html")
    sample = pages.select(_valid_html()).filter(
        F.pmod(html_hash, max(pages.count(), 1)) < 2 * max_pages
    )
    markup_examples = map_slices(
        sample.distinct().orderBy(html_hash).limit(max_pages),
        lambda batch: _build_training_examples(
            batch["html"].to_pylist(), _markup_labels
        ),
        _EXAMPLE_SCHEMA,
        sized_by="html",
    )
    example_rows = (
        map_partitions(seeds, generate_examples, _EXAMPLE_SCHEMA)
        .union(markup_examples)
        .collect()
    )
    labels = np.frombuffer(b"".join(row.labels for row in example_rows), bool)
    features = np.frombuffer(b"".join(row.features for row in example_rows), np.float32)
    return BoostedTrees.fit(
        np.ascontiguousarray(features.reshape(len(labels), -1).T), labels
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    Character references are decoded, and a ``br`` ends a block. The text depends only on the row's
    full ``html``, and is empty if that is null, empty or has no main text. Unclosed, unmatched and
    truncated tags are tolerated. Null and duplicate ids and URLs are passed through unchanged.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = predict_main_texts(batch["html"].to_pylist(), model)
        return [batch["page_id"], batch["url"], texts, list(map(len, texts))]

    inputs = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), _valid_html()
    )
    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_slices(inputs, extract_batch, schema, sized_by="html")
