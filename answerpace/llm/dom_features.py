"""DOM node features for text extraction, derived from markup, subtrees, siblings and ancestors."""

import numpy as np

from answerpace.llm.arrays import run_start_mask
from answerpace.llm.dom import HINTS, NODE_KINDS, PAGE, TEXT, DomForest

# A node's flags have one bit set for its element kind and one for each hint in its attributes.
NODE_FLAGS = [
    *(f"{kind}_element" for kind in NODE_KINDS),
    *(f"{hint}_hint" for hint in HINTS),
]


def flag_mask(*names: str) -> int:
    """Return the bitmask for the given :data:`NODE_FLAGS`."""
    return sum(1 << NODE_FLAGS.index(name) for name in names)


CONTENT_MASK = flag_mask("article_element", "main_element", "content_hint")
# Headers and forms are excluded because they may also contain an article's title or a whole page.
BOILERPLATE_MASK = flag_mask(
    *(f"{kind}_element" for kind in ("footer", "nav", "aside", "control")),
    *(f"{hint}_hint" for hint in HINTS if hint not in ("content", "masthead", "form")),
)


class DomArrays:
    """The nodes of a :class:`DomForest` as NumPy arrays. A page root is its own parent."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        self.nodes = np.arange(len(forest.kinds))
        self.kinds = np.array(forest.kinds)
        self.parents = np.where(self.kinds == PAGE, self.nodes, forest.parents)
        self.pages = np.maximum.accumulate(self.nodes * (self.kinds == PAGE))
        self.marks = 1 << self.kinds | np.array(forest.hints) << len(NODE_KINDS)
        self.depths = self.from_above(np.add, (self.kinds != PAGE).astype(np.int64))
        ends = list(range(1, len(self.nodes) + 1))
        for node in reversed(range(len(ends))):
            if (parent := forest.parents[node]) >= 0 and ends[node] > ends[parent]:
                ends[parent] = ends[node]
        self.ends = np.array(ends)

    def from_above(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate each node's value with those of its ancestors, using pointer doubling."""
        ancestors = self.parents
        while (ancestors != self.pages).any():
            values = combine(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return values

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[self.nodes]

    def at_nodes(
        self, nodes: np.ndarray | list, values: np.ndarray | list | None
    ) -> np.ndarray:
        """Sum ``values`` by node, or count each node's occurrences if ``values`` is None."""
        return np.bincount(np.array(nodes, np.int64), values, len(self.nodes))

    def leader(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the argmax of ``values`` in its page, taking the first on ties."""
        page_starts = np.flatnonzero(self.kinds == PAGE)
        page_sizes = self.ends[page_starts] - page_starts
        is_max = values == np.repeat(
            np.maximum.reduceat(values, page_starts), page_sizes
        )
        argmax_nodes = np.flatnonzero(is_max)
        return np.repeat(
            argmax_nodes[run_start_mask(self.pages[argmax_nodes])], page_sizes
        )

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Return True where ``inner`` is ``outer`` or one of its descendants."""
        return (outer <= inner) & (inner < self.ends[outer])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _markup_features(
    trees: DomArrays, inherited_flags: np.ndarray
) -> dict[str, np.ndarray]:
    features = {}
    for bit, name in enumerate(NODE_FLAGS):
        features[name], features[f"under_{name}"] = (
            trees.marks >> bit & 1,
            inherited_flags >> bit & 1,
        )
    content_depth, boilerplate_depth = (
        trees.from_above(np.maximum, trees.depths * (trees.marks & mask != 0))
        for mask in (CONTENT_MASK, BOILERPLATE_MASK)
    )
    is_article = (trees.kinds == NODE_KINDS.index("article")).astype(np.int64)
    return features | {
        "depth": trees.depths,
        "under_content": content_depth > 0,
        "under_furniture": boilerplate_depth > 0,
        "nearer_mark": np.sign(content_depth - boilerplate_depth),
        "articles_above": trees.from_above(np.add, is_article),
        "articles_below": trees.in_subtree(is_article),
        "articles_on_page": trees.in_subtree(is_article)[trees.pages],
    }


def _sibling_features(
    trees: DomArrays, n_chars: np.ndarray, n_blocks: np.ndarray
) -> dict[str, np.ndarray]:
    parents = np.where(trees.kinds == PAGE, -1 - trees.nodes, trees.parents)
    order = np.argsort(parents, kind="stable")
    is_first = run_start_mask(parents[order])
    sibling_index, prev_chars, next_chars = np.zeros((3, len(order)))
    sibling_index[order] = trees.nodes - np.maximum.accumulate(trees.nodes * is_first)
    prev_chars[order] = np.where(is_first, -1, np.roll(n_chars[order], 1))
    next_chars[order] = np.where(np.roll(is_first, -1), -1, np.roll(n_chars[order], -1))
    group_keys = (parents * len(NODE_KINDS) + trees.kinds) * 8 + np.minimum(n_blocks, 7)
    _, group_ids, group_sizes = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    n_siblings = trees.at_nodes(trees.parents, trees.kinds != PAGE)[trees.parents]
    return {
        "siblings_before": sibling_index,
        "siblings_after": n_siblings - sibling_index - 1,
        "similar_siblings": group_sizes[group_ids] - 1,
        "previous_chars": prev_chars,
        "next_chars": next_chars,
        "share_of_parent": _safe_ratio(n_chars, n_chars[trees.parents]),
    }


def _landmark_features(
    trees: DomArrays, prose_scores: np.ndarray, outside_boilerplate: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each node's position relative to the title and the most prose-dense element."""
    nodes, parents = trees.nodes, trees.parents
    containers = np.where(trees.ends[parents] - parents <= 2, parents[parents], parents)
    density = trees.at_nodes(containers, prose_scores)
    densest = trees.leader(density)
    is_title = (trees.kinds == NODE_KINDS.index("title")) & outside_boilerplate
    title = trees.leader(is_title * (nodes < trees.ends[densest]) * nodes)
    common_ancestor = trees.leader(
        (trees.holds(nodes, densest) & trees.holds(nodes, title)) * trees.depths
    )
    features = {
        "prose_density": _safe_ratio(density, density[densest]),
        "has_title": title != trees.pages,
    }
    for name, landmark in (
        ("core", densest),
        ("title", title),
        ("story", common_ancestor),
    ):
        features[f"holds_{name}"] = trees.holds(nodes, landmark)
        features[f"inside_{name}"] = trees.holds(landmark, nodes)
        features[f"after_{name}"] = nodes > landmark
        features[f"levels_below_{name}"] = trees.depths - trees.depths[landmark]
    return features


def node_features(trees: DomArrays) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    runs = trees.forest.runs
    texts = [run[2] for run in runs]
    run_nodes = [run[0] for run in runs]
    node_chars = trees.at_nodes(run_nodes, [len(text.strip()) for text in texts])
    node_link_chars, node_tags = (
        trees.at_nodes(run_nodes, [run[i] for run in runs]) for i in (3, 4)
    )
    inherited_flags = trees.from_above(np.bitwise_or, trees.marks)
    outside_boilerplate = inherited_flags & BOILERPLATE_MASK == 0
    prose_scores = np.maximum(node_chars - node_link_chars, 0) * np.where(
        outside_boilerplate, 256, 1
    )

    n_chars = trees.in_subtree(node_chars)
    subtree_prose = trees.in_subtree(prose_scores)
    n_blocks = trees.in_subtree(trees.kinds == TEXT)
    node_fields = trees.at_nodes(trees.forest.fields, None) + (
        trees.kinds == NODE_KINDS.index("control")
    )
    local_features = {
        "chars": n_chars,
        "blocks": n_blocks,
        "chars_per_block": _safe_ratio(n_chars, n_blocks),
        "chars_per_tag": _safe_ratio(
            n_chars, trees.in_subtree(np.maximum(node_tags, 1))
        ),
        "link_density": _safe_ratio(trees.in_subtree(node_link_chars), n_chars),
        "fields_per_block": _safe_ratio(trees.in_subtree(node_fields), n_blocks),
        "share_of_text": _safe_ratio(n_chars, n_chars[trees.pages]),
        "share_of_prose": _safe_ratio(subtree_prose, subtree_prose[trees.pages]),
        "share_outside_furniture": _safe_ratio(
            trees.in_subtree(node_chars * outside_boilerplate), n_chars
        ),
        **_sibling_features(trees, n_chars, n_blocks),
    }
    landmarks = _landmark_features(trees, prose_scores, outside_boilerplate)
    inherited_features = [
        *local_features.values(),
        landmarks["holds_core"],
        landmarks["holds_title"],
    ]
    features = [
        *_markup_features(trees, inherited_flags).values(),
        *local_features.values(),
        *landmarks.values(),
        *(values[trees.parents] for values in inherited_features),
        *(values[trees.parents[trees.parents]] for values in inherited_features),
    ]
    return np.array(features, np.float32)
