"""DOM node features for the content model, vectorised over a batch of pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelake.llm.dom import TEXT, Node
from farelake.llm.markup_names import NAME_GROUPS

# Tags with similar roles share one indicator feature.
TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p blockquote pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl table figure",
    "item": "li dt dd tr td th thead tbody tfoot caption figcaption",
    "article": "article main",
    "header": "header",
    "form": "form fieldset",
    "apart": "nav aside footer menu dialog address",
}
_TAGS = {name: frozenset(tags.split()) for name, tags in TAG_GROUPS.items()}
# Weight multiplier for text inside an element marked as boilerplate.
MARKED_WEIGHT = 0.01


@dataclass(frozen=True)
class Forest:
    """A batch of DOM trees: each node's parent and page index, and the nodes at each depth."""

    parents: np.ndarray
    pages: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, parents: Sequence[Sequence[int]], depths: Sequence[Sequence[int]]
    ) -> Forest:
        """Build a forest, indexing nodes consecutively across pages. Root parents are undefined."""
        sizes = np.array([len(page) for page in parents])
        pages = np.repeat(np.arange(len(sizes)), sizes)
        depth = np.concatenate(depths)
        levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        return cls(
            np.concatenate(parents) + (np.cumsum(sizes) - sizes)[pages], pages, levels
        )

    def gather(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums

    def of_root(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each root's value to every node in its page."""
        return values[self.levels[0]][self.pages]

    def of_children(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate non-negative ``values`` over each node's children with ``reducer``."""
        children = np.delete(np.arange(len(values)), self.levels[0])
        aggregated = np.zeros(len(values))
        reducer.at(aggregated, self.parents[children], values[children])
        return aggregated


def _markup_flags(nodes: Sequence[Node]) -> dict[str, np.ndarray]:
    categories: dict[tuple, int] = {}
    codes = [
        categories.setdefault((node.tag, node.hints), len(categories)) for node in nodes
    ]
    table = [
        [tag in group for group in _TAGS.values()]
        + [group in hints for group in NAME_GROUPS]
        for tag, hints in categories
    ]
    return dict(zip([*_TAGS, *NAME_GROUPS], np.array(table)[codes].T))


def extract_node_features(pages: Sequence[Sequence[Node]]) -> tuple[Forest, np.ndarray]:
    """Return the pages' forest and a feature matrix with one row per node.

    The first column is the node's share of the page's prose. Features are bounded and, except for
    lengths, normalised per page, so they do not depend on page size.
    """
    forest = Forest.of(
        [[node.parent for node in page] for page in pages],
        [[node.depth for node in page] for page in pages],
    )
    nodes = [node for page in pages for node in page]
    flags = _markup_flags(nodes)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / (denominator + 1e-30)

    node_chars = np.array([len(node.text) for node in nodes])
    node_link_chars = np.array([node.link_chars for node in nodes])
    is_boilerplate = (
        flags["apart"] | flags["form"] | flags["comments"] | flags["chrome"]
    )
    boilerplate_depth = forest.inherit(is_boilerplate)
    in_article = forest.inherit(flags["article"]) > 0
    weight = MARKED_WEIGHT ** np.minimum(boilerplate_depth, 8) * np.where(
        in_article, 4, 1
    )
    subtree_chars = forest.gather(node_chars)
    text_node_counts = forest.gather(flags["text"])
    prose = forest.gather((node_chars - 0.95 * node_link_chars) * weight)
    titles = forest.gather(flags["headline"] * weight)
    prose_share, title_share = (
        safe_divide(sums, forest.of_root(sums)) for sums in (prose, titles)
    )
    is_text_or_paragraph = flags["text"] | flags["paragraph"]
    paragraph_share = forest.of_children(np.add, prose_share * is_text_or_paragraph)
    largest_child_share = safe_divide(forest.of_children(np.maximum, prose), prose)
    titled_child_share = safe_divide(
        forest.of_children(np.maximum, prose * title_share), prose
    )

    def compute_preceding_share(
        node_values: np.ndarray, subtree_sums: np.ndarray
    ) -> np.ndarray:
        shares = safe_divide(node_values, forest.of_root(subtree_sums))
        prefix_sums = np.cumsum(shares) - shares
        return np.round(prefix_sums - forest.of_root(prefix_sums), 6)

    link_density = safe_divide(forest.gather(node_link_chars), subtree_chars)
    preceding_share = compute_preceding_share(prose * flags["text"], prose)
    columns = [
        prose_share,
        np.sqrt(prose_share),
        *flags.values(),
        is_boilerplate * (1 - prose_share),
        is_boilerplate * title_share,
        boilerplate_depth > is_boilerplate,
        forest.inherit(flags["comments"]) > 0,
        in_article,
        forest.inherit(flags["content"] & ~is_boilerplate) > 0,
        forest.gather(flags["article"] & (boilerplate_depth == 0)) > 0,
        forest.of_root(forest.gather(flags["article"] & (boilerplate_depth == 0))) > 0,
        subtree_chars == 0,
        np.minimum(np.log1p(subtree_chars) / 6, 1),
        np.minimum(np.log1p(safe_divide(subtree_chars, text_node_counts)) / 6, 1),
        1 / (1 + text_node_counts),
        link_density,
        link_density > 0.7,
        title_share,
        forest.of_root(titles) > 0,
        compute_preceding_share(flags["headline"] * weight, titles),
        preceding_share,
        np.sqrt(
            np.clip(
                np.minimum(preceding_share, 1 - preceding_share - prose_share), 0, 1
            )
        ),
        paragraph_share,
        np.where(
            forest.inherit(np.ones(len(nodes))) > 1, paragraph_share[forest.parents], 0
        ),
        largest_child_share * prose_share,
        titled_child_share * prose_share,
    ]
    return forest, np.array(columns, np.float32).T
