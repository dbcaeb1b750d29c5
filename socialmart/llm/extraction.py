"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its character count per tag, penalised by its share of link text. The article is
the subtree with the highest sum of child densities. The minimum density on the path from that
subtree to the body is the threshold other branches must meet to be included in the article.

Boilerplate identified by the markup (menus, ads, forms and comments) is scored as link text and
excluded from the output, because density alone cannot distinguish a long comment from a paragraph.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.batches import with_computed_columns
from socialmart.llm.corpus import sanitize_text
from socialmart.llm.dom import CONTAINERS, HEADINGS, PARAGRAPHS, Node, parse

# Density sum multiplier for nodes within an <article> or the headline's parent element. It is
# applied twice to the headline's parent itself.
_DECLARED_WEIGHT = 3
# Minimum fraction of the article's density sum required of a part with no class to match on.
_UNNAMED_PART_RATIO = 0.3
_MENU_LINK_RATIO = 0.7
_MIN_CONSECUTIVE_LINKS = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article extracted from each page's `html` as `text`, and its length as `n_chars`.

    Blocks are output in document order, one per line, with character references decoded and
    whitespace collapsed. Null or empty pages, and pages without an article, yield an empty string.
    Malformed markup is parsed on a best-effort basis, with no limit on length or nesting depth.
    Density ties resolve to the first subtree. All rows are preserved, including duplicates, and
    existing columns with the same names as the output columns are overwritten.
    """
    extracted = with_computed_columns(
        pages, sanitize_text("html"), "text STRING", lambda: _extract_batch
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse(html)
    _propagate_declarations(nodes)
    _compute_densities(nodes)
    parts, threshold = _find_article_parts(nodes)
    selected = set(parts)
    for node in nodes:
        if node.parent in selected:
            selected.add(node)
        if node.is_furniture or _is_menu(node, threshold):
            selected.discard(node)
    text_nodes = (node for node in nodes if node.text and node in selected)
    blocks = (
        "".join(text_node.text for text_node in block)
        for _, block in groupby(text_nodes, lambda n: n.block)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _extract_batch(pages: pa.Array) -> list[list[str]]:
    return [[extract_article(html) for html in pages.to_pylist()]]


def _propagate_declarations(nodes: list[Node]) -> None:
    """Count characters and propagate markup flags. Full-page wrappers are not boilerplate."""
    for node in reversed(nodes[1:]):
        node.chars += len(node.text.strip())
        node.parent.chars += node.chars
        node.has_headline |= node.tag == "h1"
        node.parent.has_headline |= node.has_headline
        node.parent.has_main |= node.has_main or node.tag == "main"
    for node in nodes[1:]:
        node.is_declared = (
            node.parent.is_declared or node.tag == "article" or _contains_headline(node)
        )
        wraps_page = (
            node.has_main or node.has_headline and 2 * node.chars > nodes[0].chars
        )
        is_wrapper = wraps_page and node.tag in CONTAINERS
        node.is_furniture = (
            node.parent.is_furniture or node.is_furniture and not is_wrapper
        )


def _compute_densities(nodes: list[Node]) -> None:
    """Set each node's composite text density and the sum of its children's densities."""
    for node in reversed(nodes[1:]):
        if node.tag == "a" or node.is_furniture:
            node.link_chars = node.chars
        node.parent.link_chars += node.link_chars
        node.parent.furniture_chars += (
            node.chars if node.is_furniture else node.furniture_chars
        )
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links + (node.tag == "a")
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.parent and node.parent.link_chars == node.parent.chars:
            node.link_chars = node.chars
        if node.chars > node.link_chars:
            node.density = _composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density


def _composite_density(node: Node, page_link_ratio: float) -> float:
    chars = node.chars
    link_chars = max(node.link_chars, 1)
    tags = max(node.tags, 1)
    links = max(node.links, 1)
    link_penalty = (
        chars / (chars - node.link_chars) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * math.log(chars / link_chars * tags / links, math.log(link_penalty + math.e))
    )


def _find_article_parts(nodes: list[Node]) -> tuple[list[Node], float]:
    """Return the article's subtrees and the threshold (minimum density on the path to the body)."""
    path = [max(nodes, key=_weighted_density_sum)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    enclosing_articles = [node for node in path if node.tag == "article"]
    article_root = (
        enclosing_articles or [node for node in path if node.tag in CONTAINERS]
    )[0]
    is_continuation = _make_continuation_predicate(article_root, nodes)

    parts = [article_root]
    for child, parent in pairwise(path[path.index(article_root) :]):
        # A subheading or list may be a sibling of the element that contains the paragraphs.
        include_siblings = (
            child is article_root and not enclosing_articles and parent.tag != "body"
        )
        if not child.has_headline:
            parts += _find_headline_and_lead(
                parent.children[: parent.children.index(child)], threshold
            )
        for branch in parent.children:
            if include_siblings and branch.tag in PARAGRAPHS:
                parts.append(branch)
            elif branch is not child and branch.density >= threshold:
                parts += filter(is_continuation, _iter_dense_nodes(branch, threshold))
    return parts, threshold


def _weighted_density_sum(node: Node) -> float:
    is_headline_parent = _contains_headline(node)
    if not is_headline_parent and _is_layout(node):
        return 0
    return node.density_sum * _DECLARED_WEIGHT ** (
        node.is_declared + is_headline_parent
    )


def _contains_headline(node: Node) -> bool:
    return (
        node.has_headline
        and node.tag != "body"
        and any(child.tag == "h1" for child in node.children)
    )


def _is_layout(node: Node) -> bool:
    """Return whether a node only wraps a child that has the paragraphs and most of the text."""
    dominant_children = [
        child for child in node.children if 2 * child.plain_chars > node.plain_chars
    ]
    has_blocks = any(
        n.tag in PARAGRAPHS | CONTAINERS
        for child in dominant_children
        for n in child.children
    )
    return has_blocks and not any(child.tag == "p" for child in node.children)


def _find_headline_and_lead(
    preceding_siblings: list[Node], threshold: float
) -> list[Node]:
    """Return the last headline before the article and the dense lead nodes that follow it."""
    headline_indices = [
        i
        for i, node in enumerate(preceding_siblings)
        if node.has_headline and node.plain_chars
    ]
    if not headline_indices:
        return []
    headline, *lead_candidates = preceding_siblings[headline_indices[-1] :]
    lead = [
        node
        for node in lead_candidates
        if node.density >= threshold and node.parent.tag != "body"
    ]
    while headline_children := [
        child for child in headline.children if child.has_headline
    ]:
        headline = headline_children[-1]
    return [headline, *lead]


def _iter_dense_nodes(branch: Node, threshold: float) -> Iterator[Node]:
    stack = [branch]
    while stack:
        node = stack.pop()
        yield node
        stack += [child for child in node.children if child.density >= threshold]


def _make_continuation_predicate(
    article_root: Node, nodes: list[Node]
) -> Callable[[Node], bool]:
    """Build a predicate for dense subtrees structured like the article (more sections or pages)."""
    paragraph_tags = {
        child.tag for child in article_root.children if child.density
    } - HEADINGS
    similar_nodes = {
        node
        for node in nodes
        if node.tag == article_root.tag and node.classes == article_root.classes
    }
    # A tag and class shared with menus or the article's parent are too generic to match on.
    is_generic = article_root.parent in similar_nodes or any(
        n.link_chars > n.plain_chars for n in similar_nodes
    )
    has_specific_selector = (
        bool(article_root.classes) or article_root.tag == "section"
    ) and not is_generic

    def is_continuation(node: Node) -> bool:
        is_large = node.density_sum >= _UNNAMED_PART_RATIO * article_root.density_sum
        return (
            node in similar_nodes
            and (
                has_specific_selector or is_large and node.parent is article_root.parent
            )
            and any(
                child.density and child.tag in paragraph_tags for child in node.children
            )
        )

    return is_continuation


def _is_menu(node: Node, threshold: float) -> bool:
    """Return whether an unmarked list or container is too sparse and link-heavy to be content."""
    is_container = node.tag in ("body", "div", "section", "ol", "ul")
    is_link_row = node.tag == "p" and node.links >= _MIN_CONSECUTIVE_LINKS
    anchor_chars = node.link_chars - node.furniture_chars
    is_link_heavy = anchor_chars > _MENU_LINK_RATIO * (anchor_chars + node.plain_chars)
    return (is_container or is_link_row) and is_link_heavy and node.density <= threshold
