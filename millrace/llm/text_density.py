"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Prose has many characters per tag and few links; menus have the reverse. Every node gets a link-adjusted density and a
density sum over its children. The node with the highest sum is the core of the article, and the minimum density on the
path from the body to the core is the threshold for other content. Nodes that the markup identifies as boilerplate
count towards the page statistics but cannot be selected.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import text_or_empty
from millrace.llm.page_tree import HEADING_TAGS, Node, parse_visible_nodes

# Long enough to exclude bylines and datelines.
_LONG_PARAGRAPH_CHARS = 80


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalising link text and link tags relative to the page's link ratio."""
    if not node.characters:
        return 0.0
    n_chars = node.characters
    n_tags = max(node.tags, 1)
    weighted_link_chars = (
        n_chars / max(n_chars - node.link_characters, 1) * node.link_characters
    )
    expected_link_chars = max(body.link_characters, 1) / body.characters * n_chars
    inverse_link_ratio = (
        n_chars / max(node.link_characters, 1) * n_tags / max(node.links, 1)
    )
    return (
        n_chars
        / n_tags
        * log(inverse_link_ratio)
        / log(log(weighted_link_chars + expected_link_chars + e))
    )


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_tag_ancestors(nodes: list[Node], *tags: str) -> set[Node]:
    """Return the nodes that have a descendant with one of the given tags."""
    ancestors: set[Node] = set()
    for node in reversed(nodes[1:]):
        if node.tag in tags or node in ancestors:
            ancestors.add(node.parent)
    return ancestors


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop boilerplate subtrees, keeping article headers and wrappers around the whole article."""
    main_ancestors = _find_tag_ancestors(nodes, "main")
    h1_ancestors = _find_tag_ancestors(nodes, "h1")
    p_ancestors = _find_tag_ancestors(nodes, "p")
    in_article = {nodes[0]: False}
    for node in nodes[1:]:
        if node.parent not in in_article:
            continue
        has_most_content = (
            node in h1_ancestors
            and node in p_ancestors
            and 2 * node.characters > nodes[0].characters
        )
        is_wrapper = (
            node.tag == "main"
            or node in main_ancestors
            or (has_most_content and not node.is_header)
        )
        is_article_header = node.is_header and (
            in_article[node.parent]
            or (node in h1_ancestors and node.parent.tag == "main")
        )
        if not node.is_furniture or is_wrapper or is_article_header:
            in_article[node] = in_article[node.parent] or node.tag == "article"
    return list(in_article)


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_characters > node.characters


def _find_layout_wrappers(page_nodes: list[Node], nodes: list[Node]) -> set[Node]:
    """Return the nodes that contain a menu followed by the title's container.

    The blocks in such a wrapper could together outscore a short article, so only its direct paragraphs count towards
    its density sum.
    """
    title = next((node for node in nodes if node.tag == "h1" and node.characters), None)
    before_title = takewhile(
        lambda node: node is not title, page_nodes[1:] if title else []
    )
    title_path = set(_path_to_body(title))
    menus = [
        node
        for node in before_title
        if node.links > 2 and _is_mostly_links(node) and node not in title_path
    ]
    container = next(
        (node for node in _path_to_body(title) if node.characters > title.characters),
        None,
    )
    return (
        set(_path_to_body(menus[0])) & set(_path_to_body(container.parent))
        if menus
        else set()
    )


def _find_core_candidates(nodes: list[Node]) -> list[Node]:
    """Return candidate core elements, restricted to the page's ``main`` and its titled article where present.

    If no ``article`` has a title, any element with a title and more than one long paragraph counts as an article.
    """
    h1_ancestors = _find_tag_ancestors(nodes, "h1")
    paragraph_counts = Counter(
        node.parent
        for node in nodes
        if node.tag == "p" and node.characters >= _LONG_PARAGRAPH_CHARS
    )
    main_roots = [node for node in nodes if node.tag == "main" and node.characters]
    article_roots = [node for node in h1_ancestors if node.tag == "article"] or [
        node for node in h1_ancestors if paragraph_counts[node] > 1
    ]
    for roots in (main_roots, article_roots):
        subtree_nodes = set(roots)
        for node in nodes:
            if node.parent in subtree_nodes:
                subtree_nodes.add(node)
        nodes = [node for node in nodes if node in subtree_nodes] or nodes
    return [node for node in nodes if node.tag]


def _find_candidates_after_lead(nodes: list[Node], core: Node) -> list[Node]:
    """Return candidates for the article body when the ``article`` or ``main`` around the core contains only a lead.

    Candidates follow that element, are outside any other article, and contain a long text block.
    """
    lead = next(
        (node for node in _path_to_body(core) if node.tag in ("article", "main")), None
    )
    if not lead:
        return []
    following = nodes[nodes.index(lead) + 1 :]
    lead_nodes = {lead}
    other_article_nodes = set()
    for node in following:
        if node.parent in lead_nodes:
            lead_nodes.add(node)
        elif node.tag == "article" or node.parent in other_article_nodes:
            other_article_nodes.add(node)
    long_text_nodes = {
        node
        for node in following
        if node.text and node.characters >= _LONG_PARAGRAPH_CHARS
    } - other_article_nodes
    if sum(node.tag not in HEADING_TAGS for node in long_text_nodes & lead_nodes) > 1:
        return []
    for node in reversed(following):
        if node in long_text_nodes:
            long_text_nodes.add(node.parent)
    return [
        node
        for node in following
        if node.tag and node in long_text_nodes and node not in lead_nodes
    ]


def _find_article_roots(
    nodes: list[Node], core: Node, dense_nodes: set[Node]
) -> set[Node]:
    """Return the ``article`` element enclosing the core, or else the core and its continuation nodes.

    A dense sibling of the core or of one of its ancestors is a continuation if it has the same tag and classes (e.g.
    an article split by an advert) or is a plain paragraph in the same container. Preceding headings also count.
    """
    path = list(_path_to_body(core))
    if article := next((node for node in path if node.tag == "article"), None):
        return {article}
    path_child_by_parent = {node.parent: node for node in path}
    roots, before_core = {core}, True
    for node in nodes[1:]:
        before_core &= node is not core
        sibling = path_child_by_parent.get(node.parent, node)
        if sibling is node:
            continue
        in_container = node.parent is not nodes[0]
        has_same_markup = (node.tag, node.classes) == (
            sibling.tag,
            sibling.classes,
        ) and (node.classes or node.tag not in ("div", "td"))
        is_prose = (
            in_container
            and not node.classes
            and node.tag in ("p", "blockquote", "pre", "ul", "ol")
        )
        is_title = (
            node.tag in HEADING_TAGS
            and (before_core or sibling is core)
            and not _is_mostly_links(node)
        )
        if is_title or (
            node in dense_nodes and (is_prose or (has_same_markup and node.tag != "tr"))
        ):
            roots.add(node)
    return roots


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    page_nodes = parse_visible_nodes(html)
    nodes = _remove_boilerplate(page_nodes)
    density = {node: composite_density(node, nodes[0]) for node in nodes}
    wrappers = _find_layout_wrappers(page_nodes, nodes)
    density_sum = defaultdict(float)
    for node in reversed(nodes[1:]):
        if node.text or node in density_sum:
            is_layout_block = node.parent in wrappers and node.tag not in ("", "p")
            density_sum[node.parent] += 0.0 if is_layout_block else density[node]
    initial_core = max(
        _find_core_candidates(nodes), key=lambda node: density_sum.get(node, 0.0)
    )
    core = max(
        [initial_core, *_find_candidates_after_lead(nodes, initial_core)],
        key=lambda node: density_sum.get(node, 0.0),
    )
    initial_core, core = (
        node.parent if node.tag == "p" or node.tag in HEADING_TAGS else node
        for node in (initial_core, core)
    )
    threshold = min(density[node] for node in _path_to_body(core))
    dense_nodes = {
        node for node in nodes if density[node] >= threshold and density[node] > 0
    }

    content_nodes = {
        root
        for core_node in {initial_core, core}
        for root in _find_article_roots(nodes, core_node, dense_nodes)
    }
    if _is_mostly_links(core) and core not in dense_nodes:
        return []
    for node in nodes[1:]:
        # Keep short lines and sentences that contain links, but drop low-density link lists.
        is_text_block = node.tag == "p" or node.tag in HEADING_TAGS or not node.tag
        if node.parent in content_nodes and (
            node in dense_nodes or is_text_block or not _is_mostly_links(node)
        ):
            content_nodes.add(node)
    return [node.text for node in nodes if node.text and node in content_nodes]


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [" ".join(extract_main_blocks(page.as_py())) for page in pages], pa.string()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` (in code points) for every row of ``pages``.

    Each page is parsed in full and independently, so there is no shuffle. A null or empty ``html``, or a page without
    an article, produces an empty string. Ties in density sum go to the first subtree. Null ids, null URLs and
    duplicate rows pass through, and all other columns are dropped.
    """
    text = F.arrow_udf(_extract_main_text_batch, "string")(
        F.make_valid_utf8(text_or_empty("html"))
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
