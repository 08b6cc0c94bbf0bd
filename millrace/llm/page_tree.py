"""Parse a web page into a tree of block elements, annotated with roles inferred from the markup.

Inline formatting such as ``<b>`` does not split a block. Each text run between block boundaries becomes its own leaf,
so a container with bare text has the same shape as one with paragraphs.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rb ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "textarea",
    "title",
    "iframe",
    "noscript",
    "noembed",
    "noframes",
)
_IGNORED_TAGS = frozenset(
    [
        *_RAW_TEXT_TAGS,
        *"audio button canvas datalist object rp select svg template video".split(),
    ]
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
# Words indicating that a class name describes a layout or topic, as in ``has-sidebar`` or ``tag-cookies``.
_QUALIFIERS = frozenset("category closed enabled has no open tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python raises on integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or a text run if ``tag`` is empty. Counts cover the node's whole subtree."""

    tag: str
    parent: "Node | None" = None
    classes: str = ""
    text: str = ""
    is_furniture: bool = False
    is_header: bool = False
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return {
        word
        for words in word_sets
        if not words & _QUALIFIERS
        for word in words & _BOILERPLATE_KEYWORDS
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


@dataclass
class _OpenElement:
    """An element that has not been closed yet, with the state that applies to its text."""

    tag: str
    block: Node
    hidden: bool = False
    linked: bool = False


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body")]
        self._open = [_OpenElement("body", self.nodes[0])]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_links: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        keywords = _find_boilerplate_keywords(attributes)
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block or tag == "a":
            self._close_implied(tag)
        parent = self._open[-1]
        # Exempt source code, where syntax highlighters use the ``comment`` class for code comments.
        is_inline_boilerplate = (
            bool(keywords)
            and not is_block
            and not (self._open_tags["code"] or self._open_tags["pre"])
        )
        hidden = (
            parent.hidden
            or tag in _IGNORED_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        )
        block = (
            self._add_block(tag, attributes, keywords)
            if is_block and not hidden
            else parent.block
        )
        self._open.append(
            _OpenElement(
                tag,
                block,
                hidden,
                parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            tag = next(
                (
                    heading
                    for heading in sorted(HEADING_TAGS)
                    if self._open_tags[heading]
                ),
                tag,
            )
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_run()
            return
        while True:
            if self._open[-1].block is not self._open[-2].block:
                self._end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._run.append(data)
            if self._open[-1].linked:
                self._run_links.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Treat marked sections as bogus comments, as browsers do; the base class raises on unknown sections.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Don't emit an incomplete tag or comment at the end of a truncated page as text.
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            super().close()
        self._end_run()

    def _close_implied(self, tag: str) -> None:
        tag_to_close = "a" if tag == "a" else "p"
        if self._open[-1].tag == tag_to_close or (
            self._open_tags[tag_to_close] and not self._open[-1].hidden
        ):
            self.handle_endtag(tag_to_close)
        siblings, scope_tags = _IMPLIED_END_TAGS.get(tag, (set(), set()))
        if any(self._open_tags[sibling] for sibling in siblings):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in siblings or elem.tag in scope_tags
            )
            if nearest in siblings:
                self.handle_endtag(nearest)

    def _add_block(
        self, tag: str, attributes: dict[str, str], keywords: set[str]
    ) -> Node:
        self._end_run()
        role = attributes.get("role", "").lower()
        # Ignore keywords on headings: their ids are generated from the heading text and do not indicate a role.
        markers = (
            ({tag} & _BOILERPLATE_TAGS)
            | ({role} & _BOILERPLATE_ROLES)
            | (set() if tag in HEADING_TAGS else keywords)
        )
        node = Node(
            role if role in ("main", "article") else tag,
            self._open[-1].block,
            attributes.get("class", ""),
        )
        node.is_furniture, node.is_header = bool(markers), markers == {"header"}
        self.nodes.append(node)
        return node

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            link_lengths = [
                length
                for link in self._run_links
                if (length := len(" ".join(link.split())))
            ]
            counts = {
                "characters": len(text),
                "link_characters": sum(link_lengths),
                "links": len(link_lengths),
            }
            self.nodes.append(
                Node(
                    "",
                    self._open[-1].block,
                    text=text,
                    tags=len(link_lengths),
                    **counts,
                )
            )
        self._run, self._run_links = [], []


def parse_visible_nodes(html: str) -> list[Node]:
    """Return a page's visible nodes in document order, body first. Tolerates malformed and deeply nested HTML."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    for node in reversed(builder.nodes[1:]):
        node.parent.characters += node.characters
        node.parent.link_characters += node.link_characters
        node.parent.links += node.links
        node.parent.tags += node.tags + bool(node.tag)
    return builder.nodes
