"""A lenient HTML parser that builds a DOM tree of visible elements and text."""

import re
from collections import defaultdict
from html.parser import HTMLParser

# HTML tags grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("blockquote dl figure ol p pre table ul".split())
CONTAINERS = frozenset("article body center div form main section td".split())
_OTHER_BLOCKS = frozenset(
    "address aside caption dd details dialog dt fieldset figcaption footer header hgroup hr legend "
    "li menu nav summary tbody tfoot th thead tr".split()
)
_BLOCKS = PARAGRAPHS | CONTAINERS | _OTHER_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to pairs of (tags it implicitly closes, scope boundary tags). An element stays
# open if a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": [(("a",), ())],
    "li": [(("li",), ("ul", "ol", "menu"))],
    "dd": [(("dd", "dt"), ("dl",))],
    "dt": [(("dd", "dt"), ("dl",))],
    "td": [(("td", "th"), ("table",))],
    "th": [(("td", "th"), ("table",))],
    "tr": [(("td", "th"), ("table",)), (("tr",), ("table",))],
}

# Tags, ARIA roles and class name tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar".split()
)
# Class names that start with these words describe a state or a topic, as in `has-sidebar`.
_QUALIFIERS = frozenset("category has is no tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry post section story".split())

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """An element, or a text node if `tag` is empty. Text nodes in the same `block` share a line.

    Counts and densities cover the node's subtree and are populated during extraction.
    `is_furniture` and `furniture_chars` track boilerplate.
    """

    text = classes = ""
    block = chars = link_chars = furniture_chars = tags = links = 0
    density = density_sum = 0.0
    is_furniture = is_hidden = has_headline = has_main = is_declared = False

    def __init__(self, tag: str, parent: "Node | None"):
        self.tag = tag
        self.parent = parent
        self.children: list[Node] = []

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links and boilerplate."""
        return self.chars - self.link_chars


def parse(html: str) -> list[Node]:
    """Parse a page and return its visible nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.read(html)
    return builder.nodes


class LenientParser(HTMLParser):
    """An HTML parser that accepts any input and handles malformed markup as browsers do."""

    def read(self, html: str) -> None:
        """Parse a full page, discarding any truncated tag or comment at the end of the input."""
        self.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        if not _MARKUP_START.match(self.rawdata):
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)


class _TreeBuilder(LenientParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        for tags_to_close, scope_tags in _IMPLIED_END_TAGS.get(tag, ()):
            if self._depth_of(*tags_to_close) > self._depth_of(*scope_tags):
                self._close(self._depth_of(*tags_to_close))
        if (
            tag in _BLOCKS
            and not self._open[-1].is_hidden
            or tag == self._open[-1].tag == "p"
        ):
            self._close(self._depth_of("p"))
        node = Node(tag, self._open[-1])
        attributes = {name: value or "" for name, value in attrs}
        node.classes = attributes.get("class", "")
        node.is_hidden = (
            node.parent.is_hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        if not node.is_hidden:
            node.is_furniture = self._is_furniture(tag, attributes)
            self._block += tag in _BLOCKS or tag == "br"
            self._add(node)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in _BLOCKS and not self._open[-1].is_hidden
        self._close(
            self._depth_of(*HEADINGS) if tag in HEADINGS else self._depth_of(tag)
        )

    def handle_data(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            node = Node("", self._open[-1])
            node.text, node.block = text, self._block
            self._add(node)

    def _add(self, node: Node) -> None:
        node.parent.children.append(node)
        self.nodes.append(node)

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        ):
            return True
        # By HTML convention, a nested <article> marks a user comment.
        if tag == "article" and self._depth_of("article"):
            return True
        if not attributes and tag != "header" or self._depth_of("pre", "code"):
            return False
        # Heading and section ids are often title slugs, so they don't indicate the element's role.
        element_id = attributes.get("id", "")
        if (
            tag in HEADINGS
            or tag == "section"
            and "-" in element_id
            and self._depth_of("article")
        ):
            element_id = ""
        tokens = {tag}
        for name in f"{attributes.get('class', '')} {element_id}".split():
            parts = [part.lower() for part in _NAME_WORD.findall(name)]
            if _QUALIFIERS.isdisjoint(parts[:-1]):
                tokens.update(parts)
        if "header" in tokens and not (
            tokens & _ARTICLE_WORDS or self._depth_of("article", "main")
        ):
            return True
        return not tokens.isdisjoint(_BOILERPLATE_WORDS)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
