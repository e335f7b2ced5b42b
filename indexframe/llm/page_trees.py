"""Parse HTML into a tree of block elements, tolerating malformed markup as a browser does."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by how they render.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Boilerplate indicators: tag names, and keywords in class, id and role attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper elements are flattened into their ancestor at this depth; their text is preserved.
_MAX_DEPTH = 100


class Node:
    """A block element, or a run of text between block boundaries."""

    def __init__(
        self, tag: str, attr_tokens: tuple[str, ...] = (), is_boilerplate: bool = False
    ):
        self.tag = tag
        self.label = (tag, *attr_tokens)
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.text = ""
        self.link_chars = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order (document order)."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def holds_only_text(self) -> bool:
        return all(child.tag == TEXT_TAG for child in self.children)


def parse_page(html: str) -> Node:
    """Return a page's tree of visible blocks, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    for node, parts in builder.runs:
        node.text = " ".join("".join(parts).split())
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        self.runs: list[tuple[Node, list[str]]] = []
        self.is_in_run = False
        # Parallel stacks: each open tag and the block that receives its content (None if ignored).
        self.tags: list[str] = [""]
        self.blocks: list[Node | None] = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            self._close({"p", *HEADING_TAGS}, _BLOCK_TAGS | _IGNORED_TAGS)
            self._close(*_IMPLIED_END_TAGS.get(tag, ((), self.tags)))
            self.is_in_run &= self.blocks[-1] is None
        if tag in _VOID_TAGS or (
            len(self.tags) > _MAX_DEPTH and tag not in _IGNORED_TAGS
        ):
            return
        self.blocks.append(self._block_for(tag, dict(attrs)))
        self.tags.append(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
            self.is_in_run &= self.blocks[-1] is None
        else:
            self._close({tag}, () if tag in _IGNORED_TAGS else _BLOCK_TAGS)

    def handle_data(self, data):
        block = self.blocks[-1]
        if block is None or not (self.is_in_run or data.strip()):
            return
        if not self.is_in_run:
            block.children.append(Node(TEXT_TAG))
            self.runs.append((block.children[-1], []))
            self.is_in_run = True
        node, parts = self.runs[-1]
        parts.append(data)
        if "a" in self.tags:
            node.link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a browser does; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _block_for(self, tag: str, attributes: dict[str, str | None]) -> Node | None:
        parent = self.blocks[-1]
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style") or ""
        )
        if parent is None or tag in _IGNORED_TAGS or is_hidden:
            return None
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        attr_tokens = tuple(map(str.lower, _NAME_WORD.findall(attr_text)))
        boilerplate_hints = _BOILERPLATE_WORDS.intersection(attr_tokens) | (
            _BOILERPLATE_TAGS & {tag}
        )
        if tag not in _BLOCK_TAGS:
            return None if boilerplate_hints else parent
        if "article" in self.tags:
            boilerplate_hints -= {"header"}
        parent.children.append(Node(tag, attr_tokens, bool(boilerplate_hints)))
        return parent.children[-1]

    def _close(self, target_tags, boundary_tags) -> None:
        """Close the innermost open tag in ``target_tags``, unless a boundary tag is open inside it."""
        for depth in range(len(self.tags) - 1, 0, -1):
            if self.tags[depth] in target_tags:
                del self.tags[depth:], self.blocks[depth:]
                return
            if self.tags[depth] in boundary_tags:
                return
