"""Parse an HTML page into text blocks, each with its tag path from the root."""

import functools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from enum import Enum
from html import unescape

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
}
_VOID_TAGS |= {"source", "track", "wbr"}
_NON_CONTENT_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
}
_NON_CONTENT_TAGS |= {"style", "svg", "template", "textarea", "title", "video"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "center", "div", "form", "main", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BLOCK_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "fieldset",
    "figure",
}
_BLOCK_TAGS |= {
    "figcaption",
    "header",
    "hgroup",
    "hr",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "th",
}
_BLOCK_TAGS |= {"table", "tr", "ul"} | HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
# Keywords in a class, id or role that indicate user comments, other boilerplate, or generic layout.
_COMMENT_WORD_RE = re.compile(
    "comm?ent(s|i|aires?|[aá]rios?)?|disqus|kommentare?|replies|reply"
)
_BOILERPLATE_WORD_RE = re.compile(
    "ads?|advert[a-z]*|alert(dialog)?|banner|breadcrumbs?|complementary|consent|contentinfo"
    "|cookies?|copyright|dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    "|pagination|popup|promo|related|share|sidebar|social|sponsor(ed)?|subscribe|widget"
)
_LAYOUT_WORD_RE = re.compile(
    "area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|inner|items?|layout"
    "|left|links|list|main|page|panel|posts?|primary|reader|right|section|signup|site|slot|text"
    "|thread|top|unit|user|wrap(per)?"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Each alternative consumes everything it scans, even on truncated input, so matching is linear.
_MARKUP_RE = re.compile(
    r"""<(?P<ends>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?P<closed>>?)"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in ("script", "style")
}

_MIN_THREAD_COMMENTS = 3
_MAX_BYLINE_LENGTH = 60


class ContentWeight(float, Enum):
    """Weight applied to an element's text, based on its tag, attributes or structure."""

    NONE = 1.0
    NAMED_IN_PASSING = 0.8
    FURNITURE = 0.1
    THREAD = 0.01


@dataclass(eq=False)
class TagPath:
    """A sequence of block elements from the root. Elements with equal paths share one instance.

    A container's path segment includes its class or id, which separates the sections of a page. A
    ``div`` or ``td`` with neither is distinguished by its position if it contains nested blocks.
    """

    tag: str
    parent: "TagPath | None" = field(default=None, repr=False)
    doubt: ContentWeight = ContentWeight.NONE

    def lineage(self) -> list["TagPath"]:
        """Return this path and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = field(repr=False)
    path: TagPath
    path_for_children: TagPath
    is_unseen: bool = False
    blocks: int = 0
    first_block: int | None = None


@dataclass(frozen=True)
class TextBlock:
    """A run of text between block boundaries."""

    text: str
    path: TagPath
    is_link: bool


def parse_blocks(
    html: str, use_names: bool = True
) -> tuple[list[TextBlock], list[TagPath]]:
    """Return all text blocks and all tag paths, with parent paths before their children.

    Unclosed and unmatched tags are tolerated, and nesting depth is unlimited. If ``use_names`` is
    false, class, id and role keywords do not lower a path's weight.
    """
    parser = _BlockParser(use_names)
    parser.read(_LONG_CHAR_REF_RE.sub(r"&#\1", html))
    blocks = []
    for runs in parser.runs:
        if text := " ".join("".join(data for data, _, _ in runs).split()):
            element = ancestor = runs[0][1]
            element.blocks += 1
            while ancestor and ancestor.first_block is None:
                ancestor.first_block, ancestor = len(blocks), ancestor.parent
            link_length = sum(len(data.strip()) for data, _, in_link in runs if in_link)
            blocks.append(
                TextBlock(text, element.path, is_link=link_length > 0.6 * len(text))
            )
    paths = [parser.elements[0].path, *parser.paths.values()]
    _downweight_comment_threads(parser.elements, blocks, paths)
    return blocks, paths


def _downweight_comment_threads(
    elements: list[_Element], blocks: list[TextBlock], paths: list[TagPath]
) -> None:
    """Downweight likely comments: repeated siblings after the title's container, each with a byline."""
    title_indices = [i for i, block in enumerate(blocks) if block.path.tag == "h1"]
    titled_paths = {blocks[i].path.parent for i in title_indices}
    for path in paths:
        if path.parent in titled_paths or path.tag == "article":
            titled_paths.add(path)

    sibling_groups = defaultdict(list)
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        if (
            title_indices
            and element.blocks > 1
            and element.first_block > title_indices[0] + 1
        ):
            first_block = blocks[element.first_block]
            if (
                len(first_block.text) <= _MAX_BYLINE_LENGTH
                and first_block.path.tag not in HEADING_TAGS
            ):
                sibling_groups[element.parent, element.path].append(element)
    for (_, path), siblings in sibling_groups.items():
        is_container = path.tag == siblings[0].tag and path.tag in (
            "article",
            "div",
            "li",
        )
        if (
            is_container
            and len(siblings) >= _MIN_THREAD_COMMENTS
            and path.parent not in titled_paths
        ):
            for element in siblings:
                element.path.doubt = element.path_for_children.doubt = (
                    ContentWeight.THREAD
                )


@functools.lru_cache(maxsize=4096)
def _weight_from_name(name: str) -> ContentWeight:
    """Weight a class, id or role: 'related-posts' is boilerplate, 'related-work' a partial match."""
    words = re.findall(r"[^\W\d_]+", _CAMEL_CASE_BOUNDARY_RE.sub("-", name).lower())
    keywords = [word for word in words if not _LAYOUT_WORD_RE.fullmatch(word)]
    comment_matches = sum(1 for word in keywords if _COMMENT_WORD_RE.fullmatch(word))
    total_matches = comment_matches + sum(
        1 for word in keywords if _BOILERPLATE_WORD_RE.fullmatch(word)
    )
    if total_matches < len(keywords) or not total_matches:
        return ContentWeight.NAMED_IN_PASSING if total_matches else ContentWeight.NONE
    return ContentWeight.THREAD if comment_matches else ContentWeight.FURNITURE


class _BlockParser:
    def __init__(self, use_names: bool) -> None:
        root = TagPath("")
        self.elements = [_Element("", None, root, root)]
        self.paths: dict[tuple[TagPath, str, str | int, ContentWeight], TagPath] = {}
        # One list of (text, element, in_link) tuples per block.
        self.runs: list[list[tuple[str, _Element, bool]]] = [[]]
        self._use_names = use_names
        self._open = self.elements[0]
        self._open_tags = Counter()

    def read(self, html: str) -> None:
        """Parse a full page. A tag missing its closing '>' is treated as text."""
        pos = 0
        while (markup := _MARKUP_RE.search(html, pos)) and markup["closed"] != "":
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["ends"]:
                self._start(tag, markup["attributes"])
            if tag and (
                markup["ends"] or markup["attributes"][-2:] in ("/", " /", '"/', "'/")
            ):
                self._end(tag)
            elif tag in _RAW_TEXT_END_RES:
                pos = _RAW_TEXT_END_RES[tag].search(html, pos).start()
        self._text(html[pos:])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.runs.append([])
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open.path.tag, ()):
            self._end(self._open.path.tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        is_hidden = bool(
            "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        path = self._open.path
        path_for_children = self._open.path_for_children
        if tag in _BLOCK_TAGS:
            # Keep hidden blocks: scripts may reveal them, and some sites hide the whole page until then.
            weight = ContentWeight.FURNITURE if is_hidden else self._doubt(tag, attrs)
            name = (
                attrs.get("class") or attrs.get("id", "")
                if tag in CONTAINER_TAGS
                else ""
            )
            path = path_for_children = self._step(tag, name, weight)
            if tag in ("div", "td") and not name:
                path_for_children = self._step(tag, len(self.elements), weight)
        is_unseen = (
            self._open.is_unseen
            or tag in _NON_CONTENT_TAGS
            or (is_hidden and tag not in _BLOCK_TAGS)
        )
        self._open = _Element(tag, self._open, path, path_for_children, is_unseen)
        self.elements.append(self._open)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.runs.append([])
        # Closing an inline element does not close a block that was opened inside it.
        can_close_blocks = tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
        depth = self._open_tags[tag]
        while 0 < depth == self._open_tags[tag]:
            if self._open.tag in _BLOCK_TAGS and not can_close_blocks:
                break
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _text(self, data: str) -> None:
        if data and not self._open.is_unseen:
            self.runs[-1].append((unescape(data), self._open, self._open_tags["a"] > 0))

    def _step(self, tag: str, name: str | int, weight: ContentWeight) -> TagPath:
        parent = self._open.path_for_children
        return self.paths.setdefault(
            (parent, tag, name, weight), TagPath(tag, parent, weight)
        )

    def _doubt(self, tag: str, attrs: dict[str, str]) -> ContentWeight:
        in_content = self._open_tags["article"] or self._open_tags["main"]
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not in_content
        )
        weights = [ContentWeight.FURNITURE] if is_boilerplate else []
        if self._use_names and tag not in HEADING_TAGS:
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role")
            ).split()
            weights += map(_weight_from_name, names)
        return min(weights, default=ContentWeight.NONE)
