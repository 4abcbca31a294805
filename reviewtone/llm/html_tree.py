"""A lenient HTML parser that produces text blocks and an element tree, with a hash for every subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

import xxhash

# Tag names, grouped by how the HTML standard renders or parses them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to (open tags it implicitly closes, container tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)

# Maximum number of open elements searched for an implied end tag. Avoids quadratic time on deeply nested markup.
_LOOK_BACK = 32
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe an element's content or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS}


class Role(Enum):
    """The semantic role of an element, inferred from its markup."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    UNSHOWN = auto()


@dataclass(slots=True)
class Element:
    """A subtree spanning the page's text blocks from ``first`` to ``stop`` (exclusive).

    ``path`` is a hash of its tag path. ``slot`` also includes the CSS classes, so it identifies a layout position.
    """

    tag: str
    role: Role
    path: int
    slot: int
    first: int
    stop: int = 0
    digest: int = 0
    children: list[int] = field(default_factory=list)


class Page:
    """A parsed page: its text ``blocks``, the link character count of each (``linked``), and its ``elements``.

    Each block is also a leaf element with an empty tag. Elements are stored in post-order. A digest covers the
    subtree's tags, text and layout position, but excludes attributes, which often vary between pages.
    """

    def __init__(self, html: str | None):
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements: list[Element] = []
        self._stack = [Element("", Role.PLAIN, 0, 0, 0)]
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_linked = self._unshown = 0
        self._read(html or "")

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag and (tag := tag.lower()) in _RAW_END:
                position = _RAW_END[tag].search(html, position).end()
            elif tag:
                self._start(tag, attributes)
        self._text(html[position:])
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not self._unshown:
            self._pending.append(text := _decode_entities(raw_text))
            self._pending_linked += len(text) if self._open["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        role, classes = _parse_attributes(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end("p")
            if tag in IMPLIED_END_TAGS:
                self._end_sibling(*IMPLIED_END_TAGS[tag])
        elif tag == "br":
            self._text(" ")
        elif role is Role.FURNITURE:
            # Inside code blocks, boilerplate-like class names come from syntax highlighting.
            role = (
                Role.PLAIN if self._open["pre"] or self._open["code"] else Role.UNSHOWN
            )
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and (self._unshown or tag == "svg")
        ):
            path = self._stack[-1].path
            slot = self._stack[-1].slot
            if tag in BLOCK_TAGS:
                path = _digest(tag, path)
                slot = _digest(tag + classes, slot)
            self._stack.append(Element(tag, role, path, slot, len(self.blocks)))
            self._open[tag] += 1
            self._unshown += role is Role.UNSHOWN

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # An inline formatting end tag, such as </b>, does not close a block element opened inside it.
        should_close = (
            tag in BLOCK_TAGS
            or self._unshown
            or tag == "a"
            or self._stack[-1].tag not in BLOCK_TAGS
        )
        if should_close and self._open[tag]:
            while self._pop() != tag:
                pass

    def _end_sibling(self, sibling_tags: set[str], container_tags: set[str]) -> None:
        for element in reversed(self._stack[-_LOOK_BACK:]):
            if element.tag in sibling_tags:
                self._end(element.tag)
            if element.tag in sibling_tags or element.tag in container_tags:
                return

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.tag in BLOCK_TAGS:
            self._end_block()
        self._stack.pop()
        self._open[element.tag] -= 1
        self._unshown -= element.role is Role.UNSHOWN
        if element.children:
            has_one_child = len(element.children) == 1
            self._finish(
                element,
                (
                    element.children[0]
                    if has_one_child
                    else _digest(repr(element.children), element.path)
                ),
            )
        return element.tag

    def _end_block(self) -> None:
        if self._pending and not self._unshown:
            if text := " ".join("".join(self._pending).split()):
                leaf = Element(
                    "",
                    Role.PLAIN,
                    self._stack[-1].path,
                    self._stack[-1].slot,
                    len(self.blocks),
                )
                self.blocks.append(text)
                self.linked.append(self._pending_linked)
                self._finish(leaf, _digest(text, leaf.path))
            self._pending, self._pending_linked = [], 0

    def _finish(self, element: Element, digest: int) -> None:
        element.stop, element.digest = len(self.blocks), digest
        self.elements.append(element)
        self._stack[-1].children.append(digest)


def _digest(content: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), seed) >> 1


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric references that Python would refuse to parse."""
    return (
        unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[Role, str]:
    """Return an element's role and classes. Page- and article-level classes describe content, so they are omitted."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = (
        "" if tag in ("html", "body", "main", "article") else attrs.get("class", "")
    )
    return _infer_role(tag, attrs), classes


def _infer_role(tag: str, attrs: dict[str, str]) -> Role:
    aria_role = attrs.get("role", "").lower()
    # Ignore heading ids, which are usually anchors generated from the heading text.
    class_and_id = (
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    )
    words = {
        word.lower()
        for word in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", class_and_id))
    }
    if tag in ("html", "body"):
        return Role.PLAIN
    if (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return Role.UNSHOWN
    if "main" in (tag, aria_role):
        return Role.MAIN
    if (
        tag in BOILERPLATE_TAGS
        or aria_role in BOILERPLATE_ROLES
        or words & BOILERPLATE_KEYWORDS
    ):
        return Role.FURNITURE
    if "article" in (tag, aria_role):
        return Role.ARTICLE
    return Role.HEADER if tag == "header" or "header" in words else Role.PLAIN
