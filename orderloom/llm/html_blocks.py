"""Parse HTML, including malformed markup, into text blocks annotated with their tag paths."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# Elements that start a new text block. All others are inline and excluded from tag paths.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Block elements used for page layout rather than text structure.
LAYOUT_TAGS = frozenset(
    "article aside body dialog div footer form header main nav td".split()
)
# Inline elements whose text is not part of the page content.
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
# Inline elements, and the attribute keywords that cause their text to be skipped.
_INLINE_TAGS = frozenset("a b em font i ins small span strong sub sup u".split())
_SKIPPED_INLINE_KEYWORDS = frozenset(
    "ad ads advert advertisement hidden sponsored".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|(?<=\s)(?:tag|category)-\S*"
)
_SELF_CLOSING = ("/", " /", "\n/", "\t/", '"/', "'/")
# Captions that identify boilerplate and would not be used as section headings in an article.
_CAPTION = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader )?comments|replies|leave a (?:comment|reply)|advertisement"
    r"|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A path from the root to one or more elements. Each step has a `tag` and attribute `words`."""

    parent: "TagPath | None"
    tag: str
    words: frozenset[str] = frozenset()
    elements: int = 0


@dataclass
class Block:
    """Text between block boundaries. `linked` is the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


def _split_name(name: str) -> set[str]:
    return {part.lower() for part in _NAME_PART.findall(name)}


def _extract_attribute_keywords(attributes: str) -> frozenset[str]:
    """Return keywords from an element's class, id, role and caption, plus `hidden` if invisible.

    State classes such as `has-sidebar` and secondary classes such as `tag-social` are ignored
    because they describe the element's contents or topic rather than its purpose.
    """
    keywords = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        is_caption = name == "aria-label" and _CAPTION.fullmatch(value)
        is_invisible = name == "style" and _INVISIBLE.search(value)
        if is_caption or name in ("class", "id", "role", "itemprop"):
            keywords.update(_split_name(_STATE_CLASS.sub("", value)))
        elif (
            is_invisible or name == "hidden" or (name, value) == ("aria-hidden", "true")
        ):
            keywords.add("hidden")
    return frozenset(keywords)


@dataclass
class Page:
    """A parsed page: `blocks` in document order and `paths` with parents before children."""

    blocks: list[Block]
    paths: list[TagPath]


@dataclass(eq=False)
class _Element:
    """A block or control element, with its first block's index and its subtree's line count."""

    parent: "_Element | None"
    tag: str
    words: frozenset[str] = frozenset()
    first_block: int = 0
    lines: int = 0


def _decode(raw: str) -> str:
    """Decode character references. Long numbers are truncated to eight digits, still out of range."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw


class _PageParser:
    """Tracks the stack of open elements much like a browser, in constant time per tag."""

    def __init__(self):
        self.elements = [_Element(None, "body")]
        self.texts = []
        self.open = [*self.elements]
        self.depths = defaultdict(list)
        self.pieces = []
        self.linked = 0
        self.link_depth = 0
        self.skipped = []

    def add_text(self, raw: str) -> None:
        if not self.skipped:
            self.pieces.append(_decode(raw))
            self.linked += len(self.pieces[-1].strip()) if self.link_depth else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self._name_by_caption(self.open[-1], text)
            self.texts.append((self.open[-1], text, min(self.linked, len(text))))
            self.open[-1].lines += 1
        self.pieces, self.linked, self.skipped = [], 0, []

    def _name_by_caption(self, heading: _Element, text: str) -> None:
        """Add the words of an opening heading such as "3 comments" to its parent's keywords."""
        if heading.tag in SUBHEADING_TAGS and _CAPTION.fullmatch(text):
            if heading.parent.parent and heading.parent.first_block == len(self.texts):
                heading.parent.words |= _split_name(text)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )

    def close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()
            if self.link_depth > depth:
                self.link_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close(["p"], CONTROL_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        self.depths[tag].append(len(self.open))
        self.open.append(
            _Element(
                self.open[-1],
                tag,
                _extract_attribute_keywords(attributes),
                len(self.texts),
            )
        )
        self.elements.append(self.open[-1])

    def pass_inline(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag in ("br", "hr"):
            self.add_text(" ")
            self.open[-1].lines += 1
        if not self.skipped:
            if (
                tag in _INLINE_TAGS
                and attributes
                and _extract_attribute_keywords(attributes) & _SKIPPED_INLINE_KEYWORDS
            ):
                self.skipped.append(tag)
        elif tag == self.skipped[-1] and is_end:
            self.skipped.pop()
        elif tag == self.skipped[-1]:
            self.skipped.append(tag)

    def page(self) -> Page:
        """Build the page, grouping elements by parent path, tag and keywords.

        Unnamed containers can only be distinguished by position, so each one with multiple lines
        gets its own path.
        """
        for element in reversed(self.elements[1:]):
            element.parent.lines += element.lines
        path_by_key, path_by_element = {}, {None: None}
        for element in self.elements:
            path_key = (path_by_element[element.parent], element.tag, element.words)
            needs_own_path = (
                element.tag in LAYOUT_TAGS and not element.words and element.lines > 1
            )
            path_by_element[element] = path_by_key.setdefault(
                element if needs_own_path else path_key, TagPath(*path_key)
            )
            path_by_element[element].elements += 1
        blocks = [
            Block(path_by_element[element], text, link_length)
            for element, text, link_length in self.texts
        ]
        return Page(blocks, [*path_by_key.values()])


def parse_page(html: str) -> Page:
    """Parse a page's visible text, decoding references and collapsing whitespace per block.

    Scripts, styles, the title and comments are skipped. Missing end tags are inferred, unmatched
    end tags are ignored, and markup truncated at the end of the page is dropped.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS or tag in CONTROL_TAGS:
            parser.end_block()
            if markup["slash"]:
                parser.close([tag])
            elif markup["attributes"][-2:] not in _SELF_CLOSING:
                parser.start(tag, markup["attributes"])
        elif tag:
            parser.pass_inline(tag, markup["attributes"], is_end=bool(markup["slash"]))
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page()
