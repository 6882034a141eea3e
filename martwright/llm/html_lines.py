"""Strip HTML markup, producing one line per text block along with its location in the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Raw text elements, whose content is neither page text nor markup.
RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
}
# Void elements that end a line.
BREAK_TAGS = {"br", "hr"}
# Other void elements.
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Block elements that divide a page into areas, and those that structure body text.
CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
FLOW_TAGS = set(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hgroup legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | FLOW_TAGS
# Open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate is detected by tag, by ARIA role, or by a word in the element's class or id.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form label menu nav noscript object select svg
    template video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment
    comments consent cookie cookies copyright disclaimer foot footer gdpr masthead menu meta modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
# Names that mark an element as an article, and words that mark it as holding main content.
ARTICLE_NAMES = {"article", "articlebody", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_NAMES | {"content", "main"}
# Class names with these words describe a state or a topic ("has-sidebar"), not the element's purpose.
QUALIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed every code point.
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, including state inherited from its ancestors."""

    tag: str
    parent: Element | None = None
    # The nearest block and container, and the enclosing article. Each may be the element itself.
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    # Hash of the tags and classes on the path from the root.
    style: int = 0
    is_furniture: bool = False
    is_content: bool = False
    # Whether it directly contains blocks or line breaks.
    is_divided: bool = False
    # Its total text length, and whether it is or contains an h1 or main element.
    length: int = 0
    holds_body: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    """The text of one block, its length excluding links, and the area that contains it."""

    text: str
    plain_length: int
    tag: str
    area: Element


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text blocks in order, without boilerplate. Malformed markup is tolerated."""
    builder = _TreeBuilder()
    blocks = list(builder.read(page))
    builder.settle_furniture()
    lines = []
    for fragments in blocks:
        fragments = [fragment for fragment in fragments if not fragment[1].is_furniture]
        if text := " ".join("".join(content for content, _, _ in fragments).split()):
            link_length = sum(
                len(" ".join(content.split()))
                for content, _, is_link in fragments
                if is_link
            )
            block = fragments[0][1].block
            # Treat a container with a single line as a paragraph of the enclosing area.
            is_paragraph = block.parent and block.tag != "td" and not block.is_divided
            area = block.article or (block.parent if is_paragraph else block).container
            lines.append(Line(text, len(text) - link_length, block.tag, area))
    return lines


class _TreeBuilder:
    """Builds the element tree incrementally while parsing a page."""

    def __init__(self) -> None:
        self.current = root = Element("")
        root.block = root.container = root
        self.elements, self.open = [root], Counter()

    def read(self, page: str) -> Iterator[list[tuple[str, Element, bool]]]:
        """Yield each block's text fragments as ``(text, element, is_link)`` tuples."""
        fragments, position = [], 0
        while position < len(page):
            markup = _MARKUP.search(page, position)
            if content := page[position : markup.start() if markup else None]:
                content = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", content))
                self.current.length += len(content.strip())
                fragments.append((content, self.current, self.open["a"] > 0))
            if not markup:
                break
            tag = (markup["tag"] or "").lower()
            position = markup.end()
            if fragments and (tag in BLOCK_TAGS or tag in BREAK_TAGS):
                yield fragments
                fragments = []
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                if not markup["attributes"].endswith("/"):
                    position = _RAW_END[tag].search(page, position).end()
            elif tag in BREAK_TAGS:
                self.current.block.is_divided = True
            elif tag and tag not in VOID_TAGS:
                self._start(tag, markup["attributes"])
        yield fragments

    def settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers of the main content."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.length += element.length
            element.parent.holds_body |= element.holds_body
        for element in descendants:
            wraps_body = element.holds_body and 2 * element.length > root.length
            if wraps_body and element.tag in (
                "article",
                "div",
                "form",
                "main",
                "section",
            ):
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture

    def _start(self, tag: str, raw_attributes: str) -> None:
        while tag in BLOCK_TAGS and self.current.block.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self.current.block.tag)
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if (
            tag == "a"
            and "href" not in attributes
            or tag == "svg"
            and raw_attributes.endswith("/")
        ):
            return
        parent = self.current
        parent.block.is_divided |= tag in BLOCK_TAGS
        element = Element(tag, parent, holds_body=tag in ("h1", "main"))
        element.style = hash((parent.style, tag, attributes.get("class")))
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "itemprop", "role")
        )
        if tag not in ("html", "body"):
            is_article = not ARTICLE_NAMES.isdisjoint([tag, *names.lower().split()])
            element.article = parent.article or (element if is_article else None)
            words = _split_identifiers(names) | {tag}
            element.is_content = not CONTENT_WORDS.isdisjoint(words)
            element.is_furniture = self._is_furniture(tag, attributes, words)
        self.current = element
        self.elements.append(element)
        self.open[tag] += 1

    def _end(self, tag: str) -> None:
        depth = self.open[tag]
        while depth and self.open[tag] == depth:
            self.open[self.current.tag] -= 1
            self.current = self.current.parent

    def _is_furniture(
        self, tag: str, attributes: dict[str, str], words: set[str]
    ) -> bool:
        in_content = self.current.article or self.open["main"] or words & ARTICLE_NAMES
        return (
            tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or (
                not BOILERPLATE_WORDS.isdisjoint(words)
                and not re.fullmatch(r"h\d", tag)
            )
            # Keep an article's header, which holds its title; treat nested articles as comments.
            or ("header" in words and not in_content)
            or (tag == "article" and self.open["article"] > 0)
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )


def _split_identifiers(names: str) -> set[str]:
    """Split names such as ``cookieNotice`` and ``site-footer`` into lower-case words."""
    word_lists = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word for words in word_lists if QUALIFIERS.isdisjoint(words) for word in words
    }
