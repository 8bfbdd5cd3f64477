"""Extract text from an HTML page, one line per text block.

Layout containers emit blank lines. Elements marked up as boilerplate emit nothing, so an advert between two paragraphs
does not separate them. Malformed HTML is parsed leniently, in time linear in the page length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the largest code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tag categories.
_RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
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
    "source",
    "track",
    "wbr",
}
_PROSE_TAGS = {"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
_ITEM_TAGS = {"dd", "dt", "li", "td", "th", "tr"}
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section".split()
)
_OTHER_BLOCK_TAGS = set(
    "address caption details dl figcaption figure hr menu ol summary table ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _ITEM_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}

# Keywords in a class, id or role that mark boilerplate. Headers inside an article are kept, as they hold the headline.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
_PAGE_HEADER_KEYWORDS = {"header", "masthead"}
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-")


class Line(NamedTuple):
    """A text block with its link text length, its tag name, and whether it is inside an article or main element.

    ``article_position`` is the page offset of the outermost enclosing article, or 0 if there is none.
    """

    text: str = ""
    link_length: int = 0
    element: str = ""
    in_article: bool = False
    in_main: bool = False
    article_position: int = 0

    @property
    def is_prose(self) -> bool:
        return self.element in _PROSE_TAGS


class _OpenElement(NamedTuple):
    """An element on the parser stack, with its page offset and the state inherited from its ancestors.

    Everything inside a boilerplate tag (``in_furniture``) is hidden. Forms and elements with boilerplate attributes
    are hidden too, unless they are treated as content wrappers.
    """

    name: str = ""
    position: int = -1
    block: str = ""
    in_furniture: bool = False
    is_hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    article_position: int = 0


def extract_page_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed.

    Some sites wrap their content in a form, or in an element with a name such as "sidebar-layout". If that hides the
    main element or the headline, the page is parsed again with the enclosing elements treated as plain wrappers.
    """
    parser = _PageParser(page, wrappers=set())
    if parser.suspected_wrappers and not any(
        line.element == "h1" and line.in_article for line in parser.lines
    ):
        parser = _PageParser(page, parser.suspected_wrappers)
    return parser.lines


class _PageParser:
    """Parses a page into ``lines``. Elements are identified by their offset in the page."""

    def __init__(self, page: str, wrappers: set[int]) -> None:
        self.lines: list[Line] = []
        self.suspected_wrappers: set[int] = set()
        self._wrappers = wrappers
        self._stack = [_OpenElement()]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_length, self._follows_break = 0, False

        position = 0
        while tag := _MARKUP.search(page, position):
            self._add_text(page[position : tag.start()])
            name = (tag["name"] or "").lower()
            position = tag.end()
            if tag["closing"]:
                self._close(name)
            elif name in _RAW_TEXT_TAGS:
                position = (
                    position
                    if tag[0].endswith("/>")
                    else _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
                )
            elif name:
                self._open(name, tag["attributes"], position)
        self._add_text(page[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._link_length += len(text.strip()) if self._stack[-1].in_link else 0
            self._follows_break &= text.isspace()

    def _open(self, name: str, attributes: str, position: int) -> None:
        if name == "br":
            self._break_line()
        self._close_implied(name)
        element = _open_child_element(
            self._stack[-1], name, attributes, position, position in self._wrappers
        )
        if name in _BLOCK_TAGS:
            self._end_block(None if element.is_hidden else name)
        if name not in _VOID_TAGS and not (
            name in _BOILERPLATE_TAGS and attributes.endswith(("'/", '"/', " /"))
        ):
            if (
                element.is_hidden
                and not self.suspected_wrappers
                and self._marks_the_content(element)
            ):
                self.suspected_wrappers = {
                    position,
                    *(ancestor.position for ancestor in self._stack),
                }
            self._stack.append(element)
            self._n_open[name] += 1

    def _close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block(None if self._stack[-1].is_hidden else name)
        if self._n_open[name]:
            while (closed_name := self._stack.pop().name) != name:
                self._n_open[closed_name] -= 1
            self._n_open[name] -= 1

    def _marks_the_content(self, element: _OpenElement) -> bool:
        is_headline = element.name == "h1" and (
            element.in_article or self._n_open["form"] > 0
        )
        return not element.in_furniture and (
            is_headline or (element.in_main and not self._stack[-1].in_main)
        )

    def _close_implied(self, name: str) -> None:
        """Apply implied end tags: a new block closes a paragraph, and a new item or link closes the previous one."""
        if name in _BLOCK_TAGS and self._stack[-1].block == "p":
            self._close("p")
        if name == "a" or (name in _ITEM_TAGS and self._stack[-1].block == name):
            self._close(name)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of the block."""
        if self._follows_break:
            self._end_block()
        self._pieces.append(" ")
        self._follows_break = True

    def _end_block(self, boundary_tag: str | None = None) -> None:
        parent = self._stack[-1]
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            context = (
                parent.block,
                parent.in_article,
                parent.in_main,
                parent.article_position,
            )
            self.lines.append(Line(text, self._link_length, *context))
        if boundary_tag == "article" or (
            boundary_tag in _CONTAINER_TAGS and not parent.in_article
        ):
            self.lines.append(Line())
        self._pieces, self._link_length, self._follows_break = [], 0, False


def _open_child_element(
    parent: _OpenElement, name: str, attributes: str, position: int, is_wrapper: bool
) -> _OpenElement:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    in_boilerplate = (
        parent.in_furniture
        or name in _BOILERPLATE_TAGS
        or (name == "header" and not parent.in_article)
    )
    is_flagged = (
        bool(values)
        and name not in ("html", "body")
        and _has_boilerplate_attributes(values, parent.in_article)
    )
    return _OpenElement(
        name,
        position,
        block=name if name in _BLOCK_TAGS else parent.block,
        in_furniture=in_boilerplate,
        is_hidden=parent.is_hidden
        or in_boilerplate
        or ((is_flagged or name == "form") and not is_wrapper),
        in_link=parent.in_link or (name == "a" and "href" in values),
        in_article=parent.in_article or name == "article",
        in_main=parent.in_main or name == "main" or values.get("role") == "main",
        article_position=parent.article_position
        or (position if name == "article" else 0),
    )


def _has_boilerplate_attributes(attributes: dict[str, str], in_article: bool) -> bool:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    non_layout_names = " ".join(
        name for name in names if not name.startswith(_LAYOUT_PREFIXES)
    )
    tokens = set(map(str.lower, _NAME_PART.findall(non_layout_names)))
    return bool(
        tokens & _BOILERPLATE_KEYWORDS
        or (tokens & _PAGE_HEADER_KEYWORDS and not in_article)
        or "hidden" in attributes
        or _NOT_DISPLAYED.search(attributes.get("style", ""))
    )
