"""Strip HTML markup, producing one line per text block and blank lines at structural boundaries.

Blank lines are derived from tags rather than source line breaks, so minified pages give the same result.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

# HTML tags grouped by role.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_NON_TEXT_TAGS = {
    *"audio button canvas iframe noscript object script select style svg template textarea title video".split()
}
_BOILERPLATE_TAGS = {*"aside dialog footer form header menu nav".split()}
_LANDMARK_TAGS = {*"article aside footer header main nav".split()}
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {
    *"article body center div main section td".split()
}
_BLOCK_TAGS = _CONTAINER_TAGS | {
    *"address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6".split()
}
_BLOCK_TAGS |= {*"hr li ol p pre summary table th tr ul".split()}
_IMPLICITLY_CLOSED_TAGS = {*"a dd dt li option td th tr".split()}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = {
    *"ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent".split(),
    *"contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter".split(),
    *"notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe".split(),
}
_STATE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Marked sections and oversized numeric character references, which would make HTMLParser raise.
_PARSER_UNSAFE_MARKUP = re.compile(r"(<!)\[|(&#)0*(?=[0-9])([0-9]{1,8})[0-9]*")

WIDE_GAP = 1_000


@dataclass(frozen=True)
class DomContext:
    """Location of text in the DOM: its container ``path`` and enclosing boilerplate element (``furniture``), if any."""

    path: int = 0
    furniture: int | None = None
    in_article: bool = False
    in_title: bool = False
    in_link: bool = False
    unseen: bool = False


@dataclass(frozen=True)
class Line:
    """A block's text, its ``length`` excluding links and whitespace, and the ``gap`` of blank lines before it."""

    text: str
    length: int
    gap: int
    place: DomContext


def strip_markup(html: str) -> list[Line]:
    """Return the page's visible lines, excluding those marked up as boilerplate."""
    parser = _TextExtractor()
    parser.feed(_PARSER_UNSAFE_MARKUP.sub(r"\1\2\3", html))
    parser.close()
    parser.end_line()
    wrapper_id = _find_page_wrapper(parser.lines)
    lines = []
    gap = 0
    for line in parser.lines:
        gap += line.gap
        if line.place.furniture in (None, wrapper_id):
            lines.append(replace(line, gap=gap))
            gap = 0
    return lines


def _find_page_wrapper(lines: list[Line]) -> int | None:
    """Return the id of any boilerplate element that wraps the title and most other text, such as a page-wide form."""
    lengths = Counter()
    for line in lines:
        lengths[line.place.furniture] += 0 if line.place.in_title else line.length
    candidate_ids = (line.place.furniture for line in lines if line.place.in_title)
    return next(
        (
            element_id
            for element_id in candidate_ids
            if 2 * lengths[element_id] > lengths.total()
        ),
        None,
    )


class _TextExtractor(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open: list[tuple[str, DomContext, int]] = [("", DomContext(), 0)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._place: DomContext | None = None
        self._length = self._gap = self._n_elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS and not any(
            self._open_tags[name] for name in ("noscript", "template", "button", "svg")
        ):
            self.handle_endtag("p")
            self.end_line()
        if tag not in _VOID_TAGS:
            parent = self._open[-1][1]
            self._add_gap(tag, parent, 1)
            self._n_elements += 1
            self._open.append(
                (tag, self._inside(parent, tag, dict(attrs)), len(self.lines))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, _, start_line = self._open.pop()
            self._open_tags[closed_tag] -= 1
            parent = self._open[-1][1]
            if closed_tag in _BLOCK_TAGS and not parent.unseen:
                self.end_line()
                self._add_gap(
                    closed_tag, parent, 1 if len(self.lines) - start_line < 2 else 2
                )

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unseen:
            return
        self._parts.append(data)
        if length := len("".join(data.split())):
            self._place = self._place or context
            self._length += length if context.in_title or not context.in_link else 0

    def end_line(self) -> None:
        if self._place:
            self.lines.append(
                Line(
                    " ".join("".join(self._parts).split()),
                    self._length,
                    self._gap,
                    self._place,
                )
            )
            self._place, self._length, self._gap = None, 0, 0
        self._parts = []

    def _add_gap(self, tag: str, parent: DomContext, blank_lines: int) -> None:
        if tag in _CONTAINER_TAGS and not parent.in_article and not parent.unseen:
            self._gap += WIDE_GAP if tag in _LANDMARK_TAGS else blank_lines

    def _inside(
        self, parent: DomContext, tag: str, attrs: dict[str, str | None]
    ) -> DomContext:
        names = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role")
        ).split()
        words = {
            word.lower()
            for name in names
            if not _STATE_CLASS.match(name)
            for word in _NAME_WORD.findall(name)
        }
        boilerplate_markers = (words & _BOILERPLATE_KEYWORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        if parent.in_article:
            boilerplate_markers.discard("header")
        is_boilerplate = bool(boilerplate_markers) and tag not in (
            "html",
            "body",
            "main",
            "h1",
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_INVISIBLE_STYLE.search(attrs.get("style") or ""))
        )
        extends_path = tag in _CONTAINER_TAGS and not parent.in_article
        return DomContext(
            path=(
                hash((parent.path, tag, frozenset(words)))
                if extends_path
                else parent.path
            ),
            furniture=(
                self._n_elements
                if is_boilerplate
                else None if tag == "main" else parent.furniture
            ),
            in_article=parent.in_article or tag == "article",
            in_title=parent.in_title or tag == "h1",
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            unseen=parent.unseen
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS),
        )
