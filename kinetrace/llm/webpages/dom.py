"""Parse an HTML page into a tree of block elements and text blocks, with browser-style recovery from malformed markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Running-text blocks. Their count varies between pages, so siblings with the same signature share a node ID.
FLOW_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd tr pre blockquote caption figcaption summary".split()
)

_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup legend main "
    "menu nav ol section table tbody td tfoot th thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role")

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)

# Matches non-rendered content, or a tag, capturing its closing slash, name and attributes.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)
         |!--.*?(?:-->|\Z)
         |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Element:
    """A block-level element. Elements with the same DOM path across a site's pages share a ``node`` ID."""

    __slots__ = (
        "depth",
        "is_article",
        "is_furniture",
        "node",
        "parent",
        "siblings",
        "tag",
    )

    def __init__(
        self,
        parent: "Element | None",
        tag: str,
        name: str,
        is_article=False,
        is_boilerplate=False,
    ):
        self.parent = parent
        self.tag = tag
        self.is_article = is_article
        self.is_furniture = is_boilerplate
        self.depth = parent.depth + 1 if parent else 0
        self.siblings = {}
        if parent and tag not in FLOW_TAGS:
            parent.siblings[name] = parent.siblings.get(name, 0) + 1
            name = f"{name}[{parent.siblings[name]}]"
        self.node = (
            xxhash.xxh3_64_intdigest(name.encode(), parent.node if parent else 0) >> 1
        )


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its count of link text characters."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page with ``elements`` and ``blocks`` in document order. The first element is the site root."""

    def __init__(self, site: str, markup: str):
        self.elements = [Element(None, "", site)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = None
        self._muted_depth = 0
        self._muted_at = 0
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            _, closing_slash, tag, raw_attributes = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            self._texts.append(html.unescape(text))
            self._link_chars += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in FLOW_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            self.elements.append(_build_element(self._open[-1], tag, raw_attributes))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._in_link = True
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif tag not in _VOID_TAGS and not raw_attributes.endswith("/"):
            # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
            attributes_to_check = (
                ("role",) if self._open_tags["pre"] else _NAMING_ATTRIBUTES
            )
            if tag in _CONTROL_TAGS or (
                raw_attributes
                and _is_boilerplate(
                    _parse_attributes(raw_attributes), attributes_to_check
                )
            ):
                self._muted_by, self._muted_depth, self._muted_at = (
                    tag,
                    1,
                    len(self._open),
                )

    def _end_tag(self, tag: str) -> None:
        if tag in FLOW_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif self._muted_depth and tag == self._muted_by:
            self._muted_depth -= 1

    def _close(self) -> str:
        """Close the innermost block element and any unclosed inline elements inside it, and return its tag."""
        if len(self._open) <= self._muted_at:
            self._muted_depth = 0
        tag, self._in_link = self._open.pop().tag, False
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }


def _is_boilerplate(
    attributes: dict[str, str], attributes_to_check: tuple[str, ...]
) -> bool:
    """Return whether an element is hidden or has a boilerplate keyword in any of ``attributes_to_check``."""
    names = " ".join(attributes.get(name, "") for name in attributes_to_check).split()
    candidate_names = (
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    return (
        any(
            word in _BOILERPLATE_WORDS
            for name in candidate_names
            for word in re.split("[^a-z]+", name)
        )
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def _build_element(parent: Element, tag: str, raw_attributes: str) -> Element:
    is_article = tag in ("article", "main")
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS
    if not raw_attributes:
        return Element(parent, tag, tag, is_article, is_boilerplate_tag)
    attributes = _parse_attributes(raw_attributes)
    # Strip digits, which are usually page-specific rather than part of the site template.
    signature = re.sub(
        r"\d+",
        "",
        ".".join(
            [
                tag,
                attributes.get("id", ""),
                *sorted(attributes.get("class", "").split()),
            ]
        ),
    )
    is_article = is_article or attributes.get("role") in ("article", "main")
    # Ignore a heading's id, which is an anchor slug derived from its text, such as "related-work".
    attributes_to_check = (
        ("class", "role") if tag in _HEADING_TAGS else _NAMING_ATTRIBUTES
    )
    return Element(
        parent,
        tag,
        signature,
        is_article,
        is_boilerplate_tag or _is_boilerplate(attributes, attributes_to_check),
    )
