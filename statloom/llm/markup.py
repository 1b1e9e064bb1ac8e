"""Parse HTML into block elements, text blocks and a token sequence. Accepts any string, including malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction. Unlisted tags are treated as block elements.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr param track".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open `p` or `head`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `token` hashes its start tag and path from the root, and `token + 1` represents its end tag.

    `furniture` is true for boilerplate elements.
    """

    name: str
    token: int
    parent: Element | None
    furniture: bool
    in_article: bool


@dataclass(slots=True)
class TextBlock:
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. `blocks` is keyed by index in `tokens`, and `elements` lists parents before their children."""

    tokens: list[int] = field(default_factory=list)
    blocks: dict[int, TextBlock] = field(default_factory=dict)
    elements: list[Element] = field(
        default_factory=lambda: [Element("", 0, None, False, False)]
    )


def _hash_token(parent: int, content: str) -> int:
    return xxh3_64_intdigest(content.encode(errors="replace"), parent) >> 2 << 1


@lru_cache(maxsize=1 << 12)
def _classify_element(parent: int, name: str, attributes: str) -> tuple[int, bool]:
    """Return an element's token and whether its attributes mark it as hidden or boilerplate.

    The token ignores digits in the class, id and role attributes.
    """
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = (
        []
        if name in ("html", "body", "main")
        else re.findall(r"[a-z]+", _LAYOUT_MODIFIER.sub("", labels))
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _hash_token(
        parent, " ".join(["<", name, *words])
    ), is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(words)


def parse_page(html: str | None) -> Page:
    """Parse HTML into a `Page`, decoding character references, collapsing whitespace and dropping empty text blocks."""
    page, parts = Page(), _MARKUP.split(html or "")
    tokens = page.tokens
    stack = page.elements[:]
    open_tag_counts = Counter()
    text_buffer, link_chars, in_link = [parts[0].lstrip("\ufeff")], 0, False

    def flush_text_block() -> None:
        if text := " ".join("".join(map(unescape, text_buffer)).split()):
            page.blocks[len(tokens)] = TextBlock(
                text, min(link_chars, len(text)), stack[-1]
            )
            tokens.append(_hash_token(stack[-1].token, text))
        text_buffer.clear()

    def close_element() -> str:
        element = stack.pop()
        open_tag_counts[element.name] -= 1
        tokens.append(element.token + 1)
        return element.name

    for tag, attributes, trailing_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag:
            is_end_tag = tag[0] == "/"
            name = tag.lstrip("/").lower()
            if name == "a":
                in_link = not is_end_tag
            elif name not in INLINE_TAGS:
                if text_buffer:
                    flush_text_block()
                    link_chars, in_link = 0, False
                if is_end_tag:
                    while open_tag_counts[name] and close_element() != name:
                        pass
                elif name not in VOID_TAGS and not attributes.endswith("/"):
                    while stack[-1].name in ("p", "head") or stack[
                        -1
                    ].name in IMPLIED_END_TAGS.get(name, ()):
                        close_element()
                    stack.append(_create_element(stack[-1], name, attributes))
                    page.elements.append(stack[-1])
                    open_tag_counts[name] += 1
                    tokens.append(stack[-1].token)
        if trailing_text:
            text_buffer.append(trailing_text)
            link_chars += in_link * len(trailing_text)
    flush_text_block()
    while len(stack) > 1:
        close_element()
    return page


def _create_element(parent: Element, name: str, attributes: str) -> Element:
    """Create a child element. It inherits the boilerplate flag unless it is `main` or an article `header` heading."""
    token, has_boilerplate_attrs = _classify_element(parent.token, name, attributes)
    is_headline = name in HEADING_TAGS and parent.name == "header" and parent.in_article
    inherits_boilerplate = (
        parent.parent.furniture if is_headline else parent.furniture and name != "main"
    )
    is_boilerplate = (
        has_boilerplate_attrs or inherits_boilerplate or name in BOILERPLATE_TAGS
    )
    return Element(
        name, token, parent, is_boilerplate, parent.in_article or name == "article"
    )
