"""Tokenize HTML into a flat list of block elements and the text blocks they contain.

A token's role is a hash of its path from the root, so the same tag or phrase under two different paths produces two
distinct tokens. Malformed markup never raises: unclosed elements are closed with their parent, and unmatched end tags
are ignored.
"""

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags for body text, layout containers, grouping and line breaks.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption address summary th tr".split()
)
CONTAINER_TAGS = frozenset("main article section div td center".split())
GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot figure details fieldset hgroup".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Tags, ARIA roles and class name keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg template object".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb
    breadcrumbs pagination header masthead footer contentinfo sidebar complementary related share social comment
    comments reply cookie cookies consent notice alert popup modal dialog newsletter subscribe search""".split()
)
# Prefixes of modifier classes (e.g. "has-sidebar"), which describe the page rather than identify a component.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Token:
    """An element or a ``text`` block. ``parent`` is the index of the enclosing element, which precedes its children."""

    role: int
    parent: int
    tag: str = ""
    text: str = ""
    link_chars: int = 0
    is_furniture: bool = False


def tokenize(html: str) -> list[Token]:
    """Return a root token followed by the page's tokens in document order, skipping scripts, styles and comments."""
    tokenizer = _HtmlTokenizer()
    parts = _MARKUP.split(html)
    tokenizer.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and closing_slash:
            tokenizer.close(tag.lower())
        elif tag:
            tokenizer.open(tag.lower(), attributes)
        if text:
            tokenizer.add_text(text)
    tokenizer.end_block()
    return tokenizer.tokens


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.tokens = [Token(role=0, parent=0, tag="html")]
        self._open = [0]
        self._open_counts = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text)) if "&" in text else text
        )
        self._link_chars += self._in_link and len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self.tokens[self._open[-1]].tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if not (tag == "svg" and attributes.endswith("/")):
                label, is_boilerplate = _classify_element(tag, attributes)
                self.tokens.append(
                    Token(
                        self._role(label),
                        self._open[-1],
                        tag,
                        is_furniture=is_boilerplate,
                    )
                )
                self._open.append(len(self.tokens) - 1)
                self._open_counts[tag] += 1
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open_counts[tag] and self._pop() != tag:
                pass
        self._in_link &= tag != "a" and tag not in BLOCK_TAGS

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.tokens.append(
                    Token(
                        self._role(text),
                        self._open[-1],
                        text=text,
                        link_chars=self._link_chars,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _role(self, label: str) -> int:
        return xxh3_64_intdigest(label, self.tokens[self._open[-1]].role) >> 1

    def _pop(self) -> str:
        tag = self.tokens[self._open.pop()].tag
        self._open_counts[tag] -= 1
        return tag


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and boilerplate flag. Digits in attributes vary across pages and are stripped."""
    attrs = {
        name.lower(): "".join(value).lower()
        for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = re.sub(
        r"\d+", "", " ".join(attrs.get(name, "") for name in ("class", "role"))
    ).split()
    if (
        tag not in TEXT_TAGS
    ):  # Heading and paragraph ids are usually slugs generated from their text.
        names += re.sub(r"\d+", "", attrs.get("id", "")).split()
    name_parts = [
        re.split("[-_]+", name)
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
    ]
    has_keyword = any(
        parts[0] in BOILERPLATE_KEYWORDS or parts[-1] in BOILERPLATE_KEYWORDS
        for parts in name_parts
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return (
        f"\n{tag} {' '.join(names)}",
        tag in BOILERPLATE_TAGS or has_keyword or is_hidden,
    )
