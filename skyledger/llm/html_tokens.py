"""Tokenize HTML into a flat sequence of tags and text nodes, tolerating malformed markup."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

# How strongly semantic markup identifies a token as main content, from weakest to strongest.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
# Token kinds for text; every other kind is a tag name.
WORDS, LINK_WORDS = "#words", "#link"

# Standard HTML element names, grouped by layout and parsing behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b button cite code del em font i img input ins label link mark meta option q s script "
    "select small span strong style sub sup time title u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate, which is never main text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords after these qualifiers describe a layout or topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
# Suffixes that mark a class as a content setting, e.g. "comments-open" or "sidebar-layout".
_STATE_WORDS = frozenset("closed enabled free layout open".split())

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in _RAW_TEXT_TAGS
}


class Token(NamedTuple):
    """A tag, or the text between two tags with its character references decoded."""

    kind: str
    text: str
    position: int
    marking: int
    is_furniture: bool


class _Element(NamedTuple):
    """An open element and its inherited state.

    ``block`` is the nearest block element's tag name; ``furniture`` is the boilerplate type, if any.
    """

    name: str
    block: str
    marking: int
    furniture: str | None
    in_link: bool


def tokenize(page: str) -> list[Token]:
    """Return tag and text tokens in document order, dropping comments and script/style content."""
    tokens = []
    elements = _OpenElementStack()
    position = 0
    while position < len(page):
        markup = _MARKUP.search(page, position)
        start = markup.start() if markup else len(page)
        if start > position:
            _, _, marking, boilerplate_type, in_link = elements.stack[-1]
            text = html.unescape(page[position:start])
            kind = LINK_WORDS if in_link else WORDS
            tokens.append(
                Token(kind, text, position, marking, boilerplate_type is not None)
            )
        if not markup:
            break
        position = markup.end()
        slash, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        parent = elements.close(name) if slash else elements.open(name, attributes)
        if name in _RAW_TEXT_END and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).start()
        kind = name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"
        tokens.append(
            Token(kind, "", start, parent.marking, parent.furniture is not None)
        )
        if (element := elements.stack[-1]).marking > parent.marking:
            # Emit a placeholder so an empty article still marks the rest of the page as non-content.
            tokens.append(
                Token(
                    WORDS, " ", position, element.marking, element.furniture is not None
                )
            )
    return tokens


class _OpenElementStack:
    """The stack of currently open elements. ``open`` and ``close`` both return the tag's parent."""

    def __init__(self) -> None:
        self.stack = [_Element("", "", UNMARKED, None, False)]
        self._depths: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> _Element:
        is_block = name in BLOCK_TAGS
        if is_block and name != "br":
            while self.stack[-1].block in _IMPLIED_END_TAGS.get(name, ("p",)):
                self.close(self.stack[-1].block)
        parent = self.stack[-1]
        if (
            name in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return parent

        marking, boilerplate_type = _classify_start_tag(name, attributes)
        if parent.furniture and not _overrides_boilerplate(name, marking, parent):
            # Boilerplate nested in a header keeps its own type so its headings stay excluded.
            boilerplate_type = (
                parent.furniture == "header" and boilerplate_type
            ) or parent.furniture
        block = name if is_block else parent.block
        in_link = name == "a" or (parent.in_link and name != "p")
        self.stack.append(
            _Element(
                name, block, max(marking, parent.marking), boilerplate_type, in_link
            )
        )
        self._depths[name] += 1
        return parent

    def close(self, name: str) -> _Element:
        while self._depths[name]:
            closed_name = self.stack.pop().name
            self._depths[closed_name] -= 1
            if closed_name == name:
                break
        return self.stack[-1]


def _overrides_boilerplate(name: str, marking: int, parent: _Element) -> bool:
    """Return whether an element is content despite being nested in boilerplate.

    This applies to an article's own headline, and to content inside a page-wide form or an
    unclosed menu or header.
    """
    if name in _HEADINGS:
        return parent.furniture == "header" and parent.marking != UNMARKED
    is_wrapper = parent.furniture in ("form", "header", "nav")
    return marking == IN_MAIN or (marking == IN_ARTICLE and is_wrapper)


@lru_cache(maxsize=1024)
def _classify_start_tag(name: str, attributes: str) -> tuple[int, str | None]:
    """Return a start tag's content marking and its boilerplate type, if any."""
    parsed_attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    role = parsed_attrs.get("role", "").lower()
    if name in ("html", "body"):
        return UNMARKED, None
    if "main" in (name, role):
        return IN_MAIN, None
    is_hidden = "hidden" in parsed_attrs or parsed_attrs.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE.search(parsed_attrs.get("style", "")):
        return UNMARKED, "hidden"
    if name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return UNMARKED, name
    if keyword := _find_boilerplate_keyword(name, parsed_attrs):
        return UNMARKED, keyword
    is_article = (
        "article" in (name, role) or parsed_attrs.get("itemprop") == "articleBody"
    )
    return (IN_ARTICLE if is_article else UNMARKED), None


def _find_boilerplate_keyword(name: str, attributes: dict[str, str]) -> str | None:
    """Return the first boilerplate keyword in an element's classes or id, if any."""
    identifiers = attributes.get("class", "").split()
    # Skip heading ids, which are usually generated from the heading text.
    if name not in _HEADINGS:
        identifiers.append(attributes.get("id", ""))
    for identifier in identifiers:
        words = [word.lower() for word in _NAME_PART.findall(identifier)]
        if _STATE_WORDS.isdisjoint(words[-1:]):
            for word in takewhile(lambda word: word not in _QUALIFIER_WORDS, words):
                if word in _BOILERPLATE_KEYWORDS and not (
                    word == "header" and name in _HEADINGS
                ):
                    return word
    return None
