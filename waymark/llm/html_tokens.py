"""Tokenize HTML into a flat list of tags and text runs, tracking their enclosing element scopes.

The tokenizer does not score content or reject malformed markup. A closing tag closes the nearest open
element with the same name, and is ignored if there is none.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Token kinds: two for text, followed by the tag categories.
WORDS, LINK_WORDS = "words", "link words"
INLINE = "inline"
LINK = "link"
PROSE = "prose"
LIST = "list"
BOX = "box"
# A box or table cell that contains other blocks. Content rarely spans multiple containers.
CONTAINER = "container"
KINDS = (WORDS, LINK_WORDS, INLINE, LINK, PROSE, LIST, BOX, CONTAINER)

# Token kind for each HTML element. Unlisted elements default to BOX.
TAG_KINDS = {
    "a": LINK,
    **dict.fromkeys(
        """abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
        rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split(),
        INLINE,
    ),
    **dict.fromkeys(
        "blockquote br figcaption figure h1 h2 h3 h4 h5 h6 hr p pre".split(), PROSE
    ),
    **dict.fromkeys(
        "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split(), LIST
    ),
}
METADATA_TAGS = {"base", "head", "link", "meta"}
VOID_TAGS = set("area br col embed hr img input param source track wbr".split())
SELF_ENDING_TAGS = set("a dd dt li option p td th tr".split())
HEADINGS = {f"h{level}" for level in range(1, 7)}
# Generic and landmark elements, whose tag names are not used as cues.
PLAIN_BOXES = {"article", "center", "div", "main", "section"}
# A class such as "has-sidebar" describes the surrounding layout rather than the element itself.
LAYOUT_NAMES = {"has", "no", "with", "without", "tag", "category"}
# If an element has one of these classes, its other classes are also treated as layout and ignored.
FRAME_CLASSES = {
    "article",
    "content",
    "entry",
    "hentry",
    "page",
    "post",
    "site",
    "story",
    "wrapper",
}

# Every alternative can terminate at the end of input, so malformed markup is matched in linear time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Token(NamedTuple):
    """A tag or a run of decoded ``text``, with its source offset (``at``) and word count (``words``)."""

    at: int
    kind: str
    scope: int
    text: str
    words: int


class ElementScope(NamedTuple):
    """An element's content ``cues`` and the ID of its parent scope. Scope 0 is the page root."""

    parent: int
    cues: frozenset[str]


class Landmark(NamedTuple):
    """An ``article``, ``main`` or ``h1`` element, with its scope ID and inner token range."""

    name: str
    scope: int
    first: int
    last: int


class Page(NamedTuple):
    """A tokenized page: its tokens and scopes in document order, and its landmarks."""

    tokens: list[Token]
    scopes: list[ElementScope]
    landmarks: list[Landmark]


class _Element(NamedTuple):
    name: str
    scope: int = 0
    in_link: bool = False
    in_landmark: bool = False
    landmark: str | None = None
    token_no: int = 0


def tokenize_html(source: str) -> Page:
    """Tokenize a page, skipping comments, scripts, styles and other non-rendered text."""
    tokens, scopes, landmarks = page = Page([], [ElementScope(0, frozenset())], [])
    stack, open_tag_counts = [_Element("")], Counter()
    position = last_block_index = 0

    def add_text(end: int) -> None:
        text = html.unescape(source[position:end])
        parent = stack[-1]
        tokens.append(
            Token(
                position,
                LINK_WORDS if parent.in_link else WORDS,
                parent.scope,
                text,
                len(text.split()),
            )
        )

    def close_element() -> _Element:
        element = stack.pop()
        open_tag_counts[element.name] -= 1
        if element.landmark:
            landmarks.append(
                Landmark(
                    element.landmark, element.scope, element.token_no + 1, len(tokens)
                )
            )
        is_box = element.name == "td" or element.name not in TAG_KINDS
        if is_box and (last_block_index > element.token_no or element.landmark):
            tokens[element.token_no] = tokens[element.token_no]._replace(kind=CONTAINER)
        return element

    def open_element(name: str, attributes: str) -> _Element:
        parent = stack[-1]
        cues, landmark, is_link = _classify_element(
            name, attributes, parent.in_landmark
        )
        if cues:
            scopes.append(ElementScope(parent.scope, cues))
        scope_id = len(scopes) - 1 if cues else parent.scope
        in_landmark = parent.in_landmark or bool(landmark)
        stack.append(
            _Element(
                name,
                scope_id,
                is_link or parent.in_link,
                in_landmark,
                landmark,
                len(tokens),
            )
        )
        open_tag_counts[name] += 1
        return stack[-1]

    for match in _MARKUP.finditer(source):
        if match.start() > position:
            add_text(match.start())
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        name = (name or "").lower()
        if not name or name in METADATA_TAGS:
            continue
        kind = TAG_KINDS.get(name, BOX)
        element = stack[-1]
        if closing_slash:
            while open_tag_counts[name] and (element := close_element()).name != name:
                pass
            kind = tokens[element.token_no].kind if element.name == name else kind
        elif name not in VOID_TAGS and not (kind == BOX and attributes.endswith("/")):
            if _is_implicitly_closed(element.name, name, kind):
                close_element()
            element = open_element(name, attributes)
            last_block_index = (
                last_block_index if kind in (INLINE, LINK) else len(tokens)
            )
        tokens.append(
            Token(
                match.start(),
                kind,
                element.scope,
                "" if kind in (INLINE, LINK) else " ",
                0,
            )
        )

    if position < len(source):
        add_text(len(source))
    while len(stack) > 1:
        close_element()
    return page


def _is_implicitly_closed(open_tag: str, name: str, kind: str) -> bool:
    """Return whether opening ``name`` implicitly closes ``open_tag``, whose closing tag is optional."""
    return (
        open_tag == name
        and name in SELF_ENDING_TAGS
        or open_tag == "p"
        and kind not in (INLINE, LINK)
    )


@lru_cache(maxsize=256)
def _classify_element(
    name: str, attributes: str, in_landmark: bool
) -> tuple[frozenset[str], str | None, bool]:
    """Return an element's cues, its landmark type, and whether it is a link.

    A cue is either ``<name>`` for the tag itself or a word from its class, id or role. Heading and
    section ids may describe a topic, so their words are prefixed with ``#`` to distinguish them.
    """
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    landmark = (
        "main"
        if attrs.get("role") == "main"
        else name if name in ("article", "main", "h1") else None
    )
    if landmark == "main" or name in ("html", "body"):
        return frozenset(), landmark, False
    cues = set() if name in TAG_KINDS or name in PLAIN_BOXES else {f"<{name}>"}
    for key in ("class", "id", "role"):
        identifiers = attrs.get(key, "").split()
        prefix = "#" if key == "id" and (name == "section" or name in HEADINGS) else ""
        for identifier in FRAME_CLASSES.intersection(identifiers) or identifiers:
            parts = {part.lower() for part in _NAME_WORD.findall(identifier)}
            cues.update(
                () if parts & LAYOUT_NAMES else (prefix + part for part in parts)
            )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        cues.add("<hidden>")
    # A header inside an article contains its title; any other header is site boilerplate.
    return (
        frozenset(cues - {"<header>", "header"} if in_landmark else cues),
        landmark,
        name == "a" and "href" in attrs,
    )
