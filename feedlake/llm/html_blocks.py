"""Parse a web page into a sequence of leaf text blocks and compute features for each block."""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords that identify page sections in tag names, classes, ids and roles.
_ROLE_KEYWORDS = {
    "content": "article articlebody content entry main post story text prose",
    "header": "header masthead topbar",
    "navigation": """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination
        pager toc skip toolbar""",
    "footer": "footer foot contentinfo copyright legal colophon disclaimer",
    "sidebar": """aside sidebar side rail complementary widget related recommended popular trending
        share sharing social tags""",
    "notice": "notice cookie cookies consent gdpr alert banner modal popup dialog overlay paywall",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion",
}
_ROLES_BY_KEYWORD = {
    word: role for role, keywords in _ROLE_KEYWORDS.items() for word in keywords.split()
}
# Class name prefixes that describe state or neighbouring elements, not a role, e.g. "has-sidebar".
_MODIFIERS = frozenset("has with without no is tag category".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LOOKBACK = 32


@dataclass(eq=False, slots=True)
class _Element:
    """An open HTML element and the state inherited from its ancestors."""

    tag: str
    boxes: tuple[int, ...] = (0, 0, 0, 0)
    """Parser-assigned ids of the nearest enclosing block elements, innermost first."""
    path: tuple[str, str] = ("", "")
    """Tags of the two nearest enclosing block elements."""
    tags: frozenset[str] = frozenset()
    roles: Mapping[str, int] = field(default_factory=dict)
    """Maps each role to the id of the nearest enclosing element with that role."""
    hidden: bool = False
    link: bool = False


@dataclass(eq=False, slots=True)
class Block:
    """A contiguous run of text between block element boundaries."""

    text: str
    element: _Element
    link_share: float
    roles: tuple[str, ...] = ()
    """Roles of the enclosing page sections, outermost first."""
    features: list[str] = field(default_factory=list)
    step: int = 0
    """Transition type, by DOM distance from the previous block: 0 sibling, 1 nearby, 2 distant."""

    @property
    def is_unmarked(self) -> bool:
        """Whether the block has no boilerplate role."""
        return set(self.roles) <= {"content", "header"}


NUM_TRANSITION_TYPES = 3


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and closes elements left open by malformed markup."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._count = 0
        self._pieces: list[str] = []
        self._link_chars, self._longest, self._owner = 0, 0, self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
            if not self._open[-1].hidden:
                self.end_block()
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].path[0] in _HEADING_TAGS:
            tag = self._open[-1].path[0]
        if not self._open_tags[tag]:
            return
        if (
            tag not in _BLOCK_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._reaches({tag}, _BLOCK_TAGS)
        ):
            return
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not self._open[-1].hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(data)
            length = len(data.strip())
            self._link_chars += length * element.link
            if length > self._longest:
                self._longest, self._owner = length, element

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._longest:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._owner, min(self._link_chars / len(text), 1.0))
            )
        self._pieces, self._link_chars, self._longest = [], 0, 0

    def _reaches(
        self, target_tags: set[str], boundary_tags: frozenset[str] | set[str]
    ) -> str | None:
        """Return the nearest open tag in ``target_tags``, stopping at any of ``boundary_tags``."""
        for element in self._open[: -_MAX_LOOKBACK - 1 : -1]:
            if element.tag in target_tags:
                return element.tag
            if element.tag in boundary_tags:
                break
        return None

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"] and self._reaches({"p"}, _NON_TEXT_TAGS):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS and (
            tag_to_close := self._reaches(*_IMPLIED_END_TAGS[tag])
        ):
            self.handle_endtag(tag_to_close)

    def _child(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        block_ids = parent.boxes
        path = parent.path
        tags = parent.tags
        self._count += 1
        if tag in _BLOCK_TAGS:
            block_ids = (self._count, *block_ids[:-1])
            path = (tag, path[0])
            tags = tags | {tag}
        role = None if tag in ("html", "body") else _infer_role(tag, attrs)
        roles = {**parent.roles, role: self._count} if role else parent.roles
        is_hidden = parent.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attrs)
        in_link = parent.link or (tag == "a" and "href" in attrs)
        return _Element(tag, block_ids, path, tags, roles, is_hidden, in_link)


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )


def _infer_role(tag: str, attrs: dict[str, str | None]) -> str | None:
    """Infer a role from the tag and attributes. Content ranks last: "comment-text" is a comment."""
    candidates = [_ROLES_BY_KEYWORD[tag]] if tag in _ROLES_BY_KEYWORD else []
    for attribute in ("role", "id", "class", "itemprop") if attrs else ():
        for name in (attrs.get(attribute) or "").split():
            for word in map(str.lower, _NAME_WORD_PATTERN.findall(name)):
                if word in _MODIFIERS:
                    break
                if word in _ROLES_BY_KEYWORD:
                    candidates.append(_ROLES_BY_KEYWORD[word])
    return min(candidates, key=lambda role: role == "content", default=None)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # No tag can end after the last ">", but the parser would rescan the tail for every "<" in it.
    head, separator, tail = html.rpartition(">")
    parser.feed(
        head
        + separator
        + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0].replace("<", "&lt;")
    )
    if not parser.rawdata.startswith("<!--"):
        parser.close()
    parser.end_block()
    _assign_roles(parser.blocks)
    _assign_features(parser.blocks)
    return parser.blocks


def _assign_roles(blocks: list[Block]) -> None:
    """Set each block's roles, excluding those inherited from page-level wrappers.

    Some sites wrap the whole page in a form or a "content-sidebar" container. An element is
    treated as a wrapper if it encloses a content section with an ``<h1>``.
    """
    h1_roles = (
        block.element.roles for block in blocks if block.element.path[0] == "h1"
    )
    headline_roles = next(
        (
            roles
            for roles in h1_roles
            if max(roles, key=roles.get, default="") == "content"
        ),
        {},
    )
    wrappers = {
        (role, element_id)
        for role, element_id in headline_roles.items()
        if role != "content"
    }
    for block in blocks:
        roles = dict(block.element.roles.items() - wrappers)
        block.roles = tuple(sorted(roles, key=roles.get))


def _assign_features(blocks: list[Block]) -> None:
    """Set each block's structural, text and position features, and its transition type."""
    unmarked_blocks = [block for block in blocks if block.is_unmarked]
    text_scores = Counter()
    headline_index = None
    for index, block in enumerate(blocks):
        weight = 50 if block.is_unmarked else 10 if block.roles[-1] == "content" else 1
        text_scores[block.element.boxes[1]] += (
            weight * len(block.text) * (1 - block.link_share)
        )
        if (
            headline_index is None
            and block.is_unmarked
            and block.element.path[0] == "h1"
        ):
            headline_index = None if block.roles == ("header",) else index
    densest_id = max(text_scores, key=text_scores.get, default=None)
    has_content = any("content" in block.roles for block in unmarked_blocks)
    has_article = any("article" in block.element.tags for block in unmarked_blocks)
    prev_element = None
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        length_bucket = min((len(text) // 8).bit_length(), 7)
        link_bucket = 0 if not block.link_share else 1 + int(3.3 * block.link_share)
        depth = (
            element.boxes.index(densest_id)
            if densest_id in element.boxes
            else "outside"
        )
        in_content = "content" in block.roles
        headline_side = (
            "none"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        block.features = [
            "bias",
            f"tag={element.path[0]}",
            f"path={element.path}",
            *(f"in={tag}" for tag in element.tags if tag != "form"),
            *(f"role={role}" for role in block.roles),
            f"nearest={block.roles[-1:]},{in_content}",
            f"unmarked={block.is_unmarked},{bool(unmarked_blocks)}",
            f"content={in_content},{has_content}",
            f"article={'article' in element.tags},{has_article}",
            f"densest={depth}",
            f"headline={headline_side}",
            f"length={length_bucket}",
            f"links={link_bucket}",
            f"links={link_bucket},{length_bucket > 3}",
            f"sentence={text[-1] in '.!?。…'}",
            f"legal={'©' in text}",
            f"place={5 * index // len(blocks)}",
        ]
        if prev_element is None or element.roles != prev_element.roles:
            block.step = 2
        elif element.boxes[1] != prev_element.boxes[1]:
            block.step = (
                1 if set(element.boxes[:3]) & set(prev_element.boxes[:3]) else 2
            )
        prev_element = element
