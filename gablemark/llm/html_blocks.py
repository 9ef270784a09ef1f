"""Parse an HTML page into a flat list of text blocks and compute their classifier features."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate, batched, count, takewhile

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "heading_rank",
    "zone",
    "placement",
    "remoteness",
)

# Inline elements. Every other tag ends a block.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
# Void elements. Includes svg, for any that _MARKUP_PATTERN does not skip entirely.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source svg track wbr".split()
)
# Paragraph-level elements, which are not candidates for the main content container.
_TEXT_BLOCK_TAGS = set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_HEADING_RANKS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer header label menu nav".split())
_ADVERT_WORDS = set(
    "ad ads adsense advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header legal login masthead menu meta modal nav navbar navigation newsletter notice pager "
    "pagination popup recommended related replies reply respond search share sharing side "
    "sidebar signup social subscribe teaser toolbar topbar widget".split()
)
# Keywords that indicate an article or the main content column.
_ARTICLE_WORDS = set("article entry post story".split())
_MAIN_WORDS = set("content main".split())
# Keywords indicating that a class describes a state or topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = set("category has is layout no tag template with without".split())

# Headings that start a comments section.
_COMMENTS_HEADING = re.compile(
    r"[\d ]*(?:(?:reader )?comments|leave a (?:comment|reply)|kommentare|commentaires|comentarios)"
    r"[\d ():]*",
    re.IGNORECASE,
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|noscript|textarea|select|template|iframe|object|svg(?![^<>]*/>))
        (?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*+")
_MENU_LINK_DENSITY = 0.5


class Zone(IntEnum):
    """Page region of a block, inferred from its enclosing markup. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    FORM = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Placement(IntEnum):
    """Position of a block relative to the main container, the element with the most body text.

    ``IN_A_TWIN`` means in a matching sibling: an element with the same parent, tag and classes,
    such as another section of the same article. Boilerplate is always ``OUTSIDE``.
    """

    OUTSIDE = 0
    IN_A_TWIN = 1
    UNDIVIDED_PAGE = 2
    INSIDE = 3


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_density: float
    heading_rank: int
    zone: Zone
    kind_of_holder: tuple
    placement: Placement = Placement.OUTSIDE


@dataclass(slots=True)
class _Element:
    tag: str
    zone: Zone
    first_block: int
    kind: tuple = ()
    serial: int = 0
    parent: _Element | None = None
    # Number of elements marked as boilerplate among this element and its ancestors.
    n_marks: int = 0
    is_article: bool = False
    headline_words: int = 0
    comments_began: bool = False
    words: float = 0
    words_further_in: float = 0
    # Portion of words_further_in that comes from child elements wrapping a single block.
    boxed_words: float = 0

    @property
    def zone_from_here(self) -> Zone:
        return Zone.FURNITURE if self.comments_began else self.zone

    @property
    def fullness(self) -> float:
        """Content score: the body word count, boosted by a headline or main-content markup."""
        score = self.words + self.words_further_in / 2
        if self.headline_words:
            score += 2 * max(self.words + self.boxed_words - self.headline_words, 0)
        return score * 2 ** (self.zone - Zone.UNMARKED)


def extract_blocks(page: str | None) -> list[Block]:
    """Return the visible text blocks of a page in document order. Tolerates malformed HTML.

    A page's only article may look like boilerplate, e.g. inside ``<div class="sidebar-right">`` or
    an unclosed menu. The page is then reparsed, ignoring the boilerplate hints on those wrappers.
    """
    parser = _BlockParser()
    blocks = parser.read(page or "")
    mislabelled_ids = parser.misnamed_wrappers()
    return _BlockParser(mislabelled_ids).read(page) if mislabelled_ids else blocks


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute ``FEATURES`` for each block, padding both ends of the page with an empty block.

    ``remoteness`` is the number of zones a block ranks below the main container, plus one if it
    is outside that container.
    """
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    best_zone = max(
        (block.zone for block in blocks if block.placement), default=Zone.UNMARKED
    )
    features = []
    for block, prev_stats, curr_stats, next_stats in zip(
        blocks, stats, stats[1:], stats[2:]
    ):
        remoteness = max(best_zone - block.zone, 0) + (
            block.placement == Placement.OUTSIDE
        )
        markup_features = block.heading_rank, block.zone, block.placement, remoteness
        features.append((*curr_stats, *prev_stats, *next_stats, *markup_features))
    return features


class _BlockParser:
    """Single-pass HTML parser that tracks a stack of open elements instead of building a DOM."""

    def __init__(self, mislabelled_ids: Collection[int] = ()):
        self._misnamed = mislabelled_ids
        self._serials = count(1)
        self._blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, 0), _Element("", Zone.UNMARKED, 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0
        self._link_depth: int | None = None
        self._fullest = slice(0, 0)
        self._fullest_words = 0.0
        self._fullest_kind = None
        self._article_began = False
        # Articles nested in boilerplate, as (element, exclusive end block index) pairs.
        self._buried: list[tuple[_Element, int]] = []

    def read(self, page: str) -> list[Block]:
        parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        self._text(parts[0])
        for _, is_end_tag, tag, attributes, text in batched(parts[1:], 5):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._place_blocks()
        return self._blocks

    def misnamed_wrappers(self) -> set[int]:
        """Return the IDs of the elements wrapping the best article nested in boilerplate.

        Candidates must contain a heading. The set is empty if an article was found elsewhere.
        """
        main_blocks = [block for block in self._blocks if block.placement]
        if (
            not self._buried
            or self._article_began
            or any(block.heading_rank for block in main_blocks)
        ):
            return set()
        cum_words = [
            0,
            *accumulate(
                block.words * (1 - block.link_density) for block in self._blocks
            ),
        ]
        cum_heading_ranks = [
            0,
            *accumulate(block.heading_rank for block in self._blocks),
        ]
        n_main_words = sum(block.words for block in main_blocks)
        candidates = [
            (-element.n_marks, n_words, -element.serial, element)
            for element, end in self._buried
            if cum_heading_ranks[end] > cum_heading_ranks[element.first_block]
            and (n_words := cum_words[end] - cum_words[element.first_block])
            > n_main_words
        ]
        wrapper_ids, element = set(), max(candidates)[-1] if candidates else None
        while element:
            wrapper_ids.add(element.serial)
            element = element.parent
        return wrapper_ids

    def _place_blocks(self) -> None:
        blocks = self._blocks
        if not (main_range := range(len(blocks))[self._fullest]):
            return
        has_boilerplate_edges = blocks[0].zone == blocks[-1].zone == Zone.FURNITURE
        is_undivided = len(main_range) == len(blocks) and not has_boilerplate_edges
        for block in blocks[self._fullest]:
            if block.zone != Zone.FURNITURE:
                is_unstructured = is_undivided and block.zone <= Zone.UNMARKED
                block.placement = (
                    Placement.UNDIVIDED_PAGE if is_unstructured else Placement.INSIDE
                )
        before = blocks[: main_range.start]
        after = blocks[main_range.stop :]
        if first_block_rank := blocks[main_range.start].heading_rank:
            _demote_site_name(before)

        def is_in_sibling(block: Block) -> bool:
            return block.kind_of_holder == self._fullest_kind

        # Content that starts with an h1 can only continue in matching siblings directly after it.
        starts_with_h1 = first_block_rank == _HEADING_RANKS["h1"]
        outside_blocks = after if starts_with_h1 else before + after
        candidates = (block for block in outside_blocks if block.zone != Zone.FURNITURE)
        for block in (
            takewhile(is_in_sibling, candidates)
            if starts_with_h1
            else filter(is_in_sibling, candidates)
        ):
            block.placement = Placement.IN_A_TWIN

    def _text(self, text: str) -> None:
        if "&#" in text:
            # Truncate long numeric references, which could exceed Python's int conversion limit.
            text = _OVERLONG_REFERENCE.sub(
                lambda m: m[0] if len(m[0]) < 12 else f"&#0{m[1]}", text
            )
        self._pieces.append(html.unescape(text))
        if self._link_depth is not None:
            self._linked_words += len(text.split())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if tag in _INLINE_TAGS and (
            tag in _VOID_TAGS or not _is_hidden_or_advert(attributes)
        ):
            return
        self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag not in _INLINE_TAGS and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        self._open.append(self._element(tag, attributes))
        self._n_open[tag] += 1

    def _element(self, tag: str, attributes: str) -> _Element:
        parent = self._open[-1]
        element_id = next(self._serials)
        # Ignore a heading's id: it is only a link anchor that repeats the heading text.
        labels, is_hidden = _parse_attribute_hints(
            attributes, with_id=tag not in _HEADING_RANKS
        )
        keywords = _extract_label_words(labels)
        is_article = not is_hidden and (
            tag == "article" or bool(keywords & _ARTICLE_WORDS)
        )
        boilerplate_hints = (keywords & _BOILERPLATE_WORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        if is_article or parent.zone == Zone.ARTICLE or self._n_open["main"]:
            # An article's header contains its headline, so it is not boilerplate.
            boilerplate_hints.discard("header")
        # Per the HTML standard, nested articles represent comments on the outer article.
        is_comment = tag == "article" and self._n_open[tag] and self._article_began
        is_boilerplate = (
            bool(boilerplate_hints or is_comment) and element_id not in self._misnamed
        )

        if tag == "main" and not is_hidden:
            zone = Zone.MAIN
        elif is_hidden or is_boilerplate or parent.zone_from_here == Zone.FURNITURE:
            zone = Zone.FURNITURE
        elif tag == "form":
            zone = Zone.FORM
        elif is_article:
            zone = Zone.ARTICLE
        else:
            zone = (
                max(parent.zone, Zone.MAIN) if keywords & _MAIN_WORDS else parent.zone
            )
        sibling_key = self._kind(tag, labels)
        boilerplate_depth = parent.n_marks + is_boilerplate
        return _Element(
            tag,
            zone,
            len(self._blocks),
            sibling_key,
            element_id,
            parent,
            boilerplate_depth,
            is_article,
        )

    def _kind(self, tag: str, labels: list[str]) -> tuple:
        """Return the key that a new element shares with its matching siblings."""
        parent = self._open[-1]
        if tag in _TEXT_BLOCK_TAGS:
            return parent.kind
        # Unlabelled divs only match under a shared headline that is not a page-level heading.
        shares_headline = parent.headline_words and (
            parent.first_block or parent.zone >= Zone.MAIN
        )
        can_match_siblings = (
            labels or tag == "section" or (tag == "div" and shares_headline)
        )
        return (
            parent.serial,
            tag,
            *(labels if can_match_siblings else [len(self._blocks)]),
        )

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._link_depth = None
        if tag not in _INLINE_TAGS or self._n_open[tag]:
            self._end_block()
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        """Close the innermost element, add its word count to its parent and return its tag."""
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        if element.tag in _TEXT_BLOCK_TAGS:
            self._open[-1].words += element.words
            return element.tag
        if element.is_article and element.zone == Zone.FURNITURE:
            self._buried.append((element, len(self._blocks)))
        self._open[-1].words_further_in += element.words
        if len(self._blocks) == element.first_block + 1:
            self._open[-1].boxed_words += element.words
        score = element.fullness
        contains_best = (
            self._fullest_words and self._fullest.start >= element.first_block
        )
        if score > self._fullest_words or (
            contains_best and element.zone == Zone.ARTICLE
        ):
            self._fullest = slice(element.first_block, len(self._blocks))
            self._fullest_words, self._fullest_kind = (
                max(score, self._fullest_words),
                element.kind,
            )
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            self._add_block(
                " ".join(words), len(words), min(self._linked_words, len(words))
            )
        self._pieces, self._linked_words = [], 0

    def _add_block(self, text: str, n_words: int, n_link_words: int) -> None:
        parent, element = self._open[-2:]
        rank = _HEADING_RANKS.get(element.tag, 0)
        if element.tag == "h1":
            parent.headline_words += n_words
        elif rank and _COMMENTS_HEADING.fullmatch(text):
            parent.comments_began = element.comments_began = True
        zone = element.zone_from_here
        self._blocks.append(
            Block(text, n_words, n_link_words / n_words, rank, zone, element.kind)
        )
        if zone != Zone.FURNITURE:
            element.words += n_words - n_link_words
        self._article_began |= zone == Zone.ARTICLE and not rank


def _demote_site_name(preceding_blocks: list[Block]) -> None:
    """Clear the rank of headings separated by a menu from an article that has its own heading."""
    seen_menu = False
    for block in reversed(preceding_blocks):
        if seen_menu:
            block.heading_rank = 0
        seen_menu |= block.link_density >= _MENU_LINK_DENSITY


def _is_hidden_or_advert(attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad, so not part of the surrounding text."""
    labels, is_hidden = _parse_attribute_hints(attributes)
    return is_hidden or bool(_extract_label_words(labels) & _ADVERT_WORDS)


def _parse_attribute_hints(
    attributes: str, with_id: bool = True
) -> tuple[list[str], bool]:
    """Return an element's class, id, role and itemprop values, and whether it is hidden."""
    labels, is_hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "role", "itemprop") or (name == "id" and with_id):
            labels += value.split()
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            is_hidden = True
        elif name == "style" and _HIDDEN_STYLE.search(value):
            is_hidden = True
    return labels, is_hidden


def _extract_label_words(labels: list[str]) -> set[str]:
    """Split labels into lowercase keywords, skipping state, topic and auto-generated labels."""
    keywords = set()
    for label in labels:
        tokens = {token.lower() for token in _NAME_WORD.findall(label)}
        if not (tokens & _QUALIFIERS or _GENERATED_NAME.search(label)):
            keywords |= tokens
    return keywords
