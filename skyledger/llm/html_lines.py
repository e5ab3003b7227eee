"""Parse an HTML page into text lines and classify each line from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they are handled during text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
LANDMARK_TAGS = set("aside dialog footer header menu nav".split())
WRAPPER_TAGS = set(
    "address center details div dl fieldset figure form ol section summary table tr ul".split()
)
ROOT_TAGS = {"html", "body", "main"}
BLOCK_TAGS = (
    PROSE_TAGS | LANDMARK_TAGS | WRAPPER_TAGS | ROOT_TAGS | {"article", "br", "hr"}
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)

MIN_ARTICLE_SHARE = 1 / 3
MAX_LINK_SHARE = 0.8

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Role(IntEnum):
    FURNITURE = 0
    UNKNOWN = 1
    ARTICLE = 2


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors. Element ids start at 1; 0 means none."""

    tag: str = ""
    block_tag: str = ""
    block: int = 0
    parent: int = 0
    styling: str = ""
    furniture: int = 0
    article: int = 0
    main: int = 0
    unseen: bool = False
    link: bool = False


class Page(NamedTuple):
    """A parsed page: its title and four parallel lists with one entry per line.

    ``families`` holds sibling group ids, shared by blocks with the same tag, class and parent. ``distances``
    holds the number of container levels from the headline up to an ancestor that also contains the line.
    """

    title: str
    texts: list[str]
    roles: list[Role]
    families: list[int]
    distances: list[int]


@dataclass
class _Line:
    text: str
    linked: int
    place: _Element


class _LineParser(HTMLParser):
    """Collects one line per block element. Tolerates missing or unmatched end tags, as browsers do."""

    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self.title = ""
        self.blocks: dict[int, _Element] = {}
        self.landmarks = set()
        self._open = [_Element()]
        self._open_tags = Counter()
        self._count = 0
        self._parts, self._linked = [], 0

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(_Line(text, self._linked, self._open[-1]))
            self._parts, self._linked = [], 0

    def _child(self, tag: str, attributes: dict) -> _Element:
        self._count = element_id = self._count + 1
        (
            _,
            block_tag,
            block,
            parent,
            css_class,
            boilerplate,
            article,
            main,
            is_ignored,
            in_link,
        ) = self._open[-1]
        if tag in BLOCK_TAGS:
            block_tag, block, parent = tag, element_id, block
            css_class = attributes.get("class") or css_class
            attr_text = (
                " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            if tag in LANDMARK_TAGS and not (tag == "header" and article):
                boilerplate = element_id
                self.landmarks.add(element_id)
            elif (
                tag == "form"
                or tag not in ROOT_TAGS
                and BOILERPLATE_WORDS
                & {w.lower() for w in _WORD_PATTERN.findall(attr_text)}
            ):
                boilerplate = element_id
            if tag == "article" and not article:
                article, css_class = element_id, ""
            elif tag == "main" or attributes.get("role") == "main":
                main, boilerplate = element_id, 0
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_ignored = (
            is_ignored or tag in IGNORED_TAGS or is_hidden and tag not in ROOT_TAGS
        )
        return _Element(
            tag,
            block_tag,
            block,
            parent,
            css_class,
            boilerplate,
            article,
            main,
            is_ignored,
            in_link or tag == "a",
        )

    def handle_starttag(self, tag, attrs):
        current = self._open[-1]
        if tag in BLOCK_TAGS and (current.tag in BLOCK_TAGS or not current.unseen):
            self.end_line()
            block_tag = current.block_tag
            if (
                block_tag == "p"
                and tag != "br"
                or block_tag == tag
                and tag in PROSE_TAGS
                and tag != "blockquote"
            ):
                self.handle_endtag(block_tag)
        if tag not in VOID_TAGS:
            self._open.append(child := self._child(tag, dict(attrs)))
            self.blocks.setdefault(child.block, child)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data):
        current = self._open[-1]
        if current.tag == "title":
            self.title = self.title or data
        elif not current.unseen:
            self._parts.append(data)
            self._linked += len(data) * current.link

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i)


def _find_main_container(lines: list[_Line], tag: str) -> int:
    """Return the id of the ``article`` or ``main`` element with the most text.

    Return 0 unless it contains a headline or at least ``MIN_ARTICLE_SHARE`` of the text.
    """
    text_lengths = Counter()
    for line in lines:
        text_lengths[getattr(line.place, tag)] += len(line.text)
    largest_id = max(filter(None, text_lengths), key=text_lengths.get, default=0)
    has_headline = any(
        line.place.block_tag == "h1" and getattr(line.place, tag) == largest_id
        for line in lines
    )
    return (
        largest_id
        if has_headline
        or text_lengths[largest_id] >= MIN_ARTICLE_SHARE * text_lengths.total()
        else 0
    )


def _find_boilerplate_false_positives(parser: _LineParser) -> set[int]:
    """Elements that look like furniture but hold the headline and most of the text, like a page-wide form."""
    text_lengths = Counter()
    for line in parser.lines:
        text_lengths[line.place.furniture] += len(line.text)
    ids_with_headline = {
        line.place.furniture for line in parser.lines if line.place.block_tag == "h1"
    } - parser.landmarks
    return {
        element_id
        for element_id in ids_with_headline
        if 2 * text_lengths[element_id] >= text_lengths.total()
    }


def _classify_lines(parser: _LineParser) -> list[Role]:
    allowed_ids = {0} | _find_boilerplate_false_positives(parser)
    content_lines = [
        line for line in parser.lines if line.place.furniture in allowed_ids
    ]
    article = _find_main_container(content_lines, "article")
    main = _find_main_container(content_lines, "main")
    article_lines = [line for line in content_lines if line.place.article == article]
    body = (
        max(article_lines, key=lambda line: len(line.text)).place
        if article_lines
        else _Element()
    )

    def classify_line(line: _Line) -> Role:
        element = line.place
        is_headline = line.place.block_tag == "h1"
        if element.furniture not in allowed_ids:
            return Role.FURNITURE
        if article and element.article == article:
            if element.styling in ("", body.styling) and (
                element.block_tag in PROSE_TAGS or element.block_tag == body.block_tag
            ):
                return Role.ARTICLE
        elif (article or main and element.main != main) and not is_headline:
            return Role.FURNITURE
        return (
            Role.FURNITURE
            if line.linked > MAX_LINK_SHARE * len(line.text) and not is_headline
            else Role.UNKNOWN
        )

    return list(map(classify_line, parser.lines))


def _distances(parser: _LineParser, roles: list[Role]) -> list[int]:
    """Compute each line's container distance from the headline, the last ``h1`` up to the longest content line.

    All distances are 0 if there is no headline or the markup already identifies the article.
    """
    content_lines = [
        line for line, role in zip(parser.lines, roles) if role != Role.FURNITURE
    ]
    longest_idx = max(
        range(len(content_lines)), key=lambda i: len(content_lines[i].text), default=0
    )
    headlines = [
        line.place
        for line in content_lines[: longest_idx + 1]
        if line.place.block_tag == "h1"
    ]
    if not headlines or Role.ARTICLE in roles:
        return [0] * len(roles)

    sibling_counts = Counter(
        (block.parent, block.tag, block.styling) for block in parser.blocks.values()
    )
    distances = {}
    distance = 0
    block_id = headlines[-1].parent
    while block_id:
        distances[block_id], container = distance, parser.blocks[block_id]
        block_id = container.parent
        has_class = container.styling != parser.blocks.get(block_id, _Element()).styling
        is_repeated_section = (
            container.tag == "section" or has_class
        ) and sibling_counts[block_id, container.tag, container.styling] > 1
        distance += not is_repeated_section
    distances[0] = distance
    for block_id, block in parser.blocks.items():
        distances.setdefault(block_id, distances[block.parent])
    return [distances[line.place.block] for line in parser.lines]


def parse_page(html: str) -> Page:
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    sibling_groups = {}
    group_keys = (
        (line.place.parent, line.place.block_tag, line.place.styling)
        for line in parser.lines
    )
    group_ids = [
        sibling_groups.setdefault(key, len(sibling_groups)) for key in group_keys
    ]
    roles = _classify_lines(parser)
    return Page(
        parser.title,
        [line.text for line in parser.lines],
        roles,
        group_ids,
        _distances(parser, roles),
    )
