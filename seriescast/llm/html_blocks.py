"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that contain or structure prose.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " figure figcaption address details summary".split()
)
# Elements that group other blocks.
_SECTION_TAGS = frozenset(
    "article main section div center hgroup fieldset form".split()
)
# Boilerplate elements and the equivalent ARIA roles.
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alert alertdialog".split()
)
# Class and id keywords that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr"
    " notice popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb"
    " breadcrumbs pagination header masthead footer copyright sidebar aside widget related share"
    " social comment comments commentlist reply replies advertising sharing".split()
)
# Prefixes of modifier classes, such as "has-sidebar", which do not identify the element's role.
_MODIFIER_PREFIXES = ("has ", "with ", "without ", "no ", "category ", "tag ")
# Elements whose content is not rendered as text, and void elements, which have no content.
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select"
    " textarea label datalist".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BLOCK_TAGS = PROSE_TAGS | _SECTION_TAGS | _BOILERPLATE_TAGS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER_PATTERN = re.compile(r"[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TagPath(NamedTuple):
    """A path from the root, stored as its last element and the index of its parent path.

    ``is_furniture`` marks the element as boilerplate, such as a menu or an ad. ``is_suspect`` is a
    weaker signal: a form or a class such as ``sidebar-right`` may also wrap the whole page.
    ``class_numbers`` distinguishes layout columns such as ``col-8`` and ``col-4``.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    class_numbers: tuple[str, ...] = ()
    is_furniture: bool = False
    is_suspect: bool = False
    in_article: bool = False
    in_main: bool = False


@dataclass
class Block:
    path: int
    text: str
    link_chars: int


@dataclass
class _Element:
    tag: str
    path: int
    block_depth: int
    is_unseen: bool
    is_link: bool


def parse_blocks(html: str) -> tuple[str, list[TagPath], list[Block]]:
    """Return the page title, element paths (parents first) and text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return " ".join(parser.title.split()), parser.paths, parser.blocks


def merge_paths(
    elements: list[TagPath], blocks: list[Block], apart: Container[int] = ()
) -> list[TagPath]:
    """Deduplicate paths and remap ``blocks`` in place. Elements in ``apart`` stay separate."""
    unique_paths, path_ids = {}, [0] * len(elements)
    for index, element in enumerate(elements):
        path = element._replace(parent=path_ids[element.parent])
        path_ids[index] = unique_paths.setdefault(
            (path, index in apart), len(unique_paths)
        )
    for block in blocks:
        block.path = path_ids[block.path]
    return [path for path, _ in unique_paths]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.paths = [TagPath(0, "")]
        self.blocks = []
        self._open = [_Element("", 0, 0, False, False)]
        self._open_tags = Counter()
        self._texts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = _is_block_tag(tag)
        if is_block:
            self._end_implied(tag)
            self.end_block()
        elif tag == "a":
            self._close_innermost(tag, self._open[-1].block_depth)
        parent = self._open[-1]
        is_hidden = parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if is_block:
            path = self._path(parent.path, tag, attributes)
            depth = len(self._open)
        else:
            path, depth = parent.path, parent.block_depth
            # Inline boilerplate, such as an ad in a paragraph, has no path to filter on later.
            is_inline = tag in ("span", "ins", "a") and self.paths[path].tag != "pre"
            is_hidden |= is_inline and not _BOILERPLATE_WORDS.isdisjoint(
                _normalize_class_and_id(attributes)
            )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open.append(_Element(tag, path, depth, is_hidden, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if is_block := _is_block_tag(tag):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        # Misnested formatting tags, as in <b><p>one</b> two</p>, must not close the current block.
        can_close_blocks = is_block or tag in _NON_TEXT_TAGS or tag == "a"
        self._close_innermost(
            tag, 0 if can_close_blocks else self._open[-1].block_depth
        )

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self.title = self.title or data
        elif not self._open[-1].is_unseen:
            self._texts.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` as browsers do; the standard parser raises an error on most forms."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
        while (block := self._open[self._open[-1].block_depth]).tag in tags_to_close:
            # Tags inside a hidden descendant must not close the visible block.
            if self._open[-1].is_unseen and not block.is_unseen:
                break
            self._close(block.block_depth)

    def _close_innermost(self, tag: str, stop_depth: int) -> None:
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, stop_depth, -1):
            if self._open[depth].tag == tag:
                self._close(depth)
                break

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self.end_block()
        for element in self._open[depth:]:
            self._open_tags[element.tag] -= 1
        del self._open[depth:]

    def _path(self, parent: int, tag: str, attributes: dict[str, str]) -> int:
        parent_path = self.paths[parent]
        role = attributes.get("role")
        names = _normalize_class_and_id(attributes)
        # A heading's id usually repeats its text, so it does not indicate the element's role.
        hints = (
            []
            if tag[1:].isdigit()
            else [n for n in names if not n.startswith(_MODIFIER_PREFIXES)]
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or not _BOILERPLATE_WORDS.isdisjoint([*hints, attributes.get("itemprop")])
            # Treat a nested article as a comment on the enclosing article.
            or (tag == "article" and parent_path.in_article)
        )
        is_suspect = (
            tag == "form"
            or attributes.get("aria-hidden") == "true"
            or not _BOILERPLATE_WORDS.isdisjoint(
                [*" ".join(hints).split(), *tag.split("-")]
            )
        )
        class_numbers = tuple(_NUMBER_PATTERN.findall(attributes.get("class", "")))
        in_article = parent_path.in_article or "article" in (tag, role)
        in_main = parent_path.in_main or "main" in (tag, role)
        self.paths.append(
            TagPath(
                parent,
                tag,
                names,
                class_numbers,
                is_boilerplate,
                is_suspect,
                in_article,
                in_main,
            )
        )
        return len(self.paths) - 1


def _is_block_tag(tag: str) -> bool:
    """Return whether ``tag`` is a block tag or a custom boilerplate tag like ``cookie-banner``."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(tag.split("-"))
    )


def _normalize_class_and_id(attributes: dict[str, str]) -> tuple[str, ...]:
    """Normalize each class and the id to lowercase words, so that numbered variants match."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return tuple(" ".join(_NAME_WORD_PATTERN.findall(name)).lower() for name in names)


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
