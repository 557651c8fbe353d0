"""Main text extraction from web pages using tag-path ratios.

Article blocks share a few tag paths and are long and rich in punctuation, unlike menus and notices
(Wu et al., "Web News Extraction via Path Ratios", 2013). Each path's ratios are combined into one
score. Scores are smoothed within each container, so that headings and lists are retained with their
paragraphs. Paths that score close to the maximum are classified as content.

Each page is scored independently, so the job needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from seriescast.llm.batches import make_text_udf
from seriescast.llm.html_blocks import (
    PROSE_TAGS,
    Block,
    TagPath,
    merge_paths,
    parse_blocks,
)

# Sentence and clause punctuation in Latin, Chinese, Japanese, Arabic and Indic scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。、，；：！？،؛؟।]")


@dataclass(frozen=True)
class ExtractionSpec:
    """A path is content if its smoothed score is at least ``threshold`` times the maximum.

    A score is multiplied by ``decay`` for each container it propagates out of, and by ``prior`` for
    each content signal: being in an article, in the main element or near the headline. A path whose
    link density exceeds ``max_link_share`` is treated as navigation.
    """

    threshold: float = 0.5
    decay: float = 0.3
    prior: float = 12.0
    max_link_share: float = 0.7


def extract_main_text(
    pages: DataFrame, spec: ExtractionSpec = ExtractionSpec()
) -> DataFrame:
    """Add ``blocks``, the whitespace-normalized content blocks of ``html`` in document order.

    Character references are decoded, and malformed HTML is parsed on a best-effort basis. Null,
    empty and boilerplate-only pages have no blocks. Rows are independent; tied paths are all kept.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [extract_content_blocks(html, spec) for html in html_batch.to_pylist()]

    return pages.withColumn(
        "blocks", make_text_udf(extract_batch, "array<string>")("html")
    )


def extract_content_blocks(
    html: str, spec: ExtractionSpec = ExtractionSpec()
) -> list[str]:
    """Return the content blocks of a single page. See ``extract_main_text``."""
    title, elements, blocks = parse_blocks(html)
    headline = _find_headline(title, elements, blocks)
    is_boilerplate = _flag_boilerplate(elements, headline)
    blocks = [block for block in blocks if not is_boilerplate[block.path]]
    paths = merge_paths(
        elements, blocks, apart=_find_article_containers(elements, blocks, headline)
    )
    scores = _score_paths(paths, blocks, spec)
    near_headline = _flag_near_headline(paths, scores, headline)
    weighted_scores = [
        score * spec.prior ** (path.in_article + path.in_main + is_near_headline)
        for path, score, is_near_headline in zip(paths, scores, near_headline)
    ]
    smoothed_scores = _smooth_scores(paths, weighted_scores, spec.decay)
    min_score = spec.threshold * max(smoothed_scores)
    is_content = [
        score > 0 and smoothed >= min_score
        for score, smoothed in zip(scores, smoothed_scores)
    ]
    # Handle the headline separately, as it is often a link or outside the body text's container.
    include_headline = (
        any(map(all, zip(is_content, near_headline))) and not near_headline[0]
    )
    return [
        block.text
        for block in blocks
        if is_content[block.path] or (include_headline and block is headline)
    ]


def _propagate_to_descendants(paths: list[TagPath], flags: list[bool]) -> list[bool]:
    """Flag every descendant of a flagged path, updating ``flags`` in place."""
    for index, path in enumerate(paths):
        flags[index] = flags[index] or flags[path.parent]
    return flags


def _find_headline(
    title: str, paths: list[TagPath], blocks: list[Block]
) -> Block | None:
    """Return the heading that best matches ``title``, falling back to the first ``h1``.

    Headings in an article or the main element take priority; others must be outside boilerplate.
    """
    in_boilerplate = _propagate_to_descendants(
        paths, [path.is_furniture for path in paths]
    )
    best, best_priority = None, ()
    for block in blocks:
        path = paths[block.path]
        in_content = path.in_article or path.in_main
        if path.tag == "h1":
            is_candidate = in_content or not in_boilerplate[block.path]
        else:
            is_candidate = (
                path.tag == "h2"
                and not in_boilerplate[block.path]
                and block.text in title
            )
        if is_candidate:
            priority = (in_content, len(block.text) * (block.text in title))
            if priority > best_priority:
                best, best_priority = block, priority
    return best


def _collect_ancestors(elements: list[TagPath], indices: Iterable[int]) -> set[int]:
    """Return the given element ``indices`` together with those of all their ancestors."""
    ancestors = set()
    for index in indices:
        while index not in ancestors:
            ancestors.add(index)
            index = elements[index].parent
    return ancestors


def _flag_boilerplate(elements: list[TagPath], headline: Block | None) -> list[bool]:
    """Flag boilerplate elements and their descendants.

    Elements containing the headline or ``main`` are exempt, as are forms that wrap a ``nav`` or an
    ``article``.
    """

    def find_by_tag(*tags: str) -> list[int]:
        return [index for index, element in enumerate(elements) if element.tag in tags]

    wrappers = _collect_ancestors(
        elements, [*find_by_tag("main"), headline.path if headline else 0]
    )
    wrappers |= _collect_ancestors(
        elements, find_by_tag("nav", "article")
    ).intersection(find_by_tag("form"))
    flags = [
        (element.is_furniture or element.is_suspect) and index not in wrappers
        for index, element in enumerate(elements)
    ]
    return _propagate_to_descendants(elements, flags)


def _find_article_containers(
    elements: list[TagPath], blocks: list[Block], headline: Block | None
) -> set[int]:
    """Return the headline's ancestors that must not be merged with other elements on the same path.

    These are its ``article``, as opposed to teasers, and any ``div`` without a class or id that
    contains most of the page's non-link text.
    """
    if headline is None:
        return set()
    text_lengths = [0] * len(elements)
    for block in blocks:
        text_lengths[block.path] += len(block.text) - block.link_chars
    for index in range(len(elements) - 1, 0, -1):
        text_lengths[elements[index].parent] += text_lengths[index]

    def is_article_container(index: int) -> bool:
        tag = elements[index].tag
        names = elements[index].names
        return tag == "article" or (
            tag == "div" and not names and 2 * text_lengths[index] > text_lengths[0]
        )

    return set(
        filter(is_article_container, _collect_ancestors(elements, [headline.path]))
    )


def _score_paths(
    paths: list[TagPath], blocks: list[Block], spec: ExtractionSpec
) -> list[float]:
    """Score each path by text length times punctuation, weighting totals above per-block means."""
    blocks_by_path: dict[int, list[Block]] = {}
    for block in blocks:
        blocks_by_path.setdefault(block.path, []).append(block)
    scores = [0.0] * len(paths)
    for index, path_blocks in blocks_by_path.items():
        n_chars = sum(len(block.text) for block in path_blocks)
        n_link_chars = sum(block.link_chars for block in path_blocks)
        if n_link_chars <= spec.max_link_share * n_chars:
            n_punctuation = 1 + sum(
                len(_PUNCTUATION_PATTERN.findall(block.text)) for block in path_blocks
            )
            total_score = (n_chars - n_link_chars) * n_punctuation
            per_block_score = (
                (n_chars - n_link_chars)
                / len(path_blocks)
                * n_punctuation
                / len(path_blocks)
            )
            scores[index] = total_score**0.5 * per_block_score**0.25
    return scores


def _flag_near_headline(
    paths: list[TagPath], scores: list[float], headline: Block | None
) -> list[bool]:
    """Flag the paths in the smallest container that holds both the headline and other text."""
    if headline is None:
        return [False] * len(paths)
    has_text = [
        score > 0 and index != headline.path for index, score in enumerate(scores)
    ]
    for index in range(len(paths) - 1, 0, -1):
        has_text[paths[index].parent] |= has_text[index]
    container = headline.path
    while container and not has_text[container]:
        container = paths[container].parent
    return _propagate_to_descendants(
        paths, [index == container for index in range(len(paths))]
    )


def _smooth_scores(
    paths: list[TagPath], scores: list[float], decay: float
) -> list[float]:
    """Aggregate scores up the path tree, then propagate each container's total back down."""
    descendant_scores = [0.0] * len(paths)
    leaf_scores = [0.0] * len(paths)
    is_named_leaf = [False] * len(paths)
    for index in range(len(paths) - 1, 0, -1):
        path = paths[index]
        # A table cell that contains blocks is a layout column, so treat it as a container.
        skip_decay = (path.tag in PROSE_TAGS and path.tag != "td") or paths[
            path.parent
        ].in_article
        descendant_scores[path.parent] += scores[index] + descendant_scores[index] * (
            1 if skip_decay else decay
        )
        is_named_leaf[index] = (
            bool(path.names)
            and path.tag not in PROSE_TAGS
            and not descendant_scores[index]
        )
        leaf_scores[path.parent] += scores[index] * is_named_leaf[index]
    smoothed = [scores[0] + descendant_scores[0]]
    for index, path in enumerate(paths[1:], 1):
        inherited_score = smoothed[path.parent]
        # Leaf containers with a class or id are likely embedded widgets, so cap the score they
        # inherit unless such leaves account for much of the parent's score.
        if is_named_leaf[index]:
            inherited_score = min(
                inherited_score, leaf_scores[path.parent] + decay * inherited_score
            )
        smoothed.append(max(scores[index] + descendant_scores[index], inherited_score))
    return smoothed
