"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density.
Long prose is good and link lists are bad; short blocks stay undecided. The second pass labels
those from their nearest decided neighbours, so a heading inside an article is kept and one above
a menu is dropped. This follows Pomikálek, "Removing boilerplate and duplicate content from web
corpora", 2011. Markup acts as a prior. Ads, comments and sidebars are bad, unless one contains
the page's prose, in which case it is treated as a layout wrapper. The boundaries of an element
marked as the article count as good neighbours, unless the prose is clearly elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmill.llm.html_blocks import (
    CERTAIN,
    DECLARED,
    NAMED,
    Block,
    BoilerplateElement,
    ArticleCandidate,
    split_blocks,
)
from oddsmill.llm.texts import apply_text_kernel, text_or_empty

SHORT_CHARS = 70
LONG_CHARS = 200
STOP_WORD_DENSITY_LOW = 0.1
STOP_WORD_DENSITY_HIGH = 0.2
MAX_LINK_DENSITY = 1 / 3
MAX_LINK_DENSITY_IN_ARTICLE = 2 / 3

# Prose in a boilerplate element must exceed this multiple of the unflagged prose to outweigh it.
WRAPPER_PROSE_RATIO = 2

# The most common function words in English, German, French, Spanish and Russian.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or our
    she that the their they this to was we were which will with you
    als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit
    nach nicht sich sie sind und von war werden wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    а бы был была было в во для до за и из или к как на не но о он она они от по с так у что это
    """.split())

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Elements that continue the preceding text, such as a list at the end of an article.
_CONTINUATION_TAGS = frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)

_SENTENCE_END = re.compile(r"""[.!?…。！？؟।]["'”»)]?\Z""")
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader|user)s?'? )?(comments?|replies|kommentare?|commentaires?|comentarios?"
    r"|комментари\w+|leave a (reply|comment))( ?\(\d+\))?:?|\d+ (responses?|thoughts?)\b.*",
    re.IGNORECASE,
)


class BlockLabel(Enum):
    GOOD = "good"
    BAD = "bad"
    LIKELY = "likely"
    UNDECIDED = "undecided"


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each full page's article, its blocks separated by blank lines.

    NULL pages, empty pages and pages without an article yield an empty string. Malformed markup
    is parsed on a best-effort basis. All rows are kept, including duplicates, and empty input
    yields empty output. An existing ``text`` column is overwritten. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_text_kernel(extract_batch, "string", text_or_empty(html_col))
    )


def main_text(page: str) -> str:
    blocks = split_blocks(page)
    labels = [_classify_block(block) for block in blocks]
    excluded = _find_boilerplate_indices(blocks, labels) | _find_comment_indices(
        blocks, labels
    )
    labels = [
        BlockLabel.BAD if i in excluded else label for i, label in enumerate(labels)
    ]
    articles = _select_articles(blocks, labels)
    if articles:
        content_blocks = [block for i, block in enumerate(blocks) if i not in excluded]
        blocks = _get_article_blocks(articles, content_blocks)
        labels = [_classify_block(block, in_article=True) for block in blocks]
    elif BlockLabel.GOOD not in (labels := _promote_long_runs(blocks, labels)):
        # A short page has no long block to act as a good neighbour, so promote weaker labels.
        fallback = (
            BlockLabel.LIKELY if BlockLabel.BAD in labels else BlockLabel.UNDECIDED
        )
        labels = [
            BlockLabel.GOOD if label in (fallback, BlockLabel.LIKELY) else label
            for label in labels
        ]
    keep_mask = _classify_in_context(blocks, labels, in_article=bool(articles))
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _classify_block(block: Block, in_article: bool = False) -> BlockLabel:
    """Classify a block by link density, length and stop word density."""
    text, tag = block.text, block.context.block_tag
    is_sentence = bool(_SENTENCE_END.search(text[-2:]))
    if block.link_chars > len(text) * (
        MAX_LINK_DENSITY_IN_ARTICLE if in_article else MAX_LINK_DENSITY
    ):
        is_linked_text = (tag == "p" and is_sentence) or (
            in_article and tag in _HEADING_TAGS
        )
        return BlockLabel.UNDECIDED if is_linked_text else BlockLabel.BAD
    size = _size(text)
    if not in_article and size < LONG_CHARS and "©" in text:
        return BlockLabel.BAD
    if size < SHORT_CHARS or tag in _HEADING_TAGS:
        return BlockLabel.UNDECIDED
    words = text.lower().split()
    stop_word_density = sum(map(STOP_WORDS.__contains__, words)) / len(words)
    if size >= LONG_CHARS and stop_word_density >= STOP_WORD_DENSITY_HIGH:
        return BlockLabel.GOOD
    # A sentence or a long block without stop words may be prose in another language, or a table.
    is_long = size >= LONG_CHARS and not block.link_chars
    is_likely = stop_word_density >= STOP_WORD_DENSITY_LOW or is_sentence or is_long
    return BlockLabel.LIKELY if is_likely else BlockLabel.UNDECIDED


def _size(text: str) -> int:
    """Return the text length, counting East Asian characters twice."""
    return max(len(text), len(text.encode()) * 2 // 3)


def _is_prose(label: BlockLabel) -> bool:
    return label in (BlockLabel.GOOD, BlockLabel.LIKELY)


def _promote_long_runs(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Promote consecutive LIKELY blocks to GOOD if their total length reaches ``LONG_CHARS``."""
    new_labels = []
    for label, run in groupby(zip(labels, blocks), key=lambda pair: pair[0]):
        sizes = [_size(block.text) for _, block in run]
        is_long = (
            label is BlockLabel.LIKELY and len(sizes) > 1 and sum(sizes) >= LONG_CHARS
        )
        new_labels += [BlockLabel.GOOD if is_long else label] * len(sizes)
    return new_labels


def _find_boilerplate_indices(
    blocks: list[Block], labels: list[BlockLabel]
) -> set[int]:
    """Return the indices of boilerplate blocks, exempting elements that wrap the page's prose."""
    prose_chars = Counter({None: 0})
    with_h1 = set()
    in_region = set()
    for block, label in zip(blocks, labels):
        context = block.context
        if context.doubt < CERTAIN and label is not BlockLabel.BAD:
            prose_chars[context.furniture] += len(block.text) * _is_prose(label)
            if context.block_tag == "h1":
                with_h1.add(context.furniture)
            if context.region and context.region.certainty > NAMED:
                in_region.add(context.furniture)
    with_title = {
        el for el in with_h1 if el in in_region or prose_chars[el] >= SHORT_CHARS
    }

    def is_wrapper_candidate(element: BoilerplateElement) -> bool:
        if element.certainty == DECLARED:
            return element in with_title and element in in_region
        has_all_prose = prose_chars[None] < LONG_CHARS <= prose_chars[element]
        return element in with_title or element in in_region or has_all_prose

    def score_element(element: BoilerplateElement | None) -> tuple[bool, int, bool]:
        weight = prose_chars[element] * (1 if element else WRAPPER_PROSE_RATIO)
        return element in with_title, weight, element in in_region

    wrapper = max(
        (el for el in prose_chars if el is None or is_wrapper_candidate(el)),
        key=score_element,
    )
    wrappers = {None}
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer
    return {
        i for i, block in enumerate(blocks) if block.context.furniture not in wrappers
    }


def _find_comment_indices(blocks: list[Block], labels: list[BlockLabel]) -> set[int]:
    """Return the indices of blocks in comment sections.

    A section starts at a heading such as "3 comments" that follows prose, and ends at the next
    heading of the same or a higher level.
    """
    indices = set()
    section_tag = None
    after_prose = False
    for i, (block, label) in enumerate(zip(blocks, labels)):
        tag = block.context.block_tag
        if (
            tag in _HEADING_TAGS
            and tag <= (section_tag or "h6")
            and block.context.doubt < CERTAIN
        ):
            starts_section = (
                after_prose and tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text)
            )
            section_tag = tag if starts_section else None
        if section_tag:
            indices.add(i)
        after_prose |= _is_prose(label) and block.context.doubt < DECLARED
    return indices


def _select_articles(
    blocks: list[Block], labels: list[BlockLabel]
) -> set[ArticleCandidate]:
    """Select the best article candidate, plus any of equal certainty that contain long prose.

    Return an empty set if the prose is clearly outside the candidates.
    """
    sizes = Counter()
    good_chars = Counter()
    with_title = set()
    for block, label in zip(blocks, labels):
        region = block.context.region
        good_chars[region] += len(block.text) * (label is BlockLabel.GOOD)
        if region and label is not BlockLabel.BAD:
            sizes[region] += len(block.text)
            if block.context.block_tag == "h1" and region.certainty > NAMED:
                with_title.add(region)
    total_good = good_chars.total()
    candidates = [
        r for r, size in sizes.items() if r in with_title or 2 * size >= total_good
    ]
    if not candidates:
        return set()
    best = max(candidates, key=lambda r: (r.certainty, r in with_title, sizes[r]))
    return {
        best,
        *(r for r in sizes if r.certainty == best.certainty and good_chars[r]),
    }


def _get_article_blocks(
    articles: set[ArticleCandidate], blocks: list[Block]
) -> list[Block]:
    """Return the articles' blocks, plus an immediately preceding title if they have none."""
    indices = [i for i, block in enumerate(blocks) if block.context.region in articles]
    has_title = any(blocks[i].context.block_tag == "h1" for i in indices)
    if (
        indices[0]
        and not has_title
        and blocks[indices[0] - 1].context.block_tag == "h1"
    ):
        indices.insert(0, indices[0] - 1)
    return [blocks[i] for i in indices]


def _classify_in_context(
    blocks: list[Block], labels: list[BlockLabel], in_article: bool
) -> list[bool]:
    """Return a mask of the blocks to keep, based on their own and their neighbours' labels.

    A LIKELY block becomes GOOD if it has one good neighbour or is inside an article. An UNDECIDED
    block needs two, or one if it is a paragraph or inside an article. Headings are classified by
    the following content, and lists and tables by the preceding content.
    """
    good_before, good_after = _good_neighbours(labels, in_article)
    labels = [
        (
            (
                BlockLabel.GOOD
                if in_article or prev_good or next_good
                else BlockLabel.BAD
            )
            if label is BlockLabel.LIKELY
            else label
        )
        for label, prev_good, next_good in zip(labels, good_before, good_after)
    ]
    good_before, good_after = _good_neighbours(labels, in_article)
    keep_mask = []
    for block, label, prev_good, next_good in zip(
        blocks, labels, good_before, good_after
    ):
        tag = block.context.block_tag
        if label is not BlockLabel.UNDECIDED:
            keep_mask.append(label is BlockLabel.GOOD)
        elif tag in _HEADING_TAGS:
            keep_mask.append(next_good or (in_article and tag == "h1"))
        elif in_article or tag == "p":
            keep_mask.append(prev_good or next_good)
        else:
            keep_mask.append(prev_good and (next_good or tag in _CONTINUATION_TAGS))
    return keep_mask


def _good_neighbours(
    labels: list[BlockLabel], boundary_is_good: bool
) -> tuple[list[bool], list[bool]]:
    """Return two masks: whether each block's previous and next decided neighbours are GOOD."""

    def forward_fill(ordered_labels: list[BlockLabel]) -> list[bool]:
        last_is_good, mask = boundary_is_good, []
        for label in ordered_labels:
            mask.append(last_is_good)
            if label in (BlockLabel.GOOD, BlockLabel.BAD):
                last_is_good = label is BlockLabel.GOOD
        return mask

    return forward_fill(labels), forward_fill(labels[::-1])[::-1]
