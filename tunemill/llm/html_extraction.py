"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass labels each block by its link density, length and stop-word density. This resolves prose and link
lists, but not headings and other short blocks, which inherit the label of their nearest resolved neighbours in the
second pass. Article and boilerplate markup is used where present: boilerplate is rejected immediately, and article
boundaries count as good neighbours. Pages are processed within their partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tunemill.llm.html_blocks import Block, Region, parse_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in is it its more not of
    on one or our she so than that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wir wird zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une vous
    al como con del el la las lo los más no o para pero por su sus una y ya
    """.split())

# Labels displayed above adverts in the same languages.
ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)

# The first pass resolves GOOD and BAD. A LIKELY block looks like prose but is too short to be certain, a SHORT block
# is too short to classify, and a SPARSE block is long but has few stop words, e.g. a table, code or a keyword list.
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"
SPARSE = "sparse"

_PUNCTUATION = "!\"'(),.:;?[]«»¡¿‘’“”„"
_FULL_STOPS = (".", "。")
_HTML_CHUNK_BYTES = 4 * 2**20
_BLOCKS_SCHEMA = "array<struct<text string, link_density double, stop_density double, first_label string, is_main boolean>>"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of characters or words."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    good_length: int = 200
    likely_stop_density: float = 0.1
    good_stop_density: float = 0.2
    good_link_density: float = 0.25
    bad_link_density: float = 0.5

    def first_label(self, block: Block, stop_density: float) -> str:
        """Return the context-free label of a block. In an article header, only headings can be main text."""
        is_title = block.is_heading and block.region is Region.ARTICLE_HEADER
        if block.link_density > self.bad_link_density or (
            block.region < Region.UNMARKED and not is_title
        ):
            return BAD
        if len(block.text) < self.short_length or block.is_heading:
            return (
                BAD
                if not block.is_heading and block.text.lower() in ADVERT_LABELS
                else SHORT
            )
        if stop_density < self.likely_stop_density:
            return SPARSE
        has_good_density = (
            stop_density >= self.good_stop_density
            and block.link_density <= self.good_link_density
        )
        return (
            GOOD if has_good_density and len(block.text) >= self.good_length else LIKELY
        )

    def stop_densities(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of stop words in each text. Texts must be non-empty."""
        words = pc.split_pattern(pc.utf8_lower(texts), " ")
        is_stop = pc.is_in(
            pc.utf8_trim(words.flatten(), _PUNCTUATION),
            pa.array(sorted(self.stop_words), pa.string()),
        )
        n_stop_words = np.bincount(
            words.value_parent_indices().filter(is_stop).to_numpy(),
            minlength=len(texts),
        )
        return n_stop_words / words.value_lengths().to_numpy()


def classify_blocks(pages_df: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace the ``blocks`` column: every ``html`` block with its metrics, ``first_label`` and ``is_main``.

    Edge cases are handled as in :func:`extract_main_text`.
    """
    return pages_df.withColumn("blocks", _blocks_column(rules))


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add or replace the ``text`` column: the main blocks of ``html``, in document order and joined by single spaces.

    Character references are decoded, and runs of Unicode whitespace are collapsed to one space. The text is empty for
    null, empty and boilerplate-only pages. Very long, deeply nested or malformed pages are processed in linear time
    and are never truncated. Rows are processed independently, so duplicate rows, nulls and other columns pass
    through, and an empty DataFrame stays empty.
    """
    main_blocks = F.filter(_blocks_column(rules), lambda block: block["is_main"])
    return pages_df.withColumn("text", F.array_join(main_blocks["text"], " "))


def _blocks_column(rules: BlockRules) -> Column:
    @F.arrow_udf(_BLOCKS_SCHEMA)
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for chunk in iter_chunk_slices(byte_lengths(pages), _HTML_CHUNK_BYTES):
                yield classify_page_batch(pages[chunk].to_pylist(), rules)

    return blocks(F.make_valid_utf8(F.coalesce("html", F.lit(""))))


def classify_page_batch(pages: Sequence[str], rules: BlockRules) -> pa.ListArray:
    """Run both passes over a batch of pages and return one list of classified blocks per page."""
    parsed = [parse_blocks(page) for page in pages]
    blocks = [block for page in parsed for block in page]
    offsets = lengths_to_offsets([len(page) for page in parsed])
    texts = pa.array([block.text for block in blocks], pa.string())
    stop_densities = rules.stop_densities(texts)
    labels = list(map(rules.first_label, blocks, stop_densities.tolist()))
    main_masks = (
        resolve_block_labels(page, labels[start : start + len(page)])
        for page, start in zip(parsed, offsets.tolist())
    )
    fields = {
        "text": texts,
        "link_density": pa.array(
            [block.link_density for block in blocks], pa.float64()
        ),
        "stop_density": pa.array(stop_densities, pa.float64()),
        "first_label": pa.array(labels, pa.string()),
        "is_main": pa.array(
            [is_main for mask in main_masks for is_main in mask], pa.bool_()
        ),
    }
    return to_list_array(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def resolve_block_labels(
    blocks: Sequence[Block], first_labels: Sequence[str]
) -> list[bool]:
    """Return whether each block of a page is main text. Unresolved blocks follow their nearest resolved neighbours.

    If the neighbours disagree, a block is kept when it is LIKELY, is a heading before the good neighbour, or shares
    that neighbour's container. Page boundaries count as bad neighbours. In a marked article, boundaries count as good
    neighbours and bad blocks are skipped when looking for neighbours.
    """
    labels, has_article = _apply_page_context(
        blocks, _reject_false_articles(blocks, first_labels)
    )
    resolved = [
        i if label == GOOD or (label == BAD and not has_article) else None
        for i, label in enumerate(labels)
    ]
    prev_idx = _forward_fill(resolved)
    next_idx = _forward_fill(resolved[::-1])[::-1]

    def inherits_good(i: int) -> bool:
        good = [
            j
            for j in (prev_idx[i], next_idx[i])
            if (has_article if j is None else labels[j] == GOOD)
        ]
        if len(good) != 1:
            return len(good) == 2
        block, neighbour = blocks[i], blocks[good[0]]
        return (
            labels[i] == LIKELY
            or (block.is_heading and good[0] > i)
            or 0 < block.container == neighbour.container
        )

    return [
        label == GOOD or (label != BAD and inherits_good(i))
        for i, label in enumerate(labels)
    ]


def _forward_fill(values: Sequence[int | None]) -> list[int | None]:
    return list(
        accumulate(
            values, lambda previous, current: previous if current is None else current
        )
    )


def _reject_false_articles(
    blocks: Sequence[Block], first_labels: Sequence[str]
) -> list[str]:
    """Relabel suspect articles as BAD if the rest of the page has more text or higher-confidence text.

    An article is suspect if it is nested in apparent boilerplate or is a teaser (a linked heading with no GOOD block).
    """
    labels = list(first_labels)

    def get_body_blocks() -> list[tuple[Block, str]]:
        return [
            (block, label)
            for block, label in zip(blocks, labels)
            if label != BAD and not block.is_heading
        ]

    def reject_suspects(
        is_suspect: Callable[[Block], bool], is_preferred: Callable[[Block, str], bool]
    ) -> None:
        length_diff = sum(
            len(block.text) if is_suspect(block) else -len(block.text)
            for block, _ in get_body_blocks()
        )
        if length_diff < 0 or any(
            is_preferred(block, label)
            for block, label in get_body_blocks()
            if not is_suspect(block)
        ):
            labels[:] = [
                BAD if is_suspect(block) else label
                for block, label in zip(blocks, labels)
            ]

    # A tagline may precede a layout wrapper, but several paragraphs suggest the main text has already started.
    leading_blocks = takewhile(
        lambda block: not block.is_wrapped, (block for block, _ in get_body_blocks())
    )
    has_leading_prose = (
        sum(block.text.endswith(_FULL_STOPS) for block in leading_blocks) > 1
    )
    reject_suspects(
        lambda block: block.is_wrapped,
        lambda block, label: has_leading_prose
        or block.region >= Region.MAIN
        or label in (GOOD, LIKELY),
    )

    first_blocks = {
        block.article: (block.is_heading, label)
        for block, label in zip(blocks[::-1], labels[::-1])
    }
    teasers = {
        article
        for article, first_block in first_blocks.items()
        if article and first_block == (True, BAD)
    }
    teasers -= {block.article for block, label in get_body_blocks() if label == GOOD}
    reject_suspects(
        lambda block: block.article in teasers,
        lambda block, label: block.article > 0 or label == GOOD,
    )
    return labels


def _apply_page_context(
    blocks: Sequence[Block], first_labels: Sequence[str]
) -> tuple[list[str], bool]:
    """Return the labels adjusted for page-level context, and whether the page has a marked article.

    Text outside the highest-confidence region is BAD, except for a heading immediately before it. Without a marked
    article, SPARSE blocks are BAD unless they share a container with a GOOD block, and if the page has no GOOD block,
    its longest candidate is promoted to GOOD, preferring LIKELY blocks.
    """
    candidates = [i for i, label in enumerate(first_labels) if label != BAD]
    body = [i for i in candidates if not blocks[i].is_heading] or candidates
    best_region = max((blocks[i].region for i in body), default=Region.UNMARKED)
    selected = [
        i
        for i in candidates
        if blocks[i].region >= best_region or blocks[i].region is Region.ARTICLE_HEADER
    ]
    if (
        selected
        and not blocks[selected[0]].is_heading
        and selected[0] - 1 in candidates
        and blocks[selected[0] - 1].is_heading
    ):
        selected.insert(0, selected[0] - 1)
    labels = [BAD] * len(blocks)
    for i in selected:
        labels[i] = first_labels[i]
    if best_region is Region.ARTICLE:
        return labels, True

    if selected and GOOD not in labels:
        labels[
            max(selected, key=lambda i: (labels[i] == LIKELY, len(blocks[i].text)))
        ] = GOOD
    good_containers = {
        block.container for block, label in zip(blocks, labels) if label == GOOD
    } - {0}
    isolated_mask = (
        label == SPARSE and block.container not in good_containers
        for block, label in zip(blocks, labels)
    )
    return [
        BAD if is_isolated else label
        for is_isolated, label in zip(isolated_mask, labels)
    ], False
