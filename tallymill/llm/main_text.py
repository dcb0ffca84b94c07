"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by link density, length and stop-word density.
The second labels each undecided block from its nearest classified neighbours (based on Pomikalek,
"Removing Boilerplate and Duplicate Content from Web Corpora", 2011).

Adverts, notices and reader comments are often well-formed prose, so the first pass also uses the
block's position in the markup. When an article is detected, its boundaries count as ``GOOD``
neighbours, so it is retained even if it is a single line or a table.
"""

import string
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import annotate
from tallymill.llm.html_blocks import Block, parse_page
from tallymill.llm.page_layout import (
    HEADINGS,
    find_containers,
    find_articles,
    find_boilerplate,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it its not of on or she that the
    their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich
    sie und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sont sur un une
    al como con del el las lo los más no para pero por se su sus una y
    """.split())

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
OPEN = "open"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.5
    short: int = 70
    long: int = 160
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: Set[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool = False) -> str:
        """Return ``GOOD`` or ``BAD``, or ``LIKELY`` or ``OPEN`` if the block needs context."""
        if block.link_density > self.max_link_density:
            is_linked_line = block.links == 1 and block.element.tag in ("p", *HEADINGS)
            return OPEN if in_article and is_linked_line else BAD
        if len(block.text) < self.short:
            return OPEN if in_article or "©" not in block.text else BAD
        words = [word.strip(string.punctuation) for word in block.text.lower().split()]
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density < self.few_stop_words or block.text.startswith("©"):
            return OPEN if in_article else BAD
        return (
            GOOD
            if density >= self.many_stop_words and len(block.text) >= self.long
            else LIKELY
        )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add ``text``: the ``GOOD`` blocks in document order, space-separated, with entities decoded.

    The text is empty for null, empty and boilerplate-only pages. Malformed HTML is parsed on a
    best-effort basis. Each row is processed in full and independently, without a shuffle. An
    existing ``text`` column is overwritten.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        return (
            [(main_text(page, rules),) for page in batch.to_pylist()]
            for batch in batches
        )

    return annotate(pages, html, "text string", extract)


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page."""
    blocks, elements = parse_page(html)
    boilerplate = find_boilerplate(blocks, elements)
    labels = [
        BAD if block.element in boilerplate else rules.label(block) for block in blocks
    ]
    articles = find_articles(
        blocks, elements, boilerplate, [x in (GOOD, LIKELY) for x in labels]
    )
    content = []
    for span in [article.span for article in articles] or [elements[0].span]:
        span_blocks, span_labels = (
            blocks[span.start : span.stop],
            labels[span.start : span.stop],
        )
        for index, block in enumerate(span_blocks):
            if (
                articles
                and span_labels[index] == BAD
                and block.element not in boilerplate
            ):
                span_labels[index] = rules.label(block, in_article=True)
        final_labels = propagate_labels(
            span_blocks, span_labels, GOOD if articles else BAD
        )
        content += [
            block.text
            for block, label in zip(span_blocks, final_labels)
            if label == GOOD
        ]
    return " ".join(content)


def propagate_labels(
    blocks: list[Block], labels: list[str], boundary_label: str
) -> list[str]:
    """Resolve undecided labels from their neighbours, using ``boundary_label`` beyond both ends.

    This is the second pass. An ``OPEN`` block becomes ``GOOD`` between two ``GOOD`` neighbours. One
    is enough for a ``LIKELY`` block or within an article, and a heading is kept with the text that
    follows it. Sibling blocks take precedence, so an advert between two paragraphs does not cause
    them to be dropped.
    """
    if boundary_label == BAD and GOOD not in labels and LIKELY in labels:
        likely_indices = (
            index for index, label in enumerate(labels) if label == LIKELY
        )
        longest_index = max(likely_indices, key=lambda index: len(blocks[index].text))
        labels = [*labels[:longest_index], GOOD, *labels[longest_index + 1 :]]
    containers = find_containers(blocks)
    good_containers = {
        container for container, label in zip(containers, labels) if label == GOOD
    }
    if boundary_label == GOOD:
        good_containers.update(containers[:1], containers[-1:])
    prev_labels = _forward_fill_labels(labels, boundary_label)
    next_labels = _forward_fill_labels(reversed(labels), boundary_label)[::-1]

    final_labels = []
    for block, label, container, prev_label, next_label in zip(
        blocks, labels, containers, prev_labels, next_labels
    ):
        if label in (LIKELY, OPEN):
            min_neighbours = 1 if label == LIKELY or boundary_label == GOOD else 2
            is_content_heading = block.element.tag in HEADINGS and next_label == GOOD
            is_good = (
                container in good_containers
                or is_content_heading
                or (prev_label, next_label).count(GOOD) >= min_neighbours
            )
            label = GOOD if is_good else BAD
        final_labels.append(label)
    return final_labels


def _forward_fill_labels(labels: Iterable[str], boundary_label: str) -> list[str]:
    filled = accumulate(
        labels, lambda last, x: x if x in (GOOD, BAD) else last, initial=boundary_label
    )
    return list(filled)[1:]
