"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek 2011).

The first pass classifies each block independently by length, link density and stop word density. Page structure
then adjusts the label by one level: paragraphs in the containers with the most content are promoted, and blocks
outside those containers are demoted. The second pass resolves each undecided block from its nearest decided
neighbours. No element is kept in full based only on its tag or attributes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from txlake.llm.html_blocks import Block, Container, split_blocks
from txlake.llm.tables import text_bytes
from txlake.llm.windows import iter_rows

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be because been but by can do for from had has have he her his i if
    in into is it its more no not of on one or our out she so than that the their them then there these they this
    to up was we were what when which who will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im ist mit
    nach nicht noch oder sich sie sind und von war wie wird zu zum zur
    au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour qu que qui se
    son sont sur un une vous
    al como con del el este las lo los más o para pero por su sus una y
    """.split())

# Matches a copyright notice, or an ad label in one of those languages.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\A(advertisement|sponsored|anzeige|publicité|publicidad)\Z",
    re.IGNORECASE,
)

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"

# Container scoring: per-character weight by label, and multipliers for containing the title or having an article keyword.
_LABEL_WEIGHTS = {GOOD: 1.0, NEAR_GOOD: 0.5, SHORT: 0.1, BAD: 0.1}
_TITLE_WEIGHT, _NAME_WEIGHT = 10, 2


@dataclass(frozen=True)
class ExtractionConfig:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.10
    many_stop_words: float = 0.20
    most_links: float = 0.33
    most_links_in_prose: float = 0.80
    stop_words: frozenset[str] = STOP_WORDS


def _is_link_list(block: Block, config: ExtractionConfig) -> bool:
    return block.link_density > (
        config.most_links_in_prose if block.place.prose else config.most_links
    )


def classify_block(block: Block, config: ExtractionConfig) -> str:
    """Return a block's first-pass label, before any adjustment for page structure."""
    if _is_link_list(block, config):
        return BAD
    if len(block.text) < config.short:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(config.stop_words.__contains__, words)) / len(words)
    if stop_density >= config.many_stop_words and len(block.text) > config.long:
        return GOOD
    return NEAR_GOOD if stop_density >= config.few_stop_words else BAD


def inherit(labels: Sequence[str], boundary_label: str) -> list[bool]:
    """Run the second pass and return a keep flag per block. Both ends are padded with ``boundary_label``.

    A run of undecided blocks takes its neighbours' label if they agree. Between a good and a bad neighbour,
    blocks are kept from the good side up to and including the last near-good block.
    """
    padded = [boundary_label, *labels, boundary_label]
    keep_mask = []
    for is_decided, group in groupby(labels, key=lambda label: label in (GOOD, BAD)):
        run = list(group)
        prev_label = padded[len(keep_mask)]
        next_label = padded[len(keep_mask) + len(run) + 1]
        if is_decided:
            keep_mask += [label == GOOD for label in run]
        elif prev_label == next_label:
            keep_mask += [prev_label == GOOD] * len(run)
        else:
            from_good_side = run if prev_label == GOOD else run[::-1]
            keep_count = max(
                (i + 1 for i, label in enumerate(from_good_side) if label == NEAR_GOOD),
                default=0,
            )
            run_mask = [i < keep_count for i in range(len(run))]
            keep_mask += run_mask if prev_label == GOOD else run_mask[::-1]
    return keep_mask


def _flag_boilerplate(blocks: Sequence[Block], config: ExtractionConfig) -> list[bool]:
    """Return a boilerplate flag per block, ignoring wrappers around the titled article or the whole page."""
    title_contexts = [
        block.place
        for block in blocks
        if block.place.heading == "h1" and block.place.box.article
    ]
    title = min(title_contexts, key=lambda context: context.furniture, default=None)
    page_wrapper_depth = min(block.place.furniture for block in blocks) * any(
        b.place.heading == "h1" for b in blocks
    )

    def is_boilerplate(block: Block) -> bool:
        wrapper_depth = (
            title.furniture
            if title and block.place.box.article is title.box.article
            else page_wrapper_depth
        )
        is_notice = (
            not block.place.prose
            and len(block.text) <= config.long
            and _NOTICE_PATTERN.search(block.text)
        )
        return block.place.furniture > wrapper_depth or bool(is_notice)

    return list(map(is_boilerplate, blocks))


def _find_outermost_wrapper(container: Container) -> Container:
    """Return the outermost ancestor that spans exactly the same blocks, or the container itself if there is none."""
    while container.parent and (container.parent.first, container.parent.end) == (
        container.first,
        container.end,
    ):
        container = container.parent
    return container


def _flag_main_content(
    blocks: Sequence[Block], labels: Sequence[str], eligible_mask: Sequence[bool]
) -> list[bool]:
    """Flag the blocks in the highest-scoring container and in sibling containers that continue its content."""
    title_containers = {
        block.place.box for block in blocks if block.place.heading == "h1"
    }
    scores = Counter()
    paragraph_counts = Counter()
    prose_containers = set()
    for block, label in compress(zip(blocks, labels), eligible_mask):
        container, context = block.place.box, block.place
        if not context.prose and container.end - container.first == 1:
            container = (
                container.article
                or _find_outermost_wrapper(container).parent
                or container
            )
        boost = (
            _TITLE_WEIGHT ** (context.prose and container in title_containers)
            * _NAME_WEIGHT**context.named_article
        )
        if label in (GOOD, NEAR_GOOD) or boost > 1:
            scores[container] += len(block.text) * _LABEL_WEIGHTS[label] * boost
        if label in (GOOD, NEAR_GOOD) and context.prose:
            prose_containers.add(container)
            paragraph_counts[container.article] += 1
    if not scores:
        return [False] * len(blocks)

    best = max(scores, key=scores.__getitem__)
    parent = _find_outermost_wrapper(best).parent
    sections = (
        {best.article}
        if best.article
        else {
            best,
            *(
                c
                for c in prose_containers
                if _find_outermost_wrapper(c).parent is parent
            ),
        }
    )
    main_mask = [False] * len(blocks)
    for section in sections:
        for i in range(section.first, min(section.end, len(blocks))):
            # Treat a nested or sibling article as a teaser or comment, unless it holds the body of the main content.
            article = blocks[i].place.box.article
            main_mask[i] = article is best.article or paragraph_counts[article] > max(
                paragraph_counts[best.article], 2
            )
    return main_mask


def _is_paragraph(block: Block) -> bool:
    """Return whether the block is prose or sits directly in an article, section or table cell."""
    return block.place.prose or block.place.box.tag in ("article", "section", "td")


def compute_keep_mask(blocks: Sequence[Block], config: ExtractionConfig) -> list[bool]:
    """Run both passes over a page's blocks and return a keep flag for each."""
    boilerplate_mask = _flag_boilerplate(blocks, config)
    initial_labels = [classify_block(block, config) for block in blocks]
    eligible_mask = [
        not (is_boilerplate or _is_link_list(block, config))
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    main_mask = _flag_main_content(blocks, initial_labels, eligible_mask)
    # Headings often link to their own anchor, so they are exempt from the link density check.
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if main_mask[i]
        and (
            eligible_mask[i]
            and _is_paragraph(block)
            or block.place.heading
            and not boilerplate_mask[i]
        )
    ]

    labels = [
        label if is_eligible else BAD
        for label, is_eligible in zip(initial_labels, eligible_mask)
    ]
    labels = [
        label if is_main or label == BAD else SHORT
        for label, is_main in zip(labels, main_mask)
    ]
    if content_indices:
        # Layout blocks before the title are not main content; the title and the longest paragraph always are.
        if blocks[content_indices[0]].place.heading == "h1":
            labels[: content_indices[0]] = [
                BAD if label == BAD else SHORT for label in labels[: content_indices[0]]
            ]
        elif title_indices := [
            i
            for i in range(content_indices[0])
            if eligible_mask[i] and blocks[i].place.heading == "h1"
        ]:
            labels[title_indices[-1]] = NEAR_GOOD
        longest_index = max(
            range(len(blocks)),
            key=lambda i: len(blocks[i].text) * main_mask[i] * eligible_mask[i],
        )
        confident_flags = (
            initial_labels[i] in (GOOD, NEAR_GOOD)
            or i == longest_index
            or blocks[i].place.heading == "h1"
            for i in content_indices
        )
        promoted_labels = [
            GOOD if is_confident else NEAR_GOOD if eligible_mask[i] else SHORT
            for i, is_confident in zip(content_indices, confident_flags)
        ]
        # Resolve each paragraph against the other main content paragraphs, skipping any blocks in between.
        for i, label, is_kept in zip(
            content_indices, promoted_labels, inherit(promoted_labels, BAD)
        ):
            labels[i] = GOOD if is_kept else label
    return inherit(labels, BAD)


def extract_page_text(
    html: str | None, config: ExtractionConfig = ExtractionConfig()
) -> str:
    """Return the main text of a single page, one block per line."""
    blocks = split_blocks(html or "")
    return (
        "\n".join(
            block.text for block in compress(blocks, compute_keep_mask(blocks, config))
        )
        if blocks
        else ""
    )


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted main ``text``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A page that is null, empty or has no main content yields an empty string. Malformed HTML of any length or
    nesting depth is parsed on a best-effort basis. Rows are processed independently and are not deduplicated.
    Other columns are preserved, but an existing ``text`` column is overwritten. Empty input yields empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = iter_rows([pa.record_batch({"html": batch})])
            yield pa.array(
                (
                    extract_page_text(html.decode(errors="replace"), config)
                    for (html,) in rows
                ),
                pa.string(),
            )

    return pages.withColumn("text", extract_text_udf(text_bytes("html"))).drop("html")
