"""Main text extraction from web pages using minimum-cut labelling.

A log-linear classifier computes the cost of labelling each text block as content or boilerplate.
Those costs become the block's capacities to the source and sink of a flow network. Consecutive
blocks and DOM siblings are connected by edges weighted by their proximity in the tree. The minimum
cut gives the labelling with the lowest total cost, so a one-word line surrounded by prose is kept,
while a sentence surrounded by menus is dropped.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.html_blocks import Block, Element, parse_blocks
from siftwell.llm.min_cut import min_cut_source_side

# Default feature weights for a block's log-odds of being content. `block_training` refits them.
BLOCK_WEIGHTS = {
    "bias": -3.5,
    "log_words": 0.5,
    "links": -6.0,
    "prose_tag": 0.5,
    "title": 3.0,
    "ends_sentence": 0.3,
    "copyright": -1.5,
    "in_core": 4.5,
    "in_landmark": 0.7,
    "beside_article": -2.0,
    "in_furniture": -14.0,
}
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
LANDMARK_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
# Common keywords in tags, classes and roles that mark the article or the boilerplate around it.
LANDMARK_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion foot footer form gdpr header legal login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Weight of a block's text in the main-container score of its parent, grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1.0, 0.5, 0.25)
LONG_BLOCK_WORDS = 90
MAX_TREE_DISTANCE = 8
CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = BLOCK_WEIGHTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Add the main `text` extracted from each page's `html`, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null, empty or has no content yields an empty string. Malformed
    markup is parsed on a best-effort basis. Rows are processed independently, with no shuffle.
    """

    @F.pandas_udf("string")
    def extract_text_udf(html: pd.Series) -> pd.Series:
        return html.map(lambda page: extract_page_text(page or "", weights, smoothness))

    with_text = pages.withColumn("text", extract_text_udf("html"))
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str, weights: Mapping[str, float] = BLOCK_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Extract a page's main text. `smoothness` penalizes adjacent siblings with different labels."""
    elements, blocks = parse_blocks(html)
    # The cut depends only on the difference between a block's two costs, which is its log-odds.
    gains = [
        round(
            CAPACITY_SCALE
            * sum(weights[name] * value for name, value in features.items())
        )
        for features in block_features(elements, blocks)
    ]
    edges = (
        (u, v, round(CAPACITY_SCALE * smoothness * proximity))
        for u, v, proximity in _smoothness_edges(blocks)
    )
    return "\n".join(
        blocks[index].text for index in sorted(min_cut_source_side(gains, edges))
    )


def block_features(
    elements: list[Element], blocks: list[Block]
) -> Iterator[dict[str, float]]:
    """Yield the classifier features of each block, with the same keys as `BLOCK_WEIGHTS`."""
    landmarks, boilerplate = _classify_regions(elements, blocks)
    eligible = [block for block in blocks if block.element not in boilerplate]
    h1_ancestors = _with_ancestors(
        block.element for block in eligible if block.element.box.tag == "h1"
    )
    article_elements = _find_article_elements(elements, h1_ancestors)
    main_elements = _find_main_container(
        elements, eligible, h1_ancestors, article_elements
    )
    for block in blocks:
        yield {
            "bias": 1.0,
            "log_words": math.log1p(min(block.text.count(" ") + 1, LONG_BLOCK_WORDS)),
            "links": block.link_share**2,
            "prose_tag": block.element.box.tag in PROSE_TAGS,
            "title": block.element.box.tag == "h1",
            "ends_sentence": block.text[-1] in ".!?。",
            "copyright": "©" in block.text,
            "in_core": block.element in main_elements,
            "in_landmark": block.element in landmarks,
            "beside_article": bool(article_elements)
            and block.element not in article_elements,
            "in_furniture": block.element in boilerplate,
        }


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _with_ancestors(elements: Iterator[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _classify_regions(
    elements: list[Element], blocks: list[Block]
) -> tuple[set[Element], set[Element]]:
    """Return the article landmark elements and the boilerplate elements, based on the markup.

    An element that wraps the article is not treated as boilerplate because of its name: sites put
    entire pages inside a form or a `has-sidebar` layout, and leave menu tags unclosed.
    """
    h1_ancestors = _with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    wrappers = _with_ancestors(
        element
        for element in elements
        if element.tag in ("html", "body", "main")
        or (element.tag == "article" and element in h1_ancestors)
    )
    char_counts: Counter[Element | None] = Counter()
    for block in blocks:
        char_counts[block.element] += _count_non_link_chars(block)
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]

    landmarks, boilerplate = set(), set()
    for element in elements:
        names = {word.lower() for word in NAME_TOKEN_PATTERN.findall(element.names)} | {
            element.tag
        }
        in_landmark = element.parent in landmarks or not names.isdisjoint(
            LANDMARK_NAMES
        )
        if in_landmark:
            landmarks.add(element)
        if in_landmark and element in h1_ancestors:
            names.discard("header")
        has_main_text = (
            element in h1_ancestors and 2 * char_counts[element] > char_counts[None]
        )
        is_wrapper = element in wrappers or (
            has_main_text and element.tag not in BOILERPLATE_TAGS
        )
        if element.parent in boilerplate or not (
            is_wrapper or names.isdisjoint(BOILERPLATE_NAMES)
        ):
            boilerplate.add(element)
    return landmarks, boilerplate


def _find_article_elements(
    elements: list[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Return every `article` or `main` element that contains an `h1`, and its descendants."""
    article_elements = set()
    for element in elements:
        if element.parent in article_elements or (
            element.tag in LANDMARK_TAGS and element in h1_ancestors
        ):
            article_elements.add(element)
    return article_elements


def _find_main_container(
    elements: list[Element],
    blocks: list[Block],
    h1_ancestors: set[Element],
    article_elements: set[Element],
) -> set[Element]:
    """Return the subtree with the most non-link text, expanded to matching siblings or its article."""
    text_scores: Counter[Element] = Counter()
    for block in blocks:
        container = block.element.box
        for weight in ANCESTOR_SCORE_WEIGHTS:
            container = (container.parent or container).box
            text_scores[container] += weight * _count_non_link_chars(block)
            if not container.parent:
                break
    if not text_scores:
        return set()

    def score_container(element: Element) -> float:
        n_signals = (element in h1_ancestors) + (element.tag in LANDMARK_TAGS)
        return text_scores[element] * 2 ** (
            n_signals - (element.tag in ("html", "body"))
        )

    # Prefer a container inside an explicitly marked article, even if the article is short.
    best = max(
        text_scores,
        key=lambda element: (element in article_elements, score_container(element)),
    )
    article = best
    while article and article.tag != "article":
        article = article.parent
    sibling_key = (
        (best.parent, best.tag, best.names)
        if best.names or best.tag == "section"
        else None
    )
    main_elements = {article or best}
    for element in elements:
        if (
            element.parent in main_elements
            or (element.parent, element.tag, element.names) == sibling_key
        ):
            main_elements.add(element)
    return main_elements


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of blocks that should share a label, with a proximity from 0 to 1."""
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            yield index - 1, index, 2 / max(
                2, _tree_distance(blocks[index - 1].element.box, box)
            )
        # Connect siblings even when nested content, such as an ad, separates them.
        sibling = last_child.get(box.parent, index)
        if sibling < index - 1:
            yield sibling, index, 0.5
        last_child[box.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
