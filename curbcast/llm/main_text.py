"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestor containers.
Container scores are then discounted by link density. The highest-scoring container is selected, together with any
siblings that continue the article.
"""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from curbcast.llm.frames import with_text_columns
from curbcast.llm.page_tree import (
    CONTAINER_TAGS,
    BOILERPLATE_KEYWORDS,
    TextBlock,
    Element,
    PageTree,
)

ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Elements that are treated as menus when their text is mostly links.
MENU_LIKE_TAGS = frozenset("div dl ol section table ul".split())
# Tokens in a class, id or role attribute that indicate article content.
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

CHARS_PER_POINT = 100
# Fraction of a paragraph's score propagated to each ancestor container, nearest first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for a container whose tag or, failing that, name tokens indicate article content.
ARTICLE_TAG_FACTOR = 4
ARTICLE_NAME_FACTOR = 1.5
# Score bonus and paragraph score multiplier for a container that holds a headline.
HEADLINE_SCORE = 10
HEADLINE_FACTOR = 3
# Minimum direct score for a sibling of the best container, as a fraction of the best score and as an absolute value.
MIN_SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the `main_text` result as `text` and its length in code points as `n_chars`, without a shuffle.

    A null page yields empty text.
    """

    def extract_batch(html_pages: list[str]) -> list[tuple[str, int]]:
        return [(text, len(text)) for text in map(main_text, html_pages)]

    return with_text_columns(pages, html, extract_batch, "text string, n_chars bigint")


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed, so a page with only
    boilerplate yields an empty string. Malformed markup is parsed on a best-effort basis, at any nesting depth.
    If containers tie on score, the first is selected.
    """
    tree = PageTree(html)
    boilerplate = _collect_subtrees(tree, _find_boilerplate_elements(tree))
    blocks = [block for block in tree.blocks if block.element not in boilerplate]
    char_counts = _sum_by_subtree(tree, blocks, lambda block: len(block.text))
    link_char_counts = _sum_by_subtree(tree, blocks, lambda block: block.link_chars)
    link_density = {
        element: link_char_counts[element] / count
        for element, count in char_counts.items()
    }
    direct_scores = _score_containers(tree, blocks)
    scores = {
        container: score * _container_weight(container) * (1 - link_density[container])
        for container, score in _propagate_scores(direct_scores).items()
    }
    if not any(scores.values()):
        return ""

    article_roots = _select_article_elements(
        tree, blocks, scores, direct_scores, link_density
    )
    content = _collect_subtrees(tree, article_roots)
    menu_candidates = (
        element for element in content - article_roots if element.tag in MENU_LIKE_TAGS
    )
    content -= _collect_subtrees(
        tree,
        (
            element
            for element in menu_candidates
            if link_density.get(element, 0) > MAX_LINK_DENSITY
        ),
    )
    return "\n\n".join(block.text for block in blocks if block.element in content)


def _collect_subtrees(tree: PageTree, roots: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    collected = set(roots)
    for element in tree.elements if collected else ():
        if element.parent in collected:
            collected.add(element)
    return collected


def _sum_by_subtree(
    tree: PageTree, blocks: list[TextBlock], value_fn: Callable[[TextBlock], int]
) -> Counter:
    """Sum `value_fn` over the blocks in each element's subtree, omitting elements that contain none."""
    totals = Counter()
    for block in blocks:
        totals[block.element] += value_fn(block)
    for element in reversed(tree.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _is_headline(block: TextBlock) -> bool:
    return block.element.tag == "h1" and block.link_chars == 0


def _count_headlines(tree: PageTree, blocks: list[TextBlock]) -> Counter:
    return _sum_by_subtree(tree, list(filter(_is_headline, blocks)), lambda block: 1)


def _find_boilerplate_elements(tree: PageTree) -> list[Element]:
    """Return the elements whose tag or name tokens mark them as boilerplate.

    There are exceptions: a header inside the article that holds its title, and a form or misleadingly named
    container that holds the headline and most of the text, which is just a page wrapper.
    """
    char_counts = _sum_by_subtree(tree, tree.blocks, lambda block: len(block.text))
    headline_counts = _count_headlines(tree, tree.blocks)
    article_elements = _collect_subtrees(
        tree, (element for element in tree.elements if element.tag in ARTICLE_TAGS)
    )

    def is_boilerplate(element: Element) -> bool:
        if element.tag in ("html", "body", "main"):
            return False
        if element.tag == "header" or "header" in element.names:
            return not (element in article_elements and element in headline_counts)
        if (
            element.tag in CONTAINER_TAGS
            and element in headline_counts
            and 2 * char_counts[element] > char_counts[tree.elements[0]]
        ):
            return False
        return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            element.names
        )

    return list(filter(is_boilerplate, char_counts))


def _score_containers(tree: PageTree, blocks: list[TextBlock]) -> Counter:
    """Compute each container's direct score by assigning every paragraph's score to its nearest container."""
    block_counts = _sum_by_subtree(tree, blocks, lambda block: 1)
    scores, headline_containers = Counter(), set()
    for block in blocks:
        element = block.element
        # Treat an unweighted div or td that holds a single text block as a paragraph.
        is_paragraph = (
            element.tag in ("div", "td")
            and block_counts[element] == 1
            and _container_weight(element) == 1
        )
        container = (element.parent if is_paragraph else element).container
        scores[container] += (
            1 + block.text.count(",") + len(block.text) / CHARS_PER_POINT
        )
        if _is_headline(block):
            headline_containers.add(container)
    for container in headline_containers:
        scores[container] = HEADLINE_FACTOR * scores[container] + HEADLINE_SCORE
    return scores


def _propagate_scores(direct_scores: Counter) -> Counter:
    scores = Counter()
    for container, direct_score in direct_scores.items():
        for weight in ANCESTOR_SCORE_WEIGHTS:
            scores[container] += direct_score * weight
            if container.parent is None:
                break
            container = container.parent.container
    return scores


def _container_weight(container: Element) -> int:
    if container.tag in ARTICLE_TAGS:
        return ARTICLE_TAG_FACTOR
    return 1 if ARTICLE_KEYWORDS.isdisjoint(container.names) else ARTICLE_NAME_FACTOR


def _select_article_elements(
    tree: PageTree,
    blocks: list[TextBlock],
    scores: dict[Element, float],
    direct_scores: Counter,
    link_density: dict[Element, float],
) -> set[Element]:
    """Select the best container, expanded to its enclosing `<article>` or plain wrappers, and qualifying siblings."""
    best = max(scores, key=scores.get)
    sibling_threshold = max(MIN_SIBLING_SCORE_RATIO * scores[best], MIN_SIBLING_SCORE)
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    block_counts = _sum_by_subtree(tree, blocks, lambda block: 1)
    while best.parent and block_counts[best.parent] == block_counts[best]:
        best = best.parent
    headline_counts = _count_headlines(tree, blocks)
    can_match_markup = article is None and (best.tag == "section" or best.classes != "")

    def is_continuation(sibling: Element) -> bool:
        if link_density[sibling] > MAX_LINK_DENSITY:
            return False
        if sibling.tag not in CONTAINER_TAGS:
            # Include standalone headings and paragraphs unless an <article> tag already delimits the content.
            return article is None
        has_same_markup = can_match_markup and (sibling.tag, sibling.classes) == (
            best.tag,
            best.classes,
        )
        return (
            has_same_markup
            or direct_scores[sibling] >= sibling_threshold
            or (sibling in headline_counts and best not in headline_counts)
        )

    return {
        best,
        *(
            element
            for element in block_counts
            if element.parent is best.parent and is_continuation(element)
        ),
    }
