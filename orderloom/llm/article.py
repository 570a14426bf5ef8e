"""Main content extraction: separate a page's article from its site template and boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from orderloom.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, Block, Element, Page

# Boost the container of the first paragraph after the title, so long comment sections don't outscore the article.
OPENING_WEIGHT = 3


def map_blocks_to_containers(page: Page) -> dict[Block, Element]:
    """Map each non-boilerplate block to its nearest enclosing container."""
    containers = _map_elements_to_containers(page)
    return {
        block: containers[block.element]
        for block in page.blocks
        if block.element in containers
    }


def extract_article_text(
    page: Page,
    template_tokens: Collection[int] = (),
    typical_sizes: Mapping[int, float] | None = None,
) -> str:
    """Return the title and the text blocks of the main container, one per line.

    The main container is the one that typically holds the most text on this site. Containers missing
    from ``typical_sizes`` are scored by their text on this page. If the page has ``article`` or ``main``
    elements, the search is restricted to them, and the result is expanded to the enclosing ``article``.
    Blocks in ``template_tokens`` are dropped, except for the title. They are kept if they outweigh the
    page-specific text, which indicates that the site's pages are duplicates or near-duplicates.
    """
    containers = _map_elements_to_containers(page)
    typical_sizes = typical_sizes or {}
    candidates = {
        block: containers[block.element]
        for block in page.blocks
        if block.element in containers and not _is_link_block(block)
    }
    content_blocks = {
        block: container
        for block, container in candidates.items()
        if block.token not in template_tokens
    }
    main = _find_main_container(
        page, list(dict.fromkeys(containers.values())), content_blocks, typical_sizes
    )
    blocks = _prepend_title(
        page, _select_article_blocks(page, main, candidates), content_blocks
    )
    content_chars = sum(len(block.text) for block in blocks if block in content_blocks)
    template_chars = sum(len(block.text) for block in blocks) - content_chars
    if content_chars and template_chars <= max(
        content_chars, typical_sizes.get(main.token, 0)
    ):
        blocks = [
            block
            for block in blocks
            if block in content_blocks or block.element.tag == "h1"
        ]
    return "\n".join(block.text for block in blocks)


def _map_elements_to_containers(page: Page) -> dict[Element, Element]:
    """Map non-boilerplate elements to containers. Single-block sibling leaves sharing a label count as paragraphs."""
    block_counts = Counter(block.element for block in page.blocks)
    parents = {element.parent for element in page.elements}
    leaves = {
        element
        for element, count in block_counts.items()
        if count == 1 and element not in parents
    }
    sibling_counts = Counter(
        (leaf.parent, leaf.label) for leaf in leaves if leaf.tag != "article"
    )
    containers = {}
    boilerplate = _find_boilerplate(page)
    for element in page.elements:
        if element not in boilerplate:
            is_text = element.tag in TEXT_TAGS or (
                element in leaves and sibling_counts[element.parent, element.label] > 1
            )
            containers[element] = containers[element.parent] if is_text else element
    return containers


def _find_main_container(
    page: Page,
    containers: Sequence[Element],
    content_blocks: Mapping[Block, Element],
    typical_sizes: Mapping[int, float],
) -> Element:
    sizes, opening, after_title = Counter(), None, False
    for block, container in content_blocks.items():
        sizes[container] += block.unlinked_chars
        if after_title and not opening and block.element is not container:
            opening = container
        after_title |= block.element.tag == "h1"

    def score_container(container: Element) -> tuple[float, int]:
        return (
            typical_sizes.get(container.token, sizes[container])
            * (OPENING_WEIGHT if container is opening else 1),
            sizes[container],
        )

    semantic_elements = _find_subtree_elements(
        page, lambda element: element.tag in ("article", "main")
    )
    return max(
        [container for container in containers if container in semantic_elements]
        or containers,
        key=score_container,
    )


def _select_article_blocks(
    page: Page, main: Element, candidates: Mapping[Block, Element]
) -> list[Block]:
    """Select the blocks of the ``article`` enclosing ``main``, or else the block range spanning its sections."""
    article = main
    while article and article.tag != "article":
        article = article.parent
    if article:
        article_elements = _find_subtree_elements(
            page, lambda element: element is article
        )
        return [block for block in candidates if block.element in article_elements]

    def is_section(container: Element) -> bool:
        return container.token == main.token or (
            container.parent is main.parent and container.tag == main.tag == "section"
        )

    indices = [
        i for i, container in enumerate(candidates.values()) if is_section(container)
    ]
    return list(candidates)[indices[0] : indices[-1] + 1] if indices else []


def _prepend_title(
    page: Page, blocks: list[Block], content_blocks: Collection[Block]
) -> list[Block]:
    """Prepend the nearest preceding ``h1`` and the sibling paragraphs after it, unless ``blocks`` has a title."""
    if not blocks or any(block.element.tag == "h1" for block in blocks):
        return blocks
    preceding = [
        block
        for block in page.blocks[: page.blocks.index(blocks[0])]
        if block in content_blocks
    ]
    title_indices = [
        i
        for i, block in enumerate(preceding)
        if block.element.tag == "h1" and block.unlinked_chars
    ]
    if not title_indices:
        return blocks
    title, *between = preceding[title_indices[-1] :]
    return [
        title,
        *(
            b
            for b in between
            if b.element.tag == "p" and b.element.parent is title.element.parent
        ),
        *blocks,
    ]


def _find_boilerplate(page: Page) -> set[Element]:
    """Find boilerplate elements, exempting non-``header`` wrappers of ``main`` or of the title and most of the text."""
    char_counts = Counter()
    has_main = set()
    has_title = set()
    for block in page.blocks:
        char_counts[block.element] += block.unlinked_chars
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        for tag, ancestors in (("main", has_main), ("h1", has_title)):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    wrappers = has_main | {
        element for element in has_title if 2 * char_counts[element] > char_counts[None]
    }
    return _find_subtree_elements(
        page,
        lambda element: element.furniture
        and (element not in wrappers or element.tag == "header"),
    )


def _find_subtree_elements(
    page: Page, is_root: Callable[[Element], bool]
) -> set[Element]:
    found: set[Element] = set()
    for element in page.elements:
        if element.parent in found or is_root(element):
            found.add(element)
    return found


def _is_link_block(block: Block) -> bool:
    """Return whether a block is a link-only entry, such as a menu item, rather than a heading or paragraph."""
    return (
        not block.unlinked_chars
        and block.element.tag not in HEADING_TAGS
        and block.element.tag != "p"
    )
