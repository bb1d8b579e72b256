"""Extract the main text of web pages, using per-host templates to remove boilerplate."""

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame

from milepost.llm.html_outline import HEADINGS, PROSE_TAGS, Block, Outline
from milepost.llm.html_templates import (
    deduce_templates,
    describe_slots,
    flat_map_pages,
    extract_host,
    page_outlines,
    assign_slots,
    with_guides,
)
from milepost.sources.folders import discard

_HOST_WEIGHT = 0.9
_MAX_LINK_SHARE = 0.7
_MIN_RELATIVE_NOVELTY = 0.3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each ``page_id, url, html`` row.

    The article is the part of the template whose slots contain the most page-specific text.
    Template text, link lists, slots with rotating notices and elements marked up as menus, ads,
    forms, comments or similar are removed from it. A page with no template, because it has no host
    or is its host's only page, is treated as a single slot and scored on its own blocks. An article
    duplicated across pages is returned for each of them.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null HTML or a page with no article yields an empty string.
    Duplicate rows and null ids each produce their own row, ties go to the earlier part of the page,
    and other columns are ignored. A host's pages are never grouped into a single task.
    """

    def extract_article(
        page_id: int, url: str, html: str | None, guide: dict
    ) -> Iterator[tuple]:
        page = _SlottedPage(Outline(html or ""), guide)
        yield page_id, url, "\n\n".join(page.article_texts())

    outlines = page_outlines(pages)
    guides = describe_slots(outlines, deduce_templates(outlines))
    pages_with_guides = with_guides(
        pages.select("page_id", "url", "html", extract_host()), guides, "left"
    )
    discard(outlines)
    return flat_map_pages(
        pages_with_guides.drop("host"),
        extract_article,
        "page_id bigint, url string, text string",
    )


class _SlottedPage:
    """A page whose text blocks are mapped to the slots of its host's template."""

    def __init__(self, outline: Outline, guide: dict):
        self._elements = outline.elements
        self._tokens = outline.tokens
        self._template = guide.get("template", {})
        self._slots = guide.get("slots", {})
        self._page_sets = guide.get("page_sets", {})
        slots = map(str, assign_slots(outline.tokens, self._template))
        self._blocks = list(zip(outline.blocks, slots, strict=True))

    def article_texts(self) -> list[str]:
        """Return the text of each article block, excluding boilerplate."""
        root_index = self._article_root()
        root = self._elements[root_index]
        article_indices = {root_index}
        for index, element in enumerate(self._elements):
            # An article split by ads continues in a sibling element with the same name.
            is_continuation = root.name and (element.parent, element.role) == (
                root.parent,
                root.role,
            )
            if element.parent in article_indices or is_continuation:
                article_indices.add(index)
        blocks = [
            (block, slot)
            for block, slot in self._blocks
            if (block.element in article_indices and not self._is_furniture(block))
            or self._heads(block, root_index)
        ]
        totals = self._totals(blocks)
        duplicated_blocks = self._copied(root_index, blocks)
        return [
            block.text
            for block, slot in blocks
            if block in duplicated_blocks or self._is_own(block, slot, totals)
        ]

    def _totals(self, blocks: list[tuple[Block, str]]) -> Counter:
        totals = Counter()
        for slot in {slot for _, slot in blocks}:
            totals.update(self._slots.get(slot))
        return totals

    def _copied(
        self, container_index: int, blocks: list[tuple[Block, str]]
    ) -> set[Block]:
        """Return blocks that look like template text only because their article is duplicated.

        Blocks shared by a subset of the pages with this container are grouped by page set. A group
        is article content if it contains the title. It also qualifies if it is longer than the
        page-specific text, and either fills a slot that other pages use for their content or
        dropping it would leave only headings. Other groups are optional template fragments.
        """
        groups = defaultdict(list)
        for block, _ in blocks:
            if self._is_fixed(block):
                groups[self._page_sets[str(self._tokens[block.position])]].append(block)
        if groups:
            groups.pop(self._page_set_around(container_index), None)
        if not groups:
            return set()
        totals = self._totals(blocks)
        variable_blocks = [
            (block, slot) for block, slot in blocks if not self._is_fixed(block)
        ]
        content_blocks = [
            block
            for block, slot in variable_blocks
            if self._is_own(block, slot, totals)
        ]
        content_chars = sum(len(block.text) for block in content_blocks)
        has_body = any(
            self._elements[block.element].tag not in HEADINGS
            for block in content_blocks
        )
        duplicated_blocks = set()
        for page_set, group in groups.items():
            has_title = any(
                self._elements[block.element].tag == "h1" for block in group
            )
            is_longer = (
                sum(len(block.text) - block.link_chars for block in group)
                > content_chars
            )
            fills_slot = any(
                self._page_set_around(block.element) != page_set for block in group
            )
            if has_title or (is_longer and (fills_slot or not has_body)):
                duplicated_blocks.update(group)
        return duplicated_blocks

    def _page_set_around(self, index: int) -> int | None:
        """Return the page set of the nearest template element at or above the given element."""
        while index and str(self._elements[index].role) not in self._page_sets:
            index = self._elements[index].parent
        return self._page_sets.get(str(self._elements[index].role))

    def _article_root(self) -> int:
        """Return the index of the top-scoring container, or its enclosing ``<article>`` if any."""
        parents = {element.parent for element in self._elements}
        sibling_counts = Counter(
            (element.parent, element.role) for element in self._elements
        )
        blocks_by_container = defaultdict(list)
        for block, slot in self._blocks:
            index = self._elements[block.element].container
            container = self._elements[index]
            # Group same-role siblings under their parent if they are sections or leaf elements.
            is_section_or_leaf = container.tag == "section" or index not in parents
            if (
                is_section_or_leaf
                and sibling_counts[container.parent, container.role] > 1
            ):
                index = self._elements[container.parent].container
            if not self._elements[block.element].furniture:
                blocks_by_container[index].append((block, slot))
        best_index = max(
            blocks_by_container,
            key=lambda i: self._prose(i, blocks_by_container[i]),
            default=0,
        )
        index = best_index
        while index and self._elements[index].tag != "article":
            index = self._elements[index].parent
        return index or best_index

    def _prose(self, container_index: int, blocks: list[tuple[Block, str]]) -> float:
        """Score a container by non-link content length, blended with the host average if known."""
        duplicated_blocks = self._copied(container_index, blocks)
        content_blocks = [
            block
            for block, _ in blocks
            if block in duplicated_blocks or not self._is_fixed(block)
        ]
        page_score = 1 + sum(
            len(block.text) - block.link_chars for block in content_blocks
        )
        n_occurrences = self._template.get(str(self._elements[container_index].role))
        if not n_occurrences:
            return page_score
        slots = {slot for _, slot in blocks} & self._slots.keys()
        host_score = sum(self._slots[slot]["fresh"] for slot in slots) / n_occurrences
        return host_score**_HOST_WEIGHT * page_score ** (1 - _HOST_WEIGHT)

    def _is_fixed(self, block: Block) -> bool:
        return str(self._tokens[block.position]) in self._template

    def _is_furniture(self, block: Block) -> bool:
        element = self._elements[block.element]
        boilerplate = self._elements[element.furniture]
        is_title = (
            element.tag in HEADINGS and "header" in boilerplate.tag + boilerplate.name
        )
        return bool(
            self._elements[boilerplate.parent].furniture
            if is_title
            else element.furniture
        )

    def _heads(self, block: Block, root_index: int) -> bool:
        """Check whether a block is a title located just outside the article's container."""
        element = self._elements[block.element]
        if (
            element.tag != "h1"
            or block.element > root_index
            or self._is_furniture(block)
        ):
            return False
        root_parent = self._elements[root_index].parent
        # An <h1> in a header outside <main> would be the site name rather than the article title.
        may_be_wrapped = self._elements[root_parent].tag == "main"
        is_wrapped = self._elements[element.parent].parent == root_parent
        return element.parent == root_parent or (may_be_wrapped and is_wrapped)

    def _is_own(self, block: Block, slot: str, totals: Counter) -> bool:
        # If most of the article is static text, it is duplicated content rather than boilerplate.
        if self._is_fixed(block):
            return 2 * totals["fixed"] > totals["chars"]
        element = self._elements[block.element]
        slot_stats = self._slots.get(slot)
        if element.tag in HEADINGS:
            return True
        if block.link_chars > _MAX_LINK_SHARE * len(block.text):
            if slot_stats:
                return slot_stats["linked"] <= _MAX_LINK_SHARE * slot_stats["chars"]
            return element.tag == "p"
        if not slot_stats or (element.tag in PROSE_TAGS and not element.name):
            return True
        novelty_ratio = totals["fresh"] / totals["chars"]
        return (
            slot_stats["fresh"]
            >= _MIN_RELATIVE_NOVELTY * novelty_ratio * slot_stats["chars"]
        )
