"""Select the wrapper slots that contain the article and extract each page's text from them."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, takewhile

from xxhash import xxh3_64_intdigest

from lariat.llm.html_tokens import HEADINGS
from lariat.llm.templates import (
    COPY,
    MIN_VARYING_SHARE,
    TEMPLATE_PAGES,
    TEMPLATE_SHARE,
    Outline,
    SiteTexts,
    site_texts,
)
from lariat.llm.wrappers import SLOT, TextBlock, Node, infer_wrapper, is_similar

# Elements that are part of the body text rather than containers for it.
_BODY_TEXT_TAGS = HEADINGS | {
    SLOT,
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
# Elements that may wrap the whole page, regardless of their class.
_CONTAINER_TAGS = frozenset(["div", "form", "section", "table", "td", "tr"])
# Headings of article appendices (comments and related articles) in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|replies|responses|(leser)?kommentare?|commentaires?|comentarios?"
    r"|leave a (comment|reply)|related (articles|posts|stories))( \(\d+\))? ?:?",
    re.IGNORECASE,
)
# Weight for text next to the headline, since a single comment or notice may be longer than the article.
_HEADLINE_WEIGHT = 4
# Distance in tokens between the texts of consecutive list items.
_ITEM_TOKENS = 3


def build_outline(tokens: list[str], host: str = "") -> Outline:
    """Summarize a page for host-level text counts, independently of the pages it is aligned with."""
    root = infer_wrapper([(0, tokens)])
    paths = _hash_node_paths(root)
    parents = {child: node for node in root.walk() for child in node.children}
    slots = [node for node in paths if node.blocks]
    content_slots = set(_iter_content_slots(root))
    articles = [
        node
        for node in root.walk()
        if node.tag == "article" and not content_slots.isdisjoint(node.walk())
    ]
    article = next(filter(_has_headline, articles), None)
    headlines = [
        slot
        for slot in (article or root).walk()
        if slot.blocks and parents[slot].tag == "h1"
    ]
    headline = next(
        (slot for slot in headlines if article or slot in content_slots), None
    )
    if article or not headline:
        anchor = story_root = article or next(iter(articles), root)
    else:
        anchor = story_root = parents[headline]
        while (
            story_root is not root
            and len(content_slots.intersection(story_root.walk())) < 2
        ):
            story_root = parents[story_root]
    story_nodes = set(story_root.walk())
    scored_slots = content_slots & story_nodes if article else content_slots
    slot_blocks = [(slot, block) for slot in slots for block in slot.blocks]
    return Outline(
        template=_text_key(paths[anchor], host),
        headline=(
            _text_key(paths[headline], headline.blocks[0].text) if headline else None
        ),
        keys=[_text_key(paths[slot], block.text) for slot, block in slot_blocks],
        lengths=[
            len(block.text) if slot in scored_slots and not block.is_link else 0
            for slot, block in slot_blocks
        ],
        in_story=[slot in story_nodes for slot, _ in slot_blocks],
    )


def extract_site_main_texts(
    pages: list[list[str]], sites: list[SiteTexts] | None = None
) -> list[str]:
    """Extract the main text from each token stream of one site.

    `sites` holds the template texts for each page. If omitted, `pages` is treated as the whole site.
    Pages that lack the wrapper's article element use a different template and get a separate wrapper.
    """
    if sites is None:
        sites = site_texts(list(map(build_outline, pages)))
    duplicate_pages = {
        index
        for index, site in enumerate(sites)
        if site.frequent != site.fixed
        and build_outline(pages[index]).standing(site.frequent) == COPY
    }
    texts, pending = [""] * len(pages), range(len(pages))
    while pending:
        layout = ArticleLayout(
            infer_wrapper((index, pages[index]) for index in pending),
            sites,
            duplicate_pages,
        )
        texts_by_page = defaultdict(list)
        for block in sorted(layout.article_blocks()):
            texts_by_page[block.page].append(block.text)
        matched_pages = set(layout.article.pages)
        for index in matched_pages:
            texts[index] = " ".join(texts_by_page[index])
        pending = [index for index in pending if index not in matched_pages]
    return texts


class ArticleLayout:
    """Locates the article in a wrapper: the element with the most body text that varies across pages.

    Link text, boilerplate and text shared across pages are ignored. Text length is averaged over an element's
    occurrences, so many reader comments do not outweigh one article.

    Text shared within this batch is used only to locate that element. Template text is then filtered per page
    using `sites`. All pages in `duplicate_pages` count as one story.
    """

    def __init__(
        self, wrapper: Node, sites: list[SiteTexts], duplicate_pages: set[int]
    ):
        self.wrapper = wrapper
        self.sites = sites
        self.paths = _hash_node_paths(wrapper)
        self.parents = {
            child: node for node in wrapper.walk() for child in node.children
        }
        slots = list(_iter_content_slots(wrapper))
        self.stories = _page_content_keys(slots) | dict.fromkeys(duplicate_pages, "")
        self.content = {slot: self._without_template(slot) for slot in slots}
        self.varying = {slot: self._unshared(slot) for slot in slots}
        min_varying_length = MIN_VARYING_SHARE * sum(
            _prose_length(slot.blocks) for slot in slots
        )
        headline_varies = any(
            _has_varying_text(slot) for slot in slots if self.parents[slot].tag == "h1"
        )
        if (
            not headline_varies
            and sum(map(_prose_length, self.varying.values())) < min_varying_length
        ):
            self.varying = {slot: slot.blocks for slot in slots}
        self.article = self._widened(self._densest())

    def article_blocks(self) -> Iterator[TextBlock]:
        """Yield the article's blocks and its headline, wherever it is. Skip template text, link lists and appendices."""
        slots = _iter_content_slots(self._with_neighbours(self.article))
        slots = [slot for slot in slots if len(self._articles_around(slot)) < 2]
        end_positions = self._appendix_starts(slots)
        for slot in slots:
            links = set(self._listed_links(slot))
            for block in self.content[slot]:
                if block not in links and block.position < end_positions.get(
                    block.page, math.inf
                ):
                    yield block
        if not any(self.parents[slot].tag == "h1" for slot in slots):
            yield from self._headlines()

    def _ancestors(self, node: Node) -> Iterator[Node]:
        """Yield the node followed by its ancestors."""
        while node is not None:
            yield node
            node = self.parents.get(node)

    def _articles_around(self, node: Node) -> list[Node]:
        """Return the `article` elements at or above a node, innermost first. A nested one is a reader comment."""
        return [
            ancestor for ancestor in self._ancestors(node) if ancestor.tag == "article"
        ]

    def _is_article_prose(self, slot: Node) -> bool:
        """Return whether a slot is an `article`'s headline or plain body text, which is kept even if repeated."""
        parent = self.parents[slot]
        return (
            parent.signature in _BODY_TEXT_TAGS or parent.tag in ("h1", "th")
        ) and bool(self._articles_around(slot))

    def _without_template(self, slot: Node) -> list[TextBlock]:
        if self._is_article_prose(slot):
            return slot.blocks
        path = self.paths[slot]
        return [
            block
            for block in slot.blocks
            if _text_key(path, block.text) not in self.sites[block.page].fixed
        ]

    def _unshared(self, slot: Node) -> list[TextBlock]:
        """Return the blocks used to locate the article, excluding notices of any length shared by some pages."""
        if self._is_article_prose(slot):
            return slot.blocks
        n_stories = len({self.stories.get(page, page) for page in slot.pages})
        stories_by_text = defaultdict(set)
        for block in self.content[slot]:
            stories_by_text[block.text].add(self.stories.get(block.page, block.page))
        template_threshold = max(TEMPLATE_PAGES, TEMPLATE_SHARE * n_stories)
        return [
            block
            for block in self.content[slot]
            if len(stories_by_text[block.text]) < template_threshold
        ]

    def _densest(self) -> Node:
        lengths = Counter()
        body_nodes = {
            child for node in self.wrapper.walk() for child in _body_text_children(node)
        }
        headline_containers = set()
        for slot, blocks in self.varying.items():
            container = next(
                node for node in self._ancestors(slot) if node not in body_nodes
            )
            lengths[container] += _prose_length(blocks)
            if self.parents[slot].tag == "h1" and _prose_length(blocks):
                headline_containers.add(container)
        candidates = list(filter(self._is_declared, +lengths)) or lengths
        density = {
            node: lengths[node] / _occurrences_per_page(node) for node in candidates
        }
        scores = {
            node: d * (_HEADLINE_WEIGHT if node in headline_containers else 1)
            for node, d in density.items()
        }
        # The headline's container may hold only a lead paragraph, with the body nested deeper.
        best_node = max(scores, key=scores.get, default=self.wrapper)
        return max(best_node.walk(), key=lambda node: density.get(node, 0))

    def _is_declared(self, node: Node) -> bool:
        """Return whether the markup identifies a node as content. Repeated `article`s with no headline are teasers."""
        return any(
            ancestor.tag == "main"
            or (
                ancestor.tag == "article"
                and (not ancestor.repeated or _has_headline(ancestor))
            )
            for ancestor in self._ancestors(node)
        )

    def _widened(self, densest: Node) -> Node:
        """Expand `densest` to its outermost `article`, or else the nearest non-repeating node at or above it."""
        if articles := self._articles_around(densest):
            return articles[-1]
        return next(
            node
            for node in self._ancestors(densest)
            if _occurrences_per_page(node) == 1
        )

    def _with_neighbours(self, body: Node) -> Node:
        """If the headline is an earlier sibling, extend the body back to it and forward over similar siblings."""
        siblings = self.parents[body].children if body in self.parents else [body]
        index = siblings.index(body)
        in_main = body in self.parents and self.parents[body].tag == "main"
        headline_indices = [
            i
            for i, node in enumerate(siblings[:index])
            if node.tag == "h1" or (in_main and _has_headline(node))
        ]
        if not headline_indices or any(
            node.tag in ("article", "h1") for node in body.walk()
        ):
            return body
        following = takewhile(
            lambda node: node.signature == body.signature and is_similar(node, body),
            siblings[index + 1 :],
        )
        return Node(
            "", children=[*siblings[headline_indices[-1] : index + 1], *following]
        )

    def _listed_links(self, slot: Node) -> Iterator[TextBlock]:
        """Yield a slot's blocks if they are mostly link text. Lists share a slot, so each is evaluated separately."""
        tag = self.parents[slot].tag
        groups = [slot.blocks]
        if tag == "li":
            indexed_blocks = enumerate(sorted(slot.blocks))
            runs = groupby(
                indexed_blocks,
                key=lambda item: (
                    item[1].page,
                    item[1].position - _ITEM_TOKENS * item[0],
                ),
            )
            groups = [[block for _, block in run] for _, run in runs]
        for blocks in groups:
            if tag not in HEADINGS and 2 * _prose_length(blocks) < sum(
                len(block.text) for block in blocks
            ):
                yield from blocks

    def _appendix_starts(self, slots: list[Node]) -> dict[int, int]:
        """Map each page to the position of a heading such as "Comments", unless the article continues after it."""
        headings = [
            block
            for slot in slots
            if self.parents[slot].tag in HEADINGS - {"h1"}
            for block in slot.blocks
        ]
        starts = {
            page: pos
            for page, pos, text, _ in sorted(headings, reverse=True)
            if _APPENDIX_HEADING.fullmatch(text)
        }
        started_pages, continued_pages = set(), set()
        for slot in slots:
            prose = [
                block
                for block in slot.blocks
                if block.page in starts and not block.is_link
            ]
            if self.parents[slot].tag not in HEADINGS:
                before = {
                    block.page for block in prose if block.position < starts[block.page]
                }
                started_pages |= before
                continued_pages |= before & {
                    block.page for block in prose if block.position > starts[block.page]
                }
        return {page: starts[page] for page in started_pages - continued_pages}

    def _headlines(self) -> list[TextBlock]:
        """Return the blocks of the article's own `h1`, falling back to the last preceding `h1` whose text varies."""
        if article_h1 := next(
            (node for node in self.article.walk() if node.tag == "h1"), None
        ):
            return [block for slot in article_h1.children for block in slot.blocks]
        by_page = {}
        for slot in takewhile(
            lambda node: node is not self.article, self.wrapper.walk()
        ):
            if slot.signature == SLOT and self.parents[slot].tag == "h1":
                by_page |= {
                    block.page: block
                    for block in self.content.get(
                        slot, slot.blocks if _has_varying_text(slot) else []
                    )
                }
        return list(by_page.values())


def _hash_node_paths(wrapper: Node) -> dict[Node, int]:
    """Hash the signatures on the path from the root to each node. The hashes are stable across wrappers."""
    paths = {wrapper: 0}
    for node in wrapper.walk():
        for child in node.children:
            paths[child] = _text_key(paths[node], child.signature)
    return paths


def _text_key(path: int, text: str) -> int:
    return xxh3_64_intdigest(f"{path} {text}".encode()) - 2**63


def _page_content_keys(slots: list[Node]) -> dict[int, str]:
    """Return a deduplication key for each page: its longest text in the most varied slot."""

    def score_variation(slot: Node) -> int:
        return sum(sorted(map(len, {block.text for block in slot.blocks}))[:-1])

    most_varied = max(slots, key=score_variation, default=Node(SLOT))
    text_counts = Counter(block.text for block in most_varied.blocks)
    threshold = TEMPLATE_SHARE * len(set(most_varied.pages))
    ranked = sorted(
        most_varied.blocks,
        key=lambda block: (text_counts[block.text] < threshold, len(block.text)),
    )
    return {block.page: block.text for block in ranked}


def _iter_content_slots(node: Node, in_article: bool = False) -> Iterator[Node]:
    """Yield the non-boilerplate slots at or below a node, including headings in an article's own headers."""
    if node.signature == SLOT:
        yield node
    in_article |= node.tag == "article"
    for child in node.children:
        if not (child.is_furniture or _is_appendix(child)) or _wraps_main_content(
            child
        ):
            yield from _iter_content_slots(child, in_article)
        elif in_article and child.tag == "header":
            for heading in child.children:
                if heading.tag in HEADINGS - {"h1"} and not heading.is_furniture:
                    yield from _iter_content_slots(heading)


def _is_appendix(node: Node) -> bool:
    heading = node.children[0] if node.children else node
    blocks = (
        heading.children[0].blocks
        if heading.tag in HEADINGS and heading.children
        else []
    )
    return (
        bool(blocks)
        and heading.tag != "h1"
        and all(_APPENDIX_HEADING.fullmatch(block.text) for block in blocks)
    )


def _has_headline(node: Node) -> bool:
    return any(element.tag == "h1" for element in node.walk())


def _wraps_main_content(node: Node) -> bool:
    """Return whether an element such as `<div class="sidebar-left">` contains `main` or a headline with body text."""
    tags = {
        element.tag
        for element in node.walk()
        if element.tag != "p" or element.repeated or node.tag == "form"
    }
    return (
        "main" in tags
        or {"h1", "article"} <= tags
        or ({"h1", "p"} <= tags and node.tag in _CONTAINER_TAGS)
    )


def _body_text_children(node: Node) -> list[Node]:
    """Return the children that have a body text tag or are text-only elements with a repeated signature."""
    text_only = [
        child
        for child in node.children
        if all(grandchild.signature == SLOT for grandchild in child.children)
    ]
    counts = Counter(child.signature for child in text_only if child.tag != "td")
    paragraphs = [
        child
        for child in text_only
        if counts[child.signature] > 1 or _occurrences_per_page(child) > 1
    ]
    return paragraphs + [
        child for child in node.children if child.tag in _BODY_TEXT_TAGS
    ]


def _has_varying_text(slot: Node) -> bool:
    return len({block.text for block in slot.blocks}) > 1


def _occurrences_per_page(node: Node) -> float:
    return len(node.pages) / len(set(node.pages))


def _prose_length(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks if not block.is_link)
