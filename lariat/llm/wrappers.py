"""Wrapper induction: union-free regular expressions over token streams (after Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialized from one page and aligned with each further page of the site. Text mismatches become text
slots. On an element mismatch, the extra element joins a repeated group if it resembles a sibling, and otherwise
becomes optional. The expression is stored as a tree, since tags nest: `<ul> (<li> #text </li>)+ </ul>`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from lariat.llm.html_tokens import CLOSE, LINK_TEXT, OPEN, OPEN_FURNITURE

SLOT = "#text"

# Without a class these tags say nothing about their content, so siblings with the same tag need not be repeats.
_LAYOUT_TAGS = frozenset(["div", "table", "tr", "td"])
_MAX_LAYOUT_WIDTH = 12


class TextBlock(NamedTuple):
    """Text matched by a slot, with its page, its token position and whether it is mostly links."""

    page: int
    position: int
    text: str
    is_link: bool


@dataclass(eq=False, slots=True)
class Node:
    """An element or a text slot of a wrapper.

    Attributes:
        signature: the element's tag and class, or `SLOT`.
        is_furniture: whether the markup identifies it as boilerplate, such as a menu or an advert.
        children: the child nodes. Adjacent `repeated` children form one repeated group.
        optional: whether it may be missing. In a group of several nodes, any may be missing from a repetition.
        pages: the page number of each match.
        blocks: for a slot, the text blocks that it matched.
    """

    signature: str
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: list[int] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The signature without its class."""
        return self.signature.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def __str__(self) -> str:
        """Render the regular expression. Text that is constant across several pages is shown in quotes."""
        if self.signature == SLOT:
            is_constant = (
                len(set(self.pages)) > 1
                and len({block.text for block in self.blocks}) == 1
            )
            return f'"{self.blocks[0].text}"' if is_constant else SLOT
        parts = []
        for step in _group_into_steps(self.children):
            members = " ".join(
                f"({node})?" if node.optional or len(step) > 1 else str(node)
                for node in step
            )
            parts.append(f"({members})+" if step[0].repeated else members)
        return " ".join(
            [f"<{self.signature}>", *parts, f"</{self.tag}>"]
            if self.signature
            else parts
        )


def infer_wrapper(pages: Iterable[tuple[int, list[str]]]) -> Node:
    """Infer a wrapper that matches all the numbered token streams, assigning each text block to a slot."""
    wrapper, *page_wrappers = (
        _build_page_wrapper(page, tokens) for page, tokens in pages
    )
    for page_wrapper in page_wrappers:
        _generalise(wrapper, page_wrapper)
    return wrapper


def _build_page_wrapper(page: int, tokens: list[str]) -> Node:
    """Build the wrapper for a single page."""
    stack = [Node("", pages=[page])]
    for position, token in enumerate(tokens):
        if token == CLOSE:
            _merge_repeats(stack.pop())
        elif token[0] in (OPEN, OPEN_FURNITURE):
            stack[-1].children.append(
                element := Node(token[1:], token[0] == OPEN_FURNITURE, pages=[page])
            )
            stack.append(element)
        else:
            block = TextBlock(page, position, token[1:], token[0] == LINK_TEXT)
            stack[-1].children.append(Node(SLOT, pages=[page], blocks=[block]))
    _merge_repeats(stack[0])
    return stack[0]


def _generalise(node: Node, other: Node) -> None:
    """Generalise `node` in place to also match everything `other` matches, and merge in its text blocks."""
    node.pages += other.pages
    node.blocks += other.blocks
    node.optional |= other.optional
    node.repeated |= other.repeated
    existing, incoming = node.children, other.children
    if list(map(_kind, existing)) == list(map(_kind, incoming)) and all(
        map(is_similar, existing, incoming)
    ):
        for child, match in zip(existing, incoming, strict=True):
            _generalise(child, match)
        return

    steps = _group_into_steps(existing)
    matches = _align(steps, incoming)
    # Insert each unmatched child into the gap after the most recently matched step.
    gaps = [[] for _ in range(len(steps) + 1)]
    gap_index = 0
    mismatched = set(existing)
    for child in incoming:
        if child in matches:
            step_index, match = matches[child]
            _generalise(match, child)
            mismatched.discard(match)
            gap_index = step_index + 1
        else:
            gaps[gap_index].append(child)
            mismatched.add(child)
    node.children = [
        child
        for gap, step in zip(gaps, [*steps, []], strict=True)
        for child in (*gap, *step)
    ]
    for child in mismatched:
        child.optional = True
    _merge_repeats(node, mismatched)


def _group_into_steps(children: list[Node]) -> list[list[Node]]:
    """Group the children into steps, each either a single node or a repeated group."""
    runs = groupby(children, key=lambda child: child.repeated or child)
    return [list(run) for _, run in runs]


def _align(
    steps: list[list[Node]], children: list[Node]
) -> dict[Node, tuple[int, Node]]:
    """Map children to a step index and node, using the order-preserving alignment with the highest total similarity.

    A repeated group may be matched any number of times, a single node at most once.
    """
    candidates = {}
    for step_index, step in enumerate(steps):
        for node in step:
            candidates.setdefault(_kind(node), []).append((step_index, node))
    # The best (score, chain of matches) so far, keyed by the first step that is still available to match.
    chains = {0: (0.0, None)}
    for child in children:
        extended = {}
        for step_index, node in candidates.get(_kind(child), ()):
            score, chain = max(
                (best for start, best in chains.items() if start <= step_index),
                key=lambda x: x[0],
            )
            score, next_step = score + _similarity(node, child), step_index + (
                not node.repeated
            )
            if score > max(
                table.get(next_step, (0.0,))[0] for table in (chains, extended)
            ):
                extended[next_step] = score, (chain, child, step_index, node)
        chains = _prune_dominated_chains(chains | extended)

    matches, chain = {}, chains[max(chains)][1]
    while chain:
        chain, child, step_index, node = chain
        matches[child] = step_index, node
    return matches


def _prune_dominated_chains(chains: dict[int, tuple]) -> dict[int, tuple]:
    """Drop chains that consume more steps than another chain without scoring higher."""
    frontier, best_score = {}, -1.0
    for next_step in sorted(chains):
        if chains[next_step][0] > best_score:
            frontier[next_step], best_score = chains[next_step], chains[next_step][0]
    return frontier


def _merge_repeats(
    node: Node, mismatched: frozenset[Node] | set[Node] = frozenset()
) -> None:
    """Merge each repeated child into its earlier occurrence, marking that and the siblings in between as repeated.

    Layout elements without a class count as repeats only in long sibling lists, or when adjacent at a mismatch.
    """
    if len(node.children) < 2:
        return
    merged, index_by_kind = [], {}
    for child in node.children:
        i = index_by_kind.get(_kind(child))
        if i is not None and child.signature in _LAYOUT_TAGS:
            is_extra = i == len(merged) - 1 and (
                child in mismatched or merged[i] in mismatched
            )
            i = (
                i
                if (is_extra or len(node.children) > _MAX_LAYOUT_WIDTH)
                and is_similar(merged[i], child)
                else None
            )
        if i is None:
            index_by_kind[_kind(child)] = len(merged)
            merged.append(child)
            continue
        was_optional = merged[i].optional and child.optional
        _generalise(merged[i], child)
        merged[i].optional, merged[i].repeated = was_optional, True
        for sibling in merged[i + 1 :]:
            sibling.repeated = True
    node.children = merged


def _kind(node: Node) -> tuple[str, bool]:
    return node.signature, node.is_furniture


def _similarity(node: Node, other: Node) -> float:
    """Score same-kind nodes: 1, plus the Jaccard similarity of child signatures, plus 1 if their first texts match."""
    return (
        1 + _jaccard_similarity(node, other) + (_first_text(node) == _first_text(other))
    )


def is_similar(node: Node, other: Node) -> bool:
    """Check whether same-kind nodes have the same role. Layout elements without a class need similar children."""
    return node.signature not in _LAYOUT_TAGS or _jaccard_similarity(node, other) >= 0.5


def _jaccard_similarity(node: Node, other: Node) -> float:
    left, right = (
        {child.signature for child in parent.children} for parent in (node, other)
    )
    return len(left & right) / len(left | right) if left or right else 1.0


def _first_text(node: Node) -> str | None:
    while node.children:
        node = node.children[0]
    return node.blocks[0].text if node.blocks else None
