"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Each byte class in a pattern becomes a position in a Glushkov NFA. Subset construction converts the NFA to a DFA,
and Moore's partition refinement minimises it. Patterns use Python's regex syntax; anchors, lookaround,
backreferences and lazy quantifiers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can separate texts.
SEPARATOR = b"\xff"

_MAX_STATES = 200_000
_LANE_BYTES = 256
_CATEGORIES = {
    value[1][0][1]: escape
    for escape, value in syntax.CATEGORIES.items()
    if value[0] is syntax.IN
}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA with start state 0.

    Attributes:
        classes: Equivalence class of each byte. Bytes that no pattern distinguishes share a class.
        transitions: Next state, indexed by state and byte class.
        accepts: Whether a state is accepting, indexed by state and pattern.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anchored: bool = False, backward: bool = False
    ) -> "Automaton":
        """Compile patterns into one DFA. Matches start anywhere unless `anchored`; `backward` matches in reverse."""
        nfa = _PositionAutomaton(backward)
        fragments = [nfa.pattern(pattern) for pattern in patterns]
        nfa.follows[0] = reduce(or_, (frag.first for frag in fragments), 0)
        class_masks, classes = np.unique(
            np.array(nfa.takers, object), return_inverse=True
        )

        # Each DFA state is a bitset of NFA positions; bit 0 is the start position shared by all patterns.
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                or_, (nfa.follows[position] for position in _iter_set_bits(subset)), 0
            )
            targets = [reachable & mask | (not anchored) for mask in class_masks]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            transitions.append([state_ids[target] for target in targets])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    "the patterns need too many states; replace counted repeats with a minimum length"
                )
        accepts = [
            [bool(subset & (frag.last | frag.may_be_empty)) for frag in fragments]
            for subset in subsets
        ]
        return cls(
            classes.astype(np.uint8),
            *_minimise_dfa(np.array(transitions), np.array(accepts, bool)),
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes for a vectorized scan, each speculatively starting in state 0. Lanes with
        the wrong start state are then rescanned until the corrected state matches the speculative one.
        """
        n_lanes = len(data) // _LANE_BYTES + 1
        n_classes = self.transitions.shape[1]
        padded = np.pad(self.classes[data], (0, n_lanes * _LANE_BYTES - len(data)))
        symbols_by_step = np.ascontiguousarray(padded.reshape(n_lanes, -1).T)
        table = self.transitions.ravel()
        states = np.empty(symbols_by_step.shape, table.dtype)
        state = np.zeros(n_lanes, table.dtype)
        for step, symbols in enumerate(symbols_by_step):
            state = states[step] = table.take(state * n_classes + symbols)

        states = states.T.ravel()
        offsets = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(offsets):
            state = table.take(states[offsets - 1] * n_classes + padded[offsets])
            changed = state != states[offsets]
            states[offsets] = state
            offsets = offsets[changed & (offsets + 1 < len(data))] + 1
            if len(offsets) and offsets[0] % _LANE_BYTES == 0:
                return self._corrected_in_order(states[: len(data)], padded, offsets)
        return states[: len(data)]

    def match_ends(self, text: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches beginning at `start`. Requires an anchored, single-pattern DFA."""
        dead_state = self.transitions.item(0, self.classes[SEPARATOR[0]])
        state = 0
        ends = [start] if self.accepts[0, 0] else []
        for offset in range(start, len(text)):
            state = self.transitions.item(state, self.classes.item(text[offset]))
            if state == dead_state:
                break
            if self.accepts.item(state, 0):
                ends.append(offset + 1)
        return ends

    def _corrected_in_order(
        self, states: np.ndarray, symbols: np.ndarray, pending_offsets: np.ndarray
    ) -> np.ndarray:
        """Apply corrections that cross lane boundaries sequentially, so each affected byte is rescanned once."""
        for start in pending_offsets.tolist():
            for offset in range(start, len(states)):
                state = self.transitions.item(
                    states.item(offset - 1), symbols.item(offset)
                )
                if state == states.item(offset):
                    break
                states[offset] = state
        return states


class _Fragment(NamedTuple):
    """An NFA fragment for a subpattern, with bitsets of the positions that can match its first and last byte."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _PositionAutomaton:
    """A Glushkov NFA. `follows` holds each position's follow set; `takers` holds the positions matching each byte."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.follows = [0]
        self.takers = [0] * 256

    def pattern(self, pattern: str) -> _Fragment:
        parsed = syntax.parse(pattern.encode())
        return self._sequence(parsed, parsed.state.flags)

    def _sequence(self, items: syntax.SubPattern, flags: int) -> _Fragment:
        fragments = [self._item(opcode, value, flags) for opcode, value in items]
        return reduce(
            self._joined, fragments[::-1] if self.backward else fragments, _Fragment()
        )

    def _item(self, opcode, value, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, body = value
            return self._sequence(body, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            branches = [self._sequence(branch, flags) for branch in value[1]]
            return _Fragment(
                *(reduce(or_, field) for field in zip(*branches, strict=True))
            )
        if opcode is syntax.MAX_REPEAT:
            min_count, max_count, body = value
            copies = [
                self._sequence(body, flags)
                for _ in range(
                    max(min_count, 1) if max_count is syntax.MAXREPEAT else max_count
                )
            ]
            if max_count is syntax.MAXREPEAT:
                self._joined(copies[-1], copies[-1])
            optional = [copy._replace(may_be_empty=True) for copy in copies[min_count:]]
            return reduce(self._joined, copies[:min_count] + optional, _Fragment())
        position_mask = 1 << len(self.follows)
        self.follows.append(0)
        for byte in _matching_bytes(opcode, value, flags) - set(SEPARATOR):
            self.takers[byte] |= position_mask
        return _Fragment(position_mask, position_mask, False)

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follows[position] |= right.first
        first = left.first | right.first if left.may_be_empty else left.first
        last = left.last | right.last if right.may_be_empty else right.last
        return _Fragment(first, last, left.may_be_empty and right.may_be_empty)


def _matching_bytes(opcode, value, flags: int) -> set[int]:
    """Return the bytes matched by a literal or character class."""
    all_bytes = set(range(256))
    if opcode is syntax.ANY:
        return all_bytes if flags & re.DOTALL else all_bytes - set(b"\n")
    if opcode is syntax.NOT_LITERAL:
        return all_bytes - _matching_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.IN:
        members = set().union(
            *(
                _matching_bytes(*item, flags)
                for item in value
                if item[0] is not syntax.NEGATE
            )
        )
        return all_bytes - members if value[0][0] is syntax.NEGATE else members
    if opcode is syntax.CATEGORY:
        return set(b"".join(re.findall(_CATEGORIES[value].encode(), bytes(all_bytes))))
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        members = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return set(members + members.swapcase() if flags & re.IGNORECASE else members)
    raise ValueError(f"a finite automaton over bytes cannot match {opcode}")


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest_bit := bits.bit_length() - 1)
        bits ^= 1 << highest_bit


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by running partition refinement to a fixed point."""
    group_ids, n_groups = _factorize_rows(accepts), 0
    while group_ids.max() + 1 > n_groups:
        group_ids, n_groups = (
            _factorize_rows(np.column_stack([group_ids, group_ids[transitions]])),
            group_ids.max() + 1,
        )
    representatives = np.unique(group_ids, return_index=True)[1]
    return group_ids[transitions[representatives]], accepts[representatives]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode rows as integer ids in order of first appearance. Identical rows share an id."""
    row_ids = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )
