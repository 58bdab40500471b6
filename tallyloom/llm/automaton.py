"""Compile multiple regexes into one minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern accepts it, so it can separate texts.
SEPARATOR = 0xFF

MAX_STATES = 1 << 15

_TEXT_BYTES = frozenset(range(SEPARATOR))
_CLASS_ESCAPES = {
    value[0][1]: escape
    for escape, (opcode, value) in syntax.CATEGORIES.items()
    if opcode is syntax.IN
}


class Automaton(NamedTuple):
    """A DFA with start state 0. Bit i of `accepts[state]` is set if the state accepts pattern i."""

    transitions: np.ndarray
    accepts: np.ndarray


def build_forward_dfa(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans forwards from a match start and accepts at each possible end."""
    return _Nfa(patterns, backwards=False).determinised()


def build_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans a whole text backwards and accepts at each match start."""
    return _Nfa(patterns, backwards=True).determinised()


class _Nfa:
    """Thompson NFA. Supports groups, character classes, alternation, repetition and `(?i:...)`."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > 63:
            raise ValueError("One automaton takes at most 63 patterns.")
        self._backwards = backwards
        start_moves = [(frozenset(range(256)), 0)] if backwards else []
        self._moves: list[list[tuple[frozenset[int], int]]] = [start_moves]
        self._jumps: dict[int, list[int]] = defaultdict(list)
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        for tree in trees if backwards else ():
            # An optional suffix doesn't affect where a match starts, and would multiply states.
            while (
                len(tree) and tree[-1][0] is syntax.MAX_REPEAT and tree[-1][1][0] == 0
            ):
                del tree[-1]
        self._finals = [
            self._add(tree, self._after(0), tree.state.flags) for tree in trees
        ]

    def determinised(self) -> Automaton:
        """Convert to a minimal DFA, using subset construction over byte equivalence classes."""
        byte_sets = list({allowed for moves in self._moves for allowed, _ in moves})
        membership = np.array(
            [[byte in allowed for allowed in byte_sets] for byte in range(256)]
        )
        byte_classes = np.unique(membership, axis=0, return_inverse=True)[1]
        classes_by_set = {
            allowed: set(byte_classes[list(allowed)].tolist()) for allowed in byte_sets
        }
        closures = [self._closure(state) for state in range(len(self._moves))]

        subsets = [closures[0]]
        state_ids = {closures[0]: 0}
        table = []
        for subset in subsets:
            reachable: list[set[int]] = [set() for _ in range(byte_classes.max() + 1)]
            for allowed, target in (
                move for state in subset for move in self._moves[state]
            ):
                for byte_class in classes_by_set[allowed]:
                    reachable[byte_class] |= closures[target]
            successors = list(map(frozenset, reachable))
            for successor in successors:
                if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                    subsets.append(successor)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"The patterns need more than {MAX_STATES} states.")
            table.append([state_ids[successor] for successor in successors])

        finals = list(enumerate(self._finals))
        accepts = [
            sum(1 << i for i, final in finals if final in subset) for subset in subsets
        ]
        class_transitions, accepts = _minimise_dfa(np.array(table), np.array(accepts))
        return Automaton(
            np.ascontiguousarray(class_transitions[:, byte_classes], np.uint16), accepts
        )

    def _after(self, *states: int) -> int:
        """Add and return a new state, with an epsilon transition from each of `states`."""
        self._moves.append([])
        for state in states:
            self._jumps[state].append(len(self._moves) - 1)
        return len(self._moves) - 1

    def _add(self, nodes: Iterable, state: int, flags: int) -> int:
        """Add the states for a sequence of parse tree nodes, and return the end state."""
        for opcode, value in reversed(list(nodes)) if self._backwards else nodes:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                state = self._add(subpattern, state, (flags | add_flags) & ~del_flags)
            elif opcode is syntax.BRANCH:
                state = self._after(
                    *[
                        self._add(branch, self._after(state), flags)
                        for branch in value[1]
                    ]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*value, state, flags)
            else:
                target = self._after()
                self._moves[state].append(
                    (_allowed_bytes(opcode, value, flags), target)
                )
                state = target
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Iterable,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._add(subpattern, state, flags)
        if max_count is syntax.MAXREPEAT:
            loop = self._after(state)
            self._jumps[self._add(subpattern, loop, flags)].append(loop)
            return self._after(loop)
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self._add(subpattern, exits[-1], flags))
        return self._after(*exits)

    def _closure(self, state: int) -> frozenset[int]:
        reachable = [state]
        for current in reachable:
            reachable += [
                target
                for target in self._jumps.get(current, ())
                if target not in reachable
            ]
        return frozenset(reachable)


def _allowed_bytes(opcode: object, value: object, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - {ord("\n")}
    allowed = bytearray()
    negated = opcode is syntax.NOT_LITERAL
    for item_opcode, item_value in value if opcode is syntax.IN else [(opcode, value)]:
        if item_opcode is syntax.NEGATE:
            negated = True
        elif item_opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            allowed.append(item_value)
        elif item_opcode is syntax.RANGE:
            allowed.extend(range(item_value[0], item_value[1] + 1))
        elif item_opcode is syntax.CATEGORY:
            allowed += b"".join(
                re.findall(_CLASS_ESCAPES[item_value].encode(), bytes(_TEXT_BYTES))
            )
        else:
            raise ValueError(
                f"An automaton can't express {str(item_opcode).lower()} in a pattern."
            )
    if flags & re.IGNORECASE:
        allowed += allowed.swapcase()
    return (
        _TEXT_BYTES.difference(allowed)
        if negated
        else _TEXT_BYTES.intersection(allowed)
    )


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm: refine blocks until their states are equivalent."""
    blocks, num_blocks = accepts, 0
    while True:
        signatures = np.c_[blocks, blocks[table]]
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            break
        num_blocks = len(representatives)
    minimal_states = np.sort(representatives)
    return (
        np.searchsorted(minimal_states, representatives[blocks])[table[minimal_states]],
        accepts[minimal_states],
    )
