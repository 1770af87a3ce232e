"""Compile multiple regular expressions into one minimal DFA that scans a batch of texts in a single pass.

Patterns are compiled to an NFA by Thompson's construction, converted to a DFA by subset construction and minimized
with Moore's algorithm. A scan costs one table lookup per byte regardless of the number of rules, and never
backtracks.

Patterns may use character classes, escapes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``. They are matched
against UTF-8 bytes. Anchors, lookaround, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from seriescast.llm.spans import Span
from seriescast.llm.texts import Texts

# This byte never occurs in UTF-8 and no pattern matches it, so it stops matches from crossing text boundaries.
_SEPARATOR = 0xFF
_LANE_BYTES = 500
_MAX_STATES = 50_000

_TOKEN_PATTERN = re.compile(
    r"\\x..|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?.|\{\d+,?\d*\}|.", re.DOTALL
)
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_UNSUPPORTED_TOKEN_PATTERN = re.compile(r"[\^$?*+\[{]|\\[AZbB1-9]|\(\?.|\{.+")


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of span. Matches that are too short or fail ``check`` are dropped and not rescanned."""

    kind: str
    pattern: str
    ignore_case: bool = False
    min_length: int = 1
    check: Callable[[bytes], bool] | None = None


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. ``transitions[state, byte]`` is the next state, ``accepting[state]`` a rule bitmask."""

    transitions: np.ndarray
    accepting: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. A mispredicted lane is
        then replayed from its actual state until it converges with the recorded states, usually immediately.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        table = self.transitions.ravel()
        state = np.zeros(len(lanes), np.int32)
        lane_states = np.empty(lanes.T.shape, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step] = state = table.take(state * 256 + column)
        states = lane_states.T.ravel()[: len(data)]

        boundaries = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for pos in boundaries[
            self.transitions[states[boundaries - 1], data[boundaries]]
            != states[boundaries]
        ].tolist():
            while (
                pos < len(data)
                and (actual_state := self.transitions[states[pos - 1], data[pos]])
                != states[pos]
            ):
                states[pos] = actual_state
                pos += 1
        return states


class Scanner:
    """Finds the leftmost-longest, non-overlapping matches of each rule.

    The combined DFA scans the texts in reverse, so its state at each byte identifies every rule with a match
    starting there. Only the matches are then rescanned forwards to find their end offsets.
    """

    def __init__(self, rules: Sequence[Rule]):
        if not 0 < len(rules) < 64:
            raise ValueError("a scanner takes 1 to 63 rules")
        self.rules = tuple(rules)
        self.combined = compile_rules(rules, find_starts=True)
        self._forward = [compile_rules([rule]) for rule in rules]
        if self.combined.accepting[0]:
            raise ValueError("no pattern may match the empty text")

    def scan(self, texts: Texts) -> list[list[Span]]:
        """Return the matching spans of each text as code point offsets, ordered by rule and then by start."""
        data = np.insert(texts.data, texts.offsets[1:], _SEPARATOR)
        text_starts = texts.offsets[:-1] + np.arange(len(texts))
        states = self.combined.states(data[::-1])[::-1]
        match_starts = np.flatnonzero((self.combined.accepting != 0)[states])
        rule_masks = self.combined.accepting[states[match_starts]]
        content = data.tobytes()
        continuations = np.flatnonzero((data & 0xC0) == 0x80)

        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule_index, rule in enumerate(self.rules):
            matches = list(
                self._matches(
                    rule_index,
                    content,
                    match_starts[(rule_masks >> rule_index) & 1 == 1],
                )
            )
            offsets = np.array(matches, np.int64).reshape(-1, 2)
            text_ids = text_starts.searchsorted(offsets[:, 0], "right") - 1
            offsets = np.column_stack([offsets, text_starts[text_ids]])
            for text_id, (start, end, base) in zip(
                text_ids, (offsets - continuations.searchsorted(offsets)).tolist()
            ):
                spans[text_id].append(Span(rule.kind, start - base, end - base))
        return spans

    def _matches(
        self, rule_index: int, content: bytes, match_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        rule = self.rules[rule_index]
        automaton = self._forward[rule_index]
        transitions = automaton.transitions.tolist()
        accepting = automaton.accepting.tolist()
        dead_state, end = transitions[0][_SEPARATOR], 0
        while (next_index := match_starts.searchsorted(end)) < len(match_starts):
            start = pos = int(match_starts[next_index])
            state = 0
            while (state := transitions[state][content[pos]]) != dead_state:
                pos += 1
                if accepting[state]:
                    end = pos
            if end - start >= rule.min_length and (
                rule.check is None or rule.check(content[start:end])
            ):
                yield start, end


def compile_rules(rules: Sequence[Rule], find_starts: bool = False) -> Automaton:
    """Compile rules into a minimal DFA that accepts at the end of any match anchored at the first input byte.

    With ``find_starts``, the DFA instead expects reversed input and accepts wherever a match begins.
    """
    nfa = _Nfa(backwards=find_starts)
    entry_states = []
    for rule_index, rule in enumerate(rules):
        tokens = deque(_TOKEN_PATTERN.findall(rule.pattern))
        tree = _parse(tokens, re.IGNORECASE if rule.ignore_case else re.NOFLAG)
        if tokens:
            raise ValueError(f"unbalanced parenthesis in {rule.pattern!r}")
        entry_states.append(nfa.add(tree, nfa.accepting_state(rule_index)))
    return _minimize_dfa(nfa.determinized(entry_states, restart=find_starts))


@dataclass(frozen=True)
class _Repeat:
    body: _RegexNode
    least: int
    most: int | None


# An AST node is a set of bytes, a repetition, or a list of alternatives that are each a list of nodes.
_RegexNode = frozenset | _Repeat | list


def _parse(tokens: deque[str], flags: re.RegexFlag) -> _RegexNode:
    """Parse tokens until the end of input or a closing parenthesis, which is not consumed."""
    alternatives: list[list[_RegexNode]] = [[]]
    while tokens and tokens[0] != ")":
        token = tokens.popleft()
        if token == "|":
            alternatives.append([])
            continue
        if token in ("(", "(?:"):
            node = _parse(tokens, flags)
            if not tokens:
                raise ValueError("unbalanced parenthesis in a pattern")
            tokens.popleft()
        elif _UNSUPPORTED_TOKEN_PATTERN.fullmatch(token) or not token.isascii():
            raise ValueError(f"a pattern cannot hold {token!r} here")
        else:
            node = frozenset(
                b"".join(re.findall(token.encode(), bytes(range(_SEPARATOR)), flags))
            )
        if tokens and (bounds := _repeat_bounds(tokens[0])):
            tokens.popleft()
            node = _Repeat(node, *bounds)
        alternatives[-1].append(node)
    return alternatives


def _repeat_bounds(token: str) -> tuple[int, int | None] | None:
    if match := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", token):
        min_count, comma, max_count = match.groups()
        return int(min_count), (
            None if comma and not max_count else int(max_count or min_count)
        )
    return _QUANTIFIER_BOUNDS.get(token)


class _Nfa:
    """An NFA in which a state either consumes one byte from a set or has epsilon transitions to other states."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self._skips: list[list[int]] = []
        self._reads: dict[int, tuple[frozenset, int]] = {}
        self._rule_bits: dict[int, int] = {}

    def accepting_state(self, rule_index: int) -> int:
        state = self._state()
        self._rule_bits[state] = 1 << rule_index
        return state

    def add(self, node: _RegexNode, next_state: int) -> int:
        """Add states that match ``node`` and continue to ``next_state``. Return the entry state."""
        if isinstance(node, frozenset):
            state = self._state()
            self._reads[state] = (node, next_state)
            return state
        if isinstance(node, list):
            return self._state(
                *[self._chain(alternative, next_state) for alternative in node]
            )
        optional_state = self._state(next_state)
        if node.most is None:
            self._skips[optional_state].append(self.add(node.body, optional_state))
        else:
            for _ in range(node.most - node.least):
                optional_state = self._state(
                    next_state, self.add(node.body, optional_state)
                )
        return self._chain([node.body] * node.least, optional_state)

    def determinized(self, entry_states: list[int], restart: bool) -> Automaton:
        """Build a DFA by subset construction, computing transitions once per byte equivalence class."""
        byte_sets = {allowed for allowed, _ in self._reads.values()}
        membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
        _, representatives, byte_classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )

        start = self._closure(entry_states)
        restart_states = start if restart else frozenset()
        subsets = [start]
        subset_ids = {start: 0}
        transitions = []
        for subset in subsets:
            edges = [self._reads[state] for state in subset if state in self._reads]
            transitions.append([])
            for byte in representatives.tolist():
                next_subset = restart_states | self._closure(
                    target for allowed, target in edges if byte in allowed
                )
                if subset_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                    subsets.append(next_subset)
                transitions[-1].append(subset_ids[next_subset])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    "the rules need too many states; prefer min_length to counted repeats"
                )
        accepting = [
            sum(self._rule_bits.get(state, 0) for state in subset) for subset in subsets
        ]
        return Automaton(
            np.array(transitions, np.int32)[:, byte_classes.ravel()],
            np.array(accepting, np.int64),
        )

    def _state(self, *epsilon_targets: int) -> int:
        self._skips.append(list(epsilon_targets))
        return len(self._skips) - 1

    def _chain(self, nodes: list[_RegexNode], next_state: int) -> int:
        for node in nodes if self._backwards else reversed(nodes):
            next_state = self.add(node, next_state)
        return next_state

    def _closure(self, states: Iterable[int]) -> frozenset:
        """Return the byte-consuming and accepting states in the epsilon closure of ``states``."""
        seen, pending = set(), list(states)
        while pending:
            if (state := pending.pop()) not in seen:
                seen.add(state)
                pending += self._skips[state]
        return frozenset(state for state in seen if not self._skips[state])


def _minimize_dfa(automaton: Automaton) -> Automaton:
    """Minimize a DFA with Moore's partition refinement, merging each group of equivalent states."""
    distinct_columns = np.unique(automaton.transitions, axis=1)
    groups, n_groups = automaton.accepting, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[distinct_columns]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == n_groups:
            _, representatives = np.unique(groups, return_index=True)
            return Automaton(
                groups[automaton.transitions[representatives]],
                automaton.accepting[representatives],
            )
        n_groups = len(group_ids)
