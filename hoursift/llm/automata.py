"""Probabilistic automata, inferred from example strings by ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoursift.llm.arrays import to_utf8

# Symbols are ASCII codes, with 0 as the end-of-string marker.
_SYMBOLS, _END = 128, 0
_SMOOTHING_PSEUDOCOUNT = 0.05
_SYMBOL_CHANGE_PROBABILITY = 1 / 16
# Score this many of the longest strings individually; vectorising so few isn't worth the overhead.
_SCALAR_SCAN_THRESHOLD = 32


class Automaton(NamedTuple):
    """Transition targets and costs in bits, indexed by state and symbol. The initial state is 0."""

    targets: list[list[int]]
    costs: list[list[float]]

    def bits(self, value: str) -> float:
        """Return the negative log2 probability of an ASCII string."""
        state, total = 0, 0.0
        for symbol in value.encode("ascii"):
            total += self.costs[state][symbol]
            state = self.targets[state][symbol]
        return total + self.costs[state][_END]

    def bits_of_each(self, values: pa.Array) -> np.ndarray:
        """Compute ``bits`` for a batch of strings using vectorised state transitions."""
        targets = np.array(self.targets)
        costs = np.array(self.costs)
        data, offsets = to_utf8(values)
        lengths = np.diff(offsets)
        scalar_idx, vector_idx = np.split(
            np.argsort(-lengths), [_SCALAR_SCAN_THRESHOLD]
        )
        starts = offsets[vector_idx]
        states = np.zeros_like(vector_idx)
        totals = np.zeros(len(vector_idx))
        active_counts = len(vector_idx) - np.cumsum(np.bincount(lengths[vector_idx]))
        for position, count in enumerate(active_counts):
            transitions = states[:count], data[starts[:count] + position]
            totals[:count] += costs[transitions]
            states[:count] = targets[transitions]
        bits = np.empty(len(values))
        bits[vector_idx] = totals + costs[states, _END]
        bits[scalar_idx] = [
            self.bits(value) for value in values.take(scalar_idx).to_pylist()
        ]
        return bits


class _State:
    """An automaton state with its symbol counts and outgoing transitions."""

    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from ASCII strings and merge statistically compatible states.

    Uses red-blue merging: the most frequent frontier (blue) state is merged into the first
    confirmed (red) state that is compatible under a Hoeffding test at ``significance``, or promoted
    to red if there is none. With no examples, all symbols are equally likely.
    """
    red_states = [_build_prefix_tree(examples)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in sorted(parent.children.items())
        if child not in red_states
    ]:
        parent, symbol, blue = max(frontier, key=lambda edge: edge[2].counts.total())
        merge_target = next(
            (
                red
                for red in red_states
                if _are_states_compatible(red, blue, hoeffding_factor)
            ),
            None,
        )
        if merge_target:
            parent.children[symbol] = merge_target
            _merge_states(merge_target, blue)
        else:
            red_states.append(blue)
    return _build_smoothed_automaton(red_states)


def build_repetition_automaton() -> Automaton:
    """Build an automaton that models repeated characters, such as separator lines and masks."""
    probabilities = np.full(
        (_SYMBOLS, _SYMBOLS), _SYMBOL_CHANGE_PROBABILITY / (_SYMBOLS - 1)
    )
    np.fill_diagonal(probabilities, 1 - _SYMBOL_CHANGE_PROBABILITY)
    probabilities[0] = 1 / _SYMBOLS
    return Automaton(
        [list(range(_SYMBOLS))] * _SYMBOLS, (-np.log2(probabilities)).tolist()
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.encode("ascii"):
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END] += 1
    return root


def _are_states_compatible(red: _State, blue: _State, hoeffding_factor: float) -> bool:
    """Check whether two states and their corresponding descendants pass the Hoeffding test."""
    pairs = [(red, blue)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (n**-0.5 + m**-0.5)
        freq_diffs = (
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in range(_SYMBOLS)
        )
        if bound < 1 and max(freq_diffs) > bound:
            return False
        # Counts never increase with tree depth, so prune once they are too low to fail the test.
        if hoeffding_factor * m**-0.5 < 1:
            shared_symbols = left.children.keys() & right.children.keys()
            pairs += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_states(red: _State, blue: _State) -> None:
    pairs = [(red, blue)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Build a smoothed automaton in which unseen symbols lead to a unigram backoff state."""
    counts = np.zeros((len(states) + 1, _SYMBOLS))
    targets = np.full(counts.shape, len(states))
    for state_id, state in enumerate(states):
        counts[state_id, list(state.counts)] = list(state.counts.values())
        targets[state_id, list(state.children)] = list(
            map(states.index, state.children.values())
        )
    unigram_counts = counts.sum(axis=0) + _SMOOTHING_PSEUDOCOUNT
    counts += unigram_counts / unigram_counts.sum()
    costs = -np.log2(counts / counts.sum(axis=1, keepdims=True))
    return Automaton(targets.tolist(), costs.tolist())
