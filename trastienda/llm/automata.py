"""Probabilistic automaton learning with ALERGIA (Carrasco and Oncina, 1994).

Builds a frequency prefix tree from the examples, then merges states whose suffix distributions are
indistinguishable under the Hoeffding bound. The random parts of a format become loops, while its
fixed parts remain chains of states.
"""

from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import cache
from math import inf, log, log2, sqrt
from statistics import mode

_END_SYMBOL = ""
# Smoothing probability for symbols unseen in a state, used when ranking compatible states.
_UNSEEN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0.

    `moves[state]` maps each symbol to its log probability and the next state.
    """

    moves: tuple[dict[str, tuple[float, int]], ...]

    def log_likelihood(self, text: str) -> float:
        """Return the base-2 log probability of generating exactly this text."""
        total_log_prob, state = 0.0, 0
        for symbol in text:
            if symbol not in self.moves[state]:
                return -inf
            log_prob, state = self.moves[state][symbol]
            total_log_prob += log_prob
        return total_log_prob + self.moves[state].get(_END_SYMBOL, (-inf, 0))[0]


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def learn_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton by red-blue state merging, taking the most frequent states first.

    Red states are those already accepted into the automaton. A lower `significance` merges more
    states.
    """
    red_states = {_build_prefix_tree(examples): 0}
    hoeffding_factor = sqrt(log(2 / significance) / 2)
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.children[symbol]
        candidates = [
            state
            for state in red_states
            if _is_compatible(state, child, hoeffding_factor)
        ]
        if candidates:
            if len(candidates) > 1:
                candidates.sort(key=lambda state: -_score_fit(state, child, red_states))
            parent.children[symbol] = candidates[0]
            _merge_subtree(candidates[0], child)
        else:
            red_states[child] = len(red_states)

    alphabet = {symbol for state in red_states for symbol in state.children}
    return Automaton(
        tuple(_build_transitions(state, red_states, alphabet) for state in red_states)
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _is_compatible(state: _State, subtree: _State, hoeffding_factor: float) -> bool:
    stack = [(state, subtree)]
    while stack:
        state, subtree = stack.pop()
        state_total = state.counts.total()
        subtree_total = subtree.counts.total()
        bound = hoeffding_factor * (1 / sqrt(state_total) + 1 / sqrt(subtree_total))
        if bound >= 1:
            continue
        for symbol in state.counts.keys() | subtree.counts.keys():
            if (
                abs(
                    state.counts[symbol] / state_total
                    - subtree.counts[symbol] / subtree_total
                )
                > bound
            ):
                return False
        shared_symbols = state.children.keys() & subtree.children.keys()
        stack += [
            (state.children[symbol], subtree.children[symbol])
            for symbol in shared_symbols
        ]
    return True


def _score_fit(state: _State, subtree: _State, red_states: Container[_State]) -> float:
    """Return the smoothed log-likelihood of a subtree when starting from `state`.

    Transitions that don't lead to a red state are treated as self-loops.
    """
    get_total = cache(lambda node: node.counts.total())
    score, stack = 0.0, [(state, subtree)]
    while stack:
        state, subtree = stack.pop()
        for symbol, count in subtree.counts.items():
            score += count * log(
                state.counts[symbol] / get_total(state) + _UNSEEN_PROBABILITY
            )
            if symbol != _END_SYMBOL:
                target = state.children.get(symbol)
                stack.append(
                    (
                        target if target in red_states else state,
                        subtree.children[symbol],
                    )
                )
    return score


def _merge_subtree(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        state, subtree = stack.pop()
        state.counts.update(subtree.counts)
        for symbol, child in subtree.children.items():
            if state.children.setdefault(symbol, child) is not child:
                stack.append((state.children[symbol], child))


def _build_transitions(
    state: _State, state_ids: dict[_State, int], alphabet: set[str]
) -> dict[str, tuple[float, int]]:
    """Build a state's transitions, with Good-Turing smoothing for unseen alphabet symbols.

    Unseen symbols share a probability mass equal to that of the singletons (symbols seen once) and
    lead to the singletons' most common target. Fixed parts of a format have no singletons, so they
    are not smoothed.
    """
    counts = dict(state.counts)
    targets = {
        symbol: state_ids[state.children.get(symbol, state)] for symbol in counts
    }
    singleton_targets = [
        targets[symbol] for symbol in state.children if counts[symbol] == 1
    ]
    if singleton_targets and (unseen := sorted(alphabet - counts.keys())):
        counts |= dict.fromkeys(unseen, len(singleton_targets) / len(unseen))
        targets |= dict.fromkeys(unseen, mode(singleton_targets))
    total = sum(counts.values())
    return {
        symbol: (log2(count / total), targets[symbol])
        for symbol, count in counts.items()
    }
