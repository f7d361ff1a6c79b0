"""Learn a probabilistic automaton from example strings by merging states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, 1994) in red-blue order: each blue (candidate) state is
merged into the first statistically compatible red (confirmed) state, or else promoted to red.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

_END_SYMBOL = ""

# Additive smoothing: the pseudocount per symbol and state, and the expected alphabet size.
_PRIOR_COUNT = 0.05
_ALPHABET_SIZE = 70

# States with fewer samples are not tested: there are so many that some would fail by chance.
_MIN_TEST_SAMPLES = 10


@dataclass(eq=False)
class _State:
    """A prefix tree state holding the sorted examples that share their first `depth` symbols.

    Subtrees are expanded lazily, so long examples remain plain strings until visited.
    """

    examples: list[str]
    depth: int = 0

    @cached_property
    def counts(self) -> Counter:
        return Counter(map(self._next_symbol, self.examples))

    @cached_property
    def successors(self) -> dict[str, "_State"]:
        return {
            symbol: _State(list(group), self.depth + 1)
            for symbol, group in groupby(self.examples, self._next_symbol)
            if symbol != _END_SYMBOL
        }

    def _next_symbol(self, example: str) -> str:
        return example[self.depth] if self.depth < len(example) else _END_SYMBOL


@dataclass(frozen=True)
class Automaton:
    """A probabilistic finite automaton.

    For each state, `moves` maps symbols to (log probability, next state), and `unseen` holds the
    log probability of any other symbol.
    """

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]
    busiest: int

    def log_likelihood(self, text: str) -> float:
        """Return the log probability of `text`. Unseen symbols fall back to the most visited state."""
        total, state = 0.0, 0
        for symbol in (*text, _END_SYMBOL):
            fallback = self.unseen[state], self.busiest
            log_probability, state = self.moves[state].get(symbol, fallback)
            total += log_probability
        return total


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from `examples`. A smaller `significance` merges more states."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_State(sorted(examples)): 0}
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.successors.items()
        if child not in red_states
    ]:
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].counts[transition[1]]
        )
        blue_state = parent.successors[symbol]
        # A state with few samples is compatible with any other, so try the most frequent first.
        candidates = sorted(
            reversed(red_states), key=lambda state: -state.counts.total()
        )
        match = next(
            (
                state
                for state in candidates
                if _are_states_compatible(state, blue_state, hoeffding_factor)
            ),
            None,
        )
        if match is None:
            red_states[blue_state] = len(red_states)
        else:
            parent.successors[symbol] = match
            _merge_states(blue_state, match)
    return _build_normalized_automaton(red_states)


def _are_states_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Check that symbol frequencies of both states and their successors agree within Hoeffding's bound."""
    pairs = [(red_state, blue_state)]
    while pairs:
        left, right = pairs.pop()
        n_left = left.counts.total()
        n_right = right.counts.total()
        if n_right < _MIN_TEST_SAMPLES:
            continue
        bound = hoeffding_factor * (n_left**-0.5 + n_right**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(left.counts[symbol] / n_left - right.counts[symbol] / n_right)
                > bound
            ):
                return False
        shared_symbols = left.successors.keys() & right.successors.keys()
        pairs.extend(
            (left.successors[symbol], right.successors[symbol])
            for symbol in shared_symbols
        )
    return True


def _merge_states(blue_state: _State, red_state: _State) -> None:
    pairs = [(blue_state, red_state)]
    while pairs:
        source, target = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.successors.items():
            if target.successors.setdefault(symbol, child) is not child:
                pairs.append((child, target.successors[symbol]))
        source.successors.clear()


def _build_normalized_automaton(state_ids: dict[_State, int]) -> Automaton:
    transitions, unseen_log_probs = [], []
    for state in state_ids:
        total = state.counts.total() + _PRIOR_COUNT * _ALPHABET_SIZE
        unseen_log_probs.append(math.log(_PRIOR_COUNT / total))
        transitions.append({})
        for symbol, count in state.counts.items():
            successor = state_ids[state.successors.get(symbol, state)]
            transitions[-1][symbol] = (
                math.log((count + _PRIOR_COUNT) / total),
                successor,
            )
    return Automaton(
        transitions, unseen_log_probs, unseen_log_probs.index(min(unseen_log_probs))
    )
