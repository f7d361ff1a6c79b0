"""Fuzzy lexicon lookup whose cost, once states are cached, depends only on the word's length.

The Levenshtein automata of all terms are intersected with a trie of the terms: a position is a trie
node plus the edit cost of reaching it. Sets of positions form the states of a deterministic
automaton (Schulz and Mihov, 2002), which is built lazily as words are looked up.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

# A term ending in this character is a stem and matches any suffix.
SUFFIX_WILDCARD = "~"

# The state cache is reset above this size, which bounds memory without affecting results.
_MAX_STATES = 20_000


@dataclass(eq=False, slots=True)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    is_ending: bool = False
    max_edits: int = 0


# A trie node and the pending character, if any, needed to complete a transposition.
_Position = tuple[_Node, str | None]


@dataclass(slots=True)
class _State:
    edits: dict[_Position, int]
    matches: tuple[tuple[str, int], ...]
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A lexicon with a maximum edit distance per term.

    An edit is an insertion, deletion, substitution or adjacent transposition.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        self._max_edits, self._root = max_edits, _Node()
        for term, edit_limit in max_edits.items():
            path = [self._root]
            for char in term:
                child = _Node(is_ending=char == SUFFIX_WILDCARD)
                path.append(path[-1].children.setdefault(char, child))
            path[-1].term = term
            for node in path:
                node.max_edits = max(node.max_edits, edit_limit)
        self._restart()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return (term, edit distance) for each term that matches `word` within its edit limit."""
        if len(self._states) > _MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._state_of(
                    list(_next_positions(state.edits, char))
                )
            state = state.moves[char]
            if not state.edits:
                break
        return state.matches

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state_of([(self._root, None, 0)])

    def _state_of(self, positions: list[tuple[_Node, str | None, int]]) -> _State:
        """Get or create the state for `positions` and all positions reachable by deletions."""
        edits: dict[_Position, int] = {}
        while positions:
            node, pending_char, cost = positions.pop()
            if cost < edits.get((node, pending_char), node.max_edits + 1):
                edits[node, pending_char] = cost
                for child in () if pending_char else node.children.values():
                    positions.append((child, None, cost + (not child.is_ending)))
        state_key = frozenset(edits.items())
        if state_key not in self._states:
            candidates = [
                (node.term, cost)
                for (node, pending_char), cost in edits.items()
                if not pending_char
            ]
            matches = [
                (term, distance)
                for term, distance in candidates
                if term and distance <= self._max_edits[term]
            ]
            self._states[state_key] = _State(edits, tuple(sorted(matches)))
        return self._states[state_key]


def _next_positions(
    edits: dict[_Position, int], char: str
) -> Iterator[tuple[_Node, str | None, int]]:
    for (node, pending_char), cost in edits.items():
        if pending_char or node.is_ending:
            if pending_char in (char, None):
                yield node, None, cost
            continue
        if char in node.children:
            yield node.children[char], None, cost
        if cost < node.max_edits:
            yield node, None, cost + 1
            for expected_char, child in node.children.items():
                yield child, None, cost + 1
                if char in child.children:
                    yield child.children[char], expected_char, cost + 1
