"""A memory-mapped, minimal acyclic finite-state transducer (FST) from byte strings to id lists.

Common output prefixes are pushed towards the start state, and equivalent states are deduplicated
(Mihov and Maurel, 2001). Words therefore share both prefixes and suffixes, and all tasks on a
machine share one copy of the file.
"""

import mmap
from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

# Labels are the 256 byte values plus an end-of-word marker.
_END_LABEL = 256
_N_LABELS = 257

# File layout: a header (start state, arc count, id count), sorted arc keys that encode source state
# and label, arc targets, per-arc output offsets, and output ids.
_WIDE, _NARROW = np.dtype("<i8"), np.dtype("<i4")


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, ids) entries into a serialized transducer. Words must be distinct."""
    # A frozen state is a tuple of (label, output, target) arcs. States along the most recent word
    # are still mutable, and the targets of their last arcs are not yet assigned.
    state_ids: dict[tuple, int] = {}
    pending_states: list[list[list]] = [[]]

    def freeze_states(depth: int) -> None:
        while len(pending_states) > depth + 1:
            state = tuple(map(tuple, pending_states.pop()))
            pending_states[-1][-1][2] = state_ids.setdefault(state, len(state_ids))

    previous_word = b""
    for word, ids in sorted(entries):
        prefix_length = len(commonprefix([previous_word, word]))
        freeze_states(prefix_length)
        remaining_ids = tuple(ids)
        for state, successor in zip(pending_states, pending_states[1:]):
            remaining_ids = _factor_common_prefix(state[-1], successor, remaining_ids)
        for label in (*word[prefix_length:], _END_LABEL):
            pending_states[-1].append([label, remaining_ids, None])
            pending_states.append([])
            remaining_ids = ()
        previous_word = word
    freeze_states(0)
    start_state = state_ids.setdefault(
        tuple(map(tuple, pending_states[0])), len(state_ids)
    )
    return _serialize(state_ids, start_state)


def _factor_common_prefix(arc: list, successor: list[list], ids: tuple) -> tuple:
    """Trim the arc's output to its common prefix with `ids`, and return the remaining ids."""
    output = arc[1]
    if ids[: len(output)] != output:
        arc[1] = commonprefix([output, ids])
        for next_arc in successor:
            next_arc[1] = output[len(arc[1]) :] + next_arc[1]
    return ids[len(arc[1]) :]


def _serialize(states: Iterable[tuple], start_state: int) -> bytes:
    keys, targets, offsets, ids = [], [], [0], []
    for state_id, arcs in enumerate(states):
        for label, output, target in sorted(arcs):
            keys.append(state_id * _N_LABELS + label)
            targets.append(target)
            ids.extend(output)
            offsets.append(len(ids))
    header_and_keys = np.array([start_state, len(keys), len(ids), *keys], _WIDE)
    return (
        header_and_keys.tobytes() + np.array(targets + offsets + ids, _NARROW).tobytes()
    )


class Transducer:
    """A memory-mapped reader for a compiled transducer file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._start, self.n_arcs, n_ids = np.frombuffer(buffer, _WIDE, 3).tolist()
        self._keys = np.frombuffer(buffer, _WIDE, self.n_arcs, 3 * _WIDE.itemsize)
        arc_data = np.frombuffer(
            buffer, _NARROW, offset=(3 + self.n_arcs) * _WIDE.itemsize
        )
        self._targets, offsets, ids = np.split(
            arc_data, [self.n_arcs, len(arc_data) - n_ids]
        )
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    def lookup(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return each word's ids, or null if it is unknown. Traversal is vectorized over words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        labels = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int16)
        labels[ends] = _END_LABEL

        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.n_arcs else 0)
        states = np.full(len(active), self._start)
        positions = (ends - lengths)[active]
        word_indices = [active[:0]]
        arc_indices = [active[:0]]
        while len(active):
            search_keys = states.astype(np.int64) * _N_LABELS + labels[positions]
            arcs = self._keys.searchsorted(search_keys).clip(max=self.n_arcs - 1)
            matched = self._keys[arcs] == search_keys
            at_end = labels[positions] == _END_LABEL
            word_indices.append(active[matched])
            arc_indices.append(arcs[matched])
            is_known[active[matched & at_end]] = True
            has_next = matched & ~at_end
            active = active[has_next]
            states = self._targets[arcs[has_next]]
            positions = positions[has_next] + 1

        word_indices = np.concatenate(word_indices)
        arc_indices = np.concatenate(arc_indices)
        order = np.argsort(word_indices, kind="stable")
        outputs = self._outputs.take(arc_indices[order])
        word_boundaries = word_indices[order].searchsorted(np.arange(len(words) + 1))
        offsets = outputs.offsets.take(word_boundaries)
        return pa.ListArray.from_arrays(
            offsets, outputs.values, mask=pa.array(~is_known)
        )
