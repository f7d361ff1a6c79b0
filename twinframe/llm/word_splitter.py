"""Vectorized pre-tokenization of text batches for byte-level BPE.

A word is an English contraction suffix; a run of letters, digits or symbols with an optional
leading space; or any remaining whitespace.
"""

import re
from collections.abc import Collection, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A sample letter, digit and symbol. A character's class is the index of the sample it forms a
# single word with.
_EXAMPLES = "a1!"
_BLANK, _UNKNOWN = 3, 4


class WordSplitter:
    """Pre-tokenizer that treats each `added` token as a standalone word and a segment boundary."""

    def __init__(self, added: Collection[str]):
        self._added = sorted(added, key=len, reverse=True)
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text into UTF-8 encoded words."""
        parts_by_text = [self._parts(text) for text in texts]
        parts = list(chain.from_iterable(parts_by_text))
        part_offsets = np.cumsum([0, *map(len, parts)])
        joined = "".join(parts)
        starts = self._word_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), part_offsets
        )
        for part, offset in zip(parts, part_offsets):
            if part in self._added:
                starts[offset + 1 : offset + len(part)] = False

        # Every UTF-8 byte starts a character, except continuation bytes (10xxxxxx).
        data = joined.encode() + b"\0"
        is_boundary = np.frombuffer(data, np.uint8) >> 6 != 0b10
        is_boundary[is_boundary.copy()] = starts
        byte_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
        text_offsets = part_offsets[np.cumsum([0, *map(len, parts_by_text)])]
        return pa.ListArray.from_arrays(
            np.flatnonzero(starts).searchsorted(text_offsets), words
        )

    def _parts(self, text: str) -> list[str]:
        patterns = [re.escape(token) for token in self._added if token in text]
        return re.split(f"({'|'.join(patterns)})", text) if patterns else [text]

    def _word_starts(
        self, code_points: np.ndarray, part_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word, plus a trailing True sentinel."""
        is_part_start = np.zeros(len(code_points) + 1, bool)
        is_part_start[part_offsets] = True
        classes = self._classes_of(code_points)
        starts = is_part_start.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        ends_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_part_start[1:-1]
        )
        starts[:-2] |= ends_whitespace
        starts[1:-1] &= ~(ends_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_part_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing `tokenizers` for new ones since Unicode versions differ."""
        classes = self._classes.take(code_points)
        uncached = np.flatnonzero(
            np.bincount(code_points[classes == _UNKNOWN])
        ).tolist()
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in uncached:
            in_class = [
                len(pre_tokenize(example + chr(code_point))) == 1
                for example in _EXAMPLES
            ]
            self._classes[code_point] = [*in_class, True].index(True)
        return self._classes.take(code_points) if uncached else classes
