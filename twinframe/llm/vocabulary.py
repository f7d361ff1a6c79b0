"""A byte-level BPE vocabulary, loaded from the tokenizers library's JSON format."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vocabulary files store printable bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))

# Bits per id when two ids are packed into one integer.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_NO_MERGE = 2 ** (2 * _ID_BITS)

# Vectorized merging is quadratic in a word's byte length, so longer words use the heap.
_MAX_MATRIX_WIDTH = 64

TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """BPE lookup tables: id to bytes, byte to id, merge rules and added tokens (never split)."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[int, int]
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, rejecting configurations this module cannot reproduce."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        ids = config["model"]["vocab"]
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(enumerate(_UNPRINTABLE, 0x100))
        id_to_token = {token_id: token for token, token_id in added.items()}
        for token, token_id in ids.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(byte_decoder).encode("latin-1")
        merges = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges[ids[left] << _ID_BITS | ids[right]] = (
                rank << _ID_BITS | ids[left + right]
            )
        byte_encoder = {byte: code_point for code_point, byte in byte_decoder.items()}
        byte_ids = [ids[chr(byte_encoder.get(byte, byte))] for byte in range(256)]
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(tokens, byte_ids, merges, added)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids by repeatedly merging the best-ranked pair, leftmost first.

        A heap over a linked list keeps this O(n log n), even for a million-byte word.
        """
        if word in self.added:
            return [self.added[word]]
        merges = self.merges
        # _ID_MASK is a sentinel that never merges. It marks both word ends and removed tokens.
        ids = [*map(self.byte_ids.__getitem__, word), _ID_MASK]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, left)
            for left in range(len(ids) - 2)
            if (merge := merges.get(ids[left] << _ID_BITS | ids[left + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if merges.get(ids[left] << _ID_BITS | ids[right]) != merge:
                continue
            ids[left], ids[right] = merge & _ID_MASK, _ID_MASK
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                if (
                    merge := merges.get(ids[first] << _ID_BITS | ids[second])
                ) is not None:
                    heapq.heappush(heap, (merge, first))
        return [token_id for token_id in ids if token_id != _ID_MASK]

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words as token ids; the vectorized equivalent of `merge`.

        Words with the same token count form the rows of a matrix. Each step merges one pair per
        row, then adds the words whose initial length matches the new width.
        """
        lengths = pc.binary_length(words).to_numpy()
        is_added = pc.is_in(words, pa.array(self.added, words.type)).to_numpy(False)
        unbatched = (lengths > _MAX_MATRIX_WIDTH) | is_added
        result_indices = [np.flatnonzero(unbatched)]
        results = [
            pa.array(
                map(self.merge, words.filter(unbatched).to_pylist()), TOKEN_IDS_TYPE
            )
        ]

        max_width = lengths[~unbatched].max(initial=0)
        byte_ids = np.array(self.byte_ids)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width + 2), np.int64)
        merges = ids[:, 1:]
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero((lengths == width) & ~unbatched)
            data = words.take(new_rows).cast(pa.binary(width)).buffers()[1]
            new_ids = np.full((len(new_rows), width + 2), _ID_MASK)
            new_ids[:, 1:-1].flat = byte_ids[
                np.frombuffer(data, np.uint8, len(new_rows) * width)
            ]
            rows = np.r_[rows, new_rows]
            ids = np.r_[ids, new_ids]
            merges = np.r_[merges, self._merges_of(new_ids[:, :-1], new_ids[:, 1:])]

            left = merges.argmin(axis=1)
            done = merges[np.arange(len(rows)), left] == _NO_MERGE
            result_indices.append(rows[done])
            results.append(
                pa.FixedSizeListArray.from_arrays(ids[done, 1:-1].ravel(), width)
            )
            rows, (ids, merges) = rows[~done], self._step(
                ids[~done], merges[~done], left[~done]
            )
        merged = pa.concat_arrays([result.cast(TOKEN_IDS_TYPE) for result in results])
        return merged.take(np.concatenate(result_indices).argsort())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        tokens = self._token_array
        empty_id = len(self.tokens)
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        pieces = tokens.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces), tokens[empty_id]
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _step(
        self, ids: np.ndarray, merges: np.ndarray, left: np.ndarray
    ) -> list[np.ndarray]:
        """Merge the pair at `left` in each row, shrinking both matrices by one column."""
        row = np.arange(len(ids))
        ids[row, left] = merges[row, left] & _ID_MASK
        merges[row, left - 1] = self._merges_of(ids[row, left - 1], ids[row, left])
        merges[row, left] = self._merges_of(ids[row, left], ids[row, left + 2])
        keep_mask = np.arange(ids.shape[1]) != left[:, None] + 1
        width = ids.shape[1] - 1
        return [
            ids[keep_mask].reshape(-1, width),
            merges[keep_mask[:, :-1]].reshape(-1, width - 1),
        ]

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, merges = self._sorted_merges
        lookup_keys = left << _ID_BITS | right
        indices = pairs.searchsorted(lookup_keys)
        return np.where(pairs[indices] == lookup_keys, merges[indices], _NO_MERGE)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())

    @cached_property
    def _sorted_merges(self) -> np.ndarray:
        return np.array([*sorted(self.merges.items()), (_NO_MERGE, _NO_MERGE)]).T.copy()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in model_options)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalizer or affixes"
        )
