"""Edit distance threshold checks that stay fast on very long lines."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.buffers import to_byte_buffer, slice_by_budget
from reviewmill.operators.arrow import as_numbers, get_start_offsets

_ANCHOR_CHARS = 32
_SPLIT_THRESHOLD_CHARS = 256
_CHUNK_CHARS = 1 << 20
_ALPHABET_SIZE = 64
_ALL_BITS = np.uint64(2**64 - 1)
# Below this many pairs per 64-bit word of a bit vector, native Python integers are faster.
_PAIRS_PER_WORD = 8


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_len = len(commonprefix([left[::-1], right[::-1]]))
    return left[: len(left) - suffix_len], right[: len(right) - suffix_len]


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the bit-vector algorithm of Myers (1999)."""
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    match_masks: dict[str, int] = {}
    for i, char in enumerate(longer):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    # v_* and h_* flag the positive and negative vertical and horizontal deltas of the DP matrix.
    column_mask = v_pos = (1 << len(longer)) - 1
    v_neg = 0
    for char in shorter:
        matches = match_masks.get(char, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        v_pos = ((v_pos & diag_zero) << 1 | ~(diag_zero | h_pos)) & column_mask
        v_neg = h_pos & diag_zero & column_mask
    return len(shorter) + v_pos.bit_count() - v_neg.bit_count()


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound in near-linear time by aligning on shared anchor substrings."""
    left, right = _strip_common_affixes(left, right)
    if len(left) > _SPLIT_THRESHOLD_CHARS:
        for left_pos in range(len(left) // 4, 3 * len(left) // 4, len(left) // 8):
            if (
                right_pos := right.find(left[left_pos : left_pos + _ANCHOR_CHARS])
            ) >= 0:
                prefix_cost = _edit_distance_upper_bound(
                    left[:left_pos], right[:right_pos]
                )
                return prefix_cost + _edit_distance_upper_bound(
                    left[left_pos:], right[right_pos:]
                )
    return edit_distance(left, right)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - (edit distance) / (longer line length) is at least ``min_similarity``."""
    max_edits = int(round((1 - min_similarity) * max(len(left), len(right)), 6))
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _edit_distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance allowed for each pair, given its longer line's length."""
    return np.round((1 - min_similarity) * lengths, 6).astype(np.int64)


class EncodedLines:
    """Lines encoded in a 64-symbol alphabet; the encoding never increases an edit distance.

    Lines are indexed according to ``order`` without copying the data into that order.
    """

    def __init__(
        self, lines: pa.Array | pa.ChunkedArray, order: np.ndarray | slice = slice(None)
    ):
        lengths = as_numbers(pc.utf8_length(lines)).astype(np.int64)
        starts = get_start_offsets(lengths)
        self._symbols = np.empty(lengths.sum(), np.uint8)
        for chunk in slice_by_budget(lengths, _CHUNK_CHARS):
            data, _ = to_byte_buffer(pa.chunked_array(lines[chunk]).combine_chunks())
            is_char_end = np.roll(data >> 6 != 0b10, -1)
            symbols = data[is_char_end] & (_ALPHABET_SIZE - 1)
            offset = starts[chunk.start]
            self._symbols[offset : offset + len(symbols)] = symbols
        self.lengths = lengths[order]
        self._starts = starts[order]

    def _places(self, line_indices: np.ndarray, num_words: int) -> np.ndarray:
        """Build bitmasks of symbol positions, indexed by 64-bit word, then by line and symbol."""
        match_masks = np.zeros(
            (num_words, len(line_indices) * _ALPHABET_SIZE), np.uint64
        )
        word_indices = np.arange(num_words)[:, None]
        mask_offsets = np.arange(len(line_indices)) * _ALPHABET_SIZE
        for bit in range(64):
            symbols = self._symbols.take(
                self._starts[line_indices] + 64 * word_indices + bit, mode="clip"
            )
            match_masks[word_indices, mask_offsets + symbols] |= np.uint64(1 << bit)
        return match_masks

    def possibly_similar(self, pairs: np.ndarray, min_similarity: float) -> np.ndarray:
        """Prune the (longer line, shorter line) pairs that provably exceed the edit threshold.

        Vectorizes ``edit_distance`` over all pairs. Distances never decrease along a diagonal of
        the DP matrix, so a pair is dropped once the last cell's diagonal exceeds the threshold.
        """
        num_words = -(-self.lengths[pairs[:, 0]].max(initial=1) // 64)
        if len(pairs) < _PAIRS_PER_WORD * num_words:
            return pairs
        line_indices, mask_offsets = np.unique(pairs[:, 0], return_inverse=True)
        match_masks = self._places(line_indices, num_words)
        mask_offsets = mask_offsets * _ALPHABET_SIZE
        starts = self._starts[pairs[:, 1]]
        max_edits = allowed_edits(self.lengths[line_indices], min_similarity)
        v_pos = np.full((num_words, len(pairs)), _ALL_BITS)
        v_neg, band_width = np.zeros_like(v_pos), max_edits.max()
        for column in range(1, self.lengths[pairs[:, 1]].max() + 1):
            mask_indices = mask_offsets + self._symbols.take(
                starts + (column - 1), mode="clip"
            )
            pos_carry, neg_carry = np.uint64(1), np.uint64(0)
            for word in range(min(num_words, (column + band_width) // 64 + 1)):
                v_pos_word, v_neg_word = v_pos[word], v_neg[word]
                matches = match_masks[word].take(mask_indices) | neg_carry
                diag_zero = (
                    (((matches & v_pos_word) + v_pos_word) ^ v_pos_word)
                    | matches
                    | v_neg_word
                )
                h_pos = v_neg_word | ~(diag_zero | v_pos_word)
                h_neg = v_pos_word & diag_zero
                h_pos, pos_carry = h_pos << 1 | pos_carry, h_pos >> 63
                h_neg, neg_carry = h_neg << 1 | neg_carry, h_neg >> 63
                v_pos[word], v_neg[word] = (
                    h_neg | ~(diag_zero | h_pos),
                    h_pos & diag_zero,
                )
            if column % 8 or column < band_width:
                continue
            longer_len, shorter_len = self.lengths[pairs].T
            num_bits = (
                column + longer_len - shorter_len - 64 * np.arange(num_words)[:, None]
            ).clip(0, 64)
            row_mask = ~(_ALL_BITS << num_bits.astype(np.uint64))
            increments, decrements = (
                np.bitwise_count(v & row_mask).sum(0, np.int64) for v in (v_pos, v_neg)
            )
            within_threshold = column + increments - decrements <= allowed_edits(
                longer_len, min_similarity
            )
            candidates = np.flatnonzero(within_threshold | (column > shorter_len))
            pairs = pairs.take(candidates, 0)
            mask_offsets = mask_offsets[candidates]
            starts = starts[candidates]
            v_pos, v_neg = v_pos.take(candidates, 1), v_neg.take(candidates, 1)
            if len(pairs) < _PAIRS_PER_WORD * num_words:
                break
        return pairs
