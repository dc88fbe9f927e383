"""Check whether two lines are within a given edit distance."""

from collections.abc import Iterator
from itertools import count

import numpy as np

# Code points are compared modulo this value. Collisions can only lower a distance.
_CHAR_CLASSES = 128

# Smaller batches are faster to compare pair by pair; more words would not fit in the CPU cache.
_MIN_PAIRS = 16
_WORDS_PER_BATCH = 4096


def are_similar(
    ours: list[str], theirs: list[str], min_similarity: float
) -> np.ndarray:
    """Apply `is_similar` to many pairs, pruning nearly all non-matches with two vectorized bounds."""
    lengths = np.array([list(map(len, ours)), list(map(len, theirs))], np.int64)
    max_edits = (1 - min_similarity) * lengths.max(axis=0) + 1e-9
    length_diff = lengths[0] - lengths[1]
    passed = abs(length_diff) <= max_edits
    affix_lengths = np.fromiter(
        map(_common_affix_lengths, ours, theirs), (np.int64, 2), len(ours)
    )
    num_words = (lengths[0] - affix_lengths.sum(axis=1)) // 64 + 1

    def iter_candidate_batches(
        size_classes: np.ndarray, words_per_batch: int
    ) -> Iterator[tuple[np.ndarray, list]]:
        for size_class in np.unique(size_classes).tolist():
            rows = np.flatnonzero(passed & (size_classes == size_class))
            rows = rows[np.lexsort((length_diff[rows], num_words[rows]))]
            for batch_rows in np.array_split(
                rows, len(rows) * num_words[rows].max(initial=0) // words_per_batch + 1
            ):
                if len(batch_rows) >= _MIN_PAIRS:
                    row_affixes, sides = list(
                        zip(batch_rows.tolist(), affix_lengths[batch_rows].tolist())
                    ), (ours, theirs)
                    yield batch_rows, [
                        [
                            _strip_affixes(side[row], *affixes)
                            for row, affixes in row_affixes
                        ]
                        for side in sides
                    ]

    # The band covers about a quarter of a column, so batches can be four times as large.
    for batch_rows, stripped in iter_candidate_batches(
        np.ceil(2 * np.log2(num_words)), 4 * _WORDS_PER_BATCH
    ):
        passed[batch_rows] = may_be_within_distance(*stripped, max_edits[batch_rows])
    for batch_rows, stripped in iter_candidate_batches(
        lengths[0] // 64, _WORDS_PER_BATCH
    ):
        passed[batch_rows] = least_distances(*stripped) <= max_edits[batch_rows]
    for row in np.flatnonzero(passed).tolist():
        passed[row] = is_similar(ours[row], theirs[row], min_similarity)
    return passed


def is_similar(first: str, second: str, min_similarity: float) -> bool:
    """Check whether `1 - edit distance / longer length` is at least `min_similarity`."""
    max_edits = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    return (
        word_alignment_cost(first, second) <= max_edits
        or distance(first, second) <= max_edits
    )


def distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance bit-parallel, one DP column at a time (Myers 1999)."""
    affix_lengths = _common_affix_lengths(first, second)
    first = _strip_affixes(first, *affix_lengths)
    second = _strip_affixes(second, *affix_lengths)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    all_ones = (1 << len(first)) - 1
    v_pos, v_neg = all_ones, 0
    for char in second:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | all_ones & ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def may_be_within_distance(
    ours: list[str], theirs: list[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return False for most pairs more than `max_edits` apart, with no false negatives.

    A pair within the limit leaves at most `max_edits` characters of the longer line unmatched, in a
    band around the DP diagonal. The longest common subsequence in that band (Allison and Dix 1986)
    is much cheaper to compute than the distance. Words are staggered as in `least_distances`, and
    reserve their top bit for the carry.
    """
    lengths = np.array([list(map(len, ours)), list(map(len, theirs))], np.int64)
    length_diff = lengths[0] - lengths[1]
    num_words = int(lengths[0].max()) // 63 + 1
    min_diag = int((length_diff - max_edits).min() // 2)
    max_diag = int((length_diff + max_edits).max() // 2)
    mask_offsets = (
        np.arange(num_words * len(ours)).reshape(num_words, -1) * _CHAR_CLASSES
    )
    char_masks = np.zeros(mask_offsets.size * _CHAR_CLASSES, np.uint64)
    row_chars = _char_class_matrix(ours, 63 * num_words, "\0")
    for bit in range(63):
        char_masks[mask_offsets + row_chars[bit::63]] |= np.uint64(1 << bit)
    num_steps = int(lengths[1].max()) + num_words
    column_chars = np.pad(
        _char_class_matrix(theirs, num_steps, "\1"),
        [(num_words, 0), (0, 0)],
        constant_values=1,
    )

    all_ones = np.uint64((1 << 63) - 1)
    unmatched = np.full(mask_offsets.shape, all_ones)
    carries = np.zeros((num_words + 1, len(ours)), np.uint64)
    for step in range(min(num_steps, 64 * num_words - min_diag)):
        start = max(0, (step + min_diag) // 64)
        end = min(num_words, (step + max(max_diag, 0)) // 64 + 1)
        band = unmatched[start:end]
        chars = column_chars[step + num_words - start : step + num_words - end : -1]
        matches = char_masks.take(mask_offsets[start:end] + chars) & band
        total = band + matches + carries[start:end]
        carries[start], carries[start + 1 : end + 1] = 0, total >> 63
        band ^= matches
        band |= total & all_ones
    lcs_lengths = np.bitwise_count(unmatched ^ all_ones).sum(axis=0, dtype=np.int64)
    return lengths.max(axis=0) - lcs_lengths <= max_edits


def least_distances(ours: list[str], theirs: list[str]) -> np.ndarray:
    """Compute lower bounds on `distance` for all pairs at once. The bounds are exact for ASCII.

    Each DP column is split into 64-bit words, each staggered one column behind the word above, so
    one step advances them all. Appending the same padding to both lines preserves their distance.
    """
    num_words = max(map(len, ours)) // 64 + 1
    theirs = [
        line + " " * (64 * num_words - len(other)) for other, line in zip(ours, theirs)
    ]
    end_steps = np.array(list(map(len, theirs))) + num_words - 1
    mask_offsets = np.arange(num_words * len(ours)).reshape(num_words, -1) * (
        _CHAR_CLASSES + 1
    )
    char_masks = np.zeros(mask_offsets.size * (_CHAR_CLASSES + 1), np.uint64)
    row_chars = _char_class_matrix(ours, 64 * num_words)
    for bit in range(64):
        char_masks[mask_offsets + row_chars[bit::64]] |= np.uint64(1 << bit)
    leading_padding = np.full((num_words - 1, len(ours)), _CHAR_CLASSES, np.uint8)
    column_chars = np.concatenate(
        [leading_padding, _char_class_matrix(theirs, end_steps.max())]
    )

    v_pos = ~np.zeros(mask_offsets.shape, np.uint64)
    v_neg = np.zeros(mask_offsets.shape, np.uint64)
    carry_pos, carry_neg = np.zeros((2, num_words + 1, len(ours)), np.uint64)
    carry_pos[0], deltas = 1, np.empty((end_steps.max(), len(ours)), np.int8)
    for step in range(len(deltas)):
        matches = (
            char_masks.take(mask_offsets + column_chars[step : step + num_words][::-1])
            | v_neg
            | carry_neg[:-1]
        )
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        h_pos_shifted = h_pos << 1 | carry_pos[:-1]
        h_neg_shifted = h_neg << 1 | carry_neg[:-1]
        carry_pos[1:], carry_neg[1:] = h_pos >> 63, h_neg >> 63
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = h_pos_shifted & diag_zero
        deltas[step] = (carry_pos[-1] - carry_neg[-1]).view(np.int64)
    return 64 * num_words + deltas.sum(
        axis=0, where=np.arange(len(deltas))[:, None] < end_steps
    )


def word_alignment_cost(first: str, second: str) -> int:
    """Compute a linear-time upper bound on the distance, enough to accept most near duplicates.

    Matching words are skipped, and a single mismatched word is substituted. After any other mismatch
    the lines are realigned at a common word trigram, and the text in between is substituted.
    """
    left_words = [*first.split(" "), None]
    right_words = [*second.split(" "), None]
    anchors = None
    cost = i = j = 0
    while left_words[i] is not None and right_words[j] is not None:
        if left_words[i] != right_words[j]:
            resume_at = i + 1, j + 1
            if left_words[i + 1] != right_words[j + 1]:
                anchors = anchors or dict(
                    zip(zip(right_words, right_words[1:], right_words[2:]), count())
                )
                resume_at = _next_anchor(left_words, i, anchors, j) or (
                    len(left_words) - 1,
                    len(right_words) - 1,
                )
            cost += max(
                _length_with_spaces(left_words[i : resume_at[0]]),
                _length_with_spaces(right_words[j : resume_at[1]]),
            )
            i, j = resume_at
        else:
            i, j = i + 1, j + 1
    return (
        cost
        + _length_with_spaces(left_words[i:-1])
        + _length_with_spaces(right_words[j:-1])
    )


def _common_affix_lengths(first: str, second: str) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix.

    Stripping them preserves the distance and removes most of the text of lines sharing a template.
    """
    prefix_len = suffix_len = 0
    min_len = min(len(first), len(second))
    step = 1 << min_len.bit_length() if first[:1] == second[:1] else 0
    while step := step >> 1:
        if (
            prefix_len + step <= min_len
            and first[prefix_len : prefix_len + step]
            == second[prefix_len : prefix_len + step]
        ):
            prefix_len += step
    step = 1 << min_len.bit_length() if first[-1:] == second[-1:] else 0
    while step := step >> 1:
        if prefix_len + suffix_len + step <= min_len and first.endswith(
            second[-suffix_len - step :]
        ):
            suffix_len += step
    return prefix_len, suffix_len


def _strip_affixes(line: str, start: int, end: int) -> str:
    return line[start : len(line) - end]


def _char_class_matrix(
    lines: list[str], length: int, pad_char: str = " "
) -> np.ndarray:
    """Return a matrix of character classes with one column per line, padded to `length`."""
    padded = "".join(line.ljust(length, pad_char) for line in lines)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    return (
        (code_points % _CHAR_CLASSES).astype(np.uint8).reshape(len(lines), -1).T.copy()
    )


def _next_anchor(
    words: list, start: int, anchors: dict, other_start: int
) -> tuple[int, int] | None:
    """Locate the next common trigram, from `start` in `words` and `other_start` in the other line."""
    for position in range(start, len(words)):
        if (
            anchor := anchors.get(tuple(words[position : position + 3]), -1)
        ) >= other_start:
            return position, anchor
    return None


def _length_with_spaces(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
