"""Vectorised byte-pair encoding (BPE) merges for a batch of words stored in one flat symbol array."""

import heapq

import numpy as np

from shelfmark.llm.piece_model import NO_RANK, PieceModel
from shelfmark.llm.texts import segment_offsets, segment_sums

# The vectorised path takes one round per merge. For longer words, a priority queue gives the same result faster.
MAX_VECTORISED_WORD_LENGTH = 256

MERGED_SENTINEL = -1


def apply_bpe_merges(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``symbols`` of consecutive, non-empty words. Return the pieces and the piece count per word."""
    pieces = np.full_like(symbols, MERGED_SENTINEL)
    is_long = lengths > MAX_VECTORISED_WORD_LENGTH
    in_short_word = np.repeat(~is_long, lengths)
    pieces[in_short_word] = _merge_in_rounds(
        model, symbols[in_short_word], lengths[~is_long]
    )
    for start, length in zip(segment_offsets(lengths)[:-1][is_long], lengths[is_long]):
        pieces[start : start + length] = _merge_by_queue(
            model, symbols[start : start + length]
        )
    return pieces[pieces != MERGED_SENTINEL], segment_sums(
        pieces != MERGED_SENTINEL, lengths
    )


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each merged piece at the position of its first symbol, with :data:`MERGED_SENTINEL` elsewhere.

    Each round merges the leftmost lowest-ranked pair in every word. Consumed symbols and finished words are then
    dropped from the working arrays, and ranks are recomputed only for the two pairs that contain each new piece.
    """
    pieces = np.full_like(symbols, MERGED_SENTINEL)
    positions = np.arange(len(symbols))
    ranks, merged = model.merges(symbols, np.roll(symbols, -1))
    while len(lengths):
        offsets = segment_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_RANK
        best_pairs = np.minimum.reduceat(
            ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        can_merge = best_pairs >> 32 != NO_RANK
        is_active = np.repeat(can_merge, lengths)
        pieces[positions[~is_active]] = symbols[~is_active]

        left = best_pairs[can_merge] & 0xFFFFFFFF
        symbols[left], is_active[left + 1] = merged[left], False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        ranks = ranks[active_idx]
        merged = merged[active_idx]
        lengths = lengths[can_merge] - 1
        left += segment_offsets(lengths)[:-1] - offsets[:-1][can_merge]
        changed = np.concatenate([left - 1, left])
        ranks[changed], merged[changed] = model.merges(
            symbols[changed], symbols.take(changed + 1, mode="wrap")
        )
    return pieces


def _merge_by_queue(model: PieceModel, word: np.ndarray) -> list[int]:
    """Merge one word in near-linear time using a priority queue. The result matches :func:`_merge_in_rounds`."""
    symbols, end = word.tolist(), len(word)
    prev_idx = list(range(-1, end))
    next_idx = list(range(1, end + 1))
    queue: list[tuple[int, ...]] = []

    def enqueue_pair(left: int) -> None:
        if left >= 0 and next_idx[left] < end:
            pair = symbols[left], symbols[next_idx[left]]
            rank, piece = model.merges(*pair)
            if rank != NO_RANK:
                heapq.heappush(
                    queue, (int(rank), left, next_idx[left], int(piece), *pair)
                )

    for position in range(end):
        enqueue_pair(position)
    while queue:
        _, left, right, piece, *pair = heapq.heappop(queue)
        if [symbols[left], symbols[right]] == pair:
            symbols[left], symbols[right] = piece, MERGED_SENTINEL
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            enqueue_pair(prev_idx[left])
            enqueue_pair(left)
    return symbols
