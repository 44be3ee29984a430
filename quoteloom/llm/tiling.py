"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over arrays of word hashes."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

INITIAL_SEARCH_LENGTH = 16

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 2**64)
# Tiled words are overwritten with a different sentinel in each sequence so they cannot match again.
_ITEM_MARK, _TEXT_MARK = 1, 2


class TokenMatch(NamedTuple):
    item_start: int
    text_start: int
    length: int


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``length`` words, using prefix sums modulo 2 ** 64."""
    if len(words) < length:
        return words[:0]
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * np.full(len(window_sums), _INVERSE_BASE, np.uint64).cumprod()


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[TokenMatch]:
    """Select matches of at least ``min_length`` words, longest first, without overlap in either sequence.

    Ties are broken by the earliest position in the item, then in the text. Searching for long matches first avoids
    enumerating the many short matches they contain.
    """
    item, text, tiles = item.copy(), text.copy(), []
    search_length = max(INITIAL_SEARCH_LENGTH, min_length)
    while True:
        heap = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(item, text, search_length)
        )
        while heap:
            _, match = heapq.heappop(heap)
            item_span = item[match.item_start :][: match.length]
            text_span = text[match.text_start :][: match.length]
            if (unmarked := item_span == text_span).all():
                tiles.append(match)
                item_span[:], text_span[:] = _ITEM_MARK, _TEXT_MARK
                continue
            for start, end in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    submatch = TokenMatch(
                        match.item_start + start, match.text_start + start, end - start
                    )
                    heapq.heappush(heap, (-submatch.length, submatch))
        if (
            search_length == min_length
            or sum(tile.length for tile in tiles) > len(item) - min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> Iterator[TokenMatch]:
    """Yield matches of at least ``min_length`` words that cannot be extended in either direction."""
    text_hashes = window_hashes(text, min_length)
    sort_order = np.argsort(text_hashes)
    item_hashes = window_hashes(item, min_length)
    lows, highs = (
        np.searchsorted(text_hashes, item_hashes, side, sort_order)
        for side in ("left", "right")
    )
    for item_start in np.flatnonzero(highs > lows).tolist():
        text_starts = sort_order[lows[item_start] : highs[item_start]]
        if item_start:
            text_starts = text_starts[
                (text_starts == 0) | (text[text_starts - 1] != item[item_start - 1])
            ]
        for text_start in text_starts.tolist():
            max_length = min(len(item) - item_start, len(text) - text_start)
            mismatches = (
                item[item_start : item_start + max_length]
                != text[text_start : text_start + max_length]
            )
            if (
                match_length := (
                    int(mismatches.argmax()) if mismatches.any() else max_length
                )
            ) >= min_length:
                yield TokenMatch(item_start, text_start, match_length)
