"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# Arithmetic is modulo 2^64, where an odd base has an inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

# Matches non-ASCII punctuation, plus kana and ideographs, which have no spaces between words.
_WORD_BOUNDARIES = re.compile(
    r"[^\x00-\x7f\xdf-\xf6](?:(?<=\W)|(?<=([\u3040-\u30ff\u3400-\u9fff])))"
)
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Tokens:
    """The case-folded words of a text, without punctuation, and their rolling hash."""

    def __init__(self, text: str):
        folded = (
            text.lower()
            if text.isascii()
            else _WORD_BOUNDARIES.sub(r" \1 ", text.casefold())
        )
        self.words = folded.encode().translate(_ASCII_SEPARATOR_TABLE).split()
        n_words = len(self.words)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.words), np.uint64, n_words
        )
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(n_words, _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(n_words, _INVERSE, np.uint64).cumprod()

    def hashes(self, length: int) -> np.ndarray:
        """Return the Karp-Rabin hash of every window of ``length`` words as a signed integer."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return (window_sums * self._scales[: len(window_sums)]).view(np.int64)


def greedy_string_tiling(
    item: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (item start, text start, length), longest first.

    Ties are broken by position in the item, then in the text. The search length is halved after
    each pass, so shorter matches are searched for only among the remaining unmarked words.
    """
    item_unmarked = np.ones(len(item.words), bool)
    text_unmarked = np.ones(len(text.words), bool)
    tiles = []
    search_len = min(len(item.words), len(text.words))
    while search_len >= min_match:
        heap = sorted(
            _find_maximal_matches(item, text, item_unmarked, text_unmarked, search_len)
        )
        while heap and item_unmarked.sum() >= search_len:
            neg_length, i, t = heapq.heappop(heap)
            length = -neg_length
            unmarked = item_unmarked[i : i + length] & text_unmarked[t : t + length]
            if unmarked.all():
                item_unmarked[i : i + length] = text_unmarked[t : t + length] = False
                tiles.append((i, t, length))
                continue
            run_bounds = np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
            for start, end in run_bounds.reshape(-1, 2).tolist():
                if end - start >= search_len:
                    heapq.heappush(heap, (start - end, i + start, t + start))
        search_len = max(search_len // 2, min_match) if search_len > min_match else 0
    return tiles


def _find_maximal_matches(
    item: Tokens,
    text: Tokens,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    min_len: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) per unmarked match of at least ``min_len`` words."""

    def is_match(i: int, t: int) -> bool:
        in_bounds = 0 <= i < len(item_unmarked) and 0 <= t < len(text_unmarked)
        return (
            in_bounds
            and item.words[i] == text.words[t]
            and item_unmarked[i]
            and text_unmarked[t]
        )

    item_hashes = item.hashes(min_len)
    text_hashes = text.hashes(min_len)
    starts_by_hash = defaultdict(list)
    for i in np.flatnonzero(_unmarked_window_mask(item_unmarked, min_len)).tolist():
        starts_by_hash[item_hashes[i]].append(i)
    hits = _unmarked_window_mask(text_unmarked, min_len) & np.isin(
        text_hashes, list(starts_by_hash)
    )
    for t in np.flatnonzero(hits).tolist():
        for i in starts_by_hash[text_hashes[t]]:
            if (
                not is_match(i - 1, t - 1)
                and item.words[i : i + min_len] == text.words[t : t + min_len]
            ):
                length = min_len
                while is_match(i + length, t + length):
                    length += 1
                yield -length, i, t


def _unmarked_window_mask(unmarked: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the windows of ``length`` words that are entirely unmarked."""
    counts = np.concatenate(([0], unmarked.cumsum()))
    return counts[length:] - counts[:-length] == length
