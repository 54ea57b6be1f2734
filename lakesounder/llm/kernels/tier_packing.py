"""Bin packing of token sequences into windows of several sizes, using only the sequence lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Sequence
from typing import NamedTuple

# Number of candidate lengths to check, longest first, for one whose remaining gap a single piece fills exactly.
_LOOK_AHEAD = 32


class Piece(NamedTuple):
    """A slice of ``length`` tokens from sequence ``row``, beginning at token offset ``start``."""

    row: int
    start: int
    length: int


class Window(NamedTuple):
    size: int
    pieces: list[Piece]

    @property
    def gap(self) -> int:
        return self.size - sum(piece.length for piece in self.pieces)


class _TierBuckets:
    """Unpacked pieces bucketed by length. Each belongs to the smallest tier it fits, so a tier is a length range."""

    def __init__(self) -> None:
        self._pieces: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def route(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self.lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        self.tokens -= length
        return piece

    def take_fitting(self, gap: int, longer_than: int = 0) -> list[Piece]:
        """Remove and return whole pieces that fit in ``gap``, longest first, preferring an exact fill."""
        selected = []
        while (end := bisect_right(self.lengths, gap)) > (
            start := bisect_right(self.lengths, longer_than)
        ):
            candidates = self.lengths[max(start, end - _LOOK_AHEAD) : end]
            exact_fits = (
                length
                for length in reversed(candidates)
                if length == gap or gap - length in self._pieces
            )
            selected.append(self.take(next(exact_fits, candidates[-1])))
            gap -= selected[-1].length
        return selected

    def cut_off(self, length: int) -> Piece:
        """Split off and return the first ``length`` tokens of the shortest piece.

        The remainder becomes the new shortest piece, which confines splits to a few documents.
        """
        piece = self.take(self.lengths[0])
        self.route(Piece(piece.row, piece.start + length, piece.length - length))
        return piece._replace(length=length)


def pack_pool(
    lengths: Sequence[int], window_sizes: Sequence[int]
) -> tuple[list[Window], list[Piece]]:
    """Pack sequences into full windows. ``window_sizes`` must be in ascending order.

    Returns the windows and the leftover pieces, which together do not fill the largest window size.
    """
    max_size = window_sizes[-1]
    tiers = _TierBuckets()
    windows = []
    for row, length in enumerate(lengths):
        aligned_length = length - length % max_size
        windows += [
            Window(max_size, [Piece(row, start, max_size)])
            for start in range(0, aligned_length, max_size)
        ]
        if aligned_length < length:
            tiers.route(Piece(row, aligned_length, length - aligned_length))

    for size, smaller_size in zip(window_sizes[::-1], [*window_sizes[-2::-1], 0]):
        while tiers.lengths and tiers.lengths[-1] > smaller_size:
            if tiers.tokens < size:
                return windows, tiers.take_fitting(size)
            window = Window(size, tiers.take_fitting(size, longer_than=smaller_size))
            window.pieces.extend(tiers.take_fitting(window.gap))
            # Before splitting a document, try to fill a larger window with whole pieces.
            for larger_size in window_sizes[window_sizes.index(size) + 1 :]:
                if 0 < window.gap <= tiers.tokens - (larger_size - window.size):
                    window = Window(larger_size, window.pieces)
                    window.pieces.extend(tiers.take_fitting(window.gap))
            if window.gap:
                window.pieces.append(tiers.cut_off(window.gap))
            windows.append(window)
    return windows, []
