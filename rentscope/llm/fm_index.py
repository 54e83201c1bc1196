"""A full-text index of word sequences: Burrows-Wheeler transform in a wavelet matrix.

Built for matches of bounded length: suffixes are sorted by their first 64 words or
more, which is all that a backward search of up to that length looks at.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Bit planes of a sequence, packed 64 to a word, with a count of ones before each word."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.planes = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)])
            self.planes.append((shift, words, before, int((~bits).sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` come to lie in the last plane's order; differences count ``symbols`` between places."""
        for shift, words, before, zeros in self.planes:
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> shift & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Index of ``texts`` (symbols end to end, ``bounds`` of each), each with an ``owner`` number.

    ``window`` is the length of the matches asked for.
    """

    def __init__(self, texts: np.ndarray, bounds: np.ndarray, owners: np.ndarray, window: int):
        self.window = window
        self.alphabet, codes = np.unique(texts, return_inverse=True)
        lengths = np.diff(bounds)
        self.size = len(texts) + len(lengths)
        ends = bounds[1:] + np.arange(len(lengths))
        text = np.zeros(self.size, np.int64)  # 0 closes each text
        inner = np.ones(self.size, bool)
        inner[ends] = False
        text[inner] = codes + 1
        ranks = {1: text}
        depth = 1
        while depth < window + 1:
            ranks[2 * depth] = self._joined(ranks[depth], ranks[depth], depth)
            depth *= 2
        order = np.argsort(ranks[depth], kind="stable")
        symbols = len(self.alphabet) + 1
        self.wavelet = WaveletMatrix(text[order - 1], symbols)
        firsts = np.searchsorted(text[order], np.arange(symbols))
        self.shift = firsts - self.wavelet.walk(np.arange(symbols), np.zeros(symbols, np.int64))
        # Runs of suffixes that agree in window - 1 words, and in all words of a window.
        half = depth // 2
        self.shorter = self._runs(self._joined(ranks[half], ranks[half], window - 1 - half)[order])
        starts, self.run = self._runs(self._joined(ranks[half], ranks[half], window - half)[order])[::2]
        owner_of = np.repeat(owners, lengths + 1)[order]
        self.first_owner = np.minimum.reduceat(owner_of, np.unique(starts))

    @staticmethod
    def _joined(head: np.ndarray, tail: np.ndarray, by: int) -> np.ndarray:
        later = np.zeros(len(tail), np.int64)
        if by < len(tail):
            later[: len(tail) - by] = tail[by:] + 1
        return np.unique(head * (len(tail) + 2) + later, return_inverse=True)[1]

    @staticmethod
    def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, place behind the last, and number of the run that each place is in."""
        starts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
        number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
        return starts[number], np.append(starts[1:], len(values))[number], number

    def first_owners(self, texts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each place in ``texts``, the smallest owner of an indexed text with the window that begins there.

        -1 where the index does not hold the window or the text ends before.  All texts
        are streamed side by side, each from its end: one backward step takes a match of
        window - 1 words to a full window, whose interval is then widened to the words
        it shares with the next window.  Where a match breaks off, the search begins
        anew one word before the place where it had begun.
        """
        found = np.full(len(texts), -1, np.int64)
        code = np.searchsorted(self.alphabet, texts)
        code = np.where(self.alphabet[np.minimum(code, len(self.alphabet) - 1)] == texts, code + 1, 0)
        lane = np.flatnonzero(np.diff(bounds) >= self.window)
        at, least = bounds[1:][lane] - 1, bounds[:-1][lane]
        low, high = np.zeros(len(lane), np.int64), np.full(len(lane), self.size)
        length = np.zeros(len(lane), np.int64)
        while len(at):
            symbol = code[at]
            ends = self.wavelet.walk(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.shift[symbol], 2)
            low, high = np.split(ends, 2)
            fits = (high > low) & (symbol > 0)
            again = np.where(fits, at - 1, np.maximum(at + length - 1, at - (length == 0)))
            low, high = np.where(fits, low, 0), np.where(fits, high, self.size)
            length = np.where(fits, length + 1, 0)
            full = length == self.window
            if full.any():
                some = low[full]
                found[at[full]] = self.first_owner[self.run[some]]
                low[full], high[full] = self.shorter[0][some], self.shorter[1][some]
                length[full] -= 1
            at = again
            alive = at >= least
            at, least, low, high, length = (x[alive] for x in (at, least, low, high, length))
        return found
