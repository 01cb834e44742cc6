"""Vectorised 64-bit hashes of the words and word shingles of byte texts.

Hashes are the same in every process and run. Whole batches are hashed with a
few numpy passes over their bytes, without a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

U64 = np.uint64
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (splitmix64's finaliser)."""
    x = x + U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def coefficients(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers; a longer list begins with the shorter one."""
    return mix(np.arange(n, dtype=U64) + U64(seed << 32)) | U64(1)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of ``values``; the runs begin at ``starts`` and cover everything."""
    out, most = [], CHUNK_BYTES // 4
    ends = np.append(starts[1:], len(values))
    begin = 0
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + most, "right")))
        lengths = ends[begin:end] - starts[begin:end]
        place = np.arange(starts[begin], ends[end - 1]) - np.repeat(starts[begin:end], lengths)
        terms = (values[starts[begin]:ends[end - 1]].astype(U64) + U64(1)) * coefficients(int(lengths.max()), 6)[place]
        out.append(mix(np.add.reduceat(terms, starts[begin:end] - starts[begin]) ^ lengths.astype(U64)))
        begin = end
    return np.concatenate(out) if out else np.zeros(0, dtype=U64)


class Translations:
    """What runs of values stand for, remembered by the runs' hashes.

    Flat arrays take about a tenth of the memory of a dictionary of byte strings. With
    over ``most`` runs, those met in one call only are forgotten. Runs count as equal if
    their 64-bit hashes are.
    """

    def __init__(self, kind: type, most: int):
        self.kind, self.most = np.dtype(kind), most
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=U64)
        self.begins = self.lengths = self.calls = np.zeros(0, dtype=np.int64)
        self.results = np.zeros(0, dtype=self.kind)

    def _joined(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Results of the runs remembered at ``place`` in a row, and where each one's begin, plus the end."""
        lengths = self.lengths[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.results[np.repeat(self.begins[place] - ends[:-1], lengths) + np.arange(ends[-1])], ends

    def _forget(self) -> None:
        """Keep only runs that several calls met, or none if these are over half of what fits."""
        kept = np.flatnonzero(self.calls > 1)
        if 2 * len(kept) > self.most:
            return self.clear()
        self.results, ends = self._joined(kept)
        self.hashes, self.begins, self.lengths = self.hashes[kept], ends[:-1], self.lengths[kept]
        self.calls = np.ones(len(kept), dtype=np.int64)

    def _add(self, hashes: np.ndarray, results: list[bytes]) -> None:
        lengths = np.array([len(r) for r in results], dtype=np.int64) // self.kind.itemsize
        begins = len(self.results) + np.cumsum(lengths) - lengths
        self.results = np.concatenate([self.results, np.frombuffer(b"".join(results), dtype=self.kind)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins, self.lengths = np.insert(self.begins, at, begins), np.insert(self.lengths, at, lengths)
        self.calls = np.insert(self.calls, at, 0)

    def translate(self, values: np.ndarray, starts: np.ndarray, bounds: np.ndarray,
                  learn: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Translate the runs of ``values`` that begin at ``starts``, and ``bounds``, positions at which runs begin or end.

        ``learn`` translates new runs, each given once.
        """
        if len(self.hashes) > self.most:
            self._forget()
        hashes, first, order = np.unique(run_hashes(values, starts), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            packed, size = values.tobytes(), values.itemsize
            begins, ends = starts[first[new]], np.append(starts[1:], len(values))[first[new]]
            self._add(hashes[new], learn([packed[a:b] for a, b in zip((size * begins).tolist(), (size * ends).tolist())]))
        place = np.searchsorted(self.hashes, hashes)
        self.calls[place] += 1
        results, ends = self._joined(place[order])
        return results, ends[np.searchsorted(starts, bounds)]


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes with A-Z lowered, the start and end of each word in them, and for each text
    the number of words before it, plus the number of all words."""
    joined = _LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[joined], prepend=False))
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    return joined, edges[::2], edges[1::2], np.searchsorted(edges[::2], np.concatenate([[0], np.cumsum(sizes)]))


def hash_words(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word that ``find_words`` found."""
    if not len(starts):
        return np.zeros(0, dtype=U64)
    lengths = ends - starts
    at = np.flatnonzero(_IN_WORD[joined])
    place = at - np.repeat(starts, lengths)
    terms = (joined[at].astype(U64) + U64(1)) * coefficients(int(lengths.max()), 1)[place]
    sums = np.add.reduceat(terms, np.concatenate([[0], np.cumsum(lengths)[:-1]]))
    return mix(sums ^ lengths.astype(U64))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of each run of ``size`` words; of all words together if there are fewer."""
    if not len(words):
        return words
    run = min(size, len(words))
    c = coefficients(run, 2)
    n = len(words) - run + 1
    total = np.full(n, U64(run))
    for i in range(run):
        total += words[i:i + n] * c[i]
    return np.unique(mix(total))


def batches(sizes: list[int], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive parts with a total size of about ``most``."""
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most or i == len(sizes) - 1:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order."""
    for part in batches([len(t) for t in texts]):
        joined, starts, ends, first = find_words(texts[part])
        words = hash_words(joined, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            yield _shingles(words[a:b], size)
