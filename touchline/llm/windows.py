"""Vectorized hashing of symbol sequences (bytes or words) and of their windows.

A name is a 64-bit hash of a run of symbols.  Names of length ``2 n`` come from
pairs of names of length ``n``, so any length takes a logarithmic number of
passes over the array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

STEP = 0x9E3779B97F4A7C15 | 1
BYTE_NAMES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CHUNK = 1 << 21
INDEX_BITS = np.uint64(23)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def names(symbols: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of ``length`` symbols, by start."""
    if symbols.dtype == np.uint8:
        symbols = BYTE_NAMES[symbols]
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    power, size, done, out = symbols, 1, 0, None
    while True:
        if length & size:
            if out is None:
                out, done = power, size
            else:
                n = len(symbols) - done - size + 1
                out = out[:n] * np.uint64(pow(STEP, size, 2**64)) + power[done:done + n]
                done += size
        if done == length:
            return out
        n = len(power) - size
        power = power[:n] * np.uint64(pow(STEP, size, 2**64)) + power[size:]
        size *= 2


def byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse, modulo 2^64."""
    if len(_cached[0]) < length:
        _cached[:] = [np.cumprod(np.array([1] + [x] * length, np.uint64)) for x in (STEP, pow(STEP, -1, 2**64))]
    return _cached[0], _cached[1]


_cached: list[np.ndarray] = [np.empty(0, np.uint64)] * 2


def word_edges(raw: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word between bytes in ``gaps``."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(gaps[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of uint64 ``values`` from each start to its end, modulo 2^64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def run_symbols(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end; equal bytes give equal hashes anywhere."""
    powers, inverse = _powers(len(raw))
    return mixed(run_sums(BYTE_NAMES[raw] * powers[:len(raw)], starts, ends) * inverse[starts])


def word_symbols(text: bytes, gaps: np.ndarray = SPACE) -> np.ndarray:
    """One hash for each word; words are split at bytes in ``gaps``, by default ASCII white space."""
    parts, at = [], 0
    while at < len(text) or not parts:
        end = min(at + CHUNK, len(text))
        raw = np.frombuffer(text, np.uint8, end - at, at)
        if end < len(text):
            # Cut at the last gap; a single word that is longer than a chunk stays whole.
            spaces = np.flatnonzero(gaps[raw])
            while not len(spaces) and end < len(text):
                end = min(end + CHUNK, len(text))
                spaces = np.flatnonzero(gaps[np.frombuffer(text, np.uint8, end - at, at)])
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(text)
            raw = np.frombuffer(text, np.uint8, end - at, at)
        parts.append(run_symbols(raw, *word_edges(raw, gaps)))
        at = end
    return np.concatenate(parts)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(symbols: np.ndarray, window: int, inner: int) -> tuple[np.ndarray, ...]:
    """Anchors of one sequence: name, position, first and last window that each serves.

    Every window of ``window`` symbols is served by the run of ``inner`` symbols
    in it whose hash is smallest, so equal windows have equal anchors at equal
    offsets wherever they stand.
    """
    parts = []
    for start in range(0, max(len(symbols) - window + 1, 0), CHUNK):
        name = names(symbols[start:start + CHUNK + window - 1], inner)
        key = (mixed(name) >> INDEX_BITS << INDEX_BITS) | np.arange(len(name), dtype=np.uint64)
        at = (sliding_min(key, window - inner + 1) & np.uint64((1 << int(INDEX_BITS)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.concatenate((first[1:], [len(at)])) - 1
        parts.append((name[at[first]], at[first] + start, first + start, last + start))
    if not parts:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def joined(sequences: Iterable[np.ndarray], window: int, inner: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchors`` of many sequences, taken together in chunks of bounded size.

    Yields sequence number, name, position, first and last window, and the
    chunk's symbols with the start of each sequence's symbols for each anchor.
    """
    held: list[np.ndarray] = []
    size = done = 0
    for sequence in sequences:
        if held and size + len(sequence) > CHUNK:
            yield _together(held, done, window, inner)
            done, held, size = done + len(held), [], 0
        held.append(sequence)
        size += len(sequence)
    if held:
        yield _together(held, done, window, inner)


def _together(held: list[np.ndarray], done: int, window: int, inner: int) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(x) for x in held])
    starts = np.cumsum(lengths) - lengths
    symbols = np.concatenate(held)
    name, at, first, last = anchors(symbols, window, inner)
    # Windows that cross from one sequence into the next don't count.
    owner = np.searchsorted(starts, at, "right") - 1
    first = np.maximum(first, starts[owner])
    last = np.minimum(last, starts[owner] + lengths[owner] - window)
    good = first <= last
    owner, begin = owner[good], starts[owner[good]]
    return owner + done, name[good], at[good] - begin, first[good] - begin, last[good] - begin, symbols, begin
