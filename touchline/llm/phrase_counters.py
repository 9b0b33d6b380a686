"""Exact, compact counters of word-id phrases: counting quotient filters.

A phrase of two to four word ids is packed into two halves of equal width, which
a small Feistel network permutes.  The permutation can be undone, so nothing is
lost, and it spreads phrases evenly whatever words are common.  A filter holds
sorted permuted phrases: their first bits, the quotient, are given by the lengths
of the runs that share one, and only the remainders are written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from touchline.llm.windows import STEP, mixed

COLUMNS = "shard long, runs binary, left_rest binary, right_rest binary, counts binary, large binary"
NAMES = ["shard", "runs", "left_rest", "right_rest", "counts", "large"]
SALTS = (11, 23, 41)
LARGE = 255


def _scramble(half: np.ndarray, salt: int, width: int) -> np.ndarray:
    return mixed(half * np.uint64(STEP) + np.uint64(salt * STEP % 2**64)) >> np.uint64(64 - width)


def permuted(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Halves of ``width`` bits, spread evenly; ``restored`` undoes it."""
    left = left ^ _scramble(right, SALTS[0], width)
    right = right ^ _scramble(left, SALTS[1], width)
    return left ^ _scramble(right, SALTS[2], width), right


def restored(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    left = left ^ _scramble(right, SALTS[2], width)
    right = right ^ _scramble(left, SALTS[1], width)
    return left ^ _scramble(right, SALTS[0], width), right


def phrase_halves(ids: np.ndarray, old: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of every phrase in a row of word ids, where 0 parts phrases.

    Phrases that end before position ``old`` were counted elsewhere.
    """
    bits = np.uint64(bits)
    whole, lefts, rights = ids > 0, [], []
    for size in (2, 3, 4):
        n = len(ids) - size + 1
        if n <= 0:
            break
        good = np.logical_and.reduce([whole[i:i + n] for i in range(size)])
        good[:max(0, old - size + 1)] = False
        at = np.flatnonzero(good)
        pair = lambda i, at=at: (ids[at + i] << bits) | ids[at + i + 1]
        lefts.append(np.zeros(len(at), np.uint64) if size == 2 else ids[at] if size == 3 else pair(0))
        rights.append(pair(size - 2))
    return (np.concatenate(lefts), np.concatenate(rights)) if lefts else (np.empty(0, np.uint64),) * 2


def summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct permuted phrases in order, with the sums of their counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    if not len(left):
        return left, right, np.zeros(0, np.int64)
    fresh = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    if counts is None:
        total = np.diff(np.append(fresh, len(left)))
    else:
        total = np.add.reduceat(counts[order], fresh)
    return left[fresh], right[fresh], total.astype(np.int64)


def _packed(values: np.ndarray, bits: int) -> bytes:
    """The lowest whole bytes that hold ``bits`` bits of each value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]).tobytes()


def _unpacked(body: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n and body:
        out[:, :len(body) // n] = np.frombuffer(body, np.uint8).reshape(n, -1)
    return out.reshape(-1).view("<u8").astype(np.uint64)


def filters(left: np.ndarray, right: np.ndarray, counts: np.ndarray, width: int, shard_bits: int) -> pa.RecordBatch:
    """One filter for each shard: for the phrases that share their first ``shard_bits`` bits."""
    rest_bits = width - shard_bits
    shard = (left >> np.uint64(rest_bits)).astype(np.int64) if shard_bits else np.zeros(len(left), np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(left)])) if len(left) else np.zeros(1, int)
    rows = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        rest = left[start:end] & np.uint64((1 << rest_bits) - 1)
        quotient_bits = min(rest_bits, int(end - start).bit_length() - 1)
        low = rest_bits - quotient_bits
        quotient = (rest >> np.uint64(low)).astype(np.int64) if quotient_bits else np.zeros(end - start, np.int64)
        runs = np.bincount(quotient, minlength=1 << quotient_bits)
        count = counts[start:end]
        rows.append((int(shard[start]), runs.astype(np.min_scalar_type(runs.max())).tobytes(),
                     _packed(rest & np.uint64((1 << low) - 1), low), _packed(right[start:end], width),
                     np.minimum(count, LARGE).astype(np.uint8).tobytes(), count[count >= LARGE].astype("<i8").tobytes()))
    kinds = [pa.int64(), *[pa.binary()] * 5]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], NAMES)


def opened(rows: pa.Table, width: int, shard_bits: int) -> tuple[np.ndarray, ...]:
    """Permuted phrases and counts of several filters, one after another."""
    parts = []
    for row in rows.select(NAMES).to_pylist():
        n = len(row["counts"])
        quotient_bits = min(width - shard_bits, n.bit_length() - 1)
        runs = np.frombuffer(row["runs"], f"<u{len(row['runs']) >> quotient_bits}")
        quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        low = width - shard_bits - quotient_bits
        left = _unpacked(row["left_rest"], n)
        if quotient_bits:
            left |= quotient << np.uint64(low)
        if shard_bits:
            left |= np.uint64(row["shard"]) << np.uint64(width - shard_bits)
        counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        counts[counts == LARGE] = np.frombuffer(row["large"], "<i8")
        parts.append((left, _unpacked(row["right_rest"], n), counts))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def merged(rows: pa.Table, width: int, shard_bits: int) -> tuple[np.ndarray, ...]:
    """Filters of one shard as one: distinct permuted phrases, sorted, and their total counts."""
    return summed(*opened(rows, width, shard_bits))


def word_ids(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The four places of packed phrases; leading places of short ones are 0."""
    low = np.uint64((1 << bits) - 1)
    return np.stack((left >> np.uint64(bits), left & low, right >> np.uint64(bits), right & low), 1).astype(np.int64)
