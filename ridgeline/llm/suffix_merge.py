"""Sorted runs of byte strings, stored front-coded and merged without comparing a prefix twice.

A run keeps, for each string, how many leading bytes it shares with the one before it and
only the bytes after those. The merge uses the same numbers: of two strings that follow the
last output, the one sharing more bytes with it is smaller, whatever comes later. Only when
both share equally many are bytes compared, and only those beyond the shared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Shared lengths, rest lengths and rest bytes of sorted strings (rows of a padded matrix)."""
    n, width = strings.shape
    shared = np.zeros(n, np.int64)
    if n > 1:
        differ = strings[1:] != strings[:-1]
        shared[1:] = np.where(differ.any(1), differ.argmax(1), width)
        shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    columns = np.arange(width)
    rest = strings[(columns >= shared[:, None]) & (columns < lengths[:, None])]
    return shared.astype(np.uint8), (lengths - shared).astype(np.uint8), rest.tobytes()


def decode(shared: np.ndarray, rest_lengths: np.ndarray, rest: bytes) -> list[bytes]:
    """The strings of a front-coded run."""
    out, at, last = [], 0, b""
    for same, more in zip(shared.tolist(), rest_lengths.tolist()):
        last = last[:same] + rest[at:at + more]
        at += more
        out.append(last)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree. Each run is its strings and their shared lengths.

    Yields ``run, index, shared`` in order of the strings, with the bytes shared with the
    string before.
    """
    size = 1
    while size < len(runs):
        size *= 2
    runs = runs + [([], [])] * (size - len(runs))
    at = [0] * size
    current = [strings[0] if strings else None for strings, _ in runs]
    shared = [0 if s is not None else -1 for s in current]      # -1: a finished run loses to all
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = shared[a]
        if same < 0:
            return a, b
        x, y = current[a], current[b]
        n = min(len(x), len(y))
        difference = int.from_bytes(x[same:n], "big") ^ int.from_bytes(y[same:n], "big")
        common = n - (difference.bit_length() + 7) // 8
        first = a if (len(x) <= len(y) if common == n else x[common] < y[common]) else b
        other = b if first == a else a
        shared[other] = common
        return first, other

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while current[best] is not None:
        yield best, at[best], shared[best]
        at[best] += 1
        strings, given = runs[best]
        if at[best] < len(strings):
            current[best], shared[best] = strings[at[best]], given[at[best]]
        else:
            current[best], shared[best] = None, -1
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
